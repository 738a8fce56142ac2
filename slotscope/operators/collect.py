"""Telemetry ingest: upserts, snapshot slices, retention and discovery.

Tables are Parquet datasets partitioned by a date column. An upsert reads
only the partitions the batch touches, merges them with the batch and
rewrites exactly those partitions with dynamic partition overwrite, so a
re-run of the same batch produces the same table and untouched days are
never rewritten.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscope.functions.columns import JOB_KEY, TABLE_KEY, lower_trim, to_instant, ts_lit
from slotscope.sources.slices import SlicedTable, load_isolated

MUTABLE_JOB_COLUMNS = ["state", "end_time", "duration_ms", "total_bytes_billed", "total_slot_ms", "error_json",
                       "collected_at"]
PREVIEW_CHARS = 1024
MAX_LOOKBACK_DAYS = 180
DEMO_RUN_ID = "demo-seed"
# Retention of each snapshot table in days.
RETENTION_DAYS = {"table_state_daily": 400, "columns_daily": 120, "table_partitions_daily": 90,
                  "dataset_state_daily": 400, "object_state_raw_daily": 180}
REGION_PATTERN = r"^[a-z][a-z0-9-]{1,39}$"
SIZE_COLUMNS = ["total_logical_bytes", "active_logical_bytes", "long_term_logical_bytes", "total_physical_bytes",
                "active_physical_bytes", "long_term_physical_bytes", "time_travel_physical_bytes",
                "fail_safe_physical_bytes"]
AUDIT_SCHEMA = T.StructType([T.StructField("run_at", T.TimestampType()), T.StructField("step", T.StringType()),
                             T.StructField("status", T.StringType()), T.StructField("rows", T.LongType()),
                             T.StructField("message", T.StringType())])


def _names(spark: SparkSession, path: str) -> list[str]:
    """The files and folders at ``path`` that hold data."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return [name for name in found if not name.startswith((".", "_"))]


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if _names(spark, path) else None


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], written: Observation | None = None) -> None:
    """Dynamic partition overwrite: only the partitions present in ``df`` are replaced.

    Rows are gathered by partition first, so that tasks don't each write a small file into every one; large
    partitions are split. ``written`` gets the number of ``rows``."""
    df = df.hint("rebalance", *partition_cols)
    if written is not None:
        df = df.observe(written, F.count(F.lit(1)).alias("rows"))
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def append_audit(spark: SparkSession, path: str, step: str, status: str, rows: int, message: str = "",
                 run_at=None) -> None:
    row = [(to_instant(run_at or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None), step, status, int(rows), message)]
    spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


# --- jobs -----------------------------------------------------------------------------

def _job_order(prefix: str = "") -> F.Column:
    from slotscope.operators.costing import version_order
    return F.struct(*version_order(prefix))


def conform_jobs(batch: DataFrame) -> DataFrame:
    """Batch rows in the fact's shape: preview cut to 1024 characters,
    duration recomputed from start and end, creation date for partitioning."""
    return batch.withColumns({
        "query_preview": F.substring("query_preview", 1, PREVIEW_CHARS),
        "duration_ms": F.timestamp_diff("MILLISECOND", F.col("start_time"), F.col("end_time")),
        "creation_date": F.to_date("creation_time"),
    })


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per job key the row with the latest end_time (NULL last), then latest
    collected_at; the greatest whole row breaks remaining ties."""
    cols = [c for c in rows.columns if c not in JOB_KEY]
    payload = F.struct(*cols)
    return (rows.groupBy(*JOB_KEY).agg(F.max(F.struct(_job_order(), payload.alias("p"))).alias("_v"))
            .select(*JOB_KEY, "_v.p.*"))


def merge_jobs(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a (deduplicated) batch into existing rows of the same partitions:
    new keys inserted whole; an existing key takes only the mutable columns,
    and only from a version that is not older than its own."""
    if existing is None:
        return batch
    cols = [c for c in existing.columns if c not in JOB_KEY]
    e = existing.select(*JOB_KEY, F.struct(*cols).alias("o"))
    b = batch.select(*JOB_KEY, F.struct(*cols).alias("n"))
    j = e.join(b, JOB_KEY, "full_outer")

    newer = _job_order("n.") >= _job_order("o.")
    out = []
    for c in cols:
        o, n = F.col("o." + c), F.col("n." + c)
        v = F.when(F.col("o").isNull(), n).when(F.col("n").isNull(), o)
        v = v.when(newer, n).otherwise(o) if c in MUTABLE_JOB_COLUMNS else v.otherwise(o)
        out.append(v.alias(c))
    return j.select(*JOB_KEY, *out)


def load_window(spark: SparkSession, target: str, as_of, lookback_days: int = MAX_LOOKBACK_DAYS):
    """[start, as_of): full lookback on an empty target, else the target's
    watermark minus one day, never earlier than as_of minus 180 days. The
    watermark stands in the latest creation_date, so only that day is read."""
    a = to_instant(as_of)
    floor = a - dt.timedelta(days=MAX_LOOKBACK_DAYS)
    existing = read_or_none(spark, target)
    if existing is None:
        return max(a - dt.timedelta(days=lookback_days), floor), a
    days = [name.partition("=")[2] for name in _names(spark, target) if re.fullmatch(r"creation_date=[0-9-]+", name)]
    if days:
        existing = existing.where(F.col("creation_date") == F.lit(max(days)).cast("date"))
    wm = existing.agg(F.max("creation_time")).first()[0]
    if wm is None:
        return max(a - dt.timedelta(days=lookback_days), floor), a
    return max(to_instant(wm) - dt.timedelta(days=1), floor), a


def upsert_jobs(spark: SparkSession, source: DataFrame, target: str, audit: str, as_of,
                lookback_days: int = MAX_LOOKBACK_DAYS) -> int:
    """Load source rows of the load window into the job fact at ``target``
    (partitioned by creation_date), rewriting only touched days. Returns the
    number of batch rows loaded; re-running the same window is idempotent."""
    start, end = load_window(spark, target, as_of, lookback_days)
    batch = source.where((F.col("creation_time") >= ts_lit(start)) & (F.col("creation_time") < ts_lit(end)))
    batch = latest_versions(conform_jobs(batch))
    existing = read_or_none(spark, target)
    if existing is None:
        written = Observation()
        write_partitions(batch, target, ["creation_date"], written)
        n = written.get["rows"]
    else:
        batch = batch.persist()
        loaded = {r.creation_date: r["count"] for r in batch.groupBy("creation_date").count().collect()}
        n = sum(loaded.values())
        if loaded:
            existing = existing.where(F.col("creation_date").isin(list(loaded))).select(*batch.columns)
            # Cut lineage: the merge reads the partitions it is about to overwrite.
            merged = merge_jobs(existing, batch.select(*existing.columns)).checkpoint(eager=True)
            write_partitions(merged, target, ["creation_date"])
        batch.unpersist()
    append_audit(spark, audit, "collect_jobs", "OK", n, f"window {start.isoformat()} .. {end.isoformat()}", as_of)
    return n


# --- hourly slots ---------------------------------------------------------------------

def merge_hourly(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Monotone merge per key: greater slot-ms and jobs win; rows of the demo
    seed run are never changed."""
    key = ["region", "hour_ts", "project_id", "reservation_id"]
    b = batch.withColumn("run_id", F.lit(None).cast("string")) if "run_id" not in batch.columns else batch
    if existing is None:
        return b
    e = existing.select(*key, F.col("total_slot_ms").alias("o_ms"), F.col("jobs").alias("o_jobs"),
                        F.col("run_id").alias("o_run"))
    n = b.select(*key, F.col("total_slot_ms").alias("n_ms"), F.col("jobs").alias("n_jobs"),
                 F.col("run_id").alias("n_run"))
    j = e.join(n, key, "full_outer")
    seeded = F.coalesce(F.col("o_run") == DEMO_RUN_ID, F.lit(False))
    has_old = F.col("o_ms").isNotNull() | F.col("o_jobs").isNotNull() | F.col("o_run").isNotNull()

    def pick(o, nw):
        return (F.when(seeded, F.col(o)).when(~has_old, F.col(nw))
                .otherwise(F.greatest(F.col(o), F.col(nw))))

    return j.select(*key, pick("o_ms", "n_ms").alias("total_slot_ms"), pick("o_jobs", "n_jobs").alias("jobs"),
                    F.when(has_old, F.col("o_run")).otherwise(F.col("n_run")).alias("run_id"))


# --- snapshots ------------------------------------------------------------------------

def snapshot_tables_slice(source: DataFrame, snapshot_date, ops_dataset: str, temp_infix: str,
                          overlay: DataFrame | None = None) -> DataFrame:
    """Today's table-state rows: engine-internal tables excluded, exact repeats
    collapsed, and org-wide size overlay rows replacing local sizes when a key
    matches (even with NULL)."""
    rows = (source.where((F.col("dataset_id") != ops_dataset) & ~F.col("table_id").contains(temp_infix))
            .withColumn("snapshot_date", F.lit(snapshot_date).cast("date")).dropDuplicates())
    if overlay is not None:
        ov = overlay.select(*TABLE_KEY, F.lit(True).alias("_ov"), *[F.col(c).alias("ov_" + c) for c in SIZE_COLUMNS
                                                                  if c in overlay.columns])
        rows = rows.join(ov, TABLE_KEY, "left")
        for c in SIZE_COLUMNS:
            if "ov_" + c in rows.columns:
                rows = rows.withColumn(c, F.when(F.col("_ov"), F.col("ov_" + c)).otherwise(F.col(c)))
        rows = rows.select(*source.columns)
    return rows


def expired(slices: list[dict], as_of_date: dt.date, retention_days: int) -> list[dict]:
    """The slices whose snapshot_date is older than the retention (d < as_of - retention)."""
    return [s for s in slices if dt.date.fromisoformat(str(s["snapshot_date"])) < as_of_date - dt.timedelta(days=retention_days)]


PARTITION_SOURCE = ["region", "project_id", "dataset_id"]


def snapshot_partitions(sources: DataFrame, read: Callable[[list[str]], DataFrame], table: SlicedTable, snapshot_date, audit: str,
                        run_at=None) -> DataFrame:
    """Snapshot the partitions of many datasets, each of which may fail on its own.

    ``sources`` (region, project_id, dataset_id, source) lists the datasets and ``read`` returns the rows of
    those named, with their ``source``. All are read together; a broken one is found by
    halving, is audited and keeps what ``table`` has of it for this date. Returns the sources with their ``status``
    and the tables, partitions and bytes that the snapshot gained."""
    spark = sources.sparkSession
    parts, broken = [], []

    def skip(source: str, error: Exception) -> None:
        broken.append(source)
        append_audit(spark, audit, f"table_partitions_daily {source}", "SKIPPED", 0, str(error), run_at)

    load_isolated([r.source for r in sources.select("source").distinct().orderBy("source").toLocalIterator()],
                  lambda names: parts.append(read(names).dropDuplicates().checkpoint()), skip)
    columns = table.read().columns
    empty = table.read().limit(0).withColumn("source", F.lit(""))
    rows = reduce(DataFrame.unionByName, [p.withColumn("snapshot_date", F.lit(snapshot_date).cast("date")).select(*columns, "source") for p in parts], empty)
    skipped = sources.where(F.col("source").isin(broken))
    earlier = table.read().where(F.col("snapshot_date") == F.lit(snapshot_date)).join(skipped.select(*PARTITION_SOURCE), PARTITION_SOURCE, "left_semi")
    regions = [r.region for r in sources.select("region").distinct().collect()]
    table.replace(rows.select(columns).unionByName(earlier.select(columns)), [{"snapshot_date": snapshot_date, "region": r} for r in regions])
    gained = rows.groupBy("source").agg(
        F.count_distinct("table_id").alias("tables"), F.count_distinct("table_id", "partition_id").alias("partitions"),
        F.sum(F.coalesce("total_logical_bytes", F.lit(0))).alias("total_logical_bytes"))
    status = F.when(F.col("source").isin(broken), "SKIPPED").otherwise("OK")
    return sources.join(gained, "source", "left").select(
        *PARTITION_SOURCE, status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in gained.columns[1:]])


LEDGER_SCHEMA = "region string, window_start timestamp, window_end timestamp, load_run int, rows_read bigint, jobs_loaded bigint"


def backfill_jobs(spark: SparkSession, regions: list[str], read: Callable[[DataFrame], DataFrame], target: str, ledger: str, audit: str,
                  as_of, load_run: int, days: int = MAX_LOOKBACK_DAYS) -> None:
    """Load the job history of each region in windows of 24 hours, oldest first, and note every loaded window.

    ``read`` returns the feed's rows for a table of windows (region, window_start, window_end). Windows in the
    ledger are never read again. All others are loaded together and committed by a row in the ledger. If that
    fails, halves are tried until the failing windows are alone. Nothing of such a window is kept, and
    its region stops there until the next run, while the other regions go on."""
    end = to_instant(as_of)
    starts = [end - dt.timedelta(days=d) for d in range(days, 0, -1)]
    before = read_or_none(spark, ledger)
    done = {(r.region, r.at) for r in before.select("region", F.unix_seconds("window_start").alias("at")).collect()} if before is not None else set()
    windows = [(region, s) for s in starts for region in sorted(regions) if (region, int(s.timestamp())) not in done]
    stopped = set()

    def load(group: list) -> None:
        at = spark.createDataFrame([(r, int(s.timestamp())) for r, s in group], "region string, at long").select(
            "region", F.timestamp_seconds("at").alias("window_start"), F.timestamp_seconds(F.col("at") + 86400).alias("window_end"))
        rows = read(at)
        jobs = latest_versions(conform_jobs(rows.drop("window_start", "window_end"))).withColumn("creation_date", F.to_date("creation_time"))
        window = F.date_format(F.timestamp_seconds(F.lit(int(starts[0].timestamp())) + F.floor(
            (F.unix_micros("creation_time") - int(starts[0].timestamp()) * 1_000_000) / 86_400_000_000) * 86400), "yyyyMMdd-HHmm")
        write_partitions(jobs.withColumns({"load_window": window, "load_region": F.col("region")}), target, ["load_region", "load_window"])
        read_ = rows.groupBy("region", "window_start").agg(F.count("*").alias("rows_read"), F.count_distinct("project_id", "job_id").alias("jobs_loaded"))
        loaded = at.join(read_, ["region", "window_start"], "left").select(
            "region", "window_start", "window_end", F.lit(load_run).alias("load_run"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            F.coalesce("jobs_loaded", F.lit(0)).alias("jobs_loaded"))
        loaded.coalesce(1).write.mode("append").parquet(ledger)

    def stop(window: tuple, error: Exception) -> None:
        stopped.add(window[0])
        append_audit(spark, audit, f"backfill_jobs {window[0]} {window[1].isoformat()}", "FAILED", 0, str(error), as_of)

    load_isolated(windows, load, stop, lambda window: window[0] not in stopped)


def rows_in_windows(feed: DataFrame, windows: DataFrame) -> DataFrame:
    """The feed's rows created in the windows of their region, with the window."""
    span = windows.agg(F.min("window_start"), F.max("window_end")).first()
    near = feed.where((F.col("creation_time") >= F.lit(span[0])) & (F.col("creation_time") < F.lit(span[1])))
    day = lambda at: F.floor((F.unix_micros(at) - F.unix_micros(F.lit(span[0]))) / 86_400_000_000)
    return (near.withColumn("_day", day("creation_time")).join(windows.withColumn("_day", day("window_start")), ["region", "_day"])
            .drop("_day"))


def dataset_options_snapshot(schemata: DataFrame, options: DataFrame | None = None) -> DataFrame:
    """Dataset rows with options gathered into an array of (name, value),
    empty when there are none."""
    if options is None:
        return schemata.withColumn("options", F.coalesce("options", F.array().cast("array<struct<name:string,value:string>>")))
    opts = options.groupBy("project_id", "dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("name", "value"))).alias("_opts"))
    return (schemata.join(opts, ["project_id", "dataset_id"], "left")
            .withColumn("options", F.coalesce("_opts", F.array().cast("array<struct<name:string,value:string>>")))
            .drop("_opts"))


# --- recommendations ------------------------------------------------------------------

REC_LATEST = ["state", "last_updated_time", "description", "target_resources_json", "additional_details_json",
              "raw_json"]
REC_FIRST = ["region", "recommender", "subtype", "project_id"]


def ingest_recommendations(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per recommendation: first/last seen, latest state and details,
    identity columns from the earliest observation. Merging an existing table
    treats its rows as observations at their last_seen_at (and first_seen_at)."""
    obs = feed.select("recommendation_id", *REC_FIRST, *REC_LATEST, F.col("collected_at").alias("first_at"),
                      F.col("collected_at").alias("last_at"))
    if existing is not None:
        obs = obs.unionByName(existing.select("recommendation_id", *REC_FIRST, *REC_LATEST,
                                              F.col("first_seen_at").alias("first_at"),
                                              F.col("last_seen_at").alias("last_at")))
    latest = F.max(F.struct("last_at", "last_updated_time", "raw_json", *[c for c in REC_LATEST if c not in
                                                                          ("last_updated_time", "raw_json")]))
    first = F.min(F.struct("first_at", "raw_json", *REC_FIRST))
    agg = obs.groupBy("recommendation_id").agg(F.min("first_at").alias("first_seen_at"),
                                               F.max("last_at").alias("last_seen_at"),
                                               latest.alias("_l"), first.alias("_f"))
    return agg.select("recommendation_id", *[F.col("_l." + c).alias(c) for c in REC_LATEST],
                      *[F.col("_f." + c).alias(c) for c in REC_FIRST], "first_seen_at", "last_seen_at")


# --- previews ---------------------------------------------------------------------------

def preview_lookup(jobs_window: DataFrame) -> DataFrame:
    """Least non-NULL preview per (project, query hash): grouped before any
    transfer, so a hot family contributes one row."""
    return (jobs_window.where(F.col("query_preview").isNotNull() & F.col("query_hash").isNotNull())
            .groupBy("project_id", "query_hash").agg(F.min("query_preview").alias("hydrated_preview")))


def hydrate_previews(jobs_window: DataFrame) -> DataFrame:
    """Jobs of the window with a NULL preview and a hash, with the preview of
    another job of the same project and hash (NULL when none)."""
    missing = jobs_window.where(F.col("query_preview").isNull() & F.col("query_hash").isNotNull())
    return (missing.select(*JOB_KEY, "query_hash").join(preview_lookup(jobs_window), ["project_id", "query_hash"], "left")
            .select(*JOB_KEY, "query_hash", "hydrated_preview"))


def hydration_report(hydrated: DataFrame) -> DataFrame:
    """Per region: hydrated rows and projects still missing previews."""
    return hydrated.groupBy("region").agg(
        F.count(F.when(F.col("hydrated_preview").isNotNull(), 1)).alias("hydrated"),
        F.array_sort(F.collect_set(F.when(F.col("hydrated_preview").isNull(), F.col("project_id"))))
        .alias("projects_missing"))


def apply_hydration(jobs: DataFrame, hydrated: DataFrame) -> DataFrame:
    """Jobs with NULL previews filled from ``hydrated``; text is never overwritten."""
    h = hydrated.select(*JOB_KEY, "hydrated_preview")
    return (jobs.join(h, JOB_KEY, "left")
            .withColumn("query_preview", F.coalesce("query_preview", "hydrated_preview")).drop("hydrated_preview"))


# --- discovery ---------------------------------------------------------------------------

POOL_ID_PATTERN = r"^(.*):([^.:]*)\."


def discover_pools(jobs: DataFrame, objects: DataFrame, snapshot_date=None) -> DataFrame:
    """(admin project, region) pools named by reservation ids that have no
    RESERVATION snapshot row on the snapshot date."""
    ids = jobs.where(F.col("reservation_id").isNotNull() & F.col("reservation_id").rlike(POOL_ID_PATTERN))
    pools = ids.select(F.lower(F.regexp_extract("reservation_id", POOL_ID_PATTERN, 1)).alias("admin_project"),
                       F.lower(F.regexp_extract("reservation_id", POOL_ID_PATTERN, 2)).alias("region")).distinct()
    res = objects.where(F.col("kind") == "RESERVATION")
    if snapshot_date is None:
        res = res.where(F.col("snapshot_date") == res.select(F.max("snapshot_date")).scalar())
    else:
        res = res.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    known = res.select(F.lower("project_id").alias("admin_project"), F.lower("region").alias("region")).distinct()
    return pools.join(known, ["admin_project", "region"], "left_anti")


def discover_projects(jobs_window: DataFrame) -> DataFrame:
    """Per region, billing projects and projects of referenced tables."""
    billing = jobs_window.select("region", "project_id")
    referenced = (jobs_window.select("region", F.explode("referenced_tables").alias("t"))
                  .select("region", F.col("t.project_id").alias("project_id")))
    both = billing.unionByName(referenced)
    return both.where(F.col("project_id").isNotNull() & (F.col("project_id") != "")).distinct()


def normalize_region(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    r = F.regexp_replace(F.lower(c), "^region-", "")
    return F.when(r.rlike(REGION_PATTERN), r)


def regions_registry(datasets: DataFrame) -> DataFrame:
    """Registry of regions with datasets over snapshot dates: first/last seen,
    counts on the last date, inclusion, and a new-region alert for regions that
    first appeared after the first date."""
    d = datasets.withColumn("r", normalize_region("region")).where(F.col("r").isNotNull())
    first_date = datasets.select(F.min("snapshot_date")).scalar()
    last_date = datasets.select(F.max("snapshot_date")).scalar()
    per = d.groupBy("r").agg(F.min("snapshot_date").alias("first_d"), F.max("snapshot_date").alias("last_d"))
    last = (d.where(F.col("snapshot_date") == last_date).groupBy("r")
            .agg(F.countDistinct("project_id", "dataset_id").alias("dataset_count"),
                 F.countDistinct("project_id").alias("project_count")))
    j = per.join(last, "r", "left")
    return j.select(F.col("r").alias("region"), F.to_timestamp("first_d").alias("first_seen_at"),
                    F.to_timestamp("last_d").alias("last_seen_at"),
                    F.coalesce("dataset_count", F.lit(0)).cast("bigint").alias("dataset_count"),
                    F.coalesce("project_count", F.lit(0)).cast("bigint").alias("project_count"),
                    F.col("dataset_count").isNotNull().alias("included"),
                    (F.col("first_d") > first_date).alias("is_new_alert"))


# --- dimensions ---------------------------------------------------------------------------

HR_DIM_COLUMNS = ["user_email", "user_name", "director_email", "director_name", "cost_center", "updated_at"]


def upsert_hr_dimension(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Employee dimension keyed on lower(trim(email)): the latest updated_at
    wins (ties: greatest email, then greatest director email); an existing
    row is replaced only by a row that is not older."""
    b = batch.where(F.col("user_email").isNotNull()).withColumn("_k", lower_trim("user_email"))
    rows = b.select("_k", *[F.col(c) for c in HR_DIM_COLUMNS], F.lit(1).alias("_new"))
    if existing is not None:
        rows = rows.unionByName(existing.select(F.col("user_email").alias("_k"), *HR_DIM_COLUMNS,
                                                F.lit(0).alias("_new")))
    best = rows.groupBy("_k").agg(F.max(F.struct("updated_at", "_new", "user_email", "director_email", "user_name",
                                                 "director_name", "cost_center")).alias("w"))
    return best.select(F.col("_k").alias("user_email"), F.col("w.user_name").alias("user_name"),
                       F.col("w.director_email").alias("director_email"), F.col("w.director_name").alias("director_name"),
                       F.col("w.cost_center").alias("cost_center"), F.col("w.updated_at").alias("updated_at"))


def backfill_billing_model(datasets: DataFrame) -> DataFrame:
    """Latest dataset snapshot with a NULL billing model filled from the most
    recent earlier snapshot that has one (greatest value on a repeated date)."""
    last = datasets.select(F.max("snapshot_date")).scalar()
    latest = (datasets.where(F.col("snapshot_date") == last).groupBy("project_id", "dataset_id")
              .agg(F.max("storage_billing_model").alias("own")))
    earlier = (datasets.where((F.col("snapshot_date") < last) & F.col("storage_billing_model").isNotNull())
               .groupBy("project_id", "dataset_id", "snapshot_date").agg(F.max("storage_billing_model").alias("m"))
               .groupBy("project_id", "dataset_id").agg(F.max(F.struct("snapshot_date", "m")).alias("prev")))
    j = latest.join(earlier, ["project_id", "dataset_id"], "left")
    filled = F.col("own").isNull() & F.col("prev.m").isNotNull()
    return j.select("project_id", "dataset_id", F.coalesce("own", "prev.m").alias("billing_model"),
                    filled.alias("filled"))


def latest_row_per_key(df: DataFrame, key: list[str], order: list[F.Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
