"""Cost attribution: job cost split over tables, query families, volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.columns import TABLE_KEY, days_before, week_start_sunday
from slotscope.operators.costing import latest_snapshot

ANOMALY_DAYS = 62
USUAL_DAYS = 28


def latest_table_sizes(state: DataFrame) -> DataFrame:
    """max(total_logical_bytes) per table on the latest table snapshot."""
    return (latest_snapshot(state).groupBy(*TABLE_KEY)
            .agg(F.max("total_logical_bytes").alias("logical_bytes")))


def job_table_shares(costed: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per (job, distinct referenced table) with the job's cost share.

    Shares are proportional to table size when every table of the job has a
    size > 0, else 1/N; per job they sum to 1. The per-job totals use a window
    on the job key, which the costed jobs are already partitioned by after the
    dedupe, so no extra shuffle is needed when the size lookup is broadcast.
    """
    exploded = (costed
                .withColumn("_t", F.explode(F.array_distinct(F.col("referenced_tables"))))
                .where(F.col("_t").isNotNull())
                .withColumnRenamed("project_id", "billing_project")
                .select("*", F.col("_t.project_id").alias("project_id"),
                        F.col("_t.dataset_id").alias("dataset_id"),
                        F.col("_t.table_id").alias("table_id"))
                .drop("_t"))
    joined = exploded.join(sizes, TABLE_KEY, "left")
    w = Window.partitionBy("region", "billing_project", "job_id")
    unsized = F.coalesce(F.col("logical_bytes"), F.lit(0)) <= 0
    shared = joined.withColumns({
        "n_tables": F.count(F.lit(1)).over(w),
        "n_unsized": F.sum(F.when(unsized, 1).otherwise(0)).over(w),
        "sum_bytes": F.sum("logical_bytes").over(w),
    })
    share = F.when((F.col("n_unsized") == 0) & (F.col("sum_bytes") > 0),
                   F.col("logical_bytes") / F.col("sum_bytes")).otherwise(1.0 / F.col("n_tables"))
    return shared.withColumn("share", share)


def table_reads(shares: DataFrame) -> DataFrame:
    cost = F.col("est_cost_usd") * F.col("share")
    return shares.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("scan_jobs"),
        F.countDistinct("user_email").alias("distinct_readers"),
        F.sum(cost).alias("est_cost_usd_reads"),
        F.sum(F.when(F.col("billing_mode") == "ON_DEMAND", cost).otherwise(F.lit(0.0))).alias("est_od_usd_reads"),
        F.sum(F.when(F.col("billing_mode") == "RESERVATION", cost).otherwise(F.lit(0.0))).alias("est_resv_usd_reads"),
        F.sum(F.col("total_bytes_billed") * F.col("share")).alias("bytes_billed_reads_attr"),
        F.sum(F.col("total_slot_ms") * F.col("share")).alias("slot_ms_reads_attr"),
        F.sum(F.when(F.col("n_tables") > 1, 1).otherwise(0)).cast("bigint").alias("multi_table_jobs"),
        F.slice(F.array_sort(F.collect_set("billing_project")), 1, 5).alias("billing_projects"),
        F.max("creation_time").alias("last_read_at"),
    )


def table_writes(jobs: DataFrame) -> DataFrame:
    """Write jobs per destination table (deduplicated jobs, non-SCRIPT)."""
    d = F.col("destination_table")
    return (jobs.where(d.getField("table_id").isNotNull() & F.col("statement_type").isNotNull()
                       & (F.col("statement_type") != "SCRIPT"))
            .groupBy(d.getField("project_id").alias("project_id"),
                     d.getField("dataset_id").alias("dataset_id"),
                     d.getField("table_id").alias("table_id"))
            .agg(F.count(F.lit(1)).alias("write_jobs"), F.max("creation_time").alias("last_write_at")))


RW_COLUMNS = [*TABLE_KEY, "scan_jobs", "distinct_readers", "est_cost_usd_reads", "est_od_usd_reads",
              "est_resv_usd_reads", "bytes_billed_reads_attr", "multi_table_jobs", "billing_projects",
              "last_read_at", "write_jobs", "last_write_at"]


def table_read_write(costed_90d: DataFrame, jobs_90d: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per table: attributed 90-day read cost and reader counts, full-outer
    joined with write activity on the table triple (plus slot_ms_reads_attr)."""
    reads = table_reads(job_table_shares(costed_90d, sizes))
    writes = table_writes(jobs_90d)
    return reads.join(writes, TABLE_KEY, "full_outer").select(*RW_COLUMNS, "slot_ms_reads_attr")


def table_costs_monthly(rw: DataFrame) -> DataFrame:
    """Monthly (90 d / 3) on-demand, reservation and total spend per read table."""
    reads = rw.where(F.col("scan_jobs").isNotNull())
    od = F.coalesce(F.col("est_od_usd_reads"), F.lit(0.0)) / 3
    rv = F.coalesce(F.col("est_resv_usd_reads"), F.lit(0.0)) / 3
    return reads.select(*TABLE_KEY, od.alias("od_monthly_usd"), rv.alias("resv_monthly_usd"),
                        (od + rv).alias("table_spend_usd"),
                        (F.coalesce(F.col("bytes_billed_reads_attr"), F.lit(0.0)) / 3).alias("bytes_monthly"),
                        (F.coalesce(F.col("slot_ms_reads_attr"), F.lit(0.0)) / 3).alias("slot_ms_monthly"))


def table_volatility(shares_84d: DataFrame) -> DataFrame:
    """Coefficient of variation of weekly (Sunday-start) attributed read cost."""
    weekly = (shares_84d.withColumn("week", week_start_sunday("creation_time"))
              .groupBy(*TABLE_KEY, "week")
              .agg(F.sum(F.col("est_cost_usd") * F.col("share")).alias("week_cost")))
    per = weekly.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.stddev_samp("week_cost").alias("sd"),
        F.avg("week_cost").alias("mean"))
    cv = F.when((F.col("weeks") > 1) & (F.col("mean") != 0) & F.col("sd").isNotNull(),
                F.col("sd") / F.col("mean")).otherwise(F.lit(0.0))
    return per.select(*TABLE_KEY, "weeks", cv.alias("cv"))


def _most_frequent(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Most frequent non-NULL ``col`` per ``key`` (ties: least value).

    Counted with a partial aggregate per (key, value) first, so a huge family
    shuffles only its distinct values, never its rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.groupBy(key).agg(F.min(F.struct((-F.col("_n")).alias("n"), F.col(col).alias("v"))).alias("_m"))
            .select(key, F.col("_m.v").alias(alias)))


def query_families(costed_28d: DataFrame) -> DataFrame:
    """Per query hash over 28 days: runs, users, bytes, slots, cost split,
    exact nearest-rank latency percentiles and the dominant project/user."""
    fam = costed_28d.where(F.col("query_hash").isNotNull())
    base = fam.groupBy("query_hash").agg(
        F.count(F.lit(1)).alias("executions"),
        F.countDistinct("user_email").alias("distinct_users"),
        F.sum("total_bytes_billed").alias("total_bytes_billed"),
        F.sum("total_slot_ms").alias("total_slot_ms"),
        F.sum("est_cost_usd").alias("est_cost_usd"),
        F.sum(F.when(F.col("billing_mode") == "ON_DEMAND", F.col("est_cost_usd")).otherwise(F.lit(0.0))).alias("est_od_usd"),
        F.sum(F.when(F.col("billing_mode") == "RESERVATION", F.col("est_cost_usd")).otherwise(F.lit(0.0))).alias("est_resv_usd"),
        F.count(F.when(F.col("billing_mode") == "RESERVATION", 1)).alias("reservation_executions"),
        F.count(F.when(F.col("cache_hit"), 1)).alias("cache_hits"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p50_duration_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p95_duration_ms"),
        F.min("query_preview").alias("sample_preview"),
    )
    proj = _most_frequent(fam, "query_hash", "project_id", "billing_project")
    user = _most_frequent(fam, "query_hash", "user_email", "sample_user_email")
    return (base.join(proj, "query_hash", "left").join(user, "query_hash", "left")
            .select("query_hash", "executions", "distinct_users", "total_bytes_billed", "total_slot_ms",
                    "est_cost_usd", "est_od_usd", "est_resv_usd", "reservation_executions", "cache_hits",
                    "p50_duration_ms", "p95_duration_ms", "billing_project", "sample_user_email",
                    "sample_preview"))


def query_families_approx(costed_28d: DataFrame, accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Query families with exact sums and counts, sketch-based percentiles and
    distinct users: bounded memory per family however large the family is."""
    fam = costed_28d.where(F.col("query_hash").isNotNull())
    return fam.groupBy("query_hash").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("est_cost_usd").alias("est_cost_usd"),
        F.approx_count_distinct("user_email", rsd).alias("distinct_users"),
        F.percentile_approx("duration_ms", 0.5, accuracy).cast("bigint").alias("p50_duration_ms"),
        F.percentile_approx("duration_ms", 0.95, accuracy).cast("bigint").alias("p95_duration_ms"),
    )


def expensive_query_families(families: DataFrame, jobs_28d_raw: DataFrame, min_cost: float = 5.0,
                             top: int | None = 100) -> DataFrame:
    """The costliest families (>= min_cost) with their most frequent region; all such families if ``top`` is None."""
    top_fam = families.where(F.col("est_cost_usd") >= min_cost)
    if top is not None:
        top_fam = top_fam.orderBy(F.col("est_cost_usd").desc(), F.col("query_hash").asc()).limit(top)
    region = _most_frequent(jobs_28d_raw.where(F.col("query_hash").isNotNull()), "query_hash", "region",
                            "sample_region")
    return (top_fam.join(region, "query_hash", "left")
            .select("query_hash", "est_cost_usd", "executions", "sample_preview", "billing_project",
                    "sample_region"))


def spend_anomalies(costed: DataFrame, as_of, factor: float = 3.0, min_usd: float = 50.0) -> DataFrame:
    """Days of the last ``ANOMALY_DAYS`` on which a project spent over ``factor`` times its usual level.

    ``costed`` holds jobs of the judged days and the ``USUAL_DAYS`` before them. The usual level is the median of
    the days before, idle days included. The family that cost most on the day is named with it.
    """
    families = (costed.groupBy("project_id", F.to_date("creation_time").alias("day"), "query_hash")
                .agg(F.sum(F.coalesce("est_cost_usd", F.lit(0.0))).alias("usd")))
    top = F.min(F.when(F.col("query_hash").isNotNull(), F.struct(-F.col("usd"), F.col("query_hash").alias("hash"))))
    days = families.groupBy("project_id", "day").agg(F.sum("usd").alias("spend_usd"), top["hash"].alias("top_query_hash"))
    before = Window.partitionBy("project_id").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    spent = F.collect_list("spend_usd").over(before)
    level = F.array_sort(F.concat("spent", F.array_repeat(F.lit(0.0), USUAL_DAYS - F.size("spent"))))
    middle = USUAL_DAYS // 2
    return (days.withColumn("spent", spent).withColumn("level", level)
            .withColumn("usual_usd", (F.get("level", F.lit(middle - 1)) + F.get("level", F.lit(middle))) / 2)
            .where((F.col("day") >= F.to_date(days_before(as_of, ANOMALY_DAYS))) & (F.col("spend_usd") >= min_usd)
                   & (F.col("spend_usd") > factor * F.col("usual_usd")))
            .select("project_id", "day", "spend_usd", "usual_usd", "top_query_hash"))
