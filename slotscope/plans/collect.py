"""Folder-level ingest and table-maintenance jobs.

Jobs that write take their target folders below the session's shared folder
(``spark.checkpoint.dir``); each run uses fresh folders, so the telemetry
folder itself is only read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.operators import collect as col
from slotscope.operators import maintenance as mnt
from slotscope.operators import objects as obj
from slotscope.functions.columns import OPS_DATASET, TEMP_INFIX, ts_lit
from slotscope.operators.costing import latest_snapshot
from slotscope.operators.detectors import detect_date_shards
from slotscope.plans.context import Run
from slotscope.session import new_table_dir, shared_dir
from slotscope.sources.slices import SlicedTable
from slotscope.sources.tables import SNAPSHOT_TABLES

JOB_OUTPUT = ["region", "project_id", "job_id", "state", "creation_time", "end_time", "duration_ms",
              "total_bytes_billed", "total_slot_ms", "query_preview", "collected_at"]


def collect_jobs_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the job history into an (initially empty) job fact and re-run the
    same window once more, which must leave the table unchanged."""
    run = Run(spark, folder)
    shared_dir(spark)
    target, audit = new_table_dir(spark, "jobs_events"), new_table_dir(spark, "collector_audit")
    col.upsert_jobs(spark, run.t.jobs_events, target, audit, run.as_of)
    col.upsert_jobs(spark, run.t.jobs_events, target, audit, run.as_of)
    return spark.read.parquet(target).select(*JOB_OUTPUT)


def collect_hourly_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly slot rollup merged (twice, idempotently) into an hourly table."""
    from slotscope.operators.capacity import hourly_rollup
    run = Run(spark, folder)
    path, audit = new_table_dir(spark, "jobs_hourly_slots"), new_table_dir(spark, "collector_audit")
    batch = hourly_rollup(run.t.jobs_timeline)
    first = col.merge_hourly(None, batch)
    first.write.mode("overwrite").parquet(path)
    again = col.merge_hourly(spark.read.parquet(path), batch).checkpoint(eager=True)
    again.write.mode("overwrite").parquet(path)
    col.append_audit(spark, audit, "collect_hourly_slots", "OK", spark.read.parquet(path).count(), run_at=run.as_of)
    return spark.read.parquet(path).drop("run_id")


def _snapshot_table(run: Run, name: str, keys: list[str], schema=None) -> SlicedTable:
    """A new, empty table for snapshots of this kind, partitioned by ``keys``."""
    table = SlicedTable(run.spark, f"{name}_{uuid.uuid4().hex[:12]}", keys)
    return table.create(schema or getattr(run.t, name).schema)


def _covered(source: DataFrame, keys: list[str]) -> list[dict]:
    """The slices of the latest snapshot that a load of ``source`` stands for: all that any date has."""
    day = source.select(F.max("snapshot_date")).first()[0]
    return [{"snapshot_date": day} | r.asDict() for r in source.select(*keys[1:]).distinct().collect()]


def collect_table_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Today's table-state slice of every region; regions without tables any more are emptied."""
    run = Run(spark, folder)
    keys = ["snapshot_date", "region"]
    table, audit = _snapshot_table(run, "table_state_daily", keys), new_table_dir(spark, "collector_audit")
    try:
        src = latest_snapshot(run.t.table_state_daily)
        rows = col.snapshot_tables_slice(src.drop("snapshot_date"), src.select(F.max("snapshot_date")).first()[0], OPS_DATASET, TEMP_INFIX)
        table.replace(rows, _covered(run.t.table_state_daily, keys))
    except Exception as exc:  # an unavailable source is audited as SKIPPED, earlier slices stay
        col.append_audit(spark, audit, "table_state_daily", "SKIPPED", 0, str(exc), run_at=run.as_of)
        raise
    col.append_audit(spark, audit, "table_state_daily", "OK", table.read().count(), run_at=run.as_of)
    return table.read().select("snapshot_date", "region", "project_id", "dataset_id", "table_id", "table_type",
                               "total_logical_bytes", "total_physical_bytes", "time_travel_physical_bytes")


def collect_metadata_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Column, partition, dataset and object snapshots, each source isolated."""
    run = Run(spark, folder)
    audit = new_table_dir(spark, "collector_audit")
    results = []
    for name, keys in (("columns_daily", ["snapshot_date", "region"]),
                       ("table_partitions_daily", ["snapshot_date", "region"]),
                       ("dataset_state_daily", ["snapshot_date", "region"]),
                       ("object_state_raw_daily", ["snapshot_date", "region", "kind"])):
        try:
            table = _snapshot_table(run, name, keys)
            rows = latest_snapshot(getattr(run.t, name)).dropDuplicates()
            if name == "dataset_state_daily":
                rows = col.dataset_options_snapshot(rows)
            table.replace(rows, _covered(getattr(run.t, name), keys))
            written = table.read()
            kind = F.col("kind") if name == "object_state_raw_daily" else F.lit(None).cast("string")
            counts = (written.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("target"), "kind", "rows", F.lit("OK").alias("status")))
            results.append(counts)
            col.append_audit(spark, audit, name, "OK", written.count(), run_at=run.as_of)
        except Exception as exc:  # one failing source must not stop the others
            col.append_audit(spark, audit, name, "SKIPPED", 0, str(exc), run_at=run.as_of)
            results.append(spark.createDataFrame([(name, None, 0, "SKIPPED")],
                                                 "target string, kind string, rows bigint, status string"))
    return reduce(DataFrame.unionByName, results)


def collect_dataset_partitions(run: Run, sources: DataFrame, read: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Snapshot of the partitions of all datasets in ``sources``, with what each one added."""
    table = _snapshot_table(run, "table_partitions_daily", ["snapshot_date", "region"])
    return col.snapshot_partitions(sources, read, table, run.as_of.date(), new_table_dir(run.spark, "collector_audit"), run.as_of)


def ingest_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation feed upserted into one row per recommendation."""
    run = Run(spark, folder)
    path = new_table_dir(spark, "recommendations")
    once = col.ingest_recommendations(run.t.recommender_recommendations)
    once.write.mode("overwrite").parquet(path)
    twice = col.ingest_recommendations(run.t.recommender_recommendations, spark.read.parquet(path))
    out = twice.checkpoint(eager=True)
    col.append_audit(spark, new_table_dir(spark, "collector_audit"), "recommendations", "OK", out.count(),
                     run_at=run.as_of)
    return out.select("recommendation_id", "state", "first_seen_at", "last_seen_at", "last_updated_time",
                      "project_id", "additional_details_json")


def hydrate_query_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of the last 90 days with missing previews and their hydrated text;
    the job table version with the previews filled and the per-region report
    are written."""
    run = Run(spark, folder)
    jobs = run.jobs(90)
    hydrated = col.hydrate_previews(jobs).checkpoint(eager=True)
    updated = col.apply_hydration(jobs, hydrated).withColumn("creation_date", F.to_date("creation_time"))
    col.write_partitions(updated, new_table_dir(spark, "jobs_events"), ["creation_date"])
    col.hydration_report(hydrated).write.mode("overwrite").parquet(new_table_dir(spark, "hydration_report"))
    return hydrated


def expire_snapshot_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The dates left in each snapshot table, with their rows, after those past its retention are dropped."""
    run = Run(spark, folder)
    frames = []
    for name in SNAPSHOT_TABLES:
        table = _snapshot_table(run, name, ["snapshot_date"])
        table.replace(getattr(run.t, name))
        table.drop(col.expired(table.slices(), run.as_of.date(), col.RETENTION_DAYS[name]))
        frames.append(table.read().groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("target"), "snapshot_date", "rows"))
    return reduce(DataFrame.unionByName, frames)


def discover_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Pools referenced by jobs that have no reservation snapshot."""
    run = Run(spark, folder)
    return col.discover_pools(run.t.jobs_events, run.t.object_state_raw_daily)


def discover_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects seen per region in 180 days of jobs."""
    return col.discover_projects(Run(spark, folder).raw_jobs(180))


def regions_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry of regions with datasets."""
    return col.regions_registry(Run(spark, folder).t.dataset_state_daily)


def upsert_hr_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Employee dimension keyed case-insensitively on email."""
    run = Run(spark, folder)
    path = new_table_dir(spark, "employee_dim")
    col.upsert_hr_dimension(run.t.employee_hierarchy).write.mode("overwrite").parquet(path)
    again = col.upsert_hr_dimension(run.t.employee_hierarchy, spark.read.parquet(path)).checkpoint(eager=True)
    return again


def backfill_billing_model(spark: SparkSession, folder: str) -> DataFrame:
    """Latest dataset billing models with gaps filled from earlier snapshots;
    only the latest snapshot slice is rewritten (as a new table version)."""
    run = Run(spark, folder)
    ds = run.t.dataset_state_daily
    filled = col.backfill_billing_model(ds).checkpoint(eager=True)
    latest = latest_snapshot(ds).join(filled.select("project_id", "dataset_id", "billing_model"),
                                      ["project_id", "dataset_id"], "left")
    latest = latest.withColumn("storage_billing_model", F.col("billing_model")).drop("billing_model")
    col.write_partitions(latest.select(*ds.columns), new_table_dir(spark, "dataset_state_daily"), ["snapshot_date"])
    return filled


def seed_config_defaults(spark: SparkSession, folder: str) -> DataFrame:
    from slotscope.operators.config import seed_config_defaults as seed
    return seed(Run(spark, folder).t.collector_config)


def table_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of the job history table."""
    return mnt.table_checksum(Run(spark, folder).t.jobs_events)


def rebuild_table_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Copy of the job history rebuilt partitioned by creation day and
    clustered, validated and swapped in; rows per partition day."""
    run = Run(spark, folder)
    table = new_table_dir(spark, "jobs_copy")
    run.t.jobs_events.write.mode("overwrite").parquet(table)
    work, backup = table + TEMP_INFIX + "new", table + TEMP_INFIX + "backup"
    rebuilt = mnt.rebuild_and_swap(spark, table, work, backup, "creation_time", "DAY", ["project_id", "job_id"])
    recent = mnt.postcheck_recent(rebuilt, "creation_time", run.as_of)
    if recent != mnt.postcheck_recent(spark.read.parquet(backup), "creation_time", run.as_of):
        mnt.rollback_swap(spark, table, backup, table + "__failed")
        raise RuntimeError("post-check of the last 7 days failed; previous table restored")
    return rebuilt.groupBy("partition_day").agg(F.count(F.lit(1)).alias("rows"))


def append_delta_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows collected after the rebuild snapshot appended to the rebuilt table;
    a second append with the advanced marker adds nothing."""
    run = Run(spark, folder)
    target = new_table_dir(spark, "jobs_rebuilt")
    src = run.t.jobs_events
    src.where(F.col("collected_at") <= ts_lit(run.as_of)).write.mode("overwrite").parquet(target)
    n, marker = mnt.append_delta(src, target, "collected_at", run.as_of)
    mnt.append_delta(src, target, "collected_at", marker)
    return spark.createDataFrame([(n,)], "appended bigint")


def archive_table(spark: SparkSession, folder: str, table: str | None = None, drop: bool = False) -> DataFrame:
    """A table archived to Parquet and verified: ``table`` of the catalog, or else the folder's table-state snapshots.

    ``drop`` takes a verified ``table`` out of the catalog."""
    run = Run(spark, folder)
    source = spark.table(table) if table else run.t.table_state_daily
    remove = (lambda: spark.sql(f"DROP TABLE {table}")) if table and drop else None
    r = mnt.archive(source, new_table_dir(spark, "archive") + "/table", remove)
    return spark.createDataFrame([tuple(r.values())], "rows_source bigint, rows_archive bigint, checksum_match boolean, dropped boolean")


def consolidate_date_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard families unioned into one table partitioned by suffix date."""
    run = Run(spark, folder)
    fams = detect_date_shards(run.t.table_state_daily).select(
        F.col("target_project").alias("project_id"), F.col("target_dataset").alias("dataset_id"), "family_prefix")
    state = run.t.table_state_daily
    shards = state.withColumn("family_prefix", F.regexp_extract("table_id", mnt.SHARD_SUFFIX, 1)).join(
        fams, ["project_id", "dataset_id", "family_prefix"], "left_semi").drop("family_prefix")
    out, quarantine = new_table_dir(spark, "consolidated"), new_table_dir(spark, "quarantine")
    mnt.consolidate_shards(shards, out, quarantine)
    return (spark.read.parquet(out).groupBy("family_prefix", "shard_date")
            .agg(F.count(F.lit(1)).alias("rows")))


def build_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily job-cost rollup built, then the last week rebuilt incrementally."""
    import datetime as dt
    run = Run(spark, folder)
    path = new_table_dir(spark, "daily_rollup")
    costed = run.costed()
    mnt.write_daily_rollup(costed, path)
    mnt.write_daily_rollup(costed, path, (run.as_of - dt.timedelta(days=7)).date())
    return spark.read.parquet(path).select("day", "project_id", "billing_mode", "jobs", "bytes_billed", "slot_ms",
                                           "est_cost_usd")


def object_settings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every setting of reservations, commitments, views and other objects, with the dates on which each value held."""
    objects = Run(spark, folder).t.object_state_raw_daily
    obj.broken_objects(objects).write.mode("overwrite").parquet(new_table_dir(spark, "broken_objects"))
    return obj.settings_history(objects)
