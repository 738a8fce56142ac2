"""Storage views on the latest metadata snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.columns import GIB, MIB, TABLE_KEY, TEMP_INFIX
from slotscope.operators.costing import latest_snapshot

TIME_TYPES = ["DATE", "TIMESTAMP", "DATETIME"]


def storage_billing_gap(state: DataFrame, cfg: DataFrame) -> DataFrame:
    """Monthly logical vs physical storage cost per dataset on the latest
    snapshot. Physical billing charges time travel and fail-safe bytes at the
    active physical rate; a NULL component makes every result using it NULL."""
    latest = latest_snapshot(state).dropDuplicates()
    sums = latest.groupBy("region", "project_id", "dataset_id").agg(
        *[F.sum(c).alias(c) for c in
          ("active_logical_bytes", "long_term_logical_bytes", "active_physical_bytes",
           "long_term_physical_bytes", "time_travel_physical_bytes", "fail_safe_physical_bytes")])
    p = F.broadcast(cfg.select("storage_logical_active_usd_per_gib", "storage_logical_lt_usd_per_gib",
                               "storage_physical_active_usd_per_gib", "storage_physical_lt_usd_per_gib"))
    j = sums.crossJoin(p)
    logical = (F.col("active_logical_bytes") / GIB * F.col("storage_logical_active_usd_per_gib")
               + F.col("long_term_logical_bytes") / GIB * F.col("storage_logical_lt_usd_per_gib"))
    physical = ((F.col("active_physical_bytes") + F.col("time_travel_physical_bytes")
                 + F.col("fail_safe_physical_bytes")) / GIB * F.col("storage_physical_active_usd_per_gib")
                + F.col("long_term_physical_bytes") / GIB * F.col("storage_physical_lt_usd_per_gib"))
    phys_bytes = F.col("active_physical_bytes") + F.col("long_term_physical_bytes")
    ratio = F.when(phys_bytes != 0,
                   (F.col("active_logical_bytes") + F.col("long_term_logical_bytes")) / phys_bytes)
    return j.select("region", "project_id", "dataset_id", ratio.alias("compression_ratio"),
                    logical.alias("logical_monthly_usd"), physical.alias("physical_monthly_usd"),
                    (logical - physical).alias("monthly_saving_usd"))


def latest_columns(columns: DataFrame) -> DataFrame:
    return latest_snapshot(columns)


def table_column_facts(columns_latest: DataFrame) -> DataFrame:
    """Per table: partitioning flag/column, sorted time columns, clustering."""
    return columns_latest.groupBy(*TABLE_KEY).agg(
        F.max((F.col("is_partitioning_column") == "YES").cast("int")).alias("_has_part"),
        F.min(F.when(F.col("is_partitioning_column") == "YES", F.col("column_name"))).alias("partition_column"),
        F.array_sort(F.collect_set(F.when(F.upper("data_type").isin(TIME_TYPES), F.col("column_name"))))
        .alias("time_columns"),
        F.max(F.col("clustering_ordinal_position").isNotNull().cast("int")).alias("_clustered"),
        F.transform(F.array_sort(F.collect_set(F.when(F.col("clustering_ordinal_position").isNotNull(),
                                                       F.struct("clustering_ordinal_position", "column_name")))),
                    lambda s: s.getField("column_name")).alias("cluster_columns"),
    ).withColumns({"has_partitioning": F.col("_has_part") == 1, "is_clustered": F.col("_clustered") == 1}) \
        .drop("_has_part", "_clustered")


def unpartitioned_scan_targets(state: DataFrame, columns: DataFrame, rw: DataFrame, cfg: DataFrame,
                               temp_infix: str = TEMP_INFIX) -> DataFrame:
    """Large unpartitioned base tables with a time column that were scanned:
    candidates for partitioning."""
    tables = (latest_snapshot(state)
              .where((F.col("table_type") == "BASE TABLE") & ~F.col("table_id").contains(temp_infix))
              .groupBy("region", *TABLE_KEY).agg(F.max("total_logical_bytes").alias("total_logical_bytes")))
    facts = table_column_facts(latest_snapshot(columns))
    reads = rw.select(*TABLE_KEY, "scan_jobs", "est_cost_usd_reads", "est_od_usd_reads", "est_resv_usd_reads")
    j = (tables.join(facts, TABLE_KEY, "inner").join(reads, TABLE_KEY, "left")
         .crossJoin(F.broadcast(cfg.select("partition_candidate_min_bytes"))))
    keep = ((F.col("total_logical_bytes") >= F.col("partition_candidate_min_bytes"))
            & ~F.col("has_partitioning") & (F.size("time_columns") > 0)
            & (F.coalesce(F.col("scan_jobs"), F.lit(0)) > 0))
    return j.where(keep).select("region", *TABLE_KEY, "total_logical_bytes", "is_clustered", "time_columns",
                                "scan_jobs", "est_cost_usd_reads", "est_od_usd_reads", "est_resv_usd_reads")


def table_inventory(state: DataFrame, columns: DataFrame, datasets: DataFrame) -> DataFrame:
    """Tables of the latest snapshot with sizes in MB, partitioning, clustering
    and the dataset's billing model."""
    tables = (latest_snapshot(state).groupBy(*TABLE_KEY)
              .agg(F.max("total_logical_bytes").alias("lb"), F.max("total_physical_bytes").alias("pb")))
    facts = table_column_facts(latest_snapshot(columns)).select(*TABLE_KEY, "partition_column", "cluster_columns")
    models = (latest_snapshot(datasets).groupBy("project_id", "dataset_id")
              .agg(F.max("storage_billing_model").alias("billing_model")))
    j = tables.join(facts, TABLE_KEY, "left").join(models, ["project_id", "dataset_id"], "left")
    return j.select(*TABLE_KEY, F.round(F.col("lb") / MIB, 2).alias("logical_mb"),
                    F.round(F.col("pb") / MIB, 2).alias("physical_mb"), "partition_column",
                    F.coalesce("cluster_columns", F.array().cast("array<string>")).alias("cluster_columns"),
                    "billing_model")
