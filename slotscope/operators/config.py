"""Prices and thresholds from the key/value config table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Default price and threshold per config key (list prices, USD; sizes in bytes).
CONFIG_DEFAULTS = {
    "on_demand_usd_per_tib": 6.25,
    "storage_logical_active_usd_per_gib": 0.02,
    "storage_logical_lt_usd_per_gib": 0.01,
    "storage_physical_active_usd_per_gib": 0.04,
    "storage_physical_lt_usd_per_gib": 0.02,
    "slot_hour_usd_standard": 0.04,
    "slot_hour_usd_enterprise": 0.06,
    "slot_hour_usd_enterprise_plus": 0.10,
    "slot_hour_usd_enterprise_1yr": 0.048,
    "partition_candidate_min_bytes": 107374182400,
    "cluster_candidate_min_bytes": 10737418240,
}

CONFIG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DecimalType(38, 9)),
])


def config_row(config: DataFrame) -> DataFrame:
    """Pivot the config table into exactly one row of double columns.

    A repeated key takes its greatest value; an absent key or NULL value takes
    the default; unknown keys are ignored. The result is a single row and is
    safe to broadcast into any join.
    """
    # One SQL expression per key keeps the plan small to build.
    aggs = [f"coalesce(max(CASE WHEN key = '{k}' THEN CAST(value AS DOUBLE) END), CAST({float(v)!r} AS DOUBLE)) AS {k}"
            for k, v in CONFIG_DEFAULTS.items()]
    return config.selectExpr(*aggs)


def seed_config_defaults(config: DataFrame) -> DataFrame:
    """Existing config rows unchanged plus one row per default key that is absent."""
    spark = config.sparkSession
    defaults = spark.createDataFrame(
        [(k, Decimal(str(v))) for k, v in CONFIG_DEFAULTS.items()], CONFIG_SCHEMA)
    missing = defaults.join(config.select("key"), "key", "left_anti")
    return config.select("key", F.col("value").cast("decimal(38,9)")).unionByName(missing)


def prices_dict(spark: SparkSession, config: DataFrame) -> dict:
    """The one config row as a Python dict (a single-row action)."""
    row = config_row(config).first()
    return row.asDict()


def settings_in_force(changes: DataFrame) -> DataFrame:
    """The latest saved value of each key of an append-only settings log.

    Changes of one instant are ordered by id. Keys whose last change withdrew
    the value, or saved none, are absent."""
    last = F.max_by(F.struct("action", "value_json", "changed_at", "changed_by", "note"), F.struct("changed_at", "change_id"))
    return (changes.groupBy("key").agg(last.alias("last")).select("key", "last.*")
            .where((F.col("action") == "SET") & F.col("value_json").isNotNull()).drop("action"))
