"""Reading the telemetry tables.

Each table is one Parquet dataset named after the table inside a folder.
Frames are lazy: Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_TABLES = (
    "settings_changes",
    "jobs_events", "jobs_timeline", "table_state_daily", "columns_daily",
    "table_partitions_daily", "dataset_state_daily", "object_state_raw_daily",
    "recommender_recommendations", "employee_hierarchy", "service_account_owners",
    "collector_config", "change_sets", "ast_findings", "table_state_archive",
)

SNAPSHOT_TABLES = (
    "table_state_daily", "columns_daily", "table_partitions_daily",
    "dataset_state_daily", "object_state_raw_daily",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Telemetry:
    """Lazily loaded telemetry frames of one folder."""

    spark: SparkSession
    folder: str
    _frames: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TELEMETRY_TABLES:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            frames[name] = read_table(self.spark, self.folder, name)
        return frames[name]
