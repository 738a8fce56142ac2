"""Shared inputs of the folder-level jobs: tables, as-of instant, common views.

A ``Run`` reads the telemetry tables of one folder and builds the views most
jobs share (config row, reservation rates, costed jobs, table attribution)
lazily, once per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slotscope.functions.columns import in_window, to_instant
from slotscope.operators import attribution, config, costing, directory
from slotscope.session import new_table_dir, prepare
from slotscope.sources.tables import Telemetry

# Spark setting naming the evaluation instant of a run ("as of"); every window
# is [as_of - N days, as_of). Without it the jobs use DEFAULT_AS_OF, the instant
# the bundled sample telemetry was collected for.
AS_OF_CONF = "slotscope.asOf"
DEFAULT_AS_OF = "2026-07-01T00:00:00+00:00"
# Longest look-back of the detectors; a shared run deduplicates this window once.
SHARED_WINDOW_DAYS = 180


class Run:
    def __init__(self, spark: SparkSession, folder: str, as_of=None, shared: bool = False, stored: bool = False):
        """``shared=True`` derives every job window from one deduplicated
        180-day view for jobs that read jobs many times (all detectors,
        compile, dashboards): the branches then carry an identical sub-plan,
        and AQE runs its scan and dedupe shuffle once and reuses the exchange.
        Nothing is cached, so a long-lived session does not accumulate state.

        ``stored=True`` is for runs of several steps with many readers of the
        same views: each such view is written once as a table of the run, and its
        readers scan only their columns of it."""
        prepare(spark)
        self.spark = spark
        self.folder = folder
        self.t = Telemetry(spark, folder)
        self.as_of = to_instant(as_of or spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF)
        self.shared = shared
        self.stored = stored
        self._versions: dict = {}

    @cached_property
    def _all_jobs(self) -> DataFrame:
        """Deduplicated jobs of the longest window the shared jobs read; the
        window reaches the scan, so older partitions are never read."""
        return self._keep(costing.latest_job_versions(self.t.jobs_events, self.as_of, SHARED_WINDOW_DAYS), "latest_jobs")

    @cached_property
    def _all_costed(self) -> DataFrame:
        return costing.costed_from_versions(self._all_jobs, self.cfg, self.rates)

    def _window(self, df: DataFrame, days: float | None) -> DataFrame:
        return df if days is None else df.where(in_window("creation_time", self.as_of, days))

    @cached_property
    def cfg(self) -> DataFrame:
        return config.config_row(self.t.collector_config)

    @cached_property
    def rates(self) -> DataFrame:
        return costing.reservation_rates(self.t.object_state_raw_daily, self.cfg)

    def costed(self, days: float | None = None, columns: list[str] | None = None) -> DataFrame:
        """Costed query jobs created in the last ``days`` (all when None);
        ``columns`` narrows the job columns carried through the dedupe."""
        if self.shared and days is not None and days <= SHARED_WINDOW_DAYS:
            return self._window(self._all_costed, days)
        return costing.costed_from_versions(self.jobs(days, columns), self.cfg, self.rates)

    def jobs(self, days: float | None = None, columns: list[str] | None = None) -> DataFrame:
        """Deduplicated jobs (all types) created in the last ``days``. The same
        frame is returned for the same window, so views built on it share one
        scan and one dedupe shuffle."""
        if self.shared and days is not None and days <= SHARED_WINDOW_DAYS:
            return self._window(self._all_jobs, days)
        key = (days, tuple(columns or ()))
        if key not in self._versions:
            self._versions[key] = costing.latest_job_versions(
                self.t.jobs_events, self.as_of if days is not None else None, days, columns)
        return self._versions[key]

    def raw_jobs(self, days: float) -> DataFrame:
        return self.t.jobs_events.where(in_window("creation_time", self.as_of, days))

    @cached_property
    def sizes(self) -> DataFrame:
        return attribution.latest_table_sizes(self.t.table_state_daily)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """A view several parts of a run read: one DataFrame object, so every
        reader carries the same sub-plan and its exchanges are reused, unless a
        reader's filters reach the scan. A stored run has no sub-plan to repeat."""
        if not self.stored:
            return df
        path = new_table_dir(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @cached_property
    def rw(self) -> DataFrame:
        return self._keep(attribution.table_read_write(self.costed(90), self.jobs(90), self.sizes), "table_read_write")

    @cached_property
    def table_costs(self) -> DataFrame:
        return attribution.table_costs_monthly(self.rw)

    @cached_property
    def families(self) -> DataFrame:
        return self._keep(attribution.query_families(self.costed(28)), "query_families")

    def minute_usage(self, days: int = 30) -> DataFrame:
        from slotscope.operators import capacity
        if self.shared and days == 30:
            return self._usage30
        return capacity.minute_usage(self.t.jobs_timeline, self.as_of, days)

    @cached_property
    def _usage30(self) -> DataFrame:
        from slotscope.operators import capacity
        return self._keep(capacity.minute_usage(self.t.jobs_timeline, self.as_of, 30), "minute_usage")

    def slot_profile(self, days: int = 30) -> DataFrame:
        from slotscope.operators import capacity
        return capacity.profile_from_usage(self.minute_usage(days), self.as_of, days)

    @cached_property
    def directory(self) -> DataFrame:
        return directory.principal_directory(self.t.employee_hierarchy, self.t.service_account_owners)

    @cached_property
    def volatility(self) -> DataFrame:
        return attribution.table_volatility(attribution.job_table_shares(self.costed(84), self.sizes))
