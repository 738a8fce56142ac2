"""Folder-level jobs for the pricing, attribution and storage views.

Each function takes a session and the folder holding the telemetry tables and
returns the job's result DataFrame (lazy; nothing is collected).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import attribution, costing, directory, lineage, storage
from slotscope.operators import config as config_ops
from slotscope.plans.context import Run

COSTED_COLUMNS = ["region", "project_id", "job_id", "user_email", "creation_time", "query_hash", "billing_mode",
                  "slot_rate_usd", "slot_rate_source", "est_on_demand_usd", "est_reservation_usd", "est_cost_usd"]


def config_row(spark: SparkSession, folder: str) -> DataFrame:
    """One row of prices and thresholds with defaults for missing keys."""
    return Run(spark, folder).cfg


def seed_config_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """The config table with absent default keys added."""
    return config_ops.seed_config_defaults(Run(spark, folder).t.collector_config)


def settings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest saved value of every setting that is in force."""
    return config_ops.settings_in_force(Run(spark, folder).t.settings_changes)


def reservation_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Priced reservations of the latest snapshot."""
    return Run(spark, folder).rates


def jobs_costed(spark: SparkSession, folder: str) -> DataFrame:
    """Every query job priced the way it is billed."""
    return Run(spark, folder).costed(columns=costing.COSTED_CORE_COLUMNS).select(*COSTED_COLUMNS)


def compute_spend_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """30-day compute spend per project and in total."""
    return costing.compute_spend_ceiling(Run(spark, folder).costed(30, costing.COSTED_CORE_COLUMNS))


def table_read_write(spark: SparkSession, folder: str) -> DataFrame:
    """90-day read cost attributed to tables, with write activity."""
    return Run(spark, folder).rw.select(*attribution.RW_COLUMNS)


def table_costs_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly read spend per table."""
    return Run(spark, folder).table_costs.drop("slot_ms_monthly")


def table_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly read-cost volatility per table over 12 weeks."""
    return Run(spark, folder).volatility


def query_families(spark: SparkSession, folder: str) -> DataFrame:
    """28-day query family summary with exact percentiles."""
    return Run(spark, folder).families


def query_families_approx(spark: SparkSession, folder: str) -> DataFrame:
    """28-day query family summary with sketch-based percentiles."""
    return attribution.query_families_approx(Run(spark, folder).costed(28))


def expensive_query_families(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 costliest families of 28 days (>= $5)."""
    run = Run(spark, folder)
    return attribution.expensive_query_families(run.families, run.raw_jobs(28))


def storage_billing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Logical vs physical storage cost per dataset."""
    run = Run(spark, folder)
    return storage.storage_billing_gap(run.t.table_state_daily, run.cfg)


def unpartitioned_scan_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Large, scanned, unpartitioned tables with a time column."""
    run = Run(spark, folder)
    return storage.unpartitioned_scan_targets(run.t.table_state_daily, run.t.columns_daily, run.rw, run.cfg)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Latest tables with sizes, partitioning, clustering and billing model."""
    run = Run(spark, folder)
    return storage.table_inventory(run.t.table_state_daily, run.t.columns_daily, run.t.dataset_state_daily)


def principal_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Humans and service accounts resolved to owners and directors."""
    return Run(spark, folder).directory.drop("department")


def unmapped_service_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Service accounts with spend but no usable owner mapping."""
    run = Run(spark, folder)
    return directory.unmapped_service_accounts(run.costed(90), run.directory)


def spend_by_director(spark: SparkSession, folder: str) -> DataFrame:
    """Query spend per director, department and project."""
    run = Run(spark, folder)
    return directory.spend_by_director(run.costed(), run.directory)


def director_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewing director team per pending card."""
    from slotscope.operators import lifecycle
    run = Run(spark, folder)
    pending = lifecycle.pending_review(run.t.change_sets, run.as_of)
    return directory.director_recommendations(pending, run.costed(), run.directory)


def resolve_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Accountable owner per change set target."""
    run = Run(spark, folder)
    return directory.resolve_owners(run.t.change_sets, run.jobs(90), run.t.service_account_owners)


def latest_costed_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """All costed query jobs with every job column (for ad-hoc analysis)."""
    return Run(spark, folder).costed()


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a project's spend leapt above its usual level."""
    run = Run(spark, folder)
    costed = run.costed(attribution.ANOMALY_DAYS + attribution.USUAL_DAYS, costing.COSTED_CORE_COLUMNS)
    return attribution.spend_anomalies(costed, run.as_of)


def dead_table_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Tables written in the last 30 days that never lead to a use, with their cost."""
    run = Run(spark, folder)
    return lineage.dead_table_chains(run.jobs(30), run.costed(30))


def repeated_query_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Query texts run again although no table they read had changed, with the money spent on it."""
    run = Run(spark, folder)
    return lineage.repeated_query_waste(run.costed(30), run.t.jobs_events, run.as_of)
