"""Folder-level jobs for slot profiles, capacity sizing and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import capacity as cap
from slotscope.plans.context import Run

PROFILE_DAYS = 30


def slot_profile_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pool minute-grid slot profile over 30 days."""
    run = Run(spark, folder)
    return cap.slot_profile_minutes(run.t.jobs_timeline, run.as_of, PROFILE_DAYS).select(*cap.PROFILE_COLUMNS)


def slot_profile_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pool slot profile from hourly rollups (fallback when minutes are missing)."""
    run = Run(spark, folder)
    hourly = cap.hourly_rollup(run.t.jobs_timeline)
    return cap.slot_profile_hourly(hourly, run.as_of, PROFILE_DAYS).select(*cap.PROFILE_COLUMNS)


def slot_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Chart buckets of per-pool minute usage."""
    run = Run(spark, folder)
    return cap.slot_timeline(cap.minute_usage(run.t.jobs_timeline, run.as_of, PROFILE_DAYS), run.as_of, PROFILE_DAYS)


def capacity_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended baseline and max slots per pool (reservations without usage get defaults)."""
    run = Run(spark, folder)
    profile = cap.slot_profile_minutes(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    return cap.capacity_sizing(profile, PROFILE_DAYS, extra_pools=cap.reservation_pools(run.rates))


def capacity_price_options(spark: SparkSession, folder: str) -> DataFrame:
    """Commit+autoscale vs pure autoscale priced per pool against on-demand spend."""
    run = Run(spark, folder)
    usage = cap.minute_usage(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    profile = cap.slot_profile_minutes(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    sizing = cap.capacity_sizing(profile, PROFILE_DAYS)
    spend = cap.pool_spend_30d(run.costed(30))
    return cap.capacity_price_options(profile, sizing, usage, spend, run.rates, run.cfg)


def commitment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Commitment slots allocated to reservations."""
    run = Run(spark, folder)
    return cap.commitment_coverage(run.t.object_state_raw_daily, run.rates)


def detect_capacity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """W-01 findings: heavy on-demand projects priced as capacity."""
    run = Run(spark, folder)
    usage = cap.minute_usage(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    profile = cap.slot_profile_minutes(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    return cap.detect_capacity_fit(run.costed(180), usage, profile, run.cfg, run.as_of)


def detect_reservation_rightsizing(spark: SparkSession, folder: str) -> DataFrame:
    """W-03 findings: every reservation diagnosed against its usage."""
    run = Run(spark, folder)
    usage = cap.minute_usage(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    profile = cap.slot_profile_minutes(run.t.jobs_timeline, run.as_of, PROFILE_DAYS)
    coverage = cap.commitment_coverage(run.t.object_state_raw_daily, run.rates)
    spend = cap.pool_spend_30d(run.costed(30))
    return cap.detect_reservation_rightsizing(run.rates, coverage, profile, usage, spend, run.cfg)


def hourly_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Average slots and cost per hour, project and reservation."""
    from pyspark.sql import functions as F
    run = Run(spark, folder)
    h = cap.hourly_rollup(run.t.jobs_timeline).groupBy("hour_ts", "project_id", "reservation_id") \
        .agg(F.sum("total_slot_ms").alias("total_slot_ms"))
    j = h.crossJoin(F.broadcast(run.cfg.select("slot_hour_usd_enterprise")))
    avg = F.col("total_slot_ms") / cap.MS_PER_HOUR
    return j.select("hour_ts", "project_id", "reservation_id",
                    F.date_format("hour_ts", "yyyy-MM-dd HH:00").alias("hour_label"), avg.alias("avg_slots"),
                    (avg * F.col("slot_hour_usd_enterprise")).alias("usd"))


def reservation_fallback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Sizing of every reservation from its 30-day average slot usage, the
    fallback used when a pool has no minute profile."""
    from pyspark.sql import functions as F
    run = Run(spark, folder)
    pools = cap.reservation_pools(run.rates)
    hourly = cap.hourly_pool_usage(cap.hourly_rollup(run.t.jobs_timeline), run.as_of, PROFILE_DAYS)
    used = hourly.groupBy("pool").agg(F.sum("slots").alias("slot_hours_30d"))
    j = pools.join(used, "pool", "left").withColumn(
        "current_max", F.coalesce("autoscale_max_slots", "baseline_slots", F.lit(0)))
    return cap.fallback_sizing(j, PROFILE_DAYS).select("pool", "slot_hours_30d", "current_max", "baseline",
                                                       "max_slots", "source")
