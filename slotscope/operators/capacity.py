"""Capacity sizing on slot-usage time series.

Per-minute (or per-hour) usage is aggregated per pool first; profiles are
computed from the busy buckets only. Idle buckets are zeros, so percentiles
over the dense grid follow from the number of idle buckets without ever
materializing the grid: the k-th smallest grid value is 0 while k is within
the idle count, else the (k - idle)-th smallest busy value. A pool has at most
one value per minute of the (clamped, <= 180 day) window, so its sorted busy
values are bounded (<= 259,200 doubles) however many jobs share the pool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.columns import MS_PER_HOUR, MS_PER_MINUTE, ceil50, floor50, pool_of, to_instant, ts_lit

AUTOSCALE_OVERHEAD = 1.25  # autoscale bills whole 50-slot steps; measured slot-hours understate it
HOURS_PER_MONTH = 730.0
MIN_PLAUSIBLE_SLOT_H_PER_TIB = 0.5
DEFAULT_BASELINE, DEFAULT_MAX = 100, 300


def clamp_days(days: int) -> int:
    return max(7, min(180, int(days)))


def _trunc(ts: dt.datetime, unit: str) -> dt.datetime:
    if unit == "minute":
        return ts.replace(second=0, microsecond=0)
    return ts.replace(minute=0, second=0, microsecond=0)


def timeline_rows(timeline: DataFrame, as_of, days: int) -> DataFrame:
    """Query (non-SCRIPT) timeline rows of the window, exact repeats once."""
    d = clamp_days(days)
    a = to_instant(as_of)
    rows = timeline.where((F.col("job_type") == "QUERY")
                          & (F.col("statement_type").isNull() | (F.col("statement_type") != "SCRIPT"))
                          & (F.col("job_creation_time") >= ts_lit(a - dt.timedelta(days=d + 1)))
                          & (F.col("period_start") >= ts_lit(a - dt.timedelta(days=d)))
                          & (F.col("period_start") < ts_lit(a)))
    return rows.dropDuplicates()


def minute_usage(timeline: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Busy minutes per pool: (pool, minute, slots = sum slot-ms / 60000)."""
    rows = timeline_rows(timeline, as_of, days)
    return (rows.groupBy(pool_of("reservation_id", "project_id", "region").alias("pool"),
                         F.date_trunc("minute", "period_start").alias("minute"))
            .agg((F.sum("period_slot_ms") / MS_PER_MINUTE).alias("slots")))


def hourly_rollup(timeline: DataFrame, start=None, end=None) -> DataFrame:
    """Per (region, hour, project, reservation or '(on-demand)'): slot-ms and
    distinct jobs. Exact repeated timeline rows count once."""
    rows = timeline
    if start is not None:
        rows = rows.where(F.col("period_start") >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("period_start") < ts_lit(end))
    rows = rows.dropDuplicates()
    return (rows.groupBy("region", F.date_trunc("hour", "period_start").alias("hour_ts"), "project_id",
                         F.coalesce("reservation_id", F.lit("(on-demand)")).alias("reservation_id"))
            .agg(F.sum("period_slot_ms").alias("total_slot_ms"), F.countDistinct("job_id").alias("jobs")))


def _rank(n: F.Column, pct: int) -> F.Column:
    """1-based nearest rank ceil(pct/100 * n) in exact integer arithmetic."""
    return F.floor((n * pct + 99) / 100).cast("int")


def _busy_pct(vals: F.Column, n: F.Column, pct: int) -> F.Column:
    return F.when(n > 0, F.element_at(vals, F.greatest(_rank(n, pct), F.lit(1))))


def _grid_pct(vals: F.Column, busy: F.Column, total: F.Column, pct: int) -> F.Column:
    k = _rank(total, pct)
    idle = total - busy
    return F.when(total <= 0, F.lit(None).cast("double")).when(k <= idle, F.lit(0.0)) \
        .otherwise(F.element_at(vals, (k - idle).cast("int")))


def _profile(usage: DataFrame, bucket: str, value: str, as_of, days: int, unit: str) -> DataFrame:
    d = clamp_days(days)
    min_d = min(d, 30)
    a = to_instant(as_of)
    lo = ts_lit(_trunc(a - dt.timedelta(days=d), unit))
    mid = ts_lit(_trunc(a - dt.timedelta(days=min_d), unit))
    end = ts_lit(_trunc(a, unit))
    per = usage.groupBy("pool").agg(
        F.min(bucket).alias("first_busy"), F.count(F.lit(1)).alias("busy"), F.max(value).alias("peak"),
        F.sum(value).alias("sum_v"), F.sum(F.ceil(F.col(value) / 50) * 50).alias("sum_steps"),
        F.array_sort(F.collect_list(value)).alias("vals"))
    win_start = F.greatest(lo, F.least(F.col("first_busy"), mid))
    step_s = 60 if unit == "minute" else 3600
    total = ((F.unix_seconds(end) - F.unix_seconds(win_start)) / step_s + 1).cast("long")
    per = per.withColumns({"win_start": win_start, "total": total})
    per_unit = 60 if unit == "hour" else 1
    scale = F.lit(43200.0) / F.greatest(F.col("total") * per_unit, F.lit(min_d * 1440))
    to_hours = 1.0 if unit == "hour" else 1.0 / 60
    return per.select(
        "pool",
        _grid_pct(F.col("vals"), F.col("busy"), F.col("total"), 50).alias("p50_all"),
        _grid_pct(F.col("vals"), F.col("busy"), F.col("total"), 95).alias("p95_all"),
        _busy_pct(F.col("vals"), F.col("busy"), 50).alias("p50_busy"),
        _busy_pct(F.col("vals"), F.col("busy"), 99).alias("p99_busy"),
        F.col("peak").cast("double").alias("peak"),
        (F.col("busy") * per_unit).cast("bigint").alias("busy_minutes"),
        (F.col("total") * per_unit).cast("bigint").alias("total_minutes"),
        (F.col("sum_v") * to_hours * scale).alias("slot_hours"),
        (F.col("sum_steps") * to_hours * scale).alias("autoscale_slot_hours"),
        scale.alias("scale"), "win_start")


PROFILE_COLUMNS = ["pool", "p50_all", "p95_all", "p50_busy", "p99_busy", "peak", "busy_minutes", "total_minutes",
                   "slot_hours", "autoscale_slot_hours"]


def slot_profile_minutes(timeline: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per pool: percentiles over the dense minute grid (idle = 0) and over
    busy minutes, peak, and 30-day normalized slot-hours."""
    return profile_from_usage(minute_usage(timeline, as_of, days), as_of, days)


def profile_from_usage(usage: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The minute profile from busy-minute usage rows (pool, minute, slots)."""
    return _profile(usage, "minute", "slots", as_of, days, "minute")


def hourly_pool_usage(hourly: DataFrame, as_of, days: int = 30) -> DataFrame:
    d = clamp_days(days)
    a = to_instant(as_of)
    pool = F.when(F.col("reservation_id") == "(on-demand)",
                  F.concat(F.lit("on-demand:"), F.col("project_id"), F.lit(":"), F.col("region"))) \
        .otherwise(F.lower("reservation_id"))
    return (hourly.where((F.col("hour_ts") >= ts_lit(a - dt.timedelta(days=d))) & (F.col("hour_ts") < ts_lit(a)))
            .groupBy(pool.alias("pool"), "hour_ts")
            .agg((F.sum("total_slot_ms") / MS_PER_HOUR).alias("slots")))


def slot_profile_hourly(hourly: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The same profile from hourly rollups, for pools without minute data."""
    return _profile(hourly_pool_usage(hourly, as_of, days), "hour_ts", "slots", as_of, days, "hour")


def slot_timeline(usage: DataFrame, as_of, days: int = 30, max_buckets: int = 60) -> DataFrame:
    """At most ~61 dense buckets per pool: peak, lower-median busy slots and
    busy minutes of each bucket."""
    d = clamp_days(days)
    min_d = min(d, 30)
    a = to_instant(as_of)
    lo = ts_lit(_trunc(a - dt.timedelta(days=d), "hour"))
    mid = ts_lit(_trunc(a - dt.timedelta(days=min_d), "hour"))
    end = ts_lit(_trunc(a, "hour"))
    first = usage.groupBy("pool").agg(F.min("minute").alias("first_busy"))
    win = first.select("pool", F.greatest(lo, F.least(F.date_trunc("hour", "first_busy"), mid)).alias("win_start"))
    hours = ((F.unix_seconds(end) - F.unix_seconds(F.col("win_start"))) / 3600).cast("long")
    step = F.greatest(F.ceil(F.greatest(hours, F.lit(24)) / max_buckets), F.lit(1)).cast("long")
    win = win.withColumns({"H": hours, "step_h": step}).withColumn("n_idx", (F.col("H") / F.col("step_h")).cast("long"))
    grid = win.select("pool", "win_start", "step_h",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_idx"))).alias("idx"))
    u = usage.join(win.select("pool", "win_start", "step_h", "n_idx"), "pool")
    u = u.where(F.col("minute") >= F.col("win_start")).withColumn(
        "idx", ((F.unix_seconds("minute") - F.unix_seconds("win_start")) / (F.col("step_h") * 3600))
        .cast("long")).where(F.col("idx") <= F.col("n_idx"))
    b = u.groupBy("pool", "idx").agg(
        F.round(F.max("slots"), 1).alias("demand"),
        F.round(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY slots)"), 1).alias("med_busy"),
        F.count(F.lit(1)).alias("busy_mins"))
    out = grid.join(b, ["pool", "idx"], "left")
    return out.select("pool", F.timestamp_add("HOUR", F.col("idx") * F.col("step_h"), F.col("win_start")).alias("t"),
                      F.coalesce("demand", F.lit(0.0)).alias("demand"),
                      F.coalesce("med_busy", F.lit(0.0)).alias("med_busy"),
                      F.coalesce("busy_mins", F.lit(0)).cast("bigint").alias("busy_mins"))


def reservation_pools(rates: DataFrame) -> DataFrame:
    """Pool key of every reservation: 'admin:region.name' lower-cased."""
    return rates.select(F.concat("admin_project", F.lit(":"), "region", F.lit("."), "reservation_name").alias("pool"),
                        "admin_project", "region", "reservation_name", "edition", "baseline_slots",
                        "autoscale_max_slots", "slot_hour_usd")


def capacity_sizing(profile: DataFrame, days: int = 30, extra_pools: DataFrame | None = None) -> DataFrame:
    """Recommended baseline and autoscale max (multiples of 50) per pool.
    Pools without busy minutes (e.g. reservations with no usage) get defaults."""
    p = profile
    if extra_pools is not None:
        p = extra_pools.select("pool").distinct().join(profile, "pool", "full_outer")
    has = F.coalesce(F.col("busy_minutes"), F.lit(0)) > 0
    base = floor50(F.col("p50_all"))
    mx = F.least(F.greatest(ceil50(F.col("p99_busy")), F.lit(50)), F.greatest(ceil50(2 * F.col("peak")), F.lit(50)))
    mx = F.greatest(mx, base + 50)
    return p.select("pool",
                    F.when(has, base).otherwise(F.lit(DEFAULT_BASELINE)).cast("bigint").alias("baseline"),
                    F.when(has, mx).otherwise(F.lit(DEFAULT_MAX)).cast("bigint").alias("max_slots"),
                    F.when(has, F.lit(f"JOBS_TIMELINE_{clamp_days(days)}D")).otherwise("DEFAULT_NO_TELEMETRY")
                    .alias("source"))


def step_burst_hours(usage: DataFrame, sizing: DataFrame, profile: DataFrame) -> DataFrame:
    """Autoscale slot-hours above the recommended baseline, billed in 50-slot
    steps per busy minute and normalized like the profile."""
    u = usage.join(sizing.select("pool", "baseline"), "pool").join(profile.select("pool", "scale"), "pool")
    above = F.greatest(F.col("slots") - F.col("baseline"), F.lit(0.0))
    return u.groupBy("pool").agg((F.sum(F.ceil(above / 50) * 50) / 60 * F.first("scale")).alias("step_burst_hours"))


def price_options(df: DataFrame, cfg: DataFrame) -> DataFrame:
    """Commit-plus-autoscale vs pure-autoscale monthly cost against on-demand
    cost. Needs columns edition (NULL: ENTERPRISE), baseline, slot_hours (measured
    monthly slot-hours), autoscale_slot_hours, step_burst_hours, on_demand_cost.
    Adds the edition's payg_rate and commit_rate."""
    j = edition_rates(df, cfg)
    commit, payg = F.col("commit_rate"), F.col("payg_rate")
    base_h = F.col("baseline") * HOURS_PER_MONTH
    measured_burst = F.greatest(F.coalesce("slot_hours", F.lit(0.0)) - base_h, F.lit(0.0))
    burst = F.greatest(measured_burst * AUTOSCALE_OVERHEAD, F.coalesce("step_burst_hours", F.lit(0.0)))
    opt1 = F.round(F.round(base_h * commit, 2) + F.round(burst * payg, 2), 2)
    opt2_h = F.greatest(F.coalesce("slot_hours", F.lit(0.0)) * AUTOSCALE_OVERHEAD,
                        F.coalesce("autoscale_slot_hours", F.lit(0.0)))
    opt2 = F.round(opt2_h * payg, 2)
    od = F.coalesce("on_demand_cost", F.lit(0.0))
    s1 = F.round(F.greatest(od - opt1, F.lit(0.0)), 2)
    s2 = F.round(F.greatest(od - opt2, F.lit(0.0)), 2)
    out = j.withColumns({"option1_cost_usd": opt1, "option2_cost_usd": opt2, "option1_savings_usd": s1,
                         "option2_savings_usd": s2})
    rec = F.when(F.col("option1_savings_usd") >= F.col("option2_savings_usd"), 1).otherwise(2)
    return out.withColumns({"recommended_option": rec,
                            "gross_monthly_savings_usd": F.greatest("option1_savings_usd", "option2_savings_usd")})


def commitment_coverage(objects: DataFrame, rates: DataFrame) -> DataFrame:
    """Active commitments of each admin project allocated to its reservations
    pro rata to their baselines (half to even); STANDARD gets none; an admin
    with no commitment rows is taken as fully covered."""
    from slotscope.operators.costing import latest_snapshot
    raw = latest_snapshot(objects, "CAPACITY_COMMITMENT")
    parsed = raw.select(
        F.lower(F.coalesce(F.get_json_object("raw_json", "$.project_id"), F.col("project_id"))).alias("admin_project"),
        F.coalesce(F.upper(F.get_json_object("raw_json", "$.edition")), F.lit("ENTERPRISE")).alias("edition"),
        F.upper(F.get_json_object("raw_json", "$.state")).alias("cstate"),
        F.expr("try_cast(get_json_object(raw_json, '$.slot_count') as bigint)").alias("slot_count"))
    admins_with_rows = parsed.select("admin_project").distinct().withColumn("_has_rows", F.lit(True))
    commits = (parsed.where(F.col("cstate") == "ACTIVE").groupBy("admin_project", "edition")
               .agg(F.sum("slot_count").alias("commit_slots")))
    r = rates.select("admin_project", "region", "reservation_name", "edition", "baseline_slots")
    tot = r.groupBy("admin_project", "edition").agg(F.sum("baseline_slots").alias("edition_baseline"))
    j = (r.join(tot, ["admin_project", "edition"], "left").join(commits, ["admin_project", "edition"], "left")
         .join(admins_with_rows, "admin_project", "left"))
    share = F.bround(F.coalesce("commit_slots", F.lit(0)) * F.col("baseline_slots") / F.col("edition_baseline"), 0)
    covered = (F.when(F.col("_has_rows").isNull(), F.col("baseline_slots"))
               .when(F.col("edition") == "STANDARD", F.lit(0))
               .when(F.coalesce("edition_baseline", F.lit(0)) <= 0, F.lit(0))
               .otherwise(F.least(F.col("baseline_slots"), share)))
    return j.select("admin_project", "region", "reservation_name", "baseline_slots",
                    covered.cast("bigint").alias("covered_slots"),
                    F.when(F.col("_has_rows").isNull(), "UNKNOWN").otherwise("COMMITMENT").alias("source"))


def pool_spend_30d(costed_30d: DataFrame) -> DataFrame:
    """On-demand cost, on-demand-equivalent cost and bytes per pool over 30 days."""
    return (costed_30d.groupBy(pool_of("reservation_id", "project_id", "region").alias("pool"))
            .agg(F.sum(F.when(F.col("billing_mode") == "ON_DEMAND", F.col("est_cost_usd"))).alias("od_cost"),
                 F.sum("est_on_demand_usd").alias("od_equivalent_cost"),
                 F.sum("est_reservation_usd").alias("resv_cost"),
                 F.sum("total_bytes_billed").alias("bytes_billed")))


def capacity_price_options(profile: DataFrame, sizing: DataFrame, usage: DataFrame, spend: DataFrame,
                           rates: DataFrame, cfg: DataFrame) -> DataFrame:
    """Both capacity options priced per pool, at the rates of its reservation's
    edition, against its on-demand(-equivalent) monthly spend, with the better option picked."""
    burst = step_burst_hours(usage, sizing, profile)
    editions = reservation_pools(rates).groupBy("pool").agg(F.max("edition").alias("edition"))
    j = (profile.join(sizing, "pool").join(burst, "pool", "left").join(spend, "pool", "left").join(editions, "pool", "left")
         .withColumn("on_demand_cost", F.coalesce("od_cost", "od_equivalent_cost", F.lit(0.0))))
    return price_options(j, cfg).select("pool", "baseline", "max_slots", "slot_hours", "autoscale_slot_hours",
                                        "step_burst_hours", "on_demand_cost", "option1_cost_usd", "option2_cost_usd",
                                        "option1_savings_usd", "option2_savings_usd", "recommended_option",
                                        "gross_monthly_savings_usd")


def detect_capacity_fit(costed_180d: DataFrame, usage: DataFrame, profile: DataFrame, cfg: DataFrame, as_of,
                        days: int = 180, min_tib_30d: float = 100.0) -> DataFrame:
    """W-01: heavy on-demand (project, region) pools priced as capacity.

    On-demand bytes and slot-ms of up to ``days`` are normalized to 30 days by
    the pool's active span; pools above ``min_tib_30d`` TiB per 30 days are
    sized from their slot profile and both capacity options priced; pools
    where neither option saves are dropped.
    """
    from slotscope.functions.columns import TIB
    od = costed_180d.where(F.col("billing_mode") == "ON_DEMAND")
    per = od.groupBy("project_id", "region").agg(
        F.sum("total_bytes_billed").alias("bytes"), F.sum("total_slot_ms").alias("slot_ms"),
        F.sum("est_cost_usd").alias("cost"), F.min("creation_time").alias("first_seen"))
    span = F.datediff(ts_lit(as_of), F.col("first_seen"))
    active = F.greatest(F.least(span, F.lit(days)), F.lit(min(days, 30)))
    norm = F.lit(30.0) / active
    per = per.withColumns({"tib_30d": F.col("bytes") / TIB * norm, "slot_h_30d": F.col("slot_ms") / MS_PER_HOUR * norm,
                           "on_demand_cost": F.col("cost") * norm,
                           "pool": F.concat(F.lit("on-demand:"), "project_id", F.lit(":"), "region")})
    heavy = per.where(F.col("tib_30d") > min_tib_30d)
    sizing = capacity_sizing(profile)
    burst = step_burst_hours(usage, sizing, profile)
    j = (heavy.join(sizing, "pool", "left").join(profile.select("pool", "autoscale_slot_hours"), "pool", "left")
         .join(burst, "pool", "left")
         .withColumns({"baseline": F.coalesce("baseline", F.lit(DEFAULT_BASELINE)),
                       "max_slots": F.coalesce("max_slots", F.lit(DEFAULT_MAX)), "slot_hours": F.col("slot_h_30d"),
                       "edition": F.lit("ENTERPRISE")}))
    priced = price_options(j, cfg).where(F.col("gross_monthly_savings_usd") > 0)
    plausible = (F.col("slot_h_30d") / F.col("tib_30d")) >= MIN_PLAUSIBLE_SLOT_H_PER_TIB
    return priced.select(F.lit("W-01").alias("rule_id"), F.lit(3).alias("apply_class"),
                         F.col("project_id").alias("target_project"), F.lit(None).cast("string").alias("target_dataset"),
                         F.lit(None).cast("string").alias("target_table"), "region", "pool", "tib_30d", "slot_h_30d",
                         "baseline", "max_slots", "on_demand_cost", "option1_cost_usd", "option2_cost_usd",
                         "recommended_option", "gross_monthly_savings_usd",
                         F.when(plausible, 0.85).otherwise(0.4).alias("confidence_hint"))


def detect_reservation_rightsizing(rates: DataFrame, coverage: DataFrame, profile: DataFrame, usage: DataFrame,
                                   spend: DataFrame, cfg: DataFrame, min_gain: float = 10.0) -> DataFrame:
    """W-03: diagnose every reservation against its usage profile.

    Kinds, first match wins: IDLE (no busy minutes), BETTER_ON_DEMAND (on-demand
    equivalent cheaper than the current configuration), OVER_PROVISIONED
    (recommended baseline below current by a gain >= min_gain), UNDER_PROVISIONED
    (p99 busy above the autoscale max), UNCOVERED_PAYG (baseline not covered by
    commitments), AUTOSCALE_CAP (peak at the autoscale max), else PROPERLY_SIZED.
    STANDARD edition is capped at 1600 slots. Slots that a commitment covers cost its
    rate, all others the edition's pay-as-you-go rate.
    """
    pools = reservation_pools(rates)
    sizing = capacity_sizing(profile, extra_pools=pools)
    burst = step_burst_hours(usage, sizing, profile)
    cov = coverage.select("admin_project", "region", "reservation_name", "covered_slots")
    j = (pools.join(cov, ["admin_project", "region", "reservation_name"], "left")
         .join(profile, "pool", "left").join(sizing, "pool", "left").join(burst, "pool", "left")
         .join(spend, "pool", "left"))
    j = j.withColumns({
        "max_slots": F.when(F.col("edition") == "STANDARD", F.least("max_slots", F.lit(1600))).otherwise(F.col("max_slots")),
        "on_demand_cost": F.coalesce("od_equivalent_cost", F.lit(0.0)),
        "current_baseline": F.coalesce("baseline_slots", F.lit(0)),
        "current_max": F.coalesce("autoscale_max_slots", "baseline_slots", F.lit(0)),
    })
    priced = price_options(j, cfg)
    payg = F.col("payg_rate")
    covered = F.least(F.coalesce("covered_slots", F.lit(0)), F.col("current_baseline"))
    current_cost = F.round(covered * HOURS_PER_MONTH * F.col("commit_rate")
                           + (F.col("current_baseline") - covered) * HOURS_PER_MONTH * payg
                           + F.greatest(F.coalesce("slot_hours", F.lit(0.0))
                                        - F.col("current_baseline") * HOURS_PER_MONTH, F.lit(0.0)) * payg, 2)
    recommended_cost = F.least("option1_cost_usd", "option2_cost_usd")
    gain = F.round(current_cost - recommended_cost, 2)
    busy = F.coalesce("busy_minutes", F.lit(0)) > 0
    kind = (F.when(~busy, "IDLE")
            .when(F.col("on_demand_cost") < F.least(current_cost, recommended_cost) - min_gain, "BETTER_ON_DEMAND")
            .when((F.col("baseline") < F.col("current_baseline")) & (gain >= min_gain), "OVER_PROVISIONED")
            .when(F.col("p99_busy") > F.col("current_max"), "UNDER_PROVISIONED")
            .when(F.coalesce("covered_slots", F.lit(0)) < F.col("current_baseline"), "UNCOVERED_PAYG")
            .when(F.col("peak") >= F.col("current_max"), "AUTOSCALE_CAP")
            .otherwise("PROPERLY_SIZED"))
    out = priced.withColumns({"current_cost_usd": current_cost, "diagnosis_kind": kind})
    gross = (F.when(F.col("diagnosis_kind") == "IDLE", F.col("current_cost_usd"))
             .when(F.col("diagnosis_kind") == "BETTER_ON_DEMAND", F.col("current_cost_usd") - F.col("on_demand_cost"))
             .when(F.col("diagnosis_kind").isin("OVER_PROVISIONED", "UNCOVERED_PAYG"),
                   F.greatest(F.col("current_cost_usd") - recommended_cost, F.lit(0.0)))
             .otherwise(F.lit(0.0)))
    return out.select(F.lit("W-03").alias("rule_id"), F.lit(3).alias("apply_class"),
                      F.col("admin_project").alias("target_project"),
                      F.lit("RESERVATION_CAPACITY").alias("target_dataset"),
                      F.col("reservation_name").alias("target_table"), "region", "pool", "edition",
                      "current_baseline", "current_max", "covered_slots", F.col("baseline").alias("recommended_baseline"),
                      F.col("max_slots").alias("recommended_max"), "current_cost_usd", "option1_cost_usd",
                      "option2_cost_usd", "diagnosis_kind", F.round(gross, 2).alias("gross_monthly_savings_usd"),
                      F.when(busy, 0.85).otherwise(0.7).alias("confidence_hint"))


def fallback_sizing(df: DataFrame, days: int = 30) -> DataFrame:
    """Sizing from the monthly average when a pool has no minute profile.

    Needs ``slot_hours_30d`` (measured slot-hours per 30 days) and
    ``current_max`` (0 when unknown). Average slots = slot-hours / 730;
    baseline = floor50(0.8 x average) when the average is at least 50, else 0;
    max = max(ceil50(max(3 x average, baseline + 50)), 50), limited by the
    current max when one exists. A pool without any usage gets (0, 50).
    """
    avg = F.coalesce(F.col("slot_hours_30d"), F.lit(0.0)) / HOURS_PER_MONTH
    base = F.when(avg >= 50, floor50(avg * 0.8)).otherwise(F.lit(0).cast("bigint"))
    mx = F.greatest(ceil50(F.greatest(avg * 3.0, (base + 50).cast("double"))), F.lit(50).cast("bigint"))
    cur = F.coalesce(F.col("current_max"), F.lit(0))
    mx = F.when(cur > 0, F.least(mx, F.greatest(cur, base + 50))).otherwise(mx)
    idle = F.coalesce(F.col("slot_hours_30d"), F.lit(0.0)) <= 0
    return df.withColumns({
        "baseline": F.when(idle, F.lit(0)).otherwise(base).cast("bigint"),
        "max_slots": F.when(idle, F.lit(50)).otherwise(mx).cast("bigint"),
        "source": F.when(idle, F.lit(f"IDLE_RESERVATION_{clamp_days(days)}D"))
        .otherwise(F.lit(f"JOBS_SUMMARY_{clamp_days(days)}D")),
    })


def edition_rates(editions: DataFrame, cfg: DataFrame) -> DataFrame:
    """Pay-as-you-go and one-year commitment slot-hour rate per edition:
    STANDARD has no commitment discount, ENTERPRISE_PLUS commits at 80 % of
    its pay-as-you-go rate (4 dp), anything else is ENTERPRISE."""
    e = F.upper(F.regexp_replace(F.coalesce(F.col("edition"), F.lit("ENTERPRISE")), r"[- ]", "_"))
    j = editions.crossJoin(F.broadcast(cfg.select("slot_hour_usd_standard", "slot_hour_usd_enterprise",
                                                  "slot_hour_usd_enterprise_plus", "slot_hour_usd_enterprise_1yr")))
    payg = (F.when(e == "STANDARD", F.col("slot_hour_usd_standard"))
            .when(e == "ENTERPRISE_PLUS", F.col("slot_hour_usd_enterprise_plus"))
            .otherwise(F.col("slot_hour_usd_enterprise")))
    commit = (F.when(e == "STANDARD", F.col("slot_hour_usd_standard"))
              .when(e == "ENTERPRISE_PLUS", F.round(F.col("slot_hour_usd_enterprise_plus") * 0.8, 4))
              .otherwise(F.col("slot_hour_usd_enterprise_1yr")))
    return j.select(*editions.columns, payg.alias("payg_rate"), commit.alias("commit_rate"))
