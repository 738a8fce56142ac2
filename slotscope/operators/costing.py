"""Job pricing: dedupe of collected job versions, reservation rates, costed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.columns import JOB_KEY, MS_PER_HOUR, TIB, in_window

# Columns of a job that downstream jobs read; large JSON blobs stay in the scan.
JOB_COLUMNS = [
    "region", "project_id", "job_id", "user_email", "job_type", "statement_type",
    "state", "cache_hit", "creation_time", "start_time", "end_time", "duration_ms",
    "total_bytes_processed", "total_bytes_billed", "total_slot_ms", "reservation_id",
    "referenced_tables", "destination_table", "query_hash", "query_preview",
    "collected_at",
]

# Scalar columns that settle ties between versions collected at the same instant.
TIE_BREAK_COLUMNS = ["total_slot_ms", "reservation_id", "user_email", "state", "job_type", "query_hash",
                     "cache_hit", "duration_ms", "start_time", "total_bytes_processed"]
# Columns the costed-jobs view itself needs (with the key and tie-break columns).
COSTED_CORE_COLUMNS = ["region", "project_id", "job_id", "user_email", "job_type", "statement_type",
                       "creation_time", "total_bytes_billed", "total_slot_ms", "reservation_id", "query_hash"]

# Parts of a reservation id 'admin:REGION.name': admin, name, region.
RESERVATION_ADMIN_PATTERN = r"^(.+):[^:]+$"
RESERVATION_NAME_PATTERN = r"\.([^.:]+)$"
RESERVATION_REGION_PATTERN = r":([^.:]+)\.[^.:]+$"


def latest_snapshot(df: DataFrame, kind: str | None = None) -> DataFrame:
    """Rows of the greatest ``snapshot_date`` (optionally among one object kind).

    The date is a scalar subquery, so the scan of a date-partitioned table
    reads only the latest partition.
    """
    if kind is not None:
        df = df.where(F.col("kind") == kind)
    latest = df.select(F.max("snapshot_date")).scalar()
    return df.where(F.col("snapshot_date") == latest)


def version_order(prefix: str = "") -> list:
    """Order of collected versions of a job, greatest wins: latest end_time
    (NULL last), then latest collected_at; among versions collected at the
    same instant, the one with billed bytes, then a statement type, then more
    slot-ms, then the greatest remaining scalar columns (NULL smallest)."""
    def c(name: str):
        return F.col(prefix + name)

    keys = [c("end_time").isNotNull(), c("end_time"), c("collected_at"),
            c("total_bytes_billed").isNotNull(), c("total_bytes_billed"),
            c("statement_type").isNotNull(), c("statement_type")]
    keys += [c(name) for name in TIE_BREAK_COLUMNS]
    return [k.alias(f"o{i}") for i, k in enumerate(keys)]


def latest_job_versions(jobs: DataFrame, as_of=None, days: float | None = None,
                        columns: list[str] | None = None) -> DataFrame:
    """One row per job key: the greatest version by ``version_order``;
    remaining ties go to the greatest row.

    A job's creation_time never changes between collected versions, so an
    optional creation window is applied before the dedupe and reaches the scan.
    The dedupe is an aggregate (partial per map task) rather than a window, so
    exact re-collected copies collapse before the shuffle and a key with many
    versions never needs one task to sort all of them.
    """
    cols = columns or JOB_COLUMNS
    if as_of is not None and days is not None:
        jobs = jobs.where(in_window("creation_time", as_of, days))
    # The preview settles remaining ties when it is carried (it is compared
    # first inside the payload, so it is never read only to order versions).
    rest = [c for c in cols if c not in JOB_KEY]
    rest = sorted(rest, key=lambda c: c != "query_preview")
    payload = F.struct(*[F.col(c) for c in rest])
    order = F.struct(*version_order(), payload.alias("p"))
    return (jobs.groupBy(*JOB_KEY).agg(F.max(order).alias("_v"))
            .select(*JOB_KEY, "_v.p.*").select(*cols))


def reservation_rates(objects: DataFrame, cfg: DataFrame) -> DataFrame:
    """One priced row per (admin project, region, reservation name) from the
    latest RESERVATION snapshot; the edition decides the slot-hour rate."""
    raw = F.col("raw_json")
    res = latest_snapshot(objects, "RESERVATION")
    parsed = res.select(
        F.lower(F.coalesce(F.get_json_object(raw, "$.project_id"), F.col("project_id"))).alias("admin_project"),
        F.lower(F.col("region")).alias("region"),
        F.lower(F.get_json_object(raw, "$.reservation_name")).alias("reservation_name"),
        F.coalesce(F.upper(F.get_json_object(raw, "$.edition")), F.lit("ENTERPRISE")).alias("edition"),
        F.expr("try_cast(get_json_object(raw_json, '$.slot_capacity') as bigint)").alias("baseline_slots"),
        F.expr("try_cast(get_json_object(raw_json, '$.autoscale.max_slots') as bigint)").alias("autoscale_max_slots"),
        F.col("region").alias("raw_region"), raw,
    ).where(F.col("reservation_name").isNotNull())
    # Repeats of a key: the least original region, then the least raw JSON.
    best = (parsed.groupBy("admin_project", "region", "reservation_name")
            .agg(F.min(F.struct("raw_region", "raw_json", "edition", "baseline_slots",
                                "autoscale_max_slots")).alias("r")))
    rate = (F.when(F.col("r.edition") == "STANDARD", F.col("slot_hour_usd_standard"))
            .when(F.col("r.edition") == "ENTERPRISE_PLUS", F.col("slot_hour_usd_enterprise_plus"))
            .otherwise(F.col("slot_hour_usd_enterprise")))
    return (best.crossJoin(F.broadcast(cfg.select("slot_hour_usd_standard", "slot_hour_usd_enterprise",
                                                  "slot_hour_usd_enterprise_plus")))
            .select("admin_project", "region", "reservation_name", F.col("r.edition").alias("edition"),
                    F.col("r.baseline_slots").alias("baseline_slots"),
                    F.col("r.autoscale_max_slots").alias("autoscale_max_slots"),
                    rate.alias("slot_hour_usd")))


def parse_reservation_id(col: str = "reservation_id", job_region: str = "region"):
    """(admin, region, name) of an ``admin:REGION.name`` reservation id, lower-cased.

    Admin is the text before the last ':', name the text after the last '.',
    region the text between them (the job's own region when absent).
    """
    rid = F.col(col)
    admin = F.nullif(F.regexp_extract(rid, RESERVATION_ADMIN_PATTERN, 1), F.lit(""))
    name = F.nullif(F.regexp_extract(rid, RESERVATION_NAME_PATTERN, 1), F.lit(""))
    region = F.nullif(F.regexp_extract(rid, RESERVATION_REGION_PATTERN, 1), F.lit(""))
    return (F.lower(admin), F.lower(F.coalesce(region, F.col(job_region))), F.lower(name))


def jobs_costed(jobs: DataFrame, cfg: DataFrame, rates: DataFrame, as_of=None,
                days: float | None = None, columns: list[str] | None = None) -> DataFrame:
    """Costed QUERY jobs (non-SCRIPT, non-NULL statement type), one row per job.

    On-demand jobs pay bytes billed at the per-TiB rate; reservation jobs pay
    slot-hours at their reservation's edition rate, or the enterprise rate when
    the reservation is unknown. The config row is a single row and broadcast.
    """
    return costed_from_versions(latest_job_versions(jobs, as_of, days, columns), cfg, rates)


def costed_from_versions(versions: DataFrame, cfg: DataFrame, rates: DataFrame) -> DataFrame:
    """Price deduplicated job versions (see ``jobs_costed``)."""
    base = versions.where((F.col("job_type") == "QUERY") & F.col("statement_type").isNotNull()
                      & (F.col("statement_type") != "SCRIPT"))
    admin, region, name = parse_reservation_id()
    keyed = base.withColumns({"_admin": admin, "_rregion": region, "_rname": name})
    r = rates.select(F.col("admin_project").alias("_admin"), F.col("region").alias("_rregion"),
                     F.col("reservation_name").alias("_rname"), F.col("edition").alias("_edition"),
                     F.col("slot_hour_usd").alias("_rate"))
    # Rates hold one row per reservation; AQE broadcasts them from their
    # measured size instead of a blind hint.
    joined = keyed.join(r, ["_admin", "_rregion", "_rname"], "left")
    c = F.broadcast(cfg.select("on_demand_usd_per_tib", "slot_hour_usd_enterprise"))
    joined = joined.crossJoin(c)
    on_demand = F.col("reservation_id").isNull()
    rate = F.when(~on_demand, F.coalesce(F.col("_rate"), F.col("slot_hour_usd_enterprise")))
    od_usd = F.col("total_bytes_billed") / F.lit(TIB) * F.col("on_demand_usd_per_tib")
    out = joined.withColumns({
        "billing_mode": F.when(on_demand, F.lit("ON_DEMAND")).otherwise(F.lit("RESERVATION")),
        "slot_rate_usd": rate,
        "slot_rate_source": F.when(on_demand, F.lit(None).cast("string"))
        .when(F.col("_rate").isNotNull(), F.concat(F.lit("RESERVATION_"), F.col("_edition")))
        .otherwise(F.lit("ASSUMED_ENTERPRISE_RATE")),
        "est_on_demand_usd": od_usd,
        "est_reservation_usd": F.when(on_demand, F.lit(0.0))
        .otherwise(F.col("total_slot_ms") / F.lit(MS_PER_HOUR) * rate),
    })
    out = out.withColumn("est_cost_usd", F.when(on_demand, F.col("est_on_demand_usd"))
                         .otherwise(F.col("est_reservation_usd")))
    return out.drop("_admin", "_rregion", "_rname", "_edition", "_rate",
                    "on_demand_usd_per_tib", "slot_hour_usd_enterprise")


def compute_spend_ceiling(costed: DataFrame) -> DataFrame:
    """30-day compute spend per billing project plus a NULL-project total row."""
    od = F.sum(F.when(F.col("billing_mode") == "ON_DEMAND", F.coalesce(F.col("est_cost_usd"), F.lit(0.0)))
               .otherwise(F.lit(0.0)))
    rv = F.sum(F.when(F.col("billing_mode") == "RESERVATION", F.coalesce(F.col("est_cost_usd"), F.lit(0.0)))
               .otherwise(F.lit(0.0)))
    per_project = costed.groupBy("project_id").agg(od.alias("od_usd"), rv.alias("resv_usd"))
    total = per_project.agg(F.lit(None).cast("string").alias("project_id"),
                            F.coalesce(F.sum("od_usd"), F.lit(0.0)).alias("od_usd"),
                            F.coalesce(F.sum("resv_usd"), F.lit(0.0)).alias("resv_usd"))
    both = per_project.unionByName(total)
    return both.withColumn("total_usd", F.col("od_usd") + F.col("resv_usd"))
