"""Savings detectors: each turns telemetry views into priced findings.

Every detector is a DataFrame function; thresholds are keyword arguments with
the documented default. Outputs carry the detector's own columns; the
``findings`` helper maps them onto the common finding schema for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.columns import GIB, JOB_KEY, MIB, MS_PER_HOUR, TABLE_KEY, TIB, days_before
from slotscope.operators.costing import latest_snapshot
from slotscope.operators.storage import TIME_TYPES

# Tokens in a principal's email that mark automation rather than a person.
AUTOMATION_TOKENS = ["airflow", "dbt", "dataform", "composer", "etl", "svc", "looker"]
# Dataset name tokens that mark staging-like datasets.
STAGING_TOKENS = ["staging", "scratch", "tmp", "temp", "sandbox"]
HUMAN_BYTE_CAP = 53687091200  # 50 GiB per query
SHARD_PATTERN = r"^(.*_)([0-9]{8})$"
RESOURCE_PATTERN = r"projects/([^/\"]+)/datasets/([^/\"]+)/tables/([^/\"\]]+)"


def _json_number(text: str | F.Column, keys: list[str]) -> F.Column:
    """First numeric value of any of ``keys`` at any depth of a JSON text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.nullif(F.regexp_extract(t, rf'(?i)"{k}"\s*:\s*"?(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)', 1),
                                 F.lit("")).cast("double") for k in keys])


def _json_string(text: str | F.Column, keys: list[str]) -> F.Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.nullif(F.regexp_extract(t, rf'(?i)"{k}"\s*:\s*"([^"]*)"', 1), F.lit("")) for k in keys])


def _json_array(text: str | F.Column, keys: list[str]) -> F.Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(*[F.from_json(F.nullif(F.regexp_extract(t, rf'(?i)"{k}"\s*:\s*(\[[^\]]*[^\s\]][^\]]*\])', 1), F.lit("")),
                                    "array<string>") for k in keys])


# --- native partition / cluster recommendations ---------------------------------

def details_json() -> F.Column:
    """The recommendation's details: additional_details_json when it parses to
    a non-empty value, else the whole raw JSON. Keys are then searched at any
    depth of that one document, case-insensitively, first occurrence wins."""
    a = F.col("additional_details_json")
    usable = F.get_json_object(a, "$").isNotNull() & ~F.regexp_replace(a, r"\s", "").isin("{}", "[]", "null")
    return F.when(usable, a).otherwise(F.col("raw_json"))


SLOT_KEYS = ["slotHoursSavedMonthly", "slot_hours_saved_monthly"]
BYTES_KEYS = ["gbSavedMonthly", "est_gb_saved_monthly", "gbSaved"]
PARTITION_KEYS = ["partitionColumn", "partition_column", "partitionField"]
CLUSTER_KEYS = ["clusterColumns", "clustering_columns", "clusterFields"]


def detect_native_partition_cluster(recs: DataFrame, table_costs: DataFrame, cfg: DataFrame) -> DataFrame:
    """Price the platform's own partition/cluster recommendations against the
    target table's real monthly read cost (list price when the table's reads
    are unknown)."""
    r = recs.where((F.col("state") == "ACTIVE")
                   & F.col("recommender").endswith("PartitionClusterRecommender"))
    tgt = F.col("target_resources_json")
    r = r.select(
        "recommendation_id", "subtype", "region",
        F.nullif(F.regexp_extract(tgt, RESOURCE_PATTERN, 1), F.lit("")).alias("target_project"),
        F.nullif(F.regexp_extract(tgt, RESOURCE_PATTERN, 2), F.lit("")).alias("target_dataset"),
        F.nullif(F.regexp_extract(tgt, RESOURCE_PATTERN, 3), F.lit("")).alias("target_table"),
        details_json().alias("_d"),
    ).where(F.col("target_table").isNotNull())

    def find(fn, keys):
        return fn("_d", keys)

    r = r.select("*", find(_json_number, SLOT_KEYS).alias("_slot_h"), find(_json_number, BYTES_KEYS).alias("_gb"),
                 find(_json_string, PARTITION_KEYS).alias("partition_column"),
                 find(_json_array, CLUSTER_KEYS).alias("cluster_columns"))
    tc = table_costs.select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                            F.col("table_id").alias("target_table"), "table_spend_usd", "bytes_monthly",
                            "slot_ms_monthly")
    j = (r.join(tc, ["target_project", "target_dataset", "target_table"], "left")
         .crossJoin(F.broadcast(cfg.select("on_demand_usd_per_tib", "slot_hour_usd_enterprise"))))
    priced = F.coalesce(F.col("table_spend_usd"), F.lit(0.0)) > 0
    reduction = (F.when(F.col("_slot_h").isNotNull() & (F.col("slot_ms_monthly") > 0),
                        F.least(F.lit(1.0), F.col("_slot_h") * MS_PER_HOUR / F.col("slot_ms_monthly")))
                 .when(F.col("_gb").isNotNull() & (F.col("bytes_monthly") > 0),
                       F.least(F.lit(1.0), F.col("_gb") * GIB / F.col("bytes_monthly")))
                 .otherwise(F.lit(0.0)))
    list_price = (F.when(F.col("_slot_h").isNotNull(), F.col("_slot_h") * F.col("slot_hour_usd_enterprise"))
                  .when(F.col("_gb").isNotNull(), F.col("_gb") / 1024 * F.col("on_demand_usd_per_tib"))
                  .otherwise(F.lit(0.0)))
    is_part = F.col("partition_column").isNotNull() | F.upper(F.coalesce("subtype", F.lit(""))).contains("PARTITION")
    return j.select(
        "recommendation_id",
        F.when(is_part, "C3-01").otherwise("C1-01").alias("rule_id"),
        F.when(is_part, 3).otherwise(1).cast("int").alias("apply_class"),
        "target_project", "target_dataset", "target_table", "partition_column", "cluster_columns",
        F.when(priced, reduction * F.col("table_spend_usd")).otherwise(list_price).alias("gross_monthly_savings_usd"),
        priced.alias("verified"), F.lit(0.8).alias("confidence_hint"), "region")


def first_rows(findings: DataFrame, top: int | None, by: str) -> DataFrame:
    """The ``top`` findings with the greatest ``by``; all of them if ``top`` is None."""
    if top is None:
        return findings
    return findings.orderBy(F.col(by).desc(), "target_project", "target_dataset", "target_table").limit(top)


# --- C3-01 custom: unpartitioned scans -------------------------------------------

def detect_unpartitioned_scans(targets: DataFrame, cfg: DataFrame, reduction: float = 0.85,
                               min_monthly_usd: float = 5.0, top: int | None = 200) -> DataFrame:
    """85 % of the monthly read cost of large unpartitioned scanned tables."""
    od = F.coalesce(F.col("est_od_usd_reads"), F.lit(0.0)) / 3
    rv = F.coalesce(F.col("est_resv_usd_reads"), F.lit(0.0)) / 3
    j = targets.crossJoin(F.broadcast(cfg.select("on_demand_usd_per_tib")))
    out = (j.where(od + rv >= min_monthly_usd)
           .select(F.lit("C3-01").alias("rule_id"), F.lit(3).alias("apply_class"),
                   F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                   F.col("table_id").alias("target_table"),
                   F.element_at("time_columns", 1).alias("partition_column"),
                   (F.lit(reduction) * od + F.lit(reduction) * rv).alias("gross_monthly_savings_usd"),
                   (F.col("total_logical_bytes") / TIB * F.col("on_demand_usd_per_tib")).alias("one_time_apply_cost_usd"),
                   F.lit(0.75).alias("confidence_hint"), "region", (od + rv).alias("pool_spend_usd")))
    return first_rows(out, top, "gross_monthly_savings_usd")


# --- C1-02 partition filter guardrail ---------------------------------------------

def job_reads(costed: DataFrame) -> DataFrame:
    """(job, distinct referenced table) pairs with the job's preview."""
    return (costed.select(*JOB_KEY, "query_preview", "user_email",
                          F.explode(F.array_distinct("referenced_tables")).alias("_t"))
            .where(F.col("_t").isNotNull())
            .select(*JOB_KEY, "query_preview", "user_email", F.col("_t.project_id").alias("t_project"),
                    F.col("_t.dataset_id").alias("t_dataset"), F.col("_t.table_id").alias("t_table")))


def detect_partition_filter_guardrail(state: DataFrame, columns: DataFrame, costed_90d: DataFrame) -> DataFrame:
    """Partitioned base tables without a required partition filter: how many
    recent queries would break if the filter were required."""
    tables = (latest_snapshot(state)
              .where((F.col("table_type") == "BASE TABLE")
                     & (F.coalesce(F.lower("require_partition_filter"), F.lit("")) != "true"))
              .select(*TABLE_KEY).distinct())
    part = (latest_snapshot(columns).where(F.col("is_partitioning_column") == "YES")
            .groupBy(*TABLE_KEY).agg(F.min("column_name").alias("partition_column")))
    cands = tables.join(part, TABLE_KEY)
    reads = job_reads(costed_90d)
    j = reads.join(cands.select(F.col("project_id").alias("t_project"), F.col("dataset_id").alias("t_dataset"),
                                F.col("table_id").alias("t_table"), "partition_column"),
                   ["t_project", "t_dataset", "t_table"])
    breaks = (F.col("query_preview").isNotNull()
              & ~F.lower("query_preview").contains(F.lower(F.col("partition_column"))))
    agg = j.groupBy("t_project", "t_dataset", "t_table", "partition_column").agg(
        F.count(F.lit(1)).alias("reading_jobs"), F.count(F.when(breaks, 1)).alias("would_break"))
    return agg.where(F.col("reading_jobs") > 0).select(
        F.col("t_project").alias("target_project"), F.col("t_dataset").alias("target_dataset"),
        F.col("t_table").alias("target_table"), "partition_column", "reading_jobs", "would_break",
        F.lit(0.0).alias("gross_monthly_savings_usd"),
        F.when(F.col("would_break") == 0, 0.95).otherwise(0.5).alias("confidence_hint"))


def would_break_count(jobs_30d: DataFrame, columns: DataFrame) -> DataFrame:
    """Per partitioned table: jobs of the window reading it and how many of
    them lack the partition column (NULL previews count as breaking)."""
    part = (latest_snapshot(columns).where(F.col("is_partitioning_column") == "YES")
            .groupBy(*TABLE_KEY).agg(F.min("column_name").alias("partition_column")))
    reads = job_reads(jobs_30d).select("query_preview", F.col("t_project").alias("project_id"),
                                       F.col("t_dataset").alias("dataset_id"), F.col("t_table").alias("table_id"))
    j = reads.join(part, TABLE_KEY)
    breaks = (F.col("query_preview").isNull()
              | ~F.lower("query_preview").contains(F.lower(F.col("partition_column"))))
    return j.groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("jobs"), F.count(F.when(breaks, 1)).alias("would_break"))


# --- C1-03 staging expiry ---------------------------------------------------------

def detect_staging_expiry(state: DataFrame, rw: DataFrame, cfg: DataFrame, as_of, min_age_days: int = 30,
                          min_bytes: float = GIB) -> DataFrame:
    """Staging-like datasets whose old unexpiring tables hold > 1 GiB active."""
    staging = F.lower("dataset_id").rlike("|".join(STAGING_TOKENS))
    t = (latest_snapshot(state).dropDuplicates()
         .where(staging & F.col("expiration_timestamp").isNull() & (F.col("table_type") == "BASE TABLE")
                & (F.col("table_created") < days_before(as_of, min_age_days)))
         .groupBy(*TABLE_KEY).agg(F.sum(F.coalesce("active_logical_bytes", F.lit(0))).alias("active")))
    reads = rw.select(*TABLE_KEY, "last_read_at")
    j = t.join(reads, TABLE_KEY, "left")
    per = j.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("tables_no_expiry"), F.sum("active").cast("bigint").alias("active_logical_bytes"),
        F.bool_and(F.col("last_read_at").isNull()).alias("unread"))
    per = per.where(F.col("active_logical_bytes") > min_bytes).crossJoin(
        F.broadcast(cfg.select("storage_logical_active_usd_per_gib")))
    return per.select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                      "tables_no_expiry", "active_logical_bytes", "unread",
                      (F.col("active_logical_bytes") / GIB * F.col("storage_logical_active_usd_per_gib"))
                      .alias("gross_monthly_savings_usd"),
                      F.when(F.col("unread"), 0.7).otherwise(0.5).alias("confidence_hint"))


# --- C1-05 storage billing flip ---------------------------------------------------

def detect_storage_billing_flip(gap: DataFrame, datasets: DataFrame, min_saving: float = 25.0) -> DataFrame:
    models = (latest_snapshot(datasets).groupBy("project_id", "dataset_id")
              .agg(F.max("storage_billing_model").alias("storage_billing_model")))
    j = gap.join(models, ["project_id", "dataset_id"], "left")
    keep = (F.col("monthly_saving_usd") > min_saving) & (
        F.coalesce(F.upper("storage_billing_model"), F.lit("")) != "PHYSICAL")
    return j.where(keep).select(F.col("project_id").alias("target_project"),
                                F.col("dataset_id").alias("target_dataset"),
                                F.coalesce("storage_billing_model", F.lit("UNKNOWN")).alias("current_model"),
                                F.col("monthly_saving_usd").alias("gross_monthly_savings_usd"),
                                F.lit(0.85).alias("confidence_hint"), "region")


# --- C3-02 date shards --------------------------------------------------------------

def shard_tables(state_latest: DataFrame) -> DataFrame:
    """Date-shard tables of a snapshot with their family prefix and suffix."""
    return (state_latest.where(F.col("table_id").rlike(SHARD_PATTERN))
            .withColumn("family_prefix", F.regexp_extract("table_id", SHARD_PATTERN, 1))
            .withColumn("suffix", F.regexp_extract("table_id", SHARD_PATTERN, 2)))


def detect_date_shards(state: DataFrame, min_shards: int = 30) -> DataFrame:
    s = shard_tables(latest_snapshot(state).dropDuplicates())
    per_table = s.groupBy("project_id", "dataset_id", "family_prefix", "suffix", "table_id").agg(
        F.sum(F.coalesce("total_logical_bytes", F.lit(0))).alias("b"))
    fam = per_table.groupBy("project_id", "dataset_id", "family_prefix").agg(
        F.count(F.lit(1)).alias("shards"), F.min("suffix").alias("first_suffix"),
        F.max("suffix").alias("last_suffix"), F.sum("b").cast("bigint").alias("total_logical_bytes"))
    return fam.where(F.col("shards") >= min_shards).select(
        F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
        "family_prefix", "shards", "first_suffix", "last_suffix", "total_logical_bytes",
        F.lit(0.6).alias("confidence_hint"))


# --- C3-05 unused tables -----------------------------------------------------------

def detect_unused_tables(state: DataFrame, rw: DataFrame, cfg: DataFrame, as_of, min_bytes: float = 10 * GIB,
                         idle_days: int = 90, top: int | None = 100) -> DataFrame:
    t = (latest_snapshot(state).where((F.col("table_type") == "BASE TABLE")
                                      & (F.col("total_logical_bytes") > min_bytes)
                                      & (F.col("storage_last_modified") < days_before(as_of, idle_days)))
         .groupBy(*TABLE_KEY).agg(F.max("total_logical_bytes").alias("total_logical_bytes"),
                                  F.max("storage_last_modified").alias("storage_last_modified"),
                                  F.max("active_logical_bytes").alias("a"), F.max("long_term_logical_bytes").alias("l")))
    j = (t.join(rw.select(*TABLE_KEY, "scan_jobs"), TABLE_KEY, "left")
         .where(F.coalesce("scan_jobs", F.lit(0)) == 0)
         .crossJoin(F.broadcast(cfg.select("storage_logical_active_usd_per_gib", "storage_logical_lt_usd_per_gib"))))
    gross = (F.col("a") / GIB * F.col("storage_logical_active_usd_per_gib")
             + F.col("l") / GIB * F.col("storage_logical_lt_usd_per_gib"))
    out = j.select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                   F.col("table_id").alias("target_table"), "total_logical_bytes", "storage_last_modified",
                   gross.alias("gross_monthly_savings_usd"), F.lit(0.4).alias("confidence_hint"))
    return first_rows(out, top, "total_logical_bytes")


# --- C1-04 time travel ------------------------------------------------------------

def detect_time_travel_waste(state: DataFrame, datasets: DataFrame, cfg: DataFrame, snapshot_date=None,
                             min_bytes: float = 5 * GIB, share: float = 0.60) -> DataFrame:
    snap = (latest_snapshot(state) if snapshot_date is None
            else state.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")))
    t = (snap.where(F.col("time_travel_physical_bytes") > min_bytes).groupBy(*TABLE_KEY)
         .agg(F.max("time_travel_physical_bytes").alias("time_travel_physical_bytes")))
    models = (latest_snapshot(datasets).groupBy("project_id", "dataset_id")
              .agg(F.upper(F.max("storage_billing_model")).alias("billing_model")))
    j = (t.join(models, ["project_id", "dataset_id"], "left")
         .where(F.coalesce("billing_model", F.lit("")) != "LOGICAL")
         .crossJoin(F.broadcast(cfg.select("storage_physical_active_usd_per_gib"))))
    gross = F.when(F.col("billing_model") == "PHYSICAL",
                   F.round(F.col("time_travel_physical_bytes") / GIB * share
                           * F.col("storage_physical_active_usd_per_gib"), 2)).otherwise(F.lit(0.0))
    return j.select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                    F.col("table_id").alias("target_table"), "time_travel_physical_bytes", "billing_model",
                    gross.alias("gross_monthly_savings_usd"), F.lit(0.85).alias("confidence_hint"))


# --- C1-06 adaptive options ------------------------------------------------------

def detect_adaptive_options(costed_30d: DataFrame, min_slot_ms: int = 5_000_000, min_jobs: int = 10,
                            share: float = 0.08) -> DataFrame:
    heavy = costed_30d.where(F.col("total_slot_ms") > min_slot_ms)
    per = heavy.groupBy("project_id").agg(
        F.countDistinct("job_id").alias("heavy_jobs"),
        F.sum(F.when(F.col("billing_mode") == "RESERVATION", F.coalesce("est_cost_usd", F.lit(0.0)))
              .otherwise(F.lit(0.0))).alias("resv_cost"))
    return per.where(F.col("heavy_jobs") >= min_jobs).select(
        F.col("project_id").alias("target_project"), "heavy_jobs",
        (F.lit(share) * F.col("resv_cost")).alias("gross_monthly_savings_usd"), F.lit(0.80).alias("confidence_hint"))


# --- W-02 human byte cap ------------------------------------------------------------

def is_automation(email: str = "user_email") -> F.Column:
    e = F.lower(F.coalesce(F.col(email), F.lit("")))
    c = e.endswith(".gserviceaccount.com")
    for tok in AUTOMATION_TOKENS:
        c = c | e.contains(tok)
    return c


def detect_human_byte_cap(costed_30d: DataFrame, cfg: DataFrame, cap: int = HUMAN_BYTE_CAP) -> DataFrame:
    human = costed_30d.where(~is_automation())
    over = (F.col("billing_mode") == "ON_DEMAND") & (F.col("total_bytes_billed") > cap)
    per = human.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("human_queries"),
        F.count(F.when(over, 1)).alias("over_cap_queries"),
        F.coalesce(F.sum(F.when(over, F.col("total_bytes_billed") - cap)), F.lit(0)).cast("bigint")
        .alias("excess_bytes"))
    j = per.where(F.col("human_queries") > 0).crossJoin(F.broadcast(cfg.select("on_demand_usd_per_tib")))
    return j.select(F.col("project_id").alias("target_project"), "human_queries", "over_cap_queries",
                    "excess_bytes", (F.col("excess_bytes") / TIB * F.col("on_demand_usd_per_tib"))
                    .alias("gross_monthly_savings_usd"), F.lit(0.92).alias("confidence_hint"))


# --- per-table 1/N cost helpers -----------------------------------------------------

def _split_cost(costed: DataFrame) -> DataFrame:
    """(job, distinct table) rows with the job's cost split 1/N over its tables."""
    t = costed.withColumn("_tables", F.array_distinct(F.filter("referenced_tables", lambda x: x.isNotNull())))
    return (t.where(F.size("_tables") > 0)
            .select(*JOB_KEY, "billing_mode", "est_cost_usd", "total_slot_ms",
                    (F.coalesce("est_cost_usd", F.lit(0.0)) / F.size("_tables")).alias("cost_share"),
                    F.explode("_tables").alias("_t"))
            .select("*", F.col("_t.project_id").alias("target_project"),
                    F.col("_t.dataset_id").alias("target_dataset"),
                    F.col("_t.table_id").alias("target_table")).drop("_t"))


# --- C2-01 MV rollup -----------------------------------------------------------------

def detect_mv_rollup(costed_30d: DataFrame, min_jobs: int = 12, share: float = 0.75,
                     recurring: float = 6.50, top: int | None = 3) -> DataFrame:
    gb = costed_30d.where(F.lower("query_preview").contains("group by"))
    per = _split_cost(gb).groupBy("target_project", "target_dataset", "target_table").agg(
        F.count(F.lit(1)).alias("group_by_jobs"), F.sum("cost_share").alias("cost"))
    return (first_rows(per.where(F.col("group_by_jobs") >= min_jobs), top, "cost")
            .select("target_project", "target_dataset", "target_table", "group_by_jobs",
                    (F.lit(share) * F.col("cost")).alias("gross_monthly_savings_usd"),
                    F.lit(recurring).alias("recurring_monthly_cost_usd"), F.lit(0.86).alias("confidence_hint")))


# --- C1-08 zombie writers ------------------------------------------------------------

WRITE_STATEMENTS = ["INSERT", "MERGE", "CREATE_TABLE_AS_SELECT"]


def detect_zombie_writers(costed_30d: DataFrame, raw_30d: DataFrame, min_writes: int = 5) -> DataFrame:
    """Tables written repeatedly that no other job read: all writer cost saved.

    Readers are first reduced to one row per table holding the least and
    greatest reader job id: a writer counts when the table has no reader or
    its only reader is the writer itself. This is an equi join on the table,
    so a hot table with millions of readers never pairs readers with writers.
    """
    d = F.col("destination_table")
    writers = (costed_30d.where(F.col("statement_type").isin(WRITE_STATEMENTS) & d.getField("table_id").isNotNull())
               .select("job_id", "est_cost_usd",
                       F.coalesce(d.getField("project_id"), F.col("project_id")).alias("target_project"),
                       d.getField("dataset_id").alias("target_dataset"),
                       d.getField("table_id").alias("target_table")))
    readers = (raw_30d.select("job_id", F.explode("referenced_tables").alias("_t")).where(F.col("_t").isNotNull())
               .groupBy(F.col("_t.project_id").alias("target_project"), F.col("_t.dataset_id").alias("target_dataset"),
                        F.col("_t.table_id").alias("target_table"))
               .agg(F.min("job_id").alias("_lo"), F.max("job_id").alias("_hi")))
    joined = writers.join(readers, ["target_project", "target_dataset", "target_table"], "left")
    only_self = (F.col("_lo") == F.col("job_id")) & (F.col("_hi") == F.col("job_id"))
    counting = joined.where(F.col("_lo").isNull() | only_self)
    per = counting.groupBy("target_project", "target_dataset", "target_table").agg(
        F.count(F.lit(1)).alias("write_jobs"), F.sum(F.coalesce("est_cost_usd", F.lit(0.0))).alias("gross"))
    return per.where(F.col("write_jobs") >= min_writes).select(
        "target_project", "target_dataset", "target_table", "write_jobs",
        F.col("gross").alias("gross_monthly_savings_usd"), F.lit(0.85).alias("confidence_hint"))


# --- C1-10 PK/FK -------------------------------------------------------------------

def _tables_at(state: DataFrame, snapshot_date=None) -> DataFrame:
    snap = (latest_snapshot(state) if snapshot_date is None
            else state.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date")))
    return snap


def detect_pk_fk_candidates(costed_30d: DataFrame, state: DataFrame, snapshot_date=None, min_jobs: int = 15,
                            min_slot_hours: float = 2.0, share: float = 0.07, top: int | None = 10) -> DataFrame:
    joins = costed_30d.where(F.lower("query_preview").contains(" join "))
    present = (_tables_at(state, snapshot_date).select(F.col("project_id").alias("target_project"),
                                                       F.col("dataset_id").alias("target_dataset"),
                                                       F.col("table_id").alias("target_table")).distinct())
    s = _split_cost(joins).join(present, ["target_project", "target_dataset", "target_table"], "left_semi")
    per = s.groupBy("target_project", "target_dataset", "target_table").agg(
        F.count(F.lit(1)).alias("join_jobs"),
        (F.sum("total_slot_ms") / MS_PER_HOUR).alias("slot_hours"),
        F.sum(F.when(F.col("billing_mode") == "RESERVATION", F.col("cost_share")).otherwise(F.lit(0.0)))
        .alias("resv_share_usd"))
    return (first_rows(per.where((F.col("join_jobs") >= min_jobs) & (F.col("slot_hours") > min_slot_hours)), top, "resv_share_usd")
            .select("target_project", "target_dataset", "target_table", "join_jobs", "slot_hours",
                    (F.lit(share) * F.col("resv_share_usd")).alias("gross_monthly_savings_usd"),
                    F.lit(0.70).alias("confidence_hint")))


# --- C2-02 search index --------------------------------------------------------------

def detect_search_index(costed_30d: DataFrame, state: DataFrame, snapshot_date=None, min_bytes: float = 5 * GIB,
                        min_jobs: int = 10, share: float = 0.40, recurring: float = 5.0,
                        top: int | None = 5) -> DataFrame:
    p = F.lower("query_preview")
    lookups = costed_30d.where(p.contains("where") & (p.contains("search(") | F.col("query_preview").contains(" = ")))
    big = (_tables_at(state, snapshot_date).where(F.col("total_logical_bytes") > min_bytes)
           .select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                   F.col("table_id").alias("target_table")).distinct())
    s = _split_cost(lookups).join(big, ["target_project", "target_dataset", "target_table"], "left_semi")
    per = s.groupBy("target_project", "target_dataset", "target_table").agg(
        F.count(F.lit(1)).alias("lookup_jobs"), F.sum("cost_share").alias("cost"))
    return (first_rows(per.where(F.col("lookup_jobs") >= min_jobs), top, "cost")
            .select("target_project", "target_dataset", "target_table", "lookup_jobs",
                    (F.lit(share) * F.col("cost")).alias("gross_monthly_savings_usd"),
                    F.lit(recurring).alias("recurring_monthly_cost_usd"), F.lit(0.75).alias("confidence_hint")))


# --- C3-03 partition granularity ------------------------------------------------------

def detect_partition_granularity(partitions: DataFrame, columns: DataFrame, snapshot_date=None,
                                 min_partitions: int = 1000, max_avg_bytes: float = 25 * MIB,
                                 top: int | None = 5) -> DataFrame:
    """Tables with many tiny partitions. Partition rows are aggregated per
    table before the column lookup joins, so columns never multiply counts."""
    parts = _tables_at(partitions, snapshot_date).where(~F.col("dataset_id").contains("billing"))
    distinct_parts = parts.select(*TABLE_KEY, "partition_id", "total_logical_bytes").distinct()
    per = distinct_parts.groupBy(*TABLE_KEY).agg(
        F.countDistinct("partition_id").alias("partitions"),
        F.avg("total_logical_bytes").alias("avg_partition_bytes"))
    per = per.where((F.col("partitions") > min_partitions) & (F.col("avg_partition_bytes") < max_avg_bytes))
    cols = _tables_at(columns, snapshot_date)
    pick = cols.groupBy(*TABLE_KEY).agg(
        F.max(F.when((F.col("is_partitioning_column") == "YES") & (F.col("column_name") != "_PARTITIONTIME"),
                     F.col("column_name"))).alias("_p"),
        F.max(F.when(F.upper("data_type").isin(TIME_TYPES) & ~F.col("column_name").startswith("_"),
                     F.col("column_name"))).alias("_t"))
    j = per.join(pick, TABLE_KEY, "left")
    out = j.select(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                   F.col("table_id").alias("target_table"), "partitions", "avg_partition_bytes",
                   F.coalesce("_p", "_t", F.lit("_PARTITIONTIME")).alias("partition_column"),
                   F.lit(0.70).alias("confidence_hint"))
    return first_rows(out, top, "partitions")


# --- common finding schema ------------------------------------------------------------

FINDING_COLUMNS = ["rule_id", "apply_class", "source", "target_project", "target_dataset", "target_table", "target_region",
                   "gross_monthly_savings_usd", "recurring_monthly_cost_usd", "one_time_apply_cost_usd",
                   "confidence_hint", "observation_days", "pool_key", "pool_spend_usd", "spend_kind",
                   "savings_basis", "evidence"]


def as_findings(df: DataFrame, rule_id: str | F.Column, apply_class: int | F.Column, source: str = "CUSTOM_RULE",
                observation_days: int = 30, spend_kind: str = "compute", savings_basis: str = "MIXED",
                pool_key: F.Column | None = None, evidence_cols: list[str] | None = None) -> DataFrame:
    """Map a detector's output onto the common finding schema; its ``region`` is the target's."""
    def col_or(name, default):
        return F.col(name) if name in df.columns else default

    ev_cols = evidence_cols or [c for c in df.columns if c not in FINDING_COLUMNS
                                and c != "region"]
    evidence = (F.map_from_arrays(F.array(*[F.lit(c) for c in ev_cols]),
                                  F.array(*[F.col(c).cast("string") for c in ev_cols]))
                if ev_cols else F.create_map().cast("map<string,string>"))
    rid = F.lit(rule_id) if isinstance(rule_id, str) else rule_id
    cls = F.lit(apply_class) if isinstance(apply_class, int) else apply_class
    target_default = F.concat_ws(".", col_or("target_project", F.lit(None)), col_or("target_dataset", F.lit(None)),
                                 col_or("target_table", F.lit(None)))
    return df.select(
        rid.cast("string").alias("rule_id"), cls.cast("int").alias("apply_class"), F.lit(source).alias("source"),
        col_or("target_project", F.lit(None)).cast("string").alias("target_project"),
        col_or("target_dataset", F.lit(None)).cast("string").alias("target_dataset"),
        col_or("target_table", F.lit(None)).cast("string").alias("target_table"),
        F.lower(col_or("region", F.lit(None)).cast("string")).alias("target_region"),
        col_or("gross_monthly_savings_usd", F.lit(0.0)).cast("double").alias("gross_monthly_savings_usd"),
        col_or("recurring_monthly_cost_usd", F.lit(0.0)).cast("double").alias("recurring_monthly_cost_usd"),
        col_or("one_time_apply_cost_usd", F.lit(0.0)).cast("double").alias("one_time_apply_cost_usd"),
        col_or("confidence_hint", F.lit(0.5)).cast("double").alias("confidence_hint"),
        F.lit(observation_days).cast("int").alias("observation_days"),
        (pool_key if pool_key is not None else F.concat(F.lit("table:"), target_default)).alias("pool_key"),
        col_or("pool_spend_usd", F.lit(None)).cast("double").alias("pool_spend_usd"),
        F.lit(spend_kind).alias("spend_kind"), F.lit(savings_basis).alias("savings_basis"),
        evidence.alias("evidence"))


def fill_regions(findings: DataFrame, state: DataFrame) -> DataFrame:
    """Findings on a dataset without a region take the dataset's (the least, if its name is used in several)."""
    regions = (latest_snapshot(state).groupBy(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"))
               .agg(F.lower(F.min("region")).alias("_region")))
    return (findings.join(regions, ["target_project", "target_dataset"], "left")
            .withColumn("target_region", F.coalesce("target_region", "_region")).select(*findings.columns))
