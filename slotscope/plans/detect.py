"""Folder-level jobs for the detectors, the finding union and compilation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.operators import capacity as cap
from slotscope.operators import compile as comp
from slotscope.operators import detectors as det
from slotscope.operators import collect, directory, lifecycle, rewrites, scoring, storage, textmining
from slotscope.operators.collect import ingest_recommendations as ingest_recs
from slotscope.plans.context import Run
from slotscope.session import new_table_dir

# Spark setting naming who answers for changes that go through a code review.
CODE_OWNER_CONF = "slotscope.codeOwner"


def _recs(run: Run) -> DataFrame:
    return ingest_recs(run.t.recommender_recommendations)


def detect_native_partition_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """C1-01 / C3-01 from the platform's own recommendations."""
    run = Run(spark, folder)
    return det.detect_native_partition_cluster(_recs(run), run.table_costs, run.cfg).drop("region")


def _unpartitioned(run: Run, **limit: int | None) -> DataFrame:
    targets = storage.unpartitioned_scan_targets(run.t.table_state_daily, run.t.columns_daily, run.rw, run.cfg)
    return det.detect_unpartitioned_scans(targets, run.cfg, **limit)


def detect_unpartitioned_scans(spark: SparkSession, folder: str) -> DataFrame:
    """C3-01 custom: large unpartitioned scanned tables."""
    return _unpartitioned(Run(spark, folder)).drop("region", "pool_spend_usd")


def detect_partition_filter_guardrail(spark: SparkSession, folder: str) -> DataFrame:
    """C1-02: queries that would break under a required partition filter."""
    run = Run(spark, folder)
    return det.detect_partition_filter_guardrail(run.t.table_state_daily, run.t.columns_daily, run.costed(90))


def would_break_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per partitioned table: 30-day jobs and those lacking the partition column."""
    run = Run(spark, folder)
    return det.would_break_count(run.jobs(30), run.t.columns_daily)


def detect_staging_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """C1-03: staging datasets without table expiry."""
    run = Run(spark, folder)
    return det.detect_staging_expiry(run.t.table_state_daily, run.rw, run.cfg, run.as_of)


def _gap(run: Run) -> DataFrame:
    return storage.storage_billing_gap(run.t.table_state_daily, run.cfg)


def detect_storage_billing_flip(spark: SparkSession, folder: str) -> DataFrame:
    """C1-05: datasets better off on physical storage billing."""
    run = Run(spark, folder)
    return det.detect_storage_billing_flip(_gap(run), run.t.dataset_state_daily).drop("region")


def detect_date_shards(spark: SparkSession, folder: str) -> DataFrame:
    """C3-02: date-sharded table families."""
    return det.detect_date_shards(Run(spark, folder).t.table_state_daily)


def detect_unused_tables(spark: SparkSession, folder: str) -> DataFrame:
    """C3-05: large tables unread and unmodified for 90 days."""
    run = Run(spark, folder)
    return det.detect_unused_tables(run.t.table_state_daily, run.rw, run.cfg, run.as_of)


def detect_time_travel_waste(spark: SparkSession, folder: str) -> DataFrame:
    """C1-04: time-travel bytes on physically billed datasets."""
    run = Run(spark, folder)
    return det.detect_time_travel_waste(run.t.table_state_daily, run.t.dataset_state_daily, run.cfg)


def detect_adaptive_options(spark: SparkSession, folder: str) -> DataFrame:
    """C1-06: projects with many slot-heavy queries."""
    return det.detect_adaptive_options(Run(spark, folder).costed(30))


def detect_human_byte_cap(spark: SparkSession, folder: str) -> DataFrame:
    """W-02: bytes above the per-query cap of human on-demand queries."""
    run = Run(spark, folder)
    return det.detect_human_byte_cap(run.costed(30), run.cfg)


def detect_mv_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """C2-01: tables hit by many GROUP BY queries."""
    return det.detect_mv_rollup(Run(spark, folder).costed(30))


def detect_zombie_writers(spark: SparkSession, folder: str) -> DataFrame:
    """C1-08: tables written but never read by another job."""
    run = Run(spark, folder)
    return det.detect_zombie_writers(run.costed(30), run.raw_jobs(30))


def detect_pk_fk_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """C1-10: tables frequently joined."""
    run = Run(spark, folder)
    return det.detect_pk_fk_candidates(run.costed(30), run.t.table_state_daily)


def detect_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """C2-02: large tables with repeated point lookups."""
    run = Run(spark, folder)
    return det.detect_search_index(run.costed(30), run.t.table_state_daily)


def detect_partition_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """C3-03: tables with many tiny partitions."""
    run = Run(spark, folder)
    return det.detect_partition_granularity(run.t.table_partitions_daily, run.t.columns_daily)


def _antipatterns(run: Run, **limit: int | None) -> DataFrame:
    from slotscope.operators.attribution import expensive_query_families
    top = expensive_query_families(run.families, run.raw_jobs(28), **limit)
    return textmining.detect_sql_antipatterns(top)


def detect_sql_antipatterns(spark: SparkSession, folder: str) -> DataFrame:
    """C4-*: anti-patterns in the text of expensive query families."""
    return _antipatterns(Run(spark, folder))


def suggest_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested rewritten SQL per anti-pattern finding."""
    run = Run(spark, folder)
    return rewrites.suggest_rewrites(_antipatterns(run), run.families)


def ingest_ast_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Findings of an external SQL analyzer, mapped to rules and priced."""
    run = Run(spark, folder)
    return textmining.price_analyzer_findings(run.t.ast_findings, run.families)


def antipattern_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly saving per anti-pattern finding."""
    run = Run(spark, folder)
    out = textmining.antipattern_savings(_antipatterns(run), run.families, run.costed(28))
    return out.select("query_hash", "rule_id", "gross_monthly_savings_usd", "od_part", "resv_part", "pool_key",
                      "tables")


def all_findings(run: Run, as_reported: bool = False) -> DataFrame:
    """Every detector's output on the common finding schema.

    ``as_reported`` keeps to the number of rows that each single detector reports.
    """
    limit = {} if as_reported else {"top": None}
    f = det.as_findings
    storage_pool = F.concat(F.lit("storage:"), F.col("target_project"), F.lit("."), F.col("target_dataset"))
    native = det.detect_native_partition_cluster(_recs(run), run.table_costs, run.cfg)
    usage = run.minute_usage(30)
    profile = run.slot_profile(30)
    coverage = cap.commitment_coverage(run.t.object_state_raw_daily, run.rates)
    spend = cap.pool_spend_30d(run.costed(30))
    aps = textmining.antipattern_savings(_antipatterns(run, **limit), run.families, run.costed(28)).select(
        "*", F.col("billing_project").alias("target_project"), F.lit("queries").alias("target_dataset"),
        F.col("query_hash").alias("target_table"), F.lit(0.55).alias("confidence_hint"))
    parts = [
        f(native, F.col("rule_id"), F.col("apply_class"), source="NATIVE_RECOMMENDER"),
        f(_unpartitioned(run, **limit), "C3-01", 3),
        f(det.detect_partition_filter_guardrail(run.t.table_state_daily, run.t.columns_daily, run.costed(90)),
          "C1-02", 1, observation_days=90),
        f(det.detect_staging_expiry(run.t.table_state_daily, run.rw, run.cfg, run.as_of), "C1-03", 1,
          spend_kind="storage", savings_basis="STORAGE",
          pool_key=storage_pool),
        f(det.detect_storage_billing_flip(_gap(run), run.t.dataset_state_daily), "C1-05", 1, spend_kind="storage",
          savings_basis="STORAGE",
          pool_key=storage_pool),
        f(det.detect_date_shards(run.t.table_state_daily).withColumn("target_table", F.col("family_prefix")),
          "C3-02", 3),
        f(det.detect_unused_tables(run.t.table_state_daily, run.rw, run.cfg, run.as_of, **limit), "C3-05", 3,
          spend_kind="storage", savings_basis="STORAGE", pool_key=storage_pool),
        f(det.detect_time_travel_waste(run.t.table_state_daily, run.t.dataset_state_daily, run.cfg), "C1-04", 1,
          spend_kind="storage", savings_basis="STORAGE", pool_key=storage_pool),
        f(det.detect_adaptive_options(run.costed(30)), "C1-06", 1,
          pool_key=F.concat(F.lit("billing:"), F.col("target_project"))),
        f(det.detect_human_byte_cap(run.costed(30), run.cfg), "W-02", 1, savings_basis="BYTES_ON_DEMAND",
          pool_key=F.concat(F.lit("billing:"), F.col("target_project"))),
        f(det.detect_mv_rollup(run.costed(30), **limit), "C2-01", 2),
        f(det.detect_zombie_writers(run.costed(30), run.raw_jobs(30)), "C1-08", 1),
        f(det.detect_pk_fk_candidates(run.costed(30), run.t.table_state_daily, **limit), "C1-10", 1),
        f(det.detect_search_index(run.costed(30), run.t.table_state_daily, **limit), "C2-02", 2),
        f(det.detect_partition_granularity(run.t.table_partitions_daily, run.t.columns_daily, **limit), "C3-03", 3),
        f(cap.detect_capacity_fit(run.costed(180), usage, profile, run.cfg, run.as_of), "W-01", 3,
          savings_basis="SLOT_EDITIONS", pool_key=F.concat(F.lit("billing:"), F.col("target_project"))),
        f(cap.detect_reservation_rightsizing(run.rates, coverage, profile, usage, spend, run.cfg), "W-03", 3,
          savings_basis="SLOT_EDITIONS", pool_key=F.concat(F.lit("reservation:"), F.col("pool"))),
        f(aps, F.col("rule_id"), 4, pool_key=F.col("pool_key")),
    ]
    return det.fill_regions(reduce(DataFrame.unionByName, parts), run.t.table_state_daily)


def run_all_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every detector's findings in one common schema."""
    return all_findings(Run(spark, folder, shared=True))


def dedupe_against_open(spark: SparkSession, folder: str) -> DataFrame:
    """New findings not already covered by an open change set."""
    run = Run(spark, folder, shared=True)
    open_sets = lifecycle.open_change_sets(run.t.change_sets, run.as_of)
    return comp.dedupe_against_open(all_findings(run, as_reported=True), open_sets).select("rule_id", "target_project",
                                                                         "target_dataset", "target_table")


def scored_findings(run: Run) -> DataFrame:
    f = all_findings(run).withColumns({"gross": F.col("gross_monthly_savings_usd"),
                                       "recurring": F.col("recurring_monthly_cost_usd"),
                                       "one_time": F.col("one_time_apply_cost_usd")})
    return scoring.score_findings(f, run.volatility, lifecycle.rule_accuracy(run.t.change_sets))


def compile_change_sets(spark: SparkSession, folder: str) -> DataFrame:
    """New pending change sets compiled from today's findings."""
    run = Run(spark, folder, shared=True)
    new = comp.compile_change_sets(scored_findings(run), lifecycle.open_rows(run.t.change_sets, run.as_of), run.as_of)
    return _with_owners(run, new)


def _with_owners(run: Run, cards: DataFrame) -> DataFrame:
    """The cards with an accountable owner each."""
    cards = cards.checkpoint()
    owners = directory.accountable_owners(cards, run.jobs(90), run.t.service_account_owners, run.t.table_state_daily,
                                          run.spark.conf.get(CODE_OWNER_CONF, None))
    return cards.drop("owner_principal", "owner_source").join(owners, "change_set_id", "left").select(*cards.columns)


def nightly_recommendation_run(spark: SparkSession, folder: str, target_dataset: str | None = None) -> DataFrame:
    """The change-set store brought up to date with today's findings; writes the next version of the table.

    ``target_dataset`` limits findings and retirements to one dataset and to those tied to none."""
    run = Run(spark, folder, shared=True, stored=True)
    findings = comp.in_dataset(scored_findings(run), target_dataset).checkpoint()
    kept = comp.update_cards(run.t.change_sets, findings, run.as_of, target_dataset).checkpoint()
    added = comp.compile_change_sets(findings, lifecycle.open_rows(kept, run.as_of), run.as_of)
    added = comp.as_store_rows(_with_owners(run, added), run.t.change_sets.schema).withColumn("outcome", F.lit("ADDED"))
    path = new_table_dir(spark, "change_sets")
    kept.unionByName(added).write.mode("overwrite").parquet(path)
    after = spark.read.parquet(path)
    audit = new_table_dir(spark, "collector_audit")
    for outcome, n in after.groupBy("outcome").count().orderBy("outcome").collect():
        collect.append_audit(spark, audit, "nightly_recommendation_run", outcome, n, run_at=run.as_of)
    return after.select("change_set_id", "state", "outcome", "target_region", "net_monthly_value_usd")


def corroborate_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Primary findings merged with the second-engine feed."""
    return comp.corroborate(Run(spark, folder).t.change_sets)
