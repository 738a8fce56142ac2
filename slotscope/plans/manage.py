"""Folder-level jobs over the change-set store: queues, transitions,
scoring, de-overlap, verification and dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.functions.columns import to_instant
from slotscope.operators import lifecycle, lineage, reporting, scoring, verification
from slotscope.plans.context import Run
from slotscope.plans.views import director_recommendations
from slotscope.session import new_table_dir

# Spark setting listing (comma-separated) the approvers allowed to sign change
# sets; with none configured every approver is reported as unlisted.
ALLOWED_APPROVERS_CONF = "slotscope.allowedApprovers"


def allowed_approvers(spark: SparkSession) -> list[str]:
    raw = spark.conf.get(ALLOWED_APPROVERS_CONF, "") or ""
    return [a.strip() for a in raw.split(",") if a.strip()]


def _write_version(run: Run, df: DataFrame, name: str) -> DataFrame:
    """Write the next change-set table version to a fresh folder and read it back."""
    path = new_table_dir(run.spark, name)
    df.write.mode("overwrite").parquet(path)
    return run.spark.read.parquet(path)


def pending_review(spark: SparkSession, folder: str) -> DataFrame:
    """Change sets awaiting review."""
    run = Run(spark, folder)
    return lifecycle.pending_review(run.t.change_sets, run.as_of).select(
        "change_set_id", "rule_ids", "apply_class", "target_project", "target_dataset", "target_table",
        "net_monthly_value_usd", "expires_at")


def approved_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Approved or scheduled change sets."""
    return lifecycle.approved_ready(Run(spark, folder).t.change_sets)


def receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted vs realized savings of verified-stage change sets."""
    return lifecycle.receipts(Run(spark, folder).t.change_sets)


def open_change_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Change sets that block new cards on the same rule and target."""
    run = Run(spark, folder)
    return lifecycle.open_change_sets(run.t.change_sets, run.as_of)


def expire_stale_change_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Pending sets past expiry moved to EXPIRED; the new table version is written."""
    run = Run(spark, folder)
    nxt = _write_version(run, lifecycle.expire_stale(run.t.change_sets, run.as_of), "change_sets")
    return lifecycle.history_summary(nxt)


def reject_and_snooze(spark: SparkSession, folder: str) -> DataFrame:
    """Pending sets rejected with their reason and snoozed."""
    run = Run(spark, folder)
    cs = run.t.change_sets
    pend = cs.where(F.col("state") == "PENDING_REVIEW").select("change_set_id")
    nxt = _write_version(run, lifecycle.reject_and_snooze(cs, run.as_of), "change_sets")
    return nxt.join(pend, "change_set_id").select(
        "change_set_id", "state", "rejection_reason", "snooze_until",
        F.size("state_history").cast("int").alias("history_entries"))


def apply_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Two-person rule decisions; approved sets move to APPROVED in the next version."""
    run = Run(spark, folder)
    decisions = lifecycle.approval_decisions(run.t.change_sets)
    _write_version(run, lifecycle.apply_approvals(run.t.change_sets, run.as_of), "change_sets")
    return decisions


def retire_money_losing(spark: SparkSession, folder: str) -> DataFrame:
    """Unsigned pending sets below the minimum net value, retired."""
    run = Run(spark, folder)
    retired = lifecycle.money_losing(run.t.change_sets)
    _write_version(run, lifecycle.retire_money_losing(run.t.change_sets, run.as_of), "change_sets")
    return retired


def structural_change_rate_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Open sets on targets with a recent class-3 change."""
    run = Run(spark, folder)
    return lifecycle.structural_change_rate_limit(run.t.change_sets, run.as_of)


def governance_scope(spark: SparkSession, folder: str) -> DataFrame:
    """FinOps vs engineering scope and approver audit per change set."""
    return lifecycle.governance_scope(Run(spark, folder).t.change_sets, allowed_approvers(spark))


def rule_accuracy_update(spark: SparkSession, folder: str) -> DataFrame:
    """Mean realized-over-predicted ratio per rule."""
    return lifecycle.rule_accuracy(Run(spark, folder).t.change_sets)


def lifecycle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change sets by class and state, and by rule and state."""
    return lifecycle.lifecycle_counts(Run(spark, folder).t.change_sets)


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per history entry and approval."""
    return lifecycle.audit_trail(Run(spark, folder).t.change_sets)


def card_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard buckets with the latest matching history note."""
    run = Run(spark, folder)
    return lifecycle.card_buckets(run.t.change_sets, run.as_of)


def review_queue_filter(spark: SparkSession, folder: str, director: str | None = None, **criteria) -> DataFrame:
    """The review queue, by default whole and ranked by net value; see ``lifecycle.review_queue`` for the criteria."""
    run = Run(spark, folder)
    teams = director_recommendations(spark, folder) if director else None
    return lifecycle.review_queue(lifecycle.pending_review(run.t.change_sets, run.as_of), director=director, directors=teams, **criteria)


def score_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Score pending change sets read as findings."""
    run = Run(spark, folder)
    f = scoring.findings_from_change_sets(run.t.change_sets)
    s = scoring.score_findings(f, run.volatility, lifecycle.rule_accuracy(run.t.change_sets))
    return s.select("change_set_id", "net", "d_window", "cv", "confidence", "score")


def summation_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Native claims capped at 68 % of the target's monthly read spend."""
    run = Run(spark, folder)
    return scoring.summation_cap(run.t.change_sets, run.table_costs)


def combine_savings_per_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Claims compounded per spend pool."""
    return scoring.combine_savings_per_pool(scoring.findings_from_change_sets(Run(spark, folder).t.change_sets))


def merge_partition_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Clustering cards folded into partitioning cards of the same table."""
    return scoring.merge_partition_cluster(scoring.findings_from_change_sets(Run(spark, folder).t.change_sets))


def _open_cards(run: Run) -> DataFrame:
    open_ids = lifecycle.open_change_sets(run.t.change_sets, run.as_of).select("change_set_id")
    cards = scoring.findings_from_change_sets(run.t.change_sets.withColumn("state", F.lit("PENDING_REVIEW")))
    return cards.join(open_ids, "change_set_id", "left_semi")


def _totals(run: Run, cards: DataFrame) -> DataFrame:
    from slotscope.operators.costing import compute_spend_ceiling
    ceiling = compute_spend_ceiling(run.costed(30)).where(F.col("project_id").isNull()).select(
        F.col("total_usd").alias("ceiling"))
    return scoring.deoverlap_total(cards, ceiling)


def deoverlap_savings_total(spark: SparkSession, folder: str) -> DataFrame:
    """Headline savings of open cards without double counting."""
    run = Run(spark, folder)
    return _totals(run, _open_cards(run))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline figures."""
    run = Run(spark, folder)
    cards = _open_cards(run)
    scopes = lifecycle.governance_scope(run.t.change_sets, allowed_approvers(spark))
    return reporting.dashboard_kpis(cards, scopes, _totals(run, cards))


def family_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Family metrics of every change set target over the last 14 days."""
    from slotscope.functions.columns import in_window
    run = Run(spark, folder)
    costed = run.costed(verification.VERIFY_WINDOW_DAYS)
    matched = verification.target_jobs(run.t.change_sets, costed.where(
        in_window("creation_time", run.as_of, verification.VERIFY_WINDOW_DAYS)))
    return verification.family_metrics(matched)


def freeze_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Baselines frozen for approved sets without one; stored as a table."""
    run = Run(spark, folder)
    base = verification.freeze_baselines(run.t.change_sets, run.costed(verification.VERIFY_WINDOW_DAYS), run.as_of)
    path = new_table_dir(spark, "baselines")
    base.write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("od_bytes_per_exec", "resv_slot_ms_per_exec")


def _costed_since_applied(run: Run) -> DataFrame:
    """Costed jobs created since the first change was applied; older ones can't be in any window after a change."""
    first = run.t.change_sets.select(F.min("applied_at").cast("string")).first()[0]
    return run.costed(max(0.0, (run.as_of - to_instant(first)).total_seconds() / 86400)) if first else run.costed(0)


def compare_families(spark: SparkSession, folder: str) -> DataFrame:
    """Post-change family metrics compared with frozen baselines."""
    run = Run(spark, folder)
    return verification.compare_families(run.t.change_sets, _costed_since_applied(run))


def verify_change_sets(spark: SparkSession, folder: str) -> DataFrame:
    """VERIFIED / REGRESSED decisions with realized savings; the receipts
    (state, result JSON, realized-over-predicted) go into the next change-set
    version."""
    run = Run(spark, folder)
    decisions = verification.verify_change_sets(run.t.change_sets, _costed_since_applied(run), run.t.table_state_daily,
                                                run.cfg, run.as_of).checkpoint(eager=True)
    _write_version(run, verification.write_receipts(run.t.change_sets, decisions, run.as_of), "change_sets")
    return decisions


def cost_watchdog_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Watchdog alerts over the last 7 days."""
    run = Run(spark, folder)
    return verification.cost_watchdogs(run.t.change_sets, run.costed(7), 7)


def project_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten projects by 30-day query activity."""
    return reporting.project_activity(Run(spark, folder).jobs(30))


def top_active_humans(spark: SparkSession, folder: str) -> DataFrame:
    """The 150 most active human principals."""
    return reporting.top_active_humans(Run(spark, folder).jobs(30))


def recent_jobs_for_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Latest jobs reading the dataset of the costliest pending card."""
    run = Run(spark, folder)
    cs = lifecycle.pending_review(run.t.change_sets, run.as_of).where(
        F.col("target_dataset").isNotNull() & (F.col("target_dataset") != "queries"))
    top = cs.orderBy(F.col("net_monthly_value_usd").desc(), "change_set_id").select(
        "target_project", "target_dataset").first()
    project, dataset = (top[0], top[1]) if top else ("", "")
    return reporting.recent_jobs_for_dataset(run.jobs(), project, dataset)


def reprice_query_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved pending query cards repriced from current family cost; the
    repriced cards are written into the next change-set version."""
    run = Run(spark, folder)
    repriced = scoring.reprice_query_cards(run.t.change_sets, run.families)
    _write_version(run, scoring.apply_reprice(run.t.change_sets, repriced), "change_sets")
    return repriced


def recent_rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest rolled-back change sets with their rollback note."""
    return lifecycle.recent_rollbacks(Run(spark, folder).t.change_sets)


def approval_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Approval summary string per change set, for audit exports."""
    return lifecycle.approval_signatures(Run(spark, folder).t.change_sets)


def pending_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Unapproved pending cards detected again by today's detectors, to be
    re-priced in place rather than duplicated."""
    from slotscope.operators import compile as comp
    from slotscope.plans.detect import all_findings
    run = Run(spark, folder, shared=True)
    f = comp.every_rule_set(all_findings(run).withColumn("net", F.col("gross_monthly_savings_usd")))
    return comp.pending_refreshes(f, run.t.change_sets).select(
        "change_set_id", F.element_at("rule_ids", 1).alias("rule_id"), "target_project", "target_dataset", "target_table",
        "gross_monthly_savings_usd")


def verify_storage_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly storage saving that applied storage cards realized."""
    run = Run(spark, folder)
    return verification.verify_storage_savings(run.t.change_sets, run.t.table_state_archive, run.t.table_state_daily, run.cfg)


def blast_radius(spark: SparkSession, folder: str) -> DataFrame:
    """What each open change set could break; the next table version keeps it with the set."""
    run = Run(spark, folder)
    cs = run.t.change_sets
    found = lineage.blast_radius(cs, run.jobs(180), run.t.object_state_raw_daily).checkpoint()
    as_json = found.select("change_set_id", F.to_json(F.struct(*found.columns[1:])).alias("_found"))
    _write_version(run, cs.join(as_json, "change_set_id", "left").withColumn(
        "blast_radius_json", F.coalesce("_found", "blast_radius_json")).select(*cs.columns), "change_sets")
    return found


def reopen_change_sets(run: Run, requests: DataFrame) -> DataFrame:
    """The change set after each request to return it to review; refused requests are kept with their reason."""
    outcomes = lifecycle.reopen(run.t.change_sets, requests, run.as_of).checkpoint()
    _write_version(run, lifecycle.with_reopened(run.t.change_sets, outcomes), "change_sets")
    _write_version(run, outcomes.where("not accepted").select("change_set_id", "request", "state", "reason"), "refused_requests")
    return outcomes
