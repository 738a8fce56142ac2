"""Compiling findings into change sets: suppression, dedupe, merge, insert."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscope.functions.columns import OPS_DATASET, TARGET_KEY, ts_lit
from slotscope.operators.lifecycle import losing, unsigned, with_entry

EXPIRY_DAYS = 45
PLACE_KEY = [*TARGET_KEY, "target_region"]
# How a change is carried out, by apply class.
EXECUTION_ROUTES = {1: "PR_HANDOFF", 2: "RUNBOOK", 3: "AUTO", 4: "PR_HANDOFF"}
MONEY = {"gross_monthly_savings_usd": "gross_monthly_savings_usd", "recurring_monthly_cost_usd": "recurring_monthly_cost_usd",
         "one_time_apply_cost_usd": "one_time_apply_cost_usd", "net_monthly_value_usd": "net", "score": "score"}


def _null_safe_target(left: str, right: str, region: bool = False) -> F.Column:
    """Equal targets, NULL parts being equal. Cards without a region stand for every region."""
    cond = F.lit(True)
    for c in TARGET_KEY:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    if region:
        theirs = F.lower(f"{right}target_region")
        cond = cond & (theirs.isNull() | F.lower(f"{left}target_region").eqNullSafe(theirs))
    return cond


def uncovered(findings: DataFrame, open_sets: DataFrame, ops_dataset: str = OPS_DATASET) -> DataFrame:
    """Drop findings an open change set already covers (same rule among its
    rule_ids and same target, NULL parts equal), class 1/2 findings on a target
    with an open class-3 set, and findings on the engine's own dataset. Regions
    are told apart if both sides have them."""
    f = findings.where(F.coalesce(F.col("target_dataset") != ops_dataset, F.lit(True)))
    region = "target_region" in findings.columns and "target_region" in open_sets.columns
    key = PLACE_KEY if region else TARGET_KEY
    same_rule = open_sets.select(F.explode("rule_ids").alias("o_rule"), *[F.col(c).alias("o_" + c) for c in key]).distinct()
    structural = open_sets.where(F.col("apply_class") == 3).select(*[F.col(c).alias("s_" + c) for c in key]).distinct()
    kept = f.join(same_rule, (F.col("rule_id") == F.col("o_rule")) & _null_safe_target("", "o_", region), "left_anti")
    return kept.join(structural, F.col("apply_class").isin(1, 2) & _null_safe_target("", "s_", region), "left_anti")


def dedupe_against_open(findings: DataFrame, open_sets: DataFrame) -> DataFrame:
    """One (rule, class, target) row per uncovered finding."""
    return uncovered(findings.select("rule_id", "apply_class", *TARGET_KEY)
                     .dropDuplicates(["rule_id", *TARGET_KEY]), open_sets)


def fold_clustering(findings: DataFrame) -> DataFrame:
    """Fold the clustering finding of a table into its partitioning finding.

    The card left carries both rules. Clustering saves its share of what
    partitioning leaves of the pool's spend; without a spend, savings add up."""
    target = Window.partitionBy(*PLACE_KEY)
    gross, spend = F.coalesce("gross_monthly_savings_usd", F.lit(0.0)), F.col("pool_spend_usd")
    is_part, is_cluster = F.col("rule_id") == "C3-01", F.col("rule_id") == "C1-01"
    other = F.max(F.when(is_cluster, gross)).over(target)
    left = F.when(spend > 0, F.greatest(F.lit(0.0), 1 - gross / spend)).otherwise(F.lit(1.0))
    added = F.when(is_part & F.col("_clustering").isNotNull(), F.col("_clustering") * left).otherwise(F.lit(0.0))
    return (findings.withColumns({"_clustering": other, "_folds": F.max(is_part).over(target)})
            .where(~(is_cluster & F.col("_folds"))).withColumn("_added", added)
            .withColumns({"rule_ids": F.when(is_part & F.col("_clustering").isNotNull(), F.array("rule_id", F.lit("C1-01")))
                          .otherwise(F.array("rule_id")),
                          "gross_monthly_savings_usd": F.col("gross_monthly_savings_usd") + F.col("_added"),
                          "net": F.col("net") + F.col("_added")})
            .drop("_clustering", "_folds", "_added"))


def corroborate(cs: DataFrame, second_source: str = "ANTIPATTERN_AST", floor: float = 0.85) -> DataFrame:
    """Merge a second-engine feed into the primary findings on (first rule,
    target table): agreeing keys become DUAL_ENGINE with confidence raised to
    at least ``floor``; keys only in the second feed are appended."""
    keyed = cs.select(F.element_at("rule_ids", 1).alias("rule_id"), "target_table", "change_set_id", "source",
                      F.col("confidence").cast("double").alias("confidence_hint"))
    is_second = F.coalesce(F.col("source") == second_source, F.lit(False))

    def first_per_key(df):
        return (df.groupBy("rule_id", "target_table")
                .agg(F.min(F.struct("change_set_id", "source", "confidence_hint")).alias("r"))
                .select("rule_id", "target_table", "r.*"))

    cols = ("change_set_id", "source", "confidence_hint")
    p = first_per_key(keyed.where(~is_second)).select(
        F.col("rule_id").alias("p_rule"), F.col("target_table").alias("p_table"), *[F.col(c).alias("p_" + c) for c in cols])
    s = first_per_key(keyed.where(is_second)).select(
        F.col("rule_id").alias("s_rule"), F.col("target_table").alias("s_table"), *[F.col(c).alias("s_" + c) for c in cols])
    j = p.join(s, F.col("p_rule").eqNullSafe(F.col("s_rule")) & F.col("p_table").eqNullSafe(F.col("s_table")),
               "full_outer")
    in_p = F.col("p_change_set_id").isNotNull()
    in_s = F.col("s_change_set_id").isNotNull()
    return j.select(
        F.when(in_p, F.col("p_rule")).otherwise(F.col("s_rule")).alias("rule_id"),
        F.when(in_p, F.col("p_table")).otherwise(F.col("s_table")).alias("target_table"),
        F.when(in_p, F.col("p_change_set_id")).otherwise(F.col("s_change_set_id")).alias("change_set_id"),
        F.when(in_p & in_s, F.lit("DUAL_ENGINE")).when(in_p, F.col("p_source")).otherwise(F.col("s_source"))
        .alias("source"),
        F.when(in_p & in_s, F.greatest(F.col("p_confidence_hint"), F.lit(floor)))
        .when(in_p, F.col("p_confidence_hint")).otherwise(F.col("s_confidence_hint")).alias("confidence_hint"))


def diagnosis() -> F.Column:
    return F.try_element_at("evidence", F.lit("diagnosis_kind"))


def split_money_losing(scored: DataFrame, min_net: float = 0.0) -> DataFrame:
    """Findings worth at least ``min_net`` per month, and deliberate no-ops: reservations found properly sized."""
    return scored.where((F.col("net") >= min_net) | F.coalesce(diagnosis() == "PROPERLY_SIZED", F.lit(False)))


def in_dataset(findings: DataFrame, dataset: str | None) -> DataFrame:
    """Findings on this dataset or tied to none; all if it is None."""
    return findings if dataset is None else findings.where(F.col("target_dataset").isNull() | (F.col("target_dataset") == dataset))


def best_of_each(findings: DataFrame) -> DataFrame:
    """One finding per rule, target and region: several sources may find the same. The greatest saving stays, ties by source."""
    best = F.max_by(F.struct("*"), F.struct("gross_monthly_savings_usd", "net", "source"))
    return findings.groupBy("rule_id", *PLACE_KEY).agg(best.alias("best")).select("best.*")


def insert_change_sets(scored: DataFrame, as_of, actor: str = "rules-engine") -> DataFrame:
    """New PENDING_REVIEW change sets with a first history entry and an
    expiry 45 days after as_of. Ids are a deterministic hash of rule, target, region
    and as_of, so re-running a compile yields the same ids."""
    now = ts_lit(as_of)
    part = lambda c: F.coalesce(c, F.lit("\u0000"))
    cs_id = F.concat(F.lit("cs-"), F.substring(F.sha2(F.concat_ws("|", "rule_id", *[part(c) for c in PLACE_KEY],
                                                                  now.cast("string")), 256), 1, 16))
    entry = F.struct(F.lit("PENDING_REVIEW").alias("state"), now.alias("at"), F.lit(actor).alias("actor"),
                     F.lit("created").alias("note"))
    route = F.lit(None).cast("string")
    for apply_class, name in EXECUTION_ROUTES.items():
        route = F.when(F.col("apply_class") == apply_class, name).otherwise(route)
    no_op = F.coalesce(diagnosis() == "PROPERLY_SIZED", F.lit(False))
    target = F.concat_ws(".", *TARGET_KEY)
    money = lambda c: F.col(c).cast("decimal(38,9)")
    return scored.select(
        cs_id.alias("change_set_id"), now.alias("created_at"), "rule_ids",
        F.col("apply_class").cast("bigint").alias("apply_class"), "source", *PLACE_KEY,
        F.concat(F.array_join("rule_ids", " + "), F.lit(" on "), target, F.lit(": saves about $"),
                 F.format_number(F.coalesce("net", F.lit(0.0)), 2), F.lit(" a month")).alias("finding_summary"),
        F.col("observation_days").cast("bigint").alias("observation_days"),
        F.to_json(F.struct(F.array_join(F.transform("rule_ids", F.lower), "+").alias("action"), no_op.alias("no_op"))).alias("proposed_change_json"),
        route.alias("execution_route"), F.lit(None).cast("string").alias("owner_principal"), F.lit(None).cast("string").alias("owner_source"),
        *[money(c).alias(name) for name, c in MONEY.items()], money("confidence").alias("confidence"), "savings_basis",
        F.to_json(F.struct(F.struct("pool_key", "pool_spend_usd", "spend_kind", F.array(target).alias("tables")).alias("savings_math"),
                           diagnosis().alias("diagnosis_kind"), F.col("evidence").alias("detail"))).alias("evidence_json"),
        F.array().cast("array<string>").alias("risk_notes"),
        F.lit("PENDING_REVIEW").alias("state"), F.array(entry).alias("state_history"),
        F.array().cast("array<struct<principal:string,at:timestamp,role:string>>").alias("approvals"),
        F.timestamp_add("DAY", F.lit(EXPIRY_DAYS), now).alias("expires_at"))


def compile_change_sets(scored: DataFrame, open_sets: DataFrame, as_of,
                        min_net: float = 0.0) -> DataFrame:
    """End-to-end compile: keep findings worth proposing, drop internal ones,
    dedupe against open sets, fold clustering into partitioning cards of the
    same table, and emit new pending change sets, one per rule, target and region."""
    new = uncovered(split_money_losing(scored, min_net), open_sets)
    return insert_change_sets(fold_clustering(best_of_each(new)), as_of)


def as_store_rows(cards: DataFrame, schema: T.StructType) -> DataFrame:
    """The cards with all columns of the change-set table; those not known yet are NULL."""
    return cards.select(*[(F.col(f.name) if f.name in cards.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


# Sources whose findings are not reproducible run to run (external engines).
NON_DETERMINISTIC_SOURCES = ["ANTIPATTERN_AST"]


def every_rule_set(findings: DataFrame) -> DataFrame:
    """Findings with ``rule_ids``, as found and, where clustering folds into partitioning, also folded."""
    one = best_of_each(findings)
    return one.withColumn("rule_ids", F.array("rule_id")).unionByName(fold_clustering(one).where(F.size("rule_ids") > 1))


def pending_refreshes(findings: DataFrame, cs: DataFrame) -> DataFrame:
    """Per unapproved pending card whose whole rule set and target were found again, its id and the finding.

    A card without a region takes the finding of the greatest saving in any."""
    rules = lambda c: F.array_sort(F.array_distinct(c))
    cards = (cs.where((F.col("state") == "PENDING_REVIEW") & unsigned())
             .select("change_set_id", rules("rule_ids").alias("c_rules"), *[F.col(c).alias("c_" + c) for c in PLACE_KEY]))
    j = findings.join(cards, (rules(findings["rule_ids"]) == F.col("c_rules")) & _null_safe_target("", "c_", region=True))
    best = F.max_by(F.struct(*findings.columns), F.struct("gross_monthly_savings_usd", "net", "target_region"))
    return j.groupBy("change_set_id").agg(best.alias("best")).select("change_set_id", "best.*")


def update_cards(cs: DataFrame, findings: DataFrame, as_of, target_dataset: str | None = None, min_net: float = 0.0,
                 actor: str = "rules-engine") -> DataFrame:
    """The change-set table after expiry, re-pricing and retirement, with the ``outcome`` of each set.

    Pending sets past their expiry are EXPIRED. Unapproved ones found again take the finding's money
    (REPRICED); unsigned ones that lose money are RETIRED, also if only their new price shows it. All others
    are UNCHANGED. A changed set gets one history entry. ``target_dataset`` limits retirement to that
    dataset and to sets tied to none."""
    found = pending_refreshes(every_rule_set(split_money_losing(findings, min_net)), cs)
    found = found.select("change_set_id", F.struct(*[F.col(c).cast("decimal(38,9)").alias(name) for name, c in MONEY.items()]).alias("_found"))
    pending = F.col("state") == "PENDING_REVIEW"
    expired = pending & (F.col("expires_at") <= ts_lit(as_of))
    in_scope = F.lit(True) if target_dataset is None else F.col("target_dataset").isNull() | (F.col("target_dataset") == target_dataset)
    net = F.when(F.col("_found").isNotNull(), F.col("_found.net_monthly_value_usd")).otherwise(F.col("net_monthly_value_usd"))
    outcome = (F.when(expired, "EXPIRED").when(pending & unsigned() & losing(net, min_net) & in_scope, "RETIRED")
               .when(pending & F.col("_found").isNotNull(), "REPRICED").otherwise("UNCHANGED"))
    j = cs.join(found, "change_set_id", "left").withColumn("outcome", outcome)
    priced = F.col("_found").isNotNull() & F.col("outcome").isin("REPRICED", "RETIRED")
    state = F.when(F.col("outcome").isin("EXPIRED", "RETIRED"), F.col("outcome")).otherwise(F.col("state"))
    changes = {name: F.when(priced, F.col("_found")[name]).otherwise(F.col(name)) for name in MONEY}
    changes["state_history"] = F.when(F.col("outcome") == "UNCHANGED", F.col("state_history")).otherwise(
        with_entry(state, as_of, actor, F.lower("outcome")))
    return j.withColumns(changes | {"state": state}).select(*cs.columns, "outcome")


def stale_legacy_cards(findings: DataFrame, legacy_pending: DataFrame, deterministic: bool = True) -> DataFrame:
    """Unapproved cards priced before spend pools existed that this run did
    not detect again. Cards of deterministic sources are retired; those of the
    external engines (``deterministic=False``) are re-priced instead, since not
    seeing them again is no evidence that they went away."""
    seen = (findings.select(F.explode(F.coalesce("rule_ids", F.array("rule_id"))).alias("_r"),
                            *[F.col(c).alias("s_" + c) for c in TARGET_KEY]).distinct())
    from_external = F.coalesce(F.col("source"), F.lit("")).isin(NON_DETERMINISTIC_SOURCES)
    cards = legacy_pending.where(~from_external if deterministic else from_external)
    hits = (cards.select("change_set_id", F.explode("rule_ids").alias("_r"), *TARGET_KEY)
            .join(seen, (F.col("_r") == seen["_r"]) & _null_safe_target("", "s_"), "left_semi")
            .select("change_set_id").distinct())
    return cards.join(hits, "change_set_id", "left_anti")
