"""Change-set lifecycle: queue views, transitions, approvals, governance.

The change-set table is treated as versioned: a transition is a join of the
current table with a set of (change_set_id, new state) events that appends a
history entry and yields the next version of the table. Nothing is updated in
place, so a failed write leaves the previous version intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.columns import days_before, lower_trim, ts_lit

OPEN_STATES = ["PENDING_REVIEW", "APPROVED", "SCHEDULED", "PR_HANDED_OFF", "APPLYING", "APPLIED", "VERIFYING"]
REVIEWED_STATES = ["PENDING_REVIEW", "APPROVED", "SCHEDULED"]
RECEIPT_STATES = ["VERIFYING", "VERIFIED", "REGRESSED", "ROLLING_BACK", "ROLLED_BACK"]
TWO_PERSON_NOTE = "REQUIRES_TWO_PERSON_APPROVAL"

# Days a rejected change set stays snoozed, per rejection reason.
SNOOZE_DAYS = {
    "BREAKS_PIPELINE": 90, "TABLE_DEPRECATED": 365, "SAVINGS_NOT_CREDIBLE": 60, "WRONG_OWNER": 14,
    "TIMING": 30, "OTHER": 60, "REGRESSION_PERFORMANCE": 90, "REGRESSION_COST": 90, "PIPELINE_BREAK": 90,
    "DATA_MISMATCH": 90, "MANUAL_REVERT": 90,
}
DEFAULT_SNOOZE_DAYS = 60

# Rules, target datasets and actions governed by FinOps rather than engineering.
FINOPS_RULES = ["W-01", "W-03", "C1-07", "C1-05", "W-02", "C1-06"]
FINOPS_DATASETS = ["PROJECT_WIDE_BILLING", "RESERVATION_CAPACITY", "HUMAN_ADHOC_GOVERNANCE"]
FINOPS_ACTIONS = ["CAPACITY_PRICING_MIGRATION", "RESIZE_RESERVATION", "SET_STORAGE_BILLING_MODEL",
                  "APPLY_HUMAN_COST_GUARDRAIL", "ENABLE_ADAPTIVE_OPTIMIZATION"]

# States that a change set may come from, by the state it moves to. Other states can be reached from any.
PERMITTED_MOVES = {
    "PENDING_REVIEW": ["REJECTED", "ROLLED_BACK", "FAILED", "EXPIRED", "APPROVED", "SCHEDULED"],
    "APPROVED": ["PENDING_REVIEW"],
    "REJECTED": ["PENDING_REVIEW", "APPROVED", "PR_HANDED_OFF"],
    "EXPIRED": ["PENDING_REVIEW", "APPROVED"],
    "RETIRED": ["PENDING_REVIEW"],
    "ROLLED_BACK": ["APPLIED", "VERIFYING", "VERIFIED", "REGRESSED", "ROLLING_BACK"],
}
# Requests that return a change set to the review queue, and the states that allow them.
REOPEN_REQUESTS = {"UNSNOOZE": ["REJECTED", "ROLLED_BACK", "FAILED", "EXPIRED"], "SEND_BACK": ["APPROVED", "SCHEDULED"]}

HISTORY_ENTRY = "struct<state:string,at:timestamp,actor:string,note:string>"


def pending_review(cs: DataFrame, as_of) -> DataFrame:
    """Change sets awaiting review that are neither expired nor snoozed."""
    now = ts_lit(as_of)
    return cs.where((F.col("state") == "PENDING_REVIEW")
                    & (F.col("expires_at").isNull() | (F.col("expires_at") > now))
                    & (F.col("snooze_until").isNull() | (F.col("snooze_until") < now)))


def approved_ready(cs: DataFrame) -> DataFrame:
    return cs.where(F.col("state").isin("APPROVED", "SCHEDULED")).select(
        "change_set_id", "state", "score", "execution_route")


def receipts(cs: DataFrame) -> DataFrame:
    """Predicted versus realized monthly savings of verified-stage change sets."""
    realized = F.expr("try_cast(get_json_object(verification_result_json, '$.realized_monthly_usd') as double)")
    return cs.where(F.col("state").isin(RECEIPT_STATES)).select(
        "change_set_id", "rule_ids", F.col("gross_monthly_savings_usd").cast("double").alias("predicted_usd"),
        realized.alias("realized_usd"), "realized_over_predicted", "state", "applied_at")


def open_rows(cs: DataFrame, as_of, verified_days: int = 30) -> DataFrame:
    """Sets that block new cards on the same rule and target."""
    now = ts_lit(as_of)
    is_open = (F.col("state").isin(OPEN_STATES)
               | (F.col("state").isin("REJECTED", "ROLLED_BACK") & (F.col("snooze_until") > now))
               | ((F.col("state") == "VERIFIED") & (F.col("applied_at") > days_before(as_of, verified_days))))
    return cs.where(is_open)


def open_change_sets(cs: DataFrame, as_of, verified_days: int = 30) -> DataFrame:
    """Identity, rules and target of the open sets."""
    return open_rows(cs, as_of, verified_days).select(
        "change_set_id", "rule_ids", "apply_class", "state", "target_project", "target_dataset", "target_table",
        F.coalesce(F.size("approvals"), F.lit(0)).cast("int").alias("n_approvals"))


def permitted(state: str | F.Column, new_state: str | F.Column) -> F.Column:
    """Whether a change set in ``state`` may move to ``new_state``."""
    old, new = (F.col(c) if isinstance(c, str) else c for c in (state, new_state))
    bad = F.lit(False)
    for target, sources in PERMITTED_MOVES.items():
        bad = bad | ((new == target) & ~F.coalesce(old.isin(sources), F.lit(False)))
    return ~F.coalesce(bad, F.lit(False))


def refused_moves(cs: DataFrame, events: DataFrame) -> DataFrame:
    """The events (change_set_id, new_state) that ``transition`` won't carry out, with the reason."""
    j = events.join(cs.select("change_set_id", "state"), "change_set_id", "left")
    reason = F.when(F.col("state").isNull(), "UNKNOWN_CHANGE_SET").when(~permitted("state", "new_state"), "NOT_ALLOWED_IN_STATE")
    return j.select("change_set_id", "new_state", "state", reason.alias("reason")).where("reason is not null")


def with_entry(state: str | F.Column, as_of, actor: str | F.Column, note: str | F.Column) -> F.Column:
    """The history with one entry appended."""
    lit = lambda v: F.lit(v) if isinstance(v, str) else v
    entry = F.struct(lit(state).alias("state"), ts_lit(as_of).alias("at"), lit(actor).alias("actor"), lit(note).cast("string").alias("note"))
    return F.concat(F.coalesce("state_history", F.array().cast(f"array<{HISTORY_ENTRY}>")), F.array(entry))


def transition(cs: DataFrame, events: DataFrame, as_of, actor: str = "system",
               note: str | F.Column = "") -> DataFrame:
    """Next version of the change-set table after moving the sets listed in
    ``events`` (change_set_id, new_state[, note]) to their new state, each with
    one history entry appended. Sets not in ``events`` and sets whose state doesn't
    permit the move (see ``refused_moves``) are unchanged."""
    ev = events.select(F.col("change_set_id"), F.col("new_state").alias("_new_state"),
                       (F.col("note") if "note" in events.columns else
                        (F.lit(note) if isinstance(note, str) else note)).cast("string").alias("_note"))
    j = cs.join(ev, "change_set_id", "left")
    moved = F.col("_new_state").isNotNull() & permitted("state", "_new_state")
    out = j.withColumns({"state": F.when(moved, F.col("_new_state")).otherwise(F.col("state")),
                         "state_history": F.when(moved, with_entry(F.col("_new_state"), as_of, actor, F.col("_note")))
                         .otherwise(F.col("state_history"))})
    return out.select(*cs.columns)


def reopen(cs: DataFrame, requests: DataFrame, as_of, actor: str = "reviewer") -> DataFrame:
    """Change sets as each request (change_set_id, request) leaves them, with ``request``, ``accepted`` and ``reason``.

    Every request is judged alone against ``cs``. An accepted one returns its set to review without
    approvals; UNSNOOZE also clears the snooze. A refused one changes nothing and says why."""
    j = requests.select("change_set_id", "request").join(cs, "change_set_id", "left")
    allowed = F.lit(False)
    for request, states in REOPEN_REQUESTS.items():
        allowed = allowed | ((F.col("request") == request) & F.col("state").isin(states))
    j = j.withColumn("accepted", F.coalesce(allowed, F.lit(False)))
    reason = (F.when(F.col("accepted"), F.lit(None).cast("string")).when(F.col("state").isNull(), "UNKNOWN_CHANGE_SET")
              .when(~F.coalesce(F.col("request").isin(*REOPEN_REQUESTS), F.lit(False)), "UNKNOWN_REQUEST").otherwise("NOT_ALLOWED_IN_STATE"))

    def change(column: str, value: F.Column, when: F.Column = F.col("accepted")) -> F.Column:
        return F.when(when, value).otherwise(F.col(column))

    return j.withColumn("reason", reason).withColumns({
        "state_history": change("state_history", with_entry("PENDING_REVIEW", as_of, actor, F.lower("request"))),
        "approvals": change("approvals", F.array().cast(cs.schema["approvals"].dataType)),
        "snooze_until": change("snooze_until", F.lit(None).cast("timestamp"), F.col("accepted") & (F.col("request") == "UNSNOOZE")),
        "state": change("state", F.lit("PENDING_REVIEW")),
    }).select("request", "accepted", "reason", *cs.columns)


def with_reopened(cs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next version of the change-set table: sets with an accepted request as ``reopen`` left them."""
    accepted = outcomes.where("accepted").select(*cs.columns).dropDuplicates(["change_set_id"])
    return cs.join(accepted.select("change_set_id"), "change_set_id", "left_anti").select(*cs.columns).unionByName(accepted)


def expire_stale(cs: DataFrame, as_of, actor: str = "system") -> DataFrame:
    """Pending sets whose expiry passed become EXPIRED (next table version)."""
    due = cs.where((F.col("state") == "PENDING_REVIEW") & (F.col("expires_at") <= ts_lit(as_of))) \
        .select("change_set_id", F.lit("EXPIRED").alias("new_state"), F.lit("expired").alias("note"))
    return transition(cs, due, as_of, actor)


def history_summary(cs: DataFrame) -> DataFrame:
    return cs.select("change_set_id", "state", F.coalesce(F.size("state_history"), F.lit(0)).cast("int")
                     .alias("history_entries"))


def reject_and_snooze(cs: DataFrame, as_of, actor: str = "reviewer") -> DataFrame:
    """Reject every pending set with its recorded reason (OTHER when none) and
    snooze it for that reason's number of days. Returns the next table version."""
    reasons = F.create_map(*[x for k, v in SNOOZE_DAYS.items() for x in (F.lit(k), F.lit(v))])
    pend = cs.where(F.col("state") == "PENDING_REVIEW")
    reason = F.coalesce(F.col("rejection_reason"), F.lit("OTHER"))
    events = pend.select("change_set_id", F.lit("REJECTED").alias("new_state"), reason.alias("note"))
    moved = transition(cs, events, as_of, actor)
    days = F.coalesce(reasons[reason], F.lit(DEFAULT_SNOOZE_DAYS))
    ids = pend.select("change_set_id", F.lit(True).alias("_rej"))
    out = moved.join(ids, "change_set_id", "left").withColumns({
        "rejection_reason": F.when(F.col("_rej"), reason).otherwise(F.col("rejection_reason")),
        "snooze_until": F.when(F.col("_rej"), F.timestamp_add("DAY", days, ts_lit(as_of)))
        .otherwise(F.col("snooze_until")),
    })
    return out.select(*cs.columns)


def approval_decisions(cs: DataFrame) -> DataFrame:
    """Two-person rule for pending sets: class 3 or a two-person risk note
    needs two distinct approvers (case and spacing ignored)."""
    pend = cs.where(F.col("state") == "PENDING_REVIEW")
    principals = F.filter(F.transform(F.coalesce("approvals", F.array()), lambda a: lower_trim(a.getField("principal"))),
                          lambda p: p.isNotNull())
    distinct = F.size(F.array_distinct(principals)).cast("bigint")
    needs_two = (F.col("apply_class") == 3) | F.coalesce(F.array_contains("risk_notes", TWO_PERSON_NOTE), F.lit(False))
    required = F.when(needs_two, 2).otherwise(1).cast("int")
    return pend.select("change_set_id", distinct.alias("distinct_approvers"), required.alias("required"),
                       (distinct >= required).alias("approved"))


def apply_approvals(cs: DataFrame, as_of, actor: str = "system") -> DataFrame:
    decided = approval_decisions(cs).where("approved").select(
        "change_set_id", F.lit("APPROVED").alias("new_state"), F.lit("approvals complete").alias("note"))
    return transition(cs, decided, as_of, actor)


def unsigned() -> F.Column:
    return F.coalesce(F.size("approvals"), F.lit(0)) <= 0


def losing(net: F.Column, min_net: float = 0.0) -> F.Column:
    """Whether a card worth ``net`` a month loses money without being a deliberate no-op."""
    no_op = F.coalesce(F.get_json_object("proposed_change_json", "$.no_op") == "true", F.lit(False))
    properly = F.coalesce(F.get_json_object("evidence_json", "$.diagnosis_kind") == "PROPERLY_SIZED", F.lit(False))
    return F.coalesce(net.cast("double") < min_net, F.lit(False)) & ~no_op & ~properly


def money_losing(cs: DataFrame, min_net: float = 0.0) -> DataFrame:
    """Unsigned pending sets below min_net that are not deliberate no-ops."""
    net = F.col("net_monthly_value_usd")
    return cs.where((F.col("state") == "PENDING_REVIEW") & unsigned() & losing(net, min_net)) \
        .select("change_set_id", net.cast("double").alias("net_monthly_value_usd"))


def retire_money_losing(cs: DataFrame, as_of, min_net: float = 0.0, actor: str = "system") -> DataFrame:
    retired = money_losing(cs, min_net).select("change_set_id", F.lit("RETIRED").alias("new_state"),
                                               F.lit("net value below minimum").alias("note"))
    return transition(cs, retired, as_of, actor)


def structural_change_rate_limit(cs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Open sets on targets that had a class-3 change applied recently."""
    def key(df):
        return [F.coalesce(F.col(c), F.lit("")).alias("_k" + c) for c in ("target_project", "target_dataset",
                                                                           "target_table")]
    recent = (cs.where((F.col("apply_class") == 3) & (F.col("applied_at") >= days_before(as_of, days))
                       & (F.col("applied_at") <= ts_lit(as_of)))
              .groupBy(*key(cs)).agg(F.max("applied_at").alias("last_applied_at")))
    opened = cs.where(F.col("state").isin("PENDING_REVIEW", "APPROVED", "SCHEDULED")).select("change_set_id", *key(cs))
    return opened.join(recent, ["_ktarget_project", "_ktarget_dataset", "_ktarget_table"]).select(
        "change_set_id", "last_applied_at")


def governance_scope(cs: DataFrame, allowed_approvers: list[str]) -> DataFrame:
    allowed = F.array(*[F.lit(a.strip().lower()) for a in allowed_approvers]) if allowed_approvers \
        else F.array().cast("array<string>")
    rules = F.transform(F.coalesce("rule_ids", F.array()), lambda r: F.upper(r))
    finops = (F.arrays_overlap(rules, F.array(*[F.lit(r) for r in FINOPS_RULES]))
              | F.col("target_dataset").isin(FINOPS_DATASETS)
              | ((F.coalesce("target_dataset", F.lit("")) == "") & (F.coalesce("target_table", F.lit("")) == "")
                 & (F.coalesce("target_project", F.lit("")) != ""))
              | F.upper(F.get_json_object("proposed_change_json", "$.action")).isin(FINOPS_ACTIONS))
    principals = F.filter(F.transform(F.coalesce("approvals", F.array()), lambda a: lower_trim(a.getField("principal"))),
                          lambda p: p.isNotNull())
    unlisted = F.array_sort(F.array_distinct(F.array_except(principals, allowed)))
    return cs.select("change_set_id",
                     F.when(F.coalesce(finops, F.lit(False)), "FINOPS").otherwise("ENGINEERING").alias("scope"),
                     unlisted.alias("unlisted_approvers")).withColumn(
        "block_reason", F.lit(None).cast("string")).join(
        cs.select("change_set_id", "state"), "change_set_id").withColumn(
        "block_reason", F.when((F.size("unlisted_approvers") > 0) & F.col("state").isin("APPROVED", "SCHEDULED"),
                               "UNLISTED_APPROVER")).drop("state")


def rule_accuracy(cs: DataFrame) -> DataFrame:
    """Mean realized-over-predicted ratio per rule over verified receipts."""
    r = cs.where(F.col("state").isin("VERIFIED", "REGRESSED") & F.col("realized_over_predicted").isNotNull())
    return (r.select(F.explode("rule_ids").alias("rule_id"), F.col("realized_over_predicted").cast("double").alias("x"),
                     "applied_at")
            .groupBy("rule_id").agg(F.count(F.lit(1)).alias("applies"), F.avg("x").alias("realized_over_predicted"),
                                    F.max("applied_at").alias("updated_at")))


def lifecycle_counts(cs: DataFrame) -> DataFrame:
    by_class = cs.groupBy(F.lit("class").alias("dimension"), F.col("apply_class").cast("string").alias("value"),
                          "state").agg(F.count(F.lit(1)).alias("n"))
    by_rule = (cs.select(F.explode("rule_ids").alias("value"), "state", "change_set_id")
               .groupBy(F.lit("rule").alias("dimension"), "value", "state")
               .agg(F.countDistinct("change_set_id").alias("n")))
    return by_class.unionByName(by_rule)


def audit_trail(cs: DataFrame) -> DataFrame:
    states = cs.select("change_set_id", F.posexplode("state_history").alias("pos", "e")).select(
        "change_set_id", F.lit("STATE").alias("kind"), (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.state").alias("state"), F.col("e.at").alias("at"), F.col("e.actor").alias("actor"),
        F.col("e.note").alias("note"))
    approvals = cs.select("change_set_id", F.posexplode("approvals").alias("pos", "e")).select(
        "change_set_id", F.lit("APPROVAL").alias("kind"), (F.col("pos") + 1).cast("int").alias("position"),
        F.lit(None).cast("string").alias("state"), F.col("e.at").alias("at"), F.col("e.principal").alias("actor"),
        F.col("e.role").alias("note"))
    return states.unionByName(approvals)


def card_buckets(cs: DataFrame, as_of) -> DataFrame:
    """Dashboard buckets with the note of the latest history entry in the
    card's current state (ties: last in array order)."""
    pend_ids = pending_review(cs, as_of).select("change_set_id", F.lit(True).alias("_pending"))
    j = cs.join(pend_ids, "change_set_id", "left")
    bucket = (F.when(F.col("_pending"), "pending").when(F.col("state") == "FAILED", "failed")
              .when(F.col("state") == "REGRESSED", "regressed").when(F.col("state") == "ROLLED_BACK", "rolled_back")
              .when(F.col("state") == "PR_HANDED_OFF", "handed_off"))
    indexed = F.transform(F.coalesce("state_history", F.array().cast(f"array<{HISTORY_ENTRY}>")),
                          lambda e, i: F.struct(e.getField("at").alias("at"), i.alias("i"),
                                                e.getField("state").alias("state"), e.getField("note").alias("note")))
    matching = F.filter(indexed, lambda e: e.getField("state") == F.col("state"))
    last = F.when(F.size(matching) > 0, F.array_max(matching).getField("note"))
    return j.select("change_set_id", bucket.alias("bucket"), last.alias("last_note")).where(F.col("bucket").isNotNull())


def review_queue(pending: DataFrame, apply_class: int | None = None, min_net: float | None = None,
                 region: str | None = None, project: str | None = None, dataset: str | None = None,
                 confidence_band: str | None = None, two_person: bool | None = None,
                 text: str | None = None, director: str | None = None, directors: DataFrame | None = None,
                 order_by: str = "net_monthly_value_usd") -> DataFrame:
    """Filter and rank the review queue; every given criterion must hold.

    ``director`` needs ``directors`` (change_set_id, director_name). ``order_by`` names the column
    whose greatest values come first, or ``expires_at`` for what expires first."""
    df = pending.withColumns({"_net": F.col("net_monthly_value_usd").cast("double"),
                              "_conf": F.col("confidence").cast("double")})
    if apply_class is not None:
        df = df.where(F.col("apply_class") == apply_class)
    if min_net is not None:
        df = df.where(F.col("_net") >= min_net)
    if region is not None:
        df = df.where(F.col("target_region") == region)
    if project is not None:
        df = df.where(F.col("target_project") == project)
    if dataset is not None:
        df = df.where(F.col("target_dataset") == dataset)
    if confidence_band == "high":
        df = df.where(F.col("_conf") >= 0.8)
    elif confidence_band == "medium":
        df = df.where((F.col("_conf") >= 0.5) & (F.col("_conf") < 0.8))
    elif confidence_band == "low":
        df = df.where(F.col("_conf") < 0.5)
    if two_person is not None:
        tp = (F.col("apply_class") == 3) | F.coalesce(F.array_contains("risk_notes", TWO_PERSON_NOTE), F.lit(False))
        df = df.where(tp if two_person else ~tp)
    if text:
        hay = F.lower(F.concat_ws("\u0001", "change_set_id", F.array_join("rule_ids", ","), "target_project",
                                  "target_dataset", "target_table", "target_region", "finding_summary",
                                  "owner_principal", "execution_route", "savings_basis", "source"))
        df = df.where(hay.contains(text.lower()))
    if director is not None:
        df = df.join(directors.where(F.col("director_name") == director).select("change_set_id"), "change_set_id", "left_semi")
    first = F.col(order_by).asc_nulls_last() if order_by == "expires_at" else F.col(order_by).desc_nulls_last()
    w = Window.orderBy(first, F.col("change_set_id").asc())
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "change_set_id",
                     F.col("_net").alias("net_monthly_value_usd"), F.col("_conf").alias("confidence"))


def recent_rollbacks(cs: DataFrame, k: int = 10) -> DataFrame:
    """The latest rolled-back change sets with the note of their rollback entry."""
    rb = cs.where(F.col("state").isin("ROLLED_BACK", "ROLLING_BACK"))
    entries = F.filter(F.coalesce("state_history", F.array().cast(f"array<{HISTORY_ENTRY}>")),
                       lambda e: e.getField("state").isin("ROLLED_BACK", "ROLLING_BACK"))
    last = F.array_max(F.transform(entries, lambda e: F.struct(e.getField("at").alias("at"),
                                                                e.getField("note").alias("note"))))
    return (rb.select("change_set_id", "rule_ids", *["target_project", "target_dataset", "target_table"],
                      last.getField("at").alias("rolled_back_at"), last.getField("note").alias("note"))
            .orderBy(F.col("rolled_back_at").desc_nulls_last(), "change_set_id").limit(k))


def approval_signatures(cs: DataFrame) -> DataFrame:
    """One summary string per change set: 'principal (role)' of each approval in order."""
    sig = F.array_join(F.transform(F.coalesce("approvals", F.array()), lambda a: F.concat_ws(
        "", a.getField("principal"), F.lit(" ("), a.getField("role"), F.lit(")"))), ", ")
    return cs.select("change_set_id", "state", sig.alias("signatures"))
