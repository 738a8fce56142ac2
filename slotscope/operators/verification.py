"""Verification of applied change sets, rule accuracy and cost watchdogs.

Family metrics are measured for every change set at once: jobs are matched to
targets by a join on the (distinct) referenced table triple or the query hash,
never by a per-card loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions.columns import GIB, JOB_KEY, MS_PER_HOUR, TIB, in_window, ts_lit

FAMILY_SCHEMA = ("array<struct<query_hash:string,execs:bigint,bytes_per_exec:double,"
                 "slot_ms_per_exec:double,p95_ms:bigint,od_bytes_per_exec:double,resv_slot_ms_per_exec:double>>")
VERIFY_WINDOW_DAYS = 14
MIN_EXECS = 3
REGRESSION_THRESHOLD = 1.15
MIN_REGRESSED_FAMILIES = 3


def target_jobs(targets: DataFrame, costed: DataFrame) -> DataFrame:
    """(change_set_id, job) pairs: jobs reading the target table, or of the
    target query family for query cards; each job once per change set.

    ``targets`` carries change_set_id, the target triple and optionally
    window bounds ``w_start``/``w_end`` per change set.
    """
    jt = (costed.select(*JOB_KEY, F.explode(F.array_distinct("referenced_tables")).alias("_t"))
          .where(F.col("_t").isNotNull())
          .select(*JOB_KEY, F.col("_t.project_id").alias("tp"), F.col("_t.dataset_id").alias("td"),
                  F.col("_t.table_id").alias("tt")))
    t = targets.select("change_set_id", "target_project", "target_dataset", "target_table")
    by_table = jt.join(t, (F.col("tp") == F.col("target_project")) & (F.col("td") == F.col("target_dataset"))
                       & (F.col("tt") == F.col("target_table"))).select("change_set_id", *JOB_KEY)
    q = t.where(F.col("target_dataset") == "queries").select("change_set_id", F.col("target_table").alias("query_hash"))
    by_hash = costed.select(*JOB_KEY, "query_hash").join(q, "query_hash").select("change_set_id", *JOB_KEY)
    pairs = by_table.unionByName(by_hash).distinct()
    j = pairs.join(costed, JOB_KEY)
    if "w_start" in targets.columns:
        w = targets.select("change_set_id", "w_start", "w_end")
        j = j.join(w, "change_set_id").where((F.col("creation_time") >= F.col("w_start"))
                                            & (F.col("creation_time") < F.col("w_end")))
    return j


def family_metrics(matched: DataFrame) -> DataFrame:
    """Per (change set, query hash): executions, means per execution, nearest-
    rank p95 latency, and per-billing-mode breakdown."""
    od = F.col("billing_mode") == "ON_DEMAND"
    rv = F.col("billing_mode") == "RESERVATION"
    return (matched.where(F.col("query_hash").isNotNull()).groupBy("change_set_id", "query_hash").agg(
        F.count(F.lit(1)).alias("execs"),
        F.avg("total_bytes_billed").alias("bytes_per_exec"),
        F.avg("total_slot_ms").alias("slot_ms_per_exec"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").cast("bigint").alias("p95_ms"),
        F.count(F.when(od, 1)).alias("od_execs"),
        F.avg(F.when(od, F.col("total_bytes_billed"))).alias("od_bytes_per_exec"),
        F.count(F.when(rv, 1)).alias("resv_execs"),
        F.avg(F.when(rv, F.col("total_slot_ms"))).alias("resv_slot_ms_per_exec"),
        F.avg(F.when(rv, F.col("slot_rate_usd"))).alias("resv_slot_rate_usd")))


def freeze_baselines(cs: DataFrame, costed: DataFrame, as_of, window_days: int = VERIFY_WINDOW_DAYS,
                     frozen: DataFrame | None = None) -> DataFrame:
    """Baseline family metrics for approved-to-applied sets without a plan;
    sets already in ``frozen`` (or with a stored plan) get no rows."""
    sets = cs.where(F.col("state").isin("APPROVED", "SCHEDULED", "APPLYING", "APPLIED")
                    & F.col("verification_plan_json").isNull())
    if frozen is not None:
        sets = sets.join(frozen.select("change_set_id").distinct(), "change_set_id", "left_anti")
    window = costed.where(in_window("creation_time", as_of, window_days))
    m = family_metrics(target_jobs(sets, window))
    return m.select("change_set_id", "query_hash", "execs", "bytes_per_exec", "slot_ms_per_exec", "p95_ms",
                    ts_lit(as_of).alias("frozen_at"), "od_bytes_per_exec", "resv_slot_ms_per_exec")


def baseline_families(cs: DataFrame) -> DataFrame:
    """Frozen baseline families stored in each applied set's verification plan."""
    plan = F.from_json(F.get_json_object("verification_plan_json", "$.families"), FAMILY_SCHEMA)
    return (cs.where(F.col("applied_at").isNotNull() & F.col("verification_plan_json").isNotNull())
            .select("change_set_id", F.explode(plan).alias("b"))
            .select("change_set_id", F.col("b.query_hash").alias("query_hash"), F.col("b.execs").alias("b_execs"),
                    F.col("b.bytes_per_exec").alias("b_bytes"), F.col("b.slot_ms_per_exec").alias("b_slot"),
                    F.col("b.p95_ms").alias("b_p95"),
                    # Runs of one billing mode are compared with runs of the same mode; older plans have only the mean of all.
                    F.coalesce("b.od_bytes_per_exec", "b.bytes_per_exec").alias("b_od_bytes"),
                    F.coalesce("b.resv_slot_ms_per_exec", "b.slot_ms_per_exec").alias("b_resv_slot")))


def compare_families(cs: DataFrame, costed: DataFrame, win_days: int = VERIFY_WINDOW_DAYS,
                     min_execs: int = MIN_EXECS, thresh: float = REGRESSION_THRESHOLD) -> DataFrame:
    """Per applied set: families compared, monthly bytes and slot-ms saved,
    and families regressed (cost or p95 worse than ``thresh`` x baseline)."""
    return _compared(cs, costed, win_days, min_execs, thresh).drop("od_bytes_delta", "resv_slot_usd_delta")


def _compared(cs: DataFrame, costed: DataFrame, win_days: int, min_execs: int = MIN_EXECS,
              thresh: float = REGRESSION_THRESHOLD) -> DataFrame:
    """The comparison, and what was saved where it is billed: bytes of on-demand runs and
    the price of slot time of reservation runs."""
    base = baseline_families(cs)
    sets = (cs.where(F.col("applied_at").isNotNull() & F.col("verification_plan_json").isNotNull())
            .select("change_set_id", "target_project", "target_dataset", "target_table",
                    F.col("applied_at").alias("w_start"),
                    F.timestamp_add("DAY", F.lit(win_days), F.col("applied_at")).alias("w_end")))
    post = family_metrics(target_jobs(sets, costed))
    j = base.join(post, ["change_set_id", "query_hash"], "left")
    comparable = (F.col("execs") >= min_execs) & (F.col("b_execs") >= min_execs)
    scale = 30.0 / max(win_days, 1)
    per = j.groupBy("change_set_id").agg(
        F.count(F.when(comparable, 1)).alias("compared"),
        F.coalesce(F.sum(F.when(comparable, (F.col("b_bytes") - F.col("bytes_per_exec")) * F.col("execs") * scale)),
                   F.lit(0.0)).alias("bytes_delta"),
        F.coalesce(F.sum(F.when(comparable, (F.col("b_slot") - F.col("slot_ms_per_exec")) * F.col("execs") * scale)),
                   F.lit(0.0)).alias("slot_delta"),
        F.sum(F.when(comparable & (F.col("od_execs") > 0), (F.col("b_od_bytes") - F.col("od_bytes_per_exec"))
                     * F.col("od_execs") * scale)).alias("od_bytes_delta"),
        F.sum(F.when(comparable & (F.col("resv_execs") > 0), (F.col("b_resv_slot") - F.col("resv_slot_ms_per_exec"))
                     * F.col("resv_execs") * scale / MS_PER_HOUR * F.col("resv_slot_rate_usd"))).alias("resv_slot_usd_delta"),
        F.count(F.when(comparable & ((F.col("bytes_per_exec") > F.col("b_bytes") * thresh)
                                     | (F.col("p95_ms") > F.col("b_p95") * thresh)), 1)).alias("regressed"))
    return sets.select("change_set_id").join(per, "change_set_id", "left").select(
        "change_set_id", F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
        F.coalesce("bytes_delta", F.lit(0.0)).alias("bytes_delta"),
        F.coalesce("slot_delta", F.lit(0.0)).alias("slot_delta"),
        F.coalesce("regressed", F.lit(0)).cast("bigint").alias("regressed"),
        F.coalesce("od_bytes_delta", F.lit(0.0)).alias("od_bytes_delta"),
        F.coalesce("resv_slot_usd_delta", F.lit(0.0)).alias("resv_slot_usd_delta"))


def verify_change_sets(cs: DataFrame, costed: DataFrame, state: DataFrame, cfg: DataFrame, as_of,
                       win_days: int = VERIFY_WINDOW_DAYS, min_regressed: int = MIN_REGRESSED_FAMILIES) -> DataFrame:
    """Decide VERIFIED or REGRESSED for applied sets whose post window has
    elapsed, with the realized monthly saving. Each run counts as it was billed, by bytes on demand and by slot
    time on a reservation, and only in the mode that the card's basis names, if it names one.
    Realized stays NULL when nothing is comparable (never fabricated)."""
    from slotscope.operators.costing import latest_snapshot
    due = cs.where(F.col("state").isin("APPLIED", "VERIFYING") & F.col("applied_at").isNotNull()
                   & (F.timestamp_add("DAY", F.lit(win_days), F.col("applied_at")) <= ts_lit(as_of)))
    cmp = _compared(due, costed, win_days)
    sizes = (latest_snapshot(state).groupBy("project_id", "dataset_id", "table_id")
             .agg(F.max("total_logical_bytes").alias("cur_bytes")))
    j = (due.join(cmp, "change_set_id", "left")
         .join(sizes, (sizes.project_id == due.target_project) & (sizes.dataset_id == due.target_dataset)
               & (sizes.table_id == due.target_table), "left")
         .crossJoin(F.broadcast(cfg.select("on_demand_usd_per_tib", "slot_hour_usd_enterprise",
                                           "storage_logical_active_usd_per_gib"))))
    basis = F.coalesce("savings_basis", F.lit(""))
    base_storage = F.expr("try_cast(get_json_object(verification_plan_json, '$.storage_bytes') as double)")
    storage_realized = F.when(base_storage.isNotNull() & F.col("cur_bytes").isNotNull(),
                              F.round(F.greatest(F.lit(0.0), (base_storage - F.col("cur_bytes")) / GIB)
                                      * F.col("storage_logical_active_usd_per_gib"), 2))
    compute_realized = F.when(F.coalesce("compared", F.lit(0)) > 0, F.round(
        F.when(basis == "SLOT_EDITIONS", 0.0).otherwise(F.col("od_bytes_delta") / TIB * F.col("on_demand_usd_per_tib"))
        + F.when(basis == "BYTES_ON_DEMAND", 0.0).otherwise(F.col("resv_slot_usd_delta")), 2))
    realized = F.when(basis == "STORAGE", storage_realized).otherwise(compute_realized)
    predicted = F.col("gross_monthly_savings_usd").cast("double")
    out = j.select("change_set_id", F.coalesce("compared", F.lit(0)).alias("families_compared"),
                   F.coalesce("regressed", F.lit(0)).alias("families_regressed"),
                   realized.alias("realized_monthly_usd"), predicted.alias("predicted_monthly_usd"))
    new_state = F.when(F.col("families_regressed") >= min_regressed, "REGRESSED").otherwise("VERIFIED")
    ratio = F.when(F.col("predicted_monthly_usd") > 0,
                   F.round(F.col("realized_monthly_usd") / F.col("predicted_monthly_usd"), 3))
    return out.withColumns({"new_state": new_state, "realized_over_predicted": ratio})


def cost_watchdogs(cs: DataFrame, costed_win: DataFrame, win_days: int = 7) -> DataFrame:
    """One watchdog per verified set on 'dataset.table': alert when the
    monthly spend of jobs whose preview mentions it exceeds the limit.

    Jobs are summed per distinct text first. A target stands in a text where one of the text's
    dots is the target's first dot, so around each dot the strings as long as a target are cut out and
    joined with the targets. Sets without a dataset or table watch nothing."""
    w = (cs.where(F.col("state") == "VERIFIED")
         .select("change_set_id", F.concat("target_dataset", F.lit("."), "target_table").alias("target"),
                 F.col("gross_monthly_savings_usd").cast("double").alias("monthly_limit_usd")))
    texts = (costed_win.where(F.col("query_preview").isNotNull()).groupBy("query_preview")
             .agg(F.count(F.lit(1)).alias("jobs"), F.sum("est_cost_usd").alias("cost")))
    w = w.where(F.col("target").isNotNull())
    shapes = w.agg(F.collect_set(F.struct(F.instr("target", ".").alias("dot"), F.length("target").alias("size"))).alias("shapes"))
    dots = F.transform(F.sequence(F.lit(1), F.size(F.split("query_preview", "[.]")) - 1),
                       lambda k: F.length(F.call_function("substring_index", F.col("query_preview"), F.lit("."), k)) + 1)
    around = F.flatten(F.transform(dots, lambda at: F.transform(
        F.filter("shapes", lambda s: s["dot"] <= at), lambda s: F.substring("query_preview", at - s["dot"] + 1, s["size"]))))
    named = (texts.where(F.contains("query_preview", F.lit("."))).crossJoin(F.broadcast(shapes))
             .select(F.explode(F.array_distinct(around)).alias("target"), "jobs", "cost"))
    j = named.join(w, "target")
    per = j.groupBy("change_set_id", "target", "monthly_limit_usd").agg(
        F.sum("jobs").alias("matches"),
        (F.coalesce(F.sum("cost"), F.lit(0.0)) * 30.0 / win_days).alias("monthly_usd"))
    return per.where(F.col("monthly_usd") > F.col("monthly_limit_usd")).select(
        "change_set_id", "target", "matches", "monthly_usd", "monthly_limit_usd")


def write_receipts(cs: DataFrame, decisions: DataFrame, as_of, actor: str = "verifier") -> DataFrame:
    """Next change-set version: each decided set moves to its new state with a
    history entry, its verification result as JSON and, when a realized
    saving exists, the realized-over-predicted ratio."""
    from slotscope.operators.lifecycle import transition
    note = F.when(F.col("realized_monthly_usd").isNotNull(),
                  F.format_string("realized $%.2f/mo vs predicted $%.2f/mo", "realized_monthly_usd",
                                  "predicted_monthly_usd")) \
        .otherwise(F.format_string("%d families compared, %d regressed; realized savings pending",
                                   "families_compared", "families_regressed"))
    events = decisions.select("change_set_id", "new_state", note.alias("note"))
    moved = transition(cs, events, as_of, actor)
    result = decisions.select(
        "change_set_id",
        F.to_json(F.struct("families_compared", "families_regressed", "realized_monthly_usd",
                           "predicted_monthly_usd")).alias("_result"),
        F.col("realized_over_predicted").cast("decimal(38,9)").alias("_ratio"))
    j = moved.join(result, "change_set_id", "left")
    return j.withColumns({
        "verification_result_json": F.coalesce("_result", "verification_result_json"),
        "realized_over_predicted": F.when(F.col("_result").isNotNull(), F.col("_ratio"))
        .otherwise(F.col("realized_over_predicted")),
    }).select(*cs.columns)


def verify_storage_savings(cs: DataFrame, archive: DataFrame, state: DataFrame, cfg: DataFrame) -> DataFrame:
    """Monthly storage saving that applied storage cards realized.

    A table's last known size from before the day of the change is compared with its size on the latest
    snapshot day, which is 0 if the table is gone by then. Without either size there is no result.
    """
    table = ["project_id", "dataset_id", "table_id"]
    cards = cs.where(F.col("applied_at").isNotNull() & (F.col("savings_basis") == "STORAGE")
                     & (F.coalesce("target_dataset", F.lit("")) != "queries"))
    targets = cards.select("change_set_id", "applied_at", F.col("target_project").alias("project_id"),
                           F.col("target_dataset").alias("dataset_id"), F.col("target_table").alias("table_id"))
    rows = lambda df: df.select("snapshot_date", *table, "total_logical_bytes")
    sizes = rows(archive).unionByName(rows(state)).groupBy("snapshot_date", *table).agg(F.max("total_logical_bytes").alias("size"))
    latest = state.agg(F.max("snapshot_date").alias("latest"))
    before = F.col("size").isNotNull() & (F.col("snapshot_date") < F.to_date("applied_at"))
    now = F.col("snapshot_date") == F.col("latest")
    measured = (targets.join(sizes, table).crossJoin(F.broadcast(latest)).groupBy("change_set_id")
                .agg(F.max_by("size", F.when(before, F.col("snapshot_date"))).alias("base_bytes"),
                     F.max(F.when(now, F.col("size"))).alias("size_now"), F.count_if(now).alias("rows_now")))
    current = F.when((F.coalesce("rows_now", F.lit(0)) == 0) & F.col("base_bytes").isNotNull(), F.lit(0).cast("bigint")).otherwise(F.col("size_now"))
    saved = F.greatest(F.lit(0), F.col("base_bytes") - F.col("current_bytes")) / GIB * F.col("storage_logical_active_usd_per_gib")
    known = F.col("base_bytes").isNotNull() & F.col("current_bytes").isNotNull()
    predicted = F.col("gross_monthly_savings_usd").cast("double")
    return (cards.join(measured, "change_set_id", "left").withColumn("current_bytes", current)
            .crossJoin(F.broadcast(cfg.select("storage_logical_active_usd_per_gib")))
            .withColumn("realized_monthly_usd", F.when(known, F.round(saved, 2)))
            .select("change_set_id", "base_bytes", "current_bytes", "realized_monthly_usd",
                    F.when(known, F.when(predicted > 0, F.round(F.col("realized_monthly_usd") / predicted, 3)).otherwise(1.0))
                    .alias("realized_over_predicted")))
