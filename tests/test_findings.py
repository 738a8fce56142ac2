"""Findings become change sets; values worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotscope.operators import compile as comp
from slotscope.operators import config, detectors, directory, lifecycle, verification
from slotscope.plans import detect
from slotscope.plans.context import Run
from slotscope.sources.tables import read_table
from tests.conftest import data_dir

NOW = dt.datetime(2026, 7, 1)
SCORED = ("rule_id string, apply_class int, source string, target_project string, target_dataset string, "
          "target_table string, gross_monthly_savings_usd double, net double, pool_spend_usd double, pool_key string, "
          "spend_kind string, recurring_monthly_cost_usd double, one_time_apply_cost_usd double, confidence double, "
          "score double, evidence map<string,string>, target_region string, observation_days int, savings_basis string")
OPEN = ("change_set_id string, rule_ids array<string>, apply_class bigint, target_project string, "
        "target_dataset string, target_table string")


def finding(rule, target, gross, spend=None, source="CUSTOM_RULE", apply_class=3, region="us", **evidence):
    return (rule, apply_class, source, *target, gross, gross, spend, "pool", "compute", 0.0, 0.0, 0.5, 1.0, evidence, region, 30, "MIXED")


def test_compile_keeps_every_level_and_folds_clustering(spark):
    scored = spark.createDataFrame([
        finding("W-02", ("p", None, None), 5.0),
        finding("C1-03", ("p", "d", None), 7.0, apply_class=1),
        finding("C3-01", ("p", "d", "t"), 60.0, 100.0),
        finding("C3-01", ("p", "d", "t"), 50.0, 100.0, "NATIVE_RECOMMENDER"),
        finding("C1-01", ("p", "d", "t"), 20.0, 100.0, apply_class=1),
        finding("C1-01", ("p", "d", "alone"), 9.0, 100.0, apply_class=1),
        finding("W-02", ("covered", None, None), 5.0),
        finding("C3-05", ("p", "d", "loses"), -4.0),
    ], SCORED)
    opened = spark.createDataFrame([("cs-1", ["W-02"], 1, "covered", None, None)], OPEN)
    out = comp.compile_change_sets(scored, opened, NOW)
    got = {(tuple(r.rule_ids), r.target_project, r.target_dataset, r.target_table): float(r.gross_monthly_savings_usd)
           for r in out.collect()}
    # Clustering saves a fifth of the 40 that partitioning leaves.
    assert got == {(("W-02",), "p", None, None): 5.0, (("C1-03",), "p", "d", None): 7.0,
                   (("C3-01", "C1-01"), "p", "d", "t"): pytest.approx(68.0), (("C1-01",), "p", "d", "alone"): 9.0}
    again = comp.compile_change_sets(scored, opened.unionByName(out.select(opened.columns)), NOW)
    assert again.count() == 0


def test_shard_prefix_keeps_all_but_the_digits(spark):
    day = dt.date(2026, 6, 30)
    state = spark.createDataFrame([(day, "p", "d", f"log_202601{k:02d}", 10) for k in range(1, 31)],
                                  "snapshot_date date, project_id string, dataset_id string, table_id string, "
                                  "total_logical_bytes bigint")
    row = detectors.detect_date_shards(state).first()
    assert (row.family_prefix, row.shards) == ("log_", 30)


def test_watchdog_without_a_table_matches_nothing(spark):
    cards = spark.createDataFrame([("a", "VERIFIED", "d", "t", 10.0), ("b", "VERIFIED", None, None, 0.0)],
                                  "change_set_id string, state string, target_dataset string, target_table string, "
                                  "gross_monthly_savings_usd double")
    jobs = spark.createDataFrame([("SELECT 1 FROM d.t", 2.0), ("SELECT 1 FROM d.t", 5.0), ("SELECT 2", 9.0), (None, 9.0)],
                                 "query_preview string, est_cost_usd double")
    assert [(r.change_set_id, r.matches, r.monthly_usd) for r in verification.cost_watchdogs(cards, jobs).collect()] == [
        ("a", 2, 30.0)]


def test_watchdog_finds_its_table_anywhere_in_a_text(spark):
    targets = [("a", "d", "t"), ("b", "x.d", "t"), ("c", "d", "t.u"), ("d", "é", "t"), ("e", "d", "T"), ("f", "", "t")]
    cards = spark.createDataFrame([(i, "VERIFIED", d, t, 0.0) for i, d, t in targets],
                                  "change_set_id string, state string, target_dataset string, target_table string, "
                                  "gross_monthly_savings_usd double")
    texts = ["d.t", "FROM `p.x.d.t` JOIN d.t", "ad.tab", "d.t.u", "é.t é.t", "..d.t", "d t", "d.", ".t", "", "D.T"]
    jobs = spark.createDataFrame([(t, 7.0) for t in texts], "query_preview string, est_cost_usd double")
    found = verification.cost_watchdogs(cards, jobs)
    assert {r.change_set_id: r.matches for r in found.collect()} == {
        i: n for i, d, t in targets if (n := sum(f"{d}.{t}" in text for text in texts))}
    assert "NestedLoopJoin BuildRight, Inner, (instr" not in found._jdf.queryExecution().toString()


def test_settings_in_force(spark):
    at = lambda d: dt.datetime(2026, 1, d)
    log = spark.createDataFrame([
        ("c1", "k", "SET", "1", at(1)), ("c3", "k", "SET", "3", at(2)), ("c2", "k", "SET", "2", at(2)),
        ("c4", "gone", "SET", "1", at(1)), ("c5", "gone", "RESET", None, at(2)),
        ("c6", "empty", "SET", "1", at(1)), ("c7", "empty", "SET", None, at(2)), ("c8", "null", "SET", "null", at(1)),
    ], "change_id string, key string, action string, value_json string, changed_at timestamp").selectExpr(
        "*", "'me' changed_by", "'' note")
    assert {r.key: r.value_json for r in config.settings_in_force(log).collect()} == {"k": "3", "null": "null"}


def test_union_of_findings_has_no_report_limits(spark, monkeypatch):
    limits = []
    monkeypatch.setattr(detectors, "first_rows", lambda found, top, by: limits.append(top) or found)
    detect.all_findings(Run(spark, data_dir("sf0.001"), shared=True))
    assert limits == [None] * 6


def test_no_limit_means_every_row(spark):
    found = spark.createDataFrame([("p", "d", f"t{k}", float(k)) for k in range(9)],
                                  "target_project string, target_dataset string, target_table string, cost double")
    assert detectors.first_rows(found, None, "cost").count() == 9
    assert [r.cost for r in detectors.first_rows(found, 2, "cost").collect()] == [8.0, 7.0]


def stored(spark, rows):
    """The change-set table with these sets: (id, rules, class, target, region, net, other columns)."""
    schema = read_table(spark, data_dir("odd"), "change_sets").schema
    base = {"state": "PENDING_REVIEW", "expires_at": dt.datetime(2026, 8, 1), "created_at": NOW, "approvals": [], "state_history": []}
    out = []
    for i, rules, cls, target, region, net, more in rows:
        row = base | dict(zip(("target_project", "target_dataset", "target_table"), target)) | {
            "change_set_id": i, "rule_ids": rules, "apply_class": cls, "target_region": region, "net_monthly_value_usd": Decimal(net),
            "gross_monthly_savings_usd": Decimal(net)} | more
        out.append(tuple(row.get(f.name) for f in schema))
    return spark.createDataFrame(out, schema)


def night(cs, scored, dataset=None):
    found = comp.in_dataset(scored, dataset)
    kept = comp.update_cards(cs, found, NOW, dataset)
    added = comp.compile_change_sets(found, lifecycle.open_rows(kept, NOW), NOW)
    return kept.unionByName(comp.as_store_rows(added, cs.schema).withColumn("outcome", F.lit("ADDED"))).checkpoint()


def test_nightly_update_gives_each_set_one_outcome(spark):
    signed = [{"principal": "a@x.com", "at": NOW, "role": "OWNER"}]
    cs = stored(spark, [
        ("expired", ["W-02"], 1, ("p1", None, None), "us", 5, {"expires_at": NOW}),
        ("again", ["W-02"], 1, ("p2", None, None), "us", 5, {}),
        ("signed", ["W-02"], 1, ("p3", None, None), "us", 5, {"approvals": signed}),
        ("loses", ["C2-01"], 2, ("p", "d", "l"), "us", -1, {}),
        ("saved", ["C2-01"], 2, ("p", "d", "s"), "us", -1, {}),
        ("no-op", ["W-03"], 3, ("p", "R", "r"), "us", -1, {"proposed_change_json": '{"no_op": true}'}),
        ("folded", ["C1-01", "C3-01"], 3, ("p", "d", "t"), "us", 1, {}),
        ("applied", ["C3-05"], 3, ("p", "d", "a"), "us", -7, {"state": "APPLIED"}),
        ("old", ["C3-02"], 3, ("p", "d", "o"), None, 3, {})])
    scored = spark.createDataFrame([
        finding("W-02", ("p1", None, None), 6.0), finding("W-02", ("p2", None, None), 7.0), finding("W-02", ("p2", None, None), 8.0, region="eu"),
        finding("W-02", ("p3", None, None), 9.0), finding("C2-01", ("p", "d", "s"), 4.0, apply_class=2),
        finding("C3-01", ("p", "d", "t"), 60.0, 100.0), finding("C1-01", ("p", "d", "t"), 20.0, 100.0, apply_class=1),
        finding("C3-02", ("p", "d", "o"), 11.0, region="eu"), finding("W-03", ("p", "R", "q"), -2.0, diagnosis_kind="PROPERLY_SIZED"),
        finding("W-03", ("p", "R", "z"), -2.0)], SCORED)
    after = night(cs, scored)
    out = {r.change_set_id: (r.outcome, r.state, float(r.net_monthly_value_usd), len(r.state_history)) for r in after.collect()}
    pending = "PENDING_REVIEW"
    assert {k: v for k, v in out.items() if not k.startswith("cs-")} == {
        "expired": ("EXPIRED", "EXPIRED", 5, 1), "again": ("REPRICED", pending, 7, 1), "signed": ("UNCHANGED", pending, 5, 0),
        "loses": ("RETIRED", "RETIRED", -1, 1), "saved": ("REPRICED", pending, 4, 1), "no-op": ("UNCHANGED", pending, -1, 0),
        "folded": ("REPRICED", pending, pytest.approx(68), 1), "applied": ("UNCHANGED", "APPLIED", -7, 0), "old": ("REPRICED", pending, 11, 1)}
    added = {(r.target_project, r.target_table, r.target_region, float(r.net_monthly_value_usd)) for r in after.where("outcome = 'ADDED'").collect()}
    assert added == {("p1", None, "us", 6.0), ("p2", None, "eu", 8.0), ("p", "q", "us", -2.0)}
    new = after.where("target_project = 'p1' and outcome = 'ADDED'").first()
    assert new.finding_summary and new.execution_route and new.proposed_change_json and new.expires_at > NOW and new.rule_ids == ["W-02"]

    once_more = night(after.drop("outcome"), scored)
    assert {r.outcome for r in once_more.collect()} == {"REPRICED", "UNCHANGED"} and once_more.count() == after.count()


def test_nightly_update_of_one_dataset(spark):
    cs = stored(spark, [("here", ["C2-01"], 2, ("p", "d", "t"), "us", -1, {}), ("there", ["C2-01"], 2, ("p", "e", "t"), "us", -1, {}),
                        ("nowhere", ["W-02"], 2, ("p", None, None), "us", -1, {})])
    scored = spark.createDataFrame([finding("C3-05", ("p", d, "x"), 5.0) for d in ("d", "e", None)], SCORED)
    out = night(cs, scored, "d")
    assert {(r.change_set_id, r.outcome) for r in out.where("outcome != 'ADDED'").collect()} == {
        ("here", "RETIRED"), ("there", "UNCHANGED"), ("nowhere", "RETIRED")}
    assert {r.target_dataset for r in out.where("outcome = 'ADDED'").collect()} == {"d", None}


def test_owner_label_and_code_owner_come_first(spark):
    day = dt.date(2026, 7, 1)
    state = spark.createDataFrame([(day, "p", "d", "t", 'CREATE TABLE x OPTIONS(labels=[("cost", "1"), ("team", "growth")])'), (day, "p", "d", "u", None)],
                                  "snapshot_date date, project_id string, dataset_id string, table_id string, ddl string")
    cards = spark.createDataFrame([("a", "p", "d", "t", "PR_HANDOFF"), ("b", "p", "d", "u", "PR_HANDOFF"), ("c", "p", "d", "u", "AUTO")],
                                  "change_set_id string, target_project string, target_dataset string, target_table string, execution_route string")
    jobs = spark.createDataFrame([("ann@x.com", ("p", "d", "u"))],
                                 "user_email string, destination_table struct<project_id:string,dataset_id:string,table_id:string>")
    sa = read_table(spark, data_dir("odd"), "service_account_owners")
    out = {r.change_set_id: (r.owner_principal, r.owner_source) for r in directory.accountable_owners(cards, jobs, sa, state, "code@x.com").collect()}
    assert out == {"a": ("growth", "LABEL"), "b": ("code@x.com", "CODE_OWNER"), "c": ("ann@x.com", "TOP_WRITER")}


def test_moving_to_a_reservation_is_no_saving_by_itself(spark):
    applied = dt.datetime(2026, 6, 1)
    family = {"query_hash": "q", "execs": 10, "bytes_per_exec": 60.0, "slot_ms_per_exec": 60.0, "p95_ms": 5,
              "od_bytes_per_exec": 100.0 * 2 ** 40, "resv_slot_ms_per_exec": 3.6e6}
    plan = json.dumps({"families": [family]})
    cs = stored(spark, [(basis, ["C4-01"], 4, ("p", "queries", "q"), "us", 5, {
        "state": "APPLIED", "applied_at": applied, "verification_plan_json": plan, "savings_basis": basis}) for basis in ("BYTES_ON_DEMAND", "SLOT_EDITIONS", "MIXED")])
    # After the change five runs bill half the bytes on demand, five as much slot time as before on a reservation.
    runs = [("us", "p", f"j{k}", "q", dt.datetime(2026, 6, 2), "ON_DEMAND" if k < 5 else "RESERVATION", 50 * 2 ** 40 if k < 5 else 7, 3_600_000, 5, 0.06, None)
            for k in range(10)]
    jobs = spark.createDataFrame(runs, "region string, project_id string, job_id string, query_hash string, creation_time timestamp, billing_mode string, "
                                 "total_bytes_billed bigint, total_slot_ms bigint, duration_ms bigint, slot_rate_usd double, "
                                 "referenced_tables array<struct<project_id:string,dataset_id:string,table_id:string>>")
    cfg = config.config_row(spark.createDataFrame([], config.CONFIG_SCHEMA))
    state = read_table(spark, data_dir("odd"), "table_state_daily")
    out = {r.change_set_id: r.realized_monthly_usd for r in verification.verify_change_sets(cs, jobs, state, cfg, NOW).collect()}
    price = cfg.first().on_demand_usd_per_tib
    saved = round(50 * 5 * 30 / 14 * float(price), 2)
    assert out == {"BYTES_ON_DEMAND": pytest.approx(saved), "SLOT_EDITIONS": 0.0, "MIXED": pytest.approx(saved)}


def test_stored_run_keeps_shared_views_and_repeats_no_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="slotscope-stored-")
    jobs = read_table(spark, data_dir("odd"), "jobs_events").withColumn(
        "project_id", F.when(F.pmod(F.hash("job_id"), F.lit(7)) > 0, F.col("project_id")))  # some have no project
    jobs.unionByName(jobs).write.parquet(f"{folder}/jobs_events.parquet")
    plain, stored = (Run(spark, folder, shared=True, stored=kept) for kept in (False, True))
    rows = [sorted(map(repr, run.jobs(30).collect())) for run in (plain, stored)]
    assert rows[0] == rows[1] and any("project_id=None" in row for row in rows[0])
    for seen in (stored.jobs(30), stored.jobs(90).where("project_id IS NOT NULL")):
        assert "Exchange" not in seen._jdf.queryExecution().executedPlan().toString()
