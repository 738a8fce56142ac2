"""Change-set lifecycle on the sample change-set store and hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotscope.operators import compile as comp
from slotscope.operators import lifecycle
from slotscope.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def store(spark):
    return read_table(spark, data_dir("odd"), "change_sets")


def test_expire_is_idempotent_and_appends_history(spark):
    cs = store(spark)
    once = lifecycle.expire_stale(cs, AS_OF).cache()
    twice = lifecycle.expire_stale(once, AS_OF)
    a = {r.change_set_id: (r.state, r.history_entries) for r in lifecycle.history_summary(once).collect()}
    b = {r.change_set_id: (r.state, r.history_entries) for r in lifecycle.history_summary(twice).collect()}
    assert a == b
    due = cs.where((F.col("state") == "PENDING_REVIEW") & (F.col("expires_at") <= F.lit(AS_OF.replace(tzinfo=None))))
    for r in due.select("change_set_id", F.size("state_history").alias("n")).collect():
        assert a[r.change_set_id] == ("EXPIRED", r.n + 1)
    assert once.count() == cs.count()


def test_two_person_rule_counts_case_and_space_variants_once(spark):
    rows = [("cs-1", 3, [], [("Ann@x.com", None, "A"), (" ann@x.com ", None, "A")]),
            ("cs-2", 3, [], [("ann@x.com", None, "A"), ("bob@x.com", None, "B")]),
            ("cs-3", 1, [], [("ann@x.com", None, "A")]),
            ("cs-4", 1, ["REQUIRES_TWO_PERSON_APPROVAL"], [("ann@x.com", None, "A"), (None, None, "B")]),
            ("cs-5", 2, None, None)]
    cs = spark.createDataFrame(
        [(i, "PENDING_REVIEW", c, n, a) for i, c, n, a in rows],
        "change_set_id string, state string, apply_class bigint, risk_notes array<string>, "
        "approvals array<struct<principal:string,at:timestamp,role:string>>")
    out = {r.change_set_id: (r.distinct_approvers, r.required, r.approved)
           for r in lifecycle.approval_decisions(cs).collect()}
    assert out == {"cs-1": (1, 2, False), "cs-2": (2, 2, True), "cs-3": (1, 1, True), "cs-4": (1, 2, False),
                   "cs-5": (0, 1, False)}


def test_reject_snoozes_by_reason(spark):
    cs = store(spark)
    out = lifecycle.reject_and_snooze(cs, AS_OF)
    pend = cs.where(F.col("state") == "PENDING_REVIEW").select("change_set_id", "rejection_reason")
    for r in out.join(pend.withColumnRenamed("rejection_reason", "old"), "change_set_id").collect():
        assert r.state == "REJECTED"
        days = lifecycle.SNOOZE_DAYS.get(r.old or "OTHER", lifecycle.DEFAULT_SNOOZE_DAYS)
        assert r.snooze_until == AS_OF.replace(tzinfo=None) + dt.timedelta(days=days)


def test_dedupe_against_open_sets(spark):
    findings = spark.createDataFrame(
        [("C3-01", 3, "p", "d", "t"), ("C1-01", 1, "p", "d", "t"), ("C1-01", 1, "p", "d", "u"),
         ("C2-01", 2, "p", None, None), ("C1-05", 1, "p", "slotscope_ops", None), ("C1-05", 1, "p", "d", None)],
        "rule_id string, apply_class int, target_project string, target_dataset string, target_table string")
    open_sets = spark.createDataFrame(
        [(["C3-01"], 3, "p", "d", "t"), (["C2-01", "C2-02"], 2, "p", None, None)],
        "rule_ids array<string>, apply_class bigint, target_project string, target_dataset string, "
        "target_table string")
    kept = {(r.rule_id, r.target_dataset, r.target_table) for r in comp.dedupe_against_open(findings, open_sets).collect()}
    assert kept == {("C1-01", "d", "u"), ("C1-05", "d", None)}


def test_card_buckets_take_latest_matching_note(spark):
    t = dt.datetime(2026, 6, 1)
    cs = spark.createDataFrame(
        [("cs-1", "FAILED", t, [("PENDING_REVIEW", t, "a", "n0"), ("FAILED", t, "a", "first"),
                                 ("FAILED", t, "a", "second")]),
         ("cs-2", "ROLLED_BACK", t, [("ROLLED_BACK", t + dt.timedelta(days=2), "a", "late"),
                                      ("ROLLED_BACK", t, "a", "early")]),
         ("cs-3", "APPLIED", t, [])],
        "change_set_id string, state string, expires_at timestamp, "
        "state_history array<struct<state:string,at:timestamp,actor:string,note:string>>"
    ).withColumn("snooze_until", F.lit(None).cast("timestamp"))
    out = {r.change_set_id: (r.bucket, r.last_note) for r in lifecycle.card_buckets(cs, AS_OF).collect()}
    assert out == {"cs-1": ("failed", "second"), "cs-2": ("rolled_back", "late")}


STATES = ["PENDING_REVIEW", "APPROVED", "SCHEDULED", "REJECTED", "ROLLED_BACK", "FAILED", "EXPIRED", "APPLIED", "RETIRED", "approved", None]


def test_reopen_requests(spark):
    t = dt.datetime(2026, 6, 1)
    rows = [(f"cs-{i}", s, t, [("x@y.com", t, "FINOPS")] if i % 2 else None, [("OLD", t, "a", "n")] if i % 3 else None) for i, s in enumerate(STATES)]
    cs = spark.createDataFrame(rows, "change_set_id string, state string, snooze_until timestamp, "
                               "approvals array<struct<principal:string,at:timestamp,role:string>>, "
                               "state_history array<struct<state:string,at:timestamp,actor:string,note:string>>")
    asked = [(r[0], q) for r in rows for q in ("UNSNOOZE", "SEND_BACK")] + [("cs-0", "DELETE"), ("cs-0", None), ("cs-99", "UNSNOOZE")]
    requests = spark.createDataFrame(asked, "change_set_id string, request string")
    out = {(r.change_set_id, r.request): r for r in lifecycle.reopen(cs, requests, AS_OF).collect()}
    assert len(out) == len(asked)
    assert {k for k, r in out.items() if r.accepted} == {
        ("cs-1", "SEND_BACK"), ("cs-2", "SEND_BACK"), *((f"cs-{i}", "UNSNOOZE") for i in (3, 4, 5, 6))}
    for (cs_id, request), r in out.items():
        old = next((x for x in rows if x[0] == cs_id), None)
        if r.accepted:
            entry = r.state_history[-1]
            assert r.state == "PENDING_REVIEW" and r.approvals == [] and len(r.state_history) == len(old[4] or []) + 1 and r.reason is None
            assert entry.state == "PENDING_REVIEW" and entry.at == AS_OF.replace(tzinfo=None)
            assert r.snooze_until == (None if request == "UNSNOOZE" else t)
        elif old:
            assert (r.state, r.snooze_until, len(r.approvals or []), len(r.state_history or [])) == (old[1], t, len(old[3] or []), len(old[4] or []))
            assert r.reason in ("NOT_ALLOWED_IN_STATE", "UNKNOWN_REQUEST", "UNKNOWN_CHANGE_SET")
    assert out["cs-99", "UNSNOOZE"].reason == "UNKNOWN_CHANGE_SET" and out["cs-0", "DELETE"].reason == "UNKNOWN_REQUEST"

    after = lifecycle.with_reopened(cs, lifecycle.reopen(cs, requests, AS_OF)).checkpoint()
    assert after.count() == len(rows)
    assert lifecycle.reopen(after, requests.where("request in ('UNSNOOZE', 'SEND_BACK')"), AS_OF).where("accepted").count() == 0


def test_illegal_moves_are_refused(spark):
    cs = spark.createDataFrame([("a", "PENDING_REVIEW", None), ("b", "APPLIED", None), ("c", "RETIRED", None)],
                               "change_set_id string, state string, state_history array<struct<state:string,at:timestamp,actor:string,note:string>>")
    events = spark.createDataFrame([("a", "APPROVED"), ("b", "APPROVED"), ("c", "PENDING_REVIEW"), ("d", "EXPIRED")], "change_set_id string, new_state string")
    moved = {r.change_set_id: (r.state, len(r.state_history or [])) for r in lifecycle.transition(cs, events, AS_OF).collect()}
    assert moved == {"a": ("APPROVED", 1), "b": ("APPLIED", 0), "c": ("RETIRED", 0)}
    refused = {r.change_set_id: r.reason for r in lifecycle.refused_moves(cs, events).collect()}
    assert refused == {"b": "NOT_ALLOWED_IN_STATE", "c": "NOT_ALLOWED_IN_STATE", "d": "UNKNOWN_CHANGE_SET"}


def test_review_queue_by_director_and_expiry(spark):
    cs = store(spark).where("state = 'PENDING_REVIEW'")
    ids = sorted(r.change_set_id for r in cs.collect())
    teams = spark.createDataFrame([(i, "Ann" if k % 2 else "Bob") for k, i in enumerate(ids)], "change_set_id string, director_name string")
    mine = lifecycle.review_queue(cs, director="Ann", directors=teams, order_by="expires_at").orderBy("rank").collect()
    expiry = {r.change_set_id: r.expires_at for r in cs.collect()}
    assert [r.change_set_id for r in mine] == sorted(ids[1::2], key=lambda i: (expiry[i], i)) and mine[0]["rank"] == 1
