"""Lineage jobs on hand-made rows and against plain loops over the sample telemetry."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slotscope.operators import lineage
from slotscope.plans import views
from slotscope.plans.context import Run
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
JOB = ("region string, project_id string, job_id string, user_email string, statement_type string, state string, cache_hit boolean, "
       "creation_time timestamp, start_time timestamp, end_time timestamp, query_preview string, est_cost_usd double, "
       f"referenced_tables array<{lineage.TABLE_TYPE}>, destination_table {lineage.TABLE_TYPE}")


def at(minute):
    return dt.datetime(2026, 6, 20) + dt.timedelta(minutes=minute)


def table(name):
    return None if name is None else ("p", *name.split(".")) if "." in name else ("p", "d", name)


def job(spark, rows):
    """Jobs from (reads, writes, changes to the other columns)."""
    base = {"region": "us", "project_id": "p", "user_email": "a@x.com", "statement_type": "SELECT", "state": "DONE", "cache_hit": False,
            "creation_time": at(0), "start_time": at(0), "end_time": at(1), "query_preview": None, "est_cost_usd": 1.0}
    names = [c.split()[0] for c in JOB.split(", ")]
    out = []
    for i, (reads, writes, change) in enumerate(rows):
        row = base | {"job_id": f"j{i}", "referenced_tables": reads and [table(r) for r in reads], "destination_table": table(writes)} | change
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, JOB)


def test_dead_chains(spark):
    chain = [([f"c{i}"], f"c{i + 1}", {}) for i in range(40)]
    jobs = job(spark, [
        *chain, (["c40"], None, {}), ([], "c0", {}),                        # a long chain that is used in the end
        (["r1"], "r2", {}), (["r2"], "r3", {}), (["r3", "r3"], "r1", {}),    # a ring that feeds itself
        ([], "r1", {"est_cost_usd": None}), (["s"], "s", {}),               # and a table that reads itself
        (["m"], "_tmp.x", {}), ([], "m", {}),                               # a result for one person is a use
        (["q"], None, {"statement_type": "SCRIPT"}), ([], "q", {"statement_type": None}), (None, "r2", {})])
    out = {r.table_id: (r.write_jobs, r.monthly_cost_usd, r.feeds_tables) for r in lineage.dead_table_chains(jobs, jobs).collect()}
    assert out == {"r1": (2, 1.0, 1), "r2": (2, 2.0, 1), "r3": (1, 1.0, 1), "s": (1, 1.0, 0), "q": (1, 1.0, 0)}


def live_by_search(edges, used):
    live, todo = set(used), list(used)
    while todo:
        t = todo.pop()
        for a, b in edges:
            if b == t and a != b and a not in live:
                live.add(a)
                todo.append(a)
    return live


def test_liveness_equals_search_on_random_graphs(spark):
    rng = random.Random(3)
    for nodes, n in ((30, 30), (60, 55), (60, 120)):
        edges = [(f"t{rng.randrange(nodes)}", f"t{rng.randrange(nodes)}") for _ in range(n)]
        used = {f"t{rng.randrange(nodes)}" for _ in range(4)}
        found = lineage.live_tables(spark.createDataFrame(edges, "source string, target string"),
                                    spark.createDataFrame([(u,) for u in used], "table string"))
        assert sorted(r.table for r in found.collect()) == sorted(live_by_search(edges, used))


def test_repeats_with_writes_between_before_and_after(spark):
    q = lambda text, created, **more: (["t"], None, {"query_preview": text, "creation_time": at(created), "start_time": at(created + 1), "end_time": at(created + 5)} | more)
    write = lambda name, end: (None, name, {"creation_time": at(0), "end_time": at(end), "statement_type": "INSERT", "query_preview": None})
    jobs = job(spark, [
        q("same", 10), q("same", 20), q("same", 22), q("same", 40), q("same", 60), q("same", 80, cache_hit=True),
        q("select NOW()", 10), q("select NOW()", 20), q("x" * 1024, 10), q("x" * 1024, 20), q("once", 10),
        q("other", 100), q("other", 110, referenced_tables=[("p", "d", "u")]), q("same", 70, project_id="p2"),
        q("edge", 200), q("edge", 205), q("edge", 206),
        write("t", 9), write("t", 30), write("u", 101), write("t", 201)])
    out = {(r.project_id, r.query_preview): (r.runs, r.wasted_runs, r.wasted_usd) for r in lineage.repeated_query_waste(jobs, jobs, AS_OF).collect()}
    # Created at 20 and 22: after the first run and before the write at 30. At 40: the write came between. At 60: nothing since 40.
    assert out == {("p", "same"): (5, 3, 3.0)}


def waste_by_loops(runs, writes):
    groups, out = {}, {}
    for r in runs:
        groups.setdefault((r.project_id, r.query_preview), []).append(r)
    for key, rows in groups.items():
        wasted = [r for r in rows if any(
            e is not r and e.end_time <= r.creation_time and not any(
                e.start_time <= w <= r.creation_time for t in set(r.referenced_tables) for w in writes.get(t, []))
            for e in rows)]
        if wasted:
            out[key] = (len(rows), len(wasted), round(sum(r.est_cost_usd or 0.0 for r in wasted), 9))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_waste_equals_loops_over_sample(spark, folder):
    run = Run(spark, data_dir(folder))
    text = F.upper("query_preview")
    runs = run.costed(30).where("statement_type = 'SELECT' and state = 'DONE' and cache_hit is not true and start_time is not null "
                                "and end_time is not null and size(referenced_tables) > 0 and length(query_preview) < 1024").where(
        ~text.rlike(r"(CURRENT_TIMESTAMP|CURRENT_DATE|NOW|RAND|SESSION_USER)\(\)")).collect()
    writes = {}
    for r in run.t.jobs_events.where("end_time is not null").select("project_id", "destination_table", "end_time").collect():
        d = r.destination_table
        if d is not None and d.dataset_id is not None and d.table_id is not None:
            writes.setdefault((d.project_id or r.project_id, d.dataset_id, d.table_id), []).append(r.end_time)
    got = {(r.project_id, r.query_preview): (r.runs, r.wasted_runs, round(r.wasted_usd, 9)) for r in views.repeated_query_waste(spark, data_dir(folder)).collect()}
    expected = waste_by_loops(runs, writes)
    assert got.keys() == expected.keys() and expected
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_runs_of_no_duration_do_not_excuse_themselves(spark):
    same = {"query_preview": "q", "creation_time": at(5), "start_time": at(5), "end_time": at(5)}
    jobs = job(spark, [(["t"], None, same), (["t"], None, same | {"query_preview": "r"}), (["t"], None, same | {"query_preview": "r"})])
    out = [(r.query_preview, r.runs, r.wasted_runs) for r in lineage.repeated_query_waste(jobs, jobs, AS_OF).collect()]
    assert out == [("r", 2, 2)]


def test_blast_radius(spark):
    sql = lambda text: '{"definition": "%s"}' % text
    day, before = dt.date(2026, 7, 1), dt.date(2026, 6, 30)
    objects = spark.createDataFrame([
        (day, "us", "VIEW", "p", "d", "v1", sql("SELECT * FROM D.T")), (day, "us", "VIEW", "p", "d", "v1", sql("SELECT 1 FROM `p.d.t`")),
        (day, "eu", "VIEW", "p", "d", "v1", sql("SELECT * FROM x JOIN p.d.t ON 1 = 1")), (day, "us", "VIEW", "q", "d", "v2", sql("SELECT * FROM d.t")),
        (day, "us", "VIEW", "p", "d", "v3", sql("SELECT 'FROM p.d.t' -- FROM p.d.t")), (day, "us", "VIEW", "p", "d", "v4", '{"definition": "FROM p.d.t'),
        (day, "us", "VIEW", "p", "d", "v5", "{}"), (before, "us", "VIEW", "p", "d", "old", sql("SELECT * FROM p.d.t")),
        (before, "us", "SCHEDULED_QUERY", "p", None, "s", sql("SELECT * FROM p.d.t")), (day, "us", "TABLE_CONSTRAINT", "p", "d", "c", sql("SELECT * FROM p.d.t"))],
        "snapshot_date date, region string, kind string, project_id string, dataset_id string, object_id string, raw_json string")
    cs = spark.createDataFrame([("a", "APPROVED", "p", "d", "t"), ("b", "PENDING_REVIEW", "p", "d", "t"), ("c", "SCHEDULED", "p", "d", "none"),
                                ("x", "APPLIED", "p", "d", "t"), ("y", "APPROVED", "p", "queries", "t"), ("z", "APPROVED", None, "d", "t")],
                               "change_set_id string, state string, target_project string, target_dataset string, target_table string")
    jobs = job(spark, [(["t", "t"], "u", {}), (["t"], "u", {"user_email": " A@X.com ", "creation_time": at(9)}), (["t"], "t", {"user_email": None}),
                       (["t"], "_anon.x", {"user_email": "b@x.com"}), (["T"], "w", {"user_email": "c@x.com"})])
    out = sorted(tuple(r) for r in lineage.blast_radius(cs, jobs, objects).collect())
    assert out == [("a", 2, 0, 1, 2, 1, at(9)), ("b", 2, 0, 1, 2, 1, at(9)), ("c", 0, 0, 0, 0, 0, None)]
