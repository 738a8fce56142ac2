"""Invariants of whole jobs on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotscope.operators import collect
from slotscope.plans import capacity, manage, views
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deoverlap_breakdown_identity(spark, folder):
    r = manage.deoverlap_savings_total(spark, data_dir(folder)).first()
    assert r.naive_total - r.double_counting_removed - r.spend_cap_removed == pytest.approx(r.total, abs=0.02)
    assert r.total <= r.naive_total + 1e-9
    if r.compute_ceiling_usd is not None:
        assert r.compute_usd <= r.compute_ceiling_usd + 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_and_timeline_bounds(spark, folder):
    prof = capacity.slot_profile_minutes(spark, data_dir(folder))
    assert prof.where(F.col("busy_minutes") > F.col("total_minutes")).count() == 0
    assert prof.where(F.col("p50_all") > F.col("p95_all")).count() == 0
    sizing = capacity.capacity_sizing(spark, data_dir(folder))
    assert sizing.where((F.col("max_slots") < F.col("baseline") + 50) | (F.col("baseline") % 50 != 0)
                        | (F.col("max_slots") % 50 != 0)).count() == 0
    tl = capacity.slot_timeline(spark, data_dir(folder))
    assert tl.groupBy("pool").count().where("count > 62").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shares_sum_to_one_and_costs_are_preserved(spark, folder):
    from slotscope.operators import attribution
    from slotscope.plans.context import Run
    run = Run(spark, data_dir(folder))
    shares = attribution.job_table_shares(run.costed(90), run.sizes)
    per_job = shares.groupBy("region", "billing_project", "job_id").agg(F.sum("share").alias("s"))
    assert per_job.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    rw = views.table_read_write(spark, data_dir(folder)).agg(F.sum("est_cost_usd_reads")).first()[0] or 0.0
    jobs = (run.costed(90).where(F.size(F.array_compact("referenced_tables")) > 0)
            .agg(F.sum("est_cost_usd")).first()[0] or 0.0)
    assert rw == pytest.approx(jobs, rel=1e-9, abs=1e-6)


def test_hydration_never_overwrites_text(spark):
    t = dt.datetime(2026, 6, 1)
    jobs = spark.createDataFrame([("r", "p", "1", "h", "keep me", t), ("r", "p", "2", "h", None, t),
                                  ("r", "q", "3", "h", None, t)],
                                 "region string, project_id string, job_id string, query_hash string, "
                                 "query_preview string, creation_time timestamp")
    hydrated = collect.hydrate_previews(jobs)
    out = {r.job_id: r.query_preview for r in collect.apply_hydration(jobs, hydrated).collect()}
    assert out == {"1": "keep me", "2": "keep me", "3": None}


def test_approximate_families_within_bounds(spark):
    folder = data_dir("sf0.01")
    exact = {r.query_hash: r for r in views.query_families(spark, folder).collect()}
    approx = {r.query_hash: r for r in views.query_families_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    from slotscope.plans.context import Run
    run = Run(spark, folder)
    durations = {}
    for r in run.costed(28).where(F.col("query_hash").isNotNull() & F.col("duration_ms").isNotNull()).select(
            "query_hash", "duration_ms").collect():
        durations.setdefault(r.query_hash, []).append(r.duration_ms)
    for h, e in exact.items():
        a = approx[h]
        assert a.executions == e.executions and a.est_cost_usd == pytest.approx(e.est_cost_usd)
        assert abs(a.distinct_users - e.distinct_users) <= max(1, 0.05 * e.distinct_users)
        vals = sorted(durations.get(h, []))
        for got, p in ((a.p50_duration_ms, 0.5), (a.p95_duration_ms, 0.95)):
            if not vals:
                continue
            rank = sum(1 for v in vals if v <= got)
            exact_rank = -(-len(vals) * int(p * 100) // 100)
            assert abs(rank - exact_rank) <= max(1, 0.01 * e.executions)
