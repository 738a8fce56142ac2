"""Ingest and maintenance jobs: idempotent upserts, monotone merges,
snapshot slices, checksums and streams agreeing with the batch path."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from slotscope.functions.columns import JOB_KEY
from slotscope.operators import collect, maintenance
from slotscope.plans.collect import archive_table
from slotscope.sources.slices import SlicedTable
from slotscope.sources.tables import read_table
from tests.conftest import data_dir

AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"slotscope-{prefix}-")


def test_job_upsert_is_idempotent_and_never_regresses(spark):
    src = read_table(spark, data_dir("odd"), "jobs_events")
    target, audit = fresh("jobs") + "/t", fresh("audit") + "/a"
    n1 = collect.upsert_jobs(spark, src, target, audit, AS_OF)
    first = spark.read.parquet(target)
    rows1 = sorted(map(tuple, first.select(*JOB_KEY, "state", "end_time", "total_slot_ms").collect()))
    collect.upsert_jobs(spark, src, target, audit, AS_OF)
    second = spark.read.parquet(target)
    rows2 = sorted(map(tuple, second.select(*JOB_KEY, "state", "end_time", "total_slot_ms").collect()))
    assert n1 > 0 and rows1 == rows2
    assert second.groupBy(*JOB_KEY).count().where("count > 1").count() == 0
    # A stale RUNNING version arriving later never replaces a finished job.
    done = second.where(F.col("end_time").isNotNull()).limit(1)
    stale = done.withColumns({"state": F.lit("RUNNING"), "end_time": F.lit(None).cast("timestamp"),
                              "collected_at": F.col("collected_at") + F.expr("INTERVAL 1 DAY")}).drop("creation_date")
    merged = collect.merge_jobs(done.drop("creation_date"), collect.latest_versions(stale))
    assert merged.first().state == done.first().state
    assert spark.read.parquet(audit).count() == 2


def test_watermark_is_read_from_the_latest_day_alone(spark):
    times = [dt.datetime(2026, 6, day, hour) for day in (1, 2, 3) for hour in (5, 9)]
    jobs = spark.createDataFrame([(t, t.date()) for t in times], "creation_time timestamp, creation_date date")
    target = fresh("jobs") + "/t"
    collect.write_partitions(jobs, target, ["creation_date"])
    for file in pathlib.Path(target, "creation_date=2026-06-02").glob("*.parquet"):
        file.write_text("broken, made up for the test: reading this day would fail")
    start, end = collect.load_window(spark, target, AS_OF)
    assert (start, end) == (dt.datetime(2026, 6, 2, 9, tzinfo=dt.timezone.utc), AS_OF)


def test_first_job_load_counts_its_rows_and_may_be_empty(spark):
    src = read_table(spark, data_dir("odd"), "jobs_events")
    target, audit = fresh("jobs") + "/t", fresh("audit") + "/a"
    assert collect.upsert_jobs(spark, src, target, audit, AS_OF - dt.timedelta(days=4000)) == 0
    assert collect.read_or_none(spark, target) is None
    n = collect.upsert_jobs(spark, src.unionByName(src), target, audit, AS_OF)
    assert n == spark.read.parquet(target).count() == src.where(F.col("creation_time").between(
        AS_OF - dt.timedelta(days=180), AS_OF - dt.timedelta(microseconds=1))).select(*JOB_KEY).distinct().count()
    assert sorted(r.rows for r in spark.read.parquet(audit).collect()) == [0, n]


def test_hourly_merge_is_monotone(spark):
    key = "region string, hour_ts timestamp, project_id string, reservation_id string"
    t = dt.datetime(2026, 6, 1, 10)
    old = spark.createDataFrame([("us", t, "p", "r", 100, 3, None), ("us", t, "q", "r", 50, 1, "demo-seed")],
                                key + ", total_slot_ms bigint, jobs bigint, run_id string")
    new = spark.createDataFrame([("us", t, "p", "r", 80, 5), ("us", t, "q", "r", 999, 9), ("eu", t, "p", "r", 7, 1)],
                                key + ", total_slot_ms bigint, jobs bigint")
    out = {(r.region, r.project_id): (r.total_slot_ms, r.jobs) for r in collect.merge_hourly(old, new).collect()}
    assert out == {("us", "p"): (100, 5), ("us", "q"): (50, 1), ("eu", "p"): (7, 1)}
    again = collect.merge_hourly(collect.merge_hourly(old, new), new)
    assert {(r.region, r.project_id): (r.total_slot_ms, r.jobs) for r in again.collect()} == out


def sliced(spark, schema, keys):
    return SlicedTable(spark, f"t_{uuid.uuid4().hex}", keys).create(schema)


def test_slices_are_replaced_emptied_and_dropped_without_touching_others(spark):
    day = lambda n: dt.date(2026, 1, n)
    df = spark.createDataFrame([(1, day(1), "us e'ü:%/x"), (2, day(1), "eu"), (3, day(2), "eu")], "v int, snapshot_date date, region string")
    table = sliced(spark, df.schema, ["snapshot_date", "region"])
    table.replace(df)
    files = lambda: {r.v: r.f for r in table.read().select("v", F.col("_metadata.file_path").alias("f")).collect()}
    first = files()
    assert set(first) == {1, 2, 3}
    table.replace(df.where("v = 2").withColumn("v", F.lit(20)), [{"snapshot_date": day(1), "region": r} for r in ("us e'ü:%/x", "eu")])
    assert set(files()) == {20, 3} and files()[3] == first[3]  # the region without rows is empty now
    table.drop(collect.expired(table.slices(), dt.date(2026, 1, 11), 9))
    assert files() == {3: first[3]}
    assert spark.read.parquet(first[2]).count() == 1  # files stay for readers that still use them
    table.replace(df.limit(0), [{"snapshot_date": day(2), "region": "eu"}])
    assert not files() and not table.slices()


def test_snapshot_slice_replaces_not_appends(spark):
    state = read_table(spark, data_dir("odd"), "table_state_daily")
    last = state.select(F.max("snapshot_date")).first()[0]
    src = state.where(F.col("snapshot_date") == last).drop("snapshot_date")
    rows = collect.snapshot_tables_slice(src, last, "ops", "__tmp_")
    table = sliced(spark, state.schema, ["snapshot_date", "region"])
    table.replace(rows)
    table.replace(rows)
    assert table.read().count() == src.dropDuplicates().count()


def test_archive_drops_only_what_it_verified(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, region string")
    table = sliced(spark, df.schema, ["region"])
    table.replace(df)
    out = archive_table(spark, data_dir("odd"), table.name, drop=True).first()
    assert tuple(out) == (3, 3, True, True) and not spark.catalog.tableExists(table.name)
    dropped = []
    kept = maintenance.archive(df.withColumn("r", F.current_timestamp()), fresh("arch") + "/a", lambda: dropped.append(1))
    assert not kept["checksum_match"] and not kept["dropped"] and not dropped  # the source isn't the same twice


def test_broken_items_are_found_by_halving():
    loads, broken = [], []

    def load(group):
        loads.append(list(group))
        if set(group) & {7, 40}:
            raise OSError("broken")

    collect.load_isolated(list(range(64)), load, lambda item, error: broken.append(item))
    good = [i for g in loads if not set(g) & {7, 40} for i in g]
    assert broken == [7, 40] and sorted(good) == [i for i in range(64) if i not in (7, 40)] and len(loads) < 30


def test_broken_dataset_keeps_its_earlier_rows(spark):
    schema = "snapshot_date date, region string, project_id string, dataset_id string, table_id string, partition_id string, total_logical_bytes bigint"
    day = dt.date(2026, 1, 5)
    row = lambda d, t, p, b: (None, "us", "p", d, t, p, b)
    first = spark.createDataFrame([row("a", "t", "1", 5), row("a", "t", "1", 5), row("a", "t", "2", None), row("b", "t", "1", 7)], schema)
    second = spark.createDataFrame([row("a", "t", "9", 1), row("b", "t", "8", 1)], schema)
    sources = spark.createDataFrame([("us", "p", d, d) for d in "abc"], "region string, project_id string, dataset_id string, source string")
    table, audit = sliced(spark, first.schema, ["snapshot_date", "region"]), fresh("audit")

    def reader(rows, broken=()):
        def read(names):
            if set(names) & set(broken):
                raise OSError("broken")
            return rows.withColumn("source", F.col("dataset_id")).where(F.col("source").isin(names))
        return read

    take = lambda read: {r.dataset_id: tuple(r)[3:] for r in collect.snapshot_partitions(sources, read, table, day, audit).collect()}
    assert take(reader(first)) == {"a": ("OK", 1, 2, 5), "b": ("OK", 1, 1, 7), "c": ("OK", 0, 0, 0)}
    for _ in range(2):
        assert take(reader(second, "b")) == {"a": ("OK", 1, 1, 1), "b": ("SKIPPED", 0, 0, 0), "c": ("OK", 0, 0, 0)}
        assert {(r.dataset_id, r.partition_id) for r in table.read().collect()} == {("a", "9"), ("b", "1")}
    assert spark.read.parquet(audit).where("status = 'SKIPPED'").count() == 2


def test_backfill_goes_on_where_it_stopped(spark):
    feed = read_table(spark, data_dir("odd"), "jobs_events")
    regions = sorted(r.region for r in feed.select("region").distinct().collect())
    target, ledger, audit, whole, other = (fresh(n) for n in ("jobs", "ledger", "audit", "whole", "ledger2"))
    seen = []

    def read(windows, fails=True):
        group = {(r.region, r.window_start) for r in windows.collect()}
        seen.append(group)
        if fails and (regions[0], dt.datetime(2026, 6, 26)) in group:
            raise OSError("broken")
        return collect.rows_in_windows(feed, windows)

    collect.backfill_jobs(spark, regions, read, target, ledger, audit, AS_OF, 1, days=12)
    first = spark.read.parquet(ledger)
    per_region = {r.region: r.n for r in first.groupBy("region").agg(F.count("*").alias("n")).collect()}
    assert per_region == {r: 7 if r == regions[0] else 12 for r in regions}
    assert spark.read.parquet(audit).where("status = 'FAILED'").count() == 1
    seen.clear()
    collect.backfill_jobs(spark, regions, lambda w: read(w, False), target, ledger, audit, AS_OF, 2, days=12)
    assert len(seen) == 1 and seen[0] == {(regions[0], dt.datetime(2026, 6, 26) + dt.timedelta(days=d)) for d in range(5)}
    collect.backfill_jobs(spark, regions, read, target, ledger, audit, AS_OF, 3, days=12)
    assert len(seen) == 1  # nothing is left to read

    collect.backfill_jobs(spark, regions, lambda w: read(w, False), whole, other, audit, AS_OF, 1, days=12)
    a, b = (maintenance.table_checksum(spark.read.parquet(p)).first() for p in (target, whole))
    assert tuple(a) == tuple(b)
    assert spark.read.parquet(ledger).agg(F.sum("rows_read")).first()[0] == feed.where("creation_time >= '2026-06-19' and creation_time < '2026-07-01'").count()
    assert spark.read.parquet(target).groupBy("region", "project_id", "job_id").count().where("count > 1").isEmpty()


def test_checksum_is_order_independent_and_sees_duplicates(spark):
    df = read_table(spark, data_dir("odd"), "table_state_daily")
    a = maintenance.table_checksum(df).first()
    b = maintenance.table_checksum(df.repartition(7).orderBy(F.rand(3))).first()
    assert tuple(a) == tuple(b)
    one = df.limit(1)
    doubled = maintenance.table_checksum(one.unionByName(one).unionByName(one)).first()
    single = maintenance.table_checksum(one).first()
    assert doubled.xor_hash == single.xor_hash and doubled.sum_hash != single.sum_hash
    r = maintenance.archive(df, fresh("arch") + "/a")
    assert r["checksum_match"] and r["rows_source"] == r["rows_archive"] == df.count()


def test_rebuild_rejects_non_time_column(spark):
    import pytest
    df = read_table(spark, data_dir("odd"), "table_state_daily")
    out = fresh("rebuild") + "/r"
    with pytest.raises(ValueError):
        maintenance.rebuild_partitioned(df, out, "table_id")
