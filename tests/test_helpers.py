"""Smaller building blocks: column mapping, schema conform, fallback sizing,
edition rates, region registry merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from slotscope.operators import capacity, config
from slotscope.sources import mapping


def test_mapped_source_renames_and_requires(spark):
    df = spark.createDataFrame([("A@x.com", "Ann", "Dir")], "Email string, FullName string, Boss string")
    out = mapping.mapped_source(df, {"user_email": "email", "user_name": "FullName", "director_name": "Boss"},
                                mapping.EMPLOYEE_COLUMNS, mapping.EMPLOYEE_REQUIRED)
    assert out.columns == mapping.EMPLOYEE_COLUMNS
    row = out.first()
    assert (row.user_email, row.user_name, row.director_name, row.department) == ("A@x.com", "Ann", "Dir", None)
    with pytest.raises(ValueError):
        mapping.mapped_source(df, {}, mapping.SERVICE_ACCOUNT_COLUMNS, mapping.SERVICE_ACCOUNT_REQUIRED)


def test_conform_fills_arrays_and_drops_unknown(spark):
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("tags", T.ArrayType(T.StringType())),
                           T.StructField("s", T.StructType([T.StructField("xs", T.ArrayType(T.LongType()))])),
                           T.StructField("missing", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([("7", None, (None,), "junk")],
                               "id string, tags array<string>, s struct<xs:array<long>>, extra string")
    row = mapping.conform(df, schema).first()
    assert row.id == 7 and row.tags == [] and row.s.xs == [] and row.missing == []
    assert mapping.conform(df, schema).columns == ["id", "tags", "s", "missing"]


def test_fallback_sizing(spark):
    df = spark.createDataFrame([("a", 100 * 730.0, 0), ("b", 10 * 730.0, 0), ("c", 0.0, 0), ("d", 100 * 730.0, 200)],
                               "pool string, slot_hours_30d double, current_max bigint")
    out = {r.pool: (r.baseline, r.max_slots) for r in capacity.fallback_sizing(df).collect()}
    assert out == {"a": (50, 300), "b": (0, 50), "c": (0, 50), "d": (50, 200)}


def test_edition_rates(spark):
    cfg = config.config_row(spark.createDataFrame([], config.CONFIG_SCHEMA))
    eds = spark.createDataFrame([("standard",), ("Enterprise-Plus",), (None,)], "edition string")
    out = [(r.payg_rate, r.commit_rate) for r in capacity.edition_rates(eds, cfg).collect()]
    assert out == [(0.04, 0.04), (0.10, 0.08), (0.06, 0.048)]


def test_native_recommendations_priced_against_table_spend(spark):
    from slotscope.operators import detectors as det
    # Recommendation payloads made up for the test.
    recs = spark.createDataFrame([
        ("r1", "ACTIVE", "x.PartitionClusterRecommender", "CLUSTER", "us",
         '["//svc/projects/p/datasets/d/tables/t"]', '{"a":{"b":{"SlotHoursSavedMonthly": 10}}}', '{}'),
        ("r2", "ACTIVE", "x.PartitionClusterRecommender", "CLUSTER", "us",
         '["//svc/projects/p/datasets/d/tables/u"]', '{"overview":{"partitionColumn":"ts"},"gbSavedMonthly":1024}', '{}'),
        ("r3", "ACTIVE", "x.PartitionClusterRecommender", "PARTITION", "us",
         '["//svc/projects/p/datasets/d/tables/t"]', None, '{"est_gb_saved_monthly": 2048, "clusterFields": ["a", "b"]}'),
        ("r4", "DISMISSED", "x.PartitionClusterRecommender", "CLUSTER", "us",
         '["//svc/projects/p/datasets/d/tables/t"]', '{}', '{}'),
        ("r5", "ACTIVE", "x.PartitionClusterRecommender", "CLUSTER", "us", '[]', '{}', '{}'),
    ], "recommendation_id string, state string, recommender string, subtype string, region string, "
       "target_resources_json string, additional_details_json string, raw_json string")
    costs = spark.createDataFrame([("p", "d", "t", 100.0, 2.0 * 2 ** 40, 20 * 3.6e6)],
                                  "project_id string, dataset_id string, table_id string, table_spend_usd double, "
                                  "bytes_monthly double, slot_ms_monthly double")
    cfg = config.config_row(spark.createDataFrame([], config.CONFIG_SCHEMA))
    out = {r.recommendation_id: r for r in det.detect_native_partition_cluster(recs, costs, cfg).collect()}
    assert set(out) == {"r1", "r2", "r3"}
    assert out["r1"].rule_id == "C1-01" and out["r1"].verified and out["r1"].gross_monthly_savings_usd == pytest.approx(50.0)
    assert out["r2"].rule_id == "C3-01" and not out["r2"].verified
    assert out["r2"].gross_monthly_savings_usd == pytest.approx(1024 / 1024 * 6.25)
    assert out["r3"].rule_id == "C3-01" and out["r3"].cluster_columns == ["a", "b"]
    assert out["r3"].gross_monthly_savings_usd == pytest.approx(2048 * 2 ** 30 / (2.0 * 2 ** 40) * 100.0)
