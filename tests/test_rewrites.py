"""Suggested rewrites of query texts, written out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotscope.operators import rewrites

CASES = [
    ("C4-03", "SELECT a FROM t WHERE DATE(ts) = '2026-05-04' AND b > 1",
     "SELECT a FROM t WHERE (ts >= TIMESTAMP('2026-05-04') AND ts < TIMESTAMP(DATE_ADD('2026-05-04', INTERVAL 1 DAY))) AND b > 1"),
    ("C4-03", "SELECT a FROM t WHERE DATE(ts) = CURRENT_DATE() GROUP BY a",
     "SELECT a FROM t WHERE (ts >= TIMESTAMP(CURRENT_DATE()) AND ts < TIMESTAMP(DATE_ADD(CURRENT_DATE(), INTERVAL 1 DAY))) GROUP BY a"),
    ("C4-03", "SELECT a FROM t WHERE EXTRACT(ts) = 4", None),
    ("C4-05", "SELECT x.k, y.k FROM `p.d.t` x, `p.d.u` AS y WHERE x.n > 1", None),
    ("C4-05", "SELECT x.name, y.name FROM t x CROSS JOIN u y WHERE x.n > 1 AND x.id = y.ref",
     "SELECT x.name, y.name FROM t x INNER JOIN u y ON x.id = y.ref WHERE x.n > 1 AND x.id = y.ref"),
    ("C4-05", "SELECT 1 FROM t x, u AS y WHERE y.ref=x.id GROUP BY 1", "SELECT 1 FROM t x INNER JOIN u AS y ON y.ref=x.id WHERE y.ref=x.id GROUP BY 1"),
    ("C4-05", "SELECT 1 FROM t x, u y WHERE x.id = y.ref OR x.n = 1", None),
    ("C4-05", "SELECT 1 FROM t x, u y WHERE x.id = y.ref + 1", None),
    ("C4-05", "SELECT n FROM `p.d.t` CROSS JOIN `p.d.u`", None),
    ("C4-06", "SELECT k FROM t WHERE k NOT IN (SELECT k FROM u WHERE f(z) = 1) AND k > 0",
     "SELECT k FROM t WHERE NOT EXISTS (SELECT 1 FROM (SELECT k AS listed_value FROM u WHERE f(z) = 1) AS listed "
     "WHERE listed.listed_value = k) AND k > 0"),
    ("C4-07", "SELECT COUNT( DISTINCT IF(a, b, c)) FROM t", "SELECT APPROX_COUNT_DISTINCT(IF(a, b, c)) FROM t"),
    ("C4-07", "SELECT COUNT(DISTINCT a, b) FROM t", None),
    ("C4-08", "SELECT CURRENT_DATE(), now()", "SELECT @run_date, @run_time"),
    ("C4-08", "SELECT RAND()", None),
    ("C4-09", "SELECT a FROM (SELECT a FROM t ORDER BY b) ORDER BY LOWER(a) DESC, b;", "SELECT a FROM (SELECT a FROM t ORDER BY b);"),
    ("C4-01", "SELECT * FROM t", None),
    ("C4-04", "SELECT 1 FROM t a JOIN t b ON a.k = b.k", None),
    ("C4-09", None, None),
]


def test_rewrites(spark):
    df = spark.createDataFrame([(k, *case) for k, case in enumerate(CASES)], "k int, rule string, text string, expected string")
    for r in df.select("*", rewrites.suggest_rewrite(F.col("text"), F.col("rule")).alias("got")).orderBy("k").collect():
        assert r.got == r.expected


def test_not_exists_keeps_the_same_rows(spark):
    spark.range(6).toDF("k").createOrReplaceTempView("rewrite_all")
    spark.createDataFrame([(1, 0), (2, 1), (4, 1)], "k long, z int").createOrReplaceTempView("rewrite_listed")
    text = "SELECT k FROM rewrite_all WHERE k NOT IN (SELECT k FROM rewrite_listed WHERE z = 1)"
    better = spark.range(1).select(rewrites.suggest_rewrite(F.lit(text), F.lit("C4-06"))).first()[0]
    assert sorted(spark.sql(better).collect()) == sorted(spark.sql(text).collect())
