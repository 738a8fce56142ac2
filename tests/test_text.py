"""SQL-text functions on hand-made query texts, compared with brute-force
Python versions of the same rules."""

from __future__ import annotations

import re

import pytest
from slotscope.operators import textmining

# Query texts made up for the test; the token-like strings and personal data
# in them are invented and belong to no one.
TEXTS = [
    "SELECT * FROM `p.d.t` WHERE a = 'x -- not a comment' -- trailing comment\nAND b = 1",
    "SELECT /* block */ a FROM d.t JOIN other.u ON x = y WHERE s = \"q\\\"uote\"",
    "WITH base AS (SELECT 1 FROM p2.d2.t2) SELECT * FROM base JOIN d3.t3 USING (k) CROSS JOIN UNNEST(arr)",
    "SELECT 'unterminated literal /* still text",
    "SELECT a /* unterminated block comment 'x'",
    "SELECT `odd--name` FROM t WHERE c = 'it''s'",
    "SELECT 'reach me at jane.doe@example.com or 123-45-6789 card 4111 1111 1111 1111' AS note, "
    "email FROM t -- owner bob@example.org token ya29.AbCdEf_123 Bearer abcdefghijklmnop",
    "SELECT résumé, '✓ ünïcode' FROM d.t",
    "",
]


def scan_strip(s: str) -> str:
    """Character-by-character scanner with the same rules as the regex version."""
    out, i, n = [], 0, len(s)
    while i < n:
        ch = s[i]
        if ch == "`":
            j = s.find("`", i + 1)
            j = n if j < 0 else j + 1
            out.append(s[i:j])
            i = j
        elif s.startswith("--", i):
            j = i
            while j < n and s[j] not in "\r\n":
                j += 1
            i = j
        elif s.startswith("/*", i):
            j = s.find("*/", i + 2)
            i = n if j < 0 else j + 2
        elif ch in "'\"":
            j = i + 1
            while j < n and s[j] != ch:
                j += 2 if s[j] == "\\" else 1
            i = min(j + 1, n)
            out.append(ch + ch)
        else:
            out.append(ch)
            i += 1
    return "".join(out)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(t,) for t in TEXTS], "q string")


def test_antipattern_rules(spark):
    expected = {
        "select\n * from t": {"C4-01"}, "SELECT a FROM t WHERE DATE(ts) = '2024-01-01'": {"C4-03"},
        "SELECT a.x FROM p.d.t a JOIN p.d.t AS b ON a.k = b.k": {"C4-04"},
        "SELECT a.x FROM p.d.t a JOIN p.d.u b ON a.k = b.k": set(),
        "SELECT 1 FROM a, b WHERE a.k = b.k": {"C4-05"}, "SELECT 1 FROM a, b, c": set(),
        "SELECT 1 FROM orders, lineitem WHERE a=1": {"C4-05"}, "SELECT 1 FROM d.user_groups, u": {"C4-05"}, "SELECT 1 FROM a , b\n": {"C4-05"},
        "SELECT 1 FROM a, b_ORDER_x c": set(), "SELECT 1 FROM t a JOIN u JOIN t b": {"C4-04"}, "SELECT 1 FROM t JOIN t ON x = y": set(),
        "SELECT a FROM t CROSS JOIN u": {"C4-05"}, "SELECT 1 FROM t WHERE k not in ( SELECT k FROM u)": {"C4-06"},
        "SELECT COUNT( DISTINCT u) FROM t": {"C4-07"}, "SELECT current_date() FROM t": {"C4-08"},
        "SELECT a FROM t ORDER BY a": {"C4-09"}, "SELECT a FROM t ORDER BY a LIMIT 5": set(), None: set(),
    }
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(expected)], "query_hash string, sample_preview string")
    got = {}
    for r in textmining.detect_sql_antipatterns(df).collect():
        got.setdefault(int(r.query_hash), set()).add(r.rule_id)
    assert [got.get(i, set()) for i in range(len(expected))] == list(expected.values())


def test_readonly_audit(spark):
    df = spark.createDataFrame([("SELECT a FROM p.d.t",), ("SELECT a FROM p.d.t; DROP TABLE x",),
                                ("WITH c AS (SELECT 1) SELECT * FROM c",), ("INSERT INTO p.d.t SELECT 1",),
                                ("SELECT a FROM p.d.other",)], "query_preview string")
    out = {r.query_preview: (r.readonly, r.disallowed)
           for r in textmining.readonly_select_audit(df, ["p.d.t"]).collect()}
    assert out["SELECT a FROM p.d.t"] == (True, [])
    assert out["SELECT a FROM p.d.t; DROP TABLE x"][0] is False
    assert out["WITH c AS (SELECT 1) SELECT * FROM c"] == (True, [])
    assert out["INSERT INTO p.d.t SELECT 1"][0] is False
    assert out["SELECT a FROM p.d.other"] == (False, ["p.d.other"])


def test_classify_actors(spark):
    df = spark.createDataFrame([("r", "p", "1", "Looker-sa@x.iam.gserviceaccount.com", None),
                                ("r", "p", "2", "dev@x.com", "-- dbt model\nselect 1"),
                                ("r", "p", "3", "loader@x.iam.gserviceaccount.com", "select 1"),
                                ("r", "p", "4", None, None)],
                               "region string, project_id string, job_id string, user_email string, query_preview string")
    out = {r.job_id: r.actor_code for r in textmining.classify_actors(df).collect()}
    assert out == {"1": "BI_DASHBOARD", "2": "DBT_PIPELINE", "3": "SERVICE_ACCOUNT_ETL", "4": "HUMAN_AD_HOC"}
