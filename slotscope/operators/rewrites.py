"""Suggested rewrites of query texts in which an anti-pattern was found.

A text is rewritten only where its form shows what the better query is. Otherwise there is no suggestion
(NULL), as for anti-patterns whose remedy depends on what the query is for: all columns selected, a table joined to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

COLUMN = r"[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?"
TABLE = r"(?:`[^`]+`|[A-Za-z_][\w.-]*)"
DAY = r"(?:DATE\s*)?'[^']+'|CURRENT_DATE\(\)|@\w+"
# Text with balanced parentheses, one level deep, up to the next one that closes.
BALANCED = r"(?:[^()]|\([^()]*\))*+"


def day_as_range(text: Column) -> Column:
    """A timestamp compared with the two ends of a day, so that partitions can be pruned."""
    return F.regexp_replace(text, rf"(?i)\bDATE\s*\(\s*({COLUMN})\s*\)\s*=\s*({DAY})",
                            "($1 >= TIMESTAMP($2) AND $1 < TIMESTAMP(DATE_ADD($2, INTERVAL 1 DAY)))")


def join_on_condition(text: Column) -> Column:
    """Two tables combined without a condition, joined on the equality of their columns that WHERE asks for.

    Without one, or where OR or NOT may lift it, there is nothing to suggest."""
    pair = rf"(?i)\bFROM\s+({TABLE}\s+(?:AS\s+)?(\w+))(?:\s*,\s*|\s+CROSS\s+JOIN\s+)({TABLE}\s+(?:AS\s+)?(\w+))\s+(WHERE\b{BALANCED})"
    part = lambda k: F.regexp_extract(text, pair, k)
    side = lambda k: F.concat(part(k), F.lit(r"\.\w+\b"))
    equality = F.concat(F.lit(r"(?i)\b(?:"), side(2), F.lit(r"\s*=\s*"), side(4), F.lit("|"), side(4), F.lit(r"\s*=\s*"), side(2),
                        F.lit(r")(?!\s*[-+*/|(.])"))
    condition = F.regexp_substr(F.when(~part(5).rlike(r"(?i)\b(?:OR|NOT)\b"), part(5)), equality)
    joined = F.concat(F.lit("FROM "), part(1), F.lit(" INNER JOIN "), part(3), F.lit(" ON "), condition, F.lit(" "), part(5))
    return F.when(part(0) != "", F.replace(text, part(0), joined))


def not_in_as_not_exists(text: Column) -> Column:
    """The subquery stays whole; its column gets a name of its own, so that the outer column can't be taken for it."""
    return F.regexp_replace(
        text, rf"(?i)\b(WHERE|AND|OR|ON)\s+({COLUMN})\s+NOT\s+IN\s*\(\s*SELECT\s+({COLUMN})\s+(FROM\b{BALANCED})\)",
        "$1 NOT EXISTS (SELECT 1 FROM (SELECT $3 AS listed_value $4) AS listed WHERE listed.listed_value = $2)")


def approximate_distinct(text: Column) -> Column:
    return F.regexp_replace(text, r"(?i)\bCOUNT\s*\(\s*DISTINCT\s*((?:[^(),]|\([^()]*\))++)\)", "APPROX_COUNT_DISTINCT($1)")


def volatile_calls_as_parameters(text: Column) -> Column:
    """The current day or time as a query parameter: runs with equal values can use cached results."""
    return F.regexp_replace(F.regexp_replace(text, r"(?i)\bCURRENT_DATE\(\)", "@run_date"),
                            r"(?i)\b(?:CURRENT_TIMESTAMP|NOW)\(\)", "@run_time")


def without_final_sort(text: Column) -> Column:
    """The sort of a whole statement dropped; sorts inside parentheses stay."""
    return F.regexp_replace(text, r"(?i)\s+ORDER\s+BY\b(?:[^();]|\([^()]*\))*+(?=;|\z)", "")


REWRITES = {
    "C4-03": day_as_range,
    "C4-05": join_on_condition,
    "C4-06": not_in_as_not_exists,
    "C4-07": approximate_distinct,
    "C4-08": volatile_calls_as_parameters,
    "C4-09": without_final_sort,
}


def suggest_rewrite(text: Column, rule: Column) -> Column:
    """The rewritten text, or NULL where there is nothing to suggest."""
    suggestion = F.lit(None).cast("string")
    for rule_id, rewrite in REWRITES.items():
        suggestion = F.when(rule == rule_id, rewrite(text)).otherwise(suggestion)
    return F.nullif(suggestion, text)


def suggest_rewrites(findings: DataFrame, families: DataFrame) -> DataFrame:
    """(query_hash, rule_id, sample_preview, rewritten_sql) for each anti-pattern finding."""
    texts = families.select("query_hash", "sample_preview")
    return findings.join(texts, "query_hash").select(
        "query_hash", "rule_id", "sample_preview",
        suggest_rewrite(F.col("sample_preview"), F.col("rule_id")).alias("rewritten_sql"))
