"""SQL-text mining over query previews: anti-patterns, their pricing,
table references, read-only audit, PII scrub and actor classification."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.functions import sqltext
from slotscope.functions.columns import JOB_KEY, lower_trim

# Share of a family's cost that mending each anti-pattern saves.
RATIOS = {
    "C4-01": 0.35,  # all columns selected
    "C4-03": 0.50,  # date column wrapped in a function
    "C4-04": 0.30,  # table joined to itself
    "C4-05": 0.40,  # tables combined without a condition
    "C4-06": 0.25,  # NOT IN a subquery
    "C4-07": 0.20,  # exact distinct count
    "C4-08": 0.20,  # result can't be cached
    "C4-09": 0.20,  # sorted without a limit
}
DATE_FUNCTIONS = ["DATE", "TIMESTAMP_TRUNC", "DATETIME", "EXTRACT"]
VOLATILE_CALLS = ["CURRENT_TIMESTAMP()", "CURRENT_DATE()", "NOW()", "RAND()", "SESSION_USER()"]
DEFAULT_RATIO = 0.25
NAME = r"[\w.`]+"
# Words that can follow a table without an alias.
AFTER_TABLE = r"(?:JOIN|INNER|LEFT|RIGHT|FULL|CROSS|ON|USING|WHERE|GROUP|ORDER|HAVING|LIMIT|UNION)\b"


def rule_ratios() -> dict:
    return dict(RATIOS)


def ratio_of(rule: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in rule_ratios().items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[rule], F.lit(DEFAULT_RATIO))


def _joins_itself(flat: F.Column) -> F.Column:
    """A table with an alias after FROM comes up again, with an alias, after a later JOIN."""
    uses = F.regexp_extract_all(flat, F.lit(rf"\b((?:FROM|JOIN) {NAME})(?= (?:AS )?(?!{AFTER_TABLE})\w)"), F.lit(1))
    return F.exists(F.transform(uses, lambda use, i: use.startswith("FROM ") & F.array_contains(
        F.slice(uses, i + 1, F.size(uses)), F.concat(F.lit("JOIN "), F.substring_index(use, " ", -1)))), lambda x: x)


def antipattern_matches(text: F.Column) -> F.Column:
    """Array of (rule_id, reduction_ratio) structs for every anti-pattern in the text."""
    upper = F.upper(text)
    flat = F.regexp_replace(upper, r"\s+", " ")
    tight = F.regexp_replace(flat, r" ?\( ?", "(")
    filtered_by = F.regexp_extract_all(flat, F.lit(r"WHERE (\w+)\(\w+\) ?="), F.lit(1))
    has = {
        "C4-01": flat.rlike(r"\bSELECT \*"),
        "C4-03": F.arrays_overlap(filtered_by, F.array(*map(F.lit, DATE_FUNCTIONS))),
        "C4-04": _joins_itself(flat),
        "C4-05": upper.contains("CROSS JOIN") | flat.rlike(rf"\bFROM {NAME} ?, ?{NAME}(?: (?:WHERE|GROUP|ORDER)\b| ?$)"),
        "C4-06": tight.contains("NOT IN(SELECT"),
        "C4-07": tight.rlike(r"\bCOUNT\(DISTINCT\b"),
        "C4-08": reduce(or_, (upper.contains(call) for call in VOLATILE_CALLS)),
        "C4-09": upper.contains("ORDER BY") & ~upper.contains("LIMIT") & ~upper.contains("OVER"),
    }
    found = [F.when(has[rule], F.struct(F.lit(rule).alias("rule_id"), F.lit(ratio).alias("reduction_ratio")))
             for rule, ratio in RATIOS.items()]
    return F.filter(F.array(*found), lambda s: s.isNotNull())


def detect_sql_antipatterns(families: DataFrame) -> DataFrame:
    """One row per (query_hash, matched rule) over each family's sample preview."""
    return (families.where(F.col("sample_preview").isNotNull())
            .select("query_hash", F.explode(antipattern_matches(F.col("sample_preview"))).alias("m"))
            .select("query_hash", "m.rule_id", "m.reduction_ratio"))


def family_sample_tables(costed_28d: DataFrame) -> DataFrame:
    """Sorted distinct 'project.dataset.table' of each family's job with the least job_id."""
    first = (costed_28d.where(F.col("query_hash").isNotNull()).groupBy("query_hash")
             .agg(F.min(F.struct("job_id", "referenced_tables")).alias("j")))
    names = F.transform(F.filter("j.referenced_tables", lambda t: t.isNotNull()
                                 & t.getField("project_id").isNotNull() & t.getField("dataset_id").isNotNull()
                                 & t.getField("table_id").isNotNull()),
                        lambda t: F.concat_ws(".", t.getField("project_id"), t.getField("dataset_id"),
                                              t.getField("table_id")))
    return first.select("query_hash", F.array_sort(F.array_distinct(names)).alias("tables"))


def antipattern_savings(findings: DataFrame, families: DataFrame, costed_28d: DataFrame) -> DataFrame:
    """Family 28-day cost scaled to a month times the pattern's ratio."""
    f = families.select("query_hash", "est_cost_usd", "est_od_usd", "est_resv_usd", "billing_project")
    j = findings.join(f, "query_hash").join(family_sample_tables(costed_28d), "query_hash", "left")
    m = 30.0 / 28.0
    r = F.col("reduction_ratio")
    return j.select("query_hash", "rule_id", (F.col("est_cost_usd") * m * r).alias("gross_monthly_savings_usd"),
                    (F.col("est_od_usd") * m * r).alias("od_part"), (F.col("est_resv_usd") * m * r).alias("resv_part"),
                    F.concat(F.lit("query:"), F.col("query_hash")).alias("pool_key"),
                    F.coalesce("tables", F.array().cast("array<string>")).alias("tables"),
                    F.lit(4).alias("apply_class"), "billing_project", (F.col("est_cost_usd") * m).alias("pool_spend_usd"))


# Findings of the external SQL analyzer: rule and share of a family's cost that mending the pattern saves.
ANALYZER_RULES = {
    "SimpleSelectStar": ("C4-01", 0.35),
    "OrderByWithoutLimit": ("C4-09", 0.20),
    "CTEsEvalMultipleTimes": ("C4-AST-MULTI-CTE", 0.35),
    "LatestRecordWithAnalyticFun": ("C4-AST-ANALYTIC-LATEST", 0.40),
    "SemiJoinWithoutAgg": ("C4-AST-SEMIJOIN", 0.25),
    "DynamicPredicate": ("C4-AST-DYN-PRED", 0.45),
    "StringComparison": ("C4-AST-STR-CMP", 0.20),
    "WhereOrder": ("C4-AST-WHERE-ORDER", 0.15),
}


def price_analyzer_findings(findings: DataFrame, families: DataFrame) -> DataFrame:
    """One priced row per query family and rule, however often the analyzer found it.

    Patterns without a rule of their own get one named after them and the default ratio.
    Findings without a pattern or of families that no longer run are left out.
    """
    pattern = F.regexp_replace("pattern_name", r"^\s+|\s+$", "")
    short = F.substring(F.regexp_replace(F.upper("pattern"), "[^A-Z0-9_]", ""), 1, 16)
    rule, ratio = F.concat(F.lit("C4-AST-"), F.when(short == "", "PATTERN").otherwise(short)), F.lit(DEFAULT_RATIO)
    for name, (rule_id, share) in ANALYZER_RULES.items():
        rule = F.when(F.col("pattern") == name, rule_id).otherwise(rule)
        ratio = F.when(F.col("pattern") == name, share).otherwise(ratio)
    found = (findings.select("query_hash", "detected_at", pattern.alias("pattern")).where("pattern != ''")
             .groupBy("query_hash", rule.alias("rule_id"))
             .agg(F.max(ratio).alias("reduction_ratio"), F.max("detected_at").alias("last_detected_at")))
    monthly = lambda cost: F.coalesce(F.col(cost), F.lit(0.0)) * 30 / 28 * F.col("reduction_ratio")
    return found.join(families.select("query_hash", "est_cost_usd", "est_od_usd", "est_resv_usd"), "query_hash").select(
        "query_hash", "rule_id", "reduction_ratio", monthly("est_cost_usd").alias("gross_monthly_savings_usd"),
        monthly("est_od_usd").alias("od_part"), monthly("est_resv_usd").alias("resv_part"),
        F.concat(F.lit("query:"), "query_hash").alias("pool_key"), "last_detected_at")


def distinct_previews(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("query_preview").isNotNull()).select("query_preview").distinct()


def strip_previews(jobs: DataFrame) -> DataFrame:
    return distinct_previews(jobs).select("query_preview",
                                          sqltext.strip_comments_literals("query_preview").alias("stripped"))


def extract_table_refs(jobs: DataFrame) -> DataFrame:
    """(job_id, ref) for every fully qualified table a job's text reads."""
    j = jobs.where(F.col("query_preview").isNotNull()).select("job_id", "project_id", "query_preview").distinct()
    s = j.withColumn("stripped", sqltext.strip_comments_literals("query_preview"))
    return (s.select("job_id", F.explode(sqltext.table_refs(F.col("stripped"), F.col("project_id"))).alias("ref"))
            .distinct())


def readonly_select_audit(jobs: DataFrame, allowed: list[str]) -> DataFrame:
    s = strip_previews(jobs)
    flags = sqltext.readonly_flags(F.col("stripped"))
    refs = sqltext.table_refs(F.col("stripped"), F.lit(""))
    allowed_arr = F.array(*[F.lit(a.lower()) for a in allowed]) if allowed else F.array().cast("array<string>")
    disallowed = F.array_sort(F.array_except(refs, allowed_arr))
    out = s.select("query_preview", flags["single"].alias("single"), flags["starts_select"].alias("starts_select"),
                   flags["dml"].alias("dml"), disallowed.alias("disallowed"))
    readonly = F.col("single") & F.col("starts_select") & ~F.col("dml") & (F.size("disallowed") == 0)
    return out.select("query_preview", readonly.alias("readonly"), "disallowed")


def scrub_pii(jobs: DataFrame) -> DataFrame:
    return distinct_previews(jobs).select("query_preview", sqltext.scrub_pii("query_preview").alias("scrubbed"))


def qualify_table_refs(jobs: DataFrame) -> DataFrame:
    j = jobs.where(F.col("query_preview").isNotNull()).dropDuplicates(["job_id"])
    return j.select("job_id", sqltext.qualify_table_refs(F.col("query_preview"), F.col("project_id")).alias("qualified"))


def classify_actors(jobs: DataFrame) -> DataFrame:
    """Actor class and guardrail policy per job, first match wins."""
    e = F.coalesce(lower_trim("user_email"), F.lit(""))
    s = F.coalesce(F.lower("query_preview"), F.lit(""))
    bi = e.contains("looker") | s.contains("looker") | e.contains("tableau") | e.contains("powerbi")
    dbt = e.contains("dbt") | s.contains("dbt") | e.contains("dataform") | s.contains("dataform")
    etl = (e.endswith(".gserviceaccount.com") | e.contains("airflow") | e.contains("composer") | e.contains("etl")
           | e.contains("pipeline") | e.contains("svc-") | e.contains("sa-"))
    code = (F.when(bi, "BI_DASHBOARD").when(dbt, "DBT_PIPELINE").when(etl, "SERVICE_ACCOUNT_ETL")
            .otherwise("HUMAN_AD_HOC"))
    policy = (F.when(bi, "EXEMPT_ROUTE_TO_MV_AND_BI_CACHE").when(dbt, "EXEMPT_PRODUCTION_PIPELINE")
              .when(etl, "EXEMPT_PRODUCTION_SERVICE_ACCOUNT").otherwise("ENFORCE_50GB_COST_GUARDRAIL"))
    return jobs.select(*JOB_KEY, code.alias("actor_code"), policy.alias("guardrail_policy"))
