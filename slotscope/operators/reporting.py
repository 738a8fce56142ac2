"""Reporting views: dashboard headline, activity rankings, recent jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.columns import MS_PER_HOUR, TIB, is_service_account, lower_trim


def project_activity(jobs_30d: DataFrame, top: int = 10) -> DataFrame:
    """Top projects by 30-day query count (ties: more TiB, then project id)."""
    q = jobs_30d.where(F.col("job_type") == "QUERY")
    per = q.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("queries"), (F.sum("total_bytes_billed") / TIB).alias("tib_billed"),
        (F.sum("total_slot_ms") / MS_PER_HOUR).alias("slot_hours"), F.countDistinct("user_email").alias("users"))
    ranked = per.orderBy(F.col("queries").desc(), F.col("tib_billed").desc_nulls_last(), "project_id").limit(top)
    w = Window.orderBy(F.col("queries").desc(), F.col("tib_billed").desc_nulls_last(), "project_id")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "project_id", "queries", "tib_billed",
                         "slot_hours", "users")


def top_active_humans(jobs_30d: DataFrame, top: int = 150) -> DataFrame:
    """Most active human principals by 30-day job count (ties: least email)."""
    h = jobs_30d.where(F.col("user_email").isNotNull() & ~is_service_account("user_email"))
    per = h.groupBy(lower_trim("user_email").alias("user_email")).agg(F.count(F.lit(1)).alias("jobs"))
    ranked = per.orderBy(F.col("jobs").desc(), "user_email").limit(top)
    w = Window.orderBy(F.col("jobs").desc(), "user_email")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "user_email", "jobs")


def recent_jobs_for_dataset(jobs: DataFrame, project: str, dataset: str, k: int = 20) -> DataFrame:
    """The k latest jobs reading the dataset (ties by job id)."""
    reads = jobs.where(F.exists("referenced_tables", lambda t: (t.getField("project_id") == project)
                                & (t.getField("dataset_id") == dataset)))
    top = reads.orderBy(F.col("creation_time").desc(), "job_id").limit(k)
    w = Window.orderBy(F.col("creation_time").desc(), "job_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "user_email", "creation_time",
                      "total_bytes_billed")


def dashboard_kpis(cards: DataFrame, scopes: DataFrame, totals: DataFrame) -> DataFrame:
    """Headline figures of open cards: de-overlapped total and its breakdown,
    per-class sums and counts, FinOps vs engineering split and facet lists."""
    c = cards.join(scopes.select("change_set_id", "scope"), "change_set_id", "left")
    v = F.greatest(F.coalesce("net_monthly_value_usd", F.lit(0.0)), F.lit(0.0))
    per_class = c.groupBy("apply_class").agg(F.count(F.lit(1)).alias("n"), F.sum(v).alias("usd"))
    classes = per_class.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("apply_class").cast("string"), F.round("usd", 2))))
        .alias("usd_by_class"),
        F.map_from_entries(F.collect_list(F.struct(F.col("apply_class").cast("string"), "n"))).alias("cards_by_class"))
    split = c.agg(
        F.count(F.lit(1)).alias("open_cards"),
        F.round(F.coalesce(F.sum(F.when(F.col("scope") == "FINOPS", v)), F.lit(0.0)), 2).alias("finops_usd"),
        F.round(F.coalesce(F.sum(F.when(F.col("scope") == "ENGINEERING", v)), F.lit(0.0)), 2).alias("engineering_usd"),
        F.count(F.when(F.col("scope") == "FINOPS", 1)).alias("finops_cards"),
        F.count(F.when(F.col("scope") == "ENGINEERING", 1)).alias("engineering_cards"),
        F.array_sort(F.collect_set("target_region")).alias("facet_regions"),
        F.array_sort(F.collect_set("target_project")).alias("facet_projects"),
        F.array_sort(F.collect_set("target_dataset")).alias("facet_datasets"))
    return totals.crossJoin(split).crossJoin(classes)
