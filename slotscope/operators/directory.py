"""People and ownership: principal directory, director rollups, owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.columns import GIB, MS_PER_HOUR, TIB, is_service_account, lower_trim
from slotscope.operators.costing import latest_snapshot

HR_COLUMNS = ["user_email", "user_name", "department", "manager_email", "director_email",
              "director_name", "cost_center"]
SA_COLUMNS = ["service_account_email", "owner_email", "owner_team", "director_email",
              "director_name", "application", "notes"]


def latest_per_email(df: DataFrame, email_col: str, other_cols: list[str]) -> DataFrame:
    """One row per lower(trim(email)): latest updated_at, ties by the least
    remaining columns in order. Lookup tables of people are small per key, so a
    window on the email key is cheap."""
    keyed = df.where(F.col(email_col).isNotNull()).withColumn("email", lower_trim(email_col))
    order = [F.col("updated_at").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in other_cols]
    w = Window.partitionBy("email").orderBy(*order)
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def principal_directory(hr: DataFrame, sa: DataFrame) -> DataFrame:
    """One row per principal email with accountable owner, director and source.

    Humans come from the employee hierarchy unless listed as service accounts;
    service accounts resolve to their owner and take the director named on
    their mapping row, else the owner's director.
    """
    h = latest_per_email(hr, "user_email", HR_COLUMNS)
    s = latest_per_email(sa, "service_account_email", SA_COLUMNS)
    humans = (h.join(s.select("email"), "email", "left_anti")
              .select("email", F.lit("HUMAN").alias("principal_type"),
                      F.col("email").alias("accountable_owner_email"), "director_email", "director_name",
                      F.lit("EMPLOYEE_HIERARCHY").alias("attribution_source"), "department"))
    owners = h.select(F.col("email").alias("_owner"), F.col("director_email").alias("_oe"),
                      F.col("director_name").alias("_on"), F.col("department").alias("_od"))
    accounts = (s.withColumn("_owner", lower_trim("owner_email"))
                .join(owners, "_owner", "left")
                .select("email", F.lit("SERVICE_ACCOUNT").alias("principal_type"),
                        F.col("_owner").alias("accountable_owner_email"),
                        F.coalesce("director_email", "_oe").alias("director_email"),
                        F.coalesce("director_name", "_on").alias("director_name"),
                        F.lit(None).cast("string").alias("attribution_source"),
                        F.col("_od").alias("department"))
                .withColumn("attribution_source",
                            F.when(F.col("director_name").isNull(), "SERVICE_ACCOUNT_OWNER_UNMAPPED_DIRECTOR")
                            .otherwise("SERVICE_ACCOUNT_OWNER")))
    return humans.unionByName(accounts)


def unmapped_service_accounts(costed_90d: DataFrame, directory: DataFrame) -> DataFrame:
    """Service accounts with 90-day spend but no owner mapping, or whose owner
    has no director."""
    sa_jobs = costed_90d.where(is_service_account("user_email")).withColumn("email", F.lower("user_email"))
    d = directory.select("email", F.col("accountable_owner_email").alias("_owner"), "attribution_source",
                         F.lit(True).alias("_mapped"))
    joined = sa_jobs.join(d, "email", "left").where(
        F.col("_mapped").isNull() | (F.col("attribution_source") == "SERVICE_ACCOUNT_OWNER_UNMAPPED_DIRECTOR"))
    status = F.when(F.col("_mapped").isNull(), "NO_OWNER_MAPPING").otherwise("OWNER_HAS_NO_DIRECTOR")
    return (joined.groupBy(F.col("email").alias("service_account_email"), status.alias("mapping_status"))
            .agg(F.min("_owner").alias("owner_email"),
                 F.count(F.lit(1)).alias("queries_90d"),
                 F.round(F.sum("est_cost_usd"), 2).alias("est_spend_usd_90d"),
                 F.slice(F.array_sort(F.collect_set("project_id")), 1, 5).alias("projects"),
                 F.max("creation_time").alias("last_seen_at")))


def _with_directory(costed: DataFrame, directory: DataFrame) -> DataFrame:
    d = directory.select("email", F.col("director_name").alias("d_director_name"),
                         F.col("director_email").alias("d_director_email"),
                         F.col("department").alias("d_department"),
                         F.col("principal_type").alias("d_principal_type"),
                         F.col("attribution_source").alias("d_source"))
    return costed.withColumn("email", F.lower("user_email")).join(d, "email", "left")


def spend_by_director(costed: DataFrame, directory: DataFrame) -> DataFrame:
    """Query spend rolled up to (director, department, project) with defaults
    for principals the directory cannot attribute."""
    j = _with_directory(costed, directory)
    source = F.coalesce(F.col("d_source"),
                        F.when(is_service_account("user_email"), "UNMAPPED_SERVICE_ACCOUNT")
                        .otherwise("UNMAPPED_HUMAN"))
    cost = F.col("est_cost_usd")
    return (j.groupBy(F.coalesce("d_director_name", F.lit("Unassigned Director")).alias("director_name"),
                      F.coalesce("d_director_email", F.lit("unassigned@company.com")).alias("director_email"),
                      F.coalesce("d_department", F.lit("Cross-Functional / Core DW")).alias("department"),
                      "project_id")
            .agg(F.countDistinct("user_email").alias("active_users"),
                 F.count("job_id").alias("total_queries"),
                 F.round(F.sum("total_bytes_billed") / F.lit(TIB), 2).alias("total_billed_tb"),
                 F.round(F.sum("total_slot_ms") / F.lit(MS_PER_HOUR), 1).alias("total_slot_hours"),
                 F.round(F.sum(cost), 2).alias("estimated_spend_usd"),
                 F.round(F.sum(F.when(F.col("billing_mode") == "ON_DEMAND", cost).otherwise(F.lit(0.0))), 2)
                 .alias("on_demand_spend_usd"),
                 F.round(F.sum(F.when(F.col("billing_mode") == "RESERVATION", cost).otherwise(F.lit(0.0))), 2)
                 .alias("reservation_spend_usd"),
                 F.count(F.when(F.col("d_principal_type") == "SERVICE_ACCOUNT", 1)).alias("service_account_queries"),
                 F.array_join(F.array_sort(F.collect_set(source)), "+").alias("attribution_sources")))


def _top_director(groups: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col("_directed").desc(), F.col("team_queries_count").desc(),
                                         F.col("director_name").asc())
    return groups.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_directed")


def _director_groups(j: DataFrame, key_cols: list) -> DataFrame:
    name = F.coalesce("d_director_name", F.lit("Central Data Platform"))
    dept = F.coalesce("d_department", F.lit("Platform Infrastructure"))
    srcs = F.array_join(F.array_sort(F.collect_set("d_source")), "+")
    return (j.groupBy(*key_cols, name.alias("director_name"), dept.alias("department"))
            .agg(F.count(F.when(F.col("d_director_name").isNotNull(), 1)).alias("_directed"),
                 F.countDistinct("user_email").alias("team_readers_count"),
                 F.count(F.lit(1)).alias("team_queries_count"),
                 F.round(F.sum("total_bytes_billed") / F.lit(GIB), 2).alias("team_billed_gb"),
                 F.when(F.size(F.collect_set("d_source")) > 0, srcs).alias("attribution_source")))


def director_recommendations(pending: DataFrame, costed: DataFrame, directory: DataFrame) -> DataFrame:
    """For each pending card the director team that should review it: the top
    director among readers of the target table, else among runners of the
    query family, else a default."""
    j = _with_directory(costed, directory)
    tj = j.select("*", F.explode("referenced_tables").alias("_t")).where(F.col("_t").isNotNull())
    tables = _top_director(_director_groups(tj, [F.col("_t.project_id").alias("tp"),
                                                 F.col("_t.dataset_id").alias("td"),
                                                 F.col("_t.table_id").alias("tt")]), ["tp", "td", "tt"])
    queries = _top_director(_director_groups(j.where(F.col("query_hash").isNotNull()), ["query_hash"]),
                            ["query_hash"])
    t = tables.select("tp", "td", "tt", *[F.col(c).alias("t_" + c) for c in
                                          ("director_name", "department", "team_readers_count",
                                           "team_queries_count", "team_billed_gb", "attribution_source")],
                      F.lit(True).alias("t_hit"))
    q = queries.select(F.col("query_hash").alias("qh"), *[F.col(c).alias("q_" + c) for c in
                                                          ("director_name", "department", "team_readers_count",
                                                           "team_queries_count", "team_billed_gb",
                                                           "attribution_source")],
                       F.lit(True).alias("q_hit"))
    cards = pending.select("change_set_id", "target_project", "target_dataset", "target_table")
    m = (cards.join(t, (F.col("tp") == F.col("target_project")) & (F.col("td") == F.col("target_dataset"))
                    & (F.col("tt") == F.col("target_table")), "left")
         .join(q, (F.col("target_dataset") == "queries") & (F.col("qh") == F.col("target_table")), "left"))

    def pick(c, default):
        return (F.when(F.col("t_hit"), F.col("t_" + c)).when(F.col("q_hit"), F.col("q_" + c))
                .otherwise(default))

    return m.select("change_set_id",
                    pick("director_name", F.lit("Central Data Platform")).alias("director_name"),
                    pick("department", F.lit("Platform Infrastructure")).alias("department"),
                    pick("team_readers_count", F.lit(0).cast("bigint")).alias("team_readers_count"),
                    pick("team_queries_count", F.lit(0).cast("bigint")).alias("team_queries_count"),
                    pick("team_billed_gb", F.lit(0.0)).alias("team_billed_gb"),
                    pick("attribution_source", F.lit("UNATTRIBUTED")).alias("attribution_source"))


def top_writers(jobs_90d: DataFrame) -> DataFrame:
    """Most frequent writer (lower-cased email) per destination table; ties by
    least email. Counted per (table, writer) first, so a hot table shuffles
    only its distinct writers."""
    d = F.col("destination_table")
    w = (jobs_90d.where(d.getField("table_id").isNotNull() & F.col("user_email").isNotNull())
         .groupBy(d.getField("project_id").alias("project_id"), d.getField("dataset_id").alias("dataset_id"),
                  d.getField("table_id").alias("table_id"), F.lower("user_email").alias("writer"))
         .agg(F.count(F.lit(1)).alias("n")))
    return (w.groupBy("project_id", "dataset_id", "table_id")
            .agg(F.min(F.struct((-F.col("n")).alias("n"), F.col("writer").alias("w"))).alias("_m"))
            .select("project_id", "dataset_id", "table_id", F.col("_m.w").alias("top_writer")))


def resolve_owners(change_sets: DataFrame, jobs_90d: DataFrame, sa: DataFrame,
                   default_owner: str = "data-platform-admin@company.com") -> DataFrame:
    """Accountable owner per change set: top writer of the target table; a
    service-account writer maps to its human owner; otherwise the default."""
    tw = top_writers(jobs_90d)
    owners = latest_per_email(sa, "service_account_email", SA_COLUMNS).select(
        F.col("email").alias("top_writer"), lower_trim("owner_email").alias("_sa_owner"))
    cs = change_sets.select("change_set_id", "target_project", "target_dataset", "target_table")
    j = (cs.join(tw, (tw.project_id == cs.target_project) & (tw.dataset_id == cs.target_dataset)
                 & (tw.table_id == cs.target_table), "left")
         .join(owners, "top_writer", "left"))
    sa_writer = is_service_account(F.col("top_writer"))
    mapped = F.col("_sa_owner").isNotNull()
    owner = (F.when(F.col("top_writer").isNull(), F.lit(default_owner))
             .when(mapped, F.col("_sa_owner"))
             .when(sa_writer, F.lit(default_owner))
             .otherwise(F.col("top_writer")))
    source = (F.when(F.col("top_writer").isNull(), "DEFAULT").when(mapped, "SA_OWNER")
              .when(sa_writer, "DEFAULT").otherwise("TOP_WRITER"))
    return j.select("change_set_id", owner.alias("owner_principal"), source.alias("owner_source"))


# Keys of a table label that name who answers for the table, in order of preference.
OWNER_LABELS = ["owner", "data_owner", "team", "contact"]


def accountable_owners(cards: DataFrame, jobs_90d: DataFrame, sa: DataFrame, state: DataFrame, code_owner: str | None = None) -> DataFrame:
    """(change_set_id, owner_principal, owner_source): the first of the target table's owner label, the code
    owner for changes that are handed over as a pull request, the table's top writer, and the default owner."""
    latest = latest_snapshot(state).where(F.col("ddl").contains("labels"))
    # OPTIONS(labels=[("owner", "someone"), ...]) in the table's definition.
    label = F.coalesce(*[F.nullif(F.regexp_extract("ddl", rf"""\(\s*["']{k}["']\s*,\s*["']([^"']+)["']\s*\)""", 1), F.lit("")) for k in OWNER_LABELS])
    labels = (latest.groupBy(F.col("project_id").alias("target_project"), F.col("dataset_id").alias("target_dataset"),
                             F.col("table_id").alias("target_table")).agg(F.min(label).alias("_label")))
    by_writer = resolve_owners(cards, jobs_90d, sa)
    handed_over = (F.col("execution_route") == "PR_HANDOFF") & F.lit(code_owner is not None)
    return (cards.select("change_set_id", *labels.columns[:3], "execution_route").join(labels, labels.columns[:3], "left").join(by_writer, "change_set_id")
            .select("change_set_id", F.when(F.col("_label").isNotNull(), F.col("_label")).when(handed_over, F.lit(code_owner))
                    .otherwise(F.col("owner_principal")).alias("owner_principal"),
                    F.when(F.col("_label").isNotNull(), "LABEL").when(handed_over, "CODE_OWNER")
                    .otherwise(F.col("owner_source")).alias("owner_source")))


def annotate_runners(query_cards: DataFrame, families: DataFrame, sa: DataFrame) -> DataFrame:
    """Query-family cards with the principal who answers for the family's
    spend: its most frequent runner, or that runner's owner when the runner is
    a mapped service account; an unmapped service account adds a risk note."""
    owners = latest_per_email(sa, "service_account_email", SA_COLUMNS).select(
        F.col("email").alias("_runner"), lower_trim("owner_email").alias("_owner"))
    f = families.select(F.col("query_hash").alias("target_table"), lower_trim("sample_user_email").alias("_runner"))
    j = query_cards.join(f, "target_table", "left").join(owners, "_runner", "left")
    unmapped = is_service_account(F.col("_runner")) & F.col("_owner").isNull()
    note = F.when(unmapped, F.array(F.lit("QUERY_RUN_BY_UNMAPPED_SERVICE_ACCOUNT"))).otherwise(
        F.array().cast("array<string>"))
    return j.withColumns({
        "accountable_owner": F.when(F.col("_owner").isNotNull(), F.col("_owner"))
        .when(~is_service_account(F.col("_runner")), F.col("_runner")),
        "risk_notes": F.array_distinct(F.concat(F.coalesce("risk_notes", F.array().cast("array<string>")), note)),
    }).drop("_runner", "_owner")
