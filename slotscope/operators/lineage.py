"""What jobs and objects depend on which tables: unused chains, repeated queries, blast radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.columns import JOB_KEY, in_window, lower_trim
from slotscope.functions.sqltext import strip_comments_literals, table_refs
from slotscope.operators.costing import latest_snapshot
from slotscope.operators.lifecycle import REVIEWED_STATES

TABLE_TYPE = "struct<project_id:string,dataset_id:string,table_id:string>"
# Calls whose result changes although no table does.
VOLATILE_CALLS = ["CURRENT_TIMESTAMP()", "CURRENT_DATE()", "NOW()", "RAND()", "SESSION_USER()"]
PREVIEW_CHARS = 1024


def written_table(own_project: str = "project_id") -> Column:
    """The table in ``destination_table`` as a struct; NULL if dataset or table is missing."""
    d = F.col("destination_table")
    full = F.struct(F.coalesce(d["project_id"], F.col(own_project)).alias("project_id"), d["dataset_id"].alias("dataset_id"),
                    d["table_id"].alias("table_id"))
    return F.when(d["dataset_id"].isNotNull() & d["table_id"].isNotNull(), full)


def read_tables() -> Column:
    """The distinct tables in ``referenced_tables``, as structs."""
    return F.array_distinct(F.transform(
        F.coalesce("referenced_tables", F.array().cast(f"array<{TABLE_TYPE}>")),
        lambda t: F.struct(t["project_id"].alias("project_id"), t["dataset_id"].alias("dataset_id"), t["table_id"].alias("table_id"))))


def pipeline_jobs(jobs: DataFrame) -> DataFrame:
    """(job key, reads, writes) per job; ``writes`` is NULL for results that nobody can read later.

    Scripts are left out, since their child jobs are there too.
    """
    target = written_table()
    return (jobs.where(F.coalesce(F.col("statement_type") != "SCRIPT", F.lit(True)))
            .select(*JOB_KEY, read_tables().alias("reads"), F.when(~target["dataset_id"].startswith("_"), target).alias("writes")))


def live_tables(edges: DataFrame, used: DataFrame) -> DataFrame:
    """The tables from which a used one is reached over ``edges`` (source, target).

    Each round goes one step back from the tables found last. It also redirects edges past targets
    that feed a single table, so a chain takes rounds by the logarithm of its length.
    """
    live = found = used.select("table").distinct()
    open_ = edges.where("source != target").distinct().join(live.withColumnRenamed("table", "source"), "source", "left_anti").checkpoint()
    while True:
        found = open_.join(found.withColumnRenamed("table", "target"), "target", "left_semi").select(F.col("source").alias("table")).distinct().checkpoint()
        if found.isEmpty():
            return live
        live = live.unionByName(found).checkpoint()
        open_ = open_.join(found.withColumnRenamed("table", "source"), "source", "left_anti")
        only = (open_.groupBy(F.col("source").alias("target")).agg(F.min("target").alias("next"), F.max("target").alias("last"))
                .where("next = last").select("target", "next"))
        open_ = (open_.join(only, "target", "left").select("source", F.coalesce("next", "target").alias("target"))
                 .where("source != target").distinct().checkpoint())


def dead_table_chains(jobs: DataFrame, costed: DataFrame) -> DataFrame:
    """Written tables that lead to no use, not even through other tables, with the cost of writing them.

    A use is a job that reads a table and writes none. Tables that only feed
    themselves or each other are dead.
    """
    steps = pipeline_jobs(jobs).checkpoint()
    written = steps.where("writes is not null").join(costed.select(*JOB_KEY, "est_cost_usd"), JOB_KEY, "left")
    written = (written.groupBy(F.col("writes").alias("table"))
               .agg(F.count("*").alias("write_jobs"), F.coalesce(F.sum("est_cost_usd"), F.lit(0.0)).alias("monthly_cost_usd")).checkpoint())
    names = written.select("table")
    reads = steps.select(F.explode("reads").alias("table"), "writes").distinct().join(names, "table", "left_semi").checkpoint()
    edges = reads.where("writes is not null and table != writes").select(F.col("table").alias("source"), F.col("writes").alias("target"))
    live = live_tables(edges, reads.where("writes is null"))
    feeds = edges.groupBy(F.col("source").alias("table")).agg(F.count("*").alias("feeds_tables"))
    return (written.join(live, "table", "left_anti").join(feeds, "table", "left")
            .select("table.*", "write_jobs", "monthly_cost_usd", F.coalesce("feeds_tables", F.lit(0)).alias("feeds_tables")))


def two_greatest_so_far(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (keys, at, value) with ``best``: the two greatest values of its keys up to and including ``at``.

    Days are gone through apart, and each takes over the greatest values of the days before,
    so that frequent keys don't become one long task. Rows with a NULL value only look back.
    """
    def two(rows: DataFrame, first: str, second: str | None, before: Window, upto: Window) -> DataFrame:
        """With the running maximum of ``first`` over ``upto`` and the greatest of what it has left behind."""
        behind = F.max(first).over(before)
        left = F.when(behind.isNotNull() & F.col(first).isNotNull(), F.least(first, behind))
        rows = rows.withColumn("_left", F.greatest(left, second) if second else left)
        return rows.withColumn("_top", F.array(F.max(first).over(upto), F.max("_left").over(upto))).drop("_left")

    rows = rows.withColumn("_day", F.to_date("at"))
    order = Window.partitionBy(*keys, "_day").orderBy("at", F.col("value").isNull(), "value")
    start, now = Window.unboundedPreceding, Window.currentRow
    today = two(rows, "value", None, order.rowsBetween(start, -1), order.rowsBetween(start, now))
    days = (today.groupBy(*keys, "_day").agg(F.max(F.col("_top")[0]).alias("_first"), F.max(F.col("_top")[1]).alias("_second")))
    order = Window.partitionBy(*keys).orderBy("_day")
    carried = two(days, "_first", "_second", order.rowsBetween(start, -1), order.rowsBetween(start, now))
    carried = carried.select(*keys, "_day", F.lag("_top").over(order).alias("_earlier"))
    best = F.sort_array(F.filter(F.concat("_top", F.coalesce("_earlier", F.array().cast(carried.schema["_earlier"].dataType))),
                                 lambda v: v.isNotNull()), asc=False)
    return today.join(carried, [*keys, "_day"]).withColumn("best", best).drop("_day", "_top", "_earlier")


def repeated_query_waste(costed: DataFrame, events: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per project and query text, runs that could only return what an earlier run had returned.

    An earlier run counts if it had ended when the later one was created, and no
    table that the later one reads was written since the earlier one had started.
    """
    text = F.upper("query_preview")
    fixed = ~F.greatest(*[text.contains(c) for c in VOLATILE_CALLS])
    runs = (costed.where((F.col("statement_type") == "SELECT") & (F.col("state") == "DONE") & ~F.coalesce("cache_hit", F.lit(False))
                         & F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.size("referenced_tables") > 0)
                         & (F.length("query_preview") < PREVIEW_CHARS) & fixed)
            .select(F.struct(*JOB_KEY).alias("run"), "project_id", "query_preview", F.sha2("query_preview", 256).alias("text"), "creation_time",
                    "start_time", "end_time", read_tables().alias("reads"), "est_cost_usd").checkpoint())
    none = F.lit(None)
    ends = runs.select("project_id", "text", F.col("end_time").alias("at"), F.struct("start_time", "run").alias("value"), none.cast(runs.schema["run"].dataType).alias("run"))
    begins = runs.select("project_id", "text", F.col("creation_time").alias("at"), none.cast(ends.schema["value"].dataType).alias("value"), "run")
    earlier = F.get(F.filter("best", lambda v: v["run"] != F.col("run")), F.lit(0))["start_time"]
    repeats = (two_greatest_so_far(ends.unionByName(begins), ["project_id", "text"]).where("run is not null")
               .select("run", earlier.alias("since")).where("since is not null").checkpoint())

    # Only writes since the first run began can matter.
    writes = (events.where(in_window("end_time", as_of, days)).select(written_table().alias("table"), F.col("end_time").alias("at"))
              .where("table is not null").distinct().select("table", "at", F.col("at").alias("value"), none.cast(runs.schema["run"].dataType).alias("run")))
    looks = (runs.join(repeats, "run", "left_semi").select(F.explode("reads").alias("table"), F.col("creation_time").alias("at"),
                                                          none.cast("timestamp").alias("value"), "run"))
    written = (two_greatest_so_far(writes.unionByName(looks), ["table"]).where("run is not null")
               .groupBy("run").agg(F.max(F.get("best", F.lit(0))).alias("written")))
    wasted = (repeats.join(written, "run", "left").where(F.coalesce(F.col("written") < F.col("since"), F.lit(True)))
              .select("run", F.lit(True).alias("wasted")))
    return (runs.select("run", "project_id", "query_preview", "est_cost_usd").join(wasted, "run", "left")
            .groupBy("project_id", "query_preview")
            .agg(F.count("*").alias("runs"), F.count("wasted").alias("wasted_runs"),
                 F.sum(F.when(F.col("wasted"), F.coalesce("est_cost_usd", F.lit(0.0)))).alias("wasted_usd"))
            .where("wasted_runs > 0"))


def object_references(objects: DataFrame) -> DataFrame:
    """(kind, object, ref): tables that the SQL of views, materialized views and scheduled queries names.

    ``ref`` is 'project.dataset.table' in lower case. Objects come from their kind's latest
    snapshot. Those without a definition or with broken JSON refer to nothing.
    """
    kinds = ["VIEW", "MATERIALIZED_VIEW", "SCHEDULED_QUERY"]
    latest = [latest_snapshot(objects, kind) for kind in kinds]
    named = latest[0].unionByName(latest[1]).unionByName(latest[2])
    text = named.select("kind", F.struct("region", "project_id", "dataset_id", "object_id").alias("object"), "project_id",
                        strip_comments_literals(F.get_json_object("raw_json", "$.definition")).alias("text"))
    return text.select("kind", "object", F.explode(table_refs("text", "project_id")).alias("ref")).distinct()


def blast_radius(change_sets: DataFrame, jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """Per open change set with a target table, how many objects, people and tables depend on that table."""
    target = F.struct(F.col("target_project").alias("project_id"), F.col("target_dataset").alias("dataset_id"),
                      F.col("target_table").alias("table_id"))
    open_ = (change_sets.where(F.col("state").isin(REVIEWED_STATES) & F.col("target_project").isNotNull()
                               & (F.col("target_dataset") != "queries") & F.col("target_table").isNotNull())
             .select("change_set_id", target.alias("table")))
    tables = open_.select("table").distinct()
    count = lambda kind: F.count_if(F.col("kind") == kind)
    dependents = (object_references(objects)
                  .join(tables.withColumn("ref", F.lower(F.concat_ws(".", "table.project_id", "table.dataset_id", "table.table_id"))), "ref")
                  .groupBy("table").agg(count("VIEW").alias("dependent_views"), count("MATERIALIZED_VIEW").alias("dependent_mvs"),
                                        count("SCHEDULED_QUERY").alias("scheduled_queries")))
    d = F.col("destination_table")
    full = d["project_id"].isNotNull() & d["dataset_id"].isNotNull() & d["table_id"].isNotNull() & ~d["dataset_id"].startswith("_")
    readers = (jobs.select(F.explode(read_tables()).alias("table"), lower_trim("user_email").alias("user"), "creation_time",
                           F.when(full, written_table()).alias("writes"))
               .join(tables, "table")
               # First one row per user and table written: what a busy table's readers repeat is not shuffled.
               .groupBy("table", "user", "writes").agg(F.max("creation_time").alias("last_read_at"))
               .groupBy("table").agg(F.count_distinct("user").alias("consumers"),
                                     F.count_distinct(F.when(F.col("writes") != F.col("table"), F.col("writes"))).alias("downstream_tables"),
                                     F.max("last_read_at").alias("last_read_at")))
    counts = ["dependent_views", "dependent_mvs", "scheduled_queries", "consumers", "downstream_tables"]
    return (open_.join(dependents, "table", "left").join(readers, "table", "left")
            .select("change_set_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "last_read_at"))
