"""Table maintenance jobs: validated partitioned rebuild and swap, delta
append, checksums, Parquet archive, shard consolidation and daily rollups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscope.operators.collect import write_partitions

TWO_POW_64 = 2 ** 64
TWO_POW_63 = 2 ** 63
MAX_CLUSTER_COLUMNS = 4
GRANULARITIES = {"HOUR": "hour", "DAY": "day", "MONTH": "month", "YEAR": "year"}
SHARD_SUFFIX = r"^(.*_)([0-9]{8})$"


def row_hash(df: DataFrame) -> F.Column:
    """64-bit hash of a row's full JSON text (column order as in ``df``)."""
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def table_checksum(df: DataFrame) -> DataFrame:
    """Row count, bitwise XOR and wrapping 64-bit sum of row hashes: equal
    multisets of rows give equal output regardless of order or files (the
    sum catches duplicate pairs that XOR cancels)."""
    h = df.select(row_hash(df).alias("h"))
    agg = h.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_xor("h"), F.lit(0)).alias("xor_hash"),
                F.coalesce(F.sum(F.col("h").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_s"))
    two64 = F.lit(str(TWO_POW_64)).cast("decimal(38,0)")
    m = F.pmod(F.col("_s"), two64)
    signed = F.when(m >= F.lit(str(TWO_POW_63)).cast("decimal(38,0)"), m - two64).otherwise(m)
    return agg.select("rows", "xor_hash", signed.cast("bigint").alias("sum_hash"))


def checksums_match(a: DataFrame, b: DataFrame) -> bool:
    ca, cb = table_checksum(a).first(), table_checksum(b).first()
    return tuple(ca) == tuple(cb)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    p, fs = _fs(spark, src)
    q, _ = _fs(spark, dst)
    return bool(fs.rename(p, q))


def rebuild_partitioned(src: DataFrame, out_path: str, part_col: str, granularity: str = "DAY",
                        cluster_cols: list[str] | None = None) -> DataFrame:
    """Write ``src`` partitioned by ``part_col`` truncated to the granularity
    and clustered (sorted within partitions) by up to four columns. The
    partition column must be a timestamp or date, else nothing is written."""
    cluster_cols = list(cluster_cols or [])
    if len(cluster_cols) > MAX_CLUSTER_COLUMNS:
        raise ValueError(f"at most {MAX_CLUSTER_COLUMNS} cluster columns")
    dtype = src.schema[part_col].dataType
    if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        raise ValueError(f"{part_col} is {dtype.simpleString()}, not a timestamp or date")
    unit = GRANULARITIES[granularity.upper()]
    key = F.to_date(F.date_trunc(unit, F.col(part_col))) if unit != "hour" else F.date_trunc("hour", F.col(part_col))
    keyed = src.withColumn("partition_day", key)
    laid_out = keyed.repartition("partition_day").sortWithinPartitions("partition_day", *cluster_cols)
    laid_out.write.mode("errorifexists").partitionBy("partition_day").parquet(out_path)
    return src.sparkSession.read.parquet(out_path)


def swap_in(spark: SparkSession, table_path: str, new_path: str, backup_path: str) -> None:
    """Move the current table to ``backup_path`` and the new one into place;
    if the second move fails the first is reversed."""
    if not _rename(spark, table_path, backup_path):
        raise RuntimeError(f"could not move {table_path} to backup")
    if not _rename(spark, new_path, table_path):
        _rename(spark, backup_path, table_path)
        raise RuntimeError(f"could not move {new_path} into place; source restored")


def rollback_swap(spark: SparkSession, table_path: str, backup_path: str, failed_path: str) -> None:
    """Put the backup back in place, keeping the replaced table at ``failed_path``."""
    swap_in(spark, table_path, backup_path, failed_path)


def rebuild_and_swap(spark: SparkSession, table_path: str, work_path: str, backup_path: str, part_col: str,
                     granularity: str = "DAY", cluster_cols: list[str] | None = None) -> DataFrame:
    """Rebuild the table at ``table_path`` partitioned and clustered, validate
    count and checksums against the source, then swap it in keeping a backup.
    A mismatch aborts before the swap and leaves the source in place."""
    src = spark.read.parquet(table_path)
    rebuilt = rebuild_partitioned(src, work_path, part_col, granularity, cluster_cols)
    if not checksums_match(src, rebuilt.select(*src.columns)):
        raise RuntimeError("rebuilt table does not match the source; swap aborted")
    swap_in(spark, table_path, work_path, backup_path)
    return spark.read.parquet(table_path)


def postcheck_recent(df: DataFrame, col: str, as_of, days: int = 7) -> int:
    """Rows of the last ``days`` days (canary after a swap)."""
    from slotscope.functions.columns import in_window
    return df.where(in_window(col, as_of, days)).count()


def append_delta(src: DataFrame, target_path: str, delta_col: str, since) -> tuple[int, object]:
    """Append source rows with ``delta_col`` > since to the rebuilt table.
    Returns (rows appended, new since marker = max appended value); running
    again with the advanced marker appends nothing."""
    from slotscope.functions.columns import ts_lit
    delta = src.where(F.col(delta_col) > ts_lit(since)).persist()
    n = delta.count()
    marker = since
    if n:
        delta.write.mode("append").parquet(target_path)
        marker = delta.agg(F.max(delta_col)).first()[0]
    delta.unpersist()
    return n, marker


def archive(df: DataFrame, uri: str, drop: Callable[[], None] | None = None) -> dict:
    """Write ``df`` as Parquet to ``uri``, read it back and compare count and checksums.

    ``drop`` removes the source. It is only called if both copies are equal."""
    df.write.mode("errorifexists").parquet(uri)
    back = df.sparkSession.read.parquet(uri).select(*df.columns)
    a, b = table_checksum(df).first(), table_checksum(back).first()
    match = tuple(a) == tuple(b)
    if drop is not None and match:
        drop()
    return {"rows_source": a["rows"], "rows_archive": b["rows"], "checksum_match": match, "dropped": drop is not None and match}


def consolidate_shards(shards: DataFrame, out_path: str | None = None,
                       quarantine_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Union shard rows into one table partitioned by the date parsed from the
    shard suffix; rows whose suffix is not a valid date go to a quarantine.
    ``shards`` carries the shard's table_id and its rows."""
    parsed = shards.withColumns({
        "family_prefix": F.regexp_extract("table_id", SHARD_SUFFIX, 1),
        "shard_date": F.expr(f"try_to_date(regexp_extract(table_id, '{SHARD_SUFFIX}', 2), 'yyyyMMdd')"),
    })
    good = parsed.where(F.col("shard_date").isNotNull())
    bad = parsed.where(F.col("shard_date").isNull())
    if out_path is not None:
        write_partitions(good, out_path, ["shard_date"])
    if quarantine_path is not None:
        bad.write.mode("append").parquet(quarantine_path)
    return good, bad


def daily_rollup(costed: DataFrame, since=None) -> DataFrame:
    """Job cost per (UTC day, project, billing mode); only days >= since."""
    rows = costed.withColumn("day", F.to_date("creation_time"))
    if since is not None:
        rows = rows.where(F.col("day") >= F.lit(since).cast("date"))
    return rows.groupBy("day", "project_id", "billing_mode").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("total_bytes_billed").alias("bytes_billed"),
        F.sum("total_slot_ms").alias("slot_ms"), F.sum("est_cost_usd").alias("est_cost_usd"))


def write_daily_rollup(costed: DataFrame, path: str, since=None) -> None:
    """Rewrite only the rollup days >= since (all days when since is None)."""
    write_partitions(daily_rollup(costed, since), path, ["day"])
