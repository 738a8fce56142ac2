"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from slotscope.llm import (language, licenses, lines, metric_tree, mixing, near_duplicates, packing,
                           pivot_index, sentences, substrings, whitening)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated line runs that stand earlier in the corpus."""
    cut = lines.delete_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.*", "removed_bytes", "removed_runs")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of greatest inner product for every twentieth vector id."""
    return metric_tree.top_k(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in its first 16 principal components, each with a variance of 1."""
    vectors = whitening.quantised(_read(spark, folder, "embeddings"), scale=64, offset=1_000_000)
    model = whitening.fit(vectors, n_components=16)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, "place").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every vector to others of nearly the same direction, and the group that they form."""
    return pivot_index.link_vectors(_read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, and when, in training order."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    placed = mixing.assign_positions(docs, F.col("words"))
    return (mixing.sort_by_position(placed, F.get("positions", F.lit(0)))
            .select("row.doc_id", "size", "source_size", "target", "taken", "positions"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(_read(spark, folder, "documents"))


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without sentences of spans that stand earlier in the corpus."""
    cut = sentences.remove_repeated_spans(_read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("row.*", "removed_bytes", "removed_runs")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of alike documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_read(spark, folder, "documents"))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language.learn_profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), profiles)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses whose notices stand in each document."""
    return licenses.scan(_read(spark, folder, "documents"), licenses.notices(spark))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in documents of smaller ids, and a digest of the rest."""
    cut = substrings.remove_repeated_bytes(_read(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
