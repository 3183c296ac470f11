"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (
    edit_match,
    exact_search,
    fair_toxicity,
    feistel_pseudonyms,
    importance_resampling,
    interval_dedup,
    length_buckets,
    line_chunks,
    metric_join,
    packs,
    sketch_dedup,
    style_divergence,
    zstd_language,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    """Rows kept away from training: one fold of a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    known = zstd_language.learn_dictionaries(docs.where(~_held_out(4, 2)))
    found = zstd_language.identify_language(docs, known)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "reliable")


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one holds."""
    return sketch_dedup.remove_repeated_runs(_table(spark, folder, "documents"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches of all documents, by their number of words."""
    docs = _table(spark, folder, "documents")
    return length_buckets.pack_by_length(docs, length_buckets.word_count("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    model = fair_toxicity.learn_toxicity(docs, _table(spark, folder, "labels").where(~_held_out(3, 1)))
    return fair_toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, by its distance from the languages' usual style."""
    docs = _table(spark, folder, "documents")
    return style_divergence.measure_quality(docs, style_divergence.learn_references(docs))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    The key is the setting ``starweave.pseudonym.key``.  Without one a new key is drawn for this
    call: equal values stay linked in its result, and nobody can turn them back.
    """
    key = spark.conf.get("starweave.pseudonym.key", None) or secrets.token_hex()
    return feistel_pseudonyms.pseudonymise_documents(_table(spark, folder, "documents"), key)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of several lines that an earlier one holds."""
    return line_chunks.remove_repeated_chunks(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with few or no changes."""
    return edit_match.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    return interval_dedup.remove_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and number of links of documents that share nine tenths of their runs of three words."""
    return metric_join.join_similar(_table(spark, folder, "documents"), shingle_words=3, similarity=0.9)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product with each hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return exact_search.nearest_by_product(vectors.where("vec_id % 100 = 0"), vectors)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts; a twentieth of them is drawn."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labels, doesn't reject."""
    model = fair_toxicity.learn_toxicity(docs, _table(spark, folder, "labels"))
    return _without(docs, fair_toxicity.score_toxicity(docs, model).where("score >= 0.7"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of several lines that an earlier one holds; emptied ones go."""
    found = line_chunks.remove_repeated_chunks(docs)
    removed = F.col(found.columns[-1])  # has another name if the table has such a column itself
    return (found.where((removed == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of rows with equal id and text one stays, also if they have no id.  Rows without an id are
    compared in no other way, and rows that share an id stay or go together.
    """
    repeated = docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1")
    if not repeated.isEmpty():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return _without(docs, metric_join.join_similar(docs, count_links=False).where("component_id < doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, edit_match.find_items(docs, _table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, whole and with all their columns, each with its training batch."""
    return length_buckets.pack_by_length(docs, length_buckets.word_count("text"), keep_columns=True)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    ids, _ = packs.stored_ids(found, "doc_id")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)
