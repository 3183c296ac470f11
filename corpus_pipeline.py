"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.llm import queries
from starweave.session import scratch_root

STAGES = [
    ("toxicity", queries.without_toxic),
    ("line dedup", queries.without_repeated_lines),
    ("near duplicates", queries.without_near_copies),
    ("benchmark decontamination", queries.without_benchmark),
    ("packing", queries.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
