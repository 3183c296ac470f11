"""Stages of the corpus preparation, run one after another on small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from starweave.llm.queries import without_near_copies


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_stages_keep_columns_and_pack_what_is_left(spark, scale, request):
    folder = request.getfixturevalue(scale)
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == given.columns
        assert 0.7 * docs.count() <= left.count() <= docs.count()
        docs = left.checkpoint()
    batches = corpus_pipeline.run(spark, folder)
    assert batches.count() == docs.count() > 0
    assert batches.columns == [*given.columns, "n_tokens", "padded_length", "batch_id"]
    assert sorted(map(repr, batches.select(given.columns).collect())) == sorted(map(repr, docs.collect()))


def test_stages_pass_an_empty_table_on(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_removing_near_copies_leaves_other_texts_in_place(spark, sf0001):
    """Finding the rows of a few ids shuffles no texts, whatever size Spark itself would broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.read.parquet(f"{sf0001}/documents.parquet").dropDuplicates(["doc_id"]).checkpoint()
        left = without_near_copies(spark, docs, sf0001)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning(doc_id" not in plan
        assert 0 < left.count() < docs.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_one_of_several_equal_rows_stays(spark, sf0001):
    """Made-up rows: equal ones with and without an id, and a near copy with another id."""
    words = " ".join(f"word{k}" for k in range(99))
    rows = [(1, words, "a"), (1, words, "a"), (None, "x y", "b"), (None, "x y", "b"), (None, "z", "b"),
            (2, words + " end", "c"), (3, None, "d"), (3, None, "d"), (4, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = sorted(map(tuple, without_near_copies(spark, docs, sf0001).collect()), key=repr)
    assert left == sorted({r for r in rows if r[0] != 2}, key=repr)
