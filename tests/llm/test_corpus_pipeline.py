"""The stages in order, over whole tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_remove_rows(spark, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.as_table(stage(spark, docs, sf_dir), name)
        after = docs.count()
        assert docs.columns[: len(columns)] == columns
        assert 0.5 * before < after <= before, name
        if name in ("line_dedup", "piece_encoding"):
            assert after == before
        before = after
    assert docs.columns == [*columns, "pieces", "piece_score", "alternatives"]


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir)
        assert docs.count() == 0


def test_near_duplicates_with_repeated_ids(spark):
    # Made-up texts; ``close`` differs from ``text`` in its last word.
    text, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    close = text + " more"
    rows = [(1, text), (2, close), (2, other), (3, third), (3, third), (4, text), (5, ""), (5, ""), (6, None), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    want = [(1, text), (2, other), (3, third), (5, ""), (6, None), (None, text), (None, text)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    same_id = spark.createDataFrame([(7, text), (7, close), (8, other)], docs.schema)
    assert sorted(r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, same_id, "").collect()) == [7, 8]
