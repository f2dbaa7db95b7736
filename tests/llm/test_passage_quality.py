"""Passage attention: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from churnscope.llm.labelled_texts import is_held_out, labelled_sample
from churnscope.llm.passage_quality import (
    FEATURES,
    HIDDEN,
    PassageAttention,
    fit_quality,
    passage_features,
    score_quality,
)
from churnscope.llm.text_hashing import utf8_buffer


def test_gradients_match_differences():
    random = np.random.Generator(np.random.PCG64(1))
    shapes = {"encode": (FEATURES, HIDDEN), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
    shapes |= {"attend": (HIDDEN,), "score": (HIDDEN,), "encode_bias": (HIDDEN,), "score_bias": (1,)}
    model = PassageAttention(np.zeros(FEATURES), np.ones(FEATURES), {k: random.normal(0, 0.3, n) for k, n in shapes.items()})
    features, rows, labels = random.normal(0, 1, (9, FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])

    def loss():
        logit = model.forward(features, rows)["logit"]
        return np.mean(np.log1p(np.exp(logit)) - labels * logit)

    for name, gradient in model.gradients(features, rows, labels).items():
        at = tuple(0 for _ in gradient.shape)
        kept = model.weights[name][at]
        model.weights[name][at] = kept + 1e-5
        above = loss()
        model.weights[name][at] = kept - 1e-5
        below = loss()
        model.weights[name][at] = kept
        assert np.isclose((above - below) / 2e-5, gradient[at], atol=1e-7), name


def test_features_do_not_depend_on_neighbours():
    texts = ["A b c. " * 60, None, "", "same same same", "É1 | x\n" * 200]
    together, rows = passage_features(*utf8_buffer(pa.array(texts)))
    for i, text in enumerate(texts):
        alone, _ = passage_features(*utf8_buffer(pa.array([text], pa.string())))
        assert np.allclose(together[rows[i] : rows[i + 1]], alone)


def test_held_out_accuracy(spark, medium_dir):
    documents = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    model = fit_quality(labelled_sample(documents, labels, "quality", 5_000))
    scored = score_quality(documents, model).join(labels.withColumnRenamed("quality", "label"), "doc_id")
    rows = scored.where(is_held_out("doc_id") & scored.text.isNotNull()).select("quality", "label").collect()
    assert np.mean([(r.quality >= 0.3) == (r.label == 1) for r in rows]) >= 0.93


def test_odd_rows(spark):
    sample = spark.createDataFrame([("plain words here", 1.0), ("$$$ ### !!!", 0.0)] * 20, "text string, label double")
    model = fit_quality(sample, steps=200)
    rows = [(1, None, "x"), (2, "", "x"), (3, "long " * 50_000, "x"), (4, "### $$$", "x"), (4, "### $$$", "x")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    got = score_quality(odd, model).collect()
    assert len(got) == 5 and all(0 <= r.quality <= 1 for r in got)
    assert score_quality(odd.limit(0), model).collect() == []
    for table in (sample.where("label > 0"), sample.limit(0)):
        assert [0 < r.quality < 1 for r in score_quality(odd.limit(1), fit_quality(table, steps=5)).collect()] == [True]
