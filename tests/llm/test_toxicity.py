"""Toxic passage search: segments against brute force, scores on held-out documents."""

from __future__ import annotations

import os
import random

import numpy as np

from churnscope.llm.labelled_texts import is_held_out, labelled_sample
from churnscope.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def brute_force_segments(scores):
    """The best segment, then the same left and right of it."""
    best = max(
        ((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
        default=(0, 0, 0, 0),
    )
    total, _, a, b = best
    if total <= 0:
        return []
    right = [(x + b, y + b, s) for x, y, s in brute_force_segments(scores[b:])]
    return [*brute_force_segments(scores[:a]), (a, b, total), *right]


def test_segments_match_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.uniform(-3, 3) for _ in range(rng.randrange(14))]
        got, want = maximal_segments(np.array(scores, dtype=float)), brute_force_segments(scores)
        assert [x[:2] for x in got] == [x[:2] for x in want]
        assert np.allclose([x[2] for x in got], [x[2] for x in want])


def test_segments_of_long_texts():
    scores = np.where(np.arange(200_000) % 3 == 0, 1.0, -0.7)
    assert len(maximal_segments(scores)) == len(range(0, 200_000, 3))


def test_held_out_accuracy(spark, medium_dir):
    documents = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(medium_dir, "labels.parquet"))
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", 5_000))
    scored = score_toxicity(documents, model).join(labels, "doc_id").where(is_held_out("doc_id"))
    rows = scored.where("text is not null and toxic is not null").select("toxicity", "toxic").collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in rows]) >= 0.93


def test_odd_rows(spark):
    # Made-up insults stand for toxic words.
    rows = [(i, "you blorf " * (i % 2) + f"fine text {i} of the day", i % 2) for i in range(80)]
    sample = spark.createDataFrame([(t, float(y)) for _, t, y in rows], "text string, label double")
    model = fit_toxicity(sample)
    odd = [(1, None, "x"), (2, "", "x"), (3, "?!", "x"), (4, "You BLORF! " * 20_000, "x"), (5, "fine text of the day", "x")]
    odd = spark.createDataFrame([*odd, odd[-1]], "doc_id long, text string, toxicity string")
    got = score_toxicity(odd, model).collect()
    assert len(got) == 6 and all(0 <= r.toxicity <= 1 for r in got)
    assert {r.doc_id for r in got if r.toxicity >= 0.5} == {4}
    assert score_toxicity(odd.limit(0), model).collect() == []


def test_labels_of_one_kind(spark):
    sample = spark.createDataFrame([("some text", 0.0)] * 9, "text string, label double")
    for table in (sample, sample.limit(0)):
        assert [0 < r.toxicity < 1 for r in score_toxicity(sample.limit(1), fit_toxicity(table)).collect()] == [True]
