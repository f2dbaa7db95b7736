"""Importance resampling against a plain count of n-grams, and CRCs against zlib."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from churnscope.llm.importance_resampling import importance_job, importance_ranks, ngram_buckets, resample
from churnscope.llm.prefix_crc import between, with_byte

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def features(text, max_n):
    words = WORDS.findall((text or "").translate(UPPER_TO_LOWER))
    return [" ".join(words[i : i + n]) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]


def brute_force(rows, target, max_n=1, buckets=10_000, min_words=20, percent=10):
    hashed = lambda text: [crc32(f.encode()) % buckets for f in features(text, max_n)]
    source, wanted = Counter(b for _, t in rows for b in hashed(t)), Counter(b for t in target for b in hashed(t))
    S, T = source.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
    out = []
    for i, text in rows:
        found = hashed(text)
        weight = sum(map(gain, found)) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long = sorted((r for r, (_, t) in zip(out, rows) if len(features(t, 1)) >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long[: len(long) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


def test_running_crcs_give_the_crc_of_any_part():
    rng = random.Random(3)
    text = bytes(rng.randrange(256) for _ in range(70_000))
    places = [(0, 0), (0, 1), (5, 5), (0, 70_000), (3, 69_999)] + [sorted(rng.sample(range(70_000), 2)) for _ in range(50)]
    first, last = (np.array([crc32(text[: p[i]]) for p in places], dtype=np.uint32) for i in (0, 1))
    lengths = np.array([b - a for a, b in places])
    assert between(first, last, lengths).tolist() == [crc32(text[a:b]) for a, b in places]
    assert with_byte(first, 32).tolist() == [crc32(text[:a] + b" ") for a, _ in places]


@pytest.mark.parametrize("text", ["", " .,", "One", "  Two-words ", "É l'été 2x　y\x00z", "w" * 100_000 + " end"])
def test_buckets_of_ngrams(text):
    n_words, found = ngram_buckets(text.encode(), 3, 997)
    assert n_words == len(features(text, 1))
    assert found.tolist() == [crc32(f.encode()) % 997 for f in features(text, 3)]


@pytest.mark.parametrize("max_n", [1, 2])
def test_matches_brute_force(spark, max_n):
    # Made-up texts of common and rare words, with odd and missing ones.
    rng = random.Random(max_n)
    vocabulary = [f"word{i}" for i in range(300)] + ["Été", "naïve", "A1"]
    text = lambda: " ".join(rng.choices(vocabulary, k=rng.randrange(5, 60)))
    rows = [(i, text()) for i in range(400)] + [(500, None), (501, ""), (502, "., !"), (-3, "word1 " * 3000)]
    target = [" ".join(vocabulary[:20]), None, "word5 word6"]
    documents = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_ranks(documents.repartition(5), wanted, max_n=max_n)
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(tuple(r) for r in got.select(columns).collect()) == brute_force(rows, target, max_n)


def test_rows_without_id_or_target(spark):
    rows = [(None, "one two " * 20), (1, "one two " * 20), (1, "one two " * 20), (2, "three " * 30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    nothing = spark.createDataFrame([], "text string")
    got = importance_ranks(documents, nothing, percent=100).collect()
    assert sorted(r["rank"] for r in got if r.doc_id is not None) == [1, 2, 3]
    assert [(r.score, r["rank"]) for r in got if r.doc_id is None] == [(None, None)]
    assert resample(documents, nothing, percent=100).count() == 3
    assert importance_ranks(documents.limit(0), nothing).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    rows = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    target = [r[0] for r in read("benchmark").select("text").collect()]
    assert sorted(tuple(r) for r in importance_job(spark, small_dir).collect()) == brute_force(rows, target)
