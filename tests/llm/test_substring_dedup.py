"""Repeated-passage removal against a brute-force count of all windows."""

from __future__ import annotations

import random
from collections import Counter

from churnscope.llm.substring_dedup import _matches, remove_repeated_passages


def brute_force(rows, n):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[s : s + n]) for _, w in texts for s in range(len(w) - n + 1))
    out = []
    for i, words in texts:
        drop = {k for s in range(len(words) - n + 1) if seen[tuple(words[s : s + n])] > 1 for k in range(s, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in drop).decode()
        out.append((i, len(words), len(drop), kept))
    return sorted(out, key=str)


def made_up_rows():
    """Made-up word salad with shared passages, periodic text, repeated rows and odd values."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "ç", "dd", "e,", "F"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(rng.randrange(6, 40))] for _ in range(8)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(12))]
            cut = rng.randrange(4)
            words += rng.choice(passages)[cut:]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(200, None), (201, ""), (202, " \n "), (203, "x " * 50), (204, "x " * 9), (205, "one two"), (205, "one two")]
    rows += [rows[3], rows[3], (None, rows[4][1]), (206, "same words " * 3000)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string").repartition(5)
    for min_words, anchor_words in ((10, 4), (12, 12), (7, 1)):
        got = remove_repeated_passages(docs, min_words=min_words, anchor_words=anchor_words).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(rows, min_words)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []


def test_anchors_are_shuffled_once_for_both_uses(spark):
    """As at scale, without broadcast joins.

    One scan gives the seeds, one counts the anchors and one the distinct spans of each anchor.
    """
    rows = spark.range(10).selectExpr("id AS __row", "repeat('a b c ', 20) AS __text")
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _matches(rows, 35, 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert plan.count("MapInArrow") == 3
