"""Benchmark matching against a plain search for all windows."""

from __future__ import annotations

import random
import re

import pytest

from churnscope.llm import decontamination
from churnscope.llm.decontamination import find_benchmark_passages, without_passages

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text):
    return WORDS.findall((text or "").encode().lower())


def brute_force(docs, items, window):
    out = []
    for i, text in docs:
        have, hit, found = words(text), set(), set()
        for item, item_text in items:
            own = words(item_text)
            size = min(window, len(own))
            wanted = {tuple(own[s : s + size]) for s in range(len(own) - size + 1)} if size else set()
            for s in range(len(have) - size + 1):
                if tuple(have[s : s + size]) in wanted:
                    hit |= set(range(s, s + size))
                    found.add(str(item))
        out.append((i, len(have), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up_tables():
    """Made-up words; items share passages, are shorter than a window, repeat or have no words."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdé") + str(rng.randrange(3))
    passages = [[word() for _ in range(rng.randrange(2, 12))] for _ in range(12)]
    items = [(i, " ".join(w for _ in range(rng.randrange(1, 4)) for w in rng.choice(passages))) for i in range(25)]
    items += [(30, "one two"), (31, "b"), (32, None), (33, " ?! "), items[3], (34, items[4][1]), (100, "a0 " * 30)]
    docs = []
    for i in range(150):
        text = [w for _ in range(rng.randrange(5)) for w in [*(word() for _ in range(rng.randrange(9))), *rng.choice(passages)]]
        docs.append((i, rng.choice([" ", ", ", "\n- "]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in text)))
    docs += [(200, None), (201, ""), (202, "!?"), (203, "One (two)."), docs[5], docs[5], (None, docs[6][1]), (204, "a0 " * 5000)]
    return docs, items


@pytest.mark.parametrize("automaton_bytes", [2_000_000, 400])
def test_matches_brute_force(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "MAX_AUTOMATON_BYTES", automaton_bytes)
    docs, items = made_up_tables()
    documents = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string").repartition(4)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (5, 9):
        got = find_benchmark_passages(documents, benchmark, window=window).select("doc_id", "n_words", "n_hit", "items")
        assert sorted(((r[0], r[1], r[2], list(r[3])) for r in got.collect()), key=str) == brute_force(docs, items, window)


def test_cuts_only_the_passage(spark):
    documents = spark.createDataFrame([(1, "Été: before, THE test item here. After é!"), (2, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "the test item, here")], "item_id long, text string")
    found = find_benchmark_passages(documents, benchmark)
    left = found.select("doc_id", without_passages(found.text, found.spans)).collect()
    assert dict(map(tuple, left)) == {1: "Été: before, . After é!", 2: ""}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert find_benchmark_passages(documents.limit(0), benchmark).collect() == []
    assert [r.n_hit for r in find_benchmark_passages(documents, benchmark.limit(0)).collect()] == [0]
