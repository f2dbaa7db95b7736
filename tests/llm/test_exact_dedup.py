"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

from churnscope.llm import exact_dedup
from churnscope.llm.text_trie import TextTrie, common_length


def brute_force(rows):
    normal = lambda text: re.sub("[\x20\x09-\x0d]+", " ", text or "")
    groups = {}
    for i, text in rows:
        groups.setdefault(normal(text), []).append(i)
    out = []
    for i, text in rows:
        ids = groups[normal(text)]
        keep = min((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(normal(text).encode()).digest()))
    return sorted(out, key=str)


def found(documents, **settings):
    return sorted(((*r[:4], bytes(r[4])) for r in exact_dedup.text_owners(documents, **settings).collect()), key=str)


def odd_rows():
    """Made-up texts: copies that differ in white space, shared beginnings, very long and missing texts."""
    rng = random.Random(5)
    pool = ["a b", "a  b", "a\t\nb", " a b", "a b ", "A b", "a b c", "é b", "é b", "", " ", "\n\n", None, "x" * 300_000]
    pool += ["x" * 300_000 + "y", "prefix " * 40, "prefix " * 40 + "end", "prefix " * 20]
    rows = [(i, rng.choice(pool)) for i in range(400)]
    return rows + [(None, "a b"), (None, "only without id"), (-7, "A b"), rows[0], (1000, "alone")]


def test_matches_brute_force(spark):
    rows = odd_rows()
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    assert found(documents.repartition(6)) == brute_force(rows)


def test_full_tries_are_written_out(spark):
    documents = spark.createDataFrame(odd_rows(), "doc_id long, text string")
    assert found(documents.repartition(3), trie_bytes=50) == brute_force(odd_rows())


def test_trie_equals_a_dictionary():
    rng = random.Random(1)
    trie, expected = TextTrie(), {}
    for owner in rng.sample(range(5000), 3000):
        text = bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) + b"z" * rng.choice([0, 0, 200])
        trie.add(text, owner)
        low, n = expected.get(text, (owner, 0))
        expected[text] = (min(low, owner), n + 1)
    assert trie.held < sum(map(len, expected))
    assert {text: (owner, size) for text, owner, size in trie.drain()} == expected
    assert list(trie.drain()) == []


def test_common_length():
    for n in (0, 1, 63, 64, 65, 500):
        assert common_length(b"a" * n + b"b", b"a" * n + b"c" * 9) == n
    assert common_length(b"abc", b"abcd") == 3


def test_empty_table(spark):
    assert exact_dedup.text_owners(spark.createDataFrame([], "doc_id long, text string")).collect() == []
