"""Token alignments against whole-text encodings and plain interval arithmetic."""

from __future__ import annotations

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter

import pytest

from churnscope.llm.storage import as_table
from churnscope.llm.token_alignment import align_tokens, alignment_job, with_link_counts
from churnscope.llm.token_spans import ByteLevelTokens, PieceTokens

FILES = ["byte_bpe_50k.json", "piece_bpe_32k.model"]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]

# Made-up texts with odd spaces, control strings, several scripts and byte fallback.
ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\n a\t b \r\n", "it's  I'll", "<s> </s> <|endoftext|>"]
ODD += ["é à — “x” …", "中文 日本語 テスト", "①②③ ½ 𝔘𝔫𝔦 😀👍🏽", "a b c　 d  e", "x\x00y \x7f z", "under▁score ok", "▁", "w" * 9000]
ODD += ["é combined", "1234567 12,345.67", "Ω≈ç√∫˜µ≤", "ends with two  ", "tab\tand more", "a b  c", "​ a"]


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    return ByteLevelTokens(f"{folder}/{FILES[0]}"), PieceTokens(f"{folder}/{FILES[1]}")


def whole_text(text, a, b):
    """Ids and byte ranges of both encodings of the whole text, by the decoded bytes alone."""
    sides = []
    for ids, outputs in (
        (a.tokenizer.encode(" " + text, add_special_tokens=False).ids, a.outputs),
        (b.processor.encode(text), b.outputs),
    ):
        at, ranges = 0, []
        for i in ids:
            ranges.append((i, at, at + len(outputs[i])))
            at += len(outputs[i])
        if b"".join(outputs[i] for i in ids) != b" " + text.encode():
            return [], []
        sides.append(ranges)
    return sides


def brute_force(rows, a, b):
    found = []
    for i, text in rows:
        left, right = whole_text(text, a, b) if text else ([], [])
        links, j = [], 0
        for x, start, end in left:
            while j and right[j - 1][2] > start:
                j -= 1
            while j < len(right) and right[j][1] < end:
                if right[j][2] > start:
                    links.append((x, right[j][0]))
                j += 1
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = [([], []) for _ in cuts]
        for side, ranges in enumerate((left, right)):
            for token, _, end in ranges:
                groups[bisect_left(cuts, end)][side].append(str(token))
        groups = ["|".join(",".join(side) for side in group) for group in groups]
        found.append((i, len(left), len(right), len(cuts), links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    return sorted(
        (i, n_a, n_b, n_groups, len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), groups)
        for i, n_a, n_b, n_groups, links, groups in found
    )


def made_up_texts():
    rng = random.Random(4)
    words = [w for text in ODD if text for w in text.split(" ")] + ["plain", "words", "again", "Plain", "don't", "über", "x1"]
    spaces = [" "] * 12 + ["  ", "\n", " \n", "   ", "\t"]
    return [(100 + i, "".join(rng.choice(words) + rng.choice(spaces) for _ in range(rng.randrange(1, 60)))) for i in range(150)]


def test_matches_whole_text_encodings(spark, tokens):
    rows = list(enumerate(ODD)) + made_up_texts() + [(9, "again")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, chunk int")
    files = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in FILES]
    stored = as_table(align_tokens(documents.repartition(3), *files, chunk_bytes=1000), "aligned")
    got = with_link_counts(stored, ["id", *COLUMNS, "groups"])
    columns = ["id", *COLUMNS, "n_best", "count_sum", "groups"]
    assert sorted(tuple(r) for r in got.select(columns).collect()) == brute_force(rows, *tokens)


def test_job_matches_brute_force(spark, small_dir, tokens):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in brute_force(rows, *tokens)]
    assert sorted(tuple(r) for r in alignment_job(spark, small_dir).collect()) == expected


def test_empty_table(spark):
    files = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in FILES]
    stored = as_table(align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files), "aligned")
    assert with_link_counts(stored, ["id"]).collect() == []
