"""Piece segmentation: n best against all segmentations, and exact round trips."""

from __future__ import annotations

import os
import random
from itertools import product

import pyarrow as pa
import pytest

from churnscope.llm.piece_lattice import PieceModel, cheapest_changes, decode_texts, default_model, encode_texts


def all_segmentations(model, word):
    if not word:
        return [(0.0, ())]
    found = []
    if word[0] not in model.pieces:
        raw = word[0].encode()
        found += [(model.byte_score * len(raw) + s, (*(model.byte_ids[b] for b in raw), *rest)) for s, rest in all_segmentations(model, word[1:])]
    for end in range(1, len(word) + 1):
        if word[:end] in model.pieces:
            i, score = model.pieces[word[:end]]
            found += [(score + s, (i, *rest)) for s, rest in all_segmentations(model, word[end:])]
    return found


def small_model():
    rng = random.Random(3)
    pieces = {"".join(p) for n in (1, 2, 3) for p in product("ab▁", repeat=n) if "▁" not in "".join(p).lstrip("▁")}
    pieces = {p for p in sorted(pieces) if len(p) == 1 or rng.random() < 0.7}
    pieces = {p: (i, -rng.uniform(1, 9)) for i, p in enumerate(sorted(pieces))}
    return PieceModel(pieces, [1000 + b for b in range(256)], [b""] * len(pieces))


def test_words_match_all_segmentations():
    model, rng = small_model(), random.Random(6)
    for _ in range(200):
        word = "▁" + "".join(rng.choice("ababé") for _ in range(rng.randrange(8)))
        every = {ids: score for score, ids in all_segmentations(model, word)}
        want = sorted(every.values(), reverse=True)[:5]
        got = model.best(word, 5)
        assert [s for s, _ in got] == pytest.approx(want)
        assert len({ids for _, ids in got}) == len(got)
        assert [every[ids] for _, ids in got] == pytest.approx(want)
        ids, score, loss = model.cut(word)
        assert every[ids] == pytest.approx(score) == pytest.approx(want[0])
        assert loss == (pytest.approx(want[0] - want[1]) if len(want) > 1 else float("inf"))
        assert [s for s, _ in model.choices(word, 5)] == pytest.approx(want)


def test_many_words_at_once_are_cut_like_one():
    rng = random.Random(8)
    words = ["▁" + "".join(rng.choice("abababé") for _ in range(rng.choice([0, 1, 5, 12, 39, 40, 60]))) for _ in range(300)]
    for model, some in ((small_model(), words), (default_model(), [*words, "▁tokenization", "▁été", "▁\udc00", "▁\U0001f600"])):
        assert model.cuts(some) == [model.cut(word) for word in some]
        assert sum(x is not None for x in model.trie.cut(some)) > 50
        assert model.cuts([]) == []


def test_texts_match_all_segmentations():
    model = small_model()
    for text in ("ab ba a", "aab  b", "a", "abba abab", "abé éa"):
        words = model.words(text)
        want = sorted((s for s, _ in all_segmentations(model, "".join(words))), reverse=True)[:4]
        cuts = [model.cut(w) for w in words]
        changes = cheapest_changes([loss for *_, loss in cuts], lambda i: model.choices(words[i], 4), 4)
        assert [sum(score for _, score, _ in cuts) - loss for loss, _ in changes] == pytest.approx(want)


def test_round_trip_of_whole_texts(spark, small_dir):
    model = default_model()
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text")
    odd = ["", None, " ", "  a  b ", "▁ literal ▁▁", "tab\tline\n\n", "\U0001f600 emoji", "<0x41> <s>", "nul \x00\x01", "x" * 5_000]
    odd = spark.createDataFrame([(-i, t) for i, t in enumerate(odd, 1)], "doc_id long, text string")
    for row in decode_texts(encode_texts(documents.union(odd), model), model).collect():
        assert row.decoded == (row.text or "")
        scores = [row.piece_score, *(x.score for x in row.alternatives)]
        assert scores == sorted(scores, reverse=True)


def test_pieces_mean_the_same_to_the_library():
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model, text = default_model(), "Some plain text, été: 12 % of it."
    assert source.decode([i for w in model.words(text) for i in model.best(w, 1)[0][1]]) == text


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string, pieces string")
    assert encode_texts(empty, small_model()).collect() == []


def test_decoding_passes_large_batches_on_in_parts(spark, monkeypatch):
    encoded = spark.createDataFrame([], "id long, pieces array<int>")
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda self, scan, schema: scan)
    model = PieceModel({"▁": (0, -1.0), "a": (1, -1.0)}, [1000 + b for b in range(256)], [b" ", b"a"])
    pieces = [None if i % 7 == 0 else [0] + [1] * (i % 5) for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(pieces, pa.list_(pa.int32()))], names=["id", "pieces"])
    parts = list(decode_texts(encoded, model)(iter([batch])))
    assert max(part.num_rows for part in parts) < 200
    rows = [row for part in parts for row in part.to_pylist()]
    assert rows == [{"id": i, "pieces": x, "decoded": "a" * (len(x or [0]) - 1)} for i, x in enumerate(pieces)]


def test_only_the_cheapest_words_are_looked_at_one_by_one():
    class Losses(list):
        looked_up = 0

        def __getitem__(self, at):
            self.looked_up += 1
            return super().__getitem__(at)

    losses = Losses([float("inf"), 3.0, 1.0, 1.0, 2.0] * 1_000)
    changes = cheapest_changes(losses, lambda i: [(0.0, (1,)), (-1.0, (2, i))], 3)
    assert changes == [(0.0, []), (1.0, [(3, 1)]), (1.0, [(2, 1)])]
    assert losses.looked_up < 10
    assert cheapest_changes([float("inf")] * 3, lambda i: [(0.0, (1,))], 3) == [(0.0, [])]
