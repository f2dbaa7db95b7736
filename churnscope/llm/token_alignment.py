"""Align the tokens of two tokenizers over the same texts.

Both tokenizers report where their tokens lie; ``token_spans`` turns that into
exact byte ranges.  Where tokens of both end together, the text falls into
groups; where ranges overlap, two tokens are linked.  How many documents hold
each linked pair of ids tells which tokens of the second vocabulary stand for
one of the first.

No token of either tokenizer reaches over the start of a word after a single
space, so texts are cut there, and a task encodes each distinct word only once.
The pair counts are looked up per *chunk*, the texts that a task has aligned
together: a pair travels once for each chunk that has it, however many
documents do, and documents meet the counts of their chunk alone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import as_table
from churnscope.llm.text_hashing import text_blocks
from churnscope.llm.token_spans import ByteLevelTokens, PieceTokens

CHUNK_BYTES = 32 << 20
ENCODED_BYTES = 1 << 16
"""Distinct words are encoded together, up to this size."""

_MAY_FOLLOW = np.zeros(256, dtype=bool)
"""Bytes that surely begin no white space; 0xC2 and 0xE1-0xE3 begin characters of which some are."""
_MAY_FOLLOW[np.r_[33:127, 0xC3:0xE1, 0xE4:0xF5]] = True

_ALIGNED = (
    "chunk long, id long, n_a long, n_b long, n_groups long, n_links long, groups string,"
    " pairs array<int>, uses array<int>, a array<int>, b array<int>, documents array<int>"
)
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def word_starts(text: bytes) -> np.ndarray:
    """Places of single spaces before a word, and 0."""
    raw = np.frombuffer(text, np.uint8)
    space = raw == 32
    cut = space[1:-1] & ~space[:-2] & _MAY_FOLLOW[raw[2:]]
    return np.append(0, np.flatnonzero(cut) + 1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of consecutive ranges."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordAlignments:
    """Alignments of all distinct words so far, with numbers for the words and for linked pairs."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.words: dict[bytes, int] = {}
        self.groups: list[str | None] = []  # None: the tokens' bytes differ from the word's
        self.counts = np.zeros((0, 4), dtype=np.int64)  # n_a, n_b, n_groups, n_links of each word
        self.links = np.zeros(0, dtype=np.int64)  # pair numbers, word by word
        self.pairs: dict[int, int] = {}  # a << 32 | b -> pair number
        self.documents = np.zeros(0, dtype=np.int64)  # by pair number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word; new ones are aligned."""
        known = len(self.words)
        numbers = [self.words.setdefault(word, len(self.words)) for word in words]
        new = list(self.words)[known:] if len(self.words) > known else []
        waiting, size = [], 0
        for word in new:
            # Spaces at the end of a word would merge with the next one's.
            if waiting and (waiting[-1].endswith(b" ") or word.endswith(b" ") or size >= ENCODED_BYTES):
                self._align(waiting)
                waiting, size = [], 0
            waiting.append(word)
            size += len(word)
        if waiting:
            self._align(waiting)
        return np.array(numbers, dtype=np.int64)

    def _align(self, words: list[bytes]) -> None:
        text = b"".join(words)
        a, b = self.a.spans(text), self.b.spans(text)
        if a.exact and b.exact:
            self._add(np.cumsum([len(word) for word in words]), a.ids, a.ends, b.ids, b.ends)
        elif len(words) > 1:
            self._align(words[: len(words) // 2])
            self._align(words[len(words) // 2 :])
        else:
            self.groups.append(None)
            self.counts = np.concatenate([self.counts, np.zeros((1, 4), dtype=np.int64)])

    def _add(self, word_ends, a_ids, a_ends, b_ids, b_ends) -> None:
        group_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Between two neighbouring token ends of either kind lies one overlap of one token each.
        link_ends = np.union1d(a_ends, b_ends)
        per_word = [np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0) for ends in (a_ends, b_ends, group_ends, link_ends)]
        self.counts = np.concatenate([self.counts, np.stack(per_word, axis=1)])
        codes = (a_ids[np.searchsorted(a_ends, link_ends)] << 32) | b_ids[np.searchsorted(b_ends, link_ends)]
        distinct, at = np.unique(codes, return_inverse=True)
        numbers = np.array([self.pairs.setdefault(code, len(self.pairs)) for code in distinct.tolist()], dtype=np.int64)
        self.links = np.concatenate([self.links, numbers[at]])

        # "a1,a2|b1;" for each group: the ids in order of group, tokenizer and place.
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marks = np.concatenate([np.where(np.isin(a_ends, group_ends), "|", ","), np.where(np.isin(b_ends, group_ends), ";", ",")])
        ids = np.concatenate([a_ids, b_ids])
        parts = [f"{i}{mark}" for i, mark in zip(ids[order].tolist(), marks[order].tolist())]
        bounds = np.concatenate([[0], np.cumsum(per_word[0] + per_word[1])]).tolist()
        self.groups += ["".join(parts[i:j]) for i, j in zip(bounds, bounds[1:])]

    def align(self, texts: list[bytes]) -> dict[str, pa.Array]:
        """Counts, groups and linked pairs of each text, as columns."""
        cut = []
        for text in texts:
            spaced = b" " + text
            bounds = [*word_starts(spaced).tolist(), len(spaced)] if text else [0]
            cut.append([spaced[i:j] for i, j in zip(bounds, bounds[1:])])
        words = self.numbers([word for own in cut for word in own])
        sizes = np.array([len(own) for own in cut])
        text_of = np.repeat(np.arange(len(texts)), sizes)
        exact = np.ones(len(texts), dtype=bool)
        exact[text_of[[self.groups[w] is None for w in words.tolist()]]] = False
        words, text_of = words[exact[text_of]], text_of[exact[text_of]]
        sizes = np.where(exact, sizes, 0)

        totals = np.zeros((len(texts), 4), dtype=np.int64)
        np.add.at(totals, text_of, self.counts[words])
        own, bounds = words.tolist(), np.concatenate([[0], np.cumsum(sizes)]).tolist()
        groups = ["".join(map(self.groups.__getitem__, own[i:j]))[:-1] for i, j in zip(bounds, bounds[1:])]

        first_links = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        n_links = self.counts[words, 3]
        pairs = self.links[_ranges(first_links[words], n_links)]
        keys, uses = np.unique(np.repeat(text_of, n_links) * len(self.pairs) + pairs, return_counts=True)
        key_text, key_pair = np.divmod(keys, max(1, len(self.pairs)))
        found = np.bincount(key_pair, minlength=len(self.pairs))
        found[: len(self.documents)] += self.documents
        self.documents = found
        offsets = pa.array(np.searchsorted(key_text, np.arange(len(texts) + 1)).astype(np.int32))
        as_list = lambda values: pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
        return {
            **{name: pa.array(column) for name, column in zip(_COUNTS, totals.T.copy())},
            "groups": pa.array(groups, pa.string()),
            "pairs": as_list(key_pair),
            "uses": as_list(uses),
        }

    def pair_table(self) -> dict[str, pa.Array]:
        """All pairs in the order of their numbers, with the number of texts that have them, as one row."""
        codes = np.fromiter(self.pairs, np.int64, len(self.pairs))
        one_row = lambda values: pa.array([values.astype(np.int32)], pa.list_(pa.int32()))
        return {"a": one_row(codes >> 32), "b": one_row(codes & 0xFFFFFFFF), "documents": one_row(self.documents)}


def align_tokens(
    documents: DataFrame,
    byte_level_file: str,
    piece_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokens of both tokenizers in each text, and how they correspond.

    Each text is encoded with a space before it.  Returns a row per input row:
    ``id``, the number of tokens (``n_a``, ``n_b``), of ``groups``, which both
    tokenizers end together, and of links, that is, overlapping tokens; and
    ``groups`` as text, ``a1,a2|b1;a3|b2,b3`` with the ids in order.  ``pairs``
    and ``uses`` list the linked pairs by their number in the chunk.  One more
    row for each ``chunk``, without a ``groups`` text, lists its pairs
    (``a``, ``b``) and how many ``documents`` have each.

    NULL and empty texts have no tokens, nor have texts that either tokenizer
    does not give back byte for byte.  Other columns are ignored.  The chunks
    follow the tasks, so store the result before using it twice.
    """
    schema = pa.schema(
        [("chunk", pa.int64()), ("id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("groups", pa.string())]
        + [(c, pa.list_(pa.int32())) for c in ("pairs", "uses", "a", "b", "documents")]
    )

    def rows(columns: dict[str, pa.Array], n: int, chunk: int) -> pa.RecordBatch:
        columns = {"chunk": pa.array(np.full(n, chunk)), **columns}
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteLevelTokens(byte_level_file), PieceTokens(piece_file)
        chunk, words, size = TaskContext.get().partitionId() << 32, WordAlignments(a, b), 0
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, "text"):
                data, ends = raw.tobytes(), bounds.tolist()
                columns = words.align([data[i:j] for i, j in zip(ends, ends[1:])])
                yield rows({"id": part.column("id"), **columns}, part.num_rows, chunk)
                size += len(raw)
                if size >= chunk_bytes:
                    yield rows(words.pair_table(), 1, chunk)
                    chunk, words, size = chunk + 1, WordAlignments(a, b), 0
        yield rows(words.pair_table(), 1, chunk)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(align, _ALIGNED)


def with_link_counts(aligned: DataFrame, keep: list[str]) -> DataFrame:
    """What the corpus says about the links of each document.

    ``aligned`` is a stored result of ``align_tokens``.  The count of a pair is
    the number of documents that have it.  Returns ``keep`` (columns of the
    documents' rows), ``n_best``, the links whose count is the highest that
    their first token has with any, ties included, and ``count_sum``, the
    counts of all links together.
    """
    tables = aligned.where("a IS NOT NULL")
    pairs = tables.select("chunk", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("pair", "of"))
    pairs = pairs.select("chunk", "pair", "of.*").withColumn("count", F.sum("documents").over(Window.partitionBy("a", "b")))
    highest = pairs.groupBy("a").agg(F.max("count").alias("highest"))
    known = pairs.join(highest, "a").select(F.col("chunk").alias("of_chunk"), "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    documents = aligned.where("a IS NULL").select("chunk", "pairs", "uses", *keep)

    def look_up(own: pa.Table, counts: pa.Table) -> pa.Table:
        size = counts.num_rows
        count, best = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        at = counts["pair"].to_numpy()
        count[at], best[at] = counts["count"].to_numpy(), counts["best"].to_numpy()
        pairs = own["pairs"].combine_chunks()
        number, uses = pairs.flatten().to_numpy(), own["uses"].combine_chunks().flatten().to_numpy()
        ends = np.cumsum(pairs.value_lengths().to_numpy())
        sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)
        kept = own.select(keep)
        return kept.append_column("n_best", pa.array(sums(uses * best[number]))).append_column(
            "count_sum", pa.array(sums(uses * count[number]))
        )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(keep).schema.fields)
    looked_up = documents.groupBy("chunk").cogroup(known.groupBy("of_chunk"))
    return looked_up.applyInArrow(look_up, f"{schema}, n_best long, count_sum long")


def alignment_job(spark, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level vocabulary and a piece vocabulary correspond in every document.

    ``tokenizers`` is the folder with both; by default the one that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).when(F.col("groups") == "", F.lit(""))
    stored = as_table(aligned.withColumn("groups_sha256", digest).drop("groups"), "token-alignments")
    counted = with_link_counts(stored, ["id", *_COUNTS, "groups_sha256"])
    return counted.select(
        F.col("id").alias("doc_id"), *_COUNTS, "n_best", "count_sum", "groups_sha256"
    )
