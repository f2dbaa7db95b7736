"""Find documents with equal texts by radix tries of whole byte strings.

Texts are dealt out by length and content hash, so equal ones meet in one
partition.  There every text is inserted into a compressed trie whose end
nodes hold the smallest document id: equality is decided by the bytes, the
hash only chooses the partition.

Each task first merges the copies among its own rows in a trie of the same
kind.  A text that a third of all documents share therefore reaches its
partition as one row per task.  Partitions arrive sorted by length and hash:
when a trie has grown large and the next text is a new one, everything in it
is complete, and it is written out subtree by subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.text_hashing import WHITESPACE, text_blocks
from churnscope.llm.text_trie import TextTrie

LAST_ID = 2**63 - 1
"""Rows without an id come after all others."""

TRIE_BYTES = 32 << 20
"""A trie that holds more than this is written out as soon as its texts are complete."""

OUTPUT_BYTES = 8 << 20

_ID, _TEXT = "__id", "__text"
_TEXTS = "length long, digest binary, text binary, owner long, copies long"


def single_spaced(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of ASCII white space as one space, and their new bounds."""
    space = WHITESPACE[raw]
    repeated = np.zeros(len(raw), dtype=bool)
    repeated[1:] = space[1:] & space[:-1]
    repeated[bounds[:-1][bounds[:-1] < len(raw)]] = False
    keep = ~repeated
    new_bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    return np.where(space, np.uint8(32), raw)[keep], new_bounds


def _normalised(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for part, raw, bounds in text_blocks(batch, _TEXT):
        raw, bounds = single_spaced(raw, bounds)
        data, ends = raw.tobytes(), bounds.tolist()
        yield part, [data[a:b] for a, b in zip(ends, ends[1:])]


def _text_rows(texts: Iterator[tuple[bytes, int, int]]) -> Iterator[pa.RecordBatch]:
    """(text, owner, copies) as batches of limited size."""
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        values, owners, copies = zip(*rows)
        digests = [hashlib.sha256(text).digest() for text in values]
        columns = [pa.array([len(text) for text in values], pa.int64()), pa.array(digests, pa.binary())]
        columns += [pa.array(values, pa.binary()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["length", "digest", "text", "owner", "copies"])

    for row in texts:
        rows.append(row)
        held += len(row[0])
        if held >= OUTPUT_BYTES or len(rows) >= 10_000:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def _merged_in_task(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each task's distinct texts; one that outgrows the trie may come again."""
    trie = TextTrie()
    for batch in batches:
        for part, texts in _normalised(batch):
            for text, owner in zip(texts, part.column(_ID).to_pylist()):
                trie.add(text, owner)
            if trie.held >= trie_bytes:
                yield from _text_rows(trie.drain())
    yield from _text_rows(trie.drain())


def _owners(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[pa.RecordBatch]:
    """The smallest owner and all copies of each text of a partition sorted by length and digest."""
    trie, last = TextTrie(), None

    def finished() -> Iterator[pa.RecordBatch]:
        for batch in _text_rows(trie.drain()):
            yield batch.select(["digest", "owner", "copies"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("digest", "text", "owner", "copies")]
        for digest, text, owner, copies in zip(*columns):
            if digest != last and trie.held >= trie_bytes:
                yield from finished()
            last = digest
            trie.add(text, owner, copies)
    yield from finished()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in _normalised(batch):
            digests = pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(_ID), digests], names=[_ID, "digest"])


def text_owners(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Every document with the one that stands for all equal texts.

    Texts are equal when they are the same after each run of ASCII white space
    becomes one space; NULL counts as empty, and all empty texts are equal.

    Returns a row per input row: the id, ``keep_id`` (the smallest id with this
    text), ``group_size`` (rows with this text), ``kept`` (whether this row has
    that id) and ``text_digest``, the SHA-256 of the normalised text.  Repeated
    rows count as copies and are all kept if their id is the smallest; rows
    without an id come after all others and have a NULL ``keep_id`` only where
    no copy has an id.  Other columns are ignored.
    """
    rows = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias(_ID), F.col(text_column).alias(_TEXT)
    )
    merged = rows.mapInArrow(partial(_merged_in_task, trie_bytes=trie_bytes), _TEXTS)
    texts = merged.repartition("length", "digest").sortWithinPartitions("length", "digest")
    owners = texts.mapInArrow(partial(_owners, trie_bytes=trie_bytes), "digest binary, owner long, copies long").where("copies > 1")
    found = rows.mapInArrow(_digests, f"{_ID} long, digest binary").join(owners, "digest", "left")
    id_or_null = lambda column: F.nullif(column, F.lit(LAST_ID))
    keep_id = F.coalesce("owner", _ID)
    return found.select(
        id_or_null(F.col(_ID)).alias(id_column),
        id_or_null(keep_id).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.col(_ID) == keep_id).alias("kept"),
        F.col("digest").alias("text_digest"),
    )


def exact_duplicates_job(spark, data_dir: str) -> DataFrame:
    """For every document the one that stays among its exact copies, and the digest of its text."""
    owners = text_owners(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return owners.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256"))
