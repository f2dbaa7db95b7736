"""Remove long word passages that occur more than once in a corpus.

Seed and extend.  Every window of ``min_words`` words selects one anchor, the
``anchor_words``-gram in it with the smallest fingerprint (winnowing), so equal
windows always select equal anchors and about one word position in ten is an
anchor.  Documents are joined on anchors; a match is then extended to both
sides as far as the windows around it agree:

1. An anchor's *span* covers all windows that select it.  Spans that occur
   twice are repeats as a whole, and most repeated text is settled here.
2. Where an anchor is shared but its surroundings differ, one example of each
   distinct span is compared window by window, which finds how far the match
   reaches.

Counts are combined before each shuffle and joins are plain equi-joins, so a
passage that a third of all documents share stays an ordinary, splittable key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import keys_used_again, reliable
from churnscope.llm.text_hashing import WHITESPACE, WordBlock, hash_words, text_blocks

_KEY, _TEXT = "__row", "__text"


def _smallest_gram(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` grams the position of its smallest one, the last of equal ones."""

    def merge(at: np.ndarray, step: int) -> np.ndarray:
        left, right = at[:-step], at[step:]
        return np.where(grams[right] <= grams[left], right, left)

    at, covered = np.arange(len(grams)), 1
    while covered * 2 <= width:
        at, covered = merge(at, covered), covered * 2
    return merge(at, width - covered) if width > covered else at


def _anchors(words: WordBlock, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Each anchor's fingerprint and the first and last start of the windows that select it."""
    if len(words.hashes) < min_words:
        return (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    grams = words.window_hashes(anchor_words)
    chosen = _smallest_gram(grams, min_words - anchor_words + 1)
    text_end = np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(chosen)]
    starts = np.flatnonzero(np.arange(len(chosen)) + min_words <= text_end)
    chosen = chosen[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(starts)) - 1 if len(begin) else begin
    return grams[chosen[begin]], starts[begin], starts[end]


def _anchor_rows(rows: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, _TEXT):
                words = hash_words(raw, bounds, WHITESPACE)
                anchor, first, last = _anchors(words, min_words, anchor_words)
                text = np.searchsorted(words.bounds, first, side="right") - 1
                span = words.sequence_hashes(first, last + min_words)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        pa.array(span.view(np.int64)),
                        part.column(_KEY).take(pa.array(text)),
                        pa.array((first - words.bounds[text]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    names=["anchor", "span", _KEY, "start", "windows"],
                )

    return rows.mapInArrow(scan, f"anchor long, span long, {_KEY} long, start int, windows int")


def _window_rows(texts: DataFrame, min_words: int) -> DataFrame:
    """A row for every window of the spans listed beside each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, _TEXT):
                words = hash_words(raw, bounds, WHITESPACE)
                spans = part.column("spans")
                sizes = spans.value_lengths().to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(part.num_rows), sizes)
                first, count = (spans.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                text = np.repeat(text, count)
                start = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
                at = start + words.bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(words.sequence_hashes(at, at + min_words).view(np.int64)),
                        part.column(_KEY).take(pa.array(text)),
                        pa.array(start.astype(np.int32)),
                    ],
                    names=["window", _KEY, "start"],
                )

    return texts.mapInArrow(scan, f"window long, {_KEY} long, start int")


def _matches(rows: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Per text the spans that are repeats as a whole, and those to compare window by window."""
    anchors = _anchor_rows(rows, min_words, anchor_words)
    seeds = anchors.join(keys_used_again(anchors, "anchor").select("anchor"), "anchor")
    # The example names all columns of a seed, so that Spark shuffles the anchors once for both uses of the seeds.
    example = F.struct(_KEY, "start", "windows")
    spans = seeds.groupBy("span").agg(
        F.count(F.lit(1)).alias("uses"), F.first("anchor").alias("anchor"), F.min(example).alias("example")
    )
    kinds = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    known = spans.join(kinds, "anchor").select("span", "uses", "kinds", "example")
    range_ = F.struct("start", "windows")
    compared = (F.col("kinds") > 1) & (F.col("example") == example)
    return (
        seeds.join(known, "span")
        .groupBy(_KEY)
        .agg(
            F.collect_list(F.when(F.col("uses") > 1, range_)).alias("ranges"),
            F.collect_list(F.when(compared, range_)).alias("spans"),
        )
    )


def _without_ranges(texts: DataFrame, min_words: int) -> DataFrame:
    """Drop the words that the listed windows cover; keep the others, one space between."""
    kept_columns = [f for f in texts.schema.fields if f.name not in (_TEXT, _KEY, "ranges")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept_columns)
    schema += ", n_words long, n_removed long, kept_text string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, ranges in zip(batch.column(_TEXT), batch.column("ranges")):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if ranges.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    first, count = (ranges.values.field(i).to_numpy() for i in (0, 1))
                    np.add.at(change, first, 1)
                    np.add.at(change, first + count + min_words - 1, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept_columns]
                + [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[f.name for f in kept_columns] + ["n_words", "n_removed", "kept_text"],
            )

    return texts.mapInArrow(scan, schema)


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 35,
    anchor_words: int = 10,
) -> DataFrame:
    """Each document without the passages of ``min_words`` words or more that occur elsewhere too.

    Words are runs of non-white-space characters, compared exactly.  A word is
    removed when any window of ``min_words`` words over it also starts at
    another place, in the same document or another.  All copies go, the first
    included; windows are judged on the input, not on what is left of it.

    Returns a row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (the remaining words with one space between).  NULL and empty
    texts have no words and an empty result; other columns are ignored; rows
    with the same id, NULL ids included, are separate documents.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    rows = documents.select(
        F.col(id_column), F.xxhash64(id_column, text_column).alias(_KEY), F.col(text_column).alias(_TEXT)
    )
    matches = reliable(_matches(rows.select(_KEY, _TEXT), min_words, anchor_words))
    # Both joins use the same shuffle of the texts.
    windows = _window_rows(rows.join(matches.where(F.size("spans") > 0).select(_KEY, "spans"), _KEY), min_words)
    partial = (
        windows.join(keys_used_again(windows, "window").select("window"), "window")
        .groupBy(_KEY)
        .agg(F.collect_list(F.struct("start", F.lit(1).alias("windows"))).alias("partial"))
    )
    found = matches.join(partial, _KEY, "left").select(
        _KEY, F.concat("ranges", F.coalesce("partial", F.array().cast("array<struct<start:int,windows:int>>"))).alias("ranges")
    )
    return _without_ranges(rows.join(found, _KEY, "left"), min_words)


def repeated_passages_job(spark, data_dir: str) -> DataFrame:
    """Words, removed words and the digest of what is left, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
