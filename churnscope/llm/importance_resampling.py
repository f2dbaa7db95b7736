"""Draw the documents that look most like a target corpus.

Importance resampling on hashed n-grams: a document's weight is the mean
log-ratio of how frequent its n-grams' buckets are in the target texts and in
the documents, and Gumbel noise turns the highest weights into a random draw
without replacement.

Every text is scanned once per pass, with its words joined by single spaces,
and only the running CRC at the end of each word is kept.  The CRC of an n-gram
of any length, which is its bucket, follows from two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from re import compile as pattern
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.prefix_crc import between, with_byte
from churnscope.llm.storage import as_table
from churnscope.llm.text_hashing import NOT_ALPHANUMERIC, text_blocks

BUCKETS = 10_000
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
NOISE_STEPS = 1000
"""Weights and noise are whole numbers of 1/1000, so that sums and ties do not depend on the order of adding."""

_TEXT = "__text"
_FOLDED = bytes(32 if NOT_ALPHANUMERIC[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
"""A-Z as a-z, and a space for every ASCII character that is neither letter nor digit."""
_SPACED_WORDS = pattern(rb" ?[^ ]+")
_NO_CRC = np.zeros(1, dtype=np.uint32)


def ngram_buckets(text: bytes, max_n: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``max_n`` words."""
    joined = b" ".join(text.translate(_FOLDED).split())
    words = _SPACED_WORDS.findall(joined)
    if not words:
        return 0, np.zeros(0, dtype=np.int64)
    # Running CRCs and places at the end of each word, and at its start, after the space.
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc), initial=0), np.uint32, len(words) + 1)[1:]
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    begins = np.concatenate([_NO_CRC, with_byte(ends[:-1], 32)])
    starts = np.concatenate([[0], stops[:-1] + 1])
    grams = [
        between(begins[: len(words) - n], ends[n:], stops[n:] - starts[: len(words) - n]) for n in range(min(max_n, len(words)))
    ]
    return len(words), (np.concatenate(grams) % np.uint32(buckets)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for part, raw, bounds in text_blocks(batch, _TEXT):
        data, ends = raw.tobytes(), bounds.tolist()
        yield part, [data[a:b] for a, b in zip(ends, ends[1:])]


def bucket_counts(texts: DataFrame, text_column: str = "text", max_n: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket.

    Each task counts its own texts, and the sums of at most ``buckets`` rows
    come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, values in _texts(batch):
                for text in values:
                    counts += np.bincount(ngram_buckets(text, max_n, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    found = texts.select(F.col(text_column).alias(_TEXT)).mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the source, each count raised by one."""
    size = len(source)
    ratio = (target + 1.0) * (source.sum() + size) / ((source + 1.0) * (target.sum() + size))
    return np.floor(NOISE_STEPS * np.log(ratio)).astype(np.int64)


def document_weights(
    documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text", max_n: int = 1
) -> DataFrame:
    """Per document the id, ``n_words``, ``n_features`` (n-grams, repeats counted) and ``weight``, their mean gain rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in _texts(batch):
                rows = []
                for text in values:
                    n_words, found = ngram_buckets(text, max_n, len(gains))
                    rows.append((n_words, len(found), int(gains[found].sum()) // max(1, len(found))))
                columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias(_TEXT))
    weighed = rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    return weighed.withColumnRenamed("id", id_column)


def importance_ranks(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_n: int = 1,
    buckets: int = BUCKETS,
    min_words: int = MIN_WORDS,
    percent: int = DRAWN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Which documents to draw so that the sample resembles ``target``.

    Words are runs of letters and digits (and of all non-ASCII characters),
    with A-Z in lower case.  ``percent`` of the documents with at least
    ``min_words`` words are drawn, rounded down: those with the highest
    ``score``, which is the weight plus noise that depends on seed and id
    alone; of equal scores the smaller id comes first.

    Returns a row per input row: the id, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``, which is NULL for documents not drawn.
    NULL and empty texts have weight 0 and are never drawn, nor are rows
    without an id, whose score is NULL.  Rows with the same id share their
    noise and are drawn apart.  Other columns are ignored.
    """
    gains = bucket_gains(
        bucket_counts(documents, text_column, max_n, buckets), bucket_counts(target, text_column, max_n, buckets)
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-NOISE_STEPS * F.ln(-F.ln(uniform)))
    weights = document_weights(documents, gains, id_column, text_column, max_n)
    scored = as_table(weights.withColumn("score", F.col("weight") + noise), "importance-scores")

    # Scores are whole numbers in a narrow range, which the noise spreads out: no single one has
    # more than about 1/2700 of the documents.  Counts per score give each its first rank.
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    counts = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    highest_first = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy())
    places = counts.select(
        "score", (F.sum("n").over(highest_first) - F.col("n")).alias("before"), F.floor(total * percent / 100).alias("quota")
    ).where("before < quota")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy(id_column))
    ranked = scored.withColumn("eligible", eligible).join(places, "score", "left").withColumn("place", place)
    rank = F.when(F.col("eligible") & (F.col("place") <= F.col("quota")), F.col("place"))
    return ranked.select(id_column, "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; see ``importance_ranks`` for the settings."""
    drawn = importance_ranks(documents, target, id_column, **settings).where("rank IS NOT NULL")
    return documents.join(drawn.select(id_column), id_column, "left_semi")


def importance_job(spark, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn to resemble the benchmark texts."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_ranks(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
