"""Toxic passages by maximum-scoring segments.

Each word has log-odds of standing in a toxic rather than a clean document.
Counts are few for most words, so a word's odds start from those of all words
with its first letters, and these from the corpus share (Dirichlet priors).
Every word also pays a small toll, which makes sums fall on clean text.

A linear scan over the scores of a document finds all its maximal segments:
disjoint runs of words that no extension or cut improves.  On clean text a
segment score of S or more comes up about ``n * exp(-decay * S)`` times in n
words (the extreme-value law of segment scores), so segments of one document
are added up by how unlikely they are, and the sum is mapped to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.llm.labelled_texts import fit_logistic, is_held_out, labelled_sample
from churnscope.llm.text_hashing import (
    NOT_ALPHANUMERIC,
    WordBlock,
    hash_words,
    lowered_byte_values,
    mix,
    text_blocks,
)

SLOTS = 1 << 18
"""Size of each of the two count tables, which words and word beginnings are hashed to."""
STEM_BYTES = 4
PRIOR_DOCUMENTS = 4.0
"""Documents that a prior counts as."""
LEAST_LOG_ODDS = 1.5
"""Smaller log-odds either way are taken for chance."""
TOLL = 0.1
MAX_TRAINING_DOCUMENTS = 20_000

_PASSAGES = pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())]))
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32


def _slots(words: WordBlock, raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's slot in the table of words and in that of word beginnings."""
    stem = np.zeros(len(words.hashes), dtype=np.uint64)
    for i in range(STEM_BYTES):
        at = words.starts + i
        letter = np.where(at < words.stops, _LOWER[raw[np.minimum(at, len(raw) - 1)]], 0) if len(raw) else stem
        stem = stem * np.uint64(256) + letter.astype(np.uint64)
    low = np.uint64(SLOTS - 1)
    return (words.hashes & low).astype(np.int64), (mix(stem) & low).astype(np.int64)


@dataclass
class ToxicityModel:
    """Word scores and the mapping from segment scores to a probability."""

    word_toxic: np.ndarray
    word_all: np.ndarray
    stem_share: np.ndarray
    base_log_odds: float
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def word_scores(self, words: WordBlock, raw: np.ndarray) -> np.ndarray:
        word, stem = _slots(words, raw)
        share = (self.word_toxic[word] + PRIOR_DOCUMENTS * self.stem_share[stem]) / (self.word_all[word] + PRIOR_DOCUMENTS)
        odds = np.log(share / (1 - share)) - self.base_log_odds
        return np.where(np.abs(odds) < LEAST_LOG_ODDS, 0.0, odds) - TOLL

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Log of one over the number of such segments expected by chance, over all segments."""
        if not segments:
            return -float(np.log(n_words + 1.0))
        return float(np.logaddexp.reduce([self.decay * s for _, _, s in segments]) - np.log(n_words + 1.0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, stop, score) in one pass over the positive scores."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # (first, stop, sum before, sum after, last earlier segment with a lower sum before it)
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        first, stop, low, high = at, at + 1, float(sums[at]), float(sums[at + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                break
            first, _, low, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((first, stop, low, high, lower))
    return [(first, stop, high - low) for first, stop, low, high, _ in found]


def _count_words(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Documents, and toxic ones, that have a word of each slot; and numbers of documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2 * SLOTS + 1))
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, "text"):
                words = hash_words(raw, bounds, NOT_ALPHANUMERIC, lowered_byte_values())
                word, stem = _slots(words, raw)
                for i, label in enumerate(part.column("label").to_pylist()):
                    own = slice(words.bounds[i], words.bounds[i + 1])
                    seen = np.concatenate([np.unique(word[own]), np.unique(stem[own]) + SLOTS, [2 * SLOTS]])
                    counts[int(label > 0), seen] += 1
        slot = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot), pa.array(counts[0, slot]), pa.array(counts[1, slot])], names=["slot", "clean", "toxic"]
        )

    rows = sample.mapInArrow(scan, "slot long, clean double, toxic double").groupBy("slot")
    table = rows.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, 2 * SLOTS + 1))
    counts[:, table["slot"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    return counts[0, :-1] + counts[1, :-1], counts[1, :-1], counts[0, -1], counts[1, -1]


def _segments(rows: DataFrame, model: ToxicityModel, text_column: str) -> DataFrame:
    """Add the number of words, the evidence and the segments of each text."""
    columns = rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, text_column):
                words = hash_words(raw, bounds, NOT_ALPHANUMERIC, lowered_byte_values())
                scores = model.word_scores(words, raw)
                found = [maximal_segments(scores[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                sizes = np.diff(words.bounds)
                evidence = np.array([model.evidence(x, n) for x, n in zip(found, sizes.tolist())])
                likely = [[(a, b, s) for a, b, s in x if model.decay * s > np.log(n + 1.0)] for x, n in zip(found, sizes)]
                passages = [[{"first": a, "stop": b, "score": s} for a, b, s in x] for x in likely]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in columns]
                    + [pa.array(evidence), pa.array(model.probability(evidence)), pa.array(passages, _PASSAGES)],
                    names=[*columns, "__evidence", "__score", "__passages"],
                )

    added = StructType.fromDDL(
        "__evidence double, __score double, __passages array<struct<first:int,stop:int,score:double>>"
    )
    return rows.mapInArrow(scan, StructType([*rows.schema.fields, *added.fields]))


def _decay(model: ToxicityModel, clean: DataFrame) -> float:
    """The rate at which segment scores thin out on clean text: the root of mean(exp(rate * score)) = 1."""
    edges = np.arange(-12, 12.25, 0.25)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(edges) - 1, dtype=np.int64)
        for batch in batches:
            for _, raw, bounds in text_blocks(batch, "text"):
                words = hash_words(raw, bounds, NOT_ALPHANUMERIC, lowered_byte_values())
                total += np.histogram(np.clip(model.word_scores(words, raw), -12, 12), edges)[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["bin", "words"])

    table = clean.mapInArrow(scan, "bin long, words long").groupBy("bin").agg(F.sum("words").alias("words")).toArrow()
    if not table.num_rows or not sum(table["words"].to_pylist()):
        return 1.0
    score = edges[table["bin"].to_numpy()] + 0.125
    share = table["words"].to_numpy() / table["words"].to_numpy().sum()
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * score)).sum() < 1 else (low, middle)
    return max(low, 0.2)


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn word scores from three quarters of (``text``, ``label``) rows and calibrate on the others.

    With labels of one kind only, every text gets about that label's share.
    """
    for_calibration = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    every, toxic, n_clean, n_toxic = _count_words(sample.where(~for_calibration))
    base = (n_toxic + 1) / (n_clean + n_toxic + 2)
    stem_share = (toxic[SLOTS:] + PRIOR_DOCUMENTS * base) / (every[SLOTS:] + PRIOR_DOCUMENTS)
    single = [x.astype(np.float32) for x in (toxic[:SLOTS], every[:SLOTS], stem_share)]
    model = ToxicityModel(*single, base_log_odds=float(np.log(base / (1 - base))))
    calibration = sample.where(for_calibration)
    model.decay = _decay(model, calibration.where("label <= 0"))
    known = _segments(calibration, model, "text").select("__evidence", "label").toArrow()
    model.intercept, model.slope = fit_logistic(known["__evidence"].to_numpy(), (known["label"].to_numpy() > 0) * 1.0)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row.

    Passages are runs of words, as positions, with a score that chance would
    give to less than one run in the text.  NULL and empty texts have none and
    the score of a text without evidence.
    """
    scored = _segments(documents, model, text_column)
    return scored.drop("toxicity", "toxic_passages", "__evidence").withColumnsRenamed(
        {"__score": "toxicity", "__passages": "toxic_passages"}
    )


def toxicity_model(spark, data_dir: str, documents: DataFrame) -> ToxicityModel:
    """A model fitted on the labelled ones of ``documents`` outside the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_toxicity(labelled_sample(documents, labels, "toxic", MAX_TRAINING_DOCUMENTS))


def toxicity_job(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the passages that cause it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(spark, data_dir, documents))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        F.when(F.col("toxicity") >= 0.5, 1).otherwise(0).alias("predicted"),
        "toxic_passages",
    )
