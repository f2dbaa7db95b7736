"""Text quality by attention over passages.

A document is a bag of passages.  Every passage is encoded from the shape of
its text (kinds of characters, repeated words, pairs of bytes), a gated
attention weighs the passages against each other, and the weighted mean is
scored.  Only document labels are needed: the weights learn which passages
decide a label.  (Attention-based multiple-instance learning.)

Training takes a bounded number of documents; scoring streams over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnscope.llm.labelled_texts import fit_logistic, is_held_out, labelled_sample
from churnscope.llm.text_hashing import WHITESPACE, hash_words, lowered_byte_values, text_blocks

PASSAGE_WORDS = 64
PAIR_BUCKETS = 48
HIDDEN = 24
MAX_TRAINING_DOCUMENTS = 6_000

_KINDS = np.full(256, 5)
"""Per byte: 0 white space, 1 lower case, 2 upper case, 3 digit, 4 other ASCII, 5 part of another character."""
_KINDS[:128] = 4
_KINDS[WHITESPACE], _KINDS[97:123], _KINDS[65:91], _KINDS[48:58] = 0, 1, 2, 3
_PAIRS = np.random.Generator(np.random.PCG64(7)).integers(0, PAIR_BUCKETS, 1 << 16)
FEATURES = 6 + 3 + PAIR_BUCKETS


def passage_features(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and each text's bounds in these rows.

    A passage is ``PASSAGE_WORDS`` words, the last of a text what remains; a
    text without words is one passage of zeros.
    """
    words = hash_words(raw, bounds, WHITESPACE, lowered_byte_values())
    sizes = np.diff(words.bounds)
    passages = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    rows = np.concatenate([[0], np.cumsum(passages)])
    total = rows[-1]
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], sizes)
    passage = np.repeat(rows[:-1], sizes) + place // PASSAGE_WORDS

    out = np.zeros((total, FEATURES))
    first = place % PASSAGE_WORDS == 0
    begins, owners = words.starts[first], passage[first]
    text_end = np.repeat(bounds[1:], sizes)[first]
    ends = np.minimum(np.append(begins[1:], len(raw)), text_end) if len(begins) else begins
    of_byte = np.repeat(owners, ends - begins)
    offset = np.cumsum(ends - begins) - (ends - begins)
    at = np.arange(len(of_byte)) + np.repeat(begins - offset, ends - begins)
    letters = raw[at].astype(np.int64)
    n_bytes = np.maximum(1, np.bincount(of_byte, minlength=total))[:, None]
    out[:, :6] = np.bincount(of_byte * 6 + _KINDS[letters], minlength=total * 6).reshape(total, 6) / n_bytes
    if len(letters) > 1:
        inside = of_byte[:-1] == of_byte[1:]
        pair = of_byte[:-1] * PAIR_BUCKETS + _PAIRS[letters[:-1] * 256 + letters[1:]]
        counts = np.bincount(pair[inside], minlength=total * PAIR_BUCKETS)
        out[:, 9:] = np.sqrt(counts.reshape(total, PAIR_BUCKETS) / n_bytes)

    n_words = np.maximum(1, np.bincount(passage, minlength=total))
    same = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((words.hashes, passage))
    again = (words.hashes[order][1:] == words.hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    out[:, 6] = np.bincount(passage[1:][same], minlength=total) / n_words
    out[:, 7] = np.bincount(passage[order][1:][again], minlength=total) / n_words
    out[:, 8] = np.bincount(passage, weights=words.stops - words.starts, minlength=total) / n_words / 10
    return out, rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Encoder, gated attention and output weights; inputs are standardised first."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    intercept: float = 0.0
    slope: float = 1.0

    def forward(self, features: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, rows[:-1]
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
        energy = (view * gate) @ w["attend"]
        sizes = np.diff(rows)
        share = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        pooled = np.add.reduceat(code * share[:, None], starts)
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "pooled": pooled} | {
            "logit": pooled @ w["score"] + w["score_bias"][0]
        }

    def gradients(self, features: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the documents."""
        w, f, sizes = self.weights, self.forward(features, rows), np.diff(rows)
        error = (_sigmoid(f["logit"]) - labels) / len(labels)
        pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        gain = (pooled * f["code"]).sum(axis=1)
        energy = f["share"] * (gain - np.repeat(np.add.reduceat(f["share"] * gain, rows[:-1]), sizes))
        through = energy[:, None] * w["attend"]
        view = through * f["gate"] * (1 - f["view"] ** 2)
        gate = through * f["view"] * f["gate"] * (1 - f["gate"])
        code = pooled * f["share"][:, None] + view @ w["view"].T + gate @ w["gate"].T
        code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ code,
            "encode_bias": code.sum(axis=0),
            "view": f["code"].T @ view,
            "gate": f["code"].T @ gate,
            "attend": (f["view"] * f["gate"]).T @ energy,
            "score": f["pooled"].T @ error,
            "score_bias": np.array([error.sum()]),
        }

    def quality(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.intercept + self.slope * self.forward(features, rows)["logit"])


def _bags(sample: DataFrame) -> list[tuple[float, np.ndarray]]:
    """Label and passage features of each training document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, "text"):
                features, rows = passage_features(raw, bounds)
                packed = [features[a:b].astype(np.float32).tobytes() for a, b in zip(rows[:-1], rows[1:])]
                yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(packed)], names=["label", "bag"])

    table = sample.mapInArrow(scan, "label double, bag binary").toArrow()
    # In an order of their own, so that training does not depend on the layout of the table.
    rows = sorted(zip((crc32(x.as_buffer()) for x in table["bag"]), table["label"].to_pylist(), range(len(table))))
    return [(label, np.frombuffer(table["bag"][i].as_buffer(), np.float32).reshape(-1, FEATURES)) for _, label, i in rows]


def _joined(bags: list[tuple[float, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.concatenate([[0], np.cumsum([len(x) for _, x in bags])])
    return np.concatenate([x for _, x in bags]), rows, np.array([float(y > 0) for y, _ in bags])


def fit_quality(sample: DataFrame, steps: int = 1_500, batch: int = 64, seed: int = 3) -> PassageAttention:
    """Train on (``text``, ``label``) rows: four fifths fit the weights, the rest calibrate the score.

    With labels of one kind only, every text gets about that label's share.
    """
    bags = _bags(sample)
    if not bags:
        bags = [(0.0, np.zeros((1, FEATURES), np.float32)), (1.0, np.zeros((1, FEATURES), np.float32))]
    held, fitted = bags[::5], [x for i, x in enumerate(bags) if i % 5] or bags
    features, _, labels = _joined(fitted)
    random = np.random.Generator(np.random.PCG64(seed))
    model = PassageAttention(features.mean(axis=0), features.std(axis=0) + 1e-3)
    shapes = {"encode": (FEATURES, HIDDEN), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
    shapes |= {"attend": (HIDDEN,), "score": (HIDDEN,), "encode_bias": (HIDDEN,), "score_bias": (1,)}
    model.weights = {
        k: np.zeros(n) if "bias" in k else random.normal(0, 1 / np.sqrt(n[0]), n) for k, n in shapes.items()
    }
    moments = {k: (np.zeros(n), np.zeros(n)) for k, n in shapes.items()}
    kinds = [x for x in (np.flatnonzero(labels == 0), np.flatnonzero(labels == 1)) if len(x)]
    for step in range(1, steps + 1):
        # As many documents of each label, however rare one is.
        chosen = np.concatenate([random.choice(x, batch // len(kinds)) for x in kinds])
        gradients = model.gradients(*_joined([fitted[i] for i in chosen]))
        rate = 0.01 * (1 - step / (steps + 1))
        for k, gradient in gradients.items():
            gradient = gradient + 1e-4 * model.weights[k]
            first, second = moments[k]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            model.weights[k] -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    features, rows, labels = _joined(held)
    model.intercept, model.slope = fit_logistic(model.forward(features, rows)["logit"], labels)
    return model


def score_quality(documents: DataFrame, model: PassageAttention, text_column: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1) and ``deciding_word``, where the passage with the most attention starts.

    NULL and empty texts are scored as one empty passage.
    """
    columns = documents.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, raw, bounds in text_blocks(batch, text_column):
                features, rows = passage_features(raw, bounds)
                share = model.forward(features, rows)["share"]
                deciding = [int(share[a:b].argmax()) * PASSAGE_WORDS for a, b in zip(rows[:-1], rows[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in columns] + [pa.array(model.quality(features, rows)), pa.array(deciding)],
                    names=[*columns, "__quality", "__deciding"],
                )

    added = StructType.fromDDL("__quality double, __deciding long")
    scored = documents.mapInArrow(scan, StructType([*documents.schema.fields, *added.fields]))
    return scored.drop("quality", "deciding_word").withColumnsRenamed(
        {"__quality": "quality", "__deciding": "deciding_word"}
    )


def quality_job(spark, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(labelled_sample(documents, labels, "quality", MAX_TRAINING_DOCUMENTS))
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        F.col("quality").alias("score"),
        F.when(F.col("quality") >= 0.3, 1).otherwise(0).alias("predicted"),
        "deciding_word",
    )
