"""Labelled texts to fit a classifier on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import reliable

FOLDS = 5


def is_held_out(id_column: str) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string")) % FOLDS == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """At most ``max_documents`` labelled texts outside the held-out fold, as (``text``, ``label``).

    The sample follows the hash of the ids, so it does not depend on the
    tables' layout.  Its ids are few enough to send to every task, so the
    documents are filtered where they are read.  Rows without an id, text or
    label are left out.
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & ~is_held_out(id_column))
        .select(F.col(id_column).alias("__id"), F.col(label_column).cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("__id"), "__id", "label")
        .limit(max_documents)
    )
    found = documents.where(F.col(text_column).isNotNull()).join(F.broadcast(chosen), F.col(id_column) == F.col("__id"))
    return reliable(found.select(F.col(text_column).alias("text"), "label"))


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of P(y = 1 | x), with targets short of 0 and 1 so that separable data have a finite fit."""
    positive, negative = y.sum(), len(y) - y.sum()
    if not positive or not negative:
        share = (positive + 1) / (len(y) + 2)
        return float(np.log(share / (1 - share))), 0.0
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    columns = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        curvature = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, columns.T @ (target - p) - 1e-3 * weights)
        weights += step * min(1.0, 2.0 / max(1e-9, np.abs(step).max()))
    return float(weights[0]), float(weights[1])
