"""Cross-validation of linear support vector machines, all fits side by side.

A fit needs one pass over its rows per step and hundreds of steps.  All folds
and regularisations take their steps together: each pass gives the hinge loss
and gradient of every fit, so the number of Spark jobs does not grow with the
grid.  The objective, the stopping rule and the kind of steps are those of
MLlib's ``LinearSVC``: limited-memory BFGS on features standardised by each
fit's own rows.  A fit with fewer iterations is an earlier state of the same
descent.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMORY = 10
"""Earlier steps that shape a descent direction."""
MOST_TRIALS = 20
"""Step lengths tried in one direction."""

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Standardised inputs, labels as -1 or 1, and folds of some rows."""


def _blocks(data: DataFrame) -> RDD:
    whole = data.select(Summarizer.metrics("mean", "std").summary(F.col("features")).alias("s")).select("s.*").first()
    mean, std = whole["mean"].toArray(), whole["std"].toArray()
    scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["features"].flatten().to_numpy().reshape(batch.num_rows, len(mean))
            signs = np.where(batch["label"].to_numpy() > 0, 1.0, -1.0)
            parts = ((inputs - mean) * scale, signs, batch["fold"].to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=["x", "y", "fold"])

    packed = data.select("fold", "label", vector_to_array("features").alias("features")).mapInArrow(pack, "x binary, y binary, fold binary")

    def unpack(row) -> Block:
        signs = np.frombuffer(row.y)
        return np.frombuffer(row.x).reshape(len(signs), len(mean)), signs, np.frombuffer(row.fold, np.int64)

    return packed.rdd.map(unpack)


def _fold_moments(blocks: RDD, folds: int) -> np.ndarray:
    """Per fold: rows, sums and sums of squares."""

    def moments(block: Block) -> np.ndarray:
        x, _, fold = block
        member = (fold == np.arange(folds)[:, None]).astype(float)
        return np.column_stack([member.sum(axis=1), member @ x, member @ x**2])

    return blocks.map(moments).treeReduce(add)


def _hinge_sums(blocks: RDD, weights: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """Per column of ``weights`` (the last row is the intercept): the gradient's sums and, last, the loss over all other folds."""

    def sums(block: Block) -> np.ndarray:
        x, y, fold = block
        short = 1.0 - y[:, None] * (x @ weights[:-1] + weights[-1])
        short[(short < 0) | (fold[:, None] == left_out)] = 0.0
        pull = np.where(short > 0, -y[:, None], 0.0)
        return np.vstack([x.T @ pull, pull.sum(axis=0), short.sum(axis=0)])

    return blocks.map(sums).treeReduce(add)


def _direction(gradient: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The BFGS direction from the latest (step, change of gradient) pairs, newest first."""
    way = gradient.copy()
    shares = []
    for step, change in steps:
        shares.append(step @ way / (step @ change))
        way -= shares[-1] * change
    if steps:
        step, change = steps[0]
        way *= step @ change / (change @ change)
    for (step, change), share in zip(reversed(steps), reversed(shares)):
        way += (share - change @ way / (step @ change)) * step
    return -way


def _descend(size: int, max_iter: int, tol: float) -> Generator[np.ndarray, tuple[float, np.ndarray], list[np.ndarray]]:
    """Yields the points whose value and gradient it needs; returns the point after each iteration."""
    point = np.zeros(size)
    value, gradient = yield point
    start, values, path, steps = abs(value), [np.inf], [point], []
    while len(path) <= max_iter and np.linalg.norm(gradient) > max(tol * abs(value), 1e-8):
        if len(values) > 1 and abs(value - max(values)) <= tol * start:
            break
        way = _direction(gradient, steps)
        slope = gradient @ way
        length = 1.0 if steps else 1.0 / np.linalg.norm(gradient)
        low, high = 0.0, np.inf
        for _ in range(MOST_TRIALS):
            new = point + length * way
            new_value, new_gradient = yield new
            if new_value > value + 1e-4 * length * slope:
                high = length
            elif new_gradient @ way < 0.9 * slope:
                low = length
            else:
                break
            length = 2 * low if high == np.inf else (low + high) / 2
        else:
            if not steps:
                break
            # Once more from here, straight down.
            steps = []
            continue
        steps = [(new - point, new_gradient - gradient), *steps][:MEMORY]
        point, value, gradient = new, new_value, new_gradient
        path.append(point)
        values = [*values, value][-20:]
    return path


def _weighted_f1(counts: np.ndarray) -> float:
    """F1 of both classes weighted by their rows; ``counts[label, prediction]``."""
    total = counts.sum()
    right, actual, predicted = np.diag(counts), counts.sum(axis=1), counts.sum(axis=0)
    f1 = np.divide(2 * right, actual + predicted, out=np.zeros(2), where=right > 0)
    return float(f1 @ actual / total) if total else 0.0


def cross_validated_f1(data: DataFrame, grid: list[tuple[float, int]], folds: int, tol: float = 1e-6) -> list[list[float]]:
    """Per (regularisation, most iterations) of ``grid``: the weighted F1 on each fold of the fit on all others.

    ``data`` has ``features``, ``label`` (0 or 1) and ``fold``.
    """
    blocks = _blocks(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        of_fold = _fold_moments(blocks, folds)
        rows, sums = np.split(of_fold.sum(axis=0) - of_fold, [1], axis=1)
        mean, squares = np.split(sums / rows, 2, axis=1)
        std = np.sqrt(np.maximum(0.0, squares - mean**2) * rows / np.maximum(1, rows - 1))
        scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 1e-9)

        def on_blocks(point: np.ndarray, k: int) -> np.ndarray:
            """Coefficients for the rows as stored, from those for rows standardised by the fold's training rows."""
            return np.append(point[:-1] * scale[k], point[-1] - point[:-1] * scale[k] @ mean[k])

        most = {reg: max(n for r, n in grid if r == reg) for reg, _ in grid}
        fits = {(reg, k): _descend(mean.shape[1] + 1, n, tol) for reg, n in most.items() for k in range(folds)}
        asked = {fit: next(descent) for fit, descent in fits.items()}
        paths = {}
        while asked:
            weights = np.column_stack([on_blocks(point, k) for (_, k), point in asked.items()])
            found = _hinge_sums(blocks, weights, np.array([k for _, k in asked])).T
            for (fit, point), (*pull, pulls, loss) in zip(list(asked.items()), found):
                reg, k = fit
                gradient = np.append((np.array(pull) - mean[k] * pulls) * scale[k], pulls) / rows[k]
                gradient[:-1] += reg * point[:-1]
                try:
                    asked[fit] = fits[fit].send((loss / rows[k, 0] + reg / 2 * point[:-1] @ point[:-1], gradient))
                except StopIteration as end:
                    paths[fit] = end.value
                    del asked[fit]

        chosen = [(k, paths[reg, k][min(n, len(paths[reg, k]) - 1)]) for reg, n in grid for k in range(folds)]
        weights = np.column_stack([on_blocks(point, k) for k, point in chosen])
        own = np.array([k for k, _ in chosen])

        def confusion(block: Block) -> np.ndarray:
            x, y, fold = block
            churn, positive, held_out = y[:, None] > 0, x @ weights[:-1] + weights[-1] > 0, fold[:, None] == own
            cells = [[held_out & (churn == a) & (positive == b) for b in (False, True)] for a in (False, True)]
            return np.array([[cell.sum(axis=0) for cell in line] for line in cells])

        counts = blocks.map(confusion).treeReduce(add)
    finally:
        blocks.unpersist()
    scores = [_weighted_f1(counts[:, :, i]) for i in range(len(chosen))]
    return [scores[i : i + folds] for i in range(0, len(scores), folds)]
