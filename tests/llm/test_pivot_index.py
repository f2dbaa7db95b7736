"""Approximate neighbours against a comparison with all vectors."""

from __future__ import annotations

import os

import numpy as np

from churnscope.llm import pivot_index
from churnscope.llm.pivot_index import nearest_neighbours


def brute_force(ids, matrix, queries, k):
    out = {}
    for q in queries:
        distance = np.sqrt(((matrix - matrix[ids == q][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def test_recall_on_all_tables(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(pivot_index, "SHARD_VECTORS", 300)
    monkeypatch.setattr(pivot_index, "QUERY_BLOCK", 20)
    vectors = spark.read.parquet(os.path.join(medium_dir, "embeddings.parquet"))
    table = vectors.where("embedding is not null").toPandas()
    ids, matrix = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    queries = [q for q in ids.tolist() if q % 10 == 0]
    got = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), least_rerank=32).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute_force(ids, matrix, queries, 10)
    assert set(got) == set(want)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]) >= 0.9


def test_exact_when_all_are_reranked_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(60)] + [(100 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(50)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan")] * 4), (204, [float("inf")] * 4)]
    odd += [(205, [1.0]), (206, []), (None, [1.0] * 4), rows[3]]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_neighbours(vectors, vectors, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    want = brute_force(ids, matrix, ids.tolist(), 5)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
