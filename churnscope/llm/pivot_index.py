"""Approximate nearest neighbours by the order in which vectors see a few pivots.

Near vectors have nearly the same pivots nearest to them, in nearly the same
order.  The index keeps each vector's ordered nearest pivots.  It is cut into
shards, and within a shard every pivot has a posting list of the vectors that
name it, with its position.  A query walks the lists of its own pivots, which
adds up the footrule distance between the two orders; the nearest share of the
shard by that measure is then ranked by exact distance.

Pivots are a bounded sample.  Every row is indexed, except that of many equal
vectors only as many are kept as a result can hold, those with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import reliable

PIVOTS = 128
NEAREST_PIVOTS = 48
SHARD_VECTORS = 8_192
QUERY_BLOCK = 1_024


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(``id``, ``vector``) with one vector per id, the smallest if there are several.

    Rows without an id or vector, zero vectors and vectors with NULL or
    non-finite components are left out, and so are those whose length is not
    the most common one.
    """
    vector = F.col(vector_column).cast("array<double>")
    infinite = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & ~F.exists("vector", infinite) & F.exists("vector", lambda x: x != 0)
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    length = lengths.orderBy(F.desc("rows"), "length").limit(1).collect()
    return rows.where(F.size("vector") == (length[0].length if length else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


class PostingLists:
    """One shard: per pivot the vectors that name it among their nearest, with its position."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.depth = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.bounds = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))
        self.vector, self.position = by_pivot // self.depth, by_pivot % self.depth

    def agreement(self, order: np.ndarray) -> np.ndarray:
        """How far each vector's footrule distance to ``order`` is below that of disjoint orders."""
        total = np.zeros(self.size, dtype=np.int64)
        for position, pivot in enumerate(order.tolist()):
            own = slice(self.bounds[pivot], self.bounds[pivot + 1])
            total[self.vector[own]] += 2 * (self.depth - np.maximum(self.position[own], position))
        return total


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    rerank_share: float = 0.2,
    least_rerank: int = 256,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the
    exact distance; ties go to the smaller id, and a row with the query's own
    id is no neighbour.  ``rerank_share`` of each shard, but at least
    ``least_rerank`` vectors, are compared exactly: more of them find more true
    neighbours.  See ``usable_vectors`` for rows that take no part.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    copies = Window.partitionBy("vector").orderBy("id")
    rows = reliable(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    wanted = reliable(usable_vectors(queries, id_column, vector_column))
    sample = rows.orderBy(F.xxhash64("id")).limit(PIVOTS).select("vector").toArrow()
    if not sample.num_rows:
        empty = f"query_id long, rank int, `{id_column}` long, score double"
        return vectors.sparkSession.createDataFrame([], empty)
    pivots = _matrix(sample["vector"])
    depth = min(NEAREST_PIVOTS, len(pivots))
    n_shards, n_blocks = -(-rows.count() // SHARD_VECTORS) or 1, -(-wanted.count() // QUERY_BLOCK) or 1

    def index(batches):
        for batch in batches:
            orders = _nearest_pivots(_matrix(pa.chunked_array([batch.column("vector")])), pivots, depth)
            packed = pa.FixedSizeListArray.from_arrays(pa.array(orders.ravel().astype(np.int16)), depth)
            columns = [batch.column("id"), batch.column("vector"), packed.cast(pa.list_(pa.int16()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "pivots"])

    indexed = "id long, vector array<double>, pivots array<smallint>"
    part = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    shards = rows.mapInArrow(index, indexed).select("*", part(n_shards).alias("shard"), every(n_blocks).alias("block"))
    blocks = wanted.mapInArrow(index, indexed).select("*", every(n_shards).alias("shard"), part(n_blocks).alias("block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and block.num_rows:
            shard = shard.sort_by("id")
            ids, own = shard["id"].to_numpy(), _matrix(shard["vector"])
            lists = PostingLists(_matrix(shard["pivots"]), len(pivots))
            reranked = max(least_rerank, int(np.ceil(rerank_share * len(ids))))
            for query, vector, order in zip(block["id"].to_pylist(), _matrix(block["vector"]), _matrix(block["pivots"])):
                near = np.argsort(-lists.agreement(order), kind="stable")[:reranked]
                near = near[ids[near] != query]
                distance = np.sqrt(((own[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                found += [(query, i, d) for i, d in zip(ids[near[best]].tolist(), distance[best].tolist())]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "id", "score"])

    found = (
        shards.groupBy("shard", "block")
        .cogroup(blocks.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.select("query_id", rank.alias("rank"), F.col("id").alias(id_column), "score").where(F.col("rank") <= k)


def neighbours_job(spark, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
