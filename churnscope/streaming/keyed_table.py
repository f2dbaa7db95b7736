"""A Parquet table keyed by subscriber that streaming batches merge into.

Each micro-batch writes a complete new version of the table to
``<root>/v=<batch id>`` and Spark's commit marker (``_SUCCESS``) makes it
visible.  A batch that is replayed after a stop recomputes the same version
from the last committed one before it, so a restart from the checkpoint
neither loses nor double-counts rows.  Readers take the newest committed
version.  Listing uses the Hadoop file-system API, so the root may live on
any store the cluster can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids of the committed versions under ``root``, ascending."""
    fs, hroot = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{batch_id:012d}"


def previous_version(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The newest committed version older than ``batch_id``; empty before the first."""
    older = [v for v in committed_versions(spark, root) if v < batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, older[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest committed version, or an empty table when nothing was committed."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def merge_by_key(old: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``old`` with the same key (an upsert)."""
    return old.join(updates.select(key), key, "left_anti").unionByName(updates)


def apply_batch(spark: SparkSession, root: str, batch_id: int, schema: StructType, merge) -> None:
    """Write version ``batch_id`` as ``merge(previous committed version)``.

    Replaying a batch id recomputes the same version from the same
    predecessor, so a batch that ran before a stop is not counted twice.
    """
    write_version(merge(previous_version(spark, root, batch_id, schema)), root, batch_id)
