"""Writing results as Parquet and resolving the shared output folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach.

    This is ``spark.checkpoint.dir``, not the sub-folder that Spark makes in it
    for each application, so later sessions find what earlier ones wrote.
    Where it is unset, the session's warehouse folder is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Where a job writes ``name``; results made from different ``source`` folders are kept apart."""
    base = f"{shared_dir(spark)}/churnscope/{name}"
    return f"{base}/{hashlib.md5(source.encode()).hexdigest()[:12]}" if source else base


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, which may be empty, with the same columns."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once, with the same partitions, and kept where every executor can read it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has run to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored at ``path``, which names its contents: it is computed only if no complete copy is there."""
    if not is_written(df.sparkSession, path):
        write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; reruns replace the output.

    With ``partition_by``, one sub-folder per value is written in the same
    job (for example one model table per segment).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
