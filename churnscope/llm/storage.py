"""Intermediate results that survive the loss of an executor."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(session: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, or one in the warehouse where that is unset."""
    context = session.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(session.conf.get("spark.sql.warehouse.dir") + "/checkpoints")
    return context.getCheckpointDir()


def reliable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new place in the shared folder and read again."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keys_used_again(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` that stand in more than one row.

    The key is inverted twice, which keeps its value but not its partitioning:
    a join then shuffles both sides, and Spark can split a partition in which
    one key holds many of the rows.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    return counts.select(F.bitwise_not(F.bitwise_not(F.col(key))).alias(key), "uses")
