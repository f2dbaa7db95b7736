"""Usage totals kept current while daily log files arrive.

The stream reads appended ``user_logs`` files with the declared schema,
keeps rows inside the usage window (by date value, so late files still
count), and aggregates per subscriber in Spark's state store.  Each
micro-batch emits the new totals of the subscribers it touched (update
mode); ``foreachBatch`` upserts them into a keyed Parquet table.  When every
file has been processed the table equals the batch ``activity_totals``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from churnscope.operators.activity import (
    ACTIVITY_COLUMNS,
    WINDOW_END,
    WINDOW_START,
    activity_aggregates,
    filter_date_range,
)
from churnscope.sources.schemas import KEY, USER_LOGS
from churnscope.sources.sinks import output_path
from churnscope.streaming import keyed_table

MAX_FILE_AGE = "36500d"
"""Files that are older than the newest one by more than this are skipped; the default of a week loses late files."""

TOTALS_SCHEMA = StructType(
    [StructField("msno", StringType())]
    + [StructField(c, LongType()) for c in ACTIVITY_COLUMNS[1:-1]]
    + [StructField("total_secs", DoubleType())]
)


def read_log_stream(
    spark: SparkSession, folder: str, file_glob: str = "user_logs*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New log files in ``folder``, which may be single files or folders of part files, whatever their dates."""
    reader = spark.readStream.schema(USER_LOGS).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def start_activity_stream(
    spark: SparkSession,
    folder: str,
    table_root: str,
    checkpoint: str,
    file_glob: str = "user_logs*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    start: int = WINDOW_START,
    end: int = WINDOW_END,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops after the files present now."""
    logs = read_log_stream(spark, folder, file_glob, max_files_per_trigger)
    totals = filter_date_range(logs, start, end).groupBy(KEY).agg(*activity_aggregates()).select(ACTIVITY_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.apply_batch(
            spark, table_root, batch_id, TOTALS_SCHEMA, lambda old: keyed_table.merge_by_key(old, batch, KEY)
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_activity_table(spark: SparkSession, table_root: str) -> DataFrame:
    return keyed_table.read_latest(spark, table_root, TOTALS_SCHEMA).select(ACTIVITY_COLUMNS)


def new_stream_root(spark: SparkSession, name: str) -> str:
    """A state folder of its own for one complete run."""
    return output_path(spark, f"streams/{name}/{uuid4().hex}")


def activity_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the usage stream over the log files in ``data_dir`` to completion and return the table."""
    root = new_stream_root(spark, "activity_totals")
    query = start_activity_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_activity_table(spark, f"{root}/table")
