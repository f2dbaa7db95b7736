"""Per-subscriber payment history state, merged as payment files arrive.

The state of a subscriber is small and mergeable: how many payments, how
many are undated, and the two latest distinct payment dates with the number
of rows on each.  The two latest dates of a union of histories are among
the two latest of each part, and a date among them keeps its full count, so
merging a batch into the table needs only the touched subscribers' state
rows and the batch's per-(subscriber, date) counts.  Each batch computes
those counts with a map-side combine, recomputes the touched subscribers and
upserts them into a keyed Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from churnscope.functions.dates import parse_compact_date
from churnscope.sources.schemas import KEY, PAYMENTS
from churnscope.streaming import keyed_table
from churnscope.streaming.activity_stream import MAX_FILE_AGE, new_stream_root

STATE_SCHEMA = StructType(
    [
        StructField("msno", StringType()),
        StructField("payment_rows", LongType()),
        StructField("undated_rows", LongType()),
        StructField("latest_date", IntegerType()),
        StructField("rows_at_latest_date", LongType()),
        StructField("previous_date", IntegerType()),
        StructField("rows_at_previous_date", LongType()),
    ]
)

OUTPUT_COLUMNS = [
    "msno",
    "payment_rows",
    "latest_transaction_date",
    "rows_at_latest",
    "previous_transaction_date",
    "rows_at_previous",
]


def _state_to_counts(state: DataFrame) -> DataFrame:
    """A state row as (msno, date, rows) entries: its two dates and the undated rows."""
    latest = state.select(KEY, F.col("latest_date").alias("d"), F.col("rows_at_latest_date").alias("n"))
    previous = state.select(KEY, F.col("previous_date").alias("d"), F.col("rows_at_previous_date").alias("n"))
    undated = state.select(KEY, F.lit(None).cast("int").alias("d"), F.col("undated_rows").alias("n"))
    return (
        latest.where(F.col("d").isNotNull())
        .unionByName(previous.where(F.col("d").isNotNull()))
        .unionByName(undated.where(F.col("n") > 0))
    )


def summarize(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """State rows from per-(msno, date) counts and per-msno payment totals."""
    dated = counts.where(F.col("d").isNotNull())
    w = Window.partitionBy(KEY).orderBy(F.desc("d"))
    top = dated.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    tops = top.groupBy(KEY).agg(
        F.max(F.when(F.col("_r") == 1, F.col("d"))).alias("latest_date"),
        F.max(F.when(F.col("_r") == 1, F.col("n"))).alias("rows_at_latest_date"),
        F.max(F.when(F.col("_r") == 2, F.col("d"))).alias("previous_date"),
        F.max(F.when(F.col("_r") == 2, F.col("n"))).alias("rows_at_previous_date"),
    )
    undated = counts.where(F.col("d").isNull()).groupBy(KEY).agg(F.sum("n").alias("undated_rows"))
    out = totals.join(tops, KEY, "left").join(undated, KEY, "left")
    return out.select(
        KEY,
        F.col("payment_rows").cast("bigint"),
        F.coalesce(F.col("undated_rows"), F.lit(0)).cast("bigint").alias("undated_rows"),
        F.col("latest_date").cast("int"),
        F.col("rows_at_latest_date").cast("bigint"),
        F.col("previous_date").cast("int"),
        F.col("rows_at_previous_date").cast("bigint"),
    )


def merge_batch(old: DataFrame, batch: DataFrame) -> DataFrame:
    """The state table after adding ``batch`` payments to ``old`` state."""
    batch_counts = batch.groupBy(KEY, F.col("transaction_date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    touched = batch_counts.select(KEY).distinct()
    old_touched = old.join(touched, KEY, "left_semi")
    counts = (
        batch_counts.unionByName(_state_to_counts(old_touched))
        .groupBy(KEY, "d")
        .agg(F.sum("n").alias("n"))
    )
    totals = (
        batch_counts.select(KEY, "n")
        .unionByName(old_touched.select(KEY, F.col("payment_rows").alias("n")))
        .groupBy(KEY)
        .agg(F.sum("n").alias("payment_rows"))
    )
    return keyed_table.merge_by_key(old, summarize(counts, totals), KEY)


def state_report(state: DataFrame) -> DataFrame:
    """Contract view of the state: undated rows stand in for the latest date when no row is dated."""
    has_date = F.col("latest_date").isNotNull()
    return state.select(
        KEY,
        "payment_rows",
        parse_compact_date("latest_date").alias("latest_transaction_date"),
        F.when(has_date, F.col("rows_at_latest_date")).otherwise(F.col("undated_rows")).alias("rows_at_latest"),
        parse_compact_date("previous_date").alias("previous_transaction_date"),
        F.coalesce(F.col("rows_at_previous_date"), F.lit(0)).cast("bigint").alias("rows_at_previous"),
    )


def start_payment_state_stream(
    spark: SparkSession,
    folder: str,
    table_root: str,
    checkpoint: str,
    file_glob: str = "payments*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(PAYMENTS).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    payments = reader.parquet(f"{folder.rstrip('/')}/{file_glob}").select(KEY, "transaction_date")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_table.apply_batch(spark, table_root, batch_id, STATE_SCHEMA, lambda old: merge_batch(old, batch))

    writer = payments.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_payment_state(spark: SparkSession, table_root: str) -> DataFrame:
    return state_report(keyed_table.read_latest(spark, table_root, STATE_SCHEMA))


def payment_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment stream over the payment files in ``data_dir`` and return the state table."""
    root = new_stream_root(spark, "payment_state")
    query = start_payment_state_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return read_payment_state(spark, f"{root}/table")


PAYMENT_STATE_SQL = """WITH per_date AS (
  SELECT msno, transaction_date AS d, count(*) AS n FROM payments GROUP BY msno, transaction_date
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msno ORDER BY d DESC) AS r FROM per_date WHERE d IS NOT NULL
), totals AS (
  SELECT msno, sum(n) AS payment_rows, coalesce(sum(n) FILTER (WHERE d IS NULL), 0) AS undated
  FROM per_date GROUP BY msno
)
SELECT t.msno, CAST(t.payment_rows AS BIGINT) AS payment_rows,
  CASE WHEN regexp_full_match(CAST(l.d AS VARCHAR), '[0-9]{8}')
       THEN CAST(try_strptime(CAST(l.d AS VARCHAR), '%Y%m%d') AS DATE) END AS latest_transaction_date,
  CAST(CASE WHEN l.d IS NULL THEN t.undated ELSE l.n END AS BIGINT) AS rows_at_latest,
  CASE WHEN regexp_full_match(CAST(p.d AS VARCHAR), '[0-9]{8}')
       THEN CAST(try_strptime(CAST(p.d AS VARCHAR), '%Y%m%d') AS DATE) END AS previous_transaction_date,
  CAST(coalesce(p.n, 0) AS BIGINT) AS rows_at_previous
FROM totals t
LEFT JOIN ranked l ON l.msno = t.msno AND l.r = 1
LEFT JOIN ranked p ON p.msno = t.msno AND p.r = 2"""
