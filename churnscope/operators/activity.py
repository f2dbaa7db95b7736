"""Usage totals per subscriber over a date window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import int_between
from churnscope.sources.schemas import KEY

# The January 2017 usage window, as stored yyyyMMdd integers.
WINDOW_START = 20170101
WINDOW_END = 20170131
WINDOW_DAYS = 31

ACTIVITY_COLUMNS = [
    "msno",
    "activity_count",
    "sum_num_25",
    "sum_num_50",
    "sum_num_75",
    "sum_num_985",
    "sum_num_100",
    "sum_num_unq",
    "total_secs",
]


def filter_date_range(df: DataFrame, start: int, end: int, column: str = "date") -> DataFrame:
    """Rows whose stored date lies in ``[start, end]``; NULL dates drop.

    The comparison is on the stored integer, so it reaches the Parquet scan
    as a pushed filter and row groups outside the window are skipped.
    """
    return df.where(int_between(column, start, end))


def activity_aggregates():
    return [
        F.count(F.lit(1)).alias("activity_count"),
        F.sum("num_25").alias("sum_num_25"),
        F.sum("num_50").alias("sum_num_50"),
        F.sum("num_75").alias("sum_num_75"),
        F.sum("num_985").alias("sum_num_985"),
        F.sum("num_100").alias("sum_num_100"),
        F.sum("num_unq").alias("sum_num_unq"),
        F.sum("total_secs").alias("total_secs"),
    ]


def activity_totals(
    user_logs: DataFrame, start: int = WINDOW_START, end: int = WINDOW_END, key: str = KEY
) -> DataFrame:
    """Row count and counter sums per subscriber over the window.

    Every kept row counts, repeats included.  The aggregate is combined
    map-side before the shuffle, so a shared account with many rows a day
    reaches the reducer as one partial row per map task.
    """
    kept = filter_date_range(user_logs, start, end)
    return kept.groupBy(key).agg(*activity_aggregates()).select(ACTIVITY_COLUMNS)


def listening_rhythm(clean_logs: DataFrame, start: int = WINDOW_START, days: int = WINDOW_DAYS, key: str = KEY) -> DataFrame:
    """How recently, how regularly and with what trend each subscriber listened in the window of ``days`` from ``start``.

    ``clean_logs`` has one row per subscriber and ``date``.  The days with
    listening are kept as the bits of one number, whose longest run of zeros
    is the longest silence.  The trend is the slope of a straight line through
    all days, those without listening counting as 0 seconds.
    """
    day = F.datediff("date", F.to_date(F.lit(str(start)), "yyyyMMdd"))
    heard = F.lpad(F.bin(F.bit_or(F.expr("shiftleft(1L, day)"))), days, "0")
    middle, spread = (days - 1) / 2, days * (days * days - 1) / 12
    return (
        clean_logs.withColumn("day", day)
        .where(F.col("day").between(0, days - 1))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("int").alias("active_days"),
            (days - 1 - F.max("day")).alias("days_since_last"),
            F.array_max(F.transform(F.split(heard, "1"), F.length)).alias("longest_silence"),
            F.round(F.avg(F.dayofweek("date").isin(1, 7).cast("double")), 2).alias("weekend_share"),
            # The first rounding takes away what is left of adding in another order, so that halves round alike.
            F.round(F.round(F.sum((F.col("day") - middle) * F.coalesce("total_secs", F.lit(0.0))) / spread, 9), 2).alias("secs_trend"),
        )
    )
