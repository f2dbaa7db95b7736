"""Cleaning of daily usage logs: impossible rows apart, repeats once, one row per subscriber and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import parse_compact_date
from churnscope.sources.schemas import KEY, USAGE_COUNTERS

KEY_LENGTH = 44
"""Characters of a subscriber id; a trailing space or tab makes one more."""


def rejection_reasons() -> Column:
    """Why a row cannot be right, as an array of short names; empty for an acceptable row.

    Missing counters and seconds are no reason.
    """
    seconds = F.col("total_secs")
    endless = F.isnan(seconds) | seconds.isin(float("inf"), float("-inf"))
    checks = {
        "subscriber id": F.length(KEY) != KEY_LENGTH,
        "date": parse_compact_date("date").isNull(),
        "negative counter": F.least(*[F.coalesce(F.col(c), F.lit(0)) for c in USAGE_COUNTERS]) < 0,
        "seconds": (seconds < 0) | endless,
    }
    return F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in checks.items()]))


def rejected_logs(user_logs: DataFrame) -> DataFrame:
    """The impossible rows, unchanged and as often as they occur, with their ``reasons``."""
    return user_logs.withColumn("reasons", rejection_reasons()).where(F.size("reasons") > 0)


def clean_logs(user_logs: DataFrame) -> DataFrame:
    """One row per subscriber and day of the acceptable rows, exact repeats counted once.

    ``log_rows`` is the number of distinct rows and each measure their sum
    without NULLs, NULL if there is nothing else.  Repeats are removed over all
    columns first, so a shared account with many rows a day spreads over the
    cluster before its days are summed.
    """
    kept = user_logs.where(F.size(rejection_reasons()) == 0).distinct()
    days = kept.groupBy(KEY, parse_compact_date("date").alias("date"))
    return days.agg(F.count(F.lit(1)).alias("log_rows"), *[F.sum(c).alias(c) for c in [*USAGE_COUNTERS, "total_secs"]])
