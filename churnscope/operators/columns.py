"""Row keys and number formats for tables and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_count(c: str | Column) -> Column:
    """A count in decimal digits with a comma between groups of three, whatever the locale."""
    return F.format_number(F.col(c) if isinstance(c, str) else c, 0)


def ensure_row_key(df: DataFrame, key: str, checkpoint: bool = True) -> DataFrame:
    """Add a surrogate ``key`` when the column is absent.

    ``monotonically_increasing_id`` depends on partitioning, so the keys last
    only once the result is stored: it is checkpointed to the session's
    checkpoint folder, unless the caller writes it as a table
    (``checkpoint=False``) before anything joins on the key.
    """
    if key in df.columns:
        return df
    keyed = df.withColumn(key, F.monotonically_increasing_id())
    return keyed.checkpoint(eager=True) if checkpoint else keyed
