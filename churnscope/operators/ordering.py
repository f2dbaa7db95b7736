"""Positions in a sorted order without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def running_totals(counts: DataFrame, keys: Sequence[str], value: str, count: str, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``up_to``, the group's total ``count`` at or below each row's value, and ``total``, that of the whole group.

    ``counts`` has one row per group and value; keys and values are not NULL.
    Each group's values are cut into ranges at approximate quantiles, which
    only balance the work: the sums are exact for any cuts.
    """
    keys = list(keys)
    shares = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(F.percentile_approx(value, shares, 10 * buckets).alias("_cuts"))
    cut = counts.join(cuts, keys).withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    sums = cut.groupBy(*keys, "_bucket").agg(F.sum(count).alias("_sum"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(group).alias("total")
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        cut.join(offsets, [*keys, "_bucket"])
        .withColumn("up_to", F.col("_before") + F.sum(count).over(within))
        .drop("_bucket", "_before")
    )


def rank_from_highest(rows: DataFrame, keys: Sequence[str], value: str, rank: str) -> DataFrame:
    """Adds ``rank``: 1 plus the number of the group's rows with a strictly higher value; equal values share a rank."""
    per_value = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    ranks = running_totals(per_value, keys, value, "_rows").select(
        *keys, value, (F.col("total") - F.col("up_to") + 1).cast("int").alias(rank)
    )
    return rows.join(ranks, [*keys, value])
