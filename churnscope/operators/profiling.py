"""Churn profiling statistics: rates by group, confidence bands, flag shares.

Every statistic is an aggregate computed on the executors; windows are only
used over already-aggregated, per-group rows (a handful per segment).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.numeric import bucket_bounds, bucket_index, percentage
from churnscope.functions.stats import exact_z

LABEL = "is_churn"


def rate_by_group(df: DataFrame, keys: Sequence[str | Column], label: str = LABEL) -> DataFrame:
    """``churn_count``, ``total_count`` and ``churn_percentage`` per group of ``keys``.

    NULL is a group of its own; NULL labels count in the total but not as
    churn.  The percentage is rounded half up to 2 places.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(F.col(label) == 1).alias("churn_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
        .withColumn("churn_percentage", percentage("churn_count", "total_count"))
    )


def rate_by_dimensions(
    df: DataFrame, dimensions: Sequence[str], group: str = "segment", label: str = LABEL
) -> DataFrame:
    """``rate_by_group`` for several dimensions at once, in long form.

    Rows are expanded once per dimension with ``stack`` and aggregated in a
    single pass: one scan and one shuffle of partial counts, instead of one
    job per dimension.  Values become decimal text so they share a column.
    """
    pairs = ", ".join(f"'{d}', CAST(`{d}` AS STRING)" for d in dimensions)
    long = df.selectExpr(group, label, f"stack({len(dimensions)}, {pairs}) AS (dimension, value)")
    return rate_by_group(long, [group, "dimension", "value"], label)


def mean_interval(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[float],
    z_of=None,
    group: str = "segment",
    count_nulls: bool = True,
    with_z: bool = False,
) -> DataFrame:
    """Mean with a normal band ``mean -/+ z * s / sqrt(n)`` per group, column and level.

    ``n`` counts all rows of the group (NULLs included) unless
    ``count_nulls`` is False; the mean and the sample deviation use non-NULL
    values.  With fewer than two values the bounds are NULL.  One aggregate
    pass measures every column; levels are attached from a literal array.
    """
    z_of = z_of or exact_z
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
        ]
    wide = df.groupBy(group).agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__n`, CAST(`{c}__mean` AS DOUBLE), CAST(`{c}__sd` AS DOUBLE)" for c in columns)
    long = wide.selectExpr(group, "_rows", f"stack({len(columns)}, {pairs}) AS (column_name, _values, mean, _sd)")
    level_rows = F.array(*[F.struct(F.lit(float(lv)).alias("level"), F.lit(float(z_of(lv))).alias("z")) for lv in levels])
    long = long.withColumn("_lz", F.explode(level_rows)).select("*", "_lz.level", "_lz.z")
    n = F.col("_rows") if count_nulls else F.col("_values")
    enough = F.col("_values") >= 2
    half = F.col("z") * F.col("_sd") / F.sqrt(n.cast("double"))
    cols = [
        group,
        "column_name",
        "level",
        n.cast("bigint").alias("n"),
        "mean",
        F.when(enough, F.col("mean") - half).alias("lower"),
        F.when(enough, F.col("mean") + half).alias("upper"),
    ]
    if with_z:
        cols.append("z")
    return long.select(cols)


def high_risk_groups(
    rates: DataFrame, group: str = "segment", rate: str = "churn_percentage", level: float = 0.95
) -> DataFrame:
    """Flags groups whose rate is strictly above the band around the mean group rate.

    The band is ``mean -/+ z * s / sqrt(n)`` over the (rounded) group rates
    of each segment, with ``n`` the number of groups and ``z`` the exact
    normal quantile.  It is a screening rule, not a per-group test.  The
    window runs over the per-group rows, a handful per segment.
    """
    z = exact_z(level)
    w = Window.partitionBy(group)
    n = F.count(F.lit(1)).over(w)
    # As decimals, so that the mean of equal rates is that rate and flags none of them.
    mean = F.avg(F.col(rate).cast("decimal(20,12)")).over(w).cast("double")
    sd = F.stddev_samp(rate).over(w)
    out = rates.withColumns({"_n": n, "mean_rate": mean, "_sd": sd})
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("_n").cast("double"))
    enough = F.col("_n") >= 2
    out = out.withColumns(
        {
            "lower": F.when(enough, F.col("mean_rate") - half),
            "upper": F.when(enough, F.col("mean_rate") + half),
        }
    )
    return out.withColumn("high_risk", F.coalesce(F.col(rate) > F.col("upper"), F.lit(False))).drop("_n", "_sd")


def period_rate_bands(
    rates: DataFrame, period: str, group: str = "segment", rate: str = "churn_percentage", level: float = 0.95
) -> DataFrame:
    """Per period: number of sub-period groups, mean rate and its band (NULL with one group)."""
    z = exact_z(level)
    agg = rates.where(F.col(period).isNotNull()).groupBy(group, period).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg(rate).alias("mean_rate"),
        F.stddev_samp(rate).alias("_sd"),
    )
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("months").cast("double"))
    enough = F.col("months") >= 2
    return agg.select(
        group,
        period,
        "months",
        "mean_rate",
        F.when(enough, F.col("mean_rate") - half).alias("lower"),
        F.when(enough, F.col("mean_rate") + half).alias("upper"),
    )


def flag_distribution(df: DataFrame, flags: Sequence[str], group: str = "segment") -> DataFrame:
    """No/Yes counts of 0/1 flags and their share of the rows holding 0 or 1.

    NULLs and other values count in neither the cells nor the total.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS INT)" for f in flags)
    long = df.selectExpr(group, f"stack({len(flags)}, {pairs}) AS (flag, value)").where(F.col("value").isin(0, 1))
    counts = long.groupBy(group, "flag", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(group, "flag"))
    return counts.select(
        group,
        "flag",
        F.when(F.col("value") == 0, F.lit("No")).otherwise(F.lit("Yes")).alias("answer"),
        "count",
        percentage(F.col("count"), total).alias("percentage"),
    )


def flag_crosstab(
    df: DataFrame, flags: Sequence[str], shown_binary: Sequence[str], group: str = "segment"
) -> DataFrame:
    """Counts of each combination of ``flags`` (NULL a value) with the share of the group, unrounded.

    Only combinations whose ``shown_binary`` flags are 0 or 1 are returned;
    the others still count in the group total.
    """
    counts = df.groupBy(group, *flags).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy(group))
    out = counts.withColumn("percentage", percentage(F.col("count"), total, places=None))
    for f in shown_binary:
        out = out.where(F.col(f).isin(0, 1))
    return out


def histogram(df: DataFrame, column: str, edges: Sequence[float], bucket_col: str = "bucket") -> DataFrame:
    """Rows per bucket of ``column`` between ``edges``, with each bucket's bounds.

    Bucket ``b`` holds values with ``b`` edges at or below them; the outer
    buckets are open and NULL values form a NULL bucket.
    """
    bounds = bucket_bounds(edges)
    lower = F.element_at(F.array(*[F.lit(lo).cast("double") for _, lo, _ in bounds]), F.col(bucket_col) + 1)
    upper = F.element_at(F.array(*[F.lit(hi).cast("double") for _, _, hi in bounds]), F.col(bucket_col) + 1)
    counts = df.select(bucket_index(column, edges).alias(bucket_col)).groupBy(bucket_col).agg(
        F.count(F.lit(1)).alias("subscribers")
    )
    return counts.select(
        bucket_col, lower.alias("lower_edge"), upper.alias("upper_edge"), "subscribers"
    )
