"""Subscriber profiles: cleaning, segmenting and profile frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.codes import encode_category, segment_of
from churnscope.functions.dates import parse_compact_date
from churnscope.functions.numeric import percentage
from churnscope.sources.schemas import KEY

CLEAN_MEMBER_COLUMNS = ["segment", "msno", "city", "bd", "gender", "registered_via", "registration_init_time"]
PROFILE_COLUMNS = ["city", "bd", "gender", "registered_via"]


def labelled_members(members: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct member rows of labelled subscribers, carrying ``is_churn``.

    Labels hold one row per subscriber, so the inner join keeps each member
    row once and brings the label along; that saves a second join when the
    label is attached later.  Both sides are hash-partitioned on the key, and
    the de-duplication that follows reuses that partitioning.
    """
    return members.join(labels.select(key, "is_churn"), key, "inner").dropDuplicates()


def unlabelled_members(members: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct member rows of subscribers without a label row, with ``is_churn`` NULL."""
    new = members.join(labels.select(key), key, "left_anti").dropDuplicates()
    return new.withColumn("is_churn", F.lit(None).cast("int"))


def typed_members(df: DataFrame) -> DataFrame:
    """Segment, gender code and parsed registration date, in one projection."""
    extra = [c for c in df.columns if c not in CLEAN_MEMBER_COLUMNS and c != "segment"]
    return df.select(
        segment_of("city").alias("segment"),
        "msno",
        "city",
        "bd",
        encode_category("gender").alias("gender"),
        "registered_via",
        parse_compact_date("registration_init_time").alias("registration_init_time"),
        *extra,
    )


def clean_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled subscribers' distinct profiles, typed and segmented."""
    return typed_members(labelled_members(members, labels)).select(CLEAN_MEMBER_COLUMNS)


def main_segment_members(clean: DataFrame, segment_city: int = 1) -> DataFrame:
    """Distinct members outside the singled-out city, NULL cities included (a set difference)."""
    return clean.where(~F.col("city").eqNullSafe(F.lit(segment_city))).distinct()


def city_segment_share(clean: DataFrame, city: int = 1) -> DataFrame:
    """Rows in the city, all rows, and the city's share in percent (half up, 2 places)."""
    return clean.agg(
        F.count_if(F.col("city") == F.lit(city)).alias("city1_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).withColumn("city1_percent", percentage("city1_rows", "total_rows"))


def group_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each combination of ``columns``; NULL is a value of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("count"))


def profile_counts(clean: DataFrame) -> DataFrame:
    return group_counts(clean, PROFILE_COLUMNS)


def top_groups(counts: DataFrame, k: int = 10, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent groups; a top-k report, planned as TakeOrderedAndProject.

    Ties at the cut are broken by the group columns, so the result is
    repeatable.
    """
    keys = [c for c in counts.columns if c != count_col]
    return counts.orderBy(F.desc(count_col), *[F.asc_nulls_first(c) for c in keys]).limit(k)
