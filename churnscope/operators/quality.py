"""Data-quality checks: ambiguous histories, duplicate groups, conflicts, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions.dates import parse_compact_date
from churnscope.operators.history import SNAPSHOT_COLUMNS, ambiguous_rows, recent_payments
from churnscope.sources.schemas import KEY


def duplicate_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` seen more than once (NULL matches NULL), with ``row_count``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def duplicate_date_groups(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows sharing segment, subscriber, payment date and expiry."""
    return duplicate_groups(snapshot, ["segment", KEY, "transaction_date", "membership_expire_date"])


def duplicate_payment_day_groups(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows sharing segment, subscriber and payment date, whatever the expiry."""
    return duplicate_groups(snapshot, ["segment", KEY, "transaction_date"])


def ambiguous_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """All snapshot rows of ambiguous subscribers, each as often as it occurs."""
    return ambiguous_rows(snapshot).select(SNAPSHOT_COLUMNS)


def ambiguous_pairs(snapshot: DataFrame) -> DataFrame:
    """(segment, subscriber) pairs with more than one snapshot row, and how many."""
    return (
        snapshot.groupBy("segment", KEY)
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
        .where(F.col("snapshot_rows") > 1)
    )


def ambiguous_subscribers(
    snapshot: DataFrame, clean_members: DataFrame, payments: DataFrame, key: str = KEY
) -> DataFrame:
    """Ambiguous (segment, subscriber) pairs with their three reason flags.

    The ties come from the snapshot's own one-row-per-subscriber summary;
    every join here is on the subscriber key.
    """
    ties = recent_payments(payments, key).select(key, "latest_tied", "previous_tied")
    repeats = clean_members.groupBy("segment", key).agg(F.count(F.lit(1)).alias("_members"))
    out = ambiguous_pairs(snapshot).join(ties, key, "left").join(repeats, ["segment", key], "left")
    return out.select(
        "segment",
        key,
        "snapshot_rows",
        F.coalesce("latest_tied", F.lit(False)).alias("latest_tie"),
        F.coalesce("previous_tied", F.lit(False)).alias("previous_tie"),
        (F.coalesce(F.col("_members"), F.lit(0)) > 1).alias("member_repeat"),
    )


CONFLICT_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("segment", KEY)]


def entity_conflicts(rows: DataFrame, columns: list[str] = CONFLICT_COLUMNS, key: str = KEY) -> DataFrame:
    """Per subscriber and column: NULL count, distinct non-NULL count and flags.

    All columns are measured in one grouped aggregate (one shuffle), then
    turned into long form with ``stack``.  Feed it only the rows to inspect
    (the ambiguous ones): exact distinct counts over many columns expand
    rows inside the aggregate.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__distinct"))
    wide = rows.groupBy("segment", key).agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__nulls`, `{c}__distinct`" for c in columns)
    long = wide.selectExpr(
        "segment", key, f"stack({len(columns)}, {pairs}) as (column_name, null_count, distinct_count)"
    )
    return long.select(
        "segment",
        key,
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.col("distinct_count").cast("bigint").alias("distinct_count"),
        (F.col("null_count") > 0).alias("has_missing"),
        ((F.col("distinct_count") > 1) | ((F.col("distinct_count") == 1) & (F.col("null_count") > 0))).alias(
            "has_conflict"
        ),
    )


def date_validity(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Missing, valid and impossible ``yyyyMMdd`` values of one column, with the valid range."""
    parsed = parse_compact_date(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).isNull()).alias("null_values"),
        F.count(parsed).alias("valid_dates"),
        F.min(parsed).alias("min_date"),
        F.max(parsed).alias("max_date"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "total_rows",
        "null_values",
        "valid_dates",
        (F.col("total_rows") - F.col("null_values") - F.col("valid_dates")).alias("impossible_values"),
        "min_date",
        "max_date",
    )


# The yyyyMMdd columns of the raw tables, as (table, column).
DATE_COLUMNS = [
    ("members", "registration_init_time"),
    ("payments", "transaction_date"),
    ("payments", "membership_expire_date"),
    ("user_logs", "date"),
]


def date_validity_report(tables: dict[str, DataFrame], columns=DATE_COLUMNS) -> DataFrame:
    """``date_validity`` of every date column; payments' two columns share one scan per table."""
    out = None
    for table, column in columns:
        part = date_validity(tables[table].select(column), table, column)
        out = part if out is None else out.unionByName(part)
    return out
