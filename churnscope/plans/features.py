"""Derived features of the model table, and the 33-column feature table.

All features are Column expressions evaluated in one projection, inside
whole-stage generated code; building the feature table adds no shuffle to
the model-table plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.numeric import flag, ratio, round2
from churnscope.operators.activity import WINDOW_DAYS
from churnscope.plans.model_table import model_tables
from churnscope.sources.sinks import output_path, write_and_read, written_once
from churnscope.sources.tables import files_version

# A renewal more than this many days after the previous expiry is late.
RENEWAL_GAP_DAYS = 31
PLAY_COUNTERS = ["sum_num_25", "sum_num_50", "sum_num_75", "sum_num_985", "sum_num_100"]


def refund_flag() -> Column:
    """1 when the membership expires before the payment date."""
    return flag(F.col("membership_expire_date") < F.col("transaction_date"))


def renewal_gap_flag(gap_days: int = RENEWAL_GAP_DAYS) -> Column:
    """1 when the payment comes more than ``gap_days`` after the previous expiry."""
    return flag(F.datediff(F.col("transaction_date"), F.col("exp_last")) > F.lit(gap_days))


def discount_flag() -> Column:
    """1 when the list price exceeds the amount paid."""
    return flag(F.col("plan_list_price") > F.col("actual_amount_paid"))


def weekend_flag(c: str = "transaction_date") -> Column:
    """1 for a Saturday or Sunday (Spark's day-of-week 7 and 1), else 0."""
    return flag(F.dayofweek(c).isin(1, 7))


def payment_feature_columns() -> dict[str, Column]:
    return {
        "refund": refund_flag(),
        "suspicious": renewal_gap_flag(),
        "discount": discount_flag(),
        "daily_price_plan": ratio("plan_list_price", "payment_plan_days"),
        "daily_price_act": ratio("actual_amount_paid", "payment_plan_days"),
        "day_of_the_week": weekend_flag(),
        "registration_year": F.year("registration_init_time"),
    }


def total_plays() -> Column:
    """Sum of the five play-length counters; NULL if any is NULL."""
    expr = F.col(PLAY_COUNTERS[0])
    for c in PLAY_COUNTERS[1:]:
        expr = expr + F.col(c)
    return expr


def usage_ratio_columns() -> dict[str, Column]:
    """Listening per play and per active day, unrounded."""
    total = total_plays()
    return {
        "percent_100": ratio("sum_num_100", total),
        "percent_unique": ratio("sum_num_unq", total),
        "seconds_per_song": ratio("total_secs", total),
        "spend_time_perday": ratio("total_secs", "activity_count"),
        "spend_unique_perday": ratio("sum_num_unq", "activity_count"),
        "spend_num_100_perday": ratio("sum_num_100", "activity_count"),
    }


def usage_feature_columns(window_days: int = WINDOW_DAYS) -> dict[str, Column]:
    return {
        "inactivity": (F.lit(window_days) - F.col("activity_count")).cast("int"),
        "total": total_plays(),
        **{name: round2(value) for name, value in usage_ratio_columns().items()},
    }


PAYMENT_FEATURES = ["refund", "suspicious", "discount", "daily_price_plan", "daily_price_act", "day_of_the_week", "registration_year"]
USAGE_FEATURES = [
    "inactivity",
    "total",
    "percent_100",
    "percent_unique",
    "seconds_per_song",
    "spend_time_perday",
    "spend_unique_perday",
    "spend_num_100_perday",
]

FEATURE_TABLE_COLUMNS = [
    "segment",
    "msno",
    "city",
    "bd",
    "gender",
    "registered_via",
    "payment_method_id",
    "payment_plan_days",
    "plan_list_price",
    "actual_amount_paid",
    "is_churn",
    "total_secs",
    "activity_count",
    "sum_num_25",
    "sum_num_50",
    "sum_num_75",
    "sum_num_985",
    "sum_num_100",
    "sum_num_unq",
    "refund",
    "suspicious",
    "discount",
    "inactivity",
    "day_of_the_week",
    "registration_year",
    "total",
    "daily_price_plan",
    "daily_price_act",
    "percent_100",
    "percent_unique",
    "seconds_per_song",
    "spend_time_perday",
    "spend_unique_perday",
    "spend_num_100_perday",
]
# Version of these columns' rules; stored feature tables of another version are not reused.
FEATURE_LAYOUT = "v1"
# Columns that are never model inputs.
NON_INPUTS = ("segment", "msno", "is_churn")
MODEL_INPUTS = [c for c in FEATURE_TABLE_COLUMNS if c not in NON_INPUTS]


def payment_features_of(model: DataFrame) -> DataFrame:
    cols = payment_feature_columns()
    return model.select("segment", "msno", *[cols[n].alias(n) for n in PAYMENT_FEATURES])


def usage_features_of(model: DataFrame) -> DataFrame:
    cols = usage_feature_columns()
    return model.select(
        "segment", "msno", *[cols[n].alias(n) for n in USAGE_FEATURES], round2("total_secs").alias("total_secs")
    )


def feature_table_of(model: DataFrame) -> DataFrame:
    """The feature table: ratios use the unrounded seconds, then seconds are rounded."""
    cols = {**payment_feature_columns(), **usage_feature_columns()}
    cols["total_secs"] = round2("total_secs")
    cols["activity_count"] = F.col("activity_count").cast("int")
    return model.select([(cols[c] if c in cols else F.col(c)).alias(c) for c in FEATURE_TABLE_COLUMNS])


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and registration features per model-table row."""
    return payment_features_of(model_tables(spark, data_dir))


def usage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage features per model-table row: inactive days, total plays, per-play and per-day ratios."""
    return usage_features_of(model_tables(spark, data_dir))


def feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of both segments, planned lazily from the raw tables."""
    return feature_table_of(model_tables(spark, data_dir))


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, built once per state of the raw tables and then read from the shared folder.

    Model tuning, reports and scoring all start from it, so none of them runs
    the preparation again.  It is stored under a fingerprint of the input
    files, never overwritten, and a changed input gets a new one.
    """
    path = output_path(spark, f"model_features/{FEATURE_LAYOUT}-{files_version(spark, data_dir)}")
    return written_once(feature_tables(spark, data_dir), path)


def feature_tables_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the feature table per segment (overwriting) and return what was written."""
    path = out or output_path(spark, "feature_tables", data_dir)
    return write_and_read(feature_tables(spark, data_dir), path, ["segment"]).select(FEATURE_TABLE_COLUMNS)
