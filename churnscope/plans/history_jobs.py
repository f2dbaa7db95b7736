"""Jobs over members and payment histories: ranks, snapshots, quality checks.

Each job takes a session and the folder holding the raw tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from churnscope.operators import history as hist
from churnscope.operators import members as mem
from churnscope.operators import quality
from churnscope.operators.columns import ensure_row_key
from churnscope.plans.model_table import prepare_from
from churnscope.sources.schemas import PAYMENTS, TABLE_SCHEMAS
from churnscope.sources.sinks import output_path, write_and_read
from churnscope.sources.tables import load_table, load_tables, table_path, table_summary


ROW_KEY = "row_key"


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def payment_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its recency rank (ties share a rank and leave a gap)."""
    return hist.payment_recency_rank(_payments(spark, data_dir))


def payment_row_keys(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the payments with a key for every row, exact repeats included, and return the written table.

    Payments have no id of their own.  The written keys stay with their rows
    on every later read; a table that already has the key column keeps it.
    """
    stored = spark.read.parquet(table_path(data_dir, "payments")).columns
    fields = [StructField(ROW_KEY, LongType())] if ROW_KEY in stored else []
    payments = load_table(spark, data_dir, "payments", schema=StructType([*fields, *PAYMENTS.fields]))
    keyed = ensure_row_key(payments, ROW_KEY, checkpoint=False).select(ROW_KEY, *PAYMENTS.names)
    return write_and_read(keyed, out or output_path(spark, "payment_row_keys", data_dir))


def latest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rank-1 payments of every subscriber."""
    return hist.latest_payments(_payments(spark, data_dir))


def previous_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rank-2 payments; subscribers with a tied latest date have none."""
    return hist.previous_payments(_payments(spark, data_dir))


def city_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled members in city 1, all labelled members, and city 1's share in percent."""
    return mem.city_segment_share(prepare_from(spark, data_dir).clean_members)


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each (city, age, gender code, channel) profile among labelled members."""
    return mem.profile_counts(prepare_from(spark, data_dir).clean_members)


def top_profiles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent demographic profiles among labelled members."""
    return mem.top_groups(mem.profile_counts(prepare_from(spark, data_dir).clean_members), k)


def main_segment_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled members outside city 1 (NULL cities included): the main modelling segment."""
    clean = prepare_from(spark, data_dir).clean_members.select(mem.CLEAN_MEMBER_COLUMNS)
    return mem.main_segment_members(clean)


def ambiguous_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ambiguous (segment, subscriber) pairs with their row counts and reasons."""
    prep = prepare_from(spark, data_dir)
    return quality.ambiguous_subscribers(prep.snapshot, prep.clean_members, _payments(spark, data_dir))


def ambiguous_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All snapshot rows of ambiguous subscribers, each as often as it occurs."""
    return quality.ambiguous_snapshot_rows(prepare_from(spark, data_dir).snapshot)


def entity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ambiguous subscriber and snapshot column: missing and disagreeing values."""
    return quality.entity_conflicts(quality.ambiguous_snapshot_rows(prepare_from(spark, data_dir).snapshot))


def duplicate_date_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot groups sharing segment, subscriber, payment date and expiry, with their sizes."""
    return quality.duplicate_date_groups(prepare_from(spark, data_dir).snapshot)


def duplicate_payment_day_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot groups sharing segment, subscriber and payment date, with their sizes."""
    return quality.duplicate_payment_day_groups(prepare_from(spark, data_dir).snapshot)


def table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types of the four raw tables, as they are stored."""
    return table_summary(spark, {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLE_SCHEMAS})


def date_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, valid and impossible values of every yyyyMMdd column."""
    tables = load_tables(spark, data_dir, ["members", "payments", "user_logs"])
    return quality.date_validity_report(tables)


