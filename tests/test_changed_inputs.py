"""Inputs that arrive late, in folders, reordered or replaced."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from churnscope.operators.profiling import high_risk_groups
from churnscope.plans.history_jobs import table_summary_job
from churnscope.plans.model_table import activity_totals, model_tables_job
from churnscope.plans.modeling import selection_fingerprint
from churnscope.sources.tables import MissingColumnsError, load_table
from churnscope.streaming.activity_stream import activity_totals_stream
from churnscope.streaming.payment_state import payment_state_upsert

TABLES = ("members", "payments", "user_logs", "churn_labels")


def copy_tables(spark, source, target, parts=3, keep=lambda df: df):
    for name in TABLES:
        keep(spark.read.parquet(f"{source}/{name}.parquet")).repartition(parts).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def rows(df):
    return sorted(map(str, df.withColumns({c: F.round(c, 3) for c, t in df.dtypes if t == "double"}).collect()))


def test_streams_read_old_and_replaced_files_in_folders(spark, small_dir, scratch_dir):
    copy_tables(spark, small_dir, scratch_dir)
    for name in ("user_logs", "payments"):
        folder = f"{scratch_dir}/{name}.parquet"
        old = next(x for x in sorted(os.listdir(folder)) if x.startswith("part-"))
        os.utime(f"{folder}/{old}", (time.time() - 30 * 86400,) * 2)
    assert rows(activity_totals_stream(spark, scratch_dir)) == rows(activity_totals(spark, scratch_dir))
    payments = spark.read.parquet(f"{scratch_dir}/payments.parquet").count()
    assert payment_state_upsert(spark, scratch_dir).agg(F.sum("payment_rows")).first()[0] == payments
    copy_tables(spark, small_dir, scratch_dir, keep=lambda df: df.where("crc32(msno) % 2 = 0"))
    assert rows(activity_totals_stream(spark, scratch_dir)) == rows(activity_totals(spark, scratch_dir))


def test_csv_and_json_columns_are_found_by_name(spark, scratch_dir):
    labels = spark.createDataFrame([("1", "abc")], "is_churn string, msno string")
    for fmt in ("csv", "json"):
        labels.write.format(fmt).option("header", "true").save(f"{scratch_dir}/churn_labels.{fmt}")
        assert [tuple(r) for r in load_table(spark, scratch_dir, "churn_labels", fmt).collect()] == [("abc", 1)]
        labels.drop("is_churn").write.format(fmt).option("header", "true").save(f"{scratch_dir}/less/churn_labels.{fmt}")
        with pytest.raises(MissingColumnsError):
            load_table(spark, f"{scratch_dir}/less", "churn_labels", fmt)


def test_equal_rates_flag_no_group(spark):
    rates = spark.createDataFrame([("main", 14.29)] * 5 + [("city", 0.35)] * 3, "segment string, churn_percentage double")
    assert high_risk_groups(rates).where("high_risk").count() == 0


def test_summary_shows_the_stored_columns(spark, small_dir, scratch_dir):
    copy_tables(spark, small_dir, scratch_dir, keep=lambda df: df.select(F.lit(1).alias("extra"), *reversed(df.columns)))
    found = table_summary_job(spark, scratch_dir).where("table_name = 'churn_labels'").orderBy("position")
    assert [(r.column_name, r.column_count) for r in found.collect()] == [("extra", 3), ("is_churn", 3), ("msno", 3)]


def test_written_tables_of_two_folders_and_of_none(spark, small_dir, scratch_dir):
    copy_tables(spark, small_dir, scratch_dir, keep=lambda df: df.limit(0))
    first = model_tables_job(spark, small_dir)
    assert model_tables_job(spark, scratch_dir).count() == 0
    assert first.count() > 0
    assert selection_fingerprint(spark, small_dir) != selection_fingerprint(spark, scratch_dir)
