"""Row keys and number formats."""

from __future__ import annotations

import pytest

from churnscope.operators import columns as C
from churnscope.plans import history_jobs


@pytest.fixture()
def df(spark):
    rows = [("a", 1, "10", None), ("b", None, "9", 2.5), ("c", 3, "x", 1.0), ("d", 3, None, None)]
    return spark.createDataFrame(rows, "k string, n int, s string, v double")


def test_format_count(spark):
    out = spark.createDataFrame([(1234567,)], "n long").select(C.format_count("n")).first()[0]
    assert out == "1,234,567"


def test_ensure_row_key_is_stable(spark, df):
    keyed = C.ensure_row_key(df.drop("k"), "k")
    first = sorted((r.k, r.s or "") for r in keyed.collect())
    assert first == sorted((r.k, r.s or "") for r in keyed.collect())
    assert keyed.select("k").distinct().count() == 4
    assert C.ensure_row_key(df, "k") is df


def test_written_payment_keys_last_and_are_kept(spark, odd_dir, scratch_dir):
    keyed = history_jobs.payment_row_keys(spark, odd_dir, f"{scratch_dir}/payments.parquet")
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet")
    rows = {r.row_key: tuple(r)[1:] for r in keyed.collect()}
    assert None not in rows and len(rows) == payments.count()
    assert keyed.drop("row_key").exceptAll(payments).count() == 0
    assert {r.row_key: tuple(r)[1:] for r in keyed.repartition(7, "is_cancel").collect()} == rows
    again = history_jobs.payment_row_keys(spark, scratch_dir, f"{scratch_dir}/again")
    assert {r.row_key: tuple(r)[1:] for r in again.collect()} == rows
