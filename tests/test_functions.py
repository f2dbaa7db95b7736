"""Column helpers: date parsing, codes, rounding, ratios and buckets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnscope.functions import (
    bucket_index,
    encode_category,
    exact_z,
    full_years,
    parse_compact_date,
    percentage,
    range_edges,
    ratio,
    round2,
    segment_of,
    tabled_z,
)


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_compact_date(spark):
    rows = [(20170131,), (20170231,), (0,), (None,), (20160431,), (2015131,), (20150229,), (20160229,)]
    got = _values(spark, rows, "d int", parse_compact_date("d"))
    assert got == [dt.date(2017, 1, 31), None, None, None, None, None, None, dt.date(2016, 2, 29)]


def test_gender_code_is_exact(spark):
    rows = [(None,), ("male",), ("female",), ("Male",), (" male",), ("male ",)]
    assert _values(spark, rows, "g string", encode_category("g")) == [0, 1, 2, None, None, None]


def test_segment_keeps_null_city_in_main_segment(spark):
    assert _values(spark, [(1,), (5,), (None,)], "c int", segment_of("c")) == ["city", "member", "member"]


def test_ratio_and_rounding(spark):
    rows = [(150, 30), (150, 0), (None, 30), (1, 8)]
    assert _values(spark, rows, "a int, b int", ratio("a", "b")) == [5.0, None, None, 0.125]
    assert _values(spark, rows, "a int, b int", round2(ratio("a", "b"))) == [5.0, None, None, 0.13]
    assert _values(spark, [(1.005,), (-1.005,), (2.675,)], "x double", round2("x")) == [1.01, -1.01, 2.68]
    assert _values(spark, [(2, 3), (0, 0)], "a int, b int", percentage("a", "b")) == [66.67, None]


def test_bucket_edges(spark):
    assert range_edges(0, 10, 4) == [0, 4, 8, 12]
    assert range_edges(0, 200000, 20000)[-1] == 200000
    rows = [(-1.0,), (0.0,), (10.0,), (None,), (float("nan"),)]
    assert _values(spark, rows, "x double", bucket_index("x", [0, 10])) == [0, 1, 2, None, None]
    with pytest.raises(ValueError):
        bucket_index("x", [10, 0])


def test_quantiles():
    assert tabled_z(0.95) == 1.96
    assert round(exact_z(0.95), 6) == 1.959964
    assert round(exact_z(0.80), 6) == 1.281552
    with pytest.raises(ValueError):
        tabled_z(0.80)


def test_weekend_flag(spark):
    from churnscope.plans.features import weekend_flag

    rows = [(dt.date(2017, 1, 6),), (dt.date(2017, 1, 7),), (dt.date(2017, 1, 8),), (None,)]
    assert _values(spark, rows, "transaction_date date", weekend_flag()) == [0, 1, 1, 0]


def test_payment_flags(spark):
    from churnscope.plans.features import refund_flag, renewal_gap_flag

    paid = dt.date(2017, 2, 1)
    rows = [(paid, dt.date(2017, 1, 31)), (paid, dt.date(2017, 2, 1)), (paid, None)]
    schema = "transaction_date date, membership_expire_date date"
    assert _values(spark, rows, schema, refund_flag()) == [1, 0, 0]
    gap = [(dt.date(2017, 2, 1), dt.date(2017, 1, 1)), (dt.date(2017, 2, 2), dt.date(2017, 1, 1)), (None, None)]
    assert _values(spark, gap, "transaction_date date, exp_last date", renewal_gap_flag()) == [0, 1, 0]


def test_column_helpers_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(20170131, "male", 1)], "d int, g string, c int")
    plan = df.select(parse_compact_date("d"), encode_category("g"), segment_of("c"), F.lit(1))._jdf
    text = plan.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text


def test_buckets_are_monotonic_and_match_a_count_of_edges(spark):
    import random

    rnd = random.Random(5)
    edges = sorted({round(rnd.uniform(-50, 50), 1) for _ in range(7)})
    values = [round(rnd.uniform(-80, 80), 1) for _ in range(300)] + edges
    got = _values(spark, [(v,) for v in values], "x double", bucket_index("x", edges))
    want = [sum(1 for e in edges if e <= v) for v in values]
    assert got == want
    pairs = sorted(zip(values, got))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_full_years_between_dates(spark):
    cases = [
        ("2015-03-10", "2017-03-09", 1),
        ("2015-03-10", "2017-03-10", 2),
        ("2016-02-29", "2017-02-28", 0),
        ("2017-02-10", "2017-02-01", -1),
        (None, "2017-02-01", None),
    ]
    dates = spark.createDataFrame(cases, "start string, end string, years int")
    got = dates.select("years", full_years(F.col("start").cast("date"), F.col("end").cast("date")).alias("got")).collect()
    assert [r.got for r in got] == [r.years for r in got]
