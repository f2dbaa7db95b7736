"""Profiling statistics and metrics on small hand-made inputs."""

from __future__ import annotations

import pytest

from churnscope.functions.stats import tabled_z
from churnscope.operators import profiling


def test_mean_interval_counts_nulls_in_n(spark):
    df = spark.createDataFrame([("s", v) for v in [1, 2, 3, 4, None]], "segment string, x int")
    row = profiling.mean_interval(df, ["x"], [0.95], tabled_z).collect()[0]
    assert row.n == 5 and row.mean == 2.5
    assert round(row.lower, 6) == 1.368393 and round(row.upper, 6) == 3.631607


def test_mean_interval_needs_two_values(spark):
    df = spark.createDataFrame([("s", 7), ("s", None), ("t", None)], "segment string, x int")
    rows = {r.segment: r for r in profiling.mean_interval(df, ["x"], [0.9], tabled_z).collect()}
    assert rows["s"].mean == 7.0 and rows["s"].lower is None and rows["s"].upper is None
    assert rows["t"].mean is None


def test_flag_distribution_ignores_other_values(spark):
    df = spark.createDataFrame([("s", v) for v in [0, 0, 1, 2, None]], "segment string, f int")
    rows = {r.answer: (r["count"], r.percentage) for r in profiling.flag_distribution(df, ["f"]).collect()}
    assert rows == {"No": (2, 66.67), "Yes": (1, 33.33)}


def test_high_risk_band(spark):
    df = spark.createDataFrame([("s", i, r) for i, r in enumerate([10.0, 10.0, 10.0, 50.0])], "segment string, g int, churn_percentage double")
    rows = profiling.high_risk_groups(df).collect()
    assert [r.high_risk for r in sorted(rows, key=lambda r: r.g)] == [False, False, False, True]
    assert rows[0].mean_rate == 20.0 and round(rows[0].upper, 6) == 39.59964


def test_high_risk_needs_two_groups(spark):
    df = spark.createDataFrame([("s", 1, 90.0)], "segment string, g int, churn_percentage double")
    row = profiling.high_risk_groups(df).collect()[0]
    assert row.upper is None and row.high_risk is False


def test_rate_by_group_counts_null_labels(spark):
    df = spark.createDataFrame([("s", 1, 1), ("s", 1, None), ("s", None, 0)], "segment string, g int, is_churn int")
    rows = {r.g: r for r in profiling.rate_by_group(df, ["segment", "g"]).collect()}
    assert (rows[1].churn_count, rows[1].total_count, rows[1].churn_percentage) == (1, 2, 50.0)
    assert rows[None].total_count == 1


def test_histogram_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [-5.0, 0.0, 3.0, 10.0, None]], "x double")
    rows = {r.bucket: r for r in profiling.histogram(df, "x", [0, 10]).collect()}
    assert (rows[0].lower_edge, rows[0].upper_edge) == (None, 0.0)
    assert (rows[1].lower_edge, rows[1].upper_edge, rows[1].subscribers) == (0.0, 10.0, 2)
    assert (rows[2].lower_edge, rows[2].upper_edge) == (10.0, None)
    assert rows[None].lower_edge is None


def test_crosstab_keeps_other_values_in_total(spark):
    rows = [("s", 0, 1, 0), ("s", 0, 1, 0), ("s", 1, 0, 1), ("s", 0, None, 0)]
    df = spark.createDataFrame(rows, "segment string, is_cancel int, is_auto_renew int, is_churn int")
    got = profiling.flag_crosstab(df, ["is_cancel", "is_auto_renew", "is_churn"], ["is_auto_renew", "is_churn"]).collect()
    assert sorted((r.is_cancel, r["count"], r.percentage) for r in got) == [(0, 2, 50.0), (1, 1, 25.0)]


def test_top_profiles_with_ties_at_the_cut(spark):
    from churnscope.operators.members import profile_counts, top_groups

    profiles = [(1, 0, 0, 7)] * 3 + [(4, 30, 2, 9)] * 2 + [(4, 30, 1, 9)] * 2 + [(None, 30, 1, 9)] * 2 + [(5, 20, 1, 3)]
    members = spark.createDataFrame(profiles, "city int, bd int, gender int, registered_via int")
    top = [tuple(r) for r in top_groups(profile_counts(members), 3).collect()]
    assert top == [(1, 0, 0, 7, 3), (None, 30, 1, 9, 2), (4, 30, 1, 9, 2)]
