"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from churnscope.plans import model_table, reports
from churnscope.sources.tables import load_table
from churnscope.operators.activity import activity_totals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _without_broadcast_or_aqe(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    return old


def _restore(spark, old):
    for k, v in old.items():
        spark.conf.set(k, v)


def test_model_table_shuffles_each_raw_table_once(spark, small_dir):
    """As at scale (no broadcast), every join, de-duplication and count reuses the key partitioning."""
    old = _without_broadcast_or_aqe(spark)
    try:
        plan = _plan(model_table.model_tables(spark, small_dir))
    finally:
        _restore(spark, old)
    assert plan.count("Exchange hashpartitioning") == 4
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_usage_window_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(activity_totals(load_table(spark, small_dir, "user_logs")))
    assert "GreaterThanOrEqual(date,20170101)" in plan and "LessThanOrEqual(date,20170131)" in plan


def test_reports_stay_in_generated_code(spark, small_dir):
    for job in (reports.churn_rate_by_group, reports.mean_interval_any_level, reports.flag_distribution):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
