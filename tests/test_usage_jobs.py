"""Cleaning of usage logs and drift of the usage ratios."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators.activity import activity_totals, listening_rhythm
from churnscope.operators.log_cleaning import clean_logs, rejected_logs
from churnscope.operators.ordering import rank_from_highest
from churnscope.plans import usage_jobs
from churnscope.sources.schemas import USER_LOGS
from tests.compare import check_against_sql
from tests.conftest import data_root

CASES = {
    "clean_user_logs": (usage_jobs.clean_user_logs, usage_jobs.CLEAN_USER_LOGS_SQL),
    "listening_rhythm_features": (usage_jobs.listening_rhythm_features, usage_jobs.LISTENING_RHYTHM_SQL),
    "usage_drift_report": (usage_jobs.usage_drift_report, usage_jobs.USAGE_DRIFT_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_rows_are_kept_or_set_aside(spark, medium_dir, scratch_dir):
    clean = usage_jobs.clean_user_logs(spark, medium_dir, f"{scratch_dir}/clean", f"{scratch_dir}/set-aside")
    aside = spark.read.parquet(f"{scratch_dir}/set-aside")
    logs = spark.read.parquet(f"{medium_dir}/user_logs.parquet")
    accepted = logs.exceptAll(aside.drop("reasons"))
    assert accepted.count() + aside.count() == logs.count()
    assert accepted.distinct().count() == clean.agg(F.sum("log_rows")).first()[0]
    assert aside.where("size(reasons) = 0").count() == 0


def test_reasons_and_sums_of_hand_made_rows(spark):
    me = "a" * 44
    day = lambda msno=me, date=20170105, n=1, secs=10.0: (msno, date, n, n, n, n, n, n, secs)
    rows = [day(), day(), day(n=2, secs=None), day(n=None), day(me + " "), day(date=20170229), day(date=None), day(n=-1, date=0)]
    rows += [day(secs=-1.0), day(secs=float("nan")), day(secs=float("inf"))]
    logs = spark.createDataFrame(rows, USER_LOGS)
    (clean,) = clean_logs(logs).collect()
    assert (clean.log_rows, clean.num_25, clean.total_secs) == (3, 3, 20.0)
    reasons = [r.reasons for r in rejected_logs(logs).collect()]
    assert reasons == [["subscriber id"], ["date"], ["date"], ["date", "negative counter"]] + [["seconds"]] * 3
    again = clean_logs(clean_logs(logs).drop("log_rows").withColumn("date", F.date_format("date", "yyyyMMdd").cast("int")))
    assert again.collect() == [type(clean)(*clean[:2], 1, *clean[3:])]


def test_equal_months_do_not_drift(spark, medium_dir):
    totals = activity_totals(spark.read.parquet(f"{medium_dir}/user_logs.parquet"))
    found = usage_jobs.usage_drift(totals, totals).collect()
    assert len(found) == 6 and all(r.drift == 0 for r in found)
    found = usage_jobs.usage_drift(totals, totals.limit(0)).collect()
    assert len(found) == 6 and all(r.drift is None and r.current_rows == 0 for r in found)


def test_ranks_equal_a_plain_window(spark):
    rows = spark.range(3000).selectExpr("CAST(id % 3 AS STRING) AS segment", "CAST(id * id % 701 AS DOUBLE) AS score", "id")
    ranked = rank_from_highest(rows, ["segment"], "score", "place")
    expected = rows.selectExpr("*", "rank() OVER (PARTITION BY segment ORDER BY score DESC) AS place")
    assert sorted(map(tuple, ranked.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_rhythm_of_one_day(spark):
    logs = spark.createDataFrame([("a", dt.date(2017, 1, 31), 248.0), ("b", dt.date(2017, 2, 1), 9.0)], "msno string, date date, total_secs double")
    assert [tuple(r) for r in listening_rhythm(logs).collect()] == [("a", 1, 0, 30, 0.0, 1.5)]
