"""Payment-history edge cases: ties at ranks 1 and 2, undated payments, no payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnscope.operators import history as hist
from churnscope.operators import members as mem
from churnscope.sources.schemas import CHURN_LABELS, MEMBERS, PAYMENTS

# Invented subscribers, each named after the history shape it exercises.
HISTORIES = {
    "normal": [(20170101, 20170131), (20170201, 20170303)],
    "single": [(20170201, 20170303)],
    "no_payment": [],
    "tie_same": [(20170101, 20170131), (20170201, 20170303), (20170201, 20170303)],
    "tie_prev": [(20170101, 20170131), (20170101, 20170215), (20170201, 20170303)],
    "tie_expiry": [(20170201, 20170303), (20170201, 20170402)],
    "tie_old": [(20161201, 20161231), (20161201, 20161231), (20170101, 20170131), (20170201, 20170303)],
    "null_date": [(None, 20170131), (20170201, 20170303)],
    "all_undated": [(None, 20170131), (None, 20170215)],
}
# (snapshot rows, exp_last values, survives)
EXPECTED = {
    "normal": (1, [dt.date(2017, 1, 31)], True),
    "single": (1, [None], True),
    "no_payment": (1, [None], True),
    "tie_same": (2, [None, None], False),
    "tie_prev": (2, [dt.date(2017, 1, 31), dt.date(2017, 2, 15)], False),
    "tie_expiry": (2, [None, None], False),
    "tie_old": (1, [dt.date(2017, 1, 31)], True),
    "null_date": (1, [dt.date(2017, 1, 31)], True),
    "all_undated": (2, [None, None], False),
}


def _tables(spark):
    members = spark.createDataFrame([(k, 5, 30, "male", 7, 20150101) for k in HISTORIES], MEMBERS)
    labels = spark.createDataFrame([(k, 0) for k in HISTORIES], CHURN_LABELS)
    pays = [(k, 41, 30, 149, 149, 1, d, e, 0) for k, rows in HISTORIES.items() for d, e in rows]
    payments = spark.createDataFrame(pays, PAYMENTS)
    return members, labels, payments


def test_snapshot_rows_and_previous_expiry(spark):
    members, labels, payments = _tables(spark)
    clean = mem.typed_members(mem.labelled_members(members, labels))
    snap = hist.subscriber_snapshot(clean, payments).collect()
    for key, (rows, exp_last, _) in EXPECTED.items():
        mine = [r for r in snap if r.msno == key]
        assert len(mine) == rows, key
        assert sorted(mine_exp for mine_exp in [r.exp_last for r in mine] if mine_exp) == sorted(
            e for e in exp_last if e
        ), key


def test_clean_snapshot_keeps_only_unambiguous(spark):
    members, labels, payments = _tables(spark)
    clean = mem.typed_members(mem.labelled_members(members, labels))
    kept = {r.msno for r in hist.clean_snapshot(clean, payments).collect()}
    assert kept == {k for k, (_, _, survives) in EXPECTED.items() if survives}


def test_recency_rank_ties_share_and_gap(spark):
    _, _, payments = _tables(spark)
    ranks = {}
    for r in hist.payment_recency_rank(payments).collect():
        ranks.setdefault(r.msno, []).append(r.recency_rank)
    assert sorted(ranks["tie_same"]) == [1, 1, 3]
    assert sorted(ranks["tie_old"]) == [1, 2, 3, 3]
    assert sorted(ranks["null_date"]) == [1, 2]
    assert sorted(ranks["all_undated"]) == [1, 1]
    assert sum(len(v) for v in ranks.values()) == sum(len(v) for v in HISTORIES.values())


def test_latest_and_previous_payments(spark):
    _, _, payments = _tables(spark)
    latest = [r.msno for r in hist.latest_payments(payments).collect()]
    previous = {r.msno for r in hist.previous_payments(payments).collect()}
    assert sorted(latest).count("tie_same") == 2
    assert "tie_same" not in previous and "tie_expiry" not in previous
    assert {"normal", "tie_prev", "tie_old", "null_date"} <= previous


def test_cutoff_changes_which_history_is_ambiguous(spark):
    members, labels, payments = _tables(spark)
    clean = mem.typed_members(mem.labelled_members(members, labels))
    cut = hist.cutoff_payments(payments, 20170131)
    kept = {r.msno for r in hist.clean_snapshot(clean, cut).collect()}
    # Before February, tie_same's latest date is 20170101 and tie_expiry has no payments at all.
    assert {"tie_same", "tie_expiry", "no_payment"} <= kept
    assert "tie_prev" not in kept


def test_duplicate_members_are_counted_once(spark):
    members, labels, _ = _tables(spark)
    doubled = members.unionByName(members)
    assert mem.clean_members(doubled, labels).count() == len(HISTORIES)


def test_ambiguity_reasons(spark):
    from churnscope.operators import quality

    members, labels, payments = _tables(spark)
    # A second, different profile row for one subscriber makes its member rows repeat.
    extra = spark.createDataFrame([("normal", 5, 31, "male", 7, 20150101)], members.schema)
    members = members.unionByName(extra)
    clean = mem.typed_members(mem.labelled_members(members, labels))
    snap = hist.subscriber_snapshot(clean, payments)
    got = {r.msno: r for r in quality.ambiguous_subscribers(snap, clean, payments).collect()}
    assert set(got) == {"tie_same", "tie_prev", "tie_expiry", "all_undated", "normal"}
    assert got["tie_same"].latest_tie and not got["tie_same"].previous_tie
    assert got["tie_prev"].previous_tie and not got["tie_prev"].latest_tie
    assert got["tie_expiry"].latest_tie and got["all_undated"].latest_tie
    assert got["normal"].member_repeat and got["normal"].snapshot_rows == 2
    assert not any(got[k].member_repeat for k in got if k != "normal")


def test_account_with_very_many_tied_payments(spark):
    # Made-up accounts: 100,000 payments share the latest date of one and the second-latest date of the other.
    members, labels, payments = _tables(spark)
    ties = spark.range(100_000).selectExpr(
        "explode(array('single', 'normal')) AS msno", "41 AS payment_method_id", "30 AS payment_plan_days",
        "149 AS plan_list_price", "cast(id AS int) AS actual_amount_paid", "1 AS is_auto_renew",
        "if(msno = 'single', 20170201, 20170101) AS transaction_date", "20170303 AS membership_expire_date", "0 AS is_cancel",
    )
    payments = payments.unionByName(ties)
    clean = mem.typed_members(mem.labelled_members(members, labels))
    snap = hist.subscriber_snapshot(clean, payments).where("msno IN ('single', 'normal')")
    found = {r.msno: r for r in snap.groupBy("msno").agg(
        F.count("*").alias("n"), F.count("exp_last").alias("previous"), F.count_distinct("actual_amount_paid").alias("amounts")
    ).collect()}
    assert (found["single"].n, found["single"].previous, found["single"].amounts) == (100_001, 0, 100_000)
    assert (found["normal"].n, found["normal"].previous, found["normal"].amounts) == (100_001, 100_001, 1)
    recent = {r.msno: r for r in hist.recent_payments(payments).collect()}
    assert recent["single"].latest_tied and recent["normal"].previous_tied
    assert hist.clean_snapshot(clean, payments).where("msno IN ('single', 'normal')").count() == 0


def test_tied_payments_are_dropped_before_the_shuffle(spark):
    """Each task passes on three payments of a subscriber, so no window sees a whole tied date."""
    _, _, payments = _tables(spark)
    plan = hist.recent_payments(payments)._jdf.queryExecution().executedPlan().toString()
    window, final, exchange, partial = (plan.index(x) for x in ("Window [", "3, Final", "Exchange", "3, Partial"))
    assert window < final < exchange < partial
