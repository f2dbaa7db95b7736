"""Monthly labels, point-in-time features, membership balances and the back-test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from churnscope.operators import value
from churnscope.sources.schemas import MEMBERS, PAYMENTS


def payments_of(spark, rows):
    """(subscriber, payment date, expiry, is_cancel) rows; the other columns are made up."""
    return spark.createDataFrame([(m, 41, 30, 149, 149, 1, paid, expires, cancel) for m, paid, expires, cancel in rows], PAYMENTS)


def test_value_of_hand_made_subscribers(spark):
    # Made-up payments of 149 each; "b" has two different profiles and so no channel.
    rows = [("a", 20161205, None, 0), ("a", 20170203, None, 0), ("c", 20170110, None, 0), ("b", 20170228, None, 0)]
    rows += [("a", 20170301, None, 0), ("a", 20170230, None, 0), ("a", None, None, 0)]
    members = [("a", 1, 20, None, 7, 20150101), ("c", 1, 20, None, 7, 20150101)]
    members += [("b", 1, 20, None, 7, 20150101), ("b", 1, 20, None, 9, 20150101)]
    found = value.lifetime_value(payments_of(spark, rows), spark.createDataFrame(members, MEMBERS)).collect()
    assert {tuple(r) for r in found} == {(7, 0, 2, 298, 149.0), (7, 1, 2, 0, 149.0), (7, 2, 1, 149, 298.0), (None, 0, 1, 149, 149.0)}


def test_discounts_are_compared_with_like_payments(spark):
    # (plan days, method, list price, paid, churned): made-up rows of one month.
    rows = [(30, 41, 149, 99, 1), (30, 41, 149, 99, 0), (30, 41, 149, 149, 1)] + [(30, 41, 149, 149, 0)] * 3
    rows += [(30, 40, 149, 99, 1), (None, 41, 149, 99, 1), (7, 41, None, 99, 1)]
    labels = spark.createDataFrame(
        [(dt.date(2016, 5, 1), *r, 1) for r in rows],
        "month date, payment_plan_days int, payment_method_id int, plan_list_price int, actual_amount_paid int, is_churn int, is_auto_renew int",
    )
    assert {tuple(r) for r in value.discount_effect(labels).collect()} == {(30, 3, 2, 1, 0.5, 2.0), (None, 1, 0, 0, 0.0, None)}
