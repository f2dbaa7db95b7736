"""What subscribers bring in over time, and what discounts do to their loyalty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.dates import parse_compact_date
from churnscope.operators.timeline import DATA_END, DATA_START, month_number, single_profiles
from churnscope.sources.schemas import KEY


def lifetime_value(
    payments: DataFrame,
    members: DataFrame,
    group: str = "registered_via",
    start: dt.date = DATA_START,
    end: dt.date = DATA_END,
    key: str = KEY,
) -> DataFrame:
    """Revenue per subscriber of each group, month by month after their first payment.

    A subscriber counts in every month up to the one of ``end``, paying or
    not, and belongs to the NULL group without a single distinct member row.
    Payments combine to one row per subscriber and month before the shuffle;
    what follows the join is a small table of months.
    """
    day = parse_compact_date("transaction_date")
    monthly = (
        payments.where(day.between(F.lit(start), F.lit(end)))
        .groupBy(key, month_number(day).alias("month_number"))
        .agg(F.coalesce(F.sum("actual_amount_paid"), F.lit(0)).alias("paid"))
        .withColumn("first_month", F.min("month_number").over(Window.partitionBy(key)))
    )
    cells = (
        monthly.join(single_profiles(members, [group], key), key, "left")
        .groupBy(group, "first_month", (F.col("month_number") - F.col("first_month")).alias("months_since"))
        .agg(F.sum("paid").alias("revenue"), F.count(F.lit(1)).alias("payers"))
    )
    # Everybody pays in month 0, so its payers are all who started then; they count in each month that follows.
    seen = F.sequence(F.lit(0), month_number(F.lit(end)) - F.col("first_month"))
    started = cells.where("months_since = 0").select(
        group, F.explode(seen).alias("months_since"), F.col("payers").alias("subscribers"), F.lit(0).cast("long").alias("revenue")
    )
    earned = cells.select(group, "months_since", F.lit(0).cast("long").alias("subscribers"), "revenue")
    months = started.unionByName(earned).groupBy(group, "months_since").agg(
        F.sum("subscribers").alias("subscribers"), F.sum("revenue").alias("revenue")
    )
    so_far = Window.partitionBy(group).orderBy("months_since")
    return months.withColumn("lifetime_value", F.sum(F.col("revenue") / F.col("subscribers")).over(so_far))


COMPARED_ON = ["month", "payment_plan_days", "payment_method_id", "is_auto_renew"]


def discount_effect(labels: DataFrame) -> DataFrame:
    """Churn after discounted payments against that of comparable full-price payers, per plan length.

    ``labels`` are monthly labels with the columns of the latest payment.  Rows
    that agree in ``COMPARED_ON`` (NULL equals NULL) are comparable.  They are
    only counted, so no discounted row is ever paired with the others.
    """
    discounted = F.coalesce(F.col("plan_list_price") > F.col("actual_amount_paid"), F.lit(False))
    churned = F.col("is_churn") == 1
    alike = labels.groupBy(*COMPARED_ON).agg(
        F.count_if(discounted).alias("discounted"),
        F.count_if(discounted & churned).alias("discounted_churners"),
        F.count_if(~discounted).alias("others"),
        F.count_if(~discounted & churned).alias("other_churners"),
    )
    compared = lambda value: F.coalesce(F.sum(F.when(F.col("others") > 0, value)), F.lit(0))
    plans = alike.where("discounted > 0").groupBy("payment_plan_days").agg(
        F.sum("discounted").alias("discounted_rows"),
        compared(F.col("discounted")).alias("compared_rows"),
        compared(F.col("discounted_churners")).alias("churners"),
        compared(F.col("discounted") * F.col("other_churners") / F.col("others")).cast("double").alias("expected_churners"),
    )
    ratio = F.when(F.col("expected_churners") > 0, F.col("churners") / F.col("expected_churners"))
    return plans.withColumn("churn_ratio", ratio)
