"""Declared schemas of the four raw tables.

Dates are ``yyyyMMdd`` integers as the warehouse export delivers them; they
are parsed into ``DateType`` by the operators that need calendar dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

KEY = "msno"

MEMBERS = StructType(
    [
        StructField("msno", StringType(), False),
        StructField("city", IntegerType()),
        StructField("bd", IntegerType()),
        StructField("gender", StringType()),
        StructField("registered_via", IntegerType()),
        StructField("registration_init_time", IntegerType()),
    ]
)

PAYMENTS = StructType(
    [
        StructField("msno", StringType(), False),
        StructField("payment_method_id", IntegerType()),
        StructField("payment_plan_days", IntegerType()),
        StructField("plan_list_price", IntegerType()),
        StructField("actual_amount_paid", IntegerType()),
        StructField("is_auto_renew", IntegerType()),
        StructField("transaction_date", IntegerType()),
        StructField("membership_expire_date", IntegerType()),
        StructField("is_cancel", IntegerType()),
    ]
)

USER_LOGS = StructType(
    [
        StructField("msno", StringType(), False),
        StructField("date", IntegerType()),
        StructField("num_25", LongType()),
        StructField("num_50", LongType()),
        StructField("num_75", LongType()),
        StructField("num_985", LongType()),
        StructField("num_100", LongType()),
        StructField("num_unq", LongType()),
        StructField("total_secs", DoubleType()),
    ]
)

CHURN_LABELS = StructType(
    [
        StructField("msno", StringType(), False),
        StructField("is_churn", IntegerType()),
    ]
)

# Table name -> declared schema, in the order reports list them.
TABLE_SCHEMAS: dict[str, StructType] = {
    "members": MEMBERS,
    "payments": PAYMENTS,
    "user_logs": USER_LOGS,
    "churn_labels": CHURN_LABELS,
}

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields if f.name != KEY]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields if f.name != KEY]
USAGE_COUNTERS = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq"]
