"""Payment histories: recency ranks, latest and previous payments, snapshots.

A payment's recency rank is 1 plus the number of the subscriber's payments
with a strictly later ``transaction_date``; undated payments come after all
dated ones.  Ties share a rank and leave a gap, so a tied latest date means
there is no rank 2.  Ranking uses the stored ``yyyyMMdd`` integer, which
orders like the date; dates are parsed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.dates import parse_compact_date
from churnscope.sources.schemas import KEY, PAYMENT_COLUMNS

RANK = "recency_rank"
DATE = "transaction_date"
EXPIRY = "membership_expire_date"


def _parse_payment_dates(df: DataFrame) -> DataFrame:
    return df.withColumns({DATE: parse_compact_date(DATE), EXPIRY: parse_compact_date(EXPIRY)})


def payment_recency_rank(payments: DataFrame, key: str = KEY) -> DataFrame:
    """Every payment with its recency rank.

    A plain window over each subscriber would send one subscriber's whole
    history to one task, and one account may hold a large share of all rows.
    Instead the rank is computed on per-(subscriber, date) counts, which are
    combined map-side before the shuffle and are bounded by the number of
    distinct dates, then joined back on (subscriber, date).  That join is
    spread over dates, and AQE splits any hot (subscriber, date) pair.
    """
    per_date = payments.groupBy(key, DATE).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.desc_nulls_last(DATE)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_date.select(
        F.col(key).alias("_key"),
        F.col(DATE).alias("_date"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(RANK),
    )
    cond = [F.col(key) == F.col("_key"), F.col(DATE).eqNullSafe(F.col("_date"))]
    joined = payments.join(ranks, cond, "inner")
    return _parse_payment_dates(joined.select(key, *PAYMENT_COLUMNS, RANK))


def recent_payments(payments: DataFrame, key: str = KEY) -> DataFrame:
    """One row per subscriber: ``latest`` and ``previous`` payment, and whether either shares its date.

    Three payments are enough to see both ties, so each task passes on at most
    three rows of a subscriber, however many payments share a date.  ``latest``
    is any one of the payments when ``latest_tied``; there is no payment at
    recency rank 2 then.  The same holds for ``previous`` and ``previous_tied``.
    """
    newest_first = Window.partitionBy(key).orderBy(F.desc_nulls_last(DATE))
    top = payments.withColumn("_place", F.row_number().over(newest_first)).where(F.col("_place") <= 3)
    at = lambda place: F.max(F.when(F.col("_place") == place, F.struct(*PAYMENT_COLUMNS)))
    same_date = lambda a, b: F.col(b).isNotNull() & F.col(f"{a}.{DATE}").eqNullSafe(F.col(f"{b}.{DATE}"))
    found = top.groupBy(key).agg(at(1).alias("latest"), at(2).alias("previous"), at(3).alias("_third"))
    latest_tied = same_date("latest", "previous")
    return found.select(
        key,
        "latest",
        F.when(~latest_tied, F.col("previous")).alias("previous"),
        latest_tied.alias("latest_tied"),
        (~latest_tied & same_date("previous", "_third")).alias("previous_tied"),
    )


def _with_tied_payments(subscribers: DataFrame, date: Column, payments: DataFrame, key: str) -> DataFrame:
    """Each subscriber row once per payment on ``date``, which comes as ``payment``.

    An inner join on subscriber and date: Spark splits a date that holds very
    many payments of one subscriber over several tasks.
    """
    rows = payments.select(
        F.col(key).alias("_key"), F.col(DATE).alias("_date"), F.struct(*PAYMENT_COLUMNS).alias("payment")
    )
    wanted = subscribers.withColumn("_tied_on", date)
    return wanted.join(rows, (F.col(key) == F.col("_key")) & F.col("_tied_on").eqNullSafe(F.col("_date")))


def _payments_at_rank(payments: DataFrame, rank: int, key: str) -> DataFrame:
    name = "latest" if rank == 1 else "previous"
    recent = recent_payments(payments, key).where(F.col(name).isNotNull())
    single = recent.where(~F.col(f"{name}_tied")).select(key, f"{name}.*")
    tied = _with_tied_payments(recent.where(f"{name}_tied"), F.col(f"{name}.{DATE}"), payments, key)
    rows = single.unionByName(tied.select(key, "payment.*"))
    return _parse_payment_dates(rows).withColumn(RANK, F.lit(rank))


def latest_payments(payments: DataFrame, key: str = KEY) -> DataFrame:
    """All rank-1 payments: several rows when the latest date is tied."""
    return _payments_at_rank(payments, 1, key)


def previous_payments(payments: DataFrame, key: str = KEY) -> DataFrame:
    """All rank-2 payments; none for a subscriber whose latest date is tied."""
    return _payments_at_rank(payments, 2, key)


SNAPSHOT_COLUMNS = [
    "segment",
    "msno",
    "city",
    "bd",
    "gender",
    "registered_via",
    "registration_init_time",
    *PAYMENT_COLUMNS,
    "exp_last",
]


def _snapshot_rows(df: DataFrame, member_columns: list[str], payment: Column, exp_last: Column) -> DataFrame:
    columns = [payment[c].alias(c) for c in PAYMENT_COLUMNS]
    rows = df.select(*member_columns, *columns, exp_last.alias("exp_last"))
    return _parse_payment_dates(rows).withColumn("exp_last", parse_compact_date("exp_last"))


def subscriber_snapshot(members: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """Each member row with its latest payment(s) and the previous expiry.

    One row per member row, rank-1 payment and rank-2 payment, whose expiry is
    ``exp_last``.  ``members`` is a cleaned member table (see
    ``operators.members``); any extra columns it carries, such as the label,
    pass through.  Members without payments keep one row with NULL payment
    columns.  Only subscribers with a tied date look up their payments again.
    """
    known = members.join(recent_payments(payments, key), key, "left")
    is_tied = F.coalesce(F.col("latest_tied") | F.col("previous_tied"), F.lit(False))
    single = _snapshot_rows(known.where(~is_tied), members.columns, F.col("latest"), F.col(f"previous.{EXPIRY}"))
    date = F.when(F.col("latest_tied"), F.col(f"latest.{DATE}")).otherwise(F.col(f"previous.{DATE}"))
    tied = _with_tied_payments(known.where(is_tied), date, payments, key)
    latest = F.when(F.col("latest_tied"), F.col("payment")).otherwise(F.col("latest"))
    exp_last = F.when(F.col("previous_tied"), F.col(f"payment.{EXPIRY}"))
    return single.unionByName(_snapshot_rows(tied, members.columns, latest, exp_last))


def clean_snapshot(members: DataFrame, payments: DataFrame, key: str = KEY) -> DataFrame:
    """The snapshot rows of subscribers with exactly one of them in their segment.

    These are the subscribers with one member row and no tied date, so the
    tied payments are never looked up, and everything after the first shuffle
    of each table reuses its partitioning.
    """
    others = [c for c in members.columns if c not in ("segment", key)]
    counted = members.groupBy("segment", key).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*others)).alias("_row"))
    single = counted.where(F.col("_n") == 1).select("segment", key, "_row.*")
    known = single.join(recent_payments(payments, key), key, "left")
    clean = known.where(~F.coalesce(F.col("latest_tied") | F.col("previous_tied"), F.lit(False)))
    return _snapshot_rows(clean, members.columns, F.col("latest"), F.col(f"previous.{EXPIRY}"))


def ambiguous_rows(snapshot: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of subscribers with more than one snapshot row in their segment, each as often as it occurs."""
    counts = snapshot.groupBy("segment", key).agg(F.count(F.lit(1)).alias("snapshot_rows"))
    return snapshot.join(counts.where(F.col("snapshot_rows") > 1), ["segment", key], "left_semi")


def cutoff_payments(payments: DataFrame, last_date: int) -> DataFrame:
    """Payments dated on or before ``last_date``; undated payments are left out."""
    return payments.where(F.col(DATE) <= F.lit(last_date))
