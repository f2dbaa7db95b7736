"""From the four raw tables to the per-segment model table.

The whole preparation is one lazy plan keyed by subscriber.  Members,
labels, payments (trimmed to three per subscriber map-side) and usage
totals (combined map-side) are each shuffled once on ``msno``; the joins,
the de-duplication and the ambiguity count that follow all reuse that
partitioning, so no further exchange is planned.  A ``segment`` column
carries city 1 versus everyone else through one pass instead of running
the preparation once per segment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.operators import activity as act
from churnscope.operators import history as hist
from churnscope.operators import members as mem
from churnscope.sources.sinks import output_path, write_and_read
from churnscope.sources.tables import load_tables

MODEL_COLUMNS = [
    *hist.SNAPSHOT_COLUMNS,
    "is_churn",
    "total_secs",
    "activity_count",
    "sum_num_25",
    "sum_num_50",
    "sum_num_75",
    "sum_num_985",
    "sum_num_100",
    "sum_num_unq",
]


@dataclass(frozen=True)
class Preparation:
    """The intermediate tables of one preparation, all lazy."""

    clean_members: DataFrame  # typed, segmented, distinct member rows, with is_churn
    snapshot: DataFrame  # clean members with latest payment(s) and exp_last, with is_churn
    activity: DataFrame  # usage totals per subscriber over the window
    payments: DataFrame  # the payments that the snapshot looks at
    labels: DataFrame

    def clean_snapshot(self) -> DataFrame:
        """Snapshot rows of subscribers with exactly one snapshot row in their segment."""
        return hist.clean_snapshot(self.clean_members, self.payments)

    def model_table(self) -> DataFrame:
        """Unambiguous snapshot rows with usage totals and the label."""
        return attach_activity(self.clean_snapshot(), self.activity)

    def labelled_activity(self) -> DataFrame:
        """Every snapshot row (ambiguous ones too) with usage totals and the label."""
        return attach_activity(self.snapshot, self.activity)


def attach_activity(snapshot: DataFrame, activity: DataFrame) -> DataFrame:
    """Inner join to usage totals: subscribers without usage in the window drop out."""
    return snapshot.join(activity, "msno", "inner").select(MODEL_COLUMNS)


def prepare(
    members: DataFrame,
    payments: DataFrame,
    user_logs: DataFrame,
    labels: DataFrame,
    usage_start: int = act.WINDOW_START,
    usage_end: int = act.WINDOW_END,
    payment_cutoff: int | None = None,
) -> Preparation:
    """Plan every preparation step; nothing runs until an action.

    With ``payment_cutoff``, payments dated after it (or undated) are left
    out before ranking, so no feature postdates the prediction time.
    """
    clean = mem.typed_members(mem.labelled_members(members, labels))
    pays = hist.cutoff_payments(payments, payment_cutoff) if payment_cutoff is not None else payments
    snapshot = hist.subscriber_snapshot(clean, pays)
    activity = act.activity_totals(user_logs, usage_start, usage_end)
    return Preparation(clean, snapshot, activity, pays, labels)


def prepare_from(spark: SparkSession, data_dir: str, payment_cutoff: int | None = None) -> Preparation:
    t = load_tables(spark, data_dir)
    return prepare(t["members"], t["payments"], t["user_logs"], t["churn_labels"], payment_cutoff=payment_cutoff)


def model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table of both segments, planned lazily from the raw tables."""
    return prepare_from(spark, data_dir).model_table()


def unlabelled_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-table rows, by the same rules, of members whose outcome is not known yet; ``is_churn`` is NULL."""
    t = load_tables(spark, data_dir)
    clean = mem.typed_members(mem.unlabelled_members(t["members"], t["churn_labels"]))
    snapshot = hist.clean_snapshot(clean, t["payments"])
    return attach_activity(snapshot, act.activity_totals(t["user_logs"]))


def model_table_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """The first rows of each segment's model table, by subscriber id in character-code order."""
    place = F.row_number().over(Window.partitionBy("segment").orderBy("msno"))
    first = model_tables(spark, data_dir).withColumn("position", place).where(F.col("position") <= rows)
    return first.select("segment", "position", *[c for c in MODEL_COLUMNS if c != "segment"])


def model_tables_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the model tables, write them per segment and return the written table.

    Rerunning overwrites the same folders, so a job stopped midway is
    repaired by running it again.
    """
    path = out or output_path(spark, "model_tables", data_dir)
    return write_and_read(model_tables(spark, data_dir), path, ["segment"]).select(MODEL_COLUMNS)


def cutoff_model_tables_job(
    spark: SparkSession, data_dir: str, out: str | None = None, cutoff: int = act.WINDOW_END
) -> DataFrame:
    """Model tables with payments cut off at the end of the usage window, written per segment."""
    path = out or output_path(spark, "cutoff_model_tables", data_dir)
    table = prepare_from(spark, data_dir, payment_cutoff=cutoff).model_table()
    return write_and_read(table, path, ["segment"]).select(MODEL_COLUMNS)


def labelled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with usage totals and the label, before ambiguous histories are removed."""
    return prepare_from(spark, data_dir).labelled_activity()


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled subscribers' distinct profile rows with typed dates, a gender code and a segment."""
    return prepare_from(spark, data_dir).clean_members.select(mem.CLEAN_MEMBER_COLUMNS)


def subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean member row with its latest payment(s) and the previous expiry; ties give several rows."""
    return prepare_from(spark, data_dir).snapshot.select(hist.SNAPSHOT_COLUMNS)


def clean_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows of subscribers with exactly one snapshot row in their segment."""
    return prepare_from(spark, data_dir).clean_snapshot().select(hist.SNAPSHOT_COLUMNS)


def activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's listening totals over the January 2017 usage window."""
    return act.activity_totals(load_tables(spark, data_dir, ["user_logs"])["user_logs"])


def model_table_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each preparation step, per segment.

    Snapshot rows are rolled up level by level: (segment, subscriber,
    payment date, expiry) groups, then (segment, subscriber, payment date),
    then (segment, subscriber).  Every level groups by a key that starts with
    the subscriber, so all of them reuse the snapshot's partitioning, and the
    duplicate groups, ambiguous subscribers and clean rows all come from that
    one chain.  Only the final per-segment totals are exchanged.
    """
    prep = prepare_from(spark, data_dir)
    snap = prep.snapshot
    by_dates = snap.groupBy("segment", "msno", "transaction_date", "membership_expire_date").agg(
        F.count(F.lit(1)).alias("_n")
    )
    by_day = by_dates.groupBy("segment", "msno", "transaction_date").agg(
        F.sum("_n").alias("_n"), F.count_if(F.col("_n") > 1).alias("_a")
    )
    by_sub = by_day.groupBy("segment", "msno").agg(
        F.sum("_n").alias("_n"), F.sum("_a").alias("_a"), F.count_if(F.col("_n") > 1).alias("_b")
    )
    snapshot_stats = by_sub.groupBy("segment").agg(
        F.sum("_n").alias("snapshot_rows"),
        F.count_if(F.col("_n") > 1).alias("ambiguous_subscribers"),
        F.sum("_a").alias("noise_a_groups"),
        F.sum("_b").alias("noise_b_groups"),
        F.count_if(F.col("_n") == 1).alias("clean_rows"),
    )
    members = prep.clean_members.groupBy("segment").agg(F.count(F.lit(1)).alias("labelled_members"))
    model = prep.model_table().groupBy("segment").agg(
        F.count(F.lit(1)).alias("model_rows"), F.count_if(F.col("is_churn") == 1).alias("churned")
    )
    segments = spark.createDataFrame([("city",), ("member",)], "segment string")
    out = segments.join(members, "segment", "left").join(snapshot_stats, "segment", "left").join(
        model, "segment", "left"
    )
    names = [
        "labelled_members",
        "snapshot_rows",
        "ambiguous_subscribers",
        "noise_a_groups",
        "noise_b_groups",
        "clean_rows",
        "model_rows",
        "churned",
    ]
    return out.select("segment", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
