"""Churn reports over the model table: rates, bands, flag shares, rule metrics.

Each job takes a session and the folder of raw tables, plans the model
table lazily and aggregates it.  The rule-based predictions and scores are
fixed stand-ins that exercise the same metrics the model comparison uses,
so the metrics can be checked exactly without training a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.functions.codes import SEGMENTS
from churnscope.functions.dates import full_years
from churnscope.functions.numeric import bucket_index, range_edges
from churnscope.functions.stats import exact_z, tabled_z
from churnscope.operators import activity as act
from churnscope.operators import metrics, profiling
from churnscope.operators.columns import format_count
from churnscope.plans.model_table import model_tables

# Model-table measures summarised with confidence bands.
INTERVAL_COLUMNS = ["bd", "activity_count", "total_secs"]
# Profile, plan and payment attributes profiled for churn.
PROFILE_DIMENSIONS = [
    "city",
    "bd",
    "gender",
    "registered_via",
    "payment_method_id",
    "payment_plan_days",
    "is_auto_renew",
    "is_cancel",
]
# Age band edges (years) and listening-time histogram parameters (seconds).
AGE_EDGES = [18, 25, 35, 50, 65]
LISTENING_START, LISTENING_END, LISTENING_STEP = 0, 200000, 20000


def churn_rate_by_channel_of(model: DataFrame) -> DataFrame:
    return profiling.rate_by_group(model, ["segment", "registered_via"])


def churn_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by segment and registration channel among active, unambiguous subscribers."""
    return churn_rate_by_channel_of(model_tables(spark, data_dir))


def churn_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts and rates per segment, dimension and value, in one pass."""
    return profiling.rate_by_dimensions(model_tables(spark, data_dir), PROFILE_DIMENSIONS)


def high_risk_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration channels whose churn rate is above the 95% band around the segment's mean channel rate."""
    rates = churn_rate_by_channel(spark, data_dir).select("segment", "registered_via", "churn_percentage")
    return profiling.high_risk_groups(rates)


def high_risk_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment methods whose churn rate is above the 95% band around the segment's mean method rate."""
    rates = profiling.rate_by_group(model_tables(spark, data_dir), ["segment", "payment_method_id"])
    return profiling.high_risk_groups(rates.select("segment", "payment_method_id", "churn_percentage"))


def churn_rate_by_registration_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of each segment by registration year and month (NULL date its own group)."""
    model = model_tables(spark, data_dir)
    keys = [
        "segment",
        F.year("registration_init_time").alias("registration_year"),
        F.month("registration_init_time").alias("registration_month"),
    ]
    return profiling.rate_by_group(model, keys)


def registration_month_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and registration year: months, mean monthly churn rate and its 95% band."""
    rates = churn_rate_by_registration_month(spark, data_dir)
    return profiling.period_rate_bands(rates, "registration_year")


def mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and band of key measures per segment at the three tabled levels (z 1.645, 1.96, 2.576)."""
    return profiling.mean_interval(model_tables(spark, data_dir), INTERVAL_COLUMNS, [0.90, 0.95, 0.99], tabled_z)


def mean_interval_any_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same band with the exact normal quantile, for levels 0.80 to 0.99."""
    return profiling.mean_interval(
        model_tables(spark, data_dir), INTERVAL_COLUMNS, [0.80, 0.90, 0.95, 0.99], exact_z, with_z=True
    )


def flag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """No/Yes counts and shares of the churn, auto-renew and cancel flags per segment."""
    return profiling.flag_distribution(model_tables(spark, data_dir), ["is_churn", "is_auto_renew", "is_cancel"])


def cancel_renew_churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each cancel, auto-renew and churn combination with its share of the segment."""
    return profiling.flag_crosstab(
        model_tables(spark, data_dir), ["is_cancel", "is_auto_renew", "is_churn"], ["is_auto_renew", "is_churn"]
    )


def age_bucket_churn(spark: SparkSession, data_dir: str, edges=AGE_EDGES) -> DataFrame:
    """Churn rate of each segment by age band (edges 18, 25, 35, 50, 65)."""
    model = model_tables(spark, data_dir)
    return profiling.rate_by_group(model, ["segment", bucket_index("bd", edges).alias("age_bucket")])


def listening_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per band of January listening seconds, edges 0, 20000, ..., 200000."""
    from churnscope.sources.tables import load_table

    totals = act.activity_totals(load_table(spark, data_dir, "user_logs"))
    edges = range_edges(LISTENING_START, LISTENING_END, LISTENING_STEP)
    return profiling.histogram(totals, "total_secs", edges)


def rule_prediction(is_auto_renew: str = "is_auto_renew", is_cancel: str = "is_cancel") -> Column:
    """Stand-in churn prediction: 1 without auto-renew or after a cancellation, else 0."""
    return F.when((F.col(is_auto_renew) == 0) | (F.col(is_cancel) == 1), F.lit(1)).otherwise(F.lit(0))


def rule_score() -> Column:
    """Stand-in churn score: cancellations, no auto-renew and little activity score higher."""
    return (
        F.lit(2.0) * F.coalesce(F.col("is_cancel"), F.lit(0))
        + (F.lit(1) - F.coalesce(F.col("is_auto_renew"), F.lit(0)))
        + F.lit(1.0) / (F.lit(1.0) + F.col("activity_count"))
    )


def rule_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and label-weighted precision, recall and F1 of the stand-in rule per segment."""
    scored = model_tables(spark, data_dir).withColumn("prediction", rule_prediction())
    return metrics.classification_metrics(scored)


def rule_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in rule score per segment, ties counting one half."""
    scored = model_tables(spark, data_dir).select("segment", "is_churn", rule_score().alias("score"))
    return metrics.roc_auc(spark, scored, SEGMENTS)


def rule_prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose stand-in prediction equals the label, per segment."""
    scored = model_tables(spark, data_dir).withColumn("prediction", rule_prediction())
    return metrics.prediction_agreement(scored)


def churn_rate_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of each segment by year and month of the latest payment (NULL date its own group)."""
    model = model_tables(spark, data_dir)
    keys = [
        "segment",
        F.year("transaction_date").alias("payment_year"),
        F.month("transaction_date").alias("payment_month"),
    ]
    return profiling.rate_by_group(model, keys)


def payment_month_rate_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and latest-payment year: months, mean monthly churn rate and its 95% band."""
    rates = churn_rate_by_payment_month(spark, data_dir)
    return profiling.period_rate_bands(rates, "payment_year")


# Day edges of the renewal-gap bands: days from the previous expiry to the latest payment.
RENEWAL_GAP_EDGES = [0, 1, 8, 15, 32, 61, 91, 181, 366]


def renewal_gap_distribution(spark: SparkSession, data_dir: str, edges=RENEWAL_GAP_EDGES) -> DataFrame:
    """Subscribers and churn per band of days between the previous expiry and the latest payment.

    Negative gaps are early renewals (bucket 0); bucket ``b`` holds gaps with
    ``b`` edges at or below them; subscribers without a previous expiry form
    the NULL bucket.  The 31-day late-renewal flag sits at the 32-day edge.
    """
    from churnscope.functions.numeric import bucket_bounds

    model = model_tables(spark, data_dir)
    gap = F.datediff("transaction_date", "exp_last")
    rates = profiling.rate_by_group(model, ["segment", bucket_index(gap, edges).alias("bucket")])
    bounds = bucket_bounds(edges)
    lower = F.element_at(F.array(*[F.lit(lo).cast("double") for _, lo, _ in bounds]), F.col("bucket") + 1)
    upper = F.element_at(F.array(*[F.lit(hi).cast("double") for _, _, hi in bounds]), F.col("bucket") + 1)
    return rates.select(
        "segment",
        "bucket",
        lower.alias("lower_days"),
        upper.alias("upper_days"),
        F.col("total_count").alias("subscribers"),
        "churn_count",
        "churn_percentage",
    )


def churn_rate_by_plan_and_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per segment by plan length and payment method together (NULLs are groups)."""
    return profiling.rate_by_group(model_tables(spark, data_dir), ["segment", "payment_plan_days", "payment_method_id"])


def churn_rate_by_usage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per segment by band of January listening seconds (edges 0, 20000, ..., 200000)."""
    model = model_tables(spark, data_dir)
    edges = range_edges(LISTENING_START, LISTENING_END, LISTENING_STEP)
    return profiling.rate_by_group(model, ["segment", bucket_index("total_secs", edges).alias("usage_band")])


def churn_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per segment by full years from registration to the latest payment.

    ``position`` numbers a segment's rows by tenure, unknown tenure last.
    """
    tenure = full_years(F.col("registration_init_time"), F.col("transaction_date"))
    rates = profiling.rate_by_group(model_tables(spark, data_dir), ["segment", tenure.alias("tenure_years")])
    by_tenure = Window.partitionBy("segment").orderBy(F.asc_nulls_last("tenure_years"))
    return rates.select(
        "segment",
        F.row_number().over(by_tenure).alias("position"),
        "tenure_years",
        "churn_count",
        "total_count",
        "churn_percentage",
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's label values from the most to the least frequent, numbered from 0, with readable counts."""
    labelled = model_tables(spark, data_dir).where(F.col("is_churn").isNotNull())
    counts = labelled.groupBy("segment", "is_churn").agg(F.count(F.lit(1)).alias("row_count"))
    by_frequency = Window.partitionBy("segment").orderBy(F.desc("row_count"), "is_churn")
    return counts.select(
        "segment",
        "is_churn",
        "row_count",
        format_count("row_count").alias("row_count_text"),
        (F.row_number().over(by_frequency) - 1).alias("label_index"),
    )
