"""Usage log jobs: cleaning with a quarantine, and drift of the usage ratios between months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.operators.activity import WINDOW_END, WINDOW_START, activity_totals, filter_date_range, listening_rhythm
from churnscope.operators.log_cleaning import clean_logs, rejected_logs
from churnscope.operators.ordering import running_totals
from churnscope.plans.features import usage_ratio_columns
from churnscope.plans.oracle import compact_date, round2
from churnscope.sources.sinks import output_path, write_and_read, write_parquet
from churnscope.sources.tables import load_table

FEBRUARY = (20170201, 20170228)
DRIFT_BANDS = 10
EMPTY_SHARE = 0.0001
"""Stands for a share of 0, whose logarithm has no value."""


def clean_user_logs(spark: SparkSession, data_dir: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write one clean row per subscriber and day, and the rejected rows with their reasons to a table of their own.

    Returns the written clean table.
    """
    logs = load_table(spark, data_dir, "user_logs")
    write_parquet(rejected_logs(logs), quarantine or output_path(spark, "user_log_quarantine", data_dir))
    return write_and_read(clean_logs(logs), out or output_path(spark, "clean_user_logs", data_dir))


def usage_drift(reference: DataFrame, current: DataFrame, bands: int = DRIFT_BANDS) -> DataFrame:
    """Population stability index of each usage ratio between two tables of usage totals.

    The reference values are cut at their exact quantiles, and the index
    compares the shares of subscribers in each band; NULLs are a band of
    their own.  It is 0 for equal distributions and never negative.
    """
    ratios = usage_ratio_columns()
    long = lambda totals: totals.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), ratio.alias("value")) for name, ratio in ratios.items()]))
    )
    per_value = (
        long(reference).withColumn("old", F.lit(1)).unionByName(long(current).withColumn("old", F.lit(0)))
        .groupBy("feature", "value")
        .agg(F.sum("old").alias("old_rows"), F.sum(1 - F.col("old")).alias("new_rows"))
    )
    ordered = running_totals(per_value.where("value IS NOT NULL AND old_rows > 0"), ["feature"], "value", "old_rows")
    edges = ordered.groupBy("feature").agg(
        F.array(*[F.min(F.when(bands * F.col("up_to") >= k * F.col("total"), F.col("value"))) for k in range(1, bands)]).alias("edges")
    )
    known_edges = F.array_distinct(F.coalesce("edges", F.array().cast("array<double>")))
    band = F.when(F.col("value").isNotNull(), F.size(F.filter(known_edges, lambda edge: edge < F.col("value"))))
    in_bands = (
        per_value.join(edges, "feature", "left")
        .groupBy("feature", band.alias("band"))
        .agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    )
    sizes = reference.agg(F.count(F.lit(1)).alias("reference_rows")).join(current.agg(F.count(F.lit(1)).alias("current_rows")))
    names = reference.sparkSession.createDataFrame([(name,) for name in ratios], "feature string").join(sizes)
    share = lambda part, whole: F.greatest(F.try_divide(part, whole), F.when(F.col(whole) > 0, F.lit(0.0))).alias("share")
    positive = lambda column: F.when(column == 0, F.lit(EMPTY_SHARE)).otherwise(column)
    old, new = positive(share("old_rows", "reference_rows")), positive(share("new_rows", "current_rows"))
    return (
        names.join(in_bands, "feature", "left")
        .groupBy("feature", "reference_rows", "current_rows")
        .agg(F.sum((new - old) * F.ln(new / old)).alias("drift"))
        .withColumn("drift", F.when((F.col("reference_rows") > 0) & (F.col("current_rows") > 0), F.col("drift")))
    )


def usage_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far February's usage ratios have moved from January's, on which the churn models are fitted."""
    logs = load_table(spark, data_dir, "user_logs")
    drift = usage_drift(activity_totals(logs), activity_totals(logs, *FEBRUARY))
    return drift.withColumnsRenamed({"reference_rows": "january_rows", "current_rows": "february_rows"})


def listening_rhythm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, regularity and trend of each subscriber's listening in the January usage window."""
    logs = filter_date_range(load_table(spark, data_dir, "user_logs"), WINDOW_START, WINDOW_END)
    return listening_rhythm(clean_logs(logs))


CLEAN_USER_LOGS_SQL = f"""
SELECT msno, {compact_date('date')} AS date, count(*) AS log_rows,
  CAST(sum(num_25) AS BIGINT) AS num_25, CAST(sum(num_50) AS BIGINT) AS num_50, CAST(sum(num_75) AS BIGINT) AS num_75,
  CAST(sum(num_985) AS BIGINT) AS num_985, CAST(sum(num_100) AS BIGINT) AS num_100,
  CAST(sum(num_unq) AS BIGINT) AS num_unq, sum(total_secs) AS total_secs
FROM (SELECT DISTINCT * FROM user_logs)
WHERE length(msno) = 44 AND {compact_date('date')} IS NOT NULL
  AND coalesce(num_25, 0) >= 0 AND coalesce(num_50, 0) >= 0 AND coalesce(num_75, 0) >= 0
  AND coalesce(num_985, 0) >= 0 AND coalesce(num_100, 0) >= 0 AND coalesce(num_unq, 0) >= 0
  AND coalesce(total_secs, 0) >= 0 AND isfinite(coalesce(total_secs, 0))
GROUP BY ALL
"""

_PLAYS = "nullif(CAST(n25 + n50 + n75 + n985 + n100 AS DOUBLE), 0)"

USAGE_DRIFT_SQL = f"""
WITH totals AS (
  SELECT date >= 20170201 AS later, msno, CAST(count(*) AS DOUBLE) AS days, sum(num_25) AS n25, sum(num_50) AS n50,
    sum(num_75) AS n75, sum(num_985) AS n985, sum(num_100) AS n100, sum(num_unq) AS unq, sum(total_secs) AS secs
  FROM user_logs WHERE date BETWEEN 20170101 AND 20170131 OR date BETWEEN 20170201 AND 20170228 GROUP BY ALL
),
ratios AS (
  SELECT later, unnest([
    {{'feature': 'percent_100', 'value': n100 / {_PLAYS}}}, {{'feature': 'percent_unique', 'value': unq / {_PLAYS}}},
    {{'feature': 'seconds_per_song', 'value': secs / {_PLAYS}}}, {{'feature': 'spend_time_perday', 'value': secs / days}},
    {{'feature': 'spend_unique_perday', 'value': unq / days}}, {{'feature': 'spend_num_100_perday', 'value': n100 / days}}
  ], recursive := true) FROM totals
),
january AS (
  SELECT feature, value, cume_dist() OVER w AS reached, count(*) OVER (PARTITION BY feature) AS n,
    count(*) OVER (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS up_to
  FROM ratios WHERE NOT later AND value IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY value)
),
edges AS (
  SELECT DISTINCT feature, edge FROM (
    SELECT feature, k, min(value) AS edge FROM january, range(1, 10) AS t(k) WHERE 10 * up_to >= k * n GROUP BY feature, k)
),
banded AS (
  SELECT feature, later, CASE WHEN value IS NULL THEN -1
    ELSE (SELECT count(*) FROM edges e WHERE e.feature = r.feature AND e.edge < r.value) END AS band
  FROM ratios r
),
sizes AS (SELECT count(*) FILTER (NOT later) AS january_rows, count(*) FILTER (later) AS february_rows FROM totals),
counts AS (
  SELECT feature, band, count(*) FILTER (NOT later) AS in_january, count(*) FILTER (later) AS in_february
  FROM banded GROUP BY feature, band
),
shares AS (
  SELECT feature, january_rows, february_rows, coalesce(nullif(in_january / january_rows, 0), 0.0001) AS j,
    coalesce(nullif(in_february / february_rows, 0), 0.0001) AS f
  FROM counts, sizes
)
SELECT feature, january_rows, february_rows, sum((f - j) * ln(f / j)) AS drift
FROM shares GROUP BY feature, january_rows, february_rows
"""

LISTENING_RHYTHM_SQL = f"""
WITH logs AS (SELECT * FROM ({CLEAN_USER_LOGS_SQL}) WHERE date BETWEEN DATE '2017-01-01' AND DATE '2017-01-31'),
gaps AS (
  SELECT msno, date - lag(date, 1, DATE '2016-12-31') OVER (PARTITION BY msno ORDER BY date) - 1 AS silence FROM logs
  UNION ALL SELECT msno, DATE '2017-01-31' - max(date) FROM logs GROUP BY msno
),
silences AS (SELECT msno, max(silence) AS longest_silence FROM gaps GROUP BY msno),
days AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2017-01-01', DATE '2017-02-01', INTERVAL 1 DAY)),
trends AS (
  SELECT s.msno, regr_slope(coalesce(l.total_secs, 0), day(d.date)) AS slope
  FROM silences s CROSS JOIN days d LEFT JOIN logs l ON l.msno = s.msno AND l.date = d.date GROUP BY s.msno
)
SELECT l.msno, CAST(count(*) AS INTEGER) AS active_days, CAST(DATE '2017-01-31' - max(date) AS INTEGER) AS days_since_last,
  CAST(any_value(longest_silence) AS INTEGER) AS longest_silence,
  {round2("count(*) FILTER (dayofweek(date) IN (0, 6)) / count(*)")} AS weekend_share,
  {round2("round(any_value(slope), 9)")} AS secs_trend
FROM logs l JOIN silences s ON s.msno = l.msno JOIN trends t ON t.msno = l.msno GROUP BY l.msno
"""
