"""Reference SQL (DuckDB dialect) stating what the model-table jobs return.

These texts are an independent, single-machine statement of each job's
result over views named ``members``, ``payments``, ``user_logs`` and
``churn_labels``; the tests run them in DuckDB and compare with the Spark
jobs.  They are test oracles, not part of any Spark plan.
"""

from __future__ import annotations


def compact_date(expr: str) -> str:
    """DuckDB text parsing an 8-digit yyyyMMdd value to a date, NULL otherwise."""
    s = f"CAST({expr} AS VARCHAR)"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{8}}') THEN CAST(try_strptime({s}, '%Y%m%d') AS DATE) END)"


def round2(expr: str, places: int = 2) -> str:
    """DuckDB text rounding half away from zero on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def pct(part: str, whole: str) -> str:
    return round2(f"100.0 * ({part}) / NULLIF({whole}, 0)")


PAYMENT_COLS = (
    "payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, "
    "transaction_date, membership_expire_date, is_cancel"
)


def model_ctes(payment_filter: str = "TRUE") -> str:
    """CTEs ``clean_members``, ``snapshot``, ``activity``, ``model`` and ``labelled``."""
    return f"""
clean_members AS (
  SELECT CASE WHEN city IS NOT DISTINCT FROM 1 THEN 'city' ELSE 'member' END AS segment,
    msno, city, bd,
    CASE WHEN gender IS NULL THEN 0 WHEN gender = 'male' THEN 1 WHEN gender = 'female' THEN 2 END AS gender,
    registered_via, {compact_date('registration_init_time')} AS registration_init_time
  FROM (SELECT DISTINCT * FROM members WHERE msno IN (SELECT msno FROM churn_labels))
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY msno ORDER BY transaction_date DESC NULLS LAST) AS recency_rank
  FROM payments WHERE {payment_filter}
),
latest AS (
  SELECT r1.msno, r1.payment_method_id, r1.payment_plan_days, r1.plan_list_price, r1.actual_amount_paid,
    r1.is_auto_renew, {compact_date('r1.transaction_date')} AS transaction_date,
    {compact_date('r1.membership_expire_date')} AS membership_expire_date, r1.is_cancel,
    {compact_date('r2.membership_expire_date')} AS exp_last
  FROM ranked r1 LEFT JOIN (SELECT msno, membership_expire_date FROM ranked WHERE recency_rank = 2) r2
    ON r1.msno = r2.msno
  WHERE r1.recency_rank = 1
),
snapshot AS (
  SELECT c.segment, c.msno, c.city, c.bd, c.gender, c.registered_via, c.registration_init_time,
    l.payment_method_id, l.payment_plan_days, l.plan_list_price, l.actual_amount_paid, l.is_auto_renew,
    l.transaction_date, l.membership_expire_date, l.is_cancel, l.exp_last
  FROM clean_members c LEFT JOIN latest l ON c.msno = l.msno
),
snapshot_counts AS (SELECT segment, msno, count(*) AS snapshot_rows FROM snapshot GROUP BY segment, msno),
activity AS (
  SELECT msno, count(*) AS activity_count,
    CAST(sum(num_25) AS BIGINT) AS sum_num_25, CAST(sum(num_50) AS BIGINT) AS sum_num_50,
    CAST(sum(num_75) AS BIGINT) AS sum_num_75, CAST(sum(num_985) AS BIGINT) AS sum_num_985,
    CAST(sum(num_100) AS BIGINT) AS sum_num_100, CAST(sum(num_unq) AS BIGINT) AS sum_num_unq,
    sum(total_secs) AS total_secs
  FROM user_logs WHERE date BETWEEN 20170101 AND 20170131 GROUP BY msno
),
labelled AS (
  SELECT s.*, l.is_churn, a.total_secs, a.activity_count, a.sum_num_25, a.sum_num_50, a.sum_num_75,
    a.sum_num_985, a.sum_num_100, a.sum_num_unq
  FROM snapshot s JOIN activity a ON s.msno = a.msno JOIN churn_labels l ON s.msno = l.msno
),
model AS (
  SELECT t.* FROM labelled t JOIN snapshot_counts c
    ON t.segment = c.segment AND t.msno = c.msno AND c.snapshot_rows = 1
)"""


def with_model(select: str, payment_filter: str = "TRUE") -> str:
    return f"WITH {model_ctes(payment_filter)}\n{select}"


MODEL_COLUMN_LIST = (
    "segment, msno, city, bd, gender, registered_via, registration_init_time, " + PAYMENT_COLS +
    ", exp_last, is_churn, total_secs, activity_count, sum_num_25, sum_num_50, sum_num_75, sum_num_985, "
    "sum_num_100, sum_num_unq"
)

MODEL_TABLES_SQL = with_model(f"SELECT {MODEL_COLUMN_LIST} FROM model")

CHURN_RATE_BY_CHANNEL_SQL = with_model(
    f"""SELECT segment, registered_via, count(*) FILTER (WHERE is_churn = 1) AS churn_count,
  count(*) AS total_count, {pct("count(*) FILTER (WHERE is_churn = 1)", "count(*)")} AS churn_percentage
FROM model GROUP BY segment, registered_via"""
)

SNAPSHOT_COLUMN_LIST = (
    "segment, msno, city, bd, gender, registered_via, registration_init_time, " + PAYMENT_COLS + ", exp_last"
)
ACTIVITY_COLUMN_LIST = (
    "msno, activity_count, sum_num_25, sum_num_50, sum_num_75, sum_num_985, sum_num_100, sum_num_unq, total_secs"
)

CLEAN_MEMBERS_SQL = with_model(
    "SELECT segment, msno, city, bd, gender, registered_via, registration_init_time FROM clean_members"
)
MAIN_SEGMENT_MEMBERS_SQL = with_model("SELECT DISTINCT * FROM clean_members WHERE city IS DISTINCT FROM 1")
CITY_SEGMENT_SHARE_SQL = with_model(
    f"""SELECT count(*) FILTER (WHERE city = 1) AS city1_rows, count(*) AS total_rows,
  {pct("count(*) FILTER (WHERE city = 1)", "count(*)")} AS city1_percent FROM clean_members"""
)
PROFILE_COUNTS_SQL = with_model(
    "SELECT city, bd, gender, registered_via, count(*) AS count FROM clean_members GROUP BY ALL"
)

_RANKED_PAYMENTS = f"""SELECT msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
  is_auto_renew, {compact_date('transaction_date')} AS transaction_date,
  {compact_date('membership_expire_date')} AS membership_expire_date, is_cancel,
  CAST(recency_rank AS INTEGER) AS recency_rank FROM ranked"""
PAYMENT_RECENCY_RANK_SQL = with_model(_RANKED_PAYMENTS)
LATEST_PAYMENTS_SQL = with_model(_RANKED_PAYMENTS + " WHERE recency_rank = 1")
PREVIOUS_PAYMENTS_SQL = with_model(_RANKED_PAYMENTS + " WHERE recency_rank = 2")

SUBSCRIBER_SNAPSHOT_SQL = with_model(f"SELECT {SNAPSHOT_COLUMN_LIST} FROM snapshot")
CLEAN_SNAPSHOT_SQL = with_model(
    f"""SELECT {', '.join('s.' + c.strip() for c in SNAPSHOT_COLUMN_LIST.split(','))} FROM snapshot s
JOIN snapshot_counts c ON s.segment = c.segment AND s.msno = c.msno AND c.snapshot_rows = 1"""
)
AMBIGUOUS_SNAPSHOT_ROWS_SQL = with_model(
    f"""SELECT {', '.join('s.' + c.strip() for c in SNAPSHOT_COLUMN_LIST.split(','))} FROM snapshot s
JOIN snapshot_counts c ON s.segment = c.segment AND s.msno = c.msno AND c.snapshot_rows > 1"""
)
AMBIGUOUS_SUBSCRIBERS_SQL = with_model(
    """SELECT c.segment, c.msno, c.snapshot_rows,
  coalesce(t.r1, 0) > 1 AS latest_tie,
  coalesce(t.r1, 0) = 1 AND coalesce(t.r2, 0) > 1 AS previous_tie,
  coalesce(m.n, 0) > 1 AS member_repeat
FROM snapshot_counts c
LEFT JOIN (SELECT msno, count(*) FILTER (WHERE recency_rank = 1) AS r1, count(*) FILTER (WHERE recency_rank = 2) AS r2
           FROM ranked GROUP BY msno) t ON c.msno = t.msno
LEFT JOIN (SELECT segment, msno, count(*) AS n FROM clean_members GROUP BY ALL) m
  ON c.segment = m.segment AND c.msno = m.msno
WHERE c.snapshot_rows > 1"""
)
_CONFLICT_COLUMNS = [c.strip() for c in SNAPSHOT_COLUMN_LIST.split(",")][2:]
ENTITY_CONFLICTS_SQL = with_model(
    f"""SELECT segment, msno, column_name, count(*) FILTER (WHERE v IS NULL) AS null_count,
  count(DISTINCT v) AS distinct_count,
  count(*) FILTER (WHERE v IS NULL) > 0 AS has_missing,
  count(DISTINCT v) > 1 OR (count(DISTINCT v) = 1 AND count(*) FILTER (WHERE v IS NULL) > 0) AS has_conflict
FROM (
    SELECT s.segment, s.msno, {', '.join(f'CAST(s.{c} AS VARCHAR) AS {c}' for c in _CONFLICT_COLUMNS)}
    FROM snapshot s JOIN snapshot_counts c ON s.segment = c.segment AND s.msno = c.msno AND c.snapshot_rows > 1
) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({', '.join(_CONFLICT_COLUMNS)})) GROUP BY segment, msno, column_name"""
)
DUPLICATE_DATE_GROUPS_SQL = with_model(
    """SELECT segment, msno, transaction_date, membership_expire_date, count(*) AS row_count
FROM snapshot GROUP BY ALL HAVING count(*) > 1"""
)
DUPLICATE_PAYMENT_DAY_GROUPS_SQL = with_model(
    "SELECT segment, msno, transaction_date, count(*) AS row_count FROM snapshot GROUP BY ALL HAVING count(*) > 1"
)
ACTIVITY_TOTALS_SQL = with_model(f"SELECT {ACTIVITY_COLUMN_LIST} FROM activity")
LABELLED_ACTIVITY_SQL = with_model(f"SELECT {MODEL_COLUMN_LIST} FROM labelled")
CUTOFF_MODEL_TABLES_SQL = with_model(f"SELECT {MODEL_COLUMN_LIST} FROM model", "transaction_date <= 20170131")

MODEL_TABLE_FUNNEL_SQL = with_model(
    """SELECT s.segment,
  (SELECT count(*) FROM clean_members x WHERE x.segment = s.segment) AS labelled_members,
  (SELECT count(*) FROM snapshot x WHERE x.segment = s.segment) AS snapshot_rows,
  (SELECT count(*) FROM snapshot_counts x WHERE x.segment = s.segment AND x.snapshot_rows > 1) AS ambiguous_subscribers,
  (SELECT count(*) FROM (SELECT segment FROM snapshot x WHERE x.segment = s.segment
     GROUP BY segment, msno, transaction_date, membership_expire_date HAVING count(*) > 1)) AS noise_a_groups,
  (SELECT count(*) FROM (SELECT segment FROM snapshot x WHERE x.segment = s.segment
     GROUP BY segment, msno, transaction_date HAVING count(*) > 1)) AS noise_b_groups,
  (SELECT count(*) FROM snapshot_counts x WHERE x.segment = s.segment AND x.snapshot_rows = 1) AS clean_rows,
  (SELECT count(*) FROM model x WHERE x.segment = s.segment) AS model_rows,
  (SELECT count(*) FROM model x WHERE x.segment = s.segment AND x.is_churn = 1) AS churned
FROM (VALUES ('city'), ('member')) s(segment)"""
)


def _date_validity(table: str, column: str) -> str:
    d = compact_date(column)
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
  count(*) FILTER (WHERE {column} IS NULL) AS null_values, count({d}) AS valid_dates,
  count(*) - count(*) FILTER (WHERE {column} IS NULL) - count({d}) AS impossible_values,
  min({d}) AS min_date, max({d}) AS max_date FROM {table}"""


DATE_VALIDITY_REPORT_SQL = "\nUNION ALL\n".join(
    _date_validity(t, c)
    for t, c in [
        ("members", "registration_init_time"),
        ("payments", "transaction_date"),
        ("payments", "membership_expire_date"),
        ("user_logs", "date"),
    ]
)


def _table_summary() -> str:
    from churnscope.sources.schemas import TABLE_SCHEMAS

    parts = []
    for name, schema in TABLE_SCHEMAS.items():
        for i, f in enumerate(schema.fields):
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {name}) AS row_count, "
                f"{len(schema.fields)} AS column_count"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_SUMMARY_SQL = _table_summary()

_RATE = f"""count(*) FILTER (WHERE is_churn = 1) AS churn_count, count(*) AS total_count,
  {pct("count(*) FILTER (WHERE is_churn = 1)", "count(*)")} AS churn_percentage"""

CHURN_RATE_BY_GROUP_SQL = with_model(
    "\nUNION ALL\n".join(
        f"SELECT segment, '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {_RATE} FROM model GROUP BY segment, {d}"
        for d in [
            "city",
            "bd",
            "gender",
            "registered_via",
            "payment_method_id",
            "payment_plan_days",
            "is_auto_renew",
            "is_cancel",
        ]
    )
)

_Z95 = "1.959963984540054"


def _high_risk(dim: str) -> str:
    return with_model(
        f"""SELECT segment, {dim}, churn_percentage, mean_rate, lower, upper,
  coalesce(churn_percentage > upper, false) AS high_risk
FROM (
  SELECT *, CASE WHEN n >= 2 THEN mean_rate - {_Z95} * sd / sqrt(n) END AS lower,
    CASE WHEN n >= 2 THEN mean_rate + {_Z95} * sd / sqrt(n) END AS upper
  FROM (
    SELECT segment, {dim}, churn_percentage,
      avg(churn_percentage) OVER (PARTITION BY segment) AS mean_rate,
      stddev_samp(churn_percentage) OVER (PARTITION BY segment) AS sd,
      count(*) OVER (PARTITION BY segment) AS n
    FROM (SELECT segment, {dim}, {_RATE} FROM model GROUP BY segment, {dim})
  )
)"""
    )


HIGH_RISK_CHANNELS_SQL = _high_risk("registered_via")
HIGH_RISK_PAYMENT_METHODS_SQL = _high_risk("payment_method_id")

_MONTH_RATES = f"""SELECT segment, CAST(year(registration_init_time) AS INTEGER) AS registration_year,
  CAST(month(registration_init_time) AS INTEGER) AS registration_month, {_RATE}
FROM model GROUP BY ALL"""
CHURN_RATE_BY_REGISTRATION_MONTH_SQL = with_model(_MONTH_RATES)
REGISTRATION_MONTH_RATE_BANDS_SQL = with_model(
    f"""SELECT segment, registration_year, count(*) AS months, avg(churn_percentage) AS mean_rate,
  CASE WHEN count(*) >= 2 THEN avg(churn_percentage) - {_Z95} * stddev_samp(churn_percentage) / sqrt(count(*)) END AS lower,
  CASE WHEN count(*) >= 2 THEN avg(churn_percentage) + {_Z95} * stddev_samp(churn_percentage) / sqrt(count(*)) END AS upper
FROM ({_MONTH_RATES}) WHERE registration_year IS NOT NULL GROUP BY segment, registration_year"""
)


def _mean_interval(levels: list[tuple[float, float]], with_z: bool) -> str:
    stats = "\nUNION ALL\n".join(
        f"""SELECT segment, '{c}' AS column_name, count(*) AS n, count({c}) AS k,
  avg({c}) AS mean, stddev_samp({c}) AS sd FROM model GROUP BY segment"""
        for c in ["bd", "activity_count", "total_secs"]
    )
    values = ", ".join(f"({lv}, {z})" for lv, z in levels)
    z_col = ", z" if with_z else ""
    return with_model(
        f"""SELECT segment, column_name, level, n, mean,
  CASE WHEN k >= 2 THEN mean - z * sd / sqrt(n) END AS lower,
  CASE WHEN k >= 2 THEN mean + z * sd / sqrt(n) END AS upper{z_col}
FROM ({stats}) CROSS JOIN (VALUES {values}) AS v(level, z)"""
    )


MEAN_INTERVAL_SQL = _mean_interval([(0.90, 1.645), (0.95, 1.96), (0.99, 2.576)], False)
MEAN_INTERVAL_ANY_LEVEL_SQL = _mean_interval(
    [
        (0.80, 1.2815515655446004),
        (0.90, 1.6448536269514722),
        (0.95, 1.959963984540054),
        (0.99, 2.5758293035489004),
    ],
    True,
)

FLAG_DISTRIBUTION_SQL = with_model(
    "\nUNION ALL\n".join(
        f"""SELECT segment, '{f}' AS flag, CASE WHEN {f} = 0 THEN 'No' ELSE 'Yes' END AS answer, count(*) AS count,
  {pct("count(*)", "sum(count(*)) OVER (PARTITION BY segment)")} AS percentage
FROM model WHERE {f} IN (0, 1) GROUP BY segment, {f}"""
        for f in ["is_churn", "is_auto_renew", "is_cancel"]
    )
)
CANCEL_RENEW_CHURN_CROSSTAB_SQL = with_model(
    """SELECT * FROM (
  SELECT segment, is_cancel, is_auto_renew, is_churn, count(*) AS count,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS percentage
  FROM model GROUP BY segment, is_cancel, is_auto_renew, is_churn
) WHERE is_auto_renew IN (0, 1) AND is_churn IN (0, 1)"""
)
AGE_BUCKET_CHURN_SQL = with_model(
    f"""SELECT segment, age_bucket, {_RATE} FROM (
  SELECT *, CASE WHEN bd IS NULL THEN NULL WHEN bd >= 65 THEN 5 WHEN bd >= 50 THEN 4 WHEN bd >= 35 THEN 3
    WHEN bd >= 25 THEN 2 WHEN bd >= 18 THEN 1 ELSE 0 END AS age_bucket FROM model
) GROUP BY segment, age_bucket"""
)
LISTENING_TIME_HISTOGRAM_SQL = with_model(
    """SELECT bucket,
  CASE WHEN bucket BETWEEN 1 AND 11 THEN 20000.0 * (bucket - 1) END AS lower_edge,
  CASE WHEN bucket BETWEEN 0 AND 10 THEN 20000.0 * bucket END AS upper_edge,
  count(*) AS subscribers
FROM (
  SELECT CASE WHEN total_secs IS NULL THEN NULL WHEN total_secs < 0 THEN 0 WHEN total_secs >= 200000 THEN 11
    ELSE CAST(floor(total_secs / 20000) AS INTEGER) + 1 END AS bucket FROM activity
) GROUP BY bucket"""
)

_RULE_PREDICTION = "CASE WHEN is_auto_renew = 0 OR is_cancel = 1 THEN 1 ELSE 0 END"
_RULE_SCORE = (
    "2.0 * coalesce(is_cancel, 0) + (1 - coalesce(is_auto_renew, 0)) + 1.0 / (1.0 + activity_count)"
)

RULE_CLASSIFICATION_METRICS_SQL = with_model(
    f"""SELECT segment, sum(labelled) AS n, sum(hit) / sum(labelled) AS accuracy,
  sum(prec * labelled) / sum(labelled) AS precision, sum(rec * labelled) / sum(labelled) AS recall,
  sum(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * labelled) / sum(labelled) AS f1
FROM (
  SELECT *, CASE WHEN predicted > 0 THEN hit / predicted ELSE 0 END AS prec,
    CASE WHEN labelled > 0 THEN hit / labelled ELSE 0 END AS rec
  FROM (
    SELECT segment, c, count(*) FILTER (WHERE l = c) AS labelled, count(*) FILTER (WHERE p = c) AS predicted,
      count(*) FILTER (WHERE l = c AND p = c) AS hit
    FROM (SELECT segment, is_churn AS l, {_RULE_PREDICTION} AS p FROM model WHERE is_churn IS NOT NULL)
    CROSS JOIN (SELECT DISTINCT is_churn AS c FROM model WHERE is_churn IS NOT NULL
                UNION SELECT 0 UNION SELECT 1) classes
    GROUP BY segment, c
  )
) GROUP BY segment"""
)


def auc_sql(scored: str) -> str:
    """Rank-sum ROC AUC per segment over a relation with segment, is_churn and score."""
    return f"""SELECT segment, sum(pos) AS positives, sum(neg) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY segment ORDER BY score
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM (
    SELECT segment, score, count(*) FILTER (WHERE is_churn = 1) AS pos, count(*) FILTER (WHERE is_churn <> 1) AS neg
    FROM ({scored}) WHERE is_churn IS NOT NULL AND score IS NOT NULL GROUP BY segment, score
  )
) GROUP BY segment"""


RULE_ROC_AUC_SQL = with_model(auc_sql(f"SELECT segment, is_churn, {_RULE_SCORE} AS score FROM model"))
RULE_PREDICTION_AGREEMENT_SQL = with_model(
    f"""SELECT segment, count(*) AS rows, count(*) FILTER (WHERE {_RULE_PREDICTION} = is_churn) AS agreeing,
  100.0 * count(*) FILTER (WHERE {_RULE_PREDICTION} = is_churn) / count(*) AS agreement_percent
FROM model GROUP BY segment"""
)

_FEATURES = f"""
  CASE WHEN membership_expire_date < transaction_date THEN 1 ELSE 0 END AS refund,
  CASE WHEN date_diff('day', exp_last, transaction_date) > 31 THEN 1 ELSE 0 END AS suspicious,
  CASE WHEN plan_list_price > actual_amount_paid THEN 1 ELSE 0 END AS discount,
  CAST(plan_list_price AS DOUBLE) / NULLIF(payment_plan_days, 0) AS daily_price_plan,
  CAST(actual_amount_paid AS DOUBLE) / NULLIF(payment_plan_days, 0) AS daily_price_act,
  CASE WHEN dayofweek(transaction_date) IN (0, 6) THEN 1 ELSE 0 END AS day_of_the_week,
  CAST(year(registration_init_time) AS INTEGER) AS registration_year,
  CAST(31 - activity_count AS INTEGER) AS inactivity,
  sum_num_25 + sum_num_50 + sum_num_75 + sum_num_985 + sum_num_100 AS total,
  {round2("CAST(sum_num_100 AS DOUBLE) / NULLIF(sum_num_25 + sum_num_50 + sum_num_75 + sum_num_985 + sum_num_100, 0)")} AS percent_100,
  {round2("CAST(sum_num_unq AS DOUBLE) / NULLIF(sum_num_25 + sum_num_50 + sum_num_75 + sum_num_985 + sum_num_100, 0)")} AS percent_unique,
  {round2("total_secs / NULLIF(sum_num_25 + sum_num_50 + sum_num_75 + sum_num_985 + sum_num_100, 0)")} AS seconds_per_song,
  {round2("total_secs / NULLIF(activity_count, 0)")} AS spend_time_perday,
  {round2("CAST(sum_num_unq AS DOUBLE) / NULLIF(activity_count, 0)")} AS spend_unique_perday,
  {round2("CAST(sum_num_100 AS DOUBLE) / NULLIF(activity_count, 0)")} AS spend_num_100_perday,
  {round2("total_secs")} AS rounded_secs"""

PAYMENT_FEATURES_SQL = with_model(
    f"""SELECT segment, msno, refund, suspicious, discount, daily_price_plan, daily_price_act, day_of_the_week,
  registration_year FROM (SELECT *, {_FEATURES} FROM model)"""
)
USAGE_FEATURES_SQL = with_model(
    f"""SELECT segment, msno, inactivity, total, percent_100, percent_unique, seconds_per_song, spend_time_perday,
  spend_unique_perday, spend_num_100_perday, rounded_secs AS total_secs FROM (SELECT *, {_FEATURES} FROM model)"""
)
FEATURE_TABLES_SQL = with_model(
    f"""SELECT segment, msno, city, bd, gender, registered_via, payment_method_id, payment_plan_days,
  plan_list_price, actual_amount_paid, is_churn, rounded_secs AS total_secs, CAST(activity_count AS INTEGER) AS activity_count,
  sum_num_25, sum_num_50, sum_num_75, sum_num_985, sum_num_100, sum_num_unq, refund, suspicious, discount,
  inactivity, day_of_the_week, registration_year, total, daily_price_plan, daily_price_act, percent_100,
  percent_unique, seconds_per_song, spend_time_perday, spend_unique_perday, spend_num_100_perday
FROM (SELECT *, {_FEATURES} FROM model)"""
)

_PAYMENT_MONTH_RATES = f"""SELECT segment, CAST(year(transaction_date) AS INTEGER) AS payment_year,
  CAST(month(transaction_date) AS INTEGER) AS payment_month, {_RATE}
FROM model GROUP BY ALL"""
CHURN_RATE_BY_PAYMENT_MONTH_SQL = with_model(_PAYMENT_MONTH_RATES)
PAYMENT_MONTH_RATE_BANDS_SQL = with_model(
    f"""SELECT segment, payment_year, count(*) AS months, avg(churn_percentage) AS mean_rate,
  CASE WHEN count(*) >= 2 THEN avg(churn_percentage) - {_Z95} * stddev_samp(churn_percentage) / sqrt(count(*)) END AS lower,
  CASE WHEN count(*) >= 2 THEN avg(churn_percentage) + {_Z95} * stddev_samp(churn_percentage) / sqrt(count(*)) END AS upper
FROM ({_PAYMENT_MONTH_RATES}) WHERE payment_year IS NOT NULL GROUP BY segment, payment_year"""
)

_GAP_EDGES = [0, 1, 8, 15, 32, 61, 91, 181, 366]
_GAP = "date_diff('day', exp_last, transaction_date)"
_GAP_BUCKET = (
    f"CASE WHEN {_GAP} IS NULL THEN NULL "
    + " ".join(f"WHEN {_GAP} >= {e} THEN {i + 1}" for i, e in reversed(list(enumerate(_GAP_EDGES))))
    + " ELSE 0 END"
)
RENEWAL_GAP_DISTRIBUTION_SQL = with_model(
    f"""SELECT segment, bucket,
  CAST(list_extract([NULL, {', '.join(str(float(e)) for e in _GAP_EDGES)}], bucket + 1) AS DOUBLE) AS lower_days,
  CAST(list_extract([{', '.join(str(float(e)) for e in _GAP_EDGES)}, NULL], bucket + 1) AS DOUBLE) AS upper_days,
  count(*) AS subscribers, count(*) FILTER (WHERE is_churn = 1) AS churn_count,
  {pct("count(*) FILTER (WHERE is_churn = 1)", "count(*)")} AS churn_percentage
FROM (SELECT *, {_GAP_BUCKET} AS bucket FROM model) GROUP BY segment, bucket"""
)

CHURN_RATE_BY_PLAN_AND_METHOD_SQL = with_model(
    f"SELECT segment, payment_plan_days, payment_method_id, {_RATE} FROM model "
    "GROUP BY segment, payment_plan_days, payment_method_id"
)

CHURN_RATE_BY_USAGE_BAND_SQL = with_model(
    f"""SELECT segment, usage_band, {_RATE} FROM (
  SELECT *, CASE WHEN total_secs IS NULL THEN NULL WHEN total_secs < 0 THEN 0 WHEN total_secs >= 200000 THEN 11
    ELSE CAST(floor(total_secs / 20000) AS INTEGER) + 1 END AS usage_band FROM model
) GROUP BY segment, usage_band"""
)

CHURN_RATE_BY_TENURE_SQL = with_model(
    f"""SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY tenure_years NULLS LAST) AS INTEGER) AS position, * EXCLUDE segment
FROM (SELECT segment, tenure_years, {_RATE} FROM (
  SELECT *, CAST(year(transaction_date) - year(registration_init_time)
    - CASE WHEN strftime(transaction_date, '%m%d') < strftime(registration_init_time, '%m%d') THEN 1 ELSE 0 END AS INTEGER) AS tenure_years
  FROM model
) GROUP BY segment, tenure_years)"""
)

LABEL_INDEX_SQL = with_model("""
SELECT segment, is_churn, count(*) AS row_count, format('{:,}', count(*)) AS row_count_text,
  CAST(row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, is_churn) - 1 AS INTEGER) AS label_index
FROM model WHERE is_churn IS NOT NULL GROUP BY segment, is_churn
""")

MODEL_TABLE_PREVIEW_SQL = with_model(f"""
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY msno) AS INTEGER) AS position,
  {MODEL_COLUMN_LIST.removeprefix('segment, ')}
FROM model QUALIFY row_number() OVER (PARTITION BY segment ORDER BY msno) <= 5
""")
