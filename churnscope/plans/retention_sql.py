"""Reference SQL (DuckDB dialect) stating what the retention jobs return.

Each text looks up every month or day anew from the raw payments, which is
slow but plain; the tests compare the jobs with it.
"""

from __future__ import annotations

from churnscope.plans.oracle import compact_date, pct
from churnscope.plans.usage_jobs import CLEAN_USER_LOGS_SQL

_DATED = f"""
dated AS (
  SELECT *, {compact_date('transaction_date')} AS paid_on, {compact_date('membership_expire_date')} AS expires
  FROM payments WHERE {compact_date('transaction_date')} IS NOT NULL
)"""

_LABELS = f"""{_DATED},
months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2015-01-01', DATE '2017-03-01', INTERVAL 1 MONTH)),
last_days AS (
  SELECT month, msno, max(paid_on) AS last_day FROM months JOIN dated ON paid_on < month GROUP BY month, msno
),
due AS (
  SELECT l.month, l.msno, max(d.expires) AS expires
  FROM last_days l JOIN dated d ON d.msno = l.msno AND d.paid_on = l.last_day
  GROUP BY l.month, l.msno HAVING count(*) = 1
),
renewed AS (
  SELECT u.month, u.msno, u.expires, min(d.paid_on) AS renewed_on
  FROM due u LEFT JOIN dated d
    ON d.msno = u.msno AND d.is_cancel IS DISTINCT FROM 1 AND d.paid_on BETWEEN u.month AND u.expires + 31
  WHERE date_trunc('month', u.expires) = u.month AND u.expires <= DATE '2017-01-28'
  GROUP BY u.month, u.msno, u.expires
),
labels AS (
  SELECT month, msno, expires AS membership_expire_date, renewed_on,
    CASE WHEN renewed_on IS NULL THEN 1 ELSE 0 END AS is_churn
  FROM renewed
)"""

MONTHLY_CHURN_LABELS_SQL = f"WITH {_LABELS} SELECT * FROM labels"

CHURN_HISTORY_FEATURES_SQL = f"""
WITH {_LABELS},
profiles AS (
  SELECT msno, any_value(city) AS city, any_value(bd) AS bd, any_value(registered_via) AS registered_via
  FROM (SELECT DISTINCT * FROM members) GROUP BY msno HAVING count(*) = 1
),
totals AS (
  SELECT l.month, l.msno, count(*) AS payment_count, count(*) FILTER (is_cancel = 1) AS cancel_count,
    count(*) FILTER (plan_list_price > actual_amount_paid) AS discount_count,
    CAST(sum(actual_amount_paid) AS BIGINT) AS total_paid, min(paid_on) AS first_day, max(paid_on) AS last_day
  FROM labels l JOIN dated d ON d.msno = l.msno AND d.paid_on < l.month GROUP BY l.month, l.msno
)
SELECT l.month, l.msno, l.is_churn, p.city, p.bd, p.registered_via,
  d.payment_method_id, d.payment_plan_days, d.plan_list_price, d.actual_amount_paid, d.is_auto_renew, d.is_cancel,
  CAST(l.membership_expire_date - l.month AS INTEGER) AS days_to_expiry,
  CAST(l.month - t.first_day AS INTEGER) AS days_since_first,
  t.payment_count, t.cancel_count, t.discount_count, t.total_paid
FROM labels l JOIN totals t ON t.month = l.month AND t.msno = l.msno
  JOIN dated d ON d.msno = l.msno AND d.paid_on = t.last_day
  LEFT JOIN profiles p ON p.msno = l.msno
"""

_BALANCE_MEMBERS = f"""{_DATED},
month_ends AS (
  SELECT CAST(range AS DATE) AS month, last_day(CAST(range AS DATE)) AS closes
  FROM range(DATE '2014-12-01', DATE '2017-03-01', INTERVAL 1 MONTH)
),
last_days AS (
  SELECT month, closes, msno, max(paid_on) AS last_day FROM month_ends JOIN dated ON paid_on <= closes
  GROUP BY month, closes, msno
),
balance_members AS (
  SELECT l.month, l.msno FROM last_days l JOIN dated d ON d.msno = l.msno AND d.paid_on = l.last_day
  GROUP BY l.month, l.closes, l.msno HAVING max(d.expires) >= l.closes
)"""

MEMBER_MOVEMENTS_SQL = f"""
WITH {_BALANCE_MEMBERS},
moves AS (
  SELECT m.month, m.msno, p.msno IS NOT NULL AS stayed,
    EXISTS (SELECT 1 FROM balance_members e WHERE e.msno = m.msno AND e.month < m.month) AS known
  FROM balance_members m
  LEFT JOIN balance_members p ON p.msno = m.msno AND p.month = m.month - INTERVAL 1 MONTH
),
counts AS (
  SELECT e.month, count(m.msno) AS closing, count(*) FILTER (NOT stayed AND NOT known) AS joined,
    count(*) FILTER (NOT stayed AND known) AS returned
  FROM month_ends e LEFT JOIN moves m ON m.month = e.month GROUP BY e.month
),
balance AS (SELECT *, lag(closing) OVER (ORDER BY month) AS opening FROM counts),
revenue AS (SELECT date_trunc('month', paid_on) AS month, sum(actual_amount_paid) AS revenue FROM dated GROUP BY ALL)
SELECT b.month, opening, joined, returned, opening + joined + returned - closing AS lost, closing,
  CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, {pct('opening + joined + returned - closing', 'opening')} AS lost_percentage
FROM balance b LEFT JOIN revenue r ON r.month = b.month WHERE b.month >= DATE '2015-01-01'
"""

COHORT_RETENTION_SQL = f"""
WITH {_BALANCE_MEMBERS},
cohorts AS (SELECT msno, CAST(date_trunc('month', min(paid_on)) AS DATE) AS cohort FROM dated GROUP BY msno),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort),
active AS (
  SELECT cohort, month, count(*) AS active FROM balance_members JOIN cohorts USING (msno) GROUP BY cohort, month
)
SELECT s.cohort, CAST(date_diff('month', s.cohort, e.month) AS INTEGER) AS months_since, cohort_size,
  coalesce(active, 0) AS active, {pct('coalesce(active, 0)', 'cohort_size')} AS retention_percentage
FROM sizes s JOIN month_ends e ON e.month >= s.cohort
LEFT JOIN active a ON a.cohort = s.cohort AND a.month = e.month
WHERE s.cohort BETWEEN DATE '2015-01-01' AND DATE '2017-02-01'
"""

LAPSED_LISTENERS_SQL = f"""
WITH {_DATED},
calendar AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2015-01-01', DATE '2017-03-01', INTERVAL 1 DAY)),
states AS (
  SELECT msno, paid_on, max(expires) AS expires, lead(paid_on) OVER (PARTITION BY msno ORDER BY paid_on) AS next_day
  FROM dated GROUP BY msno, paid_on
),
last_days AS (
  SELECT msno, max(d) AS last_member_day FROM states JOIN calendar
    ON d BETWEEN paid_on AND expires AND (next_day IS NULL OR d < next_day) GROUP BY msno
)
SELECT l.msno, last_member_day, count(*) AS listening_days, sum(total_secs) AS total_secs, max(date) AS last_listened
FROM ({CLEAN_USER_LOGS_SQL}) l JOIN last_days m ON m.msno = l.msno
WHERE last_member_day < DATE '2017-02-28' AND date > last_member_day AND date <= DATE '2017-02-28'
GROUP BY l.msno, last_member_day
"""

MEMBERSHIP_SURVIVAL_SQL = f"""
WITH {_DATED},
states AS (
  SELECT msno, paid_on, greatest(paid_on, max(expires)) AS paid_until,
    CAST(coalesce(bool_or(is_auto_renew = 1), FALSE) AS INTEGER) AS auto_renew,
    lead(paid_on) OVER (PARTITION BY msno ORDER BY paid_on) AS next_day
  FROM dated WHERE paid_on <= DATE '2017-02-28' GROUP BY msno, paid_on
),
marked AS (
  SELECT *, CASE WHEN next_day IS NULL THEN paid_until < DATE '2017-01-29' ELSE next_day - paid_until > 31 END AS ends FROM states
),
spells AS (
  SELECT msno, arg_min(auto_renew, paid_on) AS auto_renew, count(*) FILTER (ends) > 0 AS over,
    coalesce(arg_min(paid_until, paid_on) FILTER (ends), least(arg_max(paid_until, paid_on), DATE '2017-02-28')) - min(paid_on) AS length
  FROM marked GROUP BY msno
),
steps AS (SELECT auto_renew, length AS days, count(*) AS ended FROM spells WHERE over GROUP BY auto_renew, length),
risks AS (
  SELECT s.auto_renew, s.days, s.ended, count(*) AS at_risk
  FROM steps s JOIN spells p ON p.auto_renew = s.auto_renew AND p.length >= s.days GROUP BY s.auto_renew, s.days, s.ended
)
SELECT r.auto_renew, CAST(r.days AS INTEGER) AS days, r.at_risk, r.ended, product(1 - e.ended / e.at_risk) AS survival
FROM risks r JOIN risks e ON e.auto_renew = r.auto_renew AND e.days <= r.days
GROUP BY r.auto_renew, r.days, r.at_risk, r.ended
"""

CHANNEL_LIFETIME_VALUE_SQL = f"""
WITH {_DATED},
paid AS (
  SELECT msno, date_diff('month', DATE '2015-01-01', paid_on) AS m, actual_amount_paid AS amount FROM dated
  WHERE paid_on BETWEEN DATE '2015-01-01' AND DATE '2017-02-28'
),
profiles AS (
  SELECT msno, any_value(registered_via) AS registered_via FROM (SELECT DISTINCT * FROM members) GROUP BY msno HAVING count(*) = 1
),
starts AS (SELECT p.msno, registered_via, min(m) AS first_month FROM paid p LEFT JOIN profiles USING (msno) GROUP BY p.msno, registered_via),
months AS (
  SELECT registered_via, range AS months_since, count(*) AS subscribers
  FROM starts JOIN range(0, 26) ON range <= 25 - first_month GROUP BY registered_via, range
),
revenue AS (
  SELECT registered_via, m - first_month AS months_since, sum(amount) AS revenue FROM paid JOIN starts USING (msno) GROUP BY ALL
),
filled AS (
  SELECT m.*, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue FROM months m LEFT JOIN revenue r
    ON r.registered_via IS NOT DISTINCT FROM m.registered_via AND r.months_since = m.months_since
)
SELECT registered_via, CAST(months_since AS INTEGER) AS months_since, subscribers, revenue,
  sum(revenue / subscribers) OVER (PARTITION BY registered_via ORDER BY months_since) AS lifetime_value
FROM filled
"""

DISCOUNT_CHURN_EFFECT_SQL = f"""
WITH features AS ({CHURN_HISTORY_FEATURES_SQL}),
marked AS (SELECT *, coalesce(plan_list_price > actual_amount_paid, FALSE) AS discounted FROM features),
paired AS (
  SELECT d.month, d.msno, d.payment_plan_days, d.is_churn, avg(o.is_churn) AS expected
  FROM marked d LEFT JOIN marked o ON NOT o.discounted AND o.month = d.month
    AND o.payment_plan_days IS NOT DISTINCT FROM d.payment_plan_days
    AND o.payment_method_id IS NOT DISTINCT FROM d.payment_method_id
    AND o.is_auto_renew IS NOT DISTINCT FROM d.is_auto_renew
  WHERE d.discounted GROUP BY d.month, d.msno, d.payment_plan_days, d.is_churn
),
plans AS (
  SELECT payment_plan_days, count(*) AS discounted_rows, count(expected) AS compared_rows,
    count(*) FILTER (is_churn = 1 AND expected IS NOT NULL) AS churners, coalesce(sum(expected), 0.0) AS expected_churners
  FROM paired GROUP BY payment_plan_days
)
SELECT *, CASE WHEN expected_churners > 0 THEN churners / expected_churners END AS churn_ratio FROM plans
"""
