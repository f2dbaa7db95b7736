"""Subscription-retention analytics on Spark.

The package turns four raw tables of a subscription service (subscriber
profiles, payments, daily usage logs and churn labels) into per-subscriber
model and feature tables, churn-rate reports with confidence bands, and
tuned, explained and batch-scored churn classifiers.  Every operator is a
lazy DataFrame transformation or an MLlib estimator, so the work runs on the
cluster and Catalyst plans it.

Layout:

* ``sources``   -- declared schemas, table loading, summaries and sinks.
* ``functions`` -- Column-level helpers (date parsing, codes, rounding).
* ``operators`` -- relational building blocks (history ranking, cleaning,
  quality checks, usage totals, profiling statistics, metrics).
* ``plans``     -- end-to-end jobs that read the raw tables and return or
  write their result.
* ``streaming`` -- incremental versions of the usage totals and the payment
  history state.
"""

__version__ = "0.1.0"
