"""Every deterministic job equals its reference SQL, on clean and on odd data."""

from __future__ import annotations

import os

import pytest

from churnscope.plans import features, history_jobs, model_table, oracle, reports
from tests.compare import check_against_sql
from tests.conftest import data_root

CASES = {
    "model_tables": (model_table.model_tables, oracle.MODEL_TABLES_SQL),
    "churn_rate_by_channel": (reports.churn_rate_by_channel, oracle.CHURN_RATE_BY_CHANNEL_SQL),
    "clean_members": (model_table.clean_members, oracle.CLEAN_MEMBERS_SQL),
    "main_segment_members": (history_jobs.main_segment_members, oracle.MAIN_SEGMENT_MEMBERS_SQL),
    "city_segment_share": (history_jobs.city_segment_share, oracle.CITY_SEGMENT_SHARE_SQL),
    "profile_counts": (history_jobs.profile_counts, oracle.PROFILE_COUNTS_SQL),
    "payment_recency_rank": (history_jobs.payment_recency_rank, oracle.PAYMENT_RECENCY_RANK_SQL),
    "latest_payments": (history_jobs.latest_payments, oracle.LATEST_PAYMENTS_SQL),
    "previous_payments": (history_jobs.previous_payments, oracle.PREVIOUS_PAYMENTS_SQL),
    "subscriber_snapshot": (model_table.subscriber_snapshot, oracle.SUBSCRIBER_SNAPSHOT_SQL),
    "clean_snapshot": (model_table.clean_snapshot, oracle.CLEAN_SNAPSHOT_SQL),
    "ambiguous_snapshot_rows": (history_jobs.ambiguous_snapshot_rows, oracle.AMBIGUOUS_SNAPSHOT_ROWS_SQL),
    "ambiguous_subscribers": (history_jobs.ambiguous_subscribers, oracle.AMBIGUOUS_SUBSCRIBERS_SQL),
    "entity_conflicts": (history_jobs.entity_conflicts, oracle.ENTITY_CONFLICTS_SQL),
    "duplicate_date_groups": (history_jobs.duplicate_date_groups, oracle.DUPLICATE_DATE_GROUPS_SQL),
    "duplicate_payment_day_groups": (
        history_jobs.duplicate_payment_day_groups,
        oracle.DUPLICATE_PAYMENT_DAY_GROUPS_SQL,
    ),
    "activity_totals": (model_table.activity_totals, oracle.ACTIVITY_TOTALS_SQL),
    "labelled_activity": (model_table.labelled_activity, oracle.LABELLED_ACTIVITY_SQL),
    "model_table_funnel": (model_table.model_table_funnel, oracle.MODEL_TABLE_FUNNEL_SQL),
    "table_summary": (history_jobs.table_summary_job, oracle.TABLE_SUMMARY_SQL),
    "date_validity_report": (history_jobs.date_validity_report, oracle.DATE_VALIDITY_REPORT_SQL),
    "churn_rate_by_group": (reports.churn_rate_by_group, oracle.CHURN_RATE_BY_GROUP_SQL),
    "high_risk_channels": (reports.high_risk_channels, oracle.HIGH_RISK_CHANNELS_SQL),
    "high_risk_payment_methods": (reports.high_risk_payment_methods, oracle.HIGH_RISK_PAYMENT_METHODS_SQL),
    "churn_rate_by_registration_month": (
        reports.churn_rate_by_registration_month,
        oracle.CHURN_RATE_BY_REGISTRATION_MONTH_SQL,
    ),
    "registration_month_rate_bands": (
        reports.registration_month_rate_bands,
        oracle.REGISTRATION_MONTH_RATE_BANDS_SQL,
    ),
    "mean_interval": (reports.mean_interval, oracle.MEAN_INTERVAL_SQL),
    "mean_interval_any_level": (reports.mean_interval_any_level, oracle.MEAN_INTERVAL_ANY_LEVEL_SQL),
    "flag_distribution": (reports.flag_distribution, oracle.FLAG_DISTRIBUTION_SQL),
    "cancel_renew_churn_crosstab": (reports.cancel_renew_churn_crosstab, oracle.CANCEL_RENEW_CHURN_CROSSTAB_SQL),
    "age_bucket_churn": (reports.age_bucket_churn, oracle.AGE_BUCKET_CHURN_SQL),
    "listening_time_histogram": (reports.listening_time_histogram, oracle.LISTENING_TIME_HISTOGRAM_SQL),
    "rule_classification_metrics": (reports.rule_classification_metrics, oracle.RULE_CLASSIFICATION_METRICS_SQL),
    "rule_roc_auc": (reports.rule_roc_auc, oracle.RULE_ROC_AUC_SQL),
    "rule_prediction_agreement": (reports.rule_prediction_agreement, oracle.RULE_PREDICTION_AGREEMENT_SQL),
    "churn_rate_by_payment_month": (reports.churn_rate_by_payment_month, oracle.CHURN_RATE_BY_PAYMENT_MONTH_SQL),
    "payment_month_rate_bands": (reports.payment_month_rate_bands, oracle.PAYMENT_MONTH_RATE_BANDS_SQL),
    "churn_rate_by_plan_and_method": (
        reports.churn_rate_by_plan_and_method,
        oracle.CHURN_RATE_BY_PLAN_AND_METHOD_SQL,
    ),
    "churn_rate_by_usage_band": (reports.churn_rate_by_usage_band, oracle.CHURN_RATE_BY_USAGE_BAND_SQL),
    "churn_rate_by_tenure": (reports.churn_rate_by_tenure, oracle.CHURN_RATE_BY_TENURE_SQL),
    "renewal_gap_distribution": (reports.renewal_gap_distribution, oracle.RENEWAL_GAP_DISTRIBUTION_SQL),
    "label_index": (reports.label_index, oracle.LABEL_INDEX_SQL),
    "model_table_preview": (model_table.model_table_preview, oracle.MODEL_TABLE_PREVIEW_SQL),
    "payment_features": (features.payment_features, oracle.PAYMENT_FEATURES_SQL),
    "usage_features": (features.usage_features, oracle.USAGE_FEATURES_SQL),
    "feature_tables": (features.feature_tables, oracle.FEATURE_TABLES_SQL),
    "cutoff_model_tables": (
        lambda spark, d: model_table.prepare_from(spark, d, payment_cutoff=20170131).model_table(),
        oracle.CUTOFF_MODEL_TABLES_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_split_matches_reference_sql(spark, medium_dir):
    from churnscope.plans import modeling

    check_against_sql(modeling.train_test_split(spark, medium_dir), medium_dir, modeling.TRAIN_TEST_SPLIT_SQL)
