"""Check every job with an exact result against its reference SQL query."""

from contextlib import nullcontext

import pytest

from tests.compare import assert_matches_sql, planning_for_large_data, run_jobs
from txnrisk.plans import (
    activity,
    activity_sql,
    encoding,
    encoding_sql,
    ingest,
    ingest_sql,
    investigation,
    investigation_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    screening,
    screening_sql,
)
from txnrisk.streaming import file_ingest, labels, monitoring, results_sql

SQL_BY_JOB = {
    ingest.load_payment_files: ingest_sql.LOAD_PAYMENT_FILES,
    ingest.typed_csv_load: ingest_sql.TYPED_CSV_LOAD,
    ingest.wrapped_csv_load: ingest_sql.WRAPPED_CSV_LOAD,
    ingest.incremental_file_load: ingest_sql.INCREMENTAL_FILE_LOAD,
    ingest.rejected_line_report: ingest_sql.REJECTED_LINE_REPORT,
    ingest.csv_schema_inference: ingest_sql.CSV_SCHEMA_INFERENCE,
    preparation.prepare_train_test: preparation_sql.PREPARE_TRAIN_TEST,
    preparation.split_counts: preparation_sql.SPLIT_COUNTS,
    preparation.preview_rows: preparation_sql.PREVIEW_ROWS,
    preparation.label_update_merge: preparation_sql.LABEL_UPDATE_MERGE,
    profiling.payment_schema_validation: profiling_sql.PAYMENT_SCHEMA_VALIDATION,
    profiling.laundering_rate_by_category: profiling_sql.LAUNDERING_RATE_BY_CATEGORY,
    profiling.single_feature_auc: profiling_sql.SINGLE_FEATURE_AUC,
    profiling.unseen_category_rates: profiling_sql.UNSEEN_CATEGORY_RATES,
    profiling.feature_drift_report: profiling_sql.FEATURE_DRIFT_REPORT,
    encoding.category_vocabulary: encoding_sql.CATEGORY_VOCABULARY,
    encoding.category_index_vectors: encoding_sql.CATEGORY_INDEX_VECTORS,
    encoding.small_category_recode: encoding_sql.SMALL_CATEGORY_RECODE,
    encoding.minmax_scaled_vectors: encoding_sql.MINMAX_SCALED_VECTORS,
    encoding.combined_feature_vectors: encoding_sql.COMBINED_FEATURE_VECTORS,
    encoding.all_column_vectors: encoding_sql.ALL_COLUMN_VECTORS,
    encoding.encode_feed_with_saved_stages: encoding_sql.ENCODE_FEED_WITH_SAVED_STAGES,
    activity.account_activity_features: activity_sql.ACCOUNT_ACTIVITY_FEATURES,
    screening.confusion_metrics: screening_sql.CONFUSION_METRICS,
    screening.hard_label_auc: screening_sql.HARD_LABEL_AUC,
    screening.prediction_rmse: screening_sql.PREDICTION_RMSE,
    screening.roc_auc: screening_sql.ROC_AUC,
    screening.auc_by_payment_format: screening_sql.AUC_BY_PAYMENT_FORMAT,
    screening.roc_curve_points: screening_sql.ROC_CURVE_POINTS,
    screening.average_precision: screening_sql.AVERAGE_PRECISION,
    screening.threshold_for_recall: screening_sql.THRESHOLD_FOR_RECALL,
    screening.screener_pair_comparison: screening_sql.SCREENER_PAIR_COMPARISON,
    investigation.misjudged_payments: investigation_sql.MISJUDGED_PAYMENTS,
    investigation.account_alert_summary: investigation_sql.ACCOUNT_ALERT_SUMMARY,
    investigation.daily_alert_queue: investigation_sql.DAILY_ALERT_QUEUE,
    investigation.laundering_account_groups: investigation_sql.LAUNDERING_ACCOUNT_GROUPS,
    file_ingest.stream_file_ingest: results_sql.DAILY_CURRENCY_TOTALS,
    monitoring.stream_confusion_counts: results_sql.DAILY_CONFUSION_COUNTS,
    monitoring.stream_input_monitor: results_sql.HOURLY_INPUT_PROBLEMS,
    labels.stream_label_join: results_sql.LABELLED_FEED,
}


@pytest.fixture(scope="module", params=["small_tables", "odd_tables", "empty_tables"])
def results(spark, request):
    """Return the tables and a future for each job. Edge-case tables use large-data query plans."""
    tables = request.getfixturevalue(request.param)
    with (
        planning_for_large_data(spark)
        if request.param == "odd_tables"
        else nullcontext()
    ):
        return tables, run_jobs(spark, SQL_BY_JOB, tables)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, job):
    tables, futures = results
    assert_matches_sql(futures[job].result(), tables, SQL_BY_JOB[job])
