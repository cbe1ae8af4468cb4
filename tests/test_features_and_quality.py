"""Feature, quality, delivered-file and merge queries against their SQL restatements."""

import pytest

from couponspark.operators import features as fe
from couponspark.operators import incremental as inc
from couponspark.operators import quality as qu
from couponspark.plans import jobs as J
from couponspark.plans import modeling as M
from couponspark.sources import landing
from tests.oracle import assert_same, duck

CASES = [
    (M.split_receipts, fe.SPLIT_RECEIPTS_SQL),
    (M.user_history, fe.USER_HISTORY_SQL),
    (M.merchant_history, fe.MERCHANT_HISTORY_SQL),
    (M.user_merchant_history, fe.USER_MERCHANT_HISTORY_SQL),
    (M.training_feature_table, fe.TRAINING_FEATURE_TABLE_SQL),
    (M.validation_feature_table, fe.VALIDATION_FEATURE_TABLE_SQL),
    (M.scoring_feature_table, fe.SCORING_FEATURE_TABLE_SQL),
    (M.feature_vectors, fe.FEATURE_VECTORS_SQL),
    (M.class_weights, fe.CLASS_WEIGHTS_SQL),
    (M.label_balance, fe.LABEL_BALANCE_SQL),
    (M.cold_start_coverage, fe.COLD_START_COVERAGE_SQL),
    (M.discount_features, fe.DISCOUNT_FEATURES_SQL),
    (M.calendar_features, fe.CALENDAR_FEATURES_SQL),
    (J.log_quality_report, qu.LOG_QUALITY_REPORT_SQL),
    (J.duplicate_record_counts, qu.DUPLICATE_RECORD_COUNTS_SQL),
    (J.quarantine_offline_rows, qu.QUARANTINE_OFFLINE_ROWS_SQL),
    (J.ingestion_lag_histogram, qu.INGESTION_LAG_HISTOGRAM_SQL),
    (J.ingest_online_lines, landing.INGEST_ONLINE_LINES_SQL),
    (J.landing_file_summary, landing.LANDING_FILE_SUMMARY_SQL),
    (J.merchant_consumption_upsert, inc.MERCHANT_CONSUMPTION_UPSERT_SQL),
    (J.incremental_merchant_report, inc.INCREMENTAL_MERCHANT_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)
