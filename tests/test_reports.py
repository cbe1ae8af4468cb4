"""Every report against its SQL restatement, on regular and on deliberately dirty tables."""

import pytest

from couponspark.operators import offline as off
from couponspark.operators import online as on
from couponspark.plans import reports as R
from tests.oracle import assert_same, duck

CASES = [
    (R.normalize_online_log, on.NORMALIZE_ONLINE_LOG_SQL),
    (R.normalize_offline_log, off.NORMALIZE_OFFLINE_LOG_SQL),
    (R.consumption_flags, on.CONSUMPTION_FLAGS_SQL),
    (R.merchant_consumption, on.MERCHANT_CONSUMPTION_SQL),
    (R.coupon_use_counts, on.COUPON_USE_COUNTS_SQL),
    (R.top_coupons, on.TOP_COUPONS_SQL),
    (R.merchants_by_id, on.MERCHANTS_BY_ID_SQL),
    (R.merchant_positive_ratio, on.MERCHANT_POSITIVE_RATIO_SQL),
    (R.top_merchants, on.TOP_MERCHANTS_SQL),
    (R.merchant_ranking, on.MERCHANT_RANKING_SQL),
    (R.monthly_top_coupons, on.MONTHLY_TOP_COUPONS_SQL),
    (R.fixed_deal_usage, on.FIXED_DEAL_USAGE_SQL),
    (R.user_online_action_counts, on.USER_ONLINE_ACTION_COUNTS_SQL),
    (R.labelled_receipts, off.LABELLED_RECEIPTS_SQL),
    (R.coupon_time_distribution, off.COUPON_TIME_DISTRIBUTION_SQL),
    (R.offline_merchant_profile, off.OFFLINE_MERCHANT_PROFILE_SQL),
    (R.coupon_profile, off.COUPON_PROFILE_SQL),
    (R.user_redemption_profile, off.USER_REDEMPTION_PROFILE_SQL),
    (R.user_coupon_reuse, off.USER_COUPON_REUSE_SQL),
    (R.redemption_delay_histogram, off.REDEMPTION_DELAY_HISTOGRAM_SQL),
    (R.daily_offline_activity, off.DAILY_OFFLINE_ACTIVITY_SQL),
    (R.discount_term_redemption, off.DISCOUNT_TERM_REDEMPTION_SQL),
    (R.distance_redemption, off.DISTANCE_REDEMPTION_SQL),
    (R.weekday_redemption, off.WEEKDAY_REDEMPTION_SQL),
    (R.merchant_monthly_trend, off.MERCHANT_MONTHLY_TREND_SQL),
    (R.cross_channel_users, off.CROSS_CHANNEL_USERS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), duck(tables), sql)
