"""Report queries over a folder of coupon tables.

Each function takes a session and the folder holding the Parquet tables
(`online_log.parquet`, `offline_log.parquet`, ...) and returns a lazy
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.operators import customers
from couponspark.operators import offline as off
from couponspark.operators import online as on
from couponspark.sources import logs


def normalize_online_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed online log: missing markers become NULL, strict yyyyMMdd dates; one row per input row."""
    return logs.online_log(spark, tables_dir)


def normalize_offline_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offline log; distance becomes an int when it is integer text."""
    return logs.offline_log(spark, tables_dir)


def normalize_scoring_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed scoring receipts."""
    return logs.scoring_receipts(spark, tables_dir)


def consumption_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online record with 0/1 flags for negative, normal and positive."""
    return on.consumption_flags(logs.online_log(spark, tables_dir))


def merchant_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per online merchant: negative, normal and positive record counts."""
    return on.merchant_consumption(logs.online_log(spark, tables_dir))


def coupon_use_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses per online coupon id, fixed-price deals excluded."""
    return on.coupon_use_counts(logs.online_log(spark, tables_dir))


def top_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used online coupons, ranked 1..10."""
    return on.top_coupons(coupon_use_counts(spark, tables_dir))


def merchants_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten merchants of the merchant counts when ids sort as text."""
    return on.merchants_by_id(merchant_consumption(spark, tables_dir))


def merchant_positive_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of redemptions among each merchant's classified records, rounded half up to 4 places."""
    return on.merchant_positive_ratio(merchant_consumption(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten merchants with the highest redemption share, ranked 1..10."""
    return on.top_merchants(merchant_positive_ratio(spark, tables_dir))


def merchant_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every online merchant with classified records, ranked by redemption share then id."""
    return on.merchant_ranking(merchant_positive_ratio(spark, tables_dir))


def monthly_top_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most used online coupons of each month of use."""
    return on.monthly_top_coupons(logs.online_log(spark, tables_dir))


def fixed_deal_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: fixed-price redemptions versus coupon redemptions."""
    return on.fixed_deal_usage(logs.online_log(spark, tables_dir))


def user_online_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per online user: records per action code."""
    return on.user_online_action_counts(logs.online_log(spark, tables_dir))


def approx_distinct_users_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct users per online merchant."""
    return on.approx_distinct_users_per_merchant(logs.online_log(spark, tables_dir))


def coupon_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline coupon: share of redemptions early, mid and late in the month."""
    return off.coupon_time_distribution(logs.offline_log(spark, tables_dir))


def offline_merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline merchant: receipts, redemptions, 15-day redemptions, plain purchases, users, rate."""
    return off.offline_merchant_profile(logs.offline_log(spark, tables_dir))


def coupon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline coupon: receipts, redemptions, receiving span, receivers and 15-day rate."""
    return off.coupon_profile(logs.offline_log(spark, tables_dir))


def user_redemption_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline user: receipts, 15-day redemptions, plain purchases, merchants, rate."""
    return off.user_redemption_profile(logs.offline_log(spark, tables_dir))


def user_coupon_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: coupons received, coupons received more than once, and use rates of each kind."""
    return off.user_coupon_reuse(logs.offline_log(spark, tables_dir))


def redemption_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline redemptions per delay in days, with the cumulative share."""
    return off.redemption_delay_histogram(logs.offline_log(spark, tables_dir))


def approx_redemption_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile redemption delay."""
    return off.approx_redemption_delay_quantiles(logs.offline_log(spark, tables_dir))


def daily_offline_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: offline coupons received, used and purchases without coupon."""
    return off.daily_offline_activity(logs.offline_log(spark, tables_dir))


def discount_term_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-day redemption rate of offline receipts per discount text."""
    return off.discount_term_redemption(logs.offline_log(spark, tables_dir))


def distance_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-day redemption rate of offline receipts per distance index."""
    return off.distance_redemption(logs.offline_log(spark, tables_dir))


def weekday_redemption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-day redemption rate of offline receipts per weekday of receipt."""
    return off.weekday_redemption(logs.offline_log(spark, tables_dir))


def merchant_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline merchant and receipt month: receipts, 15-day redemptions, rate."""
    return off.merchant_monthly_trend(logs.offline_log(spark, tables_dir))


def cross_channel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users present in both logs with their record and redemption counts per channel."""
    return off.cross_channel_users(logs.online_log(spark, tables_dir), logs.offline_log(spark, tables_dir))


def coupon_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offline merchant: customers won with a coupon and others, and how many came back."""
    return customers.coupon_customer_retention(logs.offline_log(spark, tables_dir))


def online_to_offline_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and class of online record: users, and those who bought in a shop within 15 days."""
    return customers.online_to_offline_conversion(logs.online_log(spark, tables_dir), logs.offline_log(spark, tables_dir))


def labelled_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offline coupon receipt with its 15-day redemption label."""
    return off.labelled_receipts(logs.offline_log(spark, tables_dir))
