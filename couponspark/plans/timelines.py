"""Queries on shop and customer timelines over a folder of coupon tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.operators import customers, reach, timelines
from couponspark.operators.context import with_receipt_context
from couponspark.operators.offline import receipts
from couponspark.session import new_run_dir
from couponspark.sources import logs


def online_user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each online user: spells of activity separated by more than 15 quiet days."""
    return timelines.online_user_visits(logs.online_log(spark, tables_dir))


def outstanding_coupons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and day with a change: coupons handed out that still wait to be used."""
    return timelines.outstanding_coupons(logs.offline_log(spark, tables_dir))


def missed_coupon_uses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: purchases without coupon by customers who held an unused coupon of the merchant."""
    return timelines.missed_coupon_uses(logs.offline_log(spark, tables_dir))


def redemption_latest_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offline redemption with the latest receipt of that coupon its customer held."""
    return timelines.redemption_latest_receipt(logs.offline_log(spark, tables_dir))


def unused_coupon_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount term: the share of coupons still unused n days after receipt."""
    return timelines.unused_coupon_curve(logs.offline_log(spark, tables_dir))


def merchant_offer_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: from which day to which day it offered which discount terms."""
    return timelines.merchant_offer_periods(logs.offline_log(spark, tables_dir))


def purchases_around_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount term: purchases per receipt on each day around the receipt."""
    return timelines.purchases_around_receipt(logs.offline_log(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shop customer graded by recency, frequency and coupon use."""
    return customers.customer_segments(logs.offline_log(spark, tables_dir))


def merchants_with_common_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of merchants used by the same customers, and how far beyond chance."""
    return customers.merchants_with_common_customers(logs.offline_log(spark, tables_dir))


def receipt_context_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past and scoring receipt with what was known about its customer on that day."""
    offline = logs.offline_log(spark, tables_dir)
    columns = ("user_id", "merchant_id", "coupon_id", "date_received")
    received = receipts(offline).selectExpr("'offline_log' AS source", *columns).unionByName(
        logs.scoring_receipts(spark, tables_dir).selectExpr("'scoring_receipts' AS source", *columns)
    )
    return with_receipt_context(received, offline, logs.online_log(spark, tables_dir))


def user_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores daily user sketches of both logs, then estimates the users of the last 7, 30 and 90 days from them."""
    path = new_run_dir(spark, "daily-users")
    reach.write_daily_users({"online": logs.online_log(spark, tables_dir), "offline": logs.offline_log(spark, tables_dir)}, path)
    return reach.rolling_reach(reach.read_daily_users(spark, path))
