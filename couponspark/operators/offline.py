"""Reports over the typed offline (in-store) log.

A receipt is a row with a coupon. It is redeemed within 15 days when both
dates are known and use falls at most 15 days after receipt (earlier use
counts too). That rule is the model's label and the basis of every rate here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponspark.functions import sql_text as q
from couponspark.functions.columns import exprs, half_up_sql, label_sql, period_sql, ratio_sql


COUPON = "coupon_id IS NOT NULL"
USED = "date_used IS NOT NULL"
LABEL = label_sql()


def with_label(offline: DataFrame) -> DataFrame:
    """Adds `label`: 1 when redeemed within 15 days of receipt, else 0 (never NULL)."""
    return offline.selectExpr("*", f"{LABEL} AS label")


def receipts(offline: DataFrame) -> DataFrame:
    """Coupon receipts (used or not) with their label: the modelling population."""
    return with_label(offline.filter(COUPON))


def labelled_receipts(offline: DataFrame) -> DataFrame:
    return receipts(offline).selectExpr(
        "user_id", "merchant_id", "coupon_id", "discount_rate", "distance",
        "date_received", "date_used", "CAST(label AS INT) AS label",
    )


def redemptions(offline: DataFrame) -> DataFrame:
    """Coupon rows with a known use date (no special case for fixed-price deals)."""
    return offline.filter(f"{COUPON} AND {USED}")


def coupon_time_distribution(offline: DataFrame) -> DataFrame:
    """Per coupon, share of its redemptions in the early, mid and late part of a month."""
    period = period_sql("dayofmonth(date_used)")
    return (
        redemptions(offline)
        .groupBy("coupon_id")
        .agg(*exprs(
            _early=f"count_if({period} = 'early')",
            _mid=f"count_if({period} = 'mid')",
            _late=f"count_if({period} = 'late')",
            _n="count(1)",
        ))
        .selectExpr(
            "coupon_id",
            f"{half_up_sql('_early', '_n')} AS early_prob",
            f"{half_up_sql('_mid', '_n')} AS mid_prob",
            f"{half_up_sql('_late', '_n')} AS late_prob",
        )
    )


def offline_merchant_profile(offline: DataFrame) -> DataFrame:
    """Per merchant: receipts, redemptions, 15-day redemptions, plain purchases, distinct users, rate."""
    return (
        offline.groupBy("merchant_id")
        .agg(*exprs(
            receipts=f"count_if({COUPON})",
            redemptions=f"count_if({COUPON} AND {USED})",
            redeemed_15d=f"count_if({COUPON} AND {LABEL} = 1)",
            plain_purchases=f"count_if(NOT {COUPON} AND {USED})",
            distinct_users="count(DISTINCT user_id)",
        ))
        .selectExpr("*", f"{ratio_sql('redeemed_15d', 'receipts')} AS rate")
    )


def coupon_profile(offline: DataFrame) -> DataFrame:
    """Per coupon: receipts, redemptions, 15-day redemptions, receiving span, distinct receivers, rate."""
    return (
        offline.filter(COUPON)
        .groupBy("coupon_id")
        .agg(*exprs(
            receipts="count(1)",
            redemptions=f"count_if({USED})",
            redeemed_15d=f"count_if({LABEL} = 1)",
            first_received="min(date_received)",
            last_received="max(date_received)",
            distinct_users="count(DISTINCT user_id)",
        ))
        .selectExpr("*", f"{ratio_sql('redeemed_15d', 'receipts')} AS rate")
    )


def user_redemption_profile(offline: DataFrame) -> DataFrame:
    """Per user: receipts, 15-day redemptions, plain purchases, distinct merchants, rate."""
    return (
        offline.groupBy("user_id")
        .agg(*exprs(
            receipts=f"count_if({COUPON})",
            redeemed_15d=f"count_if({COUPON} AND {LABEL} = 1)",
            plain_purchases=f"count_if(NOT {COUPON} AND {USED})",
            distinct_merchants="count(DISTINCT merchant_id)",
        ))
        .selectExpr("*", f"{ratio_sql('redeemed_15d', 'receipts')} AS rate")
    )


def user_coupon_reuse(offline: DataFrame) -> DataFrame:
    """Per user: coupons received, those received more than once, and how often they were used.

    Receipts are first counted per (user, coupon), then per user, so a busy
    user's coupons are spread over the first shuffle and the second one sees a
    single row per (user, coupon). `repeated_rate` is the share of receipts of
    repeated coupons that were used; `single_rate` the same for coupons
    received once (NULL when the user has none of that kind).
    """
    per_coupon = offline.filter(COUPON).groupBy("user_id", "coupon_id").agg(*exprs(
        receipts="count(1)", used=f"count_if({USED})",
    ))
    per_user = per_coupon.groupBy("user_id").agg(*exprs(
        coupons="count(1)",
        repeated_coupons="count_if(receipts > 1)",
        repeated_receipts="CAST(coalesce(sum(CASE WHEN receipts > 1 THEN receipts END), 0) AS BIGINT)",
        repeated_used="CAST(coalesce(sum(CASE WHEN receipts > 1 THEN used END), 0) AS BIGINT)",
        single_used="count_if(receipts = 1 AND used = 1)",
    ))
    return per_user.selectExpr(
        "*",
        f"{ratio_sql('repeated_used', 'repeated_receipts')} AS repeated_rate",
        f"{ratio_sql('single_used', 'coupons - repeated_coupons')} AS single_rate",
    )


def redemption_delays(offline: DataFrame) -> DataFrame:
    """delay_days (use minus receipt, may be negative) of coupon rows with both dates known."""
    return offline.filter(f"{COUPON} AND date_received IS NOT NULL AND {USED}").selectExpr(
        "datediff(date_used, date_received) AS delay_days"
    )


def redemption_delay_histogram(offline: DataFrame) -> DataFrame:
    """Rows per delay and the cumulative share up to each delay.

    The running sum runs over the aggregated histogram, one row per distinct
    delay, which the calendar span of the log bounds; the rows themselves
    are only counted, in parallel.
    """
    hist = redemption_delays(offline).groupBy("delay_days").agg(*exprs(redemptions="count(1)"))
    return hist.selectExpr(
        "delay_days",
        "redemptions",
        "sum(redemptions) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        " / sum(redemptions) OVER () AS cumulative_share",
    )


def approx_redemption_delay_quantiles(offline: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate delay quantiles from mergeable sketches (relative rank error 1/accuracy)."""
    qs = ", ".join(f"{float(q)}D" for q in quantiles)
    est = redemption_delays(offline).agg(*exprs(_q=f"percentile_approx(delay_days, array({qs}), {accuracy})"))
    return est.selectExpr(f"inline(arrays_zip(array({qs}), _q))").toDF("quantile", "delay_days").selectExpr(
        "quantile", "CAST(delay_days AS INT) AS delay_days"
    )


def daily_offline_activity(offline: DataFrame) -> DataFrame:
    """Per day: coupons received, coupons used and purchases without coupon (one scan)."""
    events = (
        "inline(array("
        f"named_struct('day', date_received, 'kind', CASE WHEN {COUPON} THEN 'received' END), "
        f"named_struct('day', date_used, 'kind', CASE WHEN {COUPON} THEN 'used' ELSE 'plain' END)))"
    )
    return (
        offline.selectExpr(events)
        .filter("day IS NOT NULL AND kind IS NOT NULL")
        .groupBy("day")
        .agg(*exprs(
            received="count_if(kind = 'received')",
            used="count_if(kind = 'used')",
            plain_purchases="count_if(kind = 'plain')",
        ))
    )


def _rate_by(offline: DataFrame, key_sql: str, name: str) -> DataFrame:
    return (
        receipts(offline)
        .selectExpr(f"{key_sql} AS {name}", "label")
        .groupBy(name)
        .agg(*exprs(receipts="count(1)", redeemed_15d="CAST(sum(label) AS BIGINT)"))
        .selectExpr("*", f"{ratio_sql('redeemed_15d', 'receipts')} AS rate")
    )


def discount_term_redemption(offline: DataFrame) -> DataFrame:
    """15-day redemption rate per exact discount text (missing terms form one NULL group)."""
    return _rate_by(offline, "discount_rate", "discount_rate")


def distance_redemption(offline: DataFrame) -> DataFrame:
    """15-day redemption rate per distance index (missing distance forms one NULL group)."""
    return _rate_by(offline, "distance", "distance")


def weekday_redemption(offline: DataFrame) -> DataFrame:
    """15-day redemption rate per weekday of receipt, Sunday = 1 (missing date: NULL group)."""
    return _rate_by(offline, "dayofweek(date_received)", "day_of_week")


def merchant_monthly_trend(offline: DataFrame) -> DataFrame:
    """Per merchant and month of receipt: receipts, 15-day redemptions and rate."""
    return (
        receipts(offline)
        .filter("date_received IS NOT NULL")
        .selectExpr("merchant_id", "CAST(trunc(date_received, 'month') AS DATE) AS month", "label")
        .groupBy("merchant_id", "month")
        .agg(*exprs(receipts="count(1)", redeemed_15d="CAST(sum(label) AS BIGINT)"))
        .selectExpr("*", f"{ratio_sql('redeemed_15d', 'receipts')} AS rate")
    )


def cross_channel_users(online: DataFrame, offline: DataFrame) -> DataFrame:
    """Users in both logs with record and redemption counts per channel.

    Both sides are aggregated to one row per user before the join, so the
    join moves user summaries, not log rows.
    """
    positive = f"count_if({COUPON} AND {USED})"
    on = online.groupBy("user_id").agg(*exprs(online_records="count(1)", online_positive=positive))
    off = offline.groupBy("user_id").agg(*exprs(offline_records="count(1)", offline_redeemed=positive))
    return on.join(off, "user_id", "inner").select(
        "user_id", "online_records", "offline_records", "online_positive", "offline_redeemed"
    )


# DuckDB statements restating the reports above over the raw `offline_log` view.

_LABEL = q.label()

NORMALIZE_OFFLINE_LOG_SQL = f"""WITH {q.OFFLINE} SELECT * FROM offline"""

LABELLED_RECEIPTS_SQL = f"""WITH {q.OFFLINE}, {q.RECEIPTS}
SELECT user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used, label FROM receipts"""

COUPON_TIME_DISTRIBUTION_SQL = f"""WITH {q.OFFLINE}, used AS (
  SELECT coupon_id, dayofmonth(date_used) AS d FROM offline
  WHERE coupon_id IS NOT NULL AND date_used IS NOT NULL), c AS (
  SELECT coupon_id, {q.cnt('d <= 10')} AS e, {q.cnt('d > 10 AND d <= 20')} AS m, {q.cnt('d > 20')} AS l,
         CAST(count(*) AS BIGINT) AS n FROM used GROUP BY coupon_id)
SELECT coupon_id, {q.half_up('e', 'n')} AS early_prob, {q.half_up('m', 'n')} AS mid_prob,
       {q.half_up('l', 'n')} AS late_prob FROM c"""

OFFLINE_MERCHANT_PROFILE_SQL = f"""WITH {q.OFFLINE}, p AS (
  SELECT merchant_id, {q.cnt('coupon_id IS NOT NULL')} AS receipts,
         {q.cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS redemptions,
         {q.cnt(f'coupon_id IS NOT NULL AND {_LABEL} = 1')} AS redeemed_15d,
         {q.cnt('coupon_id IS NULL AND date_used IS NOT NULL')} AS plain_purchases,
         CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
  FROM offline GROUP BY merchant_id)
SELECT *, {q.ratio('redeemed_15d', 'receipts')} AS rate FROM p"""

COUPON_PROFILE_SQL = f"""WITH {q.OFFLINE}, p AS (
  SELECT coupon_id, CAST(count(*) AS BIGINT) AS receipts,
         {q.cnt('date_used IS NOT NULL')} AS redemptions,
         {q.cnt(f'{_LABEL} = 1')} AS redeemed_15d,
         min(date_received) AS first_received, max(date_received) AS last_received,
         CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users
  FROM offline WHERE coupon_id IS NOT NULL GROUP BY coupon_id)
SELECT *, {q.ratio('redeemed_15d', 'receipts')} AS rate FROM p"""

USER_REDEMPTION_PROFILE_SQL = f"""WITH {q.OFFLINE}, p AS (
  SELECT user_id, {q.cnt('coupon_id IS NOT NULL')} AS receipts,
         {q.cnt(f'coupon_id IS NOT NULL AND {_LABEL} = 1')} AS redeemed_15d,
         {q.cnt('coupon_id IS NULL AND date_used IS NOT NULL')} AS plain_purchases,
         CAST(count(DISTINCT merchant_id) AS BIGINT) AS distinct_merchants
  FROM offline GROUP BY user_id)
SELECT *, {q.ratio('redeemed_15d', 'receipts')} AS rate FROM p"""

USER_COUPON_REUSE_SQL = f"""WITH {q.OFFLINE}, c AS (
  SELECT user_id, coupon_id, count(*) AS receipts, {q.cnt('date_used IS NOT NULL')} AS used
  FROM offline WHERE coupon_id IS NOT NULL GROUP BY user_id, coupon_id),
u AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS coupons, {q.cnt('receipts > 1')} AS repeated_coupons,
         CAST(coalesce(sum(receipts) FILTER (WHERE receipts > 1), 0) AS BIGINT) AS repeated_receipts,
         CAST(coalesce(sum(used) FILTER (WHERE receipts > 1), 0) AS BIGINT) AS repeated_used,
         {q.cnt('receipts = 1 AND used = 1')} AS single_used
  FROM c GROUP BY user_id)
SELECT *, {q.ratio('repeated_used', 'repeated_receipts')} AS repeated_rate,
       {q.ratio('single_used', 'coupons - repeated_coupons')} AS single_rate FROM u"""

REDEMPTION_DELAY_HISTOGRAM_SQL = f"""WITH {q.OFFLINE}, h AS (
  SELECT CAST(date_used - date_received AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS redemptions
  FROM offline WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL AND date_used IS NOT NULL
  GROUP BY 1)
SELECT delay_days, redemptions,
       CAST(sum(redemptions) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / sum(redemptions) OVER () AS cumulative_share
FROM h"""

DAILY_OFFLINE_ACTIVITY_SQL = f"""WITH {q.OFFLINE}, e AS (
  SELECT date_received AS day, 'received' AS kind FROM offline WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL
  UNION ALL
  SELECT date_used, CASE WHEN coupon_id IS NOT NULL THEN 'used' ELSE 'plain' END FROM offline WHERE date_used IS NOT NULL)
SELECT day, {q.cnt("kind = 'received'")} AS received, {q.cnt("kind = 'used'")} AS used,
       {q.cnt("kind = 'plain'")} AS plain_purchases
FROM e GROUP BY day"""


def _rate_by_sql(key: str, name: str) -> str:
    return f"""WITH {q.OFFLINE}, {q.RECEIPTS}, g AS (
  SELECT {key} AS {name}, CAST(count(*) AS BIGINT) AS receipts, CAST(sum(label) AS BIGINT) AS redeemed_15d
  FROM receipts GROUP BY 1)
SELECT *, {q.ratio('redeemed_15d', 'receipts')} AS rate FROM g"""


DISCOUNT_TERM_REDEMPTION_SQL = _rate_by_sql("discount_rate", "discount_rate")
DISTANCE_REDEMPTION_SQL = _rate_by_sql("distance", "distance")
WEEKDAY_REDEMPTION_SQL = _rate_by_sql("CAST(dayofweek(date_received) + 1 AS INTEGER)", "day_of_week")

MERCHANT_MONTHLY_TREND_SQL = f"""WITH {q.OFFLINE}, {q.RECEIPTS}, g AS (
  SELECT merchant_id, CAST(date_trunc('month', date_received) AS DATE) AS month,
         CAST(count(*) AS BIGINT) AS receipts, CAST(sum(label) AS BIGINT) AS redeemed_15d
  FROM receipts WHERE date_received IS NOT NULL GROUP BY 1, 2)
SELECT *, {q.ratio('redeemed_15d', 'receipts')} AS rate FROM g"""

CROSS_CHANNEL_USERS_SQL = f"""WITH {q.ONLINE}, {q.OFFLINE}, a AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS online_records,
         {q.cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS online_positive
  FROM online GROUP BY user_id), b AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS offline_records,
         {q.cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS offline_redeemed
  FROM offline GROUP BY user_id)
SELECT user_id, online_records, offline_records, online_positive, offline_redeemed FROM a JOIN b USING (user_id)"""
