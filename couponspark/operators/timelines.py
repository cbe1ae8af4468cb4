"""Shop and customer timelines: what was held, open, on offer or going on, day by day.

Every report first counts its rows per key and day. Windows then run over at most one row per key and
calendar day, so a shop, coupon or customer with a large share of the log costs one task no more than
any other. Moments are matched by running totals in day order, never by pairing all rows of a key.
Repeated rows count each time unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from couponspark.functions import sql_text as q
from couponspark.functions.columns import LABEL_HORIZON_DAYS, exprs
from couponspark.operators.offline import COUPON, USED, receipts

# A customer's visit ends when they stay quiet for longer than this many days.
QUIET_DAYS = 15
# Purchases are counted from this many days before a receipt to as many after it.
DAYS_AROUND = 15


def online_user_visits(online: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per online user: spells of activity separated by more than `quiet_days` days, numbered from 1."""
    daily = online.selectExpr(
        "user_id", "merchant_id", "coalesce(date_used, date_received) AS day", f"{COUPON} AND {USED} AS redeemed"
    ).filter("day IS NOT NULL").groupBy("user_id", "merchant_id", "day").agg(*exprs(n="count(1)", redeemed="count_if(redeemed)"))
    in_order = "OVER (PARTITION BY user_id ORDER BY day)"
    days = daily.select("user_id", "day").distinct()
    days = days.selectExpr("*", f"coalesce(datediff(day, lag(day) {in_order}) > {quiet_days}, true) AS starts")
    days = days.selectExpr("user_id", "day", f"CAST(count_if(starts) {in_order} AS INT) AS visit")
    per_merchant = daily.join(days, ["user_id", "day"]).groupBy("user_id", "visit", "merchant_id").agg(*exprs(
        first_day="min(day)", last_day="max(day)", records="sum(n)", redemptions="sum(redeemed)",
    ))
    return per_merchant.groupBy("user_id", "visit").agg(*exprs(
        first_day="min(first_day)", last_day="max(last_day)", records="sum(records)", merchants="count(1)", redemptions="sum(redemptions)",
    ))


def outstanding_coupons(offline: DataFrame) -> DataFrame:
    """Per merchant and day with a change: coupons received, closed by their use, and still waiting at its end.

    A use dated before the receipt closes it on the day of receipt; unused coupons stay open.
    """
    changes = receipts(offline).filter("date_received IS NOT NULL").selectExpr(
        "merchant_id",
        f"""explode(array(named_struct('day', date_received, 'received', 1, 'closed', 0),
            named_struct('day', IF({USED}, greatest(date_used, date_received), NULL), 'received', 0, 'closed', 1))) AS change""",
    ).select("merchant_id", "change.*").filter("day IS NOT NULL")
    days = changes.groupBy("merchant_id", "day").agg(*exprs(received="sum(received)", closed="sum(closed)"))
    return days.selectExpr("*", "sum(received - closed) OVER (PARTITION BY merchant_id ORDER BY day) AS outstanding")


def missed_coupon_uses(offline: DataFrame, days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Per merchant: purchases without coupon, and those by customers holding an unused coupon of the merchant.

    A coupon is held from its receipt to `days` days later, but only before the day of its use.
    """
    held_until = f"least(date_add(date_received, {days}), date_sub(date_used, 1))"  # least skips a missing use
    received = offline.filter(f"{COUPON} AND date_received IS NOT NULL").selectExpr(
        "merchant_id", "user_id", "date_received AS day", f"{held_until} AS held_until", "0 AS plain"
    )
    bought = offline.filter(f"{USED} AND NOT ({COUPON})").selectExpr(
        "merchant_id", "user_id", "date_used AS day", "CAST(NULL AS DATE) AS held_until", "1 AS plain"
    )
    daily = received.unionByName(bought).groupBy("merchant_id", "user_id", "day").agg(*exprs(held_until="max(held_until)", plain="sum(plain)"))
    held = daily.selectExpr(
        "merchant_id", "plain", "coalesce(max(held_until) OVER (PARTITION BY merchant_id, user_id ORDER BY day) >= day, false) AS held"
    ).filter("plain > 0")
    return held.groupBy("merchant_id").agg(*exprs(
        plain_purchases="sum(plain)", coupon_held="sum(IF(held, plain, 0))", held_share="sum(IF(held, plain, 0)) / sum(plain)",
    ))


def redemption_latest_receipt(offline: DataFrame) -> DataFrame:
    """Every offline redemption with the latest receipt of that coupon its customer held by then.

    The logged receipt may be an older one. possible_receipts counts all receipts of the coupon by the same
    user up to the day of use; latest_received and days_to_use are NULL when there is none.
    """
    labelled = receipts(offline)
    used = labelled.filter(USED).select("user_id", "merchant_id", "coupon_id", "date_received", "date_used", "label")
    received = labelled.filter("date_received IS NOT NULL").selectExpr("user_id", "coupon_id", "date_received AS day", "1 AS n")
    days = received.unionByName(used.selectExpr("user_id", "coupon_id", "date_used AS day", "0 AS n"))
    days = days.groupBy("user_id", "coupon_id", "day").agg(*exprs(n="sum(n)"))
    so_far = "OVER (PARTITION BY user_id, coupon_id ORDER BY day)"
    held = days.selectExpr(
        "user_id", "coupon_id", "day AS date_used", f"sum(n) {so_far} AS possible_receipts",
        f"max(IF(n > 0, day, NULL)) {so_far} AS latest_received",
    )
    return used.join(held, ["user_id", "coupon_id", "date_used"]).selectExpr(
        "user_id", "merchant_id", "coupon_id", "date_received", "date_used", "label",
        "possible_receipts", "latest_received", "datediff(date_used, latest_received) AS days_to_use",
    )


def unused_coupon_curve(offline: DataFrame) -> DataFrame:
    """Per discount term: the share of coupons still unused n days after receipt (a survival curve).

    Coupons unused when the log ends were only watched until then, so they count among those at risk up to
    that day and not as never used. A use dated before the receipt counts as a wait of 0 days.
    """
    received = receipts(offline).filter("date_received IS NOT NULL")
    end = received.selectExpr("max(greatest(date_received, date_used)) AS day").first().day
    last = F.lit(end).cast("date")
    wait = F.when(F.expr(USED), F.greatest(F.datediff("date_used", "date_received"), F.lit(0))).otherwise(F.datediff(last, "date_received"))
    waits = received.select("discount_rate", wait.alias("days"), F.expr(f"{USED} AS used"))
    waits = waits.groupBy("discount_rate", "days").agg(*exprs(n="count(1)", used="count_if(used)"))
    waits = waits.selectExpr("*", "sum(n) OVER (PARTITION BY discount_rate ORDER BY days DESC) AS at_risk")
    unused = F.product(F.expr("1 - used / at_risk")).over(Window.partitionBy("discount_rate").orderBy("days"))
    return waits.withColumn("unused_share", unused).filter("used > 0").select("discount_rate", "days", "at_risk", "used", "unused_share")


def merchant_offer_periods(offline: DataFrame) -> DataFrame:
    """Per merchant: from which day to which day it offered which discount terms.

    A coupon is on offer from its first to its last day of receipt. A period ends when the set of terms
    on offer changes; days without any coupon on offer belong to no period.
    """
    coupons = receipts(offline).filter("date_received IS NOT NULL AND discount_rate IS NOT NULL")
    coupons = coupons.groupBy("merchant_id", "coupon_id", "discount_rate").agg(*exprs(first="min(date_received)", last="max(date_received)"))
    # Coupons alike in merchant, term and first day are one span, however many there are.
    spans = coupons.groupBy("merchant_id", "discount_rate", "first").agg(*exprs(last="max(last)"))
    on_offer = spans.selectExpr("merchant_id", "discount_rate", "explode(sequence(first, last)) AS day").distinct()
    days = on_offer.groupBy("merchant_id", "day").agg(*exprs(discount_rates="array_sort(collect_set(discount_rate))"))
    in_order = "OVER (PARTITION BY merchant_id ORDER BY day)"
    days = days.selectExpr(
        "*", f"coalesce(lag(day) {in_order} = date_sub(day, 1) AND lag(discount_rates) {in_order} = discount_rates, false) AS goes_on"
    )
    days = days.selectExpr("*", f"count_if(NOT goes_on) {in_order} AS period")
    return days.groupBy("merchant_id", "period").agg(*exprs(
        valid_from="min(day)", valid_to="max(day)", discount_rates="first(discount_rates)",
    )).drop("period")


def purchases_around_receipt(offline: DataFrame, around: int = DAYS_AROUND) -> DataFrame:
    """Per discount term and day from `around` days before receipt to as many after it: purchases per receipt.

    Counts purchases by the same user at the same merchant, with and without coupon. A receipt takes part
    at an offset when the log holds purchases from both before or on, and after or on, that day.
    """
    pair = ["user_id", "merchant_id"]
    bought = offline.filter(USED).groupBy(*pair, "date_used").agg(*exprs(with_coupon=f"count_if({COUPON})", plain=f"count_if(NOT ({COUPON}))"))
    received = receipts(offline).filter("date_received IS NOT NULL").groupBy(*pair, "discount_rate", "date_received").agg(*exprs(n="count(1)"))
    known = offline.selectExpr("min(date_used) AS first", "max(date_used) AS last").first()

    offsets = received.groupBy("discount_rate", "date_received").agg(*exprs(n="sum(n)"))
    offsets = offsets.selectExpr("*", f"explode(sequence({-around}, {around})) AS day_offset")
    day = F.expr("date_add(date_received, day_offset)")
    inside = F.coalesce(day.between(F.lit(known.first).cast("date"), F.lit(known.last).cast("date")), F.lit(False))
    offsets = offsets.groupBy("discount_rate", "day_offset").agg(F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("receipts"))

    # Both sides hold one row per pair and day (and term), so a busy pair meets itself at most once per two days.
    near = received.join(bought, pair).selectExpr("*", "datediff(date_used, date_received) AS day_offset")
    near = near.filter(f"day_offset BETWEEN {-around} AND {around}").groupBy("discount_rate", "day_offset").agg(
        *exprs(coupon_purchases="sum(n * with_coupon)", plain_purchases="sum(n * plain)")
    )
    near = near.withColumnsRenamed({"discount_rate": "term", "day_offset": "at"})
    joined = offsets.join(near, F.expr("discount_rate <=> term AND day_offset = at"), "left").fillna(0, ["coupon_purchases", "plain_purchases"])
    return joined.selectExpr(
        "discount_rate", "day_offset", "receipts", "coupon_purchases", "plain_purchases",
        "try_divide(coupon_purchases + plain_purchases, receipts) AS per_receipt",
    )


# DuckDB statements restating the reports above over the raw log views, by comparing rows with rows.

ONLINE_USER_VISITS_SQL = f"""WITH {q.ONLINE},
events AS (SELECT *, coalesce(date_used, date_received) AS day FROM online WHERE coalesce(date_used, date_received) IS NOT NULL),
days AS (SELECT DISTINCT user_id, day FROM events),
starts AS (SELECT * FROM days d WHERE NOT EXISTS (
  SELECT 1 FROM days p WHERE p.user_id = d.user_id AND p.day < d.day AND d.day - p.day <= 15)),
placed AS (SELECT e.*, (SELECT count(*) FROM starts s WHERE s.user_id = e.user_id AND s.day <= e.day) AS visit FROM events e)
SELECT user_id, CAST(visit AS INTEGER) AS visit, min(day) AS first_day, max(day) AS last_day, count(*) AS records,
       count(DISTINCT merchant_id) AS merchants, {q.cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS redemptions
FROM placed GROUP BY user_id, visit"""

_RECEIVED = f"WITH {q.OFFLINE}, {q.RECEIPTS}, received AS (SELECT * FROM receipts WHERE date_received IS NOT NULL)"

OUTSTANDING_COUPONS_SQL = f"""{_RECEIVED},
spans AS (SELECT merchant_id, date_received AS opened, CASE WHEN date_used IS NOT NULL THEN greatest(date_used, date_received) END AS closed FROM received),
days AS (SELECT merchant_id, opened AS day FROM spans UNION SELECT merchant_id, closed FROM spans WHERE closed IS NOT NULL)
SELECT merchant_id, day, {q.cnt('opened = day')} AS received, {q.cnt('closed = day')} AS closed,
       {q.cnt('opened <= day AND (closed IS NULL OR closed > day)')} AS outstanding
FROM days JOIN spans USING (merchant_id) GROUP BY merchant_id, day"""

MISSED_COUPON_USES_SQL = f"""WITH {q.OFFLINE},
plain AS (SELECT merchant_id, EXISTS (
    SELECT 1 FROM offline r WHERE r.coupon_id IS NOT NULL AND r.user_id = p.user_id AND r.merchant_id = p.merchant_id
      AND p.date_used - r.date_received BETWEEN 0 AND 15 AND (r.date_used IS NULL OR p.date_used < r.date_used)) AS held
  FROM offline p WHERE date_used IS NOT NULL AND coupon_id IS NULL)
SELECT merchant_id, count(*) AS plain_purchases, {q.cnt('held')} AS coupon_held, avg(CAST(held AS INTEGER)) AS held_share
FROM plain GROUP BY merchant_id"""

REDEMPTION_LATEST_RECEIPT_SQL = f"""WITH {q.OFFLINE}, {q.RECEIPTS},
used AS (SELECT *, row_number() OVER () AS id FROM receipts WHERE date_used IS NOT NULL)
SELECT any_value(u.user_id) AS user_id, any_value(u.merchant_id) AS merchant_id, any_value(u.coupon_id) AS coupon_id,
       max(u.date_received) AS date_received, max(u.date_used) AS date_used, max(u.label) AS label,
       count(r.user_id) AS possible_receipts, max(r.date_received) AS latest_received,
       CAST(max(u.date_used) - max(r.date_received) AS INTEGER) AS days_to_use
FROM used u LEFT JOIN receipts r ON r.user_id = u.user_id AND r.coupon_id = u.coupon_id AND r.date_received <= u.date_used
GROUP BY u.id"""

UNUSED_COUPON_CURVE_SQL = f"""{_RECEIVED},
waits AS (SELECT discount_rate, date_used IS NOT NULL AS used, CASE WHEN date_used IS NOT NULL THEN greatest(date_used - date_received, 0)
    ELSE (SELECT greatest(max(date_received), max(date_used)) FROM received) - date_received END AS days FROM received),
steps AS (SELECT discount_rate, days, count(*) AS used FROM waits WHERE used GROUP BY ALL),
risks AS (SELECT s.discount_rate, s.days, s.used, count(*) AS at_risk FROM steps s
  JOIN waits w ON w.discount_rate IS NOT DISTINCT FROM s.discount_rate AND w.days >= s.days GROUP BY ALL)
SELECT discount_rate, CAST(days AS INTEGER) AS days, at_risk, used,
       product(1 - used / at_risk) OVER (PARTITION BY discount_rate ORDER BY days) AS unused_share FROM risks"""

MERCHANT_OFFER_PERIODS_SQL = f"""{_RECEIVED},
coupons AS (SELECT merchant_id, discount_rate, min(date_received) AS first, max(date_received) AS last
  FROM received WHERE discount_rate IS NOT NULL GROUP BY merchant_id, coupon_id, discount_rate),
days AS (SELECT merchant_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, discount_rate FROM coupons),
terms AS (SELECT merchant_id, day, list_sort(list(DISTINCT discount_rate)) AS discount_rates FROM days GROUP BY ALL),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY merchant_id, discount_rates ORDER BY day) AS INTEGER) AS run FROM terms)
SELECT merchant_id, min(day) AS valid_from, max(day) AS valid_to, discount_rates FROM runs GROUP BY merchant_id, discount_rates, run"""

PURCHASES_AROUND_RECEIPT_SQL = f"""{_RECEIVED},
bought AS (SELECT * FROM offline WHERE date_used IS NOT NULL),
spots AS (SELECT discount_rate, user_id, merchant_id, o AS day_offset, date_received + CAST(o AS INTEGER) AS day
  FROM received, range(-15, 16) t(o)),
inside AS (SELECT discount_rate, day_offset, {q.cnt('day BETWEEN (SELECT min(date_used) FROM bought) AND (SELECT max(date_used) FROM bought)')} AS receipts
  FROM spots GROUP BY ALL),
near AS (SELECT discount_rate, day_offset, {q.cnt('coupon_id IS NOT NULL')} AS with_coupon, {q.cnt('coupon_id IS NULL')} AS plain
  FROM (SELECT s.discount_rate, s.day_offset, b.coupon_id FROM spots s
        JOIN bought b ON b.user_id = s.user_id AND b.merchant_id = s.merchant_id AND b.date_used = s.day) GROUP BY ALL)
SELECT i.discount_rate, CAST(i.day_offset AS INTEGER) AS day_offset, receipts, coalesce(with_coupon, 0) AS coupon_purchases,
       coalesce(plain, 0) AS plain_purchases,
       CASE WHEN receipts > 0 THEN (coalesce(with_coupon, 0) + coalesce(plain, 0)) / receipts END AS per_receipt
FROM inside i LEFT JOIN near n ON n.discount_rate IS NOT DISTINCT FROM i.discount_rate AND n.day_offset = i.day_offset"""
