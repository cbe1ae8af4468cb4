"""What customers do after a first contact: coming back to a shop, buying offline after acting online.

Repeated records change nothing here. Rows are first reduced to one per customer (and day), so a
busy merchant's or user's records are combined inside each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponspark.functions import sql_text as q
from couponspark.functions.columns import LABEL_HORIZON_DAYS, exprs
from couponspark.operators.offline import COUPON, USED
from couponspark.operators.online import NEG, NORM, POS
from couponspark.session import cut_lineage

# Fewer common customers than this say nothing about a pair of shops.
LEAST_COMMON_CUSTOMERS = 10


def coupon_customer_retention(offline: DataFrame) -> DataFrame:
    """Per merchant: customers who used a coupon on their first day there, all others, and who came back later."""
    customers = offline.filter(USED).groupBy("merchant_id", "user_id").agg(*exprs(
        first="min(date_used)",
        first_coupon=f"min(CASE WHEN {COUPON} THEN date_used END)",
        last="max(date_used)",
        last_plain=f"max(CASE WHEN NOT ({COUPON}) THEN date_used END)",
    ))
    won = "(first_coupon <=> first)"
    return customers.groupBy("merchant_id").agg(*exprs(
        coupon_customers=f"count_if({won})",
        coupon_returned=f"count_if({won} AND last > first)",
        coupon_returned_plain=f"count_if({won} AND last_plain > first)",
        plain_customers=f"count_if(NOT {won})",
        plain_returned=f"count_if(NOT {won} AND last > first)",
    ))


def online_to_offline_conversion(online: DataFrame, offline: DataFrame, days: int = LABEL_HORIZON_DAYS) -> DataFrame:
    """Per month and class of online record: its users, and those who bought in a shop within `days` days.

    Online records and shop purchases are put in one order per user, at most a few rows a day, where each
    record looks ahead over the next days. No record is paired with every purchase.
    """
    kind = f"CASE WHEN {NEG} THEN 'negative' WHEN {NORM} THEN 'normal' WHEN {POS} THEN 'positive' END"
    records = online.selectExpr(
        "user_id", "coalesce(date_used, date_received) AS day", f"{kind} AS online_class", "CAST(NULL AS BOOLEAN) AS with_coupon"
    ).filter("day IS NOT NULL AND online_class IS NOT NULL")
    purchases = offline.filter(USED).selectExpr(
        "user_id", "date_used AS day", "CAST(NULL AS STRING) AS online_class", f"{COUPON} AS with_coupon"
    )
    # NULL: no purchase follows; false: only purchases without coupon.
    following = (
        "max(with_coupon) OVER (PARTITION BY user_id ORDER BY unix_date(day) "
        f"RANGE BETWEEN CURRENT ROW AND {days} FOLLOWING) AS bought"
    )
    seen = records.unionByName(purchases).distinct().selectExpr("*", following).filter("online_class IS NOT NULL")
    users = seen.selectExpr("*", "CAST(trunc(day, 'month') AS DATE) AS month").groupBy("month", "online_class", "user_id").agg(
        *exprs(bought="max(bought)")
    )
    return users.groupBy("month", "online_class").agg(*exprs(
        online_users="count(1)", shop_users="count(bought)", shop_coupon_users="count_if(bought)",
    ))


def customer_segments(offline: DataFrame, grades: int = 5) -> DataFrame:
    """Every shop customer graded by how recently, how often and how much with coupons they buy.

    A grade is the share of customers with a strictly lower value, in `grades` equal steps from 1, so equal
    values always grade alike. Shares come from counts per distinct value, never from a sort of all customers.
    """
    customers = cut_lineage(offline.filter(USED).groupBy("user_id").agg(*exprs(
        last_purchase="max(date_used)", purchases="count(1)", coupon_share=f"count_if({COUPON}) / count(1)",
    )))
    out = customers
    for value, score in (("last_purchase", "recency_score"), ("purchases", "frequency_score"), ("coupon_share", "coupon_score")):
        counts = customers.groupBy(value).agg(*exprs(n="count(1)"))
        below = f"coalesce(sum(n) OVER (ORDER BY {value} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        out = out.join(counts.selectExpr(value, f"CAST(1 + {grades} * {below} DIV sum(n) OVER () AS INT) AS {score}"), value)
    return out.select("user_id", "last_purchase", "purchases", "coupon_share", "recency_score", "frequency_score", "coupon_score")


def merchants_with_common_customers(offline: DataFrame, least: int = LEAST_COMMON_CUSTOMERS) -> DataFrame:
    """Pairs of merchants with at least `least` customers in common, and how far that exceeds chance (lift).

    Customers count once per merchant. Merchants with fewer than `least` customers cannot be in a pair and
    leave before customers are matched. Customers of many merchants link most pairs, and most of those have
    too few in common. So the smaller merchant of a pair first leaves aside up to `least // 2` customers,
    those with the most merchants. Only pairs that can still reach `least` are completed, by looking for
    each customer left aside among those of the larger merchant.
    """
    aside = least // 2
    customers = cut_lineage(offline.filter(USED).select("user_id", "merchant_id").distinct().selectExpr(
        "*", "count(1) OVER (PARTITION BY user_id) AS merchants"
    ))
    everyone = customers.select("user_id").distinct().count()
    # No more than `aside` customers of a merchant have more than `most` merchants.
    counts = customers.groupBy("merchant_id", "merchants").agg(*exprs(n="count(1)"))
    counts = counts.selectExpr("*", "sum(n) OVER (PARTITION BY merchant_id ORDER BY merchants DESC) AS so_far")
    sizes = cut_lineage(counts.groupBy("merchant_id").agg(*exprs(
        customers="sum(n)", most=f"max(IF(so_far > {aside}, merchants, NULL))",
    )).filter(f"customers >= {least}"))
    busy = customers.filter("user_id IS NOT NULL").join(sizes, "merchant_id")

    small = busy.filter("merchants <= most").selectExpr("user_id", "merchant_id AS small", "customers AS small_size")
    large = busy.selectExpr("user_id", "merchant_id AS large", "customers AS large_size")
    pairs = small.join(large, "user_id").filter("small_size < large_size OR small_size = large_size AND small < large")
    pairs = pairs.groupBy("small", "large").agg(*exprs(common="count(1)")).filter(f"common >= {least - aside}")

    left_aside = busy.filter("merchants > most").selectExpr("merchant_id AS small", "user_id")
    found = customers.selectExpr("user_id", "merchant_id AS large", "1 AS found")
    pairs = pairs.join(left_aside, "small", "left").join(found, ["user_id", "large"], "left")
    pairs = pairs.groupBy("small", "large", "common").agg(*exprs(more="count(found)")).selectExpr(
        "least(small, large) AS merchant_a", "greatest(small, large) AS merchant_b", "common + more AS common_customers"
    ).filter(f"common_customers >= {least}")
    for side in ("a", "b"):
        pairs = pairs.join(sizes.selectExpr(f"merchant_id AS merchant_{side}", f"customers AS customers_{side}"), f"merchant_{side}")
    return pairs.selectExpr(
        "merchant_a", "merchant_b", "common_customers", "customers_a", "customers_b",
        f"CAST(common_customers AS DOUBLE) * {everyone} / (CAST(customers_a AS DOUBLE) * customers_b) AS lift",
    )


# DuckDB statements restating the reports above over the raw log views.

COUPON_CUSTOMER_RETENTION_SQL = f"""WITH {q.OFFLINE},
purchases AS (SELECT merchant_id, user_id, date_used AS day, coupon_id IS NOT NULL AS coupon FROM offline WHERE date_used IS NOT NULL),
firsts AS (SELECT merchant_id, user_id, min(day) AS first FROM purchases GROUP BY ALL),
customers AS (
  SELECT merchant_id, user_id, bool_or(coupon AND day = first) AS won, bool_or(day > first) AS returned,
         bool_or(day > first AND NOT coupon) AS returned_plain
  FROM purchases JOIN firsts USING (merchant_id, user_id) GROUP BY ALL)
SELECT merchant_id, {q.cnt('won')} AS coupon_customers, {q.cnt('won AND returned')} AS coupon_returned,
       {q.cnt('won AND returned_plain')} AS coupon_returned_plain, {q.cnt('NOT won')} AS plain_customers,
       {q.cnt('NOT won AND returned')} AS plain_returned
FROM customers GROUP BY merchant_id"""

ONLINE_TO_OFFLINE_CONVERSION_SQL = f"""WITH {q.ONLINE}, {q.OFFLINE},
records AS (
  SELECT DISTINCT user_id, coalesce(date_used, date_received) AS day,
         CASE WHEN date_used IS NULL THEN 'negative' WHEN coupon_id IS NULL THEN 'normal' ELSE 'positive' END AS online_class
  FROM online WHERE coupon_id IS NOT NULL OR date_used IS NOT NULL),
purchases AS (SELECT user_id, date_used, coupon_id FROM offline WHERE date_used IS NOT NULL)
SELECT CAST(date_trunc('month', r.day) AS DATE) AS month, online_class, count(DISTINCT r.user_id) AS online_users,
       count(DISTINCT p.user_id) AS shop_users, count(DISTINCT CASE WHEN p.coupon_id IS NOT NULL THEN p.user_id END) AS shop_coupon_users
FROM records r LEFT JOIN purchases p ON p.user_id = r.user_id AND p.date_used - r.day BETWEEN 0 AND 15
WHERE r.day IS NOT NULL GROUP BY ALL"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {q.OFFLINE},
customers AS (SELECT user_id, max(date_used) AS last_purchase, count(*) AS purchases, avg(CAST(coupon_id IS NOT NULL AS INTEGER)) AS coupon_share
  FROM offline WHERE date_used IS NOT NULL GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY coupon_share) - 1) // count(*) OVER () AS INTEGER) AS coupon_score
FROM customers"""

MERCHANTS_WITH_COMMON_CUSTOMERS_SQL = f"""WITH {q.OFFLINE},
bought AS (SELECT DISTINCT user_id, merchant_id FROM offline WHERE date_used IS NOT NULL),
sizes AS (SELECT merchant_id, count(*) AS customers FROM bought GROUP BY merchant_id),
pairs AS (SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS common_customers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.merchant_id < b.merchant_id GROUP BY ALL HAVING count(*) >= 10)
SELECT merchant_a, merchant_b, common_customers, a.customers AS customers_a, b.customers AS customers_b,
       common_customers * (SELECT count(DISTINCT user_id) FROM bought) / (a.customers * b.customers) AS lift
FROM pairs JOIN sizes a ON a.merchant_id = merchant_a JOIN sizes b ON b.merchant_id = merchant_b"""
