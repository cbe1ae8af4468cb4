"""Reports over the typed online log.

Each record is classified by whether it carries a coupon and a use date:
negative (coupon received, not used), normal (purchase without coupon),
positive (coupon redeemed) or none. Every report is one aggregation with
map-side partial aggregation, so a merchant holding a large share of the
log is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from couponspark.functions import sql_text as q
from couponspark.functions.columns import FIXED_DEAL, exprs, half_up_sql
from couponspark.operators.ordering import global_rank, top_k, top_k_per_group


NEG = "coupon_id IS NOT NULL AND date_used IS NULL"
NORM = "coupon_id IS NULL AND date_used IS NOT NULL"
POS = "coupon_id IS NOT NULL AND date_used IS NOT NULL"
USE = f"coupon_id IS NOT NULL AND coupon_id != '{FIXED_DEAL}' AND date_used IS NOT NULL"


def consumption_flags(online: DataFrame) -> DataFrame:
    """Three 0/1 flags per record: neg, norm, pos (all 0 for a record in no class)."""
    return online.selectExpr(
        "user_id", "merchant_id", "coupon_id", "date_used",
        f"CAST({NEG} AS INT) AS neg", f"CAST({NORM} AS INT) AS norm", f"CAST({POS} AS INT) AS pos",
    )


def merchant_consumption(online: DataFrame, *also_by: str) -> DataFrame:
    """Per merchant (and the columns `also_by`): negative, normal and positive record counts (every merchant appears)."""
    return online.groupBy("merchant_id", *also_by).agg(
        *exprs(neg_count=f"count_if({NEG})", norm_count=f"count_if({NORM})", pos_count=f"count_if({POS})")
    )


def coupon_uses(online: DataFrame) -> DataFrame:
    """Redemptions of real coupons: coupon present and not a fixed-price deal, use date known."""
    return online.filter(USE)


def coupon_use_counts(online: DataFrame) -> DataFrame:
    """Uses per coupon id; coupons never used do not appear."""
    return coupon_uses(online).groupBy("coupon_id").agg(*exprs(use_count="count(1)"))


def top_coupons(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most used coupons, ties by coupon id as text."""
    return top_k(counts, [F.col("use_count").desc(), F.col("coupon_id").asc()], k)


def merchants_by_id(consumption: DataFrame, k: int = 10) -> DataFrame:
    """The first k merchants when ids sort as text (so 10 comes before 9)."""
    ranked = top_k(consumption.selectExpr("*", "CAST(merchant_id AS STRING) AS _id_text"), [F.col("_id_text").asc()], k)
    return ranked.drop("_id_text")


def active_merchants(consumption: DataFrame) -> DataFrame:
    """Merchant counts with `total_count`, keeping merchants with at least one classified record."""
    total = "(neg_count + norm_count + pos_count)"
    return consumption.filter(f"{total} > 0").selectExpr("*", f"{total} AS total_count")


def merchant_positive_ratio(consumption: DataFrame) -> DataFrame:
    """Share of positives among a merchant's classified records, rounded half up to 4 places."""
    return active_merchants(consumption).selectExpr(
        "merchant_id", f"{half_up_sql('pos_count', 'total_count')} AS pos_ratio", "pos_count", "total_count"
    )


def ratio_order():
    """Rounded ratio descending, then numeric merchant id."""
    return [F.col("pos_ratio").desc(), F.col("merchant_id").asc()]


def top_merchants(ratios: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the highest rounded ratio, ties by numeric id."""
    return top_k(ratios, ratio_order(), k)


def merchant_ranking(ratios: DataFrame) -> DataFrame:
    """Every merchant ranked 1..N by rounded ratio, then numeric id."""
    return global_rank(ratios, ratio_order())


def rankings_by_refresh(counts: DataFrame, refreshes: int) -> DataFrame:
    """Every merchant's rank after each refresh, 0 to `refreshes`: refresh, merchant_id, rank, pos_ratio.

    `counts` holds the class counts that each merchant gained at each refresh. The merchants of all
    refreshes are numbered in one order, refresh first; that number less the rows of earlier refreshes is
    the rank, so no refresh has to be sorted in one task.
    """
    gained = counts.selectExpr("*", f"explode(sequence(CAST(refresh AS INT), {refreshes})) AS through").drop("refresh")
    totals = gained.groupBy("merchant_id", "through").agg(
        *exprs(neg_count="sum(neg_count)", norm_count="sum(norm_count)", pos_count="sum(pos_count)")
    )
    ratios = active_merchants(totals).selectExpr(
        "through AS refresh", "merchant_id", f"{half_up_sql('pos_count', 'total_count')} AS pos_ratio"
    )
    numbered = global_rank(ratios, [F.col("refresh").asc(), *ratio_order()], "number")
    # One row per refresh.
    starts = numbered.groupBy("refresh").agg(*exprs(start="min(number)"))
    return numbered.join(F.broadcast(starts), "refresh").selectExpr("refresh", "merchant_id", "number - start + 1 AS rank", "pos_ratio")


def rank_history(rankings: DataFrame) -> DataFrame:
    """Each merchant's rank per refresh beside its rank at the previous refresh.

    `rankings` holds one ranking per refresh (columns refresh, merchant_id,
    rank, pos_ratio), with refresh ids that sort in refresh order.
    `rank_change` is positive when the merchant moved up; both are null at
    the merchant's first refresh. The window is per merchant, so each group
    holds one row per refresh whatever the merchant's share of the log.
    """
    by_merchant = Window.partitionBy("merchant_id").orderBy("refresh")
    previous = F.lag("rank").over(by_merchant)
    return rankings.select(
        "refresh", "merchant_id", "rank",
        previous.alias("previous_rank"),
        (previous - F.col("rank")).alias("rank_change"),
        "pos_ratio",
    )


def monthly_top_coupons(online: DataFrame, k: int = 5) -> DataFrame:
    """Per month of use, the k most used coupons (ties by coupon id as text)."""
    per_month = (
        coupon_uses(online)
        .selectExpr("CAST(trunc(date_used, 'month') AS DATE) AS month", "coupon_id")
        .groupBy("month", "coupon_id")
        .agg(*exprs(use_count="count(1)"))
    )
    best = top_k_per_group(per_month, ["month"], [F.col("use_count").desc(), F.col("coupon_id").asc()], k)
    return best.selectExpr("month", "CAST(rank AS INT) AS rank", "coupon_id", "use_count")


def fixed_deal_usage(online: DataFrame) -> DataFrame:
    """Per merchant with redemptions: fixed-price uses, coupon uses and the fixed share."""
    fixed = f"coupon_id = '{FIXED_DEAL}'"
    return (
        online.filter(POS)
        .groupBy("merchant_id")
        .agg(*exprs(fixed_uses=f"count_if({fixed})", coupon_uses=f"count_if(NOT {fixed})"))
        .selectExpr("*", f"{half_up_sql('fixed_uses', 'fixed_uses + coupon_uses')} AS fixed_share")
    )


def user_online_action_counts(online: DataFrame) -> DataFrame:
    """Per user: all records and the records of each action code 0, 1, 2 and any other."""
    return online.groupBy("user_id").agg(
        *exprs(
            records="count(1)",
            action_0="count_if(action = 0)",
            action_1="count_if(action = 1)",
            action_2="count_if(action = 2)",
            other_action="count_if(action IS NULL OR action NOT IN (0, 1, 2))",
        )
    )


def approx_distinct_users_per_merchant(online: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per merchant; mergeable sketches, one pass."""
    return online.groupBy("merchant_id").agg(
        *exprs(users_estimate=f"CAST(approx_count_distinct(user_id, {relative_sd}) AS DOUBLE)")
    )


# DuckDB statements restating the reports above over the raw `online_log` view.

CONSUMPTION_FLAGS_SQL = f"""WITH {q.ONLINE}
SELECT user_id, merchant_id, coupon_id, date_used,
       CAST(coupon_id IS NOT NULL AND date_used IS NULL AS INTEGER) AS neg,
       CAST(coupon_id IS NULL AND date_used IS NOT NULL AS INTEGER) AS norm,
       CAST(coupon_id IS NOT NULL AND date_used IS NOT NULL AS INTEGER) AS pos
FROM online"""

MERCHANT_CONSUMPTION_SQL = f"""WITH {q.ONLINE}, {q.MERCHANT_COUNTS}
SELECT * FROM merchant_counts"""

COUPON_USE_COUNTS_SQL = f"""WITH {q.ONLINE}
SELECT coupon_id, CAST(count(*) AS BIGINT) AS use_count FROM online
WHERE coupon_id IS NOT NULL AND coupon_id <> 'fixed' AND date_used IS NOT NULL
GROUP BY coupon_id"""

TOP_COUPONS_SQL = f"""WITH counts AS ({COUPON_USE_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY use_count DESC, coupon_id) AS INTEGER) AS rank, coupon_id, use_count
FROM counts ORDER BY use_count DESC, coupon_id LIMIT 10"""

MERCHANTS_BY_ID_SQL = f"""WITH {q.ONLINE}, {q.MERCHANT_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY CAST(merchant_id AS VARCHAR)) AS INTEGER) AS rank,
       merchant_id, neg_count, norm_count, pos_count
FROM merchant_counts ORDER BY CAST(merchant_id AS VARCHAR) LIMIT 10"""

MERCHANT_POSITIVE_RATIO_SQL = f"""WITH {q.ONLINE}, {q.MERCHANT_COUNTS}, {q.RATIOS}
SELECT * FROM ratios"""

TOP_MERCHANTS_SQL = f"""WITH {q.ONLINE}, {q.MERCHANT_COUNTS}, {q.RATIOS}
SELECT CAST(row_number() OVER (ORDER BY pos_ratio DESC, merchant_id) AS INTEGER) AS rank, *
FROM ratios ORDER BY pos_ratio DESC, merchant_id LIMIT 10"""

MERCHANT_RANKING_SQL = f"""WITH {q.ONLINE}, {q.MERCHANT_COUNTS}, {q.RATIOS}
SELECT CAST(row_number() OVER (ORDER BY pos_ratio DESC, merchant_id) AS INTEGER) AS rank, *
FROM ratios"""

MONTHLY_TOP_COUPONS_SQL = f"""WITH {q.ONLINE}, per_month AS (
  SELECT CAST(date_trunc('month', date_used) AS DATE) AS month, coupon_id, CAST(count(*) AS BIGINT) AS use_count
  FROM online WHERE coupon_id IS NOT NULL AND coupon_id <> 'fixed' AND date_used IS NOT NULL
  GROUP BY 1, 2), ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY use_count DESC, coupon_id) AS INTEGER) AS rank,
         coupon_id, use_count FROM per_month)
SELECT * FROM ranked WHERE rank <= 5"""

FIXED_DEAL_USAGE_SQL = f"""WITH {q.ONLINE}, pos AS (
  SELECT merchant_id, {q.cnt("coupon_id = 'fixed'")} AS fixed_uses, {q.cnt("coupon_id <> 'fixed'")} AS coupon_uses
  FROM online WHERE coupon_id IS NOT NULL AND date_used IS NOT NULL GROUP BY merchant_id)
SELECT *, {q.half_up('fixed_uses', 'fixed_uses + coupon_uses')} AS fixed_share FROM pos"""

USER_ONLINE_ACTION_COUNTS_SQL = f"""SELECT user_id, CAST(count(*) AS BIGINT) AS records,
  {q.cnt('action = 0')} AS action_0, {q.cnt('action = 1')} AS action_1, {q.cnt('action = 2')} AS action_2,
  {q.cnt('action IS NULL OR action NOT IN (0, 1, 2)')} AS other_action
FROM online_log GROUP BY user_id"""

NORMALIZE_ONLINE_LOG_SQL = f"""WITH {q.ONLINE} SELECT * FROM online"""
