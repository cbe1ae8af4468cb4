"""Which of the coupons now on offer each known customer should get."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponspark.functions.columns import clean_sql, day_sql
from couponspark.operators.features import RATE_COLUMNS, History, attach_history, with_row_features
from couponspark.operators.models import predict
from couponspark.operators.ordering import top_k_per_group

OFFERS_PER_CUSTOMER = 5


def coupon_candidates(offline: DataFrame, scoring_raw: DataFrame, k: int = OFFERS_PER_CUSTOMER) -> tuple[DataFrame, DataFrame]:
    """The customers of each merchant, and each merchant's offers as terms that could be scored.

    Offers are the distinct coupons of the raw receipts to score; their ids and terms keep their exact text.
    A model sees nothing of an offer but its merchant and term, so offers alike in both score alike, and only
    the first `k` by coupon id can be among a customer's best `k`: a term carries those as `offer_coupons`.
    All are received on the first of those receipts' days, at the customer's smallest known distance from
    the merchant.
    """
    first_day = scoring_raw.selectExpr(f"min({day_sql('date_received')}) AS day").first().day
    offers = scoring_raw.selectExpr("merchant_id", "coupon_id AS offer_coupon", "discount_rate AS offer_rate").distinct()
    first = top_k_per_group(offers, ["merchant_id", "offer_rate"], [F.asc("offer_coupon")], k)
    terms = first.groupBy("merchant_id", "offer_rate").agg(F.collect_list(F.struct("offer_coupon")).alias("offer_coupons"))
    terms = terms.withColumn("discount_rate", F.expr(clean_sql("offer_rate"))).withColumn("date_received", F.lit(first_day).cast("date"))
    customers = offline.groupBy("user_id", "merchant_id").agg(F.min("distance").alias("distance"))
    return customers, terms


def best_offers(customers: DataFrame, terms: DataFrame, model: PipelineModel, history: History, k: int = OFFERS_PER_CUSTOMER) -> DataFrame:
    """Per customer, the `k` offers most likely to be redeemed, ranked from 1; ties by merchant, coupon and term.

    Customers of a merchant at the same distance and with the same history get the same scores, so each such
    group is scored once per term and keeps its best `k` offers; customers then choose among those.
    """
    group = ["merchant_id", "distance", *RATE_COLUMNS]
    known = attach_history(customers.join(terms.select("merchant_id").distinct(), "merchant_id", "left_semi"), history)
    known = known.select("user_id", *group).withColumn("distance", F.expr("coalesce(distance, -1)"))
    scored = predict(model, with_row_features(known.select(*group).distinct().join(terms, "merchant_id")))
    scored = scored.select(*group, "offer_rate", "probability", F.explode("offer_coupons.offer_coupon").alias("offer_coupon"))
    order = [F.desc("probability"), F.asc("merchant_id"), F.asc("offer_coupon"), F.asc("offer_rate")]
    best = top_k_per_group(scored, group, order, k).drop("rank")
    return top_k_per_group(known.join(best, group), ["user_id"], order, k).selectExpr(
        "user_id", "CAST(rank AS INT) AS rank", "merchant_id", "offer_coupon AS coupon_id", "offer_rate AS discount_rate", "probability"
    )
