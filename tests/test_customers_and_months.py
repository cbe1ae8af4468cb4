"""Customer reports, known-at-the-time history, drift, targeting and the stored logs."""

import os

import pytest
from pyspark.sql import functions as F

from couponspark.operators import customers as cu
from couponspark.operators import drift
from couponspark.operators import features as fe
from couponspark.operators import incremental as inc
from couponspark.operators import online as on
from couponspark.operators import targeting
from couponspark.operators.incremental import LoadStore
from couponspark.operators.models import predict
from couponspark.plans import jobs, modeling, reports
from couponspark.sources import logs, month_store
from tests.oracle import assert_same, duck

CASES = [
    (reports.coupon_customer_retention, cu.COUPON_CUSTOMER_RETENTION_SQL),
    (reports.online_to_offline_conversion, cu.ONLINE_TO_OFFLINE_CONVERSION_SQL),
    (modeling.past_history_features, fe.PAST_HISTORY_SQL),
    (modeling.feature_drift, drift.FEATURE_DRIFT_SQL),
    (jobs.monthly_log_store_job, month_store.MONTHLY_LOG_STORE_SQL),
]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    got = query(spark, tables)
    columns = ", ".join(got.columns)
    assert_same(got, duck(tables), f"SELECT {columns} FROM ({sql})")


def test_returning_customers(spark):
    # Made-up purchases at one merchant: (user, coupon, day of use).
    rows = [
        (1, "c", "2016-01-01"), (1, None, "2016-01-01"), (1, None, "2016-01-02"),  # won with a coupon, back without one
        (2, None, "2016-01-01"), (2, "c", "2016-01-05"),  # came without one first
        (3, "c", "2016-01-01"), (3, "c", "2016-01-01"),  # a repeated row is no return
        (4, "c", None),  # never bought
    ]
    offline = spark.createDataFrame([(7, *r) for r in rows], "merchant_id long, user_id long, coupon_id string, date_used string")
    got = cu.coupon_customer_retention(offline.selectExpr("merchant_id", "user_id", "coupon_id", "CAST(date_used AS DATE) AS date_used"))
    assert [tuple(r) for r in got.collect()] == [(7, 2, 1, 1, 1, 1)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_statistics_over_the_extended_log_equal_the_merged_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    log = jobs.online_log_append_job(spark, tables)
    assert log.columns == logs.online_log(spark, tables).columns
    assert log.filter("ingested_at IS NULL").isEmpty()
    assert_same(on.merchant_consumption(log), duck(tables), inc.MERCHANT_CONSUMPTION_UPSERT_SQL)


def test_appending_again_changes_nothing(spark, scratch, odd):
    store = LoadStore(spark, os.path.join(scratch, "store"))
    rows = set()
    for _ in range(2):
        store.initialize_log(logs.online_log(spark, odd))
        store.apply_lines(logs.read_table(spark, odd, "online_lines"), update_counts=False)
        rows.add(store.online_log().count())
    assert len(rows) == 1


def test_a_second_month_store_replaces_the_first(spark, scratch, odd):
    online = logs.online_log(spark, odd)
    for _ in range(2):
        month_store.write_months({"online_log": online}, scratch)
    stored = month_store.read_months(spark, scratch, "online_log")
    assert stored.count() == online.count()
    assert sorted(map(repr, stored.drop("month").collect())) == sorted(map(repr, online.collect()))
    month_store.write_months({"online_log": online.limit(0)}, scratch)
    assert month_store.read_months(spark, scratch, "online_log").isEmpty()


def test_every_customer_gets_their_best_offers(spark, sf0001):
    got = modeling.coupon_targeting_job(spark, sf0001).toPandas()
    candidates = duck(sf0001).execute(
        "SELECT user_id, least(5, count(*)) FROM (SELECT DISTINCT user_id, merchant_id FROM offline_log) "
        "JOIN (SELECT DISTINCT merchant_id, coupon_id, discount_rate FROM scoring_receipts) USING (merchant_id) GROUP BY user_id"
    ).fetchall()
    assert dict(candidates) == got.groupby("user_id").size().to_dict()
    assert not got.duplicated(["user_id", "merchant_id", "coupon_id", "discount_rate"]).any()
    got = got.sort_values(["user_id", "rank"])
    assert (got.groupby("user_id")["probability"].diff().dropna() <= 0).all()
    assert (got.groupby("user_id").cumcount() + 1 == got["rank"]).all()


def test_best_offers_equal_scoring_every_candidate(spark, sf0001):
    model, history = modeling.fitted(spark, sf0001, "random_forest"), modeling.prepared(spark, sf0001).history
    offline, scoring = logs.offline_log(spark, sf0001), logs.read_table(spark, sf0001, "scoring_receipts")
    customers, terms = targeting.coupon_candidates(offline, scoring)
    assert terms.count() == scoring.select("merchant_id", "discount_rate").distinct().count()
    offers = scoring.selectExpr("merchant_id", "coupon_id", "discount_rate").distinct()
    day = terms.first().date_received
    every = customers.join(offers, "merchant_id").withColumn("date_received", F.lit(day))
    scored = predict(model, fe.attach_history(fe.with_row_features(every), history)).toPandas()
    scored = scored.sort_values(["user_id", "probability", "merchant_id", "coupon_id", "discount_rate"], ascending=[True, False, True, True, True])
    columns = ["user_id", "merchant_id", "coupon_id", "discount_rate", "probability"]
    want = scored.groupby("user_id").head(5)[columns].values.tolist()
    got = targeting.best_offers(customers, terms, model, history).toPandas().sort_values(["user_id", "rank"])
    assert got[columns].values.tolist() == want
