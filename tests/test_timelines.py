"""Timeline reports against SQL that compares rows with rows, on regular and on deliberately dirty tables."""

import pytest

from couponspark.operators import customers, reach
from couponspark.operators import timelines as tl
from couponspark.plans import timelines as T
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reach_is_close_to_the_exact_number(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {r[:3]: r[3] for r in duck(tables).execute(reach.EXACT_REACH_SQL).fetchall()}
    got = {(r.channel, r.last_day, r.days): r.users_estimate for r in T.user_reach_job(spark, tables).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] / exact[k] - 1) for k in exact) < 0.05


def test_reach_between_two_days(spark, scratch):
    # Made-up activity: user 1 on both days and in both logs, user 2 once, user 3 outside the range.
    log = lambda rows: spark.createDataFrame(rows, "user_id long, date_used string, date_received string").selectExpr(
        "user_id", "CAST(date_used AS DATE) AS date_used", "CAST(date_received AS DATE) AS date_received"
    )
    online = log([(1, "2016-01-01", None), (1, None, "2016-01-02"), (3, "2016-01-04", "2016-01-01")])
    reach.write_daily_users({"online": online, "offline": log([(1, "2016-01-02", None), (2, "2016-01-02", None)])}, f"{scratch}/days")
    got = reach.users_between(reach.read_daily_users(spark, f"{scratch}/days"), "2016-01-01", "2016-01-03")
    assert {r.channel: r.users_estimate for r in got.collect()} == {"online": 1, "offline": 2, "any": 2}


def test_visit_outlasts_quiet_spells(spark):
    # Made-up records of one user: 15 quiet days keep a visit going, 16 end it.
    days = ["2016-01-01", "2016-01-16", "2016-01-31", "2016-02-16"]
    log = spark.createDataFrame([(1, 5, None, d) for d in days], "user_id long, merchant_id long, coupon_id string, day string")
    log = log.selectExpr("user_id", "merchant_id", "coupon_id", "CAST(day AS DATE) AS date_used", "CAST(NULL AS DATE) AS date_received")
    got = [(r.visit, str(r.first_day), str(r.last_day), r.records) for r in tl.online_user_visits(log).orderBy("visit").collect()]
    assert got == [(1, "2016-01-01", "2016-01-31", 3), (2, "2016-02-16", "2016-02-16", 1)]


def test_empty_log_gives_empty_reports(spark, sf0001):
    from couponspark.sources import logs

    offline = logs.offline_log(spark, sf0001).limit(0)
    for report in (tl.outstanding_coupons, tl.missed_coupon_uses, tl.redemption_latest_receipt, tl.unused_coupon_curve,
                   tl.merchant_offer_periods, tl.purchases_around_receipt, customers.customer_segments, customers.merchants_with_common_customers):
        assert report(offline).isEmpty()


def plan_nodes(df):
    """Every operator of the plan that a DataFrame took when it was collected."""
    def walk(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if "QueryStage" in name:
            return walk(node.plan())
        return [node] + [n for i in range(node.children().size()) for n in walk(node.children().apply(i))]

    return walk(df._jdf.queryExecution().executedPlan())


def test_customers_of_every_merchant_do_not_pair_all_merchants(spark):
    # Made-up purchases: users 1 to 5 buy from all 40 merchants, 6 to 10 from merchants 1 and 2, ten more from one merchant each.
    rows = [(u, m) for m in range(1, 41) for u in (*range(1, 6), *range(100 * m, 100 * m + 10))]
    rows += [(u, m) for m in (1, 2) for u in range(6, 11)]
    rows += [(None, 1), (None, 2), (1, None), (6, 1)]  # no user, no merchant, a repeated purchase
    log = spark.createDataFrame(rows, "user_id long, merchant_id long").selectExpr("*", "DATE'2016-01-01' AS date_used")
    pairs = customers.merchants_with_common_customers(log)
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 10, 21, 21, 10 * 411 / (21 * 21))]
    assert max(n.metrics().apply("numOutputRows").value() for n in plan_nodes(pairs) if "Join" in n.nodeName()) <= len(rows)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_few_common_customers_are_enough(spark, least):
    # Made-up purchases: user u buys from merchants 1 to u.
    log = spark.createDataFrame([(u, m) for u in range(1, 6) for m in range(1, u + 1)], "user_id long, merchant_id long")
    pairs = customers.merchants_with_common_customers(log.selectExpr("*", "DATE'2016-01-01' AS date_used"), least)
    got = {(r.merchant_a, r.merchant_b): (r.common_customers, r.customers_a, r.customers_b) for r in pairs.collect()}
    assert got == {(a, b): (6 - b, 6 - a, 6 - b) for b in range(2, 6) for a in range(1, b) if 6 - b >= least}


def test_receipt_context_needs_few_exchanges(spark, sf0001):
    got = T.receipt_context_features(spark, sf0001)
    got.collect()
    # Receipts by coupon, events by day and by user, and one join.
    assert sum("Exchange" in n.nodeName() for n in plan_nodes(got)) <= 5
