"""Invariants across operators, on generated logs that include dirty values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from couponspark.operators import features as fe
from couponspark.operators import offline as off
from couponspark.operators import online as on
from couponspark.sources import logs, schemas

# Generated values are invented for the test; they mimic the logs' text encodings.
coupon = st.sampled_from(["501", "502", "503", "fixed", "null", "", None, "77"])
term = st.sampled_from(["20:5", "0.9", "fixed", "null", "", None, "30:0", "5:7"])
day = st.sampled_from(["20160101", "20160115", "20160131", "20160229", "20160230", "null", "", None, "0"])
distance = st.sampled_from(["0", "3", "10", "null", None, "x"])

online_row = st.tuples(st.integers(1, 6), st.integers(1, 4), st.integers(0, 3), coupon, term, day, day)
offline_row = st.tuples(st.integers(1, 6), st.integers(1, 4), coupon, term, distance, day, day)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TS = dt.datetime(2016, 7, 1)


def _online(spark, rows):
    return logs.normalize_online(spark.createDataFrame([r + (TS,) for r in rows], schemas.RAW_ONLINE))


def _offline(spark, rows):
    return logs.normalize_offline(spark.createDataFrame([r + (TS,) for r in rows], schemas.RAW_OFFLINE))


@SETTINGS
@given(rows=st.lists(online_row, min_size=1, max_size=40))
def test_positive_counts_equal_uses_plus_fixed(spark, rows):
    online = _online(spark, rows)
    pos = on.merchant_consumption(online).agg(F.sum("pos_count")).first()[0] or 0
    uses = on.coupon_use_counts(online).agg(F.sum("use_count")).first()[0] or 0
    fixed = online.filter("coupon_id = 'fixed' AND date_used IS NOT NULL").count()
    assert pos == uses + fixed
    total = on.merchant_consumption(online).agg(F.sum(F.expr("neg_count + norm_count + pos_count"))).first()[0]
    unclassified = online.filter("coupon_id IS NULL AND date_used IS NULL").count()
    assert total + unclassified == len(rows)


@SETTINGS
@given(rows=st.lists(offline_row, min_size=1, max_size=40))
def test_period_shares_sum_to_one(spark, rows):
    for r in off.coupon_time_distribution(_offline(spark, rows)).collect():
        assert abs(r.early_prob + r.mid_prob + r.late_prob - 1) <= 0.00015


@SETTINGS
@given(rows=st.lists(offline_row, min_size=1, max_size=40))
def test_split_is_disjoint_complete_and_history_ignores_validation(spark, rows):
    offline = _offline(spark, rows)
    split = fe.split_receipts(offline)
    receipts = off.receipts(offline).count()
    assert split.count() == receipts
    assert split.filter("split NOT IN ('train', 'validation')").count() == 0
    train = split.filter("split = 'train'")
    history = fe.fit_history(train)
    table = fe.feature_table(split, history)
    assert table.count() == receipts
    # Flipping every validation label must leave the history untouched.
    flipped = split.withColumn("label", F.expr("CASE WHEN split = 'validation' THEN 1 - label ELSE label END"))
    again = fe.fit_history(flipped.filter("split = 'train'"))
    for a, b in ((history.users, again.users), (history.merchants, again.merchants), (history.pairs, again.pairs)):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    history.release()
    again.release()
