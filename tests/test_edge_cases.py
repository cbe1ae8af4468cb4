"""Hand-made rows with the awkward cases of each operator, and exact expected results."""

import datetime as dt
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import types as T

from couponspark.functions.discount import with_discount_features
from couponspark.operators import online as on
from couponspark.operators.models import class1_probability, roc_auc_of
from couponspark.sources import logs, schemas

D = dt.date

# Made-up online export: a repeated header, a duplicate row, a late use, `fixed` used and
# unused, a merchant with no classified record, ties, and ids whose text and numeric orders differ.
ONLINE_CSV = """User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date
1,10,1,501,20:5,20160101,20160105
2,10,1,501,20:5,20160101,20160301
2,10,1,501,20:5,20160101,20160301
3,10,2,502,30:5,20160102,null
4,10,1,fixed,fixed,20160103,20160103
5,10,0,null,null,null,20160104
User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date
6,9,1,504,50:10,20160105,20160106
7,9,2,fixed,fixed,20160105,null
8,100,1,503,10:1,20160107,20160108
9,100,1,null,null,null,20160109
10,77,0,null,null,null,null
"""

# Made-up offline export: days 10, 11, 20, 21, delays of 15, 16 and -1, both weekend days,
# a leap day, a missing distance and a record without coupon.
OFFLINE_CSV = """User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date
1,10,601,20:5,0,20160101,20160110
1,10,601,20:5,0,20160102,20160111
2,10,601,20:5,10,20160105,20160120
2,20,602,0.95,null,20160105,20160121
3,20,602,0.95,3,20160103,null
3,20,603,200:30,3,20160229,20160228
4,20,null,null,1,null,20160301
"""

SCORING_CSV = """User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received
1,10,701,30:5,1,20160702
1,20,702,0.9,null,20160704
99,10,701,30:5,2,20160705
99,99,703,200:30,5,20160706
"""


def _csv(scratch, name, text):
    path = os.path.join(scratch, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_invalid_dates_are_missing(spark):
    raw = spark.createDataFrame(
        [(1, 1, 0, "1", "1:1", "null", None, None), (1, 1, 0, "1", "1:1", "20160230", "2016011", None),
         (1, 1, 0, "1", "1:1", "20160101.0", "", None), (1, 1, 0, "1", "1:1", "20160229", "2016-03-05", None)],
        schemas.RAW_ONLINE,
    )
    got = [(r.date_received, r.date_used) for r in logs.normalize_online(raw).collect()]
    assert got == [(None, None), (None, None), (None, None), (D(2016, 2, 29), None)]


def test_discount_terms(spark):
    terms = spark.createDataFrame(
        [(None,), ("fixed",), ("0:5",), ("null",), ("",), ("300:50",), ("0.9",), ("12:3 promo;promo",)],
        "discount_rate string",
    )
    got = {r.discount_rate: (r.rate, r.is_manjian, r.threshold, r.discount_amt)
           for r in with_discount_features(terms).collect()}
    assert got[None] == (1.0, 0, 0.0, 0.0)
    assert got["null"] == (1.0, 0, 0.0, 0.0) and got[""] == (1.0, 0, 0.0, 0.0)
    assert got["fixed"] == (None, 0, 0.0, 0.0)
    assert got["0:5"] == (None, 1, 0.0, 5.0)
    assert got["300:50"][0] == pytest.approx(1 - 50 / 300)
    assert got["0.9"] == (0.9, 0, 0.0, 0.0)
    assert got["12:3 promo;promo"] == (None, 1, 12.0, None)


def test_half_up_of_exact_halves(spark):
    # (positives, total): 1/32 and 2/64 sit exactly on a half, 57/800 too.
    pairs = [(1, 32), (2, 64), (57, 800), (1, 3), (2, 3)]
    rows = [(i, 0, total - pos, pos) for i, (pos, total) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "merchant_id long, neg_count long, norm_count long, pos_count long")
    got = [r.pos_ratio for r in on.merchant_positive_ratio(df).orderBy("merchant_id").collect()]
    assert got == [0.0313, 0.0313, 0.0713, 0.3333, 0.6667]


def test_probability_and_auc(spark):
    schema = T.StructType([T.StructField("probability", Vectors.dense([0.0]).__UDT__, True)])
    df = spark.createDataFrame([(Vectors.dense([0.25, 0.75]),), (None,)], schema)
    assert [r[0] for r in df.select(class1_probability()).collect()] == [0.75, 0.0]
    scored = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "score double, label double")
    assert roc_auc_of(scored, "score") == pytest.approx(0.875)
