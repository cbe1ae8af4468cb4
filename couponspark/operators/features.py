"""Model features for coupon receipts.

The modelling population is every offline coupon receipt with its 15-day
label. Receipts are split 80/20 by a hash of (user, coupon, receipt day), so
the split is repeatable and independent of partitioning. Redemption history
per user, merchant and user-merchant pair is computed from the training
split only and attached to any set of receipts by left joins, so row counts
never change and validation labels never leak into features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponspark.functions import sql_text as q
from couponspark.functions.columns import LABEL_HORIZON_DAYS, exprs, weekend_sql
from couponspark.functions.discount import with_discount_features
from couponspark.operators.offline import receipts
from couponspark.session import keep

# Order of the ten model features; the model and the packed arrays use it.
FEATURES = (
    "rate", "is_manjian", "distance_val", "day_of_week", "user_verify_rate",
    "merchant_verify_rate", "is_weekend", "threshold", "discount_amt", "um_verify_rate",
)

RATE_COLUMNS = ("user_verify_rate", "merchant_verify_rate", "um_verify_rate")

# Text that seeds the split hash, and the share of hash buckets (out of 100) that train.
SPLIT_SEED = "42"
TRAIN_BUCKETS = 80

# Receipts are dealt to training tasks by these columns.
RECEIPT_KEY = ("user_id", "coupon_id", "date_received")


def split_key(seed: str = SPLIT_SEED) -> str:
    """`seed|user_id|coupon_id|yyyyMMdd` as SQL, a missing part dropped with its bar."""
    return (f"concat_ws('|', '{seed}', CAST(user_id AS STRING), coupon_id, "
            f"date_format(date_received, 'yyyyMMdd'))")


def hash_bucket(key: str, buckets: int = 100) -> str:
    """First 8 hex digits of the MD5 of `key`, as an unsigned number, modulo `buckets` (SQL)."""
    return f"pmod(CAST(conv(substring(md5({key}), 1, 8), 16, 10) AS BIGINT), {buckets})"


def with_split(labelled: DataFrame, train_buckets: int = TRAIN_BUCKETS, seed: str = SPLIT_SEED) -> DataFrame:
    """Adds `split`: `train` for hash buckets below `train_buckets`, else `validation`."""
    bucket = hash_bucket(split_key(seed))
    return labelled.selectExpr("*", f"CASE WHEN {bucket} < {train_buckets} THEN 'train' ELSE 'validation' END AS split")


def with_fold(rows: DataFrame, folds: int, seed: str = SPLIT_SEED) -> DataFrame:
    """Adds `fold` in 0..folds-1 from a second hash of the split key."""
    fold_key = f"concat_ws('|', 'fold', {split_key(seed)})"
    return rows.selectExpr("*", f"{hash_bucket(fold_key, folds)} AS fold")


def split_receipts(offline: DataFrame, method: str = "hash", train_share: float = 0.8,
                   seed: int = 42) -> DataFrame:
    """Labelled receipts with their split; all receipt columns kept.

    `hash` (the default) is repeatable anywhere. `random` is Spark's seeded
    row sampling, which also depends on how the input is partitioned.
    """
    labelled = receipts(offline)
    if method == "hash":
        return with_split(labelled, train_buckets=round(train_share * 100), seed=str(seed))
    if method == "random":
        train, validation = labelled.randomSplit([train_share, 1 - train_share], seed=seed)
        return train.selectExpr("*", "'train' AS split").unionByName(
            validation.selectExpr("*", "'validation' AS split")
        )
    raise ValueError(f"unknown split method {method!r}")


@dataclass
class History:
    """Redemption history of one training set, one table per key."""

    users: DataFrame
    merchants: DataFrame
    pairs: DataFrame
    counts: DataFrame

    def receipts(self) -> int:
        """Number of receipts that the history was taken from."""
        return self.counts.agg(*exprs(n="coalesce(sum(n), 0)")).first().n

    def release(self) -> None:
        for t in (self.users, self.merchants, self.counts):
            t.unpersist()


def user_history(train: DataFrame) -> DataFrame:
    return train.groupBy("user_id").agg(*exprs(user_receive_count="count(1)", user_verify_rate="avg(label)"))


def merchant_history(train: DataFrame) -> DataFrame:
    return train.groupBy("merchant_id").agg(
        *exprs(merchant_issue_count="count(1)", merchant_verify_rate="avg(label)")
    )


def user_merchant_history(train: DataFrame) -> DataFrame:
    return train.groupBy("user_id", "merchant_id").agg(*exprs(um_verify_rate="avg(label)"))


def fit_history(train: DataFrame) -> History:
    """The three history tables of `train`, cached because every split reads them.

    `train` is read once, into counts per user and merchant; users and merchants are summed from those.
    """
    counts = keep(train.groupBy("user_id", "merchant_id").agg(*exprs(n="count(1)", used="sum(label)")))
    rate = "sum(used) / sum(n)"
    return History(
        users=keep(counts.groupBy("user_id").agg(*exprs(user_receive_count="sum(n)", user_verify_rate=rate))),
        merchants=keep(counts.groupBy("merchant_id").agg(*exprs(merchant_issue_count="sum(n)", merchant_verify_rate=rate))),
        pairs=counts.selectExpr("user_id", "merchant_id", "used / n AS um_verify_rate"),
        counts=counts,
    )


# Days after which the 15-day outcome of a receipt is known.
OUTCOME_KNOWN_DAYS = LABEL_HORIZON_DAYS + 1


PAST_COLUMNS = tuple(f"{name}_past_{what}" for name in ("user", "merchant", "pair") for what in ("receipts", "rate"))


def with_past_history(rows: DataFrame, labelled: DataFrame) -> DataFrame:
    """Adds to any receipts the history of their user, merchant and pair in `labelled`, as known on their own day.

    Only receipts at least `OUTCOME_KNOWN_DAYS` older count, so a receipt's own outcome is never in it.
    Receipts are counted per pair and day once; users and merchants are summed from those counts, and
    running totals are taken over one row per key and day, which the calendar bounds for any busy key.
    A receipt without a day has an empty history and is in no other's.
    """
    keys = ("user_id", "merchant_id", "date_received")
    daily = labelled.selectExpr(*keys, "1 AS n", "label AS used")
    if rows is not labelled:  # days that only `rows` has need a running total too
        daily = daily.unionByName(rows.selectExpr(*keys, "0 AS n", "0 AS used"))
    daily = daily.filter("date_received IS NOT NULL").groupBy(*keys).agg(*exprs(n="sum(n)", used="sum(used)"))
    out = rows
    for name, keys in (("user", ["user_id"]), ("merchant", ["merchant_id"]), ("pair", ["user_id", "merchant_id"])):
        days = daily if name == "pair" else daily.groupBy(*keys, "date_received").agg(*exprs(n="sum(n)", used="sum(used)"))
        past = (
            f"OVER (PARTITION BY {', '.join(keys)} ORDER BY unix_date(date_received) "
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {OUTCOME_KNOWN_DAYS} PRECEDING)"
        )
        known = days.selectExpr(
            *keys, "date_received", f"sum(n) {past} AS {name}_past_receipts", f"try_divide(sum(used) {past}, sum(n) {past}) AS {name}_past_rate"
        )
        out = out.join(known, [*keys, "date_received"], "left")
    return out.select(*rows.columns, *PAST_COLUMNS).fillna(0, subset=list(PAST_COLUMNS))


def past_history(labelled: DataFrame) -> DataFrame:
    """Each labelled receipt with its history as known on its own day."""
    return with_past_history(labelled, labelled).select("user_id", "merchant_id", "coupon_id", "date_received", "label", *PAST_COLUMNS)


def with_past_rates(rows: DataFrame) -> DataFrame:
    """Puts the history known on each receipt's own day in place of the three model rates."""
    return rows.drop(*RATE_COLUMNS).withColumnsRenamed(dict(zip(("user_past_rate", "merchant_past_rate", "pair_past_rate"), RATE_COLUMNS, strict=True)))


def attach_history(df: DataFrame, history: History) -> DataFrame:
    """Adds history columns by left joins; unseen keys get rate 0.0 and NULL counts."""
    out = df.join(history.users, ["user_id"], "left")
    out = out.join(history.merchants, ["merchant_id"], "left")
    out = out.join(history.pairs, ["user_id", "merchant_id"], "left")
    return out.fillna(0.0, subset=list(RATE_COLUMNS))


def with_row_features(df: DataFrame) -> DataFrame:
    """Discount, distance and calendar features of each receipt."""
    return with_discount_features(df).select(
        "*",
        *exprs(
            distance_val="coalesce(distance, -1)",
            day_of_week="dayofweek(date_received)",
            is_weekend=weekend_sql("dayofweek(date_received)"),
        ),
    )


FEATURE_TABLE_KEYS = ("user_id", "merchant_id", "coupon_id", "date_received")
FEATURE_TABLE_TAIL = (
    "rate", "is_manjian", "distance_val", "day_of_week", "user_verify_rate", "merchant_verify_rate",
    "is_weekend", "threshold", "discount_amt", "um_verify_rate", "user_receive_count", "merchant_issue_count",
)


def feature_table(rows: DataFrame, history: History, with_label: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Any set of receipts with the ten features, using `history` from the training split.

    `carry` names further columns of `rows` to keep.
    """
    featured = attach_history(with_row_features(rows), history)
    lead = [*FEATURE_TABLE_KEYS, *(["label"] if with_label else []), *carry]
    return featured.select(*lead, *FEATURE_TABLE_TAIL)


def feature_array(df: DataFrame, name: str = "features") -> DataFrame:
    """Packs the ten features into one array<double> in model order; NULL becomes NaN."""
    packed = ", ".join(f"coalesce(CAST({c} AS DOUBLE), double('NaN'))" for c in FEATURES)
    return df.selectExpr("*", f"array({packed}) AS {name}")


def discount_features(offline: DataFrame, scoring: DataFrame) -> DataFrame:
    """One row per distinct discount text of both tables with its four numbers."""
    terms = offline.select("discount_rate").unionByName(scoring.select("discount_rate")).distinct()
    return with_discount_features(terms)


def calendar_features(offline: DataFrame, scoring: DataFrame) -> DataFrame:
    """Weekday and weekend flag of every distinct receipt day (coupon rows and scoring rows)."""
    days = (
        offline.filter("coupon_id IS NOT NULL").select("date_received")
        .unionByName(scoring.select("date_received"))
        .filter("date_received IS NOT NULL")
        .distinct()
    )
    return days.selectExpr(
        "date_received", "dayofweek(date_received) AS day_of_week",
        f"{weekend_sql('dayofweek(date_received)')} AS is_weekend",
    )


def class_counts(train: DataFrame) -> tuple[int, int]:
    """(positives, negatives) of a training set, from one aggregate."""
    row = train.agg(*exprs(p="count_if(label = 1)", n="count_if(label = 0)")).first()
    return int(row["p"]), int(row["n"])


def with_class_weights(train: DataFrame, counts: tuple[int, int] | None = None) -> DataFrame:
    """Adds `weight`: negatives / positives for label 1 and 1.0 for label 0, balancing the classes."""
    p, n = counts if counts is not None else class_counts(train)
    positive_weight = f"CAST({n / p!r} AS DOUBLE)" if p else "CAST(NULL AS DOUBLE)"
    return train.selectExpr("*", f"CASE WHEN label = 1 THEN {positive_weight} ELSE 1.0D END AS weight")


def label_balance(split_rows: DataFrame) -> DataFrame:
    return split_rows.groupBy("split").agg(
        *exprs(receipts="count(1)", positives="count_if(label = 1)")
    ).selectExpr("*", "positives / receipts AS positive_share")


def cold_start_coverage(scoring: DataFrame, history: History) -> DataFrame:
    """Scoring rows, and how many of them have a user, merchant or pair seen in training."""
    users = history.users.selectExpr("user_id", "true AS _u")
    merchants = history.merchants.selectExpr("merchant_id", "true AS _m")
    pairs = history.pairs.selectExpr("user_id", "merchant_id", "true AS _p")
    flagged = scoring.select("user_id", "merchant_id").join(users, ["user_id"], "left")
    flagged = flagged.join(merchants, ["merchant_id"], "left")
    flagged = flagged.join(pairs, ["user_id", "merchant_id"], "left")
    return flagged.agg(
        *exprs(
            scoring_rows="count(1)",
            known_user_rows="count_if(_u IS NOT NULL)",
            known_merchant_rows="count_if(_m IS NOT NULL)",
            known_pair_rows="count_if(_p IS NOT NULL)",
        )
    )


# DuckDB statements restating the feature queries above over the raw views.

_BASE = f"WITH {q.OFFLINE}, {q.RECEIPTS}, {q.SPLIT}"

SPLIT_RECEIPTS_SQL = f"""{_BASE}
SELECT user_id, merchant_id, coupon_id, date_received, label, split FROM split"""

USER_HISTORY_SQL = f"{_BASE}, {q.HISTORY} SELECT * FROM users"
MERCHANT_HISTORY_SQL = f"{_BASE}, {q.HISTORY} SELECT * FROM merchants"
USER_MERCHANT_HISTORY_SQL = f"{_BASE}, {q.HISTORY} SELECT * FROM pairs"

def _past_sql(name: str, same: str) -> str:
    earlier = f"FROM receipts p WHERE {same} AND p.date_received <= r.date_received - 16"
    return f"(SELECT count(*) {earlier}) AS {name}_past_receipts, coalesce((SELECT avg(p.label) {earlier}), 0.0) AS {name}_past_rate"


PAST_HISTORY_SQL = f"""WITH {q.OFFLINE}, {q.RECEIPTS}
SELECT user_id, merchant_id, coupon_id, date_received, label, {_past_sql('user', 'p.user_id = r.user_id')},
       {_past_sql('merchant', 'p.merchant_id = r.merchant_id')},
       {_past_sql('pair', 'p.user_id = r.user_id AND p.merchant_id = r.merchant_id')}
FROM receipts r"""

TRAINING_FEATURE_TABLE_SQL = f"""{_BASE}, {q.HISTORY}, picked AS (SELECT * FROM split WHERE split = 'train')
{q.feature_select('picked')}"""

VALIDATION_FEATURE_TABLE_SQL = f"""{_BASE}, {q.HISTORY}, picked AS (SELECT * FROM split WHERE split = 'validation')
{q.feature_select('picked')}"""

SCORING_FEATURE_TABLE_SQL = f"""{_BASE}, {q.HISTORY}, {q.SCORING}
{q.feature_select('scoring', with_label=False)}"""

FEATURE_VECTORS_SQL = f"""WITH t AS ({TRAINING_FEATURE_TABLE_SQL})
SELECT [{', '.join(f"coalesce(CAST({c} AS DOUBLE), 'NaN'::DOUBLE)" for c in FEATURES)}] AS features, label FROM t"""

CLASS_WEIGHTS_SQL = f"""{_BASE}, t AS (SELECT * FROM split WHERE split = 'train'),
c AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM t)
SELECT user_id, merchant_id, coupon_id, date_received, label,
       CASE WHEN label = 1 THEN CAST(c.n AS DOUBLE) / c.p ELSE 1.0 END AS weight
FROM t, c"""

LABEL_BALANCE_SQL = f"""{_BASE}
SELECT split, CAST(count(*) AS BIGINT) AS receipts, {q.cnt('label = 1')} AS positives,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS positive_share
FROM split GROUP BY split"""

COLD_START_COVERAGE_SQL = f"""{_BASE}, {q.HISTORY}
SELECT CAST(count(*) AS BIGINT) AS scoring_rows,
       {q.cnt('u.user_id IS NOT NULL')} AS known_user_rows,
       {q.cnt('m.merchant_id IS NOT NULL')} AS known_merchant_rows,
       {q.cnt('p.user_id IS NOT NULL')} AS known_pair_rows
FROM scoring_receipts s
LEFT JOIN users u ON s.user_id = u.user_id
LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
LEFT JOIN pairs p ON s.user_id = p.user_id AND s.merchant_id = p.merchant_id"""

_D = q.discount("discount_rate")

DISCOUNT_FEATURES_SQL = f"""WITH {q.OFFLINE}, {q.SCORING}, terms AS (
  SELECT discount_rate FROM offline UNION SELECT discount_rate FROM scoring)
SELECT discount_rate, {_D['rate']} AS rate, {_D['is_manjian']} AS is_manjian,
       {_D['threshold']} AS threshold, {_D['discount_amt']} AS discount_amt
FROM terms"""

CALENDAR_FEATURES_SQL = f"""WITH {q.OFFLINE}, {q.SCORING}, days AS (
  SELECT date_received FROM offline WHERE coupon_id IS NOT NULL
  UNION SELECT date_received FROM scoring)
SELECT date_received, CAST(dayofweek(date_received) + 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN dayofweek(date_received) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM days WHERE date_received IS NOT NULL"""
