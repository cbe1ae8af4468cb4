"""SQL text fragments for the DuckDB statements that cross-check the Spark jobs.

The statements restate each report's definition in plain SQL over the raw
tables, registered as views under their own names. They are test material:
the jobs themselves never run them.
"""

from __future__ import annotations


def missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ('null', ''))"


def present(c: str) -> str:
    return f"(NOT {missing(c)})"


def clean(c: str) -> str:
    return f"(CASE WHEN {present(c)} THEN {c} END)"


def day(c: str) -> str:
    return (
        f"(CASE WHEN length({c}) = 8 AND regexp_full_match({c}, '[0-9]{{8}}') "
        f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)"
    )


def integer(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


def decimal(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
        f"THEN TRY_CAST({c} AS DOUBLE) END)"
    )


def half_up(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) > 0 THEN CAST((20000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 10000 END)"


def ratio(n: str, d: str) -> str:
    return f"(CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / ({d}) END)"


def cnt(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def label(received: str = "date_received", used: str = "date_used") -> str:
    return f"(CASE WHEN ({used}) - ({received}) <= 15 THEN 1 ELSE 0 END)"


ONLINE = f"""online AS (
  SELECT user_id, merchant_id, CAST(action AS INTEGER) AS action,
         {clean('coupon_id')} AS coupon_id, {clean('discount_rate')} AS discount_rate,
         {day('date_received')} AS date_received, {day('date_used')} AS date_used, ingested_at
  FROM online_log)"""

OFFLINE = f"""offline AS (
  SELECT user_id, merchant_id, {clean('coupon_id')} AS coupon_id,
         {clean('discount_rate')} AS discount_rate, {integer('distance')} AS distance,
         {day('date_received')} AS date_received, {day('date_used')} AS date_used, ingested_at
  FROM offline_log)"""

SCORING = f"""scoring AS (
  SELECT user_id, merchant_id, {clean('coupon_id')} AS coupon_id,
         {clean('discount_rate')} AS discount_rate, {integer('distance')} AS distance,
         {day('date_received')} AS date_received
  FROM scoring_receipts)"""

MERCHANT_COUNTS = f"""merchant_counts AS (
  SELECT merchant_id,
         {cnt('coupon_id IS NOT NULL AND date_used IS NULL')} AS neg_count,
         {cnt('coupon_id IS NULL AND date_used IS NOT NULL')} AS norm_count,
         {cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS pos_count
  FROM online GROUP BY merchant_id)"""

RATIOS = f"""ratios AS (
  SELECT merchant_id, {half_up('pos_count', 'neg_count + norm_count + pos_count')} AS pos_ratio,
         pos_count, neg_count + norm_count + pos_count AS total_count
  FROM merchant_counts WHERE neg_count + norm_count + pos_count > 0)"""

RECEIPTS = f"""receipts AS (
  SELECT *, CAST({label()} AS INTEGER) AS label FROM offline WHERE coupon_id IS NOT NULL)"""


SPLIT = """split AS (
  SELECT *, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', '42', CAST(user_id AS VARCHAR), coupon_id,
                   strftime(date_received, '%Y%m%d'))), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'validation' END AS split
  FROM receipts)"""

HISTORY = """users AS (
  SELECT user_id, CAST(count(*) AS BIGINT) AS user_receive_count, avg(label) AS user_verify_rate
  FROM split WHERE split = 'train' GROUP BY user_id),
merchants AS (
  SELECT merchant_id, CAST(count(*) AS BIGINT) AS merchant_issue_count, avg(label) AS merchant_verify_rate
  FROM split WHERE split = 'train' GROUP BY merchant_id),
pairs AS (
  SELECT user_id, merchant_id, avg(label) AS um_verify_rate
  FROM split WHERE split = 'train' GROUP BY user_id, merchant_id)"""


def discount(c: str) -> dict[str, str]:
    """rate, is_manjian, threshold and discount_amt of a cleaned discount text."""
    x = decimal(f"split_part({c}, ':', 1)")
    y = decimal(f"split_part({c}, ':', 2)")
    colon = f"contains({c}, ':')"
    return {
        "rate": f"(CASE WHEN {c} IS NULL THEN 1.0 WHEN {colon} THEN (CASE WHEN {x} <> 0 THEN 1 - {y} / {x} END) "
                f"ELSE {decimal(c)} END)",
        "is_manjian": f"CAST(CASE WHEN {c} IS NOT NULL AND {colon} THEN 1 ELSE 0 END AS INTEGER)",
        "threshold": f"(CASE WHEN {c} IS NOT NULL AND {colon} THEN {x} ELSE 0.0 END)",
        "discount_amt": f"(CASE WHEN {c} IS NOT NULL AND {colon} THEN {y} ELSE 0.0 END)",
    }


def feature_select(rows: str, with_label: bool = True) -> str:
    """The feature-table projection of `rows` joined to the three history CTEs."""
    d = discount("r.discount_rate")
    lab = "r.label, " if with_label else ""
    return f"""SELECT r.user_id, r.merchant_id, r.coupon_id, r.date_received, {lab}
       {d['rate']} AS rate, {d['is_manjian']} AS is_manjian,
       CAST(coalesce(r.distance, -1) AS INTEGER) AS distance_val,
       CAST(dayofweek(r.date_received) + 1 AS INTEGER) AS day_of_week,
       coalesce(u.user_verify_rate, 0.0) AS user_verify_rate,
       coalesce(m.merchant_verify_rate, 0.0) AS merchant_verify_rate,
       CAST(CASE WHEN dayofweek(r.date_received) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       {d['threshold']} AS threshold, {d['discount_amt']} AS discount_amt,
       coalesce(p.um_verify_rate, 0.0) AS um_verify_rate,
       u.user_receive_count, m.merchant_issue_count
FROM {rows} r
LEFT JOIN users u ON r.user_id = u.user_id
LEFT JOIN merchants m ON r.merchant_id = m.merchant_id
LEFT JOIN pairs p ON r.user_id = p.user_id AND r.merchant_id = p.merchant_id"""
