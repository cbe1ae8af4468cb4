"""Data-quality checks over the raw coupon logs.

All checks read the raw text, before typing, and run as single-pass
aggregations: per-partition partial counts, one small merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from couponspark.functions import sql_text as q
from couponspark.functions.columns import FIXED_DEAL, MISSING_MARKER, day_sql, exprs, int_sql, missing_sql, present_sql

# Columns checked per table, in report order.
CHECKED_COLUMNS = {
    "online_log": ("coupon_id", "discount_rate", "date_received", "date_used"),
    "offline_log": ("coupon_id", "discount_rate", "distance", "date_received", "date_used"),
    "scoring_receipts": ("coupon_id", "discount_rate", "distance", "date_received"),
}


def invalid_sql(column: str) -> str:
    """SQL that is true when a present value breaks the form its column expects."""
    c = column
    if c.startswith("date_"):
        return f"{day_sql(c)} IS NULL"
    if c == "coupon_id":
        return f"NOT ({c} RLIKE '^[0-9]+$' OR {c} = '{FIXED_DEAL}')"
    if c == "discount_rate":
        return f"NOT ({c} = '{FIXED_DEAL}' OR {c} RLIKE '{DECIMAL_FORM}' OR {c} RLIKE '^[0-9]+:[0-9]+$')"
    if c == "distance":
        return f"coalesce(NOT ({int_sql(c)} BETWEEN 0 AND 10), true)"
    raise ValueError(column)


# Unsigned decimal text: digits with at most one point.
DECIMAL_FORM = "^([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def column_quality(raw: DataFrame, table_name: str, columns) -> DataFrame:
    """One row per column: rows, `null` markers, empty strings, true NULLs and malformed values."""
    named = {"rows": "count(1)"}
    for c in columns:
        named[f"{c}__null_text"] = f"count_if({c} = '{MISSING_MARKER}')"
        named[f"{c}__empty"] = f"count_if({c} = '')"
        named[f"{c}__true_null"] = f"count_if({c} IS NULL)"
        named[f"{c}__invalid"] = f"count_if(NOT {missing_sql(c)} AND {invalid_sql(c)})"
    wide = raw.agg(*exprs(**named))
    per_column = ", ".join(
        f"named_struct('column_name', '{c}', 'null_text', {c}__null_text, 'empty', {c}__empty, "
        f"'true_null', {c}__true_null, 'invalid', {c}__invalid)"
        for c in columns
    )
    return wide.selectExpr(f"'{table_name}' AS table_name", "rows", f"inline(array({per_column}))").select(
        "table_name", "column_name", "rows", "null_text", "empty", "true_null", "invalid"
    )


def log_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Quality rows for every checked column of the given raw tables."""
    parts = [column_quality(tables[name], name, cols) for name, cols in CHECKED_COLUMNS.items() if name in tables]
    return reduce(DataFrame.unionByName, parts)


def duplicate_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct rows, repeated groups, extra copies and the largest copy count of one table.

    Grouping by every column combines copies inside each task first, so even
    a row repeated a very large number of times is one partial count per task.
    """
    groups = raw.groupBy(*raw.columns).agg(*exprs(_copies="count(1)"))
    return groups.agg(*exprs(
        rows="coalesce(CAST(sum(_copies) AS BIGINT), 0)",
        distinct_rows="count(1)",
        repeated_groups="count_if(_copies > 1)",
        max_copies="coalesce(max(_copies), 1)",
    )).selectExpr(
        f"'{table_name}' AS table_name", "rows", "distinct_rows", "repeated_groups",
        "rows - distinct_rows AS extra_copies", "max_copies",
    )


def duplicate_record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_counts(df, name) for name, df in tables.items()])


def offline_rule_breach_sql() -> str:
    """SQL for the first rule an offline row breaks, or NULL when it keeps them all."""
    coupon = present_sql("coupon_id")
    no_coupon = missing_sql("coupon_id")
    spend = "try_cast(get(split(discount_rate, ':'), 0) AS BIGINT)"
    save = "try_cast(get(split(discount_rate, ':'), 1) AS BIGINT)"
    manjian_ok = f"(discount_rate RLIKE '^[0-9]+:[0-9]+$' AND {save} > 0 AND {save} < {spend})"
    multiplier = f"(CASE WHEN discount_rate RLIKE '{DECIMAL_FORM}' THEN try_cast(discount_rate AS DOUBLE) END)"
    multiplier_ok = f"({multiplier} > 0 AND {multiplier} < 1)"
    distance_ok = f"coalesce({int_sql('distance')} BETWEEN 0 AND 10, false)"
    return (
        "CASE "
        f"WHEN {coupon} AND {day_sql('date_received')} IS NULL THEN 'receipt_date' "
        f"WHEN {no_coupon} AND {present_sql('date_received')} THEN 'stray_receipt_date' "
        f"WHEN {present_sql('date_used')} AND {day_sql('date_used')} IS NULL THEN 'use_date' "
        f"WHEN {present_sql('distance')} AND NOT {distance_ok} THEN 'distance' "
        f"WHEN {coupon} AND NOT coalesce({manjian_ok} OR {multiplier_ok}, false) THEN 'discount' "
        f"WHEN {no_coupon} AND {missing_sql('date_used')} THEN 'no_event' "
        "END"
    )


QUARANTINE_COLUMNS = ("user_id", "merchant_id", "coupon_id", "discount_rate", "distance", "date_received", "date_used")


def tag_offline_rows(raw: DataFrame) -> DataFrame:
    """Raw offline rows with `reason`, NULL for rows that keep every rule."""
    return raw.selectExpr("*", f"{offline_rule_breach_sql()} AS reason")


def quarantine_offline_rows(raw: DataFrame) -> DataFrame:
    return tag_offline_rows(raw).filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS, "reason")


def event_lag(raw: DataFrame, table_name: str) -> DataFrame:
    """Whole days from 00:00 UTC of the event day (use, else receipt) to arrival, per row."""
    day_micros = 86_400_000_000
    since = (f"(unix_micros(ingested_at) - CAST(unix_date(coalesce({day_sql('date_used')}, "
             f"{day_sql('date_received')})) AS BIGINT) * {day_micros})")
    whole_days = f"CAST(({since} - pmod({since}, {day_micros})) DIV {day_micros} AS INT)"
    return raw.selectExpr(f"'{table_name}' AS table_name", f"{whole_days} AS lag_days").filter("lag_days IS NOT NULL")


def ingestion_lag_histogram(tables: dict[str, DataFrame]) -> DataFrame:
    lags = reduce(DataFrame.unionByName, [event_lag(df, name) for name, df in tables.items()])
    return lags.groupBy("table_name", "lag_days").agg(*exprs(rows="count(1)"))


# DuckDB statements restating the checks above over the raw views.


def _invalid_sql(column: str) -> str:
    c = column
    if c.startswith("date_"):
        return f"{q.day(c)} IS NULL"
    if c == "coupon_id":
        return f"NOT (regexp_full_match({c}, '[0-9]+') OR {c} = 'fixed')"
    if c == "discount_rate":
        return (f"NOT ({c} = 'fixed' OR regexp_full_match({c}, '([0-9]+[.]?[0-9]*|[.][0-9]+)') "
                f"OR regexp_full_match({c}, '[0-9]+:[0-9]+'))")
    return f"coalesce(NOT ({q.integer(c)} BETWEEN 0 AND 10), TRUE)"


LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       {q.cnt(f"{c} = 'null'")} AS null_text, {q.cnt(f"{c} = ''")} AS empty, {q.cnt(f"{c} IS NULL")} AS true_null,
       {q.cnt(f"NOT {q.missing(c)} AND {_invalid_sql(c)}")} AS invalid
FROM {table}"""
    for table, cols in CHECKED_COLUMNS.items()
    for c in cols
)

DUPLICATE_RECORD_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       {q.cnt('n > 1')} AS repeated_groups, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS extra_copies,
       CAST(coalesce(max(n), 1) AS BIGINT) AS max_copies
FROM (SELECT count(*) AS n FROM {table} GROUP BY ALL_COLUMNS_{table})"""
    for table in CHECKED_COLUMNS
)

_ALL_COLUMNS = {
    "online_log": "user_id, merchant_id, action, coupon_id, discount_rate, date_received, date_used, ingested_at",
    "offline_log": "user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used, ingested_at",
    "scoring_receipts": "user_id, merchant_id, coupon_id, discount_rate, distance, date_received",
}
for _t, _cols in _ALL_COLUMNS.items():
    DUPLICATE_RECORD_COUNTS_SQL = DUPLICATE_RECORD_COUNTS_SQL.replace(f"ALL_COLUMNS_{_t}", _cols)

_P = q.present
QUARANTINE_OFFLINE_ROWS_SQL = f"""WITH t AS (
  SELECT user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used,
    CASE
      WHEN {_P('coupon_id')} AND {q.day('date_received')} IS NULL THEN 'receipt_date'
      WHEN {q.missing('coupon_id')} AND {_P('date_received')} THEN 'stray_receipt_date'
      WHEN {_P('date_used')} AND {q.day('date_used')} IS NULL THEN 'use_date'
      WHEN {_P('distance')} AND coalesce(NOT ({q.integer('distance')} BETWEEN 0 AND 10), TRUE) THEN 'distance'
      WHEN {_P('coupon_id')} AND NOT coalesce(
             (regexp_full_match(discount_rate, '[0-9]+:[0-9]+')
              AND TRY_CAST(split_part(discount_rate, ':', 2) AS BIGINT) > 0
              AND TRY_CAST(split_part(discount_rate, ':', 2) AS BIGINT) < TRY_CAST(split_part(discount_rate, ':', 1) AS BIGINT))
             OR ({q.decimal('discount_rate')} > 0 AND {q.decimal('discount_rate')} < 1), FALSE) THEN 'discount'
      WHEN {q.missing('coupon_id')} AND {q.missing('date_used')} THEN 'no_event'
    END AS reason
  FROM offline_log)
SELECT * FROM t WHERE reason IS NOT NULL"""


def _lag_sql(table: str) -> str:
    day = f"coalesce({q.day('date_used')}, {q.day('date_received')})"
    return f"""SELECT '{table}' AS table_name,
       CAST(floor((epoch_us(ingested_at) - epoch_us(CAST({day} AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS lag_days
FROM {table} WHERE {day} IS NOT NULL"""


INGESTION_LAG_HISTOGRAM_SQL = f"""SELECT table_name, lag_days, CAST(count(*) AS BIGINT) AS rows FROM (
{_lag_sql('online_log')}
UNION ALL
{_lag_sql('offline_log')}) GROUP BY table_name, lag_days"""
