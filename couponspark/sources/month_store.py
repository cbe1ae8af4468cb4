"""Both logs as typed tables by event month, so that reports need not parse their text again.

Every run writes a folder of its own and then one marker row. Readers take the newest marked run: a
rerun replaces what is stored without deleting it, and a run that stops half way changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from couponspark.functions import sql_text as q
from couponspark.functions.columns import exprs

# The day of a record is the day of use, else of receipt; records with neither have no month.
EVENT_MONTH = "CAST(trunc(coalesce(date_used, date_received), 'month') AS DATE)"

_DATES = "date_received date, date_used date, ingested_at timestamp, month date"
STORED_SCHEMAS = {
    "online_log": f"user_id bigint, merchant_id bigint, action int, coupon_id string, discount_rate string, {_DATES}",
    "offline_log": f"user_id bigint, merchant_id bigint, coupon_id string, discount_rate string, distance int, {_DATES}",
}


def write_months(typed_logs: dict[str, DataFrame], store_dir: str) -> None:
    """Stores typed logs, by their names in `STORED_SCHEMAS`, in place of an earlier run's."""
    run = f"run-{time.time_ns():020d}"
    for name, log in typed_logs.items():
        log.selectExpr("*", f"{EVENT_MONTH} AS month").write.partitionBy("month").parquet(f"{store_dir}/{run}/{name}")
        spark = log.sparkSession
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{store_dir}/complete")


def read_months(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """One stored log with its `month`; a filter on it opens that month's folder only."""
    newest = spark.read.schema("run string").parquet(f"{store_dir}/complete").agg(*exprs(run="max(run)")).first().run
    return spark.read.schema(STORED_SCHEMAS[name]).parquet(f"{store_dir}/{newest}/{name}")


def month_summary(stored: DataFrame) -> DataFrame:
    """Per month, the stored rows and those that arrived in a later calendar month (UTC)."""
    arrived = "trunc(date_from_unix_date(CAST(unix_seconds(ingested_at) DIV 86400 AS INT)), 'month')"
    return stored.groupBy("month").agg(*exprs(rows="count(1)", late_rows=f"count_if({arrived} > month)"))


# DuckDB statement restating the summary of both logs over the raw views.
_MONTH = "CAST(date_trunc('month', coalesce(date_used, date_received)) AS DATE)"

MONTHLY_LOG_STORE_SQL = f"WITH {q.ONLINE}, {q.OFFLINE} " + " UNION ALL ".join(
    f"""SELECT '{name}_log' AS table_name, {_MONTH} AS month, count(*) AS rows,
  count(*) FILTER (WHERE CAST(date_trunc('month', ingested_at) AS DATE) > {_MONTH}) AS late_rows FROM {name} GROUP BY 2"""
    for name in ("online", "offline")
)
