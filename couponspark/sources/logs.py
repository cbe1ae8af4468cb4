"""Reading the coupon logs and turning them into typed DataFrames.

`read_table` reads one Parquet table with its declared schema, so Spark
never infers types and only the columns a plan uses are scanned. The
`normalize_*` steps turn missing markers into NULL and `yyyyMMdd` text into
dates once, at the source; every downstream job relies on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.functions import sql_text as q
from couponspark.functions.columns import clean_sql, day_sql, int_sql
from couponspark.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of `tables_dir` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def normalize_online(raw: DataFrame) -> DataFrame:
    """Typed online log: missing text becomes NULL, day text becomes dates."""
    return raw.selectExpr(
        "user_id",
        "merchant_id",
        "CAST(action AS INT) AS action",
        f"{clean_sql('coupon_id')} AS coupon_id",
        f"{clean_sql('discount_rate')} AS discount_rate",
        f"{day_sql('date_received')} AS date_received",
        f"{day_sql('date_used')} AS date_used",
        "ingested_at",
    )


def normalize_offline(raw: DataFrame) -> DataFrame:
    """Typed offline log; distance becomes an int when it is integer text."""
    return raw.selectExpr(
        "user_id",
        "merchant_id",
        f"{clean_sql('coupon_id')} AS coupon_id",
        f"{clean_sql('discount_rate')} AS discount_rate",
        f"{int_sql('distance')} AS distance",
        f"{day_sql('date_received')} AS date_received",
        f"{day_sql('date_used')} AS date_used",
        "ingested_at",
    )


# The receipt day exactly as delivered, for outputs that must repeat it, valid or not.
RECEIVED_TEXT = "received_text"


def normalize_scoring(raw: DataFrame, with_text: bool = False) -> DataFrame:
    """Typed scoring receipts; `with_text` also keeps the receipt day's text."""
    return raw.selectExpr(
        *([f"date_received AS {RECEIVED_TEXT}"] if with_text else []),
        "user_id",
        "merchant_id",
        f"{clean_sql('coupon_id')} AS coupon_id",
        f"{clean_sql('discount_rate')} AS discount_rate",
        f"{int_sql('distance')} AS distance",
        f"{day_sql('date_received')} AS date_received",
    )


def online_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_online(read_table(spark, tables_dir, "online_log"))


def offline_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_offline(read_table(spark, tables_dir, "offline_log"))


def scoring_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_scoring(read_table(spark, tables_dir, "scoring_receipts"))


# DuckDB statement restating the typed scoring receipts over the raw `scoring_receipts` view.
NORMALIZE_SCORING_SET_SQL = f"WITH {q.SCORING} SELECT * FROM scoring"
