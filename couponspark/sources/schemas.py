"""Schemas of the coupon logs, raw and typed.

Raw tables carry typed ids and the rest as source text, with `null` as the
missing marker. The typed forms are what every report and model reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header line of every delivered online CSV file, in field order.
ONLINE_CSV_HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"
OFFLINE_CSV_HEADER = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date"
SCORING_CSV_HEADER = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

RAW_ONLINE = _struct(
    ("user_id", L), ("merchant_id", L), ("action", I), ("coupon_id", S),
    ("discount_rate", S), ("date_received", S), ("date_used", S), ("ingested_at", TS),
)
RAW_OFFLINE = _struct(
    ("user_id", L), ("merchant_id", L), ("coupon_id", S), ("discount_rate", S),
    ("distance", S), ("date_received", S), ("date_used", S), ("ingested_at", TS),
)
RAW_SCORING = _struct(
    ("user_id", L), ("merchant_id", L), ("coupon_id", S), ("discount_rate", S),
    ("distance", S), ("date_received", S),
)
RAW_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

ONLINE = _struct(
    ("user_id", L), ("merchant_id", L), ("action", I), ("coupon_id", S),
    ("discount_rate", S), ("date_received", D), ("date_used", D), ("ingested_at", TS),
)
OFFLINE = _struct(
    ("user_id", L), ("merchant_id", L), ("coupon_id", S), ("discount_rate", S),
    ("distance", I), ("date_received", D), ("date_used", D), ("ingested_at", TS),
)
SCORING = _struct(
    ("user_id", L), ("merchant_id", L), ("coupon_id", S), ("discount_rate", S),
    ("distance", I), ("date_received", D),
)

# Output of the online statistics job that the SQL reports reload: no header, four columns.
MERCHANT_COUNTS = _struct(
    ("merchant_id", L), ("neg_count", L), ("norm_count", L), ("pos_count", L),
)
COUPON_COUNTS = _struct(("coupon_id", S), ("use_count", L))

RAW_TABLES = {
    "online_log": RAW_ONLINE,
    "offline_log": RAW_OFFLINE,
    "scoring_receipts": RAW_SCORING,
    "online_lines": RAW_LINES,
}


def all_text(schema: T.StructType) -> T.StructType:
    """The same column names, every one read as text (for CSV input)."""
    return T.StructType([T.StructField(f.name, S, True) for f in schema.fields])
