"""Column expressions shared by every job.

Each helper takes the SQL text of a column (a name such as `date_used` or
an expression such as `fields[5]`) and returns Spark SQL text, or a Column
parsed from it with one call. Everything is built-in Spark SQL, so it runs
inside whole-stage code generation and never leaves the JVM; building a
whole projection from text also keeps plan construction on the driver cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The logs mark a missing value with this four-letter text.
MISSING_MARKER = "null"

# Fixed-price deals carry this text instead of a coupon id and discount term.
FIXED_DEAL = "fixed"

# A redemption counts for the label when it happens at most this many days after receipt.
LABEL_HORIZON_DAYS = 15

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


# SQL text


def missing_sql(c: str) -> str:
    """True for the text `null`, an empty string or a SQL NULL."""
    return f"({c} IS NULL OR {c} IN ('{MISSING_MARKER}', ''))"


def present_sql(c: str) -> str:
    return f"(NOT {missing_sql(c)})"


def clean_sql(c: str) -> str:
    """The text itself, or NULL when it is a missing marker. Nothing is trimmed."""
    return f"(CASE WHEN {present_sql(c)} THEN {c} END)"


def day_sql(c: str) -> str:
    """A `yyyyMMdd` text as a date; anything but 8 digits naming a real day is NULL.

    Reading it as `yyyy-MM-dd` takes less than half the time of a date pattern.
    """
    digits = f"length({c}) = 8 AND translate({c}, '0123456789', '') = ''"
    return f"(CASE WHEN {digits} THEN try_cast(concat(left({c}, 4), '-', substr({c}, 5, 2), '-', right({c}, 2)) AS DATE) END)"


def int_sql(c: str) -> str:
    """Base-ten integer text as an int, else NULL (no trimming, no decimals)."""
    return f"(CASE WHEN {c} RLIKE '{INTEGER_PATTERN}' THEN try_cast({c} AS INT) END)"


def decimal_sql(c: str) -> str:
    """Plain decimal text (digits with at most one point) as a double, else NULL."""
    return f"(CASE WHEN {c} RLIKE '{DECIMAL_PATTERN}' THEN try_cast({c} AS DOUBLE) END)"


def half_up_sql(n: str, d: str, places: int = 4) -> str:
    """n / d rounded half up to `places` decimals, in exact integer arithmetic.

    Both inputs are non-negative counts. Integer division avoids the binary
    representation error of rounding a double, so a share such as 57/800
    rounds up to 0.0713 exactly.
    """
    scale = 10**places
    top, bottom = f"(CAST({n} AS BIGINT) * {2 * scale} + CAST({d} AS BIGINT))", f"(CAST({d} AS BIGINT) * 2)"
    return f"(CASE WHEN {d} > 0 THEN CAST({top} DIV {bottom} AS DOUBLE) / {float(scale)} END)"


def ratio_sql(n: str, d: str) -> str:
    """n / d as a double, NULL when d is 0."""
    return f"try_divide(CAST({n} AS DOUBLE), CAST({d} AS DOUBLE))"


def label_sql(received: str = "date_received", used: str = "date_used", days: int = LABEL_HORIZON_DAYS) -> str:
    """1 when both dates are known and use falls at most `days` after receipt (earlier counts), else 0."""
    return f"(CASE WHEN datediff({used}, {received}) <= {days} THEN 1 ELSE 0 END)"


def weekend_sql(dow: str) -> str:
    """1 for Sunday (1) and Saturday (7), else 0 (also 0 when the day is unknown)."""
    return f"(CASE WHEN {dow} IN (1, 7) THEN 1 ELSE 0 END)"


def period_sql(day_of_month: str) -> str:
    """early for days 1-10, mid for 11-20, late from 21."""
    d = day_of_month
    return f"(CASE WHEN {d} <= 10 THEN 'early' WHEN {d} <= 20 THEN 'mid' WHEN {d} IS NOT NULL THEN 'late' END)"


# Columns


def is_missing(c: str) -> Column:
    return F.expr(missing_sql(c))


def is_present(c: str) -> Column:
    return F.expr(present_sql(c))


def clean_text(c: str) -> Column:
    return F.expr(clean_sql(c))


def parse_day(c: str) -> Column:
    return F.expr(day_sql(c))


def parse_int(c: str) -> Column:
    return F.expr(int_sql(c))


def parse_decimal(c: str) -> Column:
    return F.expr(decimal_sql(c))


def day_text(c: str) -> Column:
    """A date back as `yyyyMMdd` text."""
    return F.expr(f"date_format({c}, 'yyyyMMdd')")


def ratio_half_up(numerator: str, denominator: str, places: int = 4) -> Column:
    return F.expr(half_up_sql(numerator, denominator, places))


def safe_ratio(numerator: str, denominator: str) -> Column:
    return F.expr(ratio_sql(numerator, denominator))


def day_of_week(c: str) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.expr(f"dayofweek({c})")


def weekend_flag(dow: str) -> Column:
    return F.expr(weekend_sql(dow))


def redeemed_within(received: str, used: str, days: int = LABEL_HORIZON_DAYS) -> Column:
    return F.expr(label_sql(received, used, days))


def month_period(day_of_month: str) -> Column:
    return F.expr(period_sql(day_of_month))


def exprs(**named: str) -> list[Column]:
    """`name=sql` pairs as aliased columns."""
    return [F.expr(f"{sql} AS {name}") for name, sql in named.items()]
