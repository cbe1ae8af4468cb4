"""Delivered online CSV lines: classify, parse and validate.

Each delivered file arrives as rows of (file_name, line_no, line). A line
loses one trailing carriage return; then it is a header, a blank line, a
bad record or a good record. Splitting and validation use built-in array
and string expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponspark.functions import sql_text as q
from couponspark.functions.columns import clean_sql, day_sql, exprs
from couponspark.sources.schemas import ONLINE_CSV_HEADER

FIELD_COUNT = 7

PARSED_COLUMNS = (
    "file_name", "line_no", "user_id", "merchant_id", "action", "coupon_id",
    "discount_rate", "date_received", "date_used",
)


def strip_carriage_return_sql(line: str) -> str:
    return f"(CASE WHEN endswith({line}, '\\r') THEN substr({line}, 1, length({line}) - 1) ELSE {line} END)"


def _integer_sql(c: str, sql_type: str) -> str:
    return f"({c} RLIKE '^[+-]?[0-9]+$' AND try_cast({c} AS {sql_type}) IS NOT NULL)"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds `kind` (header, blank, bad, good), the cleaned `fields` and `reason` for bad lines.

    Repeated recordings of one (file_name, line_no) are the same line; they
    are reduced to one first.
    """
    unique = lines.dropDuplicates(["file_name", "line_no"])
    text = strip_carriage_return_sql("line")
    # A field in double quotes may hold commas and doubled quotes; an opening quote without an end is text.
    found = f"""regexp_extract_all(concat(',', {text}), ',( *"[^"]*+(?:""[^"]*+)*+" *(?=,|$)|[^,]*)', 1)"""
    unquoted = """CASE WHEN f RLIKE '^".*"$' AND length(f) > 1 THEN trim(replace(substr(f, 2, length(f) - 2), '""', '"')) ELSE f END"""
    fields = f"transform(transform({found}, f -> trim(f)), f -> {unquoted})"
    with_fields = unique.selectExpr("*", f"{text} AS _text", f"{fields} AS fields")
    ids_ok = " AND ".join([
        _integer_sql("fields[0]", "BIGINT"), _integer_sql("fields[1]", "BIGINT"), _integer_sql("fields[2]", "INT"),
    ])
    kind = (
        "CASE WHEN _text = '' THEN 'blank' "
        f"WHEN _text = '{ONLINE_CSV_HEADER}' THEN 'header' "
        f"WHEN size(fields) = {FIELD_COUNT} AND {ids_ok} THEN 'good' ELSE 'bad' END"
    )
    reason = (
        f"CASE WHEN size(fields) != {FIELD_COUNT} THEN concat('expected 7 fields, found ', CAST(size(fields) AS STRING)) "
        "ELSE 'user, merchant or action is not an integer' END"
    )
    return (
        with_fields.selectExpr("*", f"{kind} AS kind")
        .selectExpr("*", f"CASE WHEN kind = 'bad' THEN {reason} END AS reason")
        .drop("_text")
    )


def parse_good(classified: DataFrame) -> DataFrame:
    """Good lines as typed online records keyed by file_name and line_no."""
    return classified.filter("kind = 'good'").selectExpr(
        "file_name",
        "line_no",
        "CAST(fields[0] AS BIGINT) AS user_id",
        "CAST(fields[1] AS BIGINT) AS merchant_id",
        "CAST(fields[2] AS INT) AS action",
        f"{clean_sql('fields[3]')} AS coupon_id",
        f"{clean_sql('fields[4]')} AS discount_rate",
        f"{day_sql('fields[5]')} AS date_received",
        f"{day_sql('fields[6]')} AS date_used",
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """Bad lines with file name, line number, raw text and reason."""
    return classified.filter("kind = 'bad'").select("file_name", "line_no", "line", "reason")


def landing_file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts by kind and whether every line ended with a carriage return."""
    return classify_lines(lines).groupBy("file_name").agg(*exprs(
        lines="count(1)",
        header_lines="count_if(kind = 'header')",
        blank_lines="count_if(kind = 'blank')",
        bad_lines="count_if(kind = 'bad')",
        good_lines="count_if(kind = 'good')",
        crlf="bool_and(endswith(line, '\\r'))",
    ))


# DuckDB statements restating the line classification over the raw `online_lines` view.
LINE_KINDS_SQL = f"""lines AS (
  SELECT file_name, line_no, any_value(line) AS line FROM online_lines GROUP BY file_name, line_no),
texts AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t FROM lines),
parts AS (
  SELECT *, list_transform(string_split(t, ','),
              lambda f: trim(regexp_replace(trim(f), '^"(.*)"$', '\\1'))) AS fields FROM texts),
kinds AS (
  SELECT *, CASE
    WHEN t = '' THEN 'blank'
    WHEN t = '{ONLINE_CSV_HEADER}' THEN 'header'
    WHEN len(fields) = 7
         AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(fields[3], '[+-]?[0-9]+') AND TRY_CAST(fields[3] AS INTEGER) IS NOT NULL
      THEN 'good'
    ELSE 'bad' END AS kind
  FROM parts)"""

GOOD_RECORDS_SQL = f"""good AS (
  SELECT file_name, line_no, CAST(fields[1] AS BIGINT) AS user_id, CAST(fields[2] AS BIGINT) AS merchant_id,
         CAST(fields[3] AS INTEGER) AS action, {q.clean('fields[4]')} AS coupon_id,
         {q.clean('fields[5]')} AS discount_rate, {q.day('fields[6]')} AS date_received,
         {q.day('fields[7]')} AS date_used
  FROM kinds WHERE kind = 'good')"""

INGEST_ONLINE_LINES_SQL = f"WITH {LINE_KINDS_SQL}, {GOOD_RECORDS_SQL} SELECT * FROM good"

LANDING_FILE_SUMMARY_SQL = f"""WITH {LINE_KINDS_SQL}
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, {q.cnt("kind = 'header'")} AS header_lines,
       {q.cnt("kind = 'blank'")} AS blank_lines, {q.cnt("kind = 'bad'")} AS bad_lines,
       {q.cnt("kind = 'good'")} AS good_lines, bool_and(suffix(line, chr(13))) AS crlf
FROM kinds GROUP BY file_name"""
