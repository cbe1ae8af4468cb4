"""How many different users were active over any range of days, from stored daily sketches.

A distinct count over a range cannot be added up from daily counts, but HyperLogLog sketches of single days
can be merged. Once they are stored, every range is answered from a few kilobytes per log and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.functions import sql_text as q
from couponspark.functions.columns import exprs

# 2^14 registers: a standard error of 0.8 %, in 8 kB per log and day.
SKETCH_BITS = 14
REACH_DAYS = (7, 30, 90)
_DAILY = "channel string, day date, users binary"


def write_daily_users(logs: dict[str, DataFrame], path: str) -> None:
    """Stores one sketch of the active users per log and event day; refuses an existing path."""
    days = None
    for channel, log in logs.items():
        active = log.selectExpr(f"'{channel}' AS channel", "coalesce(date_used, date_received) AS day", "user_id").filter("day IS NOT NULL")
        days = active if days is None else days.unionByName(active)
    sketches = days.groupBy("channel", "day").agg(*exprs(users=f"hll_sketch_agg(user_id, {SKETCH_BITS})"))
    sketches.write.mode("errorifexists").parquet(path)


def read_daily_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DAILY).parquet(path)


def users_between(daily: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Estimated distinct users per log, and over all logs (`any`), from `first_day` to `last_day` inclusive."""
    inside = daily.filter(f"day BETWEEN DATE'{first_day}' AND DATE'{last_day}'")
    inside = inside.unionByName(inside.selectExpr("'any' AS channel", "day", "users"))
    return inside.groupBy("channel").agg(*exprs(users_estimate="CAST(hll_sketch_estimate(hll_union_agg(users)) AS DOUBLE)"))


def rolling_reach(daily: DataFrame, ranges: tuple[int, ...] = REACH_DAYS) -> DataFrame:
    """Estimated distinct users of the last 7, 30 and 90 days, for every event day of each log and of all logs."""
    everywhere = daily.groupBy("day").agg(*exprs(users="hll_union_agg(users)")).selectExpr("'any' AS channel", "day", "users")
    days = daily.unionByName(everywhere).selectExpr("*", *(
        f"hll_union_agg(users) OVER (PARTITION BY channel ORDER BY unix_date(day) RANGE BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS last_{n}"
        for n in ranges
    ))
    by_range = ", ".join(f"named_struct('days', {n}, 'users', last_{n})" for n in ranges)
    return days.selectExpr("channel", "day AS last_day", f"inline(array({by_range}))").selectExpr(
        "channel", "last_day", "days", "date_sub(last_day, days - 1) AS first_day", "CAST(hll_sketch_estimate(users) AS DOUBLE) AS users_estimate"
    )


# DuckDB statement with the exact numbers that the sketches estimate.
EXACT_REACH_SQL = f"""WITH {q.ONLINE}, {q.OFFLINE},
active AS (SELECT 'online' AS channel, user_id, coalesce(date_used, date_received) AS day FROM online
  UNION SELECT 'offline', user_id, coalesce(date_used, date_received) FROM offline),
seen AS (SELECT * FROM active WHERE day IS NOT NULL UNION SELECT 'any', user_id, day FROM active WHERE day IS NOT NULL),
ends AS (SELECT DISTINCT channel, day AS last_day, days FROM seen, (VALUES (7), (30), (90)) t(days))
SELECT channel, last_day, days, count(DISTINCT user_id) AS users
FROM ends JOIN seen USING (channel) WHERE last_day - day BETWEEN 0 AND days - 1 GROUP BY ALL"""
