"""Streaming jobs as runnable units: a landing folder in, a result table out.

With `available_now=True` a job reads everything that has landed, in
batches, and stops; with `False` it keeps running and picks up new files.
Each job keeps its progress under `<out_dir>/checkpoint`, so starting it
again with the same `out_dir` resumes where it stopped. Counting jobs run
with `available_now=True` fold their finished batches into a snapshot at the
end, so later reads do not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponspark.operators.incremental import LoadStore
from couponspark.plans import modeling
from couponspark.streaming import landing as sl
from couponspark.streaming import online as so


def _count(spark, landing_dir, out_dir, table_of, partials, files_per_batch, available_now):
    table = table_of(spark, f"{out_dir}/result")
    query = so.start_counting(
        so.online_stream(spark, landing_dir, files_per_batch), table, partials, f"{out_dir}/checkpoint", available_now
    )
    if available_now:
        so.run_to_end(query)
        table.compact()
    return table


def coupon_use_count_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 4,
                            available_now: bool = True) -> so.CountTable:
    """Online coupon use counts kept current as online log files land."""
    return _count(spark, landing_dir, out_dir, so.coupon_use_count_table, so.coupon_use_partials,
                  files_per_batch, available_now)


def merchant_consumption_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 4,
                                available_now: bool = True) -> so.CountTable:
    """Per-merchant negative, normal and positive counts kept current as files land."""
    return _count(spark, landing_dir, out_dir, so.merchant_class_table, so.merchant_class_partials,
                  files_per_batch, available_now)


def hourly_arrival_stream(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 4,
                          available_now: bool = True) -> so.CountTable:
    """Records and redemptions per UTC arrival hour, kept current as files land."""
    return _count(spark, landing_dir, out_dir, so.hourly_arrival_table, so.hourly_arrival_partials,
                  files_per_batch, available_now)


def daily_redemption_stream(spark: SparkSession, landing_dir: str, out_dir: str, allowance_days: int = 7,
                            files_per_batch: int = 4, available_now: bool = True) -> DataFrame:
    """Per use day, online redemptions reported once the day closes on arrival time.

    The watermark moves once per micro-batch, so `files_per_batch` sets how
    finely the clock advances as well as how much each batch reads.
    """
    daily = so.daily_redemptions_with_watermark(so.online_stream(spark, landing_dir, files_per_batch), allowance_days)
    query = so.start_appending(daily, f"{out_dir}/result", f"{out_dir}/checkpoint", available_now)
    if available_now:
        so.run_to_end(query)
    return so.daily_totals(spark.read.schema(so.DAILY_PARTIAL).parquet(f"{out_dir}/result"))


def line_loading_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                        available_now: bool = True) -> LoadStore:
    """Delivered online files loaded as they land: good records appended, bad lines quarantined."""
    store = LoadStore(spark, f"{out_dir}/store")
    query = sl.start_line_loading(sl.lines_stream(spark, landing_dir), store, f"{out_dir}/checkpoint",
                                  available_now=available_now)
    if available_now:
        so.run_to_end(query)
    return store


def receipt_scoring_stream(spark: SparkSession, tables_dir: str, landing_dir: str, out_dir: str,
                           available_now: bool = True) -> DataFrame:
    """Receipts scored as they land, by the forest and history fitted once on `tables_dir`."""
    model = modeling.fitted(spark, tables_dir, "random_forest")
    history = modeling.prepared(spark, tables_dir).history
    query = sl.start_scoring(sl.scoring_stream(spark, landing_dir), model, history,
                             f"{out_dir}/result", f"{out_dir}/checkpoint", available_now)
    if available_now:
        so.run_to_end(query)
    return sl.scored_rows(spark, f"{out_dir}/result")
