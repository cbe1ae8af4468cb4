"""Whole jobs: read the logs, compute, and write their files.

Every job writes under a folder given by the caller; the `(spark, tables_dir)`
forms take a fresh folder under the session's shared work folder
(`spark.checkpoint.dir`) and return what the job wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.functions.columns import ratio_half_up
from couponspark.operators import offline as off
from couponspark.operators import online as on
from couponspark.operators import quality
from couponspark.operators.features import feature_table
from couponspark.operators.incremental import LoadStore, new_run_id
from couponspark.operators.models import predict
from couponspark.operators.ordering import global_rank
from couponspark.plans import modeling
from couponspark.session import new_run_dir, path_state
from couponspark.sources import csv_files, logs, month_store
from couponspark.sources.landing import classify_lines, parse_good
from couponspark.sources.landing import landing_file_summary as summarize_files
from couponspark.sources.views import sql_over_views

log = logging.getLogger(__name__)

# The ranking the SQL reports job computes from the reloaded merchant counts file.
MERCHANT_RATIO_SQL = """
SELECT merchant_id,
       pos_count,
       neg_count + norm_count + pos_count AS total_count
FROM online_table
WHERE neg_count + norm_count + pos_count > 0
"""


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_state(spark, path) is not None:
        raise FileExistsError(f"output folder {path} already exists")


# Online statistics job


def run_online_statistics(online_raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Coupon use counts and merchant counts as two sorted, headerless single files.

    Returns the two output folders. Refuses an output folder that exists, before computing anything.
    """
    refuse_existing(online_raw.sparkSession, out_dir)
    online = logs.normalize_online(online_raw)
    coupons_path, merchants_path = f"{out_dir}/coupon_use_count", f"{out_dir}/online_consumption_table"
    csv_files.write_ordered_csv(
        on.coupon_use_counts(online), coupons_path, [F.col("use_count").desc(), F.col("coupon_id").asc()]
    )
    csv_files.write_ordered_csv(
        on.merchant_consumption(online), merchants_path, [F.col("merchant_id").cast("string").asc()]
    )
    return coupons_path, merchants_path


def online_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "online-statistics")
    _, merchants_path = run_online_statistics(logs.read_table(spark, tables_dir, "online_log"), out)
    return csv_files.read_merchant_counts(spark, merchants_path)


# SQL reports job


def run_sql_reports(spark: SparkSession, offline_raw: DataFrame, merchant_counts_path: str, out_dir: str) -> str:
    """Writes the coupon time distribution and the full merchant ranking, both with a header.

    The merchant counts come back from the online job's headerless file with
    a fixed four-column schema; the ratio is computed in SQL over a view. Refuses an output
    folder that exists, before computing anything.
    """
    refuse_existing(spark, out_dir)
    distribution = off.coupon_time_distribution(logs.normalize_offline(offline_raw))
    csv_files.write_report_csv(distribution, f"{out_dir}/coupon_time_distribution")

    counts = csv_files.read_merchant_counts(spark, merchant_counts_path)
    totals = sql_over_views(spark, MERCHANT_RATIO_SQL, online_table=counts)
    ratios = totals.select(
        "merchant_id",
        ratio_half_up("pos_count", "total_count").alias("pos_ratio"),
        "pos_count",
        "total_count",
    )
    ranking = global_rank(ratios, on.ratio_order())
    ranking_path = f"{out_dir}/top_merchants"
    csv_files.write_report_csv(ranking, ranking_path, order=[F.col("rank").asc()])
    return ranking_path


def sql_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "sql-reports")
    _, merchants_path = run_online_statistics(logs.read_table(spark, tables_dir, "online_log"), f"{out}/online")
    ranking_path = run_sql_reports(spark, logs.read_table(spark, tables_dir, "offline_log"), merchants_path, f"{out}/reports")
    return spark.read.schema(
        "rank int, merchant_id bigint, pos_ratio double, pos_count bigint, total_count bigint"
    ).option("header", True).csv(ranking_path)


# Prediction job


def run_redemption_prediction(spark: SparkSession, tables_dir: str, out_path: str) -> float:
    """Fits (or reuses) the forest on the training split, reports validation AUC and
    writes both under `out_path`, in place of an earlier run's."""
    prep = modeling.prepared(spark, tables_dir)
    model = modeling.fitted(spark, tables_dir, "random_forest")
    auc = modeling.validation_auc(spark, tables_dir, "random_forest")
    log.info("validation AUC: %.4f", auc)
    receipts = logs.normalize_scoring(logs.read_table(spark, tables_dir, "scoring_receipts"), with_text=True)
    scored = predict(model, feature_table(receipts, prep.history, with_label=False, carry=(logs.RECEIVED_TEXT,)))
    csv_files.write_predictions(
        scored.select("user_id", "coupon_id", F.col(logs.RECEIVED_TEXT).alias("date_received"), "probability"),
        out_path,
        auc,
    )
    return auc


def redemption_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "predictions")
    run_redemption_prediction(spark, tables_dir, out)
    return csv_files.read_predictions(spark, out)


# Delivered files


def ingest_online_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every delivered file once into a fresh store; returns the appended good records."""
    store = LoadStore(spark, new_run_dir(spark, "online-store"))
    store.apply_lines(logs.read_table(spark, tables_dir, "online_lines"), update_counts=False)
    return store.records()


def online_log_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the online log, appends every delivered file's good records and returns the whole log."""
    store = LoadStore(spark, new_run_dir(spark, "online-log"))
    store.initialize_log(logs.online_log(spark, tables_dir))
    store.apply_lines(logs.read_table(spark, tables_dir, "online_lines"), update_counts=False)
    return store.online_log()


def monthly_log_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores both logs typed and by event month; returns rows and late rows per table and month."""
    store_dir = new_run_dir(spark, "months")
    month_store.write_months({"online_log": logs.online_log(spark, tables_dir), "offline_log": logs.offline_log(spark, tables_dir)}, store_dir)
    online, offline = (
        month_store.month_summary(month_store.read_months(spark, store_dir, name)).selectExpr(f"'{name}' AS table_name", "*")
        for name in ("online_log", "offline_log")
    )
    return online.union(offline)


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_files(logs.read_table(spark, tables_dir, "online_lines"))


def merchant_consumption_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the online-log counts, then merges the delivered files' good records into them."""
    store = LoadStore(spark, new_run_dir(spark, "merchant-store"))
    store.initialize_counts(on.merchant_consumption(logs.online_log(spark, tables_dir)))
    store.apply_lines(logs.read_table(spark, tables_dir, "online_lines"))
    return store.counts()


RANKING_SCHEMA = "rank int, merchant_id bigint, pos_ratio double, pos_count bigint, total_count bigint"


def refresh_merchant_ranking(store: LoadStore, new_lines: DataFrame, rankings_dir: str) -> str:
    """Merges only unseen files into the stored counts and writes the ranking in rank order.

    Each refresh writes a new folder `<rankings_dir>/refresh=<run>`, named so
    that later refreshes sort after earlier ones, and returns its path; earlier
    rankings are kept for comparison.
    """
    run = store.apply_lines(new_lines) or new_run_id()
    ranking = global_rank(on.merchant_positive_ratio(store.counts()), on.ratio_order())
    path = f"{rankings_dir.rstrip('/')}/refresh={run}"
    ranking.orderBy("rank").write.option("header", True).csv(path)
    return path


def incremental_merchant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "merchant-ranking")
    store = LoadStore(spark, f"{root}/store")
    store.initialize_counts(on.merchant_consumption(logs.online_log(spark, tables_dir)))
    ranking_path = refresh_merchant_ranking(store, logs.read_table(spark, tables_dir, "online_lines"),
                                            f"{root}/rankings")
    return spark.read.schema(RANKING_SCHEMA).option("header", True).csv(ranking_path)


# Delivery dates are taken from file names such as incoming/online_20160703_0000012.csv;
# lines whose file name carries no date are merged in a last refresh marked "undated".
DELIVERY_DATE = r"coalesce(nullif(regexp_extract(file_name, '_([0-9]{8})_[^/]*$', 1), ''), 'undated')"


def merchant_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks every merchant after each delivery date and shows how it moved.

    Refresh 0 ranks the online log alone (`delivered_through` null); each later one adds the delivered
    records of one more date, oldest first. Records are counted once, per merchant and date. The driver
    holds the distinct delivery dates only, one value per day.
    """
    lines = logs.read_table(spark, tables_dir, "online_lines")
    dates = sorted(r.day for r in lines.selectExpr(f"{DELIVERY_DATE} AS day").distinct().collect())
    delivered = spark.createDataFrame(list(enumerate([None, *dates])), "refresh int, delivered_through string")

    columns = ["merchant_id", "coupon_id", "date_used"]
    good = parse_good(classify_lines(lines)).selectExpr(*columns, f"{DELIVERY_DATE} AS delivered_through")
    good = good.join(F.broadcast(delivered), "delivered_through").select(*columns, "refresh")
    records = logs.online_log(spark, tables_dir).selectExpr(*columns, "0 AS refresh").union(good)
    rankings = on.rankings_by_refresh(on.merchant_consumption(records, "refresh"), len(dates))
    return on.rank_history(rankings).join(F.broadcast(delivered), "refresh").select(
        "refresh", "delivered_through", "merchant_id", "rank", "previous_rank", "rank_change", "pos_ratio")


# Quality


def _raw_logs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: logs.read_table(spark, tables_dir, name) for name in ("online_log", "offline_log", "scoring_receipts")}


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.log_quality_report(_raw_logs(spark, tables_dir))


def duplicate_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_record_counts(_raw_logs(spark, tables_dir))


def run_offline_quarantine(offline_raw: DataFrame, out_dir: str) -> str:
    """Writes raw offline rows once, partitioned by the first rule they break (`ok` for none).

    One scan and one write give both outputs: the quarantine table is every
    partition but `ok`, and downstream jobs read the `ok` partition only.
    """
    tagged = quality.tag_offline_rows(offline_raw)
    columns = [c for c in tagged.columns if c != "reason"]
    (tagged.selectExpr(*columns, "coalesce(reason, 'ok') AS reason")
     .write.mode("errorifexists").partitionBy("reason").parquet(out_dir))
    return out_dir


def quarantined_rows(spark: SparkSession, stored_dir: str) -> DataFrame:
    """The rows a quarantine run set aside, with their reason."""
    stored = spark.read.parquet(stored_dir)
    return stored.filter("reason != 'ok'").select(*quality.QUARANTINE_COLUMNS, "reason")


def quarantine_offline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags offline rows with the first rule they break, stores both sides, returns the quarantine."""
    out = run_offline_quarantine(logs.read_table(spark, tables_dir, "offline_log"), new_run_dir(spark, "offline-quarantine"))
    return quarantined_rows(spark, out)


def clean_offline_rows(spark: SparkSession, stored_dir: str) -> DataFrame:
    """The rows a quarantine run kept for downstream jobs."""
    return spark.read.parquet(stored_dir).filter("reason = 'ok'").drop("reason")


def ingestion_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw_logs(spark, tables_dir)
    return quality.ingestion_lag_histogram({k: raw[k] for k in ("online_log", "offline_log")})
