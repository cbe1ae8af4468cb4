"""Streaming loads of delivered files and streaming receipt scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from couponspark.operators.incremental import LoadStore
from couponspark.operators.models import predict
from couponspark.operators.features import History, feature_table
from couponspark.sources import schemas
from couponspark.sources.logs import normalize_scoring
from couponspark.streaming.batches import BatchFolders


def lines_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Delivered lines (file_name, line_no, line) from Parquet files landing in `landing_dir`.

    Each landed file holds whole delivered files, so a batch never sees part of one.
    """
    return (
        spark.readStream.schema(schemas.RAW_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def start_line_loading(stream: DataFrame, store: LoadStore, checkpoint: str,
                       update_counts: bool = False, available_now: bool = True) -> StreamingQuery:
    """Loads every batch of delivered lines into `store`.

    The store's ledger skips files an earlier attempt already committed, so a
    replayed batch loads nothing twice; files of an uncommitted attempt are
    loaded again.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        store.apply_lines(batch, update_counts=update_counts)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scoring_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    raw = (
        spark.readStream.schema(schemas.RAW_SCORING)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    return normalize_scoring(raw)


SCORED_COLUMNS = ("user_id", "coupon_id", "date_received", "probability")


def start_scoring(stream: DataFrame, model, history: History, out_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Scores each batch of receipts with a model and history fitted beforehand.

    Model and history are built once, outside the stream; each batch joins
    the cached history and commits its scores under its batch id
    (`BatchFolders`), so a replayed batch is read once, not twice.
    """
    folders = BatchFolders(stream.sparkSession, out_path)

    def score(batch: DataFrame, batch_id: int) -> None:
        scored = predict(model, feature_table(batch, history, with_label=False))
        folders.write(scored.select(*SCORED_COLUMNS), batch_id)

    writer = stream.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """Scores of every committed batch."""
    rows = BatchFolders(spark, out_path).rows()
    if rows is None:
        return spark.createDataFrame([], "user_id bigint, coupon_id string, date_received date, probability double")
    return rows.select(*SCORED_COLUMNS)
