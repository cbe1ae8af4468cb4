"""Streaming jobs over online records landing as Parquet files.

Counting streams keep no aggregation state in Spark. Each micro-batch
aggregates its own rows and commits the partial counts under its batch id
(`BatchFolders`); the file source's checkpoint records which files each batch
read. After a stop and restart a batch is either replayed, and readers still
take only one committed attempt of it, or it never ran, so no row is counted
twice and none is missed. The current result is the sum of the latest
snapshot and the batches after it, which grows with the number of keys and
batches, never with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from couponspark.functions.columns import FIXED_DEAL, exprs
from couponspark.sources import schemas
from couponspark.sources.logs import normalize_online
from couponspark.streaming.batches import BatchFolders


def online_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Typed online records from Parquet files landing in `landing_dir`, oldest files first."""
    raw = (
        spark.readStream.schema(schemas.RAW_ONLINE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    return normalize_online(raw)


POSITIVE = "coupon_id IS NOT NULL AND date_used IS NOT NULL"


def coupon_use_partials(batch: DataFrame) -> DataFrame:
    uses = batch.filter(f"{POSITIVE} AND coupon_id != '{FIXED_DEAL}'")
    return uses.groupBy("coupon_id").agg(*exprs(use_count="count(1)"))


def merchant_class_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("merchant_id").agg(*exprs(
        neg_count="count_if(coupon_id IS NOT NULL AND date_used IS NULL)",
        norm_count="count_if(coupon_id IS NULL AND date_used IS NOT NULL)",
        pos_count=f"count_if({POSITIVE})",
    ))


def hourly_arrival_partials(batch: DataFrame) -> DataFrame:
    hours = batch.selectExpr("window(ingested_at, '1 hour').start AS window_start", f"{POSITIVE} AS positive")
    return hours.groupBy("window_start").agg(*exprs(records="count(1)", positives="count_if(positive)"))


class CountTable:
    """A count table kept as per-batch partial counts under one folder.

    Batches are committed through `BatchFolders`. `compact` folds every
    committed batch but the newest into a snapshot beside the table
    (`<path>.compacted`, committed the same way); readers then take the
    latest snapshot plus the batches after it, so reads stay short on a
    stream that has run for many batches. The newest batch is left out
    because a restart may still replay it. Nothing is deleted: older batch
    folders stay and are simply skipped.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], values: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.values = values
        self.batches = BatchFolders(spark, self.path)
        self.snapshots = BatchFolders(spark, f"{self.path}.compacted")

    def writer(self, partials: Callable[[DataFrame], DataFrame]):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.batches.write(partials(batch), batch_id)

        return write_batch

    def _totals(self, through: int | None = None) -> DataFrame:
        base_through = self.snapshots.newest()
        if base_through is None:
            base_through = -1
        stored = self.batches.rows(after=base_through, through=through)
        if stored is None:
            raise LookupError(f"no committed batch under {self.path}")
        stored = stored.drop("batch_id")
        if base_through >= 0:
            stored = stored.unionByName(self.snapshots.rows(after=base_through - 1, through=base_through).drop("batch_id"))
        return stored.groupBy(*self.keys).agg(*exprs(**{v: f"CAST(sum({v}) AS BIGINT)" for v in self.values}))

    def current(self) -> DataFrame:
        """Totals over every batch committed so far."""
        return self._totals()

    def compact(self) -> int | None:
        """Folds all committed batches but the newest into a new snapshot; returns its last batch id."""
        newest = self.batches.newest()
        base_through = self.snapshots.newest()
        base_through = -1 if base_through is None else base_through
        if newest is None or newest - 1 <= base_through:
            return None
        through = newest - 1
        self.snapshots.write(self._totals(through), through)
        return through


def start_counting(stream: DataFrame, table: CountTable, partials: Callable[[DataFrame], DataFrame],
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts a stream that adds each batch's partial counts to `table`."""
    writer = stream.writeStream.foreachBatch(table.writer(partials)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def coupon_use_count_table(spark: SparkSession, path: str) -> CountTable:
    return CountTable(spark, path, ["coupon_id"], ["use_count"])


def merchant_class_table(spark: SparkSession, path: str) -> CountTable:
    return CountTable(spark, path, ["merchant_id"], ["neg_count", "norm_count", "pos_count"])


def hourly_arrival_table(spark: SparkSession, path: str) -> CountTable:
    return CountTable(spark, path, ["window_start"], ["records", "positives"])


def run_to_end(query: StreamingQuery) -> None:
    """Waits until an available-now stream has read every landed file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Daily redemptions that close after a lateness allowance on arrival time

DAY_MS = 86_400_000

DAILY_PARTIAL = "event_day date, salt int, redemptions long, closed_at timestamp"
DAILY_STATE = "redemptions long"


def _close_days(allowance_ms: int):
    def update(key, batches, state: GroupState):
        day, salt = key
        close_ms = int(pd.Timestamp(day).value // 1_000_000) + DAY_MS + allowance_ms
        watermark_ms = state.getCurrentWatermarkMs()
        if state.hasTimedOut or watermark_ms > close_ms:
            # The day has closed: rows arriving now are dropped, and a count not
            # yet reported is reported and forgotten.
            for _ in batches:
                pass
            if state.exists:
                (redemptions,) = state.get
                state.remove()
                yield pd.DataFrame({"event_day": [day], "salt": [salt], "redemptions": [redemptions],
                                    "closed_at": [pd.Timestamp(watermark_ms, unit="ms")]})
            return
        current = state.get[0] if state.exists else 0
        clock = pd.Timestamp(watermark_ms, unit="ms")
        for pdf in batches:
            arrived = pdf["ingested_at"]
            if arrived.dt.tz is not None:
                arrived = arrived.dt.tz_convert("UTC").dt.tz_localize(None)
            current += int((arrived > clock).sum())
        state.update((current,))
        state.setTimeoutTimestamp(max(close_ms, watermark_ms + 1))

    return update


def daily_redemptions_with_watermark(stream: DataFrame, allowance_days: int = 7,
                                     arrival_jitter: str = "1 hour", salts: int = 32) -> DataFrame:
    """Per event day (use date), online redemptions, emitted once when the day closes.

    The watermark follows the arrival time of every record (`ingested_at`,
    less a small jitter for files landing slightly out of order); records
    whose arrival stamp is at or behind the watermark (or missing) are
    dropped. A day closes once the watermark passes the end of the day plus
    `allowance_days`; its redemptions are then reported and any that arrive
    later are dropped.

    The state key is (event day, salt), the salt a hash of the record, so one
    busy day is counted by `salts` groups in parallel instead of one task.
    Each group reports its own partial count when the day closes; `daily_totals`
    adds them up. State holds one small row per open (day, salt) and is removed
    when the day closes.
    """
    redemptions = (
        stream.withWatermark("ingested_at", arrival_jitter)
        # One predicate that names the arrival column stays above the watermark,
        # so every arriving record moves the clock, not only redemptions.
        .filter(f"if(ingested_at IS NULL, false, {POSITIVE})")
        .selectExpr(
            "date_used AS event_day",
            f"CAST(pmod(xxhash64(user_id, merchant_id, coupon_id, date_used, ingested_at), {salts}) AS INT) AS salt",
            "ingested_at",
        )
    )
    return redemptions.groupBy("event_day", "salt").applyInPandasWithState(
        _close_days(allowance_days * DAY_MS), DAILY_PARTIAL, DAILY_STATE, "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def daily_totals(partials: DataFrame) -> DataFrame:
    """One row per closed day from the per-salt partial counts."""
    return partials.groupBy("event_day").agg(*exprs(
        redemptions="CAST(sum(redemptions) AS BIGINT)", closed_at="max(closed_at)",
    ))


def start_appending(frame: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends a stream's rows to a Parquet table (exactly once through the checkpoint)."""
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
