"""Per-batch outputs of `foreachBatch` streams, committed through a small ledger.

Each attempt at a micro-batch writes its rows into a folder of its own
(`<path>/batch_id=<id>/attempt=<token>`) and then appends one
(batch_id, attempt) row to `<path>/_commits`. Readers take one committed
attempt per batch. A batch replayed after a restart therefore never adds
its rows twice, a half-written attempt is never read, and no earlier output
is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS_SCHEMA = "batch_id long, attempt string"


class BatchFolders:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        # The letter prefix keeps the attempt a text partition value.
        attempt = f"a{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/batch_id={batch_id}/attempt={attempt}")
        commit = self.spark.createDataFrame([(batch_id, attempt)], COMMITS_SCHEMA)
        commit.write.mode("append").parquet(f"{self.path}/_commits")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.path}/_commits")
        except AnalysisException:
            return None

    def newest(self) -> int | None:
        """The highest committed batch id, or None before the first commit."""
        commits = self._commits()
        return None if commits is None else commits.agg(F.max("batch_id")).first()[0]

    def rows(self, after: int = -1, through: int | None = None) -> DataFrame | None:
        """Rows of one committed attempt per batch, for batches in (after, through]."""
        commits = self._commits()
        if commits is None:
            return None
        window = F.col("batch_id") > after
        if through is not None:
            window = window & (F.col("batch_id") <= through)
        chosen = commits.filter(window).groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        stored = self.spark.read.parquet(self.path).filter(window)
        # `chosen` has one row per batch; the planner broadcasts it when its measured size allows.
        return stored.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
