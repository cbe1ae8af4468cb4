"""Incremental loading of delivered online files.

Two stored tables live under one folder:

* `ledger`: one row per (run, file_name) that a run applied. A run's
  writes count only once its ledger rows exist, so a run that stops half way
  leaves nothing visible and the next run redoes it.
* `counts`: per-merchant class counts, hash-bucketed by merchant. A run
  rewrites only the buckets its new records touch, into a folder of its own,
  and lists them in `manifest`; readers take, per bucket, the latest
  committed run that wrote it.

Good records and quarantined lines of each run are kept beside them, under
`records` and `quarantine`, committed by the same ledger rows. A store that also
holds the online `log` itself returns it with those records appended.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from couponspark.functions import sql_text as q
from couponspark.operators.online import merchant_consumption
from couponspark.session import path_state
from couponspark.sources.landing import GOOD_RECORDS_SQL, LINE_KINDS_SQL, PARSED_COLUMNS, bad_lines, classify_lines, parse_good

COUNT_COLUMNS = ("merchant_id", "neg_count", "norm_count", "pos_count")

LOG_COLUMNS = (
    "user_id", "merchant_id", "action", "coupon_id", "discount_rate", "date_received", "date_used", "ingested_at",
)

# Number of merchant hash buckets; a merge rewrites only the buckets it touches. Size it so
# one bucket file stays near the block size of the store (16 suits tables of a few GB).
DEFAULT_BUCKETS = 16

LEDGER_SCHEMA = T.StructType([
    T.StructField("run", T.StringType()),
    T.StructField("file_name", T.StringType()),
])


def new_run_id() -> str:
    """Sortable by start time: later runs compare greater."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class LoadStore:
    """The stored online tables of one folder.

    One writer at a time: runs are serialised by whoever schedules them (a
    batch job or a single streaming query); readers may run at any time and
    see only committed runs.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        # A store keeps the bucket count it was made with: `buckets` only counts for a new one.
        made = self.spark.read.parquet(self._path("settings")).first() if self._exists("settings") else None
        self.buckets = made.buckets if made else buckets

    # paths
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        return path_state(self.spark, self._path(name)) is not None

    # ledger
    def ledger(self) -> DataFrame:
        if not self._exists("ledger"):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self._path("ledger"))

    def _commit(self, run: str, files: DataFrame) -> None:
        # One file, so that a run's rows appear all at once or not at all.
        files.select(F.lit(run).alias("run"), "file_name").repartition(1).write.mode("append").parquet(self._path("ledger"))

    def committed_runs(self) -> DataFrame:
        return self.ledger().select("run").distinct()

    def _committed(self, name: str) -> DataFrame | None:
        if not self._exists(name):
            return None
        table = self.spark.read.parquet(self._path(name))
        # One row per committed run: small, but it grows with the store's age, so the
        # planner decides on broadcasting it from its measured size.
        return table.join(self.committed_runs(), "run", "left_semi")

    # merchant counts
    def _bucket(self):
        return F.pmod(F.xxhash64("merchant_id"), F.lit(self.buckets)).cast("int")

    def counts(self) -> DataFrame:
        """The current per-merchant counts.

        Each run records the buckets it wrote in a small manifest, committed
        with the run. The latest committed run of each bucket comes from the
        manifests (at most `buckets` rows), and only those bucket folders are
        opened, however many runs the store has seen.
        """
        return self._latest().select(*COUNT_COLUMNS)

    def _latest(self, only: list[int] | None = None) -> DataFrame:
        """The latest committed folder of every bucket (or of the buckets in `only`), with `bucket`."""
        empty = self.spark.createDataFrame(
            [], "merchant_id bigint, neg_count bigint, norm_count bigint, pos_count bigint, bucket int")
        manifest = self._committed("manifest")
        if manifest is None:
            return empty
        if only is not None:
            manifest = manifest.filter(F.col("bucket").isin(only))
        latest = manifest.groupBy("bucket").agg(F.max("run").alias("run")).collect()
        if not latest:
            return empty
        root = self._path("counts")
        paths = [f"{root}/run={r.run}/bucket={r.bucket}" for r in latest]
        return self.spark.read.option("basePath", root).parquet(*paths).select(*COUNT_COLUMNS, "bucket")

    def _write_counts(self, run: str, rows: DataFrame) -> None:
        rows = rows.persist()
        # At most `buckets` values. A run without records, or an empty log, touches none.
        touched = [(r.bucket,) for r in rows.select(self._bucket().alias("bucket")).distinct().collect()]
        if not touched:
            rows.unpersist()
            return
        if not self._exists("settings"):
            self.spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(self._path("settings"))
        folder = f"{self._path('counts')}/run={run}"
        (rows.withColumn("bucket", self._bucket()).select(*COUNT_COLUMNS, "bucket")
         .repartition("bucket")
         .write.partitionBy("bucket").parquet(folder))
        self.spark.createDataFrame(touched, "bucket int").coalesce(1).write.parquet(f"{self._path('manifest')}/run={run}")
        rows.unpersist()

    def initialize_counts(self, counts: DataFrame) -> str:
        """Stores a full count table as the first committed state."""
        run = new_run_id()
        self._write_counts(run, counts.select(*COUNT_COLUMNS))
        self._commit(run, self.spark.createDataFrame([(None,)], "file_name string"))
        return run

    # online log
    def initialize_log(self, online: DataFrame) -> None:
        """Stores the typed online log that later runs append to; a store that has one keeps it."""
        stored = self._committed("log")
        if stored is None or stored.isEmpty():
            run = new_run_id()
            online.select(*LOG_COLUMNS).write.parquet(f"{self._path('log')}/run={run}")
            self._commit(run, self.spark.createDataFrame([(None,)], "file_name string"))

    def online_log(self) -> DataFrame:
        """The stored online log with the good records of every committed run appended."""
        parts = [t.select(*LOG_COLUMNS) for t in map(self._committed, ("log", "records")) if t is not None]
        return parts[0].union(parts[1]) if len(parts) == 2 else parts[0]

    # delivered files
    def unseen_lines(self, lines: DataFrame) -> DataFrame:
        """Lines of files that no committed run has applied."""
        applied = self.ledger().filter(F.col("file_name").isNotNull()).select("file_name").distinct()
        return lines.join(applied, "file_name", "left_anti")

    def apply_lines(self, lines: DataFrame, update_counts: bool = True) -> str | None:
        """Loads new files: good records, quarantine, count merge, then the ledger commit.

        Returns the run id, or None when every file was already applied.
        """
        new = self.unseen_lines(lines)
        files = new.select("file_name").distinct()
        files = files.persist()
        if files.isEmpty():
            files.unpersist()
            return None
        run = new_run_id()
        classified = classify_lines(new).persist()
        good = parse_good(classified)
        loaded = good.withColumn("ingested_at", F.current_timestamp())
        loaded.write.mode("overwrite").parquet(f"{self._path('records')}/run={run}")
        bad_lines(classified).write.mode("overwrite").parquet(f"{self._path('quarantine')}/run={run}")
        if update_counts:
            self._merge_counts(run, merchant_consumption(good))
        self._commit(run, files)
        classified.unpersist()
        files.unpersist()
        return run

    def _merge_counts(self, run: str, delta: DataFrame) -> None:
        delta = delta.withColumn("bucket", self._bucket()).persist()
        # At most `buckets` values; only those buckets' folders are opened and rewritten.
        touched = [r.bucket for r in delta.select("bucket").distinct().collect()]
        base = self._latest(touched)
        merged = (
            base.unionByName(delta)
            .groupBy("merchant_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS[1:]])
        )
        self._write_counts(run, merged)
        delta.unpersist()

    def records(self) -> DataFrame | None:
        """Good records of every committed run."""
        table = self._committed("records")
        return None if table is None else table.select(*PARSED_COLUMNS)

    def quarantine(self) -> DataFrame | None:
        """Bad lines of every committed run, with their reason."""
        table = self._committed("quarantine")
        return None if table is None else table.drop("run")


# DuckDB statements restating the merged state: online log plus the good delivered records.
MERGED_RECORDS_SQL = f"""{q.ONLINE}, {LINE_KINDS_SQL}, {GOOD_RECORDS_SQL},
merged AS (SELECT merchant_id, coupon_id, date_used FROM online
           UNION ALL SELECT merchant_id, coupon_id, date_used FROM good),
merchant_counts AS (
  SELECT merchant_id,
         {q.cnt('coupon_id IS NOT NULL AND date_used IS NULL')} AS neg_count,
         {q.cnt('coupon_id IS NULL AND date_used IS NOT NULL')} AS norm_count,
         {q.cnt('coupon_id IS NOT NULL AND date_used IS NOT NULL')} AS pos_count
  FROM merged GROUP BY merchant_id)"""

MERCHANT_CONSUMPTION_UPSERT_SQL = f"WITH {MERGED_RECORDS_SQL} SELECT * FROM merchant_counts"

INCREMENTAL_MERCHANT_REPORT_SQL = f"""WITH {MERGED_RECORDS_SQL}, {q.RATIOS}
SELECT CAST(row_number() OVER (ORDER BY pos_ratio DESC, merchant_id) AS INTEGER) AS rank, * FROM ratios"""
