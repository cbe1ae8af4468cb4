"""Session helpers: the shared work folder and reliable lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "couponspark") -> SparkSession:
    """A session configured for the coupon jobs: adaptive execution on, UI off, UTC."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting must name storage every executor can reach; the
    jobs write their outputs and lineage cuts there. Only a local session
    without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="couponspark-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes `df` once to the shared checkpoint folder and returns the stored copy.

    Iterative jobs (model fits, repeated evaluation) then re-read a stable
    copy instead of re-running the whole plan, also after an executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep(df: DataFrame) -> DataFrame:
    """Caches a DataFrame that several actions read; spills to disk under memory pressure."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# Tasks that train together, and the rows that one of them takes at most; fixed, so that a model does not depend on
# the cluster or the input's files.
TRAINING_PARTITIONS = 32
TRAINING_TASK_ROWS = 250_000


def training_layout(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Deals rows by `keys` into `TRAINING_PARTITIONS` partitions, or more for many `rows`, and sorts each by every column.

    Tree learners sample rows by partition and place, so the same rows always give the same model.
    """
    parts = max(TRAINING_PARTITIONS, -(-rows // TRAINING_TASK_ROWS))
    return df.repartition(parts, *keys).sortWithinPartitions(*df.columns)


def path_state(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Modification time, bytes and number of files of a path on any file system; None where it does not exist."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        return None
    summary = fs.getContentSummary(target)
    return fs.getFileStatus(target).getModificationTime(), summary.getLength(), summary.getFileCount()
