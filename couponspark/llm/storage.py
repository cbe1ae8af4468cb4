"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.session import new_run_dir
from couponspark.sources.logs import table_path

# Texts can be long: few at a time keep Python workers small.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once to a new folder of the shared work folder and reads it back.

    Later steps do not repeat the work, survive lost executors, and Spark
    knows the table's real size when it plans joins with it.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    usual = {name: spark.conf.get(name) for name in BATCH_SETTINGS}
    for name, value in BATCH_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> list[Column]:
    """What tells a document's rows apart where ids are missing or repeated: its id and a hash of its text."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def rows_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of `docs` whose key is among `keys` (`left_semi`) or is not (`left_anti`); a null id is a value like any other."""
    keys = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_hash").alias("_key_hash")).distinct()
    return docs.join(keys, F.expr("doc_id <=> _key_id AND xxhash64(text) = _key_hash"), how)


def slices(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """The rows of all batches in smaller frames, so that what is made from them stays small too."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)
