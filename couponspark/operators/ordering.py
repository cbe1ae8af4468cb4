"""Ordering helpers: top-k with ranks and a distributed global rank.

`top_k` relies on Spark's TakeOrderedAndProject: each task keeps only its k
best rows, so the final merge sees k rows per task. `global_rank` numbers
every row of an ordering without moving all rows into one task: a range
shuffle sorts the data into ordered partitions, each row gets its position
inside its partition, and a small per-partition offset table (one row per
partition, so its size is bounded by the partition count) turns positions
into ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponspark.session import keep

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order, numbered 1..k in `rank_col` (first column)."""
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group. Spark applies the limit before the shuffle
    (a partial window group limit), so a large group never reaches one task whole."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers all rows 1..N in a total `order`, distributed (no single-partition window).

    The positioned rows are cached because the offset table and the final
    join both read them. `order` must be total (end with a unique key): then
    a recomputed partition, after a lost executor, sorts to the same positions.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = keep(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_pos", _PARTITION_SHIFT))
        .withColumn("_local", F.col("_pos") - F.shiftleft("_part", _PARTITION_SHIFT))
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition: the table is as small as the partition count.
    ranked = positioned.join(F.broadcast(offsets), "_part").withColumn(
        rank_col, (F.col("_offset") + F.col("_local") + 1).cast("int")
    )
    return ranked.select(rank_col, *df.columns)
