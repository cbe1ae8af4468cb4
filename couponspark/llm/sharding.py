"""Shards of even size by a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of `CELLS` arcs; a row belongs
to the first node clockwise from the hash of its key. A shard takes no more
than its share: what arrives after it is full continues clockwise to the next
shard. Only the number of rows per arc, a table bounded by `CELLS`, is needed
to decide this, so no row but its own arc's is looked at to place it.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from couponspark.llm.storage import corpus_table

CELLS = 1 << 14
VIRTUAL_NODES = 128
SHARDS = 8


def clockwise_shards(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[list[int]]:
    """For each arc of the ring, all shards in the order in which their nodes follow clockwise."""
    nodes = sorted((xxh64_intdigest(f"{shard}/{k}") % cells, shard) for shard in range(shards) for k in range(virtual_nodes))
    at = [n[0] for n in nodes]
    orders = []
    for cell in range(cells):
        start = bisect_left(at, cell)
        orders.append(list(dict.fromkeys(nodes[(start + k) % len(nodes)][1] for k in range(len(nodes)))))
    return orders


def place_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (cell, first rank, end rank, shard, first slot) that fill every shard to its exact share."""
    total = sum(counts.values())
    free = [total // shards + (k < total % shards) for k in range(shards)]
    used = [0] * shards
    orders = clockwise_shards(shards)
    runs = []
    for cell in sorted(counts):
        done = 0
        for shard in orders[cell]:
            take = min(counts[cell] - done, free[shard] - used[shard])
            if take:
                runs.append((cell, done, done + take, shard, used[shard]))
                used[shard] += take
                done += take
    return runs


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Places every row on a shard so that the shards' row counts differ by at most one.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ("rows"), shard, slot (the
    row's place in its shard, from 0 without gaps), grown_shard (null: this law re-deals overflow when a
    shard is added) and home_shard (the first shard clockwise, before any overflow).

    A null text counts as empty. Rows with a null or repeated doc_id are placed like any other; rows
    without an id spread over the ring by their text. Equal rows take neighbouring slots in any order.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text"))
    cell = F.pmod(key, F.lit(CELLS)).cast("int")
    counts = {r[0]: r[1] for r in docs.groupBy(cell.alias("cell")).count().collect()}  # at most CELLS rows
    runs = docs.sparkSession.createDataFrame(
        place_cells(counts, shards), "cell int, first_rank long, end_rank long, shard int, first_slot long"
    )
    homes = docs.sparkSession.createDataFrame([(k, o[0]) for k, o in enumerate(clockwise_shards(shards))], "cell int, home_shard int")
    runs = runs.join(homes, "cell")

    order = Window.partitionBy("cell").orderBy("key", "doc_id", "text_crc32", "size")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell.alias("cell"), key.alias("key")
    ).withColumn("rank", (F.row_number().over(order) - 1).cast("long"))
    # At most one run more per shard than there are arcs, whatever the number of rows: always small enough to broadcast.
    placed = rows.join(F.broadcast(runs), "cell").where("rank >= first_rank AND rank < end_rank")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "home_shard",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among eight of equal row count."""
    return assign_shards(corpus_table(spark, tables_dir, "documents"))
