"""Exact nearest neighbours by inner product, over blocks of quantised vectors.

Vectors are packed into blocks. Every block of queries meets every stripe of
candidate blocks; their int8 codes are multiplied as matrices, and with the
quantisation errors this bounds each inner product from both sides. Only pairs
that can still be among the best are computed again from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, stored

NEAREST = 20
QUERY_SHARE = 20
QUERY_BLOCK = 2048
BLOCK = 4096
STRIPE = 16
_TILE = 256
_BLOCKS = "dim int, block long, ids binary, vectors binary"


def _pack(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Blocks of up to `rows` vectors of one length, from one partition."""
    held: dict[int, tuple[list[int], list[np.ndarray]]] = {}

    def block(dim: int) -> pd.DataFrame:
        ids, vectors = held.pop(dim)
        data = np.array(ids, np.int64).tobytes(), np.stack(vectors).astype(np.float32).tobytes()
        return pd.DataFrame([(dim, 0, *data)], columns=["dim", "block", "ids", "vectors"])

    for batch in batches:
        for vec_id, vector in zip(batch["vec_id"], batch["embedding"], strict=True):
            ids, vectors = held.setdefault(len(vector), ([], []))
            ids.append(vec_id)
            vectors.append(vector)
            if len(ids) == rows:
                yield block(len(vector))
    for dim in list(held):
        yield block(dim)


class _Codes:
    """A block of vectors with their int8 codes and the norms that bound the codes' errors."""

    def __init__(self, row) -> None:
        self.ids = np.frombuffer(row.ids, np.int64)
        self.exact = np.frombuffer(row.vectors, np.float32).reshape(len(self.ids), row.dim).astype(np.float64)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        codes = np.rint(self.exact / self.scale[:, None])
        self.error = np.linalg.norm(self.exact - codes * self.scale[:, None], axis=1)
        self.norm = np.linalg.norm(self.exact, axis=1) * (1 + 1e-9)
        # Products of int8 codes add up exactly in single precision for up to 1,040 components.
        self.codes = codes.astype(np.int8).astype(np.float32 if row.dim <= 1040 else np.float64)


def nearest_in_blocks(queries: _Codes, blocks: Iterator[_Codes], k: int) -> pd.DataFrame:
    """The k best candidates of each query among the blocks, by exact inner product, ties to the smaller id."""
    best = [(np.empty(0), np.empty(0, np.int64)) for _ in queries.ids]
    for block in blocks:
        for at in range(0, len(queries.ids), _TILE):
            q = slice(at, at + _TILE)
            near = (queries.codes[q] @ block.codes.T).astype(np.float64) * queries.scale[q, None] * block.scale
            error = queries.error[q, None] * block.norm + (queries.norm[q] + queries.error[q])[:, None] * block.error
            error += 1e-12 * queries.norm[q, None] * block.norm
            own = queries.ids[q, None] == block.ids
            low, high = np.where(own, -np.inf, near - error), np.where(own, -np.inf, near + error)
            floor = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -np.inf)
            floor = np.maximum(floor, [best[at + i][0][-1] if len(best[at + i][0]) == k else -np.inf for i in range(len(low))])
            rows, columns = np.nonzero((high >= floor[:, None]) & ~own)
            scores = np.einsum("ij,ij->i", queries.exact[q][rows], block.exact[columns])
            ends = np.searchsorted(rows, np.arange(len(low) + 1))
            for i in range(len(low)):
                part = slice(ends[i], ends[i + 1])
                found, ids = np.r_[best[at + i][0], scores[part]], np.r_[best[at + i][1], block.ids[columns[part]]]
                order = np.lexsort((ids, -found))[:k]
                best[at + i] = found[order], ids[order]
    return pd.DataFrame(
        {
            "query_id": np.repeat(queries.ids, [len(b[0]) for b in best]),
            "vec_id": np.concatenate([b[1] for b in best]),
            "score": np.concatenate([b[0] for b in best]),
        }
    )


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEAREST) -> DataFrame:
    """The `k` nearest other vectors of every vector for which the SQL condition `is_query` holds.

    Returns query_id, rank (from 1), vec_id, score (inner product in double precision). Vectors that are
    null, empty, zero or hold null or non-finite components take no part, nor do rows without an id;
    vectors of different length are not compared. Rows that repeat an id count once, with the greatest of
    their vectors. A query with fewer than `k` candidates gets them all.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {finite}")
    usable = stored(usable.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors")
    chosen = usable.where(is_query)
    parts = max(1, ceil(chosen.count() / QUERY_BLOCK))

    numbered = F.monotonically_increasing_id()
    queries = chosen.repartition(parts, "vec_id").mapInPandas(lambda b: _pack(b, QUERY_BLOCK), _BLOCKS)
    queries = stored(queries.withColumn("block", numbered), "query-blocks")
    blocks = stored(usable.mapInPandas(lambda b: _pack(b, BLOCK), _BLOCKS).withColumn("block", numbered), "vector-blocks")
    stripes = max(1, ceil(blocks.count() / STRIPE))

    # Every stripe holds about STRIPE blocks, so each meeting of a query block and a stripe is of bounded size.
    left = queries.select("dim", F.col("block").alias("query_block"), F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), "ids", "vectors")
    meets = queries.select("dim", F.col("block").alias("query_block")).groupBy("dim").agg(F.collect_list("query_block").alias("query_blocks"))
    right = blocks.join(meets, "dim").select(
        "dim", F.explode("query_blocks").alias("query_block"), F.pmod(F.xxhash64("block"), F.lit(stripes)).cast("int").alias("stripe"), "ids", "vectors"
    )

    def meet(query_rows: pd.DataFrame, block_rows: pd.DataFrame) -> pd.DataFrame:
        if query_rows.empty or block_rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_blocks(_Codes(next(query_rows.itertuples())), map(_Codes, block_rows.itertuples()), k)

    keys = ["dim", "query_block", "stripe"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"), f"vec_id % {QUERY_SHARE} = 0")
