"""Vectors of one label that point in nearly the same direction, by an epsilon grid order join.

Vectors are scaled to length one, where a cosine of at least `COSINE` is a distance of at most epsilon. They
are put in the order of their cells, epsilon wide, on a grid over the leading principal directions, and cut
into blocks. Projection never lengthens a distance, so blocks whose projections are further apart than epsilon
hold no similar pair and never meet. Blocks that meet are halved again and again, and every two parts that
are provably distant are skipped; the rest are compared in double precision.

Vectors equal in every component are one node from the start, so a vector that a third of all rows share
costs no more than any other. What leaves a comparison is one row per vector: how many others are similar,
and one that it is connected with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.components import connected_components
from couponspark.llm.storage import corpus_table, stored

COSINE = 0.98
DIRECTIONS = 8
BLOCK = 1024
# A block meets up to so many others in one task.
STRIPE = 16
# Parts of so many vectors are compared whole.
PART = 64
# Room for rounding wherever a distance rules pairs out.
SLACK = 1e-6
USABLE = "label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
_KEY = ["label", "hash_a", "hash_b"]


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_directions(nodes: DataFrame, dim: int) -> np.ndarray:
    """Orthonormal directions, one per column, along which vectors of length `dim` spread most."""
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    units = F.transform("embedding", lambda x: F.try_divide(x.cast("double"), length))
    units = nodes.where(F.size("embedding") == dim).select(units.alias("unit")).where("forall(unit, x -> x IS NOT NULL AND abs(x) <= 1.1)")
    k = min(dim, DIRECTIONS)
    if dim == 1 or units.limit(2).count() < 2:
        return np.eye(dim, k)  # nothing to fit; any orthonormal directions give the same links
    return PCA(k=k, inputCol="vector", outputCol="place").fit(units.select(array_to_vector("unit").alias("vector"))).pc.toArray()


class _Block:
    """The vectors of a block row and their places along the principal directions."""

    def __init__(self, row, directions: dict[int, np.ndarray]) -> None:
        self.block = row.block
        self.nodes, self.weights = np.frombuffer(row.nodes, np.int64), np.frombuffer(row.weights, np.int64)
        self.units = unit_vectors(np.frombuffer(row.vectors, np.float64).reshape(len(self.nodes), row.dim))
        self.places = self.units @ directions[row.dim]


def similar_in_blocks(a: _Block, b: _Block, cosine: float) -> np.ndarray:
    """Which vectors of `a` and `b` are similar, as a matrix; both sequences are halved until parts are small or distant."""
    similar = np.zeros((len(a.nodes), len(b.nodes)), bool)
    waiting = [(0, len(a.nodes), 0, len(b.nodes))]
    while waiting:
        a0, a1, b0, b1 = waiting.pop()
        x, y = a.places[a0:a1], b.places[b0:b1]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if gap @ gap > 2 - 2 * cosine + SLACK:
            continue
        if a1 - a0 <= PART and b1 - b0 <= PART:
            similar[a0:a1, b0:b1] = a.units[a0:a1] @ b.units[b0:b1].T >= cosine
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            waiting += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            waiting += [(a0, a1, b0, middle), (a0, a1, middle, b1)]
    return similar


def lowest_connected(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the lowest row that it is connected with."""
    rows, columns = np.arange(similar.shape[0]), np.full(similar.shape[1], similar.shape[0])
    i, j = np.nonzero(similar)
    while True:
        np.minimum.at(columns, j, rows[i])
        lower = rows.copy()
        np.minimum.at(lower, i, columns[j])
        lower = lower[lower]
        if np.array_equal(lower, rows):
            return rows, columns
        rows = lower


def links_between(a: _Block, b: _Block, cosine: float) -> pd.DataFrame:
    """Per node with links between two blocks: the number of vectors it is similar to, and a node it is connected with."""
    similar = similar_in_blocks(a, b, cosine)
    if a.block == b.block:  # every node is similar to itself, whatever rounding says
        similar |= similar.T
        np.fill_diagonal(similar, True)
    rows, columns = lowest_connected(similar)
    found = []
    for one, other, links, joined in ((a, b, similar, rows), (b, a, similar.T, columns))[: 1 if a.block == b.block else 2]:
        some = links.any(axis=1)
        found.append(pd.DataFrame({"node": one.nodes[some], "n_links": links[some] @ other.weights, "linked": a.nodes[joined[some]]}))
    return pd.concat(found)


def _grid_blocks(nodes: DataFrame, directions: dict[int, np.ndarray], epsilon: float) -> DataFrame:
    """Blocks of up to `BLOCK` neighbours in grid order, with the range of their places."""
    kind = dict(nodes.dtypes)["label"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["embedding"].map(len)):
                places = unit_vectors(np.stack(rows["embedding"]).astype(np.float64)) @ directions[dim]
                yield rows.assign(dim=dim, cell=list(np.floor(places / epsilon).astype(np.int32)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        places = unit_vectors(vectors) @ directions[vectors.shape[1]]
        first = rows.iloc[0]
        data = [x.tobytes() for x in (rows["node"].to_numpy(np.int64), rows["weight"].to_numpy(np.int64), vectors)]
        return pd.DataFrame(
            [(first["label"], first["dim"], first["block"], places.min(axis=0), places.max(axis=0), *data)],
            columns=["label", "dim", "block", "low", "high", "nodes", "weights", "vectors"],
        )

    rows = nodes.select("node", "weight", "label", "embedding")
    order = ["label", "dim", "cell", "node"]  # a total order, so that a lost partition is made again alike
    rows = rows.mapInPandas(place, f"node long, weight long, label {kind}, embedding array<double>, dim int, cell array<int>")
    rows = rows.repartitionByRange(*order[:3]).sortWithinPartitions(*order)
    # Numbers start at a multiple of 2^33 in every partition, so no block reaches over two.
    rows = stored(rows.withColumn("block", F.expr(f"monotonically_increasing_id() DIV {BLOCK}")).drop("cell"), "grid-order")
    schema = f"label {kind}, dim int, block long, low array<double>, high array<double>, nodes binary, weights binary, vectors binary"
    return stored(rows.groupBy("label", "dim", "block").applyInPandas(pack, schema), "grid-blocks")


def _near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (block, other) of one label whose places come within epsilon; each block with itself too."""
    cell = lambda x: f"CAST(floor({x}[0] / {epsilon}) AS INT)"
    spots = blocks.select("label", "dim", "block", "low", "high")
    a = spots.selectExpr("*", f"explode(sequence({cell('low')} - 1, {cell('high')} + 1)) AS cell")
    b = spots.selectExpr("label", "dim", "block AS other", "low AS other_low", "high AS other_high", f"explode(sequence({cell('low')}, {cell('high')})) AS cell")
    gap = "aggregate(arrays_zip(low, high, other_low, other_high), 0D, (s, p) -> s + pow(greatest(0, p.low - p.other_high, p.other_low - p.high), 2))"
    near = a.join(b, ["label", "dim", "cell"]).where(f"block <= other AND {gap} <= {epsilon**2 + SLACK}")
    return near.select("label", "dim", "block", "other").distinct()


def find_similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of equal label with at least the given cosine: vec_id, n_links, component_id, kept.

    n_links counts the other rows whose vector is similar, component_id is the smallest vec_id that links lead
    to, and kept says whether it is the row's own. Takes vec_id, embedding and label; other columns are ignored.
    Vectors that are null, empty, zero or hold null or non-finite components, and rows without a label, are
    linked with nothing; vectors of different length are not compared. Every input row gives one row and counts
    as a vector, rows with a null or repeated vec_id too; rows without an id are not kept where the group has one.
    """
    # Lengths at which two vectors have exactly this cosine.
    epsilon = float(np.sqrt(2 - 2 * cosine))
    hashes = [F.expr(f"xxhash64({x}) AS hash_{name}") for name, x in (("a", "embedding"), ("b", "embedding, 1"))]
    rows = vectors.select("vec_id", "label", "embedding")
    nodes = rows.where(USABLE).groupBy("label", "embedding").agg(F.count("*").alias("weight"), F.min("vec_id").alias("low_id"))
    nodes = stored(nodes.select("*", *hashes, F.monotonically_increasing_id().alias("node")), "distinct-vectors")
    dims = [r[0] for r in nodes.select(F.size("embedding")).distinct().collect()]  # one number per length of vector
    directions = {dim: principal_directions(nodes, dim) for dim in dims}

    blocks = _grid_blocks(nodes, directions, epsilon)
    near = stored(_near_blocks(blocks, epsilon).withColumn("stripe", F.expr(f"other DIV {STRIPE}")), "near-blocks")
    left = blocks.join(near.select("label", "dim", "block", "stripe").distinct(), ["label", "dim", "block"])
    again = lambda table, **new: table.toDF(*(new.get(c, c) for c in table.columns))  # columns apart from those of `left`
    right = again(blocks, block="other").join(again(near), ["label", "dim", "other"])

    def meet(one: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        a = _Block(next(one.itertuples()), directions)
        partners = others.drop(columns="block").rename(columns={"other": "block"})
        return pd.concat([links_between(a, _Block(row, directions), cosine) for row in partners.itertuples()])

    keys = ["label", "dim", "block", "stripe"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, "node long, n_links long, linked long")
    found = stored(found, "vector-links")
    components = connected_components(found.where("node != linked"), "node", "linked")

    grouped = nodes.join(components, "node", "left").select(*_KEY, "node", "low_id", F.coalesce("component", "node").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("low_id").alias("component_id"))
    counts = found.groupBy("node").agg((F.sum("n_links") - 1).alias("n_links"))  # all but the vector itself
    known = stored(grouped.join(lowest, "component").join(counts, "node").select(*_KEY, "n_links", "component_id"), "vector-groups")
    # Rows that take no part have a key of their own that no node has, and so spread out.
    usable = F.expr(f"coalesce({USABLE}, false)")
    keyed = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), *hashes)
    return keyed.join(known, _KEY, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings among all embeddings of a label."""
    return find_similar_vectors(corpus_table(spark, tables_dir, "embeddings"))
