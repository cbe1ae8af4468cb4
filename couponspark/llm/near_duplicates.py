"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its five-word shingles. Each of its `BANDS * ROWS`
buckets keeps, for one permutation of the shingle hashes, the smallest value
as a leading-zero count and a few mantissa bits (16 bits in all). Documents
that agree on all registers of a band are candidates; the share of equal
registers, corrected for chance collisions, estimates their similarity; and
pairs that remain are confirmed on their full sets.

Documents with equal sets are one node from the start. In a bucket of the
band index, every node is first compared with the bucket's best connected
node only. Whatever a bucket holds in different components after that is
compared sketch by sketch, so no pair of candidates is left out, while a large
group of near copies costs a number of comparisons that grows with its size
and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.components import connected_components
from couponspark.llm.letters import ascii_lower
from couponspark.llm.storage import corpus_table, rows_by_key, stored
from couponspark.llm.word_hashes import list_slices, mix, sequence_hashes, word_hashes

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 30, 4
MANTISSA_BITS = 10
# Two registers are equal by chance this often.
CHANCE = 1.0 / (1 << MANTISSA_BITS)
# Estimates this far below the limit are more than four standard deviations off.
LEAST_ESTIMATE = PERCENT / 100 - 0.16
BLOCK = 1000
_TILE = 64
_MULTIPLIERS = np.random.default_rng(20).integers(1 << 20, 1 << 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1
_CHUNK = 4096


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the shingles; a shorter text is one shingle."""
    return np.unique(sequence_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Per bucket the smallest permuted hash, as leading zeros and mantissa bits."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(keys), _CHUNK):
        np.minimum(low, (_MULTIPLIERS[:, None] * keys[None, at : at + _CHUNK]).min(axis=1), out=low)
    fraction, length = np.frexp(low.astype(np.float64))
    mantissa = np.where(low > 0, (fraction * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.uint16)
    return ((32 - length).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, firsts, seconds, bands = [], [], [], []
        for hashes in list_slices(batch.column("hashes")):
            shingles = shingle_set(hashes)
            sizes.append(len(shingles))
            if len(shingles):
                firsts.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)))
                seconds.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                bands.append(registers(shingles).view(np.int64))
            else:
                firsts.append(None)
                seconds.append(None)
                bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(firsts, pa.int64()),
             pa.array(seconds, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(h).view(np.int64) for h in list_slices(batch.column("hashes"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def estimated_similarity(a: str, b: str) -> Column:
    """Share of equal registers of two band arrays, less the share that collides by chance."""
    equal = " + ".join(f"CAST(shiftright(x ^ y, {16 * k}) & 65535 = 0 AS INT)" for k in range(ROWS))
    share = F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> {equal}), 0, (n, m) -> n + m) / {BANDS * ROWS}D")
    return (share - CHANCE) / (1 - CHANCE)


def _group_pairs(components: np.ndarray, sides: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of one group that differ in component and whose sketches are close."""
    names, where, sizes = np.unique(components, return_inverse=True, return_counts=True)
    outside = np.flatnonzero(where != sizes.argmax())
    found = []
    for at in range(0, len(outside), _TILE):
        rows = outside[at : at + _TILE]
        share = (keys[rows, None, :] == keys[None, :, :]).mean(axis=2, dtype=np.float32)
        far = (components[rows, None] == components) | ((sides[rows, None] == sides) if sides.any() else False)
        x, y = np.nonzero((share - CHANCE >= LEAST_ESTIMATE * (1 - CHANCE)) & ~far)
        found.append((rows[x], y))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (outside, outside)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[slice]]]:
    """The rows of complete groups, and the place of each group in them; a group's rows follow each other."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        groups = held.column("group").to_numpy()
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist()
        if len(starts) > 1:  # the last group may go on in the next batch
            yield held.slice(0, starts[-1]), list(map(slice, starts[:-1], starts[1:]))
            held = held.slice(starts[-1])
    if held is not None and len(held):
        yield held, [slice(0, len(held))]


def _pairs_by_group(table: pa.Table, groups: list[slice]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in `table` of the close pairs of each group."""
    components, sides = (table.column(c).to_numpy() for c in ("component", "side"))
    keys = np.ascontiguousarray(table.column("bands").combine_chunks().flatten().to_numpy()).view(np.uint16).reshape(len(table), -1)
    for g in groups:
        if (components[g] != components[g.start]).any():
            x, y = _group_pairs(components[g], sides[g], keys[g])
            yield x + g.start, y + g.start


def _close_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that are close to another component's row of their group."""
    for table, groups in _whole_groups(batches):
        close = np.zeros(len(table), bool)
        for x, y in _pairs_by_group(table, groups):
            close[x] = close[y] = True
        yield from table.filter(pa.array(close)).to_batches()


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join components: for each node, at most one to every other component of its group."""
    for table, groups in _whole_groups(batches):
        nodes, components = table.column("node").to_numpy(), table.column("component").to_numpy()
        sets = list(list_slices(table.column("shingles").combine_chunks()))
        links, joined = [], set()
        for xs, ys in _pairs_by_group(table, groups):
            for x, y in zip(xs.tolist(), ys.tolist(), strict=True):
                if (x, components[y]) not in joined:
                    common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * common >= PERCENT * (len(sets[x]) + len(sets[y]) - common):
                        joined.add((x, components[y]))
                        links.append((nodes[x], nodes[y]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _unresolved_links(index: DataFrame, groups: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a bucket but no component yet.

    In a bucket, only members outside its largest component need to be compared, with each other and with that
    component. Both kinds are cut into blocks, and each two blocks that are compared meet in a group of their
    own, so that groups stay small; a member of the largest component is copied once per block of others only.
    Within a group sketches are compared first; only nodes that are close to another component bring their
    full sets, and only links leave the comparison.
    """
    bucket = ["band", "key"]
    placed = index.join(groups, "node", "left").select(*bucket, "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy(*bucket, "component").count().groupBy(*bucket).agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "component")).alias("largest")
    )
    sizes = sizes.where("size > largest.count").selectExpr(
        *bucket, "largest.component AS largest", f"CAST(ceil(largest.count / {BLOCK}) AS INT) AS inner_blocks",
        f"CAST(ceil((size - largest.count) / {BLOCK}) AS INT) AS outer_blocks",
    )
    placed = placed.join(sizes, bucket).withColumn("inner", F.col("component") == F.col("largest"))
    blocks = F.when(F.col("inner"), F.col("inner_blocks")).otherwise(F.col("outer_blocks"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    # Meetings as (kind, first block, second block, side): 0 among the others, 1 of others with the largest component.
    among = "transform(sequence(0, outer_blocks - 1), x -> struct(0 AS kind, least(x, block) AS a, greatest(x, block) AS b, CASE WHEN x = block THEN 0 WHEN block < x THEN 1 ELSE 2 END AS side))"
    outward = "transform(sequence(0, inner_blocks - 1), x -> struct(1 AS kind, block AS a, x AS b, 1 AS side))"
    inward = "transform(sequence(0, outer_blocks - 1), x -> struct(1 AS kind, x AS a, block AS b, 2 AS side))"
    placed = placed.selectExpr(*bucket, "node", "component", f"explode(IF(inner, {inward}, concat({among}, {outward}))) AS meeting")
    group = F.xxhash64(*bucket, "meeting.kind", "meeting.a", "meeting.b").alias("group")
    placed = placed.select(group, "node", "component", F.col("meeting.side").alias("side"))
    placed = placed.join(nodes.select("node", "bands"), "node").repartition("group").sortWithinPartitions("group")
    close = stored(placed.mapInArrow(_close_members, placed.schema), "close-members")
    close = close.join(_sets(close.select("node").distinct(), nodes, documents), "node").repartition("group").sortWithinPartitions("group")
    return close.mapInArrow(_links_in_groups, "a bigint, b bigint").distinct()


def _close_to_hub(to_hub: DataFrame, nodes: DataFrame) -> DataFrame:
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("bands").alias(f"{name}_bands"))
    return to_hub.join(side("a"), "a").join(side("b"), "b").where(estimated_similarity("a_bands", "b_bands") >= LEAST_ESTIMATE).select("a", "b")


def _sets(needed: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The full shingle sets of the given nodes: node, shingles."""
    needed = nodes.join(needed, "node", "left_semi").select("node", "source.*")
    texts = documents.select(F.coalesce("doc_id", F.lit(-1)).alias("source_id"), F.xxhash64("text").alias("source_hash"), "text")
    hashes = texts.join(needed, ["source_id", "source_hash"]).select("node", word_hashes(ascii_lower(F.col("text"))).alias("hashes"))
    return stored(hashes.mapInArrow(_set_batches, "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "shingle-sets")


def _confirmed(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""
    pairs = stored(pairs, "close-pairs")
    sets = _sets(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct(), nodes, documents)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    similar = 100 * common >= PERCENT * (F.size("a_set") + F.size("b_set") - common)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(similar).select("a", "b")


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of documents linked by similar shingle sets: doc_id, text_hash, n_shingles, component_id, kept.

    component_id is the smallest doc_id that can be reached over links, kept whether it is the row's own.
    Takes doc_id and text; other columns are ignored. A null or blank text has no shingles and is
    linked with nothing. Every input row gives one row; rows that repeat a doc_id share its links, and
    rows without an id get the component of their set and are not kept where it has an id.
    """
    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    hashed = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), word_hashes(ascii_lower(F.col("text"))).alias("hashes"))
    sketches = stored(hashed.mapInArrow(_sketch_batches, schema), "sketches")

    source = F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("source_id"), F.col("text_hash").alias("source_hash")))
    nodes = sketches.where("set_a IS NOT NULL").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("low_id"), source.alias("source"), F.first("bands").alias("bands")
    )
    nodes = stored(nodes.select("*", F.monotonically_increasing_id().alias("node")), "distinct-sets")

    index = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = index.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    index = stored(index.join(shared, ["band", "key"]), "shared-buckets")

    reach = index.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = index.join(reach, "node").groupBy("band", "key").agg(F.max(F.struct("reach", "node")).getField("node").alias("hub"))
    to_hub = index.join(hubs, ["band", "key"]).where("node != hub")
    to_hub = to_hub.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = stored(_confirmed(_close_to_hub(to_hub, nodes), nodes, documents), "links")
    groups = connected_components(links, "a", "b")
    # What a bucket still holds in different components is compared with each other.
    links = links.union(_unresolved_links(index, groups, nodes, documents))
    groups = connected_components(stored(links, "links"), "a", "b")

    grouped = nodes.join(groups, "node", "left").select("set_a", "set_b", "low_id", F.coalesce("component", "node").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("low_id").alias("component_id"))
    grouped = grouped.join(lowest, "component").select("set_a", "set_b", "component_id")
    return sketches.join(grouped, ["set_a", "set_b"], "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    ).select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return find_near_duplicates(corpus_table(spark, tables_dir, "documents")).drop("text_hash")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group, and all others.

    Of rows that repeat both doc_id and text one stays; documents without an id stay where their group has none.
    """
    found = stored(find_near_duplicates(docs), "near-duplicates")
    kept = rows_by_key(docs, found.where("NOT kept"), "left_anti")
    again = found.where("kept").groupBy("doc_id", "text_hash").count().where("count > 1")
    if again.isEmpty():
        return kept
    once, repeated = rows_by_key(kept, again, "left_anti"), rows_by_key(kept, again, "left_semi")
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
