"""Removal of long passages that occur more than once, by recompression.

Rounds of recompression name pairs of neighbouring words, then pairs of those
names, by rules that look only at the names themselves, so equal passages get
equal names inside. Among the symbols inside each window of `WINDOW` words the
one with the smallest name is its anchor. All windows with the same anchor form
one stretch of text. Equal windows have anchors with equal phrases, and whole
stretches that are equal repeat as a whole; only where stretches that share a
phrase differ are their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from couponspark.llm.storage import corpus_table, stored
from couponspark.llm.word_hashes import list_slices, mix, sequence_hashes, word_hashes, words

WINDOW = 35
ROUNDS = 2
# The name of a symbol depends on so many words before and after its start, and it is at most one word longer.
REACH = 2**ROUNDS - 1
PHRASE = 10
SEARCH = WINDOW - REACH - PHRASE + 1
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_STRETCH = "phrase bigint, stretch bigint, first int, last int"


def symbol_names(hashes: np.ndarray) -> np.ndarray:
    """The name of the symbol that starts at each word after `ROUNDS` rounds; the largest number where none starts.

    Each round puts every name on the left or the right side by one of its bits, and joins each left name
    with a right name that follows it.
    """
    starts, names = np.arange(len(hashes)), mix(hashes)
    for _ in range(ROUNDS):
        right = (names & np.uint64(1)).astype(bool)
        joined = np.append(~right[:-1] & right[1:], False)
        names = np.where(joined, names * _FACTOR + np.roll(names, -1), names)
        kept = ~np.roll(joined, 1)
        starts, names = starts[kept], mix(names[kept])
    out = np.full(len(hashes), np.iinfo(np.uint64).max)
    out[starts] = names
    return out


def first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every `width` consecutive values, the first one where several are equal."""
    where, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        right = values[step:] < values[:-step]
        values = np.where(right, values[step:], values[:-step])
        where = np.where(right, where[step:], where[:-step])
        reach += step
    return where


def anchored_stretches(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, name of the stretch, first and last window start for every anchor; each window has one anchor."""
    names = symbol_names(hashes)
    last = len(hashes) - WINDOW
    anchors = REACH + first_smallest(names[REACH : REACH + last + SEARCH], SEARCH)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    ends = np.append(first[1:], last + 1) - 1
    phrases = sequence_hashes(hashes, PHRASE)[anchors[first]]
    # Hashes of stretches of any length, from the windows they consist of.
    windows = sequence_hashes(hashes, WINDOW)
    stretch = mix(mix(windows[first]) + windows[ends] * _FACTOR + (ends - first).astype(np.uint64))
    return phrases, stretch, first, ends


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    empty = (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        found = [anchored_stretches(h) if len(h) >= WINDOW else empty for h in list_slices(batch.column("hashes"))]
        ends = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
        phrases, stretches, firsts, lasts = (np.concatenate(c) for c in zip(*found, strict=True)) if found else empty
        values = pa.StructArray.from_arrays(
            [pa.array(phrases.view(np.int64)), pa.array(stretches.view(np.int64)), pa.array(firsts.astype(np.int32)), pa.array(lasts.astype(np.int32))],
            ["phrase", "stretch", "first", "last"],
        )
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "text_hash", "n_words", "all_sha256")), pa.ListArray.from_arrays(pa.array(ends), values)],
            ["doc_id", "text_hash", "n_words", "all_sha256", "stretches"],
        )


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every single window of the listed stretches."""
    for batch in batches:
        listed = batch.column("stretches")
        phrase, stretch, first, last = (listed.values.field(c).to_numpy() for c in ("phrase", "stretch", "first", "last"))
        offsets = listed.offsets.to_numpy()
        for row, hashes in enumerate(list_slices(batch.column("hashes"))):
            own = slice(offsets[row], offsets[row + 1])
            n = last[own] - first[own] + 1
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            windows = sequence_hashes(hashes, WINDOW)[np.repeat(first[own], n) + place].view(np.int64)
            columns = np.repeat(phrase[own], n), np.repeat(stretch[own], n), windows, place.astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["phrase", "stretch", "window", "place"])


def removed_words(n_words: int, starts: Iterator[tuple[int, int]]) -> np.ndarray:
    """Which words are covered by the windows that start in the given ranges."""
    steps = np.zeros(n_words + 1, np.int64)
    for first, last in starts:
        steps[first] += 1
        steps[last + WINDOW] -= 1
    return np.cumsum(steps[:-1]) > 0


@F.pandas_udf(StringType())
def _kept_sha256(text: pd.Series, n_words: pd.Series, ranges: pd.Series) -> pd.Series:
    out = []
    for t, n, r in zip(text, n_words, ranges, strict=True):
        gone = removed_words(n, ((x["first"], x["last"]) for x in r))
        # Bytes are split at ASCII white space only, which is what sets words apart.
        out.append(sha256(b" ".join(compress(t.encode().split(), (~gone).tolist()))).hexdigest())
    return pd.Series(out, dtype="object")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Removes every word that lies in a window of `WINDOW` words that occurs anywhere else too.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space) and ranges (first
    and last start of repeated windows). Takes doc_id and text; other columns are ignored. A null or empty text
    has no words; a text shorter than a window loses none. Every input row gives one row and counts as an
    occurrence, repeated rows included.
    """
    # Words are a column of their own so that each text is split once.
    split = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    prepared = split.select(
        "doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"), F.sha2(F.array_join("words", " "), 256).alias("all_sha256"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    schema = f"doc_id bigint, text_hash bigint, n_words bigint, all_sha256 string, stretches array<struct<{_STRETCH}>>"
    parsed = stored(prepared.mapInArrow(_stretch_batches, schema).select("*", F.monotonically_increasing_id().alias("row_id")), "stretches")

    # Stretches whose phrase occurs more than once, grouped into distinct ones.
    found = parsed.select("row_id", F.explode("stretches").alias("s")).select("row_id", "s.*")
    common = found.groupBy("phrase").count().where("count > 1").select("phrase")
    found = stored(found.join(common, "phrase", "left_semi"), "shared-stretches")
    distinct = found.groupBy("phrase", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row_id", "first", "last")).alias("one"))
    distinct = stored(distinct, "distinct-stretches")
    repeated = found.join(distinct.where("n > 1").select("phrase", "stretch"), ["phrase", "stretch"], "left_semi").select("row_id", "first", "last")

    # Where a stretch that occurs once shares its phrase, compare the single windows of one example of each.
    alone = distinct.groupBy("phrase").agg(F.min("n").alias("least")).where("least = 1").select("phrase")
    examples = distinct.join(alone, "phrase", "left_semi").select("one.row_id", "phrase", "stretch", "one.first", "one.last")
    examples = examples.groupBy("row_id").agg(F.collect_list(F.struct("phrase", "stretch", "first", "last")).alias("stretches"))
    source = parsed.select("row_id", F.coalesce("doc_id", F.lit(-1)).alias("source_id"), "text_hash")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("source_id"), F.xxhash64("text").alias("text_hash"), "text")
    examples = texts.join(source.join(examples, "row_id"), ["source_id", "text_hash"])
    windows = examples.select(word_hashes(F.col("text")).alias("hashes"), "stretches").mapInArrow(
        _window_batches, "phrase bigint, stretch bigint, window bigint, place int"
    )
    windows = stored(windows, "windows")
    shared = windows.groupBy("phrase", "window").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("low != high")
    single = distinct.where("n = 1").select("phrase", "stretch", "one.row_id", "one.first")
    places = windows.join(shared.select("phrase", "window"), ["phrase", "window"], "left_semi").distinct()
    places = places.join(single, ["phrase", "stretch"]).select("row_id", (F.col("first") + F.col("place")).alias("first"))

    ranges = repeated.union(places.select("row_id", "first", F.col("first").alias("last")))
    ranges = ranges.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges"))
    # Words covered so far end at `till`; the ranges are in order.
    covered = F.expr(
        "aggregate(ranges, named_struct('n', 0L, 'till', 0L), (a, r) -> named_struct("
        f"'n', a.n + greatest(0L, r.last + {WINDOW}L - greatest(a.till, CAST(r.first AS BIGINT))), 'till', greatest(a.till, r.last + {WINDOW}L)), a -> a.n)"
    )
    result = parsed.drop("stretches").join(ranges, "row_id", "left").withColumn("n_removed", F.coalesce(covered, F.lit(0)))
    result = stored(result, "repeated-ranges")
    partly = (F.col("n_removed") > 0) & (F.col("n_removed") < F.col("n_words"))
    # A text that is kept in part occurs once: all windows of a repeated text are repeated.
    cut = result.where(partly).withColumn("source_id", F.coalesce("doc_id", F.lit(-1))).join(texts, ["source_id", "text_hash"])
    columns = ["doc_id", "n_words", "n_removed"]
    cut = cut.select(*columns, _kept_sha256("text", "n_words", "ranges").alias("kept_sha256"), "ranges")
    whole = F.when(F.col("n_removed") == 0, F.col("all_sha256")).otherwise(F.sha2(F.lit(""), 256))
    return result.where(~partly).select(*columns, whole.alias("kept_sha256"), "ranges").union(cut)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that the corpus repeats."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents")).drop("ranges")
