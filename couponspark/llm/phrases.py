"""Phrases of two to five words that belong together, counted exactly with mergeable quotient filters.

Texts become blocks of word ids, in which only words common enough for a phrase have an id. The ids of an
n-gram are packed into integers and permuted, so that its leading bits spread evenly and nothing is lost. A
filter keeps n-grams in that order: leading bits are stored only as the number of entries per slot (the
quotients), the rest in full (the remainders), beside a count. Sorted filters of many blocks are merged shard by
shard; should a shard be too large for one task, its filters are merged in groups and split further.

A longer phrase is counted only where both phrases one word shorter are common. Which ones are is told by a
bitmap of fixed size that may say yes too often, but never no: results are exact at every size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, stored
from couponspark.llm.word_hashes import mix

LEAST_COUNT = 100
LONGEST = 5
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"
# Signs and line ends between which a phrase lies; all become a full stop, which no word holds.
STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
BLOCK_BYTES = 4 << 20
# Each merging step splits the permuted n-grams by so many of their leading bits, until a shard has at most so many entries.
SHARD_BITS, SHARD_ENTRIES = 6, 2_000_000
MOST_SHARD_BITS = 30  # a thousand million shards
BITMAP_BITS = 26
ID_BUCKETS = 64
_U = np.uint64
_FILTERS = "lang string, shard long, entries long, runs binary, remainders binary, rest binary, counts binary"


def _word_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Blocks of one language: tokens as positions in the block's own list of words, and that list with counts."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def block(lang: str) -> pa.RecordBatch:
        sizes.pop(lang)
        text = b".".join(held.pop(lang)).lower().translate(STOPS).replace(b".", b" . ")
        coded = pa.array(text.split(), pa.binary()).dictionary_encode()
        tokens = coded.indices.to_numpy()
        counts = np.bincount(tokens, minlength=len(coded.dictionary))
        lists = [pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), x) for x in (coded.dictionary, pa.array(counts))]
        columns = [pa.array([lang]), pa.array([tokens.astype("<i4").tobytes()]), *lists]
        return pa.RecordBatch.from_arrays(columns, ["lang", "tokens", "words", "counts"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            data = text.encode()
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] >= block_bytes:
                yield block(lang)
    for lang in list(held):
        yield block(lang)


def packed(ids: np.ndarray, n: int) -> list[np.ndarray]:
    """The n-gram from every position on, as one integer per two words, the last words first."""
    at = [ids[k : len(ids) - n + 1 + k].astype(_U) for k in range(n)]
    return [at[k] | (at[k - 1] << _U(32)) if k else at[k] for k in range(n - 1, -1, -2)]


def permuted(columns: list[np.ndarray], lang: str) -> list[np.ndarray]:
    """Puts a shift made of all other columns on the first and mixes it; `restored` takes both back."""
    shift = _U(crc32(lang.encode()))
    for k, column in enumerate(columns[1:], 1):
        shift = shift + mix(column + _U(k))
    return [mix(columns[0] + shift), *columns[1:]]


def _unmixed(x: np.ndarray) -> np.ndarray:
    """The inverse of `mix`: every step of it can be undone."""
    x = (x ^ (x >> _U(33))) * _U(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = (x ^ (x >> _U(33))) * _U(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> _U(33))


def restored(columns: list[np.ndarray], lang: str, n: int) -> np.ndarray:
    """The word ids of permuted n-grams, one row each."""
    shift = _U(crc32(lang.encode()))
    for k, column in enumerate(columns[1:], 1):
        shift = shift + mix(column + _U(k))
    columns = [_unmixed(columns[0]) - shift, *columns[1:]]
    words = [part for column in columns for part in (column & _U(0xFFFFFFFF), column >> _U(32))]
    return np.stack(words[:n][::-1], axis=1).astype(np.int64)


def counted(columns: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct n-grams in order, with the sum of their counts (each 1 by default)."""
    order = np.argsort(columns[0], kind="stable")
    ordered = [c[order] for c in columns]
    new = ordered[0][1:] != ordered[0][:-1]
    if len(columns) > 1 and any((~new & (c[1:] != c[:-1])).any() for c in ordered[1:]):
        order = np.lexsort(columns[::-1])  # different n-grams share their first integer
        ordered = [c[order] for c in columns]
        new = np.any([c[1:] != c[:-1] for c in ordered], axis=0)
    starts = np.flatnonzero(np.append(True, new)) if len(order) else order
    sums = np.diff(np.append(starts, len(order))) if counts is None else np.add.reduceat(counts[order], starts) if len(order) else counts
    return [c[starts] for c in ordered], sums


def filter_row(columns: list[np.ndarray], counts: np.ndarray, lang: str, shard: int, bits: int) -> tuple:
    """One quotient filter of sorted n-grams that share their first `bits` bits, the shard."""
    slots = max(1, int(len(counts)).bit_length() - 1)
    width = ceil((64 - bits - slots) / 8)
    quotients = (columns[0] << _U(bits)) >> _U(64 - slots)
    runs = np.bincount(quotients.astype(np.int64), minlength=1 << slots).astype("<u4")
    remainders = columns[0].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    rest = np.concatenate(columns[1:]) if len(columns) > 1 else np.empty(0, _U)
    return lang, shard, len(counts), runs.tobytes(), remainders.tobytes(), rest.tobytes(), counts.astype("<u8").tobytes()


def filter_entries(row, n: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams and counts that a filter was made of."""
    slots = max(1, int(row.entries).bit_length() - 1)
    width = ceil((64 - bits - slots) / 8)
    whole = np.zeros((row.entries, 8), np.uint8)
    whole[:, :width] = np.frombuffer(row.remainders, np.uint8).reshape(-1, width)
    low = 64 - bits - slots
    quotients = np.repeat(np.arange(1 << slots, dtype=_U), np.frombuffer(row.runs, "<u4"))
    first = (whole.view("<u8").ravel() & _U((1 << low) - 1)) | (quotients << _U(low))
    if bits:
        first |= _U(row.shard) << _U(64 - bits)
    rest = np.frombuffer(row.rest, _U).reshape((n + 1) // 2 - 1, row.entries)
    return [first, *rest], np.frombuffer(row.counts, "<u8")


def _split(columns: list[np.ndarray], counts: np.ndarray, lang: str, bits: int) -> Iterator[tuple]:
    """Sorted n-grams as one filter per shard of `bits` leading bits."""
    shards = (columns[0] >> _U(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else shards
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(shards)], strict=False):
        yield filter_row([c[start:end] for c in columns], counts[start:end], lang, int(shards[start]), bits)


def _merged(rows: pd.DataFrame, n: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    parts = [filter_entries(row, n, bits) for row in rows.itertuples()]
    columns = [np.concatenate(c) for c in zip(*(p[0] for p in parts), strict=True)]
    return counted(columns, np.concatenate([p[1] for p in parts]))


def _common_ngrams(blocks: DataFrame, n: int, shorter: np.ndarray | None, least: int) -> DataFrame:
    """N-grams of `n` words with at least `least` occurrences: lang, words (ids), f, slot (their place in the bitmap)."""
    names = [c.split()[0] for c in _FILTERS.split(", ")]
    shared = blocks.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, "<u4")
                if len(ids) < n:
                    continue
                kept = np.all([ids[k : len(ids) - n + 1 + k] > 0 for k in range(n)], axis=0)
                if shared.value is not None:
                    slots = permuted(packed(ids, n - 1), row.lang)[0] >> _U(64 - BITMAP_BITS)
                    common = (shared.value[slots >> _U(6)] >> (slots & _U(63))) & _U(1) > 0
                    kept &= common[:-1] & common[1:]
                found = counted(permuted([c[kept] for c in packed(ids, n)], row.lang))
                yield pd.DataFrame(_split(*found, row.lang, SHARD_BITS), columns=names)

    filters, bits = stored(blocks.mapInPandas(count, _FILTERS), "phrase-filters"), SHARD_BITS
    while bits < MOST_SHARD_BITS:
        sizes = filters.groupBy("lang", "shard").agg(F.sum("entries").alias("total"))
        if (sizes.agg(F.max("total")).first()[0] or 0) <= SHARD_ENTRIES:
            break

        def regroup(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(_split(*_merged(rows, n, bits), rows["lang"].iloc[0], bits + SHARD_BITS), columns=names)

        # Groups of about SHARD_ENTRIES entries, so that no task holds a whole large shard.
        parts = F.ceil(F.col("total") / SHARD_ENTRIES).cast("int")
        grouped = filters.join(sizes, ["lang", "shard"]).withColumn("part", F.pmod(F.xxhash64("runs", "remainders"), parts))
        filters, bits = stored(grouped.groupBy("lang", "shard", "part").applyInPandas(regroup, _FILTERS), "phrase-filters"), bits + SHARD_BITS

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        columns, counts = _merged(rows, n, bits)
        kept = counts >= least
        columns, lang = [c[kept] for c in columns], rows["lang"].iloc[0]
        slots = (columns[0] >> _U(64 - BITMAP_BITS)).astype(np.int64)
        return pd.DataFrame({"lang": lang, "words": pd.Series(list(restored(columns, lang, n)), dtype=object), "f": counts[kept].astype(np.int64), "slot": slots})

    return stored(filters.groupBy("lang", "shard").applyInPandas(finish, "lang string, words array<long>, f long, slot long"), "common-phrases")


def _bitmap(common: DataFrame) -> np.ndarray:
    """One bit per slot that holds a common n-gram: at most 2^BITMAP_BITS bits, 8 MB."""
    cells = common.groupBy((F.col("slot") / 64).cast("long").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    found = cells.toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap.view(_U)


def _word_ids(blocks: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The common words (lang, word, id, f), blocks of their ids (0: any other word or a stop), and all words per language."""
    listed = blocks.select("block", "lang", F.expr("inline(arrays_zip(words, counts))")).where("words != X'2E'")
    words = stored(listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(ID_BUCKETS))
    common = words.where(F.col("f") >= least).withColumn("bucket", bucket)
    within = F.row_number().over(Window.partitionBy("lang", "bucket").orderBy("word"))
    common = stored(common.select("lang", "word", "f", ((within - 1) * ID_BUCKETS + F.col("bucket") + 1).alias("id")), "common-words")

    # Uncommon words keep their place with the id 0, so that a block's list grows with its words only.
    places = blocks.select("block", "lang", F.posexplode("words").alias("place", "word")).join(common.select("lang", "word", "id"), ["lang", "word"], "left")
    known = F.struct("place", F.coalesce("id", F.lit(0)).cast("int").alias("id"))
    lists = places.groupBy("block").agg(F.collect_list(known).alias("known"))
    lists = lists.select("block", "known.place", "known.id")

    def renamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                ids = np.empty(len(row.place), "<u4")
                ids[row.place] = row.id
                rows.append((row.lang, ids[np.frombuffer(row.tokens, "<i4")].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "ids"])

    coded = blocks.select("block", "lang", "tokens").join(lists, "block").drop("block")
    return common, stored(coded.mapInPandas(renamed, "lang string, ids binary"), "word-id-blocks"), totals


def find_phrases(documents: DataFrame, most: int = PHRASES_PER_LANGUAGE, least: int = LEAST_COUNT) -> DataFrame:
    """The `most` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has two to five words that follow each other at least `least` times without a stop or line end
    between them. Cut in two, it occurs a times, its parts l and r times, among n words of the language; its
    score is floor(1000 a n / (l r)) at the cut where that is lowest, the first such cut. A phrase that never
    occurs outside a longer one is left out. A-Z are lowered. Ties go to the more frequent phrase, then to the
    first in byte order. Texts without a language form one of their own, `und`; null and empty texts have
    no words. Only text and lang are read: every row counts, repeated ones too.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text != ''")
    block_bytes = BLOCK_BYTES
    blocks = texts.mapInArrow(lambda batches: _word_blocks(batches, block_bytes), "lang string, tokens binary, words array<binary>, counts array<long>")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    words, ids, totals = _word_ids(blocks, least)

    counts = words.select("lang", F.array("id").alias("words"), "f")
    shorter = None
    for n in range(2, LONGEST + 1):
        common = _common_ngrams(ids, n, shorter, least)
        counts = counts.unionByName(common.select("lang", "words", "f"))
        shorter = _bitmap(common)
    counts = stored(counts, "phrase-counts")

    phrases = counts.where("size(words) > 1").withColumnRenamed("f", "a")
    # What occurs only inside longer phrases does so inside those with one word more.
    inner = counts.where("size(words) > 2").selectExpr(
        "lang", "f", "explode(array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))) AS words"
    ).groupBy("lang", "words").agg(F.max("f").alias("longer"))
    phrases = phrases.join(inner, ["lang", "words"], "left").where("longer IS NULL OR longer < a").drop("longer")
    cuts = phrases.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
    cuts = cuts.selectExpr("*", "slice(words, 1, k) AS first_part", "slice(words, k + 1, size(words) - k) AS second_part")
    for part, name in (("first_part", "l"), ("second_part", "r")):
        cuts = cuts.join(counts.selectExpr("lang", f"words AS {part}", f"f AS {name}"), ["lang", part])
    exact = lambda x: f"CAST({x} AS DECIMAL(19, 0))"
    score = f"(1000 * {exact('a')} * {exact('n')}) DIV ({exact('l')} * {exact('r')})"
    scored = cuts.join(totals, "lang").selectExpr("lang", "words", "a", "n", f"struct({score} AS score, k, l, r) AS cut")
    scored = scored.groupBy("lang", "words", "a", "n").agg(F.min("cut").alias("cut"))

    # Ties stay until the phrases are spelled out.
    order = [F.desc("cut.score"), F.desc("a")]
    best = stored(scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most), "best-phrases")
    spelled = best.select("lang", "words", F.posexplode("words").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    spelled = spelled.groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("spelled"))
    phrase = F.array_join("spelled.word", " ").alias("phrase")
    best = best.join(spelled, ["lang", "words"]).select("lang", phrase, "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of every language of the corpus."""
    return find_phrases(corpus_table(spark, tables_dir, "documents"))
