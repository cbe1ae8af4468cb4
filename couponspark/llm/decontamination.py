"""Benchmark decontamination by winnowing.

Every window of `WINDOW` consecutive words has a fingerprint: the smallest
hash of the `GRAM`-word sequences inside it. Equal windows have equal
fingerprints, so a document can only hold a benchmark window where it has one
of the benchmark's fingerprints. A fixed-size bitmap of those fingerprints
travels with the scan and leaves few candidate places; only their words are
joined with the benchmark's windows, and every match is extended to the words
it covers. All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.letters import ascii_lower
from couponspark.llm.storage import corpus_table, rows_by_key, stored

WINDOW = 10
GRAM = 5
BITMAP_CELLS = 1 << 12
CELL = f"CAST(fingerprint & {BITMAP_CELLS - 1} AS INT)"
BIT = "CAST(shiftright(fingerprint, 20) & 63 AS INT)"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), F.lit(0))


def _gram_hashes(gram: int) -> str:
    """SQL: the hash of every `gram`-word sequence of the column `words`, in order."""
    terms = ", ".join(f"words[i + {j}]" for j in range(gram))
    return (
        f"CASE WHEN size(words) >= {gram} THEN transform(sequence(0, size(words) - {gram}), i -> xxhash64({terms})) "
        "ELSE CAST(array() AS ARRAY<BIGINT>) END"
    )


def _fingerprint(length: int) -> str:
    """SQL: the fingerprint of the window of `length` words that starts at word `i`."""
    gram = min(GRAM, length)
    hashes = ", ".join(f"grams{gram}[i + {j}]" for j in range(length - gram + 1))
    return hashes if length == gram else f"least({hashes})"


def _windows(length: int, keep: str = "") -> str:
    """SQL: the windows of `length` words, those for which `keep` holds, as structs."""
    starts = f"sequence(0, size(words) - {length})"
    kept = f"filter({starts}, i -> {keep})" if keep else starts
    return (
        f"CASE WHEN size(words) >= {length} THEN transform({kept}, i -> named_struct('start', i, 'length', {length}, "
        f"'fingerprint', {_fingerprint(length)}, 'window', array_join(slice(words, i + 1, {length}), ' '))) END"
    )


def _with_grams(df: DataFrame, lengths: list[int]) -> DataFrame:
    grams = sorted({min(GRAM, n) for n in lengths})
    return df.select("*", *[F.expr(_gram_hashes(n)).alias(f"grams{n}") for n in grams])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window of the benchmark: window, fingerprint, n_window_words, items (ids as text).

    An item of fewer than `WINDOW` words, but not none, is one window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    lengths = list(range(1, WINDOW + 1))
    size = F.size("words")
    whole = F.expr("CASE " + " ".join(f"WHEN size(words) = {n} THEN {_windows(n)}" for n in lengths[:-1]) + " END")
    found = _with_grams(items, lengths).select(
        "item_id", F.explode(F.when(size < WINDOW, whole).otherwise(F.expr(_windows(WINDOW)))).alias("w")
    )
    return found.groupBy("w.window", "w.fingerprint", F.col("w.length").alias("n_window_words")).agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )


def fingerprint_bitmap(windows: DataFrame) -> DataFrame:
    """One row, one array of `BITMAP_CELLS` longs, in which every fingerprint has set one bit of one cell."""
    used = windows.groupBy(F.expr(CELL).alias("id")).agg(F.expr(f"bit_or(shiftleft(1L, {BIT}))").alias("bits"))
    cells = windows.sparkSession.range(BITMAP_CELLS).join(used, "id", "left")
    row = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return cells.agg(row.getField("bits").alias("bitmap"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, the words and benchmark items found in occurrences of benchmark windows.

    Takes doc_id and text, item_id and text; other columns are ignored. Returns doc_id, n_words, n_hit
    (words inside any occurrence), n_items, items_sha256 (of the sorted ids, comma-joined), contaminated
    and hits (start and end word positions of each occurrence).

    A null or empty text has no words and no hits. Rows that repeat both doc_id and text give one row;
    a null doc_id is kept like any other value. An item without an id still marks words, but is not
    counted. An empty benchmark or document table gives no hits or no rows.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    lengths = [r[0] for r in windows.select("n_window_words").distinct().collect()]  # at most WINDOW values
    bitmap = stored(fingerprint_bitmap(windows), "benchmark-bitmap")

    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    docs = _with_grams(docs, lengths).select("*", F.size("words").cast("long").alias("n_words"), bitmap.scalar().alias("bitmap"))
    seen = f"getbit(bitmap[{CELL}], {BIT}) = 1"
    found = [F.expr(f"coalesce({_windows(n, seen.replace('fingerprint', _fingerprint(n)))}, array())") for n in lengths]
    places = F.concat(*found) if found else F.expr("CAST(array() AS ARRAY<STRUCT<start INT, length INT, fingerprint BIGINT, window STRING>>)")
    places = docs.select("doc_id", "text_hash", "n_words", F.explode_outer(places).alias("place"))
    # A document without candidates gets a key of its own that no window has, so that such rows spread out.
    places = places.select(
        "doc_id", "text_hash", "n_words", "place.start", (F.col("place.start") + F.col("place.length")).alias("end"),
        F.coalesce("place.window", F.concat(F.lit(" "), F.col("text_hash").cast("string"))).alias("window"),
    )
    matched = places.join(windows.select("window", "items"), "window", "left")
    hit = F.when(F.col("items").isNotNull(), F.struct("start", "end"))
    per_doc = matched.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.collect_set(hit)).alias("hits"), F.collect_set("items").alias("item_lists")
    )
    items = F.array_sort(F.array_distinct(F.flatten("item_lists")))
    hit_words = F.expr("array_distinct(flatten(transform(hits, h -> sequence(h.start, h.end - 1))))")
    per_doc = per_doc.select("doc_id", "text_hash", "n_words", "hits", F.size(hit_words).cast("long").alias("n_hit"), items.alias("items"))
    return per_doc.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "hits", "text_hash",
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document of the corpus."""
    found = find_contamination(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    return found.drop("hits", "text_hash")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that hold no benchmark passage."""
    found = find_contamination(docs, corpus_table(spark, tables_dir, "benchmark"))
    return rows_by_key(docs, found.where("contaminated"), "left_anti")
