"""Toxicity by compression distance.

Two zstandard dictionaries are built from the labelled documents: one of the
words that mark toxic text, one of the words of ordinary text. A window of the
text is toxic where the first dictionary compresses it clearly better. How
many bytes better, and how likely a document with so many toxic windows is
toxic, is calibrated on the labelled documents.

A window is one word, spelled so that every letter stands for the whole
beginning of the word up to it. A match with a dictionary then means a common
beginning, and even a short word is long enough to be worth a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, row_key, rows_by_key, slices, stored

WORD = re.compile(r"\w+")
SPARK_WORD = r"[\p{L}\p{N}_]+"
# The dictionaries are learned from about so many labelled documents, picked by a hash; calibration uses all.
TRAINING_DOCUMENTS = 20_000
TOXIC_WORDS, ORDINARY_WORDS = 4096, 2048
# Likelihood-ratio statistic from which a word counts as a mark of toxic text: chance gives one word in 100,000.
SIGNIFICANCE = 20.0
# It must also be this many times as common among toxic documents, or long texts would make usual words marks.
LIFT = 5
GAINS = range(3, 13)
MOST_WINDOWS = 8
TOXIC_FROM = 0.7
CACHED_WORDS = 200_000


def spelled(word: str) -> bytes:
    """Three bytes per letter, each a checksum of the word up to that letter."""
    total, out = 0, []
    for letter in word:
        total = crc32(letter.encode("utf-8", "replace"), total)
        out.append(total.to_bytes(4, "little")[:3])
    return b"".join(out)


class WindowGains(dict):
    """For every word met so far, by how many bytes the toxic dictionary compresses it better."""

    def __init__(self, toxic: list[str], ordinary: list[str]) -> None:
        super().__init__()
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)

    @staticmethod
    def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
        content = b"".join(spelled(w) for w in reversed(words)).ljust(8, b"\0")  # the first words end up nearest
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Thorough matching in small tables, and no headers, which would be alike for both.
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, hash_log=15, chain_log=15, search_log=6, min_match=6, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False, write_dict_id=False, write_checksum=False,
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        window = spelled(word)
        gain = self[word] = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return gain


def marking_words(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """The words for the two dictionaries from (text, toxic), by the number of documents that hold them.

    Toxic documents that hold a word count once for each word that comes before it, so that copies of
    one document do not make all its words marks.
    """
    split = labelled.select("toxic", F.regexp_extract_all(F.lower("text"), F.lit(SPARK_WORD), F.lit(0)).alias("words"))
    counts = split.select("toxic", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("documents"), F.sum(1 - F.col("toxic")).cast("double").alias("o")
    )
    pairs = F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before"))
    settings = split.where("toxic = 1").select(F.explode(F.array_distinct(pairs)).alias("pair")).select("pair.word", "pair.before")
    settings = settings.where("word IS NOT NULL").groupBy("word").agg(F.count_distinct("before").alias("settings"))
    counts = counts.where("documents + o > 1").join(settings, "word", "left").select(
        "word", F.least("documents", F.coalesce("settings", F.lit(0))).cast("double").alias("t"), "o"
    )
    totals = labelled.agg(F.sum("toxic").cast("double"), F.sum(1 - F.col("toxic")).cast("double")).first()
    n_toxic, n_ordinary = (x or 0.0 for x in totals)
    if not n_toxic or not n_ordinary:
        return [], []
    share = f"((t + o) / {n_toxic + n_ordinary})"
    term = lambda x, n: f"CASE WHEN {x} > 0 THEN {x} * ln({x} / ({n} * {share})) ELSE 0 END"
    statistic = F.expr(f"2 * ({term('t', n_toxic)} + {term('o', n_ordinary)})")
    marks = F.expr(f"t / {n_toxic} > {LIFT} * o / {n_ordinary}") & (statistic >= SIGNIFICANCE)
    counts = stored(counts.select("word", "o", statistic.alias("statistic"), marks.alias("marks")), "word-counts")
    toxic = counts.where("marks").orderBy(F.desc("statistic"), "word").limit(TOXIC_WORDS)
    ordinary = counts.where("NOT marks").orderBy(F.desc("o"), "word").limit(ORDINARY_WORDS)
    # Two lists of bounded length.
    return [r.word for r in toxic.select("word").collect()], [r.word for r in ordinary.select("word").collect()]


def _count_windows(batches: Iterator[pd.DataFrame], toxic: list[str], ordinary: list[str]) -> Iterator[pd.DataFrame]:
    gains = WindowGains(toxic, ordinary)
    for docs in slices(batches):
        counted = []
        for text in docs["text"]:
            high = [g for g in map(gains.__getitem__, WORD.findall((text or "").lower())) if g >= GAINS[0]]
            counted.append([min(MOST_WINDOWS, sum(g >= least for g in high)) for least in GAINS])
        yield docs[["doc_id", "text_hash"]].assign(windows=counted)


def calibrate(counts: list[tuple[int, int, float, float]]) -> tuple[int, list[float]]:
    """Chooses the gain that separates best, and the share of toxic documents for each number of windows.

    `counts` has (index of the gain, number of windows, toxic, ordinary documents). Shares never fall
    as windows increase, and are smoothed by one document of the average kind.
    """
    best: tuple[float, int, list[float]] | None = None
    for k in range(len(GAINS)):
        toxic, ordinary = [0.0] * (MOST_WINDOWS + 1), [0.0] * (MOST_WINDOWS + 1)
        for gain, n, t, o in counts:
            if gain == k:
                toxic[n] += t
                ordinary[n] += o
        total = sum(toxic) + sum(ordinary)
        base = sum(toxic) / total if total else 0.0
        groups: list[list[float]] = []  # toxic, all, width
        for t, o in zip(toxic, ordinary, strict=True):
            groups.append([t + base, t + o + 1, 1])
            while len(groups) > 1 and groups[-2][0] * groups[-1][1] > groups[-1][0] * groups[-2][1]:
                last = groups.pop()
                groups[-1] = [a + b for a, b in zip(groups[-1], last, strict=True)]
        shares = [t / n for t, n, width in groups for _ in range(int(width))]
        wrong = sum(t * (1 - s) ** 2 + o * s**2 for t, o, s in zip(toxic, ordinary, shares, strict=True))
        if best is None or wrong < best[0]:
            best = wrong, k, shares
    return best[1], best[2]


def score_toxicity(documents: DataFrame, labels: DataFrame, may_train: str = "true") -> DataFrame:
    """A toxicity score for every document: doc_id, text_hash, score (0 to 1), predicted (1 from `TOXIC_FROM`).

    Learns from the rows of `labels` (doc_id, toxic) for which the SQL condition `may_train` holds; only
    the text counts for a score. Null and empty texts get the score of texts without toxic windows.
    Labels that are null or lack a document are not used; without labels of both kinds every document
    gets the same score. Every input row gives one row, repeated rows included.
    """
    known = labels.where(f"toxic IN (0, 1) AND doc_id IS NOT NULL AND ({may_train})").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", "text")
    known = stored(known, "toxicity-labels")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    toxic, ordinary = marking_words(texts.join(sample, "doc_id"))
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, text_hash bigint, windows array<int>"
    counted = stored(documents.select(*row_key(), "text").mapInPandas(lambda batches: _count_windows(batches, toxic, ordinary), schema), "toxic-windows")

    labelled = counted.join(known, "doc_id").select("toxic", F.posexplode("windows").alias("gain", "n"))
    table = labelled.groupBy("gain", "n").agg(F.sum("toxic").cast("double"), F.sum(1 - F.col("toxic")).cast("double"))
    gain, shares = calibrate([tuple(r) for r in table.collect()])  # at most one row per gain and number of windows
    score = F.expr(f"element_at(array({', '.join(f'{s!r}D' for s in shares)}), windows[{gain}] + 1)")
    return counted.select("doc_id", "text_hash", score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))


HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring it."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, labels, f"NOT ({HELD_OUT})")
    return scores.select("doc_id", F.expr(f"coalesce({HELD_OUT}, false)").alias("held_out"), "score", "predicted")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the documents that are not predicted to be toxic."""
    scores = score_toxicity(docs, corpus_table(spark, tables_dir, "labels"), f"NOT ({HELD_OUT})")
    return rows_by_key(docs, scores.where("predicted = 1"), "left_anti")
