"""Packing tokenised documents into sequences of fixed length by length patterns.

Only the histogram of piece lengths, at most `SEQUENCE` numbers, is needed to
plan the packing: patterns of a few lengths that fill a sequence exactly are
enumerated, non-negative least squares says how often to repeat each, and
what rounding leaves over is packed best-fit, longest first. Spark then deals
the pieces of every length to the places planned for that length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice
from unicodedata import is_normalized, normalize
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, slices, stored

SEQUENCE = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
SALTS = 64
PARTNERS = 24
STEPS = 400
WHITE = re.compile(r"[ \t\n\r]+")
CACHED_WORDS = 500_000
MARK = "|"


@cache
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordIds:
    """The token ids, as little-endian bytes, of every word met so far; white space never joins or changes tokens."""

    def __init__(self, vocabulary: str) -> None:
        self.ids: dict[str, bytes] = {}
        self.tokenizer = _tokenizer(vocabulary)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.stops = {c: np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in ".,"}

    def _learn(self, words: set[str]) -> None:
        """Tokenises new words in one text, set apart by a mark that none of them holds."""
        # A full stop or comma after a letter is a token of its own, but not after a mark, which some letters end in once normalised.
        ended = {w for w in words if w[-1:] in (".", ",") and normalize("NFC", w[-2:-1].lower())[-1:].isalpha()}
        plain = [w for w in words.difference(ended).union({w[:-1] for w in ended}.difference(self.ids)) if MARK not in w and "<|" not in w]
        for word in words.difference(plain, ended):
            self.ids[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join([*plain, MARK])], add_special_tokens=False)[0].ids, "<u4")
        data, start = ids.tobytes(), 0
        for word, end in zip(plain, (np.flatnonzero(ids == self.mark) * 4).tolist(), strict=False):
            self.ids[word] = data[start:end]
            start = end + 4
        for word in ended:
            stem = self.ids.get(word[:-1])
            if stem is None:
                self.ids[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                self.ids[word] = stem + self.stops[word[-1]]

    def of_text(self, text: str) -> bytes:
        # The tokenizer composes letters with their marks, then lowers each by itself. Python lowers alike but for a
        # capital sigma that ends a word, and some marks join a small letter only; such texts are looked up as they are.
        lower = text.lower()
        if text.isascii() or ("\u03a3" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)):
            text = lower
        # str.split also splits at four control characters that the tokenizer takes for text.
        words = WHITE.split(text) if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()
        unseen = set(words).difference(self.ids)
        if len(self.ids) + len(unseen) > CACHED_WORDS:
            # Common words are met, and so listed, early: they stay.
            self.ids = dict(islice(self.ids.items(), CACHED_WORDS // 2))
            unseen = set(words).difference(self.ids)
        if unseen:
            self._learn(unseen)
        return b"".join(map(self.ids.__getitem__, words))


@cache
def _known_words(vocabulary: str) -> WordIds:
    """Kept by the worker process for its next tasks."""
    return WordIds(vocabulary)


def _cut(batches: Iterator[pd.DataFrame], vocabulary: str) -> Iterator[pd.DataFrame]:
    known = _known_words(vocabulary)
    width = 4 * SEQUENCE
    for docs in slices(batches):
        out = []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            ids = known.of_text(text or "") + END_ID.to_bytes(4, "little")
            for piece, at in enumerate(range(0, len(ids), width)):
                cut = ids[at : at + width]
                out.append((doc_id, piece, at // 4, len(cut) // 4, crc32(cut)))
        yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of one to three present lengths that fill a sequence, as rows of three lengths (0: none)."""
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    found = [np.array([[size, 0, 0]])]
    pairs = present[(present * 2 >= size) & (present < size)]
    pairs = pairs[counts[size - pairs] > 0]
    found.append(np.stack([pairs, size - pairs, 0 * pairs], axis=1))
    for longest in present[(present * 3 >= size) & (present < size - 1)]:
        rest = size - longest
        middle = present[(present * 2 >= rest) & (present <= min(longest, rest - 1))]
        middle = middle[counts[rest - middle] > 0]
        if len(middle) > PARTNERS:  # evenly spread over all that fit
            middle = middle[np.linspace(0, len(middle) - 1, PARTNERS).astype(int)]
        found.append(np.stack([0 * middle + longest, middle, rest - middle], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose use of each length comes closest to `counts`, by accelerated projected gradient."""
    target = counts.astype(float)
    uses = np.bincount(patterns.ravel(), minlength=len(counts))
    step = 1.0 / np.maximum(1, uses[patterns].max(axis=1) * 3)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS):
        used = np.bincount(patterns.ravel(), weights=np.repeat(y, 3), minlength=len(counts))
        gap = target - used
        gap[0] = 0
        moved = np.maximum(0, y + step * gap[patterns].sum(axis=1))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y = moved + (momentum - 1) / following * (moved - x)
        x, momentum = moved, following
    return x


def _best_fit(counts: np.ndarray, longest: int) -> dict[int, int]:
    """One sequence that starts with `longest` and leaves as little room as the remaining lengths allow."""
    left, room, used = counts.copy(), len(counts) - 1, {}

    def take(length: int) -> None:
        nonlocal room
        left[length] -= 1
        room -= length
        used[length] = used.get(length, 0) + 1

    take(longest)
    while room:
        present = left[: room + 1] > 0
        if not present.any():
            break
        ends = np.flatnonzero(present & present[::-1])  # two that fill the room together
        ends = ends[(2 * ends != room) | (left[ends] > 1)]
        if not present[room] and len(ends):
            take(int(ends[-1]))
        else:
            take(int(np.flatnonzero(present)[-1]))
    return used


def plan_packing(histogram: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: how many}) for every pattern; together they hold each length exactly as often as the histogram."""
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    plan = []
    patterns = exact_patterns(counts)
    repeats = fit_repeats(patterns, counts)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 1:
            break
        used = {int(a): int((patterns[k] == a).sum()) for a in set(patterns[k]) if a}
        n = min(int(repeats[k]), *(int(counts[a]) // m for a, m in used.items()))
        if n:
            plan.append((n, used))
            for a, m in used.items():
                counts[a] -= n * m
    while counts.any():
        used = _best_fit(counts, int(np.flatnonzero(counts)[-1]))
        n = min(int(counts[a]) // m for a, m in used.items())
        plan.append((n, used))
        for a, m in used.items():
            counts[a] -= n * m
    return plan


def planned_places(plan: list[tuple[int, dict[int, int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first rank, end rank, first sequence, places per sequence, first offset) for the pieces of each length."""
    ranks: dict[int, int] = {}
    runs, sequence = [], 0
    for repeats, used in plan:
        offset = 0
        for length, times in used.items():
            first = ranks.get(length, 0)
            ranks[length] = first + repeats * times
            runs.append((length, first, ranks[length], sequence, times, offset))
            offset += length * times
        sequence += repeats
    return runs


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Packs every document, cut where it is longer than a sequence, into as few sequences as the patterns reach.

    `vocabulary` is the path of a tokenizer file that every executor can open. Returns doc_id, piece, start,
    length, ids_crc32, sequence_id, offset. A null or empty text is one piece with the end id only. Every input
    row is packed, rows with a null or repeated doc_id too.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = documents.select("doc_id", "text").mapInPandas(lambda batches: _cut(batches, vocabulary), schema)
    pieces = stored(pieces.select("*", F.monotonically_increasing_id().alias("row_id")), "pieces")
    pieces = pieces.withColumn("salt", F.pmod("row_id", F.lit(SALTS)).cast("int"))

    salted = pieces.groupBy("length", "salt").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col("count")
    salted = stored(salted.select("length", "salt", "count", before.alias("before")), "length-counts")
    histogram = {r[0]: r[1] for r in salted.groupBy("length").agg(F.sum("count")).collect()}  # at most SEQUENCE rows
    runs = documents.sparkSession.createDataFrame(
        planned_places(plan_packing(histogram)) if histogram else [],
        "length long, first_rank long, end_rank long, first_sequence long, times long, first_offset long",
    )
    # Both tables are bounded by the sequence length, whatever the number of documents: always small enough to broadcast.
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row_id")) - 1
    ranked = pieces.withColumn("within", within).join(F.broadcast(salted.drop("count")), ["length", "salt"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within"))
    runs = runs.select(F.col("length").alias("run_length"), *runs.columns[1:])
    placed = ranked.join(F.broadcast(runs), F.expr("length = run_length AND rank >= first_rank AND rank < end_rank"))
    return placed.selectExpr(
        "doc_id", "piece", "start", "length", "ids_crc32", "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def _default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), _default_vocabulary())


def pack_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pipeline stage: the remaining documents packed into training sequences."""
    return pack_documents(docs, _default_vocabulary())
