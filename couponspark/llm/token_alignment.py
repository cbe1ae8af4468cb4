"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Bytes where both end a token divide a text
into groups, and the tokens of a group stand for each other. Groups are found by
pointer jumping: every token points to the farthest token of the other tokenizer
that overlaps it, and following two pointers at once doubles the reach until each
token points to the last one of its group.

Neither tokenizer joins anything across the gap between two words, so a text is
cut into words first, and each distinct word of a batch is aligned once. Spark
then counts, for every pair of ids that share a group, the documents that hold it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, stored

VOCABULARY_A, VOCABULARY_B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# White space; a word ends before a space or line feed only, since tokens may join others to the text before them.
_OTHER = "\t\x0b-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITE = f"{_OTHER} \n"
WORD = re.compile(f"[{_WHITE}]*[^{_WHITE}]+(?:[{_OTHER}][{_WHITE}]*[^{_WHITE}]*)*|[{_WHITE}]+")
SPACE_MARK = "\u2581"
CROSSING = re.compile(f"[^{_WHITE}{SPACE_MARK}][{SPACE_MARK}\n]")
# A word that starts every call, so that others may begin with any white space.
LEAD = "a"
WORDS_PER_CALL = 5000
CHARS_PER_BATCH = 3_000_000
# Up to so many id pairs, about 150 MB, every executor gets the whole table of counts; beyond it both sides are shuffled.
BROADCAST_PAIRS = 4_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For every A token, then every B token, the B token that ends its group, by pointer jumping.

    Takes the byte offsets where the tokens of each side end; both sides cover the same bytes.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the B token that holds the last byte of each A token
    over_b = np.searchsorted(a_ends, b_ends)
    points = np.r_[n + over_a, np.where(a_ends[over_b] > b_ends, over_b, n + np.arange(len(b_ends)))]
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points - n
        points = further


@dataclass
class AlignedWords:
    """Per word: numbers of tokens, groups and links, its groups as text, and its links' id pairs one after another."""

    counts: np.ndarray  # n_a, n_b, n_groups, n_links; negative where the bytes differ
    groups: list[str]
    pairs: np.ndarray


class Tokenizers:
    """Both tokenizers with the bytes of their entries."""

    def __init__(self, path_a: str, path_b: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, k in entries.items():
            self.bytes_a[k] = bytes(map(letters.__getitem__, entry)) if all(map(letters.__contains__, entry)) else entry.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        self.bytes_b = [
            bytes([int(p[1:-1], 16)]) if self.b.is_byte(k) else p.replace(SPACE_MARK, " ").encode() for k, p in enumerate(pieces)
        ]
        if any(CROSSING.search(p) for k, p in enumerate(pieces) if not self.b.is_byte(k)):
            raise ValueError(f"{path_b} has entries that reach over the end of a word")
        self.size_a, self.size_b = (np.array(list(map(len, held))) for held in (self.bytes_a, self.bytes_b))
        self.lead_a, self.lead_b = len(self._ids_a(f" {LEAD}")), len(self.b.encode(LEAD))
        # Texts of ids with the sign that follows them: inside a group, and at the end of its A or B ids.
        self.signs = [f"{k}{sign}" for held, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for sign in signs for k in range(len(held))]

    def _ids_a(self, text: str) -> list[int]:
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def align(self, words: list[str]) -> AlignedWords:
        """Aligns words that each start with white space."""
        # White space that ends a text must not meet the next word.
        alone = [k for k, w in enumerate(words) if w[-1].isspace()]
        together = np.setdiff1d(np.arange(len(words)), alone)
        calls = [together[at : at + WORDS_PER_CALL] for at in range(0, len(together), WORDS_PER_CALL)]
        counts, groups, pairs = np.zeros((4, len(words)), np.int64), [""] * len(words), [np.empty(0, np.int64)] * len(words)
        for places in [*calls, *([k] for k in alone)]:
            self._align_call([words[k] for k in places], places, counts, groups, pairs)
        return AlignedWords(counts, groups, np.concatenate(pairs) if pairs else np.empty(0, np.int64))

    def _align_call(self, words, places, counts, groups, pairs) -> None:
        text = "".join(words)
        a = np.array(self._ids_a(f" {LEAD}{text}")[self.lead_a :])
        b = np.array(self.b.encode(f"{LEAD}{text}")[self.lead_b :])
        data = text.encode()
        if any(b"".join(map(held.__getitem__, ids.tolist())) != data for held, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            if len(words) == 1:
                counts[:, places[0]] = -1
            else:
                for word, place in zip(words, places, strict=True):
                    self._align_call([word], [place], counts, groups, pairs)
            return
        a_ends, b_ends = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        terminal = last_of_group(a_ends, b_ends)
        last, group = np.unique(terminal, return_inverse=True)
        of_a, of_b = group[: len(a)], group[len(a) :]
        n_a, n_b = np.bincount(of_a), np.bincount(of_b)

        # Every A token of a group meets every B token of it.
        times = n_b[of_a]
        first_b = np.r_[0, n_b.cumsum()[:-1]]
        step = np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        links = np.repeat(a, times) * len(self.bytes_b) + b[np.repeat(first_b[of_a], times) + step]

        # In order: each group's A ids, then its B ids, each with its sign.
        ends_a, ends_b = np.append(of_a[1:] != of_a[:-1], True), np.append(of_b[1:] != of_b[:-1], True)
        sign = np.r_[a + ends_a * len(self.bytes_a), b + 2 * len(self.bytes_a) + ends_b * len(self.bytes_b)]
        signs = list(map(self.signs.__getitem__, sign[np.argsort(np.r_[2 * of_a, 2 * of_b + 1], kind="stable")].tolist()))

        word_ends = np.cumsum([len(w.encode()) for w in words]) if len(text) != len(data) else np.cumsum(list(map(len, words)))
        group_at = np.r_[0, np.searchsorted(b_ends[last], word_ends, side="right")]
        sums = [np.r_[0, x.cumsum()][group_at] for x in (n_a, n_b, np.ones_like(n_a), n_a * n_b)]
        counts[:, places] = np.diff(sums, axis=1)
        sign_at, link_at = (sums[0] + sums[1]).tolist(), sums[3].tolist()
        for k, place in enumerate(places):
            groups[place] = "".join(signs[sign_at[k] : sign_at[k + 1]])
            pairs[place] = links[link_at[k] : link_at[k + 1]]


@cache
def _tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


def align_texts(texts: list[str | None], both: Tokenizers) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per text the four counts and the digest of its groups; and (ends, pair, times): the distinct links of each text."""
    number: dict[str, int] = {}
    uses, ends = [], []
    for text in texts:
        if text:
            uses += [number.setdefault(w, len(number)) for w in WORD.findall(f" {text}")]
        ends.append(len(uses))
    words = both.align(list(number))
    uses, ends = np.array(uses, np.int64), np.array(ends)
    text_of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    bad = np.zeros(len(texts), bool)
    bad[text_of[words.counts[0, uses] < 0]] = True
    kept = ~bad[text_of]
    counts = np.stack([np.bincount(text_of[kept], row[uses[kept]], len(texts)).astype(np.int64) for row in words.counts])

    digests = []
    for start, end, n in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist(), counts[0].tolist(), strict=True):
        groups = "".join(map(words.groups.__getitem__, uses[start:end].tolist())) if n else ""
        digests.append(sha256(groups[:-1].encode()).hexdigest() if n else "")

    n_links = np.maximum(words.counts[3], 0)
    first, uses, text_of = n_links.cumsum() - n_links, uses[kept], text_of[kept]
    times = n_links[uses]
    at = np.arange(times.sum()) - np.repeat(times.cumsum() - times - first[uses], times)
    width = len(both.bytes_a) * len(both.bytes_b)
    key, times = np.unique(np.repeat(text_of, times) * width + words.pairs[at], return_counts=True)
    return counts, digests, (np.searchsorted(key, np.arange(1, len(texts) + 1) * width), key % width, times)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align_batches(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    both = _tokenizers(path_a, path_b)
    for batch in batches:
        sizes = np.cumsum([len(t) if (t := x.as_py()) else 0 for x in batch.column("text")])
        cuts = np.searchsorted(sizes, np.arange(CHARS_PER_BATCH, sizes[-1] if len(sizes) else 0, CHARS_PER_BATCH), side="right")
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if end > start:
                part = batch.slice(start, end - start)
                counts, digests, (ends, pairs, times) = align_texts(part.column("text").to_pylist(), both)
                offsets = pa.array(np.r_[0, ends], pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, t)) for v, t in ((pairs, pa.int64()), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, counts), pa.array(digests), *lists], ["doc_id", *_COUNTS, "groups_sha256", "pairs", "times"])


def pair_counts(links: DataFrame, size_b: int) -> DataFrame:
    """For every linked id pair: documents that hold it, and whether that is the most of any pair with its A id."""
    counts = stored(links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a = F.expr(f"pair DIV {size_b}").alias("id_a")
    most = counts.groupBy(a).agg(F.max("documents").alias("most"))
    return counts.select("*", a).join(most, "id_a").selectExpr("id_a", f"pair % {size_b} AS id_b", "pair", "documents", "documents = most AS best")


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> tuple[DataFrame, DataFrame]:
    """Aligns a byte-level and a piece tokenizer on every text: one row per document, and the table of linked id pairs.

    The paths must lead every executor to the tokenizer files. Documents: doc_id, n_a, n_b, n_groups, n_links,
    n_best (links whose pair is the most common one of its A id), count_sum (sum over links of the documents
    that hold their pair) and groups_sha256. Pairs: id_a, id_b, pair, documents, best. Texts that are null or
    empty, or that a tokenizer does not give back byte for byte, have no tokens: zeros and an empty digest.
    Every input row gives one row and counts as a document, rows with a null or repeated doc_id too.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups_sha256 string, pairs array<bigint>, times array<int>"
    links = documents.select("doc_id", "text").mapInArrow(lambda batches: _align_batches(batches, path_a, path_b), schema)
    links = stored(links.select("*", F.monotonically_increasing_id().alias("row_id")), "token-links")
    pairs = stored(pair_counts(links, _tokenizers(path_a, path_b).b.vocab_size()), "token-pairs")
    known = pairs.select("pair", "documents", "best")
    if pairs.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    found = links.select("row_id", F.expr("inline(arrays_zip(pairs, times))")).withColumnRenamed("pairs", "pair").join(known, "pair")
    sums = found.groupBy("row_id").agg(F.sum(F.expr("IF(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * documents")).alias("count_sum"))
    rows = links.select("row_id", "doc_id", *_COUNTS, "groups_sha256").join(sums, "row_id", "left").fillna(0, ["n_best", "count_sum"])
    return rows.select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"), pairs


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the two default tokenizers align on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = corpus_table(spark, tables_dir, "documents")
    return align_tokenizers(documents, os.path.join(folder, VOCABULARY_A), os.path.join(folder, VOCABULARY_B))[0]
