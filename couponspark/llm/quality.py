"""Text quality without labels.

Several simple rules each call a document good or bad, or say nothing.
Expectation-maximisation over how often they agree estimates how reliable
each of them is, and so how likely every document is good. With these likelihoods as
labels, a linear scorer over hashed word shapes is trained, which then also
judges documents on which the rules are silent or at odds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponspark.llm.storage import corpus_table, slices, stored

# Each rule: a share of the text, up to which it speaks for the document, and from which it speaks against it.
# Every kind of fault is seen by two rules or more: one that nobody confirms would be outvoted.
RULES = {
    "symbols": ("n_symbols / n_chars", 0.01, 0.05),
    "marked words": ("n_marked / n_words", 0.05, 0.2),
    "capitals": ("n_capitals / n_chars", 0.08, 0.3),
    "shouted words": ("n_shouted / n_words", 0.1, 0.3),
    "echoes": ("n_echoes / n_words", 0.02, 0.2),
    "echoes after one word": ("n_second_echoes / n_words", 0.05, 0.2),
    "echoes after two words": ("n_third_echoes / n_words", 0.05, 0.2),
    "unending": ("1 - least(1, 40 * n_ends / n_words)", 0.3, 0.8),
}
# Documents of fewer words are judged by no rule.
LEAST_WORDS = 5
EM_STEPS = 100
# What is believed before any document is seen, as approvals among so many documents: few enough for the data to decide.
GOOD_APPROVED, BAD_APPROVED = (9.9, 10.0), (1.0, 2.0)
# Buckets of word shapes; the last one is for words that repeat the one before.
FEATURES = 256
MEASURES = [
    "n_words", "n_chars", "n_echoes", "n_second_echoes", "n_third_echoes", "n_symbols", "n_capitals", "n_ends", "n_marked", "n_shouted",
]
SMALL, CAPITALS, DIGITS = re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[A-Z]+"), re.compile(r"\d+")
SYMBOLS = frozenset("#$%&*|<>{}\\^~=+_@!")
CACHED_WORDS = 200_000
TRAINING_ROWS = 20_000
KEPT_FROM = 0.5


def shape_of(word: str) -> str:
    """The kinds of characters in a word: runs of small letters, capitals and digits as one each, others as they are."""
    return DIGITS.sub("0", SMALL.sub("a", CAPITALS.sub("A", word)))


class WordKinds(dict):
    """For every word met so far: bucket of its shape, symbols, capitals, whether it ends a sentence, holds symbols, is all capitals."""

    def __missing__(self, word: str) -> tuple[int, int, int, bool, bool, bool]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        bucket = crc32(shape_of(word).encode("utf-8", "replace")) % (FEATURES - 1)
        symbols, capitals = sum(c in SYMBOLS for c in word), sum(map(str.isupper, word))
        kind = bucket, symbols, capitals, word[-1] in ".!?" and word[-2:] != "!!", symbols > 0, capitals > 1 and word.isupper()
        self[word] = kind
        return kind


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    kinds = WordKinds()
    for docs in slices(batches):
        rows = []
        for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
            words = (text or "").split()
            echoes = [sum(map(eq, words, words[n:])) for n in (1, 2, 3)]
            found = np.array([kinds[w] for w in words], np.int64).reshape(-1, 6)
            shapes = np.bincount(found[:, 0], minlength=FEATURES).astype(np.float32)
            shapes[-1] = echoes[0]
            rows.append((doc_id, len(words), max(1, len(text or "")), *echoes, *found[:, 1:].sum(axis=0).tolist(), shapes / max(1, len(words))))
        yield pd.DataFrame(rows, columns=["doc_id", *MEASURES, "shapes"])


def estimate_accuracies(patterns: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """The likelihood that a document is good for every pattern of votes (1 good, -1 bad, 0 silent), by EM.

    `patterns` says how many documents have each pattern. Starts by believing every objection; a rule whose
    objections the others do not bear out then loses its weight.
    """
    good = {p: 0.1 if min(p) < 0 else 0.9 if max(p) > 0 else 0.5 for p in patterns}
    for _ in range(EM_STEPS if patterns else 0):
        total = sum(patterns.values())
        share = min(1 - 1e-6, max(1e-6, sum(n * good[p] for p, n in patterns.items()) / total))
        rates = []  # per rule: how often it votes good on good, and on bad documents
        for k in range(len(next(iter(patterns)))):
            tally = [*GOOD_APPROVED, *BAD_APPROVED]
            for p, n in patterns.items():
                if p[k]:
                    tally[0] += n * good[p] * (p[k] > 0)
                    tally[1] += n * good[p]
                    tally[2] += n * (1 - good[p]) * (p[k] > 0)
                    tally[3] += n * (1 - good[p])
            rates.append((tally[0] / tally[1], tally[2] / tally[3]))
        for p in patterns:
            odds = log(share / (1 - share))
            for vote, (on_good, on_bad) in zip(p, rates, strict=True):
                if vote:
                    odds += log(on_good / on_bad) if vote > 0 else log((1 - on_good) / (1 - on_bad))
            good[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return good


def score_quality(documents: DataFrame) -> DataFrame:
    """Text quality of every document: doc_id, votes, posterior (from the rules alone), score (0 to 1), kept.

    Takes doc_id and text; other columns are ignored. Very short texts get no votes and are
    judged by the scorer alone; null texts and those without words have the score 0 and are not kept. The scorer is trained on about `TRAINING_ROWS` documents, picked by a hash;
    votes and their reliability are counted over all. Every input row gives one row.
    """
    votes = [
        f"CAST(CASE WHEN n_words < {LEAST_WORDS} THEN 0 WHEN {share} <= {low} THEN 1 WHEN {share} >= {high} THEN -1 ELSE 0 END AS INT)"
        for share, low, high in RULES.values()
    ]
    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, {', '.join(f'{m} bigint' for m in MEASURES)}, shapes array<float>"
    measured = documents.select("doc_id", "text").mapInPandas(_measure_batches, schema)
    measured = stored(measured.select("doc_id", F.expr(f"array({', '.join(votes)})").alias("votes"), "shapes", F.expr("n_words > 0").alias("has_words")), "votes")
    patterns = {tuple(r[0]): float(r[1]) for r in measured.groupBy("votes").count().collect()}  # at most 3 for each rule, multiplied
    spark = documents.sparkSession
    posterior = spark.createDataFrame([(list(p), g) for p, g in estimate_accuracies(patterns).items()], "votes array<int>, posterior double")
    labelled = measured.join(F.broadcast(posterior), "votes")
    rows = labelled.withColumn("features", array_to_vector("shapes"))

    share = min(1.0, TRAINING_ROWS / max(1.0, sum(patterns.values())))
    sample = rows.where(F.pmod(F.xxhash64("doc_id", "shapes"), F.lit(1_000_000)) < int(share * 1_000_000)).where("exists(votes, v -> v != 0)")
    # Each document is an example of both kinds, weighted by how likely it is of that kind.
    good = sample.select("features", F.lit(1.0).alias("label"), F.col("posterior").alias("weight"))
    bad = sample.select("features", F.lit(0.0).alias("label"), (1 - F.col("posterior")).alias("weight"))
    both = stored(good.union(bad).where("weight > 0.001"), "quality-training")
    if both.select("label").distinct().count() < 2:
        score = F.when(F.col("has_words"), F.col("posterior")).otherwise(0.0)
        return labelled.select("doc_id", "votes", "posterior", score.alias("score"), (score >= KEPT_FROM).alias("kept"))
    model = LogisticRegression(weightCol="weight", regParam=1e-5, maxIter=60).fit(both)
    score = F.when(F.col("has_words"), vector_to_array("probability")[1]).otherwise(0.0)
    return model.transform(rows).select("doc_id", "votes", "posterior", score.alias("score"), (score >= KEPT_FROM).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document of the corpus."""
    return score_quality(corpus_table(spark, tables_dir, "documents"))
