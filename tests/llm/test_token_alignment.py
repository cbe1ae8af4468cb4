"""Tokenizer alignment against a restatement that compares bytes one document at a time."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from couponspark.llm import token_alignment as ta

SCHEMA = "doc_id bigint, text string, pairs string, times int, row_id int, best string"


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.VOCABULARY_A, ta.VOCABULARY_B)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    odd = ["é", "ﬁ", "①", "漢字", "\U0001f642", "\r\n", "\n", "\t", "  ", " ", "\xa0", "\u3000", "\x1c", "\x00", "'s", "...", "{\r", "<s>", "<0x41>", "<|endoftext|>"]
    words = ["the", "unbelievable", "Donaudampfschiff", "x1y2", "running", "tion", "ea"]
    mixed = ["".join(rng.choice(odd if rng.random() < 0.4 else [f" {w}" for w in words] + words) for _ in range(rng.randrange(1, 80))) for _ in range(300)]
    return [None, "", " ", "\n", "a\u2581b word", "same text", "same text", "x" * 3000, "word " * 5000, "end  \n", *mixed]


def _groups(text, both):
    """[(A ids, B ids)] between the bytes where both tokenizers end a token; None without tokens."""
    if not text:
        return None
    a, b = both.a.encode(f" {text}", add_special_tokens=False).ids, both.b.encode(text)
    data = f" {text}".encode()
    if b"".join(both.bytes_a[k] for k in a) != data or b"".join(both.bytes_b[k] for k in b) != data:
        return None
    ends_a, ends_b = (np.cumsum([len(held[k]) for k in ids]).tolist() for held, ids in ((both.bytes_a, a), (both.bytes_b, b)))
    common, out = sorted(set(ends_a) & set(ends_b)), []
    for start, end in zip([0, *common], common, strict=False):
        out.append(tuple([k for k, e in zip(ids, ends, strict=True) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))))
    return out


def test_alignment_equals_brute_force(spark, paths, texts):
    both = ta.Tokenizers(*paths)
    want = [_groups(t, both) for t in texts]
    held = Counter(pair for groups in want for pair in {(x, y) for a, b in groups or [] for x in a for y in b})
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    docs = spark.createDataFrame([(k, t, "p", 1, 2, "b") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    rows, pairs = ta.align_tokenizers(docs, *paths)
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    for k, groups in enumerate(want):
        links = [(x, y) for a, b in groups or [] for x in a for y in b]
        digest = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups or [])
        assert got[k] == (
            sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), len(links),
            sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
            hashlib.sha256(digest.encode()).hexdigest() if groups else "",
        ), repr(texts[k])
    assert {(r.id_a, r.id_b): (r.documents, r.best) for r in pairs.collect()} == {p: (n, n == most[p[0]]) for p, n in held.items()}
    assert got[4][:4] == (0, 0, 0, 0)


def test_large_pair_tables_are_shuffled(spark, paths, texts, monkeypatch):
    docs = spark.createDataFrame([(k, t, "p", 1, 2, "b") for k, t in enumerate(texts[:60])], SCHEMA)
    expected = sorted(map(tuple, ta.align_tokenizers(docs, *paths)[0].collect()))
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, ta.align_tokenizers(docs, *paths)[0].collect())) == expected


def test_odd_rows(spark, paths):
    rows = [(None, "one two", "p", 1, 2, "b"), (3, "one two", "p", 1, 2, "b"), (3, "one two", "p", 1, 2, "b")]
    got = ta.align_tokenizers(spark.createDataFrame(rows, SCHEMA), *paths)[0].collect()
    assert len(got) == 3 and {r.count_sum for r in got} == {3 * got[0].n_links}
    assert ta.align_tokenizers(spark.createDataFrame([], SCHEMA), *paths)[0].isEmpty()


def test_pointers_reach_the_end_of_long_groups():
    # Tokens that overlap in a chain: no common end before the last byte.
    a, b = np.r_[np.arange(2, 2000, 2), 2001], np.r_[np.arange(1, 2000, 2), 2001]
    assert set(ta.last_of_group(a, b).tolist()) == {len(b) - 1}
