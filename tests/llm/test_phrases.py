"""Phrases against counting every n-gram of every piece of text in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from couponspark.llm import phrases as ph
from couponspark.llm.letters import LOWER, UPPER

SCHEMA = "doc_id bigint, text string, lang string, words string, f int, n string, block int"


def _best_phrases(rows, most, least):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(str.maketrans(UPPER, LOWER))):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found, longer = [], Counter()
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(a, longer[p[i : i + n]])
        for p, a in candidates.items():
            if 100 * longer[p] < 100 * a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "New", "york", "city", "hall", "émile", "É", "a\x1cb", "x\x00", "naïve", "in", "and", " ", "|"]
    fixed = ["new york city hall", "in the name of the", "of the of the of the", "once upon a time there"]
    out = []
    for k in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.25 else rng.choice(words) for _ in range(rng.randrange(60))]
        text = "".join(p + rng.choice((" ", " ", " ", "\t", "  ", ", ", ".\n", "\r", " ! ")) for p in parts)
        out.append((text, rng.choice(("en", "en", "fr", None, "und"))))
    return [*out, (None, "en"), ("", "fr"), (" . ", "de"), ("alone", "de")]


@pytest.mark.parametrize("shard_entries,block_bytes", [(2_000_000, 4 << 20), (20, 3000)])
def test_phrases_equal_brute_force(spark, rows, monkeypatch, shard_entries, block_bytes):
    monkeypatch.setattr(ph, "SHARD_ENTRIES", shard_entries)
    docs = spark.createDataFrame([(k, t, g, "w", 1, "n", 2) for k, (t, g) in enumerate(rows)], SCHEMA).repartition(4)
    for most, least in ((2000, 5), (7, 3)):
        got = sorted(map(tuple, ph.find_phrases(docs, most, least).collect()))
        assert got == _best_phrases(rows, most, least)
    assert {r[0] for r in got} == {"en", "fr", "und"}


def test_no_texts(spark):
    assert ph.find_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert ph.find_phrases(spark.createDataFrame([(1, None, None, "w", 1, "n", 2)], SCHEMA)).isEmpty()


def test_filters_lose_nothing():
    rng = np.random.default_rng(4)
    for n in range(2, 6):
        ids = rng.integers(1, 1 << 32, 3000, dtype=np.uint32) if n % 2 else rng.integers(1, 4, 3000, dtype=np.uint32)
        want = Counter(tuple(ids[i : i + n].tolist()) for i in range(len(ids) - n + 1))
        columns, counts = ph.counted(ph.permuted(ph.packed(ids, n), "en"))
        got = Counter()
        for row in ph._split(columns, counts, "en", 6):
            held = type("Row", (), dict(zip(("lang", "shard", "entries", "runs", "remainders", "rest", "counts"), row, strict=True)))
            back, times = ph.filter_entries(held, n, 6)
            got.update({tuple(w): int(c) for w, c in zip(ph.restored(back, "en", n).tolist(), times, strict=True)})
        assert got == want


def test_ngrams_that_share_their_first_integer():
    columns = [np.array([7, 7, 7, 3], np.uint64), np.array([2, 1, 2, 5], np.uint64)]
    distinct, counts = ph.counted(columns, np.array([1, 10, 100, 5]))
    assert [c.tolist() for c in distinct] == [[3, 7, 7], [5, 1, 2]] and counts.tolist() == [5, 10, 101]
