"""Document operators against plain restatements, on small made-up corpora with odd rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from couponspark.llm import decontamination, line_chunks, near_duplicates, packing, quality, repeated_passages, sharding, toxicity
from couponspark.llm.components import connected_components
from couponspark.llm.letters import LOWER as SMALL
from couponspark.llm.letters import UPPER
from couponspark.llm.word_hashes import mix

LOWER = str.maketrans(UPPER, SMALL)
# Columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, node string, words string, hits int, text_hash string, n_removed string, place int, votes string"


def _words(seed, n, pool=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, passage = _words(1, 120), " ".join(_words(2, 60))
    near = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 60, 110)]
    return [
        None, "", "  \n ", "One", "Éa éa ÉA short text", " ".join(base), " ".join(base), *near, f"before {passage} after it",
        f"{' '.join(_words(3, 50))} {passage}", " ".join(_words(4, 4000)), "echo " * 300, " ".join(_words(5, 9)), "tie\ntie\ntie",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "n", "w", 1, "h", "r", 2, "v") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_ids(spark):
    """A null id, and a row that is there twice."""
    text = " ".join(_words(6, 50))
    rows = [(None, text), (3, text), (3, text), (4, "other words")]
    return spark.createDataFrame([(*r, "n", "w", 1, "h", "r", 2, "v") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_decontamination(spark, docs, texts, odd_ids, none):
    words = lambda t: re.findall(decontamination.WORD_PATTERN, (t or "").translate(LOWER))
    bench = [(1, " ".join(_words(2, 60)[5:30])), (2, "ONE"), (3, "éa short"), (4, None), (5, "..."), (None, " ".join(_words(5, 9))), (1, "tie tie"), (7, "nowhere to be found")]
    benchmark = spark.createDataFrame([(*b, "x") for b in bench], "item_id bigint, text string, words string")
    windows = defaultdict(set)
    for item, text in bench:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].update([str(item)] if item is not None else [])
    got = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for k, text in enumerate(texts):
        w, hit, items = words(text), set(), set()
        for window, found in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (got[k].n_words, got[k].n_hit, got[k].n_items, got[k].items_sha256, got[k].contaminated) == (len(w), len(hit), len(items), digest, bool(hit))
    assert decontamination.find_contamination(odd_ids, benchmark).count() == 3
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination.find_contamination(docs, benchmark.limit(0)).collect())


def _shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates(docs, texts, odd_ids, none):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(sets))}
    assert sorted(str(r.component_id) for r in near_duplicates.find_near_duplicates(odd_ids).collect()) == ["3", "3", "3", "4"]
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_links_between_members_that_the_hub_does_not_reach():
    """A chain of texts in one group: every link is found, and none where texts are further apart."""
    sets = [mix(np.arange(k * 12 + 1, k * 12 + 101, dtype=np.uint64)) for k in range(6)]
    keys = np.stack([near_duplicates.registers(np.sort(s)) for s in sets])
    x, y = near_duplicates._group_pairs(np.arange(6), np.zeros(6, int), keys)
    found = {tuple(sorted(p)) for p in zip(x.tolist(), y.tolist(), strict=True)}
    assert {(k, k + 1) for k in range(5)} <= found and (0, 5) not in found


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 8), (8, 7), (7, 9), (5, 5)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 7: 7, 8: 7, 9: 7}


def test_repeated_passages(docs, texts, odd_ids, none):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[k].n_words, got[k].n_removed, got[k].kept_sha256) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert sorted(r.n_removed for r in repeated_passages.remove_repeats(odd_ids).collect()) == [0, 50, 50, 50]
    assert repeated_passages.remove_repeats(none).count() == 0


def test_line_chunks(spark, odd_ids, none):
    passage = "\n".join(" ".join(_words(s, 12)) for s in range(20, 60))
    rows = [(1, f"start\n{passage}\nend"), (2, f"other\nlines\nhere\n{passage}"), (3, None), (4, ""), (5, "short\nlines"), (6, "short\nlines")]
    docs = spark.createDataFrame([(*r, "n", "w", 1, "h", "r", 2, "v") for r in rows], SCHEMA)
    got = {r[0]: r.text for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert all(got[k] == t for k, t in rows if k != 2)
    assert got[2].startswith("other\nlines\nhere") and len(got[2]) < len(passage) / 2
    assert all("\n".join(line_chunks.line_chunks(t)) == t for _, t in rows if t is not None)
    assert line_chunks.remove_repeated_chunks(odd_ids).count() == 4
    assert line_chunks.remove_repeated_chunks(none).count() == 0


def test_short_passages_between_different_lines(spark):
    line = lambda seed: " ".join(_words(seed, 9))
    rows, expected = [], {}
    for n in (2, 3, 5):
        passage = [line(1000 * n + k) for k in range(n)]
        for copy in range(3):
            own = [line(100 * n + 10 * copy + k) for k in range(4)]
            rows.append((10 * n + copy, "\n".join([*own[:2], *passage, *own[2:]])))
            expected[10 * n + copy] = ("\n".join(own), n) if copy else (rows[-1][1], 0)
    refrain = line(7)
    rows.append((90, "\n".join([refrain] * 5)))
    expected[90] = (f"{refrain}\n{refrain}", 3)
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == expected


def _without_repeated_lines(texts):
    """The same result by comparing every two neighbouring lines of all texts with each other."""
    pairs = {}
    lines = [line_chunks.line_chunks(t) for t in texts]
    strip = [[x.strip() for x in held] for held in lines]
    order = sorted(range(len(texts)))
    for d in order:
        for i in range(len(lines[d]) - 1):
            pairs.setdefault((strip[d][i], strip[d][i + 1]), (d, i))
    out = []
    for d in order:
        gone = set()
        for i in range(len(lines[d]) - 1):
            first = pairs[strip[d][i], strip[d][i + 1]]
            if first != (d, i):
                gone |= {i + 1} if first == (d, i - 1) else {i, i + 1}
        out.append(line_chunks.without_lines(texts[d], gone))
    return out


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(11)
    pool = [" ".join(_words(500 + k, rng.randrange(1, 9))) for k in range(60)]
    passages = [[rng.choice(pool) for _ in range(n)] for n in (2, 3, 6, 15, 40, 90)]
    texts = []
    for k in range(120):
        own = [" ".join(_words(9000 + 50 * k + i, 6)) for i in range(rng.randrange(12))]
        at = rng.randrange(len(own) + 1)
        texts.append("\n".join([*own[:at], *rng.choice(passages), *rng.choice(([], ["", "  "], own[at:]))]))
    got = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5))
    assert [(r.text, r.n_removed) for r in got.orderBy("doc_id").collect()] == _without_repeated_lines(texts)
    chunks = [line_chunks.chunk_hashes(t.split("\n")) for t in texts]
    assert sum((n > 2).any() for _, n, _ in chunks) > 60  # longer chunks take part


def test_line_stage_keeps_the_given_columns(spark, odd_ids):
    got = line_chunks.drop_repeated_lines(spark, odd_ids, "")
    assert got.columns == odd_ids.columns and {r.n_removed for r in got.collect()} == {"r"}


def test_copied_documents_leave_no_remainder(spark):
    lines = [" ".join(_words(300 + k, 3 + k)) for k in range(9)]
    texts = ["\n".join(lines), "\n\n".join(lines[:4]) + "\n", "\n".join([*lines[:6], "Yes."]), "One line alone " * 9]
    rows = [(10 * copy + k, t, len(t)) for copy in range(3) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    got = {r.doc_id: (r.text, r.n_chars) for r in line_chunks.drop_repeated_lines(spark, docs, "").collect()}
    # The third text shares its first lines with the first one, and a text of one line is no group of lines.
    assert got == {0: (texts[0], len(texts[0])), 2: ("Yes.", 4)} | {k: (texts[3], len(texts[3])) for k in (3, 13, 23)}


def test_packing_round_trip(docs, texts, odd_ids, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        places[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert len(pieces[k]) == len(cuts)
        for n, cut in enumerate(cuts):
            r = pieces[k][n]
            assert (r.start, r.length, r.ids_crc32) == (2048 * n, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(odd_ids, path).count() == 4
    assert packing.pack_documents(none, path).count() == 0


def test_packing_plan_is_near_the_bound():
    rng = random.Random(3)
    histogram = Counter(min(2048, int(rng.lognormvariate(6.3, 1))) + 1 if rng.random() < 0.9 else 2048 for _ in range(20_000))
    histogram = Counter({min(k, 2048): 0 for k in histogram}) + Counter({min(k, 2048): n for k, n in histogram.items()})
    plan, held = packing.plan_packing(dict(histogram)), Counter()
    for repeats, used in plan:
        assert sum(a * m for a, m in used.items()) <= 2048
        held.update({a: m * repeats for a, m in used.items()})
    assert held == histogram
    assert sum(n for n, _ in plan) <= 1.01 * sum(a * n for a, n in histogram.items()) / 2048 + 1


def test_word_ids_equal_whole_texts():
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    for text in ("a. B, c.", "x\x1cy. z.", "İ. Σ. AΣ,", "1. a1. |x| |", "<|endoftext|> it's", "é́.  b"):
        assert ids.of_text(text) == np.array(ids.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_word_ids_after_every_letter():
    """A full stop or comma after any letter of Unicode, and random text of mixed letters, marks and signs."""
    ids = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    letters = [chr(c) for c in range(0x110000) if chr(c).isalpha()]
    common = [c for c in letters if not "\u3400" < c < "\ud7a4" and c < "\U00017000"]
    rng, odd = random.Random(12), ".,'|\u0301\u093c\u0307 12-"
    texts = [f"a{c}{stop} {c}{stop}" for c in letters for stop in ".,"]
    texts += ["".join(rng.choice(common if rng.random() < 0.6 else odd) for _ in range(60)) for _ in range(3000)]
    whole = ids.tokenizer.encode_batch(texts, add_special_tokens=False)
    wrong = [t for t, w in zip(texts, whole, strict=True) if ids.of_text(t) != np.array(w.ids, "<u4").tobytes()]
    assert not wrong, (len(wrong), wrong[:20])


def test_shards(spark, docs, texts, odd_ids, none):
    for table, n in ((docs, len(texts)), (odd_ids, 4)):
        rows = sharding.assign_shards(table, 3).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(rows) == n and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(none).count() == 0
    # A new shard takes keys over; none moves between the old shards' first choices.
    old, new = sharding.clockwise_shards(8), sharding.clockwise_shards(9)
    assert all(b[0] in (a[0], 8) for a, b in zip(old, new, strict=True))


def _made_up_labels(spark):
    """Made-up words stand in for insults, so that the test needs none."""
    rng, rows = random.Random(8), []
    for k in range(600):
        text = _words(100 + k, rng.randrange(20, 60), 3000)
        if bad := k % 5 == 0:
            for w in ("grobnik", "zorp", "plevar"):
                text.insert(rng.randrange(len(text)), w)
        rows.append((k, " ".join(text), int(bad)))
    return spark.createDataFrame([(*r[:2], "n", "w", 1, "h", "r", 2, "v") for r in rows], SCHEMA), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")


def test_toxicity_on_held_out_rows(spark, odd_ids, none):
    docs, labels = _made_up_labels(spark)
    truth = {r.doc_id: r.toxic for r in labels.collect()}
    got = toxicity.score_toxicity(docs, labels, "doc_id % 3 != 1").collect()
    held = [r for r in got if r.doc_id % 3 == 1]
    assert len(got) == 600 and sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)
    assert {r.score for r in toxicity.score_toxicity(odd_ids, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(none, labels).count() == 0


def test_quality_finds_faults_without_labels(spark, odd_ids, none):
    rng, rows = random.Random(9), []
    for k in range(400):
        words = _words(k, 60, 3000)
        sentences = ". ".join(" ".join(words[i : i + 8]).capitalize() for i in range(0, 60, 8)) + "."
        faults = (" ".join(w + rng.choice(("$$$", "###")) for w in words), " ".join(w for w in words[:4] for _ in range(20)))
        rows.append((k, faults[k // 10 % 2] if k % 10 == 0 else sentences))
    rows += [(400, None), (401, ""), (402, " \n ")]
    docs = spark.createDataFrame([(*r, "n", "w", 1, "h", "r", 2, "v") for r in rows], SCHEMA)
    got = {r.doc_id: r.kept for r in quality.score_quality(docs).collect()}
    assert got == {k: k % 10 != 0 and k < 400 for k in range(403)}
    assert quality.score_quality(odd_ids).count() == 4
    assert quality.score_quality(none).count() == 0


def test_quality_rule_that_is_wrong_on_a_third_of_good_texts(spark):
    votes = {(1, 1, 1, 1): 6000, (-1, 1, 1, 1): 3000, (-1, -1, -1, 1): 300, (-1, -1, 1, -1): 300, (1, 1, -1, -1): 300}
    good = quality.estimate_accuracies(votes)
    assert {v: p > 0.5 for v, p in good.items()} == {v: n >= 3000 for v, n in votes.items()}

    rng, rows = random.Random(10), []
    for k in range(400):
        words = _words(k, 60, 3000)
        if k % 10 == 0:
            text = " ".join(w + rng.choice(("$$$", "###")) for w in words)
        elif k % 3 == 0:  # many capitals, as in lists of names
            text = ". ".join(" ".join(f"{rng.choice('ABCDEFGH')}{rng.choice('aeiou')}" for _ in range(8)) for _ in range(8)) + "."
        else:
            text = ". ".join(" ".join(words[i : i + 8]).capitalize() for i in range(0, 60, 8)) + "."
        rows.append((k, text))
    got = {r.doc_id: r.kept for r in quality.score_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: k % 10 != 0 for k in range(400)}
