"""Similar vectors against comparing all pairs."""

import numpy as np
import pytest

from couponspark.llm import similar_vectors as sv

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, block string, weight string"


def _groups(rows):
    """(n_links, component) per row by comparing every two rows."""
    usable = [e is not None and y is not None and len(e) > 0 and all(x is not None and np.isfinite(x) for x in e) and any(e) for _, e, y in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, a, x) in enumerate(rows):
        for j in range(i):
            _, b, y = rows[j]
            if usable[i] and usable[j] and x == y and len(a) == len(b):
                a64, b64 = (np.array(v, np.float32).astype(float) for v in (a, b))
                if a64 @ b64 / np.sqrt((a64 @ a64) * (b64 @ b64)) >= sv.COSINE:
                    links[i] += 1
                    links[j] += 1
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
    return {rows[i][0]: (links[i], min(rows[k][0] for k in range(len(rows)) if group[k] == group[i])) for i in range(len(rows))}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    out = []
    for label in range(3):
        centres = rng.normal(size=(12, 16))
        for c in centres:  # chains of small steps, longer than a link reaches
            step, v = rng.normal(size=16) * 0.12, c
            for _ in range(rng.integers(1, 20)):
                out.append((v * rng.uniform(0.1, 9)).tolist() + [label])
                v = v + step
    out += [out[0]] * 40 + [out[5]] * 3
    rng.shuffle(out)
    made = [(k, r[:-1], int(r[-1])) for k, r in enumerate(out)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [float("inf"), 1.0], [3.0, 4.0], [3.0, 4.1], [2.0], [5.0], [-1.0], [1e-30, 1e30]]
    made += [(1000 + k, e, 1) for k, e in enumerate(odd)]
    return [*made, (2000, made[0][1], None), (2001, made[0][1], None)]


def test_links_equal_all_pairs(spark, rows, monkeypatch):
    want = _groups(rows)
    table = spark.createDataFrame([(*r, "n", "b", "w") for r in rows], SCHEMA).repartition(4)
    for block, part in ((1024, 64), (16, 4)):  # one block per label, then many
        monkeypatch.setattr(sv, "BLOCK", block)
        monkeypatch.setattr(sv, "PART", part)
        got = {r.vec_id: (r.n_links, r.component_id) for r in sv.find_similar_vectors(table).collect()}
        assert got == want
    assert max(n for n, _ in want.values()) >= 40


def test_repeated_and_missing_ids(spark):
    v = [1.0, 2.0]
    rows = [(7, v, 1), (7, v, 1), (None, v, 1), (None, [2.0, -1.0], 1), (9, [2.0, 4.0], 1)]
    got = sv.find_similar_vectors(spark.createDataFrame([(*r, "n", "b", "w") for r in rows], SCHEMA)).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=lambda r: str(key(r))) == sorted(
        [(7, 3, 7, True), (7, 3, 7, True), (None, 3, 7, False), (None, 0, None, True), (9, 3, 7, False)], key=lambda r: str(key(r))
    )
    assert sv.find_similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_distant_parts_are_skipped():
    rng = np.random.default_rng(2)
    row = lambda low: type("Row", (), {
        "block": low, "dim": 3, "nodes": np.arange(500).tobytes(), "weights": np.ones(500, int).tobytes(),
        "vectors": np.c_[np.sort(rng.uniform(low, low + 1, 500)), np.ones(500), rng.uniform(0, 0.01, 500)].tobytes(),
    })
    compared = []

    class Units(np.ndarray):
        def __matmul__(self, other):
            compared.append(self.shape[0] * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    a, b = (sv._Block(row(low), {3: np.eye(3)}) for low in (0, 1))
    a.units = a.units.view(Units)
    similar = sv.similar_in_blocks(a, b, sv.COSINE)
    assert (similar == (np.asarray(a.units) @ b.units.T >= sv.COSINE)).all() and similar.any()
    assert sum(compared) < similar.size / 2
