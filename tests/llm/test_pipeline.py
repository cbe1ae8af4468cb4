"""The corpus pipeline and its stages on a small made-up corpus."""

import random

import pytest

import corpus_pipeline
from couponspark.llm import decontamination, near_duplicates, toxicity


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up words stand in for insults, so that the test needs none."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, _text(k) + (" grobnik zorp plevar" if k % 5 == 0 else "")) for k in range(300)]
    words, passage = _text(7).split(), f"{_text(901, 30)}\n{_text(902, 30)}"
    words[30] = "changed"
    rows += [
        (1000, _text(8)), (1001, " ".join(words)), (1002, f"{_text(903)}\n{passage}\n{_text(904)}"), (1003, f"{_text(905)}\n{passage}\n{_text(906)}"),
        (1004, f"{_text(907)} {_text(908, 20)} {_text(909)}"), (1005, None), (1006, ""),
    ]
    spark.createDataFrame([(*r, "en") for r in rows], "doc_id bigint, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k % 5 == 0)) for k in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", _text(908, 20))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    toxic, copies, leaked = set(range(0, 300, 5)), {1000, 1001}, {1004}
    held = {r.doc_id: r.text for r in docs.collect()}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], (toxic, set(), copies, leaked), strict=True):
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns
        rows = {r.doc_id: r.text for r in kept.collect()}
        if name == "near dedup":  # the empty texts are linked with nothing
            assert {1005, 1006} <= rows.keys()
        assert held.keys() - rows.keys() == gone, name
        changed = {k for k in rows if rows[k] != held[k]}
        assert changed == ({1003} if name == "line dedup" else set()), name
        docs, held = spark.createDataFrame(kept.collect(), kept.schema), rows
    assert {r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()} == held.keys()


def test_stages_judge_rows_and_not_ids(spark, corpus):
    """A null id, an id used twice for different texts, and equal rows."""
    insult, leak, copy = f"{_text(2050)} grobnik zorp plevar", f"{_text(2051)} {_text(908, 20)}", _text(2052)
    rows = [(None, insult), (1, insult), (1, _text(2053)), (None, leak), (2, leak), (2, _text(2054)), (3, copy), (3, copy), (None, copy), (4, copy)]
    docs = spark.createDataFrame([(*r, "n", "h") for r in rows], "doc_id bigint, text string, node string, text_hash string")
    # The other documents only teach the toxicity stage.
    docs = docs.unionByName(spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id BETWEEN 10 AND 299").selectExpr("doc_id", "text", "'n' AS node", "'h' AS text_hash"))
    tested = {text for _, text in rows}
    left = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, corpus).collect() if r.text in tested), key=str)
    without = lambda text: sorted((r for r in rows if r[1] != text), key=str)
    assert left(toxicity.drop_toxic) == without(insult)
    assert left(decontamination.drop_contaminated) == without(leak)
    assert left(near_duplicates.keep_one_per_group) == sorted([(1, insult), (1, rows[2][1]), (2, leak), (2, rows[5][1]), (3, copy)], key=str)
