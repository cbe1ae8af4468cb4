"""Models depend on the rows alone, not on how they arrive."""

import pytest

from couponspark import session
from couponspark.operators import features as fe
from couponspark.operators import models as md
from couponspark.session import cut_lineage, training_layout
from couponspark.sources import logs


def test_same_forest_for_any_partitioning(spark, sf0001):
    rows = fe.split_receipts(logs.offline_log(spark, sf0001)).where("split = 'train'")
    table = cut_lineage(fe.feature_table(rows, fe.fit_history(rows)))
    aucs = []
    for parts in (1, 8):
        train = cut_lineage(training_layout(table.repartition(parts), *fe.RECEIPT_KEY))
        aucs.append(md.roc_auc(md.fit(md.random_forest(), train), train))
    assert aucs[0] == pytest.approx(aucs[1], abs=1e-12)


def test_large_tables_are_dealt_to_more_tasks(spark):
    rows = spark.range(10)
    assert training_layout(rows, "id").rdd.getNumPartitions() == 32
    assert training_layout(rows, "id", rows=25_000_000).rdd.getNumPartitions() == 100


def test_packed_training_rows_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "TRAINING_TASK_ROWS", 10)
    # Made-up receipts: 600 kinds of two each, which share a row.
    table = spark.range(1200).selectExpr("id % 30 AS a", "id DIV 30 % 20 AS b", "0 AS label")
    packed = md.forest_rows(table, ("a", "b"), plain_rows=600).rows
    assert packed.count() == 600 and packed.rdd.getNumPartitions() == 60
