"""Model jobs: no exact oracle, so check ranges, laws, repeatability and separable data."""

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from couponspark.operators import features as fe
from couponspark.operators import models as md
from couponspark.plans import modeling as M
from couponspark.session import TRAINING_PARTITIONS
from couponspark.sources import logs


def test_forest_auc_row(spark, odd):
    row = M.forest_validation_auc(spark, odd).first()
    prep = M.prepared(spark, odd)
    assert row.model == "random_forest"
    assert row.validation_rows == prep.validation.count()
    assert 0.5 < row.auc <= 1.0


def test_refit_with_same_seed_gives_same_auc(spark, odd):
    prep = M.prepared(spark, odd)
    first = md.roc_auc(md.fit(md.random_forest(num_trees=20), prep.train), prep.validation)
    second = md.roc_auc(md.fit(md.random_forest(num_trees=20), prep.train), prep.validation)
    assert first == second


def test_scores_cover_every_receipt_and_agree_on_equal_features(spark, odd):
    scored = M.score_receipts(spark, odd)
    assert scored.count() == logs.read_table(spark, odd, "scoring_receipts").count()
    assert scored.filter("probability < 0 OR probability > 1 OR probability IS NULL").count() == 0
    features = M.scoring_feature_table(spark, odd)
    model = M.fitted(spark, odd, "random_forest")
    per_feature_set = (
        md.predict(model, features)
        .groupBy(*fe.FEATURES)
        .agg(F.countDistinct("probability").alias("values"))
    )
    assert per_feature_set.filter("values > 1").count() == 0


def test_validation_report_law(spark, odd):
    prep = M.prepared(spark, odd)
    scored = md.predict(M.fitted(spark, odd, "random_forest"), prep.validation)
    assert scored.filter("(probability > 0.5 AND prediction != 1) OR (probability < 0.5 AND prediction != 0)").count() == 0
    report = M.validation_report(spark, odd)
    assert report.count() == prep.validation.count()


def test_compare_models_marks_one_best(spark, odd):
    rows = M.compare_models(spark, odd).collect()
    assert [r.model for r in rows] == ["random_forest", "logistic_regression", "decision_tree"]
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: r.auc)
    assert best.best
    assert len({r.validation_rows for r in rows}) == 1


def test_importances_sum_to_one(spark, odd):
    rows = M.forest_feature_importances(spark, odd).collect()
    assert [r.feature for r in rows] == list(fe.FEATURES)
    assert all(r.importance >= 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)


def test_separable_data_is_learned(spark):
    rows = [(float(i % 2), float(i % 7), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    model = md.fit(md.logistic_regression(), df, features=("a", "b"))
    assert md.roc_auc_of(model.transform(df)) == pytest.approx(1.0)


def test_calibration_bins_match_brute_force(spark):
    import math

    # Made-up scores, including both ends of the range and bin edges.
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.1, 1), (0.3, 1), (0.35, 0), (0.5, 1), (0.5, 1),
            (0.999, 1), (1.0, 1), (1.0, 0), (0.7, 0)]
    scored = spark.createDataFrame(rows, "probability double, label int")
    want = {}
    for p, y in rows:
        b = min(math.floor(p * 10), 9)
        want.setdefault(b, []).append((p, y))
    got = {r.bin: r for r in md.calibration_bins(scored).collect()}
    assert set(got) == set(want)
    for b, members in want.items():
        r = got[b]
        assert (r.lower, r.upper, r.receipts) == (b / 10, (b + 1) / 10, len(members))
        assert r.mean_probability == pytest.approx(sum(p for p, _ in members) / len(members))
        assert r.observed_rate == pytest.approx(sum(y for _, y in members) / len(members))


def test_model_calibration_covers_every_validation_receipt(spark, odd):
    bins = M.model_calibration(spark, odd).collect()
    report = M.validation_report(spark, odd)
    assert sum(r.receipts for r in bins) == report.count()
    positives = report.filter("label = 1").count()
    assert sum(r.observed_rate * r.receipts for r in bins) == pytest.approx(positives)
    assert all(r.lower <= r.mean_probability <= r.upper for r in bins)


def test_class_weights_change_what_is_predicted(spark):
    # Made-up rows: a third of those with a = 1 are positive, hardly any others; only 1 in 11 rows is.
    rows = [(float(i % 4 == 0), 0.0, int(i % 12 == 0 or i % 100 == 7)) for i in range(2400)]
    df = fe.with_class_weights(spark.createDataFrame(rows, "a double, b double, label int"))
    predicted = {}
    for weight in (None, "weight"):
        model = md.fit(md.random_forest(20, weight_col=weight), df, features=("a", "b"))
        predicted[weight] = {(r.a, int(r.prediction)) for r in model.transform(df).select("a", "prediction").distinct().collect()}
    assert predicted == {None: {(0.0, 0), (1.0, 0)}, "weight": {(0.0, 0), (1.0, 1)}}


def test_boosting_learns_what_one_split_cannot(spark):
    # Made-up rows: positive when exactly one of two values is high, unevenly often so that trees find a first split.
    rows = [(float(a), float(b), int(a != b)) for i in range(400) for a, b in [((i % 5) > 1, (i % 7) > 2)]]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    stump = md.fit(md.decision_tree(max_depth=1), df, features=("a", "b"))
    assert md.roc_auc_of(stump.transform(df)) < 0.8
    boosted = md.fit(md.boosted_trees(max_iter=5), df, features=("a", "b"))
    assert md.roc_auc_of(boosted.transform(df)) == pytest.approx(1.0)


def test_alike_receipts_share_training_rows_by_weight(spark, odd):
    prep = M.prepared(spark, odd)
    receipts = prep.train.count()
    packed = md.forest_rows(prep.train, plain_rows=receipts // 20)
    assert packed.rows.count() < receipts
    labels = lambda rows, n: {r.label: r.n for r in rows.groupBy("label").agg(F.expr(f"{n} AS n")).collect()}
    assert labels(packed.rows, "round(sum(weight), 6)") == labels(prep.train, "count(1)")
    assert packed.rows.agg({"weight": "max"}).first()[0] <= 21
    plain = md.roc_auc(md.fit(md.random_forest(30), prep.train), prep.train)
    assert md.roc_auc(md.fit_forest(md.random_forest(30), packed), prep.train) == pytest.approx(plain, abs=0.03)


def test_bins_keep_each_of_few_values_apart(spark):
    # Made-up values: three in one column, a thousand in the other, half of its rows 0.
    rows = spark.range(2000).selectExpr("CAST(id % 3 AS DOUBLE) AS few", "CAST(greatest(id - 1000, 0) AS DOUBLE) AS many")
    few, many = md.bin_splits(rows, ["few", "many"])
    assert [sum(x >= s for s in few) for x in (0.0, 1.0, 2.0)] == [1, 2, 3]
    assert len(many) - 1 <= md.MAX_BINS and sum(0.0 >= s for s in many) == 1 < sum(100.0 >= s for s in many)


def test_models_parse_the_log_once(spark, sf0001):
    prep = M.Prepared(spark, sf0001)
    for rows in (prep.train_rows, prep.validation_rows):
        assert "InMemoryTableScan" in rows._jdf.queryExecution().executedPlan().toString()
    prep.release()
    assert prep.receipts.storageLevel == StorageLevel.NONE


def test_drift_reads_the_training_rows_without_storing_their_table(spark, sf0001):
    M.release(spark, sf0001)
    assert M.feature_drift(spark, sf0001).count() == len(fe.FEATURES)
    assert "train" not in vars(M.prepared(spark, sf0001))


def test_bins_are_found_by_few_tasks_however_many_hold_the_rows(spark):
    spark.sparkContext.setJobGroup("bins", "bins of a column")
    md.bin_splits(spark.range(0, 1000, 1, 100).selectExpr("CAST(id AS DOUBLE) AS x"), ["x"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("bins") for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= TRAINING_PARTITIONS


def test_forest_of_many_receipts_needs_no_stored_tables(spark, odd, monkeypatch):
    monkeypatch.setitem(M.ESTIMATORS, "weighted_random_forest", lambda: md.random_forest(10, weight_col="weight"))
    M.release(spark, odd)
    prep = M.prepared(spark, odd)
    monkeypatch.setattr(md, "PLAIN_ROWS", prep.history.receipts() // 2)
    got = M.weighted_forest_auc(spark, odd).first()
    assert not {"train", "validation"} & set(vars(prep))
    assert got.validation_rows == prep.validation.count() and 0.5 < got.auc <= 1
    assert got.auc == pytest.approx(md.roc_auc(prep.models["weighted_random_forest"], prep.validation))
    M.release(spark, odd)
