"""Redemption classifiers on the ten receipt features.

Models are `pyspark.ml` pipelines: a vector assembler over the ten feature
columns followed by a classifier. Training, scoring and evaluation are
distributed Spark jobs; only fitted model parameters live on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponspark.functions.columns import exprs
from couponspark.operators.features import FEATURES
from couponspark.session import TRAINING_PARTITIONS, cut_lineage, keep, training_layout

SEED = 42

# Decimal places of a reported AUC.
AUC_PLACES = 12


# Value a missing feature takes inside the models (tree learners reject NaN); the same
# sentinel the features already use for a missing distance.
MISSING_FEATURE = -1.0

MODEL_SUFFIX = "_model_input"


def model_inputs(features=FEATURES) -> SQLTransformer:
    """Copies each feature as a double, a missing value becoming MISSING_FEATURE."""
    cols = ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), {MISSING_FEATURE}D) AS {c}{MODEL_SUFFIX}" for c in features
    )
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def assembler(features=FEATURES) -> VectorAssembler:
    """Packs the model inputs unscaled, in feature order."""
    return VectorAssembler(inputCols=[f"{c}{MODEL_SUFFIX}" for c in features], outputCol="features")


def random_forest(num_trees: int = 150, max_depth: int = 5, weight_col: str | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", maxBins=MAX_BINS, bootstrap=True, seed=SEED,
    )
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def logistic_regression(max_iter: int = 50) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                              regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def decision_tree(max_depth: int = 10) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  impurity="gini", maxBins=MAX_BINS, seed=SEED)


def boosted_trees(max_iter: int = 20, max_depth: int = 5) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                         lossType="logistic", seed=SEED)


# Bins per feature of the tree learners.
MAX_BINS = 32

# A forest keeps a number per tree with each training row. Tables with more receipts than this are packed:
# a training row then stands for several receipts that no tree could tell apart.
PLAIN_ROWS = 1_000_000

# Shares of the rows at which a feature's values are looked up to find its bins.
VALUE_STEPS = 1000


@dataclass
class TrainingRows:
    """What a forest learns from, and the transformers that turn receipts into its input."""

    stages: list[Transformer]
    rows: DataFrame
    weight_col: str | None


def bin_splits(inputs: DataFrame, columns: list[str], bins: int = MAX_BINS) -> list[list[float]]:
    """Per column, the borders of at most `bins` bins: one per value where they suffice, else of equal shares of the rows."""
    steps = ", ".join(f"{i / VALUE_STEPS}D" for i in range(VALUE_STEPS + 1))
    # One task merges what the others found, so their number must not grow with the table.
    found = inputs.coalesce(TRAINING_PARTITIONS).agg(*exprs(**{c: f"percentile_approx({c}, array({steps}))" for c in columns})).first()
    splits = []
    for c in columns:
        tops = sorted(set(found[c]))
        if len(tops) > bins:
            tops = sorted({found[c][VALUE_STEPS * i // bins] for i in range(1, bins)} | {tops[-1]})
        # A bin holds its top value, so that the next begins just above it.
        splits.append([-math.inf, *(math.nextafter(v, math.inf) for v in tops[:-1]), math.inf])
    return splits


def forest_rows(train: DataFrame, features=FEATURES, weight_col: str | None = None, plain_rows: int | None = None) -> TrainingRows:
    """Prepares a training feature table for any number of forests.

    Up to `plain_rows` receipts (PLAIN_ROWS if not given) are a training row each. Of more, receipts with the same label and the same
    bin in every feature share rows, each weighing as much as its receipts. No row stands for more than
    count / plain_rows of them, rounded up, so that bootstrap samples still vary little in large bins.
    """
    inputs, receipts, plain_rows = model_inputs(features), train.count(), plain_rows or PLAIN_ROWS
    if receipts <= plain_rows:
        stages = [inputs, assembler(features)]
        return TrainingRows(stages, PipelineModel(stages).transform(train), weight_col)
    columns = [f"{c}{MODEL_SUFFIX}" for c in features]
    binned = [f"{c}_bin{MODEL_SUFFIX}" for c in features]
    table = inputs.transform(train)
    bins = Bucketizer(splitsArray=bin_splits(table, columns), inputCols=columns, outputCols=binned)
    alike = keep(bins.transform(table).groupBy(*binned, "label").agg(*exprs(n="count(1)", total=f"sum({weight_col or '1D'})")))
    shares = f"CAST(ceil(n / {math.ceil(receipts / plain_rows)}) AS INT)"
    packed = alike.selectExpr(*binned, "label", f"total / {shares} AS weight", f"explode(sequence(1, {shares})) AS share")
    # Many features leave few receipts alike, so packed rows too need more tasks in larger tables.
    rows = alike.agg(*exprs(n=f"coalesce(sum({shares}), 0)")).first().n
    packed = cut_lineage(training_layout(packed, *binned, "label", "share", rows=rows))
    alike.unpersist()
    vectors = VectorAssembler(inputCols=binned, outputCol="features")
    return TrainingRows([inputs, bins, vectors], vectors.transform(packed), "weight")


def fit_forest(forest: RandomForestClassifier, train: TrainingRows) -> PipelineModel:
    """Fits a forest on prepared rows; the model takes receipts with their features."""
    if train.weight_col:
        forest = forest.copy().setWeightCol(train.weight_col)
    return PipelineModel([*train.stages, forest.fit(train.rows)])


def fit(estimator, train: DataFrame, features=FEATURES) -> PipelineModel:
    """Fits assembler + classifier on a training feature table."""
    if isinstance(estimator, RandomForestClassifier):
        weight_col = estimator.getWeightCol() if estimator.isSet("weightCol") else None
        return fit_forest(estimator, forest_rows(train, features, weight_col))
    return Pipeline(stages=[model_inputs(features), assembler(features), estimator]).fit(train)


def class1_probability(probability: Column | str = "probability") -> Column:
    """Element 1 of the probability vector, 0.0 when no vector was produced."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p.isNull(), F.lit(0.0)).otherwise(vector_to_array(p).getItem(1))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds prediction and `probability` (class 1, double) and `prob_1` (rounded to 4 places)."""
    scored = model.transform(rows)
    return (
        scored.withColumn("probability", class1_probability("probability"))
        .withColumn("prob_1", F.round("probability", 4))
        .drop("features", "rawPrediction", *[c for c in scored.columns if c.endswith(MODEL_SUFFIX)])
    )


def roc_auc_of(scored: DataFrame, score: str = "probability", label: str = "label") -> float:
    """Exact area under the ROC curve of `score` (a double, or a vector whose element 1 is used).

    Tied scores count one half; no down-sampling of the curve. Partial areas
    are summed in task completion order, so the value is rounded to 12 places
    to make repeated evaluations of one model bit-identical.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return round(float(evaluator.evaluate(scored)), AUC_PLACES)


def roc_auc(model: PipelineModel, validation: DataFrame) -> float:
    """Validation AUC of a fitted model, from its class-1 probability."""
    return roc_auc_of(model.transform(validation))


def calibration_bins(scored: DataFrame, bins: int = 10, score: str = "probability",
                     label: str = "label") -> DataFrame:
    """Scored rows in `bins` equal-width probability bins, with the observed positive share.

    A well calibrated model has `mean_probability` close to `observed_rate` in
    every bin. Bin b holds scores in [b/bins, (b+1)/bins); a score of 1.0 falls
    in the last bin. Only bins that hold rows are listed. At most `bins` groups
    exist, so the aggregate is combined inside each task before its shuffle.
    """
    binned = scored.selectExpr(
        f"least(CAST(floor({score} * {bins}) AS INT), {bins - 1}) AS bin", f"{score} AS score", f"{label} AS label",
    )
    return binned.groupBy("bin").agg(*exprs(
        lower=f"CAST(bin AS DOUBLE) / {bins}",
        upper=f"CAST(bin + 1 AS DOUBLE) / {bins}",
        receipts="count(1)",
        mean_probability="avg(score)",
        observed_rate="avg(CAST(label AS DOUBLE))",
    ))


def feature_importances(model: PipelineModel, features=FEATURES) -> list[tuple[str, int, float]]:
    """(feature, position, importance) of the fitted tree ensemble."""
    weights = model.stages[-1].featureImportances.toArray()
    return [(name, i, float(weights[i])) for i, name in enumerate(features)]
