"""Feature, training and scoring queries over a folder of coupon tables.

Training rows and their history are prepared once per session and folder:
the training and validation feature tables are written to the checkpoint
folder, so every fit and evaluation re-reads a stable copy, and each model
is fitted once and shared by the queries that need it. A forest of many
receipts learns from packed rows; for it alone the tables are not written.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from couponspark.operators import drift, targeting
from couponspark.operators import features as fe
from couponspark.operators import models as md
from couponspark.operators.offline import labelled_receipts
from couponspark.operators.tuning import cross_validate_forest
from couponspark.sources import logs
from couponspark.session import cut_lineage, keep, path_state, training_layout

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ("user_id", "merchant_id", "coupon_id", "date_received", "label", "split")


class Prepared:
    """Training and validation feature tables, each stored when first asked for, and the training history of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.tables_dir = tables_dir
        # Kept because the history, the training and the validation table all read them; parsing the log takes longer.
        self.receipts = keep(fe.split_receipts(logs.offline_log(spark, tables_dir)).select(*SPLIT_COLUMNS, "discount_rate", "distance"))
        self.train_rows = self.receipts.filter("split = 'train'")
        self.validation_rows = self.receipts.filter("split = 'validation'")
        self.history = fe.fit_history(self.train_rows)
        self.models: dict[str, PipelineModel] = {}

    def release(self) -> None:
        """Drops the kept receipts and their history."""
        self.receipts.unpersist()
        self.history.release()

    def _stored(self, rows: DataFrame) -> DataFrame:
        table = fe.feature_table(rows, self.history)
        return cut_lineage(training_layout(table, *fe.RECEIPT_KEY, rows=self.history.receipts()))

    @cached_property
    def train(self) -> DataFrame:
        return self._stored(self.train_rows)

    @cached_property
    def validation(self) -> DataFrame:
        return self._stored(self.validation_rows)

    def store(self) -> None:
        """Stores both tables at once, for several models to share."""
        _ = self.train, self.validation

    @cached_property
    def validation_count(self) -> int:
        return self.validation_rows.count()

    @cached_property
    def packed(self) -> bool:
        """Whether forests learn from packed rows, which depend on neither the keys nor the order of the receipts."""
        return self.history.receipts() > md.PLAIN_ROWS

    def forest_input(self, name: str) -> DataFrame:
        """Labels and features of `train` or `validation` for a forest; taken from the stored table where there is one or its order matters."""
        if name in vars(self) or not self.packed:
            return getattr(self, name)
        rows = self.train_rows if name == "train" else self.validation_rows
        return fe.feature_table(rows, self.history).select("label", *fe.FEATURES)


_PREPARED: dict[tuple[str, str], tuple[tuple[int, int, int] | None, Prepared]] = {}


def prepared(spark: SparkSession, tables_dir: str) -> Prepared:
    """The prepared tables of a folder, made again when its offline log has changed."""
    key = (spark.sparkContext.applicationId, tables_dir)
    state = path_state(spark, logs.table_path(tables_dir, "offline_log"))
    if key not in _PREPARED or _PREPARED[key][0] != state:
        if key in _PREPARED:
            _PREPARED[key][1].release()
        _PREPARED[key] = state, Prepared(spark, tables_dir)
    return _PREPARED[key][1]


def fitted(spark: SparkSession, tables_dir: str, name: str) -> PipelineModel:
    """The named model fitted on the training feature table, once per session and folder."""
    prep = prepared(spark, tables_dir)
    if name not in prep.models:
        table = prep.forest_input("train") if name in FORESTS else prep.train
        alone = "train" not in vars(prep)
        if alone:  # packing reads the rows several times
            keep(table)
        train = fe.with_class_weights(table) if name == "weighted_random_forest" else table
        prep.models[name] = md.fit(ESTIMATORS[name](), train)
        if alone:
            table.unpersist()
    return prep.models[name]


def validation_auc(spark: SparkSession, tables_dir: str, name: str) -> float:
    """Validation AUC of the named model."""
    prep = prepared(spark, tables_dir)
    return md.roc_auc(fitted(spark, tables_dir, name), prep.forest_input("validation") if name in FORESTS else prep.validation)


ESTIMATORS = {
    "random_forest": md.random_forest,
    "logistic_regression": md.logistic_regression,
    "decision_tree": md.decision_tree,
    "weighted_random_forest": lambda: md.random_forest(weight_col="weight"),
    "gradient_boosted_trees": md.boosted_trees,
}
FORESTS = ("random_forest", "weighted_random_forest")

AUC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("validation_rows", T.LongType()),
    T.StructField("auc", T.DoubleType()),
])


def _auc_row(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, int, float]:
    auc = validation_auc(spark, tables_dir, name)
    log.info("validation AUC of %s: %.4f", name, auc)
    return name, prepared(spark, tables_dir).validation_count, auc


def _auc_frame(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.createDataFrame([_auc_row(spark, tables_dir, name)], AUC_SCHEMA)


# Features and history


def split_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled receipts with their repeatable train/validation split."""
    return fe.split_receipts(logs.offline_log(spark, tables_dir)).select(*SPLIT_COLUMNS)


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.split_receipts(logs.offline_log(spark, tables_dir)).filter("split = 'train'")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, receipts and mean label over the training receipts only."""
    return fe.user_history(_train_rows(spark, tables_dir))


def merchant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant, receipts and mean label over the training receipts only."""
    return fe.merchant_history(_train_rows(spark, tables_dir))


def user_merchant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and merchant pair, mean label over the training receipts only."""
    return fe.user_merchant_history(_train_rows(spark, tables_dir))


def training_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training receipts with the ten features (stored copy, shared by the model jobs)."""
    return prepared(spark, tables_dir).train


def validation_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation receipts with the ten features, history from training receipts."""
    return prepared(spark, tables_dir).validation


def scoring_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring receipts with the ten features, history from training receipts."""
    prep = prepared(spark, tables_dir)
    return fe.feature_table(logs.scoring_receipts(spark, tables_dir), prep.history, with_label=False)


def past_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled receipt with its user's, merchant's and pair's history as known on its day."""
    return fe.past_history(labelled_receipts(logs.offline_log(spark, tables_dir)))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ten features differ between the training receipts and those to score."""
    prep = prepared(spark, tables_dir)
    # Each training row is read once, so the table is not stored.
    return drift.feature_drift(fe.feature_table(prep.train_rows, prep.history), scoring_feature_table(spark, tables_dir))


def coupon_targeting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every known customer, the five coupons on offer that they are most likely to redeem."""
    customers, terms = targeting.coupon_candidates(logs.offline_log(spark, tables_dir), logs.read_table(spark, tables_dir, "scoring_receipts"))
    return targeting.best_offers(customers, terms, fitted(spark, tables_dir, "random_forest"), prepared(spark, tables_dir).history)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten training features packed as one array per receipt, NULL as NaN."""
    return fe.feature_array(prepared(spark, tables_dir).train).select("features", "label")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training receipts weighted so both labels carry equal total weight."""
    train = _train_rows(spark, tables_dir)
    return fe.with_class_weights(train).select(
        "user_id", "merchant_id", "coupon_id", "date_received", "label", "weight"
    )


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and positive share per split."""
    return fe.label_balance(fe.split_receipts(logs.offline_log(spark, tables_dir)))


def cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring receipts whose user, merchant or pair has training history."""
    return fe.cold_start_coverage(logs.scoring_receipts(spark, tables_dir), prepared(spark, tables_dir).history)


def discount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four discount numbers of every distinct discount text."""
    return fe.discount_features(logs.offline_log(spark, tables_dir), logs.scoring_receipts(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and weekend flag of every distinct receipt day."""
    return fe.calendar_features(logs.offline_log(spark, tables_dir), logs.scoring_receipts(spark, tables_dir))


# Models


def forest_validation_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of the 150-tree forest."""
    return _auc_frame(spark, tables_dir, "random_forest")


def logistic_regression_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of the unregularised logistic regression."""
    return _auc_frame(spark, tables_dir, "logistic_regression")


def decision_tree_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of a single depth-10 tree."""
    return _auc_frame(spark, tables_dir, "decision_tree")


def weighted_forest_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of the forest trained with class-balancing weights."""
    return _auc_frame(spark, tables_dir, "weighted_random_forest")


def boosted_trees_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation AUC of 20 rounds of gradient-boosted trees."""
    return _auc_frame(spark, tables_dir, "gradient_boosted_trees")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest, logistic regression and tree on the same stored training and validation rows."""
    prepared(spark, tables_dir).store()
    rows = [_auc_row(spark, tables_dir, n) for n in ("random_forest", "logistic_regression", "decision_tree")]
    best = max(range(len(rows)), key=lambda i: (rows[i][2], -i))
    schema = T.StructType(AUC_SCHEMA.fields + [T.StructField("best", T.BooleanType())])
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)], schema)


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each of the ten features in the forest."""
    rows = md.feature_importances(fitted(spark, tables_dir, "random_forest"))
    schema = T.StructType([
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("importance", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validation receipt with its label, predicted class and rounded probability."""
    prep = prepared(spark, tables_dir)
    scored = md.predict(fitted(spark, tables_dir, "random_forest"), prep.validation)
    return scored.select(
        "user_id", "merchant_id", "coupon_id", "date_received", "label",
        F.col("prediction").cast("int").alias("prediction"), "prob_1",
    )


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation receipts in ten probability bins: mean forest probability against observed redemption share."""
    prep = prepared(spark, tables_dir)
    scored = md.predict(fitted(spark, tables_dir, "random_forest"), prep.validation)
    return md.calibration_bins(scored)


def score_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every scoring receipt from the forest."""
    model = fitted(spark, tables_dir, "random_forest")
    scored = md.predict(model, scoring_feature_table(spark, tables_dir))
    return scored.select("user_id", "coupon_id", "date_received", "probability", "prob_1")


def tune_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree count and depth chosen by 3-fold cross-validated AUC with per-fold history."""
    prep = prepared(spark, tables_dir)
    result = cross_validate_forest(prep.train_rows, prep.validation_rows)
    return result.grid


def release(spark: SparkSession, tables_dir: str) -> None:
    """Drops the cached history and models of one folder."""
    found = _PREPARED.pop((spark.sparkContext.applicationId, tables_dir), None)
    if found is not None:
        found[1].release()

