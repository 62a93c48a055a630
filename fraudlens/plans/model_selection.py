"""Choosing and checking fraud classifiers: thresholds, penalties, fraud weights, calibration and replays."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.hashing import unit_hash
from fraudlens.functions.layouts import P4_NAMES, fixed_divisors
from fraudlens.operators import alarms
from fraudlens.operators.calibration import calibrate
from fraudlens.operators.similar_cases import similar_cases
from fraudlens.operators.training import FEATURES, LABEL, FraudClassifier, scaling_stages
from fraudlens.session import new_work_dir
from fraudlens.sources.tables import linear_models, transactions

PENALTIES, FRAUD_WEIGHTS, FOLDS = (0.0001, 0.01), (1.0, 20.0), 3
#: Fits that run at the same time; each is many short Spark jobs.
_PARALLEL_FITS = 4
TRAINING_SHARE = 0.7
SELECTION_SCHEMA = ("penalty double, fraud_weight double, n bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
                    "f1 double, best boolean")

REPLAY_PENALTY, REPLAY_SECONDS = 0.0001, 21_600
REPLAY_SCHEMA = "period int, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint"


def choose_alarm_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per saved linear classifier: the margin with the best F1 in training, and what it finds in held-out rows."""
    scored = alarms.saved_margins(transactions(spark, root).where(F.col("Class").isin(0.0, 1.0)), linear_models(spark, root),
                                  F.col("Class").alias("label"), (unit_hash("txn_id") < TRAINING_SHARE).alias("training"))
    scored = scored.withColumnRenamed("margin", "score")
    return alarms.alarm_counts(scored.where("not training"), alarms.choose_thresholds(scored.where("training")))


def review_queue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return alarms.daily_review_queue(transactions(spark, root), linear_models(spark, root), k)


def alert_reasons(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return alarms.alert_reasons(transactions(spark, root), linear_models(spark, root), k)


def similar_labelled_cases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return similar_cases(transactions(spark, root), k)


def _fit(rows: DataFrame, penalty: float, fraud_weight: float):
    """Weighted mean log loss plus ``penalty / 2 * |w|^2`` on the scaled features as they are."""
    weighted = rows.withColumn("weight", F.when(F.col(LABEL) == 1, fraud_weight).otherwise(1.0))
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, weightCol="weight", regParam=penalty,
                              standardization=False, maxIter=500, tol=1e-9).fit(weighted)


def _scaled_rows(txns: DataFrame, scaling: PipelineModel, *keep: Column) -> DataFrame:
    """Scaled features and label of the rows whose columns are all finite and whose label is 0 or 1."""
    usable = txns.where(alarms.all_finite(P4_NAMES) & F.col("Class").isin(0.0, 1.0))
    return scaling.transform(usable).select(FEATURES, F.col("Class").alias(LABEL), *keep)


def _confusion(predicted: DataFrame) -> list[int]:
    """``tp, fp, fn, tn``"""
    hit = lambda p, y: F.count_if((F.col("prediction") == p) & (F.col(LABEL) == y))
    return list(predicted.agg(hit(1, 1), hit(1, 0), hit(0, 1), hit(0, 0)).first())


def select_logistic(txns: DataFrame, model_path: str, penalties: Sequence[float] = PENALTIES,
                    fraud_weights: Sequence[float] = FRAUD_WEIGHTS, folds: int = FOLDS) -> DataFrame:
    """Cross-validate the 30-feature logistic classifier and save the setting with the best F1, fitted on all rows.

    A transaction's fold comes from its id.  One row per setting: the
    confusion counts summed over the held-out folds.  Ties go to the smaller
    fraud weight, then the greater penalty.  Rows with a null or non-finite
    column, or another label than 0 or 1, are left out; without any row left,
    no model is saved.
    """
    spark = txns.sparkSession
    scaling = PipelineModel(stages=scaling_stages(P4_NAMES, fixed_divisors("p4")))
    rows = _scaled_rows(txns, scaling, F.floor(unit_hash("txn_id", "fold") * folds).cast("int").alias("fold")).persist()

    def held_out(setting: tuple[float, float, int]) -> list[int]:
        penalty, fraud_weight, fold = setting
        training, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if training.isEmpty() or test.isEmpty():
            return [0] * 4
        return _confusion(_fit(training, penalty, fraud_weight).transform(test))

    try:
        settings = list(product(penalties, fraud_weights))
        with ThreadPool(_PARALLEL_FITS) as pool:
            counts = pool.map(inheritable_thread_target(spark)(held_out), [(*s, fold) for s in settings for fold in range(folds)], 1)
        table = []
        for i, (penalty, fraud_weight) in enumerate(settings):
            tp, fp, fn, tn = (sum(c) for c in zip(*counts[i * folds:(i + 1) * folds]))
            f1 = 2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0
            table.append((penalty, fraud_weight, tp + fp + fn + tn, tp, fp, fn, tn, f1))
        best = max(table, key=lambda r: (r[7], -r[1], r[0]))
        if not rows.isEmpty():
            FraudClassifier(PipelineModel(stages=[*scaling.stages, _fit(rows, *best[:2])]), "logistic").save(model_path)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(*r, r is best) for r in table], SELECTION_SCHEMA)


def logreg_model_selection(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """``select_logistic`` over the stored transactions; without a path the model goes below the checkpoint folder."""
    return select_logistic(transactions(spark, root), model_path or new_work_dir(spark, "selected-model"))


def replay_logistic(txns: DataFrame, seconds: int = REPLAY_SECONDS, penalty: float = REPLAY_PENALTY) -> DataFrame:
    """Replay the transactions as they happened: train on all earlier periods, test on the next one.

    One row per period that has rows and earlier ones, with the confusion
    counts of the 30-feature logistic classifier.  Training rows of a single
    label predict that label.  Rows with a null or non-finite column, or
    another label than 0 or 1, are left out.
    """
    spark = txns.sparkSession
    scaling = PipelineModel(stages=scaling_stages(P4_NAMES, fixed_divisors("p4")))
    rows = _scaled_rows(txns, scaling, F.floor(F.col("Time") / seconds).cast("int").alias("period")).persist()

    def replay(period: int) -> list[int]:
        model = _fit(rows.where(F.col("period") < period), penalty, 1.0)
        return _confusion(model.transform(rows.where(F.col("period") == period)))

    try:
        sizes = sorted(tuple(r) for r in rows.groupBy("period").count().collect())
        with ThreadPool(_PARALLEL_FITS) as pool:
            counts = pool.map(inheritable_thread_target(spark)(replay), [period for period, _ in sizes[1:]], 1)
    finally:
        rows.unpersist()
    earlier = accumulate(size for _, size in sizes)
    table = [(period, before, size, *found) for (period, size), before, found in zip(sizes[1:], earlier, counts)]
    return spark.createDataFrame(table, REPLAY_SCHEMA)


def logreg_backtest(spark: SparkSession, root: str) -> DataFrame:
    return replay_logistic(transactions(spark, root))


def calibrate_probabilities(spark: SparkSession, root: str, curve_path: str | None = None) -> DataFrame:
    """``calibrate`` for every saved logistic classifier; without a path the curves go below the checkpoint folder."""
    scored = alarms.saved_margins(transactions(spark, root).where(F.col("Class").isin(0.0, 1.0)),
                                  linear_models(spark, root).where("kind = 'logistic'"),
                                  F.col("Class").alias("label"), (unit_hash("txn_id") < TRAINING_SHARE).alias("training"))
    return calibrate(scored, curve_path or new_work_dir(spark, "calibration-curves"))
