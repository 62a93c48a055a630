"""Honest fraud probabilities from the margins of saved logistic classifiers."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.vectors import sigmoid
from fraudlens.session import stored

CURVE_SCHEMA = "model_id long, margin double, probability double"
CALIBRATION_SCHEMA = "model_id long, n_train long, n_test long, brier_before double, brier_after double"


def calibrate(scored: DataFrame, curve_path: str) -> DataFrame:
    """Fit each model's calibration curve, write the curves to ``curve_path``, and measure the gain on held-out rows.

    ``scored`` holds ``(model_id, margin, label, training)``.  A curve is the
    non-decreasing function of the margin closest to the training labels,
    straight between neighbouring points and constant beyond them.  Each task
    pools its own range of margins first, so only a curve's points reach the
    driver.  Returns one row per model that has training and test rows: their
    numbers and the mean squared error of the probabilities before and after.
    """
    spark = scored.sparkSession
    # Equal margins share one value, so they can be pooled before the fit.
    rows = stored(scored.groupBy("model_id", "training", "margin")
                  .agg(F.count("*").alias("n"), F.avg("label").alias("label")), "calibration-margins")
    sizes = rows.groupBy("model_id").agg(F.sum(F.when(F.col("training"), F.col("n"))).alias("n_train"),
                                         F.sum(F.when(~F.col("training"), F.col("n"))).alias("n_test"))
    curves, measured = [], []
    for model in sizes.where("n_train > 0").orderBy("model_id").collect():
        own = rows.where(F.col("model_id") == model["model_id"])
        fitted = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(
            own.where("training").withColumn("weight", F.col("n").cast("double")))
        curves += [(model["model_id"], float(margin), float(probability))
                   for margin, probability in zip(fitted.boundaries, fitted.predictions)]
        if model["n_test"]:
            # The mean of (p - y)^2 over labels 0 and 1 whose mean is y is p^2 - 2py + y.
            error = lambda p: F.sum(F.col("n") * (p * p - 2 * p * F.col("label") + F.col("label"))) / model["n_test"]
            test = fitted.transform(own.where("not training"))
            measured.append((*model, *test.agg(error(sigmoid(F.col("margin"))), error(F.col("prediction"))).first()))
    spark.createDataFrame(curves, CURVE_SCHEMA).write.mode("overwrite").parquet(curve_path)
    return spark.createDataFrame(measured, CALIBRATION_SCHEMA)
