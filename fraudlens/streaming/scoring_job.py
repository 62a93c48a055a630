"""Batch-trained classifier scoring a live stream of test files.

The two-feature logistic model is fitted once on the CSV exports and saved
with its feature scaling; the stream then feeds raw ``time label amount``
lines to the frozen, reloaded model and reports each delivered file's
error rate.  Scoring is the saved pipeline's own ``transform``, so batch
and stream predictions agree by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.training import FraudClassifier, fit_classifier
from fraudlens.plans.holdout import data_rows, parse_exports
from fraudlens.streaming.jobs import ERROR_SCHEMA, per_file_errors, run_deliveries
from fraudlens.streaming.layouts import parse_x0_label_x1


def train_then_score_stream(spark: SparkSession, export_root: str, landing_root: str, out_root: str,
                            feed: str = "x0_label_x1", dir_: str = "test") -> DataFrame:
    """One row per delivered test file with valid lines: batch, file, n, errors, error rate."""
    out_root = out_root.rstrip("/")
    data = data_rows(parse_exports(spark, export_root, out_root))
    train = data.where(F.col("part") == "train")
    fit_classifier(train, "logistic", "p3").save(f"{out_root}/model")
    frozen = FraudClassifier.load(f"{out_root}/model")

    def t(df: DataFrame) -> DataFrame:
        valid, label, features = parse_x0_label_x1(F.col("line"))
        rows = df.where(valid).select("batch_no", "file_name", label.alias("label"),
                                      F.get(features, 0).alias("Time"), F.get(features, 1).alias("Amount"))
        return per_file_errors(frozen.predict(rows), keep_empty=False)

    return run_deliveries(spark, landing_root, f"{out_root}/stream", [f"{feed}/{dir_}"], t, ERROR_SCHEMA)
