"""Train-and-hold-out experiments on raw CSV exports.

Each job parses the export files once into a table of classified lines
(bad lines, with file and line number, form its quarantine partition),
splits data lines by a hash of their text, fits a classifier,
scores the held-out lines, saves the model with its feature scaling,
reloads it and checks that the reloaded model predicts exactly the same,
and writes a one-row metrics table.  The capped variants keep only the
first lines in file order (of the exports, of the data lines, or of each
split part) through distributed cuts, and parse no more files than they need.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.curves import pr_area_from_counts, roc_area_from_counts
from fraudlens.functions.hashing import split_part, unit_hash
from fraudlens.functions.layouts import TXN_COLUMNS
from fraudlens.operators.training import FraudClassifier, fit_classifier
from fraudlens.sources.csv_export import classify_lines, export_files, first_lines, read_export_lines

METRICS_SCHEMA = ("n_train bigint, n_test bigint, test_error double, "
                  "tp bigint, fp bigint, fn bigint, tn bigint")

ROW_KEY = ["file_name", "line_no"]


def _write_parsed(lines: DataFrame, path: str, weights: Sequence[float], mode: str) -> None:
    is_data = F.col("kind") == "data"
    values = [F.when(is_data, F.get(F.col("fields"), i).cast("double")).alias(c)
              for i, c in enumerate(TXN_COLUMNS)]
    part = F.when(is_data, split_part(unit_hash(F.col("line"), "split"), weights)).alias("part")
    (classify_lines(lines).select(*ROW_KEY, "kind", "reason", F.col("field").cast("int").alias("field"),
                                  F.when(F.col("kind") == "bad", F.col("line")).alias("line"), *values, part)
     .write.mode(mode).partitionBy("kind").parquet(path))


def parse_exports(spark: SparkSession, export_root: str, out_root: str, weights: Sequence[float] = (0.7, 0.3),
                  enough: Callable[[DataFrame], bool] | None = None) -> DataFrame:
    """Parse the exports once and write every classified line to ``<out>/lines``.

    The table is partitioned by kind: ``kind=bad`` is the quarantine (file,
    line number, reason, first offending field, raw text) and ``kind=data``
    holds the typed fields and the line's split part (a hash of its text).
    Later steps read this table, never the exports, so the regular-expression
    parse runs once, and a lost executor costs a re-read, not a re-parse.

    With ``enough``, files are parsed in file order, each time four times as
    many as before, until it accepts the table so far; later files are never
    opened.
    """
    path = f"{out_root}/lines"
    files = export_files(spark, export_root) if enough else []
    if not files:
        _write_parsed(read_export_lines(spark, export_root), path, weights, "overwrite")
        return spark.read.parquet(path)
    taken, step = 0, 1
    while taken == 0 or (taken < len(files) and not enough(spark.read.parquet(path))):
        lines = read_export_lines(spark, export_root, files=files[taken:taken + step])
        _write_parsed(lines, path, weights, "append" if taken else "overwrite")
        taken, step = taken + step, 4 * step
    return spark.read.parquet(path)


def _holds(n: int, condition: str = "true") -> Callable[[DataFrame], bool]:
    return lambda parsed: parsed.where(condition).count() >= n


def quarantine(parsed: DataFrame) -> DataFrame:
    """The bad lines of a parsed export table."""
    return parsed.where(F.col("kind") == "bad").select(*ROW_KEY, "reason", "field", "line")


def data_rows(parsed: DataFrame) -> DataFrame:
    """Typed data lines with their key and split part."""
    return parsed.where(F.col("kind") == "data").select(*ROW_KEY, *TXN_COLUMNS, "part")


def score_and_verify(clf: FraudClassifier, test: DataFrame, model_dir: str) -> DataFrame:
    """Save, reload, and score the test rows with both models in one pass.

    Raises when any reloaded prediction differs from the fitted one.
    Returns the test rows with ``prediction`` and ``n_mismatch`` checked.
    """
    clf.save(model_dir)
    reloaded = FraudClassifier.load(model_dir)
    first = clf.predict(test).withColumnRenamed("prediction", "fitted_prediction").drop("score")
    both = reloaded.predict(first)
    return both


def holdout_summary(train: DataFrame, scored: DataFrame, label: str = "Class") -> DataFrame:
    """``n_train, n_test, test_error, tp, fp, fn, tn`` in one aggregation."""
    rows = (train.select(F.lit("train").alias("part"))
            .unionByName(scored.select(F.lit("test").alias("part"), F.col(label).alias("y"), "prediction",
                                       F.col("fitted_prediction") if "fitted_prediction" in scored.columns
                                       else F.col("prediction").alias("fitted_prediction")),
                         allowMissingColumns=True))
    test = F.col("part") == "test"
    y, p = F.col("y"), F.col("prediction")
    agg = rows.agg(
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.count_if(test & (y != p)).alias("errors"),
        F.count_if(test & (y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if(test & (y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if(test & (y == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if(test & (y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if(test & (F.col("fitted_prediction") != p)).alias("n_mismatch"))
    return agg.select(
        "n_train", "n_test",
        F.when(F.col("n_test") > 0, F.col("errors") / F.col("n_test")).alias("test_error"),
        "tp", "fp", "fn", "tn", "n_mismatch")


def _finish(spark: SparkSession, summary: DataFrame, out_root: str) -> DataFrame:
    row = summary.first()
    if row["n_mismatch"]:
        raise AssertionError(f"reloaded model disagrees with the fitted one on {row['n_mismatch']} rows")
    result = spark.createDataFrame([tuple(row[c] for c in
                                          ("n_train", "n_test", "test_error", "tp", "fp", "fn", "tn"))],
                                   METRICS_SCHEMA)
    result.write.mode("overwrite").parquet(f"{out_root}/metrics")
    return spark.read.parquet(f"{out_root}/metrics")


def run_holdout(spark: SparkSession, data: DataFrame, kind: str, layout: str, out_root: str,
                caps: Sequence[int] | None = None, seed: int = 42) -> DataFrame:
    """Fit on the training part, score, save, reload, verify and summarise."""
    train = data.where(F.col("part") == "train")
    test = data.where(F.col("part") == "test")
    if caps is not None:
        train = first_lines(train.withColumn("kind", F.lit("data")), caps[0], "data").drop("kind")
        test = first_lines(test.withColumn("kind", F.lit("data")), caps[1], "data").drop("kind")
    clf = fit_classifier(train, kind, layout, seed=seed)
    scored = score_and_verify(clf, test, f"{out_root}/model")
    return _finish(spark, holdout_summary(train, scored), out_root)


def logreg_holdout(spark: SparkSession, export_root: str, out_root: str) -> DataFrame:
    """30-feature logistic regression through the origin, 70/30 split."""
    data = data_rows(parse_exports(spark, export_root, out_root))
    return run_holdout(spark, data, "logistic", "p4", out_root)


def logreg_holdout_capped(spark: SparkSession, export_root: str, out_root: str,
                          caps: Sequence[int] = (180_000, 78_000)) -> DataFrame:
    """As ``logreg_holdout``, keeping the first training and test lines in file order."""
    full = [_holds(n, f"part = '{part}'") for n, part in zip(caps, ("train", "test"))]
    data = data_rows(parse_exports(spark, export_root, out_root, enough=lambda parsed: all(has(parsed) for has in full)))
    return run_holdout(spark, data, "logistic", "p4", out_root, caps=caps)


def svm_holdout(spark: SparkSession, export_root: str, out_root: str) -> DataFrame:
    """Two-feature linear SVM through the origin, 70/30 split."""
    data = data_rows(parse_exports(spark, export_root, out_root))
    return run_holdout(spark, data, "svm", "p3", out_root)


def svm_holdout_first_data_lines(spark: SparkSession, export_root: str, out_root: str,
                                 n: int = 1000) -> DataFrame:
    """The SVM experiment on the first ``n`` data lines in file order."""
    parsed = parse_exports(spark, export_root, out_root, enough=_holds(n, "kind = 'data'"))
    head = first_lines(parsed, n, only_kind="data")
    return run_holdout(spark, data_rows(head), "svm", "p3", out_root)


def forest_holdout(spark: SparkSession, export_root: str, out_root: str, seed: int = 42) -> DataFrame:
    """Three-tree random forest with a majority vote, two features, 70/30 split."""
    data = data_rows(parse_exports(spark, export_root, out_root))
    return run_holdout(spark, data, "forest", "p3", out_root, seed=seed)


def forest_holdout_first_lines(spark: SparkSession, export_root: str, out_root: str,
                               n: int = 100_000, seed: int = 42) -> DataFrame:
    """The forest experiment on the first ``n`` lines (headers included) in file order."""
    parsed = parse_exports(spark, export_root, out_root, enough=_holds(n))
    return run_holdout(spark, data_rows(first_lines(parsed, n)), "forest", "p3", out_root, seed=seed)


def gbt_holdout(spark: SparkSession, export_root: str, out_root: str, seed: int = 42) -> DataFrame:
    """Three rounds of boosted trees on two features, 70/30 split."""
    data = data_rows(parse_exports(spark, export_root, out_root))
    return run_holdout(spark, data, "gbt", "p3", out_root, seed=seed)


def gbt_holdout_first_lines(spark: SparkSession, export_root: str, out_root: str,
                            n: int = 1000, seed: int = 42) -> DataFrame:
    """The boosted-tree experiment on the first ``n`` lines (headers included)."""
    parsed = parse_exports(spark, export_root, out_root, enough=_holds(n))
    return run_holdout(spark, data_rows(first_lines(parsed, n)), "gbt", "p3", out_root, seed=seed)


def logreg_curve_areas(spark: SparkSession, export_root: str, out_root: str,
                       weights: Sequence[float] = (0.8, 0.1)) -> DataFrame:
    """Logistic regression on an 8:1 split; ROC and PR areas of the 0/1 test predictions."""
    data = data_rows(parse_exports(spark, export_root, out_root, weights))
    train = data.where(F.col("part") == "train")
    test = data.where(F.col("part") == "test")
    clf = fit_classifier(train, "logistic", "p4")
    scored = score_and_verify(clf, test, f"{out_root}/model")
    s = holdout_summary(train, scored)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    result = s.select("n_train", "n_test", roc_area_from_counts(tp, fp, fn, tn).alias("roc_area"),
                      pr_area_from_counts(tp, fp, fn, tn).alias("pr_area"))
    result.write.mode("overwrite").parquet(f"{out_root}/metrics")
    return spark.read.parquet(f"{out_root}/metrics")


COMPARISON_LAYOUTS = {"logistic": "p4", "svm": "p3", "forest": "p3", "gbt": "p3"}
COMPARISON_METRICS = ["n_test", "test_error", "tp", "fp", "fn", "tn", "roc_area", "pr_area"]


def classifier_comparison(spark: SparkSession, export_root: str, out_root: str, seed: int = 42) -> DataFrame:
    """All four classifiers on one shared split; long (model, metric, value) table."""
    data = data_rows(parse_exports(spark, export_root, out_root))
    train = data.where(F.col("part") == "train")
    test = data.where(F.col("part") == "test")
    parts = []
    for kind, layout in COMPARISON_LAYOUTS.items():
        clf = fit_classifier(train, kind, layout, seed=seed)
        scored = score_and_verify(clf, test, f"{out_root}/models/{kind}")
        s = holdout_summary(train, scored)
        tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
        s = (s.withColumn("roc_area", roc_area_from_counts(tp, fp, fn, tn))
             .withColumn("pr_area", pr_area_from_counts(tp, fp, fn, tn)))
        metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in COMPARISON_METRICS])
        row = s.select(F.lit(kind).alias("model"), F.explode(metrics).alias("m"), "n_mismatch")
        rows = row.collect()
        if any(r["n_mismatch"] for r in rows):
            raise AssertionError(f"reloaded {kind} model disagrees with the fitted one")
        parts += [(kind, r["m"]["metric"], r["m"]["value"]) for r in rows]
    result = spark.createDataFrame(parts, "model string, metric string, value double")
    result.write.mode("overwrite").parquet(f"{out_root}/metrics")
    return spark.read.parquet(f"{out_root}/metrics")
