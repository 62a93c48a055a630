"""Training jobs over the typed transaction table.

Training rows are the hash-split training part (``md5('<txn_id>:split')``
below 0.7) with every used column and the label present; test rows are the
rest under the same null rule.  Fitted models come back as small tables:
coefficients for linear models, node tables (the same layout as the saved
tree-model table) for tree ensembles, and centres with their costs for
k-means.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.curves import pr_area_from_counts, roc_area_from_counts
from fraudlens.functions.layouts import CLUSTER_COLUMNS, P3_NAMES, P4_NAMES, layout_columns, no_nulls
from fraudlens.operators.profiling import fit_scale_divisors
from fraudlens.operators.sampling import train_test_split
from fraudlens.operators.training import (
    FraudClassifier,
    cluster_costs,
    cluster_points,
    coefficient_rows,
    fit_classifier,
    fit_kmeans,
)
from fraudlens.session import new_work_dir
from fraudlens.sources.tables import transactions

COEFFICIENT_SCHEMA = "feature_index int, feature string, coefficient double"
TREE_NODE_SCHEMA = ("tree_id int, tree_weight double, node_id int, feature int, threshold double, "
                    "left_id int, right_id int, leaf_value double")


def split_rows(txns: DataFrame, layout: str, weights: Sequence[float] = (0.7, 0.3)) -> DataFrame:
    """Rows usable by a layout (no null used column or label), with their part."""
    used = layout_columns(layout) + ["Class"]
    return train_test_split(txns.where(no_nulls(used)), "txn_id", weights)


def _train_part(spark: SparkSession, root: str, layout: str) -> DataFrame:
    return split_rows(transactions(spark, root), layout).where(F.col("part") == "train")


def logreg_coefficients(spark: SparkSession, root: str, fit_intercept: bool = False) -> DataFrame:
    """Unpenalised 30-feature logistic regression; one row per coefficient."""
    clf = fit_classifier(_train_part(spark, root, "p4"), "logistic", "p4", fit_intercept=fit_intercept)
    rows = coefficient_rows(clf, P4_NAMES, with_intercept=fit_intercept)
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


def logreg_intercept_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return logreg_coefficients(spark, root, fit_intercept=True)


def svm_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Two-feature linear SVM through the origin (hinge loss, L2 penalty 0.01)."""
    clf = fit_classifier(_train_part(spark, root, "p3"), "svm", "p3")
    return spark.createDataFrame(coefficient_rows(clf, P3_NAMES), COEFFICIENT_SCHEMA)


def wide_svm_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The same SVM over all 30 features."""
    clf = fit_classifier(_train_part(spark, root, "p4"), "svm", "p4")
    return spark.createDataFrame(coefficient_rows(clf, P4_NAMES), COEFFICIENT_SCHEMA)


def tree_table(spark: SparkSession, clf: FraudClassifier, work_dir: str) -> DataFrame:
    """The fitted ensemble as a node table: heap node ids (root 1, children 2n, 2n+1).

    Read from the model's own saved node data; only the nodes (a few dozen)
    reach the driver to be renumbered.
    """
    final = clf.final
    path = f"{work_dir}/ensemble"
    final.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").collect()
    weights = list(final.treeWeights)
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], {})[r["nodeData"]["id"]] = r["nodeData"]
    out = []
    for tree_id in sorted(by_tree):
        tree = by_tree[tree_id]
        stack = [(0, 1)]
        while stack:
            nid, heap = stack.pop()
            nd = tree[nid]
            if nd["leftChild"] < 0:
                value = float(nd["prediction"])
                out.append((tree_id, float(weights[tree_id]), heap, None, None, None, None, value))
            else:
                split = nd["split"]
                threshold = float(split["leftCategoriesOrThreshold"][0])
                out.append((tree_id, float(weights[tree_id]), heap, int(split["featureIndex"]), threshold,
                            2 * heap, 2 * heap + 1, None))
                stack += [(nd["leftChild"], 2 * heap), (nd["rightChild"], 2 * heap + 1)]
    return spark.createDataFrame(sorted(out, key=lambda r: (r[0], r[2])), TREE_NODE_SCHEMA)


def forest_nodes(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Three-tree Gini forest (depth 4, 32 bins) as a node table; leaves are class votes."""
    clf = fit_classifier(_train_part(spark, root, "p3"), "forest", "p3", seed=seed)
    return tree_table(spark, clf, new_work_dir(spark, "forest"))


def gbt_nodes(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Three-round boosted trees (depth 3, rate 0.1) as a node table with tree weights."""
    clf = fit_classifier(_train_part(spark, root, "p3"), "gbt", "p3", seed=seed)
    return tree_table(spark, clf, new_work_dir(spark, "gbt"))


def _points(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    txns = transactions(spark, root)
    return cluster_points(txns.where(no_nulls(columns)).select(*dict.fromkeys(columns)), columns)


def kmeans_clusters(spark: SparkSession, root: str, k: int = 2, seed: int = 42, restarts: int = 3,
                    columns: Sequence[str] = CLUSTER_COLUMNS) -> DataFrame:
    """k-means on unscaled [Amount, Time, Time]; one row per cluster with its size and cost."""
    points = _points(spark, root, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fit_kmeans(points, k, seed, restarts=restarts)
        costs = {r["cluster_id"]: r for r in cluster_costs(points, columns, centres).collect()}
    finally:
        points.unpersist()
    rows = [(i, centres[i], int(costs[i]["n_points"]) if i in costs else 0,
             float(costs[i]["wssse"]) if i in costs else 0.0) for i in range(len(centres))]
    return spark.createDataFrame(rows, "cluster_id int, centre array<double>, n_points bigint, wssse double")


def kmeans_elbow(spark: SparkSession, root: str, ks: Sequence[int] = (2, 3, 4, 5, 6), seed: int = 42,
                 restarts: int = 3, columns: Sequence[str] = CLUSTER_COLUMNS) -> DataFrame:
    """Cost of k-means for each k, to find the elbow; the points are cached once for all fits."""
    points = _points(spark, root, columns).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        for k in ks:
            centres = fit_kmeans(points, k, seed, restarts=restarts)
            tot = cluster_costs(points, columns, centres).agg(
                F.sum("sum_distance").alias("s"), F.sum("wssse").alias("w")).first()
            rows.append((int(k), centres, float(tot["s"]), float(tot["w"])))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "k int, centres array<array<double>>, sum_distance double, wssse double")


SAVE_LOAD_MODELS: Mapping[str, str] = {"logistic": "p4", "svm": "p3", "forest": "p3", "gbt": "p3"}


def model_save_load(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Save each classifier with its scaling, reload it, and count differing test predictions."""
    txns = transactions(spark, root)
    work = new_work_dir(spark, "models")
    rows = []
    for kind, layout in SAVE_LOAD_MODELS.items():
        split = split_rows(txns, layout)
        clf = fit_classifier(split.where(F.col("part") == "train"), kind, layout, seed=seed)
        path = f"{work}/{kind}"
        clf.save(path)
        reloaded = FraudClassifier.load(path)
        test = split.where(F.col("part") == "test").select("txn_id", *layout_columns(layout))
        first = clf.predict(test).withColumnRenamed("prediction", "fitted").drop("score")
        both = reloaded.predict(first)
        r = both.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(~F.col("fitted").eqNullSafe(F.col("prediction"))).alias("bad")).first()
        rows.append((kind, int(r["n"]), int(r["bad"])))
    return spark.createDataFrame(rows, "model string, n_scored bigint, n_mismatch bigint")


def logreg_fitted_scaling_holdout(spark: SparkSession, root: str) -> DataFrame:
    """30-feature logistic regression with divisors fitted from training maxima."""
    txns = transactions(spark, root)
    divisors = {r["column_name"]: float(r["divisor"]) for r in fit_scale_divisors(txns).collect()}
    divisors["Time"] = 1.0
    split = split_rows(txns, "p4")
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    clf = fit_classifier(train, "logistic", "p4", divisors=divisors)
    scored = clf.predict(test)
    y, p = F.col("Class"), F.col("prediction")
    t = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(y != p).alias("errors"),
                   F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
                   F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
                   F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
                   F.count_if((y == 0.0) & (p == 0.0)).alias("tn")).first()
    n_train = train.count()
    row = (int(n_train), int(t["n_test"]), (t["errors"] / t["n_test"]) if t["n_test"] else None,
           int(t["tp"]), int(t["fp"]), int(t["fn"]), int(t["tn"]))
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, test_error double, tp bigint, "
                                        "fp bigint, fn bigint, tn bigint")


def logreg_holdout_report(spark: SparkSession, root: str) -> DataFrame:
    """How well does 30-feature logistic regression find fraud in held-out transactions?

    One row: training and test sizes, test error, confusion counts, and the
    ROC and precision-recall areas of the 0/1 test predictions.
    """
    split = split_rows(transactions(spark, root), "p4")
    train = split.where(F.col("part") == "train")
    clf = fit_classifier(train, "logistic", "p4")
    scored = clf.predict(split)
    y, p = F.col("Class"), F.col("prediction")
    test = F.col("part") == "test"
    counts = scored.agg(
        F.count_if(~test).alias("n_train"), F.count_if(test).alias("n_test"),
        F.count_if(test & (y != p)).alias("errors"),
        *[F.count_if(test & c).alias(n) for n, c in
          (("tp", (y == 1.0) & (p == 1.0)), ("fp", (y == 0.0) & (p == 1.0)),
           ("fn", (y == 1.0) & (p == 0.0)), ("tn", (y == 0.0) & (p == 0.0)))])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select("n_train", "n_test",
                         F.when(F.col("n_test") > 0, F.col("errors") / F.col("n_test")).alias("test_error"),
                         "tp", "fp", "fn", "tn", roc_area_from_counts(tp, fp, fn, tn).alias("roc_area"),
                         pr_area_from_counts(tp, fp, fn, tn).alias("pr_area"))
