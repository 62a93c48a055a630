"""Trainers: optimality against direct minimisation, golden cases, votes, save and reload."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.layouts import fixed_divisors, layout_columns
from fraudlens.operators import scoring as SC
from fraudlens.operators.training import FraudClassifier, cluster_costs, cluster_points, fit_classifier, fit_kmeans
from fraudlens.plans import model_training as MT


def _matrix(df, layout, divisors=None):
    names = layout_columns(layout)
    divs = divisors or fixed_divisors(layout)
    rows = df.select(*names, "Class").collect()
    x = np.array([[r[n] / divs.get(n, 1.0) for n in names] for r in rows], dtype=float)
    y = np.array([r["Class"] for r in rows], dtype=float)
    return x, y


def _log_loss(w, x, y):
    m = x @ w
    return float(np.mean(np.logaddexp(0.0, m) - y * m))


def _newton(x, y, iters=100):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        g = x.T @ (p - y) / len(y)
        h = (x * (p * (1 - p))[:, None]).T @ x / len(y) + 1e-12 * np.eye(x.shape[1])
        w = w - np.linalg.solve(h, g)
    return w


def test_logistic_reaches_minimum_log_loss(spark, sf001):
    train = MT.split_rows(spark.read.parquet(os.path.join(sf001, "card_txn.parquet")), "p4") \
        .where(F.col("part") == "train")
    clf = fit_classifier(train, "logistic", "p4")
    x, y = _matrix(train, "p4")
    w_spark = np.array(clf.coefficients)
    best = _log_loss(_newton(x, y), x, y)
    assert _log_loss(w_spark, x, y) <= best * (1 + 1e-6) + 1e-12


def _hinge_objective(w, x, y):
    s = 2 * y - 1
    return float(np.mean(np.maximum(0.0, 1 - s * (x @ w))) + 0.005 * (w @ w))


def _ternary(f, lo, hi, iters=80):
    for _ in range(iters):
        a, b = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if f(a) <= f(b):
            hi = b
        else:
            lo = a
    return (lo + hi) / 2


def _min_2d(f, r0, r1):
    def inner(w0):
        w1 = _ternary(lambda v: f(np.array([w0, v])), *r1)
        return f(np.array([w0, w1]))
    w0 = _ternary(inner, *r0)
    w1 = _ternary(lambda v: f(np.array([w0, v])), *r1)
    return f(np.array([w0, w1]))


def test_svm_golden_points(spark):
    pts = [((1, 2), 1.0), ((2, 1), 1.0), ((3, -0.5), 1.0), ((-1, -1.5), 0.0), ((-2, 0.5), 0.0), ((0.5, -1), 0.0)]
    df = spark.createDataFrame([(float(a), float(b) * 25691.16, y) for (a, b), y in pts],
                               "Time double, Amount double, Class double")
    w = list(fit_classifier(df, "svm", "p3").coefficients)
    assert w == pytest.approx([0.8571, 1.4286], abs=2e-3)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_svm_objective_near_minimum(spark, data_root, folder):
    train = MT.split_rows(spark.read.parquet(os.path.join(data_root, folder, "card_txn.parquet")), "p3") \
        .where(F.col("part") == "train")
    clf = fit_classifier(train, "svm", "p3")
    x, y = _matrix(train, "p3")
    got = _hinge_objective(np.array(clf.coefficients), x, y)
    best = _min_2d(lambda w: _hinge_objective(w, x, y), (-1e-3, 1e-3), (-5e4, 5e4))
    assert got <= best * 1.01 + 1e-12


def test_wide_svm_objective_near_minimum(spark, sf001):
    rows = MT.wide_svm_coefficients(spark, sf001).collect()
    assert [r["feature"] for r in rows] == layout_columns("p4")
    x, y = _matrix(MT._train_part(spark, sf001, "p4"), "p4")
    w, signed = np.array([r["coefficient"] for r in rows]), (2 * y - 1)[:, None] * x
    # Any row weights from 0 to 1 give a lower bound of the objective (its dual).
    alpha = np.clip((1 - signed @ w) / 1e-4, 0, 1)
    bound = alpha.mean() - 0.005 * np.sum((alpha @ signed / (0.01 * len(y))) ** 2)
    assert bound <= _hinge_objective(w, x, y) <= bound * 1.01


def test_wide_sums_equal_the_expressions(spark):
    from fraudlens.operators import linear_svm
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(300, 3)), rng.integers(0, 2, 300).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, label double")
    problem = linear_svm._Problem(df, ["a", "b", "c"], "label", 0.01)
    for w, delta in [(np.zeros(3), 0.1), (np.array([0.5, -0.2, 1.0]), 0.1), (np.array([2.0, 1.0, -1.0]), 1.5)]:
        for one, two in zip(problem.evaluate(w, delta), problem._evaluate_by_matrix(w, delta)):
            assert np.asarray(one) == pytest.approx(np.asarray(two), rel=1e-9, abs=1e-12)


def test_kmeans_golden_case(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 2.0), (10.0, 10.0), (12.0, 12.0)], "Amount double, Time double")
    cols = ["Amount", "Time", "Time"]
    points = cluster_points(df, cols)
    centres = fit_kmeans(points, k=2, seed=1)
    assert centres == [pytest.approx([1.0, 1.0, 1.0]), pytest.approx([11.0, 11.0, 11.0])]
    costs = cluster_costs(points, cols, centres).agg(F.sum("sum_distance").alias("s"), F.sum("wssse").alias("w")).first()
    assert costs["s"] == pytest.approx(6.928203, abs=1e-6)
    assert costs["w"] == pytest.approx(12.0)


@pytest.mark.parametrize("kind", ["forest", "gbt"])
def test_exported_trees_score_like_the_fitted_model(spark, sf001, scratch, kind):
    """The node-table export compiled to expressions predicts what Spark ML predicts."""
    txns = spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))
    split = MT.split_rows(txns, "p3")
    clf = fit_classifier(split.where(F.col("part") == "train"), kind, "p3", seed=3)
    nodes = MT.tree_table(spark, clf, scratch).withColumn("model_id", F.lit(9).cast("bigint"))
    assert nodes.count() > 3
    test = split.where(F.col("part") == "test")
    spark_pred = {r["txn_id"]: r["prediction"] for r in clf.predict(test).select("txn_id", "prediction").collect()}
    mine = SC.forest_predict(test, nodes, 9) if kind == "forest" else SC.gbt_predict(test, nodes, 9)
    ours = {r["txn_id"]: r["prediction"] for r in mine.collect()}
    assert ours == spark_pred


def test_forest_majority_vote_differs_from_average_only_by_rule(spark, sf001):
    txns = spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))
    split = MT.split_rows(txns, "p3")
    clf = fit_classifier(split.where(F.col("part") == "train"), "forest", "p3", seed=5)
    scored = clf.predict(split).select("score", "prediction").collect()
    assert any(r["score"] > 0 for r in scored)
    for r in scored:
        assert r["prediction"] == (1.0 if r["score"] > 0.5 else 0.0)
        assert r["score"] in (0.0, 1 / 3, 2 / 3, 1.0)


@pytest.mark.parametrize("kind,layout", [("logistic", "p4"), ("svm", "p3"), ("gbt", "p3"), ("forest", "p3")])
def test_saved_model_predicts_the_same(spark, sf001, scratch, kind, layout):
    txns = spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))
    split = MT.split_rows(txns, layout)
    clf = fit_classifier(split.where(F.col("part") == "train"), kind, layout)
    clf.save(f"{scratch}/m")
    again = FraudClassifier.load(f"{scratch}/m")
    assert again.kind == kind
    a = {r["txn_id"]: (r["prediction"], r["score"]) for r in clf.predict(split).select("txn_id", "prediction", "score").collect()}
    b = {r["txn_id"]: (r["prediction"], r["score"]) for r in again.predict(split).select("txn_id", "prediction", "score").collect()}
    assert a == b


def test_logistic_with_intercept_reaches_minimum_log_loss(spark, sf001):
    train = MT.split_rows(spark.read.parquet(os.path.join(sf001, "card_txn.parquet")), "p4") \
        .where(F.col("part") == "train")
    clf = fit_classifier(train, "logistic", "p4", fit_intercept=True)
    x, y = _matrix(train, "p4")
    x1 = np.hstack([np.ones((len(y), 1)), x])
    w = np.concatenate([[clf.final.intercept], np.array(clf.coefficients)])
    best = _log_loss(_newton(x1, y), x1, y)
    # With an intercept these training rows are separable: the loss has
    # infimum 0, so both fits are judged against an absolute floor too.
    assert _log_loss(w, x1, y) <= best * (1 + 1e-6) + 1e-8


@pytest.mark.parametrize("k", [2, 3, 5])
def test_kmeans_cost_near_best_of_five_seeds(spark, sf001, k):
    from pyspark.ml.clustering import KMeans
    cols = ["Amount", "Time", "Time"]
    txns = spark.read.parquet(os.path.join(sf001, "card_txn.parquet")).where("Amount IS NOT NULL")
    points = cluster_points(txns, cols).cache()
    centres = fit_kmeans(points, k=k, seed=42)
    ours = cluster_costs(points, cols, centres).agg(F.sum("wssse")).first()[0]
    best = min(KMeans(k=k, maxIter=10, initMode="random", seed=s).fit(points).summary.trainingCost
               for s in range(1, 6))
    points.unpersist()
    assert ours <= best * 1.10


def test_fitted_scaling_holdout_counts(spark, sf001):
    row = MT.logreg_fitted_scaling_holdout(spark, sf001).first()
    split = MT.split_rows(spark.read.parquet(os.path.join(sf001, "card_txn.parquet")), "p4")
    parts = {r["part"]: r["count"] for r in split.groupBy("part").count().collect()}
    assert (row["n_train"], row["n_test"]) == (parts["train"], parts["test"])
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    assert row["test_error"] == pytest.approx((row["fp"] + row["fn"]) / row["n_test"])


def test_forest_tries_both_features_at_every_node(spark, sf001):
    split = MT.split_rows(spark.read.parquet(os.path.join(sf001, "card_txn.parquet")), "p3")
    forest = fit_classifier(split.where(F.col("part") == "train"), "forest", "p3")
    assert forest.final.getFeatureSubsetStrategy() == "all"
    assert any(tree.numNodes > 1 for tree in forest.final.trees)
