"""Threshold choice, review lists and cross-validation against plain versions."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.layouts import P4_NAMES, fixed_divisors
from fraudlens.operators import alarms
from fraudlens.operators.training import FraudClassifier
from fraudlens.plans import model_selection


def unit(key, salt):
    return int(hashlib.md5(f"{key}:{salt}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture(scope="module")
def tables(spark, sf001):
    txns = spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))
    models = spark.read.parquet(os.path.join(sf001, "linear_models.parquet"))
    return txns, models, txns.toPandas(), models.toPandas()


def plain_margins(txns, model):
    divisors = fixed_divisors(model["layout"])
    names = P4_NAMES if model["layout"] == "p4" else ["Time", "Amount"]
    rows = txns[np.isfinite(txns[names]).all(axis=1)]
    return rows.assign(margin=rows[names].to_numpy() / [divisors[n] for n in names] @ model["weights"] + model["intercept"])


def plain_logistic(x, y, weight, penalty):
    """Intercept and weights with the least weighted mean log loss plus ``penalty / 2 * |w|^2``."""
    x, beta = np.hstack([np.ones((len(x), 1)), x]), np.zeros(x.shape[1] + 1)
    ridge = np.diag([0.0] + [penalty] * (x.shape[1] - 1))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x / weight.sum() + ridge
        beta = beta - np.linalg.solve(curvature, x.T @ (weight * (p - y)) / weight.sum() + ridge @ beta)
    return beta


def test_thresholds_equal_brute_force(spark, sf001, tables):
    _, _, txns, models = tables
    got = {r["model_id"]: r for r in model_selection.choose_alarm_thresholds(spark, sf001).collect()}
    assert len(got) == len(models)
    for _, model in models.iterrows():
        rows = plain_margins(txns[txns["Class"].isin([0, 1])], model)
        training = np.array([unit(i, "split") < 0.7 for i in rows["txn_id"]])
        m, y = rows["margin"].to_numpy(), rows["Class"].to_numpy() == 1
        f1 = lambda t: 2 * (y & (m >= t) & training).sum() / ((m >= t) & training).sum().__add__((y & training).sum())
        best = got[model["model_id"]]
        assert best["train_f1"] == pytest.approx(max(map(f1, m[training & y])))
        flagged = m >= best["threshold"] - 1e-9 * max(1, abs(best["threshold"]))
        assert [best[c] for c in ("tp", "fp", "fn", "tn")] == [
            (~training & flagged & y).sum(), (~training & flagged & ~y).sum(),
            (~training & ~flagged & y).sum(), (~training & ~flagged & ~y).sum()]


def test_threshold_ties_take_the_highest(spark):
    rows = [(1, 5.0, 1.0), (1, 4.0, 0.0), (1, 4.0, 0.0), (1, 3.0, 1.0), (1, 3.0, 1.0), (1, 1.0, 0.0), (2, 1.0, 0.0)]
    # Model 1: F1 is 2/4 at 5, 2/6 at 4 and 6/8 at 3; model 2 has no fraud.
    scored = spark.createDataFrame(rows, "model_id long, score double, label double")
    assert [tuple(r) for r in alarms.choose_thresholds(scored).collect()] == [(1, 3.0, 0.75)]
    tied = spark.createDataFrame([(1, 2.0, 1.0), (1, 1.0, 0.0), (1, 1.0, 0.0), (1, 0.0, 1.0), (1, 0.0, 1.0), (1, 0.0, 0.0),
                                  (1, 0.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.0)],
                                 "model_id long, score double, label double").where("score <> 0 or label <> 1")
    assert alarms.choose_thresholds(tied).first()["threshold"] == 2.0
    assert alarms.choose_thresholds(scored.where("model_id > 2")).count() == 0


def test_review_queue_equals_full_ranking(spark, sf001, tables):
    txns, models, plain, plain_models = tables
    queue = alarms.daily_review_queue(txns, models, 7)
    got = {(r["day"], r["model_id"], r["rank"]): (r["txn_id"], r["margin"]) for r in queue.collect()}
    want = 0
    for _, model in plain_models.iterrows():
        rows = plain_margins(plain, model)
        for day, own in rows.groupby(rows["Time"] // 86_400):
            top = own.sort_values(["margin", "txn_id"], ascending=[False, True]).head(7)
            want += len(top)
            for rank, margin in enumerate(top["margin"], 1):
                assert got[day, model["model_id"], rank][1] == pytest.approx(margin, rel=1e-9)
    assert len(got) == want
    # Tasks cut their rows before the shuffle: one limit below the exchange and one above it.
    plan = queue._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = queue._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in physical and "Final" in physical


def test_alert_reasons_equal_a_plain_ranking(spark, tables):
    txns, models, plain, plain_models = tables
    got = {(r["txn_id"], r["model_id"], r["rank"]): r for r in alarms.alert_reasons(txns, models).collect()}
    want = 0
    for _, model in plain_models.iterrows():
        rows = plain_margins(plain, model)
        names = P4_NAMES if model["layout"] == "p4" else ["Time", "Amount"]
        scaled = rows[names].to_numpy() / [fixed_divisors(model["layout"])[n] for n in names]
        pushes = (scaled - scaled.mean(axis=0)) * model["weights"]
        with np.errstate(over="ignore"):
            score = 1 / (1 + np.exp(-rows["margin"])) if model["kind"] == "logistic" else rows["margin"]
        for at in np.flatnonzero(score > model["threshold"]):
            best = sorted(pushes[at][pushes[at] > 0], reverse=True)[:3]
            want += len(best)
            for rank, push in enumerate(best, 1):
                row = got[rows["txn_id"].iat[at], model["model_id"], rank]
                assert row["contribution"] == pytest.approx(push, rel=1e-6)
                assert row["value"] == rows[row["feature"]].iat[at]
    assert len(got) == want > 0
    assert alarms.alert_reasons(txns.where("txn_id < 0"), models).count() == 0
    assert alarms.alert_reasons(txns, models.where("model_id < 0")).count() == 0


def test_cross_validation_saves_the_best_setting(spark, tables, scratch):
    txns = tables[0]
    rows = model_selection.select_logistic(txns, scratch, penalties=[0.01], fraud_weights=[1.0, 20.0]).collect()
    plain = txns.toPandas()
    plain = plain[np.isfinite(plain[P4_NAMES]).all(axis=1) & plain["Class"].isin([0, 1])]
    assert {r["n"] for r in rows} == {len(plain)} and [r["best"] for r in rows].count(True) == 1
    assert max(rows, key=lambda r: r["f1"])["best"]
    x = plain[P4_NAMES].to_numpy() / [fixed_divisors("p4")[n] for n in P4_NAMES]
    y = plain["Class"].to_numpy()
    fold = np.array([int(3 * unit(i, "fold")) for i in plain["txn_id"]])
    for r in rows:
        weight, tp, fp = np.where(y == 1, r["fraud_weight"], 1.0), 0, 0
        for k in range(3):
            beta = plain_logistic(x[fold != k], y[fold != k], weight[fold != k], r["penalty"])
            flagged = beta[0] + x[fold == k] @ beta[1:] > 0
            tp, fp = tp + (flagged & (y[fold == k] == 1)).sum(), fp + (flagged & (y[fold == k] == 0)).sum()
        assert abs(r["tp"] - tp) <= 2 and abs(r["fp"] - fp) <= 2
    saved = FraudClassifier.load(scratch)
    assert saved.predict(txns.where("V1 is not null").limit(5)).columns[-2:] == ["score", "prediction"]
    assert model_selection.select_logistic(txns.where("txn_id < 0"), f"{scratch}-none").where("n > 0").count() == 0


def plain_isotonic(margin, label):
    """Distinct margins with the values of the closest non-decreasing function."""
    x, at = np.unique(margin, return_inverse=True)
    blocks = []
    for n, total in zip(np.bincount(at), np.bincount(at, label)):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return x, np.concatenate([[total / n] * width for total, n, width in blocks])


def test_calibration_equals_plain_pooling(spark, sf001, tables, scratch):
    _, _, txns, models = tables
    got = {r["model_id"]: r for r in model_selection.calibrate_probabilities(spark, sf001, scratch).collect()}
    logistic = models[models["kind"] == "logistic"]
    assert set(got) == set(logistic["model_id"])
    for _, model in logistic.iterrows():
        rows = plain_margins(txns[txns["Class"].isin([0, 1])], model)
        training = np.array([unit(i, "split") < 0.7 for i in rows["txn_id"]])
        m, y = rows["margin"].to_numpy(), rows["Class"].to_numpy()
        x, g = plain_isotonic(m[training], y[training])
        row = got[model["model_id"]]
        assert (row["n_train"], row["n_test"]) == (training.sum(), (~training).sum())
        assert row["brier_after"] == pytest.approx(np.mean((np.interp(m[~training], x, g) - y[~training]) ** 2), rel=1e-6)
        with np.errstate(over="ignore"):
            assert row["brier_before"] == pytest.approx(np.mean((1 / (1 + np.exp(-m[~training])) - y[~training]) ** 2), rel=1e-6)
    curve = spark.read.parquet(scratch).where(F.col("model_id") == int(logistic["model_id"].iat[0])).orderBy("margin").toPandas()
    assert curve["probability"].is_monotonic_increasing and curve["probability"].between(0, 1).all()


def test_calibration_pools_equal_margins(spark, scratch):
    rows = [(1, 0.0, 1.0, True), (1, 0.0, 0.0, True), (1, 2.0, 1.0, True), (1, 1.0, 1.0, False), (1, -5.0, 0.0, False),
            (2, 1.0, 1.0, True), (3, 1.0, 1.0, False)]
    from fraudlens.operators.calibration import calibrate
    scored = spark.createDataFrame(rows, "model_id long, margin double, label double, training boolean")
    row, = calibrate(scored, scratch).collect()
    assert (row["model_id"], row["n_train"], row["n_test"]) == (1, 3, 2)
    assert row["brier_after"] == pytest.approx((0.25**2 + 0.5**2) / 2)
    assert calibrate(scored.where("model_id > 3"), f"{scratch}-none").count() == 0


def test_replay_trains_on_earlier_periods_only(spark, tables):
    txns, _, plain, _ = tables
    half_days = model_selection.replay_logistic(txns, seconds=43_200).orderBy("period").collect()
    plain = plain[np.isfinite(plain[P4_NAMES]).all(axis=1) & plain["Class"].isin([0, 1])]
    period = plain["Time"] // 43_200
    assert [(r["period"], r["n_train"], r["n_test"]) for r in half_days] == [
        (k, (period < k).sum(), (period == k).sum()) for k in (1, 2, 3)]
    x, y = plain[P4_NAMES].to_numpy() / [fixed_divisors("p4")[n] for n in P4_NAMES], plain["Class"].to_numpy()
    for r in half_days:
        assert r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"]
        before, now = period < r["period"], period == r["period"]
        beta = plain_logistic(x[before], y[before], np.ones(before.sum()), 0.0001)
        flagged = beta[0] + x[now] @ beta[1:] > 0
        assert abs(r["tp"] - (flagged & (y[now] == 1)).sum()) <= 1 and abs(r["fp"] - (flagged & (y[now] == 0)).sum()) <= 1
        assert r["tp"] + r["fn"] == plain.loc[period == r["period"], "Class"].sum()
    # Later labels change nothing; training rows of one label predict that label.
    turned = txns.withColumn("Class", F.when(F.col("Time") < 43_200, 0.0).when(F.col("Time") < 86_400, F.col("Class"))
                             .otherwise(1 - F.col("Class")))
    one = model_selection.replay_logistic(turned, seconds=43_200).where("period = 1").first()
    assert (one["tp"], one["fp"]) == (0, 0)
    again = txns.withColumn("Class", F.when(F.col("Time") < 86_400, F.col("Class")).otherwise(1 - F.col("Class")))
    assert model_selection.replay_logistic(again, seconds=43_200).where("period = 1").first() == half_days[0]
    assert model_selection.replay_logistic(txns.where("txn_id < 0")).count() == 0


@pytest.mark.parametrize("share", [100, 10**9], ids=["bounded", "no first look"])
def test_similar_cases_equal_all_distances(spark, tables, monkeypatch, share):
    from fraudlens.operators import similar_cases
    monkeypatch.setattr(similar_cases, "FIRST_LOOK", share)
    txns, _, plain, _ = tables
    # Some labels are taken away, so that copies and ties meet.
    hidden = txns.withColumn("Class", F.when(F.col("txn_id") % 50 != 7, F.col("Class")))
    names = [n for n in P4_NAMES if n.startswith("V")]
    plain = plain[np.isfinite(plain[names]).all(axis=1)]
    x = plain[names].to_numpy() / [fixed_divisors("p4")[n] for n in names]
    open_case = (plain["txn_id"] % 50 == 7).to_numpy() | plain["Class"].isna().to_numpy()
    ids, label = plain["txn_id"].to_numpy(), plain["Class"].to_numpy()
    got = {(r["txn_id"], r["rank"]): r for r in similar_cases.similar_cases(hidden, 4).collect()}
    assert len(got) == 4 * open_case.sum() > 0
    labels = dict(zip(ids, label))
    for case, place in zip(ids[open_case], x[open_case]):
        apart = np.sqrt(((x[~open_case] - place) ** 2).sum(axis=1))
        for rank, at in enumerate(np.lexsort([ids[~open_case], apart])[:4], 1):
            row = got[case, rank]
            assert row["distance"] == pytest.approx(apart[at], rel=1e-9, abs=1e-12) and row["label"] == labels[row["similar_txn_id"]]
            if apart[at] == 0:
                assert row["similar_txn_id"] == ids[~open_case][at]
    assert similar_cases.similar_cases(hidden.where("txn_id < 0")).count() == 0
    few = similar_cases.similar_cases(hidden.where(F.col("txn_id").isin(ids[open_case][:1].tolist() + ids[~open_case][:2].tolist())))
    assert few.count() == 2


def test_similar_cases_are_compared_in_tiles(spark, tables, monkeypatch):
    from fraudlens.operators import similar_cases
    hidden = tables[0].withColumn("Class", F.when(F.col("txn_id") % 5 != 2, F.col("Class")))
    whole = similar_cases.similar_cases(hidden).orderBy("txn_id", "rank").collect()
    monkeypatch.setattr(similar_cases, "TILE_ROWS", 300)
    tiled = similar_cases.similar_cases(hidden)
    assert tiled.orderBy("txn_id", "rank").collect() == whole and len(whole) > 1_000
    # A join of single rows would compute each distance on its own.
    plan = tiled._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
