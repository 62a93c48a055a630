"""Score-based curve areas against brute force, latest-prediction choice, binned ROC bound."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fraudlens.operators import evaluation as EV
from fraudlens.operators.ranking import rank_features


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "txn_id bigint, model_id bigint, label double, prediction double, "
                                       "score double")


def brute_roc(rows):
    pos = [s for _, _, y, _, s in rows if y == 1.0 and s is not None]
    neg = [s for _, _, y, _, s in rows if y == 0.0 and s is not None]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_pr(rows):
    pts = [(s, y) for _, _, y, _, s in rows if s is not None and y in (0.0, 1.0)]
    total_pos = sum(1 for _, y in pts if y == 1.0)
    if not total_pos:
        return None
    area, prev_r, prev_p = 0.0, 0.0, None
    for s in sorted({s for s, _ in pts}, reverse=True):
        tp = sum(1 for x, y in pts if x >= s and y == 1.0)
        flagged = sum(1 for x, _ in pts if x >= s)
        r, p = tp / total_pos, tp / flagged
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def _random_rows(seed, n, n_scores):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1.0 if rng.random() < 0.2 else 0.0
        s = rng.randrange(n_scores) / n_scores + (0.3 if y else 0.0)
        rows.append((i, 1, y, 1.0 if s > 0.5 else 0.0, s))
    # Odd rows: a null score, a label outside {0, 1}.
    rows += [(n + 1, 1, 1.0, 1.0, None), (n + 2, 1, 2.0, 1.0, 0.9)]
    return rows


@pytest.mark.parametrize("seed,n_scores", [(1, 5), (2, 50), (3, 10_000)])
def test_roc_and_pr_from_scores_match_brute_force(spark, seed, n_scores):
    rows = _random_rows(seed, 400, n_scores)
    df = _pairs(spark, rows)
    roc = EV.area_under_roc_scores(df, chunks=7).first()
    pr = EV.area_under_pr_scores(df, chunks=5).first()
    assert roc["roc_area"] == pytest.approx(brute_roc(rows), abs=1e-12)
    assert pr["pr_area"] == pytest.approx(brute_pr(rows), abs=1e-12)
    binned = EV.roc_area_binned(df, 1000).first()
    assert binned["n_thresholds"] <= 1000
    assert abs(binned["roc_area"] - brute_roc(rows)) <= 0.002


def test_areas_null_without_both_classes(spark):
    df = _pairs(spark, [(1, 7, 1.0, 1.0, 0.3), (2, 7, 1.0, 0.0, 0.1)])
    assert EV.area_under_roc_scores(df).first()["roc_area"] is None
    df = _pairs(spark, [(1, 7, 0.0, 1.0, 0.3)])
    assert EV.area_under_pr_scores(df).first()["pr_area"] is None


def test_latest_prediction_ties_go_to_greatest_pred_id(spark):
    t0 = dt.datetime(2024, 3, 3, 1, 0, 0)
    t1 = dt.datetime(2024, 3, 4, 1, 0, 0)
    preds = spark.createDataFrame(
        [(1, 10, 201, t0, 0.1, 0.0), (2, 10, 201, t1, 0.9, 1.0), (3, 10, 201, t1, 0.2, 0.0),
         (4, 11, 201, t0, None, None), (5, 99, 201, t0, 0.5, 1.0)],
        "pred_id bigint, txn_id bigint, model_id bigint, scored_at timestamp, score double, prediction double")
    latest = {r["txn_id"]: r for r in EV.latest_predictions(preds).collect()}
    assert latest[10]["pred_id"] == 3 and latest[10]["score"] == 0.2
    assert latest[11]["score"] is None
    txns = spark.createDataFrame([(10, 1.0), (11, None)], "txn_id bigint, Class double")
    pairs = EV.label_prediction_pairs(preds, txns).collect()
    assert sorted(r["txn_id"] for r in pairs) == [10, 11]


def test_confusion_ignores_null_and_other_values(spark):
    df = _pairs(spark, [(1, 1, 1.0, 1.0, 0.9), (2, 1, 0.0, 1.0, 0.8), (3, 1, None, 1.0, 0.7),
                        (4, 1, 1.0, None, None), (5, 1, 2.0, 1.0, 0.5), (6, 1, 0.0, 0.0, 0.1)])
    c = EV.confusion_counts(df).first()
    assert (c["tp"], c["fp"], c["fn"], c["tn"]) == (1, 1, 0, 1)
    e = EV.error_rate(df).first()
    assert (e["n"], e["errors"]) == (4, 2)


def test_feature_ranking_with_missing_and_repeated_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1.0, 3.0, None, 5.0, 0.0), (1.0, 3.0, None, nan, -0.0), (1.0, nan, None, inf, 2.0), (0.0, 1.0, None, 4.0, 0.0),
            (0.0, 3.0, None, None, 1.0), (0.0, -inf, None, nan, None), (0.0, 1.0, None, -inf, 1.0), (None, 9.0, 1.0, 1.0, 9.0),
            (2.0, 9.0, 1.0, 1.0, 9.0)]
    df = spark.createDataFrame(rows, "Class double, some double, none double, pair double, zeros double")
    got = {r["feature"]: tuple(r)[1:] for r in rank_features(df, ["some", "none", "pair", "zeros"]).collect()}
    assert got["none"] == (0, 0, None, None, None)
    assert got["some"] == (2, 3, pytest.approx(5 / 6), pytest.approx(2 / 3), 2)
    assert got["pair"] == (1, 1, 1.0, 1.0, 1)
    assert got["zeros"] == (3, 3, pytest.approx(4 / 9), pytest.approx(1 / 3), 3)
    alone = rank_features(df.where("Class = 1"), ["some", "none"]).collect()
    assert {tuple(r) for r in alone} == {("some", 2, 0, None, None, None), ("none", 0, 0, None, None, None)}


@pytest.mark.parametrize("descending", [False, True])
def test_counts_before_a_score_with_infinite_scores_and_several_models(spark, descending):
    scores = [float("-inf"), -2.0, 0.0, 0.5, 7.0, float("inf"), float("nan")]
    rows = [(m, s * m, k % 3, k % 2 + 1) for m in (1, 2) for k, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "model_id long, score double, n_pos long, n_neg long")
    got = EV.cumulative_before(df, descending, chunks=4).collect()
    for model in (1, 2):
        own = [r for r in rows if r[0] == model][::-1 if descending else 1]
        want = [(sum(r[2] for r in own[:k]), sum(r[3] for r in own[:k])) for k in range(len(own))]
        found = sorted((r["neg_before"], r["pos_before"]) for r in got if r["model_id"] == model)
        assert [(pos, neg) for neg, pos in found] == want
        assert {(r["pos_total"], r["neg_total"]) for r in got if r["model_id"] == model} == {
            (sum(r[2] for r in own), sum(r[3] for r in own))}
