"""Score areas over many rows, old-dated deliveries, many centres, paths in remote stores and trained forests."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.parsing import csv_fields
from fraudlens.functions.vectors import nearest_centre
from fraudlens.operators import evaluation
from fraudlens.plans import incremental, model_training
from fraudlens.sources.csv_export import relative_name


def test_score_areas_are_exact_and_repeatable(spark):
    rng = np.random.default_rng(3)
    n = 60_000
    scores, labels = np.round(rng.normal(size=n), 4), (rng.random(n) < 0.01).astype(float)
    df = spark.createDataFrame([(1, float(s), float(y)) for s, y in zip(scores, labels)],
                               "model_id long, score double, label double").repartition(16)
    order = np.sort(scores[labels == 0])
    positive = scores[labels == 1]
    wins = (np.searchsorted(order, positive, "left") + np.searchsorted(order, positive, "right")) / 2
    want = wins.sum() / len(positive) / len(order)
    for _ in range(3):
        got = evaluation.area_under_roc_scores(df).first()
        assert (got["n_pos"], got["n_neg"]) == (len(positive), len(order))
        assert got["roc_area"] == pytest.approx(want, abs=1e-12)


def test_old_dated_export_is_loaded_once(spark, scratch, tmp_path):
    header = ",".join(["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"])
    row = ",".join(["1.0"] * 31)

    def land(name: str, age_days: float) -> None:
        path = tmp_path / name
        path.write_text(f"{header}\n{row}\n")
        then = time.time() - age_days * 86_400
        os.utime(path, (then, then))

    land("a.csv", 0)
    assert incremental.load_new_exports(spark, str(tmp_path), scratch).count() == 1
    land("b.csv", 30)
    for _ in range(2):
        names = [r["file_name"] for r in incremental.load_new_exports(spark, str(tmp_path), scratch).collect()]
        assert sorted(names) == ["a.csv", "b.csv"]


def test_hundred_centres_plan_quickly_and_ties_go_to_the_first(spark):
    centres = [[float(i // 2)] for i in range(100)]
    start = time.perf_counter()
    cluster, distance = nearest_centre([F.col("id")], centres)
    rows = spark.range(0, 50).select("id", cluster.alias("c"), distance.alias("d"))
    rows.explain()
    assert time.perf_counter() - start < 5
    assert all(r["c"] == 2 * r["id"] and r["d"] == 0 for r in rows.collect())


@pytest.mark.parametrize("root, path", [
    ("hdfs://name:8020/data/in", "hdfs://name:8020/data/in/x/a.csv"), ("/data/in", "hdfs://name:8020/data/in/x/a.csv"),
    ("s3a://bucket/in/", "s3a://bucket/in/x/a.csv"), ("/data/in", "file:///data/in/x/a.csv")])
def test_file_names_are_relative_in_any_store(spark, root, path):
    assert spark.range(1).select(relative_name(F.lit(path), root)).first()[0] == "x/a.csv"


def test_commas_inside_quotes_stay_in_their_field(spark):
    lines = {'a "b,c" d,2': ["a b,c d", "2"], '"1"x,': ["1x", ""], ',"3" , "4,5"': ["", "3", "4,5"]}
    for line, want in lines.items():
        assert spark.range(1).select(csv_fields(F.lit(line))).first()[0] == want


def test_trained_forest_and_boosted_trees_have_splits(spark, sf001):
    for nodes in (model_training.forest_nodes(spark, sf001), model_training.gbt_nodes(spark, sf001)):
        assert nodes.where("feature is not null").count() > 0


def test_elbow_cost_falls_with_more_clusters(spark, sf001):
    rows = model_training.kmeans_elbow(spark, sf001, ks=(2, 4)).orderBy("k").collect()
    assert [r["k"] for r in rows] == [2, 4] and rows[0]["wssse"] > rows[1]["wssse"]
