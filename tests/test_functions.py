"""Column expressions: hashing, number checks, CSV fields, curve areas, vectors, trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.curves import pr_area_from_counts, roc_area_from_counts
from fraudlens.functions.hashing import normalised_cut_points, split_part, unit_hash
from fraudlens.functions.parsing import csv_fields, is_decimal, space_tokens
from fraudlens.functions.vectors import nearest_centre, tree_expression


def test_unit_hash_matches_md5_definition(spark):
    keys = [0, 1, 7300000000001, -5, 123456789012345]
    got = {r["k"]: r["u"] for r in spark.createDataFrame([(k,) for k in keys], "k bigint")
           .select("k", unit_hash(F.col("k")).alias("u")).collect()}
    for k in keys:
        digest = hashlib.md5(f"{k}:split".encode()).hexdigest()
        assert got[k] == int(digest[:8], 16) / 2 ** 32


def test_cut_points_normalise_weights():
    assert normalised_cut_points([0.7, 0.3]) == [0.7]
    assert normalised_cut_points([0.8, 0.1])[0] == pytest.approx(8 / 9)
    with pytest.raises(ValueError):
        normalised_cut_points([0.0, 0.0])


def test_split_part_boundaries(spark):
    df = spark.createDataFrame([(0.0,), (0.6999,), (0.7,), (0.99,)], "u double")
    parts = [r[0] for r in df.select(split_part(F.col("u"))).collect()]
    assert parts == ["train", "train", "test", "test"]


@pytest.mark.parametrize("token,ok", [
    ("1", True), ("-1.5", True), ("+2.", True), (".5", True), ("1e+05", True), ("1.23456e+05", True),
    ("1E-3", True), ("", False), ("NA", False), ("#VALUE!", False), ("null", False), ("1.2.3", False),
    ("--", False), ("NaN", False), ("Infinity", False), ("inf", False), (" 1", False), ("1e", False),
    (".", False), ("e5", False),
])
def test_decimal_check(spark, token, ok):
    assert spark.createDataFrame([(token,)], "t string").select(is_decimal(F.col("t"))).first()[0] is ok


def test_decimal_check_null_is_false(spark):
    assert spark.createDataFrame([(None,)], "t string").select(is_decimal(F.col("t"))).first()[0] is False


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ('"1","2"', ["1", "2"]),
    (' "0.12" , 3 ', ["0.12", "3"]),
    ('"a,b",c', ["a,b", "c"]),
    (",2,3", ["", "2", "3"]),
    ("1,,3,", ["1", "", "3", ""]),
    ("", [""]),
    ("x", ["x"]),
])
def test_csv_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "l string").select(csv_fields(F.col("l"))).first()[0]
    assert got == fields


def test_space_tokens(spark):
    df = spark.createDataFrame([("1.5  2.0",), ("\t1 2 ",)], "l string")
    rows = df.select(space_tokens(F.col("l")).alias("a"), space_tokens(F.col("l"), strip=True).alias("b")).collect()
    assert rows[0]["a"] == ["1.5", "", "2.0"]
    assert rows[1]["b"] == ["1", "2"]


@pytest.mark.parametrize("tp,fp,fn,tn,roc,pr", [
    (2, 1, 2, 5, 0.666667, 0.6),
    (0, 0, 1, 3, 0.5, 0.25),
    (0, 1, 0, 1, 0.0, 0.0),
    (1, 0, 1, 0, 1.0, 1.0),
])
def test_curve_area_golden_cases(spark, tp, fp, fn, tn, roc, pr):
    df = spark.createDataFrame([(tp, fp, fn, tn)], "tp bigint, fp bigint, fn bigint, tn bigint")
    r = df.select(roc_area_from_counts(*[F.col(c) for c in ("tp", "fp", "fn", "tn")]).alias("roc"),
                  pr_area_from_counts(*[F.col(c) for c in ("tp", "fp", "fn", "tn")]).alias("pr")).first()
    assert r["roc"] == pytest.approx(roc, abs=1e-6)
    assert r["pr"] == pytest.approx(pr, abs=1e-6)


def test_nearest_centre_ties_go_to_lowest_id(spark):
    df = spark.createDataFrame([(50.0, 60000.0), (900.0, 140000.0), (0.0, 0.0)], "a double, t double")
    centres = [[50.0, 60000.0, 60000.0], [50.0, 60000.0, 60000.0], [900.0, 140000.0, 140000.0]]
    cluster, d2 = nearest_centre([F.col("a"), F.col("t"), F.col("t")], centres, [0, 1, 2])
    got = [r[0] for r in df.select(cluster).collect()]
    assert got == [0, 2, 0]


def test_tree_expression_goes_left_on_equal(spark):
    nodes = {1: {"feature": 0, "threshold": 1.0, "left_id": 2, "right_id": 3},
             2: {"feature": None, "leaf_value": 10.0}, 3: {"feature": None, "leaf_value": 20.0}}
    df = spark.createDataFrame([(0.5,), (1.0,), (1.5,)], "x double")
    got = [r[0] for r in df.select(tree_expression(nodes, [F.col("x")])).collect()]
    assert got == [10.0, 10.0, 20.0]
