"""Splits are disjoint, complete and partition-independent; caps keep the smallest keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from fraudlens.operators import sampling as SA


def test_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "txn_id")
    a = {r["txn_id"]: r["part"] for r in SA.train_test_split(df.repartition(1)).collect()}
    b = {r["txn_id"]: r["part"] for r in SA.train_test_split(df.repartition(13)).collect()}
    assert a == b and len(a) == 5000
    share = sum(1 for p in a.values() if p == "train") / len(a)
    assert 0.67 < share < 0.73


def test_weights_are_normalised(spark):
    df = spark.range(0, 4000).withColumnRenamed("id", "txn_id")
    parts = SA.train_test_split(df, weights=(0.8, 0.1)).groupBy("part").count().collect()
    share = {r["part"]: r["count"] for r in parts}
    assert abs(share["train"] / 4000 - 8 / 9) < 0.03


def test_smallest_n_is_exact(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).alias("txn_id")).repartition(9)
    got = sorted(r["txn_id"] for r in SA.smallest_n(df, 1234, "txn_id").collect())
    want = sorted(r["txn_id"] for r in df.collect())[:1234]
    assert got == want


def test_capped_split_caps_each_part(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "txn_id")
    out = SA.capped_split(df, caps=(100, 50))
    counts = {r["part"]: r["count"] for r in out.groupBy("part").count().collect()}
    assert counts == {"train": 100, "test": 50}
    split = SA.train_test_split(df)
    first_test = sorted(r["txn_id"] for r in split.where("part = 'test'").collect())[:50]
    assert sorted(r["txn_id"] for r in out.where("part = 'test'").collect()) == first_test
