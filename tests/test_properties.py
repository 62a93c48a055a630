"""Randomised properties checked in one Spark job each: CSV fields, decimal tokens, split stability."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from fraudlens.functions.hashing import unit_hash
from fraudlens.functions.parsing import csv_fields, is_decimal

PIECES = ["1", "-2.5", "+.5", "3.", "1e+05", "1.23456e+05", "NA", "#VALUE!", "null", "1.2.3", "--", "", " 7 ",
          "nan", "inf", "1e", "x y"]


def _make_field(rng: random.Random) -> tuple[str, str]:
    """A raw CSV field and the value it should parse to (made-up test values)."""
    value = rng.choice(PIECES)
    if rng.random() < 0.3:
        quoted = f'"{value}"'
        if rng.random() < 0.2:
            quoted = f'"{value},{value}"'
            value = f"{value},{value}"
        pad = " " * rng.randint(0, 2)
        return pad + quoted + pad, value.strip()
    return value, value.strip()


def test_csv_fields_match_a_plain_splitter(spark):
    rng = random.Random(11)
    cases = []
    for _ in range(400):
        parts = [_make_field(rng) for _ in range(rng.randint(1, 35))]
        cases.append((",".join(raw for raw, _ in parts), [clean for _, clean in parts]))
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i][0]


def test_decimal_check_matches_python_rule(spark):
    rng = random.Random(5)
    alphabet = "0123456789+-.eE xan"
    tokens = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(3000)]
    pattern = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = {r["t"]: r["ok"] for r in df.select("t", is_decimal(F.col("t")).alias("ok")).collect()}
    for t in tokens:
        want = pattern.fullmatch(t) is not None
        assert got[t] == want, repr(t)
        if want:
            float(t)


def test_split_numbers_are_uniform_and_stable(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("k"))
    u = df.select(unit_hash(F.col("k")).alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u"), F.count_if(F.col("u") < 0.7)).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.01
    assert abs(stats[3] / 20000 - 0.7) < 0.01
    again = df.repartition(7).select("k", unit_hash(F.col("k")).alias("u"))
    first = {r["k"]: r["u"] for r in df.select("k", unit_hash(F.col("k")).alias("u")).collect()}
    assert all(first[r["k"]] == r["u"] for r in again.collect())
