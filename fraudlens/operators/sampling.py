"""Repeatable splits and row caps.

Splits hash each row's own key, so the assignment survives repartitioning,
re-reads and executor loss, and never needs a seed held by one process.
Caps keep the rows with the smallest ordering key; a large cap is reached
through a distributed threshold instead of a single-task sort of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.hashing import split_part, unit_hash


def train_test_split(df: DataFrame, key: str = "txn_id", weights: Sequence[float] = (0.7, 0.3),
                     salt: str = "split") -> DataFrame:
    """Add ``u`` (hash of the key) and ``part`` ('train' or 'test')."""
    u = unit_hash(F.col(key), salt)
    return (df.withColumn("u", u)
            .withColumn("part", split_part(F.col("u"), weights, ("train", "test"))))


def smallest_n(df: DataFrame, n: int, key: str) -> DataFrame:
    """The ``n`` rows with the smallest value of a unique, non-null key.

    An approximate quantile of the key gives a threshold that keeps slightly more than
    ``n`` rows; only those rows reach the final top-k, so no task ever
    holds more than about ``n`` rows however large the table is.
    """
    if n <= 0:
        return df.limit(0)
    total = df.count()
    if total <= n:
        return df
    fraction = min(1.0, n / total * 1.02 + 1e-4)
    while True:
        threshold = df.agg(F.percentile_approx(F.col(key), F.lit(fraction), F.lit(100_000))).first()[0]
        kept = df.where(F.col(key) <= F.lit(threshold))
        if fraction >= 1.0 or kept.count() >= n:
            break
        fraction = min(1.0, fraction * 1.25 + 1e-3)
    return kept.orderBy(F.col(key)).limit(n)


def head_rows(df: DataFrame, n: int = 1000, key: str = "txn_id") -> DataFrame:
    """The first ``n`` rows in arrival order (smallest key), all columns unchanged."""
    return smallest_n(df, n, key)


def capped_split(df: DataFrame, caps: Sequence[int] = (180_000, 78_000), key: str = "txn_id",
                 weights: Sequence[float] = (0.7, 0.3), salt: str = "split") -> DataFrame:
    """Hash split, then keep at most ``caps[i]`` rows of each part (smallest key first)."""
    split = train_test_split(df, key, weights, salt)
    parts = []
    for name, cap in zip(("train", "test"), caps):
        parts.append(smallest_n(split.where(F.col("part") == name), cap, key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
