"""Labelled examples and clustering points built from transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.layouts import CLUSTER_COLUMNS, layout_columns, layout_features, no_nulls


def labeled_features(df: DataFrame, layout: str, divisors: Mapping[str, float] | None = None,
                     key: str = "txn_id", label: str = "Class") -> DataFrame:
    """``key, label, features`` for rows with every used column and the label present."""
    used = layout_columns(layout) + [label]
    return (df.where(no_nulls(used))
            .select(key, F.col(label).alias("label"),
                    F.array(*layout_features(layout, divisors)).alias("features")))


def labeled_features_2(df: DataFrame) -> DataFrame:
    """Two-feature examples: ``[Time, Amount / 25691.16]``."""
    return labeled_features(df, "p3")


def labeled_features_30(df: DataFrame) -> DataFrame:
    """Thirty-feature examples: ``[Time, Amount / 25691.16, V1 / d1, ..., V28 / d28]``."""
    return labeled_features(df, "p4")


def cluster_features(df: DataFrame, columns: Sequence[str] = CLUSTER_COLUMNS, key: str = "txn_id",
                     label: str = "Class") -> DataFrame:
    """Unscaled clustering points over the listed columns (repeats allowed)."""
    return (df.where(no_nulls(columns))
            .select(key, F.array(*[F.col(c) for c in columns]).alias("point"),
                    F.col(label).alias("label")))
