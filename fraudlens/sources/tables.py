"""Typed tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed card transactions: txn_id, Time, V1..V28, Amount, Class."""
    return read_table(spark, root, "card_txn")


def stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_predictions")


def linear_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "linear_models")


def kmeans_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kmeans_models")


def tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tree_nodes")
