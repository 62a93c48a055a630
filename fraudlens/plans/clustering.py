"""Clustering job on raw CSV exports.

Reads the export files, quarantines bad lines, fits two-cluster k-means on
unscaled ``[Amount, Time, Time]`` points from random starts, numbers the
clusters by ascending centre, writes the centres, per-cluster costs and
Amount x Time grid counts for the scatter plot (bounded by the grid, not
by the number of points).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.layouts import CLUSTER_COLUMNS
from fraudlens.functions.vectors import nearest_centre
from fraudlens.operators.training import cluster_costs, cluster_points, fit_kmeans
from fraudlens.plans.holdout import data_rows, parse_exports

CLUSTER_SCHEMA = "cluster_id int, centre array<double>, n_points bigint, sum_distance double, wssse double"


def kmeans_cluster_exports(spark: SparkSession, export_root: str, out_root: str, k: int = 2, seed: int = 42,
                           restarts: int = 3, amount_width: float = 100.0, time_height: float = 3600.0,
                           columns: Sequence[str] = CLUSTER_COLUMNS) -> DataFrame:
    data = data_rows(parse_exports(spark, export_root, out_root))
    points = cluster_points(data.select("Amount", "Time"), columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fit_kmeans(points, k, seed, restarts=restarts)
        spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "cluster_id int, centre array<double>") \
            .write.mode("overwrite").parquet(f"{out_root}/centres")
        cluster, _ = nearest_centre([F.col(c) for c in columns], centres)
        (points.select(cluster.alias("cluster_id"),
                       F.floor(F.col("Amount") / F.lit(float(amount_width))).cast("bigint").alias("amount_bin"),
                       F.floor(F.col("Time") / F.lit(float(time_height))).cast("bigint").alias("time_bin"))
         .groupBy("cluster_id", "amount_bin", "time_bin").agg(F.count(F.lit(1)).alias("n_points"))
         .write.mode("overwrite").parquet(f"{out_root}/scatter_grid"))
        costs = {r["cluster_id"]: r for r in cluster_costs(points, columns, centres).collect()}
    finally:
        points.unpersist()
    rows = []
    for i, c in enumerate(centres):
        r = costs.get(i)
        rows.append((i, c, int(r["n_points"]) if r else 0, float(r["sum_distance"]) if r else 0.0,
                     float(r["wssse"]) if r else 0.0))
    spark.createDataFrame(rows, CLUSTER_SCHEMA).write.mode("overwrite").parquet(f"{out_root}/clusters")
    return spark.read.parquet(f"{out_root}/clusters")
