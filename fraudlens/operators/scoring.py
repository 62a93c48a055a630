"""Scoring transactions with saved models.

Saved models are tiny (a handful of weights, centres or tree nodes).  They
are read once on the driver, size-checked, and compiled into column
expressions; each transaction row is then expanded into one row per model
by ``explode`` over an array of per-model results.  No join, broadcast or
Python function touches the transactions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.layouts import (
    CLUSTER_COLUMNS,
    layout_columns,
    layout_features,
    no_nulls,
)
from fraudlens.functions.vectors import dot, nearest_centre, sigmoid, tree_expression


def _explode_models(txns: DataFrame, key: str, per_model: list[Column], fields: Sequence[str]) -> DataFrame:
    """One output row per (transaction, model) with a non-null first field."""
    exploded = txns.select(key, F.explode(F.array(*per_model)).alias("m"))
    return exploded.where(F.col("m").isNotNull()).select(key, *[f"m.{f}" for f in fields])


# ---------------------------------------------------------------- linear models

def linear_model_specs(models: DataFrame, kind: str | None = None) -> list[dict]:
    if kind is not None:
        models = models.where(F.col("kind") == kind)
    rows = models.select("model_id", "kind", "layout", "intercept", "weights",
                         "threshold").collect()
    specs = []
    for r in sorted(rows, key=lambda r: r["model_id"]):
        names = layout_columns(r["layout"])
        if len(r["weights"]) != len(names):
            raise ValueError(f"model {r['model_id']}: {len(r['weights'])} weights for layout {r['layout']}")
        specs.append(r.asDict())
    return specs


def _linear_struct(spec: dict, value_name: str) -> Column:
    names = layout_columns(spec["layout"])
    margin = dot(spec["weights"], layout_features(spec["layout"]), spec["intercept"])
    score = sigmoid(margin) if spec["kind"] == "logistic" else margin
    prediction = F.when(score > F.lit(float(spec["threshold"])), F.lit(1.0)).otherwise(F.lit(0.0))
    body = F.struct(F.lit(int(spec["model_id"])).cast("bigint").alias("model_id"),
                    score.alias(value_name), prediction.alias("prediction"))
    return F.when(no_nulls(names), body)


def score_linear(txns: DataFrame, models: DataFrame, kind: str, value_name: str,
                 key: str = "txn_id") -> DataFrame:
    """Score with every saved linear model of a kind (``logistic`` or ``svm``).

    Logistic: probability = sigmoid(intercept + w.x); SVM: margin.
    Prediction is 1.0 when the value is strictly above the model's threshold.
    Rows with a null used column are skipped for that model.
    """
    specs = linear_model_specs(models, kind)
    if not specs:
        return txns.sparkSession.createDataFrame(
            [], f"{key} bigint, model_id bigint, {value_name} double, prediction double")
    return _explode_models(txns, key, [_linear_struct(s, value_name) for s in specs],
                           ["model_id", value_name, "prediction"])


def logreg_predict(txns: DataFrame, models: DataFrame) -> DataFrame:
    return score_linear(txns, models, "logistic", "probability")


def svm_predict(txns: DataFrame, models: DataFrame) -> DataFrame:
    return score_linear(txns, models, "svm", "margin")


# ---------------------------------------------------------------- tree ensembles

def tree_ensemble_specs(nodes: DataFrame, model_id: int) -> list[dict]:
    """``[{tree_id, tree_weight, nodes: {node_id: row}}]`` for one model."""
    rows = nodes.where(F.col("model_id") == model_id).collect()
    trees: dict[int, dict] = defaultdict(lambda: {"nodes": {}})
    for r in rows:
        t = trees[r["tree_id"]]
        t["tree_id"], t["tree_weight"] = r["tree_id"], r["tree_weight"]
        t["nodes"][r["node_id"]] = r.asDict()
    if not trees:
        raise ValueError(f"no tree nodes for model {model_id}")
    return [trees[k] for k in sorted(trees)]


def _tree_outputs(trees: list[dict], features: list[Column]) -> list[tuple[float, Column]]:
    return [(float(t["tree_weight"]), tree_expression(t["nodes"], features)) for t in trees]


def _p3_ready() -> Column:
    return no_nulls(layout_columns("p3"))


def forest_votes(trees: list[dict]) -> tuple[Column, Column]:
    """``(votes, prediction)``: share of trees voting 1.0; majority gives 1.0."""
    outs = _tree_outputs(trees, layout_features("p3"))
    ones = F.lit(0.0)
    for _, out in outs:
        ones = ones + F.when(out == 1.0, F.lit(1.0)).otherwise(F.lit(0.0))
    votes = ones / F.lit(float(len(outs)))
    prediction = F.when(ones > F.lit(len(outs) / 2.0), F.lit(1.0)).otherwise(F.lit(0.0))
    return votes, prediction


def boosted_margin(trees: list[dict]) -> tuple[Column, Column]:
    """``(margin, prediction)``: weighted sum of tree outputs; positive gives 1.0."""
    margin = F.lit(0.0)
    for w, out in _tree_outputs(trees, layout_features("p3")):
        margin = margin + F.lit(w) * out
    return margin, F.when(margin > 0.0, F.lit(1.0)).otherwise(F.lit(0.0))


def forest_predict(txns: DataFrame, nodes: DataFrame, model_id: int = 201, key: str = "txn_id") -> DataFrame:
    votes, prediction = forest_votes(tree_ensemble_specs(nodes, model_id))
    return txns.where(_p3_ready()).select(key, votes.alias("votes"), prediction.alias("prediction"))


def gbt_predict(txns: DataFrame, nodes: DataFrame, model_id: int = 202, key: str = "txn_id") -> DataFrame:
    margin, prediction = boosted_margin(tree_ensemble_specs(nodes, model_id))
    return txns.where(_p3_ready()).select(key, margin.alias("margin"), prediction.alias("prediction"))


def score_all_models(txns: DataFrame, linear: DataFrame, nodes: DataFrame,
                     forest_ids: Sequence[int] = (201,), boosted_ids: Sequence[int] = (202,),
                     key: str = "txn_id") -> DataFrame:
    """One long ``(txn_id, model_id, score, prediction)`` table over every saved classifier."""
    per_model: list[Column] = [_linear_struct(spec, "score") for spec in linear_model_specs(linear)]
    for mid in forest_ids:
        votes, pred = forest_votes(tree_ensemble_specs(nodes, mid))
        per_model.append(F.when(_p3_ready(), F.struct(F.lit(int(mid)).cast("bigint").alias("model_id"),
                                                      votes.alias("score"), pred.alias("prediction"))))
    for mid in boosted_ids:
        margin, pred = boosted_margin(tree_ensemble_specs(nodes, mid))
        per_model.append(F.when(_p3_ready(), F.struct(F.lit(int(mid)).cast("bigint").alias("model_id"),
                                                      margin.alias("score"), pred.alias("prediction"))))
    return _explode_models(txns, key, per_model, ["model_id", "score", "prediction"])


# ---------------------------------------------------------------- k-means models

def kmeans_specs(models: DataFrame) -> dict[int, tuple[list[int], list[list[float]]]]:
    """``model_id -> (cluster ids ascending, centres)``; repeated rows are copies."""
    rows = models.select("model_id", "cluster_id", "centre").collect()
    by_model: dict[int, dict[int, list[float]]] = defaultdict(dict)
    for r in rows:
        by_model[r["model_id"]][r["cluster_id"]] = list(r["centre"])
    out = {}
    for mid in sorted(by_model):
        ids = sorted(by_model[mid])
        out[mid] = (ids, [by_model[mid][i] for i in ids])
    return out


def assign_clusters(txns: DataFrame, models: DataFrame, columns: Sequence[str] = CLUSTER_COLUMNS,
                    keep: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Nearest centre of every saved model: ``keep..., model_id, cluster, d2``.

    Ties go to the lowest cluster id.  Rows with a null point column are left out.
    """
    specs = kmeans_specs(models)
    point = [F.col(c) for c in columns]
    per_model = []
    for mid, (ids, centres) in specs.items():
        cluster, d2 = nearest_centre(point, centres, ids)
        per_model.append(F.struct(F.lit(int(mid)).cast("bigint").alias("model_id"),
                                  cluster.alias("cluster"), d2.alias("d2")))
    base = txns.where(no_nulls(columns))
    return (base.select(*keep, F.explode(F.array(*per_model)).alias("m"))
            .select(*keep, "m.model_id", "m.cluster", "m.d2"))


def kmeans_assign(txns: DataFrame, models: DataFrame) -> DataFrame:
    return assign_clusters(txns, models).select("txn_id", "model_id", "cluster")


def centroid_distance(txns: DataFrame, models: DataFrame) -> DataFrame:
    return (assign_clusters(txns, models)
            .select("txn_id", "model_id", "cluster", F.sqrt("d2").alias("distance")))


def cluster_cost(txns: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: points, sum of unsquared distances, and within-cluster sum of squares."""
    return (assign_clusters(txns, models).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum(F.sqrt("d2")).alias("sum_distance"),
                 F.sum("d2").alias("wssse")))


def cluster_profile(txns: DataFrame, models: DataFrame) -> DataFrame:
    """Per (model, cluster): size, mean amount and time, fraud count and rate."""
    assigned = assign_clusters(txns, models, keep=("txn_id", "Amount", "Time", "Class"))
    return (assigned.groupBy("model_id", "cluster")
            .agg(F.count(F.lit(1)).alias("n_points"), F.avg("Amount").alias("mean_amount"),
                 F.avg("Time").alias("mean_time"),
                 F.count_if(F.col("Class") == 1.0).alias("n_fraud"),
                 F.count("Class").alias("n_labelled"))
            .select("model_id", "cluster", "n_points", "mean_amount", "mean_time", "n_fraud",
                    F.when(F.col("n_labelled") > 0, F.col("n_fraud") / F.col("n_labelled"))
                    .alias("fraud_rate")))


def cluster_scatter_data(txns: DataFrame, models: DataFrame, amount_width: float = 100.0,
                         time_height: float = 3600.0) -> DataFrame:
    """Scatter-plot data as grid-cell counts: bounded by the grid, not the rows."""
    assigned = assign_clusters(txns, models, keep=("txn_id", "Amount", "Time"))
    return (assigned
            .groupBy("model_id", "cluster",
                     F.floor(F.col("Amount") / F.lit(float(amount_width))).cast("bigint").alias("amount_bin"),
                     F.floor(F.col("Time") / F.lit(float(time_height))).cast("bigint").alias("time_bin"))
            .agg(F.count(F.lit(1)).alias("n_points")))


def cluster_scatter_sample(txns: DataFrame, models: DataFrame, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of clustered points for a scatter plot.

    Each (transaction, model) is kept independently with probability
    ``fraction``, decided by a hash of the key and seed, so the sample does
    not depend on partitioning.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    assigned = assign_clusters(txns, models, keep=("txn_id", "Amount", "Time"))
    draw = F.xxhash64(F.col("txn_id"), F.col("model_id"), F.lit(int(seed)))
    # The low 53 bits of a uniform 64-bit hash, over 2^53, are uniform in [0, 1).
    u = F.pmod(draw, F.lit(2 ** 53)).cast("double") / F.lit(float(2 ** 53))
    return (assigned.where(u < F.lit(float(fraction)))
            .select("txn_id", "model_id", F.col("Amount").alias("amount"),
                    F.col("Time").alias("time"), "cluster"))


__all__ = [
    "assign_clusters", "boosted_margin", "centroid_distance", "cluster_cost", "cluster_profile",
    "cluster_scatter_data", "cluster_scatter_sample", "forest_predict",
    "forest_votes", "gbt_predict", "kmeans_assign", "kmeans_specs", "linear_model_specs",
    "logreg_predict", "score_all_models", "score_linear", "svm_predict", "tree_ensemble_specs",
]
