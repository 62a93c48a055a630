"""Model parameters compiled into column expressions.

Saved models are small (a few weights, centres or tree nodes), so scoring
compiles them into plain arithmetic and ``CASE`` expressions.  The scan,
the features and the score then run in one generated code stage, with no
join, no broadcast and no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(weights: Sequence[float], features: Sequence[Column], intercept: float = 0.0) -> Column:
    """``intercept + sum(w_i * x_i)`` as one arithmetic expression."""
    if len(weights) != len(features):
        raise ValueError(f"{len(weights)} weights for {len(features)} features")
    expr = F.lit(float(intercept))
    for w, x in zip(weights, features):
        expr = expr + F.lit(float(w)) * x
    return expr


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def squared_distance(point: Sequence[Column], centre: Sequence[float]) -> Column:
    if len(point) != len(centre):
        raise ValueError(f"point has {len(point)} coordinates, centre {len(centre)}")
    expr = F.lit(0.0)
    for x, c in zip(point, centre):
        diff = x - F.lit(float(c))
        expr = expr + diff * diff
    return expr


def nearest_centre(point: Sequence[Column], centres: Sequence[Sequence[float]],
                   ids: Sequence[int] | None = None) -> tuple[Column, Column]:
    """``(cluster id, squared distance)`` of the nearest centre.

    Ties go to the centre listed first (the lowest id when ``centres`` is in
    id order): the least pair of distance and place wins.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    ids = list(range(len(centres))) if ids is None else list(ids)
    best = F.array_min(F.array(*[F.struct(squared_distance(point, c).alias("d2"), F.lit(place).alias("place"),
                                          F.lit(int(i)).alias("id"))
                                 for place, (c, i) in enumerate(zip(centres, ids))]))
    return best["id"].cast("int"), best["d2"]


def nearest_centre_columns(point: Sequence[Column], centres: Sequence[Sequence[Column]]) -> Column:
    """0-based index of the nearest of centres given as columns; ties to the lower index."""
    def d2(c: Sequence[Column]) -> Column:
        expr = F.lit(0.0)
        for x, y in zip(point, c):
            expr = expr + (x - y) * (x - y)
        return expr
    best = F.array_min(F.array(*[F.struct(d2(c).alias("d2"), F.lit(i).alias("id")) for i, c in enumerate(centres)]))
    return best["id"].cast("int")


def tree_expression(nodes: Mapping[int, Mapping], features: Sequence[Column], node_id: int = 1,
                    depth: int = 0) -> Column:
    """A decision tree as nested ``CASE`` expressions.

    ``nodes`` maps node id to a dict with ``feature``, ``threshold``,
    ``left_id``, ``right_id`` (inner nodes) or ``leaf_value`` (leaves).
    Inner nodes go left when ``features[feature] <= threshold``.  Node ids
    follow heap numbering (root 1, children 2n and 2n + 1).
    """
    if depth > 64:
        raise ValueError("tree deeper than 64 levels or cyclic")
    node = nodes.get(node_id)
    if node is None:
        raise ValueError(f"tree has no node {node_id}")
    if node.get("feature") is None:
        return F.lit(float(node["leaf_value"]))
    x = features[int(node["feature"])]
    # Children are numbered 2n and 2n + 1; a missing child id falls back to that numbering.
    left_id = node.get("left_id")
    right_id = node.get("right_id")
    left = tree_expression(nodes, features, int(left_id if left_id is not None else 2 * node_id), depth + 1)
    right = tree_expression(nodes, features, int(right_id if right_id is not None else 2 * node_id + 1),
                            depth + 1)
    return F.when(x <= F.lit(float(node["threshold"])), left).otherwise(right)
