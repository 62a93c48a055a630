"""Linear SVM through the origin: hinge loss plus an L2 penalty, solved on Spark.

Objective (labels 0/1 read as -1/+1, ``s = 2y - 1``)::

    mean(max(0, 1 - s * w.x)) + (reg / 2) * |w|^2

L-BFGS on the exact hinge stalls at kinks, and unscaled features (time in
seconds next to scaled amounts) make that worse, so the solver minimises a
smoothed hinge (quadratic within ``delta`` of the kink) by damped Newton
steps, shrinking ``delta`` towards zero and warm-starting each stage.  The
smoothed loss is within ``delta / 2`` of the hinge everywhere, so the last
stage is within ``5e-5`` of the exact objective.

Every function, gradient and Hessian evaluation is one Spark aggregation
over the rows (``1 + d + d(d+1)/2`` sums); only those sums reach the
driver, which solves a ``d x d`` system.  With many features, an expression
per sum would be too much generated code, so each partition multiplies its
rows as one matrix and the partitions' sums are added by place.  Features are rescaled by their
root mean square for conditioning, with the penalty rescaled to match.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMOOTHING_STAGES = (0.1, 1e-3, 1e-4)
#: With more features than this, sums are formed by matrix products.
EXPRESSION_FEATURES = 8


def smoothed_sums(x: np.ndarray, s: np.ndarray, w: np.ndarray, delta: float) -> np.ndarray:
    """Sums over rows ``x`` with signs ``s``: the smoothed hinge, its gradient, then its curvature by rows."""
    short = 1.0 - s * (x @ w)
    curved = (short > 0) & (short < delta)
    loss = np.where(curved, short * short / (2 * delta), np.maximum(short - delta / 2, 0.0))
    slope = -np.clip(short / delta, 0.0, 1.0)
    return np.concatenate([[loss.sum()], (slope * s) @ x, (x[curved].T @ x[curved]).ravel() / delta])


def _dot(w: np.ndarray, xs: Sequence[Column]) -> Column:
    expr = F.lit(0.0)
    for wj, x in zip(w, xs):
        expr = expr + F.lit(float(wj)) * x
    return expr


class _Problem:
    def __init__(self, df: DataFrame, feature_cols: Sequence[str], label_col: str, reg: float):
        self.d = len(feature_cols)
        self.reg = reg
        rms = df.agg(*[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(c) for c in feature_cols],
                     F.count(F.lit(1)).alias("__n")).first()
        self.n = int(rms["__n"])
        if self.n == 0:
            raise ValueError("no training rows")
        self.sigma = np.array([float(rms[c]) if rms[c] else 1.0 for c in feature_cols])
        self.xs = [F.col(c) / F.lit(float(s)) for c, s in zip(feature_cols, self.sigma)]
        self.s = F.col(label_col) * F.lit(2.0) - F.lit(1.0)
        self.df = df
        self.penalty = reg * np.ones(self.d) / self.sigma ** 2

    def evaluate(self, w: np.ndarray, delta: float) -> tuple[float, np.ndarray, np.ndarray]:
        """Smoothed objective, gradient and Hessian at ``w`` (scaled space), in one pass."""
        if self.d > EXPRESSION_FEATURES:
            return self._evaluate_by_matrix(w, delta)
        z = self.s * _dot(w, self.xs)
        lo = 1.0 - delta
        h = (F.when(z >= 1.0, F.lit(0.0))
             .when(z > lo, (F.lit(1.0) - z) * (F.lit(1.0) - z) / F.lit(2.0 * delta))
             .otherwise(F.lit(1.0) - z - F.lit(delta / 2.0)))
        d1 = (F.when(z >= 1.0, F.lit(0.0))
              .when(z > lo, -(F.lit(1.0) - z) / F.lit(delta))
              .otherwise(F.lit(-1.0)))
        d2 = F.when((z < 1.0) & (z > lo), F.lit(1.0 / delta)).otherwise(F.lit(0.0))
        aggs = [F.sum(h).alias("h")]
        aggs += [F.sum(d1 * self.s * x).alias(f"g{j}") for j, x in enumerate(self.xs)]
        pairs = [(j, k) for j in range(self.d) for k in range(j, self.d)]
        aggs += [F.sum(d2 * self.xs[j] * self.xs[k]).alias(f"h{j}_{k}") for j, k in pairs]
        r = self.df.agg(*aggs).first()
        obj = r["h"] / self.n + 0.5 * float(np.sum(self.penalty * w * w))
        grad = np.array([r[f"g{j}"] / self.n for j in range(self.d)]) + self.penalty * w
        hess = np.diag(self.penalty).astype(float)
        for j, k in pairs:
            v = r[f"h{j}_{k}"] / self.n
            hess[j, k] += v
            if j != k:
                hess[k, j] += v
        return obj, grad, hess

    def _evaluate_by_matrix(self, w: np.ndarray, delta: float) -> tuple[float, np.ndarray, np.ndarray]:
        def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + len(w) + len(w) ** 2)
            for batch in batches:
                *x, s = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                total += smoothed_sums(np.column_stack(x), s, w, delta)
            yield pa.record_batch({"place": pa.array(np.arange(len(total))), "total": pa.array(total)})

        scaled = self.df.select(*[x.alias(f"x{j}") for j, x in enumerate(self.xs)], self.s.alias("s"))
        sums = scaled.mapInArrow(partition_sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        mean = np.zeros(1 + self.d + self.d ** 2)
        for row in sums.collect():
            mean[row["place"]] = row["total"] / self.n
        loss, grad, hess = mean[0], mean[1:1 + self.d], mean[1 + self.d:].reshape(self.d, self.d)
        return (float(loss + 0.5 * np.sum(self.penalty * w * w)), grad + self.penalty * w, hess + np.diag(self.penalty))


def fit_linear_svm(df: DataFrame, feature_cols: Sequence[str], label_col: str = "label",
                   reg: float = 0.01, max_steps: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Coefficients (original feature space) minimising mean hinge + reg/2 |w|^2.

    Newton steps are capped by a trust radius that grows after good steps
    and shrinks after rejected ones, so near-singular Hessians (points on
    the linear part of the loss) cost no long line searches.
    """
    data = df.select(*feature_cols, label_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prob = _Problem(data, feature_cols, label_col, reg)
        w = np.zeros(prob.d)
        radius = 10.0
        for delta in SMOOTHING_STAGES:
            obj, grad, hess = prob.evaluate(w, delta)
            for _ in range(max_steps):
                ridge = 1e-12 * max(1.0, float(np.trace(hess)))
                try:
                    step = -np.linalg.solve(hess + ridge * np.eye(prob.d), grad)
                except np.linalg.LinAlgError:
                    step = -grad
                if float(-grad @ step) <= 0.0:
                    step = -grad
                norm = float(np.linalg.norm(step))
                capped = norm > radius
                if capped:
                    step = step * (radius / norm)
                decrement = float(-grad @ step)
                if decrement <= tol * max(1.0, abs(obj)):
                    break
                c_obj, c_grad, c_hess = prob.evaluate(w + step, delta)
                if c_obj <= obj - 1e-4 * decrement:
                    w, obj, grad, hess = w + step, c_obj, c_grad, c_hess
                    radius = max(radius, 2.0 * min(norm, radius)) if capped or norm > radius / 2 else radius
                else:
                    radius = min(radius, norm) / 4.0
                    if radius < 1e-12:
                        break
        return w / prob.sigma
    finally:
        data.unpersist()


def hinge_objective(df: DataFrame, feature_cols: Sequence[str], w: Sequence[float], label_col: str = "label",
                    reg: float = 0.01) -> float:
    """The exact objective at ``w``, one aggregation."""
    s = F.col(label_col) * F.lit(2.0) - F.lit(1.0)
    margin = _dot(np.asarray(w, dtype=float), [F.col(c) for c in feature_cols])
    r = df.agg(F.avg(F.greatest(F.lit(0.0), F.lit(1.0) - s * margin)).alias("h")).first()
    return float(r["h"]) + reg / 2.0 * float(np.dot(w, w))
