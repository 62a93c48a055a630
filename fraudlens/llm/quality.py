"""Document quality, scored by a kernel classifier over document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics;
the ridge weights solve normal equations summed over partitions; isotonic
regression turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.samples import held_out, labelled_sample
from fraudlens.llm.words import SPACE, word_hashes
from fraudlens.sources.tables import read_table

SAMPLE_PER_CLASS = 6_000
FOURIER_FEATURES = 384
KERNEL_WIDTH = 3.0
PENALTY = 1e-3
_SUM_PARTITIONS = 16
_ROWS = 500

_LOWER = np.zeros(256, dtype=bool)
_LOWER[97:123] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_COMMON = np.zeros(256, dtype=bool)
_COMMON[[ord(c) for c in ".,;:'\"()-"]] = True
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[33:127] = True
_SYMBOL &= ~(_LOWER | _UPPER | _DIGIT | _COMMON)


def document_statistics(text: str | None) -> list[float]:
    """Shares of character kinds, word lengths and repetition in a whole text; all 0 for a text without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(raw)
    if not len(words):
        return [0.0] * 17
    data = np.frombuffer(raw, dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    n, n_words = len(data), len(words)
    space = SPACE[data]
    ends = data[np.flatnonzero(~space & np.concatenate((space[1:], [True])))]
    _, times = np.unique(words, return_counts=True)
    pairs = words[1:] * np.uint64(3) + words[:-1]
    lines = [line for line in raw.split(b"\n") if line]
    share = lambda mask: counts[mask].sum() / n
    return [
        np.log1p(n_words) / 10,
        share(_UPPER), share(_DIGIT), np.sqrt(share(_COMMON)), np.sqrt(share(_SYMBOL)),
        np.sqrt(counts[33] / n), np.sqrt(counts[124] / n), share(np.arange(256) >= 128),
        (n - space.sum()) / n_words / 10,
        len(times) / n_words, np.log(len(times)) / max(np.log(n_words), 1e-9) if n_words > 1 else 1.0,
        times.max() / n_words,
        np.mean(words[1:] == words[:-1]) if n_words > 1 else 0.0,
        len(np.unique(pairs)) / len(pairs) if len(pairs) else 1.0,
        np.mean(_SYMBOL[ends]), np.mean(_COMMON[ends]),
        len(set(lines)) / len(lines) if lines else 1.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, Fourier frequencies and phases, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    values: np.ndarray

    def fourier(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases)),
                          np.ones((len(z), 1))])

    def raw_score(self, texts: pd.Series) -> np.ndarray:
        rows = np.array([document_statistics(t) for t in texts], dtype=float).reshape(len(texts), -1)
        # A few rows at a time, as their Fourier features take far more room than their statistics.
        parts = [self.fourier(rows[at:at + _ROWS]) @ self.weights for at in range(0, len(rows), _ROWS)]
        return np.concatenate([np.empty(0), *parts])

    def probability(self, texts: pd.Series) -> np.ndarray:
        return np.interp(self.raw_score(texts), self.bounds, self.values)


def train_quality_model(sample: DataFrame, fourier_features: int = FOURIER_FEATURES, width: float = KERNEL_WIDTH,
                        penalty: float = PENALTY, seed: int = 7) -> QualityModel:
    """Fit the classifier on ``(doc_id, text, label)`` rows.

    Four fifths of the sample, by a hash of the id, fit the ridge; the rest
    calibrate it.  Classes weigh alike in the ridge.  Each partition sums its
    share of the normal equations, so only matrices of fixed size reach the
    driver.  An empty sample gives the score 0.5 to every text.
    """
    statistics = F.pandas_udf(lambda texts: pd.Series([document_statistics(t) for t in texts], dtype=object),
                              "array<double>")
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(5)) == 0
    rows = (sample.select(statistics("text").alias("x"), F.col("label").cast("double").alias("y"),
                          calibrating.alias("calibrating"))
            .repartition(_SUM_PARTITIONS).persist())
    size = len(document_statistics(None))
    moments = rows.select(F.col("y"), *[F.col("x")[i].alias(f"x{i}") for i in range(size)]).agg(
        F.count("*").alias("n"), F.sum("y").alias("ones"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)],
        *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(size)]).first()
    n = moments["n"]
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.maximum([moments[f"s{i}"] or 0.0 for i in range(size)], 1e-3)
    rng = np.random.default_rng(seed)
    empty = QualityModel(mean, scale, rng.normal(size=(size, fourier_features)) / width,
                         rng.uniform(0, 2 * np.pi, fourier_features), np.zeros(fourier_features + 1),
                         np.array([0.0]), np.array([0.5 if not n else moments["ones"] / n]))
    if not n or moments["ones"] in (0, n):
        return empty
    weight = {1.0: 0.5 / moments["ones"], 0.0: 0.5 / (n - moments["ones"])}

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((fourier_features + 1, fourier_features + 2))
        for batch in batches:
            if len(batch):
                phi = empty.fourier(np.stack(batch["x"]))
                w = batch["y"].map(weight).to_numpy()[:, None]
                total += phi.T @ (w * np.hstack([phi, batch["y"].to_numpy()[:, None]]))
        yield pd.DataFrame({"total": [total.tobytes()]})

    parts = rows.where("not calibrating").select("x", "y").mapInPandas(sums, "total binary").collect()
    total = sum(np.frombuffer(p["total"]).reshape(fourier_features + 1, -1) for p in parts)
    ridge = penalty * np.eye(fourier_features + 1)
    model = QualityModel(mean, scale, empty.frequencies, empty.phases,
                         np.linalg.solve(total[:, :-1] + ridge, total[:, -1]), empty.bounds, empty.values)
    raw = F.pandas_udf(lambda xs: pd.Series(model.fourier(np.stack(xs)) @ model.weights if len(xs) else [],
                                            dtype=float), "double")
    scored = rows.where("calibrating").select(raw("x").alias("features"), F.col("y").alias("label"))
    if scored.isEmpty():
        bounds, values = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        steps = IsotonicRegression().fit(scored)
        bounds, values = steps.boundaries.toArray(), steps.predictions.toArray()
    rows.unpersist()
    return QualityModel(mean, scale, model.frequencies, model.phases, model.weights, bounds, values)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The calibrated probability that a text is of good quality; a null text counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(model.probability(texts), dtype=float), "double")(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from labelled documents outside the held-out third."""
    documents = read_table(spark, root, "documents")
    model = train_quality_model(labelled_sample(documents, read_table(spark, root, "labels"), "quality",
                                                SAMPLE_PER_CLASS))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
