"""Toxic documents, found by a character n-gram classifier.

The features are the character n-grams that a text holds, each scaled by its
naive Bayes log-count ratio between toxic and other documents; a logistic
regression weighs them.  Words are lower-cased and joined by single spaces,
so n-grams tell the start and end of a word from its middle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.linear import fit_logistic, sigmoid
from fraudlens.llm.samples import held_out, labelled_sample
from fraudlens.llm.words import SPACE, mix
from fraudlens.sources.tables import read_table

GRAM_BYTES = (4, 5, 6)
SAMPLE_PER_CLASS = 4_000
FEATURES = 1_500
PENALTY = 0.003
_TABLE_BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    """Chosen n-grams (packed into integers) with their weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def _slots(grams: np.ndarray) -> np.ndarray:
    return (mix(grams) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def text_grams(text: str | None) -> Iterator[np.ndarray]:
    """For each n-gram length, the packed n-grams of a whole text in order."""
    raw = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "surrogatepass") + b" ", dtype=np.uint8)
    space = SPACE[raw]
    keep = ~space | np.concatenate(([True], ~space[:-1]))
    data = np.where(space, np.uint8(32), raw)[keep].astype(np.uint64)
    for n in GRAM_BYTES:
        if len(data) < n:
            yield np.empty(0, dtype=np.uint64)
            continue
        packed = data[:len(data) - n + 1].copy()
        for k in range(1, n):
            packed <<= np.uint64(8)
            packed |= data[k:len(data) - n + 1 + k]
        yield packed


class _Lookup:
    """Positions of the chosen n-grams: a table of flags rules out almost all others before an exact search."""

    def __init__(self, grams: np.ndarray):
        self.grams = grams
        self.flags = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.flags[_slots(grams)] = True

    def present(self, text: str | None) -> np.ndarray:
        """Sorted positions of the chosen n-grams that a text holds."""
        if not len(self.grams):
            return np.empty(0, dtype=np.int64)
        found = []
        for grams in text_grams(text):
            likely = grams[self.flags[_slots(grams)]]
            at = np.minimum(np.searchsorted(self.grams, likely), len(self.grams) - 1)
            found.append(at[self.grams[at] == likely])
        return np.unique(np.concatenate(found))


def _distinct_grams(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(np.concatenate(list(text_grams(t)))).astype(np.int64) for t in texts], dtype=object)


def train_toxicity_model(sample: DataFrame, features: int = FEATURES, penalty: float = PENALTY) -> ToxicityModel:
    """Fit the classifier on ``(text, label)`` rows; the sample must be bounded, as it is held on the driver.

    Spark counts in how many toxic and other documents each n-gram occurs.
    The ``features`` n-grams whose counts differ most significantly are kept.
    A sample without both classes gives a model that calls nothing toxic.
    """
    sample = sample.select("text", "label")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.empty(0, dtype=np.uint64), np.empty(0), -10.0)
    grams = F.pandas_udf(_distinct_grams, "array<long>")
    counts = (sample.select("label", F.explode(grams("text")).alias("gram"))
              .groupBy("gram").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
              .where(F.col("all") > 1))
    p, q = (F.col("toxic") + 0.5) / (toxic + 1.0), (F.col("all") - F.col("toxic") + 0.5) / (other + 1.0)
    pooled = (F.col("all") + 1.0) / (toxic + other + 2.0)
    strength = F.abs(p - q) / F.sqrt(pooled * (1 - pooled) * (1.0 / toxic + 1.0 / other) + 1e-12)
    chosen = (counts.select("gram", F.log(p / q).alias("ratio"), strength.alias("strength"))
              .orderBy(F.desc("strength"), "gram").limit(features).toPandas())
    ids = chosen["gram"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(ids)
    ids, ratio = ids[order], chosen["ratio"].to_numpy(float)[order]
    lookup = _Lookup(ids)
    present = F.pandas_udf(lambda texts: pd.Series([lookup.present(t) for t in texts], dtype=object), "array<long>")
    rows = sample.select("label", present("text").alias("present")).toPandas()
    x = np.zeros((len(rows), len(ids)), dtype=np.float32)
    for i, at in enumerate(rows["present"]):
        x[i, at] = ratio[at]
    y = rows["label"].to_numpy(float)
    balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    beta = fit_logistic(x, y, penalty, balance)
    return ToxicityModel(ids, beta[:-1] * ratio, float(beta[-1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic; a null text counts as empty."""
    lookup = _Lookup(model.grams)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sigmoid(model.intercept + model.weights[lookup.present(t)].sum())) for t in texts],
                         dtype=float)

    return F.pandas_udf(score, "double")(text)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents outside the held-out third."""
    documents = read_table(spark, root, "documents")
    model = train_toxicity_model(labelled_sample(documents, read_table(spark, root, "labels"), "toxic",
                                                 SAMPLE_PER_CLASS))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
