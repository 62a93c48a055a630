"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: CRC-32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``per_class`` documents of each class outside the held-out third.

    The choice goes by a hash of the id, so it is the same on every run.  The
    chosen ids number at most twice ``per_class`` and are broadcast, so no
    text is shuffled.  Null labels and ids are left out; a repeated id counts
    once.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id")))
              .dropDuplicates(["doc_id"])
              .withColumn("place", F.xxhash64("doc_id")))
    ends = [usable.where(F.col("label") == c).orderBy("place", "doc_id").limit(per_class) for c in (0, 1)]
    chosen = ends[0].unionAll(ends[1]).select("doc_id", "label")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
