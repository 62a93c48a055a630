"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored


def _toward_least(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the least node next to it."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def _toward_parent(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the least of them; links must point from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
            .unionAll(least.select("a", F.col("least").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its least node.

    Alternates the two steps until the links no longer change, which leaves
    one star per component.  Only minimums are gathered by node, so a node
    with any number of links is safe; each round is written out and compared
    by a checksum.  Null links are ignored.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(links)
    while before[0]:
        links = stored(_toward_parent(_toward_least(links)), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(links.select("b", "b").distinct()))
