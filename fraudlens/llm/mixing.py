"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but no more
than a set number of epochs of its own words; what a full source cannot take
is shared again among the others until none is above its cap.  Documents are
then repeated whole, and a seeded part of each source once more, so that every
source meets its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored
from fraudlens.sources.tables import read_table

MAX_EPOCHS = 2.0
TOTAL_SHARE = 1.5


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``(source, source_size, weight)`` rows; a source without weight gets 0.

    ``level`` is the target per unit of weight.  Each pass clamps the sources
    above their cap and raises the level for the rest, until no further
    source is clamped.  Only sums reach the driver.
    """
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        state = sources.where("weight > 0").agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if state["clamped"] == clamped or not state["open"]:
            break
        clamped, level = state["clamped"], max(level, (total - state["used"]) / state["open"])
    return sources.withColumn("target", F.when(F.col("weight") > 0, F.least(F.col("weight") * level, cap))
                              .otherwise(0.0).cast("double"))


def _place(doc_id: Column, seed: int) -> Column:
    """A document's place in the seeded random order, a 63-bit number."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 1)


def repetition_plan(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Per source its ``epochs`` of whole repetitions and where the documents repeated once more end.

    ``sizes`` holds ``doc_id, source, size`` and ``targets`` holds ``source,
    source_size, target``.  In the seeded order, documents before
    ``last_place`` are taken once more; the one there gives the share
    ``last_share`` of its words, so that the source meets its target.  Sums
    by bucket find that place, so only one bucket per source is sorted.
    """
    place = _place(F.col("doc_id"), seed)
    sizes = sizes.select("source", "size", place.alias("place"), F.shiftright(place, 53).alias("bucket"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    goal = targets.select("source", "source_size", "target", epochs.alias("epochs")).withColumn(
        "extra", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    def turning(groups: DataFrame, by: str, sought: str) -> DataFrame:
        """The group of each source within which the running sum passes ``sought``."""
        before = Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return (groups.withColumn("ahead", F.coalesce(F.sum("words").over(before), F.lit(0)))
                .where(f"ahead <= {sought} and {sought} < ahead + words")
                .select("source", by, "words", (F.col(sought) - F.col("ahead")).alias("left")))

    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words")).join(goal, "source")
    turn = stored(turning(buckets, "bucket", "extra").drop("words"), "mix-turns")
    places = (sizes.join(turn, ["source", "bucket"]).groupBy("source", "place")
              .agg(F.sum("size").alias("words"), F.first("left").alias("sought")))
    last = turning(places, "place", "sought").select(
        "source", F.col("place").alias("last_place"), (F.col("left") / F.col("words")).alias("last_share"))
    everything = F.when(F.col("extra") > 0, F.lit(2**63 - 1)).otherwise(F.lit(-1))
    return stored(goal.join(last, "source", "left").withColumn("last_place", F.coalesce("last_place", everything)),
                  "mix-plan")


def source_key(source: Column) -> Column:
    """A source as text that is never null and sorts by code point, with null after all others."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_sizes(sizes: DataFrame) -> DataFrame:
    """``source, source_size, position``: sources counted from 0 in order of their keys; one row per source."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return totals.withColumn("position", F.row_number().over(Window.orderBy("source")) - 1)


def cycle_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weigh sources by position, repeating ``weights``."""
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (F.col("position") % len(weights) + 1).cast("int")))


def mix(documents: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS,
        seed: int = 0) -> DataFrame:
    """One row per document: ``row`` with all its columns, ``size``, its source's plan, ``whole`` and ``part``.

    ``whole`` counts full repetitions and ``part`` the words of one more.
    Null texts and texts without words have size 0 and are taken as often as
    their source is repeated whole.  Null sources form one source; rows with
    the same id are treated alike.
    """
    size = word_count(F.col("text"))
    sizes = stored(documents.select("doc_id", source_key(F.col("source")).alias("source"), size.alias("size")),
                   "mix-sizes")
    sources = stored(cycle_weights(source_sizes(sizes)), "mix-sources")
    total = (sizes.agg(F.sum("size")).first()[0] or 0) * total_share
    plan = repetition_plan(sizes, water_fill(sources, total, max_epochs), seed)
    place = F.col("place")
    more = (F.when(place < F.col("last_place"), F.col("size"))
            .when(place == F.col("last_place"), F.round(F.col("size") * F.col("last_share")).cast("long")).otherwise(0))
    filled = (F.col("more") > 0) & (F.col("more") >= F.col("size"))
    return (documents.select(F.struct("*").alias("row"), size.alias("size"), _place(F.col("doc_id"), seed).alias("place"),
                             source_key(F.col("source")).alias("source"))
            .join(plan, "source").withColumn("more", more)
            .select("row", "size", "source_size", "target", (F.col("epochs") + filled.cast("long")).alias("whole"),
                    F.when(filled, 0).otherwise(F.col("more")).cast("long").alias("part")))


def repeat_documents(documents: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS,
                     seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as planned, a part of half its words or more counting whole."""
    times = F.col("whole") + ((F.col("part") > 0) & (2 * F.col("part") >= F.col("size"))).cast("long")
    return (mix(documents, total_share, max_epochs, seed)
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's share of a mix half as large again as the table, no source read more than twice."""
    return mix(read_table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.col("part")).alias("taken"), "whole", "part")
