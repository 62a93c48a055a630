"""Exact ranks, and what they tell: frauds found by a limited review, and features that separate fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.evaluation import cumulative_before, score_counts
from fraudlens.session import stored

REVIEW_PERCENTS = (1, 2, 5, 10, 20, 50, 100)
#: Separations closer than this count as equal.
KS_TOLERANCE = 1e-9


def ranked(rows: DataFrame, group: str, *order: Column) -> DataFrame:
    """The rows with their ``rank`` in their group, from 1, and the ``group_size``.

    The order must tell any two rows of a group apart.  Rows are dealt to
    tasks by ranges of the order, so a group of any size fills as many tasks
    as it needs; a rank is the row's place in its task plus the group's rows
    in earlier tasks.
    """
    spread = rows.repartitionByRange(F.asc(group), *order).sortWithinPartitions(F.asc(group), *order)
    spread = stored(spread.select("*", F.spark_partition_id().alias("chunk"),
                                  F.monotonically_increasing_id().alias("place")), "ranked")
    chunks = spread.groupBy(group, "chunk").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    # Written first, so that its size is known and the rows themselves are not shuffled again.
    offsets = stored(chunks.select(group, "chunk", F.sum("size").over(whole).alias("group_size"),
                                   (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("offset")),
                     "rank-offsets")
    return (spread.join(offsets, [group, "chunk"])
            .select(*rows.columns, (F.col("place") + F.col("offset")).alias("rank"), "group_size"))


def review_capacity(scored: DataFrame, percents: Sequence[int] = REVIEW_PERCENTS) -> DataFrame:
    """Frauds, and their amount, among the most suspicious ``percents`` of each model's transactions.

    ``scored`` holds ``(model_id, txn_id, score, label, amount)``; rows with
    a null score or another label than 0 or 1 are left out.  Shares are
    rounded up to whole transactions, and equal scores go by transaction id.
    """
    usable = scored.where(F.col("score").isNotNull() & F.col("label").isin(0.0, 1.0))
    rows = ranked(usable, "model_id", F.desc("score"), F.asc("txn_id"))
    steps = F.array(*[F.lit(int(p)) for p in sorted(percents)])
    reviewed = lambda p: F.floor((p * F.col("group_size") + 99) / 100)
    # A row counts from the smallest review that reaches it; the sums of at most one row a step are then added up.
    fraud = F.col("label") == 1.0
    found = (rows.withColumn("step", F.get(F.filter(steps, lambda p: reviewed(p) >= F.col("rank")), 0))
             .groupBy("model_id", "group_size", "step")
             .agg(F.count_if(fraud).alias("n_fraud"),
                  F.sum(F.when(fraud, F.coalesce("amount", F.lit(0.0))).otherwise(0.0)).alias("fraud_amount")))
    return (found.withColumn("percent", F.explode(F.filter(steps, lambda p: p >= F.col("step"))))
            .groupBy("model_id", "group_size", "percent")
            .agg(F.sum("n_fraud").alias("n_fraud"), F.sum("fraud_amount").alias("fraud_amount"))
            .select("model_id", "percent", reviewed(F.col("percent")).alias("n_reviewed"), "n_fraud", "fraud_amount"))


def rank_features(txns: DataFrame, names: Sequence[str], label: str = "Class") -> DataFrame:
    """How well each column alone separates fraud: ROC area, greatest distance of the two distributions, and rank.

    Null and non-finite values are left out for their own column only.  Every
    column has a row; without rows of both labels its measures are null.
    """
    # Columns go by number until the end, as numbers take less to shuffle and sort than names.
    values = txns.where(F.col(label).isin(0.0, 1.0)).select(F.col(label).alias("label"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("model_id"),
                 F.when(F.abs(F.col(name)) < float("inf"), F.col(name).cast("double")).alias("score"))
        for k, name in enumerate(names)])))
    counts = cumulative_before(score_counts(values), descending=False, chunks=None)
    frauds, genuine = [F.nullif(F.col(c), F.lit(0)).cast("double") for c in ("pos_total", "neg_total")]
    apart = F.abs((F.col("pos_before") + F.col("n_pos")) / frauds - (F.col("neg_before") + F.col("n_neg")) / genuine)
    wins = F.col("n_pos").cast("double") * (F.col("neg_before") + 0.5 * F.col("n_neg"))
    measured = counts.groupBy("model_id").agg(
        F.max("pos_total").alias("n_fraud"), F.max("neg_total").alias("n_genuine"),
        F.sum(wins / frauds / genuine).alias("roc_area"), F.max(apart).alias("ks"))
    columns = txns.sparkSession.range(len(names)).select(
        F.col("id").cast("int").alias("model_id"), F.get(F.array(*map(F.lit, names)), F.col("id")).alias("feature"))
    every = F.collect_list("ks").over(Window.partitionBy(F.lit(0)))
    better = F.size(F.filter(every, lambda other: other > F.col("ks") + KS_TOLERANCE))
    return (columns.join(measured, "model_id", "left").na.fill(0, ["n_fraud", "n_genuine"])
            .select("feature", "n_fraud", "n_genuine", "roc_area", "ks",
                    F.when(F.col("ks").isNotNull(), 1 + better).cast("int").alias("rank")))
