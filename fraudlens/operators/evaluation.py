"""Evaluation of stored predictions against true labels.

Pairs are built once: the latest prediction per (transaction, model) by a
single partial aggregation (``max`` of a struct ordered by scored_at, then
pred_id), joined to the labels on txn_id.  Every metric is then one
``groupBy(model_id)`` with map-side partial aggregation, so a model that
holds most of the rows costs one small shuffle.

Score-based curve areas need cumulative counts in score order.  They
first collapse rows to distinct (model, score) counts, range-partition
those by score, and combine per-partition totals (a table bounded by the
number of partitions) with running sums inside each partition; no task
ever holds all of a model's scores.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.curves import confusion_aggregates, pr_area_from_counts, roc_area_from_counts
from fraudlens.session import new_work_dir

PAIR_KEY = ["txn_id", "model_id"]


def latest_predictions(preds: DataFrame) -> DataFrame:
    """One row per (txn_id, model_id): greatest scored_at, ties to the greatest pred_id."""
    latest = F.max(F.struct("scored_at", "pred_id", "score", "prediction")).alias("r")
    return (preds.groupBy(*PAIR_KEY).agg(latest)
            .select(*PAIR_KEY, "r.pred_id", "r.scored_at", "r.score", "r.prediction"))


def label_prediction_pairs(preds: DataFrame, txns: DataFrame) -> DataFrame:
    """Latest predictions paired with labels; predictions naming no transaction are dropped."""
    labels = txns.select("txn_id", F.col("Class").alias("label"))
    return (latest_predictions(preds).join(labels, "txn_id", "inner")
            .select("txn_id", "model_id", "label", "prediction", "score"))


def _labelled(pairs: DataFrame, value: str = "prediction") -> DataFrame:
    return pairs.where(F.col("label").isNotNull() & F.col(value).isNotNull())


def misclassified_rows(pairs: DataFrame) -> DataFrame:
    return (_labelled(pairs).where(F.col("label") != F.col("prediction"))
            .select("txn_id", "model_id", "label", "prediction"))


def error_rate(pairs: DataFrame) -> DataFrame:
    return (_labelled(pairs).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label") != F.col("prediction")).alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("n")))


def confusion_counts(pairs: DataFrame) -> DataFrame:
    return (_labelled(pairs).groupBy("model_id")
            .agg(*confusion_aggregates(F.col("label"), F.col("prediction"))))


def _with_areas(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (counts.withColumn("roc_area", roc_area_from_counts(tp, fp, fn, tn))
            .withColumn("pr_area", pr_area_from_counts(tp, fp, fn, tn)))


def area_under_roc(pairs: DataFrame) -> DataFrame:
    """ROC area of 0/1 predictions, the closed form of the hard-prediction curve."""
    return _with_areas(confusion_counts(pairs)).select("model_id", "roc_area")


def area_under_pr(pairs: DataFrame) -> DataFrame:
    """Precision-recall area of 0/1 predictions."""
    return _with_areas(confusion_counts(pairs)).select("model_id", "pr_area")


#: Chi-square with one degree of freedom exceeds this in 5% of cases by chance.
CHI2_LIMIT = 3.841


def compare_model_pairs(pairs: DataFrame) -> DataFrame:
    """Whether one of every two models really predicts better on the transactions that both have scored.

    McNemar's test: only transactions that just one of the two gets right
    count.  A transaction's verdicts, one a model, meet in one row.
    """
    known = _labelled(pairs).where(F.col("label").isin(0.0, 1.0))
    verdict = F.struct("model_id", (F.col("label") == F.col("prediction")).alias("right"))
    both = (known.groupBy("txn_id").agg(F.collect_list(verdict).alias("verdicts")).where(F.size("verdicts") > 1)
            .select(F.explode("verdicts").alias("a"), "verdicts").select("a", F.explode("verdicts").alias("b"))
            .where("a.model_id < b.model_id"))
    counts = (both.groupBy(F.col("a.model_id").alias("model_a"), F.col("b.model_id").alias("model_b"))
              .agg(F.count("*").alias("n"), F.count_if(F.expr("a.right and not b.right")).alias("only_a_right"),
                   F.count_if(F.expr("b.right and not a.right")).alias("only_b_right")))
    a, b = F.col("only_a_right"), F.col("only_b_right")
    better = F.when(F.col("chi2") > CHI2_LIMIT, F.when(a > b, F.col("model_a")).otherwise(F.col("model_b")))
    return (counts.withColumn("chi2", F.when(a + b > 0, (a - b) * (a - b) / (a + b)))
            .withColumn("better", better))


METRIC_NAMES = ["n", "error_rate", "tp", "fp", "fn", "tn", "roc_area", "pr_area"]


def metrics_report(pairs: DataFrame) -> DataFrame:
    """Every hard-prediction metric per model as long (model_id, metric, value) rows."""
    wide = (_labelled(pairs).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("label") != F.col("prediction")).alias("errors"),
                 *confusion_aggregates(F.col("label"), F.col("prediction"))))
    wide = _with_areas(wide).withColumn("error_rate", F.col("errors") / F.col("n"))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in METRIC_NAMES])
    return wide.select("model_id", F.explode(metrics).alias("m")).select("model_id", "m.metric", "m.value")


def score_counts(pairs: DataFrame) -> DataFrame:
    """Distinct (model_id, score) with positive and negative counts."""
    scored = pairs.where(F.col("score").isNotNull() & F.col("label").isin(0.0, 1.0))
    return (scored.groupBy("model_id", "score")
            .agg(F.count_if(F.col("label") == 1.0).alias("n_pos"),
                 F.count_if(F.col("label") == 0.0).alias("n_neg")))


def cumulative_before(counts: DataFrame, descending: bool, chunks: int | None) -> DataFrame:
    """Add ``pos_before`` / ``neg_before``: counts at scores strictly before each score.

    "Before" means lower scores when ascending, higher when descending.
    ``pos_total`` / ``neg_total`` are the model's counts at all scores.  The
    counts are written out once, and a score's chunk depends only on the
    score and on boundaries computed once, so every use agrees on it.
    """
    spark = counts.sparkSession
    path = new_work_dir(spark, "score-counts")
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)
    chunks = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / chunks for i in range(1, chunks)] or [0.5]
    bounds = counts.agg(F.percentile_approx("score", shares)).first()[0] or []
    limits = sorted({float(b) for b in bounds if math.isfinite(b)}) or [0.0]
    # Finds a chunk by binary search, so that more chunks hardly cost more.
    chunk = Bucketizer(splits=[-math.inf, *limits, math.inf], inputCol="score", outputCol="chunk", handleInvalid="keep")
    # Chunk totals and running sums both start from these rows and use all their columns, so Spark deals them out once.
    # It would deal them twice if a chunk might be null, as the join below then filters one side only.
    dealt = (chunk.transform(counts).withColumn("chunk", F.coalesce(F.col("chunk").cast("int"), F.lit(0)))
             .repartition("model_id", "chunk"))
    towards = F.desc if descending else F.asc
    chunk_totals = (dealt.groupBy("model_id", "chunk")
                    .agg(F.min("score").alias("least"), F.sum("n_pos").alias("c_pos"), F.sum("n_neg").alias("c_neg")))
    whole = Window.partitionBy("model_id")
    earlier = whole.orderBy(towards("least")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(
        "model_id", "chunk",
        F.coalesce(F.sum("c_pos").over(earlier), F.lit(0)).alias("pos_offset"),
        F.coalesce(F.sum("c_neg").over(earlier), F.lit(0)).alias("neg_offset"),
        F.sum("c_pos").over(whole).alias("pos_total"), F.sum("c_neg").over(whole).alias("neg_total"))
    within = Window.partitionBy("model_id", "chunk").orderBy(towards("score")).rowsBetween(
        Window.unboundedPreceding, -1)
    local = dealt.select(
        "model_id", "chunk", "score", "n_pos", "n_neg",
        F.coalesce(F.sum("n_pos").over(within), F.lit(0)).alias("pos_local"),
        F.coalesce(F.sum("n_neg").over(within), F.lit(0)).alias("neg_local"))
    # One offsets row per (model, chunk); adaptive execution broadcasts it when small.
    return (local.join(offsets, ["model_id", "chunk"])
            .select("model_id", "score", "n_pos", "n_neg",
                    (F.col("pos_offset") + F.col("pos_local")).alias("pos_before"),
                    (F.col("neg_offset") + F.col("neg_local")).alias("neg_before"), "pos_total", "neg_total"))


def area_under_roc_scores(pairs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Exact ROC area from continuous scores (Mann-Whitney form, ties count one half)."""
    cum = cumulative_before(score_counts(pairs), descending=False, chunks=chunks)
    per_model = cum.groupBy("model_id").agg(
        F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
        F.sum(F.col("n_pos").cast("double")
              * (F.col("neg_before") + F.lit(0.5) * F.col("n_neg"))).alias("wins"))
    area = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                  F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return per_model.select("model_id", F.col("n_pos").cast("bigint").alias("n_pos"),
                            F.col("n_neg").cast("bigint").alias("n_neg"), area.alias("roc_area"))


def area_under_pr_scores(pairs: DataFrame, chunks: int | None = None) -> DataFrame:
    """Precision-recall area from continuous scores by the trapezoid rule over recall.

    Thresholds are the distinct scores in descending order; the curve starts
    at recall 0 with the precision of the highest score.
    """
    cum = cumulative_before(score_counts(pairs), descending=True, chunks=chunks)
    tp = F.col("pos_before") + F.col("n_pos")
    flagged = tp + F.col("neg_before") + F.col("n_neg")
    prev_flagged = F.col("pos_before") + F.col("neg_before")
    precision = tp / flagged
    prev_precision = F.when(prev_flagged > 0, F.col("pos_before") / prev_flagged).otherwise(precision)
    total_pos = F.col("total_pos")
    step = (F.col("n_pos") / total_pos) * (precision + prev_precision) / F.lit(2.0)
    # One row per model, joined back; adaptive execution broadcasts it when small.
    model_pos = cum.groupBy("model_id").agg(F.sum("n_pos").alias("total_pos"))
    area = (cum.join(model_pos, "model_id")
            .groupBy("model_id", "total_pos")
            .agg(F.sum(F.when(total_pos > 0, step)).alias("area")))
    return area.select("model_id", F.when(F.col("total_pos") > 0, F.col("area")).alias("pr_area"))


def roc_area_binned(pairs: DataFrame, max_thresholds: int = 1000, accuracy: int = 20_000) -> DataFrame:
    """ROC area from at most ``max_thresholds`` approximate score quantiles per model.

    Scores are counted per bin between consecutive thresholds (one pass),
    and pairs inside a bin count one half, as ties.  With near-equal-mass
    bins the error is at most about half the largest bin's share of rows.
    """
    if not 1 <= max_thresholds <= 100_000:
        raise ValueError("max_thresholds must be in [1, 100000]")
    scored = pairs.where(F.col("score").isNotNull() & F.col("label").isin(0.0, 1.0))
    probs = [i / (max_thresholds + 1) for i in range(1, max_thresholds + 1)]
    quantiles = (scored.groupBy("model_id")
                 .agg(F.array_distinct(F.sort_array(F.percentile_approx(
                     "score", F.array(*[F.lit(p) for p in probs]), F.lit(accuracy)))).alias("th")))
    # Binary search for the number of thresholds strictly below the score:
    # ceil(log2(max_thresholds + 1)) halvings of the [lo, hi) index window.
    steps = max(1, (max_thresholds + 1).bit_length())
    search = F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size(th)), "
        "(acc, i) -> IF(acc.lo < acc.hi, "
        "  IF(element_at(th, CAST((acc.lo + acc.hi) DIV 2 + 1 AS INT)) < score, "
        "     named_struct('lo', CAST((acc.lo + acc.hi) DIV 2 + 1 AS INT), 'hi', acc.hi), "
        "     named_struct('lo', acc.lo, 'hi', CAST((acc.lo + acc.hi) DIV 2 AS INT))), acc), "
        "acc -> acc.lo)")
    # One threshold array per model; adaptive execution broadcasts it when small.
    binned = (scored.join(quantiles, "model_id")
              .withColumn("bin", search)
              .groupBy("model_id", "bin")
              .agg(F.count_if(F.col("label") == 1.0).alias("n_pos"),
                   F.count_if(F.col("label") == 0.0).alias("n_neg")))
    before = Window.partitionBy("model_id").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wins = (binned.withColumn("neg_before", F.coalesce(F.sum("n_neg").over(before), F.lit(0)))
            .groupBy("model_id")
            .agg(F.sum("n_pos").alias("n_pos"), F.sum("n_neg").alias("n_neg"),
                 F.sum(F.col("n_pos").cast("double")
                       * (F.col("neg_before") + F.lit(0.5) * F.col("n_neg"))).alias("wins")))
    area = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                  F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    sizes = quantiles.select("model_id", F.size("th").alias("n_thresholds"))
    return (wins.join(sizes, "model_id")
            .select("model_id", F.col("n_thresholds").cast("int").alias("n_thresholds"),
                    area.alias("roc_area")))
