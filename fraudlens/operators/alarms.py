"""Alarm thresholds, review lists and reasons from the margins of saved linear classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.layouts import layout_columns, layout_features
from fraudlens.functions.vectors import dot, sigmoid
from fraudlens.operators.evaluation import cumulative_before, score_counts
from fraudlens.operators.scoring import linear_model_specs

SECONDS_A_DAY = 86_400


def all_finite(names: list[str]) -> Column:
    finite = F.lit(True)
    for name in names:
        finite = finite & (F.abs(F.col(name)) < float("inf"))
    return F.coalesce(finite, F.lit(False))


def saved_margins(txns: DataFrame, models: DataFrame, *keep: Column) -> DataFrame:
    """``model_id``, ``margin`` and the columns to keep, for every transaction and saved linear classifier.

    The margin is ``intercept + weights . features`` for either kind of
    model.  Transactions with a null or non-finite feature of a model are
    left out for that model.
    """
    found = [F.when(all_finite(layout_columns(spec["layout"])), F.struct(
        F.lit(int(spec["model_id"])).cast("long").alias("model_id"),
        dot(spec["weights"], layout_features(spec["layout"]), spec["intercept"]).alias("margin")))
        for spec in linear_model_specs(models)]
    every = F.filter(F.array(*found).cast("array<struct<model_id:bigint,margin:double>>"), lambda m: m.isNotNull())
    return txns.select(*keep, F.inline(every))


def choose_thresholds(scored: DataFrame) -> DataFrame:
    """``(model_id, threshold, train_f1)``: the score from which on alarms have the greatest F1; ties take the highest.

    ``scored`` holds ``(model_id, score, label)``.  Running counts over the
    distinct scores are combined from ranges of scores, so no task sorts all
    scores of a model.  Models without a positive row are left out.
    """
    counts = cumulative_before(score_counts(scored), descending=True, chunks=None)
    frauds = counts.groupBy("model_id").agg(F.sum("n_pos").alias("frauds")).where("frauds > 0")
    caught = F.col("pos_before") + F.col("n_pos")
    flagged = caught + F.col("neg_before") + F.col("n_neg")
    best = F.max(F.struct((2 * caught / (flagged + F.col("frauds"))).alias("f1"), "score"))
    return (counts.join(frauds, "model_id").groupBy("model_id").agg(best.alias("best"))
            .select("model_id", F.col("best.score").alias("threshold"), F.col("best.f1").alias("train_f1")))


def alarm_counts(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The thresholds with ``tp, fp, fn, tn`` of ``(model_id, score, label)`` rows flagged at or above them."""
    flagged = F.col("score") >= F.col("threshold")
    rows = {"tp": flagged & (F.col("label") == 1), "fp": flagged & (F.col("label") == 0),
            "fn": ~flagged & (F.col("label") == 1), "tn": ~flagged & (F.col("label") == 0)}
    # One row per saved model.
    counts = scored.join(F.broadcast(thresholds), "model_id").groupBy("model_id").agg(
        *[F.count_if(fits).alias(name) for name, fits in rows.items()])
    return thresholds.join(counts, "model_id", "left").na.fill(0, list(rows)).select("model_id", "threshold", "train_f1", *rows)


def daily_review_queue(txns: DataFrame, models: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` transactions of each day that each saved linear classifier suspects most; ties go to the smaller id.

    Every task cuts its own rows to ``k`` a day and model before they are
    shuffled, which Spark derives from the filter on the rank.
    """
    day = F.floor(F.col("Time") / SECONDS_A_DAY).cast("int")
    margins = saved_margins(txns, models, day.alias("day"), F.col("txn_id"), F.col("Class").alias("label"))
    order = Window.partitionBy("day", "model_id").orderBy(F.desc("margin"), "txn_id")
    return (margins.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "model_id", "rank", "txn_id", "margin", "label"))


def alert_reasons(txns: DataFrame, models: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features that push each flagged transaction most towards fraud, for every saved linear classifier.

    A feature counts by its weight times its scaled value's distance from the
    mean over all transactions that the model can score.  Only features that
    push towards fraud are named; ties go to the earlier one.  One pass finds
    the means, and a second one without a shuffle gives the reasons.
    """
    specs = linear_model_specs(models)
    layouts = sorted({spec["layout"] for spec in specs})
    if not layouts:
        return txns.sparkSession.createDataFrame([], "txn_id long, model_id long, rank int, feature string, value double, "
                                                     "contribution double")
    usable = {layout: all_finite(layout_columns(layout)) for layout in layouts}
    means = txns.agg(*[F.avg(F.when(usable[layout], x)).alias(f"{layout}_{i}")
                       for layout in layouts for i, x in enumerate(layout_features(layout))]).first()

    def reasons(spec: dict) -> Column:
        names, features = layout_columns(spec["layout"]), layout_features(spec["layout"])
        margin = dot(spec["weights"], features, spec["intercept"])
        score = sigmoid(margin) if spec["kind"] == "logistic" else margin
        pushes = F.array(*[F.struct((F.lit(-float(weight)) * (x - F.lit(means[f"{spec['layout']}_{i}"]).cast("double"))).alias("against"),
                                    F.lit(i).alias("place"), F.lit(name).alias("feature"), F.col(name).alias("value"))
                           for i, (name, x, weight) in enumerate(zip(names, features, spec["weights"]))])
        most = F.slice(F.sort_array(F.filter(pushes, lambda push: push["against"] < 0)), 1, k)
        named = F.transform(most, lambda push, at: F.struct(
            F.lit(int(spec["model_id"])).cast("long").alias("model_id"), (at + 1).cast("int").alias("rank"),
            push["feature"].alias("feature"), push["value"].alias("value"), (-push["against"]).alias("contribution")))
        return F.when(usable[spec["layout"]] & (score > float(spec["threshold"])), named)

    # Models that do not flag a row give null here.
    every = F.flatten(F.filter(F.array(*map(reasons, specs)), lambda named: named.isNotNull()))
    return txns.select("txn_id", F.inline(every))
