"""Closed-form curve areas for 0/1 predictions.

With hard predictions the ROC and precision-recall curves have a single
inner point, so both areas follow from the confusion counts.  With R
recall, P precision and pi the share of positive labels:

- ROC area = (R + TN / (TN + FP)) / 2
- PR area  = R * P + (1 - R) * (P + pi) / 2

Edge cases, first match wins: no positive labels gives 0.0 for both; no
negative labels gives a ROC area of 1.0; nothing predicted positive gives
a ROC area of 0.5 and a PR area of pi.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column) -> Column:
    return c.cast("double")


def roc_area_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    pos = _d(tp + fn)
    neg = _d(tn + fp)
    recall = _d(tp) / pos
    specificity = _d(tn) / neg
    return (F.when(pos == 0, F.lit(0.0))
            .when(neg == 0, F.lit(1.0))
            .when(tp + fp == 0, F.lit(0.5))
            .otherwise((recall + specificity) / F.lit(2.0)))


def pr_area_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    pos = _d(tp + fn)
    total = _d(tp + fp + fn + tn)
    flagged = _d(tp + fp)
    recall = _d(tp) / pos
    precision = _d(tp) / flagged
    share = pos / total
    return (F.when(pos == 0, F.lit(0.0))
            .when(flagged == 0, share)
            .otherwise(recall * precision
                       + (F.lit(1.0) - recall) * (precision + share) / F.lit(2.0)))


def confusion_aggregates(label: Column, prediction: Column) -> list[Column]:
    """``tp, fp, fn, tn`` as aggregate columns (positive means 1.0)."""
    return [
        F.count_if((label == 1.0) & (prediction == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (prediction == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (prediction == 0.0)).alias("fn"),
        F.count_if((label == 0.0) & (prediction == 0.0)).alias("tn"),
    ]
