"""Evaluation of stored model predictions against transaction labels.

Every query pairs the latest prediction per (transaction, model) with the
transaction's label, then reports per model.  The SQL constants state the
same results for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import evaluation as EV
from fraudlens.operators.ranking import review_capacity
from fraudlens.sources.tables import stored_predictions, transactions


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return EV.label_prediction_pairs(stored_predictions(spark, root), transactions(spark, root))


LATEST_PAIRS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY txn_id, model_id ORDER BY scored_at DESC, pred_id DESC) AS rn
    FROM txn_predictions p) WHERE rn = 1),
pairs AS (
  SELECT l.txn_id, l.model_id, t.Class AS label, l.prediction, l.score
  FROM latest l JOIN card_txn t ON t.txn_id = l.txn_id),
labelled AS (SELECT * FROM pairs WHERE label IS NOT NULL AND prediction IS NOT NULL)
"""

LABEL_PREDICTION_PAIRS_SQL = f"WITH {LATEST_PAIRS_CTE} SELECT txn_id, model_id, label, prediction, score FROM pairs"


def label_prediction_pairs(spark: SparkSession, root: str) -> DataFrame:
    return pairs(spark, root)


def misclassified_rows(spark: SparkSession, root: str) -> DataFrame:
    return EV.misclassified_rows(pairs(spark, root))


MISCLASSIFIED_ROWS_SQL = (f"WITH {LATEST_PAIRS_CTE} SELECT txn_id, model_id, label, prediction "
                          "FROM labelled WHERE label <> prediction")


def error_rate(spark: SparkSession, root: str) -> DataFrame:
    return EV.error_rate(pairs(spark, root))


ERROR_RATE_SQL = f"""WITH {LATEST_PAIRS_CTE}
SELECT model_id, count(*) AS n, count(*) FILTER (WHERE label <> prediction) AS errors,
       count(*) FILTER (WHERE label <> prediction) / count(*) AS error_rate
FROM labelled GROUP BY model_id"""


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return EV.confusion_counts(pairs(spark, root))


CONFUSION_CTE = """
conf AS (
  SELECT model_id, count(*) AS n, count(*) FILTER (WHERE label <> prediction) AS errors,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM labelled GROUP BY model_id),
areas AS (
  SELECT *,
    CASE WHEN tp + fn = 0 THEN 0.0 WHEN tn + fp = 0 THEN 1.0 WHEN tp + fp = 0 THEN 0.5
         ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS roc_area,
    CASE WHEN tp + fn = 0 THEN 0.0 WHEN tp + fp = 0 THEN (tp + fn) / (tp + fp + fn + tn)
         ELSE (tp / (tp + fn)) * (tp / (tp + fp))
              + (1 - tp / (tp + fn)) * (tp / (tp + fp) + (tp + fn) / (tp + fp + fn + tn)) / 2 END AS pr_area
  FROM conf)
"""

CONFUSION_COUNTS_SQL = f"WITH {LATEST_PAIRS_CTE}, {CONFUSION_CTE} SELECT model_id, tp, fp, fn, tn FROM conf"


def area_under_roc(spark: SparkSession, root: str) -> DataFrame:
    return EV.area_under_roc(pairs(spark, root))


AREA_UNDER_ROC_SQL = f"WITH {LATEST_PAIRS_CTE}, {CONFUSION_CTE} SELECT model_id, roc_area FROM areas"


def area_under_pr(spark: SparkSession, root: str) -> DataFrame:
    return EV.area_under_pr(pairs(spark, root))


AREA_UNDER_PR_SQL = f"WITH {LATEST_PAIRS_CTE}, {CONFUSION_CTE} SELECT model_id, pr_area FROM areas"


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    return EV.metrics_report(pairs(spark, root))


METRICS_REPORT_SQL = f"""WITH {LATEST_PAIRS_CTE}, {CONFUSION_CTE}
SELECT model_id, metric, value FROM (
  SELECT model_id, CAST(n AS DOUBLE) AS n, errors / n AS error_rate, CAST(tp AS DOUBLE) AS tp,
         CAST(fp AS DOUBLE) AS fp, CAST(fn AS DOUBLE) AS fn, CAST(tn AS DOUBLE) AS tn,
         CAST(roc_area AS DOUBLE) AS roc_area, CAST(pr_area AS DOUBLE) AS pr_area FROM areas)
UNPIVOT (value FOR metric IN (n, error_rate, tp, fp, fn, tn, roc_area, pr_area))"""


def area_under_roc_scores(spark: SparkSession, root: str) -> DataFrame:
    return EV.area_under_roc_scores(pairs(spark, root))


SCORED_CTE = """
scored AS (SELECT model_id, score, label FROM pairs WHERE score IS NOT NULL AND label IN (0.0, 1.0))
"""

AREA_UNDER_ROC_SCORES_SQL = f"""WITH {LATEST_PAIRS_CTE}, {SCORED_CTE},
ranked AS (SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY score) AS r,
                  count(*) OVER (PARTITION BY model_id, score) AS ties FROM scored),
per AS (SELECT model_id, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg,
               sum(CASE WHEN label = 1 THEN r + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum
        FROM ranked GROUP BY model_id)
SELECT model_id, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS roc_area
FROM per"""


def area_under_pr_scores(spark: SparkSession, root: str) -> DataFrame:
    return EV.area_under_pr_scores(pairs(spark, root))


AREA_UNDER_PR_SCORES_SQL = f"""WITH {LATEST_PAIRS_CTE}, {SCORED_CTE},
d AS (SELECT model_id, score, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) AS n_all
      FROM scored GROUP BY model_id, score),
c AS (SELECT model_id, score, n_pos,
             sum(n_pos) OVER w AS tp, sum(n_all) OVER w AS flagged,
             sum(n_pos) OVER (PARTITION BY model_id) AS total_pos
      FROM d WINDOW w AS (PARTITION BY model_id ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, tp / flagged AS precision,
             coalesce(lag(tp / flagged) OVER (PARTITION BY model_id ORDER BY score DESC), tp / flagged)
               AS prev_precision FROM c)
SELECT model_id, CASE WHEN max(total_pos) > 0
                      THEN sum(n_pos / total_pos * (precision + prev_precision) / 2) END AS pr_area
FROM p GROUP BY model_id"""


def roc_area_binned(spark: SparkSession, root: str, max_thresholds: int = 1000) -> DataFrame:
    return EV.roc_area_binned(pairs(spark, root), max_thresholds)


def model_pair_comparison(spark: SparkSession, root: str) -> DataFrame:
    """For every two stored models: does one predict better on the transactions both have scored?"""
    return EV.compare_model_pairs(pairs(spark, root))


MODEL_PAIR_COMPARISON_SQL = f"""WITH {LATEST_PAIRS_CTE},
verdicts AS (SELECT txn_id, model_id, label = prediction AS good FROM labelled WHERE label IN (0, 1)),
counts AS (
  SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
         count(*) FILTER (WHERE a.good AND NOT b.good) AS only_a_right,
         count(*) FILTER (WHERE b.good AND NOT a.good) AS only_b_right
  FROM verdicts a JOIN verdicts b ON a.txn_id = b.txn_id AND a.model_id < b.model_id GROUP BY ALL),
tested AS (
  SELECT *, CASE WHEN only_a_right + only_b_right > 0
                 THEN (only_a_right - only_b_right) ** 2 / (only_a_right + only_b_right) END AS chi2 FROM counts)
SELECT *, CASE WHEN chi2 > 3.841 THEN if(only_a_right > only_b_right, model_a, model_b) END AS better FROM tested"""


def review_capacity_report(spark: SparkSession, root: str) -> DataFrame:
    """Fraud cases and money that each stored model finds if only its most suspicious transactions are reviewed."""
    labels = transactions(spark, root).select("txn_id", F.col("Class").alias("label"), F.col("Amount").alias("amount"))
    latest = EV.latest_predictions(stored_predictions(spark, root))
    return review_capacity(latest.join(labels, "txn_id").select("model_id", "txn_id", "score", "label", "amount"))


REVIEW_CAPACITY_SQL = f"""WITH {LATEST_PAIRS_CTE},
placed AS (
  SELECT l.model_id, t.Class AS label, coalesce(t.Amount, 0) AS amount,
         row_number() OVER (PARTITION BY l.model_id ORDER BY l.score DESC, l.txn_id) AS place,
         count(*) OVER (PARTITION BY l.model_id) AS size
  FROM latest l JOIN card_txn t ON t.txn_id = l.txn_id WHERE l.score IS NOT NULL AND t.Class IN (0, 1)),
steps AS (SELECT unnest([1, 2, 5, 10, 20, 50, 100]) AS percent)
SELECT model_id, percent, count(*) AS n_reviewed, count(*) FILTER (WHERE label = 1) AS n_fraud,
       coalesce(sum(amount) FILTER (WHERE label = 1), 0) AS fraud_amount
FROM placed, steps WHERE place <= (percent * size + 99) // 100 GROUP BY model_id, percent"""
