"""Queries over the typed transaction table: profiles, splits, caps and features.

Each query function takes a session and the folder holding the tables.
The SQL constants state the same results for DuckDB over the same tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.layouts import AMOUNT_DIVISOR, P4_NAMES, TXN_COLUMNS, V_COLUMNS, V_DIVISORS
from fraudlens.operators import features as FE
from fraudlens.operators import profiling as PR
from fraudlens.operators import sampling as SA
from fraudlens.operators.ranking import rank_features
from fraudlens.sources.tables import transactions

SPLIT_U_SQL = ("CAST(CAST(concat('0x', substr(md5(concat(CAST(txn_id AS VARCHAR), ':split')), 1, 8)) "
               "AS BIGINT) AS DOUBLE) / 4294967296")


def txn_validation(spark: SparkSession, root: str) -> DataFrame:
    return PR.txn_validation(transactions(spark, root))


TXN_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count(\"{c}\") AS n_null, "
    f"count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND NOT isfinite(\"{c}\")) AS n_not_finite, "
    f"min(\"{c}\") FILTER (WHERE isfinite(\"{c}\")) AS min_value, "
    f"max(\"{c}\") FILTER (WHERE isfinite(\"{c}\")) AS max_value FROM card_txn"
    for c in TXN_COLUMNS)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return PR.class_balance(transactions(spark, root))


CLASS_BALANCE_SQL = f"""
WITH s AS (SELECT CASE WHEN {SPLIT_U_SQL} < 0.7 THEN 'train' ELSE 'test' END AS part, Class AS label
           FROM card_txn),
c AS (SELECT part, label, count(*) AS n_rows FROM s GROUP BY ALL
      UNION ALL SELECT 'all' AS part, label, count(*) AS n_rows FROM s GROUP BY ALL)
SELECT part, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY part) AS share FROM c
"""


def content_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return PR.content_duplicate_groups(transactions(spark, root))


_CONTENT = ", ".join(f'"{c}"' for c in TXN_COLUMNS)
CONTENT_DUPLICATE_GROUPS_SQL = f"""
SELECT min(txn_id) AS first_txn_id, count(*) AS n_rows, list(txn_id ORDER BY txn_id) AS txn_ids
FROM card_txn GROUP BY {_CONTENT} HAVING count(*) >= 2
"""


def head_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    return SA.head_rows(transactions(spark, root), n).select("txn_id", *TXN_COLUMNS)


HEAD_ROWS_SQL = f"SELECT txn_id, {_CONTENT} FROM card_txn ORDER BY txn_id LIMIT 1000"


def train_test_split(spark: SparkSession, root: str, weights=(0.7, 0.3)) -> DataFrame:
    return SA.train_test_split(transactions(spark, root).select("txn_id"), "txn_id", weights) \
        .select("txn_id", "part", "u")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT txn_id, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS part, u
FROM (SELECT txn_id, {SPLIT_U_SQL} AS u FROM card_txn)
"""


def capped_split(spark: SparkSession, root: str, caps=(180_000, 78_000)) -> DataFrame:
    return SA.capped_split(transactions(spark, root).select("txn_id"), caps).select("txn_id", "part")


CAPPED_SPLIT_SQL = f"""
WITH s AS (SELECT txn_id, CASE WHEN {SPLIT_U_SQL} < 0.7 THEN 'train' ELSE 'test' END AS part FROM card_txn),
r AS (SELECT txn_id, part, row_number() OVER (PARTITION BY part ORDER BY txn_id) AS rn FROM s)
SELECT txn_id, part FROM r
WHERE (part = 'train' AND rn <= 180000) OR (part = 'test' AND rn <= 78000)
"""


def fit_scale_divisors(spark: SparkSession, root: str) -> DataFrame:
    return PR.fit_scale_divisors(transactions(spark, root))


FIT_SCALE_DIVISORS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CASE WHEN max(\"{c}\") IS NULL OR max(\"{c}\") = 0 THEN 1.0 "
    f"ELSE max(\"{c}\") END AS divisor FROM card_txn WHERE {SPLIT_U_SQL} < 0.7"
    for c in ["Amount", *V_COLUMNS])


def labeled_features_2(spark: SparkSession, root: str) -> DataFrame:
    return FE.labeled_features_2(transactions(spark, root))


LABELED_FEATURES_2_SQL = f"""
SELECT txn_id, Class AS label, [Time, Amount / {AMOUNT_DIVISOR}] AS features FROM card_txn
WHERE Time IS NOT NULL AND Amount IS NOT NULL AND Class IS NOT NULL
"""


def labeled_features_30(spark: SparkSession, root: str) -> DataFrame:
    return FE.labeled_features_30(transactions(spark, root))


_P4_SQL = ", ".join(["Time", f"Amount / {AMOUNT_DIVISOR}"] +
                    [f"{c} / {d!r}" for c, d in zip(V_COLUMNS, V_DIVISORS)])
_P4_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in ["Time", "Amount", *V_COLUMNS, "Class"])
LABELED_FEATURES_30_SQL = f"""
SELECT txn_id, Class AS label, [{_P4_SQL}] AS features FROM card_txn WHERE {_P4_NOT_NULL}
"""


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    return FE.cluster_features(transactions(spark, root))


CLUSTER_FEATURES_SQL = """
SELECT txn_id, [Amount, Time, Time] AS point, Class AS label FROM card_txn
WHERE Amount IS NOT NULL AND Time IS NOT NULL
"""



def row_count(spark: SparkSession, root: str) -> DataFrame:
    """All transactions, labelled ones and fraud ones, counted in one pass."""
    return transactions(spark, root).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("Class").alias("n_labelled"),
        F.count_if(F.col("Class") == 1.0).alias("n_fraud"))


ROW_COUNT_SQL = """
SELECT count(*) AS n_rows, count(Class) AS n_labelled, count(*) FILTER (WHERE Class = 1.0) AS n_fraud
FROM card_txn
"""


def scale_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each feature column divided by its fixed divisor (no centring or clipping), nulls kept."""
    divisors = {"Amount": AMOUNT_DIVISOR, **dict(zip(V_COLUMNS, V_DIVISORS))}
    txns = transactions(spark, root)
    return txns.select("txn_id", "Time", *[(F.col(c) / F.lit(d)).alias(c) for c, d in divisors.items()])


SCALE_COLUMNS_SQL = "SELECT txn_id, Time, " + ", ".join(
    [f"Amount / {AMOUNT_DIVISOR} AS Amount"] + [f"{c} / {d!r} AS {c}" for c, d in zip(V_COLUMNS, V_DIVISORS)]
) + " FROM card_txn"


def select_components(spark: SparkSession, root: str) -> DataFrame:
    """Label and single coordinates of the two-feature examples, as plain columns."""
    ex = FE.labeled_features_2(transactions(spark, root))
    return ex.select("txn_id", "label", F.get(F.col("features"), 0).alias("time"),
                     F.get(F.col("features"), 1).alias("scaled_amount"))


SELECT_COMPONENTS_SQL = f"""
SELECT txn_id, Class AS label, Time AS time, Amount / {AMOUNT_DIVISOR} AS scaled_amount FROM card_txn
WHERE Time IS NOT NULL AND Amount IS NOT NULL AND Class IS NOT NULL
"""


def feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All 30 features ranked by how well each alone separates fraud, to choose inputs of small models."""
    return rank_features(transactions(spark, root), P4_NAMES)


FEATURE_RANKING_SQL = f"""
WITH names AS (SELECT unnest({P4_NAMES}) AS feature),
vals AS (SELECT feature, x, Class AS label FROM (UNPIVOT card_txn ON {", ".join(P4_NAMES)} INTO NAME feature VALUE x)
         WHERE isfinite(x) AND Class IN (0, 1)),
counts AS (SELECT feature, x, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
           FROM vals GROUP BY feature, x),
running AS (SELECT *, sum(p) OVER upto AS p_upto, sum(n) OVER upto AS n_upto, sum(p) OVER every AS p_all, sum(n) OVER every AS n_all
            FROM counts WINDOW upto AS (PARTITION BY feature ORDER BY x), every AS (PARTITION BY feature)),
measured AS (
  SELECT feature, CAST(max(p_all) AS BIGINT) AS n_fraud, CAST(max(n_all) AS BIGINT) AS n_genuine,
         CASE WHEN max(p_all) > 0 AND max(n_all) > 0
              THEN sum(p * (n_upto - n / 2)) / max(CAST(p_all AS DOUBLE) * n_all) END AS roc_area,
         CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN max(abs(p_upto / p_all - n_upto / n_all)) END AS ks
  FROM running GROUP BY feature)
SELECT feature, coalesce(n_fraud, 0) AS n_fraud, coalesce(n_genuine, 0) AS n_genuine, roc_area, ks,
       CASE WHEN ks IS NOT NULL THEN 1 + (SELECT count(*) FROM measured o WHERE o.ks > m.ks + 1e-9) END AS rank
FROM names LEFT JOIN measured m USING (feature)
"""
