"""Data profiles taken before training: column health, label balance,
duplicate content and data-driven feature divisors.

Each profile is one aggregation pass with map-side partial aggregation, so
a hot key or a skewed column costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.layouts import TXN_COLUMNS, V_COLUMNS
from fraudlens.operators.sampling import train_test_split


def _long_rows(values: list[tuple[str, list]], schema_fields: Sequence[str]):
    """``explode(array(struct(...)))`` turning one wide row into long rows."""
    structs = [F.struct(F.lit(name).alias(schema_fields[0]),
                        *[v.alias(f) for v, f in zip(cols, schema_fields[1:])])
               for name, cols in values]
    return F.explode(F.array(*structs))


def txn_validation(df: DataFrame, columns: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Per column: rows, nulls, non-finite values and the finite range."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        x = F.col(c)
        finite = x.isNotNull() & ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__null"),
            F.count_if(x.isNotNull() & ~finite).alias(f"{c}__nf"),
            F.min(F.when(finite, x)).alias(f"{c}__min"),
            F.max(F.when(finite, x)).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [(c, [F.col("__n"), F.col(f"{c}__null"), F.col(f"{c}__nf"),
                 F.col(f"{c}__min"), F.col(f"{c}__max")]) for c in columns]
    fields = ["column_name", "n_rows", "n_null", "n_not_finite", "min_value", "max_value"]
    return wide.select(_long_rows(rows, fields).alias("r")).select("r.*")


def class_balance(df: DataFrame, key: str = "txn_id", label: str = "Class",
                  weights: Sequence[float] = (0.7, 0.3)) -> DataFrame:
    """Rows per label in the training part, the test part and overall, with shares."""
    by_part = (train_test_split(df.select(key, label), key, weights)
               .groupBy("part", F.col(label).alias("label"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    overall = (by_part.groupBy("label").agg(F.sum("n_rows").alias("n_rows"))
               .withColumn("part", F.lit("all")))
    counts = by_part.unionByName(overall)
    total = F.sum("n_rows").over(Window.partitionBy("part"))
    return counts.select("part", "label", F.col("n_rows").cast("bigint").alias("n_rows"),
                         (F.col("n_rows") / total).alias("share"))


def content_duplicate_groups(df: DataFrame, key: str = "txn_id",
                             content: Sequence[str] = TXN_COLUMNS) -> DataFrame:
    """Groups of two or more rows with identical content (null equals null)."""
    return (df.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(key).alias("first_txn_id"),
                 F.collect_list(key).alias("ids"))
            .where(F.col("n_rows") >= 2)
            .select("first_txn_id", "n_rows", F.sort_array("ids").alias("txn_ids")))


def fit_scale_divisors(df: DataFrame, columns: Sequence[str] = ("Amount", *V_COLUMNS),
                       key: str = "txn_id", weights: Sequence[float] = (0.7, 0.3)) -> DataFrame:
    """Per column, the largest training value as a divisor (1.0 when it is 0 or absent)."""
    train = train_test_split(df.select(key, *columns), key, weights).where(F.col("part") == "train")
    wide = train.agg(*[F.max(c).alias(c) for c in columns])
    rows = [(c, [F.when(F.col(c).isNull() | (F.col(c) == 0.0), F.lit(1.0)).otherwise(F.col(c))])
            for c in columns]
    return wide.select(_long_rows(rows, ["column_name", "divisor"]).alias("r")).select("r.*")
