"""Line layouts of the stream feeds.

Tokens are separated by single spaces (two spaces give an empty token);
a token is valid when it is a decimal number.

- ``vec2``: the line is stripped first and must have exactly two numeric
  tokens, a point ``[a, b]``.
- ``x_label``: not stripped; tokens 0 (x) and 1 (label) must be numeric.
- ``x0_label_x1`` and ``vec2_keyed``: not stripped; tokens 0, 1 and 2 must
  be numeric; the label sits in the middle, features are ``[t0, t2]``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.parsing import is_decimal, space_tokens


def _all_numeric(tokens: Column, positions: list[int]) -> Column:
    cond = F.lit(True)
    for i in positions:
        cond = cond & is_decimal(F.get(tokens, i))
    return cond


def parse_vec2(line: Column) -> tuple[Column, Column]:
    """``(valid, features)`` of the stripped two-token point layout."""
    tokens = space_tokens(line, strip=True)
    valid = (F.size(tokens) == 2) & _all_numeric(tokens, [0, 1])
    features = F.array(F.get(tokens, 0).cast("double"), F.get(tokens, 1).cast("double"))
    return valid, F.when(valid, features)


def parse_x_label(line: Column) -> tuple[Column, Column, Column]:
    """``(valid, label, features)`` of the ``x label`` layout."""
    tokens = space_tokens(line)
    valid = _all_numeric(tokens, [0, 1])
    label = F.when(valid, F.get(tokens, 1).cast("double"))
    features = F.when(valid, F.array(F.get(tokens, 0).cast("double")))
    return valid, label, features


def parse_x0_label_x1(line: Column) -> tuple[Column, Column, Column]:
    """``(valid, label, features)`` of the ``x0 label x1`` layout (label in the middle)."""
    tokens = space_tokens(line)
    valid = _all_numeric(tokens, [0, 1, 2])
    label = F.when(valid, F.get(tokens, 1).cast("double"))
    features = F.when(valid, F.array(F.get(tokens, 0).cast("double"), F.get(tokens, 2).cast("double")))
    return valid, label, features


def line_example(feed: Column, line: Column) -> Column:
    """``struct<label, features>`` of a line in its feed's layout; null for bad lines, and a null label for points."""
    def example(valid: Column, label: Column, features: Column) -> Column:
        return F.when(valid, F.struct(label.cast("double").alias("label"), features.alias("features")))
    valid, features = parse_vec2(line)
    return (F.when(feed == "vec2", example(valid, F.lit(None), features))
            .when(feed == "x_label", example(*parse_x_label(line)))
            .when(feed.isin("x0_label_x1", "vec2_keyed"), example(*parse_x0_label_x1(line))))


def line_is_valid(feed: Column, line: Column) -> Column:
    """Validity of a line in its feed's layout; unknown feeds are invalid."""
    return (F.when(feed == "vec2", parse_vec2(line)[0])
            .when(feed == "x_label", parse_x_label(line)[0])
            .when(feed.isin("x0_label_x1", "vec2_keyed"), parse_x0_label_x1(line)[0])
            .otherwise(F.lit(False)))


def with_validity(df: DataFrame) -> DataFrame:
    return df.withColumn("valid", line_is_valid(F.col("feed"), F.col("line")))
