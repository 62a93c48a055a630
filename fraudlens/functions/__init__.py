"""Column expressions shared by the operators and jobs.

Everything here builds ``pyspark.sql.Column`` objects from built-in
functions, so that the work stays inside the JVM and whole-stage code
generation.
"""

from fraudlens.functions.hashing import unit_hash, split_part
from fraudlens.functions.layouts import (
    AMOUNT_DIVISOR,
    CLUSTER_COLUMNS,
    P3_NAMES,
    P4_NAMES,
    TXN_COLUMNS,
    V_COLUMNS,
    V_DIVISORS,
    layout_columns,
    layout_features,
)
from fraudlens.functions.parsing import is_decimal, DECIMAL_PATTERN

__all__ = [
    "AMOUNT_DIVISOR", "CLUSTER_COLUMNS", "DECIMAL_PATTERN", "P3_NAMES", "P4_NAMES",
    "TXN_COLUMNS", "V_COLUMNS", "V_DIVISORS", "is_decimal", "layout_columns",
    "layout_features", "split_part", "unit_hash",
]
