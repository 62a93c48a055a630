"""Repeatable pseudo-random numbers derived from a row's key.

A split must not depend on partitioning, file order or a seed held by one
process, so each row draws its number from an MD5 digest of its own key:
the first eight hex digits, read as an unsigned 32-bit integer, over 2^32.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, salt: str = "split") -> Column:
    """A number in [0, 1) from ``md5('<key>:<salt>')``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(key_col.cast("string"), F.lit(":" + salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def normalised_cut_points(weights: Sequence[float]) -> list[float]:
    """Cumulative boundaries of normalised weights; (0.8, 0.1) gives [8/9]."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights!r}")
    total = float(sum(weights))
    cuts, acc = [], 0.0
    for w in weights[:-1]:
        acc += w
        cuts.append(acc / total)
    return cuts


def split_part(u: Column, weights: Sequence[float] = (0.7, 0.3),
               names: Sequence[str] = ("train", "test")) -> Column:
    """Name of the part whose cumulative weight range holds ``u``."""
    if len(names) != len(weights):
        raise ValueError("one name per weight is needed")
    cuts = normalised_cut_points(weights)
    expr = F.lit(names[-1])
    for cut, name in reversed(list(zip(cuts, names[:-1]))):
        expr = F.when(u < F.lit(cut), F.lit(name)).otherwise(expr)
    return expr
