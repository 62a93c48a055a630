"""Batch views over stored stream lines.

The stream jobs read watched folders; the same line rules apply to the
stored history of every delivery, which these queries read as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.parsing import space_tokens
from fraudlens.sources.tables import read_table


def split_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line split on single spaces; vec2 lines are stripped first."""
    lines = read_table(spark, root, "stream_lines")
    tokens = F.when(F.col("feed") == "vec2", space_tokens(F.col("line"), strip=True)) \
        .otherwise(space_tokens(F.col("line")))
    return lines.select("line_id", "feed", "dir", tokens.alias("tokens"))


SPLIT_TOKENS_SQL = r"""
SELECT line_id, feed, dir,
       CASE WHEN feed = 'vec2' THEN string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' ')
            ELSE string_split(line, ' ') END AS tokens
FROM stream_lines
"""
