"""Reports over raw CSV export files: typed scan, per-file audit, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.layouts import TXN_COLUMNS
from fraudlens.sources.csv_export import bad_lines, classify_lines, file_audit, read_export_lines, typed_rows


def scan_exports(spark: SparkSession, export_root: str, quarantine_root: str | None = None) -> DataFrame:
    """Data lines of every export file as typed 31-field rows with file name and line number.

    With ``quarantine_root``, the lines that cannot become a transaction are
    written there, each with its reason.
    """
    classified = classify_lines(read_export_lines(spark, export_root))
    if quarantine_root:
        bad_lines(classified).write.mode("overwrite").parquet(quarantine_root)
    return typed_rows(classified)


def audit_exports(spark: SparkSession, export_root: str) -> DataFrame:
    """Per export file: all, blank, header, data and bad line counts."""
    return file_audit(classify_lines(read_export_lines(spark, export_root)))


def quarantine_exports(spark: SparkSession, export_root: str) -> DataFrame:
    """Lines that cannot become a transaction, with reason and first offending field."""
    return bad_lines(classify_lines(read_export_lines(spark, export_root)))


def drop_header_rows(spark: SparkSession, export_root: str) -> DataFrame:
    """Every export line except headers, wherever they occur (blank and bad lines stay)."""
    classified = classify_lines(read_export_lines(spark, export_root))
    return classified.where(F.col("kind") != "header").select("file_name", "line_no", "line")


def typed_projection(spark: SparkSession, export_root: str,
                     positions: Sequence[int] = (0, 29, 30)) -> DataFrame:
    """Chosen fields of every data line, picked by position and read as doubles."""
    classified = classify_lines(read_export_lines(spark, export_root))
    data = classified.where(F.col("kind") == "data")
    return data.select("file_name", "line_no",
                       *[F.get(F.col("fields"), p).cast("double").alias(TXN_COLUMNS[p]) for p in positions])
