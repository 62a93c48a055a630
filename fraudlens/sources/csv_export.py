"""Raw card-transaction CSV exports.

An export file holds a header line, then one transaction per line in the
31-field record ``Time, V1..V28, Amount, Class``.  Exports are dirty:
quoted fields, headers repeated mid-file, blank lines, short lines,
non-numeric fields and extra trailing fields.

Reading keeps each line's file name and 1-based line number, which the
quarantine and the incremental load report.  Spark's text reader gives
lines but not line numbers, so numbers are rebuilt without funnelling a
file through one task: every file split is read in order within its task,
so a line's number is the count of lines in earlier splits of the same
file plus its position inside its split.  The per-split table (one row per
file split) is the only thing combined across tasks.

Classification (in this order):

- ``blank``: empty or only spaces;
- ``header``: the 30th field is exactly ``Amount``;
- ``data``: the first 31 fields are all decimal numbers (extra fields are
  ignored);
- ``bad``: anything else, with reason ``short`` (fewer than 31 fields) or
  ``not_numeric`` and the 1-based position of the first offending field.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.hashing import split_part, unit_hash
from fraudlens.functions.layouts import TXN_COLUMNS
from fraudlens.functions.parsing import csv_fields, is_decimal
from fraudlens.session import new_work_dir

N_FIELDS = len(TXN_COLUMNS)


def relative_name(path: Column, root: str) -> Column:
    """The file path relative to the export root, whatever URI form it arrives in.

    Spark gives paths as encoded URIs, where a plus sign stands for itself.
    """
    stem = re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/"))
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, rf"^([A-Za-z][A-Za-z0-9+.-]*:)?/*((?<=//)[^/]*/)?{stem}/", "")


def with_read_position(df: DataFrame) -> DataFrame:
    """Attach ``path``, ``split_start`` and a per-task row id to a text scan."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("rid"))


def number_lines(positioned: DataFrame, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """``file_name, line_no, line`` and the columns to keep from a positioned text scan."""
    splits = (positioned.groupBy("path", "split_start")
              .agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n_lines")))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("path", "split_start", "first_rid",
                            F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("offset"))
    # Written first, so that its size is known and the lines themselves need no shuffle.
    spark = positioned.sparkSession
    stored = new_work_dir(spark, "line-offsets")
    offsets.write.parquet(stored)
    offsets = spark.read.schema(offsets.schema).parquet(stored)
    return (positioned.join(offsets, ["path", "split_start"])
            .select(relative_name(F.col("path"), root).alias("file_name"),
                    (F.col("offset") + (F.col("rid") - F.col("first_rid")) + 1).cast("int").alias("line_no"),
                    "line", *keep))


def _export_scan(reader: DataFrameReader, pattern: str) -> DataFrameReader:
    return reader.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)


def export_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> list[str]:
    """The paths of all export files under ``root`` in file order; no file is opened."""
    listed = _export_scan(spark.read.format("binaryFile"), pattern).load(root)
    names = listed.select("path", relative_name(F.col("_metadata.file_path"), root).alias("name")).collect()
    return [row["path"] for row in sorted(names, key=lambda row: row["name"])]


def read_export_lines(spark: SparkSession, root: str, pattern: str = "*.csv", files: Sequence[str] | None = None) -> DataFrame:
    """Every line of every export file under ``root`` (recursively), numbered; with ``files``, only of those paths."""
    # Spark takes a path for a pattern, so marks that mean something there are escaped.
    places = root if files is None else [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in files]
    scan = _export_scan(spark.read.option("lineSep", "\n"), pattern).text(places)
    return number_lines(with_read_position(scan), root)


def _line_verdict(line: Column) -> Column:
    """``struct(kind, reason, field, fields)`` for one line, splitting it only once.

    The split is wrapped in a one-element array and examined inside a
    lambda, so every rule reads the same split value.  A filter on the kind
    is pushed below the projection by the optimizer; with this shape the
    pushed-down condition still splits each line once instead of once per
    field it looks at.
    """
    blank = line.rlike(r"^ *$")

    def decide(fs: Column) -> Column:
        bad_flags = F.transform(F.slice(fs, 1, N_FIELDS), lambda x: ~is_decimal(x))

        def with_first_bad(first_bad: Column) -> Column:
            n = F.size(fs)
            header = F.coalesce(F.get(fs, 29) == F.lit("Amount"), F.lit(False))
            data = (n >= N_FIELDS) & (first_bad == 0)
            kind = (F.when(blank, F.lit("blank")).when(header, F.lit("header"))
                    .when(data, F.lit("data")).otherwise(F.lit("bad")))
            is_bad = ~blank & ~header & ~data
            reason = F.when(is_bad & (n < N_FIELDS), F.lit("short")).when(is_bad, F.lit("not_numeric"))
            field = F.when(is_bad & (n >= N_FIELDS), first_bad)
            return F.struct(kind.alias("kind"), reason.alias("reason"), field.alias("field"),
                            fs.alias("fields"))

        return F.get(F.transform(F.array(F.array_position(bad_flags, True).cast("int")), with_first_bad), 0)

    return F.get(F.transform(F.array(csv_fields(line)), decide), 0)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, header, data, bad), ``reason``, ``field`` and the raw fields."""
    return (lines.withColumn("verdict", _line_verdict(F.col("line")))
            .select(*lines.columns, "verdict.kind", "verdict.reason", "verdict.field", "verdict.fields"))


def typed_rows(classified: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Data lines as ``keep..., Time, V1..V28, Amount, Class`` doubles."""
    data = classified.where(F.col("kind") == "data")
    values = [F.get(F.col("fields"), i).cast("double").alias(c) for i, c in enumerate(TXN_COLUMNS)]
    return data.select(*keep, *values)


def bad_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: one row per bad line with its reason and first offending field."""
    return (classified.where(F.col("kind") == "bad")
            .select("file_name", "line_no", "reason", F.col("field").cast("int").alias("field"), "line"))


def file_audit(classified: DataFrame) -> DataFrame:
    """Per file: all, blank, header, data and bad line counts."""
    kind = F.col("kind")
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(kind == "blank").alias("n_blank"),
                 F.count_if(kind == "header").alias("n_header"),
                 F.count_if(kind == "data").alias("n_data"),
                 F.count_if(kind == "bad").alias("n_bad")))


def first_lines(lines: DataFrame, n: int, only_kind: str | None = None) -> DataFrame:
    """The first ``n`` lines in file order (file name, then line number).

    Lines per file are counted in one aggregation; a window over that small
    per-file table finds the files wholly inside the cut and the one file
    the cut passes through.  Whole files are kept by a join; only the
    boundary file is ranked, through a top-k of at most ``n`` rows.  With
    ``only_kind``, only lines of that kind count (and are kept).
    """
    pool = lines.where(F.col("kind") == only_kind) if only_kind else lines
    per_file = pool.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_in_file"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = (per_file.select("file_name", "n_in_file",
                             F.coalesce(F.sum("n_in_file").over(before), F.lit(0)).alias("before"))
             .where(F.col("before") < n))
    whole = files.where(F.col("before") + F.col("n_in_file") <= n).select("file_name")
    kept = pool.join(whole, "file_name", "left_semi")
    cut = files.where(F.col("before") + F.col("n_in_file") > n).collect()
    if cut:
        name, take = cut[0]["file_name"], n - int(cut[0]["before"])
        boundary = pool.where(F.col("file_name") == name)
        if only_kind:
            boundary = boundary.orderBy("line_no").limit(take)
        else:
            boundary = boundary.where(F.col("line_no") <= take)
        kept = kept.unionByName(boundary)
    return kept


def split_by_line_text(rows: DataFrame, weights: Sequence[float] = (0.7, 0.3),
                       salt: str = "split") -> DataFrame:
    """Hash split keyed by the raw line text, so copies of a line share a part."""
    return rows.withColumn("part", split_part(unit_hash(F.col("line"), salt), weights))
