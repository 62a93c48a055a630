"""Incremental, restartable loads.

``load_new_exports``: a Structured Streaming query over the export folder
loads each newly landed CSV file exactly once.  The file source's
checkpoint records consumed files, so a stopped or crashed run resumes
where it left off; each micro-batch overwrites its own output folders,
so a retried batch never duplicates rows.  Each batch writes typed rows,
quarantined bad lines and the list of loaded files.  ``score_new_exports``
writes the scores of all saved classifiers instead of the rows.

``merge_latest_predictions``: an upsert of stored-prediction increments
into a keyed table holding the latest row per (txn_id, model_id).  The
table is bucketed by ranges of transaction ids (ids rise in arrival
order, so fresh scores land in the newest buckets); a merge rewrites only
the buckets an increment touches, as a new version folder.  Readers take,
per bucket, the newest committed version.  Merging is a ``max`` of an
ordered struct, so re-merging an increment, or merging increments in
another order, leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.evaluation import latest_predictions
from fraudlens.operators.scoring import score_all_models
from fraudlens.sources.csv_export import bad_lines, classify_lines, number_lines, typed_rows
from fraudlens.streaming.source import MAX_FILE_AGE, read_batches, run_stream, write_batch

TYPED_SCHEMA = ("file_name string, line_no int, " +
                ", ".join(f"{c} double" for c in
                          ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]))


def _run_new_exports(spark: SparkSession, export_root: str, target_root: str, write_rows: Callable[[DataFrame, int], None],
                     files_per_batch: int, pattern: str) -> None:
    """Hand the typed rows of export files not seen before to ``write_rows``; quarantine bad lines and list the files."""
    stream = (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", int(files_per_batch))
              .option("maxFileAge", MAX_FILE_AGE)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
              .text(export_root)
              .select("value", F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("split_start")))

    def handler(batch: DataFrame, batch_id: int) -> None:
        positioned = batch.select(F.col("value").alias("line"), "path", "split_start",
                                  F.monotonically_increasing_id().alias("rid"))
        classified = classify_lines(number_lines(positioned, export_root)).persist()
        try:
            write_rows(typed_rows(classified), batch_id)
            write_batch(bad_lines(classified), f"{target_root}/quarantine", batch_id)
            write_batch(classified.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
                        .withColumn("batch_id", F.lit(int(batch_id))), f"{target_root}/loaded_files", batch_id)
        finally:
            classified.unpersist()

    run_stream(stream, handler, f"{target_root}/checkpoint")


def load_new_exports(spark: SparkSession, export_root: str, target_root: str, files_per_batch: int = 10,
                     pattern: str = "*.csv") -> DataFrame:
    """Load CSV export files not loaded before; returns the whole target table."""
    target_root = target_root.rstrip("/")
    _run_new_exports(spark, export_root, target_root,
                     lambda rows, batch_id: write_batch(rows, f"{target_root}/rows", batch_id), files_per_batch, pattern)
    return read_batches(spark, f"{target_root}/rows", TYPED_SCHEMA)


SCORES_SCHEMA = "file_name string, line_no int, model_id bigint, score double, prediction double"


def score_new_exports(spark: SparkSession, export_root: str, target_root: str, linear: DataFrame, nodes: DataFrame,
                      files_per_batch: int = 10, pattern: str = "*.csv") -> DataFrame:
    """Score CSV export files not scored before with every saved classifier; returns the whole predictions table.

    All models score a line in one pass.  The models are read once a run.
    """
    target_root = target_root.rstrip("/")

    def write_scores(rows: DataFrame, batch_id: int) -> None:
        keyed = rows.withColumn("line", F.struct("file_name", "line_no"))
        scores = score_all_models(keyed, linear, nodes, key="line")
        write_batch(scores.select("line.file_name", "line.line_no", "model_id", "score", "prediction"),
                    f"{target_root}/predictions", batch_id)

    _run_new_exports(spark, export_root, target_root, write_scores, files_per_batch, pattern)
    return read_batches(spark, f"{target_root}/predictions", SCORES_SCHEMA)


# ---------------------------------------------------------------- keyed upsert

LATEST_SCHEMA = ("txn_id bigint, model_id bigint, pred_id bigint, scored_at timestamp, score double, "
                 "prediction double")
LATEST_COLUMNS = ["txn_id", "model_id", "pred_id", "scored_at", "score", "prediction"]


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _current_buckets(spark: SparkSession, table_root: str) -> tuple[dict[int, str], int]:
    """``bucket -> newest committed folder`` and the newest version number."""
    path, fs = _fs(spark, table_root)
    newest: dict[int, tuple[int, str]] = {}
    top = 0
    if not fs.exists(path):
        return {}, 0
    for ver in fs.listStatus(path):
        name = ver.getPath().getName()
        if not (ver.isDirectory() and name.startswith("v=")):
            continue
        if not fs.exists(ver.getPath().suffix("/_SUCCESS")):
            continue
        v = int(name[2:])
        top = max(top, v)
        for b in fs.listStatus(ver.getPath()):
            bname = b.getPath().getName()
            if b.isDirectory() and bname.startswith("bucket="):
                bucket = int(bname.split("=", 1)[1])
                if bucket not in newest or newest[bucket][0] < v:
                    newest[bucket] = (v, b.getPath().toString())
    return {b: p for b, (v, p) in newest.items()}, top


def read_latest_predictions(spark: SparkSession, table_root: str) -> DataFrame:
    current, _ = _current_buckets(spark, table_root)
    if not current:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return spark.read.parquet(*current.values()).select(*LATEST_COLUMNS)


def merge_latest_predictions(spark: SparkSession, table_root: str, increment: DataFrame,
                             bucket_width: int = 1 << 20) -> DataFrame:
    """Upsert an increment of stored predictions; returns the current table.

    Buckets are ranges of ``bucket_width`` transaction ids.  Ids rise in
    arrival order, so an increment of new scores touches the few newest
    buckets, and only those are rewritten.
    """
    table_root = table_root.rstrip("/")
    bucket = F.floor(F.col("txn_id") / F.lit(int(bucket_width))).cast("bigint")
    inc = increment.select(*LATEST_COLUMNS).withColumn("bucket", bucket)
    touched = sorted(r["bucket"] for r in inc.select("bucket").distinct().collect())
    current, top = _current_buckets(spark, table_root)
    parts = [inc]
    old_paths = [current[b] for b in touched if b in current]
    if old_paths:
        old = spark.read.parquet(*old_paths).select(*LATEST_COLUMNS).withColumn("bucket", bucket)
        parts.append(old)
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = latest_predictions(merged).withColumn("bucket", bucket)
    # The aggregate is spread by key, so a hot bucket is written by many tasks, not one.
    latest.write.mode("overwrite").partitionBy("bucket").parquet(f"{table_root}/v={top + 1}")
    return read_latest_predictions(spark, table_root)
