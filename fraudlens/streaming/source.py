"""Watched folders of plain text files, read as Structured Streaming sources.

Deliveries are text files in folders ``<feed>/<dir>/``.  A file's name comes
from its path and its arrival time from its modification time; lines are
numbered within their file.  A file must appear whole, so it is written
under a name starting with ``.`` and then renamed.

``watch_folders`` first works through the stored history and then, if told
to, goes on live, looking for new files every second.  The checkpoint records
which files were read, whatever their dates, so both phases and later runs
read each file exactly once.  Per-batch outputs go to a folder named by the
batch id with overwrite, so a retried batch replaces, never duplicates, its
output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.session import path_exists
from fraudlens.sources.csv_export import number_lines

#: Spark skips files older than this against the newest one seen; deliveries may carry any date.
MAX_FILE_AGE = "36500d"
LIVE_INTERVAL = "1 second"

Handler = Callable[[DataFrame, int], None]


def text_stream(spark: SparkSession, landing_root: str, folders: Sequence[str], files_per_batch: int = 1) -> DataFrame:
    """The lines of one or more watched folders with what the reader knows of their places.

    Several folders form one source (a brace glob), so their files share
    one arrival-ordered sequence of batches.
    """
    if not folders:
        raise ValueError("at least one folder is needed")
    pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    return (spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", int(files_per_batch))
            .option("maxFileAge", MAX_FILE_AGE).text(f"{landing_root.rstrip('/')}/{pattern}")
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_block_start").alias("split_start"),
                    F.col("_metadata.file_modification_time").alias("arrived_at")))


def delivered_lines(batch: DataFrame, landing_root: str) -> DataFrame:
    """``feed, dir, file_name, arrived_at, line_no, line`` of a micro-batch of ``text_stream``."""
    lines = number_lines(batch.withColumn("rid", F.monotonically_increasing_id()), landing_root, ["arrived_at"])
    part = lambda i: F.get(F.split("file_name", "/"), i)
    return lines.select(part(0).alias("feed"), part(1).alias("dir"), "file_name", "arrived_at", "line_no", "line")


def run_stream(stream: DataFrame, handler: Handler, checkpoint: str, keep_running: Callable[[], bool] | None = None,
               interval: str = LIVE_INTERVAL) -> None:
    """Run ``handler`` once per micro-batch over everything stored, then live while ``keep_running`` says so.

    Without ``keep_running`` the run ends with the stored files.  A live run
    asks it every second; when told to stop, it still takes the files that
    have landed by then.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    if keep_running is None:
        return
    query = writer.trigger(processingTime=interval).start()
    try:
        while keep_running():
            query.awaitTermination(1)
        query.processAllAvailable()
    finally:
        query.stop()


def until_marked(spark: SparkSession, path: str) -> Callable[[], bool]:
    """A stop signal for ``run_stream``: go on until someone creates the file ``path``."""
    return lambda: not path_exists(spark, path)


def watch_folders(spark: SparkSession, landing_root: str, folders: Sequence[str], handler: Handler, checkpoint: str,
                  files_per_batch: int = 1, keep_running: Callable[[], bool] | None = None) -> None:
    """Hand every micro-batch of delivered lines to ``handler``; see ``run_stream`` for when it ends.

    The lines of a micro-batch are kept while ``handler`` runs, so that it
    can use them several times.
    """

    def with_lines(batch: DataFrame, batch_id: int) -> None:
        lines = delivered_lines(batch, landing_root).persist()
        try:
            handler(lines, batch_id)
        finally:
            lines.unpersist()

    run_stream(text_stream(spark, landing_root, folders, files_per_batch), with_lines, checkpoint, keep_running)


def write_batch(df: DataFrame, out_root: str, batch_id: int) -> None:
    """Write one batch's output to its own folder; a retry overwrites it."""
    df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """All written batch outputs (empty, with the schema, before the first batch)."""
    if not path_exists(spark, out_root):
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(out_root).select(*cols)
