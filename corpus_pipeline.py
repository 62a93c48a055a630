"""Prepares documents for training: five stages from raw texts to packed sequences.

``run(spark, folder)`` applies the stages in order to ``documents.parquet``
of a folder.  Each stage's result is written as Parquet and read back, so a
lost executor never costs more than the stage in hand.

Stages whose tasks call Python set the session to send them fewer rows at a
time: whole texts are long, and each batch is held by Spark and by Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import mixing, near_duplicates, packing, quality, secrets
from fraudlens.llm.samples import labelled_sample
from fraudlens.llm.storage import stored
from fraudlens.sources.tables import read_table


BATCH_ROWS = 1_000


def send_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled documents, rejects."""
    send_small_batches(spark)
    sample = labelled_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), "quality",
                             quality.SAMPLE_PER_CLASS)
    model = quality.train_quality_model(sample)
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    send_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random strings by a mark; ``n_chars`` follows the new text."""
    model = secrets.train_string_model(secrets.string_samples(docs))
    clean = secrets.redact(F.col("text"), secrets.secret_spans(F.col("text"), model))
    hidden = docs.withColumn("text", clean)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target weights; a part of half a document or more counts whole."""
    return mixing.repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    send_small_batches(spark)
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
