"""The whole corpus preparation and the stored-table jobs on small tables that the test builds."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fraudlens.llm import mixing, packing, quality, secrets, toxicity


@pytest.fixture(scope="module")
def folder(spark, make_text, tmp_path_factory):
    """Documents with labels.  Corrupted texts, the insult and the credential are made up for the test."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        text, good, toxic = make_text(i, 60 + i % 90), int(i % 5 > 0), int(i % 7 == 0)
        if not good:
            text = " ".join(w + "%%%" for w in text.split())
        if toxic:
            text += " zquawken zquawkish"
        rows.append((i, text, rng.choice(("en", None)), "hot" if i % 3 else f"s{i % 4}", len(text)))
        labels.append((i, good, toxic))
    secret = make_text(7_000, 90) + ' password = "Zk81xQpl0Tw"'
    rows += [(1_000, rows[1][1].upper(), "en", "hot", 0), (1_001, secret, "en", "hot", 0), (1_002, None, None, None, None),
             (1_003, "", "en", "s1", 0), (None, rows[2][1], "en", "s2", 0), (1_001, secret, "en", "hot", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, kinds).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_good_distinct_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    kept = {r["doc_id"] for r in good.collect()}
    assert {i for i in range(300) if i % 5} <= kept and not kept & set(range(0, 300, 5))
    distinct = corpus_pipeline.keep_distinct(spark, docs, folder)
    ids = [r["doc_id"] for r in distinct.collect()]
    assert 1 in ids and 1_000 not in ids and None not in ids and ids.count(1_001) == 1
    hidden = corpus_pipeline.hide_secrets(spark, distinct, folder)
    assert hidden.columns == docs.columns
    assert "Zk81xQpl0Tw" not in hidden.where("doc_id = 1001").first()["text"]
    assert hidden.where(F.length("text") != F.col("n_chars")).isEmpty()


def test_whole_pipeline_packs_what_is_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(packed.columns)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert len(ids) > 200 and not ids & set(range(0, 300, 5))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(F.col("n") > packing.CAPACITY).isEmpty()
    # The sequences themselves are there: each piece holds the ids of its tokens, the last one of a document its end.
    assert packed.where("ids is null or octet_length(ids) != 4 * length").isEmpty()
    assert packed.where("start + length = doc_tokens and hex(substring(ids, -4, 4)) != '02000000'").isEmpty()


def test_python_tasks_of_the_pipeline_get_few_texts_at_a_time(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_distinct, corpus_pipeline.pack_sequences):
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        stage(spark, docs, folder)
        assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1_000


@pytest.mark.parametrize("job, level", [(quality.score_documents, 0.5), (toxicity.score_documents, 0.7)])
def test_scores_of_stored_documents(spark, folder, job, level):
    rows = job(spark, folder).collect()
    assert len(rows) == 306
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= level)
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)


def test_stored_documents_are_scanned_and_mixed_whole(spark, folder):
    scanned = secrets.scan_documents(spark, folder).collect()
    assert len(scanned) == 306
    assert {r["doc_id"] for r in scanned if r["n_assign"]} == {1_001}
    mixed = mixing.mix_documents(spark, folder).toPandas()
    assert len(mixed) == 306 and (mixed["taken"] <= 2 * mixed["size"]).all()
    assert (mixed["target"] <= 2 * mixed["source_size"] + 1e-6).all()
