"""Classifiers by held-out accuracy, embedding links and URL rules by brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import embedding_links, quality, toxicity, url_filter
from fraudlens.llm.components import components
from fraudlens.llm.samples import labelled_sample


def _accuracy(scored, column: str) -> float:
    rows = scored.collect()
    return sum((r["score"] >= 0.5) == bool(r[column]) for r in rows) / len(rows)


def test_quality_separates_symbols_from_prose(spark, table, make_text):
    # The corrupted texts are made up for the test.
    rows = [(i, make_text(i, 80) if i % 3 else " ".join(w + "%%%" for w in make_text(i, 80).split())) for i in range(900)]
    docs = table(rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(900)], "doc_id long, quality int")
    model = quality.train_quality_model(labelled_sample(docs, labels, "quality", 300))
    scored = docs.join(labels, "doc_id").select("quality", quality.quality_score(model, F.col("text")).alias("score"))
    assert _accuracy(scored, "quality") > 0.99
    odd = table([(1, None), (2, ""), (3, "x" * 3_000_000)]).select(quality.quality_score(model, F.col("text")).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in odd.collect())
    none = quality.train_quality_model(labelled_sample(docs, labels.limit(0), "quality", 300))
    assert docs.select(quality.quality_score(none, F.col("text")).alias("s")).first()["s"] == 0.5


def test_toxic_words_are_learnt_with_new_endings(spark, table, make_text):
    # The insults are invented words.
    def text(i: int) -> str:
        words = make_text(i, 60 + i % 40).split()
        if i % 4 == 0:
            words[i % 50] = "zquawk" + random.Random(i).choice(("en", "er", "ish", "ly", "s"))
        return " ".join(words)

    docs = table([(i, text(i)) for i in range(1_200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1_200)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(labelled_sample(docs, labels, "toxic", 500))
    scored = docs.join(labels, "doc_id").select("toxic", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    assert _accuracy(scored, "toxic") > 0.99
    fresh = table([(1, make_text(9_999, 50) + " Zquawkness!"), (2, None), (3, "")])
    score = dict(fresh.select("doc_id", toxicity.toxicity_score(model, F.col("text"))).collect())
    assert score[1] > 0.7 and score[2] < 0.5 and score[3] < 0.5


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "TILE", 64)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    x = np.vstack([base, base[:20] + 0.15 * rng.normal(size=(20, 24)), np.repeat(base[:1], 90, axis=0),
                   base[1] + 0.2 * rng.normal(size=(120, 24))]).astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0]]
    vectors = [v.tolist() for v in x] + odd
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embedding_links.link_embeddings(table).collect()}
    doubles = table.withColumn("embedding", F.col("embedding").cast("array<double>"))
    assert {r["vec_id"]: r for r in embedding_links.link_embeddings(doubles).collect()} == got
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([label[row].min() for row in linked])
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == label.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i in range(len(x), len(vectors)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 150)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_url_rules(spark):
    want = {
        "http://a.example.org/en/123?x": ("a.example.org", "/en/123", "example.org/en/1", "block"),
        "http://EXAMPLE.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "https://x.com/de/#a": ("x.com", "/de/", "com/de/", "block"),
        "https://cheap-pills.net/": ("cheap-pills.net", "/", "pills", "block"),
        "https://spillsafe.net": ("spillsafe.net", "", None, "allow"),
        "http://x.org?y": ("x.org", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(want)] + [(None, None, "x")],
                                  "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, url_filter.SECTION_RULES + url_filter.SPAM_RULES).collect()
    assert len(got) == len(want) + 1
    by = {r["page_id"]: tuple(r)[1:] for r in got}
    assert [by[i] for i in range(len(want))] == list(want.values())


def test_thousands_of_url_rules_equal_trying_each(spark, words):
    rng = random.Random(4)
    names = sorted({f"{rng.choice(words)}.{rng.choice(('net', 'org'))}/{rng.choice(words)}/" for _ in range(3_000)})
    rules = [url_filter.host_rule("block" if k % 2 else "allow", n) for k, n in enumerate(names)]
    urls = [f"http://{rng.choice(('', 'www.'))}{rng.choice(names)}{rng.choice(words)}" for _ in range(150)]
    urls += [f"http://{rng.choice(words)}.net/{rng.choice(words)}/" for _ in range(150)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["rule"] for r in url_filter.judge_urls(pages, rules).collect()}
    patterns = [(r, re.compile(r.pattern)) for r in rules]
    for i, url in enumerate(urls):
        fits = [r for r, pattern in patterns if pattern.search(url.removeprefix("http://"))]
        assert got[i] == max(fits, key=lambda r: (r.rank, r.name), default=url_filter.Rule(None, "", (), "", 0)).name
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()
    assert {r["verdict"] for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


@pytest.mark.parametrize("dimensions", [2, 64, 1_100])
def test_linked_pairs_near_the_threshold_equal_all_products(dimensions):
    rng = np.random.default_rng(dimensions)
    base = embedding_links.unit_vectors(rng.normal(size=(20, dimensions)))
    # Cosines with the base lie closely around 0.95.
    noise = embedding_links.unit_vectors(rng.normal(size=(20, 40, dimensions)).reshape(-1, dimensions))
    near = np.repeat(base, 40, axis=0)
    across = embedding_links.unit_vectors(noise - (noise * near).sum(axis=1, keepdims=True) * near)
    cosine = 0.95 + rng.normal(size=(800, 1)) * 1e-4
    copies = cosine * near + np.sqrt(1 - cosine**2) * across
    found = set(zip(*(x.tolist() for x in embedding_links.linked_pairs(base, copies, 0.95))))
    assert found == set(zip(*(x.tolist() for x in np.nonzero(np.einsum("id,jd->ij", base, copies) >= 0.95))))
    assert 0 < len(found)
