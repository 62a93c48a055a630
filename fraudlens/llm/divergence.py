"""How far the sources of a language differ in their words.

Every source gives each kept term of its language a price, its smoothed share
of the source's words.  The distance of two prices is their squared difference
over their sum.  Sources are compared two by two: each pair has a task of its
own, which merges both sources' sorted lists of term numbers and counts.  The
shorter list looks itself up in the longer one, so terms that both, one or
neither of them use are priced without a table of all terms.  All arithmetic
is in whole numbers, so results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored
from fraudlens.sources.tables import read_table

#: What stands for each byte of a UTF-8 text: letters for themselves, A to Z in lower case, and so do all bytes of
#: characters beyond ASCII; the others for a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE, EXTRA = 1_000_000_000, 2
#: Counts of terms, over all sources, that one block of a language's terms holds on average.
_BLOCK = 500_000
#: Counts of terms that a task holds before it passes them on.
_HELD_TERMS = 300_000


def prices(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + SCALE * (count + EXTRA) // total`` for each count, digit by digit so that nothing overflows."""
    rest, whole = np.asarray(counts, dtype=np.int64) + EXTRA, 0
    for _ in range(3):  # the three factors of SCALE
        rest = rest * 1_000
        whole, rest = whole * 1_000 + rest // total, rest % total
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def merged_distance(ids: np.ndarray, counts: np.ndarray, total: int, other_ids: np.ndarray, other_counts: np.ndarray,
                    other_total: int) -> tuple[int, int]:
    """The distance over the terms that either list holds, and how many terms those are.

    Both lists of ids are sorted.  ``total`` is the divisor of a list's prices.
    """
    if len(ids) > len(other_ids):
        return merged_distance(other_ids, other_counts, other_total, ids, counts, total)
    own, others = prices(counts, total), prices(other_counts, other_total)
    place = np.searchsorted(other_ids, ids)
    common = np.zeros(len(ids), dtype=bool)
    inside = place < len(other_ids)
    common[inside] = other_ids[place[inside]] == ids[inside]
    alone = np.ones(len(other_ids), dtype=bool)
    alone[place[common]] = False
    absent, other_absent = prices([0], total), prices([0], other_total)
    found = (distance(own[common], others[place[common]]).sum() + distance(own[~common], other_absent).sum()
             + distance(absent, others[alone]).sum())
    return int(found), int(len(ids) + alone.sum())


def count_terms(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(lang, source, term, n, lang_n)`` for the terms in at least ``least_documents`` documents of their language.

    ``n`` and ``lang_n`` count occurrences in the source and in the language.
    Tasks count their own documents first, so frequent terms are not shuffled
    by occurrence.
    """

    def rows(found: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]]) -> pa.RecordBatch:
        langs, sources, terms, ns, documents = [], [], [], [], []
        for (lang, source), (n, seen) in found.items():
            langs += [lang] * len(n)
            sources += [source] * len(n)
            terms += n.keys()
            ns += n.values()
            documents += map(seen.__getitem__, n)
        return pa.record_batch([pa.array(langs, pa.string()), pa.array(sources, pa.string()),
                                pa.array(terms, pa.binary()).cast(pa.string()), pa.array(ns, pa.int64()),
                                pa.array(documents, pa.int64())], ["lang", "source", "term", "n", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                terms = text.as_py().translate(_LETTERS).split()
                n, seen = found[lang, source]
                held -= len(n)
                n.update(terms)
                seen.update(set(terms))
                held += len(n)
                if held > _HELD_TERMS:
                    yield rows(found)
                    found.clear()
                    held = 0
        yield rows(found)

    of_term = Window.partitionBy("lang", "term")
    counted = documents.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term string, n long, documents long")
    return (counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .withColumn("lang_n", F.sum("n").over(of_term)).withColumn("documents", F.sum("documents").over(of_term))
            .where(F.col("documents") >= least_documents).drop("documents"))


def _price(count: str, total: str) -> Column:
    return F.expr(f"cast({SCALE} as decimal(20, 0)) * ({count} + {EXTRA}) div {total} + 1")


def distinctive_terms(counts: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, item, value, rank)``: the terms that a source uses most beyond its language's measure."""
    gap = F.expr("(p - q) * (p - q) div (p + q)")
    priced = (counts.join(groups, ["lang", "source"]).withColumn("p", _price("n", "total"))
              .withColumn("q", _price("lang_n", "lang_total")).where("n > 0 and p > q"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (priced.select("lang", "source", F.col("term").alias("item"), gap.alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every two sources of a language, each way round.

    The terms of a language are dealt into blocks of bounded size by their
    hashes and numbered there, so no task holds a whole vocabulary.
    """
    blocks = counts.count() // _BLOCK + 1
    numbered = (counts.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
                .withColumn("id", F.dense_rank().over(Window.partitionBy("lang", "block").orderBy("term"))))
    lists = (numbered.groupBy("lang", "block", "source")
             .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("terms")))
    every = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))
    lists = stored(every.join(lists, ["lang", "source", "block"], "left")
                   .select("lang", "source", "block", "total", "kept", F.col("terms.id").alias("ids"), F.col("terms.n").alias("counts")),
                   "term-lists")
    names = groups.select("lang", "source")
    pairs = (names.withColumnRenamed("source", "one").join(names.withColumnRenamed("source", "two"), "lang")
             .where("one < two"))
    one = pairs.join(lists.withColumnRenamed("source", "one"), ["lang", "one"])
    two = pairs.toDF(*pairs.columns).join(lists.withColumnRenamed("source", "two").toDF(*lists.columns[:1], "two", *lists.columns[2:]),
                                          ["lang", "two"])

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = left.iloc[0], right.iloc[0]
        value = 0
        if a["kept"]:
            ids = [np.zeros(0, dtype=np.int64) if row["ids"] is None else row["ids"] for row in (a, b)]
            counts = [np.zeros(0, dtype=np.int64) if row["counts"] is None else row["counts"] for row in (a, b)]
            value, terms = merged_distance(ids[0], counts[0], a["total"], ids[1], counts[1], b["total"])
            # Terms that neither uses: all kept ones, counted with the first block, but those merged here.
            absent = int(distance(prices([0], a["total"]), prices([0], b["total"]))[0])
            value += absent * ((int(a["kept"]) if a["block"] == 0 else 0) - terms)
        return pd.DataFrame({"lang": [a["lang"]], "one": [a["one"]], "two": [a["two"]], "value": [value]})

    keys = ["lang", "one", "two", "block"]
    found = (one.groupBy(*keys).cogroup(two.groupBy(*keys))
             .applyInPandas(compare, "lang string, one string, two string, value long")
             .groupBy("lang", "one", "two").agg(F.sum("value").alias("value")))
    both = F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")),
                   F.struct(F.col("two").alias("source"), F.col("one").alias("item")))
    return found.select("lang", F.inline(both), "value")


def audit_sources(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets the sources of each language apart.

    ``(lang, source, part, item, value, rank)``: with part ``pair``, all other
    sources of the language by distance; with part ``term``, the ``top`` terms
    that the source uses most beyond the language's measure.  Ranks start at
    1; ties go by the item.  Null texts, languages and sources count as
    empty.  Sources without kept terms are compared too, at distance 0 if
    their language keeps none at all.  Other columns are ignored, and an
    empty table gives no rows.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    documents = documents.select(blank("lang"), blank("source"), blank("text"))
    counts = stored(count_terms(documents, least_documents), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("kept"), F.sum("n").alias("lang_words"))
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    nothing = F.lit(0).cast("long")
    groups = stored(documents.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(kept, "lang", "left")
                    .select("lang", "source", F.coalesce("kept", nothing).alias("kept"),
                            F.expr(f"coalesce(words, 0) + {EXTRA} * coalesce(kept, 0)").alias("total"),
                            F.expr(f"coalesce(lang_words, 0) + {EXTRA} * coalesce(kept, 0)").alias("lang_total")), "term-groups")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(counts, groups).withColumn("rank", F.row_number().over(order))
    terms = distinctive_terms(counts, groups, top)
    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return columns(pairs, "pair").unionAll(columns(terms, "term"))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents' sources against each other and against their languages."""
    return audit_sources(read_table(spark, root, "documents"))
