"""Context-triggered piecewise hashes of documents.

A rolling hash over the last bytes ends a chunk wherever it meets a trigger
that depends on the block size; each chunk gives one character of the
signature.  An edit changes only the chunks that it touches, so signatures of
similar texts have a small edit distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.words import mix
from fraudlens.sources.tables import read_table

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
WINDOW = 7
LEAST_BLOCK = 4
SIGNATURE_LENGTH = 64
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64) | 1) for k in range(WINDOW)]


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last ``WINDOW`` bytes at every byte."""
    data = data.astype(np.uint64) + np.uint64(1)
    total = data * _FACTORS[0]
    for k in range(1, WINDOW):
        total[k:] += data[:-k] * _FACTORS[k]
    return (mix(total) >> np.uint64(32)).astype(np.uint32)


def _signature(rolling: np.ndarray, sums: np.ndarray, block: int) -> str:
    ends = np.flatnonzero((rolling & np.uint32(block - 1)) == block - 1) + 1
    ends = np.unique(np.concatenate(([0], ends, [len(rolling)])))
    # A repetitive stretch may hold no trigger; it is cut at even distances from its start.
    forced = (np.diff(ends) - 1) // (4 * block)
    first = np.repeat(ends[:-1], forced)
    nth = np.arange(len(first)) - np.repeat(np.cumsum(forced) - forced, forced) + 1
    ends = np.sort(np.concatenate((ends, first + nth * 4 * block)))
    return LETTERS[(mix(np.diff(sums[ends])) & np.uint64(63)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block:signature:signature at twice the block``; null and empty texts give ``4::``.

    The block is the least power of two, from 4, at which about 64 chunks
    cover the text.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    block = LEAST_BLOCK
    if not raw:
        return f"{block}::"
    while block * SIGNATURE_LENGTH < len(raw):
        block *= 2
    rolling = _rolling(np.frombuffer(raw, dtype=np.uint8))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(rolling.astype(np.uint64)), dtype=np.uint64)))
    return f"{block}:{_signature(rolling, sums, block)}:{_signature(rolling, sums, 2 * block)}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table per integer."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for c in b:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises = (rises << 1 | 1) & full
        up, down = (falls << 1 & full) | (full & ~(diagonal | rises)), rises & diagonal
    return distance


def likeness(a: str, b: str) -> float:
    """0 to 1: one less the edit distance over the longer signature, at the best common block size.

    Fingerprints whose block sizes differ more than twofold have nothing to
    compare and give 0; equal fingerprints give 1.
    """
    if a == b:
        return 1.0
    one, two = [dict(zip((int(block), 2 * int(block)), signatures))
                for block, *signatures in (a.split(":"), b.split(":"))]
    return max((1 - edit_distance(one[k], two[k]) / max(len(one[k]), len(two[k]), 1) for k in one.keys() & two.keys()),
               default=0.0)


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of the following one."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _in_id_order(documents: DataFrame) -> DataFrame:
    """``(doc_id, text, guest)`` with each partition a sorted range of ids, then the document that follows it.

    There are as many ranges as shuffle partitions, so texts are shuffled
    once and no task sees more than its range.  After the last document comes
    the first.  Null ids come first; rows with the same id are sorted by text.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    limits = documents.select(F.percentile_approx("doc_id", shares, max(10_000, 10 * parts))).first()[0] or [0]
    splits = [float("-inf"), *sorted({float(x) for x in limits}), float("inf")]
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    dealt = (Bucketizer(splits=splits, inputCol="place", outputCol="bucket")
             .transform(documents.select("doc_id", "text", place.alias("place")))
             .select("doc_id", "text", F.col("bucket").cast("int").alias("range")))
    firsts = sorted((r["first"], r["range"]) for r in dealt.where("doc_id is not null").groupBy("range")
                    .agg(F.min("doc_id").alias("first")).collect())
    follows = spark.createDataFrame([(first, firsts[i - 1][1]) for i, (first, _) in enumerate(firsts)],
                                    "doc_id long, follows int")
    return (dealt.join(F.broadcast(follows), "doc_id", "left")
            .select("doc_id", "text", F.posexplode(F.array_compact(F.array("range", "follows"))).alias("guest", "range"))
            .repartitionById(len(splits) - 1, F.col("range")).sortWithinPartitions("guest", "doc_id", "text")
            .select("doc_id", "text", "guest"))


def compare_with_next(documents: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of an edited copy, and its likeness to that and to the next one.

    The edited copy ends with the start of the next document by ascending id.
    Null texts count as empty.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(doc_id, text: str, own: str, following: str, other: str) -> tuple:
        changed = edited(text, following)
        again = own if changed == text else fingerprint(changed)
        digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
        return doc_id, len(text), digest, own, again, likeness(own, again), likeness(own, other)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, guest in zip(batch["doc_id"].astype(object), batch["text"], batch["guest"]):
                doc_id, now = None if pd.isna(doc_id) else int(doc_id), (text or "", fingerprint(text))
                if held is not None:
                    out.append(compare(*held, *now))
                held = None if guest else (doc_id, *now)
                if guest:
                    break
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})
        if held is not None:
            yield pd.DataFrame([compare(*held, *held[1:])], columns=columns).astype({"doc_id": "Int64"})

    return _in_id_order(documents).mapInPandas(
        walk, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document."""
    return compare_with_next(read_table(spark, root, "documents"))
