"""Near-duplicate embeddings by products of quantised tiles.

Vectors are scaled to unit length and quantised to 8-bit integers, with an
exact bound on each one's quantisation error.  Tiles of the integer vectors
are multiplied; only pairs whose cosine might reach the threshold within the
error bounds are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fraudlens.llm.components import components
from fraudlens.llm.storage import stored
from fraudlens.sources.tables import read_table

LEAST_COSINE = 0.95
#: Vectors in a block, and numbers in one whose vectors are long; every block is sent once per block that it meets.
TILE, _TILE_NUMBERS = 8_192, 1 << 23
_STRIP = 512
_PAIRS = 200_000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, a scale and an error bound for each unit vector: ``|unit - scale * codes| <= error``."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - scale[:, None] * codes, axis=1) + 1e-9
    return codes, scale, error


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b``, both of unit vectors, whose cosine reaches the threshold."""
    codes_a, scale_a, error_a = quantise(a)
    codes_b, scale_b, error_b = quantise(b)
    kind = np.float32 if a.shape[1] <= 1_040 else np.float64
    scaled = lambda codes, scale: codes * scale[:, None].astype(kind)
    turned, found = scaled(codes_b, scale_b).T, []
    # |cosine - product| <= |a'| e_b + |b'| e_a + e_a e_b, where the quantised lengths are at most 1 + e; then rounding.
    rounding = 1e-6 + 4 * (a.shape[1] + 4) * np.finfo(np.float32).eps
    slack = lambda e_a, e_b: e_a * (1 + e_b) + e_b * (1 + e_a) + rounding
    # One bound per row, by the greatest error of b, leaves few pairs that need a bound of their own.
    least = (threshold - slack(error_a, error_b.max(initial=0))).astype(kind)[:, None]
    for at in range(0, len(a), _STRIP):
        rows = slice(at, at + _STRIP)
        near = scaled(codes_a[rows], scale_a[rows]) @ turned
        i, j = np.nonzero(near >= least[rows])
        close = near[i, j] + slack(error_a[rows][i], error_b[j]) >= threshold
        i, j = i[close], j[close]
        for k in range(0, len(i), _PAIRS):
            x, y = i[k:k + _PAIRS] + at, j[k:k + _PAIRS]
            exact = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            found.append((x[exact], y[exact]))
    if not found:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def spanning_labels(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points the least point that it is connected to by the links ``(i, j)``."""
    label = np.arange(n)
    while len(i):
        low = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            break
    return label


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vector_key(vector: Column) -> Column:
    return F.md5(F.array_join(vector.cast("array<string>"), ","))


def _number_type(nodes: DataFrame) -> type:
    """Vectors stored in single precision are sent so, which loses nothing and takes half the room."""
    return np.float32 if isinstance(nodes.schema["vector"].dataType.elementType, FloatType) else np.float64


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Vectors as stored, in blocks of about ``TILE`` vectors of one dimension, one row each."""
    kind = _number_type(nodes)

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(part["vector"]).astype(kind)
        return pd.DataFrame({"size": [vectors.shape[1]], "nodes": [part["node"].to_numpy(np.int64).tobytes()],
                             "copies": [part["copies"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    sizes = nodes.groupBy(F.size("vector").alias("size")).agg(
        F.ceil(F.count("*") / F.least(F.lit(TILE), _TILE_NUMBERS / F.col("size"))).alias("blocks"))
    return (nodes.withColumn("size", F.size("vector")).join(F.broadcast(sizes), "size")
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")))
            .groupBy("size", "part").applyInPandas(gather, "size int, nodes binary, copies binary, vectors binary"))


def tile_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, links)`` from all tiles of ``(node, vector, copies)``: per node the vectors linked to it in a
    tile, counting copies, and a node it is connected to there.

    Each pair of blocks meets once.  A tile returns at most one row per
    vector, however many links it holds.
    """
    kind = _number_type(nodes)
    blocks = stored(_blocks(nodes).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    names = blocks.select("size", "block")
    meetings = names.withColumnRenamed("block", "left").join(names.withColumnRenamed("block", "right"), "size").where(
        "left <= right")

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(name), F.struct("size", "nodes", "copies", "vectors").alias(f"{name}_block"))

    def multiply(batches):
        for batch in batches:
            for left, right, one, two in batch[["left", "right", "left_block", "right_block"]].itertuples(index=False):
                (ids_a, copies_a, a), (ids_b, copies_b, b) = [
                    (np.frombuffer(x["nodes"], np.int64), np.frombuffer(x["copies"], np.int64),
                     unit_vectors(np.frombuffer(x["vectors"], kind).reshape(-1, x["size"]))) for x in (one, two)]
                i, j = linked_pairs(a, b, threshold)
                if left == right:
                    i, j = i[i != j], j[i != j]
                    ids, links = ids_a, np.bincount(i, copies_a[j], len(ids_a))
                else:
                    ids = np.concatenate((ids_a, ids_b))
                    links = np.concatenate((np.bincount(i, copies_b[j], len(ids_a)), np.bincount(j, copies_a[i], len(ids_b))))
                    j = j + len(ids_a)
                label = spanning_labels(i, j, len(ids))
                some = links > 0
                yield pd.DataFrame({"a": ids[some], "b": ids[label[some]], "links": links[some].astype(np.int64)})

    return (meetings.repartition("left", "right").join(side("left"), "left").join(side("right"), "right")
            .mapInPandas(multiply, "a long, b long, links long"))


def link_embeddings(vectors: DataFrame, threshold: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``(vec_id, embedding)``: links, component and whether it is kept.

    Null, empty and zero vectors and those with null or non-finite parts link
    with nothing, nor do vectors of different lengths.  Equal vectors are
    merged before the tiles and count as linked.
    """
    vectors = vectors.select("vec_id", F.col("embedding").alias("vector"))
    keyed = vectors.select("vec_id", F.when(_usable(F.col("vector")), _vector_key(F.col("vector"))).alias("key"), "vector")
    nodes = stored(keyed.where("key is not null").groupBy("key")
                   .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                   .withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    found = stored(tile_links(nodes.select("node", "vector", "copies"), threshold), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    member = (nodes.drop("vector").join(counts, "node", "left").join(components(found), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    summary = stored(member.join(least, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-classes")
    return (keyed.select("vec_id", "key").join(summary, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def link_stored_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored embedding's links at cosine 0.95 and the component they form."""
    return link_embeddings(read_table(spark, root, "embeddings"))
