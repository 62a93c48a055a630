"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each shingle of a text arrives as a Poisson process whose rate is the number
of its occurrences; every arrival falls on one place of the signature, and the
earliest one there names the place.  Two texts agree at a place with a chance
equal to their probability Jaccard similarity.  A second signature counts every
shingle once, so there the chance is the plain Jaccard similarity.  Texts that
agree on a whole band of places are compared exactly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import components
from fraudlens.llm.storage import stored
from fraudlens.llm.words import mix, shingles, word_hashes
from fraudlens.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: At similarity 0.8 a pair shares none of 20 bands of 4 places in 3 of 100,000 cases.
BANDS, BAND_PLACES = 20, 4
#: The closest texts, by signature, that a text is compared with in a part of its group; each turn adds as many.
NEIGHBOURS = 8
#: Texts that differ at more of the 80 places are not compared in full: under 1 pair in 100,000 at similarity 0.8.
MOST_DIFFERENT = 32
#: Texts in one part of a group, and how many of them are held against the part at once.
_PART, _ROWS = 5_000, 200
#: Texts, and their characters, in one block of the full comparison.
_BLOCK, _BLOCK_CHARS = 500, 4_000_000
_BATCH_WORDS = 100_000
#: Rows to drop that are sent to every task; more are found by a shuffle.
_SENT_ROWS = 500_000
#: Characters that the comparison leaves out.
_MARKS_OUT = string.punctuation.encode()
#: Numbers that hold the marks of one signature.
_MARKS = BANDS * BAND_PLACES // 16


def weighted_shingles(text: str | None, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of a whole text and how often each occurs.

    Case and ASCII punctuation make no difference.
    """
    plain = (text or "").lower().encode("utf-8", "surrogatepass").translate(None, _MARKS_OUT)
    return np.unique(shingles(word_hashes(plain), length), return_counts=True)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_owners: int,
                  places: int) -> np.ndarray:
    """Signatures of many weighted sets at once, ``n_owners`` rows of ``places`` winning elements.

    In each round every element that could still win has its next arrival;
    an element whose arrival is later than all places of its set drops out.
    """
    earliest = np.full(n_owners * places, np.inf)
    winner = np.zeros(n_owners * places, dtype=np.uint64)
    time, rate = np.zeros(len(elements)), weights.astype(float)
    turn = 0
    while len(elements):
        turn = (turn + 0x632BE59BD9B4E019) % 2**64
        draw = mix(elements + np.uint64(turn))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) * 2.0**-53) / rate
        at = owner * places + (mix(draw + np.uint64(1)) % np.uint64(places)).astype(np.int64)
        first = np.flatnonzero(time < earliest[at])
        np.minimum.at(earliest, at[first], time[first])
        won = first[time[first] == earliest[at[first]]]
        winner[at[won]] = elements[won]
        alive = time < earliest.reshape(n_owners, places).max(axis=1)[owner]
        elements, time, rate, owner = elements[alive], time[alive], rate[alive], owner[alive]
    return winner.reshape(n_owners, places)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets; plain Jaccard where all weights are equal.

    Sums ``1 / sum_j max(p_j / p_i, q_j / q_i)`` over the common elements,
    with running sums over the elements sorted by ``q / p``.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    every = np.union1d(a[0], b[0])
    p, q = np.zeros(len(every)), np.zeros(len(every))
    p[np.searchsorted(every, a[0])] = a[1] / a[1].sum()
    q[np.searchsorted(every, b[0])] = b[1] / b[1].sum()
    with np.errstate(divide="ignore"):
        order = np.argsort(q / p, kind="stable")
    p, q = p[order], q[order]
    p_before, q_after = np.cumsum(p) - p, np.cumsum(q[::-1])[::-1]
    both = (p > 0) & (q > 0)
    return float((1 / (p_before[both] / p[both] + q_after[both] / q[both])).sum())


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], threshold: float) -> bool:
    """Whether two texts' shingles reach the threshold, counted by occurrence or once each."""
    common = len(np.intersect1d(a[0], b[0], assume_unique=True))
    together = len(a[0]) + len(b[0]) - common
    if common >= threshold * together:
        return True
    # Where all shingles of either text are equally frequent, both ways of counting give the same similarity.
    even = all((weights == weights[:1]).all() for _, weights in (a, b))
    return not even and probability_jaccard(a, b) >= threshold


def sketch_keys(text: Column) -> Column:
    """One key per band, equal for texts whose signatures agree on the band, then the marks of all places.

    Both hold the signature by occurrence first, then the one that counts each shingle once; the two are equal where
    all shingles are equally frequent.  The marks hold four bits a place, sixteen places a number.  Texts without
    words have an empty array.
    """

    def signatures(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        owner = np.repeat(np.arange(len(sets)), [len(h[0]) for h in sets])
        return prob_min_hash(np.concatenate([h[0] for h in sets]), np.concatenate([h[1] for h in sets]), owner,
                             len(sets), BANDS * BAND_PLACES)

    def sketch(texts: pd.Series) -> pd.Series:
        out: list[np.ndarray] = []
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def flush() -> None:
            found = np.repeat(signatures(held)[:, None], 2, axis=1)
            uneven = [k for k, h in enumerate(held) if len(h[1]) and h[1].min() < h[1].max()]
            if uneven:
                found[uneven, 1] = signatures([(held[k][0], np.ones_like(held[k][1])) for k in uneven])
            bands = found.reshape(len(held), 2, BANDS, BAND_PLACES)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(held), 2, 1))
            for k in range(BAND_PLACES):
                keys = mix(keys + bands[..., k])
            marks = (found.reshape(len(held), 2 * _MARKS, 16) & np.uint64(15)) << np.arange(0, 64, 4, dtype=np.uint64)
            keys = np.hstack([keys.reshape(len(held), -1), np.bitwise_or.reduce(marks, axis=2)])
            out.extend(row.astype(np.int64) if len(h[0]) else row[:0].astype(np.int64) for row, h in zip(keys, held))
            held.clear()

        for text in texts:
            held.append(weighted_shingles(text))
            size += len(held[-1][0])
            if size > _BATCH_WORDS:
                flush()
                size = 0
        if held:
            flush()
        return pd.Series(out, dtype=object)

    return F.pandas_udf(sketch, "array<long>")(text)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are at least as similar as the threshold."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            keep, held = [], 0
            # Texts are taken from the batch one by one, so no second copy of them all is made.
            for a, b, one, two in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["text_a"], batch["text_b"]):
                if held > _BATCH_WORDS:
                    known.clear()
                    held = 0
                for node, text in ((a, one), (b, two)):
                    if node not in known:
                        known[node] = weighted_shingles(text.as_py())
                        held += len(known[node][0])
                keep.append(alike(known[a], known[b], threshold))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return stored(pairs.join(one, "a").join(two, "b").mapInArrow(similar, "a long, b long"), "near-links")


def differing_places(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """At how many places the marks of two signatures differ; the last axis holds a signature's numbers."""
    total = np.zeros(np.broadcast_shapes(one.shape, two.shape)[:-1], dtype=np.uint8)
    for k in range(one.shape[-1]):
        bits = one[..., k] ^ two[..., k]
        bits |= bits >> np.uint64(1)
        bits |= bits >> np.uint64(2)
        total += np.bitwise_count(bits & np.uint64(0x1111111111111111))
    return total


def least_differing(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """``differing_places`` of whichever of the texts' signatures, by occurrence or once each, are closer."""
    return np.minimum.reduce([differing_places(one[..., k:k + _MARKS], two[..., k:k + _MARKS])
                              for k in range(0, one.shape[-1], _MARKS)])


def closest_strangers(node: np.ndarray, component: np.ndarray, marks: np.ndarray, most: int) -> np.ndarray:
    """Rows ``(a, b)``: texts with the ``most`` closest of other components, by their signatures.

    Texts of the largest component only answer, as every pair of two
    components has an end outside it.  Texts whose signatures differ too much
    for the least similarity are left out.
    """
    known, size = np.unique(component, return_counts=True)
    outside = np.flatnonzero(component != known[size.argmax()])
    pairs = [np.empty((0, 2), dtype=node.dtype)]
    for rows in np.split(outside, range(_ROWS, len(outside), _ROWS)):
        apart = least_differing(marks[rows, None], marks[None])
        apart[component[rows, None] == component[None]] = 255
        near = np.argsort(apart, axis=1, kind="stable")[:, :most]
        row, place = np.nonzero(np.take_along_axis(apart, near, axis=1) <= MOST_DIFFERENT)
        pairs.append(np.stack([node[rows[row]], node[near[row, place]]], axis=1))
    return np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0)


def _stranger_pairs(groups: DataFrame, marks: DataFrame, label: DataFrame, turn: int) -> DataFrame:
    """Pairs ``(a, b)`` of texts that share a hub, have close signatures and are not linked yet.

    A group of more than five thousand texts is dealt at random into parts of
    about that size; within a part all signatures are compared.  Later turns
    look further.  Smaller groups are left to the full comparison.
    """

    most = NEIGHBOURS * (turn + 1)

    def strangers(nodes: pd.Series, components: pd.Series, signatures: pd.Series) -> pd.Series:
        return pd.Series([closest_strangers(n, c, m.astype(np.uint64).reshape(len(n), -1), most).ravel()
                          for n, c, m in zip(nodes, components, signatures)], dtype=object)

    labelled = groups.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (labelled.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("size"))
             .where("low <> high").where(F.col("size") > _PART).select("hub", "size"))
    part = F.pmod(F.xxhash64("node", F.lit(turn)), F.ceil(F.col("size") / _PART))
    found = (labelled.join(mixed, "hub").join(marks, "node").groupBy("hub", part.alias("part"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("component").alias("components"),
                  F.flatten(F.collect_list("marks")).alias("signatures"))
             .select(F.pandas_udf(strangers, "array<long>")("nodes", "components", "signatures").alias("pairs")))
    return (found.select("pairs", F.explode(F.expr("sequence(1, size(pairs), 2)")).alias("at")).where("size(pairs) > 0")
            .select(F.expr("pairs[at - 1]").alias("a"), F.expr("pairs[at]").alias("b")).distinct())


def links_between_classes(outside: pd.DataFrame, block: pd.DataFrame, threshold: float,
                          hub: int | None = None) -> list[tuple[int, int]]:
    """Links ``(a, b)`` that join every two classes with a similar pair between the texts outside and the block.

    Both tables hold ``node, component, marks, text``.  All pairs of different
    classes whose signatures are close enough are compared, closest first;
    only classes that a link found here has joined are not compared again.
    Pairs with the ``hub`` are left out, as it was compared with every text before.
    """
    joined: dict[int, int] = {}

    def class_of(component: int) -> int:
        while component in joined:
            component = joined[component]
        return component

    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def shingles_of(node: int, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        if node not in known:
            known[node] = weighted_shingles(text)
        return known[node]

    links = []
    nodes, component, texts = block["node"].to_numpy(), block["component"].to_numpy(), block["text"].to_numpy()
    marks = np.stack(block["marks"].to_list()).astype(np.uint64)
    for node, own, mark, text in zip(outside["node"], outside["component"], outside["marks"], outside["text"]):
        if node == hub:
            continue
        apart = least_differing(np.asarray(mark).astype(np.uint64), marks)
        near = np.flatnonzero((apart <= MOST_DIFFERENT) & (component != own) & (nodes != hub))
        for other in near[np.argsort(apart[near], kind="stable")]:
            one, two = class_of(own), class_of(component[other])
            if one != two and alike(shingles_of(node, text), shingles_of(nodes[other], texts[other]), threshold):
                joined[one] = two
                links.append((node, nodes[other]))
    return links


def _remaining_links(groups: DataFrame, marks: DataFrame, texts: DataFrame, label: DataFrame,
                     threshold: float) -> DataFrame:
    """Links ``(a, b)`` that join all classes still apart although a pair of their texts in one group is similar.

    Every text outside its group's largest class is held against the whole
    group, except for the hub, with which all were compared before; so groups
    of two are done.  Both sides are dealt into blocks, and each two blocks
    meet in a task of their own.
    """
    labelled = (groups.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
                .join(texts.select("node", F.length("text").alias("chars")), "node"))
    classes = labelled.groupBy("hub", "component").agg(F.count("*").alias("size"), F.sum("chars").alias("chars"))
    blocks = lambda size, chars: F.ceil(F.greatest(size / _BLOCK, chars / _BLOCK_CHARS, F.lit(1))).cast("int")
    largest = F.max(F.struct("size", "component", "chars"))
    mixed = (classes.groupBy("hub").agg(F.count("*").alias("classes"), F.sum("size").alias("size"),
                                        F.sum("chars").alias("chars"), largest.alias("largest"))
             .where("classes > 1 and size > 2")
             .select("hub", F.col("largest.component").alias("main"), blocks(F.col("size"), F.col("chars")).alias("blocks"),
                     blocks(F.col("size") - F.col("largest.size"), F.col("chars") - F.col("largest.chars"))
                     .alias("outside_blocks")))
    member = labelled.drop("chars").join(mixed, "hub")
    dealt = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = member.where("component <> main").select("hub", "node", "component", F.lit(True).alias("outside"),
                                                    dealt("outside_blocks").alias("row"), every("blocks").alias("column"))
    against = member.select("hub", "node", "component", F.lit(False).alias("outside"),
                            every("outside_blocks").alias("row"), dealt("blocks").alias("column"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        outside, block = cell[cell["outside"]], cell[~cell["outside"]]
        links = (links_between_classes(outside, block, threshold, cell["hub"].iat[0])
                 if len(outside) and len(block) else [])
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return stored(held.unionAll(against).join(marks, "node").join(texts.select("node", "text"), "node")
                  .groupBy("hub", "row", "column").applyInPandas(compare, "a long, b long"), "near-last-links")


def near_duplicate_classes(documents: DataFrame, threshold: float = LEAST_SIMILARITY) -> DataFrame:
    """``(text_key, class_text, class_id)`` for every distinct text; ``text_key`` is ``text_digest``.

    A class holds texts linked, directly or through others, by a similarity of
    at least ``threshold``; ``class_id`` is the least id of its documents and
    ``class_text`` the digest of that document's text.  The id is null only if
    no document of the class has one.  Equal texts, empty and null ones
    included, are always of one class.

    Equal texts are merged first.  Each bucket has a hub: the text that meets
    most others in all its buckets, so the one nearest to the middle of a
    group of copies.  Every text is compared with the hubs of its buckets.
    Where the texts of one hub still are of several classes, those of
    different classes are compared.  Large groups are first dealt out and only
    the closest signatures compared, again until a turn links nothing new; the
    work of a turn grows with their size, not with its square.  In the end the
    texts still outside their group's largest class are held against the whole
    group, so that no link is left out.
    """
    sketched = documents.select(text_digest(F.col("text")).alias("text_key"), "doc_id",
                                sketch_keys(F.col("text")).alias("sketch"))
    nodes = stored(sketched.groupBy("text_key").agg(F.min("doc_id").alias("least_id"), F.first("sketch").alias("sketch"))
                   .withColumn("node", F.monotonically_increasing_id()), "near-texts")
    placed = nodes.select("node", F.explode(F.array_distinct(F.slice("sketch", 1, 2 * BANDS))).alias("bucket"))
    marks = nodes.select("node", F.slice("sketch", 2 * BANDS + 1, 2 * _MARKS).alias("marks"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(placed.join(sizes, "bucket"), "near-shared")
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    hubs = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    groups = stored(shared.join(hubs, "bucket").select("hub", "node").distinct(), "near-groups")
    wanted = groups.select("node").distinct().join(nodes.select("node", "text_key", "least_id"), "node")
    rows = documents.select("doc_id", "text", text_digest(F.col("text")).alias("key"))
    texts = stored(rows.join(wanted, (rows["key"] == wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["least_id"]))
                   .select("node", "text").dropDuplicates(["node"]), "near-candidates")

    tried = (groups.where("node <> hub")
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct())
    links = _verified(tried, texts, threshold)
    label = stored(components(links), "near-labels")
    for turn in count():
        pairs = _stranger_pairs(groups, marks, label, turn).join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "near-pairs")
        if pairs.isEmpty():
            break
        more = _verified(pairs, texts, threshold)
        if more.isEmpty():
            break
        tried, links = tried.unionAll(pairs), links.unionAll(more)
        label = stored(components(links), "near-labels")
    last = _remaining_links(groups, marks, texts, label, threshold)
    if not last.isEmpty():
        label = stored(components(links.unionAll(last)), "near-labels")

    member = (nodes.select("node", "text_key", "least_id").join(label, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_key"))
    head = member.groupBy("component").agg(first.alias("head"))
    return member.join(head, "component").select("text_key", F.col("head.text_key").alias("class_text"),
                                                 F.col("head.least_id").alias("class_id"))


def text_digest(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of its near copies; the document that names the class is kept."""
    documents = read_table(spark, root, "documents")
    classes = stored(near_duplicate_classes(documents), "near-classes")
    # Only classes of several texts need a lookup by text; copies of one text are spread by their ids.
    return (documents.select("doc_id", text_digest(F.col("text")).alias("text_key")).join(classes, "text_key")
            .select("doc_id", "class_id", (F.col("doc_id").eqNullSafe(F.col("class_id"))
                                           & (F.col("text_key") == F.col("class_text"))).alias("kept")))


def drop_near_duplicates(documents: DataFrame, threshold: float = LEAST_SIMILARITY) -> DataFrame:
    """The documents with one of each class left: that with the least id.

    All columns stay.  Rows alike in id and text count as one.  Only ids and
    digests are compared to find the rows to drop; texts are not shuffled for
    it unless a row is repeated or very many rows go.
    """
    key = text_digest(F.col("text"))
    classes = stored(near_duplicate_classes(documents, threshold), "near-classes")
    copies = documents.select(key.alias("text_key"), "doc_id").groupBy("text_key", "doc_id").agg(F.count("*").alias("rows"))
    head = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_text"))
    marked = copies.join(classes, "text_key").withColumn("head", head).where("not head or rows > 1")
    marked = stored(marked.select("text_key", F.col("doc_id").alias("id"), "head"), "near-copies")

    def matching(how: str, rows: DataFrame) -> DataFrame:
        rows = F.broadcast(rows) if few else rows
        return documents.join(rows, (key == rows["text_key"]) & documents["doc_id"].eqNullSafe(rows["id"]), how)

    few = marked.count() <= _SENT_ROWS
    repeated = marked.where("head")
    single = matching("left_anti", marked)
    if repeated.isEmpty():
        return single
    once = (matching("left_semi", repeated).select(F.struct("*").alias("row"), key.alias("key"), F.col("doc_id").alias("id"))
            .dropDuplicates(["key", "id"]).select("row.*"))
    return single.unionAll(once)
