"""Spelling variants of words, found through pivotal bigrams.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  All bigrams have one order, rare ones first, and the first
three of a word are its prefix.  Two bigrams of the prefix that do not overlap
are the word's pivots.  One edit leaves the word as it was either up to the
end of the first pivot or from the start of the second.  So of two near words,
one pivot of the word whose prefix ends earlier stands in the prefix of the
other, in the same place from that end.  Only such pairs are compared.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored

#: What stands for each Latin-1 character: letters for themselves, A to Z in lower case, all others for a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form occurs at least so many times as often as the word it stands for.
FORM_RATIO = 2
#: Distinct words that a task counts before it passes them on.
_HELD_WORDS = 100_000
#: Bigrams whose frequencies the order knows; all others come before them, by their characters.
KNOWN_BIGRAMS = 10_000
#: Put behind a word, so that even a single character has three bigrams.
_TAIL = "\x01\x02\x03"


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)`` for every word long and frequent enough; only A to Z are lower-cased.

    Words are runs of Latin-1 letters, from ``A`` to ``z`` and from ``À`` to
    ``ÿ``; lengths are in code points.  Null texts have no words; every row
    of ``documents`` counts, repeated ones too.
    """

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        found = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_length]
        return pa.record_batch([pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                               ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split())
                if len(counts) > _HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (documents.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def bigram_order(words: DataFrame, known: int = KNOWN_BIGRAMS) -> dict[str, int]:
    """The place of the ``known`` most frequent bigrams of ``(word, ...)`` rows in the order, rare ones first.

    At most ``known`` bigrams reach the driver, whatever the alphabet.
    """
    framed = F.concat("word", F.lit(_TAIL))
    pairs = F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, F.lit(2)))
    counts = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count()
    frequent = counts.orderBy(F.desc("count"), "pair").limit(known).collect()
    return {row["pair"]: place for place, row in enumerate(reversed(frequent))}


def choose_pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of the two bigrams that do not overlap and have the least sum of ranks.

    ``prefix`` holds ``(place in the word, rank)`` by place.  One pass keeps
    the best single bigram that ends before the present one.
    """
    best, alone, behind = None, None, 0
    for place, rank in prefix:
        while prefix[behind][0] <= place - 2:
            alone = min(alone or (prefix[behind][1], prefix[behind][0]), (prefix[behind][1], prefix[behind][0]))
            behind += 1
        if alone is not None:
            best = min(best or (alone[0] + rank, alone[1], place), (alone[0] + rank, alone[1], place))
    return best[1], best[2]


def word_bigrams(word: str, order: Mapping[str, int]) -> tuple[int, list[int], int, int]:
    """The rank of the last bigram of a word's prefix, the places of them all, and those of the two pivots.

    The prefix ends with all occurrences of its third bigram, so that a
    bigram is either in it wherever it stands or not at all.
    """
    framed = word + _TAIL
    ranks = []
    for place in range(len(framed) - 1):
        rank = order.get(framed[place:place + 2])
        ranks.append(-1 - (ord(framed[place]) << 21 | ord(framed[place + 1])) if rank is None else rank)
    last = sorted(ranks)[2]
    prefix = [(place, max(rank, 0)) for place, rank in enumerate(ranks) if rank <= last]
    return last, [place for place, _ in prefix], *choose_pivots(prefix)


def side_keys(word: str, place: int, side: int, longer: int = 0) -> tuple[int, int]:
    """Two keys of a bigram and the side of the word that an edit has left whole.

    Side 0 ends with the bigram, side 1 starts with it.  The edit lies in the
    rest of the word, whose first or last half is whole too; each key holds
    one half.  ``longer`` says by how much the rest of the other word is
    longer, as halves are those of the other word.  Unequal texts may share a
    key by chance.
    """
    whole, rest = ((word + _TAIL)[:place + 2], word[place + 2:]) if side == 0 else ((word + _TAIL)[place:], word[:place])
    length = len(rest) + longer
    half = max(length // 2, 0)
    start = zlib.crc32(whole.encode(), 2 * length + side) << 32
    return start | zlib.crc32(rest[:half].encode()), start | zlib.crc32(rest[len(rest) - half:].encode(), 1)


def _indexed(word: Column, order: Mapping[str, int]) -> Column:
    """``struct<last, keys, pivot_keys>`` of a word: its prefix's end, and the side keys of prefix and pivots."""

    def index(words: pd.Series) -> pd.DataFrame:
        rows = []
        for word in words:
            last, places, *pivots = word_bigrams(word, order)
            keys = {key for place in places for side in (0, 1) for key in side_keys(word, place, side)}
            pivot_keys = {key for side, place in enumerate(pivots) for longer in (-1, 0, 1)
                          for key in side_keys(word, place, side, longer)}
            rows.append((last, *(np.array([*k], dtype=np.uint64).astype(np.int64) for k in (keys, pivot_keys))))
        return pd.DataFrame(rows, columns=["last", "keys", "pivot_keys"])

    return F.pandas_udf(index, "last long, keys array<long>, pivot_keys array<long>")(word)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(a, n_a, b, n_b)`` of near words among distinct ``(word, n)`` rows, with ``a < b``.

    Words have at least one character.  Pivots of each word are looked up
    among the prefix bigrams of all words by the sides that one edit leaves
    whole, which holds them to their places and spreads frequent bigrams.
    """
    indexed = stored(words.select("word", "n", _indexed(F.col("word"), bigram_order(words)).alias("i"))
                     .select("word", "n", "i.*"), "word-bigrams")
    bigrams = indexed.select("word", "n", "last", F.explode("keys").alias("key"))
    pivots = indexed.select(F.col("word").alias("one"), F.col("n").alias("n_one"), F.col("last").alias("last_one"),
                            F.explode("pivot_keys").alias("key"))
    first = F.col("one") < F.col("word")
    return (bigrams.join(pivots, "key").where((F.col("last_one") <= F.col("last")) & (F.levenshtein("one", "word", 1) == 1))
            .select(F.when(first, F.col("one")).otherwise(F.col("word")).alias("a"),
                    F.when(first, F.col("n_one")).otherwise(F.col("n")).alias("n_a"),
                    F.when(first, F.col("word")).otherwise(F.col("one")).alias("b"),
                    F.when(first, F.col("n")).otherwise(F.col("n_one")).alias("n_b")).distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for rows ``(word, form)``: the last form reached.

    Each turn doubles the steps taken.  Counts at least double from word to
    form, so a handful of turns ends the longest chain.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(ahead, "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                        "word-roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Every word with its near words' number, its form and the root of its group.

    ``words`` holds distinct ``(word, n)`` rows.  The form is the most
    frequent near word (ties: the first in code-point order), if it occurs at
    least ``ratio`` times as often; else it is null.  Following the forms
    leads to the root; a word without form is its own.  ``ratio`` is above 1,
    so forms never run in a circle.

    Returns ``(word, form, root, n, n_near, form_n)``; an empty table gives
    no rows.
    """
    if ratio <= 1:
        raise ValueError("a form must occur more often than its word")
    words = stored(words.select("word", "n"), "word-counts")
    near = stored(near_words(words), "near-words")
    both = near.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("word")).alias("near")).unionAll(
        near.select("b", F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("word"))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    fits = -F.col("best.less") >= F.col("n") * ratio
    found = stored(words.join(best, "word", "left")
                   .select("word", F.when(fits, F.col("best.word")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                           F.when(fits, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                    "n_near", "form_n")
