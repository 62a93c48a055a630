"""Token sequences of bounded length, packed with little padding.

Documents are tokenised and cut into pieces no longer than a sequence; the
result holds the token ids of every piece with its place in a sequence.  Each
sequence starts from the longest piece left; a subset-sum search over the
remaining lengths, held as the bits of one integer, finds the pieces that fill
the rest closest to capacity (minimum bin slack).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm.storage import stored
from fraudlens.sources.tables import read_table

CAPACITY = 4_096
END_ID = 2
#: Pieces packed together; the last sequences of a group are the only ones with noticeable padding.
GROUP_PIECES = 10_000
_KNOWN_WORDS = 400_000
#: Bytes of the texts that are tokenised, and whose pieces are handed on, together.
_GROUP_BYTES = 2_000_000
_PARTS_AT_ONCE = 10_000
#: Finds characters from U+0100 on and white space beside the ASCII kind.  All others change case one by one, and NFC
#: leaves them as they are.
_UNUSUAL = r"[^\x{00}-\x{1b}\x{20}-\x{84}\x{86}-\x{9f}\x{a1}-\x{ff}]"


def _strings(array: pa.Array) -> list[str]:
    """As ``to_pylist``, which is many times slower, for strings without nulls."""
    return array.to_numpy(zero_copy_only=False).tolist()


def _cuts_words(pattern: str) -> bool:
    """Whether Arrow can search for the pattern and the pattern leaves line ends alone."""
    try:
        return not pc.match_substring_regex(pa.scalar("\n"), pattern).as_py()
    except pa.ArrowInvalid:
        return False


def _part_encoder(described: dict) -> tuple[Tokenizer, str, np.ndarray] | None:
    """For a tokenizer that lower-cases, cuts by a pattern and marks the last token of each part: the tokenizer for
    ready parts, one a line, the pattern, and which ids end a part.  None for other kinds."""
    normalizer, cutter, model = described["normalizer"] or {}, described["pre_tokenizer"] or {}, described["model"]
    kinds = {step["type"] for step in normalizer.get("normalizers", [normalizer]) if step}
    steps = cutter.get("pretokenizers", [])
    suffix = model.get("end_of_word_suffix")
    if not (suffix and "Lowercase" in kinds <= {"NFC", "Replace", "Lowercase"}
            and [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]
            and steps[0]["behavior"] == "Removed" and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
            and _cuts_words(steps[0]["pattern"]["Regex"])):
        return None
    ends = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
    ends[[i for token, i in model["vocab"].items() if token.endswith(suffix)]] = True
    lines = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Removed", "invert": False}
    bare = json.dumps(described | {"normalizer": None, "added_tokens": [],
                                   "pre_tokenizer": cutter | {"pretokenizers": [lines, steps[1]]}})
    return Tokenizer.from_str(bare), steps[0]["pattern"]["Regex"], ends


def _taken(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the wanted ``rows``, one after the other, and where each ends; ``ends`` says the same of all rows."""
    lengths = np.diff(ends, prepend=0)[rows]
    stops = np.cumsum(lengths)
    return ids[np.arange(lengths.sum()) + np.repeat(ends[rows] - stops, lengths)], stops


class KnownIds:
    """Token ids of strings; ``learn`` is asked once for those that are new."""

    def __init__(self, learn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.learn = learn
        self.strings, self.ids, self.ends = pa.array([], pa.string()), np.empty(0, dtype="<u4"), np.empty(0, dtype=np.int64)

    def find(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings, one after the other, and where each string ends."""
        coded = strings.dictionary_encode()
        wanted = pc.index_in(self.strings, value_set=coded.dictionary).fill_null(-1).to_numpy()
        held, known = np.flatnonzero(wanted >= 0), len(self.strings)
        place = np.full(len(coded.dictionary), -1)
        place[wanted[held]] = held
        new = coded.dictionary.filter(pa.array(place < 0))
        if len(new):
            ids, ends = self.learn(new)
            self.ends = np.concatenate([self.ends, ends + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
            self.strings = pa.concat_arrays([self.strings, new])
            place[place < 0] = np.arange(known, known + len(ends))
        found = _taken(self.ids, self.ends, place[coded.indices.to_numpy()])
        if len(self.strings) > _KNOWN_WORDS:
            # Strings that were known before and came again are likely to come back; most others occur once.
            self.strings = self.strings.take(pa.array(held))
            self.ids, self.ends = _taken(self.ids, self.ends, held)
        return found


class WordEncoder:
    """Token ids of texts, with the ids of recent words kept.

    For a tokenizer that drops white space, the ids of a text are those of its
    words in order, so each word is tokenised once and then looked up.  Where
    the tokenizer allows, new words are first cut into their runs of letters,
    digits and marks: far fewer of these are new.
    """

    def __init__(self, definition: str):
        self.definition, described = definition, json.loads(definition)
        special = [f"(?i:{re.escape(t['content'])})" for t in described["added_tokens"]]
        self.unusual = "|".join([_UNUSUAL, *special])
        self.part_encoder = _part_encoder(described)
        self.words, self.parts = KnownIds(self._learn_words), KnownIds(self._learn_parts)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def _learn_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.part_encoder is None:
            return self._tokenise(words)
        whole = pc.match_substring_regex(words, self.unusual)
        # Every second line of a word is a part; the others hold what the tokenizer drops.
        lines = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(words.filter(pc.invert(whole))),
                                                            self.part_encoder[1], "\n\\0\n"), "\n")
        starts, counts = lines.offsets.to_numpy()[:-1], pc.list_value_length(lines).to_numpy()
        is_part = (np.arange(counts.sum()) - np.repeat(starts, counts)) % 2 == 1
        ids, ends = self.parts.find(lines.flatten().filter(pa.array(is_part)))
        ends = np.append(0, ends)[np.cumsum(counts // 2)]
        if len(ends) == len(words):
            return ids, ends
        whole_ids, whole_ends = self._tokenise(words.filter(whole))
        order = np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))
        return _taken(np.concatenate([ids, whole_ids]), np.concatenate([ends, whole_ends + len(ids)]), order)

    def _tokenise(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self.tokenizer.encode(_strings(words), is_pretokenized=True, add_special_tokens=False)
        ends = np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(words)), side="right")
        return np.array(encoded.ids, dtype="<u4"), ends

    def _learn_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer, _, last = self.part_encoder
        texts = ("\n".join(_strings(parts[at:at + _PARTS_AT_ONCE])) for at in range(0, len(parts), _PARTS_AT_ONCE))
        ids = np.concatenate([np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
                              for text in texts])
        return ids, np.flatnonzero(last[ids]) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text ends; a null text has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        ids, ends = self.words.find(words.flatten())
        return ids, np.append(0, ends)[words.offsets.to_numpy()[1:] - words.offsets[0].as_py()]

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        ids, ends = self.encode(pa.array(texts, pa.string()))
        for start, end in zip([0, *ends.tolist()], ends.tolist()):
            yield ids[start:end].tobytes()


def token_pieces(text: Column, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """A text's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    ``array<struct<start, length, ids>>``, the ids as little-endian 32-bit
    integers; a null text counts as empty and gives the end id alone.  The definition travels with the task, so
    executors need no tokenizer file.
    """

    def pieces(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        lengths = np.diff(ends, prepend=0)
        last = np.cumsum(-(-lengths // capacity))
        number = np.arange(last[-1]) - np.repeat(np.append(0, last[:-1]), np.diff(last, prepend=0))
        starts = number * capacity
        own = np.minimum(np.repeat(lengths, np.diff(last, prepend=0)) - starts, capacity)
        bounds = np.append(0, np.cumsum(own) * 4).astype(np.int32)
        held = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
        every = pa.StructArray.from_arrays([pa.array(starts), pa.array(own), held], ["start", "length", "ids"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, last), pa.int32()), every)

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The known words are let go with the task, so idle workers hold no memory.
        encoder = WordEncoder(tokenizer_json)
        for texts in batches:
            group = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64) // _GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
            for start, end in zip(cuts, cuts[1:]):
                yield pieces(*encoder.encode(texts[start:end]))

    return F.arrow_udf(cut, "array<struct<start:bigint,length:bigint,ids:binary>>")(text)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` from below.

    Bit ``s`` of ``reach`` says that some choice sums to ``s``.  Counts are
    taken in powers of two, and the steps are walked back to recover them.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, take = counts[length], 1
        while left > 0 and length * take <= room:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length."""
    order = np.argsort(lengths, kind="stable")
    values, firsts, numbers = np.unique(lengths[order], return_index=True, return_counts=True)
    waiting = {int(v): order[f:f + n].tolist()[::-1] for v, f, n in zip(values, firsts, numbers)}
    counts = {v: len(waiting[v]) for v in reversed(waiting)}  # longest first
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    number = 0
    while counts:
        longest = next(iter(counts))
        counts[longest] -= 1
        chosen = closest_fill(counts, capacity - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        for _ in range(min(counts[v] // n for v, n in chosen.items())):
            at = 0
            for v, n in chosen.items():
                for _ in range(n):
                    row = waiting[v].pop()
                    sequence[row], offset[row] = number, at
                    at += v
                counts[v] -= n
            number += 1
        for v in chosen:
            if not counts[v]:
                del counts[v]
    return sequence, offset


def document_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, doc_tokens, start, length, ids``."""
    # Every document has a piece.  ``inline`` would first filter on that, and so tokenise all texts twice.
    return (documents.select("doc_id", token_pieces(F.col("text"), tokenizer_json, capacity, end_id).alias("pieces"))
            .withColumn("doc_tokens", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]))
            .select("doc_id", "doc_tokens", F.inline_outer("pieces")))


def pack(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: its document, place there, token ids with checksum, and its sequence and offset.

    The ids of a sequence are the ``ids`` of its pieces in order of ``offset``.
    Every row of ``documents`` is packed, repeated and null ids included.  A
    piece's group comes from its number in the stored table, so no key can
    fill a group.  Only lengths are grouped; the ids join their places later.
    """
    pieces = stored(document_pieces(documents, tokenizer_json, capacity, end_id)
                    .withColumn("piece", F.monotonically_increasing_id()), "pack-pieces")
    groups = pieces.count() // GROUP_PIECES + 1

    def arrange(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece": group["piece"], "sequence_id": group["group"] * 2**32 + sequence, "offset": offset})

    places = stored(pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
                    .groupBy("group").applyInPandas(arrange, "piece long, sequence_id long, offset long"), "pack-places")
    return pieces.join(places, "piece").select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                               "sequence_id", "offset", "ids")


def default_tokenizer() -> str:
    """The definition of the word-level vocabulary in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
