"""Credentials and random strings in texts.

Three rules find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Two character Markov models, one of random strings and
one of ordinary identifiers, judge every other long run of key characters by
the ratio of their likelihoods.  Scanning uses column expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SAMPLE_DOCUMENTS = 400
#: The natural logarithm of how much likelier a string must be as random than as an identifier.
LEAST_RATIO = math.log(1e6)
_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


@dataclass(frozen=True)
class StringModel:
    """Log-likelihood ratio of random strings to identifiers for each character pair, row by row."""

    ratios: tuple[float, ...]


def train_string_model(samples: DataFrame) -> StringModel:
    """Fit both Markov models on ``(value, is_random)`` rows.

    Spark counts the character pairs; at most two counts per pair of
    ``ALPHABET`` reach the driver.  Other characters end a pair.  Unseen pairs
    count once, so an empty sample gives ratios of 0 and flags nothing.
    """
    n = len(ALPHABET)
    pairs = (samples.where(F.length("value") > 1)
             .select("is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1),
                                                        lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
             .where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$"))
             .groupBy("is_random", "pair").count().collect())
    counts = {(bool(r["is_random"]), r["pair"]): r["count"] for r in pairs}

    def log_shares(is_random: bool) -> list[float]:
        rows = [[1 + counts.get((is_random, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        return [math.log(c / sum(row)) for row in rows for c in row]

    ratios = [r - o for r, o in zip(log_shares(True), log_shares(False))]
    assert len(ratios) == n * n
    return StringModel(tuple(ratios))


def string_samples(documents: DataFrame, n_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Labelled strings from the ``n_documents`` documents whose ids have the lowest hashes.

    Random: digests of their ids in the usual encodings, as keys are written.
    Ordinary: neighbouring words joined as in names, constants, paths and
    slugs; dates, numbered identifiers, alphabets and ruled lines.  Only the
    chosen ids are broadcast.
    """
    chosen = (documents.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_documents))
    digest = F.sha2(F.col("doc_id").cast("string"), 512)
    part = lambda start, length: F.substring(digest, start, length)
    random = chosen.select(F.explode(F.array(
        F.base64(F.unhex(digest)), F.upper(F.conv(part(1, 15), 16, 36)), F.base64(F.unhex(part(40, 60))),
    )).alias("value"), F.lit(True).alias("is_random"))
    day = F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.xxhash64("doc_id"), F.lit(12_000)).cast("int")),
                        "yyyy-MM-dd-")
    letters = ALPHABET[:26]
    shapes = chosen.select(F.explode(F.array(
        F.repeat(day, 4), F.concat_ws("-", part(1, 8), part(9, 4), part(13, 4), part(17, 4), part(21, 12)),
        *[F.lit(run * 4) for run in (letters, letters.lower(), "0123456789")], *[F.lit(mark * 80) for mark in "_-/+"],
    )).alias("value"), F.lit(False).alias("is_random"))
    words = F.filter(F.split("text", "[^A-Za-z]+"), lambda w: F.length(w) > 1)
    joined = F.array(*[F.concat_ws(mark, "w.a", "w.b") for mark in "_-/"], F.concat("w.a", F.initcap("w.b")),
                     F.upper(F.concat_ws("_", "w.a", "w.b")))
    ordinary = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select(words.alias("words")).where(F.size("words") > 1)
                .select(F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.struct(
                    F.element_at("words", i).alias("a"), F.element_at("words", i + 1).alias("b")))).alias("w"))
                .select(F.explode(joined).alias("value"), F.lit(False).alias("is_random")))
    return random.unionAll(shapes).unionAll(ordinary)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _long_words(text: Column) -> Column:
    """The words of 20 or more characters, where alone a key can be; cheap next to a pattern search."""
    return F.array_join(F.filter(F.split(text, " "), lambda w: F.length(w) >= 20), " ")


def _matches(text: Column, possible: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Spans of a pattern's matches in code points; ``keep`` judges each match by its ``group``.

    ``possible`` is a quick test that only texts without a match fail.
    """
    rule = F.lit(pattern)
    steps = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"),
                         F.regexp_extract_all(text, rule, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, rule, F.lit(group)).alias("value"))
    nothing = F.array().cast(_SPANS)

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        fits = step["match"].isNotNull() if keep is None else F.coalesce(keep(step["value"]), F.lit(False))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.when(fits, F.array(span)).otherwise(nothing))
                        .alias("spans"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("spans"))
    found = F.aggregate(steps, begin, add, lambda done: done["spans"])
    return F.when(possible, found).otherwise(nothing)


def _looks_random(model: StringModel, least_ratio: float):
    n = len(ALPHABET)
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in model.ratios)), ",").cast("array<double>")

    def judge(value: Column) -> Column:
        place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
        score = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                            lambda total, i: total + F.element_at(table, (place(i) - 1) * n + place(i + 1)))
        return score > least_ratio

    return judge


def secret_spans(text: Column, model: StringModel, least_ratio: float = LEAST_RATIO) -> Column:
    """All secrets of a text as ``array<struct<start, kind, end>>``, sorted; a null text has none.

    ``start`` and ``end`` count code points, the end exclusive; ``kind`` is a
    position in ``KINDS``.  Matches of one kind never overlap; random strings
    that overlap a match of a rule are left to the rule.
    """
    text = F.coalesce(text, F.lit(""))
    is_random = _looks_random(model, least_ratio)

    def search(long_words: Column) -> Column:
        assigned = (text.contains("=") | text.contains(":")) & text.rlike(ASSIGNMENT)
        random = F.exists(F.regexp_extract_all(long_words, F.lit(CANDIDATE), F.lit(0)), is_random)
        return F.struct(
            F.concat(_matches(text, assigned, ASSIGNMENT, 0, lambda value: F.length(value) >= ASSIGNED_LENGTH, 2),
                     _matches(text, long_words.rlike(ACCESS_KEY), ACCESS_KEY, 1),
                     _matches(text, long_words.rlike(HEXADECIMAL), HEXADECIMAL, 2)).alias("rules"),
            _matches(text, random, CANDIDATE, 3, is_random).alias("random"))

    def merge(found: Column) -> Column:
        apart = lambda r: ~F.exists(found["rules"], lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))
        return F.array_sort(F.concat(found["rules"], F.filter(found["random"], apart)))

    return _let(_let(_long_words(text), search), merge)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with each secret replaced by ``mark``; overlapping secrets get one mark."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("bigint").alias("at"))

    def step(done: Column, span: Column) -> Column:
        ahead = F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"),
                                                  (span["start"] - done["at"]).cast("int")), F.lit(mark))
        return F.struct(F.when(span["start"] >= done["at"], ahead).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, state, step, rest)).otherwise(text)


def _listing(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by rule, a digest of the rules' spans, and all spans."""
    documents = read_table(spark, root, "documents")
    model = train_string_model(string_samples(documents))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return documents.select("doc_id", secret_spans(F.col("text"), model).alias("found")).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listing(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listing(F.col("found")).alias("spans"), count(3).alias("n_random"))
