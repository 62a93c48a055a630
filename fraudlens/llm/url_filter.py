"""Allow and block rules for URLs, looked up by their rarest word.

A rule is a regular expression over host and path.  Each rule is indexed by
the rarest of the words that every match must hold; a URL's own words fetch
the rules that could match, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A pattern over ``host + path``, the words each match holds between other characters, and a verdict.

    Of several matching rules the one with the highest ``rank`` decides.
    """

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str
    rank: int


def host_rule(verdict: str, name: str) -> Rule:
    """A rule for ``host/path``: that host and its subdomains, where the path starts with the rule's.

    Longer rules outrank shorter ones, and all of them outrank word rules.
    """
    host, _, path = name.partition("/")
    words = re.findall("[A-Za-z0-9]+", host) + re.findall("(?<=/)[A-Za-z0-9]+(?=[^A-Za-z0-9])", "/" + path)
    escaped = re.sub(r"([^A-Za-z0-9/])", r"\\\1", name)
    return Rule(name, rf"^(?:[^/]*\.)?{escaped}", tuple(words), verdict, 1_000_000 + len(name))


def word_rule(verdict: str, word: str) -> Rule:
    """A rule for hosts that have ``word`` as one whole part between dots or hyphens."""
    return Rule(word, rf"^(?:[^/]*[.-])?{word}(?:[.-][^/]*)?(?:/|$)", (word,), verdict, len(word))


#: Site sections decided by the corpus owners.
SECTION_RULES = (
    host_rule("allow", "org/"), host_rule("block", "example.org/es/"), host_rule("block", "example.org/en/1"),
    host_rule("allow", "com/fr/"), host_rule("block", "com/de/"),
)
#: Words in host names that mark spam, gambling, adult and piracy sites.
SPAM_WORDS = ("spam", "pills", "viagra", "casino", "poker", "porn", "xxx", "escort", "warez", "torrent", "payday")
SPAM_RULES = tuple(word_rule("block", w) for w in SPAM_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, "[^A-Za-z0-9]+"), lambda w: w != ""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict``; rule is null where none matched.

    The rules are configuration held on the driver.  How often each of their
    words occurs in the pages decides which one indexes a rule.  Null and
    repeated keys are kept as they are: pages are told apart by their place in
    the scan, not by key.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(key), F.col(url)).select(F.col(key), host.alias("host"), path.alias("path"))
    wanted = sorted({w for r in rules for w in r.words})
    seen = {}
    if wanted:
        seen = {r["word"]: r["count"] for r in
                split.select(F.explode(_words(F.concat("host", F.lit("/"), "path"))).alias("word"))
                .where(F.col("word").isin(wanted)).groupBy("word").count().collect()}
    by_word = [(min(r.words, key=lambda w: (seen.get(w, 0), w)), r.name, r.pattern, r.verdict, r.rank) for r in rules]
    index = spark.createDataFrame(by_word, "word string, name string, pattern string, verdict string, rank int")
    page = F.struct(F.monotonically_increasing_id().alias("place"), F.col(key).alias("key"), "host", "path")
    # Only words that index a rule leave their row; a page without any keeps one row.
    indexed = sorted({word for word, *_ in by_word})
    known = F.filter(_words(F.concat("page.host", F.lit("/"), "page.path")), lambda w: w.isin(indexed))
    fetched = split.select(page.alias("page")).select("page", F.explode_outer(known).alias("word")).join(index, "word", "left")
    fits = F.expr("concat(page.host, page.path) rlike pattern")
    best = F.max(F.when(fits, F.struct("rank", "name", "verdict")))
    return (fetched.groupBy("page").agg(best.alias("best"))
            .select(F.col("page.key").alias(key), "page.host", "page.path", F.col("best.name").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict: by site section, else by spam words in its host name, else allowed."""
    judged = judge_urls(read_table(spark, root, "pages"), SECTION_RULES + SPAM_RULES)
    section = F.col("rule").isin([r.name for r in SECTION_RULES])
    return judged.select("page_id", "host", "path", F.when(section, F.col("rule")).alias("rule"), "verdict",
                         F.when(~section, F.col("rule")).alias("spam_word"))
