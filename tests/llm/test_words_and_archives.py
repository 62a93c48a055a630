"""Spelling variants, source divergence and web archives, against plain versions on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from fraudlens.llm import divergence, spelling, warc


# ---------------------------------------------------------------- spelling variants

def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    rows = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        fits = near and -near[0][0] >= 2 * n
        rows[word] = (near[0][1] if fits else None, n, len(near), -near[0][0] if fits else None)

    def root(word):
        return word if rows[word][0] is None else root(rows[word][0])
    return {(word, form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in rows.items()}


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): rng.randint(1, 40) for _ in range(900)}
    counts |= {"a" * n: 2 ** n for n in range(1, 12)} | {"😀x": 5, "😀y": 50, "x": 9}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, got.collect())) == plain_variants(counts)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_order_of_few_bigrams_finds_the_same_words(spark, monkeypatch):
    words = ["letter", "leter", "lettre", "latter", "better", "bitter", "butter", "matter"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    every = spelling.bigram_order(table)
    monkeypatch.setattr(spelling, "bigram_order", lambda words: dict(list(every.items())[-3:]))
    pairs = {(r["a"], r["b"]) for r in spelling.near_words(table).collect()}
    assert pairs == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


def test_pivots_do_not_overlap_and_are_the_rarest():
    rng = random.Random(5)
    for _ in range(300):
        prefix = [(p, rng.randint(0, 9)) for p in sorted(rng.sample(range(9), 3 + rng.randint(0, 3)))]
        a, b = spelling.choose_pivots(prefix)
        ranks = dict(prefix)
        assert b - a >= 2 and ranks[a] + ranks[b] == min(
            r + s for p, r in prefix for q, s in prefix if q - p >= 2)


def test_words_are_counted_over_whole_texts(table):
    texts = ["Straße ÉCOLE École école don't", None, "", "school School SCHOOL, schools " + "x" * 200_000, "日本school😀school"]
    want = Counter(w for t in texts for w in re.findall("[a-z\u00c0-\u00ff]+", "".join(
        c.lower() if c.isascii() else c for c in t or "")) if len(w) >= 5)
    got = dict(spelling.count_words(table(list(enumerate(texts))), least_count=1).collect())
    assert got == dict(want) and got["school"] == 5 and got["École"] == 2
    assert dict(spelling.count_words(table(list(enumerate(texts)))).collect()) == {"school": 5}


def test_spelling_of_an_empty_table(table):
    words = spelling.count_words(table([(1, "x")]).where("doc_id > 1"))
    assert spelling.spelling_variants(words).count() == 0


# ---------------------------------------------------------------- source divergence

def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    used, documents = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        used.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (k, s), c in used.items() if k == lang}
        groups_and_all = groups | {None: sum(groups.values(), Counter())}
        price = {}
        for source, counts in groups_and_all.items():
            total = sum(counts[t] for t in kept) + 2 * len(kept)
            price[source] = {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source in groups:
            pairs = [(sum(gap(price[source][t], price[o][t]) for t in kept), o) for o in groups if o != source]
            terms = [(gap(price[source][t], price[None][t]), t) for t in kept
                     if groups[source][t] and price[source][t] > price[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)
                        if part == "pair" or rank <= top}
    return out


@pytest.mark.parametrize("block", [500_000, 20])
def test_sources_are_compared_exactly(spark, make_text, monkeypatch, block):
    monkeypatch.setattr(divergence, "_BLOCK", block)
    monkeypatch.setattr(divergence, "_HELD_TERMS", 50)
    rng = random.Random(2)
    words = make_text(1, 60).split() + ["Äpfel", "äpfel", "日本", "x1y", "😀"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None, "z"]),
             " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))) for _ in range(200)]
    rows += [("xx", "p", "only once"), ("xx", "q", None), ("en", "silent", None)] + [("en", "b", words[0] * 2 + " " + words[0])] * 4
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string")
    got = divergence.audit_sources(documents.repartition(5), least_documents=5, top=4)
    assert set(map(tuple, got.collect())) == plain_audit(rows, 5, 4)
    assert divergence.audit_sources(documents.where("n > 1")).count() == 0


def test_prices_do_not_overflow():
    counts = [0, 5, 10**12, 4 * 10**15]
    assert divergence.prices(counts, 8 * 10**15).tolist() == [1 + 10**9 * (c + 2) // (8 * 10**15) for c in counts]


# ---------------------------------------------------------------- web archives

def payload_rows(make_text):
    rng = random.Random(9)
    html = [f"<p>{make_text(i, 80)}</p>" for i in range(150)]
    rows = [(i, f"http://example.org/{i}", rng.choice(html)) for i in range(400)]
    return rows + [(500, None, None), (501, "http://example.org/a b\r\nX: y", ""), (502, "u", "short"), (503, "u", "short"),
                   (504, "é", "é😀" * 400_000), (505, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (505, "u", "\r\n\r\nWARC/1.1\r\n" * 20),
                   (None, "u", html[0])]


@pytest.mark.parametrize("range_bytes", [warc.RANGE_BYTES, 3_001])
def test_pages_come_back_from_archives(spark, make_text, scratch, range_bytes):
    rows = payload_rows(make_text)
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, payload string, length int")
    files = warc.archive_pages(pages.repartition(3), scratch)
    records = warc.read_archives(files, scratch, range_bytes)
    got = warc.archived_pages(records).collect()
    data = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    first = {}
    for page_id, payload in data:
        if page_id is not None and len(payload) >= 100:
            first[payload] = min(page_id, first.get(payload, page_id))
    want = [(page_id, len(p), hashlib.sha256(p).hexdigest(), *(("revisit", first[p]) if first.get(p, page_id) != page_id
                                                               else ("response", None))) for page_id, p in data]
    assert Counter(map(tuple, got)) == Counter(want)
    payloads = {r["record_id"]: bytes(r["payload"]) for r in records.where("payload is not null").collect()}
    assert all(payloads[f"urn:page:{r['page_id']}"] == dict(data)[r["page_id"]] for r in got
               if r["record_type"] == "response" and r["page_id"] is not None)


def test_empty_table_gives_no_archive(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(pages, scratch), scratch).count() == 0


def test_reader_passes_damage_and_false_starts():
    records = [warc._record(f"urn:{i}", "u", bytes([i]) * 300, 300, "", None, "2024-01-01T00:00:00Z") for i in range(5)]
    broken = bytearray(records[2])
    broken[len(broken) // 2:] = b"\x00" * (len(broken) - len(broken) // 2)
    data = b"\x1f\x8b\x08 no member" + records[0] + records[1] + bytes(broken) + records[3] + records[4][:-30]
    read = lambda a, b: [r[0] for r in warc.read_range(pa.BufferReader(data), a, b)]
    assert read(0, len(data)) == ["urn:0", "urn:1", "urn:3"]
    for cut in range(0, len(data), 7):
        assert read(0, cut) + read(cut, len(data)) == ["urn:0", "urn:1", "urn:3"]
