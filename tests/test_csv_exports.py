"""Raw CSV export reading: line numbers across file splits, classification, typing, cuts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import csv_reports
from fraudlens.session import local_path
from fraudlens.sources import csv_export as C

HEADER = ",".join(f'"{c}"' for c in ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"])


def _row(time="0", amount="1.00", cls='"0"', v="0.1"):
    return ",".join([time] + [v] * 28 + [amount, cls])


# Made-up export lines covering the dirty cases: quoted fields, exponents,
# blank lines, repeated headers, short lines, junk fields, extra fields.
LINES = [
    HEADER,
    _row("406"),
    _row('"1e+05"', '"2.50"'),
    "",
    "   ",
    _row("472.0", cls='"1"'),
    HEADER.replace('"', ""),
    ",".join(["1"] * 20),
    _row("7", amount="NA"),
    _row("8", v="#VALUE!"),
    _row("9") + ',"note, with comma",x',
    _row(" 10 ", amount=' "3.5" '),
    _row("1.2.3"),
]


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(local_path(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_classification_and_typing(spark, scratch):
    _write(scratch, "exports/a.csv", LINES)
    classified = C.classify_lines(C.read_export_lines(spark, scratch))
    kinds = {r["line_no"]: r["kind"] for r in classified.select("line_no", "kind").collect()}
    assert kinds == {1: "header", 2: "data", 3: "data", 4: "blank", 5: "blank", 6: "data", 7: "header",
                     8: "bad", 9: "bad", 10: "bad", 11: "data", 12: "data", 13: "bad"}
    bad = {r["line_no"]: (r["reason"], r["field"]) for r in C.bad_lines(classified).collect()}
    assert bad == {8: ("short", None), 9: ("not_numeric", 30), 10: ("not_numeric", 2), 13: ("not_numeric", 1)}
    typed = {r["line_no"]: r for r in C.typed_rows(classified).collect()}
    assert typed[3]["Time"] == 100000.0 and typed[3]["Amount"] == 2.5
    assert typed[6]["Class"] == 1.0 and typed[6]["Time"] == 472.0
    assert typed[12]["Time"] == 10.0 and typed[12]["Amount"] == 3.5
    audit = csv_reports.audit_exports(spark, scratch).first()
    assert (audit["n_lines"], audit["n_blank"], audit["n_header"], audit["n_data"], audit["n_bad"]) == (13, 2, 2, 5, 4)
    assert audit["file_name"] == "exports/a.csv"


def test_line_numbers_survive_file_splits(spark, scratch):
    """Files cut into many splits still number every line exactly once, in order."""
    lines = [f"{i},{'x' * (i % 17)}" for i in range(1, 4001)] + ["", "last"]
    _write(scratch, "big/b.csv", lines)
    _write(scratch, "big/c.csv", lines[:10])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = C.read_export_lines(spark, scratch).where(F.col("file_name") == "big/b.csv").collect()
        n_splits = spark.read.text(os.path.join(scratch, "big", "b.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert n_splits > 5
    by_no = {r["line_no"]: r["line"] for r in got}
    assert sorted(by_no) == list(range(1, len(lines) + 1))
    assert all(by_no[i + 1] == line for i, line in enumerate(lines))


def test_first_lines_cuts_in_file_order(spark, scratch):
    _write(scratch, "e/a.csv", [HEADER] + [_row(str(i)) for i in range(5)])
    _write(scratch, "e/b.csv", [HEADER] + [_row(str(100 + i)) for i in range(5)])
    classified = C.classify_lines(C.read_export_lines(spark, scratch))
    first8 = sorted((r["file_name"], r["line_no"]) for r in C.first_lines(classified, 8).collect())
    assert first8 == [("e/a.csv", i) for i in range(1, 7)] + [("e/b.csv", 1), ("e/b.csv", 2)]
    data7 = sorted((r["file_name"], r["line_no"]) for r in C.first_lines(classified, 7, "data").collect())
    assert data7 == [("e/a.csv", i) for i in range(2, 7)] + [("e/b.csv", 2), ("e/b.csv", 3)]


@pytest.mark.parametrize("n", [0, 1, 100])
def test_first_lines_small_and_whole(spark, scratch, n):
    _write(scratch, "f/a.csv", [HEADER, _row("1"), _row("2")])
    classified = C.classify_lines(C.read_export_lines(spark, scratch))
    assert C.first_lines(classified, n).count() == min(n, 3)


def test_scan_matches_source_lines(spark, sf001, tmp_path_factory, scratch):
    """Export files rebuilt from the line table read back to the same lines."""
    src = spark.read.parquet(os.path.join(sf001, "card_csv_lines.parquet"))
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in src.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        _write(scratch, name, [line for _, line in sorted(rows)])
    got = {(r["file_name"], r["line_no"]): r["line"] for r in C.read_export_lines(spark, scratch).collect()}
    want = {(name, no): line for name, rows in by_file.items() for no, line in rows}
    assert got == want


def test_header_drop_and_typed_projection(spark, scratch):
    _write(scratch, "exports/a.csv", LINES)
    kept = sorted(r["line_no"] for r in csv_reports.drop_header_rows(spark, scratch).collect())
    assert kept == [n for n in range(1, 14) if n not in (1, 7)]
    typed = {r["line_no"]: (r["Time"], r["Amount"], r["Class"])
             for r in csv_reports.typed_projection(spark, scratch).collect()}
    assert typed[3] == (100000.0, 2.5, 0.0) and typed[6] == (472.0, 1.0, 1.0)
    assert sorted(typed) == [2, 3, 6, 11, 12]
