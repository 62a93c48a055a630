"""CSV-export jobs end to end on small made-up exports: holdouts, cuts, clustering, incremental load."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from fraudlens.plans import clustering, holdout, incremental
from fraudlens.session import local_path
from fraudlens.sources import csv_export as C
from tests.helpers import deliver

HEADER = ",".join(f'"{c}"' for c in ["Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"])


def _export_lines(seed: int, n: int) -> list[str]:
    """Made-up transactions: fraud when V4 - V14 + Amount / 500 is large, plus dirty lines."""
    rng = random.Random(seed)
    lines = [HEADER]
    for i in range(n):
        v = [rng.gauss(0, 1) for _ in range(28)]
        amount = round(abs(rng.gauss(80, 60)), 2)
        fraud = 1 if v[3] - v[13] + amount / 500 > 1.7 else 0
        lines.append(",".join([str(i * 37 % 172800)] + [f"{x:.6f}" for x in v] + [f"{amount:.2f}", f'"{fraud}"']))
        if i % 97 == 0:
            lines.append("")
        if i % 131 == 0:
            lines.append(",".join(["1"] * 12))
        if i % 151 == 0:
            lines.append(HEADER)
    return lines


@pytest.fixture
def exports(scratch):
    root = f"{scratch}/source"
    for k in range(2):
        path = os.path.join(local_path(root), "exports", f"part_{k}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in _export_lines(k, 700)))
    return root


def _counts(spark, root):
    classified = C.classify_lines(C.read_export_lines(spark, root))
    return {r["kind"]: r["count"] for r in classified.groupBy("kind").count().collect()}


@pytest.mark.parametrize("job", ["logreg", "svm", "forest", "gbt"])
def test_holdout_jobs_split_every_data_line(spark, exports, scratch, job):
    out = f"{scratch}/run-{job}"
    run = {"logreg": holdout.logreg_holdout, "svm": holdout.svm_holdout,
           "forest": holdout.forest_holdout, "gbt": holdout.gbt_holdout}[job]
    row = run(spark, exports, out).first()
    counts = _counts(spark, exports)
    assert row["n_train"] + row["n_test"] == counts["data"]
    assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["n_test"]
    assert row["test_error"] == pytest.approx((row["fp"] + row["fn"]) / row["n_test"])
    assert spark.read.parquet(f"{out}/lines").where("kind = 'bad'").count() == counts["bad"]
    assert os.path.isdir(os.path.join(local_path(out), "model"))


def test_first_line_cuts_count_headers_or_data(spark, exports, scratch):
    gbt = holdout.gbt_holdout_first_lines(spark, exports, f"{scratch}/g", n=300).first()
    classified = C.classify_lines(C.read_export_lines(spark, exports))
    data_in_first_300 = C.first_lines(classified, 300).where("kind = 'data'").count()
    assert gbt["n_train"] + gbt["n_test"] == data_in_first_300 < 300
    svm = holdout.svm_holdout_first_data_lines(spark, exports, f"{scratch}/s", n=300).first()
    assert svm["n_train"] + svm["n_test"] == 300


def test_capped_holdout_keeps_first_lines_per_part(spark, exports, scratch):
    row = holdout.logreg_holdout_capped(spark, exports, f"{scratch}/c", caps=(200, 50)).first()
    assert (row["n_train"], row["n_test"]) == (200, 50)


def test_cuts_open_no_more_files_than_they_need(spark, scratch):
    names = [f"e/{name}.csv" for name in ("a", "b {1,2}*", "c[x]? 5%", "d", "e", "f", "g")]
    for k, name in enumerate(names):
        deliver(scratch, name, _export_lines(k, 60))
    assert [path.rsplit("/e/", 1)[1] for path in C.export_files(spark, scratch)] == [name[2:] for name in names]
    whole = holdout.parse_exports(spark, scratch, f"{scratch}-all")

    def opened(enough):
        parsed = holdout.parse_exports(spark, scratch, f"{scratch}-some", enough=enough)
        files = {r["file_name"] for r in parsed.select("file_name").distinct().collect()}
        assert parsed.exceptAll(whole.where(F.col("file_name").isin(*files))).isEmpty()
        return files

    assert opened(holdout._holds(50)) == set(names[:1])
    assert opened(holdout._holds(65, "kind = 'data'")) == set(names[:5])
    assert opened(holdout._holds(10_000)) == set(names)
    row = holdout.svm_holdout_first_data_lines(spark, scratch, f"{scratch}-svm", n=70).first()
    want = C.first_lines(whole, 70, only_kind="data").groupBy("part").count().collect()
    assert {"train": row["n_train"], "test": row["n_test"]} == {r["part"]: r["count"] for r in want}


def test_comparison_reports_every_model_and_metric(spark, exports, scratch):
    rows = holdout.classifier_comparison(spark, exports, f"{scratch}/cmp").collect()
    assert {(r["model"], r["metric"]) for r in rows} == {
        (m, k) for m in holdout.COMPARISON_LAYOUTS for k in holdout.COMPARISON_METRICS}
    n_test = {r["value"] for r in rows if r["metric"] == "n_test"}
    assert len(n_test) == 1


def test_kmeans_cluster_job_costs_add_up(spark, exports, scratch):
    out = f"{scratch}/km"
    rows = clustering.kmeans_cluster_exports(spark, exports, out).orderBy("cluster_id").collect()
    assert sum(r["n_points"] for r in rows) == _counts(spark, exports)["data"]
    assert rows[0]["centre"] <= rows[1]["centre"]
    grid = spark.read.parquet(f"{out}/scatter_grid").agg(F.sum("n_points")).first()[0]
    assert grid == sum(r["n_points"] for r in rows)


def test_incremental_load_takes_each_file_once(spark, exports, scratch):
    watch, target = f"{scratch}/watch", f"{scratch}/table"
    src = os.path.join(local_path(exports), "exports")
    os.makedirs(os.path.join(local_path(watch), "exports"), exist_ok=True)
    for wave, name in enumerate(["part_0.csv", "part_1.csv", None]):
        if name:
            with open(os.path.join(src, name), encoding="utf-8") as fh, \
                    open(os.path.join(local_path(watch), "exports", name), "w", encoding="utf-8") as out:
                out.write(fh.read())
        table = incremental.load_new_exports(spark, watch, target)
    rows = table.collect()
    assert len(rows) == _counts(spark, exports)["data"]
    assert len({(r["file_name"], r["line_no"]) for r in rows}) == len(rows)
    loaded = spark.read.parquet(f"{target}/loaded_files").collect()
    assert sorted(r["file_name"] for r in loaded) == ["exports/part_0.csv", "exports/part_1.csv"]


def test_stream_scoring_job_counts_valid_lines_per_file(spark, exports, scratch):
    from fraudlens.streaming import scoring_job

    landing = f"{scratch}/landing"
    # Made-up test deliveries of 'time label amount' lines, one bad line each.
    deliver(landing, "x0_label_x1/test/a.txt", ["406 0 12.5", "90000 1 2500", "oops"])
    deliver(landing, "x0_label_x1/test/b.txt", ["7 0 1.0", "x 1 2"], 60)
    rows = {r["file_name"]: r for r in scoring_job.train_then_score_stream(
        spark, exports, landing, f"{scratch}/out").collect()}
    assert (rows["x0_label_x1/test/a.txt"]["n"], rows["x0_label_x1/test/b.txt"]["n"]) == (2, 1)
    assert rows["x0_label_x1/test/a.txt"]["batch_no"] == 1 and rows["x0_label_x1/test/b.txt"]["batch_no"] == 2


def test_file_names_come_back_unchanged(spark, scratch):
    for name in ("my exports/a b.csv", "50%/c+d%20.csv"):
        deliver(scratch, name, _export_lines(1, 3))
    lines = C.read_export_lines(spark, scratch)
    assert {r["file_name"] for r in lines.collect()} == {"my exports/a b.csv", "50%/c+d%20.csv"}
    table = incremental.load_new_exports(spark, scratch, f"{scratch}-table")
    assert {r["file_name"] for r in table.collect()} == {"my exports/a b.csv", "50%/c+d%20.csv"}
