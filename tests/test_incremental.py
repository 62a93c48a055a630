"""Keyed upsert of prediction increments: order-independent, idempotent, touching few buckets."""

from __future__ import annotations

import datetime as dt
import os

from fraudlens.plans import incremental

SCHEMA = "pred_id bigint, txn_id bigint, model_id bigint, scored_at timestamp, score double, prediction double"


def _rows():
    t = dt.datetime(2024, 3, 3)
    return [
        (1, 10, 201, t, 0.1, 0.0), (2, 10, 201, t + dt.timedelta(days=1), 0.9, 1.0),
        (3, 10, 201, t + dt.timedelta(days=1), 0.2, 0.0), (4, 11, 102, t, None, None),
        (5, 3_000_000, 201, t, 0.5, 1.0), (6, 3_000_000, 201, t, 0.6, 1.0),
    ]


def test_merge_order_and_reruns_do_not_matter(spark, scratch):
    rows = _rows()
    parts = [rows[:2], rows[2:4], rows[4:]]
    a, b = f"{scratch}/a", f"{scratch}/b"
    for p in parts:
        incremental.merge_latest_predictions(spark, a, spark.createDataFrame(p, SCHEMA), bucket_width=1000)
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        incremental.merge_latest_predictions(spark, b, spark.createDataFrame(p, SCHEMA), bucket_width=1000)
    got_a = sorted(map(tuple, incremental.read_latest_predictions(spark, a).collect()))
    got_b = sorted(map(tuple, incremental.read_latest_predictions(spark, b).collect()))
    assert got_a == got_b
    by_key = {(r[0], r[1]): r for r in got_a}
    assert by_key[(10, 201)][2] == 3 and by_key[(3_000_000, 201)][2] == 6 and by_key[(11, 102)][4] is None


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    rows = _rows()
    root = f"{scratch}/t"
    incremental.merge_latest_predictions(spark, root, spark.createDataFrame(rows, SCHEMA), bucket_width=1000)
    incremental.merge_latest_predictions(spark, root, spark.createDataFrame(rows[4:5], SCHEMA), bucket_width=1000)
    second = sorted(os.listdir(os.path.join(root.replace("file:", ""), "v=2")))
    assert [d for d in second if d.startswith("bucket=")] == ["bucket=3000"]
