"""Stream jobs: golden online updates, exactly-once files across restarts, stream equals batch."""

from __future__ import annotations

import math

import pytest
from fraudlens.streaming import drift, online
from tests.helpers import deliver


@pytest.mark.parametrize("decay,batches,centres,weights", [
    (1.0, [[(1, 1), (2, 2), (9, 9)], [(3, 3)], []],
     [[[1, 1], [9.5, 9.5]], [[1.5, 1.5], [9.5, 9.5]], [[1.5, 1.5], [9.5, 9.5]]], [[3, 2], [4, 2], [4, 2]]),
    (0.5, [[(1, 1), (2, 2), (9, 9)], [(3, 3)], []],
     [[[1.2, 1.2], [28 / 3, 28 / 3]], [[2, 2], [28 / 3, 28 / 3]], [[2, 2], [28 / 3, 28 / 3]]],
     [[2.5, 1.5], [2.25, 0.75], [1.125, 0.375]]),
])
def test_online_kmeans_golden(decay, batches, centres, weights):
    c, w = [[0.0, 0.0], [10.0, 10.0]], [1.0, 1.0]
    for pts, want_c, want_w in zip(batches, centres, weights):
        sums = {}
        for p in pts:
            i = min(range(len(c)), key=lambda k: (sum((a - b) ** 2 for a, b in zip(p, c[k])), k))
            m, s = sums.get(i, (0, [0.0, 0.0]))
            sums[i] = (m + 1, [s[0] + p[0], s[1] + p[1]])
        c, w = online.kmeans_update(c, w, sums, decay)
        assert [x for cc in c for x in cc] == pytest.approx([x for cc in want_c for x in cc])
        assert w == pytest.approx(want_w)


def test_online_kmeans_splits_a_dead_cluster():
    c, w = online.kmeans_update([[0.0, 0.0], [10.0, 10.0]], [1.0, 1.0], {0: (2, [4.0, 4.0])}, 0.0)
    assert w == [1.0, 1.0]
    assert c[0] == [2.0 + 2e-14, 2.0 + 2e-14] and c[1] == [2.0 - 2e-14, 2.0 - 2e-14]


@pytest.mark.parametrize("w0,pts,steps,w1", [
    (1.0, [(1, 2), (2, 4), (3, 6)], 21, 1.9841618368563412),
    (1.9841618368563412, [(1, 3), (2, 6)], 35, 2.935536891775701),
    (1.9999, [(1, 2), (2, 4), (3, 6)], 2, 1.9999642657687762),
])
def test_online_least_squares_golden(w0, pts, steps, w1):
    n = len(pts)
    sxx = sum(x * x for x, _ in pts)
    sxy = sum(x * y for x, y in pts)
    syy = sum(y * y for _, y in pts)
    w, k, rejected = online.least_squares_update(w0, n, sxx, sxy, syy)
    assert (k, rejected) == (steps, False)
    assert w == pytest.approx(w1, rel=1e-12)


def test_online_least_squares_rejects_divergence():
    pts = [(100, 0), (200, 1)]
    w, _, rejected = online.least_squares_update(1.0, 2, sum(x * x for x, _ in pts), sum(x * y for x, y in pts),
                                                 sum(y * y for _, y in pts))
    assert rejected and w == 1.0


def test_empty_batch_keeps_weight():
    assert online.least_squares_update(1.5, 0, 0.0, 0.0, 0.0) == (1.5, 0, False)


def test_online_jobs_resume_with_identical_state(spark, scratch):
    """Stopping after the first wave and restarting gives the same result as one clean run."""
    def land(root, wave):
        if wave in (0, 2):
            deliver(root, "x_label/train/t1.txt", ["1 2", "2 4", "3 6"], 1)
            deliver(root, "x_label/test/s1.txt", ["1 0", "2 0"], 2)
        if wave in (1, 2):
            deliver(root, "x_label/train/t2.txt", ["1 3", "2 6"], 3)
            deliver(root, "x_label/test/s2.txt", ["10 0"], 4)
    clean = f"{scratch}/clean"
    land(clean, 2)
    tr_a, pr_a = online.streaming_least_squares(spark, clean, f"{scratch}/out-a")
    staged = f"{scratch}/staged"
    land(staged, 0)
    online.streaming_least_squares(spark, staged, f"{scratch}/out-b")
    land(staged, 1)
    tr_b, pr_b = online.streaming_least_squares(spark, staged, f"{scratch}/out-b")
    assert sorted(map(tuple, tr_a.collect())) == sorted(map(tuple, tr_b.collect()))
    preds = sorted((r["label"], r["prediction"]) for r in pr_b.collect())
    assert preds == sorted((r["label"], r["prediction"]) for r in pr_a.collect())
    quarantined = spark.read.parquet(f"{scratch}/out-b/quarantine").count()
    assert quarantined == 0
    weights = [r["weight"] for r in tr_b.orderBy("batch_no").collect()]
    assert weights == pytest.approx([1.9841618368563412, 2.935536891775701], rel=1e-12)


def test_versioned_state_reads_latest_before(spark, scratch):
    state = online.VersionedState(spark, f"{scratch}/state")
    for v in (0, 1, 3):
        state.write(v, [(float(v), v, "f")], online.LINREG_STATE_SCHEMA)
    assert state.latest_before(3)[0]["weight"] == 1.0
    assert state.latest_before(4)[0]["weight"] == 3.0
    assert state.latest_before(0) is None


@pytest.mark.parametrize("job", ["kmeans", "least_squares"])
def test_online_jobs_same_for_any_files_per_batch(spark, scratch, job):
    """Many deliveries per micro-batch give exactly the per-file sequential result."""
    landing = f"{scratch}/landing"
    if job == "kmeans":
        for i in range(4):
            deliver(landing, f"vec2/train/t{i}.txt", [f"{i} {i + 1}", f"{-i} 0.5", "bad", f"{i * 3} -1"], 2 * i)
            deliver(landing, f"vec2_keyed/test/s{i}.txt", [f"{i} 1 {i}", f"{-i} 0 2", "x 1 2"], 2 * i + 1)
        run = online.streaming_kmeans
    else:
        for i in range(4):
            deliver(landing, f"x_label/train/t{i}.txt", [f"{i + 1} {2 * i + 2}", f"0.5 {i}", "1"], 2 * i)
            deliver(landing, f"x_label/test/s{i}.txt", [f"{i} 0", "2 1"], 2 * i + 1)
        run = online.streaming_least_squares
    one = run(spark, landing, f"{scratch}/one", files_per_batch=1)
    many = run(spark, landing, f"{scratch}/many", files_per_batch=5)
    bad = spark.read.parquet(f"{scratch}/many/quarantine").select("line").collect()
    # k-means: one bad training and one bad test line per pair of files; least squares: one bad training line.
    assert len(bad) == (8 if job == "kmeans" else 4)
    for a, b in zip(one, many):
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def plain_logistic(files):
    """Weights after each training file, and the probabilities of test lines by file and line number."""
    w, steps, scores = [0.0, 0.0, 0.0], 0, {}
    p = lambda a, b: 1 / (1 + math.exp(-(w[0] + w[1] * a + w[2] * b)))
    for name, lines, minute in sorted(files, key=lambda f: (f[2], "/train/" not in f[0], f[0])):
        good = [(i, *map(float, line.split())) for i, line in enumerate(lines, 1) if line.split(" ")[1:2] in (["0"], ["1"])]
        if "/train/" not in name:
            scores |= {(name, i): p(a, b) for i, a, y, b in good}
        elif good:
            steps += 1
            gaps = [(p(a, b) - y, a, b) for _, a, y, b in good]
            w = [w[k] - sum(g * (1, a, b)[k] for g, a, b in gaps) / len(gaps) / math.sqrt(steps) for k in range(3)]
    return w, steps, scores


def test_input_drift_matches_hand_count(spark, scratch):
    deliver(scratch, "x0_label_x1/test/a.txt", ["43200 0 1", "1 1 0.5", "200000 0 5000", "bad", "1 0 10"])
    baseline = spark.createDataFrame([(5.0, 0.5), (50_000.0, 20.0), (None, float("nan"))], "Time double, Amount double")
    got = {r["feature"]: r for r in drift.stream_input_drift(spark, scratch, f"{scratch}-out", baseline).collect()}

    def index(file, stored):
        share = lambda counts: [(n + 0.5) / (sum(counts) + 0.5 * len(counts)) for n in counts]
        return sum((q - p) * math.log(q / p) for q, p in zip(share(file), share(stored)))
    assert got["Time"]["n"] == got["Amount"]["n"] == 4
    assert got["Time"]["drift"] == pytest.approx(index([2, 1, 0, 1], [1, 1, 0, 0]))
    assert got["Amount"]["drift"] == pytest.approx(index([1, 1, 1, 0, 1], [1, 0, 1, 0, 0]))
