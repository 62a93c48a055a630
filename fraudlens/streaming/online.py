"""Online models updated once per delivered file: k-means and least squares.

The model is global, so keyed streaming state would send every row to one
task.  Instead each delivered file is reduced on the executors to a few
sums (per-cluster counts and coordinate sums, or ``n, sum x^2, sum x*y,
sum y^2``); only those reach the driver, which applies the update rule to
the tiny model, file by file in arrival order, and writes the model as a
new state version named by the micro-batch id.

Recovery: batch ``b`` always starts from the latest state version below
``b`` and overwrites version ``b`` and its output folder, so a retried or
restarted batch leaves the same state and output as a clean run.  Batch
ids live in the checkpoint, next to the state.

When training and test folders are combined, both form one arrival-ordered
sequence of batches: a training batch updates the model, a test batch is
scored with the model as it stands after all earlier training batches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.vectors import nearest_centre, nearest_centre_columns
from fraudlens.session import path_exists
from fraudlens.streaming.layouts import parse_vec2, parse_x0_label_x1, parse_x_label, with_validity
from fraudlens.streaming.source import read_batches, watch_folders, write_batch

# Starting centres of the two-cluster online model: the first draws of a
# standard-normal generator seeded with 0, as the streaming k-means default
# random centres give them for k = 2, dimension 2.
INITIAL_CENTRES = ((1.764052345967664, 0.4001572083672233),
                   (0.9787379841057392, 2.240893199201458))
INITIAL_WEIGHT = 1.0


class VersionedState:
    """Small model state stored as one Parquet folder per batch id.

    A batch reads the version of the batch before it, found by its name.
    Versions that this object wrote are removed once two newer ones exist:
    a retried batch never needs an older one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """All complete versions; lists the folder."""
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        found = [int(name.split("=", 1)[1]) for name in names if name.startswith("version=")]
        return sorted(v for v in found if path_exists(self.spark, f"{self._folder(v)}/_SUCCESS"))

    def latest_before(self, batch_id: int) -> list[Row] | None:
        """The rows of the newest version below ``batch_id``; usually that of the batch before."""
        newest = batch_id - 1
        if not path_exists(self.spark, f"{self._folder(newest)}/_SUCCESS"):
            newest = max((v for v in self.versions() if v < batch_id), default=None)
        return None if newest is None else self.spark.read.parquet(self._folder(newest)).collect()

    def write(self, batch_id: int, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(self._folder(int(batch_id)))
        self._written = [v for v in self._written if v != batch_id] + [int(batch_id)]
        if len(self._written) > 2:
            path, fs = self._fs()
            fs.delete(path.suffix(f"/version={self._written.pop(0)}"), True)


# ---------------------------------------------------------------- k-means

KMEANS_STATE_SCHEMA = ("cluster_id int, centre array<double>, weight double, trained_batches int, "
                       "file_name string")


def kmeans_update(centres: list[list[float]], weights: list[float], sums: dict[int, tuple[int, list[float]]],
                  decay: float = 1.0) -> tuple[list[list[float]], list[float]]:
    """One streaming k-means step from per-cluster ``(count, coordinate sums)``.

    Weights decay by ``decay``; a centre of (decayed) weight n receiving m
    points summing to s moves to ``(n*c + s) / (n + m)`` and weighs
    ``n + m``.  A centre receiving nothing stays, its weight still decays.
    When the lightest weight falls below 1e-8 of the heaviest, the heaviest
    cluster is split in two around its centre and both share the mean weight.
    """
    centres = [list(c) for c in centres]
    weights = [w * decay for w in weights]
    for i, (m, s) in sums.items():
        if m <= 0:
            continue
        updated = weights[i] + m
        lam = m / max(updated, 1e-16)
        weights[i] = updated
        centres[i] = [(1.0 - lam) * c + (lam / m) * x for c, x in zip(centres[i], s)]
    largest = max(range(len(weights)), key=lambda i: (weights[i], -i))
    smallest = min(range(len(weights)), key=lambda i: (weights[i], i))
    if weights[smallest] < 1e-8 * weights[largest]:
        mean = (weights[largest] + weights[smallest]) / 2.0
        weights[largest] = weights[smallest] = mean
        base = centres[largest]
        centres[largest] = [x + 1e-14 * max(abs(x), 1.0) for x in base]
        centres[smallest] = [x - 1e-14 * max(abs(x), 1.0) for x in base]
    return centres, weights


def _cluster_sums(points: DataFrame, centres: list[list[float]]) -> dict[int, tuple[int, list[float]]]:
    dim = len(centres[0])
    coords = [F.get(F.col("features"), j) for j in range(dim)]
    cluster, _ = nearest_centre(coords, centres)
    rows = (points.select(cluster.alias("cluster"), *[c.alias(f"x{j}") for j, c in enumerate(coords)])
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), *[F.sum(f"x{j}").alias(f"s{j}")
                                                                     for j in range(dim)])
            .collect())
    return {r["cluster"]: (r["m"], [r[f"s{j}"] for j in range(dim)]) for r in rows}


def _kmeans_state(state: VersionedState, batch_id: int):
    rows = state.latest_before(batch_id)
    if rows is None:
        return [list(c) for c in INITIAL_CENTRES], [INITIAL_WEIGHT] * len(INITIAL_CENTRES), 0
    rows = sorted(rows, key=lambda r: r["cluster_id"])
    return [list(r["centre"]) for r in rows], [r["weight"] for r in rows], rows[0]["trained_batches"]


PREDICT_SCHEMA = "file_name string, line_no int, label double, cluster int, trained_batches int"
TRAIN_SCHEMA = "batch_no int, cluster_id int, file_name string, centre array<double>, weight double"
FILES_PER_BATCH = 64


def ordered_files(batch: DataFrame, train_folder: str) -> list[tuple[str, bool]]:
    """This micro-batch's files as ``(file_name, is_training)``, in sequence order.

    The order is arrival time, then training before test, then file name.
    One row per file reaches the driver (bounded by the files per batch).
    """
    files = batch.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n")).collect()
    out = [(r["file_name"], r["file_name"].startswith(train_folder + "/"), r["arrived_at"]) for r in files]
    out.sort(key=lambda f: (f[2], not f[1], f[0]))
    return [(name, is_train) for name, is_train, _ in out]


def quarantine_lines(batch: DataFrame) -> DataFrame:
    """Lines of a micro-batch that fail their feed's layout, kept with file and line number."""
    return (with_validity(batch).where(~F.col("valid"))
            .select("feed", "dir", "file_name", "line_no", "line"))


def _centre_table(spark: SparkSession, snapshots: dict[str, tuple[list[list[float]], int]]) -> DataFrame:
    rows = [(name, [float(x) for c in centres for x in c], int(trained))
            for name, (centres, trained) in snapshots.items()]
    return spark.createDataFrame(rows, "file_name string, flat array<double>, trained_batches int")


def streaming_kmeans(spark: SparkSession, landing_root: str, out_root: str,
                     train_folder: str = "vec2/train", test_folder: str | None = "vec2_keyed/test",
                     decay: float = 1.0, files_per_batch: int = FILES_PER_BATCH) -> tuple[DataFrame, DataFrame]:
    """Train on one folder, label another, in one arrival-ordered stream.

    A micro-batch may hold many files.  Training files are applied in
    order, one aggregation each (a file's assignments depend on the centres
    left by the previous file); all test files of the micro-batch are then
    labelled in one pass, each with the centres current at its arrival,
    through a broadcast table of one row per test file.

    Returns ``(centres per training file, test-line assignments)``.
    """
    out_root = out_root.rstrip("/")
    state = VersionedState(spark, f"{out_root}/state")
    preds_dir = f"{out_root}/predictions"
    train_dir = f"{out_root}/training"

    def handler(batch: DataFrame, batch_id: int) -> None:
        centres, weights, trained = _kmeans_state(state, batch_id)
        files = ordered_files(batch, train_folder)
        if not files:
            return
        write_batch(quarantine_lines(batch), f"{out_root}/quarantine", batch_id)
        valid, features = parse_vec2(F.col("line"))
        train_points = (batch.where(valid & F.col("file_name").startswith(train_folder + "/"))
                        .select("file_name", features.alias("features")))
        n_train = sum(1 for _, is_train in files if is_train)
        if n_train > 1:
            train_points = train_points.persist()
        train_rows, snapshots = [], {}
        try:
            for name, is_train in files:
                if is_train:
                    sums = _cluster_sums(train_points.where(F.col("file_name") == name), centres)
                    centres, weights = kmeans_update(centres, weights, sums, decay)
                    trained += 1
                    train_rows += [(trained, i, name, centres[i], weights[i]) for i in range(len(centres))]
                else:
                    snapshots[name] = ([list(c) for c in centres], trained)
        finally:
            if n_train > 1:
                train_points.unpersist()
        if train_rows:
            write_batch(spark.createDataFrame(train_rows, TRAIN_SCHEMA), train_dir, batch_id)
        if snapshots:
            t_valid, label, t_features = parse_x0_label_x1(F.col("line"))
            dim, k = len(centres[0]), len(centres)
            flat = F.col("flat")
            centre_cols = [[F.get(flat, i * dim + j) for j in range(dim)] for i in range(k)]
            point = [F.get(F.col("features"), 0), F.get(F.col("features"), 1)]
            cluster = nearest_centre_columns(point, centre_cols)
            # One row per test file of this micro-batch: bounded by the files per batch.
            table = F.broadcast(_centre_table(spark, snapshots))
            scored = (batch.where(t_valid).select("file_name", "line_no", label.alias("label"),
                                                  t_features.alias("features"))
                      .join(table, "file_name")
                      .select("file_name", "line_no", "label", cluster.alias("cluster"), "trained_batches"))
            write_batch(scored, preds_dir, batch_id)
        state.write(batch_id, [(i, centres[i], weights[i], trained, files[-1][0]) for i in range(len(centres))],
                    KMEANS_STATE_SCHEMA)

    folders = [train_folder] + ([test_folder] if test_folder else [])
    watch_folders(spark, landing_root, folders, handler, f"{out_root}/checkpoint", files_per_batch)
    return read_batches(spark, train_dir, TRAIN_SCHEMA), read_batches(spark, preds_dir, PREDICT_SCHEMA)


# ---------------------------------------------------------------- least squares

LINREG_STATE_SCHEMA = "weight double, trained_batches int, file_name string"
LINREG_TRAIN_SCHEMA = "batch_no int, file_name string, n bigint, steps int, weight double, rejected boolean"
LINREG_PREDICT_SCHEMA = "file_name string, line_no int, label double, prediction double"


def least_squares_update(w: float, n: int, sxx: float, sxy: float, syy: float, step: float = 0.1,
                         iterations: int = 50, tol: float = 1e-3,
                         reject_rel: float = 1e-9) -> tuple[float, int, bool]:
    """Full-batch gradient steps on one batch's sums; ``(weight, steps, rejected)``.

    Step t moves ``w`` by ``-(step / sqrt(t)) * (w * sum_xx - sum_xy) / n``
    and stops once t > 1 and the change is below ``tol * max(|w|, 1)``.
    The update is rejected (``w`` kept) when the new weight is not finite
    or raises the batch mean squared error by more than ``reject_rel``.
    """
    if n <= 0:
        return w, 0, False
    cur, steps = w, 0
    for t in range(1, iterations + 1):
        new = cur - (step / math.sqrt(t)) * ((cur * sxx - sxy) / n)
        steps = t
        if not math.isfinite(new):
            cur = new
            break
        done = t > 1 and abs(new - cur) < tol * max(abs(new), 1.0)
        cur = new
        if done:
            break

    def mse(v: float) -> float:
        return (syy - 2.0 * v * sxy + v * v * sxx) / n

    if not math.isfinite(cur):
        return w, steps, True
    old_err, new_err = mse(w), mse(cur)
    if not math.isfinite(new_err) or new_err - old_err > reject_rel * abs(old_err):
        return w, steps, True
    return cur, steps, False


def _linreg_state(state: VersionedState, batch_id: int, initial: float) -> tuple[float, int]:
    rows = state.latest_before(batch_id)
    if rows is None:
        return initial, 0
    return rows[0]["weight"], rows[0]["trained_batches"]


def streaming_least_squares(spark: SparkSession, landing_root: str, out_root: str,
                            train_folder: str = "x_label/train", test_folder: str | None = "x_label/test",
                            initial_weight: float = 1.0,
                            files_per_batch: int = FILES_PER_BATCH) -> tuple[DataFrame, DataFrame]:
    """Refine a one-feature weight per training file; predict test lines in arrival order.

    A micro-batch may hold many files: one aggregation gives the sums of
    every training file, the driver applies the updates in sequence order,
    and one pass scores every test file with the weight current at its
    arrival (a broadcast table of one row per test file).

    Returns ``(one row per training file, test-line predictions)``.
    """
    out_root = out_root.rstrip("/")
    state = VersionedState(spark, f"{out_root}/state")
    preds_dir = f"{out_root}/predictions"
    train_dir = f"{out_root}/training"

    def handler(batch: DataFrame, batch_id: int) -> None:
        w, trained = _linreg_state(state, batch_id, initial_weight)
        files = ordered_files(batch, train_folder)
        if not files:
            return
        write_batch(quarantine_lines(batch), f"{out_root}/quarantine", batch_id)
        valid, label, features = parse_x_label(F.col("line"))
        pts = batch.where(valid).select("file_name", "line_no", F.get(features, 0).alias("x"), label.alias("y"))
        sums = {}
        if any(is_train for _, is_train in files):
            x, y = F.col("x"), F.col("y")
            sums = {r["file_name"]: r for r in
                    pts.where(F.col("file_name").startswith(train_folder + "/")).groupBy("file_name")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
                         F.sum(y * y).alias("syy")).collect()}
        train_rows, test_weights = [], {}
        for name, is_train in files:
            if is_train:
                s = sums.get(name)
                n = int(s["n"]) if s else 0
                new_w, steps, rejected = least_squares_update(
                    w, n, float(s["sxx"]) if s else 0.0, float(s["sxy"]) if s else 0.0,
                    float(s["syy"]) if s else 0.0)
                trained += 1
                train_rows.append((trained, name, n, int(steps), float(new_w), bool(rejected)))
                w = new_w
            else:
                test_weights[name] = float(w)
        if train_rows:
            write_batch(spark.createDataFrame(train_rows, LINREG_TRAIN_SCHEMA), train_dir, batch_id)
        if test_weights:
            # One row per test file of this micro-batch: bounded by the files per batch.
            table = F.broadcast(spark.createDataFrame(list(test_weights.items()), "file_name string, w double"))
            scored = (pts.join(table, "file_name")
                      .select("file_name", "line_no", F.col("y").alias("label"), (F.col("w") * F.col("x")).alias("prediction")))
            write_batch(scored, preds_dir, batch_id)
        state.write(batch_id, [(float(w), trained, files[-1][0])], LINREG_STATE_SCHEMA)

    folders = [train_folder] + ([test_folder] if test_folder else [])
    watch_folders(spark, landing_root, folders, handler, f"{out_root}/checkpoint", files_per_batch)
    return (read_batches(spark, train_dir, LINREG_TRAIN_SCHEMA),
            read_batches(spark, preds_dir, LINREG_PREDICT_SCHEMA))


__all__ = ["INITIAL_CENTRES", "VersionedState", "kmeans_update", "least_squares_update",
           "streaming_kmeans", "streaming_least_squares"]
