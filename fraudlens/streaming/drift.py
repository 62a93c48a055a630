"""Whether streamed transactions still resemble the stored ones.

A delivered file's amounts and times are counted in fixed bins and compared
with the stored transactions' shares of the same bins (the population
stability index).  The baseline is a handful of shares, computed once a run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.streaming.jobs import DEFAULT_FILES_PER_BATCH, run_deliveries
from fraudlens.streaming.layouts import parse_x0_label_x1

#: Where each feature's bins are cut; a value on a cut belongs to the upper bin.
CUTS = {"Time": (43_200.0, 86_400.0, 129_600.0), "Amount": (1.0, 10.0, 100.0, 1_000.0)}
#: Added to the count of each bin, so that empty ones have a share too.
EXTRA = 0.5
DRIFT_SCHEMA = "file_name string, arrived_at timestamp, feature string, n bigint, drift double"


def bin_counts(value: Column, cuts: Sequence[float]) -> Column:
    """An aggregate: how many values fall into each bin; nulls count nowhere."""
    edges = [None, *cuts, None]
    inside = lambda low, high: ((F.lit(True) if low is None else value >= low) & (F.lit(True) if high is None else value < high))
    return F.array(*[F.count_if(value.isNotNull() & inside(a, b)) for a, b in zip(edges, edges[1:])])


def baseline_shares(transactions: DataFrame, cuts: Mapping[str, Sequence[float]] = CUTS) -> dict[str, list[float]]:
    """Each feature's share of values per bin, over all finite values."""
    finite = lambda name: F.when(~F.isnan(name) & (F.abs(F.col(name)) != float("inf")), F.col(name))
    row = transactions.agg(*[bin_counts(finite(name), c).alias(name) for name, c in cuts.items()]).first()
    return {name: [(n + EXTRA) / (sum(row[name]) + EXTRA * len(row[name])) for n in row[name]] for name in cuts}


def drift(counts: Column, baseline: Sequence[float]) -> Column:
    """``sum((q - p) * ln(q / p))`` of the counts' shares ``q`` and the baseline's ``p``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n) + EXTRA * len(baseline)
    shares = [((F.get(counts, i) + EXTRA) / total, F.lit(p)) for i, p in enumerate(baseline)]
    return sum(((q - p) * F.log(q / p) for q, p in shares), F.lit(0.0))


def stream_input_drift(spark: SparkSession, landing_root: str, out_root: str, transactions: DataFrame,
                       feed: str = "x0_label_x1", dir_: str = "test", files_per_batch: int = DEFAULT_FILES_PER_BATCH,
                       keep_running: Callable[[], bool] | None = None) -> DataFrame:
    """Two rows per delivered file with valid ``time label amount`` lines: how far its times and amounts drifted.

    Bad lines are quarantined.  A retried batch replaces its own rows.
    """
    baseline = baseline_shares(transactions)

    def t(lines: DataFrame) -> DataFrame:
        valid, _, features = parse_x0_label_x1(F.col("line"))
        rows = lines.where(valid).select("file_name", "arrived_at", F.get(features, 0).alias("Time"), F.get(features, 1).alias("Amount"))
        counted = rows.groupBy("file_name", "arrived_at").agg(
            F.count("*").alias("n"), *[bin_counts(F.col(name), cuts).alias(name) for name, cuts in CUTS.items()])
        found = F.array(*[F.struct(F.lit(name).alias("feature"), drift(F.col(name), baseline[name]).alias("drift")) for name in CUTS])
        return counted.select("file_name", "arrived_at", "n", F.inline(found)).select(
            "file_name", "arrived_at", "feature", "n", "drift")

    return run_deliveries(spark, landing_root, out_root, [f"{feed}/{dir_}"], t, DRIFT_SCHEMA, files_per_batch,
                          keep_running, quarantine=True)
