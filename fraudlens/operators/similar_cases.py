"""The labelled transactions most like each one that has no label yet."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.layouts import V_COLUMNS, fixed_divisors, scaled_columns
from fraudlens.operators.alarms import all_finite
from fraudlens.session import stored

#: One labelled transaction in this many is compared first, to learn how near the nearest ones must be.
FIRST_LOOK = 100
#: Transactions of each kind that one task compares at a time.
TILE_ROWS = 50_000
#: Distances held at once while a tile is compared.
_HELD = 1_000_000
#: Share of a squared length that rounding may add to a distance computed from products.
_ROUNDING = 1e-12

PLACE = [f"x{i}" for i in range(len(V_COLUMNS))]
FOUND = "txn_id long, similar_txn_id long, label double, square double"


def _squares(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two arrays, added up coordinate by coordinate."""
    total = np.zeros(len(some))
    for i in range(len(PLACE)):
        apart = some[:, i] - others[:, i]
        total += apart * apart
    return total


def nearest_in_tile(cases: pd.DataFrame, labelled: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each case, the ``k`` nearest of the labelled rows that lie within its ``bound``.

    A matrix product finds the pairs that may lie within the bound; only
    their distances are then computed from the differences.
    """
    here, there = cases[PLACE].to_numpy(dtype=float), labelled[PLACE].to_numpy(dtype=float)
    ids, bounds, found = labelled["similar_txn_id"].to_numpy(), cases["bound"].to_numpy(dtype=float), []
    with np.errstate(over="ignore", invalid="ignore"):
        own, other = ((x * x).sum(axis=1) * (1 - _ROUNDING) for x in (here, there))
        turned, step = -2 * there.T, max(1, _HELD // max(1, len(there)))
        for at in range(0, len(here), step):
            part, bound = here[at:at + step], bounds[at:at + step]
            rough = part @ turned + other
            if len(there) > k and np.isinf(bound).any():
                # Any k rows bound the distance of the k nearest; these are about the nearest.
                some = np.argpartition(rough, k - 1, axis=1)[:, :k]
                reach = _squares(there[some.ravel()], np.repeat(part, k, axis=0)).reshape(-1, k).max(axis=1)
                bound = np.fmin(bound, reach)
            # Not a number counts as near, so that overflowing products lose no pair.
            case, row = np.nonzero(~(rough > (bound - own[at:at + step])[:, None]))
            square = _squares(there[row], part[case])
            near = square <= bound[case]
            case, row, square = case[near], row[near], square[near]
            order = np.lexsort((ids[row], square, case))
            first = np.searchsorted(case[order], case[order])
            order = order[np.arange(len(order)) - first < k]
            found.append(pd.DataFrame({"txn_id": cases["txn_id"].to_numpy()[at + case[order]], "similar_txn_id": ids[row[order]],
                                       "label": labelled["label"].to_numpy()[row[order]], "square": square[order]}))
    return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})


def _nearest(cases: DataFrame, labelled: DataFrame, k: int) -> DataFrame:
    """The ranked ``k`` nearest labelled rows of every case within its bound; tiles of both kinds meet in one task each."""
    across, down = (df.count() // TILE_ROWS + 1 for df in (labelled, cases))

    def tiles(df: DataFrame, key: str, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(key, *PLACE), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))).groupBy("across", "down"))

    found = (tiles(cases, "txn_id", "down", down, "across", across)
             .cogroup(tiles(labelled, "similar_txn_id", "across", across, "down", down))
             .applyInPandas(lambda a, b: nearest_in_tile(a, b, k), FOUND))
    nearest = Window.partitionBy("txn_id").orderBy("square", "similar_txn_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def similar_cases(txns: DataFrame, k: int = 5) -> DataFrame:
    """Every unlabelled transaction with its ``k`` nearest labelled ones, nearest first; ties go to the smaller id.

    Distances are taken between V1 to V28, divided by their fixed divisors;
    rows with a null or non-finite one of them are left out.  The nearest in a
    hundredth of the labelled rows bound the distance for the others, so that
    few of all compared pairs have to be sorted.  All labelled rows are
    compared, whatever the bound.
    """
    place = [x.alias(name) for name, x in zip(PLACE, scaled_columns(V_COLUMNS, fixed_divisors("p4")))]
    usable = txns.where(all_finite(V_COLUMNS))
    cases = stored(usable.where("Class is null").select("txn_id", *place), "cases")
    labelled = usable.where(F.col("Class").isin(0.0, 1.0)).select(
        F.col("txn_id").alias("similar_txn_id"), F.col("Class").alias("label"), *place)

    some = labelled.where(F.pmod(F.xxhash64("similar_txn_id"), F.lit(FIRST_LOOK)) == 0)
    bounds = (_nearest(cases.withColumn("bound", F.lit(float("inf"))), some, k).where(F.col("rank") == k)
              .select("txn_id", F.col("square").alias("bound")))
    bounded = stored(cases.join(bounds, "txn_id", "left").na.fill(float("inf"), ["bound"]), "bounded-cases")
    return (_nearest(bounded, labelled, k)
            .select("txn_id", "rank", "similar_txn_id", F.sqrt("square").alias("distance"), "label"))
