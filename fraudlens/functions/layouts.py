"""Transaction columns and the feature layouts the models use.

Layouts (the order matters; weights are stored in this order):

- ``p3``: ``[Time, Amount / 25691.16]`` for the SVM, tree and two-feature
  logistic models.  Time stays unscaled.
- ``p4``: ``[Time, Amount / 25691.16, V1 / d1, ..., V28 / d28]`` for the
  30-feature logistic models.  Amount comes second.
- clustering: unscaled ``[Amount, Time, Time]``; Time counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

V_COLUMNS = [f"V{i}" for i in range(1, 29)]
TXN_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]

# Divisor applied to Amount in both fixed layouts.
AMOUNT_DIVISOR = 25691.16

# Fixed divisors of V1 ... V28, in column order, used by the 30-feature layout.
V_DIVISORS = (
    2.45492999121, 22.0577289905, 9.38255843282, 16.8753440336,
    34.8016658767, 73.301625546, 120.589493945, 20.0072083651,
    15.5949946071, 23.7451361206545, 12.018913181619899, 7.8483920756445995,
    7.1268829585937592, 10.526766051784699, 8.8777415977427694, 17.315111517627802,
    9.2535262504728504, 5.0410691854118399, 5.5919714273355803, 39.420904248219898,
    27.202839157315399, 10.503090089945401, 22.528411689774899, 4.5845491368981701,
    7.5195886787091597, 3.5173456116237998, 31.612198106136304, 33.847807818883098,
)

P3_NAMES = ["Time", "Amount"]
P4_NAMES = ["Time", "Amount", *V_COLUMNS]
CLUSTER_COLUMNS = ["Amount", "Time", "Time"]

LAYOUTS = {"p3": P3_NAMES, "p4": P4_NAMES}


def fixed_divisors(layout: str) -> dict[str, float]:
    """Column divisors of a fixed layout (Time is never scaled)."""
    divisors = {"Time": 1.0, "Amount": AMOUNT_DIVISOR}
    if layout == "p4":
        divisors.update(dict(zip(V_COLUMNS, V_DIVISORS)))
    elif layout != "p3":
        raise ValueError(f"unknown layout {layout!r}")
    return divisors


def layout_columns(layout: str) -> list[str]:
    """Source columns of a layout, in feature order."""
    try:
        return list(LAYOUTS[layout])
    except KeyError:
        raise ValueError(f"unknown layout {layout!r}") from None


def scaled_columns(names: Sequence[str], divisors: Mapping[str, float]) -> list[Column]:
    """``col / divisor`` for each name; divisor 1 leaves the column unchanged."""
    out = []
    for name in names:
        d = float(divisors.get(name, 1.0))
        out.append(F.col(name) if d == 1.0 else F.col(name) / F.lit(d))
    return out


def layout_features(layout: str, divisors: Mapping[str, float] | None = None) -> list[Column]:
    """Feature columns of a layout, scaled by the fixed or the given divisors."""
    names = layout_columns(layout)
    return scaled_columns(names, divisors if divisors is not None else fixed_divisors(layout))


def no_nulls(names: Sequence[str]) -> Column:
    """True when none of the named columns is null."""
    cond = F.lit(True)
    for name in dict.fromkeys(names):
        cond = cond & F.col(name).isNotNull()
    return cond
