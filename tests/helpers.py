"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from fraudlens.session import local_path


def deliver(landing: str, file_name: str, lines: list[str], minute: int = 0) -> None:
    """Land one made-up text file, whole at once and stamped with its arrival time."""
    path = os.path.join(local_path(landing), file_name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    hidden = os.path.join(os.path.dirname(path), "." + os.path.basename(path))
    with open(hidden, "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + "\n" for line in lines))
    stamp = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)).timestamp()
    os.utime(hidden, (stamp, stamp))
    os.rename(hidden, path)


def _norm(v):
    if isinstance(v, (str, bytes)):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).to_pydatetime()
    if hasattr(v, "dtype") and hasattr(v, "item"):
        v = v.item()
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def sort_key(row: tuple):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a = sorted(rows_of(got), key=sort_key)
    b = sorted(rows_of(want), key=sort_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
