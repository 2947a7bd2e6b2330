"""Multiset comparison of result frames."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _normal(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo else pd.Timestamp(value)
    return value


def rows_of(frame: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = []
    for record in frame[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_normal(None if (v is pd.NA or v is pd.NaT) else v, digits) for v in record))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> None:
    """Same columns and the same multiset of rows (floats compared to ``digits``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, actual.columns, digits)
    e = rows_of(expected, expected.columns, digits)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if a != e:
        left, right = Counter(a), Counter(e)
        missing = list((right - left).elements())[:5]
        extra = list((left - right).elements())[:5]
        raise AssertionError(f"missing {missing} extra {extra}")
