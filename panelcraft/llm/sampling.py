"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def sample_per_label(rows: DataFrame, label: str, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label``, or all where there are fewer.

    Rows are drawn by a hash of their id, so a rerun draws the same.  Rows
    without a label are left out.  Only the count of each label is collected.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0)
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(_STEPS, most * _STEPS // count))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("training sample"), id_col), F.lit(_STEPS)) < share)
