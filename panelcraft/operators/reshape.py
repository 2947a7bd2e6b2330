"""Reshaping and projections: wide sheet to long rows, and column selections."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import shuffle_partitions

# Identifier columns of the data sheet; every other column is one year.
SHEET_ID_COLUMNS = (
    "country_code",
    "country_name",
    "series_code",
    "series_name",
    "scale",
    "decimals",
    "source_file",
)

_YEAR_HEADER = re.compile(r"^y([0-9]{4})$")


class SheetLayoutError(ValueError):
    """Raised when a data sheet's columns are not identifiers and year columns."""


def year_columns(wide: DataFrame, id_columns: Sequence[str] = SHEET_ID_COLUMNS) -> list[tuple[str, int]]:
    """``(column, year)`` for every year column; raise on a missing identifier
    or a data column whose header is not ``y`` and four digits."""
    columns = wide.columns
    missing = [c for c in id_columns if c not in columns]
    if missing:
        raise SheetLayoutError(f"data sheet lacks identifier column(s): {', '.join(missing)}")
    years = []
    for name in columns:
        if name in id_columns:
            continue
        match = _YEAR_HEADER.match(name)
        if not match:
            raise SheetLayoutError(f"data sheet column {name!r} is not a year column 'yYYYY'")
        years.append((name, int(match.group(1))))
    return years


def header_report(wide: DataFrame, id_columns: Sequence[str] = SHEET_ID_COLUMNS) -> DataFrame:
    """One row per sheet column: position (from 1), whether it is a year column
    and which year.  The report is built from the schema, never from rows."""
    rows = []
    for position, name in enumerate(wide.columns, start=1):
        match = None if name in id_columns else _YEAR_HEADER.match(name)
        rows.append((name, position, match is not None, int(match.group(1)) if match else None))
    spark = wide.sparkSession
    return spark.createDataFrame(rows, "column_name string, position int, is_year boolean, year int")


def unpivot_years(
    wide: DataFrame,
    id_columns: Sequence[str] = SHEET_ID_COLUMNS,
    keep_ids: Sequence[str] | None = None,
) -> DataFrame:
    """One row per sheet line and year column: the identifiers, ``year`` (int)
    and ``value`` (the cell text, NULL and junk kept).

    Uses Spark's ``unpivot`` (an Expand node), so the reshape is a narrow,
    code-generated projection with no shuffle.  ``keep_ids`` limits the carried
    identifiers (defaults to all of them).
    """
    years = year_columns(wide, id_columns)
    ids = list(keep_ids) if keep_ids is not None else [c for c in id_columns if c in wide.columns]
    if not years:
        return wide.select(*ids, F.lit(None).cast("int").alias("year"), F.lit(None).cast("string").alias("value")).limit(0)
    year_values = [F.col(name).cast("string").alias(name) for name, _ in years]
    typed = wide.select(*ids, *year_values)
    long = typed.unpivot(ids, [name for name, _ in years], "year_header", "value")
    return long.select(
        *ids,
        F.substring("year_header", 2, 4).cast("int").alias("year"),
        F.col("value"),
    )


def dealt_years(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``unpivot_years`` with all cells of lines that are equal in ``keys`` in one task.

    For aggregates that leave about as many rows as there are cells: reduced
    before their shuffle, a task would hold the cells of a whole scan split.
    Here the lines are shuffled, and what groups by ``keys`` and more needs no
    further shuffle.
    """
    years = year_columns(wide)
    if not years:
        return unpivot_years(wide)
    lines = wide.repartition(shuffle_partitions(wide.sparkSession), *keys)
    cells = [F.struct(F.lit(year).alias("year"), F.col(name).cast("string").alias("value")) for name, year in years]
    return lines.select(*SHEET_ID_COLUMNS, F.inline(F.array(*cells)))


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order (duplicates rows are kept)."""
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Sequence[str] = ("scale", "decimals")) -> DataFrame:
    """Drop columns without applying them; display hints never change values."""
    return df.drop(*columns)


def stage_as_text(df: DataFrame) -> DataFrame:
    """Every column as string, in order; NULL stays NULL."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
