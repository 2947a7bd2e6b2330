"""Parsing of raw sheet cells.

Sheet cells are text: numbers in many spellings, placeholders such as ``..``,
notes, percentages and ranges.  A cell is *numeric* when, after surrounding
white space, it is an optional sign, digits with an optional decimal point
(or a point and digits), and an optional exponent, and the number is a finite
double.  Everything else, including ``NaN`` and ``inf``, is not numeric.

All tests are built-in Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, digits with optional point and fraction (or point and digits), optional
# exponent; white space allowed around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# NaN and infinity spellings in any case, with an optional sign.
SPECIAL_PATTERN = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"

# Decimal type of ordinary cell numbers; sums of ten billion of them still fit.
EXACT_DECIMAL = "decimal(28,10)"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeric(c) -> Column:
    """True when the cell text is a finite number; false (never NULL) otherwise."""
    c = _col(c)
    parsed = c.try_cast("double")
    return F.coalesce(c.rlike(NUMBER_PATTERN) & (F.abs(parsed) < F.lit(_INF)), F.lit(False))


def _no_negative_zero(x: Column) -> Column:
    return F.when(x == 0.0, F.lit(0.0)).otherwise(x)


def cell_number(c) -> Column:
    """The cell's number as a double (``-0`` becomes ``0``), NULL when not numeric."""
    c = _col(c)
    return F.when(is_numeric(c), _no_negative_zero(c.try_cast("double")))


def lenient_number(c) -> Column:
    """Numeric text as its number, NaN and infinity spellings as those values,
    any other text as NULL."""
    c = _col(c)
    special = F.lower(F.regexp_replace(c, r"\s", ""))
    return (
        F.when(is_numeric(c), _no_negative_zero(c.try_cast("double")))
        .when(c.rlike(SPECIAL_PATTERN) & special.contains("nan"), F.lit(float("nan")))
        .when(c.rlike(SPECIAL_PATTERN) & special.startswith("-"), F.lit(-_INF))
        .when(c.rlike(SPECIAL_PATTERN), F.lit(_INF))
    )


def is_finite(x) -> Column:
    """True for a double that is neither NULL, NaN nor infinite."""
    x = _col(x)
    return F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(_INF)), F.lit(False))
