"""Means per group that are exact whatever the size of the numbers.

Numbers below 10^17 with at most ten fractional digits are summed as decimals.
All others are summed per band of ten powers of ten, each band as decimals
scaled to its own size, so that neither huge nor tiny numbers are lost and no
sum depends on the order of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.cells import EXACT_DECIMAL
from panelcraft.functions.rounding import rounded_mean_of

# Ten spare digits above the largest summand leave room for 10^10 rows a group.
BAND_DECIMAL = "decimal(28,18)"
PLAIN_BELOW = 1e17
BAND_DIGITS = 10


def _scaled(number: Column, band: Column) -> Column:
    """``number / 10^(10 * band)`` as a decimal, by moving the decimal exponent."""
    parts = F.split(number.cast("string"), "E")
    exponent = F.coalesce(F.get(parts, F.lit(1)).cast("int"), F.lit(0)) - band * BAND_DIGITS
    return F.concat(parts[0], F.lit("E"), exponent.cast("string")).try_cast(BAND_DECIMAL)


def exact_sums(rows: DataFrame, keys: list[str], exact: Column | None = None) -> DataFrame:
    """Exact sums of the finite doubles in ``value`` per group of ``keys``, one
    row for each band of numbers that the group has.

    ``exact`` may give the same number as a decimal read from its text.  Sums of
    smaller groups can be added to those of larger ones by ``add_sums`` and
    turned into means by ``means_of_sums``.
    """
    value = F.col("value")
    plain = F.when(F.abs(value) < PLAIN_BELOW, (value if exact is None else exact).try_cast(EXACT_DECIMAL))
    is_plain = F.coalesce(plain.cast("double") == value, F.lit(False))
    band = F.when(~is_plain, F.floor(F.log10(F.abs(value)) / BAND_DIGITS).cast("int"))
    return (
        rows.where(value.isNotNull())
        .select(*keys, "value", plain.alias("_plain"), band.alias("_band"))
        .groupBy(*keys, "_band")
        .agg(
            F.sum(F.when(F.col("_band").isNull(), F.col("_plain"))).alias("_plain"),
            F.sum(F.when(F.col("_band").isNotNull(), _scaled(value, F.col("_band")))).alias("_scaled"),
            F.count(F.lit(1)).alias("_n"),
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
        )
    )


def add_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``exact_sums`` added up for the groups of fewer ``keys``."""
    totals = [F.sum(c).alias(c) for c in ("_plain", "_scaled", "_n")]
    return sums.groupBy(*keys, "_band").agg(*totals, F.min("_min").alias("_min"), F.max("_max").alias("_max"))


def means_of_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The columns of ``group_means`` from the sums of the same ``keys``."""
    bands = F.collect_list(F.when(F.col("_band").isNotNull(), F.struct("_band", "_scaled")))
    groups = sums.groupBy(*keys).agg(
        F.max("_plain").alias("_plain"),
        F.sort_array(bands, asc=False).alias("_bands"),
        F.sum("_n").alias("n_values"),
        F.min("_min").alias("min_value"),
        F.max("_max").alias("max_value"),
    )
    count, plain_sum = F.col("n_values"), F.coalesce(F.col("_plain").cast("double"), F.lit(0.0))

    def amount(part: Column, digits: int = 0) -> Column:
        power = (part["_band"] * BAND_DIGITS - digits).cast("string")
        return F.concat(part["_scaled"].cast("string"), F.lit("E"), power).cast("double")

    def added(start: Column, term) -> Column:
        return F.aggregate("_bands", F.lit(0.0), lambda total, part: total + term(part)) + start

    total = added(plain_sum, amount)
    # A sum may leave the range of doubles although its mean does not.
    far_mean = added(plain_sum / count / 1e10, lambda part: amount(part, 10) / count) * 1e10
    return groups.select(
        *keys,
        count,
        "min_value",
        "max_value",
        total.alias("sum_value"),
        F.when(F.abs(total) < float("inf"), total / count).otherwise(far_mean).alias("mean_value"),
        F.when(F.size("_bands") == 0, F.col("_plain")).alias("_sum"),
    )


def group_means(rows: DataFrame, keys: list[str], exact: Column | None = None) -> DataFrame:
    """Sums and means of the finite doubles in ``value`` per group of ``keys``.

    ``exact`` may give the same number as a decimal read from its text.  Returns
    the keys with ``n_values``, ``min_value``, ``max_value``, ``mean_value``,
    ``sum_value`` and, for exact rounding, ``_sum``: the decimal sum, NULL where
    a group has numbers outside the plain range.  Groups without a number have
    no row.  Partial sums are built before each shuffle, so a group of any size
    sends a few rows per task.
    """
    return means_of_sums(exact_sums(rows, keys, exact), keys)


def rounded_group_means(rows: DataFrame, keys: list[str], exact: Column | None = None, digits: int = 1) -> DataFrame:
    """Per group, the mean rounded half away from zero, as ``value``."""
    return rounded_means_of_sums(exact_sums(rows, keys, exact), keys, digits)


def rounded_means_of_sums(sums: DataFrame, keys: list[str], digits: int = 1) -> DataFrame:
    """``rounded_group_means`` from the sums of the same ``keys``."""
    means = means_of_sums(sums, keys)
    rounded = F.round("mean_value", digits)
    return means.select(
        *keys,
        F.when(F.col("_sum").isNotNull(), rounded_mean_of("_sum", "n_values", digits))
        .when(rounded == 0, F.lit(0.0))
        .otherwise(rounded)
        .alias("value"),
    )
