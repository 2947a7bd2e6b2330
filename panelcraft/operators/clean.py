"""Filters: numeric cells, missing values, aggregate split and group routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.cells import cell_number, is_finite, is_numeric, lenient_number
from panelcraft.session import broadcast_if_small

# Region text that marks an aggregate entity (exact, case-sensitive).
AGGREGATE_MARKER = "Aggregates"


def keep_numeric(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose cell text is a finite number; the column stays text."""
    return df.where(is_numeric(value_col))


def with_number(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Replace the cell text by its number as double (NULL when not numeric)."""
    return df.withColumn(value_col, cell_number(value_col))


def drop_missing(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse leniently (NaN and infinity spellings included) and keep rows
    whose number is neither NULL, NaN nor infinite; value becomes a double."""
    parsed = df.withColumn(value_col, lenient_number(value_col))
    return parsed.where(is_finite(value_col))


def aggregate_flag(region_col: str = "region", marker: str = AGGREGATE_MARKER):
    """True exactly when the region equals the marker; NULL region gives false."""
    return F.col(region_col).eqNullSafe(F.lit(marker))


def split_aggregates(df: DataFrame, region_col: str = "region", marker: str = AGGREGATE_MARKER):
    """``(countries, aggregates)``: rows go to the aggregate side only when the
    region equals the marker, so entities without metadata count as countries."""
    flag = aggregate_flag(region_col, marker)
    return df.where(~flag), df.where(flag)


def label_sides(df: DataFrame, region_col: str = "region", marker: str = AGGREGATE_MARKER) -> DataFrame:
    """Add ``side``: 'aggregate' or 'country'."""
    flag = aggregate_flag(region_col, marker)
    return df.withColumn("side", F.when(flag, F.lit("aggregate")).otherwise(F.lit("country")))


def route_groups(aggregates: DataFrame, groups: DataFrame, name_col: str = "country_name") -> DataFrame:
    """Keep aggregate rows whose entity name is a listed group and add its
    ``group_kind``; names, not codes, decide.  The group list is a small
    parameter table, broadcast after a row-count check."""
    kinds = groups.select(F.col("group_name").alias("_group_name"), "group_kind").dropDuplicates(["_group_name"])
    routed = aggregates.join(
        broadcast_if_small(kinds), F.col(name_col) == F.col("_group_name"), "inner"
    )
    return routed.drop("_group_name")


def group_members(aggregates: DataFrame, groups: DataFrame, kind: str, name_col: str = "country_name") -> DataFrame:
    """Aggregate rows of the groups of one kind ('income' or 'region')."""
    names = groups.where(F.col("group_kind") == kind).select(F.col("group_name").alias("_group_name")).distinct()
    return aggregates.join(broadcast_if_small(names), F.col(name_col) == F.col("_group_name"), "left_semi")
