"""Left joins that attach entity and series metadata to long rows.

Both joins match on two key parts at once (code and name), exactly, with a
NULL key part matching a NULL key part.  Duplicate dimension keys fan rows out
and missing keys leave the attributes NULL, as a plain left join does.
The dimension side is projected to the columns it contributes, then broadcast
only after its row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import broadcast_if_small, reliable_checkpoint

ENTITY_KEYS = ("country_code", "country_name")
ENTITY_ATTRIBUTES = ("capital_city", "region", "income_group", "lending_category")
SERIES_KEYS = ("series_code", "series_name")
SERIES_ATTRIBUTES = ("topic", "definition")
SOURCE_FILE = "source_file"


def sheet_keys(sheet: DataFrame, keys: Sequence[str]) -> tuple[str, ...]:
    """The join keys of an entity or series sheet.

    A sheet that names the ``source_file`` of its rows, as those of workbooks
    do, describes the lines of that file only.
    """
    return (*keys, SOURCE_FILE) if SOURCE_FILE in sheet.columns else tuple(keys)


def left_join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    broadcast: bool | None = None,
) -> DataFrame:
    """Attach ``attributes`` of ``dimension`` to ``facts`` by a null-safe left
    equi-join on all ``keys``.

    ``broadcast=None`` broadcasts after a row-count check; ``True`` forces and
    ``False`` forbids the hint.
    """
    renamed = {k: f"_dim_{k}" for k in keys}
    dim = dimension.select(*[F.col(k).alias(renamed[k]) for k in keys], *attributes)
    if broadcast is None:
        dim = broadcast_if_small(dim)
    elif broadcast:
        dim = F.broadcast(dim)
    condition = None
    for k in keys:
        clause = facts[k].eqNullSafe(dim[renamed[k]])
        condition = clause if condition is None else condition & clause
    joined = facts.join(dim, condition, "left")
    return joined.drop(*renamed.values())


def join_country(facts: DataFrame, entities: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Add capital city, region, income group and lending category."""
    return left_join_dimension(facts, entities, sheet_keys(entities, ENTITY_KEYS), ENTITY_ATTRIBUTES, broadcast)


def join_series(facts: DataFrame, series: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Add topic and definition; other series-sheet columns are not carried."""
    return left_join_dimension(facts, series, sheet_keys(series, SERIES_KEYS), SERIES_ATTRIBUTES, broadcast)


def polarity_flags(polarity: DataFrame) -> DataFrame:
    """``(series_name, high_value_is_bad)`` for names listed as high-is-bad.

    A name listed more than once counts as high-is-bad if any entry says so.
    """
    return polarity.groupBy("series_name").agg(F.bool_or(F.col("high_is_bad")).alias("high_value_is_bad"))


def flag_polarity(df: DataFrame, polarity: DataFrame, name_col: str = "series_name") -> DataFrame:
    """Add ``high_value_is_bad``: true when the polarity table lists the exact
    series name as high-is-bad, false otherwise (never NULL)."""
    flags = polarity_flags(polarity).select(
        F.col("series_name").alias("_polarity_name"), F.col("high_value_is_bad").alias("_flag")
    )
    joined = df.join(broadcast_if_small(flags), F.col(name_col) == F.col("_polarity_name"), "left")
    return joined.withColumn("high_value_is_bad", F.coalesce(F.col("_flag"), F.lit(False))).drop(
        "_polarity_name", "_flag"
    )


def index_rows(dimension: DataFrame, id_col: str = "_row_id") -> DataFrame:
    """The dimension with a unique id per row, materialised once so every
    later join sees the same ids.  Lets wide text columns leave a plan early
    and come back by id after the expensive steps."""
    return reliable_checkpoint(dimension.withColumn(id_col, F.monotonically_increasing_id()))
