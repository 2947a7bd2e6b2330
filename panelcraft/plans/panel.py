"""The panel pipeline: long rows, numeric observations and the four outputs.

    wide sheet -> unpivot -> left join entities -> left join series
      |- country side  -> numeric -> mean per (series, country) -> score   map_data
      |                           '- score per (year, series)              country_year
      '- aggregate side -> numeric -> income groups                        agg_income_level
                                   '- region groups                        agg_region
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.cells import EXACT_DECIMAL, is_numeric
from panelcraft.operators.clean import AGGREGATE_MARKER, aggregate_flag, group_members
from panelcraft.operators.enrich import (
    ENTITY_KEYS,
    SERIES_KEYS,
    SOURCE_FILE,
    index_rows,
    join_country,
    join_series,
    sheet_keys,
)
from panelcraft.operators.means import group_means, rounded_group_means
from panelcraft.operators.ranking import directional_percentile, join_on, largest_group
from panelcraft.operators.reshape import SHEET_ID_COLUMNS, unpivot_years
from panelcraft.operators.schema import declared_schema, conform_schema
from panelcraft.session import broadcast_if_small, reliable_checkpoint, store

LONG_COLUMNS = (
    "country_code",
    "country_name",
    "series_code",
    "series_name",
    "scale",
    "decimals",
    "year",
    "value",
    "capital_city",
    "region",
    "income_group",
    "lending_category",
    "topic",
    "definition",
)

# A row of the map; entities that share a name share their rows.
MAP_KEYS = ("series_name", "country_name")

CELL_KEYS = ("country_code", "country_name", "series_code", "series_name", "source_file")

NUMERIC_COLUMNS = (
    "country_code",
    "country_name",
    "series_code",
    "series_name",
    "year",
    "value",
    "capital_city",
    "region",
    "income_group",
    "lending_category",
    "topic",
    "definition",
)


def panel_long(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """One row per sheet line and year, with entity and series attributes.

    Nothing is trimmed, parsed or deduplicated.  Both joins are broadcast hash
    joins when the sheets pass the size check, so the fact rows are never
    shuffled here.
    """
    long = unpivot_years(wide)
    enriched = join_series(join_country(long, entities), series)
    return enriched.select(*LONG_COLUMNS)


def numeric_cells(wide: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """The numeric cells of the data sheet: ``keys``, ``year``, ``value`` as
    double and ``value_exact`` as decimal.

    Cells that were parsed before pass unchanged, so every output below takes
    either the sheet or the cells that ``store_cells`` keeps of it.  Rows with a
    ``year`` are taken as unpivoted already.
    """
    if dict(wide.dtypes).get("value") == "double":
        return wide
    ids = (*SHEET_ID_COLUMNS, *[k for k in keys if k not in SHEET_ID_COLUMNS])
    long = wide if "year" in wide.columns else unpivot_years(wide, ids, keep_ids=keys)
    cells = long.where(is_numeric("value"))
    # Every remaining cell is numeric, so the number needs no second test.
    number = F.col("value").try_cast("double")
    return cells.select(
        *keys,
        "year",
        F.when(number == 0.0, F.lit(0.0)).otherwise(number).alias("value"),
        F.col("value").try_cast(EXACT_DECIMAL).alias("value_exact"),
    )


def store_cells(wide: DataFrame) -> DataFrame:
    """Parse the data sheet once and return its stored numeric cells, for jobs
    that build several outputs from them."""
    return store(numeric_cells(wide), "cells")


def numeric_rows(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Numeric long rows with ``value`` as double, ``value_exact`` as decimal,
    display hints dropped and ``is_aggregate`` set."""
    rows = join_series(join_country(numeric_cells(wide), entities), series)
    return rows.select(*NUMERIC_COLUMNS, "value_exact", aggregate_flag("region", AGGREGATE_MARKER).alias("is_aggregate"))


def panel_numeric(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Typed, cleaned long observations marked as aggregate or country side."""
    return numeric_rows(wide, entities, series).drop("value_exact")


def country_rows(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Numeric rows on the country side (region not exactly the marker)."""
    return numeric_rows(wide, entities, series).where(~F.col("is_aggregate")).drop("is_aggregate")


def country_numbers(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """The numbers behind the map's means, each with its year and source file."""
    rows = join_series(join_country(numeric_cells(wide), entities), series)
    return rows.where(~aggregate_flag("region", AGGREGATE_MARKER)).select(*MAP_KEYS, "year", "source_file", "value", "value_exact")


def country_means(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """The rounded mean of the country-side numbers per series and country name."""
    return rounded_group_means(country_rows(wide, entities, series), ["series_name", "country_name"], F.col("value_exact"))


def mean_by_group(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Unrounded mean and count of country-side numbers per series and country name."""
    means = group_means(country_rows(wide, entities, series), ["series_name", "country_name"], F.col("value_exact"))
    return means.select("country_name", "series_name", F.col("mean_value").alias("value"), "n_values")


def rounded_mean(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Per series and country name, the mean rounded half away from zero to 0.1."""
    means = country_means(wide, entities, series)
    return means.select("country_name", "series_name", "value")


def map_data(
    wide: DataFrame,
    entities: DataFrame,
    series: DataFrame,
    polarity: DataFrame,
    strategy: str = "auto",
) -> DataFrame:
    """Per country and series name: the rounded all-years mean and its 0-100
    direction-aware percentile among countries of the same series."""
    means = country_means(wide, entities, series)
    if strategy != "window":
        # One row per (series, country): small next to the rows it summarises.
        # Materialising it keeps the ranking passes from re-reading the sheet.
        means = reliable_checkpoint(means)
    scored = directional_percentile(means, polarity, ["series_name"], strategy=strategy)
    return conform_schema(scored, declared_schema("map_data"))


def country_year(
    wide: DataFrame,
    entities: DataFrame,
    series: DataFrame,
    polarity: DataFrame,
    strategy: str = "auto",
) -> DataFrame:
    """Every country-side numeric observation with its score among countries
    of the same year and series (numbers ranked, not text)."""
    rows, complete = country_year_parts(wide, entities, series, polarity, strategy)
    return conform_schema(complete(rows), declared_schema("country_year"))


def country_year_parts(
    wide: DataFrame,
    entities: DataFrame,
    series: DataFrame,
    polarity: DataFrame,
    strategy: str = "auto",
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``country_year`` as compact scored rows and the step that completes them.

    The compact rows have numbers for their entity and series, and the region as
    text.  The step attaches the names, codes and attributes.  These texts are far
    longer than the rest of a row, so a job that moves rows before it writes them
    completes them last.
    """
    countries, indicators = country_catalog(wide, entities), series_catalog(wide, series)
    lines = catalogued_lines(wide, entities, series, countries, indicators)
    bound = largest_series(lines) if strategy == "auto" else None
    bad = join_on(polarity, indicators.select("series_name", "_name").distinct(), ["series_name"])
    scored = directional_percentile(
        numeric_cells(lines, CATALOG_KEYS).select(*CATALOG_KEYS, "year", "value"),
        bad.select(F.col("_name").alias("series_name"), "high_is_bad"),
        ["year", "_name"],
        name_col="_name",
        strategy=strategy,
        group_size_bound=bound,
    )

    def complete(rows: DataFrame) -> DataFrame:
        named = join_on(rows, broadcast_if_small(countries.drop("region", SOURCE_FILE)), ["_entity_row"])
        return join_on(named, broadcast_if_small(indicators.drop("_name", SOURCE_FILE)), ["_series_row"])

    return scored.drop("_name"), complete


# What a catalogued line has in place of its texts: the rows of its entity and
# series in the catalogs, a number for the series name, and the region.
CATALOG_KEYS = ("_entity_row", "_series_row", "_name", "region")


def country_catalog(wide: DataFrame, entities: DataFrame) -> DataFrame:
    """The countries of the sheet with their attributes, numbered by ``_entity_row``.

    A country that the entity sheet lists several times has a row for each."""
    found = join_country(wide.select(*sheet_keys(entities, ENTITY_KEYS)).distinct(), entities)
    return index_rows(found.where(~aggregate_flag("region", AGGREGATE_MARKER)), "_entity_row")


def series_catalog(wide: DataFrame, series: DataFrame) -> DataFrame:
    """The series of the sheet with topic and definition, numbered by
    ``_series_row``; series of one name share the number ``_name``."""
    indexed = index_rows(join_series(wide.select(*sheet_keys(series, SERIES_KEYS)).distinct(), series), "_series_row")
    names = indexed.groupBy("series_name").agg(F.min("_series_row").alias("_name"))
    return join_on(indexed, names, ["series_name"])


def country_lines(wide: DataFrame, entities: DataFrame) -> DataFrame:
    """The sheet's lines of entities on the country side, each once."""
    keys = sheet_keys(entities, ENTITY_KEYS)
    countries = join_country(wide.select(*keys).distinct(), entities).where(~aggregate_flag("region", AGGREGATE_MARKER))
    return join_on(wide, broadcast_if_small(countries.select(*keys).distinct()), keys, "left_semi")


def catalogued_lines(
    wide: DataFrame, entities: DataFrame, series: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """The sheet's country-side lines, or parsed cells, with ``CATALOG_KEYS``.

    Lines are matched before they are unpivoted, once for all their years."""
    entity_keys, series_keys = sheet_keys(entities, ENTITY_KEYS), sheet_keys(series, SERIES_KEYS)
    known = join_on(wide, broadcast_if_small(countries.select(*entity_keys, "_entity_row", "region")), entity_keys)
    return join_on(known, broadcast_if_small(indicators.select(*series_keys, "_series_row", "_name")), series_keys)


def largest_series(lines: DataFrame) -> int:
    """An upper bound on the rows of any (year, series name) group: the most
    lines of one name or, of parsed cells, the most in one year."""
    return largest_group(lines, ["_name", "year"] if "year" in lines.columns else ["_name"])


def series_year_group_bound(wide: DataFrame, entities: DataFrame, series: DataFrame) -> int:
    """An upper bound on the rows of any (year, series) group of country rows.

    A sheet line adds at most one cell per year, times its entity and series
    matches, so the bound is the most lines of one series name (or, of parsed
    cells, the most in one year) times the most copies of one key in each sheet.
    Counting them reads one or two columns, far less than measuring the groups
    themselves.
    """
    group = ["series_name", "year"] if "year" in wide.columns else ["series_name"]
    return largest_group(wide, group) * _max_key_copies(entities, sheet_keys(entities, ENTITY_KEYS)) * _max_key_copies(series, sheet_keys(series, SERIES_KEYS))


def _max_key_copies(sheet: DataFrame, keys) -> int:
    return max(1, largest_group(sheet, keys))


def aggregate_group_rows(
    wide: DataFrame, entities: DataFrame, series: DataFrame, groups: DataFrame, kind: str
) -> DataFrame:
    """Numeric aggregate rows of the listed groups of one kind, taken as given.

    Only lines whose entity key is listed as an aggregate can produce such
    rows, so the sheet is narrowed to them (a semi join with the small set of
    aggregate keys) before the unpivot and the cell parsing.
    """
    keys = sheet_keys(entities, ENTITY_KEYS)
    aggregate_keys = entities.where(aggregate_flag("region", AGGREGATE_MARKER)).select(*keys).distinct()
    lines = join_on(wide, broadcast_if_small(aggregate_keys), keys, "left_semi")
    aggregates = numeric_rows(lines, entities, series).where(F.col("is_aggregate"))
    members = group_members(aggregates, groups, kind)
    name = "agg_income_level" if kind == "income" else "agg_region"
    return conform_schema(members, declared_schema(name))


def agg_income_level(wide, entities, series, groups) -> DataFrame:
    """Numeric observations of the income-group aggregates."""
    return aggregate_group_rows(wide, entities, series, groups, "income")


def agg_region(wide, entities, series, groups) -> DataFrame:
    """Numeric observations of the region-group aggregates."""
    return aggregate_group_rows(wide, entities, series, groups, "region")


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect): independent statements of what the panel queries return.  The
# tables are registered as views under their own names.  Tests run these
# statements and compare them with the Spark plans above.

NUMERIC_SQL = (
    "coalesce(regexp_full_match({v}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
    " AND isfinite(TRY_CAST({v} AS DOUBLE)), false)"
)

PANEL_LONG_CTE = """
long_raw AS (
  SELECT * FROM indicator_wide
  UNPIVOT INCLUDE NULLS (value FOR year_header IN (COLUMNS('^y[0-9]{4}$')))
),
long AS (
  SELECT l.country_code, l.country_name, l.series_code, l.series_name, l.scale, l.decimals,
         CAST(substr(l.year_header, 2, 4) AS INTEGER) AS year, l.value,
         e.capital_city, e.region, e.income_group, e.lending_category, s.topic, s.definition,
         l.source_file
  FROM long_raw l
  LEFT JOIN entity_sheet e
    ON l.country_code IS NOT DISTINCT FROM e.country_code AND l.country_name IS NOT DISTINCT FROM e.country_name
  LEFT JOIN series_sheet s
    ON l.series_code IS NOT DISTINCT FROM s.series_code AND l.series_name IS NOT DISTINCT FROM s.series_name
),
num AS (
  SELECT country_code, country_name, series_code, series_name, year,
         CASE WHEN TRY_CAST(value AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS value,
         TRY_CAST(trim(value) AS DECIMAL(38,10)) AS value_exact,
         capital_city, region, income_group, lending_category, topic, definition,
         coalesce(region = 'Aggregates', false) AS is_aggregate, source_file, scale, decimals
  FROM long WHERE """ + NUMERIC_SQL.format(v="value") + """
),
polarity AS (
  SELECT series_name, bool_or(high_is_bad) AS bad FROM score_polarity GROUP BY series_name
)"""

# Exact half-away-from-zero rounding of sum / n to one decimal, in integers.
ROUNDED_MEAN_SQL = (
    "(CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
    "((CAST(abs({s}) * 10000000000 AS HUGEINT) * 20 + {n} * 10000000000) // ({n} * 20000000000)) / 10.0"
)

# Direction-aware score from lt (smaller rows), cnt (group rows) and bad (flag).
SCORE_SQL = """CASE WHEN cnt = 1 THEN (CASE WHEN bad THEN 100.0 ELSE 0.0 END)
       ELSE ((2000 * (CASE WHEN bad THEN cnt - 1 - lt ELSE lt END) + (cnt - 1)) // (2 * (cnt - 1))) / 10.0 END"""

PANEL_LONG_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, scale, decimals, year, value,
       capital_city, region, income_group, lending_category, topic, definition FROM long"""

PANEL_NUMERIC_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, year, value, capital_city, region,
       income_group, lending_category, topic, definition, is_aggregate FROM num"""

ROUNDED_MEAN_TABLE_SQL = "WITH " + PANEL_LONG_CTE + """,
sums AS (SELECT series_name, country_name, sum(value_exact) AS s, count(*) AS n
         FROM num WHERE NOT is_aggregate GROUP BY series_name, country_name)
SELECT country_name, series_name, """ + ROUNDED_MEAN_SQL.format(s="s", n="n") + """ AS value FROM sums"""

MEAN_BY_GROUP_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_name, series_name, CAST(sum(value_exact) / count(*) AS DOUBLE) AS value, count(*) AS n_values
FROM num WHERE NOT is_aggregate GROUP BY series_name, country_name"""

MAP_DATA_SQL = "WITH " + PANEL_LONG_CTE + """,
sums AS (SELECT series_name, country_name, sum(value_exact) AS s, count(*) AS n
         FROM num WHERE NOT is_aggregate GROUP BY series_name, country_name),
means AS (SELECT series_name, country_name, """ + ROUNDED_MEAN_SQL.format(s="s", n="n") + """ AS value FROM sums),
ranked AS (
  SELECT m.*, rank() OVER (PARTITION BY m.series_name ORDER BY m.value) - 1 AS lt,
         count(*) OVER (PARTITION BY m.series_name) AS cnt, coalesce(p.bad, false) AS bad
  FROM means m LEFT JOIN polarity p ON m.series_name = p.series_name)
SELECT country_name, series_name, value, """ + SCORE_SQL + """ AS value_percentile FROM ranked"""

COUNTRY_YEAR_SQL = "WITH " + PANEL_LONG_CTE + """,
ranked AS (
  SELECT n.*, rank() OVER (PARTITION BY n.year, n.series_name ORDER BY n.value) - 1 AS lt,
         count(*) OVER (PARTITION BY n.year, n.series_name) AS cnt, coalesce(p.bad, false) AS bad
  FROM num n LEFT JOIN polarity p ON n.series_name = p.series_name WHERE NOT n.is_aggregate)
SELECT country_code, country_name, series_code, series_name, year, value, capital_city, region,
       income_group, lending_category, topic, definition, """ + SCORE_SQL + """ AS value_percentile FROM ranked"""

_AGG_GROUP_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, year, value, capital_city, region,
       income_group, lending_category, topic, definition
FROM num WHERE is_aggregate
  AND country_name IN (SELECT group_name FROM entity_groups WHERE group_kind = '@KIND@')"""

AGG_INCOME_LEVEL_SQL = _AGG_GROUP_SQL.replace("@KIND@", "income")
AGG_REGION_SQL = _AGG_GROUP_SQL.replace("@KIND@", "region")

UNPIVOT_YEARS_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, scale, decimals, source_file,
       CAST(substr(year_header, 2, 4) AS INTEGER) AS year, value FROM long_raw"""

JOIN_COUNTRY_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT l.country_code, l.country_name, l.series_code, l.series_name, l.scale, l.decimals, l.source_file,
       CAST(substr(l.year_header, 2, 4) AS INTEGER) AS year, l.value,
       e.capital_city, e.region, e.income_group, e.lending_category
FROM long_raw l LEFT JOIN entity_sheet e
  ON l.country_code IS NOT DISTINCT FROM e.country_code AND l.country_name IS NOT DISTINCT FROM e.country_name"""

JOIN_SERIES_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT l.country_code, l.country_name, l.series_code, l.series_name, l.scale, l.decimals, l.source_file,
       CAST(substr(l.year_header, 2, 4) AS INTEGER) AS year, l.value, s.topic, s.definition
FROM long_raw l LEFT JOIN series_sheet s
  ON l.series_code IS NOT DISTINCT FROM s.series_code AND l.series_name IS NOT DISTINCT FROM s.series_name"""

_LONG_SELECT = """country_code, country_name, series_code, series_name, scale, decimals, year, value,
       capital_city, region, income_group, lending_category, topic, definition"""

KEEP_NUMERIC_SQL = "WITH " + PANEL_LONG_CTE + "\nSELECT " + _LONG_SELECT + " FROM long WHERE " + NUMERIC_SQL.format(v="value")

DROP_MISSING_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, scale, decimals, year,
       CASE WHEN TRY_CAST(value AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS value,
       capital_city, region, income_group, lending_category, topic, definition
FROM long WHERE """ + NUMERIC_SQL.format(v="value")

SPLIT_AGGREGATES_SQL = "WITH " + PANEL_LONG_CTE + "\nSELECT " + _LONG_SELECT + """,
       CASE WHEN region = 'Aggregates' THEN 'aggregate' ELSE 'country' END AS side FROM long"""

ROUTE_GROUPS_SQL = "WITH " + PANEL_LONG_CTE + "\nSELECT " + _LONG_SELECT.replace("country_code,", "l.country_code,", 1) + """,
       g.group_kind
FROM long l JOIN entity_groups g ON l.country_name = g.group_name WHERE l.region = 'Aggregates'"""

DROP_COLUMNS_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, year, value, capital_city, region,
       income_group, lending_category, topic, definition FROM long"""

STAGE_AS_TEXT_SQL = "WITH " + PANEL_LONG_CTE + "\nSELECT " + _LONG_SELECT.replace(
    "year,", "CAST(year AS VARCHAR) AS year,"
) + " FROM long"

CONFORM_SCHEMA_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_code, series_name, year,
       CASE WHEN TRY_CAST(value AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS value,
       capital_city, region, income_group, lending_category, topic, definition,
       CAST(NULL AS DOUBLE) AS value_percentile
FROM long WHERE """ + NUMERIC_SQL.format(v="value")

SELECT_COLUMNS_SQL = "SELECT series_code, series_name, topic, definition FROM series_sheet"

SCAN_ENTITY_SHEET_SQL = "SELECT * FROM entity_sheet"

PERCENT_RANK_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, country_name, series_name, year, value,
       CASE WHEN count(*) OVER w = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY year, series_name ORDER BY value) - 1) / (count(*) OVER w - 1) END AS pct_rank
FROM num WHERE NOT is_aggregate
WINDOW w AS (PARTITION BY year, series_name)"""

FLAG_POLARITY_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT n.series_name, coalesce(p.bad, false) AS high_value_is_bad
FROM (SELECT DISTINCT series_name FROM indicator_wide) n LEFT JOIN polarity p ON n.series_name = p.series_name"""

DIRECTIONAL_PERCENTILE_SQL = "WITH " + PANEL_LONG_CTE + """,
ranked AS (
  SELECT n.*, rank() OVER (PARTITION BY n.year, n.series_name ORDER BY n.value) - 1 AS lt,
         count(*) OVER (PARTITION BY n.year, n.series_name) AS cnt, coalesce(p.bad, false) AS bad
  FROM num n LEFT JOIN polarity p ON n.series_name = p.series_name WHERE NOT n.is_aggregate)
SELECT country_name, series_name, year, value, """ + SCORE_SQL + """ AS value_percentile FROM ranked"""

READ_COUNTRY_YEAR_SLICE_SQL = (
    "SELECT * FROM (" + COUNTRY_YEAR_SQL + ") WHERE year = 2010 AND region = 'Island Arc'"
)
