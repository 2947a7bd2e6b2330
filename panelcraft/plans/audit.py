"""Checks of the sheets before and during loading: layout, join coverage,
duplicate keys, ambiguous names, junk cells and data coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.functions.cells import is_numeric
from panelcraft.operators.clean import AGGREGATE_MARKER, aggregate_flag
from panelcraft.operators.enrich import ENTITY_KEYS, SERIES_KEYS, join_country, join_series
from panelcraft.operators.means import group_means
from panelcraft.operators.ranking import join_on
from panelcraft.operators.reshape import header_report, unpivot_years, year_columns
from panelcraft.plans.panel import NUMERIC_SQL, PANEL_LONG_CTE, country_rows
from panelcraft.session import broadcast_if_small, shuffle_partitions


def validate_year_headers(wide: DataFrame) -> DataFrame:
    """Column report of the data sheet; raises ``SheetLayoutError`` when an
    identifier is missing or a data column is not ``y`` and four digits."""
    year_columns(wide)
    return header_report(wide)


def _unmatched_keys(facts: DataFrame, sheet: DataFrame, keys: tuple[str, str]) -> DataFrame:
    code, _ = keys
    lines = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"))
    listed = broadcast_if_small(sheet.select(*keys).distinct())
    unmatched = join_on(lines, listed, list(keys), "left_anti")
    codes = broadcast_if_small(sheet.select(code).distinct().withColumn("code_known", F.lit(True)))
    flagged = join_on(unmatched, codes, [code], "left")
    return flagged.select(*keys, "lines", F.coalesce("code_known", F.lit(False)).alias("code_known"))


def unmatched_entities(wide: DataFrame, entities: DataFrame) -> DataFrame:
    """Entity keys of the data sheet with no exact (code, name) match."""
    return _unmatched_keys(wide, entities, ENTITY_KEYS)


def unmatched_series(wide: DataFrame, series: DataFrame) -> DataFrame:
    """Series keys of the data sheet with no exact (code, name) match."""
    return _unmatched_keys(wide, series, SERIES_KEYS)


def _duplicates(sheet: DataFrame, label: str, keys: tuple[str, str]) -> DataFrame:
    code, name = keys
    whole_row = F.struct(*[F.col(c) for c in sheet.columns])
    counted = sheet.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("_versions")
    )
    return counted.where(F.col("copies") >= 2).select(
        F.lit(label).alias("sheet"),
        F.col(code).alias("code"),
        F.col(name).alias("name"),
        F.col("copies").cast("long"),
        (F.col("_versions") == 1).alias("identical"),
    )


def duplicate_dimension_keys(entities: DataFrame, series: DataFrame) -> DataFrame:
    """Keys listed two or more times in the entity or series sheet."""
    return _duplicates(entities, "entity", ENTITY_KEYS).unionByName(_duplicates(series, "series", SERIES_KEYS))


def ambiguous_entity_names(wide: DataFrame, entities: DataFrame) -> DataFrame:
    """Country-side entity names carried by two or more codes.

    Lines are counted per entity key first, so each sheet line counts once
    whatever its years or fan-out; a key is on the country side when any of
    its entity rows (or its missing match) is.
    """
    lines = wide.groupBy(*ENTITY_KEYS).agg(F.count(F.lit(1)).alias("lines"))
    regions = broadcast_if_small(entities.select(*ENTITY_KEYS, "region"))
    sided = join_on(lines, regions, list(ENTITY_KEYS), "left")
    keys = sided.groupBy(*ENTITY_KEYS, "lines").agg(
        F.bool_or(~aggregate_flag("region", AGGREGATE_MARKER)).alias("_country")
    )
    country = keys.where("_country")
    named = country.groupBy("country_name").agg(
        F.count_distinct("country_code").alias("codes"), F.sum("lines").alias("lines")
    )
    return named.where(F.col("codes") >= 2).select(
        "country_name", F.col("codes").cast("long"), F.col("lines").cast("long")
    )


def bad_cells(wide: DataFrame) -> DataFrame:
    """Every non-NULL, non-numeric year cell with its address."""
    cells = unpivot_years(wide, keep_ids=["source_file", "country_code", "series_code"])
    bad = cells.where(F.col("value").isNotNull() & ~is_numeric("value"))
    return bad.select("source_file", "country_code", "series_code", "year", F.col("value").alias("cell_text"))


def bad_cell_profile(wide: DataFrame) -> DataFrame:
    """How often each non-numeric cell text occurs, and in how many series."""
    return bad_cells(wide).groupBy("cell_text").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("series_code").alias("series")
    ).select("cell_text", F.col("cells").cast("long"), F.col("series").cast("long"))


def coverage_series_year(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Numeric country-side cells and distinct reporting entities per series and year.

    The cells are counted per history first, a column for each year, so that no
    task holds a row for every cell.
    """
    years = year_columns(wide)
    if not years:
        return unpivot_years(wide).selectExpr("series_code", "year", "0L as cells", "0L as entities")
    lines = join_series(join_country(wide, entities), series).where(~aggregate_flag("region"))
    numeric = lines.select("series_code", "country_code", *[is_numeric(F.col(name).cast("string")).cast("int").alias(name) for name, _ in years])
    dealt = numeric.repartition(shuffle_partitions(wide.sparkSession), "series_code", "country_code")
    histories = dealt.groupBy("series_code", "country_code").agg(*[F.sum(name).alias(name) for name, _ in years])
    reporting = [F.count(F.when(F.col(name) > 0, F.col("country_code"))).alias(f"entities_{name}") for name, _ in years]
    totals = histories.groupBy("series_code").agg(*[F.sum(name).alias(name) for name, _ in years], *reporting)
    rows = [
        F.struct(F.lit(year).alias("year"), F.col(name).alias("cells"), F.col(f"entities_{name}").alias("entities"))
        for name, year in years
    ]
    return totals.select("series_code", F.inline(F.array(*rows))).where(F.col("cells") > 0)


def entity_coverage(wide: DataFrame, entities: DataFrame, series: DataFrame) -> DataFrame:
    """Per country-side entity: series with data, first and last year, cells."""
    rows = country_rows(wide, entities, series)
    return rows.groupBy("country_code").agg(
        F.count_distinct("series_code").cast("long").alias("series_with_data"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("long").alias("cells"),
    )


def first_last_year(wide: DataFrame) -> DataFrame:
    """Per entity code and series code: first and last year with a number."""
    years = year_columns(wide)
    # One row per line is grouped, not one per cell.
    has_number = [F.max(is_numeric(F.col(name).cast("string"))).alias(name) for name, _ in years]
    histories = wide.groupBy("country_code", "series_code").agg(F.count(F.lit(1)).alias("_lines"), *has_number)
    present = F.array_compact(F.array(*[F.when(F.col(name), F.lit(year)) for name, year in years]).cast("array<int>"))
    spans = histories.select("country_code", "series_code", present.alias("_years")).where(F.size("_years") > 0)
    return spans.select(
        "country_code",
        "series_code",
        F.array_min("_years").alias("first_year"),
        F.array_max("_years").alias("last_year"),
        F.size("_years").alias("years_with_data"),
    )


# ---------------------------------------------------------------------------
# Check SQL (DuckDB dialect), an independent statement for the checks above.

_UNMATCHED_SQL = """
WITH lines AS (SELECT {code}, {name}, count(*) AS lines FROM indicator_wide GROUP BY {code}, {name})
SELECT l.{code}, l.{name}, l.lines,
       EXISTS (SELECT 1 FROM {sheet} s WHERE s.{code} = l.{code}) AS code_known
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM {sheet} s WHERE s.{code} IS NOT DISTINCT FROM l.{code}
                                           AND s.{name} IS NOT DISTINCT FROM l.{name})"""

UNMATCHED_ENTITIES_SQL = _UNMATCHED_SQL.format(code="country_code", name="country_name", sheet="entity_sheet")
UNMATCHED_SERIES_SQL = _UNMATCHED_SQL.format(code="series_code", name="series_name", sheet="series_sheet")

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'entity' AS sheet, country_code AS code, country_name AS name, count(*) AS copies,
       count(DISTINCT (capital_city, region, income_group, lending_category)) = 1 AS identical
FROM entity_sheet GROUP BY country_code, country_name HAVING count(*) >= 2
UNION ALL
SELECT 'series', series_code, series_name, count(*),
       count(DISTINCT (topic, definition, periodicity, source_note)) = 1
FROM series_sheet GROUP BY series_code, series_name HAVING count(*) >= 2"""

AMBIGUOUS_ENTITY_NAMES_SQL = """
WITH lines AS (SELECT country_code, country_name, count(*) AS lines FROM indicator_wide GROUP BY ALL),
sided AS (
  SELECT l.country_code, l.country_name, l.lines
  FROM lines l LEFT JOIN entity_sheet e
    ON l.country_code = e.country_code AND l.country_name = e.country_name
  GROUP BY l.country_code, l.country_name, l.lines
  HAVING bool_or(e.region IS DISTINCT FROM 'Aggregates'))
SELECT country_name, count(DISTINCT country_code) AS codes, sum(lines)::BIGINT AS lines
FROM sided GROUP BY country_name HAVING count(DISTINCT country_code) >= 2"""

_BAD_CELLS_CTE = "WITH " + PANEL_LONG_CTE + """,
bad AS (SELECT source_file, country_code, series_code, CAST(substr(year_header, 2, 4) AS INTEGER) AS year,
               value AS cell_text
        FROM long_raw WHERE value IS NOT NULL AND NOT """ + NUMERIC_SQL.format(v="value") + ")"

QUARANTINE_BAD_CELLS_SQL = _BAD_CELLS_CTE + "\nSELECT * FROM bad"

BAD_CELL_PROFILE_SQL = _BAD_CELLS_CTE + """
SELECT cell_text, count(*) AS cells, count(DISTINCT series_code) AS series FROM bad GROUP BY cell_text"""

COVERAGE_SERIES_YEAR_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT series_code, year, count(*) AS cells, count(DISTINCT country_code) AS entities
FROM num WHERE NOT is_aggregate GROUP BY series_code, year"""

ENTITY_COVERAGE_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, count(DISTINCT series_code) AS series_with_data, min(year) AS first_year,
       max(year) AS last_year, count(*) AS cells
FROM num WHERE NOT is_aggregate GROUP BY country_code"""

FIRST_LAST_YEAR_SQL = "WITH " + PANEL_LONG_CTE + """
SELECT country_code, series_code, min(y) AS first_year, max(y) AS last_year,
       CAST(count(DISTINCT y) AS INTEGER) AS years_with_data
FROM (SELECT country_code, series_code, CAST(substr(year_header, 2, 4) AS INTEGER) AS y, value FROM long_raw)
WHERE """ + NUMERIC_SQL.format(v="value") + " GROUP BY country_code, series_code"


def _entity_attributes(entities: DataFrame) -> DataFrame:
    """One row per entity code: whether it is an aggregate and its region and
    income group (the smallest listed value where the sheet disagrees)."""
    return entities.groupBy("country_code").agg(
        F.bool_or(aggregate_flag("region", AGGREGATE_MARKER)).alias("is_aggregate"),
        F.min("region").alias("region"),
        F.min("income_group").alias("income_group"),
    )


def aggregate_member_check(
    wide: DataFrame,
    entities: DataFrame,
    groups: DataFrame,
    total_groups: tuple[str, ...] = ("All Territories",),
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare each published aggregate value with its member countries.

    Per listed group, series and year: the aggregate's current value (as in
    cell_values), how many member countries report, their sum and mean, and
    which of the two the aggregate matches within ``tolerance`` (relative).
    Members of a region group are the countries with that region, of an
    income group those with that income group; ``total_groups`` contain every
    country.  Groups whose name no country carries (composites) have no
    members and no row.  Each member cell fans out to at most three groups
    and is summed by partial aggregation, so the largest group costs no more
    than any other.
    """
    from panelcraft.plans.cells import cell_values

    cellv = cell_values(wide).select("country_code", "series_code", "year", "value")
    attributes = broadcast_if_small(_entity_attributes(entities))
    labelled = join_on(cellv, attributes, ["country_code"], "left")
    members = labelled.where(~F.coalesce(F.col("is_aggregate"), F.lit(False)))
    memberships = F.array(
        F.struct(F.col("region").alias("group_name"), F.lit("region").alias("group_kind")),
        F.struct(F.col("income_group").alias("group_name"), F.lit("income").alias("group_kind")),
        *[F.struct(F.lit(name).alias("group_name"), F.lit("region").alias("group_kind")) for name in total_groups],
    )
    exploded = members.select("series_code", "year", "value", F.explode(memberships).alias("_g")).select(
        "series_code", "year", "value", "_g.group_name", "_g.group_kind"
    )
    listed = broadcast_if_small(groups.select("group_name", "group_kind").distinct())
    in_groups = join_on(exploded, listed, ["group_name", "group_kind"])
    keys = ["group_name", "group_kind", "series_code", "year"]
    totals = group_means(in_groups, keys).select(
        *keys,
        F.col("n_values").alias("members"),
        F.col("sum_value").alias("member_sum"),
        F.col("mean_value").alias("member_mean"),
    )
    names = broadcast_if_small(
        entities.where(aggregate_flag("region", AGGREGATE_MARKER))
        .select("country_code", F.col("country_name").alias("group_name"))
        .distinct()
    )
    given = join_on(join_on(cellv.withColumnRenamed("value", "aggregate_value"), names, ["country_code"]), listed, ["group_name"])
    checked = join_on(given, totals, ["group_name", "group_kind", "series_code", "year"])

    def close(a, b):
        return F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))

    matches = (
        F.when(close(F.col("aggregate_value"), F.col("member_sum")), F.lit("sum"))
        .when(close(F.col("aggregate_value"), F.col("member_mean")), F.lit("mean"))
    )
    return checked.select(
        "group_name",
        "group_kind",
        "country_code",
        "series_code",
        "year",
        "aggregate_value",
        F.col("members").cast("long"),
        "member_sum",
        "member_mean",
        matches.alias("matches"),
    )


AGGREGATE_MEMBER_CHECK_SQL = """
WITH raw AS (
  SELECT source_file, country_code, series_code, CAST(substr(year_header, 2, 4) AS INTEGER) AS year, value
  FROM indicator_wide UNPIVOT INCLUDE NULLS (value FOR year_header IN (COLUMNS('^y[0-9]{4}$')))),
numcells AS (
  SELECT source_file, country_code, series_code, year,
         CASE WHEN TRY_CAST(value AS DOUBLE) = 0 THEN 0.0 ELSE TRY_CAST(value AS DOUBLE) END AS value
  FROM raw WHERE """ + NUMERIC_SQL.format(v="value") + """),
cv AS (SELECT country_code, series_code, year, arg_max(value, (source_file, value)) AS value
       FROM numcells GROUP BY country_code, series_code, year),
attrs AS (SELECT country_code, bool_or(region = 'Aggregates') AS is_aggregate, min(region) AS region,
                 min(income_group) AS income_group FROM entity_sheet GROUP BY country_code),
members AS (SELECT c.* , a.region, a.income_group FROM cv c LEFT JOIN attrs a USING (country_code)
            WHERE NOT coalesce(a.is_aggregate, false)),
memberships AS (
  SELECT region AS group_name, 'region' AS group_kind, series_code, year, value FROM members
  UNION ALL SELECT income_group, 'income', series_code, year, value FROM members
  UNION ALL SELECT 'All Territories', 'region', series_code, year, value FROM members),
totals AS (SELECT m.group_name, m.group_kind, series_code, year, count(*) AS members,
                  CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) AS member_sum,
                  CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS member_mean
           FROM memberships m JOIN (SELECT DISTINCT group_name, group_kind FROM entity_groups) g
             ON m.group_name = g.group_name AND m.group_kind = g.group_kind
           GROUP BY ALL),
names AS (SELECT DISTINCT country_code, country_name AS group_name FROM entity_sheet WHERE region = 'Aggregates'),
given AS (SELECT n.group_name, g.group_kind, c.country_code, c.series_code, c.year, c.value AS aggregate_value
          FROM cv c JOIN names n USING (country_code)
          JOIN (SELECT DISTINCT group_name, group_kind FROM entity_groups) g ON n.group_name = g.group_name)
SELECT g.group_name, g.group_kind, g.country_code, g.series_code, g.year, g.aggregate_value, t.members,
       t.member_sum, t.member_mean,
       CASE WHEN abs(aggregate_value - member_sum) <= 0.01 * greatest(abs(aggregate_value), abs(member_sum)) THEN 'sum'
            WHEN abs(aggregate_value - member_mean) <= 0.01 * greatest(abs(aggregate_value), abs(member_mean)) THEN 'mean'
       END AS matches
FROM given g JOIN totals t
  ON g.group_name = t.group_name AND g.group_kind = t.group_kind AND g.series_code = t.series_code AND g.year = t.year"""


def indicator_catalog(wide: DataFrame, entities: DataFrame, series: DataFrame, polarity: DataFrame) -> DataFrame:
    """One row per series code and name of the data sheet, for BI users:
    topic (NULL when the series sheet lacks it), polarity, how many files,
    lines and entities carry it, its first and last year with a number, and
    the share of its year cells that are numeric."""
    from panelcraft.operators.enrich import flag_polarity

    cells = unpivot_years(wide, keep_ids=["source_file", "country_code", "series_code", "series_name"])
    numeric = is_numeric("value")
    stats = cells.groupBy("series_code", "series_name").agg(
        F.count_distinct("source_file").cast("long").alias("files"),
        F.count_distinct("country_code").cast("long").alias("entities"),
        F.min(F.when(numeric, F.col("year"))).alias("first_year"),
        F.max(F.when(numeric, F.col("year"))).alias("last_year"),
        F.avg(numeric.cast("double")).alias("numeric_share"),
    )
    lines = wide.groupBy("series_code", "series_name").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    topics = series.groupBy("series_code", "series_name").agg(F.min("topic").alias("topic"))
    described = join_on(join_on(stats, lines, ["series_code", "series_name"]), broadcast_if_small(topics), ["series_code", "series_name"], "left")
    flagged = flag_polarity(described, polarity)
    return flagged.select(
        "series_code",
        "series_name",
        "topic",
        "high_value_is_bad",
        "files",
        "lines",
        "entities",
        "first_year",
        "last_year",
        "numeric_share",
    )


INDICATOR_CATALOG_SQL = "WITH " + PANEL_LONG_CTE + """,
cells AS (SELECT source_file, country_code, series_code, series_name, CAST(substr(year_header, 2, 4) AS INTEGER) AS year,
                 """ + NUMERIC_SQL.format(v="value") + """ AS ok FROM long_raw),
stats AS (SELECT series_code, series_name, count(DISTINCT source_file) AS files, count(DISTINCT country_code) AS entities,
                 min(CASE WHEN ok THEN year END) AS first_year, max(CASE WHEN ok THEN year END) AS last_year,
                 avg(CASE WHEN ok THEN 1.0 ELSE 0.0 END) AS numeric_share
          FROM cells GROUP BY series_code, series_name),
lines AS (SELECT series_code, series_name, count(*) AS lines FROM indicator_wide GROUP BY series_code, series_name),
topics AS (SELECT series_code, series_name, min(topic) AS topic FROM series_sheet GROUP BY series_code, series_name)
SELECT s.series_code, s.series_name, t.topic, coalesce(p.bad, false) AS high_value_is_bad, s.files, l.lines,
       s.entities, s.first_year, s.last_year, s.numeric_share
FROM stats s JOIN lines l ON s.series_code = l.series_code AND s.series_name = l.series_name
LEFT JOIN topics t ON s.series_code = t.series_code AND s.series_name = t.series_name
LEFT JOIN polarity p ON s.series_name = p.series_name"""
