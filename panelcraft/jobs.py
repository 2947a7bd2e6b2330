"""Runnable jobs: each takes a session and the folder holding the panel's
tables (``<folder>/<table>.parquet``) and returns the result as a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``panelcraft.plans`` and ``panelcraft.operators``.  Jobs that store results
write below a fresh folder under the session's shared checkpoint root and
return what a read of the stored data gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import clean, enrich, reshape
from panelcraft.operators.ranking import percent_rank as rank_percent
from panelcraft.operators.schema import conform_schema, declared_schema
from panelcraft.plans import audit, cells, models, panel, publish, releases, revisions, scores
from panelcraft.session import work_folder
from panelcraft.sources import storage, workbook
from panelcraft.sources.tables import ENTITIES, PanelTables

# Parameters of the stock jobs.
SLICE_YEAR = 2010
SLICE_REGION = "Island Arc"
TOP_K = 10
LOAD_BATCHES = 3


def _tables(spark: SparkSession, folder: str) -> PanelTables:
    return PanelTables(spark, folder)


def _year_range(wide: DataFrame) -> tuple[int, int]:
    years = [y for _, y in reshape.year_columns(wide)]
    return min(years), max(years)


# -- the panel outputs -------------------------------------------------------


def panel_long(spark, folder):
    """Wide sheet to enriched long rows, junk cells kept."""
    t = _tables(spark, folder)
    return panel.panel_long(t.wide, t.entities, t.series)


def panel_numeric(spark, folder):
    """Numeric long observations marked as aggregate or country side."""
    t = _tables(spark, folder)
    return panel.panel_numeric(t.wide, t.entities, t.series)


def map_data(spark: SparkSession, folder: str) -> DataFrame:
    """Country scores per series from the all-years means."""
    t = _tables(spark, folder)
    return panel.map_data(t.wide, t.entities, t.series, t.polarity)


def country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Country observations scored within their year and series."""
    t = _tables(spark, folder)
    return panel.country_year(t.wide, t.entities, t.series, t.polarity)


def agg_income_level(spark, folder):
    """Numeric observations of the income-group aggregates."""
    t = _tables(spark, folder)
    return panel.agg_income_level(t.wide, t.entities, t.series, t.groups)


def agg_region(spark, folder):
    """Numeric observations of the region-group aggregates."""
    t = _tables(spark, folder)
    return panel.agg_region(t.wide, t.entities, t.series, t.groups)


# -- operators on their own ---------------------------------------------------


def unpivot_years(spark, folder):
    """One row per sheet line and year column."""
    return reshape.unpivot_years(_tables(spark, folder).wide)


def join_country(spark, folder):
    """Unpivoted rows with entity attributes."""
    t = _tables(spark, folder)
    return enrich.join_country(reshape.unpivot_years(t.wide), t.entities)


def join_series(spark, folder):
    """Unpivoted rows with series topic and definition."""
    t = _tables(spark, folder)
    return enrich.join_series(reshape.unpivot_years(t.wide), t.series)


def keep_numeric(spark, folder):
    """Long rows whose cell is a finite number, value still text."""
    return clean.keep_numeric(panel_long(spark, folder))


def drop_missing(spark, folder):
    """Long rows with a finite parsed value, value as double."""
    return clean.drop_missing(panel_long(spark, folder))


def split_aggregates(spark, folder):
    """Long rows labelled with their side: 'country' or 'aggregate'."""
    return clean.label_sides(panel_long(spark, folder))


def route_groups(spark, folder):
    """Aggregate rows of listed groups with their group kind."""
    t = _tables(spark, folder)
    _, aggregates = clean.split_aggregates(panel.panel_long(t.wide, t.entities, t.series))
    return clean.route_groups(aggregates, t.groups)


def select_columns(spark, folder):
    """The series sheet narrowed to key, topic and definition."""
    return reshape.select_columns(_tables(spark, folder).series, ["series_code", "series_name", "topic", "definition"])


def drop_columns(spark, folder):
    """Long rows without the display hints."""
    return reshape.drop_columns(panel_long(spark, folder), ["scale", "decimals"])


def stage_as_text(spark, folder):
    """Long rows with every column as text."""
    return reshape.stage_as_text(panel_long(spark, folder))


def conform_schema_job(spark, folder):
    """Numeric long rows forced into the country_year schema."""
    rows = clean.keep_numeric(panel_long(spark, folder))
    return conform_schema(rows, declared_schema("country_year"))


def mean_by_group(spark, folder):
    """Unrounded mean and count per series and country name."""
    t = _tables(spark, folder)
    return panel.mean_by_group(t.wide, t.entities, t.series)


def rounded_mean(spark, folder):
    """Mean per series and country name rounded half away from zero."""
    t = _tables(spark, folder)
    return panel.rounded_mean(t.wide, t.entities, t.series)


def percent_rank(spark, folder):
    """Percent rank of each country value within its year and series."""
    t = _tables(spark, folder)
    rows = panel.country_rows(t.wide, t.entities, t.series).select("country_code", "country_name", "series_name", "year", "value")
    bound = panel.series_year_group_bound(t.wide, t.entities, t.series)
    return rank_percent(rows, ["year", "series_name"], "value", "pct_rank", group_size_bound=bound)


def flag_polarity(spark, folder):
    """Each series name of the sheet with its high-is-bad flag."""
    t = _tables(spark, folder)
    names = t.wide.select("series_name").distinct()
    return enrich.flag_polarity(names, t.polarity)


def directional_percentile(spark, folder):
    """Direction-aware score of each country value within its year and series."""
    rows = country_year(spark, folder)
    return rows.select("country_name", "series_name", "year", "value", "value_percentile")


# -- checks and coverage -----------------------------------------------------


def validate_year_headers(spark, folder):
    """Column report of the data sheet; fails on a bad layout."""
    return audit.validate_year_headers(_tables(spark, folder).wide)


def unmatched_entities(spark, folder):
    """Entity keys of the data sheet missing from the entity sheet."""
    t = _tables(spark, folder)
    return audit.unmatched_entities(t.wide, t.entities)


def unmatched_series(spark, folder):
    """Series keys of the data sheet missing from the series sheet."""
    t = _tables(spark, folder)
    return audit.unmatched_series(t.wide, t.series)


def duplicate_dimension_keys(spark, folder):
    """Keys listed more than once in the entity or series sheet."""
    t = _tables(spark, folder)
    return audit.duplicate_dimension_keys(t.entities, t.series)


def ambiguous_entity_names(spark, folder):
    """Country names shared by several entity codes."""
    t = _tables(spark, folder)
    return audit.ambiguous_entity_names(t.wide, t.entities)


def bad_cell_profile(spark, folder):
    """Non-numeric cell texts and how often they occur."""
    return audit.bad_cell_profile(_tables(spark, folder).wide)


def quarantine_bad_cells(spark, folder):
    """Store the numeric cells and, beside them, every non-numeric cell with
    its address; return the quarantined set."""
    t = _tables(spark, folder)
    root = work_folder(spark, "quarantine")
    storage.write_dataset(publish.release_cells(t.wide), root, "release_cells")
    storage.write_dataset(audit.bad_cells(t.wide), root, "bad_cells")
    return storage.read_declared(spark, root, "bad_cells")


def aggregate_member_check(spark, folder):
    """Published aggregate values next to their member countries' sum and mean."""
    t = _tables(spark, folder)
    return audit.aggregate_member_check(t.wide, t.entities, t.groups)


def indicator_catalog(spark, folder):
    """Per series: topic, polarity, files, lines, entities, years and numeric share."""
    t = _tables(spark, folder)
    return audit.indicator_catalog(t.wide, t.entities, t.series, t.polarity)


def coverage_series_year(spark, folder):
    """Numeric country cells and entities per series and year."""
    t = _tables(spark, folder)
    return audit.coverage_series_year(t.wide, t.entities, t.series)


def entity_coverage(spark, folder):
    """Series, years and cells with data per country-side entity."""
    t = _tables(spark, folder)
    return audit.entity_coverage(t.wide, t.entities, t.series)


def first_last_year(spark, folder):
    """First and last year with data per entity and series code."""
    return audit.first_last_year(_tables(spark, folder).wide)


# -- cell histories ------------------------------------------------------------


def cell_values(spark, folder):
    """One current value per entity, series and year."""
    return cells.cell_values(_tables(spark, folder).wide)


def latest_value(spark, folder):
    """Most recent year and value per entity and series."""
    return cells.latest_value(cell_values(spark, folder))


def release_diff(spark, folder):
    """Cells that different files report with different numbers."""
    return cells.release_diff(_tables(spark, folder).wide)


def yoy_change(spark, folder):
    """Change against the previous year with data."""
    return cells.yoy_change(cell_values(spark, folder))


def trend_slope(spark, folder):
    """Least-squares trend per entity and series."""
    return cells.trend_slope(cell_values(spark, folder))


def interpolate_gaps(spark, folder):
    """Straight-line values for inner missing years."""
    return cells.interpolate_gaps(cell_values(spark, folder))


def outlier_flags(spark, folder):
    """Values far from their series-year median."""
    return cells.outlier_flags(cell_values(spark, folder))


# -- scores built on map_data ---------------------------------------------------


def score_by_region(spark, folder):
    """map_data scored among countries of the same region."""
    t = _tables(spark, folder)
    return scores.peer_scores(t.wide, t.entities, t.series, t.polarity, "region")


def score_by_income_group(spark, folder):
    """map_data scored among countries of the same income group."""
    t = _tables(spark, folder)
    return scores.peer_scores(t.wide, t.entities, t.series, t.polarity, "income_group")


def composite_score(spark, folder):
    """One overall score and rank per country."""
    return scores.composite_score(map_data(spark, folder))


def country_documents(spark, folder):
    """One JSON document per country for the map's detail view."""
    t = _tables(spark, folder)
    root = work_folder(spark, "documents")
    storage.write_dataset(scores.country_documents(t.wide, t.entities, t.series, t.polarity), root, "country_documents", fmt="json")
    return storage.read_declared(spark, root, "country_documents", fmt="json")


def top_k_per_series(spark, folder):
    """The best-scoring countries of each series."""
    return scores.top_k_per_series(map_data(spark, folder), TOP_K)


def region_year_summary(spark, folder):
    """Count, mean, minimum and maximum per region, series and year."""
    t = _tables(spark, folder)
    return scores.region_year_summary(t.wide, t.entities, t.series)


def series_correlation(spark, folder):
    """Correlation of every pair of series across countries."""
    return scores.series_correlation(map_data(spark, folder))


def approx_percentile_scores(spark, folder):
    """map_data with sketch-based scores."""
    t = _tables(spark, folder)
    return scores.approx_percentile_scores(t.wide, t.entities, t.series, t.polarity)


def approx_distinct_entities(spark, folder):
    """Estimated distinct reporting entities per series."""
    t = _tables(spark, folder)
    return scores.approx_distinct_entities(t.wide, t.entities, t.series)


def approx_median_series_year(spark, folder):
    """Sketch-based median per series and year."""
    t = _tables(spark, folder)
    return scores.approx_median_series_year(t.wide, t.entities, t.series)


def sample_observations(spark, folder):
    """Up to 100 random country observations per series."""
    t = _tables(spark, folder)
    return scores.sample_observations(t.wide, t.entities, t.series)


def cluster_entity_profiles(spark, folder):
    """Clusters of countries with similar score profiles."""
    return scores.cluster_entity_profiles(map_data(spark, folder))


# -- deliveries ------------------------------------------------------------------


def map_release_changes(spark, folder):
    """Scores of the map that are new or changed with each release."""
    t = _tables(spark, folder)
    return releases.map_release_changes(t.wide, t.entities, t.series, t.polarity)


def file_withdrawal_impact(spark, folder):
    """Map rows that each source file feeds, and that its withdrawal would change."""
    t = _tables(spark, folder)
    return releases.file_withdrawal_impact(t.wide, t.entities, t.series)


# -- models ----------------------------------------------------------------------


def forecast_next_year(spark, folder):
    """Forecast of every entity and series for the year after the sheet."""
    t = _tables(spark, folder)
    _, last = _year_range(t.wide)
    return models.forecast_next_year(cells.cell_values(t.wide), last + 1)


def impute_missing_values(spark, folder):
    """Estimates for the missing year cells of every entity and series."""
    t = _tables(spark, folder)
    first, last = _year_range(t.wide)
    return models.impute_missing_values(cells.cell_values(t.wide), t.entities, first, last)


# -- revisions -----------------------------------------------------------------


def revisions_upsert(spark, folder):
    """Store the cell table, merge the revision feed into it, return it."""
    t = _tables(spark, folder)
    first, last = _year_range(t.wide)
    root = work_folder(spark, "cells")
    return revisions.merge_into_stored(spark, cells.cell_values(t.wide), t.revisions, root, first, last)


def cell_validity_periods(spark, folder):
    """Every number of every cell with the time in which it was current."""
    t = _tables(spark, folder)
    return revisions.validity_periods(cells.cell_values(t.wide), t.revisions, *_year_range(t.wide))


def revision_delay_by_series(spark, folder):
    """Arrival delay of revisions per series."""
    return revisions.revision_delay_by_series(_tables(spark, folder).revisions)


def revision_history(spark, folder):
    """Revision counts, dates and texts per revised cell."""
    return revisions.revision_history(_tables(spark, folder).revisions)


# -- storage ---------------------------------------------------------------------


def scan_parquet(spark, folder):
    """The stored entity sheet read by root and name."""
    return storage.read_dataset(spark, folder, f"{ENTITIES}.parquet")


def sink_parquet(spark, folder):
    """country_year written as a named Parquet dataset and read back."""
    root = work_folder(spark, "sink")
    storage.write_dataset(country_year(spark, folder), root, "country_year")
    return storage.read_declared(spark, root, "country_year")


def _stored_country_year(spark: SparkSession, folder: str) -> str:
    """Root folder of a country_year partitioned by year and region."""
    t = _tables(spark, folder)
    root = work_folder(spark, "partitioned")
    rows, complete = panel.country_year_parts(t.wide, t.entities, t.series, t.polarity)
    storage.write_dataset(rows, root, "country_year", partition_by=publish.COUNTRY_YEAR_PARTITIONS, complete=complete)
    return root


def sink_partitioned(spark, folder):
    """country_year written partitioned by year and region and read back."""
    return storage.read_declared(spark, _stored_country_year(spark, folder), "country_year")


def sink_csv(spark, folder):
    """agg_region written as CSV with a header and read back typed."""
    root = work_folder(spark, "csv")
    storage.write_dataset(agg_region(spark, folder), root, "agg_region", fmt="csv")
    return storage.read_declared(spark, root, "agg_region", fmt="csv")


def publish_formats(spark, folder):
    """map_data published as Parquet and as CSV from one computation."""
    root = work_folder(spark, "publish")
    return storage.publish(map_data(spark, folder), root, "map_data", "bi")


def run_panel_job(spark, folder):
    """The whole job: four outputs in Parquet and CSV; returns map_data."""
    t = _tables(spark, folder)
    root = work_folder(spark, "panel")
    return publish.run_panel_job(t.wide, t.entities, t.series, t.polarity, t.groups, root)


def read_country_year_slice(spark, folder):
    """One year and region of the stored, partitioned country_year."""
    return publish.read_country_year_slice(spark, _stored_country_year(spark, folder), SLICE_YEAR, SLICE_REGION)


def _batches(wide: DataFrame, count: int):
    assignment = publish.file_batches(wide, count)
    return [assignment.where(F.col("batch") == i).select("source_file") for i in range(count)]


def refresh_country_year_partitions(spark, folder):
    """country_year built up batch by batch of source files."""
    t = _tables(spark, folder)
    root = work_folder(spark, "refresh")
    return publish.refresh_country_year_partitions(
        t.wide, t.entities, t.series, t.polarity, _batches(t.wide, LOAD_BATCHES), root
    )


def release_append_restartable(spark, folder):
    """Numeric cells of every source file, loaded once per file."""
    t = _tables(spark, folder)
    root = work_folder(spark, "releases")
    return publish.release_append_restartable(t.wide, _batches(t.wide, LOAD_BATCHES), root)


# -- workbooks -------------------------------------------------------------------


def scan_workbook(spark, folder):
    """Every row of the waiting workbooks' data, entity and series sheets."""
    rows = workbook.workbook_rows(_tables(spark, folder).workbooks)
    return rows.where("line > 0")


def run_workbook_job(spark, folder):
    """The whole job from workbook files to published outputs; returns map_data."""
    t = _tables(spark, folder)
    return publish.run_workbook_job(t.workbooks, t.polarity, t.groups, work_folder(spark, "workbook-panel"))
