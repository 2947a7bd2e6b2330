"""The panel outputs against their check SQL statements on the sf0.001 tables."""

from __future__ import annotations

import pytest

from panelcraft.plans import panel
from panelcraft.sources.tables import PanelTables
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return PanelTables(spark, small_dir)


def test_map_data_matches_sql(tables, duck):
    actual = panel.map_data(tables.wide, tables.entities, tables.series, tables.polarity).toPandas()
    assert_same_rows(actual, duck.execute(panel.MAP_DATA_SQL).df())


def test_map_data_strategies_agree(tables):
    bucketed = panel.map_data(tables.wide, tables.entities, tables.series, tables.polarity, "bucketed")
    window = panel.map_data(tables.wide, tables.entities, tables.series, tables.polarity, "window")
    auto = panel.map_data(tables.wide, tables.entities, tables.series, tables.polarity, "auto")
    assert_same_rows(bucketed.toPandas(), window.toPandas())
    assert_same_rows(auto.toPandas(), window.toPandas())


def test_country_year_matches_sql(tables, duck):
    actual = panel.country_year(tables.wide, tables.entities, tables.series, tables.polarity).toPandas()
    assert_same_rows(actual, duck.execute(panel.COUNTRY_YEAR_SQL).df())


def test_aggregate_tables_match_sql(tables, duck):
    income = panel.agg_income_level(tables.wide, tables.entities, tables.series, tables.groups).toPandas()
    region = panel.agg_region(tables.wide, tables.entities, tables.series, tables.groups).toPandas()
    assert_same_rows(income, duck.execute(panel.AGG_INCOME_LEVEL_SQL).df())
    assert_same_rows(region, duck.execute(panel.AGG_REGION_SQL).df())


def test_panel_numeric_matches_sql(tables, duck):
    actual = panel.panel_numeric(tables.wide, tables.entities, tables.series).toPandas()
    assert_same_rows(actual, duck.execute(panel.PANEL_NUMERIC_SQL).df())


def test_means_match_sql(tables, duck):
    rounded = panel.rounded_mean(tables.wide, tables.entities, tables.series).toPandas()
    assert_same_rows(rounded, duck.execute(panel.ROUNDED_MEAN_TABLE_SQL).df())
    means = panel.mean_by_group(tables.wide, tables.entities, tables.series).toPandas()
    assert_same_rows(means, duck.execute(panel.MEAN_BY_GROUP_SQL).df())
