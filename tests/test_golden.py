"""A hand-checkable panel: ties, one-row groups, join misses, junk cells and
rounding, with expected values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcraft.plans import panel
from tests.frames import assert_same_rows

# A small made-up panel: entity, series and cell values are invented for the test.
WIDE = [
    ("AAA", "Aland", "EM", "Emissions, total", "0", "1", "9", "10", ".."),
    ("BBB", "Borea", "EM", "Emissions, total", "0", "1", "100", "..", "50.5"),
    ("CCC", "Cetia", "EM", "Emissions, total", "0", "1", "20", None, "20.04"),
    ("DDD", "Doria", "EM", "Emissions, total", "0", "1", "20", "19.96", "target 5%"),
    ("AAA", "Aland", "EL", "Electricity access", "0", "1", "80", "90", "NaN"),
    ("CCC", "Cetia", "EL", "Electricity access", "0", "1", "..", "..", ".."),
    ("ZZZ", "Nowhere", "EL", "Electricity access", "0", "1", "40", "..", ".."),
    ("AAA", "Aland", "GD", "GDP ($)", "3", "0", "12345678901.2", "..", ".."),
    ("BBB", "Borea", "UN", "Unlisted series", "0", "1", "-3", "..", ".."),
    ("HIC", "High income", "EM", "Emissions, total", "0", "1", "500", "nan", ".."),
    ("WLD", "World", "EM", "Emissions, total", "0", "1", "900", "950", ""),
    ("XXX", "Other bloc", "EM", "Emissions, total", "0", "1", "1", "2", "3"),
]
WIDE_SCHEMA = (
    "country_code string, country_name string, series_code string, series_name string, scale string, "
    "decimals string, y1990 string, y1991 string, y1992 string"
)
COUNTRIES = [
    ("AAA", "Aland", "Alpha", "North & East", "High income", None),
    ("BBB", "Borea", "Beta", "North & East", "Low income", "Concessional"),
    ("CCC", "Cetia", None, "South", "Low income", "Concessional"),
    ("DDD", "Doria", "Delta", "South", "High income", None),
    ("HIC", "High income", None, "Aggregates", None, None),
    ("WLD", "World", None, "Aggregates", None, None),
    ("XXX", "Other bloc", None, "Aggregates", None, None),
]
COUNTRY_SCHEMA = (
    "country_code string, country_name string, capital_city string, region string, "
    "income_group string, lending_category string"
)
SERIES = [
    ("EM", "Emissions, total", "Climate", 'Gas emitted, "gross"', "x"),
    ("EL", "Electricity access", "Energy", "Share of people", "x"),
    ("GD", "GDP ($)", "Economy", "Output", "x"),
]
SERIES_SCHEMA = "series_code string, series_name string, topic string, definition string, periodicity string"
POLARITY = [("Emissions, total", True), ("GDP ($)", True)]
GROUPS = [("High income", "income"), ("World", "region")]


@pytest.fixture(scope="module")
def sheets(spark):
    return (
        spark.createDataFrame(WIDE, WIDE_SCHEMA).withColumn("source_file", F.lit("book.xls")),
        spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA),
        spark.createDataFrame(SERIES, SERIES_SCHEMA),
        spark.createDataFrame(POLARITY, "series_name string, high_is_bad boolean"),
        spark.createDataFrame(GROUPS, "group_name string, group_kind string"),
    )


@pytest.mark.parametrize("strategy", ["auto", "window", "bucketed"])
def test_map_data_golden(sheets, strategy):
    wide, countries, series, polarity, _ = sheets
    actual = panel.map_data(wide, countries, series, polarity, strategy).toPandas()
    expected = actual.iloc[0:0].copy()
    rows = [
        ("Aland", "Emissions, total", 9.5, 100.0),
        ("Cetia", "Emissions, total", 20.0, 66.7),
        ("Doria", "Emissions, total", 20.0, 66.7),
        ("Borea", "Emissions, total", 75.3, 0.0),
        ("Nowhere", "Electricity access", 40.0, 0.0),
        ("Aland", "Electricity access", 85.0, 100.0),
        ("Aland", "GDP ($)", 12345678901.2, 100.0),
        ("Borea", "Unlisted series", -3.0, 0.0),
    ]
    for i, r in enumerate(rows):
        expected.loc[i] = r
    assert_same_rows(actual, expected)


def test_country_year_golden(sheets):
    wide, countries, series, polarity, _ = sheets
    actual = panel.country_year(wide, countries, series, polarity).toPandas()
    got = actual[["country_name", "series_name", "year", "value", "value_percentile"]]
    rows = [
        ("Aland", "Emissions, total", 1990, 9.0, 100.0),
        ("Cetia", "Emissions, total", 1990, 20.0, 66.7),
        ("Doria", "Emissions, total", 1990, 20.0, 66.7),
        ("Borea", "Emissions, total", 1990, 100.0, 0.0),
        ("Aland", "Emissions, total", 1991, 10.0, 100.0),
        ("Doria", "Emissions, total", 1991, 19.96, 0.0),
        ("Cetia", "Emissions, total", 1992, 20.04, 100.0),
        ("Borea", "Emissions, total", 1992, 50.5, 0.0),
        ("Nowhere", "Electricity access", 1990, 40.0, 0.0),
        ("Aland", "Electricity access", 1990, 80.0, 100.0),
        ("Aland", "Electricity access", 1991, 90.0, 0.0),
        ("Aland", "GDP ($)", 1990, 12345678901.2, 100.0),
        ("Borea", "Unlisted series", 1990, -3.0, 0.0),
    ]
    expected = got.iloc[0:0].copy()
    for i, r in enumerate(rows):
        expected.loc[i] = r
    assert_same_rows(got.reset_index(drop=True), expected)
    nowhere = actual[actual.country_name == "Nowhere"]
    assert nowhere.region.isna().all()


def test_aggregate_tables_golden(sheets):
    wide, countries, series, _, groups = sheets
    income = panel.agg_income_level(wide, countries, series, groups).toPandas()
    region = panel.agg_region(wide, countries, series, groups).toPandas()
    assert sorted(income.value) == [500.0]
    assert sorted(region.value) == [900.0, 950.0]
