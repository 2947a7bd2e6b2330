"""Laws of the panel pipeline on the stock tables and on random panels."""

from __future__ import annotations

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcraft.operators import clean, reshape
from panelcraft.plans import panel
from panelcraft.sources.tables import PanelTables
from tests.frames import assert_same_rows


def test_unpivot_gives_one_row_per_line_and_year(spark, small_dir):
    wide = PanelTables(spark, small_dir).wide
    years = len(reshape.year_columns(wide))
    assert reshape.unpivot_years(wide).count() == years * wide.count()


def test_split_loses_and_duplicates_nothing(spark, small_dir):
    t = PanelTables(spark, small_dir)
    long = panel.panel_long(t.wide, t.entities, t.series)
    countries, aggregates = clean.split_aggregates(long)
    assert countries.unionByName(aggregates).exceptAll(long).count() == 0
    assert long.exceptAll(countries.unionByName(aggregates)).count() == 0


def test_scores_bounded_and_ties_equal(spark, small_dir):
    t = PanelTables(spark, small_dir)
    scored = panel.country_year(t.wide, t.entities, t.series, t.polarity)
    assert scored.where(~F.col("value_percentile").between(0, 100)).count() == 0
    spread = scored.groupBy("year", "series_name", "value").agg(F.countDistinct("value_percentile").alias("k"))
    assert spread.where(F.col("k") > 1).count() == 0


def test_same_result_after_repartition(spark, small_dir):
    t = PanelTables(spark, small_dir)
    first = panel.map_data(t.wide, t.entities, t.series, t.polarity).toPandas()
    shuffled = t.wide.repartition(7, "series_code")
    second = panel.map_data(shuffled, t.entities.repartition(3), t.series, t.polarity).toPandas()
    assert_same_rows(first, second, digits=12)


# Random made-up panels: a few entities and series, cells drawn from numbers
# in several spellings and from junk, with repeated lines and duplicate keys.
CELL = st.one_of(
    st.none(),
    st.sampled_from(["..", "", "NaN", "n/a", "5%", " 42 ", "+7", ".5", "3.", "1e3", "-0", "1,234"]),
    st.integers(-2000, 2000).map(lambda i: f"{i / 100:.2f}"),
    st.integers(0, 30).map(str),
)
LINE = st.tuples(st.sampled_from(["A", "B", "C", "D", "E", "G"]), st.sampled_from(["S1", "S2", "S3"]), CELL, CELL, CELL)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=40), twice=st.booleans())
def test_random_panels_match_sql(spark, lines, twice):
    names = {"A": "Ana", "B": "Bo", "C": "Cy", "D": "Di", "E": "Ed", "G": "World"}
    wide_rows = [(c, names[c], s, f"Series {s}", "0", "1", a, b, d, "f1") for c, s, a, b, d in lines]
    entities = [
        ("A", "Ana", "x", "North", "High", None),
        ("B", "Bo", "y", "North", "Low", "Grant"),
        ("C", "Cy", None, None, "Low", None),
        ("D", "Di", "z", "South", None, None),
        ("G", "World", None, "Aggregates", None, None),
    ]
    if twice:
        entities.append(("B", "Bo", "y2", "South", "Low", "Grant"))
    series = [("S1", "Series S1", "T", "d1", "annual", None), ("S2", "Series S2", "T", "d2", "annual", None)]
    polarity = [("Series S2", True)]
    wide_schema = (
        "country_code string, country_name string, series_code string, series_name string, scale string, "
        "decimals string, y2001 string, y2002 string, y2003 string, source_file string"
    )
    entity_schema = (
        "country_code string, country_name string, capital_city string, region string, income_group string, "
        "lending_category string"
    )
    series_schema = "series_code string, series_name string, topic string, definition string, periodicity string, source_note string"
    frames = {
        "indicator_wide": spark.createDataFrame(wide_rows, wide_schema),
        "entity_sheet": spark.createDataFrame(entities, entity_schema),
        "series_sheet": spark.createDataFrame(series, series_schema),
        "score_polarity": spark.createDataFrame(polarity, "series_name string, high_is_bad boolean"),
    }
    con = duckdb.connect()
    for name, frame in frames.items():
        con.register(f"_{name}", frame.toPandas())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    args = (frames["indicator_wide"], frames["entity_sheet"], frames["series_sheet"], frames["score_polarity"])
    for strategy in ("auto", "bucketed"):
        assert_same_rows(panel.map_data(*args, strategy=strategy).toPandas(), con.execute(panel.MAP_DATA_SQL).df())
    assert_same_rows(panel.country_year(*args).toPandas(), con.execute(panel.COUNTRY_YEAR_SQL).df())


def test_header_validation_names_the_problem(spark, small_dir):
    import pytest

    from panelcraft.plans import audit

    wide = PanelTables(spark, small_dir).wide
    audit_report = audit.validate_year_headers(wide).collect()
    report = {r.column_name: r for r in audit_report}
    assert report["y1995"].is_year and report["y1995"].year == 1995
    assert not report["source_file"].is_year and report["source_file"].year is None
    assert [r.position for r in audit_report] == list(range(1, len(wide.columns) + 1))
    with pytest.raises(reshape.SheetLayoutError, match="1995 total"):
        audit.validate_year_headers(wide.withColumnRenamed("y1995", "1995 total"))
    with pytest.raises(reshape.SheetLayoutError, match="series_code"):
        audit.validate_year_headers(wide.drop("series_code"))
