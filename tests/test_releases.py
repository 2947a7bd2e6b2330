"""What deliveries do to the map, and the map as one document per country."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.plans import panel, releases
from tests.conftest import data_dir, duckdb_for
from tests.frames import assert_same_rows

# Made-up deliveries: files of three releases and one outside any folder, with
# repeated lines, numbers far outside the usual range, junk and an aggregate.
LINES = [
    ("A", "Ava", "S1", "one", "1", "2", "r1/a"),
    ("B", "Bel", "S1", "one", "3", None, "r1/a"),
    ("B", "Bel", "S1", "one", "3", None, "r1/a"),
    ("C", "Cor", "S1", "one", "..", "5", "r1/b"),
    ("A", "Ava", "S2", "two", "1e25", "2", "r1/b"),
    ("A", "Ava", "S2", "two", "4", "1e-14", "r2/a"),
    ("B", "Bel", "S2", "two", "-7.25", "n/a", "r2/a"),
    ("A", "Ava", "S1", "one", "1.5", None, "r2/b"),
    ("D", "Bel", "S1", "one", None, "100", "r3/a"),
    ("X", "All", "S1", "one", "9", "9", "r3/b"),
    ("C", "Cor", "S1", "one", "junk", None, "late"),
]


@pytest.fixture(scope="module")
def panel_tables(spark):
    wide = spark.createDataFrame(
        [(*line[:4], None, None, *line[4:]) for line in LINES],
        "country_code string, country_name string, series_code string, series_name string, scale string, decimals string,"
        " y2000 string, y2001 string, source_file string",
    )
    entities = spark.createDataFrame(
        [(c, n, None, "Aggregates" if c == "X" else "North", None, None) for c, n in (("A", "Ava"), ("B", "Bel"), ("X", "All"))],
        "country_code string, country_name string, capital_city string, region string, income_group string, lending_category string",
    )
    # The second series is listed twice, so its lines count twice.
    series = spark.createDataFrame(
        [("S1", "one", "t", "d"), ("S2", "two", "t", "d"), ("S2", "two", "t", "e")],
        "series_code string, series_name string, topic string, definition string",
    )
    polarity = spark.createDataFrame([("two", True)], "series_name string, high_is_bad boolean")
    return wide.cache(), entities, series, polarity


def _map(tables, condition="true"):
    wide, *sheets = tables
    rows = panel.map_data(wide.where(condition), *sheets).collect()
    return {(r.country_name, r.series_name): (r.value, r.value_percentile) for r in rows}


def test_release_changes_equal_maps_computed_anew(panel_tables):
    changes = releases.map_release_changes(*panel_tables).collect()
    expected, before = set(), {}
    for release in ("late", "r1", "r2", "r3"):
        now = _map(panel_tables, F.substring_index("source_file", "/", 1) <= release)
        expected |= {(release, *pair, *row, *before.get(pair, (None, None))) for pair, row in now.items() if before.get(pair) != row}
        before = now
    assert len(changes) == len(expected) and {tuple(r) for r in changes} == expected
    latest = {(r.country_name, r.series_name): (r.value, r.value_percentile) for r in sorted(changes, key=lambda r: r.release)}
    assert latest == _map(panel_tables)


def test_withdrawals_equal_maps_without_the_file(panel_tables):
    wide, entities, series, _ = panel_tables
    whole = _map(panel_tables)
    found = {r.source_file: tuple(r)[1:] for r in releases.file_withdrawal_impact(wide, entities, series).collect()}
    assert set(found) == {line[-1] for line in LINES}
    for file, (lines, fed, lost, changed) in found.items():
        rest, own = _map(panel_tables, F.col("source_file") != file), _map(panel_tables, F.col("source_file") == file)
        assert (lines, fed) == (sum(line[-1] == file for line in LINES), len(own))
        assert lost == len(whole.keys() - rest.keys())
        assert changed == sum(rest[pair][0] != whole[pair][0] for pair in rest)
    assert found["r3/b"][1:] == found["late"][1:] == (0, 0, 0)


def test_single_file_feeds_what_it_would_lose(panel_tables):
    wide, entities, series, _ = panel_tables
    (row,) = releases.file_withdrawal_impact(wide.withColumn("source_file", F.lit("only")), entities, series).collect()
    assert row.rows_lost == row.rows_fed == len(_map(panel_tables)) and row.rows_changed == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(jobs.map_release_changes, releases.MAP_RELEASE_CHANGES_SQL), (jobs.file_withdrawal_impact, releases.FILE_WITHDRAWAL_IMPACT_SQL)],
    ids=["map_release_changes", "file_withdrawal_impact"],
)
def test_delivery_jobs_match_sql(spark, folder, job, sql):
    tables = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, tables).toPandas(), duckdb_for(tables).execute(sql).df())
