"""Physical-plan properties of the core queries: broadcast dimension joins,
pruned scans, the numeric filter below the joins, and no Python operators."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from panelcraft import jobs
from panelcraft.operators.means import exact_sums
from panelcraft.operators.reshape import dealt_years
from panelcraft.plans import audit, panel
from panelcraft.session import shuffle_partitions
from panelcraft.sources.tables import PanelTables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, mode="formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return PanelTables(spark, small_dir)


def test_map_data_plan(tables):
    plan = plan_text(panel.map_data(tables.wide, tables.entities, tables.series, tables.polarity))
    assert not any(node in plan for node in PYTHON_NODES)


def test_panel_numeric_plan(tables):
    df = panel.panel_numeric(tables.wide, tables.entities, tables.series)
    plan = plan_text(df)
    tree = plan.split("\n\n", 1)[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # The numeric test runs right after the unpivot, before either join:
    # in the formatted tree, children carry smaller ids than their parents.
    ids = {name: [int(i) for i in re.findall(rf"{name}[^(\n]*\((\d+)\)", tree)] for name in ("Expand", "Filter", "BroadcastHashJoin")}
    assert ids["Expand"][0] + 1 == min(ids["Filter"])
    assert min(ids["Filter"]) < min(ids["BroadcastHashJoin"])
    assert "RLIKE" in plan


def test_mean_prunes_columns(tables):
    plan = plan_text(panel.mean_by_group(tables.wide, tables.entities, tables.series))
    wide_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "y1995" in line]
    assert wide_schema and "source_file" not in wide_schema[0] and "scale" not in wide_schema[0]
    entity_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "region" in line]
    assert entity_schema and "capital_city" not in entity_schema[0]
    assert "HashAggregate" in plan and "partial_sum" in plan


def test_country_year_has_no_python(tables):
    plan = plan_text(panel.country_year(tables.wide, tables.entities, tables.series, tables.polarity))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" in plan


def _hash_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_first_last_year_groups_lines_not_cells(tables):
    assert "Expand" not in audit.first_last_year(tables.wide)._jdf.queryExecution().executedPlan().toString()


def test_country_year_moves_no_names(tables):
    """Rows are ranked and dealt out to folders without their texts."""
    rows, complete = panel.country_year_parts(tables.wide, tables.entities, tables.series, tables.polarity)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    assert texts == ["region"]
    assert {"country_name", "series_name", "topic", "definition"} <= set(complete(rows).columns)


@pytest.mark.parametrize("query", [jobs.yoy_change, jobs.trend_slope, jobs.interpolate_gaps, jobs.cell_validity_periods])
def test_histories_keep_their_partitions(spark, small_dir, query):
    # Lines take far less room than the cells they are unpivoted to, so small partitions must not be joined.
    assert query(spark, small_dir).rdd.getNumPartitions() == shuffle_partitions(spark)


def test_coverage_groups_no_single_cells(tables):
    plan = plan_text(audit.coverage_series_year(tables.wide, tables.entities, tables.series), "simple")
    assert "Expand" not in plan and "distinct" not in plan


def test_sums_per_year_shuffle_lines_only(tables):
    numbers = panel.country_numbers(dealt_years(tables.wide, panel.MAP_KEYS), tables.entities, tables.series)
    plan = plan_text(exact_sums(numbers, [*panel.MAP_KEYS, "year"], F.col("value_exact")), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
