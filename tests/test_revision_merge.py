"""Merging revisions into the stored cells: emptied years and late, older revisions."""

from __future__ import annotations

from datetime import datetime

from panelcraft import jobs
from tests.frames import assert_same_rows

REVISION = "rev_id long, country_code string, series_code string, year int, cell string, released_at timestamp, loaded_at timestamp"


def _revisions(spark, *rows):
    """Made-up revisions of country A, series s: (id, year, cell, day published)."""
    day = lambda n: datetime(2021, 1, n)
    return spark.createDataFrame([(i, "A", "s", year, cell, day(d), day(d)) for i, year, cell, d in rows], REVISION)


def test_periods_still_open_are_the_merged_cells(spark, small_dir):
    open_ = jobs.cell_validity_periods(spark, small_dir).where("valid_to is null").drop("valid_from", "valid_to")
    assert_same_rows(open_.toPandas(), jobs.revisions_upsert(spark, small_dir).toPandas())
