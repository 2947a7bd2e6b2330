"""Sinks and sources: round trips, modes, CSV text, partitions and pruning."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcraft.operators.schema import conform_schema, declared_schema
from panelcraft.sources import storage
from tests.frames import assert_same_rows

# Made-up rows with awkward text: commas, quotes, line breaks, spaces, accents.
AWKWARD = [
    ("R1", "Région, \"Nord\"", "S1", "line\nbreak", 2001, 1.5, " cap ", "Island Arc", None, "", "T", "d"),
    ("R2", "Øst & Vest", "S2", "plain", 2002, -0.25, None, None, "Top", "Grant", None, "x,y"),
    ("R2", "Øst & Vest", "S2", "plain", 2002, -0.25, None, None, "Top", "Grant", None, "x,y"),
]


@pytest.fixture()
def awkward(spark):
    return spark.createDataFrame(AWKWARD, declared_schema("agg_region"))


def test_parquet_overwrite_and_append(spark, awkward, scratch):
    storage.write_dataset(awkward, scratch, "agg_region")
    storage.write_dataset(awkward, scratch, "agg_region")
    assert storage.read_declared(spark, scratch, "agg_region").count() == 3
    storage.write_dataset(awkward, scratch, "agg_region", mode="append")
    assert storage.read_declared(spark, scratch, "agg_region").count() == 6


def test_rejections_happen_before_writing(spark, awkward, scratch):
    with pytest.raises(KeyError):
        storage.write_dataset(awkward, scratch, "no_such_table")
    with pytest.raises(ValueError):
        storage.write_dataset(awkward, scratch, "agg_region", fmt="xlsx")
    with pytest.raises(Exception):
        storage.read_dataset(spark, scratch, "agg_region")


def test_csv_round_trip_keeps_text(spark, awkward, scratch):
    storage.write_dataset(awkward, scratch, "agg_region", fmt="csv")
    back = storage.read_declared(spark, scratch, "agg_region", fmt="csv").toPandas()
    expected = awkward.toPandas()
    expected.loc[expected.lending_category == "", "lending_category"] = None
    back.loc[back.lending_category == "", "lending_category"] = None
    assert_same_rows(back, expected)


def test_scan_strips_trailing_slashes(spark, awkward, scratch):
    storage.write_dataset(awkward, scratch, "agg_region")
    a = storage.read_dataset(spark, scratch + "/", "agg_region/")
    b = storage.read_dataset(spark, scratch + "/agg_region/", "")
    assert a.count() == b.count() == 3


def test_publish_writes_both_copies(spark, awkward, scratch):
    stored = storage.publish(awkward, scratch, "agg_region", "bi")
    csv_copy = storage.read_declared(spark, f"{scratch}/bi", "agg_region", fmt="csv")
    assert stored.count() == csv_copy.count() == 3
    # Each row repeats its series' long definition, which takes little room only when compressed.
    assert all(f.endswith(".csv.gz") for f in csv_copy.inputFiles())


def test_overwrite_leaves_no_old_partition(spark, scratch):
    """Also where the session asks for dynamic partition overwrites."""
    columns = {f.name: f.dataType.simpleString() for f in declared_schema("country_year").fields}
    row = lambda year: spark.range(1).select(*[F.lit(year if c == "year" else "1").cast(t).alias(c) for c, t in columns.items()])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in ("2010", "2011"):
            storage.write_dataset(row(year), scratch, "country_year", partition_by=["year", "region"])
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    stored = storage.read_declared(spark, scratch, "country_year").select(F.col("year").cast("string")).collect()
    assert [y for (y,) in stored] == ["2011"]


def test_negative_zero_becomes_zero(spark):
    out = conform_schema(spark.createDataFrame([("-0",), ("-1.5",), ("x",)], "value string"), StructType.fromDDL("value double")).collect()
    assert [str(v) for (v,) in out] == ["0.0", "-1.5", "None"]


def test_partitions_are_written_without_sorting_rows(spark, scratch):
    """The setting holds while the files are written, and no longer."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    seen, before = [], spark.conf.get(key)
    rows = spark.createDataFrame([(2000, "North"), (2001, None)], "year int, region string")

    def complete(some):
        return some.withColumn("definition", F.lit("long text"))

    with storage.unsorted_partitions(spark):
        seen.append(int(spark.conf.get(key)))
    storage.write_dataset(rows, scratch, "country_year", partition_by=["year", "region"], complete=complete)
    assert seen[0] > 0 and spark.conf.get(key) == before
    stored = storage.read_declared(spark, scratch, "country_year").select("year", "region", "definition")
    assert sorted(stored.collect(), key=lambda row: row.year) == [(2000, "North", "long text"), (2001, None, "long text")]
