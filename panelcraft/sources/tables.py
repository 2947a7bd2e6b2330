"""Loading the input tables of a panel from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcraft.session import spread_small_scan

# Input table names inside a panel folder: <folder>/<name>.parquet
WIDE = "indicator_wide"
ENTITIES = "entity_sheet"
SERIES = "series_sheet"
POLARITY = "score_polarity"
GROUPS = "entity_groups"
REVISIONS = "indicator_revisions"
WORKBOOKS = "workbook_files"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Spark lists files and reads the footer
    schema only, the scan itself runs when an action needs it."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class PanelTables:
    """The sheets and parameter tables of one panel, as lazy DataFrames."""

    spark: SparkSession
    folder: str

    @property
    def wide(self) -> DataFrame:
        return spread_small_scan(read_table(self.spark, self.folder, WIDE))

    @property
    def entities(self) -> DataFrame:
        return read_table(self.spark, self.folder, ENTITIES)

    @property
    def series(self) -> DataFrame:
        return read_table(self.spark, self.folder, SERIES)

    @property
    def polarity(self) -> DataFrame:
        return read_table(self.spark, self.folder, POLARITY)

    @property
    def groups(self) -> DataFrame:
        return read_table(self.spark, self.folder, GROUPS)

    @property
    def revisions(self) -> DataFrame:
        return read_table(self.spark, self.folder, REVISIONS)

    @property
    def workbooks(self) -> DataFrame:
        return read_table(self.spark, self.folder, WORKBOOKS)
