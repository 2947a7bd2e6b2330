"""Stored datasets: ``<root>/<name>`` in Parquet, CSV or JSON lines, with declared schemas.

Paths are plain Hadoop URIs, so the same calls work on local disks, HDFS and
object stores.  Writers are Spark's distributed writers; nothing is collected
to the driver.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcraft.operators.schema import conform_schema, declared_schema

FORMATS = ("parquet", "csv", "json")
MODES = ("overwrite", "append")

# CSV options that round-trip text exactly: quotes doubled, white space kept,
# line breaks inside quoted fields allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


# Cap on rows per file.
MAX_RECORDS_PER_FILE = 5_000_000


# Folders that a task writes to at a time before it sorts its rows by folder.
OPEN_PARTITIONS = 64


@contextlib.contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write into several folders at a time.

    By default Spark sorts the rows of every task by folder before it writes
    them, long texts included, which takes many times the room of the files.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def cluster_for_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so that each directory partition is written by few tasks.

    Without this every task writes one file into every partition it holds
    (tasks x partitions small files).  Adaptive execution sizes the tasks by
    what was shuffled: it splits a large partition over as many tasks as its
    bytes need and joins small ones.
    """
    return df.hint("rebalance", *partition_by)


def dataset_path(root: str, name: str = "") -> str:
    """``root/name`` with trailing slashes stripped; the root when ``name`` is empty."""
    root = root.rstrip("/")
    name = name.rstrip("/")
    return f"{root}/{name}" if name else root


def read_dataset(
    spark: SparkSession, root: str, name: str = "", schema: StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read a stored dataset; a missing path raises instead of giving no rows.

    With ``schema`` the declared types are applied, partition columns
    included, instead of being inferred from folder names.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = dataset_path(root, name)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def write_dataset(
    df: DataFrame,
    root: str,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    single_file: bool = False,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    compression: str | None = None,
) -> str:
    """Write ``df`` as the named dataset in its declared schema; returns the path.

    ``complete`` may attach wide columns to the rows after they were shuffled
    into partitions, so that these are never moved; it must keep the rows.

    The name must have a declared schema and the format and mode must be
    known; all three are checked before anything is written.  ``overwrite``
    replaces the whole dataset; ``append`` adds files.  ``single_file``
    coalesces to one output file for small BI extracts.  ``compression`` names
    a codec of the format, which is otherwise the format's own default.
    """
    schema = declared_schema(name)
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    rows = df if complete else conform_schema(df, schema)
    if single_file:
        rows = rows.coalesce(1)
    elif partition_by:
        rows = cluster_for_partitions(rows, partition_by)
    if complete:
        rows = conform_schema(complete(rows), schema)
    writer = rows.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    # A session may prefer dynamic overwrites, which would leave old partitions.
    writer = writer.option("partitionOverwriteMode", "static")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = dataset_path(root, name)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    with unsorted_partitions(df.sparkSession):
        writer.format(fmt).save(path)
    return path


def read_declared(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a published dataset back in its declared column order and types."""
    schema = declared_schema(name)
    return conform_schema(read_dataset(spark, root, name, schema, fmt), schema)


def publish(df: DataFrame, root: str, name: str, bi_folder: str = "bi", partition_by=None, complete=None) -> DataFrame:
    """Write ``df`` as Parquet under ``root`` and as CSV under ``root/bi_folder``.

    The result is computed once: the CSV copy is written from the stored
    Parquet files, so both copies hold the same rows even if the inputs
    change meanwhile, and the plan is not run twice.  It is compressed with gzip,
    as it repeats the long definition of a series in every row.  See ``write_dataset`` for
    ``complete``.
    """
    spark = df.sparkSession
    write_dataset(df, root, name, partition_by=partition_by, complete=complete)
    stored = read_declared(spark, root, name)
    write_dataset(stored, dataset_path(root, bi_folder), name, fmt="csv", compression="gzip")
    return stored
