"""Parallel ingest of ``.xlsx`` workbooks.

Each workbook is one row ``(path, content)``.  A task reads its sheets with the
standard library's zip and XML modules, one sheet row after the other, and
emits each as a record that maps the sheet's headers to texts, so sheets need
no rebuilding and no sheet is ever held whole.  A workbook cannot be split, so
parallelism is per file; many files are read by many tasks.
"""

from __future__ import annotations

import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.session import store

# Functions of this module run inside Python workers; ship them by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
FILES_PER_TASK = 4
ROWS_PER_BATCH = 5_000

# The sheets by position, and the headers that a data sheet must have; its
# other columns are years.
SHEETS = ("data", "entities", "series")
DATA_HEADERS = ("Country code", "Country name", "Series code", "Series name", "SCALE", "Decimals")
# What the panel uses of the other two; a workbook may lack some of it.
ENTITY_HEADERS = ("Country code", "Country name", "Capital city", "Region", "Income group", "Lending category")
SERIES_HEADERS = ("Series code", "Series name", "Topic", "Definition")

ROW_SCHEMA = "source_file string, sheet string, line int, cells map<string,string>"
_ROW_TYPES = pa.schema([("source_file", pa.string()), ("sheet", pa.string()), ("line", pa.int32()), ("cells", pa.map_(pa.string(), pa.string()))])


class WorkbookFormatError(ValueError):
    """Raised for files that are not ``.xlsx`` workbooks."""


def _column_number(letters: str) -> int:
    number = 0
    for ch in letters:
        number = number * 26 + (ord(ch) - ord("A") + 1)
    return number


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    """Plain or formatted text; phonetic hints are not part of it."""
    return "".join(t.text or "" for t in [*node.findall("m:t", _NS), *node.findall("m:r/m:t", _NS)])


def _number_text(raw: str) -> str:
    """Render a stored number the way a reader expects: 1990.0 -> '1990'."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and "e" not in raw.lower() and abs(value) < 1e15:
        return str(int(value))
    return raw


def _elements(stream, parent: str, name: str) -> Iterator[ET.Element]:
    """The ``name`` elements inside ``parent``, each forgotten after its turn."""
    holder = None
    for event, element in ET.iterparse(stream, events=("start", "end")):
        if event == "start" and element.tag == f"{{{_NS['m']}}}{parent}":
            holder = element
        elif event == "end" and element.tag == f"{{{_NS['m']}}}{name}":
            yield element
            holder.clear()


def _cell_text(cell: ET.Element, shared: list[str]) -> str | None:
    """What a cell shows; None where it is blank."""
    kind, value = cell.get("t", "n"), cell.find("m:v", _NS)
    if kind == "inlineStr":
        return _unescape(_text_of(cell.find("m:is", _NS)))
    if value is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind in ("str", "e"):
        return _unescape(value.text or "")
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return _number_text(value.text or "")


def _sheet_rows(stream, shared: list[str]) -> Iterator[dict[int, str]]:
    """The texts of each row by column number."""
    for row in _elements(stream, "sheetData", "row"):
        column, texts = 0, {}
        for cell in row.findall("m:c", _NS):
            # Cells without an address follow the one before.
            column = _column_number(_CELL_REF.match(cell.get("r")).group(1)) if cell.get("r") else column + 1
            text = _cell_text(cell, shared)
            if text is not None:
                texts[column] = text
        yield texts


def decode_workbook(path: str, content: bytes) -> Iterator[tuple[str, int, dict[str, str]]]:
    """Yield ``(sheet, line, {header: text})`` for the first three sheets of one
    ``.xlsx`` workbook, in the order of their tabs.

    Line 0 is the header row and maps each header to its column number; rows
    without any text are passed over.  Files that are no such workbook raise an
    error that names them, as does a data sheet without one of its headers.
    """
    if path.lower().endswith(".xls"):
        raise WorkbookFormatError(f"{path}: legacy binary .xls needs a codec that is not installed")
    try:
        book = zipfile.ZipFile(io.BytesIO(content))
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        raise WorkbookFormatError(f"{path}: not an .xlsx workbook") from exc
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as stream:
            shared = [_unescape(_text_of(item)) for item in _elements(stream, "sst", "si")]
    targets = {rel.get("Id"): rel.get("Target") for rel in rels.findall("p:Relationship", _NS)}
    tabs = workbook.find("m:sheets", _NS).findall("m:sheet", _NS)
    if len(tabs) < len(SHEETS):
        raise WorkbookFormatError(f"{path}: has {len(tabs)} sheets instead of {len(SHEETS)}")
    for name, tab in zip(SHEETS, tabs, strict=False):
        target = targets[tab.get(f"{{{_NS['r']}}}id")].lstrip("/")
        with book.open(target if target.startswith("xl/") else f"xl/{target}") as stream:
            rows = _sheet_rows(stream, shared)
            headers = next(rows, {})
            missing = set(DATA_HEADERS) - set(headers.values()) if name == "data" else ()
            if missing:
                raise WorkbookFormatError(f"{path}: the data sheet lacks {', '.join(sorted(missing))}")
            yield name, 0, {header: str(column) for column, header in headers.items()}
            for line, texts in enumerate(rows, start=1):
                if texts:
                    yield name, line, {headers[column]: text for column, text in texts.items() if column in headers}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            for sheet, line, cells in decode_workbook(path.as_py(), content.as_py()):
                rows.append({"source_file": path.as_py(), "sheet": sheet, "line": line, "cells": list(cells.items())})
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ROW_TYPES)
                    rows = []
    yield pa.RecordBatch.from_pylist(rows, _ROW_TYPES)


def find_workbooks(spark: SparkSession, location: str, pattern: str = "*.[xX][lL][sS]*") -> DataFrame:
    """``(path, content)`` of every workbook under ``location``.

    Files in the older ``.xls`` format are not passed over; reading them stops
    the job with an error that names them.
    """
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(location).select("path", "content")


def workbook_rows(files: DataFrame) -> DataFrame:
    """``(source_file, sheet, line, cells)``: the rows of the first three sheets.

    ``files`` has a row ``(path, content)`` for each workbook.  The rows are
    stored, so each workbook is decoded once whatever is made of it.
    """
    spark = files.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)
    return store(files.select("path", "content").repartition(tasks, "path").mapInArrow(_decode_batches, ROW_SCHEMA), "workbooks")


def column_name(header: str) -> str:
    """The library's name for a sheet header: ``Country code`` is
    ``country_code`` and the year ``1990`` is ``y1990``."""
    name = "_".join(header.lower().split())
    return f"y{name}" if re.fullmatch("[0-9]{4}", name) else name


def sheet_table(rows: DataFrame, sheet: str, wanted: Sequence[str] | None = None) -> DataFrame:
    """One sheet of all workbooks as a table, with its workbook as ``source_file``.

    It has a text column for each of the ``wanted`` headers, or for every header
    that any workbook has, NULL where one lacks it or the cell is blank.
    """
    part = rows.where(F.col("sheet") == sheet)
    # Headers are metadata: a row for each column of a sheet, not for its data.
    found = part.where("line = 0").select(F.explode("cells").alias("header", "place")).groupBy("header").agg(F.min(F.col("place").cast("int")).alias("place"))
    headers = wanted or [r.header for r in found.orderBy("place", "header").collect()]
    columns = [F.col("cells")[header].alias(column_name(header)) for header in headers if column_name(header) != "source_file"]
    return part.where("line > 0").select(*columns, "source_file")


def year_cells(rows: DataFrame) -> DataFrame:
    """The data sheets as one row per line and year that has a text, without
    the detour over a wide table."""
    named = [F.col("cells")[header].alias(column_name(header)) for header in DATA_HEADERS]
    years = F.map_filter("cells", lambda header, _: ~header.isin(*DATA_HEADERS))
    lines = rows.where("sheet = 'data' and line > 0").select("source_file", *named, F.explode(years).alias("header", "value"))
    return lines.withColumn("year", F.col("header").cast("int")).drop("header")


def read_workbooks(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(data, entities, series)`` from the first three sheets of every
    workbook under ``location``, each the union of that sheet over all
    workbooks (rows repeated across workbooks stay repeated)."""
    rows = workbook_rows(find_workbooks(spark, location))
    return tuple(sheet_table(rows, sheet) for sheet in SHEETS)
