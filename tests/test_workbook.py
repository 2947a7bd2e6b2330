"""Workbooks as spreadsheet programs write them: printed headers, cells without
addresses, shared, formatted and phonetic texts."""

from __future__ import annotations

import zipfile

import pytest

from panelcraft.operators.reshape import unpivot_years
from panelcraft.plans import panel
from panelcraft.sources import workbook
from panelcraft.sources.storage import read_declared
from panelcraft.sources.tables import PanelTables
from panelcraft.sources.workbook import read_workbooks
from tests.frames import assert_same_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/{}/2006/relationships"


def _cell(value) -> str:
    return f"<c><v>{value}</v></c>" if isinstance(value, (int, float)) else f'<c t="inlineStr"><is><t>{value}</t></is></c>'


def _write(path, sheets):
    """A made-up workbook; the text ``SHARED`` stands for the first shared string."""
    with zipfile.ZipFile(path, "w") as book:
        tabs = "".join(f'<sheet name="s{i}" sheetId="{i}" r:id="r{i}"/>' for i in range(len(sheets)))
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS.format("officeDocument")}"><sheets>{tabs}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="worksheets/x{9 - i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{LINKS.format("package")}">{links}</Relationships>')
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><r><t>North</t></r><r><t>land</t></r><rPh><t>hint</t></rPh></si></sst>")
        for i, rows in enumerate(sheets):
            lines = "".join(f"<row>{''.join(map(_cell, row))}</row>" for row in rows)
            lines = lines.replace(_cell("SHARED"), '<c t="s"><v>0</v></c>')
            book.writestr(f"xl/worksheets/x{9 - i}.xml", f"<worksheet {MAIN}><sheetData>{lines}</sheetData></worksheet>")


def test_printed_headers_and_texts_are_understood(spark, tmp_path):
    ids = ["Country code", "Country name", "Series code", "Series name", "SCALE", "Decimals"]
    data = [[*ids, 1990, "1991"], ["NL", "SHARED", "s", "Series", 0, 1, 2.5, ".."]]
    entities = [["Country code", "Country name", "Region"], ["NL", "SHARED", "North"]]
    series = [["Series code", "Series name", "Topic", "Periodicity"], ["s", "Series", "t", "Annual"]]
    _write(tmp_path / "a.xlsx", [data, entities, series])
    sheet, countries, measures = read_workbooks(spark, str(tmp_path))
    long = {(r.country_name, r.year, r.value) for r in unpivot_years(sheet).collect()}
    assert long == {("Northland", 1990, "2.5"), ("Northland", 1991, "..")}
    assert countries.drop("source_file").first().asDict() == {"country_code": "NL", "country_name": "Northland", "region": "North"}
    assert measures.first().topic == "t"


def test_older_workbooks_stop_the_job(spark, tmp_path):
    (tmp_path / "old.xls").write_bytes(b"made up, not a workbook")
    with pytest.raises(Exception, match="old.xls"):
        read_workbooks(spark, str(tmp_path))


IDS = ["Country code", "Country name", "Series code", "Series name", "SCALE", "Decimals"]


def test_all_workbooks_together_equal_each_by_itself(spark, small_dir):
    files = PanelTables(spark, small_dir).workbooks

    def observations(some):
        rows = workbook.workbook_rows(some)
        return panel.panel_numeric(workbook.year_cells(rows), workbook.sheet_table(rows, "entities"), workbook.sheet_table(rows, "series"))

    alone = None
    for (path,) in files.select("path").collect():
        one = observations(files.where(files["path"] == path))
        alone = one if alone is None else alone.union(one)
    assert_same_rows(observations(files).toPandas(), alone.toPandas())


@pytest.mark.parametrize("content", [b"not a zip file", None])
def test_unreadable_workbooks_are_named(spark, tmp_path, content):
    if content is None:  # a data sheet without one of its headers
        _write(tmp_path / "bad.xlsx", [[IDS[1:], ["Aland"]], [["Country code"]], [["Series code"]]])
    else:
        (tmp_path / "bad.xlsx").write_bytes(content)
    with pytest.raises(Exception, match="bad.xlsx"):
        read_workbooks(spark, str(tmp_path))
