"""Cells of delivered files survive as they are, and a file without a needed column is refused by name."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import zipfile

import pytest
from routeledger.sources import sinks

NAMES = ["trip_id", "route", "trip_date", "reason", "direction", "planned_start", "duty", "export_file", "exported_at"]
MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_csv(path, rows, names=NAMES):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([names, *rows])


def _write_workbook(path, rows, sheet):
    """A workbook whose second sheet is ``sheet``, with cells as numbers or shared strings with formatted runs."""
    strings, lines = [], []
    for number, row in enumerate(rows, start=1):
        cells = ""
        for column, value in zip("ABCDEF", row):
            if isinstance(value, str):
                strings.append(f"<si><r><t>{value[:1]}</t></r><r><t>{value[1:]}</t></r><rPh><t>hint</t></rPh></si>")
                cells += f'<c r="{column}{number}" t="s"><v>{len(strings) - 1}</v></c>'
            elif value is not None:
                cells += f'<c r="{column}{number}"><v>{value}</v></c>'
        lines.append(f'<row r="{number}">{cells}</row>')
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets><sheet name="Notes" r:id="a"/>'
                                         f'<sheet name="{sheet}" r:id="b"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                      'relationships"><Relationship Id="a" Target="worksheets/notes.xml"/><Relationship Id="b" '
                      'Target="/xl/worksheets/data.xml"/></Relationships>')
        book.writestr("xl/worksheets/notes.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
        book.writestr("xl/worksheets/data.xml", f"<worksheet {MAIN}><sheetData>{''.join(lines)}</sheetData></worksheet>")
        book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(strings)}</sst>")


def test_emptied_month_keeps_no_old_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 2, 1))], "trip_id long, month date")
    sinks.write_partitions(rows, str(tmp_path / "t"), ["month"])
    sinks.replace_month(rows.where("trip_id > 5"), str(tmp_path / "t"), dt.date(2025, 2, 1))
    assert [r.trip_id for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [1]
