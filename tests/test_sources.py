"""Inputs whose columns differ from the declared ones are refused."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import types as T

from routeledger.operators import damage
from routeledger.sources.tables import read_table

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(path, rows) -> None:
    cells = "".join(
        f'<row r="{r}">' + "".join(f'<c r="{"ABC"[i]}{r}" t="inlineStr"><is><t>{v}</t></is></c>' for i, v in enumerate(row))
        + "</row>" for r, row in enumerate(rows, 1))
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets>'
                                      '<sheet name="Routes" r:id="one"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">'
                                                 '<Relationship Id="one" Target="worksheets/one.xml"/></Relationships>')
        z.writestr("xl/worksheets/one.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{cells}</sheetData></worksheet>')


def test_renamed_and_retyped_columns_are_refused(spark, tmp_path):
    units = spark.createDataFrame([("Колонна № 1", "Речная", 1)], "unit_label string, site string, extra int")
    for root, table in (("good", units), ("renamed", units.withColumnRenamed("site", "depot")),
                        ("retyped", units.selectExpr("unit_label", "1 as site"))):
        table.write.parquet(str(tmp_path / root / "fleet_units.parquet"))
    assert read_table(spark, str(tmp_path / "good"), "fleet_units").columns == ["unit_label", "site"]
    for root, fault in (("renamed", "site is missing"), ("retyped", "site is int")):
        with pytest.raises(ValueError, match=fault):
            read_table(spark, str(tmp_path / root), "fleet_units")


def test_spines_hold_every_day_of_each_site(spark):
    units = spark.createDataFrame([("Колонна № 1", "Речная"), ("Колонна № 2", "Речная"), ("Колонна № 3", None)],
                                  "unit_label string, site string")
    dated = spark.sql("select date'2025-01-30' as d union all select date'2025-02-02'")
    days = damage.report_days((dated, "d"))
    assert damage.day_spine(spark, days).count() == damage.site_spine(units, days).count() == 31 + 28
    assert damage.unit_spine(units, days).count() == 3 * (31 + 28)
    assert damage.site_spine(units, damage.report_days((dated.limit(0), "d"))).isEmpty()
