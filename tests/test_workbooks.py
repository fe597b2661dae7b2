"""Workbook reading on a tiny workbook the test writes, with two sheets of different columns."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from vigia.runtime import ship_package
from vigia.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows):
    body = "".join(
        f'<row r="{i}">' + "".join(
            f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
            else f'<c r="{chr(65 + j)}{i}"><v>{v}</v></c>' for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows, 1))
    return f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>'


def _workbook(path, sheets):
    # A made-up two-sheet workbook in the Office Open XML layout.
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml" Type="x"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows))


def test_read_and_stack(spark, tmp_path):
    ship_package(spark)
    _workbook(tmp_path / "victims.xlsx", {"2021": [["municipio_", "idade_pessoa"], ["Limeira", 31], ["Birigui", None]],
                                          " 2022": [["municipio_", "hora_fato"], ["Marília", "A TARDE"]]})
    df = read_workbooks(spark, str(tmp_path))
    rows = df.select("sheet", "row", F.col("cells")["municipio_"].alias("m"), F.col("cells")["idade_pessoa"].alias("a"),
                     F.col("cells")["hora_fato"].alias("h")).orderBy("sheet", "row").collect()
    assert [tuple(r) for r in rows] == [(" 2022", 2, "Marília", None, "A TARDE"), ("2021", 2, "Limeira", "31", None),
                                        ("2021", 3, "Birigui", None, None)]
    assert read_workbooks(spark, str(tmp_path), sheets=[" 2022"]).count() == 1
