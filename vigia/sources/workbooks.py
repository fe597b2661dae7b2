"""Spreadsheet workbooks (``.xlsx``) as rows of cell values keyed by header.

Spark has no Excel source, so the files are scanned with ``binaryFile`` and
each file is unpacked on an executor inside ``mapInPandas`` with the standard
``zipfile`` and ``xml.etree`` modules. Every data row becomes a map from the
sheet's header text to the cell text, so sheets with different columns stack
by column name (a column a sheet lacks reads as null).
"""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from vigia.runtime import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
WORKBOOK_ROWS = "path string, sheet string, row int, cells map<string,string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _cell_text(c, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    v = c.find("m:v", _NS)
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in (None, "n") and float(v.text).is_integer():
        return str(int(float(v.text)))
    return v.text


def column_name(header: str) -> str:
    """A header as a column name: trimmed, lower-cased, without accents, ``_`` for inner spaces."""
    plain = unicodedata.normalize("NFD", header.strip().lower())
    return "".join(ch for ch in plain if not unicodedata.combining(ch)).replace(" ", "_")


def workbook_rows(content: bytes, path: str, sheets: set[str] | None = None) -> list[tuple]:
    """(path, sheet, row number, {header: value}) for every data row of every chosen sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    book = ET.fromstring(z.read("xl/workbook.xml"))
    out = []
    for sh in book.find("m:sheets", _NS).findall("m:sheet", _NS):
        name = sh.get("name")
        if sheets is not None and name not in sheets:
            continue
        file = target[sh.get(f"{{{_NS['r']}}}id")].lstrip("/")
        file = file if file.startswith("xl/") else f"xl/{file}"
        data = ET.fromstring(z.read(file)).find("m:sheetData", _NS)
        header: dict[int, str] = {}
        for row in data.findall("m:row", _NS):
            values = {_column_index(c.get("r")): _cell_text(c, shared) for c in row.findall("m:c", _NS)}
            if not header:
                header = {i: v for i, v in values.items() if v is not None}
                continue
            out.append((path, name, int(row.get("r")), {header[i]: v for i, v in values.items() if i in header}))
    return out


def read_workbooks(spark: SparkSession, path_glob: str, sheets: list[str] | None = None) -> DataFrame:
    """Rows of all sheets (or the named ones) of the workbooks matching ``path_glob``."""
    chosen = set(sheets) if sheets is not None else None

    def run(batches):
        for pdf in batches:
            rows = [r for p, c in zip(pdf["path"], pdf["content"]) for r in workbook_rows(bytes(c), p, chosen)]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row", "cells"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path_glob)
    return files.select("path", "content").mapInPandas(run, WORKBOOK_ROWS)


def workbook_cells(files: DataFrame, spellings: dict[str, str]) -> DataFrame:
    """Rows of all sheets of the workbooks in ``content``, their cells keyed by column name.

    ``spellings`` leads from other names of a column to its usual one.
    """
    ship_package(files.sparkSession)

    def run(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = workbook_rows(bytes(content), path)
                names = {h: spellings.get(column_name(h), column_name(h)) for r in rows for h in r[3]}
                yield pd.DataFrame([(*r[:3], {names[h]: v for h, v in r[3].items()}) for r in rows],
                                   columns=["path", "sheet", "row", "cells"])

    return files.select("path", "content").mapInPandas(run, WORKBOOK_ROWS)
