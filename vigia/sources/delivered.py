"""Delivered files that a table holds as bytes: delimited text and workbooks, loaded into typed tables.

A file can't be split, because a quoted field may hold line breaks, so each is
read by one task and the files are what Spark spreads over the cluster. The task
decodes a file piece by piece and passes its records on in batches.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FloatType, LongType, StringType, StructField, StructType

from vigia.functions.dates import day_first_date
from vigia.functions.numbers import decimal_point, whole_number
from vigia.runtime import ship_package
from vigia.sources.exports import EXPORT_COLUMNS
from vigia.sources.workbooks import workbook_cells

POSTAL_COLUMNS = ["cep", "logradouro", "complemento", "bairro", "id_cidade", "id_estado"]

# Columns of the victim workbooks and their types, in output order.
VICTIM_COLUMNS = {
    "departamento_circunscricao": "string", "seccional_circunscricao": "string", "municipio_circunscricao": "string",
    "dp_circunscricao": "string", "mes_estatistica": "int", "ano_estatistica": "int",
    "datahora_registro_bo": "timestamp_ntz", "ano_bo": "int", "municipio_elaboracao": "string",
    "dp_elaboracao": "string", "sec_elaboracao": "string", "hora_fato": "string", "data_fato": "date",
    "desc_tipo_local": "string", "logradouro": "string", "num_logradouro": "string", "latitude": "double",
    "longitude": "double", "tp_pessoa": "string", "sexo_pessoa": "string", "idade_pessoa": "string",
    "dt_nascimento_pessoa": "date", "cor_pele": "string", "profissao": "string", "natureza_apurada": "string",
    "desdobramento": "string",
}
# Headers that some sheets spell differently, and the column that they mean.
VICTIM_HEADERS = {"desc_tipolocal": "desc_tipo_local", "numero_logradouro": "num_logradouro",
                  "tipo_pessoa": "tp_pessoa", "data_nascimento_pessoa": "dt_nascimento_pessoa"}


def split_records(content: bytes, columns: list[str], sep: str, encoding: str, header: bool) -> Iterator[list[str | None]]:
    """The records of one file, their fields in the order of ``columns``; missing and empty fields are None.

    With ``header`` the first record names the fields, otherwise they come in
    the order of ``columns``. Blank lines are no records.
    """
    text = io.TextIOWrapper(io.BytesIO(content), encoding=encoding, errors="replace", newline="")
    if text.read(1) != "\ufeff":
        text.seek(0)
    csv.field_size_limit(sys.maxsize)
    records = (r for r in csv.reader(text, delimiter=sep) if r)
    names = [n.strip() for n in next(records, [])] if header else columns
    place = [names.index(c) if c in names else sys.maxsize for c in columns]
    for r in records:
        yield [(r[i] or None) if i < len(r) else None for i in place]


def delimited_records(files: DataFrame, columns: list[str], sep: str, encoding: str, header: bool,
                      keep: list[str], batch_records: int = 5000) -> DataFrame:
    """One row per record of every file in ``content``: the file's ``keep`` columns and ``columns`` as text."""
    ship_package(files.sparkSession)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch.column(len(keep))):
                found = split_records(content.as_py() or b"", columns, sep, encoding, header)
                while part := list(islice(found, batch_records)):
                    same = [batch.column(k).take(pa.array([i] * len(part))) for k in range(len(keep))]
                    cells = [pa.array(c, type=pa.string()) for c in zip(*part, strict=True)]
                    yield pa.RecordBatch.from_arrays([*same, *cells], names=[*keep, *columns])

    kept = files.select(*keep, "content")
    schema = StructType([*kept.schema.fields[:-1], *[StructField(c, StringType()) for c in columns]])
    return kept.mapInArrow(records, schema)


def _typed(c: Column, kind: DataType) -> Column:
    if isinstance(kind, LongType):
        return whole_number(c)
    if isinstance(kind, FloatType):
        return decimal_point(c).cast("float")
    return day_first_date(c) if isinstance(kind, DateType) else c


def raw_incidents(files: DataFrame) -> DataFrame:
    """Police-report exports (``path``, ``landed_at``, UTF-16LE ``content``) as the typed raw incident table.

    Files differ in their columns and the order of them, so fields are found by
    header name. Text that doesn't fit a typed column gives null there.
    """
    names = [n for n, _ in EXPORT_COLUMNS]
    rows = delimited_records(files, names, "\t", "utf-16-le", True, ["path", "landed_at"])
    return rows.select(*[_typed(F.col(n), t).alias(n) for n, t in EXPORT_COLUMNS], F.col("path").alias("SOURCE_FILE"),
                       F.col("landed_at").cast("timestamp_ntz").alias("LOADED_AT"))


def postal_records(files: DataFrame) -> DataFrame:
    """Headerless postal-code files (UTF-8 ``content``) as one directory; codes stay text and keep leading zeros."""
    rows = delimited_records(files, POSTAL_COLUMNS, ",", "utf-8", False, [])
    return rows.withColumn("id_cidade", whole_number("id_cidade"))


def _from_cell(c: Column, kind: str) -> Column:
    """A workbook cell's text as ``kind``; dates are day numbers counted from 1899-12-30."""
    number = decimal_point(c)
    if kind == "int":
        return whole_number(c).try_cast("int")
    if kind == "double":
        return number
    if kind == "date":
        return F.date_add(F.lit("1899-12-30").cast("date"), F.floor(number).cast("int"))
    if kind == "timestamp_ntz":
        seconds = F.round(number * 86400).cast("long")
        return F.lit("1899-12-30 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
            F.floor(seconds / 86400).cast("int"), F.lit(0), F.lit(0), (seconds % 86400).cast("decimal(18,6)"))
    return F.when(c != "", c)


def victim_rows(files: DataFrame) -> DataFrame:
    """All sheets of the victim workbooks (``path``, ``content``) stacked by header name into one typed table."""
    cells = workbook_cells(files, VICTIM_HEADERS)
    return cells.select(F.substring_index("path", "/", 1).alias("dataset"), "sheet", *[
        _from_cell(F.try_element_at("cells", F.lit(n)), kind).alias(n) for n, kind in VICTIM_COLUMNS.items()])
