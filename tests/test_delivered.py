"""Delivered files loaded into tables, and the studies and coverage reports against independent SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from vigia.plans import ingest
from vigia.sources.delivered import postal_records, raw_incidents


def test_raw_exports_follow_their_headers(spark):
    # Export text made up for this test: another column order, a byte-order mark, quoted breaks, short records.
    first = '﻿NUM_BO\tANO_BO\tBAIRRO\tIDADE\tDATANASCIMENTO\r\n7\t2020\t"VILA\t""A""\nSUL"\t34.0\t31/12/1999\r\n8\tx\t C \tNaN'
    second = "BAIRRO\tANO_BO\n\t2021\n"
    landed = dt.datetime(2023, 5, 1, 2, 3)
    files = spark.createDataFrame([("a/1.tsv", landed, first.encode("utf-16-le")), ("b/2.tsv", landed, second.encode("utf-16-le")),
                                   ("c/3.tsv", landed, b"")], "path string, landed_at timestamp_ntz, content binary")
    rows = raw_incidents(files).select("SOURCE_FILE", "ANO_BO", "NUM_BO", "BAIRRO", "IDADE", "DATANASCIMENTO", "LOADED_AT")
    assert sorted(map(tuple, rows.collect()), key=repr) == [
        ("a/1.tsv", 2020, 7, 'VILA\t"A"\nSUL', 34.0, dt.date(1999, 12, 31), landed),
        ("a/1.tsv", None, 8, " C ", None, None, landed), ("b/2.tsv", 2021, None, None, None, None, landed)]


def test_postal_files_keep_zeros(spark):
    # Postal records made up for this test.
    text = '01234567,"Rua A, B",,Centro,12,26,\n01234567,"Rua\n""C""",x,,1x,3\n09999999\n'
    rows = postal_records(spark.createDataFrame([(text.encode(),)], "content binary")).collect()
    assert [tuple(r) for r in rows] == [("01234567", "Rua A, B", None, "Centro", 12, "26"),
                                        ("01234567", 'Rua\n"C"', "x", None, None, "3"),
                                        ("09999999", None, None, None, None, None)]


def test_workbooks_load_as_typed_rows(spark, sf001):
    rows = ingest.load_victim_workbooks(spark, sf001)
    assert {r.dataset for r in rows.select("dataset").distinct().collect()} == {"homicidio", "feminicidio"}
    # Only femicide sheets have dates; a sheet is named after the year of its rows.
    dated = rows.where("dataset = 'feminicidio'")
    assert dated.count() > 0
    assert dated.where("coalesce(year(data_fato) != cast(trim(sheet) as int), true)").count() == 0
    assert dated.where("coalesce(cast(datahora_registro_bo as date) < data_fato, true)").count() == 0
    assert rows.where("ano_estatistica is null or natureza_apurada is null").count() == 0
