"""Folding and number parsing for every character and for text that merely looks like a number."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from vigia.functions.numbers import decimal_comma
from vigia.functions.text import fold_ascii
from vigia.plans.scoring import frequency_points_neighborhood, risk_target


def test_folding_equals_unicode_decomposition_for_all_characters(spark):
    text = "".join(chr(c) for c in range(1, 0x110000) if not 0xD800 <= c <= 0xDFFF)
    parts = [text[i:i + 500] for i in range(0, len(text), 500)]
    got = spark.createDataFrame(list(enumerate(parts)), "i int, t string").orderBy("i").select(fold_ascii("t")).collect()
    assert [r[0] for r in got] == [unicodedata.normalize("NFKD", p).encode("ascii", "ignore").decode() for p in parts]


def test_only_numbers_parse(spark):
    rows = [("12d",), ("12,5f",), ("NaN",), ("Infinity",), ("-23,55",), ("7",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "x string").select(decimal_comma("x")).collect()]
    assert got == [None, None, None, None, -23.55, 7.0, None, None]


def test_a_later_job_leaves_earlier_results_readable(spark, small):
    first = frequency_points_neighborhood(spark, small)
    n = first.count()
    risk_target(spark, small).count()
    assert first.select(F.count(F.lit(1))).first()[0] == n
