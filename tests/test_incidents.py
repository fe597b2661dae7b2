"""Cleaning and profiling jobs on the raw export table against independent SQL and worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from vigia.functions import text as X
from vigia.functions.vehicle import canonical_make, make_and_model
from vigia.plans import incidents as I

SQL_CASES = [
    (I.parse_incident_datetimes, I.PARSE_INCIDENT_DATETIMES_SQL),
    (I.clean_place_names, I.CLEAN_PLACE_NAMES_SQL),
    (I.clean_vehicle_fields, I.CLEAN_VEHICLE_FIELDS_SQL),
    (I.clean_person_fields, I.CLEAN_PERSON_FIELDS_SQL),
    (I.dedupe_incidents, I.DEDUPE_INCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_worked_text_cases(spark):
    df = spark.createDataFrame([("SÃO JOÃO", "RUA DAS FLORES", "CAMPINAS -SP", "VW/GOL 1.0"),
                                ("SANTA RITA DE SAO JOSE", "AVENIDA PERUANA", "RECIFE/PE", "I/M.BENZ C180"),
                                ("STO. ANDRE", "PRAÇA X", None, "H/HONDA CG 125"),
                                ("MÜLLER", None, "X", "FIAT")], "c string, s string, n string, v string")
    make, model = make_and_model("v")
    got = df.select(X.abbreviate_saints(X.strip_accents_upper("c")).alias("c"),
                    X.abbreviate_street_type("s").alias("s"), X.strip_state_suffix("n").alias("n"),
                    canonical_make(make).alias("make"), model.alias("model")).collect()
    assert [r.c for r in got] == ["S.JOAO", "SANTA RITA DE S.JOSE", "S. ANDRE", "MÜLLER"]
    # RUA is replaced even inside a word, as the export cleaning has always done.
    assert [r.s for r in got] == ["R DAS FLORES", "AVENIDA PERNA", "PRAÇA X", None]
    assert [r.n for r in got] == ["CAMPINAS", "RECIFE", None, "X"]
    assert [(r.make, r.model) for r in got] == [("VOLKSWAGEN", "GOL 1.0"), ("MERCEDES-BENZ", "C180"),
                                                ("HONDA", "HONDA CG 125"), ("FIAT", None)]


def test_place_key_and_fold(spark):
    df = spark.createDataFrame([("Santo André",), ("Santos",), ("São 1º",), (None,)], "c string")
    got = [r[0] for r in df.select(X.place_key("c")).collect()]
    assert got == ["s.andre", "s.s", "s.1o", None]
    assert [r[0] for r in df.select(X.fold_ascii("c")).collect()][2] == "Sao 1o"
    assert [r[0] for r in df.select(X.fold_ascii_canonical("c")).collect()][2] == "Sao 1"


def test_clean_table(spark, small):
    clean = I.clean_incident_exports(spark, small)
    assert len(clean.columns) == 42
    keys = ["BAIRRO", "CIDADE", "LOGRADOURO", "NUMERO", "ANO", "MES", "DIA_MES", "MARCA_VEICULO",
            "MODELO_VEICULO", "DESCR_COR_VEICULO"]
    assert clean.count() == clean.select(*keys).distinct().count()
    latest = I.export_latest_years(spark, small)
    assert latest.where(~F.col("ANO").isin(2020, 2021, 2022)).count() == 0


def test_dedupe_survivor_is_deterministic(spark):
    from vigia.operators.cleaning import dedupe_by_key
    # Two made-up rows of one report in one file: same key and landing, different person fields.
    rows = [("k", "2020-01-01", "f", "MASCULINO", 30), ("k", "2020-01-01", "f", "FEMININO", 25),
            ("k", "2021-01-01", "a", "X", 1)]
    df = spark.createDataFrame(rows, "key string, LOADED_AT string, SOURCE_FILE string, SEXO string, IDADE int")
    got = {tuple(dedupe_by_key(df.repartition(n), ["key"], ["LOADED_AT", "SOURCE_FILE"]).collect()[0])
           for n in (1, 2, 3)}
    assert got == {("k", "2020-01-01", "f", "FEMININO", 25)}


def test_nan_to_null(spark):
    import math

    from vigia.operators.cleaning import nan_to_null
    # Made-up values: text spelling NaN, a float NaN, and ordinary values that must survive.
    df = spark.createDataFrame([("NaN", float("nan"), "RUA A"), ("12", 1.5, None)], "t string, x double, s string")
    got = [tuple(r) for r in nan_to_null(df).collect()]
    assert got == [(None, None, "RUA A"), ("12", 1.5, None)]
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)
