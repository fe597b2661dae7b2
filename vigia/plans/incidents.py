"""Cleaning jobs over the raw police-report export table.

Each job reads ``incident_reports`` from the given folder and returns a
DataFrame; the full cleaning job writes the clean table partitioned by
incident year below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions import dates as D
from vigia.functions import numbers as N
from vigia.functions import text as X
from vigia.functions.sql_text import day_first_sql
from vigia.functions.vehicle import canonical_make, make_and_model
from vigia.operators import cleaning as C
from vigia.runtime import fresh_dir, read_table, write_table
from vigia.sources.landing import export_csv


def _reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "incident_reports")


def parse_incident_datetimes(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrence date, clock, timestamp and calendar parts of every raw report row."""
    r = _reports(spark, tables)
    d = D.day_first_date("DATAOCORRENCIA")
    hour, minute = D.clock_parts("HORAOCORRENCIA")
    parsed = r.select("NUM_BO", "ANO_BO", "SOURCE_FILE", d.alias("occurred_on"), hour.alias("hour"),
                      minute.alias("minute"))
    on = F.col("occurred_on")
    return parsed.select(
        "*", D.timestamp_at(on, F.col("hour"), F.col("minute")).alias("occurred_at"),
        F.year(on).alias("year"), F.month(on).alias("month"), F.dayofmonth(on).alias("day"),
        F.dayofyear(on).alias("day_of_year"), F.weekofyear(on).alias("iso_week"),
        F.dayofweek(on).alias("weekday_sun1"), D.weekday_mon0(on).alias("weekday_mon0"))


def clean_place_names(spark: SparkSession, tables: str) -> DataFrame:
    """Upper-cased, accent-stripped and abbreviated place text of every raw report row."""
    r = _reports(spark, tables)
    u = {c: X.strip_accents_upper(c) for c in ["CIDADE", "BAIRRO", "LOGRADOURO", "NATURALIDADE", "CIDADE_VEICULO"]}
    return r.select(
        "NUM_BO", "ANO_BO",
        X.abbreviate_saints(u["CIDADE"]).alias("CIDADE"),
        u["BAIRRO"].alias("BAIRRO"),
        X.abbreviate_street_type(u["LOGRADOURO"]).alias("LOGRADOURO"),
        X.strip_state_suffix(X.abbreviate_saints(u["NATURALIDADE"])).alias("NATURALIDADE"),
        X.abbreviate_saints(u["CIDADE_VEICULO"]).alias("CIDADE_VEICULO"))


def clean_vehicle_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Make and model, bounded vehicle years and placeholder-free type and color per report row."""
    r = _reports(spark, tables)
    make, model = make_and_model("DESCR_MARCA_VEICULO")
    tipo = X.strip_accents_upper("DESCR_TIPO_VEICULO")
    cor = X.strip_accents_upper("DESCR_COR_VEICULO")
    return r.select(
        "NUM_BO", "ANO_BO", canonical_make(make).alias("MARCA_VEICULO"), model.alias("MODELO_VEICULO"),
        N.bounded_int("ANO_FABRICACAO", 1900, 2023).alias("ANO_FABRICACAO"),
        N.bounded_int("ANO_MODELO", 1900, 2023).alias("ANO_MODELO"),
        F.when((tipo != "NAO INFORMADO") & ~F.contains(tipo, F.lit("INEXIST")), tipo).alias("DESCR_TIPO_VEICULO"),
        F.when(cor != "NAO INFORMADO", cor).alias("DESCR_COR_VEICULO"))


def clean_person_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Typed coordinates and age, normalized sex, marital status and skin color per report row."""
    r = _reports(spark, tables)
    civil = X.strip_accents_upper("ESTADOCIVIL")
    cutis = X.strip_accents_upper("CORCUTIS")
    lat, lon = N.decimal_comma("LATITUDE"), N.decimal_comma("LONGITUDE")
    return r.select(
        "NUM_BO", "ANO_BO", F.nanvl(lat, F.lit(None).cast("double")).alias("LATITUDE"),
        F.nanvl(lon, F.lit(None).cast("double")).alias("LONGITUDE"),
        N.truncated_int("IDADE").alias("IDADE"), X.strip_accents_upper("SEXO").alias("SEXO"),
        F.when(civil != "IGNORADO", civil).alias("ESTADOCIVIL"),
        F.when(~(F.contains(cutis, F.lit("INFORMADA")) | F.contains(cutis, F.lit("OUTROS"))), cutis).alias("CORCUTIS"))


DEDUPE_KEY = ["BAIRRO", "CIDADE", "LOGRADOURO", "NUMERO", "DESCR_COR_VEICULO", "year", "month", "day", "make", "model"]


def dedupe_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """One row per incident business key with its copy count and the earliest-landed survivor.

    Aggregating with ``min`` of the ordering struct combines copies on the map
    side, so no key's rows are ever gathered in one task.
    """
    r = _reports(spark, tables)
    d = D.day_first_date("DATAOCORRENCIA")
    make, model = make_and_model("DESCR_MARCA_VEICULO")
    keyed = r.select("BAIRRO", "CIDADE", "LOGRADOURO", "NUMERO", "DESCR_COR_VEICULO", F.year(d).alias("year"),
                     F.month(d).alias("month"), F.dayofmonth(d).alias("day"), make.alias("make"),
                     model.alias("model"), "LOADED_AT", "ANO_BO", "NUM_BO")
    return keyed.groupBy(*DEDUPE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("LOADED_AT", "ANO_BO", "NUM_BO")).alias("_s")
    ).select(*DEDUPE_KEY, "copies", "_s.LOADED_AT", "_s.ANO_BO", "_s.NUM_BO")


def clean_incident_exports(spark: SparkSession, tables: str) -> DataFrame:
    """The cleaning job: the deduplicated 42-column clean table, written partitioned by incident year."""
    clean = C.clean_incidents(_reports(spark, tables))
    return write_table(clean, fresh_dir(spark, "clean_incidents"), partition_by=["ANO"])


def export_latest_years(spark: SparkSession, tables: str, years: tuple[int, ...] = (2020, 2021, 2022)) -> DataFrame:
    """Clean rows of recent incident years exported as one CSV file with a header.

    The cleaning runs in parallel; only the final write goes through a single
    task, which is what a one-file export requires. Returns the exported rows.
    """
    clean = clean_incident_exports(spark, tables)
    latest = clean.where(F.col("ANO").isin(*years))
    path = fresh_dir(spark, "latest_years_csv")
    export_csv(latest, path, single_file=True)
    return spark.read.option("header", True).schema(latest.schema).csv(path)


# Independent SQL statements of the cleaning jobs, for checks against DuckDB.
_MAKE_SPLIT = """
  CASE WHEN starts_with(d, 'I/') OR starts_with(d, 'H/') THEN split_part(substr(d, 3), ' ', 1)
       ELSE split_part(d, '/', 1) END AS make0,
  CASE WHEN starts_with(d, 'I/') THEN CASE WHEN strpos(substr(d, 3), ' ') > 0
                                            THEN substr(substr(d, 3), strpos(substr(d, 3), ' ') + 1) END
       WHEN strpos(d, '/') > 0 THEN substr(d, strpos(d, '/') + 1) END AS model
"""

DEDUPE_INCIDENTS_SQL = f"""
WITH k AS (
  SELECT BAIRRO, CIDADE, LOGRADOURO, NUMERO, DESCR_COR_VEICULO,
         CAST(year({day_first_sql('DATAOCORRENCIA')}) AS INTEGER) AS year,
         CAST(month({day_first_sql('DATAOCORRENCIA')}) AS INTEGER) AS month,
         CAST(day({day_first_sql('DATAOCORRENCIA')}) AS INTEGER) AS day,
         make0 AS make, model, LOADED_AT, ANO_BO, NUM_BO
  FROM (SELECT *, {_MAKE_SPLIT} FROM (SELECT *, DESCR_MARCA_VEICULO AS d FROM incident_reports)))
SELECT BAIRRO, CIDADE, LOGRADOURO, NUMERO, DESCR_COR_VEICULO, year, month, day, make, model,
       count(*) AS copies, min(LOADED_AT) AS LOADED_AT,
       arg_min(ANO_BO, (LOADED_AT, ANO_BO, NUM_BO)) AS ANO_BO, arg_min(NUM_BO, (LOADED_AT, ANO_BO, NUM_BO)) AS NUM_BO
FROM k GROUP BY ALL
"""

PARSE_INCIDENT_DATETIMES_SQL = f"""
WITH p AS (
  SELECT NUM_BO, ANO_BO, SOURCE_FILE, {day_first_sql('DATAOCORRENCIA')} AS occurred_on,
         CASE WHEN strpos(HORAOCORRENCIA, ':') > 0 AND regexp_full_match(split_part(HORAOCORRENCIA, ':', 1), '[0-9]+')
              THEN TRY_CAST(split_part(HORAOCORRENCIA, ':', 1) AS INTEGER) END AS hour,
         CASE WHEN strpos(HORAOCORRENCIA, ':') > 0
                   AND regexp_full_match(substr(HORAOCORRENCIA, strpos(HORAOCORRENCIA, ':') + 1), '[0-9]+')
              THEN TRY_CAST(substr(HORAOCORRENCIA, strpos(HORAOCORRENCIA, ':') + 1) AS INTEGER) END AS minute
  FROM incident_reports)
SELECT *, CASE WHEN hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59
               THEN occurred_on + make_time(hour, minute, 0) END AS occurred_at,
       CAST(year(occurred_on) AS INTEGER) AS year, CAST(month(occurred_on) AS INTEGER) AS month,
       CAST(day(occurred_on) AS INTEGER) AS day, CAST(dayofyear(occurred_on) AS INTEGER) AS day_of_year,
       CAST(weekofyear(occurred_on) AS INTEGER) AS iso_week,
       CAST(dayofweek(occurred_on) + 1 AS INTEGER) AS weekday_sun1,
       CAST(isodow(occurred_on) - 1 AS INTEGER) AS weekday_mon0
FROM p
"""

_UP = "translate(upper({c}), 'ÁÉÍÓÚÇÃÕÀÈÌÒÙÂÊÎÔÛÑ', 'AEIOUCAOAEIOUAEIOUN')"


def _saints_sql(x: str) -> str:
    toks = ["SAO ", "SANTO ", "SANTA ", "STO.", "S. "]
    whens = " ".join(f"WHEN contains({x}, '{t}') THEN replace({x}, '{t}', 'S.')" for t in toks)
    return f"CASE {whens} ELSE {x} END"


def _street_sql(x: str) -> str:
    pairs = [("ALAMEDA", "AL"), ("AVENIDA", "AV"), ("BECO", "B"), ("ESTRADA", "EST"), ("RODOVIA", "ROD"),
             ("TRAVESSA", "TV")]
    whens = " ".join(f"WHEN starts_with({x}, '{a}') THEN replace({x}, '{a}', '{b}')" for a, b in pairs)
    return f"CASE WHEN contains({x}, 'RUA') THEN replace({x}, 'RUA', 'R') {whens} ELSE {x} END"


def _suffix_sql(x: str) -> str:
    return (f"trim(CASE WHEN contains({x}, '-') THEN split_part({x}, '-', 1) "
            f"WHEN contains({x}, '/') THEN split_part({x}, '/', 1) ELSE {x} END)")


CLEAN_PLACE_NAMES_SQL = f"""
SELECT NUM_BO, ANO_BO, {_saints_sql(_UP.format(c='CIDADE'))} AS CIDADE, {_UP.format(c='BAIRRO')} AS BAIRRO,
       {_street_sql(_UP.format(c='LOGRADOURO'))} AS LOGRADOURO,
       {_suffix_sql(_saints_sql(_UP.format(c='NATURALIDADE')))} AS NATURALIDADE,
       {_saints_sql(_UP.format(c='CIDADE_VEICULO'))} AS CIDADE_VEICULO
FROM incident_reports
"""


def _bounded_year_sql(c: str) -> str:
    return (f"CASE WHEN NOT isnan({c}) AND trunc({c}) BETWEEN 1900 AND 2023 "
            f"THEN CAST(trunc({c}) AS INTEGER) END")


CLEAN_VEHICLE_FIELDS_SQL = f"""
SELECT NUM_BO, ANO_BO,
       CASE WHEN make0 IN ('GM', 'CHEV') THEN 'CHEVROLET' WHEN make0 = 'VW' THEN 'VOLKSWAGEN'
            WHEN contains(make0, 'M.BENZ') THEN 'MERCEDES-BENZ' ELSE make0 END AS MARCA_VEICULO,
       CASE WHEN starts_with(d, 'H/') AND strpos(d, '/') > 0 THEN substr(d, strpos(d, '/') + 1) ELSE model END
         AS MODELO_VEICULO,
       {_bounded_year_sql('ANO_FABRICACAO')} AS ANO_FABRICACAO, {_bounded_year_sql('ANO_MODELO')} AS ANO_MODELO,
       CASE WHEN t <> 'NAO INFORMADO' AND NOT contains(t, 'INEXIST') THEN t END AS DESCR_TIPO_VEICULO,
       CASE WHEN c <> 'NAO INFORMADO' THEN c END AS DESCR_COR_VEICULO
FROM (SELECT *, {_MAKE_SPLIT} FROM (
  SELECT *, DESCR_MARCA_VEICULO AS d, {_UP.format(c='DESCR_TIPO_VEICULO')} AS t,
         {_UP.format(c='DESCR_COR_VEICULO')} AS c FROM incident_reports))
"""

CLEAN_PERSON_FIELDS_SQL = f"""
SELECT NUM_BO, ANO_BO,
       CASE WHEN NOT isnan(TRY_CAST(replace(LATITUDE, ',', '.') AS DOUBLE)) THEN TRY_CAST(replace(LATITUDE, ',', '.') AS DOUBLE) END AS LATITUDE,
       CASE WHEN NOT isnan(TRY_CAST(replace(LONGITUDE, ',', '.') AS DOUBLE)) THEN TRY_CAST(replace(LONGITUDE, ',', '.') AS DOUBLE) END AS LONGITUDE,
       CASE WHEN NOT isnan(IDADE) THEN CAST(trunc(IDADE) AS INTEGER) END AS IDADE,
       {_UP.format(c='SEXO')} AS SEXO,
       CASE WHEN {_UP.format(c='ESTADOCIVIL')} <> 'IGNORADO' THEN {_UP.format(c='ESTADOCIVIL')} END AS ESTADOCIVIL,
       CASE WHEN NOT (contains({_UP.format(c='CORCUTIS')}, 'INFORMADA') OR contains({_UP.format(c='CORCUTIS')}, 'OUTROS'))
            THEN {_UP.format(c='CORCUTIS')} END AS CORCUTIS
FROM incident_reports
"""
