"""Vehicle-theft studies: the age of stolen vehicles and thefts per place, type and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_date, quarter_index, weekday_mon0
from vigia.functions.numbers import bounded_int
from vigia.functions.sql_text import dataset_sql, day_first_sql, hour_sql, minute_sql
from vigia.functions.text import fold_ascii, recode_exact
from vigia.operators.filters import strip_parenthetical
from vigia.operators.scoring import occurrence_time
from vigia.runtime import read_table

# Vehicle types that the study counts as one.
TYPE_GROUPS = {"SEMI-REBOQUE": "REBOQUE", "CAMINHAO TRATOR": "TRATOR", "TRATOR RODAS": "TRATOR",
               "TRATOR MISTO": "TRATOR", "MICRO-ONIBUS": "ONIBUS", "CICLOMOTO": "MOTOCICLO"}


def stolen_vehicle_ages(spark: SparkSession, tables: str) -> DataFrame:
    """How old vehicles are when stolen or robbed: reports per year of age, and their share in percent.

    Model years outside 1900 to 2023 are left out. A report with several rows
    counts once per age. Next year's models are sold early, so -1 is an age.
    """
    r = read_table(spark, tables, "incident_reports").select(
        F.substring_index("SOURCE_FILE", "/", 1).alias("dataset"),
        (F.year(day_first_date("DATAOCORRENCIA")) - bounded_int("ANO_MODELO", 1900, 2023)).alias("vehicle_age"),
        "ANO_BO", "NUM_BO")
    r = r.where(F.col("dataset").isin("furto_veiculo", "roubo_veiculo") & F.col("vehicle_age").isNotNull())
    ages = r.distinct().groupBy("dataset", "vehicle_age").agg(F.count(F.lit(1)).alias("reports"))
    total = F.sum("reports").over(Window.partitionBy("dataset"))
    return ages.withColumn("share", F.col("reports") * 100.0 / total)


def theft_study_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicle thefts of 2020 per place, vehicle type and day, with cleaned place and type texts."""
    needed = ["DATAOCORRENCIA", "HORAOCORRENCIA", "CIDADE", "BAIRRO", "LOGRADOURO", "DESCR_TIPO_VEICULO"]
    r = read_table(spark, tables, "incident_reports").where(F.startswith("SOURCE_FILE", F.lit("furto_veiculo/")))
    r = r.na.drop(subset=needed).withColumn("t", occurrence_time(r)).where(F.year("t") == 2020)
    month = F.month("t")
    r = r.select(
        F.col("CIDADE").alias("cidade"), strip_parenthetical(fold_ascii("BAIRRO")).alias("bairro"),
        strip_parenthetical(fold_ascii("LOGRADOURO")).alias("logradouro"),
        recode_exact(fold_ascii("DESCR_TIPO_VEICULO"), TYPE_GROUPS).alias("descr_tipo_veiculo"), month.alias("mes"),
        F.dayofmonth("t").alias("dia"), weekday_mon0(F.col("t")).alias("dia_semana"),
        quarter_index(month).alias("estacao"))
    kind = F.upper("descr_tipo_veiculo")
    known = r.where((kind != "NAO INFORMADO") & ~F.startswith(kind, F.lit("INEXIST")))
    return known.groupBy(*known.columns).agg(F.count(F.lit(1)).alias("rows"))


# Independent SQL statements of the studies, for checks against DuckDB.
STOLEN_VEHICLE_AGES_SQL = f"""
WITH r AS (SELECT {dataset_sql()} AS dataset, ANO_BO, NUM_BO, year({day_first_sql('DATAOCORRENCIA')}) AS y,
                  CASE WHEN NOT isnan(ANO_MODELO) THEN CAST(trunc(ANO_MODELO) AS INTEGER) END AS m FROM incident_reports),
c AS (SELECT dataset, CAST(y - m AS INTEGER) AS vehicle_age, count(DISTINCT (ANO_BO, NUM_BO)) AS reports FROM r
      WHERE dataset IN ('furto_veiculo', 'roubo_veiculo') AND y IS NOT NULL AND m BETWEEN 1900 AND 2023 GROUP BY 1, 2)
SELECT *, reports * 100.0 / sum(reports) OVER (PARTITION BY dataset) AS share FROM c
"""

_PLACE = r"trim(regexp_replace(regexp_replace(strip_accents({c}), '[^\x00-\x7F]', '', 'g'), '\(.*$', '', 's'), ' ' || chr(9) || chr(10) || chr(13))"

THEFT_STUDY_COUNTS_SQL = rf"""
WITH r AS (SELECT *, {day_first_sql('DATAOCORRENCIA')} AS d, strip_accents(DESCR_TIPO_VEICULO) AS k FROM incident_reports
           WHERE starts_with(SOURCE_FILE, 'furto_veiculo/') AND {hour_sql('HORAOCORRENCIA')} BETWEEN 0 AND 23
             AND {minute_sql('HORAOCORRENCIA')} BETWEEN 0 AND 59),
s AS (SELECT CIDADE AS cidade, {_PLACE.format(c='BAIRRO')} AS bairro, {_PLACE.format(c='LOGRADOURO')} AS logradouro,
             CASE WHEN k = 'SEMI-REBOQUE' THEN 'REBOQUE' WHEN k = 'MICRO-ONIBUS' THEN 'ONIBUS'
                  WHEN k IN ('CAMINHAO TRATOR', 'TRATOR RODAS', 'TRATOR MISTO') THEN 'TRATOR'
                  WHEN k = 'CICLOMOTO' THEN 'MOTOCICLO' ELSE k END AS descr_tipo_veiculo,
             CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
             CAST(isodow(d) - 1 AS INTEGER) AS dia_semana, CAST((month(d) - 1) // 3 AS INTEGER) AS estacao
      FROM r WHERE year(d) = 2020)
SELECT *, count(*) AS rows FROM s
WHERE cidade IS NOT NULL AND bairro IS NOT NULL AND logradouro IS NOT NULL AND upper(descr_tipo_veiculo) <> 'NAO INFORMADO'
  AND NOT starts_with(upper(descr_tipo_veiculo), 'INEXIST')
GROUP BY ALL
"""
