"""Studies that compare towns: crime rates by population, and how far crime gathers in few streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_date
from vigia.functions.sql_text import place_key_sql
from vigia.functions.text import place_key
from vigia.plans.scoring import READ_INDICATORS_SQL, read_indicators
from vigia.runtime import read_table


def city_crime_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Vehicle and phone crimes per 100,000 inhabitants, by town, year and dataset.

    A report counts once, however many rows it has. Towns without a population
    stay, with a null rate.
    """
    reports = read_table(spark, tables, "incident_reports").select(
        place_key("CIDADE").alias("cidade"), F.year(day_first_date("DATAOCORRENCIA")).alias("ano"),
        F.substring_index("SOURCE_FILE", "/", 1).alias("dataset"), "ANO_BO", "NUM_BO")
    counts = reports.where("cidade is not null and ano is not null").distinct().groupBy("cidade", "ano", "dataset").agg(
        F.count(F.lit(1)).alias("reports"))
    people = read_indicators(spark, tables).groupBy("cidade").agg(F.min_by("populacao", "codigo").alias("populacao"))
    return counts.join(people, "cidade", "left").withColumn("rate", F.try_divide(100000.0 * F.col("reports"), F.col("populacao")))


def street_concentration(spark: SparkSession, tables: str) -> DataFrame:
    """For each town, the fewest streets that together hold half of its reports, and their share of all streets.

    Streets of one size are counted together, so a town's ranking has as many
    rows as it has different sizes, not streets.
    """
    reports = read_table(spark, tables, "incident_reports").select(
        place_key("CIDADE").alias("cidade"), place_key("LOGRADOURO").alias("street"), "ANO_BO", "NUM_BO")
    streets = reports.where("cidade is not null and street is not null").distinct().groupBy("cidade", "street").agg(
        F.count(F.lit(1)).alias("size"))
    sizes = streets.groupBy("cidade", "size").agg(F.count(F.lit(1)).alias("n"))
    town = Window.partitionBy("cidade")
    larger = town.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    held = F.col("size") * F.col("n")
    sizes = sizes.select("cidade", "size", "n", F.sum(held).over(town).alias("reports"), F.sum("n").over(town).alias("streets"),
                         F.coalesce(F.sum(held).over(larger), F.lit(0)).alias("before"),
                         F.coalesce(F.sum("n").over(larger), F.lit(0)).alias("above"))
    half = sizes.where("2 * before < reports and 2 * (before + size * n) >= reports").withColumn(
        "half_streets", F.col("above") + F.ceil((F.col("reports") - 2 * F.col("before")) / (2 * F.col("size"))))
    return half.select("cidade", "reports", "streets", "half_streets", (100.0 * F.col("half_streets") / F.col("streets")).alias("share"))


CITY_CRIME_RATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT {place_key_sql('CIDADE')} AS cidade, CAST(year(try_strptime(DATAOCORRENCIA, '%d/%m/%Y')) AS INTEGER) AS ano,
         split_part(SOURCE_FILE, '/', 1) AS dataset, ANO_BO, NUM_BO
  FROM incident_reports WHERE CIDADE IS NOT NULL AND try_strptime(DATAOCORRENCIA, '%d/%m/%Y') IS NOT NULL),
p AS (SELECT cidade, arg_min_null(populacao, codigo) AS populacao FROM ({READ_INDICATORS_SQL}) GROUP BY cidade),
c AS (SELECT cidade, ano, dataset, count(*) AS reports FROM r GROUP BY ALL)
SELECT cidade, ano, dataset, reports, populacao, 100000.0 * reports / nullif(populacao, 0) AS rate
FROM c LEFT JOIN p USING (cidade)
"""

STREET_CONCENTRATION_SQL = f"""
WITH s AS (
  SELECT {place_key_sql('CIDADE')} AS cidade, {place_key_sql('LOGRADOURO')} AS street, count(DISTINCT (ANO_BO, NUM_BO)) AS size
  FROM incident_reports WHERE CIDADE IS NOT NULL AND LOGRADOURO IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER w AS place, sum(size) OVER w AS held, sum(size) OVER (PARTITION BY cidade) AS reports,
             count(*) OVER (PARTITION BY cidade) AS streets
      FROM s WINDOW w AS (PARTITION BY cidade ORDER BY size DESC, street ROWS UNBOUNDED PRECEDING))
SELECT cidade, CAST(any_value(reports) AS BIGINT) AS reports, any_value(streets) AS streets, min(place) AS half_streets,
       100.0 * min(place) / any_value(streets) AS share
FROM k WHERE 2 * held >= reports GROUP BY cidade
"""
