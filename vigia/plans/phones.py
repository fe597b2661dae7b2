"""Phone theft and robbery studies, and approximate statistics of the export table at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_date
from vigia.functions.sql_text import dataset_sql, day_first_sql
from vigia.functions.text import place_key, upper_first
from vigia.operators import profiling as PR
from vigia.runtime import materialize, read_table

THEFT, ROBBERY = "furto_celular", "roubo_celular"


def _phone_reports(spark: SparkSession, tables: str) -> DataFrame:
    r = read_table(spark, tables, "incident_reports")
    r = r.withColumn("dataset", F.substring_index("SOURCE_FILE", "/", 1))
    return r.where(F.col("dataset").isin(THEFT, ROBBERY))


def phone_brand_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Percent of each dataset's rows per phone brand; rows without a brand count in the base."""
    r = _phone_reports(spark, tables).select("dataset", upper_first("MARCA_CELULAR").alias("brand"))
    return PR.value_shares(r, "brand", ["dataset"])


def compare_phone_brand_shares(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Theft and robbery shares per brand side by side, the ``k`` brands most common in thefts."""
    # Both sides read the share table: stored once (one row per dataset and brand) so the reports are scanned once.
    s = materialize(phone_brand_shares(spark, tables))
    theft = s.where(F.col("dataset") == THEFT).select("brand", F.col("share").alias("theft_share"))
    robbery = s.where(F.col("dataset") == ROBBERY).select("brand", F.col("share").alias("robbery_share"))
    return PR.compare_distributions(theft, robbery, "brand", "theft_share", "robbery_share", k)


def compare_age_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Victim age statistics of phone thefts and robberies side by side, one row per statistic."""
    r = _phone_reports(spark, tables).select("dataset", "IDADE")
    return PR.compare_summaries(PR.numeric_summary(r, ["dataset"], "IDADE"), "dataset",
                                {THEFT: "theft", ROBBERY: "robbery"})


def phone_incidents_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Phone thefts and robberies per occurrence year and month."""
    d = day_first_date("DATAOCORRENCIA")
    r = _phone_reports(spark, tables).select("dataset", F.year(d).alias("year"), F.month(d).alias("month")).where(
        F.col("year").isNotNull())
    return r.groupBy("dataset", "year", "month").agg(F.count(F.lit(1)).alias("rows"))


def approx_distinct_streets(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct street names per normalized city (relative error ``rsd``).

    Each task keeps one fixed-size sketch per city, so the estimate costs one
    pass and constant memory per city however many reports a city has.
    """
    r = read_table(spark, tables, "incident_reports").where(
        F.col("CIDADE").isNotNull() & F.col("LOGRADOURO").isNotNull())
    return r.groupBy(place_key("CIDADE").alias("cidade")).agg(
        F.approx_count_distinct("LOGRADOURO", rsd).cast("double").alias("distinct_streets"))


def approx_age_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of victim age per export dataset within ``1/accuracy`` rank error, in one pass."""
    r = read_table(spark, tables, "incident_reports").select(
        F.substring_index("SOURCE_FILE", "/", 1).alias("dataset"), F.col("IDADE").cast("double").alias("age"))
    r = r.where(F.col("age").isNotNull() & ~F.isnan("age"))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return r.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "dataset", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


# Independent SQL statements of the phone jobs, for checks against DuckDB.
_PHONES = f"(SELECT *, {dataset_sql()} AS dataset FROM incident_reports WHERE {dataset_sql()} IN ('furto_celular', 'roubo_celular'))"

PHONE_BRAND_SHARES_SQL = f"""
WITH c AS (SELECT dataset, upper(substr(MARCA_CELULAR, 1, 1)) || lower(substr(MARCA_CELULAR, 2)) AS brand,
                  count(*) AS rows FROM {_PHONES} GROUP BY ALL)
SELECT dataset, brand, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY dataset) AS share FROM c
QUALIFY brand IS NOT NULL
"""

COMPARE_PHONE_BRAND_SHARES_SQL = f"""
WITH s AS ({PHONE_BRAND_SHARES_SQL}),
b AS (SELECT coalesce(t.brand, r.brand) AS brand, t.share AS theft_share, r.share AS robbery_share
      FROM (SELECT * FROM s WHERE dataset = 'furto_celular') t
      FULL JOIN (SELECT * FROM s WHERE dataset = 'roubo_celular') r ON t.brand = r.brand)
SELECT CAST(row_number() OVER (ORDER BY theft_share DESC NULLS LAST, brand COLLATE "C") AS INTEGER) AS rank,
       brand, theft_share, robbery_share FROM b
ORDER BY theft_share DESC NULLS LAST, brand COLLATE "C" LIMIT 10
"""

PHONE_INCIDENTS_BY_MONTH_SQL = f"""
SELECT dataset, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rows
FROM (SELECT dataset, {day_first_sql('DATAOCORRENCIA')} AS d FROM {_PHONES}) WHERE d IS NOT NULL GROUP BY ALL
"""

COMPARE_AGE_SUMMARIES_SQL = f"""
WITH a AS (SELECT dataset, CAST(IDADE AS DOUBLE) AS age FROM {_PHONES} WHERE IDADE IS NOT NULL AND NOT isnan(IDADE)),
s AS (SELECT dataset, CAST(count(*) AS DOUBLE) AS c, avg(age) AS mean,
             CASE WHEN count(*) >= 2 THEN stddev_samp(age) END AS std, min(age) AS mn,
             quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS q50, quantile_cont(age, 0.75) AS q75,
             max(age) AS mx FROM a GROUP BY 1),
l AS (SELECT dataset, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS stat,
             unnest([c, mean, std, mn, q25, q50, q75, mx]) AS v FROM s)
SELECT stat, max(v) FILTER (WHERE dataset = 'furto_celular') AS theft,
       max(v) FILTER (WHERE dataset = 'roubo_celular') AS robbery FROM l GROUP BY stat
"""
