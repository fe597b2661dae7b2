"""Coroner intake studies: causes of death, age cohorts, age statistics and intake calendars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_timestamp
from vigia.functions.text import recode_exact
from vigia.operators import profiling as PR
from vigia.operators.relational import top_k_per_group
from vigia.runtime import read_table

# Spellings of the undetermined cause merged into one label.
UNDETERMINED_SPELLINGS = ["Indeterminada.", "INDETERMINADA", "indeterminada", "indeterminado"]
UNDETERMINED = "Indeterminada"
# English weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _intakes(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "coroner_intakes")


def cause_of(c: str = "CausaMortis") -> Column:
    """Cause of death with the known spellings of the undetermined cause merged."""
    return recode_exact(c, {s: UNDETERMINED for s in UNDETERMINED_SPELLINGS})


def cause_of_death_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Intakes per cause of death, undetermined spellings merged; null causes left out."""
    c = _intakes(spark, tables).select(cause_of().alias("cause")).where(F.col("cause").isNotNull())
    return c.groupBy("cause").agg(F.count(F.lit(1)).alias("rows"))


def age_cohorts(age: Column, unit: Column) -> Column:
    """Array of the (overlapping) cohort labels a victim belongs to."""
    years = (unit == "ANOS") & age.isNotNull()
    return F.array_compact(F.array(
        F.when(years & age.between(0, 10), F.lit("0-10")),
        F.when(years & age.between(0, 30), F.lit("0-30")),
        F.when(years & (age > 30) & (age <= 60), F.lit("31-60")),
        F.when(years & (age > 60) & (age <= 100), F.lit("61-100")),
        F.when(years & (age > 100), F.lit("100+")),
        F.when(unit == "MESES", F.lit("months")),
        F.when(unit == "DIAS", F.lit("days"))))


def coroner_age_cohorts(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """Top causes and origin stations for each overlapping victim age cohort."""
    i = _intakes(spark, tables)
    per_cohort = i.select(F.explode(age_cohorts(F.col("IdadeVitima"), F.col("TipoIdade"))).alias("cohort"),
                          cause_of().alias("cause"), F.col("NomeDelegaciaOrigem").alias("station"))
    pairs = F.array(F.struct(F.lit("cause").alias("dimension"), F.col("cause").alias("value")),
                    F.struct(F.lit("station").alias("dimension"), F.col("station").alias("value")))
    counts = (per_cohort.select("cohort", F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("cohort", "dimension", "value").agg(F.count(F.lit(1)).alias("rows")))
    return top_k_per_group(counts, ["cohort", "dimension"], "value", "rows", k).select(
        "cohort", "dimension", "rank", "value", "rows")


def coroner_age_box_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Quartiles, whiskers at the last ages within 1.5 IQR, and outlier counts per cause of death."""
    i = _intakes(spark, tables).where((F.col("TipoIdade") == "ANOS") & F.col("IdadeVitima").isNotNull())
    ages = i.select(cause_of().alias("cause"), F.col("IdadeVitima").cast("double").alias("age")).where(
        F.col("cause").isNotNull())
    freq = PR.value_frequencies(ages, ["cause"], "age")
    q = PR.exact_quantiles(freq, ["cause"], "age", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return freq.join(q, "cause").groupBy("cause", "q1", "median", "q3").agg(
        F.sum("_n").alias("rows"),
        F.min(F.when(F.col("age") >= lo, F.col("age"))).alias("lower_whisker"),
        F.max(F.when(F.col("age") <= hi, F.col("age"))).alias("upper_whisker"),
        F.sum(F.when((F.col("age") < lo) | (F.col("age") > hi), F.col("_n")).otherwise(0)).alias("outliers"),
    ).select("cause", "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def coroner_age_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of recorded age per age unit."""
    i = _intakes(spark, tables).where(F.col("TipoIdade").isNotNull() & F.col("IdadeVitima").isNotNull())
    s = PR.numeric_summary(i.select(F.col("TipoIdade").alias("unit"), "IdadeVitima"), ["unit"], "IdadeVitima")
    return s.select("unit", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def coroner_intakes_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Intakes per calendar month labeled ``yyyy-MM`` and numbered in calendar order."""
    t = day_first_timestamp("DataEntradaIML")
    m = _intakes(spark, tables).select(F.date_format(t, "yyyy-MM").alias("month_label")).where(
        F.col("month_label").isNotNull())
    counts = m.groupBy("month_label").agg(F.count(F.lit(1)).alias("rows"))
    # One row per month: the numbering window sorts a calendar's worth of rows.
    return counts.select("month_label", F.row_number().over(Window.orderBy("month_label")).alias("seq"), "rows")


def coroner_intakes_by_weekday(spark: SparkSession, tables: str) -> DataFrame:
    """Intakes per English weekday name, every weekday listed."""
    t = day_first_timestamp("DataEntradaIML")
    counts = (_intakes(spark, tables).select(F.date_format(t, "EEEE").alias("weekday"))
              .where(F.col("weekday").isNotNull()).groupBy("weekday").agg(F.count(F.lit(1)).alias("rows")))
    names = spark.createDataFrame([(d,) for d in WEEKDAYS], "weekday string")
    return F.broadcast(names).join(counts, "weekday", "left").select(
        "weekday", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


# Independent SQL statements of the coroner jobs, for checks against DuckDB.
_CAUSE_SQL = ("CASE WHEN CausaMortis IN ('Indeterminada.', 'INDETERMINADA', 'indeterminada', 'indeterminado') "
              "THEN 'Indeterminada' ELSE CausaMortis END")

CAUSE_OF_DEATH_COUNTS_SQL = f"""
SELECT {_CAUSE_SQL} AS cause, count(*) AS rows FROM coroner_intakes WHERE CausaMortis IS NOT NULL GROUP BY 1
"""


CORONER_AGE_BOX_STATS_SQL = f"""
WITH a AS (SELECT {_CAUSE_SQL} AS cause, CAST(IdadeVitima AS DOUBLE) AS age FROM coroner_intakes
           WHERE TipoIdade = 'ANOS' AND IdadeVitima IS NOT NULL AND CausaMortis IS NOT NULL),
q AS (SELECT cause, count(*) AS rows, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM a GROUP BY cause)
SELECT q.cause, rows, q1, median, q3,
       min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN a ON a.cause = q.cause GROUP BY ALL
"""

CORONER_AGE_SUMMARY_SQL = """
SELECT TipoIdade AS unit, count(*) AS count, avg(IdadeVitima) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(IdadeVitima) END AS std, min(IdadeVitima) AS min,
       quantile_cont(IdadeVitima, 0.25) AS q25, quantile_cont(IdadeVitima, 0.5) AS q50,
       quantile_cont(IdadeVitima, 0.75) AS q75, max(IdadeVitima) AS max
FROM coroner_intakes WHERE TipoIdade IS NOT NULL AND IdadeVitima IS NOT NULL AND NOT isnan(IdadeVitima)
GROUP BY 1
"""

CORONER_INTAKES_BY_MONTH_SQL = """
WITH m AS (SELECT strftime(try_strptime(DataEntradaIML, '%d/%m/%Y %H:%M:%S'), '%Y-%m') AS month_label
           FROM coroner_intakes)
SELECT month_label, CAST(row_number() OVER (ORDER BY month_label) AS INTEGER) AS seq, count(*) AS rows
FROM m WHERE month_label IS NOT NULL GROUP BY 1
"""

CORONER_INTAKES_BY_WEEKDAY_SQL = """
WITH d AS (SELECT dayname(try_strptime(DataEntradaIML, '%d/%m/%Y %H:%M:%S')) AS weekday FROM coroner_intakes),
n AS (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday)
SELECT n.weekday, count(d.weekday) AS rows FROM n LEFT JOIN d ON d.weekday = n.weekday GROUP BY 1
"""

CORONER_AGE_COHORTS_SQL = f"""
WITH c AS (
  SELECT unnest(list_filter([
      CASE WHEN TipoIdade = 'ANOS' AND IdadeVitima BETWEEN 0 AND 10 THEN '0-10' END,
      CASE WHEN TipoIdade = 'ANOS' AND IdadeVitima BETWEEN 0 AND 30 THEN '0-30' END,
      CASE WHEN TipoIdade = 'ANOS' AND IdadeVitima > 30 AND IdadeVitima <= 60 THEN '31-60' END,
      CASE WHEN TipoIdade = 'ANOS' AND IdadeVitima > 60 AND IdadeVitima <= 100 THEN '61-100' END,
      CASE WHEN TipoIdade = 'ANOS' AND IdadeVitima > 100 THEN '100+' END,
      CASE WHEN TipoIdade = 'MESES' THEN 'months' END,
      CASE WHEN TipoIdade = 'DIAS' THEN 'days' END], lambda x: x IS NOT NULL)) AS cohort,
    {_CAUSE_SQL} AS cause, NomeDelegaciaOrigem AS station
  FROM coroner_intakes),
u AS (SELECT cohort, 'cause' AS dimension, cause AS value FROM c UNION ALL
      SELECT cohort, 'station', station FROM c),
n AS (SELECT cohort, dimension, value, count(*) AS rows FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY cohort, dimension ORDER BY rows DESC, value COLLATE "C")
                     AS INTEGER) AS rank FROM n)
SELECT cohort, dimension, rank, value, rows FROM r WHERE rank <= 15
"""
