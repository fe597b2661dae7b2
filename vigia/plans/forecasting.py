"""Forecasting studies on daily incident series, one series per normalized city.

The series are built with Spark aggregates and windows, and models are fitted
from sums of lagged products. Only the seasonal model is fitted in
``applyInPandas``, on the daily counts of one city at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_date, quarter_index, weekday_mon0
from vigia.functions.sql_text import day_first_sql, place_key_sql
from vigia.functions.text import place_key
from vigia.operators import arima as seasonal
from vigia.operators import autoregression as AR
from vigia.operators import stationarity as ST
from vigia.operators import timeseries as TS
from vigia.runtime import read_table, ship_package

KEY, DAY = "cidade", "day"


def daily_incident_counts(spark: SparkSession, tables: str) -> DataFrame:
    """One regular daily series of report rows per city, empty days filled with zero."""
    r = read_table(spark, tables, "incident_reports").where(F.col("CIDADE").isNotNull())
    events = r.select(place_key("CIDADE").alias(KEY), day_first_date("DATAOCORRENCIA").alias(DAY)).where(
        F.col(DAY).isNotNull())
    return TS.daily_counts(events, KEY, DAY)


def rolling_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing 30-day mean and sample variance of each city's series."""
    return TS.rolling_stats(daily_incident_counts(spark, tables), KEY, DAY, 30)


def seasonal_decompose(spark: SparkSession, tables: str) -> DataFrame:
    """Additive decomposition of each city's series with a 30-day period."""
    return TS.seasonal_decompose(daily_incident_counts(spark, tables), KEY, DAY, 30)


def autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Sample autocorrelation of each city's series with Bartlett half-widths."""
    return TS.autocorrelation(daily_incident_counts(spark, tables), KEY, DAY)


def calendar_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Statewide incidents summed by month, weekday (Monday 0), quarter index and year."""
    s = daily_incident_counts(spark, tables)
    d = F.col(DAY)
    grains = F.array(F.struct(F.lit("month").alias("grain"), F.month(d).alias("value")),
                     F.struct(F.lit("weekday").alias("grain"), weekday_mon0(d).alias("value")),
                     F.struct(F.lit("quarter").alias("grain"), quarter_index(F.month(d)).alias("value")),
                     F.struct(F.lit("year").alias("grain"), F.year(d).alias("value")))
    return s.select("y", F.inline(grains)).groupBy("grain", "value").agg(F.sum("y").cast("long").alias("incidents"))


def backtest_arima(spark: SparkSession, tables: str) -> DataFrame:
    """Five expanding folds per city: ARIMA(2,1,0) least-squares fit and next-block MSE and MAE."""
    return AR.expanding_backtest(daily_incident_counts(spark, tables), KEY, DAY)


def kpss_test(spark: SparkSession, tables: str) -> DataFrame:
    """KPSS level-stationarity statistic and bounded p-value per city series."""
    return ST.kpss(daily_incident_counts(spark, tables), KEY, DAY)


def adf_test(spark: SparkSession, tables: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic, p-value and critical values per city series."""
    return ST.adf(daily_incident_counts(spark, tables), KEY, DAY)


def forecast_arima(spark: SparkSession, tables: str) -> DataFrame:
    """ARIMA(2,2,1) per city on its whole series: coefficients, fitted values and 30 forecasts."""
    return AR.arima_forecast(daily_incident_counts(spark, tables), KEY, DAY)


def forecast_seasonal(spark: SparkSession, tables: str) -> DataFrame:
    """Seasonal ARIMA (2,1,0)×(2,1,1) with period 30 per city, scored on five held-out blocks."""
    ship_package(spark)
    schema = ("cidade string, fold int, status string, train_rows long, test_rows long, ar1 double, ar2 double, "
              "sar1 double, sar2 double, sma1 double, mse double, mae double, fit_seconds double")
    return daily_incident_counts(spark, tables).groupBy(KEY).applyInPandas(
        lambda pdf: seasonal.backtest_seasonal(pdf, KEY), schema=schema)


# Independent SQL statements of the series jobs, for checks against DuckDB.
DAILY_INCIDENT_COUNTS_SQL = f"""
WITH e AS (SELECT {place_key_sql('CIDADE')} AS cidade, {day_first_sql('DATAOCORRENCIA')} AS day
           FROM incident_reports WHERE CIDADE IS NOT NULL),
c AS (SELECT cidade, day, count(*) AS y FROM e WHERE day IS NOT NULL GROUP BY 1, 2),
s AS (SELECT cidade, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM c GROUP BY cidade)
SELECT s.cidade, s.day, coalesce(c.y, 0) AS y FROM s LEFT JOIN c ON c.cidade = s.cidade AND c.day = s.day
"""

ROLLING_STATS_SQL = f"""
SELECT cidade, day, y,
  CASE WHEN count(*) OVER w = 30 THEN avg(y) OVER w END AS mean30,
  CASE WHEN count(*) OVER w = 30 THEN var_samp(y) OVER w END AS var30
FROM ({DAILY_INCIDENT_COUNTS_SQL})
WINDOW w AS (PARTITION BY cidade ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (PARTITION BY cidade ORDER BY day) - 1 AS i,
                  count(*) OVER (PARTITION BY cidade) AS n FROM ({DAILY_INCIDENT_COUNTS_SQL})),
t AS (SELECT *, CASE WHEN i >= 15 AND i <= n - 16 THEN
        (sum(y) OVER (PARTITION BY cidade ORDER BY i ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
         + 0.5 * (lag(y, 15) OVER (PARTITION BY cidade ORDER BY i) + lead(y, 15) OVER (PARTITION BY cidade ORDER BY i)))
        / 30.0 END AS trend, i % 30 AS phase FROM s WHERE n >= 60),
a AS (SELECT cidade, phase, avg(y - trend) AS ap FROM t GROUP BY 1, 2),
c AS (SELECT cidade, phase, ap - avg(ap) OVER (PARTITION BY cidade) AS seasonal FROM a)
SELECT t.cidade, t.day, t.y, t.trend, c.seasonal, t.y - t.trend - c.seasonal AS resid
FROM t JOIN c ON c.cidade = t.cidade AND c.phase = t.phase
"""

CALENDAR_SUMS_SQL = f"""
WITH s AS ({DAILY_INCIDENT_COUNTS_SQL})
SELECT 'month' AS grain, CAST(month(day) AS INTEGER) AS value, CAST(sum(y) AS BIGINT) AS incidents FROM s GROUP BY 2
UNION ALL SELECT 'weekday', CAST(isodow(day) - 1 AS INTEGER), CAST(sum(y) AS BIGINT) FROM s GROUP BY 2
UNION ALL SELECT 'quarter', CAST((month(day) - 1) // 3 AS INTEGER), CAST(sum(y) AS BIGINT) FROM s GROUP BY 2
UNION ALL SELECT 'year', CAST(year(day) AS INTEGER), CAST(sum(y) AS BIGINT) FROM s GROUP BY 2
"""

AUTOCORRELATION_SQL = f"""
WITH s AS (SELECT cidade, y, row_number() OVER (PARTITION BY cidade ORDER BY day) - 1 AS i,
                  count(*) OVER (PARTITION BY cidade) AS n, y - avg(y) OVER (PARTITION BY cidade) AS dev
           FROM ({DAILY_INCIDENT_COUNTS_SQL})),
l AS (SELECT DISTINCT cidade, n, CAST(unnest(generate_series(0, least(CAST(floor(10 * log10(n)) AS BIGINT), n - 1))) AS INTEGER) AS lag FROM s),
p AS (SELECT l.cidade, l.lag, sum(a.dev * b.dev) AS sp FROM l JOIN s a ON a.cidade = l.cidade
      JOIN s b ON b.cidade = l.cidade AND b.i = a.i - l.lag GROUP BY 1, 2),
d AS (SELECT cidade, sum(dev * dev) AS ss, any_value(n) AS n FROM s GROUP BY 1),
r AS (SELECT p.cidade, p.lag, CASE WHEN ss > 0 THEN sp / ss END AS acf, n FROM p JOIN d ON d.cidade = p.cidade)
SELECT cidade, lag, acf,
  CASE WHEN lag >= 1 AND acf IS NOT NULL THEN 1.96 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf ELSE 0 END)
       OVER (PARTITION BY cidade ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM r
"""
