"""Risk-scoring jobs: census indicators, frequency points, risk target and the place dictionary.

Each job takes the session and the folder holding the input tables, and
returns a DataFrame. Jobs whose output feeds models write it below the
session's shared folder (``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.sql_text import day_first_sql, decimal_comma_sql, hour_sql, minute_sql, place_key_sql
from vigia.operators import scoring as S
from vigia.operators.relational import dense_codes
from vigia.runtime import fresh_dir, read_table, write_table

INCIDENT_COLUMNS = ["DATAOCORRENCIA", "HORAOCORRENCIA", "CIDADE", "BAIRRO", "LOGRADOURO"]


def read_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Municipal census extract with parsed numbers, keyed by the normalized city name."""
    return S.indicators(read_table(spark, tables, "city_indicators"))


def recent_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Stored recent incidents, for jobs that need their points at both grains."""
    return S.stored_incidents(read_table(spark, tables, "incident_reports").select(*INCIDENT_COLUMNS))


def _scored(spark: SparkSession, tables: str, street: bool, incidents: DataFrame | None = None) -> DataFrame:
    incidents = recent_incidents(spark, tables) if incidents is None else incidents
    scored = S.incident_points(incidents, read_indicators(spark, tables), street=street)
    grain = "street" if street else "neighborhood"
    return write_table(scored, fresh_dir(spark, f"scored_{grain}"))


def scored_with_hour(spark: SparkSession, tables: str, street: bool = True) -> DataFrame:
    """Stored scored rows including the occurrence hour, for models that use it."""
    return _scored(spark, tables, street)


def frequency_points_neighborhood(spark: SparkSession, tables: str, incidents: DataFrame | None = None) -> DataFrame:
    """Recent incidents with their frequency points at neighborhood grain (written, then returned)."""
    return _scored(spark, tables, False, incidents).select(*S.SCORED_COLUMNS)


def frequency_points_street(spark: SparkSession, tables: str, incidents: DataFrame | None = None) -> DataFrame:
    """Recent incidents with their frequency points at street grain, counting the bare street too."""
    cols = list(S.SCORED_COLUMNS)
    cols.insert(3, "location")
    return _scored(spark, tables, True, incidents).select(*cols)


def risk_target(spark: SparkSession, tables: str) -> DataFrame:
    """Risk target of each neighborhood-grain scored incident, scaled so the largest is 1."""
    scored = frequency_points_neighborhood(spark, tables)
    return S.risk_target(scored).select("cidade", "bairro", "estacao", "ano", "mes", "dia", "periodo",
                                        "pontos", "target")


def least_safe_neighborhood_shifts(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` neighborhood-and-shift groups with the lowest mean safety of their observed targets."""
    target = risk_target(spark, tables)
    groups = target.groupBy("cidade", "bairro", "periodo").agg(
        F.avg(S.safety_score(F.col("target"))).alias("mean_safety"),
        F.count(F.lit(1)).alias("incidents"))
    return groups.orderBy("mean_safety", "cidade", "bairro", "periodo").limit(k)


def location_dimension(street_rows: DataFrame) -> DataFrame:
    """Distinct places of street-grain rows with dense street, neighborhood and city codes."""
    places = street_rows.select("cidade", "bairro", "logradouro", "location").distinct()
    loc = dense_codes(places, "location", "location_code")
    nb = dense_codes(places, "bairro", "neighborhood_code")
    city = dense_codes(places, "cidade", "city_code")
    return (places.join(loc, "location").join(nb, "bairro").join(city, "cidade")
            .select("location_code", "cidade",
                    F.get(F.split(F.col("location"), r"\|", 3), 1).alias("bairro"),
                    "logradouro", "location", "neighborhood_code", "city_code"))


def build_location_dimension(spark: SparkSession, tables: str, incidents: DataFrame | None = None) -> DataFrame:
    """Place dictionary of scored streets, saved next to the models that use it."""
    dim = location_dimension(frequency_points_street(spark, tables, incidents))
    return write_table(dim, fresh_dir(spark, "location_dimension"))


def encode_scored_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Scored rows at street and neighborhood grain with place names swapped for integer codes."""
    incidents = recent_incidents(spark, tables)
    street_rows = frequency_points_street(spark, tables, incidents)
    dim = write_table(location_dimension(street_rows), fresh_dir(spark, "location_dimension"))
    loc = dim.select("location", "location_code")
    nb = dim.select(F.concat("cidade", F.lit("|"), "bairro").alias("bairro"), "neighborhood_code").distinct()
    city = dim.select("cidade", "city_code").distinct()
    features = ["estacao", "ano", "mes", "dia", "periodo", "densidade", "idh",
                "mes_sin", "mes_cos", "dia_sin", "dia_cos", "pontos"]
    street = (street_rows.join(loc, "location", "left")
              .join(nb, "bairro", "left").join(city, "cidade", "left")
              .select(F.lit("street").alias("grain"), "location_code", "neighborhood_code", "city_code", *features))
    hood = (frequency_points_neighborhood(spark, tables, incidents)
            .join(nb, "bairro", "left").join(city, "cidade", "left")
            .select(F.lit("neighborhood").alias("grain"), F.lit(None).cast("int").alias("location_code"),
                    "neighborhood_code", "city_code", *features))
    return street.unionByName(hood)


# Independent SQL statements of the scoring jobs, for checks against DuckDB.

READ_INDICATORS_SQL = f"""
SELECT CAST(codigo AS BIGINT) AS codigo, {place_key_sql('municipio')} AS cidade,
       CASE WHEN regexp_full_match(trim(populacao), '[0-9]+') THEN TRY_CAST(trim(populacao) AS BIGINT) END AS populacao,
       {decimal_comma_sql('densidade')} AS densidade, {decimal_comma_sql('idh')} AS idh,
       {decimal_comma_sql('pib_per_capita')} AS pib
FROM city_indicators
"""

_SCORED_SQL = f"""
WITH ind AS (
  SELECT cidade, densidade, idh FROM (
    SELECT *, row_number() OVER (PARTITION BY cidade ORDER BY codigo) AS rn FROM ({READ_INDICATORS_SQL})) WHERE rn = 1),
parsed AS (
  SELECT {day_first_sql('DATAOCORRENCIA')} AS d, {hour_sql('HORAOCORRENCIA')} AS h, {minute_sql('HORAOCORRENCIA')} AS mi,
         {place_key_sql('CIDADE')} AS cidade, {place_key_sql('BAIRRO')} AS b0, {place_key_sql('LOGRADOURO')} AS logradouro
  FROM incident_reports),
kept AS (
  SELECT cidade, cidade || '|' || b0 AS bairro, logradouro,
         (month(d) % 12) // 3 + 1 AS estacao, year(d) AS ano, month(d) AS mes, day(d) AS dia,
         CASE WHEN h < 8 THEN 0 WHEN h < 16 THEN 1 ELSE 2 END AS periodo
  FROM parsed
  WHERE d IS NOT NULL AND h BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
    AND d + make_time(h, mi, 0) > TIMESTAMP '2020-01-01 00:00:00'),
counted AS (
  SELECT k.*,
    count(cidade) OVER (PARTITION BY cidade) + count(bairro) OVER (PARTITION BY bairro)
    + count(*) OVER (PARTITION BY estacao) + count(*) OVER (PARTITION BY ano) + count(*) OVER (PARTITION BY mes)
    + count(*) OVER (PARTITION BY dia) + count(*) OVER (PARTITION BY periodo) AS p7,
    count(logradouro) OVER (PARTITION BY logradouro) AS pl
  FROM kept k)
SELECT c.cidade, c.bairro, c.logradouro, c.bairro || '|' || c.logradouro AS location,
       CAST(estacao AS INTEGER) AS estacao, CAST(ano AS INTEGER) AS ano, CAST(mes AS INTEGER) AS mes,
       CAST(dia AS INTEGER) AS dia, CAST(periodo AS INTEGER) AS periodo, densidade, idh,
       sin(2 * pi() * mes / 12) AS mes_sin, cos(2 * pi() * mes / 12) AS mes_cos,
       sin(2 * pi() * dia / 30) AS dia_sin, cos(2 * pi() * dia / 30) AS dia_cos,
       CAST(p7 AS BIGINT) AS p7, CAST(p7 + pl AS BIGINT) AS p8
FROM counted c LEFT JOIN ind ON c.cidade = ind.cidade
WHERE c.cidade IS NOT NULL AND c.bairro IS NOT NULL AND c.logradouro IS NOT NULL
  AND densidade IS NOT NULL AND idh IS NOT NULL
"""

FREQUENCY_POINTS_NEIGHBORHOOD_SQL = f"""
SELECT cidade, bairro, logradouro, estacao, ano, mes, dia, periodo, densidade, idh,
       mes_sin, mes_cos, dia_sin, dia_cos, p7 AS pontos FROM ({_SCORED_SQL})
"""

FREQUENCY_POINTS_STREET_SQL = f"""
SELECT cidade, bairro, logradouro, location, estacao, ano, mes, dia, periodo, densidade, idh,
       mes_sin, mes_cos, dia_sin, dia_cos, p8 AS pontos FROM ({_SCORED_SQL})
"""

RISK_TARGET_SQL = f"""
WITH s AS (SELECT *, cbrt(pontos * densidade / idh) AS raw FROM ({FREQUENCY_POINTS_NEIGHBORHOOD_SQL}))
SELECT cidade, bairro, estacao, ano, mes, dia, periodo, pontos, raw / max(raw) OVER () AS target FROM s
"""

LEAST_SAFE_NEIGHBORHOOD_SHIFTS_SQL = f"""
SELECT cidade, bairro, periodo, avg((1 - target) * 1000) AS mean_safety, count(*) AS incidents
FROM ({RISK_TARGET_SQL}) GROUP BY cidade, bairro, periodo
ORDER BY mean_safety, cidade, bairro, periodo LIMIT 20
"""

BUILD_LOCATION_DIMENSION_SQL = f"""
WITH p AS (SELECT DISTINCT cidade, bairro, logradouro, location FROM ({FREQUENCY_POINTS_STREET_SQL}))
SELECT CAST(dense_rank() OVER (ORDER BY location COLLATE "C") - 1 AS INTEGER) AS location_code, cidade,
       split_part(location, '|', 2) AS bairro, logradouro, location,
       CAST(dense_rank() OVER (ORDER BY bairro COLLATE "C") - 1 AS INTEGER) AS neighborhood_code,
       CAST(dense_rank() OVER (ORDER BY cidade COLLATE "C") - 1 AS INTEGER) AS city_code
FROM p
"""

ENCODE_SCORED_INCIDENTS_SQL = f"""
WITH d AS ({BUILD_LOCATION_DIMENSION_SQL}),
n AS (SELECT DISTINCT cidade || '|' || bairro AS bairro, neighborhood_code FROM d),
c AS (SELECT DISTINCT cidade, city_code FROM d),
st AS ({FREQUENCY_POINTS_STREET_SQL}),
nb AS ({FREQUENCY_POINTS_NEIGHBORHOOD_SQL})
SELECT 'street' AS grain, d.location_code, n.neighborhood_code, c.city_code, estacao, ano, mes, dia, periodo,
       densidade, idh, mes_sin, mes_cos, dia_sin, dia_cos, pontos
FROM st LEFT JOIN d ON d.location = st.location LEFT JOIN n ON n.bairro = st.bairro LEFT JOIN c ON c.cidade = st.cidade
UNION ALL
SELECT 'neighborhood', CAST(NULL AS INTEGER), n.neighborhood_code, c.city_code, estacao, ano, mes, dia, periodo,
       densidade, idh, mes_sin, mes_cos, dia_sin, dia_cos, pontos
FROM nb LEFT JOIN n ON n.bairro = nb.bairro LEFT JOIN c ON c.cidade = nb.cidade
"""
