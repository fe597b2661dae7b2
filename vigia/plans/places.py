"""Place jobs: postal directory cleaning, neighborhood-to-postal bridge and the place-search service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import expand_saint_city, expand_saint_name
from vigia.operators import places as PL
from vigia.operators.relational import group_row_number
from vigia.runtime import materialize, fresh_dir, read_table, write_table

LOCATION_QUERY = "struct<city:string, neighborhood:string, zip_code:string>"


def postal_with_city(spark: SparkSession, tables: str) -> DataFrame:
    """Postal directory with one row per (cep, bairro), the home-state city attached and names folded."""
    return PL.postal_with_city(read_table(spark, tables, "postal_directory"), read_table(spark, tables, "cities"))


def build_postal_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (neighborhood code, postal code) pairs matched by respelled place names; written as a table."""
    postal = postal_with_city(spark, tables).where(F.col("cidade").isNotNull()).select(
        "cidade", F.col("bairro_folded").alias("bairro"), "cep").distinct()
    places = read_table(spark, tables, "place_index").select(
        expand_saint_city("cidade").alias("cidade"), expand_saint_name("bairro").alias("bairro"),
        F.col("neighborhood_code").cast("int").alias("neighborhood_code")).distinct()
    bridge = places.join(postal, ["cidade", "bairro"]).select("neighborhood_code", "cep").distinct()
    return write_table(bridge, fresh_dir(spark, "postal_bridge"))


def find_postal_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every postal row repeating an earlier (cep, bairro) pair, with its position in the pair."""
    p = read_table(spark, tables, "postal_directory")
    # Null keys group together; a very repeated pair is numbered across many tasks.
    order = [F.col("id_cidade").asc_nulls_first(), F.col("logradouro").asc_nulls_first(),
             F.col("complemento").asc_nulls_first()]
    numbered = group_row_number(p, ["cep", "bairro"], order, "occurrence")
    return numbered.where(F.col("occurrence") > 1).select(
        "cep", "bairro", "occurrence", "logradouro", "complemento", F.col("id_cidade").cast("long").alias("id_cidade"))


def search_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Answer every logged place search: matching cities, neighborhoods, pairs, or places of a postal code.

    Terms are deduplicated before matching and matched through a gram index,
    so the cost follows the distinct terms and their candidate names.
    """
    req = read_table(spark, tables, "api_requests").where(F.col("endpoint") == "/location")
    q = F.from_json("query", LOCATION_QUERY)
    r = req.select("request_id", PL.search_term(q["city"]).alias("city_t"),
                   PL.search_term(q["neighborhood"]).alias("hood_t"), q["zip_code"].alias("zip_t"))
    mode = (F.when(F.col("city_t").isNotNull() & F.col("hood_t").isNotNull(), "pair")
            .when(F.col("city_t").isNotNull(), "city").when(F.col("hood_t").isNotNull(), "hood")
            .when(F.col("zip_t").isNotNull(), "zip"))
    # Stored once: eight branches below read the parsed requests, which would otherwise each rescan the log.
    r = materialize(r.withColumn("mode", mode))
    places = read_table(spark, tables, "place_index").select("cidade", "bairro", "neighborhood_code")
    pairs = places.select("cidade", "bairro").distinct()

    city_terms = r.where(F.col("mode").isin("pair", "city")).select("city_t")
    city_hits = PL.contains_matches(city_terms, "city_t", pairs, "cidade")
    hood_terms = r.where(F.col("mode") == "hood").select("hood_t")
    hood_hits = PL.contains_matches(hood_terms, "hood_t", pairs, "bairro")

    by_city = (r.where(F.col("mode") == "city").join(city_hits, "city_t")
               .select("request_id", F.col("cidade").alias("city"), F.lit(None).cast("string").alias("neighborhood"),
                       F.lit(None).cast("string").alias("zip_code")))
    by_hood = (r.where(F.col("mode") == "hood").join(hood_hits, "hood_t")
               .select("request_id", F.lit(None).cast("string").alias("city"), F.col("bairro").alias("neighborhood"),
                       F.lit(None).cast("string").alias("zip_code")))
    pair_hits = PL.pair_matches(r.where(F.col("mode") == "pair").select("city_t", "hood_t"), city_hits, pairs)
    by_pair = (r.where(F.col("mode") == "pair").join(pair_hits, ["city_t", "hood_t"])
               .select("request_id", F.col("cidade").alias("city"), F.col("bairro").alias("neighborhood"),
                       F.lit(None).cast("string").alias("zip_code")))
    bridge = read_table(spark, tables, "place_postal").select(
        "cep", F.col("neighborhood_code").cast("int").alias("code"))
    first_code = bridge.groupBy("cep").agg(F.min("code").alias("code"))
    zip_places = places.select("cidade", "bairro", F.col("neighborhood_code").cast("int").alias("code")).distinct()
    by_zip = (r.where(F.col("mode") == "zip").join(first_code, F.col("zip_t") == F.col("cep"))
              .join(zip_places, "code").select("request_id", F.col("cidade").alias("city"),
                                               F.col("bairro").alias("neighborhood"), F.col("zip_t").alias("zip_code"))
              .distinct())
    found = by_city.unionByName(by_hood).unionByName(by_pair).unionByName(by_zip).withColumn("status", F.lit("ok"))
    missing = (r.where(F.col("mode").isNotNull()).select("request_id").join(found.select("request_id"), "request_id",
                                                                           "left_anti")
               .select("request_id", F.lit("not_found").alias("status")))
    invalid = r.where(F.col("mode").isNull()).select("request_id", F.lit("invalid").alias("status"))
    empty = missing.unionByName(invalid).select("request_id", "status", F.lit(None).cast("string").alias("city"),
                                                F.lit(None).cast("string").alias("neighborhood"),
                                                F.lit(None).cast("string").alias("zip_code"))
    return found.select("request_id", "status", "city", "neighborhood", "zip_code").unionByName(empty)


# Independent SQL statements of the place jobs, for checks against DuckDB.
POSTAL_WITH_CITY_SQL = """
WITH p AS (SELECT * FROM postal_directory WHERE bairro IS NOT NULL AND cep IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY cep, bairro ORDER BY id_cidade NULLS FIRST,
                 logradouro COLLATE "C" NULLS FIRST, complemento COLLATE "C" NULLS FIRST) AS rn FROM p)
SELECT CAST(s.cep AS VARCHAR) AS cep, s.bairro, lower(strip_accents(s.bairro)) AS bairro_folded,
       lower(strip_accents(c.cidade)) AS cidade, s.logradouro, s.complemento, CAST(s.id_cidade AS BIGINT) AS id_cidade
FROM s LEFT JOIN (SELECT * FROM cities WHERE id_estado = 26) c ON c.id_cidade = s.id_cidade WHERE rn = 1
"""

BUILD_POSTAL_BRIDGE_SQL = f"""
WITH pc AS ({POSTAL_WITH_CITY_SQL}),
pi AS (SELECT CASE WHEN replace(replace(cidade, 's.', 'sao '), 'sto.', 'santo') = 'sao andre' THEN 'santo andre'
                   ELSE replace(replace(cidade, 's.', 'sao '), 'sto.', 'santo') END AS cidade,
              replace(bairro, 's.', 'sao ') AS bairro, CAST(neighborhood_code AS INTEGER) AS neighborhood_code
       FROM place_index)
SELECT DISTINCT pi.neighborhood_code, pc.cep FROM pi JOIN pc ON pi.cidade = pc.cidade AND pi.bairro = pc.bairro_folded
WHERE pc.cidade IS NOT NULL
"""

FIND_POSTAL_DUPLICATES_SQL = """
SELECT cep, bairro, CAST(occurrence AS INTEGER) AS occurrence, logradouro, complemento, CAST(id_cidade AS BIGINT) AS id_cidade
FROM (SELECT *, row_number() OVER (PARTITION BY cep, bairro ORDER BY id_cidade NULLS FIRST,
             logradouro COLLATE "C" NULLS FIRST, complemento COLLATE "C" NULLS FIRST) AS occurrence FROM postal_directory)
WHERE occurrence > 1
"""

SEARCH_LOCATIONS_SQL = """
WITH r AS (
  SELECT request_id, strip_accents(lower(json_extract_string(query, '$.city'))) AS c,
         strip_accents(lower(json_extract_string(query, '$.neighborhood'))) AS n,
         json_extract_string(query, '$.zip_code') AS z
  FROM api_requests WHERE endpoint = '/location'),
m AS (SELECT *, CASE WHEN c IS NOT NULL AND n IS NOT NULL THEN 'pair' WHEN c IS NOT NULL THEN 'city'
                     WHEN n IS NOT NULL THEN 'hood' WHEN z IS NOT NULL THEN 'zip' END AS mode FROM r),
hits AS (
  SELECT DISTINCT m.request_id, p.cidade AS city, p.bairro AS neighborhood, NULL::VARCHAR AS zip_code
  FROM m JOIN place_index p ON contains(p.cidade, m.c) AND contains(p.bairro, m.n) WHERE mode = 'pair'
  UNION ALL
  SELECT DISTINCT m.request_id, p.cidade, NULL, NULL FROM m JOIN place_index p ON contains(p.cidade, m.c)
  WHERE mode = 'city'
  UNION ALL
  SELECT DISTINCT m.request_id, NULL, p.bairro, NULL FROM m JOIN place_index p ON contains(p.bairro, m.n)
  WHERE mode = 'hood'
  UNION ALL
  SELECT DISTINCT m.request_id, p.cidade, p.bairro, m.z
  FROM m JOIN (SELECT cep, min(CAST(neighborhood_code AS INTEGER)) AS code FROM place_postal GROUP BY cep) b
    ON b.cep = m.z
  JOIN place_index p ON CAST(p.neighborhood_code AS INTEGER) = b.code WHERE mode = 'zip')
SELECT request_id, 'ok' AS status, city, neighborhood, zip_code FROM hits
UNION ALL
SELECT request_id, CASE WHEN mode IS NULL THEN 'invalid' ELSE 'not_found' END, NULL, NULL, NULL
FROM m WHERE request_id NOT IN (SELECT request_id FROM hits)
"""
