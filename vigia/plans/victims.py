"""Homicide and femicide victim studies over the stacked workbook sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.numbers import integer_text
from vigia.functions.text import recode_containing
from vigia.operators.filters import filter_nonzero_coordinates
from vigia.operators.relational import top_k_per_group, union_all_by_name
from vigia.runtime import materialize, fresh_dir, read_table, write_table

# Spelling variants merged by fragment: place type and skin color.
PLACE_TYPE_RULES = [("Via p", "Via pública")]
SKIN_COLOR_RULES = [("pre", "Preta")]
# Columns that only femicide sheets carry.
FEMICIDE_ONLY = ["datahora_registro_bo", "ano_bo", "hora_fato", "data_fato", "desdobramento"]


def _victims(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "victim_records")


def stack_sheets(victims: DataFrame) -> DataFrame:
    """Stack homicide and femicide sheets by column name; columns a sheet lacks are null."""
    homicide = victims.where(F.col("dataset") != "feminicidio").drop(*FEMICIDE_ONLY)
    femicide = victims.where(F.col("dataset") == "feminicidio")
    return union_all_by_name([homicide, femicide]).select(*victims.columns)


def typed_victims(victims: DataFrame) -> DataFrame:
    """Integer year from the sheet name and age from its text; spelling variants recoded."""
    return victims.select(
        "dataset", integer_text(F.btrim("sheet", F.lit(" "))).alias("year"), "mes_estatistica", "municipio_",
        "dp_circunscricao", recode_containing("desc_tipo_local", PLACE_TYPE_RULES).alias("desc_tipo_local"),
        recode_containing("cor_pele", SKIN_COLOR_RULES).alias("cor_pele"),
        "sexo_pessoa", integer_text("idade_pessoa").alias("age"), "dt_nascimento_pessoa", "latitude", "longitude")


def clean_victim_records(spark: SparkSession, tables: str) -> DataFrame:
    """The typed victim table, stacked from both datasets and written below the shared folder."""
    typed = typed_victims(stack_sheets(_victims(spark, tables)))
    return write_table(typed, fresh_dir(spark, "victims"))


def _bin_of(age, lo, w):
    b = F.when(w == 0, F.lit(0)).otherwise(F.floor((age - lo) / w)).cast("int")
    # Settle rounding at the edges with the same arithmetic that defines them.
    b = F.when((w > 0) & (age < lo + b * w), b - 1).when((w > 0) & (age >= lo + (b + 1) * w), b + 1).otherwise(b)
    return F.least(F.greatest(b, F.lit(0)), F.lit(9))


def victim_age_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of victim ages per dataset, all bins listed."""
    ages = typed_victims(_victims(spark, tables)).select("dataset", F.col("age").cast("double").alias("age")).where(
        F.col("age").isNotNull())
    span = ages.groupBy("dataset").agg(F.min("age").alias("lo"), F.max("age").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins)
    counts = (ages.join(F.broadcast(span), "dataset")
              .select("dataset", _bin_of(F.col("age"), F.col("lo"), F.col("w")).alias("bin"))
              .groupBy("dataset", "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = span.select("dataset", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["dataset", "bin"], "left").select(
        "dataset", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def victim_null_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with exactly one of birth date and age recorded, each way, per dataset."""
    v = _victims(spark, tables)
    age, birth = F.col("idade_pessoa"), F.col("dt_nascimento_pessoa")
    per = v.groupBy("dataset").agg(
        F.count_if(age.isNotNull() & birth.isNull()).alias("a"), F.count_if(birth.isNotNull() & age.isNull()).alias("b"))
    kinds = F.array(F.struct(F.lit("age_without_birth").alias("kind"), F.col("a").alias("rows")),
                    F.struct(F.lit("birth_without_age").alias("kind"), F.col("b").alias("rows")))
    return per.select("dataset", F.inline(kinds))


def zero_filled_crosstab(df: DataFrame, group: str, row: str, col: str, n: str = "rows") -> DataFrame:
    """Counts for every (row value, column value) pair occurring in a group, zero when absent.

    The grid is built from the group's distinct row and column values, which
    are aggregated sets bounded by the vocabulary, never by the rows.
    """
    kept = df.select(group, row, col).na.drop()
    # The counts hold every occurring pair, so the row and column vocabularies come from them: one scan.
    counts = materialize(kept.groupBy(group, row, col).agg(F.count(F.lit(1)).alias(n)))
    rows = counts.select(group, row).distinct()
    cols = counts.select(group, col).distinct()
    grid = rows.join(cols, group)
    return grid.join(counts, [group, row, col], "left").select(
        group, row, col, F.coalesce(n, F.lit(0)).cast("long").alias(n))


def victim_year_month_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Victims by statistics year and month per dataset, zero-filled."""
    v = _victims(spark, tables).select("dataset", F.col("ano_estatistica").alias("year"),
                                       F.col("mes_estatistica").alias("month"))
    return zero_filled_crosstab(v, "dataset", "year", "month")


def station_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Victims by area station against writing station per dataset, zero-filled."""
    v = _victims(spark, tables).select("dataset", "dp_circunscricao", "dp_elaboracao")
    return zero_filled_crosstab(v, "dataset", "dp_circunscricao", "dp_elaboracao")


def victim_map_points(spark: SparkSession, tables: str) -> DataFrame:
    """Victim rows that can be mapped: neither coordinate recorded as zero (null passes)."""
    return filter_nonzero_coordinates(_victims(spark, tables), "latitude", "longitude").select(
        "dataset", "ano_estatistica", "municipio_", "latitude", "longitude")


TOP_VALUE_COLUMNS = ["municipio_", "desc_tipo_local", "profissao", "cor_pele"]


def top_victim_values(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent towns, place types, occupations and skin colors per dataset."""
    v = _victims(spark, tables)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in TOP_VALUE_COLUMNS])
    counts = (v.select("dataset", F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("dataset", "column", "value").agg(F.count(F.lit(1)).alias("rows")))
    return top_k_per_group(counts, ["dataset", "column"], "value", "rows", k).select(
        "dataset", "column", "rank", "value", "rows")


# Independent SQL statements of the victim jobs, for checks against DuckDB.
CLEAN_VICTIM_RECORDS_SQL = """
SELECT dataset, CASE WHEN regexp_full_match(trim(sheet, ' '), '[0-9]+') THEN CAST(trim(sheet, ' ') AS INTEGER) END AS year,
       mes_estatistica, municipio_, dp_circunscricao,
       CASE WHEN contains(desc_tipo_local, 'Via p') THEN 'Via pública' ELSE desc_tipo_local END AS desc_tipo_local,
       CASE WHEN contains(cor_pele, 'pre') THEN 'Preta' ELSE cor_pele END AS cor_pele, sexo_pessoa,
       CASE WHEN regexp_full_match(trim(idade_pessoa), '[0-9]+') THEN TRY_CAST(trim(idade_pessoa) AS INTEGER) END AS age,
       dt_nascimento_pessoa, latitude, longitude
FROM victim_records
"""

VICTIM_NULL_MISMATCH_SQL = """
SELECT dataset, 'age_without_birth' AS kind,
       count(*) FILTER (WHERE idade_pessoa IS NOT NULL AND dt_nascimento_pessoa IS NULL) AS rows
FROM victim_records GROUP BY 1
UNION ALL
SELECT dataset, 'birth_without_age', count(*) FILTER (WHERE dt_nascimento_pessoa IS NOT NULL AND idade_pessoa IS NULL)
FROM victim_records GROUP BY 1
"""

VICTIM_YEAR_MONTH_CROSSTAB_SQL = """
WITH k AS (SELECT dataset, ano_estatistica AS year, mes_estatistica AS month FROM victim_records
           WHERE ano_estatistica IS NOT NULL AND mes_estatistica IS NOT NULL),
g AS (SELECT DISTINCT y.dataset, y.year, m.month FROM k y JOIN k m ON y.dataset = m.dataset)
SELECT g.dataset, g.year, g.month, count(k.dataset) AS rows
FROM g LEFT JOIN k ON k.dataset = g.dataset AND k.year = g.year AND k.month = g.month GROUP BY ALL
"""

STATION_CROSSTAB_SQL = """
WITH k AS (SELECT dataset, dp_circunscricao, dp_elaboracao FROM victim_records
           WHERE dp_circunscricao IS NOT NULL AND dp_elaboracao IS NOT NULL),
a AS (SELECT DISTINCT dataset, dp_circunscricao FROM k), b AS (SELECT DISTINCT dataset, dp_elaboracao FROM k),
g AS (SELECT a.dataset, a.dp_circunscricao, b.dp_elaboracao FROM a JOIN b ON a.dataset = b.dataset)
SELECT g.dataset, g.dp_circunscricao, g.dp_elaboracao, count(k.dataset) AS rows
FROM g LEFT JOIN k ON k.dataset = g.dataset AND k.dp_circunscricao = g.dp_circunscricao
                   AND k.dp_elaboracao = g.dp_elaboracao GROUP BY ALL
"""

VICTIM_MAP_POINTS_SQL = """
SELECT dataset, ano_estatistica, municipio_, latitude, longitude FROM victim_records
WHERE latitude IS DISTINCT FROM 0 AND longitude IS DISTINCT FROM 0
"""

TOP_VICTIM_VALUES_SQL = f"""
WITH u AS ({' UNION ALL '.join(f"SELECT dataset, '{c}' AS {chr(34)}column{chr(34)}, CAST({c} AS VARCHAR) AS value FROM victim_records" for c in TOP_VALUE_COLUMNS)}),
n AS (SELECT dataset, "column", value, count(*) AS rows FROM u WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dataset, "column" ORDER BY rows DESC, value COLLATE "C")
                     AS INTEGER) AS rank FROM n)
SELECT dataset, "column", rank, value, rows FROM r WHERE rank <= 10
"""

VICTIM_AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT dataset, CAST(trim(idade_pessoa) AS DOUBLE) AS age FROM victim_records
           WHERE regexp_full_match(trim(idade_pessoa), '[0-9]+')),
s AS (SELECT dataset, min(age) AS lo, max(age) AS hi, (max(age) - min(age)) / 10 AS w FROM a GROUP BY 1),
g AS (SELECT s.*, CAST(unnest(range(10)) AS INTEGER) AS bin FROM s)
SELECT g.dataset, g.bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper,
       count(a.age) FILTER (WHERE CASE WHEN w = 0 THEN bin = 0
                                      ELSE a.age >= lo + bin * w AND (a.age < lo + (bin + 1) * w OR (bin = 9 AND a.age <= hi)) END) AS rows
FROM g LEFT JOIN a ON a.dataset = g.dataset GROUP BY ALL
"""
