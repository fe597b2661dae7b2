"""Frequency points, risk targets and safety scores of incidents.

The points of an incident count how many recent incidents share each of its
place and calendar values. They are computed with one aggregate over an
unpivoted (dimension, value) view and joined back per dimension, so each
fact row is scanned once for counting and the hot capital city never lands
in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.functions.dates import clock_parts, cyclic, day_first_date, season, shift, timestamp_at
from vigia.functions.numbers import decimal_comma, digits_long
from vigia.functions.text import place_key
from vigia.runtime import fresh_dir, materialize, write_table

# Dimensions counted for every incident, and the street added at street grain.
NEIGHBORHOOD_DIMS = ["cidade", "bairro", "estacao", "ano", "mes", "dia", "periodo"]
STREET_DIMS = NEIGHBORHOOD_DIMS + ["logradouro"]
# Dimensions with a small, data-independent number of values: safe to broadcast.
BOUNDED_DIMS = {"estacao", "ano", "mes", "dia", "periodo"}

SCORED_COLUMNS = ["cidade", "bairro", "logradouro", "estacao", "ano", "mes", "dia", "periodo",
                  "densidade", "idh", "mes_sin", "mes_cos", "dia_sin", "dia_cos", "pontos"]


def indicators(raw: DataFrame) -> DataFrame:
    """Census extract keyed by the place key of the municipality name.

    Population is digit text; density, HDI and GDP use a decimal comma.
    """
    return raw.select(
        F.col("codigo").cast("long").alias("codigo"),
        place_key("municipio").alias("cidade"),
        digits_long("populacao").alias("populacao"),
        decimal_comma("densidade").alias("densidade"),
        decimal_comma("idh").alias("idh"),
        decimal_comma("pib_per_capita").alias("pib"),
    )


def indicators_per_city(ind: DataFrame) -> DataFrame:
    """One indicator row per city key: the one with the smallest ``codigo``."""
    return ind.groupBy("cidade").agg(
        F.min_by(F.struct("densidade", "idh"), "codigo").alias("_v")).select("cidade", "_v.densidade", "_v.idh")


def occurrence_time(df: DataFrame, date_col: str = "DATAOCORRENCIA", time_col: str = "HORAOCORRENCIA") -> Column:
    """Occurrence timestamp from day-first date text and ``HH:mm`` clock text."""
    hour, minute = clock_parts(time_col)
    return timestamp_at(day_first_date(date_col), hour, minute)


def recent_incidents(reports: DataFrame, after: str | None = "2020-01-01 00:00:00") -> DataFrame:
    """Incidents with a parsable occurrence time strictly after ``after``, with calendar and place keys."""
    t = occurrence_time(reports)
    df = reports.select(t.alias("t"), place_key("CIDADE").alias("cidade"),
                        place_key("BAIRRO").alias("_bairro"), place_key("LOGRADOURO").alias("logradouro"))
    df = df.where(F.col("t").isNotNull() if after is None else F.col("t") > F.lit(after).cast("timestamp_ntz"))
    mes = F.month("t")
    return df.select(
        "cidade",
        F.concat(F.col("cidade"), F.lit("|"), F.col("_bairro")).alias("bairro"),
        "logradouro",
        season(mes).alias("estacao"),
        F.year("t").alias("ano"), mes.alias("mes"), F.dayofmonth("t").alias("dia"),
        shift(F.hour("t")).alias("periodo"),
        F.hour("t").alias("hora"),
    )


def attach_marginal_counts(df: DataFrame, dims: list[str], required: list[str] | None = None) -> DataFrame:
    """Add ``n_<dim>``: for each dimension, the number of rows sharing this row's value.

    Null values get no count. One aggregate over the unpivoted values feeds a
    left join per dimension; dimensions with a bounded number of values are
    broadcast, the others are left to adaptive execution, which broadcasts
    them when their measured size is small and splits skewed keys otherwise.

    Rows with a null in ``required`` are counted and then dropped, before the
    joins, where their null keys would all meet in one task.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("value")) for d in dims])
    counts = (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("dim", "value").agg(F.count(F.lit(1)).alias("n")))
    # Stored once: otherwise each per-dimension filter is pushed below the aggregate and every
    # dimension rescans the facts. Its size is the number of distinct values, not of rows.
    counts = materialize(counts)
    out = df.na.drop(subset=required) if required else df
    for d in dims:
        side = counts.where(F.col("dim") == d).select(F.col("value").alias(f"_v_{d}"), F.col("n").alias(f"n_{d}"))
        if d in BOUNDED_DIMS:
            side = F.broadcast(side)
        out = out.join(side, F.col(d).cast("string") == F.col(f"_v_{d}"), "left").drop(f"_v_{d}")
    return out


def stored_incidents(reports: DataFrame, after: str | None = "2020-01-01 00:00:00") -> DataFrame:
    """:func:`recent_incidents`, parsed once and stored for all that read them."""
    return write_table(recent_incidents(reports, after), fresh_dir(reports.sparkSession, "recent_incidents"))


def frequency_points(reports: DataFrame, ind: DataFrame, street: bool = False,
                     after: str | None = "2020-01-01 00:00:00") -> DataFrame:
    """:func:`incident_points` of the reports after ``after``."""
    return incident_points(stored_incidents(reports, after), ind, street)


def incident_points(base: DataFrame, ind: DataFrame, street: bool = False) -> DataFrame:
    """Scored incidents of :func:`stored_incidents` at neighborhood grain, or street grain when ``street`` is set.

    Points are counted over every kept row, and only then are rows with any null
    output column dropped, so a dropped row still adds to the others' points.
    """
    dims = STREET_DIMS if street else NEIGHBORHOOD_DIMS
    per_city = F.broadcast(indicators_per_city(ind))
    counted = attach_marginal_counts(base, dims, ["cidade", "bairro", "logradouro"])
    pontos = sum((F.coalesce(F.col(f"n_{d}"), F.lit(0)) for d in dims), F.lit(0)).cast("long")
    ms, mc = cyclic(F.col("mes"), 12)
    ds, dc = cyclic(F.col("dia"), 30)
    out = counted.join(per_city, "cidade", "left").select(
        "cidade", "bairro", "logradouro", "estacao", "ano", "mes", "dia", "periodo", "densidade", "idh",
        ms.alias("mes_sin"), mc.alias("mes_cos"), ds.alias("dia_sin"), dc.alias("dia_cos"),
        pontos.alias("pontos"), "hora")
    cols = list(SCORED_COLUMNS)
    if street:
        out = out.withColumn("location", F.concat(F.col("bairro"), F.lit("|"), F.col("logradouro")))
        cols.insert(3, "location")
    return out.na.drop(subset=cols).select(*cols, "hora")


def risk_target(scored: DataFrame) -> DataFrame:
    """``cbrt(pontos × densidade / idh)`` divided by its table-wide maximum.

    The maximum is a scalar subquery, evaluated once and broadcast as a value.
    """
    raw = F.cbrt(F.try_divide(F.col("pontos") * F.col("densidade"), F.col("idh")))
    with_raw = scored.withColumn("_raw", raw)
    top = with_raw.select(F.max("_raw")).scalar()
    return with_raw.withColumn("target", F.try_divide(F.col("_raw"), top)).drop("_raw")


def safety_score(target: Column) -> Column:
    """Safety from 0 to 1000, higher being safer: ``(1 − risk) × 1000``, not rounded."""
    return (F.lit(1.0) - target) * F.lit(1000.0)
