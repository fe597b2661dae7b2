"""The incident cleaning stages, each a projection over the raw export columns.

Stages are plain functions ``DataFrame -> DataFrame`` meant for
``DataFrame.transform``; only :func:`dedupe_incidents` shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import dates as D
from vigia.functions import numbers as N
from vigia.functions import text as X
from vigia.functions.vehicle import canonical_make, make_and_model

# Export columns left out of the clean table: report bookkeeping, plate and rarely filled links.
DROPPED_COLUMNS = ["ANO_BO", "NUM_BO", "NUMERO_BOLETIM", "BO_INICIADO", "BO_EMITIDO", "BO_AUTORIA", "FLAGRANTE",
                   "DATACOMUNICACAO", "DATAELABORACAO", "NUMERO_BOLETIM_PRINCIPAL", "PLACA_VEICULO", "ESPECIE",
                   "SOLUCAO", "EXAME", "RUBRICA", "DESDOBRAMENTO", "NATUREZAVINCULADA", "RELACIONAMENTO",
                   "TIPOVINCULO", "NACIONALIDADE", "GRAUINSTRUCAO", "PARENTESCO"]
# Text columns upper-cased by the cleaning job.
UPPER_COLUMNS = ["SEXO", "ESTADOCIVIL", "CORCUTIS", "PERIDOOCORRENCIA", "LOGRADOURO", "BAIRRO", "CIDADE",
                 "DESCRICAOLOCAL", "DESCR_TIPO_VEICULO", "STATUS", "CIDADE_VEICULO", "DESCR_COR_VEICULO",
                 "NATURALIDADE"]
# Text columns whose accented capitals are replaced by plain letters.
ACCENT_COLUMNS = ["PERIDOOCORRENCIA", "LOGRADOURO", "BAIRRO", "CIDADE", "DESCRICAOLOCAL", "DESCR_TIPO_VEICULO",
                  "STATUS", "CIDADE_VEICULO", "DESCR_COR_VEICULO", "NATURALIDADE"]
# Business key of an incident: the same theft reaches several export files and report rows.
INCIDENT_KEY = ["BAIRRO", "CIDADE", "LOGRADOURO", "NUMERO", "ANO", "MES", "DIA_MES", "MARCA_VEICULO",
                "MODELO_VEICULO", "DESCR_COR_VEICULO"]


def normalize_text(df: DataFrame) -> DataFrame:
    """Upper-case the report text columns and strip the fixed accent map from the place ones."""
    cols = {c: F.upper(c) for c in UPPER_COLUMNS}
    cols.update({c: X.strip_accents_upper(c) for c in ACCENT_COLUMNS})
    return df.withColumns(cols)


def calendar_columns(df: DataFrame) -> DataFrame:
    """Occurrence date, clock and calendar parts (weekday Sunday 1, ISO week)."""
    d = D.day_first_date("DATAOCORRENCIA")
    hour, minute = D.clock_parts("HORAOCORRENCIA")
    out = df.withColumns({"DATAOCORRENCIA": d, "HORAS": hour, "MINUTOS": minute})
    occ = F.col("DATAOCORRENCIA")
    return out.withColumns({"ANO": F.year(occ), "MES": F.month(occ), "DIA_MES": F.dayofmonth(occ),
                            "DIA_SEMANA": F.dayofweek(occ), "DIA_ANO": F.dayofyear(occ),
                            "SEMANA_ANO": F.weekofyear(occ)})


def typed_numbers(df: DataFrame) -> DataFrame:
    """Decimal-comma coordinates to doubles; age and vehicle years truncated to integers."""
    return df.withColumns({
        "LATITUDE": N.decimal_comma("LATITUDE"), "LONGITUDE": N.decimal_comma("LONGITUDE"),
        "IDADE": N.truncated_int("IDADE"),
        "ANO_FABRICACAO": N.bounded_int("ANO_FABRICACAO", 1900, 2023),
        "ANO_MODELO": N.bounded_int("ANO_MODELO", 1900, 2023),
    })


def vehicle_columns(df: DataFrame) -> DataFrame:
    """Make (aliases mapped) and model split from the vehicle description."""
    make, model = make_and_model("DESCR_MARCA_VEICULO")
    return df.withColumns({"MARCA_VEICULO": canonical_make(make), "MODELO_VEICULO": model})


def null_placeholders(df: DataFrame) -> DataFrame:
    """Placeholder words of marital status, skin color, vehicle type and color become null."""
    tipo, cor = F.col("DESCR_TIPO_VEICULO"), F.col("DESCR_COR_VEICULO")
    civil, cutis = F.col("ESTADOCIVIL"), F.col("CORCUTIS")
    return df.withColumns({
        "ESTADOCIVIL": F.when(civil != "IGNORADO", civil),
        "CORCUTIS": F.when(~(F.contains(cutis, F.lit("INFORMADA")) | F.contains(cutis, F.lit("OUTROS"))), cutis),
        "DESCR_TIPO_VEICULO": F.when((tipo != "NAO INFORMADO") & ~F.contains(tipo, F.lit("INEXIST")), tipo),
        "DESCR_COR_VEICULO": F.when(cor != "NAO INFORMADO", cor),
    })


def place_abbreviations(df: DataFrame) -> DataFrame:
    """Saint prefixes, street types and the state suffix of the origin town."""
    return df.withColumns({
        "CIDADE": X.abbreviate_saints("CIDADE"),
        "CIDADE_VEICULO": X.abbreviate_saints("CIDADE_VEICULO"),
        "NATURALIDADE": X.strip_state_suffix(X.abbreviate_saints("NATURALIDADE")),
        "LOGRADOURO": X.abbreviate_street_type("LOGRADOURO"),
    })


def nan_to_null(df: DataFrame) -> DataFrame:
    """No column other than dates keeps a NaN: float NaN and text that reads as NaN become null."""
    cols = {}
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("float", "double"):
            cols[f.name] = F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        elif kind == "string":
            # isnan of a null (text that is not a number) is false, so such values are kept.
            cols[f.name] = F.when(~F.isnan(F.col(f.name).try_cast("double")), F.col(f.name))
    return df.withColumns(cols)


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key (nulls equal), the survivor being the row smallest in ``order``.

    Written as an aggregate (``min`` of a struct led by the ordering columns),
    so Spark combines duplicates on the map side before the shuffle and a very
    frequent key never gathers its rows in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    # The whole row breaks ties in ``order``, so the survivor never depends on row arrival.
    best = F.min(F.struct(*[F.col(c).alias(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The full cleaning job: 42 typed, normalized and deduplicated columns per incident."""
    kept = raw.drop(*DROPPED_COLUMNS)
    staged = (kept.transform(normalize_text).transform(calendar_columns).transform(typed_numbers)
              .transform(vehicle_columns).transform(null_placeholders).transform(place_abbreviations))
    order = [c for c in ("LOADED_AT", "SOURCE_FILE") if c in staged.columns]
    if order:
        staged = dedupe_by_key(staged, INCIDENT_KEY, order).drop("LOADED_AT", "SOURCE_FILE")
    else:
        staged = staged.dropDuplicates(INCIDENT_KEY)
    return staged.transform(nan_to_null)
