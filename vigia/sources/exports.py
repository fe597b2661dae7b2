"""Readers for the delivered text formats: police-report exports, CSV tables and the census extract.

Exports are UTF-16LE, tab-separated text with a header and fields that may
span lines. Spark cannot split a multi-line file, so each file is one task:
read them once and keep Parquet from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FloatType, LongType, StringType, StructField, StructType

from vigia.functions.numbers import decimal_comma, digits_long
from vigia.functions.text import place_key
from vigia.operators.relational import union_all_by_name

# Column names and types of a police-report export, in file order.
EXPORT_COLUMNS = [
    ("ANO_BO", LongType()), ("NUM_BO", LongType()), ("NUMERO_BOLETIM", StringType()), ("BO_INICIADO", StringType()),
    ("BO_EMITIDO", StringType()), ("DATAOCORRENCIA", StringType()), ("HORAOCORRENCIA", StringType()),
    ("PERIDOOCORRENCIA", StringType()), ("DATACOMUNICACAO", StringType()), ("DATAELABORACAO", StringType()),
    ("BO_AUTORIA", StringType()), ("FLAGRANTE", StringType()), ("NUMERO_BOLETIM_PRINCIPAL", StringType()),
    ("LOGRADOURO", StringType()), ("NUMERO", StringType()), ("BAIRRO", StringType()), ("CIDADE", StringType()),
    ("UF", StringType()), ("LATITUDE", StringType()), ("LONGITUDE", StringType()), ("DESCRICAOLOCAL", StringType()),
    ("EXAME", StringType()), ("SOLUCAO", StringType()), ("DELEGACIA_NOME", StringType()),
    ("DELEGACIA_CIRCUNSCRICAO", StringType()), ("ESPECIE", StringType()), ("RUBRICA", StringType()),
    ("DESDOBRAMENTO", StringType()), ("STATUS", StringType()), ("TIPOPESSOA", StringType()),
    ("VITIMAFATAL", StringType()), ("NATURALIDADE", StringType()), ("NACIONALIDADE", StringType()),
    ("SEXO", StringType()), ("DATANASCIMENTO", DateType()), ("IDADE", FloatType()), ("ESTADOCIVIL", StringType()),
    ("PROFISSAO", StringType()), ("GRAUINSTRUCAO", StringType()), ("CORCUTIS", StringType()),
    ("NATUREZAVINCULADA", StringType()), ("TIPOVINCULO", StringType()), ("RELACIONAMENTO", StringType()),
    ("PARENTESCO", FloatType()), ("PLACA_VEICULO", StringType()), ("UF_VEICULO", StringType()),
    ("CIDADE_VEICULO", StringType()), ("DESCR_COR_VEICULO", StringType()), ("DESCR_MARCA_VEICULO", StringType()),
    ("ANO_FABRICACAO", FloatType()), ("ANO_MODELO", FloatType()), ("DESCR_TIPO_VEICULO", StringType()),
    ("QUANT_CELULAR", StringType()), ("MARCA_CELULAR", StringType()),
]
EXPORT_SCHEMA = StructType([StructField(n, t, True) for n, t in EXPORT_COLUMNS])


def read_incident_exports(spark: SparkSession, paths: list[str] | str, base: str | None = None,
                          schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """Police-report exports with their landing columns.

    ``multiLine`` is required: without it a UTF-16LE file reads as rows of nulls
    without an error. ``dateFormat`` makes the day-first birth date parse.
    ``SOURCE_FILE`` is the file path relative to ``base`` and ``LOADED_AT`` its
    modification time, both from the file metadata.
    """
    df = (spark.read.schema(schema).option("header", True).option("sep", "\t").option("encoding", "UTF-16LE")
          .option("multiLine", True).option("dateFormat", "dd/MM/yyyy").option("mode", "PERMISSIVE")
          .csv(paths))
    path = F.col("_metadata.file_path")
    if base:
        prefix = base.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^.*?" + _regex_literal(prefix), "")
    return df.select("*", path.alias("SOURCE_FILE"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("LOADED_AT"))


def _regex_literal(text: str) -> str:
    """``text`` as a literal inside a Java regular expression."""
    return "\\Q" + text.replace("file://", "").replace("file:", "") + "\\E"


def read_export_folder(spark: SparkSession, groups: list[str], infer_types: bool = True, **options) -> DataFrame:
    """Exports whose headers differ between files, aligned by column name.

    Each entry of ``groups`` is a path or glob of files sharing one header; each
    group is one CSV scan (types inferred or all text), and the scans are
    unioned by name, a column missing from a group reading as null.
    """
    opts = {"header": True, "sep": "\t", "encoding": "UTF-16LE", "multiLine": True, **options}
    frames = [spark.read.options(**opts).option("inferSchema", infer_types).csv(g) for g in groups]
    return union_all_by_name(frames)


def read_csv_table(spark: SparkSession, path: str, all_strings: bool = False, sep: str = ",") -> DataFrame:
    """A CSV table with a header; all columns text (keeps leading zeros) or with inferred types."""
    r = spark.read.option("header", True).option("sep", sep).option("multiLine", True)
    if not all_strings:
        r = r.option("inferSchema", True)
    return r.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """A CSV table without a header, with the given column names and types."""
    return spark.read.schema(schema).option("header", False).option("sep", sep).csv(path)


# Census extract columns: header text in the delivered file, and the name used here.
CENSUS_COLUMNS = {"cidade": "Município [-]", "populacao": "População residente - pessoas [2022]",
                  "densidade": "Densidade demográfica - hab/km² [2022]",
                  "idh": "IDHM <span>Índice de desenvolvimento humano municipal</span> [2010]",
                  "pib": "PIB per capita - R$ [2020]"}


def read_census_csv(spark: SparkSession, path: str, columns: dict[str, str] = CENSUS_COLUMNS) -> DataFrame:
    """Municipal census CSV: five columns picked by header text, decimal commas parsed, city keyed.

    Read as text and parsed per column, so a malformed number becomes null
    instead of failing the whole read.
    """
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    pick = {k: F.col(f"`{v}`") for k, v in columns.items()}
    return raw.select(place_key(pick["cidade"]).alias("cidade"), digits_long(pick["populacao"]).alias("populacao"),
                      decimal_comma(pick["densidade"]).alias("densidade"), decimal_comma(pick["idh"]).alias("idh"),
                      decimal_comma(pick["pib"]).alias("pib"))
