"""Landing jobs of the export table: period landing and per-family consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.functions.dates import day_first_date
from vigia.runtime import fresh_dir, read_table, write_table
from vigia.sources.delivered import postal_records, raw_incidents, victim_rows
from vigia.sources.landing import consolidate_families, export_period, land_periods
from vigia.streaming.ingest import ingest_daily_counts, ingest_periods, replay_arrivals


def load_raw_exports(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly export files as delivered, written as the typed raw incident table that cleaning reads."""
    return write_table(raw_incidents(read_table(spark, tables, "export_files")), fresh_dir(spark, "raw_incidents"))


def load_postal_files(spark: SparkSession, tables: str) -> DataFrame:
    """The headerless postal-code files, written as one postal directory."""
    return write_table(postal_records(read_table(spark, tables, "postal_files")), fresh_dir(spark, "postal_records"))


def load_victim_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """The yearly sheets of the homicide and femicide workbooks, written as one victim table."""
    return write_table(victim_rows(read_table(spark, tables, "victim_workbooks")), fresh_dir(spark, "victim_rows"))


def land_export_period(spark: SparkSession, tables: str) -> DataFrame:
    """Land every raw row into its export-period partition; returns rows per period."""
    return land_periods(read_table(spark, tables, "incident_reports"), fresh_dir(spark, "landed"))


def consolidate_exports(spark: SparkSession, tables: str) -> DataFrame:
    """All export rows with dataset and family, written as one consolidated dataset per family."""
    return consolidate_families(read_table(spark, tables, "incident_reports"),
                                fresh_dir(spark, "consolidated"))


def ingest_exports_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per export period, landed file by file as the exports arrived.

    The load is stopped after its first batch and then resumed from its
    checkpoint, as an interrupted nightly run is.
    """
    reports, base = read_table(spark, tables, "incident_reports"), fresh_dir(spark, "stream_landed")
    replay_arrivals(reports, f"{base}/landing")
    for stop_after in (1, None):
        ingest_periods(spark, f"{base}/landing", reports.schema, f"{base}/table", f"{base}/received", f"{base}/checkpoint",
                       files_per_batch=250, stop_after=stop_after)
    return spark.read.parquet(f"{base}/table").groupBy("dataset", "year", "month").agg(F.count(F.lit(1)).alias("rows"))


def daily_counts_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Incidents per dataset and day, kept current as the exports arrived; interrupted and resumed like the landing."""
    reports, base = read_table(spark, tables, "incident_reports"), fresh_dir(spark, "stream_daily")
    replay_arrivals(reports, f"{base}/landing")
    for stop_after in (1, None):
        ingest_daily_counts(spark, f"{base}/landing", reports.schema, f"{base}/table", f"{base}/checkpoint",
                            files_per_batch=250, stop_after=stop_after)
    return spark.read.parquet(f"{base}/table").select("dataset", "occurred_on", "rows")


def reporting_delay(spark: SparkSession, tables: str) -> DataFrame:
    """How many months after the incident each export carried it, per dataset.

    The delay is the export period (from the file path) minus the occurrence
    month, so late reports show as long tails; rows without a valid occurrence
    date are left out. Shares are percent of the dataset's dated rows, computed
    over the aggregated delays.
    """
    r = read_table(spark, tables, "incident_reports")
    d = day_first_date("DATAOCORRENCIA")
    p = export_period()
    rows = r.select(p[0], ((p[1] * 12 + p[2]) - (F.year(d) * 12 + F.month(d))).cast("int").alias("delay_months"))
    counts = rows.where(F.col("delay_months").isNotNull()).groupBy("dataset", "delay_months").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("dataset"))
    return counts.select("dataset", "delay_months", "rows", (F.col("rows") * 100.0 / total).alias("share"))


REPORTING_DELAY_SQL = """
WITH r AS (
  SELECT regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 1) AS dataset,
         CAST(regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 2) AS INTEGER) * 12
         + CAST(regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 3) AS INTEGER)
         - (year(try_strptime(DATAOCORRENCIA, '%d/%m/%Y')) * 12 + month(try_strptime(DATAOCORRENCIA, '%d/%m/%Y')))
         AS delay_months
  FROM incident_reports),
c AS (SELECT dataset, CAST(delay_months AS INTEGER) AS delay_months, count(*) AS rows FROM r
      WHERE delay_months IS NOT NULL GROUP BY 1, 2)
SELECT dataset, delay_months, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY dataset) AS share FROM c
"""


# Independent SQL statement of the consolidation, for checks against DuckDB.
CONSOLIDATE_EXPORTS_SQL = """
SELECT * FROM (
  SELECT *, split_part(SOURCE_FILE, '/', 1) AS dataset,
         CASE WHEN starts_with(split_part(SOURCE_FILE, '/', 1), 'furto_') THEN 'furto'
              WHEN starts_with(split_part(SOURCE_FILE, '/', 1), 'roubo_') THEN 'roubo' END AS family
  FROM incident_reports) WHERE family IS NOT NULL
"""


DAILY_COUNTS_INCREMENTAL_SQL = """
SELECT split_part(SOURCE_FILE, '/', 1) AS dataset, CAST(try_strptime(DATAOCORRENCIA, '%d/%m/%Y') AS DATE) AS occurred_on,
       count(*) AS rows
FROM incident_reports WHERE try_strptime(DATAOCORRENCIA, '%d/%m/%Y') IS NOT NULL GROUP BY 1, 2
"""

INGEST_EXPORTS_INCREMENTAL_SQL = """
SELECT regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 1) AS dataset,
       CAST(regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 2) AS INTEGER) AS year,
       CAST(regexp_extract(SOURCE_FILE, '^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/', 3) AS INTEGER) AS month,
       count(*) AS rows
FROM incident_reports GROUP BY 1, 2, 3
"""
