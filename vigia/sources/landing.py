"""Landing raw export rows into period-partitioned tables, and consolidated per-family datasets."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.runtime import ship_package

PERIOD_PATTERN = r"^([^/]+)/year=([0-9]{4})/month=([0-9]{1,2})/"
PERIOD = ["dataset", "year", "month"]


def export_period(source_file: Column | str = "SOURCE_FILE") -> list[Column]:
    """Dataset, year and month of the export file, from its ``dataset/year=YYYY/month=MM/`` path."""
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return [F.regexp_extract(s, PERIOD_PATTERN, 1).alias("dataset"),
            F.regexp_extract(s, PERIOD_PATTERN, 2).try_cast("int").alias("year"),
            F.regexp_extract(s, PERIOD_PATTERN, 3).try_cast("int").alias("month")]


def land_periods(rows: DataFrame, target: str) -> DataFrame:
    """Write rows partitioned by export period, replacing exactly the periods present.

    Dynamic partition overwrite leaves every other period untouched, so a rerun
    of the same periods gives the same table. Afterwards each landed period is
    checked against the input's row count. Returns the per-period counts.
    """
    spark = rows.sparkSession
    staged = rows.select("*", *export_period())
    counts = staged.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("rows"))
    # One task per period at most writes each file; very large periods are split again.
    staged.hint("rebalance", *[F.col(c) for c in PERIOD]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(target)
    landed = spark.read.parquet(target).groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("_landed"))
    bad = counts.join(landed, PERIOD, "left").where(~F.col("rows").eqNullSafe(F.col("_landed")))
    if bad.limit(1).count():
        raise RuntimeError(f"landed periods do not hold the input rows: {bad.limit(5).collect()}")
    return counts


# Crime families of the export datasets: the dataset name starts with the family.
FAMILIES = ["furto", "roubo"]


def consolidate_families(rows: DataFrame, target: str) -> DataFrame:
    """Write the rows of each family with their dataset and family as one dataset, ``target/<family>``.

    Returns both datasets together. The filter on the start of the file path
    reaches the scan, so neither write reads the other family's row groups.
    """
    spark, found = rows.sparkSession, []
    for family in FAMILIES:
        mine = rows.where(F.col("SOURCE_FILE").startswith(f"{family}_"))
        mine.select("*", F.substring_index("SOURCE_FILE", "/", 1).alias("dataset"), F.lit(family).alias("family")).write.mode(
            "overwrite").parquet(f"{target}/{family}")
        found.append(spark.read.parquet(f"{target}/{family}"))
    return reduce(DataFrame.unionByName, found)


def _copy_into(target: str):
    """A task function that copies files to their places (``path``, ``start``) in the file ``target``."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with open(path, "rb") as part, open(target, "r+b") as whole:
                    whole.seek(int(start))
                    shutil.copyfileobj(part, whole, 1 << 22)
            yield batch[["start"]]

    return copy


def export_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header.

    ``single_file`` gives one file: tasks write their rows apart, then copy them
    to their places in it side by side. A file system that isn't mounted as a
    folder can't do that; there one task writes the file.
    """

    def write(rows: DataFrame, to: str, header: bool) -> None:
        rows.write.mode("overwrite").option("header", header).option("sep", sep).csv(to)

    folder = path.removeprefix("file://").removeprefix("file:")
    if not single_file or "://" in folder:
        write(df.repartition(1) if single_file else df, path, True)
        return
    spark = df.sparkSession
    write(spark.createDataFrame([], df.schema).coalesce(1), path, True)
    target = next(e.path for e in os.scandir(folder) if e.name.endswith(".csv"))
    parts = f"{folder}/_parts-{uuid.uuid4().hex}"
    write(df, f"file:{parts}", False)
    start, places = os.path.getsize(target), []
    for part in sorted((e for e in os.scandir(parts) if e.name.endswith(".csv")), key=lambda e: e.name):
        places.append((part.path, start))
        start += part.stat().st_size
    # The checksum that was written with the header doesn't hold for the whole file.
    checksum = os.path.join(folder, f".{os.path.basename(target)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    if places:
        ship_package(spark)
        spark.createDataFrame(places, "path string, start long").repartition(len(places)).mapInPandas(
            _copy_into(target), "start long").write.format("noop").mode("overwrite").save()
    shutil.rmtree(parts)
