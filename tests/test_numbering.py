"""Distributed row numbers and codes on tables that span many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from vigia.operators.relational import dense_codes, group_row_number


def test_numbers_of_a_large_table_equal_a_window(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), F.col("id") % 5)).alias("g"), F.xxhash64("id").alias("a"),
        F.sha2(F.col("id").cast("string"), 256).alias("further")).repartition(23)
    got = group_row_number(rows, ["g"], [F.col("a")], "n")
    exact = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("a")))
    assert got.count() == 400_000
    assert got.exceptAll(exact).count() == 0


def test_codes_of_many_values_are_dense(spark):
    values = spark.range(300_000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("x").alias("w"))
    codes = dense_codes(values, "v", "code")
    exact = values.select("v", (F.row_number().over(Window.orderBy("v")) - 1).alias("code"))
    assert codes.exceptAll(exact).count() == 0 and codes.count() == 300_000
