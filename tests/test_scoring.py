"""Frequency points, risk target and the place dictionary against independent SQL and worked cases."""

from __future__ import annotations


from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from vigia.operators import scoring as S
from vigia.plans import scoring as P


def test_read_indicators(spark, sf001):
    assert_matches_sql(P.read_indicators(spark, sf001), P.READ_INDICATORS_SQL, sf001)


def test_points_neighborhood(spark, sf001):
    assert_matches_sql(P.frequency_points_neighborhood(spark, sf001), P.FREQUENCY_POINTS_NEIGHBORHOOD_SQL, sf001)


def test_points_street(spark, sf001):
    assert_matches_sql(P.frequency_points_street(spark, sf001), P.FREQUENCY_POINTS_STREET_SQL, sf001)


def test_least_safe(spark, sf001):
    df = P.least_safe_neighborhood_shifts(spark, sf001)
    assert_matches_sql(df, P.LEAST_SAFE_NEIGHBORHOOD_SHIFTS_SQL, sf001, ordered=True)
    assert all(0 <= r.mean_safety <= 1000 for r in df.collect())


def test_location_dimension(spark, sf001):
    assert_matches_sql(P.build_location_dimension(spark, sf001), P.BUILD_LOCATION_DIMENSION_SQL, sf001)


def test_risk_target_on_odd_rows(spark, odd):
    assert_matches_sql(P.risk_target(spark, odd), P.RISK_TARGET_SQL, odd)


def test_worked_points_example(spark):
    rows = [("a", "x", "r1", "05/01/2021", "07:00"), ("a", "x", "r2", "06/01/2021", "09:00"),
            ("b", "x", "r1", "05/07/2021", "20:00"), ("a", None, "r1", "05/01/2022", "07:30")]
    reports = spark.createDataFrame(rows, "CIDADE string, BAIRRO string, LOGRADOURO string, "
                                          "DATAOCORRENCIA string, HORAOCORRENCIA string")
    ind = spark.createDataFrame([(1, "a", 100.0, 0.8), (2, "b", 50.0, 0.5)],
                                "codigo long, cidade string, densidade double, idh double")
    hood = S.frequency_points(reports, ind).orderBy("ano", "mes", "dia").collect()
    assert [r.pontos for r in hood] == [19, 16, 11]
    street = S.frequency_points(reports, ind, street=True).orderBy("ano", "mes", "dia").collect()
    assert [r.pontos for r in street] == [22, 17, 14]
    target = S.risk_target(S.frequency_points(reports, ind)).orderBy("ano", "mes", "dia").collect()
    assert [round(r.target, 4) for r in target] == [1.0, 0.9443, 0.7737]


def test_dense_codes_are_dense(spark):
    df = spark.createDataFrame([(f"v{i % 37:03d}",) for i in range(500)], "v string").repartition(7)
    from vigia.operators.relational import dense_codes
    got = sorted((r.v, r.code) for r in dense_codes(df, "v", "code").collect())
    assert got == [(f"v{i:03d}", i) for i in range(37)]


def test_group_row_number_matches_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from vigia.operators.relational import group_row_number
    # One group holds most rows, and null keys form a group of their own.
    rows = [("hot" if i % 10 else None if i % 20 == 0 else f"g{i % 7}", i % 13, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(9)
    def key(r):
        return (r[0] or "", r[1], r[2], r[3])

    got = sorted((tuple(r) for r in group_row_number(df, ["g"], [F.col("a"), F.col("b")], "rn").collect()), key=key)
    w = Window.partitionBy("g").orderBy("a", "b")
    exp = sorted((tuple(r) for r in df.withColumn("rn", F.row_number().over(w)).collect()), key=key)
    assert got == exp
