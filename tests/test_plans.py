"""Physical-plan checks: cleaning stays in the JVM, facts are scanned once, nothing funnels into one partition."""

from __future__ import annotations

import re

from vigia.operators import cleaning as C
from vigia.operators import scoring as S
from vigia.plans import forecasting as FC
from vigia.runtime import read_table


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


def test_cleaning_has_no_python_and_no_single_partition(spark, small):
    plan = _plan(spark, C.clean_incidents(read_table(spark, small, "incident_reports")), "clean_plan")
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython", plan)
    assert "SinglePartition" not in plan


def test_series_windows_are_partitioned(spark, small):
    plan = _plan(spark, FC.rolling_stats(spark, small), "rolling_plan")
    assert "SinglePartition" not in plan
    assert re.search(r"rangepartitioning\(cidade", plan)


def test_daily_counts_scan_the_events_once(spark, small):
    from vigia.operators.timeseries import daily_counts
    from vigia.runtime import read_table

    events = read_table(spark, small, "api_requests").selectExpr("endpoint", "cast(received_at as date) as day")
    plan = daily_counts(events, "endpoint", "day")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
