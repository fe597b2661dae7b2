"""Streaming loads: files come in order of arrival, and an interrupted load loses and repeats nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from vigia.plans import ingest as G
from vigia.runtime import fresh_dir
from vigia.streaming import ingest as S


@pytest.mark.parametrize("job, sql", [(G.ingest_exports_incremental, G.INGEST_EXPORTS_INCREMENTAL_SQL),
                                      (G.daily_counts_incremental, G.DAILY_COUNTS_INCREMENTAL_SQL)])
def test_interrupted_load_equals_one_batch(spark, small, job, sql):
    assert_matches_sql(job(spark, small), sql, small)


def test_batches_follow_the_landing_time(spark, small):
    reports = spark.read.parquet(f"{small}/incident_reports.parquet")
    base = fresh_dir(spark, "order")
    S.replay_arrivals(reports, f"{base}/landing")
    load = dict(landing=f"{base}/landing", schema=reports.schema, target=f"{base}/t", received=f"{base}/r",
                checkpoint=f"{base}/c", files_per_batch=150)
    S.ingest_periods(spark, stop_after=1, **load)
    first = spark.read.parquet(f"{base}/r")
    assert 0 < first.count() < reports.count()
    S.ingest_periods(spark, **load)
    spans = spark.read.parquet(f"{base}/r").groupBy("_batch").agg(F.min("LOADED_AT").alias("a"), F.max("LOADED_AT").alias("b"))
    spans = spans.orderBy("_batch").collect()
    assert len(spans) > 2 and all(x.b <= y.a for x, y in zip(spans, spans[1:]))


def test_a_batch_that_failed_is_landed_once(spark, small, monkeypatch):
    reports = spark.read.parquet(f"{small}/incident_reports.parquet")
    base = fresh_dir(spark, "failed")
    S.replay_arrivals(reports, f"{base}/landing")
    load = dict(landing=f"{base}/landing", schema=reports.schema, target=f"{base}/t", received=f"{base}/r",
                checkpoint=f"{base}/c", files_per_batch=200)
    whole, calls = S._in_partitions, []

    def fails_once(df, keys):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("made up for this test: the executor is gone after the batch's rows were stored")
        return whole(df, keys)

    monkeypatch.setattr(S, "_in_partitions", fails_once)
    with pytest.raises(Exception, match="made up"):
        S.ingest_periods(spark, **load)
    S.ingest_periods(spark, **load)
    assert spark.read.parquet(f"{base}/t").count() == reports.count()
