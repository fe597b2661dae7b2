"""Period landing and family consolidation keep every row and are idempotent."""

from __future__ import annotations

import os

from tests.conftest import duck
from vigia.plans import ingest as G
from vigia.sources import landing


def test_land_twice(spark, small):
    first = sorted(tuple(r) for r in G.land_export_period(spark, small).collect())
    again = sorted(tuple(r) for r in G.land_export_period(spark, small).collect())
    total = duck("SELECT count(*) FROM incident_reports", small)[1][0][0]
    assert first == again and sum(r[3] for r in first) == total


def test_consolidate(spark, small):
    out = G.consolidate_exports(spark, small)
    assert len(out.columns) == 58
    fams = {r.family: r["count"] for r in out.groupBy("family").count().collect()}
    _, exp = duck("SELECT split_part(split_part(SOURCE_FILE, '/', 1), '_', 1), count(*) FROM incident_reports GROUP BY 1",
                  small)
    assert fams == {k: v for k, v in exp if k in ("furto", "roubo")}


def test_one_csv_file_from_many_tasks(spark, tmp_path, monkeypatch):
    copied = []
    copy_into = landing._copy_into
    monkeypatch.setattr(landing, "_copy_into", lambda target: copied.append(target) or copy_into(target))
    rows = spark.range(1000, numPartitions=7).selectExpr("id", "concat('a, \"b\" ', id) AS text")
    path = str(tmp_path / "out")
    for df in (rows, rows.limit(0), rows):
        landing.export_csv(df, path, single_file=True)
        files = [f for f in os.listdir(path) if f.endswith(".csv")]
        assert len(files) == 1 and copied[-1:] == [os.path.join(path, files[0])]
        with open(os.path.join(path, files[0])) as f:
            assert f.readline() == "id,text\n" and sum(1 for _ in f) == df.count()
        got = spark.read.option("header", True).schema(df.schema).csv(path)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))
