"""Model jobs: feature encoding, clustering quality against brute force, splits and tree laws."""

from __future__ import annotations

import numpy as np

from vigia.operators import models as MO
from vigia.plans import models as M


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = [(float(x), float(y), int(c)) for c in range(3) for x, y in rng.normal(c * 3, 1, size=(15, 2))]
    pts.append((50.0, 50.0, 3))  # a cluster of one point scores 0
    df = spark.createDataFrame(pts, "x double, y double, c int")
    got = MO.silhouette(df, "x", "y", "c").collect()[0]
    arr = np.array([(x, y) for x, y, _ in pts])
    lab = np.array([c for _, _, c in pts])
    d = ((arr[:, None, :] - arr[None, :, :]) ** 2).sum(-1)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == j].mean() for j in set(lab) if j != lab[i])
        s.append((b - a) / max(a, b))
    assert got.points == len(pts) and abs(got.silhouette - np.mean(s)) < 1e-9


def test_vehicle_features(spark, small):
    rows = M.prepare_vehicle_features(spark, small).collect()
    assert rows and all(r.indices == sorted(r.indices) and len(r.indices) == len(r.values) for r in rows)
    assert all(0 <= i < r.size for r in rows for i in r.indices)


def test_geo_clusters_laws(spark, small):
    c = M.geo_clusters(spark, small).collect()
    n = M.vehicle_theft_points(spark, small).count()
    assert len(c) == 10 and sum(r.rows for r in c) == n


def test_split_is_stable(spark, small):
    a = M.train_test_split(spark, small)
    b = M.train_test_split(spark, small)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_trees(spark, small):
    rows = M.train_score_trees(spark, small).collect()
    assert [r.model for r in rows] == ["basic", "calendar", "street", "all"]
    assert all(r.depth <= 20 and r.r2 <= 1 for r in rows)
    counts = {r.grain: r for r in M.fit_count_tree(spark, small).collect()}
    assert set(counts) == {"city_day", "day"}


def test_evaluation_sections(spark, small):
    got = {r.section: r["count"] for r in M.score_model_evaluation(spark, small).groupBy("section").count().collect()}
    assert got["overall"] == 1 and got["by_shift"] <= 3 and got["by_season"] <= 4 and got["largest_errors"] <= 30
