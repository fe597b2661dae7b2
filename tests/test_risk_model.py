"""The embedding regressor learns a planted signal, round-trips through storage, and scoring jobs run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vigia.operators import neural as NN
from vigia.operators.scoring import risk_target
from vigia.plans import risk_model as RM
from vigia.plans.scoring import frequency_points_neighborhood
from vigia.runtime import ship_package


def test_learns_planted_signal(spark):
    ship_package(spark)
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 20, size=4000)
    x = rng.normal(size=(4000, 7))
    y = 0.15 + 0.7 * (codes % 2) + 0.05 * np.tanh(x[:, 0])
    split = np.where(rng.random(4000) < 0.2, "val", "train")
    rows = spark.createDataFrame([(int(c), [float(v) for v in xs], float(t), s)
                                  for c, xs, t, s in zip(codes, x, y, split)],
                                 "code int, x array<double>, y double, split string").repartition(4).persist()
    train = rows.where(F.col("split") == "train").withColumns({"shard": F.col("code") % 2, "place": F.xxhash64("x")})
    fits = []
    for parts in (1, 5):
        params = NN.init_params(20, 42)
        for epoch in range(15):
            params = NN.train_epoch(train.repartition(parts), params, 0.05, epoch)
        fits.append(params)
    assert np.allclose(*map(NN.flatten, fits), atol=1e-6)
    err = {r.split: r.mae for r in NN.evaluate(rows, fits[0]).collect()}
    baseline = float(np.mean(np.abs(y[split == "val"] - y[split == "train"].mean())))
    assert err["val"] < 0.5 * baseline


def test_flatten_round_trip():
    p = NN.init_params(7, 1)
    q = NN.unflatten(NN.flatten(p), 7)
    assert all(np.array_equal(p[k], q[k]) for k in p)


def test_training_and_scoring(spark, small):
    hist = RM.train_embedding_regressor(spark, small).collect()
    assert [h.epoch for h in hist] == list(range(1, 11))
    assert all(0 <= h.val_mae <= 1 and h.val_mse >= 0 for h in hist)
    scored = RM.score_requests(spark, small).collect()
    assert {r.status for r in scored} <= {"ok", "invalid", "not_found", "not_in_model"}
    for r in scored:
        if r.status == "ok":
            arrays = r.axes or r.records
            assert arrays is not None
            if r.axes:
                assert len({len(r.axes.days), len(r.axes.scores), len(r.axes.shifts)}) == 1
                assert all(0 <= s <= 1000 for s in r.axes.scores)
    cal = RM.risk_calendar(spark, small, days=3)
    assert cal.groupBy("neighborhood_code").count().where("count != 9").count() == 0


def test_the_model_beats_the_median(spark, sf001):
    scored = frequency_points_neighborhood(spark, sf001)
    history = RM.train_embedding_regressor(spark, sf001).collect()
    target = risk_target(scored)
    middle = target.select(F.median("target")).first()[0]
    assert history[-1].val_mae < 0.95 * target.select(F.avg(F.abs(F.col("target") - middle))).first()[0]


def test_no_later_row_reaches_the_training(spark, small):
    scored = frequency_points_neighborhood(spark, small).persist()
    got = RM.foreseen_incidents(scored, 2022).orderBy("tenth").collect()
    past = scored.where("ano < 2022")
    known = scored.where("ano = 2022").join(past.select("bairro").distinct(), "bairro", "left_semi").count()
    assert sum(r.model_incidents for r in got) == sum(r.history_incidents for r in got) == known
    assert sum(r.pairs for r in got) == 3 * past.select("bairro").distinct().count()
    # Made up for this test: the later year's rows carry other points and dates, and ten times as many of them.
    changed = past.unionByName(scored.where("ano = 2022").withColumns(
        {"pontos": F.lit(10**9), "dia": F.lit(1), "densidade": F.lit(1e9)}).withColumn("_i", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("_i"))
    again = RM.foreseen_incidents(changed, 2022).orderBy("tenth").collect()
    assert [(r.tenth, r.pairs, 10 * r.model_incidents, 10 * r.history_incidents) for r in got] == [tuple(r) for r in again]
