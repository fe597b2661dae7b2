"""A small neural risk regressor trained data-parallel on Spark.

The model maps a neighborhood code to a 5-wide learned embedding, joins it
with 7 standardized date features, and passes both through 32 ReLU units to
one sigmoid output, trained on mean absolute error with Adam.

In an epoch, each shard of at most ``SHARD_ROWS`` rows trains a copy of the model in
batches of 1000, and an aggregate averages the copies, weighted by the rows that
each saw. Rows are dealt to shards and ordered by a hash of their values, so the
fit is the same for any number of partitions. Only the model (its size bounded by
the code dictionary) ever reaches the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

EMBED = 5
HIDDEN = 32
BATCH_ROWS = 1000
SHARD_ROWS = 64_000
DATE_FEATURES = ["estacao", "ano", "mes_sin", "mes_cos", "dia_sin", "dia_cos", "periodo"]


def init_params(num_codes: int, seed: int = 42, level: float = 0.5) -> dict[str, np.ndarray]:
    """Uniform(±0.05) embeddings, Glorot-uniform dense kernels; the output starts around ``level``."""
    rng = np.random.default_rng(seed)
    fan_in = EMBED + len(DATE_FEATURES)

    def glorot(a, b):
        lim = np.sqrt(6.0 / (a + b))
        return rng.uniform(-lim, lim, size=(a, b))

    return {"E": rng.uniform(-0.05, 0.05, size=(num_codes, EMBED)), "W1": glorot(fan_in, HIDDEN),
            "b1": np.zeros(HIDDEN), "W2": glorot(HIDDEN, 1) * 0.1, "b2": np.full(1, np.log(level / (1 - level)))}


def forward(p: dict[str, np.ndarray], codes: np.ndarray, x: np.ndarray):
    h = np.concatenate([p["E"][codes], x], axis=1)
    z1 = h @ p["W1"] + p["b1"]
    a1 = np.maximum(z1, 0.0)
    out = 1.0 / (1.0 + np.exp(-(a1 @ p["W2"] + p["b2"])))
    return h, z1, a1, out[:, 0]


def predict(p: dict[str, np.ndarray], codes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Predicted risk in (0, 1); codes outside the table use the mean embedding."""
    known = (codes >= 0) & (codes < len(p["E"]))
    q = dict(p)
    q["E"] = np.vstack([p["E"], p["E"].mean(axis=0, keepdims=True)])
    return forward(q, np.where(known, codes, len(p["E"])), x)[3]


def _grads(p, codes, x, y):
    h, z1, a1, out = forward(p, codes, x)
    dout = np.sign(out - y) / len(y)
    dz2 = (dout * out * (1 - out))[:, None]
    g = {"W2": a1.T @ dz2, "b2": dz2.sum(axis=0)}
    dz1 = (dz2 @ p["W2"].T) * (z1 > 0)
    g["W1"], g["b1"] = h.T @ dz1, dz1.sum(axis=0)
    dh = dz1 @ p["W1"].T
    return g, dh[:, :EMBED]


def flatten(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in ("W1", "b1", "W2", "b2", "E")])


def unflatten(vec: np.ndarray, num_codes: int) -> dict[str, np.ndarray]:
    fan_in = EMBED + len(DATE_FEATURES)
    shapes = [("W1", (fan_in, HIDDEN)), ("b1", (HIDDEN,)), ("W2", (HIDDEN, 1)), ("b2", (1,)),
              ("E", (num_codes, EMBED))]
    out, pos = {}, 0
    for k, shape in shapes:
        n = int(np.prod(shape))
        out[k] = vec[pos:pos + n].reshape(shape)
        pos += n
    return out


def dense_size() -> int:
    fan_in = EMBED + len(DATE_FEATURES)
    return fan_in * HIDDEN + HIDDEN + HIDDEN + 1


class Adam:
    """Adam's moments for a flat weight vector, kept through the whole training."""

    def __init__(self, size: int, rate: float):
        self.m, self.v, self.t, self.rate = np.zeros(size), np.zeros(size), 0, rate

    def step(self, weights: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m = 0.9 * self.m + 0.1 * grad
        self.v = 0.999 * self.v + 0.001 * grad ** 2
        return weights - self.rate * (self.m / (1 - 0.9 ** self.t)) / (np.sqrt(self.v / (1 - 0.999 ** self.t)) + 1e-9)


def train_epoch(rows: DataFrame, params: dict[str, np.ndarray], rate: float, seed: int) -> dict[str, np.ndarray]:
    """The model after one pass over ``rows`` (``shard``, ``place``, ``code``, ``x``, ``y``) in batches of ``BATCH_ROWS``.

    ``place`` orders the rows of a shard before ``seed`` shuffles them. An
    embedding is averaged over the shards that have its code.
    """
    num_codes, ndense = len(params["E"]), dense_size()
    shared = rows.sparkSession.sparkContext.broadcast(params)

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("place").sample(frac=1, random_state=seed + int(key[0]))
        codes, x = pdf["code"].to_numpy(dtype=np.int64), np.stack(pdf["x"].to_numpy())
        y, weights = pdf["y"].to_numpy(dtype=float), flatten(shared.value)
        adam = Adam(len(weights), rate)
        for i in range(0, len(y), BATCH_ROWS):
            part = slice(i, i + BATCH_ROWS)
            g, demb = _grads(unflatten(weights, num_codes), codes[part], x[part], y[part])
            g["E"] = np.zeros((num_codes, EMBED))
            np.add.at(g["E"], codes[part], demb)
            weights = adam.step(weights, flatten(g))
        seen = np.concatenate([np.full(ndense, len(y)), np.repeat(np.bincount(codes, minlength=num_codes), EMBED)])
        used = np.flatnonzero(seen)
        return pd.DataFrame({"pid": used, "n": seen[used], "w": weights[used] * seen[used]})

    sums = rows.groupBy("shard").applyInPandas(run, "pid long, n long, w double").groupBy("pid").agg(
        (F.sum("w") / F.sum("n")).alias("w")).toPandas()
    shared.unpersist()
    out = flatten(params)
    out[sums["pid"].to_numpy()] = sums["w"].to_numpy()
    return unflatten(out, num_codes)


def evaluate(rows: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """Sum of absolute, squared and percentage errors per split, computed on executors."""
    shared = rows.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            pred = predict(shared.value, pdf["code"].to_numpy(dtype=np.int64), np.stack(pdf["x"].to_numpy()))
            err = pred - pdf["y"].to_numpy(dtype=float)
            ape = np.abs(err) / np.maximum(np.abs(pdf["y"].to_numpy(dtype=float)), 1e-7)
            yield pd.DataFrame({"split": pdf["split"], "ae": np.abs(err), "se": err ** 2, "ape": ape})

    return rows.mapInPandas(run, "split string, ae double, se double, ape double").groupBy("split").agg(
        F.avg("ae").alias("mae"), F.avg("se").alias("mse"), (100 * F.avg("ape")).alias("mape"))


def predict_frame(df: DataFrame, params: dict[str, np.ndarray], out: str = "risk") -> DataFrame:
    """Append predicted risk for rows carrying ``code`` and the standardized ``x`` array."""
    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(params)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            pdf[out] = predict(shared.value, pdf["code"].fillna(-1).to_numpy(dtype=np.int64), np.stack(pdf["x"].to_numpy()))
            yield pdf

    return df.mapInPandas(run, schema)


def predict_dates(places: DataFrame, params: dict[str, np.ndarray], dates: pd.DataFrame, out: str = "risk") -> DataFrame:
    """Predicted risk of every place (``code``) on every row of ``dates`` (``day``, ``shift`` and the standardized ``x``).

    The first layer is linear, so its parts for a place and for a date are each
    computed once and only added here.
    """
    schema = StructType(list(places.schema.fields) + [
        StructField("day", DateType()), StructField("shift", IntegerType()), StructField(out, DoubleType())])
    of_date = np.stack(dates["x"].to_numpy()) @ params["W1"][EMBED:] + params["b1"]
    labels = dates[["day", "shift"]]
    shared = places.sparkSession.sparkContext.broadcast((params["E"] @ params["W1"][:EMBED], of_date, params["W2"], params["b2"], labels))

    def run(batches):
        of_place, of_date, w2, b2, labels = shared.value
        for pdf in batches:
            for i, code in enumerate(pdf["code"].to_numpy(dtype=np.int64)):
                layer = np.maximum(of_place[code] + of_date, 0.0)
                rows = pdf.iloc[np.full(len(labels), i)].reset_index(drop=True)
                risk = 1.0 / (1.0 + np.exp(-(layer @ w2 + b2)[:, 0]))
                yield pd.concat([rows, labels], axis=1).assign(**{out: risk})

    return places.mapInPandas(run, schema)
