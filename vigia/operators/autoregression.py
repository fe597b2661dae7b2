"""Autoregressive models of daily series, fitted from sums of lagged products.

Two lags need five sums, so a fit is a grouped aggregate and a closed formula.
Recursions run over arrays that hold one block or one whole series, never
longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.operators.timeseries import differences, series_arrays, with_index

STATIONARY = 0.999


def two_lag_fit(s11: Column, s12: Column, s22: Column, b1: Column, b2: Column) -> tuple[Column, Column]:
    """Least-squares coefficients of two lags from their product sums; minimum norm where the sums are singular.

    ``s11``, ``s12`` and ``s22`` are the lags' products with each other, ``b1``
    and ``b2`` those with the value that they explain.
    """
    det, trace = s11 * s22 - s12 * s12, s11 + s22
    regular = det > 1e-12 * s11 * s22
    # A singular symmetric matrix of two rows has itself over its squared trace as pseudo-inverse.
    phi1 = F.when(regular, (b1 * s22 - b2 * s12) / det).when(trace > 0, (s11 * b1 + s12 * b2) / (trace * trace))
    phi2 = F.when(regular, (b2 * s11 - b1 * s12) / det).when(trace > 0, (s12 * b1 + s22 * b2) / (trace * trace))
    return F.coalesce(phi1, F.lit(0.0)), F.coalesce(phi2, F.lit(0.0))


def expanding_backtest(series: DataFrame, key: str, day: str, folds: int = 5, min_len: int = 60) -> DataFrame:
    """Fit ARIMA(2,1,0) on everything before each of the last ``folds`` blocks and forecast the block.

    Blocks are equally long; the days before the first one only train. Each
    block is summed once, and a fold's training sums are the running totals of
    the blocks before it. Series shorter than ``min_len`` give no rows.
    """
    w = Window.partitionBy(key).orderBy(day)
    y = F.col("y").cast("double")
    s = with_index(series, key, day).where(F.col("n") >= min_len)
    s = s.select(key, "i", "n", y.alias("y"), *[F.lag(y, k).over(w).alias(f"y{k}") for k in (1, 2, 3)])
    size = F.floor(F.col("n") / (folds + 1))
    first = F.col("n") - folds * size
    s = s.withColumn("_size", size).withColumn("_first", first)
    s = s.withColumn("fold", F.when(F.col("i") < F.col("_first"), 0).otherwise(
        1 + F.floor((F.col("i") - F.col("_first")) / F.col("_size"))).cast("int"))
    d0, d1, d2 = (F.col("y") - F.col("y1"), F.col("y1") - F.col("y2"), F.col("y2") - F.col("y3"))
    products = {"s11": d1 * d1, "s12": d1 * d2, "s22": d2 * d2, "b1": d0 * d1, "b2": d0 * d2}
    tested = F.when(F.col("fold") > 0, F.struct("i", "y", "y1", "y2", "y3"))
    blocks = s.groupBy(key, "fold", "_first", "_size").agg(
        *[F.sum(F.when(F.col("y3").isNotNull(), p)).alias(name) for name, p in products.items()],
        F.array_sort(F.collect_list(tested)).alias("_test"))
    before = Window.partitionBy(key).orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "fold", "_first", "_size", "_test",
                           *[F.sum(name).over(before).alias(name) for name in products]).where("fold > 0")
    phi1, phi2 = two_lag_fit(*[F.col(name) for name in products])
    blocks = blocks.withColumn("phi1", phi1).withColumn("phi2", phi2)
    start, zero = F.col("_test")[0], F.lit(0.0)

    def step(a: Column, x: Column) -> Column:
        change = F.col("phi1") * a.d1 + F.col("phi2") * a.d2
        error = a.level + change - x.y
        return F.struct(change.alias("d1"), a.d1.alias("d2"), (a.level + change).alias("level"),
                        (a.squares + error * error).alias("squares"), (a.absolute + F.abs(error)).alias("absolute"))

    state = F.struct((start.y1 - start.y2).alias("d1"), (start.y2 - start.y3).alias("d2"), start.y1.alias("level"),
                     zero.alias("squares"), zero.alias("absolute"))
    out = blocks.withColumn("_e", F.aggregate("_test", state, step))
    return out.select(key, "fold", (F.col("_first") + (F.col("fold") - 1) * F.col("_size")).cast("int").alias("train_rows"),
                      F.col("_size").cast("int").alias("test_rows"), "phi1", "phi2",
                      (F.col("_e.squares") / F.col("_size")).alias("mse"),
                      (F.col("_e.absolute") / F.col("_size")).alias("mae"))


def _fit_beside(theta: Column, values: Column) -> Column:
    """(sse, theta, phi1, phi2): two lags fitted after the moving-average part ``theta`` is filtered out."""
    names = ["u1", "u2", "s00", "s11", "s12", "s22", "b1", "b2"]

    def step(a: Column, x: Column) -> Column:
        u = x - theta * a.u1
        new = [u, a.u1, a.s00 + u * u, a.s11 + a.u1 * a.u1, a.s12 + a.u1 * a.u2, a.s22 + a.u2 * a.u2,
               a.b1 + u * a.u1, a.b2 + u * a.u2]
        return F.struct(*[c.alias(n) for c, n in zip(new, names)])

    def finish(a: Column) -> Column:
        phi1, phi2 = two_lag_fit(a.s11, a.s12, a.s22, a.b1, a.b2)
        return F.struct((a.s00 - phi1 * a.b1 - phi2 * a.b2).alias("sse"), theta.alias("theta"),
                        phi1.alias("phi1"), phi2.alias("phi2"))

    return F.aggregate(values, F.struct(*[F.lit(0.0).alias(n) for n in names]), step, finish)


def fit_arma(series: DataFrame, values: str) -> DataFrame:
    """Add ``ar1``, ``ar2`` and ``ma1`` of an ARMA(2,1) fitted by conditional least squares to an array column.

    For a given moving-average coefficient the rest is linear, so only that one
    is searched: 21 values between -0.95 and 0.95, then twice 21 around the best
    at a tenth of the distance. Coefficients of an unstable process are shrunk
    until it is stationary, so that forecasts stay finite.
    """
    def search(around: Column, distance: float) -> Column:
        near = F.transform(F.sequence(F.lit(-10), F.lit(10)), lambda k: F.greatest(F.lit(-0.99), F.least(
            F.lit(0.99), around + k * distance)))
        return F.array_min(F.transform(near, lambda theta: _fit_beside(theta, F.col(values))))

    # Each search is the one element of an array, so that the next one reads its result instead of repeating it.
    found = F.array(search(F.lit(0.0), 0.095))
    found = F.transform(found, lambda fit: search(fit.theta, 0.0095))
    found = F.transform(found, lambda fit: search(fit.theta, 0.00095))
    s = series.withColumn("_fit", found[0])
    p1, p2 = F.col("_fit.phi1"), F.col("_fit.phi2")
    reach = F.greatest(F.abs(p2), p2 + p1, p2 - p1)
    shrink = F.when(reach > STATIONARY, STATIONARY / reach).otherwise(1.0)
    return s.select("*", (p1 * shrink).alias("ar1"), (p2 * shrink).alias("ar2"),
                    F.col("_fit.theta").alias("ma1")).drop("_fit")


def arima_forecast(series: DataFrame, key: str, day: str, steps: int = 30, min_len: int = 10) -> DataFrame:
    """ARIMA(2,2,1) of each whole series: one row per day with its fitted value, then ``steps`` forecasts.

    The first two days have no fitted value. Series shorter than ``min_len``
    give no rows.
    """
    s = series_arrays(series, key, day).where(F.col("n") >= min_len)
    s = fit_arma(s.withColumn("_w", differences(differences(F.col("values")))), "_w")
    none = F.array().cast("array<double>")

    def predict(a: Column) -> Column:
        return F.col("ar1") * a.w1 + F.col("ar2") * a.w2 + F.col("ma1") * a.e1

    def fit(a: Column, x: Column) -> Column:
        return F.struct(x.alias("w1"), a.w1.alias("w2"), (x - predict(a)).alias("e1"),
                        F.concat(a.path, F.array(predict(a))).alias("path"))

    def extend(a: Column, _: Column) -> Column:
        change = a.change + predict(a)
        return F.struct(predict(a).alias("w1"), a.w1.alias("w2"), F.lit(0.0).alias("e1"), change.alias("change"),
                        (a.level + change).alias("level"), F.concat(a.path, F.array(a.level + change)).alias("path"))

    zero = F.lit(0.0)
    s = s.withColumn("_in", F.aggregate("_w", F.struct(zero.alias("w1"), zero.alias("w2"), zero.alias("e1"),
                                                       none.alias("path")), fit))
    last, previous = F.element_at("values", -1), F.element_at("values", -2)
    s = s.withColumn("_out", F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.struct(
        F.col("_in.w1").alias("w1"), F.col("_in.w2").alias("w2"), F.col("_in.e1").alias("e1"),
        (last - previous).alias("change"), last.alias("level"), none.alias("path")), extend))

    def row(at: Column, kind: str, y: Column, value: Column) -> Column:
        return F.struct(F.date_add("first_day", at).alias(day), F.lit(kind).alias("kind"), y.alias("y"),
                        value.alias("value"))

    v = F.col("values")
    fitted = F.transform(v, lambda y, i: row(i, "fitted", y, F.when(
        i >= 2, F.get(F.col("_in.path"), i - 2) + 2 * F.get(v, i - 1) - F.get(v, i - 2))))
    ahead = F.transform("_out.path", lambda x, i: row(F.col("n").cast("int") + i, "forecast",
                                                      F.lit(None).cast("double"), x))
    rows = s.select(key, "ar1", "ar2", "ma1", F.inline(F.concat(fitted, ahead)))
    return rows.select(key, day, "kind", "y", "value", "ar1", "ar2", "ma1")
