"""Tests for stationarity and unit roots of daily series, from sums of lagged products.

Spark sums the products of each series with itself at every lag needed. What is
left per series is a formula, or for the unit-root test a system of at most a
few dozen equations.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.timeseries import differences, lagged_sum, series_arrays
from vigia.runtime import ship_package

# KPSS critical values for level stationarity (Kwiatkowski et al. 1992, table 1), by p-value.
KPSS_LEVEL_CRIT = [(0.10, 0.347), (0.05, 0.463), (0.025, 0.574), (0.01, 0.739)]

# MacKinnon (1994, 2010) response-surface coefficients for the test with a constant and one series:
# p-value polynomials below and above tau_star, the clipping range, and critical-value surfaces.
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74
ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
ADF_CRIT = {"crit_1": [-3.43035, -6.5393, -16.786, -79.433], "crit_5": [-2.86154, -2.8903, -4.234, -40.040],
            "crit_10": [-2.56677, -1.5384, -2.809, 0.0]}


def _status(shortest: int) -> Column:
    constant = F.array_min("values") == F.array_max("values")
    return F.when(F.col("n") < shortest, "too_short").when(constant, "constant").otherwise("ok")


def _kpss_pvalue(statistic: Column) -> Column:
    """Linear between the tabulated critical values, bounded by the outer ones."""
    out = F.when(statistic <= KPSS_LEVEL_CRIT[0][1], KPSS_LEVEL_CRIT[0][0])
    for (p0, c0), (p1, c1) in zip(KPSS_LEVEL_CRIT, KPSS_LEVEL_CRIT[1:]):
        out = out.when(statistic <= c1, p0 + (statistic - c0) * ((p1 - p0) / (c1 - c0)))
    return out.when(statistic.isNotNull(), KPSS_LEVEL_CRIT[-1][0])


def kpss(series: DataFrame, key: str, day: str) -> DataFrame:
    """KPSS level-stationarity statistic with automatic bandwidth (Hobijn et al.) and its p-value in 0.01-0.10.

    Series of fewer than 3 days and constant ones have a status but no statistic.
    """
    s = series_arrays(series, key, day).withColumn("status", _status(3))
    n = F.col("n")
    s = s.withColumn("_dev", F.when(F.col("status") == "ok", F.transform("values", lambda x: x - F.col("mean"))))

    def weighted(top: Column, weight) -> Column:
        """Sum of the lagged products up to lag ``top``, each times ``weight(lag)``."""
        return F.aggregate(F.sequence(F.lit(0), top), F.lit(0.0),
                           lambda a, k: a + weight(k) * lagged_sum(F.col("_dev"), F.col("_dev"), k))

    short = F.floor(F.pow(n, F.lit(2.0 / 9.0))).cast("int")
    s = s.withColumn("_s0", weighted(short, lambda k: F.when(k == 0, 1.0).otherwise(2.0)))
    s = s.withColumn("_s1", weighted(short, lambda k: 2.0 * k))
    ratio = F.try_divide(F.col("_s1"), F.col("_s0"))
    width = 1.1447 * F.pow(ratio * ratio, F.lit(1.0 / 3.0)) * F.pow(n, F.lit(1.0 / 3.0))
    width = F.least(F.floor(F.coalesce(width, F.lit(0.0))), n - 1)
    s = s.withColumn("lags", F.when(F.col("status") == "ok", width).cast("int"))
    s = s.withColumn("_long", weighted(F.col("lags"), lambda k: F.when(k == 0, 1.0).otherwise(
        2.0 * (1.0 - k / (F.col("lags") + 1.0)))))
    partial = F.aggregate("_dev", F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares")), lambda a, x: F.struct(
        (a["sum"] + x).alias("sum"), (a.squares + (a["sum"] + x) * (a["sum"] + x)).alias("squares")), lambda a: a.squares)
    s = s.withColumn("statistic", F.try_divide(partial, n * F.col("_long")))
    return s.select(key, "n", "lags", "statistic", _kpss_pvalue(F.col("statistic")).alias("pvalue"), "status")


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of a Dickey-Fuller statistic with a constant."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    x = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def _products(lag: int, n: int, head, tail, dd, ld, level: float, squares: float) -> np.ndarray:
    """Product sums of (level, 1, change 1..``lag`` days ago, change) over all days that have them all.

    The sums at each lag cover a whole series; the few products at its ends that
    a day without all its lags contributes are taken off. Counts are whole
    numbers, so nothing is lost to rounding.
    """
    head, tail = np.asarray(head), np.asarray(tail)
    first, last = np.diff(head), np.diff(tail)
    back = [*range(1, lag + 1), 0]
    m = np.empty((lag + 3, lag + 3))
    m[0, 0] = squares - head[:lag] @ head[:lag]
    m[0, 1] = level - head[:lag].sum()
    m[1, 1] = n - 1 - lag
    for a, i in enumerate(back, 2):
        m[0, a] = ld[i] - head[i:lag] @ first[:lag - i]
        m[1, a] = tail[len(tail) - 1 - i] - head[lag - i]
        for b, j in enumerate(back, 2):
            near, gap = min(i, j), abs(i - j)
            end = len(last)
            m[a, b] = (dd[gap] - first[gap:lag - near] @ first[:lag - near - gap]
                       - last[end - near:] @ last[end - near - gap:end - gap])
    m[1:, 0], m[2:, 1] = m[0, 1:], m[1, 2:]
    return m


def _solve(m: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Coefficients of the first ``k`` terms for the last one, and the squares left over."""
    coef = np.linalg.lstsq(m[:k, :k], m[:k, -1], rcond=None)[0]
    return coef, max(float(m[-1, -1] - m[:k, -1] @ coef), 1e-300)


def unit_root(r) -> tuple:
    """(lags, statistic, p-value, critical values) of one series from its lagged sums; lag order by AIC."""
    top, sums = int(r.top), (r.n, r.head, r.tail, r.dd, r.ld, r.level, r.squares)
    m = _products(top, *sums)
    days = m[1, 1]
    aic = [days * math.log(_solve(m, p + 2)[1] / days) + 2 * p for p in range(top + 1)]
    best = int(np.argmin(aic))
    m = _products(best, *sums)
    days, k = m[1, 1], best + 2
    coef, left = _solve(m, k)
    variance = left / (days - k) * np.linalg.pinv(m[:k, :k])[0, 0]
    stat = float(coef[0] / math.sqrt(variance)) if variance > 0 else None
    crit = [sum(c / days ** i for i, c in enumerate(cs)) for cs in ADF_CRIT.values()]
    return (best, stat, None if stat is None else adf_pvalue(stat), *crit)


def adf(series: DataFrame, key: str, day: str) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant; lag order by AIC up to 12·(n/100)^¼.

    Series of fewer than 10 days and constant ones have a status but no statistic.
    """
    ship_package(series.sparkSession)
    s = series_arrays(series, key, day).withColumn("status", _status(10))
    n, ok = F.col("n"), F.col("status") == "ok"
    top = F.least(F.ceil(12.0 * F.pow(n / 100.0, F.lit(0.25))), F.floor(n / 2) - 3)
    s = s.withColumn("top", F.when(ok, top).cast("int"))
    s = s.withColumn("_d", F.when(ok, differences(F.col("values")))).withColumn(
        "_level", F.when(ok, F.slice("values", F.lit(1), (n - 1).cast("int"))))
    lags = F.sequence(F.lit(0), F.col("top"))
    s = s.select(key, "n", "status", "top", F.slice("values", F.lit(1), F.col("top") + 1).alias("head"),
                 F.slice("values", (n - 2 * F.col("top") - 1).cast("int"), 2 * F.col("top") + 2).alias("tail"),
                 F.transform(lags, lambda k: lagged_sum(F.col("_d"), F.col("_d"), k)).alias("dd"),
                 F.transform(lags, lambda k: lagged_sum(F.col("_level"), F.col("_d"), k)).alias("ld"),
                 F.aggregate("_level", F.lit(0.0), lambda a, x: a + x).alias("level"),
                 lagged_sum(F.col("_level"), F.col("_level"), F.lit(0)).alias("squares"))
    fields = ["lags", "statistic", "pvalue", *ADF_CRIT]

    @F.pandas_udf("lags int, " + ", ".join(f"{f} double" for f in fields[1:]))
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        found = [unit_root(r) if r.status == "ok" else (None,) * len(fields) for r in rows.itertuples()]
        return pd.DataFrame(found, columns=fields).astype({"lags": "Int32"})

    s = s.withColumn("_t", solve(F.struct("n", "status", "top", "head", "tail", "dd", "ld", "level", "squares")))
    return s.select(key, "n", *[f"_t.{f}" for f in fields], "status")
