"""Daily series, windows, decomposition, autocorrelation and per-city fits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import assert_matches_sql, duck
from vigia.operators import autoregression as AR
from vigia.operators import stationarity as ST
from vigia.operators import timeseries as TS
from vigia.plans import forecasting as FC

SQL_CASES = [
    (FC.daily_incident_counts, FC.DAILY_INCIDENT_COUNTS_SQL),
    (FC.rolling_stats, FC.ROLLING_STATS_SQL),
    (FC.seasonal_decompose, FC.SEASONAL_DECOMPOSE_SQL),
    (FC.calendar_sums, FC.CALENDAR_SUMS_SQL),
    (FC.autocorrelation, FC.AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_gap_filling(spark):
    ev = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 1, 1)), ("a", dt.date(2024, 1, 3))],
                               "k string, day date")
    assert [r.y for r in TS.daily_counts(ev, "k", "day").orderBy("day").collect()] == [2, 0, 1]


def test_backtest_matches_numpy(spark, sf001):
    got = {(r.cidade, r.fold): r for r in FC.backtest_arima(spark, sf001).collect()}
    _, series = duck(f"SELECT cidade, list(y ORDER BY day) FROM ({FC.DAILY_INCIDENT_COUNTS_SQL}) GROUP BY 1", sf001)
    checked = 0
    for city, ys in series:
        y = np.array(ys, dtype=float)
        n = len(y)
        if n < 60:
            assert not any(c == city for c, _ in got)
            continue
        m = n // 6
        for f in range(1, 6):
            s = n - (6 - f) * m
            d = np.diff(y[:s])
            X = np.column_stack([d[1:-1], d[:-2]])
            phi = np.linalg.pinv(X) @ d[2:]
            hist, last, preds = list(d), y[s - 1], []
            for _ in range(m):
                nxt = phi[0] * hist[-1] + phi[1] * hist[-2]
                hist.append(nxt)
                last += nxt
                preds.append(last)
            r = got[(city, f)]
            assert r.train_rows == s and r.test_rows == m
            assert abs(r.mse - np.mean((np.array(preds) - y[s:s + m]) ** 2)) < 1e-6 * max(1, r.mse)
            checked += 1
    assert checked > 0


def test_stationarity_tests_run(spark, small):
    k = FC.kpss_test(spark, small).collect()
    assert k and all(r.pvalue is None or 0.01 <= r.pvalue <= 0.10 for r in k)
    a = FC.adf_test(spark, small).collect()
    assert a and all(r.pvalue is None or 0 <= r.pvalue <= 1 for r in a)


def series_of(spark, **series):
    start = dt.date(2020, 1, 1)
    rows = [(k, start + dt.timedelta(days=i), float(y)) for k, ys in series.items() for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "k string, day date, y double")


def plain_unit_root(y: np.ndarray) -> tuple[int, float]:
    """Lag order by AIC and test statistic from full regressions on the values themselves."""
    def fit(lag, start):
        d = np.diff(y)
        n = len(d) - start
        x = np.column_stack([y[start:start + n], np.ones(n)] + [d[start - j:start - j + n] for j in range(1, lag + 1)])
        coef = np.linalg.lstsq(x, d[start:], rcond=None)[0]
        left = float(np.sum((d[start:] - x @ coef) ** 2))
        return x, coef, left, n * np.log(left / n) + 2 * lag

    top = min(int(np.ceil(12 * (len(y) / 100) ** 0.25)), len(y) // 2 - 3)
    best = min(range(top + 1), key=lambda p: fit(p, top)[3])
    x, coef, left, _ = fit(best, best)
    return best, coef[0] / np.sqrt(left / (len(x) - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])


def test_stationarity_tests_match_plain_regressions(spark):
    rng = np.random.default_rng(0)
    series = {"noise": rng.poisson(5, 400), "walk": np.cumsum(rng.integers(-3, 4, 400)), "short": rng.poisson(3, 12),
              "cycle": np.tile([3, 5, 2, 6], 50), "constant": np.ones(50), "two": [1, 2]}
    s = series_of(spark, **series)
    adf = {r.k: r for r in ST.adf(s, "k", "day").collect()}
    kpss = {r.k: r for r in ST.kpss(s, "k", "day").collect()}
    for k in ("noise", "walk", "short"):
        lags, stat = plain_unit_root(series[k].astype(float))
        assert adf[k].lags == lags and abs(adf[k].statistic - stat) < 1e-8 * max(1, abs(stat))
        e = series[k] - series[k].mean()
        n, top = len(e), kpss[k].lags
        long_run = (e @ e + 2 * sum((1 - j / (top + 1)) * (e[j:] @ e[:n - j]) for j in range(1, top + 1))) / n
        assert abs(kpss[k].statistic - np.sum(np.cumsum(e) ** 2) / n ** 2 / long_run) < 1e-9
        between = np.interp(kpss[k].statistic, [c for _, c in ST.KPSS_LEVEL_CRIT], [p for p, _ in ST.KPSS_LEVEL_CRIT])
        assert abs(kpss[k].pvalue - between) < 1e-12
    assert adf["noise"].pvalue < 0.01 and adf["walk"].pvalue > 0.05
    assert kpss["cycle"].pvalue == 0.10 and kpss["walk"].pvalue < 0.05
    assert [(adf[k].status, kpss[k].status) for k in ("constant", "two")] == [("constant", "constant"),
                                                                            ("too_short", "too_short")]
    assert adf["constant"].statistic is None and kpss["two"].statistic is None


def test_forecast_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(1)
    e = rng.normal(size=1500)
    w = np.zeros(1500)
    for t in range(2, 1500):
        w[t] = 0.5 * w[t - 1] - 0.3 * w[t - 2] + e[t] + 0.4 * e[t - 1]
    y = np.cumsum(np.cumsum(w))
    rows = AR.arima_forecast(series_of(spark, a=y, flat=np.ones(20), few=[1, 2, 3]), "k", "day").collect()
    a = sorted((r for r in rows if r.k == "a"), key=lambda r: r.day)
    assert len(a) == 1530 and [r.kind for r in a[-31:]] == ["fitted"] + ["forecast"] * 30
    assert abs(a[0].ar1 - 0.5) < 0.1 and abs(a[0].ar2 + 0.3) < 0.1 and abs(a[0].ma1 - 0.4) < 0.1
    assert a[0].value is None and a[1].value is None
    errors = np.array([r.y - r.value for r in a[2:1500]])
    assert abs(errors.std() - 1) < 0.05
    # The first forecast continues both differences by the model's next value.
    step = a[0].ar1 * (y[-1] - 2 * y[-2] + y[-3]) + a[0].ar2 * (y[-2] - 2 * y[-3] + y[-4]) + a[0].ma1 * errors[-1]
    assert abs(a[1500].value - (2 * y[-1] - y[-2] + step)) < 1e-6 * abs(y[-1])
    assert {r.value for r in rows if r.k == "flat" and r.value is not None} == {1.0}
    assert not any(r.k == "few" for r in rows)


def test_forecasts_run(spark, small):
    f = FC.forecast_arima(spark, small)
    assert f.where("kind = 'forecast'").count() > 0
    s = FC.forecast_seasonal(spark, small).collect()
    assert s and all(r.status in ("ok", "too_short") for r in s)
