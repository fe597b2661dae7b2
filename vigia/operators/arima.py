"""Seasonal ARIMA fits run inside ``applyInPandas``: one daily series per call.

These helpers receive one key's daily counts (a few thousand values at most),
never incident rows, and return small pandas frames.
"""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd


def _inverse_ma(w: np.ndarray, theta: float, lag: int = 1) -> np.ndarray:
    """Filter by 1/(1 + θ·B^lag): u_t = w_t − θ·u_{t−lag}, started at zero.

    Computed as a convolution with the impulse response (−θ)^k at multiples of
    ``lag``, truncated where its terms fall below 1e-12, which equals the
    recursion to that precision and runs in NumPy rather than a Python loop.
    """
    w = np.asarray(w, dtype=float)
    if theta == 0.0 or len(w) == 0:
        return w.copy()
    if lag > 1:
        # The lag-L recursion runs separately on the L interleaved subsequences t ≡ r (mod L): lay the
        # series out as (blocks × L) and apply the lower-triangular Toeplitz matrix of (−θ)^k to all at once.
        n = len(w)
        blocks = -(-n // lag)
        grid = np.zeros(blocks * lag)
        grid[:n] = w
        k = np.subtract.outer(np.arange(blocks), np.arange(blocks))
        toeplitz = np.where(k >= 0, (-theta) ** np.maximum(k, 0), 0.0)
        return (toeplitz @ grid.reshape(blocks, lag)).ravel()[:n]
    taps = min(len(w), int(np.ceil(np.log(1e-12) / np.log(min(abs(theta), 0.999999)))) + 1)
    h = (-theta) ** np.arange(taps)
    return np.convolve(w, h)[:len(w)]


def _ar_ls(u: np.ndarray, lags: list[int]) -> tuple[np.ndarray, float]:
    p = max(lags)
    if len(u) <= p + 1:
        return np.zeros(len(lags)), float("inf")
    X = np.column_stack([u[p - k:len(u) - k] for k in lags])
    coef, *_ = np.linalg.lstsq(X, u[p:], rcond=None)
    resid = u[p:] - X @ coef
    return coef, float(resid @ resid)


def stationary_ar2(coef: np.ndarray, margin: float = 0.999) -> np.ndarray:
    """AR(2) coefficients shrunk toward zero until both roots lie outside the unit circle.

    Least squares does not constrain the fit, and explosive coefficients make
    recursive forecasts overflow; the largest factor in (0, 1] that keeps the
    process stationary (with a small margin) is found by bisection.
    """
    def ok(c):
        p1, p2 = c
        return abs(p2) < margin and p2 + p1 < margin and p2 - p1 < margin

    coef = np.asarray(coef, dtype=float)
    if ok(coef):
        return coef
    lo, hi = 0.0, 1.0
    for _ in range(50):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if ok(coef * mid) else (lo, mid)
    return coef * lo


def arma_css(w: np.ndarray, ar_lags: list[int], ma_lag: int) -> tuple[np.ndarray, float, float]:
    """Conditional least squares ARMA with AR lags ``ar_lags`` and one MA term at ``ma_lag``.

    For a fixed MA coefficient the model is linear in the AR coefficients after
    inverse filtering, so the fit is a one-dimensional search over θ (grid, then
    golden-section refinement) with an exact least-squares solve inside.
    """
    def sse(theta: float) -> float:
        return _ar_ls(_inverse_ma(w, theta, ma_lag), ar_lags)[1]

    grid = np.linspace(-0.95, 0.95, 20)
    best = min(grid, key=sse)
    lo, hi = max(best - 0.1, -0.99), min(best + 0.1, 0.99)
    g = (math.sqrt(5) - 1) / 2
    a, b = hi - g * (hi - lo), lo + g * (hi - lo)
    fa, fb = sse(a), sse(b)
    for _ in range(24):
        if fa < fb:
            hi, b, fb = b, a, fa
            a = hi - g * (hi - lo)
            fa = sse(a)
        else:
            lo, a, fa = a, b, fb
            b = lo + g * (hi - lo)
            fb = sse(b)
    theta = (lo + hi) / 2
    coef, s = _ar_ls(_inverse_ma(w, theta, ma_lag), ar_lags)
    return coef, theta, s


def arma_predict(w: np.ndarray, coef: np.ndarray, ar_lags: list[int], theta: float, ma_lag: int,
                 steps: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step fitted values over ``w`` and ``steps`` recursive forecasts (future shocks zero)."""
    n = len(w)
    ext = np.concatenate([w, np.zeros(steps)])
    e = np.zeros(n + steps)
    fit = np.zeros(n + steps)
    for t in range(n + steps):
        pred = sum(c * ext[t - k] for c, k in zip(coef, ar_lags) if t - k >= 0)
        pred += theta * e[t - ma_lag] if t - ma_lag >= 0 else 0.0
        fit[t] = pred
        if t < n:
            e[t] = w[t] - pred
        else:
            ext[t] = pred
    return fit[:n], ext[n:]


def seasonal_fit(y: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(2,1,0)×(2,1,1)_period by alternating least squares over the regular and seasonal AR parts."""
    w = np.diff(y)
    w = w[period:] - w[:-period]
    phi = np.zeros(2)
    big_phi = np.zeros(2)
    theta = 0.0
    for _ in range(4):
        v = w.copy()
        v[2:] = w[2:] - phi[0] * w[1:-1] - phi[1] * w[:-2]
        big_phi, theta, _ = arma_css(v[2:], [period, 2 * period], period)
        u = _inverse_ma(w, theta, period)
        s = u.copy()
        s[2 * period:] = u[2 * period:] - big_phi[0] * u[period:-period] - big_phi[1] * u[:-2 * period]
        phi, _ = _ar_ls(s[2 * period:], [1, 2])
        phi = stationary_ar2(phi)
    return phi, stationary_ar2(big_phi), theta


def seasonal_forecast(y: np.ndarray, phi, big_phi, theta: float, period: int, steps: int) -> np.ndarray:
    """Recursive forecasts of levels from the fitted seasonal model (future shocks zero)."""
    w = np.diff(y)
    w = w[period:] - w[:-period]
    lags = [1, 2, period, period + 1, period + 2, 2 * period, 2 * period + 1, 2 * period + 2]
    c = [phi[0], phi[1], big_phi[0], -phi[0] * big_phi[0], -phi[1] * big_phi[0],
         big_phi[1], -phi[0] * big_phi[1], -phi[1] * big_phi[1]]
    _, fc_w = arma_predict(w, np.array(c), lags, theta, period, steps)
    d = list(np.diff(y))
    lev = list(y)
    for f in fc_w:
        dn = f + d[-period]
        d.append(dn)
        lev.append(lev[-1] + dn)
    return np.array(lev[len(y):])


def backtest_seasonal(pdf: pd.DataFrame, key: str, period: int = 30, folds: int = 5) -> pd.DataFrame:
    """Seasonal ARIMA refitted on each expanding fold and scored on the next block."""
    pdf = pdf.sort_values("day")
    y = pdf["y"].to_numpy(dtype=float)
    n = len(y)
    cols = [key, "fold", "status", "train_rows", "test_rows", "ar1", "ar2", "sar1", "sar2", "sma1", "mse", "mae",
            "fit_seconds"]
    m = n // (folds + 1)
    need = 1 + period + 2 * period + 3 + 10
    k0 = pdf[key].iloc[0]
    if n - folds * m < need or m == 0:
        return pd.DataFrame([(k0, 0, "too_short", n, 0) + (None,) * 8], columns=cols)
    rows = []
    for f in range(1, folds + 1):
        s = n - (folds + 1 - f) * m
        t0 = time.perf_counter()
        phi, big_phi, theta = seasonal_fit(y[:s], period)
        pred = seasonal_forecast(y[:s], phi, big_phi, theta, period, m)
        err = pred - y[s:s + m]
        rows.append((k0, f, "ok", s, m, float(phi[0]), float(phi[1]), float(big_phi[0]), float(big_phi[1]),
                     float(theta), float(np.mean(err ** 2)), float(np.mean(np.abs(err))), time.perf_counter() - t0))
    return pd.DataFrame(rows, columns=cols)
