"""Boosted model mechanics on a small made-up matrix, and the ARIMA kernel on synthetic series."""

import random
from datetime import datetime, timezone

import numpy as np
import pytest

from marketlens.operators import arima

START = datetime(2022, 1, 3, tzinfo=timezone.utc)


def _simulate(params, n, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    a = arima.ar_polynomial(params[:2], params[4])
    m = arima.ma_polynomial(params[2:4], params[5])
    w = np.zeros(n)
    for t in range(n):
        w[t] = e[t] + sum(m[j] * e[t - j] for j in range(1, len(m)) if t >= j) \
            - sum(a[j] * w[t - j] for j in range(1, len(a)) if t >= j)
    return w


def test_arima_recovers_known_coefficients():
    true = np.array([0.6, -0.3, 0.2, 0.0, 0.5, 0.3])
    fitted = arima.fit_css(_simulate(true, 1500, 1))
    assert np.allclose(fitted, true, atol=0.1)


def test_arima_interval_widens_and_levels_integrate():
    params = np.array([0.3, 0.0, 0.0, 0.0, 0.0, 0.0])
    half = arima.interval(params, 1.0, 5)
    assert np.all(np.diff(half) > 0)
    y = np.arange(20, dtype=float)
    w = arima.difference(y)
    path = arima.forecast_path(np.zeros(6), y, w, np.zeros(len(w)), 3)
    assert np.allclose(path, [20.0, 21.0, 22.0])
