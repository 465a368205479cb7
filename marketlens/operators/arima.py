"""Seasonal ARIMA (p,1,q) x (P,1,Q, s) with P = Q = 1 by conditional sum of squares, in NumPy.

Used inside a grouped pandas pass: one call per symbol's series.  Coefficients
minimise the sum of squared one-step errors (Levenberg-Marquardt with a
numerical Jacobian); intervals use the psi weights of the integrated model
(Box and Jenkins).  No stationarity or invertibility constraint is imposed.
"""

from __future__ import annotations

import numpy as np

SEASON = 5


def _poly_mul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.convolve(a, b)


def ar_polynomial(ar: np.ndarray, sar: float, s: int = SEASON) -> np.ndarray:
    """Coefficients c of phi(B)Phi(B^s) = 1 + c1 B + c2 B^2 + ..."""
    phi = np.concatenate([[1.0], -np.asarray(ar, dtype=float)])
    seasonal = np.zeros(s + 1)
    seasonal[0], seasonal[s] = 1.0, -sar
    return _poly_mul(phi, seasonal)


def ma_polynomial(ma: np.ndarray, sma: float, s: int = SEASON) -> np.ndarray:
    """Coefficients of theta(B)Theta(B^s) = 1 + ..."""
    theta = np.concatenate([[1.0], np.asarray(ma, dtype=float)])
    seasonal = np.zeros(s + 1)
    seasonal[0], seasonal[s] = 1.0, sma
    return _poly_mul(theta, seasonal)


def difference(y: np.ndarray, s: int = SEASON) -> np.ndarray:
    """(1 - B)(1 - B^s) y; drops the first s + 1 values."""
    d = np.diff(y)
    return d[s:] - d[:-s]


def residuals(params: np.ndarray, w: np.ndarray, s: int = SEASON) -> np.ndarray:
    """One-step errors of the differenced series, pre-sample values taken as 0.

    The AR side is a convolution; the MA side is a recursion over its non-zero
    lags, run on plain floats.
    """
    ar, ma = params[0:2], params[2:4]
    sar, sma = params[4], params[5]
    filtered = np.convolve(w, ar_polynomial(ar, sar, s))[: len(w)].tolist()
    m = ma_polynomial(ma, sma, s)
    taps = [(j, float(m[j])) for j in range(1, len(m)) if m[j] != 0.0]
    e = [0.0] * len(filtered)
    for t, acc in enumerate(filtered):
        for j, c in taps:
            if j <= t:
                acc -= c * e[t - j]
        if not -1e12 < acc < 1e12:
            return np.full(len(filtered), np.inf)
        e[t] = acc
    return np.asarray(e)


def fit_css(w: np.ndarray, iterations: int = 60, s: int = SEASON) -> np.ndarray:
    """Six coefficients (ar1, ar2, ma1, ma2, sar1, sma1) minimising the sum of squared errors."""
    params = np.zeros(6)
    e = residuals(params, w, s)
    cost = float(e @ e)
    lam = 1e-2
    for _ in range(iterations):
        jac = np.empty((len(w), 6))
        for k in range(6):
            step = 1e-6 * max(1.0, abs(params[k]))
            shifted = params.copy()
            shifted[k] += step
            jac[:, k] = (residuals(shifted, w, s) - e) / step
        if not np.all(np.isfinite(jac)):
            break
        g = jac.T @ e
        h = jac.T @ jac
        improved = False
        for _ in range(10):
            try:
                delta = np.linalg.solve(h + lam * np.diag(np.diag(h) + 1e-12), -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            trial = params + delta
            e_trial = residuals(trial, w, s)
            c_trial = float(e_trial @ e_trial)
            if np.isfinite(c_trial) and c_trial < cost:
                rel = (cost - c_trial) / max(cost, 1e-300)
                params, e, cost = trial, e_trial, c_trial
                lam = max(lam / 10, 1e-9)
                improved = True
                break
            lam *= 10
        if not improved or rel < 1e-10:
            break
    return params


def forecast_path(params: np.ndarray, y: np.ndarray, w: np.ndarray, e: np.ndarray, steps: int,
                  s: int = SEASON) -> np.ndarray:
    """Mean forecast of the levels `steps` ahead, future shocks 0."""
    a = ar_polynomial(params[0:2], params[4], s)
    m = ma_polynomial(params[2:4], params[5], s)
    w_ext = list(w)
    e_ext = list(e) + [0.0] * steps
    y_ext = list(y)
    n = len(w)
    for h in range(steps):
        t = n + h
        value = 0.0
        for j in range(1, len(a)):
            if t - j >= 0:
                value -= a[j] * w_ext[t - j]
        for j in range(1, len(m)):
            if t - j >= 0:
                value += m[j] * e_ext[t - j]
        w_ext.append(value)
        level = value + y_ext[-1] + y_ext[-s] - y_ext[-s - 1]
        y_ext.append(level)
    return np.array(y_ext[len(y):])


def psi_weights(params: np.ndarray, count: int, s: int = SEASON) -> np.ndarray:
    """First `count` psi weights of the integrated model y = psi(B) e."""
    a = ar_polynomial(params[0:2], params[4], s)
    a = _poly_mul(a, np.array([1.0, -1.0]))
    seasonal = np.zeros(s + 1)
    seasonal[0], seasonal[s] = 1.0, -1.0
    a = _poly_mul(a, seasonal)
    m = ma_polynomial(params[2:4], params[5], s)
    psi = np.zeros(count)
    for j in range(count):
        value = m[j] if j < len(m) else 0.0
        for i in range(1, min(j, len(a) - 1) + 1):
            value -= a[i] * psi[j - i]
        psi[j] = value
    return psi


def interval(params: np.ndarray, sigma2: float, steps: int, z: float = 1.96, s: int = SEASON) -> np.ndarray:
    """Half-widths z * sqrt(sigma2 * sum of squared psi weights 0..h-1) for h = 1..steps."""
    psi = psi_weights(params, steps, s)
    return z * np.sqrt(sigma2 * np.cumsum(psi ** 2))
