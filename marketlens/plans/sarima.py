"""Seasonal ARIMA baseline: per-symbol fits, holdout validation and multi-step forecasts.

Closes are gathered per symbol in one grouped pandas pass (a series covers at
most the lookback, 730 calendar days by default) and fitted there; each
symbol's coefficients, residual variance and series tail become one row of a
coefficient table, from which forecasts are computed without refitting.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.arima import SEASON, difference, fit_css, forecast_path, interval, residuals
from marketlens.plans.features import in_lookback
from marketlens.settings import as_utc

ORDER = {"order": [2, 1, 2], "seasonal_order": [1, 1, 1, SEASON]}
TRAIN_RATIO = 0.8
MIN_TRAIN_ROWS = 30
TAIL = 2 * SEASON + 2

FIT_SCHEMA = (
    "symbol string, status string, ar1 double, ar2 double, ma1 double, ma2 double, sar1 double, sma1 double, "
    "sigma2 double, train_rmse double, train_mae double, val_rmse double, val_mae double, "
    "directional_accuracy double, n_train int, train_start timestamp, train_end timestamp, y_tail array<double>, w_tail array<double>, "
    "e_tail array<double>"
)
FIT_COLUMNS = ["symbol", "status", "ar1", "ar2", "ma1", "ma2", "sar1", "sma1", "sigma2", "train_rmse",
               "train_mae", "val_rmse", "val_mae", "directional_accuracy"]


def path_direction_accuracy(actual: np.ndarray, last_train: float, forecast: np.ndarray) -> float:
    """Share of holdout rows where (y_t > y_(t-1)) equals (f_t > f_(t-1)); row 1 counts as a hit."""
    if len(actual) == 0:
        return float("nan")
    hits = [1.0]
    for t in range(1, len(actual)):
        hits.append(float((actual[t] > actual[t - 1]) == (forecast[t] > forecast[t - 1])))
    return float(np.mean(hits))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """One symbol's row; a series that can't be fitted gets the status `failed` and doesn't stop the others."""
    pdf = pdf.sort_values("ts", kind="mergesort")
    try:
        row = _fit_series(pdf)
    except (ArithmeticError, ValueError, np.linalg.LinAlgError):
        row = None
    if row is None or not np.isfinite([v for v in row.values() if isinstance(v, float)]).all():
        row = {"symbol": pdf["symbol"].iloc[0], "status": "failed"}
    return pd.DataFrame([{c: row.get(c) for c in FIT_SCHEMA_NAMES}])


def _fit_series(pdf: pd.DataFrame) -> dict:
    symbol = pdf["symbol"].iloc[0]
    y = pdf["close"].to_numpy(dtype=float)
    n_train = int(math.floor(len(y) * TRAIN_RATIO))
    if n_train < MIN_TRAIN_ROWS:
        return {"symbol": symbol, "n_train": n_train, "status": "too_short"}
    train, hold = y[:n_train], y[n_train:]
    w = difference(train)
    params = fit_css(w)
    e = residuals(params, w)
    sigma2 = float(np.mean(e ** 2))
    path = forecast_path(params, train, w, e, len(hold))
    err = path - hold
    return dict(
        symbol=symbol, n_train=n_train, status="ok", ar1=params[0], ar2=params[1], ma1=params[2], ma2=params[3], sar1=params[4], sma1=params[5],
        sigma2=sigma2, train_rmse=float(np.sqrt(np.mean(e ** 2))), train_mae=float(np.mean(np.abs(e))),
        val_rmse=float(np.sqrt(np.mean(err ** 2))) if len(hold) else None,
        val_mae=float(np.mean(np.abs(err))) if len(hold) else None,
        directional_accuracy=path_direction_accuracy(hold, train[-1], path) if len(hold) else None,
        train_start=pdf["ts"].iloc[0], train_end=pdf["ts"].iloc[n_train - 1],
        y_tail=train[-TAIL:].tolist(), w_tail=w[-TAIL:].tolist(), e_tail=e[-TAIL:].tolist(),
    )


FIT_SCHEMA_NAMES = [part.strip().split(" ")[0] for part in FIT_SCHEMA.split(", ")]


def sarima_fits(bars: DataFrame, as_of=None, days_back: int = 730) -> DataFrame:
    """Coefficient table: one row per symbol with fit, metrics and the training tail."""
    closes = in_lookback(bars, as_utc(as_of), days_back).select(
        "symbol", "ts", F.col("close").cast("double").alias("close"))
    # Fits are CPU-bound per symbol: an explicit hash partitioning by symbol keeps
    # them spread over every core instead of one coalesced task.
    spread = closes.repartition(closes.sparkSession.sparkContext.defaultParallelism, "symbol")
    return spread.groupBy("symbol").applyInPandas(_fit_group, FIT_SCHEMA)


def _forecast_batches(steps: int, z: float):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                params = np.array([r.ar1, r.ar2, r.ma1, r.ma2, r.sar1, r.sma1], dtype=float)
                y, w, e = (np.asarray(v, dtype=float) for v in (r.y_tail, r.w_tail, r.e_tail))
                path = forecast_path(params, y, w, e, steps)
                half = interval(params, float(r.sigma2), steps, z)
                for h in range(steps):
                    out.append((r.symbol, h + 1, float(path[h]), float(path[h] - half[h]), float(path[h] + half[h])))
            yield pd.DataFrame(out, columns=["symbol", "step", "forecast", "lower", "upper"])
    return run


def sarima_forecast(fits: DataFrame, steps: int = 5, z: float = 1.96) -> DataFrame:
    """Forecasts and intervals for steps 1..steps after each fitted symbol's training split."""
    ok = fits.where(F.col("status") == "ok")
    return ok.mapInPandas(_forecast_batches(steps, z),
                          "symbol string, step int, forecast double, lower double, upper double")
