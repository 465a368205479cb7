"""Recursive indicators: EMA 12 and 26, MACD with its signal, RSI 14 and ATR 14.

A window function cannot read its own previous output, so these run in one
grouped pandas pass per symbol (`applyInPandas`), after the native windows so
that both share the exchange by symbol.  A group is one symbol's daily series,
bounded by the number of calendar days it covers.  The kernel uses pandas'
compiled exponential smoothing (`ewm(adjust=False)`), which is exactly the
recurrence e_t = (1 - a) * e_(t-1) + a * x_t seeded with the first value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

RECURRENCE_COLUMNS = ["ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi_14", "atr_14"]


def smooth(values: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential smoothing seeded with the first value."""
    if len(values) == 0:
        return np.array([], dtype=float)
    return pd.Series(values, dtype="float64").ewm(alpha=alpha, adjust=False).mean().to_numpy()


@dataclass
class IndicatorState:
    """What the indicators of a series remember after its last row."""

    rows: int = 0
    close: float = np.nan
    ema_12: float = np.nan
    ema_26: float = np.nan
    signal: float = np.nan
    gain: float = np.nan
    loss: float = np.nan
    atr: float = np.nan
    ranges: list[float] = field(default_factory=list)  # true ranges of the first 14 rows


def _carry_on(before: float, values: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential smoothing that continues from its value before."""
    return smooth(values, alpha) if np.isnan(before) else smooth(np.append(before, values), alpha)[1:]


def continue_recurrences(state: IndicatorState, close: np.ndarray, true_range: np.ndarray) -> dict[str, np.ndarray]:
    """Recursive indicators of a series' next rows, at least one; `state` moves on with them.

    However a series is cut, its parts give the same values as the whole.
    """
    close, true_range = np.asarray(close, dtype=float), np.asarray(true_range, dtype=float)
    n, before = len(close), state.rows
    row = before + np.arange(1, n + 1)
    ema12 = _carry_on(state.ema_12, close, 2.0 / 13.0)
    ema26 = _carry_on(state.ema_26, close, 2.0 / 27.0)
    macd_line = ema12 - ema26
    signal = np.full(n, np.nan)
    if row[-1] >= 26:
        signal[row >= 26] = _carry_on(state.signal, macd_line[row >= 26], 0.2)

    diff = np.diff(close, prepend=state.close if before else close[0])
    gain = _carry_on(state.gain, np.maximum(diff, 0.0), 1.0 / 14.0)
    loss = _carry_on(state.loss, np.maximum(-diff, 0.0), 1.0 / 14.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0.0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))

    state.ranges = [*state.ranges, *true_range[:max(0, 14 - before)].tolist()]
    atr = np.zeros(n)
    if before >= 14:
        atr = _carry_on(state.atr, true_range, 1.0 / 14.0)
    elif row[-1] >= 14:
        atr[row >= 14] = smooth(np.append(np.mean(state.ranges), true_range[row > 14]), 1.0 / 14.0)

    state.rows, state.close = int(row[-1]), float(close[-1])
    state.ema_12, state.ema_26, state.signal = float(ema12[-1]), float(ema26[-1]), float(signal[-1])
    state.gain, state.loss, state.atr = float(gain[-1]), float(loss[-1]), float(atr[-1])
    shown = np.where(row >= 34, signal, np.nan)
    macd = np.where(row >= 26, macd_line, np.nan)
    return {
        "ema_12": np.where(row >= 12, ema12, np.nan),
        "ema_26": np.where(row >= 26, ema26, np.nan),
        "macd": macd,
        "macd_signal": shown,
        "macd_histogram": macd - shown,
        "rsi_14": np.where(row >= 14, rsi, np.nan),
        "atr_14": atr,
    }


def _apply_to_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
    values = continue_recurrences(IndicatorState(), pdf["close"].to_numpy(dtype=float), pdf["true_range"].to_numpy(dtype=float))
    return pdf.assign(**values)


def add_recurrences(df: DataFrame) -> DataFrame:
    """Append the recursive indicators; needs symbol, ts, close and true_range."""
    fields = [f for f in df.schema.fields if f.name not in RECURRENCE_COLUMNS]
    schema = StructType(fields + [StructField(c, DoubleType(), True) for c in RECURRENCE_COLUMNS])
    return df.groupBy("symbol").applyInPandas(_apply_to_group, schema)
