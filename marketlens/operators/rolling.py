"""All rolling features of a symbol's series, in one grouped pandas pass.

A native sliding window visits every row of its frame again for every output
row.  A feature table needs some thirty such windows, so here each of them is a
few vector additions over the whole series instead.  Sums and deviations are
built up in the order in which Spark's own aggregates take the rows of a frame,
oldest first, so that both give the same doubles as the windows of
`operators.windows`.  NaN stands for a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from marketlens.operators.recurrences import RECURRENCE_COLUMNS, IndicatorState, continue_recurrences

ROLLING_COLUMNS = ["sma_5", "sma_20", "sma_50", "bollinger_upper", "bollinger_middle", "bollinger_lower", "returns_1d", "returns_5d",
                   "returns_20d", "volatility_20d", "volume_sma_20", "volume_ratio", "trend_strength"]
SECTOR_COLUMNS = ["relative_strength_sector", "correlation_index", "correlation_peers"]


def _oldest_first(values: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """The first, second, ... n-th value of every full frame of n rows."""
    frames = len(values) - n + 1
    return (values[k:k + frames] for k in range(n))


def _from_full_frame(frames: np.ndarray, n: int, rows: int) -> np.ndarray:
    """A value for every row: missing until the frame is full."""
    return np.append(np.full(min(n - 1, rows), np.nan), frames)


def divide(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """x / y, missing where y is 0."""
    return x / np.where(y == 0, np.nan, y)


def change(values: np.ndarray, k: int = 1) -> np.ndarray:
    return _from_full_frame(divide(values[k:], values[:-k]) - 1.0, k + 1, len(values))


def mean(values: np.ndarray, n: int) -> np.ndarray:
    if len(values) < n:
        return np.full(len(values), np.nan)
    return _from_full_frame(sum(_oldest_first(values, n)) / n, n, len(values))


def deviation(values: np.ndarray, n: int, ddof: int) -> np.ndarray:
    if len(values) < n:
        return np.full(len(values), np.nan)
    average, squares = 0.0, 0.0
    for k, x in enumerate(_oldest_first(values, n), 1):
        delta = x - average
        average, squares = average + delta / k, squares + delta * (delta - delta / k)
    return _from_full_frame(np.sqrt(squares / (n - ddof)), n, len(values))


def correlation(xs: np.ndarray, ys: np.ndarray, n: int) -> np.ndarray:
    """Pearson correlation, missing when a pair is or when either side is constant."""
    if len(xs) < n:
        return np.full(len(xs), np.nan)
    present = ~(np.isnan(xs) | np.isnan(ys))
    xs, ys = np.where(present, xs, np.nan), np.where(present, ys, np.nan)
    x_mean, y_mean, products, moving = 0.0, 0.0, 0.0, [False, False]
    for k, (x, y) in enumerate(zip(_oldest_first(xs, n), _oldest_first(ys, n)), 1):
        dx, dy = x - x_mean, y - y_mean
        x_mean, y_mean = x_mean + dx / k, y_mean + dy / k
        products = products + dx * (y - y_mean)
        moving = [moving[0] | (x != xs[:len(x)]), moving[1] | (y != ys[:len(y)])]
    spread = deviation(xs, n, 1)[n - 1:] * deviation(ys, n, 1)[n - 1:]
    return _from_full_frame(np.where(moving[0] & moving[1], divide(products / (n - 1), spread), np.nan), n, len(xs))


def regime(s5: np.ndarray, s20: np.ndarray, s50: np.ndarray, strength: np.ndarray, volatility: np.ndarray,
           trend_threshold: float = 0.02, volatility_multiple: float = 1.5) -> np.ndarray:
    """First match: trending_up, trending_down, high_volatility, else ranging."""
    strong = strength > trend_threshold
    return np.select([(s5 > s20) & (s20 > s50) & strong, (s5 < s20) & (s20 < s50) & strong, volatility > volatility_multiple * mean(volatility, 50)],
                     ["trending_up", "trending_down", "high_volatility"], "ranging")


def true_range(high: np.ndarray, low: np.ndarray, close: np.ndarray, before: float = np.nan) -> np.ndarray:
    """True range; high - low on a first row, which has no close `before` it."""
    previous = np.append(before, close[:-1])
    return np.fmax(high - low, np.fmax(np.abs(high - previous), np.abs(low - previous)))


def rolling_features(close: np.ndarray, volume: np.ndarray) -> dict[str, np.ndarray]:
    s5, s20, s50 = (mean(close, n) for n in (5, 20, 50))
    width = 2.0 * deviation(close, 20, 0)
    daily, volume_mean = change(close), mean(volume, 20)
    strength, volatility = divide(np.abs(s5 - s50), s50), deviation(daily, 20, 1)
    return {
        "sma_5": s5, "sma_20": s20, "sma_50": s50, "bollinger_upper": s20 + width, "bollinger_middle": s20, "bollinger_lower": s20 - width,
        "returns_1d": daily, "returns_5d": change(close, 5), "returns_20d": change(close, 20), "volatility_20d": volatility,
        "volume_sma_20": volume_mean, "volume_ratio": divide(volume, volume_mean), "trend_strength": strength,
        "regime_classification": regime(s5, s20, s50, strength, volatility),
    }


def sector_features(close: np.ndarray, daily: np.ndarray, index_close: np.ndarray, peer_return: np.ndarray) -> dict[str, np.ndarray]:
    """Strength against the index, and correlation with its returns (closes filled forward) and the peers'."""
    index_return = change(pd.Series(index_close).ffill().to_numpy())
    return {"relative_strength_sector": divide(close, index_close), "correlation_index": correlation(daily, index_return, 20),
            "correlation_peers": correlation(daily, peer_return, 20)}


def add_series_features(df: DataFrame, sector: bool = True, recursive: bool = True) -> DataFrame:
    """symbol, ts, obv and the rolling features of daily series; needs obv, high, low, close and volume.

    With `sector`, also the sector features from index_close and avg_peer_return;
    with `recursive`, also the recursive indicators.
    """
    doubles = ROLLING_COLUMNS + SECTOR_COLUMNS * sector + RECURRENCE_COLUMNS * recursive
    schema = StructType([StructField("symbol", StringType()), StructField("ts", TimestampType()), StructField("obv", LongType()),
                         StructField("regime_classification", StringType()), *(StructField(c, DoubleType()) for c in doubles)])

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort")
        column = {c: pdf[c].to_numpy(dtype=float) for c in pdf.columns if c not in ("symbol", "ts", "obv")}
        close = column["close"]
        with np.errstate(all="ignore"):
            found = rolling_features(close, column["volume"])
            if sector:
                found |= sector_features(close, found["returns_1d"], column["index_close"], column["avg_peer_return"])
            if recursive:
                found |= continue_recurrences(IndicatorState(), close, true_range(column["high"], column["low"], close))
        known = {c: pdf[c].array for c in ("symbol", "ts", "obv")}
        return pd.DataFrame({**known, **found}, columns=schema.fieldNames())

    inputs = ["symbol", "ts", "obv", "high", "low", "close", "volume", *["index_close", "avg_peer_return"] * sector]
    return df.select(*inputs).groupBy("symbol").applyInPandas(one_series, schema)
