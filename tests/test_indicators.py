"""Indicator operators against plain-Python statements of their definitions."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketlens.plans import analytics
from marketlens.sources.schemas import BARS
from tests import brute

START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def _series():
    rng = random.Random(7)
    walk, price = [], 100.0
    for _ in range(130):
        price = max(1.0, price + rng.uniform(-3, 3))
        walk.append(round(price, 2))
    return {
        "WALK": walk,
        "FLAT": [50.0] * 45,
        "SHORT": [10.0, 11.0, 11.0, 9.0, 12.0, 13.0, 12.5, 12.0, 11.0, 10.0, 10.5, 11.5, 12.0],
        "ZERO": [5.0, 6.0, 0.0, 4.0, 5.0] + [5.0 + (i % 3) for i in range(30)],
    }


def _volumes(sym, n):
    if sym == "ZERO":
        return [0] * n
    return [1000 + 37 * i for i in range(n)]


@pytest.fixture(scope="module")
def series_bars(spark):
    rows = []
    for sym, closes in _series().items():
        vols = _volumes(sym, len(closes))
        for i, c in enumerate(closes):
            # made-up bars: high and low one unit around the close
            rows.append((sym, START + timedelta(days=i), c, c + 1, c - 1, c, c, vols[i], "bulk"))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, "
                                     "close double, adjusted_close double, volume long, source string")
    # rows arrive out of time order on purpose
    return df.select([F.col(f.name).cast(f.dataType) for f in BARS.fields]).orderBy(F.rand(3))


def _by_symbol(df, cols):
    out = {}
    for r in df.orderBy("symbol", "ts").collect():
        out.setdefault(r["symbol"], []).append(tuple(None if r[c] is None else float(r[c]) for c in cols))
    return out


def _check(got, want, label):
    assert len(got) == len(want), label
    for i, (a, b) in enumerate(zip(got, want)):
        assert brute.close_enough(a, b), f"{label} row {i + 1}: {a} != {b}"


def test_trend_averages(series_bars):
    out = _by_symbol(analytics.trend_averages(series_bars),
                     ["sma_5", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram"])
    for sym, closes in _series().items():
        e12, e26, macd, sig, hist = brute.macd_parts(closes)
        want = list(zip(brute.sma(closes, 5), brute.sma(closes, 20), brute.sma(closes, 50), e12, e26, macd, sig, hist))
        for j, name in enumerate(["sma_5", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "signal", "hist"]):
            _check([r[j] for r in out[sym]], [w[j] for w in want], f"{sym} {name}")


def test_rsi_and_atr(series_bars):
    rsi = _by_symbol(analytics.rsi_series(series_bars), ["rsi_14"])
    atr = _by_symbol(analytics.average_true_range(series_bars), ["atr_14"])
    for sym, closes in _series().items():
        _check([r[0] for r in rsi[sym]], brute.rsi(closes), f"{sym} rsi")
        _check([r[0] for r in atr[sym]], brute.atr([c + 1 for c in closes], [c - 1 for c in closes], closes), f"{sym} atr")
        assert all(v is None or 0 <= v <= 100 for (v,) in rsi[sym])
    assert all(v == 100.0 for (v,) in rsi["FLAT"][13:])
    assert all(v == 0.0 for (v,) in atr["SHORT"])


def test_obv_returns_volatility_bands(series_bars):
    obv = _by_symbol(analytics.on_balance_volume(series_bars), ["obv"])
    ret = _by_symbol(analytics.price_returns(series_bars), ["returns_1d", "returns_5d", "returns_20d", "volatility_20d"])
    bands = _by_symbol(analytics.bollinger_bands(series_bars), ["bollinger_upper", "bollinger_middle", "bollinger_lower"])
    for sym, closes in _series().items():
        vols = _volumes(sym, len(closes))
        assert [int(r[0]) for r in obv[sym]] == brute.obv(closes, vols)
        for j, k in enumerate([1, 5, 20]):
            _check([r[j] for r in ret[sym]], brute.returns(closes, k), f"{sym} returns {k}")
        _check([r[3] for r in ret[sym]], brute.volatility(closes), f"{sym} volatility")
        want = brute.bollinger(closes)
        for j in range(3):
            _check([r[j] for r in bands[sym]], [w[j] for w in want], f"{sym} band {j}")
    assert all(r[0] == r[1] == r[2] for r in bands["FLAT"][19:])


def test_volume_ratio_is_null_for_zero_mean(series_bars):
    vol = _by_symbol(analytics.volume_features(series_bars), ["volume_sma_20", "volume_ratio"])
    assert all(r[1] is None for r in vol["ZERO"])
    assert vol["ZERO"][19][0] == 0.0


@pytest.mark.parametrize("n", [1, 13, 14, 25, 26, 33, 34, 49, 50, 69, 70])
def test_first_values_appear_at_their_rows(spark, n):
    closes = [100 + math.sin(i) * 5 + i * 0.1 for i in range(n)]
    rows = [("S", START + timedelta(days=i), c, c + 1, c - 1, c, c, 1000 + i, "bulk") for i, c in enumerate(closes)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, "
                                       "close double, adjusted_close double, volume long, source string")
    bars = bars.select([F.col(f.name).cast(f.dataType) for f in BARS.fields])
    got = analytics.trend_averages(bars).join(analytics.rsi_series(bars), ["symbol", "ts"]) \
        .join(analytics.regime_series(bars), ["symbol", "ts"]).orderBy("ts").collect()
    first = {"sma_5": 5, "sma_20": 20, "sma_50": 50, "ema_12": 12, "ema_26": 26, "macd": 26, "macd_signal": 34,
             "rsi_14": 14, "trend_strength": 50}
    for col, row in first.items():
        values = [r[col] for r in got]
        assert all(v is None for v in values[: row - 1]), col
        assert all(v is not None for v in values[row - 1:]), col
    assert all(r["regime_classification"] is not None for r in got)
