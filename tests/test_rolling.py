"""The one-pass rolling features equal the native windows to the last digit."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlens.operators.rolling import ROLLING_COLUMNS, add_series_features
from marketlens.operators.sector import index_return
from marketlens.operators.windows import add_moving_averages, add_obv, add_regime, add_returns, add_volume_features, rolling_corr


def _rows():
    """Made-up series: a long one with missing index and peer values, a flat one, one with zeros and short ones."""
    rng, start = random.Random(5), datetime(2020, 1, 1, tzinfo=timezone.utc)
    closes = {"LONG": [100 + rng.uniform(-9, 9) for _ in range(160)], "FLAT": [50.0] * 80, "ZERO": [float(i % 3) for i in range(60)],
              **{f"SHORT{n}": [10.0 + i for i in range(n)] for n in (1, 2, 5, 20, 21)}}
    for symbol, series in closes.items():
        for i, close in enumerate(series):
            index, peer = (None if rng.random() < share else rng.uniform(1, 2) for share in (0.1, 0.02))
            yield symbol, start + timedelta(days=i), close + 1, close - 1, close, 0 if symbol == "ZERO" else 1000 + 37 * i, index, peer


def test_one_pass_equals_native_windows(spark):
    df = add_obv(spark.createDataFrame(list(_rows()), "symbol string, ts timestamp, high double, low double, close double, volume long, "
                                       "index_close double, avg_peer_return double"))
    want = add_regime(add_volume_features(add_returns(add_moving_averages(df)))).withColumns({
        "_index_return": index_return(), "relative_strength_sector": F.try_divide("close", "index_close")}).withColumns({
            "correlation_index": rolling_corr(F.col("returns_1d"), F.col("_index_return"), 20),
            "correlation_peers": rolling_corr(F.col("returns_1d"), F.col("avg_peer_return"), 20)})
    columns = ["symbol", "ts", "obv", "regime_classification", "relative_strength_sector", "correlation_index", "correlation_peers", *ROLLING_COLUMNS]
    found, wanted = ({(r.symbol, r.ts): r for r in d.select(columns).collect()} for d in (add_series_features(df, recursive=False), want))
    assert found == wanted
