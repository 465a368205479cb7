"""Sector features against a plain-Python statement: index gaps, peers without bars, stocks without an index."""

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlens.plans import analytics
from marketlens.sources.schemas import BARS
from tests import brute

START = datetime(2021, 1, 4, tzinfo=timezone.utc)
N = 45


def _closes(seed, n=N):
    return [round(100 + 10 * math.sin(seed * 0.7 + i * (0.3 + seed / 10)) + i * 0.05 * seed, 4) for i in range(n)]


def _frames(spark):
    series = {"STK": _closes(1), "IDX": _closes(2), "P1": _closes(3), "P2": _closes(4), "LONE": _closes(5)}
    gaps = {"IDX": {10, 11, 30}, "P1": {5, 25}}
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            if i in gaps.get(sym, set()):
                continue
            rows.append((sym, START + timedelta(days=i), c, c + 1, c - 1, c, c, 100, "bulk"))
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, "
                                       "close double, adjusted_close double, volume long, source string")
    bars = bars.select([F.col(f.name).cast(f.dataType) for f in BARS.fields])
    # made-up registry: STK and both peers track IDX; LONE has no index; GHOST never trades
    listings = spark.createDataFrame(
        [("STK", "IDX"), ("IDX", None), ("P1", "IDX"), ("P2", "IDX"), ("LONE", None), ("GHOST", "IDX")],
        "symbol string, index_symbol string")
    peers = spark.createDataFrame(
        [("STK", "P1"), ("STK", "P2"), ("STK", "P1"), ("STK", "GHOST"), ("LONE", "P1")], "symbol string, peer string")
    return series, gaps, bars, listings, peers


def _filled_returns(values):
    filled, out, last = [], [], None
    for v in values:
        last = v if v is not None else last
        filled.append(last)
    for i, v in enumerate(filled):
        prev = filled[i - 1] if i else None
        out.append(None if v is None or prev is None or prev == 0 else v / prev - 1)
    return out


def _corr(xs, ys, i):
    if i < 19:
        return None
    a, b = xs[i - 19:i + 1], ys[i - 19:i + 1]
    if any(v is None for v in a + b) or len(set(a)) == 1 or len(set(b)) == 1:
        return None
    ma, mb = sum(a) / 20, sum(b) / 20
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    return cov / math.sqrt(sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))


def test_index_and_peer_features(spark):
    series, gaps, bars, listings, peers = _frames(spark)
    idx = analytics.index_features(bars, listings).where("symbol = 'STK'").orderBy("ts").collect()
    peer = analytics.peer_features(bars, listings, peers).where("symbol = 'STK'").orderBy("ts").collect()
    stk = series["STK"]
    index_close = [None if i in gaps["IDX"] else c for i, c in enumerate(series["IDX"])]
    p1 = [None if i in gaps["P1"] else c for i, c in enumerate(series["P1"])]
    r_stk = brute.returns(stk, 1)
    r_idx = _filled_returns(index_close)
    peer_ret = [_filled_returns(p1), _filled_returns(series["P2"])]
    avg_peer = []
    for i in range(N):
        vals = [r[i] for r in peer_ret if r[i] is not None]
        avg_peer.append(sum(vals) / len(vals) if vals else None)
    for i in range(N):
        rs = None if index_close[i] is None else stk[i] / index_close[i]
        assert brute.close_enough(idx[i]["relative_strength_sector"], rs), i
        assert brute.close_enough(idx[i]["correlation_index"], _corr(r_stk, r_idx, i)), i
        assert brute.close_enough(peer[i]["avg_peer_return"], avg_peer[i]), i
        assert brute.close_enough(peer[i]["correlation_peers"], _corr(r_stk, avg_peer, i)), i
    assert r_idx[10] == 0.0 and r_idx[11] == 0.0


def test_symbol_without_index_has_no_sector_values(spark):
    _, _, bars, listings, peers = _frames(spark)
    lone_idx = analytics.index_features(bars, listings).where("symbol = 'LONE'").collect()
    lone_peer = analytics.peer_features(bars, listings, peers).where("symbol = 'LONE'").collect()
    assert lone_idx and all(r["relative_strength_sector"] is None and r["correlation_index"] is None for r in lone_idx)
    assert lone_peer and all(r["avg_peer_return"] is None and r["correlation_peers"] is None for r in lone_peer)
