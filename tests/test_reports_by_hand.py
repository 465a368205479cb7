"""Peer suggestions, missing sessions and input drift on small made-up tables with known results."""

from datetime import timedelta

import numpy as np
from marketlens.plans.peers import suggest_peers
from marketlens.plans.sessions import missing_sessions
from tests.helpers import START, made_bars


def test_missing_sessions_by_hand(spark):
    """Most live symbols trade on 2, 3, 5, 7, 8 and 11 March, and on 22 March the only one left does."""
    every = [0, 1, 3, 4, 5, 6, 7, 8, 9]
    days = {"A": every, "B": every, "C": [0, 1, 5, 6, 9], "D": [0, 3, 9], "LATE": [4, 5, 6, 7], "^ALONE": [2, 20]}
    sent = [("C", "2026-03-05", 0), ("C", " 2026-03-05 00:00:00", 0), ("C", "2026-03-05", 999), ("C", "2026-03-06", 0), ("C", "N/A", 0),
            ("D", "2026-03-07", 0), ("D", "2026-03-08", 0), ("A", "2026-03-05", 0)]
    feed = spark.createDataFrame([(s, t, START + timedelta(days=d)) for s, t, d in sent], "symbol string, session string, fetched_at timestamp")
    got = missing_sessions(made_bars(spark, {s: dict.fromkeys(d, 10) for s, d in days.items()}), feed).collect()
    assert sorted((r.symbol, r.gap_start.day, r.gap_end.day, r.sessions, r.rejected_rows) for r in got) == [
        ("C", 5, 5, 1, 2), ("D", 3, 3, 1, 0), ("D", 7, 8, 2, 2), ("^ALONE", 5, 11, 4, 0)]


def test_peers_equal_a_comparison_of_every_two(spark):
    rng = np.random.default_rng(11)
    base = rng.normal(size=60)
    closes, returns = {}, {}
    for i in range(23):
        steps = 0.01 * (rng.random() * base + rng.normal(size=60))
        close = np.round(100 * np.cumprod(1 + steps), 4) if i else np.full(60, 50.0)  # S00 never moves
        present = sorted(rng.choice(60, 60 if i % 3 else 15 + i, replace=False))
        closes[f"S{i:02}"] = {int(d): close[d] for d in present}
        own = [close[d] for d in present]
        returns[f"S{i:02}"] = {d: b / a - 1 for d, a, b in zip(present[1:], own, own[1:])}
    returns["S22"], closes["S22"] = returns["S21"], closes["S21"]  # a tie for all others
    listings = spark.createDataFrame([(s, True, "^A" if i % 5 else "^B") for i, s in enumerate(closes)],
                                     "symbol string, is_active boolean, index_symbol string")
    links = spark.createDataFrame([("S01", "S02"), ("S01", "S02")], "symbol string, peer string")
    want = []
    for i, s in enumerate(closes):
        found = []
        for j, p in enumerate(closes):
            both = sorted(set(returns[s]) & set(returns[p]))
            x, y = ([returns[k][d] for d in both] for k in (s, p))
            if i != j and bool(i % 5) == bool(j % 5) and len(both) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 9), p, len(both)))
        want += [(s, rank, p, -c, n, (s, p) == ("S01", "S02")) for rank, (c, p, n) in enumerate(sorted(found)[:4], 1)]
    for block in (512, 4):
        got = suggest_peers(made_bars(spark, closes), listings, links, as_of="2026-12-31", block=block)
        assert sorted(map(tuple, got.collect())) == want
