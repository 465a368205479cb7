"""Peer suggestions: the stocks of a sector whose returns move together most."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.analytics import PRICE_RETURNS_SQL, price_returns
from marketlens.plans.features import in_lookback, load_inputs
from marketlens.settings import as_utc

LEAST_DAYS = 20
PEERS = 4
# Stocks whose returns meet as one side of a matrix product: a block is 512 rows of at most a year's sessions.
BLOCK = 512
# Correlations that are equal when rounded must all be ranked, so a block hands on all this close to its best ones.
MARGIN = 1e-8
PAIRS = "symbol string, peer string, correlation double, days long"


def _matrix(series: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns less their mean, 0 where missing, one row a stock; and which are present."""
    values = np.zeros((len(series), len(days)))
    present = np.zeros(values.shape, bool)
    for i, (at, returns) in enumerate(zip(series["days"], series["returns"])):
        place = np.searchsorted(days, at)
        values[i, place], present[i, place] = returns - np.mean(returns), True
    return values, present


def block_correlations(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and common days of every stock of `left` with every one of `right`.

    All sums over common days are matrix products of values and presence.  The
    correlation is NaN below LEAST_DAYS, and where a side doesn't change.
    """
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, has_x), (y, has_y) = _matrix(left, days), _matrix(right, days)
    in_x, in_y = has_x.astype(float), has_y.astype(float)
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = n * (x * x @ in_y.T), n * (in_x @ (y * y).T)
    spread_x, spread_y = square_x - sum_x ** 2, square_y - sum_y ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    found[n < LEAST_DAYS] = np.nan
    # Rounding hides whether a very small spread is none: look at the values themselves.
    for i, j in np.argwhere((n >= LEAST_DAYS) & ((spread_x <= 1e-9 * square_x) | (spread_y <= 1e-9 * square_y))):
        both = has_x[i] & has_y[j]
        if np.ptp(x[i, both]) == 0 or np.ptp(y[j, both]) == 0:
            found[i, j] = np.nan
    return found, n.astype(np.int64)


def _best(own: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each row's highest correlations, with all that round to the last of them."""
    ranked = np.sort(np.where(np.isnan(found), -np.inf, found), axis=1)[:, ::-1]
    least = ranked[:, min(PEERS, ranked.shape[1]) - 1] - MARGIN
    i, j = np.nonzero(found >= least[:, None])
    yield pd.DataFrame({"symbol": own[i], "peer": others[j], "correlation": found[i, j], "days": days[i, j]})


def _compare_blocks(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    _, low, high = key
    left, right = (group[group["block"] == b].sort_values("symbol") for b in (low, high))
    if left.empty or right.empty:
        return pd.DataFrame(columns=["symbol", "peer", "correlation", "days"])
    found, days = block_correlations(left, right)
    one, other = left["symbol"].to_numpy(), right["symbol"].to_numpy()
    if low == high:
        found = np.triu(found, 1)
        found = np.where(np.tri(len(one), k=-1, dtype=bool), found.T, found)  # the same value in both directions
        np.fill_diagonal(found, np.nan)
        return pd.concat(_best(one, one, found, days))
    return pd.concat([*_best(one, other, found, days), *_best(other, one, found.T, days.T)])


def suggest_peers(bars: DataFrame, listings: DataFrame, peer_links: DataFrame, as_of=None, days_back: int = 365,
                  block: int = BLOCK) -> DataFrame:
    """Each active stock's four most correlated stocks of the same sector index.

    A sector's stocks are dealt into blocks and each two blocks meet in one
    task, which hands on a few rows a stock: no pair of stocks is ever a row of
    its own, and a large sector spreads over many tasks.
    """
    stocks = listings.where("is_active AND index_symbol IS NOT NULL").select("symbol", "index_symbol").distinct()
    returns = in_lookback(price_returns(bars), as_utc(as_of), days_back).where("returns_1d IS NOT NULL")
    # One row a stock with a year's returns at most.
    series = (returns.join(stocks, "symbol").groupBy("index_symbol", "symbol")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_micros("ts").alias("day"), "returns_1d"))).alias("r"))
              .select("index_symbol", "symbol", F.col("r.day").alias("days"), F.col("r.returns_1d").alias("returns")))
    blocks = stocks.groupBy("index_symbol").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (series.join(blocks, "index_symbol")
             .withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    pairs = dealt.groupBy("index_symbol", "low", "high").applyInPandas(_compare_blocks, PAIRS)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer"))
    linked = peer_links.select("symbol", "peer").distinct().withColumn("linked", F.lit(True))
    return (pairs.withColumn("correlation", F.round("correlation", 9)).withColumn("rank", rank).where(F.col("rank") <= PEERS)
            .join(linked, ["symbol", "peer"], "left")
            .select("symbol", "rank", "peer", "correlation", "days", F.coalesce("linked", F.lit(False)).alias("linked")))


def run_suggest_peers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return suggest_peers(*load_inputs(spark, root), as_of)


# DuckDB statement that compares every two stocks of a sector.
SUGGEST_PEERS_SQL = f"""WITH returns AS ({PRICE_RETURNS_SQL}),
r AS (
  SELECT l.index_symbol, r.symbol, r.ts, r.returns_1d AS x
  FROM returns r JOIN (SELECT DISTINCT symbol, index_symbol FROM listings WHERE is_active AND index_symbol IS NOT NULL) l
    ON l.symbol = r.symbol
  WHERE r.returns_1d IS NOT NULL
    AND r.ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS days, round(corr(a.x, b.x), 9) AS correlation
  FROM r a JOIN r b ON b.index_symbol = a.index_symbol AND b.ts = a.ts AND b.symbol <> a.symbol
  GROUP BY a.symbol, b.symbol
  HAVING count(*) >= 20 AND min(a.x) <> max(a.x) AND min(b.x) <> max(b.x)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS rank FROM pairs)
SELECT symbol, rank, peer, correlation, days,
       EXISTS (SELECT 1 FROM peer_links p WHERE p.symbol = ranked.symbol AND p.peer = ranked.peer) AS linked
FROM ranked WHERE rank <= 4"""
