"""Sector inputs: each stock's index close and the mean return of its peers.

Both are matched on the stock's own trading days (equi-joins on symbol and
ts), filled forward along the stock's rows and turned into returns there.
Peer work costs stock rows times peers; the edge list is explicit and
deduplicated, never a self-join of the whole market on date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.windows import pct_change, running


def index_map(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """symbol -> index_symbol, with `has_index_data` true when the index has any bar."""
    traded = bars.select(F.col("symbol").alias("index_symbol")).distinct().withColumn("_traded", F.lit(True))
    return (listings.select("symbol", "index_symbol").where(F.col("index_symbol").isNotNull())
            .join(traded, "index_symbol", "left")
            .select("symbol", "index_symbol", F.coalesce("_traded", F.lit(False)).alias("has_index_data")))


def with_index_close(stock: DataFrame, listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Adds index_symbol, has_index_data and the index close on the same ts (NULL if absent)."""
    index_bars = bars.select(F.col("symbol").alias("index_symbol"), "ts", F.col("close").alias("index_close"))
    return (stock.join(index_map(listings, bars), "symbol", "left")
            .join(index_bars, ["index_symbol", "ts"], "left")
            .withColumn("has_index_data", F.coalesce("has_index_data", F.lit(False))))


def index_return(index_close_col: str = "index_close") -> F.Column:
    """Return of the forward-filled index close on the stock's rows."""
    filled = F.last(index_close_col, ignorenulls=True).over(running())
    return pct_change(filled, 1)


def peer_mean_return(stock_days: DataFrame, peer_links: DataFrame, bars: DataFrame) -> DataFrame:
    """Mean of the peers' returns on each (symbol, ts) of the stock, skipping missing peers.

    A peer's close is matched to the stock's ts, filled forward along the stock's
    rows (window by symbol and peer) and turned into a return there.
    """
    edges = peer_links.select("symbol", "peer").where(F.col("peer").isNotNull()).distinct()
    peer_bars = bars.select(F.col("symbol").alias("peer"), "ts", F.col("close").alias("peer_close"))
    pairs = (stock_days.select("symbol", "ts").join(edges, "symbol")
             .join(peer_bars, ["peer", "ts"], "left"))
    filled = F.last("peer_close", ignorenulls=True).over(running("symbol", "peer"))
    pairs = pairs.withColumn("_filled", filled)
    pairs = pairs.withColumn("peer_return", pct_change(F.col("_filled"), 1, "symbol", "peer"))
    return pairs.groupBy("symbol", "ts").agg(F.avg("peer_return").alias("avg_peer_return"))
