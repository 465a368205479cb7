"""Symbol registry and peer edge queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

REGISTRY_COLUMNS = ["symbol", "name", "category", "is_active", "index_symbol"]


def active_symbols(listings: DataFrame) -> DataFrame:
    """Active symbols with name and category exactly as stored; NULL is not active."""
    return listings.where(F.col("is_active")).select("symbol", "name", "category")


ACTIVE_SYMBOLS_SQL = "SELECT symbol, name, category FROM listings WHERE is_active"


def merge_symbols(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows unchanged plus incoming symbols not yet registered (one row per symbol).

    Merging the same batch again changes nothing: the existing row always wins.
    """
    fresh = (incoming.select(*REGISTRY_COLUMNS).join(existing.select("symbol"), "symbol", "left_anti")
             .groupBy("symbol").agg(F.max(F.struct(*REGISTRY_COLUMNS[1:])).alias("r"))
             .select("symbol", "r.*"))
    return existing.select(*REGISTRY_COLUMNS).unionByName(fresh)


def peer_rejects(peer_links: DataFrame, listings: DataFrame) -> DataFrame:
    """Rejected peer edges with the first reason: unknown_symbol, unknown_peer, self_link, duplicate.

    Copies are counted per edge and expanded back, so a heavily repeated edge
    never becomes a window partition.
    """
    known = listings.select("symbol").distinct()
    counted = peer_links.groupBy("symbol", "peer").agg(F.count(F.lit(1)).alias("copies"))
    flagged = (counted
               .join(known.withColumn("_s", F.lit(True)), "symbol", "left")
               .join(known.select(F.col("symbol").alias("peer")).withColumn("_p", F.lit(True)), "peer", "left"))
    reason = (F.when(F.col("_s").isNull(), "unknown_symbol")
              .when(F.col("_p").isNull(), "unknown_peer")
              .when(F.col("symbol") == F.col("peer"), "self_link"))
    flagged = flagged.withColumn("_reason", reason)
    whole = flagged.where(F.col("_reason").isNotNull()).select(
        "symbol", "peer", "_reason", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_i"))
    extra = flagged.where(F.col("_reason").isNull() & (F.col("copies") > 1)).select(
        "symbol", "peer", F.lit("duplicate").alias("_reason"),
        F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))).alias("_i"))
    return whole.unionByName(extra).select("symbol", "peer", F.col("_reason").alias("reason"))


def accepted_peers(peer_links: DataFrame, listings: DataFrame) -> DataFrame:
    """Valid edges once each: both ends listed, no self link."""
    known = listings.select("symbol").distinct()
    edges = peer_links.select("symbol", "peer").distinct().join(known, "symbol", "left_semi")
    edges = edges.join(known.select(F.col("symbol").alias("peer")), "peer", "left_semi")
    return edges.where(F.col("symbol") != F.col("peer")).select("symbol", "peer")


CONFORM_PEERS_SQL = """WITH known AS (SELECT DISTINCT symbol FROM listings),
counted AS (SELECT symbol, peer, count(*) AS copies FROM peer_links GROUP BY symbol, peer),
flagged AS (
  SELECT c.*, CASE WHEN c.symbol IS NULL OR c.symbol NOT IN (SELECT symbol FROM known) THEN 'unknown_symbol'
                   WHEN c.peer IS NULL OR c.peer NOT IN (SELECT symbol FROM known) THEN 'unknown_peer'
                   WHEN c.symbol = c.peer THEN 'self_link' END AS reason
  FROM counted c
)
SELECT symbol, peer, reason FROM flagged, range(copies) WHERE reason IS NOT NULL
UNION ALL
SELECT symbol, peer, 'duplicate' FROM flagged, range(copies - 1) WHERE reason IS NULL"""


def run_active_symbols(spark: SparkSession, root: str) -> DataFrame:
    return active_symbols(read_table(spark, root, "listings"))


def run_conform_peers(spark: SparkSession, root: str) -> DataFrame:
    return peer_rejects(read_table(spark, root, "peer_links"), read_table(spark, root, "listings"))
