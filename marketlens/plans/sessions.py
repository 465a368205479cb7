"""Holes in the price histories, as date ranges to request again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.timefns import ts_lit, utc_date
from marketlens.plans.bars import BARS_CTE
from marketlens.session import materialize
from marketlens.settings import as_utc
from marketlens.sources.feed import ingest_history, session_date
from marketlens.sources.tables import read_table


def market_days(bars: DataFrame) -> DataFrame:
    """Every date with a bar: day, is_session, and number, the market sessions up to it.

    A market session is a date on which more than half of the symbols live that
    day have a bar; a symbol is live from its first bar to its last.  Live
    symbols are counted by a sweep over first and last dates, so the result and
    its windows hold one row a calendar day.
    """
    lives = bars.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    steps = (bars.groupBy("day").agg(F.count_distinct("symbol").alias("traded")).withColumn("step", F.lit(0))
             .unionByName(lives.select(F.col("first").alias("day"), F.lit(0).alias("traded"), F.lit(1).alias("step")))
             .unionByName(lives.select(F.date_add("last", 1).alias("day"), F.lit(0).alias("traded"), F.lit(-1).alias("step"))))
    order = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = steps.groupBy("day").agg(F.sum("traded").alias("traded"), F.sum("step").alias("step")).withColumn("live", F.sum("step").over(order))
    days = days.where("traded > 0").withColumn("is_session", F.col("traded") * 2 > F.col("live"))
    return days.select("day", "is_session", F.sum(F.col("is_session").cast("int")).over(order).alias("number"))


def missing_sessions(bars: DataFrame, feed: DataFrame, as_of=None) -> DataFrame:
    """One row per symbol and run of market sessions without a bar while the symbol is live.

    rejected_rows counts the feed rows of those dates that came by `as_of`: they
    were delivered but not accepted.
    """
    dated = bars.select("symbol", utc_date(F.col("ts")).alias("day"))
    days = materialize(market_days(dated))
    placed = dated.join(F.broadcast(days), "day")  # the calendar
    # A symbol's life begins before its first session and ends after its last one, also where the first or last bar is on no session.
    ends = placed.groupBy("symbol").agg(F.min_by(F.col("number") - F.col("is_session").cast("int"), "day").alias("first"),
                                        (F.max("number") + 1).alias("last"))
    marks = placed.where("is_session").select("symbol", "number").unionByName(
        ends.select("symbol", F.explode(F.array("first", "last")).alias("number")))
    following = F.lead("number").over(Window.partitionBy("symbol").orderBy("number"))
    gaps = marks.withColumn("next", following).where("next > number + 1").select(
        "symbol", F.col("number").alias("gap"), F.explode(F.expr("sequence(number + 1, next - 1)")).alias("number"))
    missed = gaps.join(F.broadcast(days.where("is_session").select("number", "day")), "number")
    sent = (feed.where(F.col("fetched_at") <= ts_lit(as_utc(as_of))).groupBy("symbol", session_date(F.col("session")).alias("day"))
            .agg(F.count("*").alias("rows")))
    return (missed.join(sent, ["symbol", "day"], "left").groupBy("symbol", "gap")
            .agg(F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count("*").alias("sessions"),
                 F.coalesce(F.sum("rows"), F.lit(0)).alias("rejected_rows")).drop("gap"))


def run_missing_sessions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    feed = read_table(spark, root, "bar_feed")
    return missing_sessions(materialize(ingest_history(feed, read_table(spark, root, "listings"), as_of)), feed, as_of)


# DuckDB statement that looks at every symbol on every market session.
MISSING_SESSIONS_SQL = f"""WITH {BARS_CTE},
lives AS (SELECT symbol, min(bar_day) AS first, max(bar_day) AS last FROM bars GROUP BY symbol),
traded AS (SELECT bar_day AS day, count(DISTINCT symbol) AS n FROM bars GROUP BY bar_day),
sessions AS (
  SELECT day FROM traded t WHERE 2 * n > (SELECT count(*) FROM lives l WHERE t.day BETWEEN l.first AND l.last)
),
expected AS (
  SELECT l.symbol, s.day, b.symbol IS NOT NULL AS present
  FROM lives l JOIN sessions s ON s.day BETWEEN l.first AND l.last LEFT JOIN bars b ON b.symbol = l.symbol AND b.bar_day = s.day
),
islands AS (SELECT *, count(*) FILTER (WHERE present) OVER (PARTITION BY symbol ORDER BY day) AS island FROM expected)
SELECT i.symbol, min(i.day) AS gap_start, max(i.day) AS gap_end, count(*) AS sessions,
       CAST(sum((SELECT count(*) FROM scoped f WHERE f.symbol = i.symbol AND f.day = i.day)) AS BIGINT) AS rejected_rows
FROM islands i WHERE NOT present GROUP BY i.symbol, i.island"""
