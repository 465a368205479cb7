"""Vendor bar feed: validation, quarantine and the historical bar load.

The feed delivers the same session several times (bulk loads, intraday polls,
late corrections, exact replays) with dirty values.  The load keeps one bar
per symbol and trading date: the newest accepted delivery wins.  Dedup is a
grouped max over a struct, so Spark combines map-side before the shuffle and
a symbol that holds a third of all rows costs no single hot task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import nan_to_null, to_decimal
from marketlens.functions.timefns import ts_lit, utc_midnight
from marketlens.settings import as_utc, days_before

# A session is a real date, optionally with a midnight time and an exchange offset.
SESSION_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]00:00:00([+-][0-9]{2}:[0-9]{2})?)?$"
PRICE_LIMIT = 1e8
LONG_LIMIT = 9.223372036854775807e18
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "adjusted_close", "volume", "source"]


def session_date(session: Column) -> Column:
    """Trading date written in the session text, NULL when the text is not a valid session."""
    text = F.trim(session)
    return F.when(text.rlike(SESSION_PATTERN), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def _is_missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def reject_reason(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Feed rows with `reason` (NULL when accepted) and the parsed trading date `day`.

    Reasons, first match: unknown_symbol, bad_session, missing_value, out_of_range.
    """
    known = listings.select("symbol").distinct().withColumn("_listed", F.lit(True))
    rows = feed.join(known, "symbol", "left")
    day = session_date(F.col("session"))
    missing = _is_missing(F.col("volume"))
    for name in PRICE_COLUMNS:
        missing = missing | _is_missing(F.col(name))
    out_of_range = F.abs(F.col("volume")) >= F.lit(LONG_LIMIT)
    for name in PRICE_COLUMNS + ["adj_close"]:
        out_of_range = out_of_range | (F.abs(nan_to_null(F.col(name))) >= F.lit(PRICE_LIMIT))
    reason = (
        F.when(F.col("_listed").isNull(), "unknown_symbol")
        .when(day.isNull(), "bad_session")
        .when(missing, "missing_value")
        .when(F.coalesce(out_of_range, F.lit(False)), "out_of_range")
    )
    return rows.withColumn("day", day).withColumn("reason", reason).drop("_listed")


def _in_scope(feed: DataFrame, as_of: datetime) -> DataFrame:
    return feed.where(F.col("fetched_at") <= ts_lit(as_of))


def quarantine_bars(feed: DataFrame, listings: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Every in-scope feed row that the load rejects, with the first reason that applies."""
    as_of = as_utc(as_of)
    checked = reject_reason(_in_scope(feed, as_of), listings)
    return checked.where(F.col("reason").isNotNull()).select("symbol", "session", "fetched_at", "source", "reason")


def accepted_rows(feed: DataFrame, listings: DataFrame, as_of: datetime) -> DataFrame:
    """Accepted feed rows keyed by (symbol, ts), ts being the trading date at 00:00 UTC."""
    checked = reject_reason(_in_scope(feed, as_of), listings)
    return (checked.where(F.col("reason").isNull())
            .withColumn("ts", utc_midnight(F.col("day")))
            .drop("reason", "day"))


def newest_delivery(rows: DataFrame) -> DataFrame:
    """One row per (symbol, ts): latest fetched_at, then greater close, then volume."""
    winner = F.max(F.struct(
        F.col("fetched_at"), F.col("close"), F.col("volume"), F.col("open"), F.col("high"),
        F.col("low"), nan_to_null(F.col("adj_close")).alias("adj_close"), F.col("source"),
    )).alias("w")
    return rows.groupBy("symbol", "ts").agg(winner).select("symbol", "ts", "w.*")


def to_bars(rows: DataFrame) -> DataFrame:
    """Typed bar rows: prices rounded half up to 4 places, volume truncated."""
    return rows.select(
        "symbol", "ts",
        *[to_decimal(F.col(c), 12, 4).alias(c) for c in PRICE_COLUMNS],
        to_decimal(F.col("adj_close"), 12, 4).alias("adjusted_close"),
        F.col("volume").cast("double").try_cast("long").alias("volume"),
        "source",
    )


def ingest_history(feed: DataFrame, listings: DataFrame, as_of: datetime | str | None = None,
                   years_back: int | None = 10) -> DataFrame:
    """Validated bars, one per symbol and trading date, the newest delivery winning.

    Keeps sessions in [as_of - 365 * years_back days, as_of]; `years_back=None`
    keeps every session up to `as_of`.
    """
    as_of = as_utc(as_of)
    rows = accepted_rows(feed, listings, as_of)
    window = F.col("ts") <= ts_lit(as_of)
    if years_back is not None:
        window = window & (F.col("ts") >= ts_lit(days_before(as_of, 365 * years_back)))
    return to_bars(newest_delivery(rows.where(window)))


def bars_as_double(bars: DataFrame) -> DataFrame:
    """Bars with prices and volume as doubles, for computing."""
    return bars.select(
        "symbol", "ts", *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("long").alias("volume"),
    )
