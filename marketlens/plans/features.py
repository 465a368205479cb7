"""The feature pipeline: bars to 25 technical, price, volume, sector and regime features.

One lazy plan: join the sector inputs onto the bars, exchange them by symbol,
then compute the rolling features and the recursive indicators of each series in
one grouped pandas pass.  Features are computed over each
symbol's whole history and only then filtered to the requested lookback, so
warm-up rows never overwrite good values and future bars never change the past.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.numeric import to_decimal, truncate_long
from marketlens.functions.timefns import ts_lit
from marketlens.operators.rolling import add_series_features
from marketlens.operators.sector import peer_mean_return, with_index_close
from marketlens.operators.windows import add_obv
from marketlens.session import materialize
from marketlens.settings import FEATURE_VERSION, as_utc, days_before
from marketlens.sources.feed import bars_as_double, ingest_history
from marketlens.sources.schemas import FEATURE_DECIMALS, FEATURE_DECIMALS_TAIL, FEATURE_LONGS, FEATURES
from marketlens.sources.tables import read_table

TECHNICAL = ["sma_5", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal", "macd_histogram",
             "bollinger_upper", "bollinger_middle", "bollinger_lower", "atr_14", "rsi_14", "obv"]
FEATURE_COLUMNS = [f.name for f in FEATURES.fields][3:]


RECURSIVE = {"ema_12", "ema_26", "macd", "macd_signal", "macd_histogram", "rsi_14", "atr_14"}
SECTOR = {"relative_strength_sector", "correlation_index", "correlation_peers"}


def feature_frame(bars: DataFrame, listings: DataFrame, peer_links: DataFrame,
                  with_peers: bool = True, columns: list[str] | None = None, symbols: DataFrame | None = None) -> DataFrame:
    """Features as doubles for every bar of every symbol.

    With `symbols`, only theirs; all others only serve as index or peer.

    `columns` names the features a caller needs; the sector joins and the
    recurrence pass run only when one of their features is needed, since
    column pruning cannot reach through the grouped pandas pass.
    """
    need = set(columns or FEATURE_COLUMNS)
    sector = bool(need & SECTOR)
    base = bars_as_double(bars)
    df = own = base if symbols is None else base.join(symbols, "symbol", "left_semi")
    if sector:
        df = with_index_close(own, listings, base)
        if with_peers and "correlation_peers" in need:
            df = df.join(peer_mean_return(own, peer_links, base), ["symbol", "ts"], "left")
        else:
            df = df.withColumn("avg_peer_return", F.lit(None).cast("double"))
        df = df.withColumn("avg_peer_return", F.when(F.col("has_index_data"), F.col("avg_peer_return")))
    return add_series_features(add_obv(df), sector, recursive=bool(need & RECURSIVE))


def stored_features(frame: DataFrame, version: str = FEATURE_VERSION, columns: list[str] | None = None) -> DataFrame:
    """Typed feature rows: decimals rounded half up to their scale, obv and mean volume truncated."""
    need = set(columns or FEATURE_COLUMNS)
    cols = [F.col("symbol"), F.col("ts"), F.lit(version).alias("feature_version")]
    cols += [to_decimal(F.col(n), p, s).alias(n) for n, p, s in FEATURE_DECIMALS if n in need]
    cols += [truncate_long(F.col(n)).alias(n) for n in FEATURE_LONGS if n in need]
    cols += [to_decimal(F.col(n), p, s).alias(n) for n, p, s in FEATURE_DECIMALS_TAIL if n in need]
    if "regime_classification" in need:
        cols += [F.col("regime_classification")]
    return frame.select(*cols)


def in_lookback(df: DataFrame, as_of: datetime, days_back: float | None, column: str = "ts") -> DataFrame:
    """Rows with as_of - days_back <= column <= as_of (no lower bound when days_back is None)."""
    cond = F.col(column) <= ts_lit(as_of)
    if days_back is not None:
        cond = cond & (F.col(column) >= ts_lit(days_before(as_of, days_back)))
    return df.where(cond)


def feature_table(bars: DataFrame, listings: DataFrame, peer_links: DataFrame,
                  as_of: datetime | str | None = None, days_back: float | None = 365,
                  version: str = FEATURE_VERSION, columns: list[str] | None = None) -> DataFrame:
    """Stored feature rows of bars within the lookback, computed from full history.

    `columns` limits the result to some features (all by default).
    """
    as_of = as_utc(as_of)
    frame = feature_frame(bars, listings, peer_links, columns=columns)
    return in_lookback(stored_features(frame, version, columns), as_of, days_back)


def load_inputs(spark: SparkSession, root: str, as_of: datetime | None = None,
                reused: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bars (the default historical load), listings and peer links of a data folder.

    With `reused`, the loaded bars are written once to the shared folder, as the
    stored bars table they stand for, so that plans joining bars to bars scan
    them once; a plan that reads them once passes False.
    """
    listings = read_table(spark, root, "listings")
    bars = ingest_history(read_table(spark, root, "bar_feed"), listings, as_of)
    if reused:
        bars = materialize(bars)
    return bars, listings, read_table(spark, root, "peer_links")


def load_features(spark: SparkSession, root: str, as_of: datetime | None = None,
                  days_back: float | None = None, version: str = FEATURE_VERSION,
                  inputs: tuple[DataFrame, DataFrame, DataFrame] | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """The stored feature table rebuilt from a data folder (whole history by default).

    Pass `inputs` (bars, listings, peer links) when the caller has loaded them
    already, and `columns` when only some features are read.
    """
    as_of = as_utc(as_of)
    bars, listings, peers = inputs or load_inputs(spark, root)
    return feature_table(bars, listings, peers, as_of, days_back, version, columns)


def run_feature_table(spark: SparkSession, root: str, as_of=None, days_back: float | None = 365,
                      version: str = FEATURE_VERSION) -> DataFrame:
    bars, listings, peers = load_inputs(spark, root)
    return feature_table(bars, listings, peers, as_of, days_back, version)
