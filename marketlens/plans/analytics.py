"""Indicator series and the analytics read from the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.signals import (
    band_signal,
    correlation_label,
    macd_trend,
    outperformance,
    price_position,
    rsi_signal,
)
from marketlens.functions.timefns import ts_lit, utc_date
from marketlens.operators.recurrences import add_recurrences
from marketlens.operators.sector import index_return, peer_mean_return, with_index_close
from marketlens.operators.windows import (
    add_moving_averages,
    add_obv,
    add_regime,
    add_returns,
    add_true_range,
    add_volume_features,
    rolling_corr,
)
from marketlens.plans.bars import BARS_CTE, latest_bar
from marketlens.plans.features import in_lookback, load_features, load_inputs
from marketlens.settings import FEATURE_VERSION, as_utc, check_range, days_before
from marketlens.sources.feed import bars_as_double
from marketlens.sources.tables import read_table


def _double_bars(spark: SparkSession, root: str) -> DataFrame:
    bars, _, _ = load_inputs(spark, root)
    return bars_as_double(bars)


# ---- indicator series over each symbol's whole history ----------------------------------

def trend_averages(bars: DataFrame) -> DataFrame:
    df = add_recurrences(add_true_range(add_moving_averages(bars_as_double(bars))))
    return df.select("symbol", "ts", "sma_5", "sma_20", "sma_50", "ema_12", "ema_26", "macd", "macd_signal",
                     "macd_histogram")


def rsi_series(bars: DataFrame) -> DataFrame:
    return add_recurrences(add_true_range(bars_as_double(bars))).select("symbol", "ts", "rsi_14")


def bollinger_bands(bars: DataFrame) -> DataFrame:
    return add_moving_averages(bars_as_double(bars)).select(
        "symbol", "ts", "bollinger_upper", "bollinger_middle", "bollinger_lower")


def average_true_range(bars: DataFrame) -> DataFrame:
    return add_recurrences(add_true_range(bars_as_double(bars))).select("symbol", "ts", "atr_14")


def on_balance_volume(bars: DataFrame) -> DataFrame:
    return add_obv(bars_as_double(bars)).select("symbol", "ts", "obv")


def price_returns(bars: DataFrame) -> DataFrame:
    return add_returns(bars_as_double(bars)).select(
        "symbol", "ts", "returns_1d", "returns_5d", "returns_20d", "volatility_20d")


def volume_features(bars: DataFrame) -> DataFrame:
    return add_volume_features(bars_as_double(bars)).select("symbol", "ts", "volume_sma_20", "volume_ratio")


def index_features(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Relative strength against, and 20-row correlation with, each stock's sector index."""
    base = bars_as_double(bars)
    df = add_returns(with_index_close(base, listings, base))
    df = df.withColumns({
        "relative_strength_sector": F.try_divide(F.col("close"), F.col("index_close")),
        "correlation_index": rolling_corr(F.col("returns_1d"), index_return(), 20),
    })
    return df.select("symbol", "ts", "relative_strength_sector", "correlation_index")


def peer_features(bars: DataFrame, listings: DataFrame, peer_links: DataFrame) -> DataFrame:
    """Mean peer return and its 20-row correlation with the stock's own return."""
    base = bars_as_double(bars)
    df = with_index_close(base, listings, base).join(peer_mean_return(base, peer_links, base), ["symbol", "ts"], "left")
    df = add_returns(df)
    has_index = F.col("has_index_data")
    df = df.withColumn("avg_peer_return", F.when(has_index, F.col("avg_peer_return")))
    df = df.withColumn("correlation_peers",
                       F.when(has_index, rolling_corr(F.col("returns_1d"), F.col("avg_peer_return"), 20)))
    return df.select("symbol", "ts", "avg_peer_return", "correlation_peers")


def regime_series(bars: DataFrame) -> DataFrame:
    df = add_regime(add_returns(add_moving_averages(bars_as_double(bars))))
    return df.select("symbol", "ts", "trend_strength", "regime_classification")


# ---- reads of the stored feature table -------------------------------------------------

def scan_features(features: DataFrame, as_of=None, days_back: float = 730,
                  version: str = FEATURE_VERSION) -> DataFrame:
    """One version over the lookback; a symbol without rows there keeps its whole history.

    The per-symbol test is a window max over the symbol's own rows, not a
    driver-side emptiness check.
    """
    as_of = as_utc(as_of)
    cutoff = ts_lit(days_before(as_of, days_back))
    rows = features.where((F.col("feature_version") == version) & (F.col("ts") <= ts_lit(as_of)))
    rows = rows.withColumn("_newest", F.max("ts").over(Window.partitionBy("symbol")))
    return rows.where((F.col("ts") >= cutoff) | (F.col("_newest") < cutoff)).drop("_newest")


def indicator_series(features: DataFrame, as_of=None, days_back: int = 30, symbol: str | None = None) -> DataFrame:
    check_range("days_back", days_back, 1, 365)
    rows = in_lookback(features, as_utc(as_of), days_back)
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    return rows.select("symbol", "ts", "sma_5", "sma_20", "sma_50", "ema_12", "rsi_14", "macd", "macd_signal",
                       "macd_histogram", "bollinger_upper", "bollinger_middle", "bollinger_lower")


def newest_row(df: DataFrame, columns: list[str]) -> DataFrame:
    """The newest row per symbol, as a grouped max over a struct led by ts."""
    return df.groupBy("symbol").agg(F.max(F.struct("ts", *columns)).alias("r")).select("symbol", "r.*")


def indicator_snapshot(features: DataFrame, bars: DataFrame, as_of=None, days_back: int = 30) -> DataFrame:
    """Newest indicators of each symbol in the lookback beside its current price, with signals."""
    as_of = as_utc(as_of)
    cols = ["rsi_14", "macd", "macd_signal", "bollinger_upper", "bollinger_lower", "sma_5", "sma_20", "sma_50"]
    snap = newest_row(in_lookback(features, as_of, days_back), cols)
    price = latest_bar(bars, as_of).select("symbol", F.col("close").alias("current_price"))
    df = snap.join(price, "symbol", "left")
    p = F.col("current_price")
    return df.select(
        "symbol", "ts", "current_price", "rsi_14", "macd", "macd_signal", "bollinger_upper", "bollinger_lower",
        rsi_signal(F.col("rsi_14")).alias("rsi_signal"),
        macd_trend(F.col("macd"), F.col("macd_signal")).alias("macd_trend"),
        band_signal(p, F.col("bollinger_upper"), F.col("bollinger_lower")).alias("bollinger_signal"),
        price_position(p, F.col("sma_5")).alias("sma_5_position"),
        price_position(p, F.col("sma_20")).alias("sma_20_position"),
        price_position(p, F.col("sma_50")).alias("sma_50_position"),
    )


def current_regime(features: DataFrame, as_of=None) -> DataFrame:
    rows = features.where(F.col("ts") <= ts_lit(as_utc(as_of)))
    return newest_row(rows, ["regime_classification", "trend_strength", "volatility_20d"])


def regime_distribution(features: DataFrame, as_of=None, days_back: int = 30) -> DataFrame:
    """Days and percent per regime over each symbol's rows in the lookback."""
    rows = in_lookback(features, as_utc(as_of), days_back).where(F.col("regime_classification").isNotNull())
    counts = rows.groupBy("symbol", F.col("regime_classification").alias("regime")).agg(
        F.count(F.lit(1)).alias("days"))
    totals = counts.groupBy("symbol").agg(F.sum("days").alias("_total"))
    return (counts.join(totals, "symbol")
            .select("symbol", "regime", "days", (F.lit(100.0) * F.col("days") / F.col("_total")).alias("pct")))


def sector_summary(features: DataFrame, as_of=None, days_back: int = 90) -> DataFrame:
    """Means, newest values, strength labels and out- or under-performance per symbol."""
    check_range("days_back", days_back, 30, 365)
    rows = in_lookback(features, as_utc(as_of), days_back)
    names = {"correlation_index": "correlation_index", "correlation_peers": "correlation_peers",
             "relative_strength_sector": "relative_strength"}
    aggs = []
    for col, short in names.items():
        x = F.col(col).cast("double")
        aggs += [F.avg(x).alias(f"avg_{short}"), F.max_by(x, F.col("ts")).alias(f"current_{short}")]
    df = rows.groupBy("symbol").agg(*aggs)
    return df.select(
        "symbol", "avg_correlation_index", "current_correlation_index", "avg_correlation_peers",
        "current_correlation_peers", "avg_relative_strength", "current_relative_strength",
        correlation_label(F.col("current_correlation_index")).alias("index_label"),
        correlation_label(F.col("current_correlation_peers")).alias("peers_label"),
        outperformance(F.col("current_relative_strength"), F.col("avg_relative_strength")).alias("sector_status"),
    )


def regime_breadth(features: DataFrame, as_of=None) -> DataFrame:
    """Symbols per regime on every day, and their share of that day's symbols."""
    rows = features.where(F.col("ts") <= ts_lit(as_utc(as_of)))
    counts = rows.groupBy("ts", F.col("regime_classification").alias("regime")).agg(
        F.count(F.lit(1)).alias("symbols"))
    totals = counts.groupBy("ts").agg(F.sum("symbols").alias("_total"))
    return counts.join(totals, "ts").select("ts", "regime", "symbols",
                                            (F.col("symbols") / F.col("_total")).alias("share"))


def data_freshness(bars: DataFrame, features: DataFrame, ledger: DataFrame, listings: DataFrame) -> DataFrame:
    """Latest bar and feature time per listed symbol, and the newest forecast creation overall."""
    last_bar = bars.groupBy("symbol").agg(F.max("ts").alias("last_bar_ts"))
    last_feature = features.groupBy("symbol").agg(F.max("ts").alias("last_feature_ts"))
    newest = ledger.agg(F.max("created_at").alias("last_forecast_created_at"))
    return (listings.select("symbol").distinct()
            .join(last_bar, "symbol", "left").join(last_feature, "symbol", "left")
            .crossJoin(F.broadcast(newest))
            .select("symbol", "last_bar_ts", "last_feature_ts", "last_forecast_created_at"))


def date_overlap(features: DataFrame, bars: DataFrame, as_of=None) -> DataFrame:
    """Per symbol with features: shared UTC dates and each side's first and last date."""
    as_of = as_utc(as_of)
    fdays = features.select("symbol", utc_date(F.col("ts")).alias("day")).distinct()
    bdays = bars.where(F.col("ts") <= ts_lit(as_of)).select("symbol", utc_date(F.col("ts")).alias("day")).distinct()
    both = fdays.join(bdays.withColumn("_b", F.lit(True)), ["symbol", "day"], "left")
    fside = both.groupBy("symbol").agg(
        F.count(F.when(F.col("_b"), 1)).alias("overlap_dates"),
        F.min("day").alias("feature_first"), F.max("day").alias("feature_last"))
    bside = bdays.groupBy("symbol").agg(F.min("day").alias("bar_first"), F.max("day").alias("bar_last"))
    return fside.join(bside, "symbol", "left").select(
        "symbol", "overlap_dates", "feature_first", "feature_last", "bar_first", "bar_last")


# ---- entry points over a data folder ---------------------------------------------------

def run_trend_averages(spark: SparkSession, root: str) -> DataFrame:
    return trend_averages(load_inputs(spark, root, reused=False)[0])


def run_rsi_series(spark: SparkSession, root: str) -> DataFrame:
    return rsi_series(load_inputs(spark, root, reused=False)[0])


def run_bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return bollinger_bands(load_inputs(spark, root, reused=False)[0])


def run_average_true_range(spark: SparkSession, root: str) -> DataFrame:
    return average_true_range(load_inputs(spark, root, reused=False)[0])


def run_on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    return on_balance_volume(load_inputs(spark, root, reused=False)[0])


def run_price_returns(spark: SparkSession, root: str) -> DataFrame:
    return price_returns(load_inputs(spark, root, reused=False)[0])


def run_volume_features(spark: SparkSession, root: str) -> DataFrame:
    return volume_features(load_inputs(spark, root, reused=False)[0])


def run_index_features(spark: SparkSession, root: str) -> DataFrame:
    bars, listings, _ = load_inputs(spark, root)
    return index_features(bars, listings)


def run_peer_features(spark: SparkSession, root: str) -> DataFrame:
    return peer_features(*load_inputs(spark, root))


def run_regime_series(spark: SparkSession, root: str) -> DataFrame:
    return regime_series(load_inputs(spark, root, reused=False)[0])


def run_scan_features(spark: SparkSession, root: str, as_of=None, days_back: float = 730) -> DataFrame:
    return scan_features(load_features(spark, root), as_of, days_back)


def run_indicator_series(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    cols = ["sma_5", "sma_20", "sma_50", "ema_12", "rsi_14", "macd", "macd_signal", "macd_histogram",
            "bollinger_upper", "bollinger_middle", "bollinger_lower"]
    return indicator_series(load_features(spark, root, columns=cols), as_of, days_back)


def run_indicator_snapshot(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    inputs = load_inputs(spark, root)
    cols = ["rsi_14", "macd", "macd_signal", "bollinger_upper", "bollinger_lower", "sma_5", "sma_20", "sma_50"]
    return indicator_snapshot(load_features(spark, root, inputs=inputs, columns=cols), inputs[0], as_of)


def run_current_regime(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    cols = ["regime_classification", "trend_strength", "volatility_20d"]
    return current_regime(load_features(spark, root, columns=cols), as_of)


def run_regime_distribution(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return regime_distribution(load_features(spark, root, columns=["regime_classification"]), as_of)


def run_sector_summary(spark: SparkSession, root: str, as_of=None, days_back: int = 90) -> DataFrame:
    cols = ["correlation_index", "correlation_peers", "relative_strength_sector"]
    return sector_summary(load_features(spark, root, columns=cols), as_of, days_back)


def run_regime_breadth(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return regime_breadth(load_features(spark, root, columns=["regime_classification"]), as_of)


def run_data_freshness(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root)
    features = load_features(spark, root, inputs=inputs, columns=["regime_classification"])
    return data_freshness(inputs[0], features, read_table(spark, root, "forecast_ledger"), inputs[1])


def run_date_overlap(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    inputs = load_inputs(spark, root)
    features = load_features(spark, root, inputs=inputs, columns=["regime_classification"])
    return date_overlap(scan_features(features, as_of), inputs[0], as_of)


# ---- DuckDB statements of the window indicators whose arithmetic both engines share ----

SERIES_CTE = """b AS (SELECT symbol, ts, CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low,
                 CAST(close AS DOUBLE) AS close, volume FROM bars)"""

ON_BALANCE_VOLUME_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE}
SELECT symbol, ts, CAST(sum(CASE WHEN close < prev THEN -volume ELSE volume END)
                        OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS BIGINT) AS obv
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM b)"""

PRICE_RETURNS_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE},
r AS (
  SELECT symbol, ts,
    CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1 END AS returns_1d,
    CASE WHEN lag(close, 5) OVER w <> 0 THEN close / lag(close, 5) OVER w - 1 END AS returns_5d,
    CASE WHEN lag(close, 20) OVER w <> 0 THEN close / lag(close, 20) OVER w - 1 END AS returns_20d
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)
SELECT symbol, ts, returns_1d, returns_5d, returns_20d,
  CASE WHEN count(returns_1d) OVER w20 = 20 THEN stddev_samp(returns_1d) OVER w20 END AS volatility_20d
FROM r WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

VOLUME_FEATURES_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE},
v AS (
  SELECT symbol, ts, volume,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(CAST(volume AS DOUBLE)) OVER w20 END AS volume_sma_20
  FROM b WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, volume_sma_20,
  CASE WHEN volume_sma_20 <> 0 THEN CAST(volume AS DOUBLE) / volume_sma_20 END AS volume_ratio
FROM v"""

BOLLINGER_BANDS_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE},
m AS (
  SELECT symbol, ts,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS sd
  FROM b WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, mid + 2.0 * sd AS bollinger_upper, mid AS bollinger_middle, mid - 2.0 * sd AS bollinger_lower FROM m"""

_REGIME_CTE = f"""{BARS_CTE}, {SERIES_CTE},
r AS (
  SELECT symbol, ts,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS s5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS s20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS s50,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r1
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts),
    w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
v AS (
  SELECT *, CASE WHEN count(r1) OVER w20 = 20 THEN stddev_samp(r1) OVER w20 END AS vol
  FROM r WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
m AS (
  SELECT *, CASE WHEN count(vol) OVER w50 = 50 THEN avg(vol) OVER w50 END AS vm,
         CASE WHEN s50 <> 0 THEN abs(s5 - s50) / s50 END AS strength
  FROM v WINDOW w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
regimes AS (
  SELECT symbol, ts, strength AS trend_strength, vol AS volatility_20d,
    CASE WHEN coalesce(s5 > s20 AND s20 > s50, false) AND coalesce(strength > 0.02, false) THEN 'trending_up'
         WHEN coalesce(s5 < s20 AND s20 < s50, false) AND coalesce(strength > 0.02, false) THEN 'trending_down'
         WHEN coalesce(vol > 1.5 * vm, false) THEN 'high_volatility'
         ELSE 'ranging' END AS regime_classification
  FROM m
)"""

REGIME_SERIES_SQL = f"""WITH {_REGIME_CTE}
SELECT symbol, ts, trend_strength, regime_classification FROM regimes"""

CURRENT_REGIME_SQL = f"""WITH {_REGIME_CTE}
SELECT symbol, ts, regime_classification, TRY_CAST(trend_strength AS DECIMAL(6,4)) AS trend_strength,
       TRY_CAST(volatility_20d AS DECIMAL(10,6)) AS volatility_20d
FROM regimes WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1"""

REGIME_DISTRIBUTION_SQL = f"""WITH {_REGIME_CTE},
c AS (
  SELECT symbol, regime_classification AS regime, count(*) AS days FROM regimes
  WHERE ts BETWEEN TIMESTAMPTZ '2026-12-02 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1, 2
)
SELECT symbol, regime, days, 100.0 * days / sum(days) OVER (PARTITION BY symbol) AS pct FROM c"""

REGIME_BREADTH_SQL = f"""WITH {_REGIME_CTE},
c AS (
  SELECT ts, regime_classification AS regime, count(*) AS symbols FROM regimes
  WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1, 2
)
SELECT ts, regime, symbols, CAST(symbols AS DOUBLE) / sum(symbols) OVER (PARTITION BY ts) AS share FROM c"""

INDEX_FEATURES_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE},
s AS (
  SELECT b.symbol, b.ts, b.close, i.close AS index_close
  FROM b LEFT JOIN listings l ON l.symbol = b.symbol
         LEFT JOIN b i ON i.symbol = l.index_symbol AND i.ts = b.ts
),
f AS (
  SELECT *,
    last_value(index_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r1
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
g AS (
  SELECT *, CASE WHEN lag(filled) OVER w <> 0 THEN filled / lag(filled) OVER w - 1 END AS ir
  FROM f WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
p AS (SELECT *, CASE WHEN r1 IS NOT NULL AND ir IS NOT NULL THEN r1 END AS x,
                CASE WHEN r1 IS NOT NULL AND ir IS NOT NULL THEN ir END AS y FROM g),
h AS (
  SELECT symbol, ts, close, index_close, count(x) OVER w20 AS n, covar_samp(x, y) OVER w20 AS cv,
         stddev_samp(x) OVER w20 AS sx, stddev_samp(y) OVER w20 AS sy,
         max(x) OVER w20 <> min(x) OVER w20 AND max(y) OVER w20 <> min(y) OVER w20 AS moving
  FROM p WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, CASE WHEN index_close <> 0 THEN close / index_close END AS relative_strength_sector,
  CASE WHEN n = 20 AND moving AND sx * sy <> 0 THEN cv / (sx * sy) END AS correlation_index
FROM h"""

PEER_FEATURES_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE},
e AS (SELECT DISTINCT symbol, peer FROM peer_links WHERE peer IS NOT NULL),
pp AS (
  SELECT s.symbol, e.peer, s.ts, q.close AS pc
  FROM b s JOIN e ON e.symbol = s.symbol LEFT JOIN b q ON q.symbol = e.peer AND q.ts = s.ts
),
pf AS (
  SELECT *, last_value(pc IGNORE NULLS) OVER (PARTITION BY symbol, peer ORDER BY ts
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM pp
),
pr AS (
  SELECT symbol, ts, CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w - 1 END AS ret
  FROM pf WINDOW w AS (PARTITION BY symbol, peer ORDER BY ts)
),
ap AS (SELECT symbol, ts, avg(ret) AS apr FROM pr GROUP BY symbol, ts),
traded AS (SELECT DISTINCT symbol FROM bars),
s AS (
  SELECT b.symbol, b.ts, b.close,
         coalesce(l.index_symbol IN (SELECT symbol FROM traded), false) AS has_index,
         ap.apr
  FROM b LEFT JOIN listings l ON l.symbol = b.symbol LEFT JOIN ap ON ap.symbol = b.symbol AND ap.ts = b.ts
),
g AS (
  SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r1
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
p AS (SELECT *, CASE WHEN r1 IS NOT NULL AND apr IS NOT NULL THEN r1 END AS x,
                CASE WHEN r1 IS NOT NULL AND apr IS NOT NULL THEN apr END AS y FROM g),
h AS (
  SELECT symbol, ts, has_index, apr, count(x) OVER w20 AS n, covar_samp(x, y) OVER w20 AS cv,
         stddev_samp(x) OVER w20 AS sx, stddev_samp(y) OVER w20 AS sy,
         max(x) OVER w20 <> min(x) OVER w20 AND max(y) OVER w20 <> min(y) OVER w20 AS moving
  FROM p WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, ts, CASE WHEN has_index THEN apr END AS avg_peer_return,
  CASE WHEN has_index AND n = 20 AND moving AND sx * sy <> 0 THEN cv / (sx * sy) END AS correlation_peers
FROM h"""

_SECTOR_CTE = f"""{BARS_CTE}, {SERIES_CTE},
edges AS (SELECT DISTINCT symbol, peer FROM peer_links WHERE peer IS NOT NULL),
peer_rows AS (
  SELECT s.symbol, e.peer, s.ts, q.close AS pc
  FROM b s JOIN edges e ON e.symbol = s.symbol LEFT JOIN b q ON q.symbol = e.peer AND q.ts = s.ts
),
peer_filled AS (
  SELECT *, last_value(pc IGNORE NULLS) OVER (PARTITION BY symbol, peer ORDER BY ts
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM peer_rows
),
peer_ret AS (
  SELECT symbol, ts, CASE WHEN lag(f) OVER w <> 0 THEN f / lag(f) OVER w - 1 END AS ret
  FROM peer_filled WINDOW w AS (PARTITION BY symbol, peer ORDER BY ts)
),
peer_avg AS (SELECT symbol, ts, avg(ret) AS apr FROM peer_ret GROUP BY symbol, ts),
traded AS (SELECT DISTINCT symbol FROM bars),
base AS (
  SELECT b.symbol, b.ts, b.close, i.close AS index_close,
         coalesce(l.index_symbol IN (SELECT symbol FROM traded), false) AS has_index, pa.apr
  FROM b LEFT JOIN listings l ON l.symbol = b.symbol
         LEFT JOIN b i ON i.symbol = l.index_symbol AND i.ts = b.ts
         LEFT JOIN peer_avg pa ON pa.symbol = b.symbol AND pa.ts = b.ts
),
filled AS (
  SELECT *,
    last_value(index_close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fi,
    CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w - 1 END AS r1
  FROM base WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
rets AS (
  SELECT *, CASE WHEN lag(fi) OVER w <> 0 THEN fi / lag(fi) OVER w - 1 END AS ir
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
pairs AS (
  SELECT *, CASE WHEN r1 IS NOT NULL AND ir IS NOT NULL THEN r1 END AS xi,
            CASE WHEN r1 IS NOT NULL AND ir IS NOT NULL THEN ir END AS yi,
            CASE WHEN r1 IS NOT NULL AND apr IS NOT NULL THEN r1 END AS xp,
            CASE WHEN r1 IS NOT NULL AND apr IS NOT NULL THEN apr END AS yp
  FROM rets
),
stats AS (
  SELECT symbol, ts, close, index_close, has_index,
    count(xi) OVER w20 AS ni, covar_samp(xi, yi) OVER w20 AS cvi, stddev_samp(xi) OVER w20 AS sxi,
    stddev_samp(yi) OVER w20 AS syi, max(xi) OVER w20 <> min(xi) OVER w20 AND max(yi) OVER w20 <> min(yi) OVER w20 AS mi,
    count(xp) OVER w20 AS np, covar_samp(xp, yp) OVER w20 AS cvp, stddev_samp(xp) OVER w20 AS sxp,
    stddev_samp(yp) OVER w20 AS syp, max(xp) OVER w20 <> min(xp) OVER w20 AND max(yp) OVER w20 <> min(yp) OVER w20 AS mp
  FROM pairs WINDOW w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
sector AS (
  SELECT symbol, ts,
    TRY_CAST(CASE WHEN index_close <> 0 THEN close / index_close END AS DECIMAL(10,4)) AS relative_strength_sector,
    TRY_CAST(CASE WHEN ni = 20 AND mi AND sxi * syi <> 0 THEN cvi / (sxi * syi) END AS DECIMAL(6,4)) AS correlation_index,
    TRY_CAST(CASE WHEN has_index AND np = 20 AND mp AND sxp * syp <> 0 THEN cvp / (sxp * syp) END AS DECIMAL(6,4))
      AS correlation_peers
  FROM stats
)"""


def _label_sql(col: str) -> str:
    v = f"coalesce(CAST({col} AS DOUBLE), 0.0)"
    return (f"(CASE WHEN abs({v}) > 0.7 THEN 'Strong' WHEN abs({v}) > 0.4 THEN 'Moderate' ELSE 'Weak' END"
            f" || ' ' || CASE WHEN {v} > 0 THEN 'positive' ELSE 'negative' END)")


SECTOR_SUMMARY_SQL = f"""WITH {_SECTOR_CTE},
agg AS (
  SELECT symbol,
    avg(CAST(correlation_index AS DOUBLE)) AS avg_correlation_index,
    arg_max_null(CAST(correlation_index AS DOUBLE), ts) AS current_correlation_index,
    avg(CAST(correlation_peers AS DOUBLE)) AS avg_correlation_peers,
    arg_max_null(CAST(correlation_peers AS DOUBLE), ts) AS current_correlation_peers,
    avg(CAST(relative_strength_sector AS DOUBLE)) AS avg_relative_strength,
    arg_max_null(CAST(relative_strength_sector AS DOUBLE), ts) AS current_relative_strength
  FROM sector
  WHERE ts BETWEEN TIMESTAMPTZ '2026-10-03 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY symbol
)
SELECT symbol, avg_correlation_index, current_correlation_index, avg_correlation_peers, current_correlation_peers,
  avg_relative_strength, current_relative_strength,
  {_label_sql('current_correlation_index')} AS index_label,
  {_label_sql('current_correlation_peers')} AS peers_label,
  CASE WHEN current_relative_strength > avg_relative_strength THEN 'outperforming'
       WHEN current_relative_strength IS NOT NULL AND avg_relative_strength IS NOT NULL THEN 'underperforming'
  END AS sector_status
FROM agg"""

DATA_FRESHNESS_SQL = f"""WITH {BARS_CTE},
last_bar AS (SELECT symbol, max(ts) AS ts FROM bars GROUP BY symbol)
SELECT l.symbol, lb.ts AS last_bar_ts, lb.ts AS last_feature_ts,
  (SELECT max(created_at) FROM forecast_ledger) AS last_forecast_created_at
FROM listings l LEFT JOIN last_bar lb ON lb.symbol = l.symbol"""

DATE_OVERLAP_SQL = f"""WITH {BARS_CTE},
newest AS (SELECT symbol, max(ts) AS m FROM bars GROUP BY symbol),
feat AS (
  SELECT b.symbol, b.bar_day AS day FROM bars b JOIN newest n ON n.symbol = b.symbol
  WHERE b.ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' OR n.m < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT f.symbol, count(*) AS overlap_dates, min(f.day) AS feature_first, max(f.day) AS feature_last,
  (SELECT min(bar_day) FROM bars b WHERE b.symbol = f.symbol) AS bar_first,
  (SELECT max(bar_day) FROM bars b WHERE b.symbol = f.symbol) AS bar_last
FROM feat f GROUP BY f.symbol"""


def _smooth_sql(values: str, alpha: str) -> str:
    """DuckDB: exponential smoothing seeded with the first value, over a list."""
    return f"list_reduce({values}, lambda acc, x: (1.0 - {alpha}) * acc + {alpha} * x)"


_RECURSIVE_CTE = f"""{BARS_CTE}, {SERIES_CTE},
numbered AS (
  SELECT *, row_number() OVER w AS rn, coalesce(close - lag(close) OVER w, 0.0) AS diff,
    greatest(high - low, coalesce(abs(high - lag(close) OVER w), high - low),
             coalesce(abs(low - lag(close) OVER w), high - low)) AS tr
  FROM b WINDOW w AS (PARTITION BY symbol ORDER BY ts)
),
lists AS (
  SELECT *, list(close) OVER upto AS closes,
    list(CASE WHEN diff > 0 THEN diff ELSE 0.0 END) OVER upto AS gains,
    list(CASE WHEN diff < 0 THEN -diff ELSE 0.0 END) OVER upto AS losses,
    avg(tr) OVER first14 AS tr_seed,
    list(CASE WHEN rn > 14 THEN tr END) OVER upto AS later_tr
  FROM numbered
  WINDOW upto AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first14 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
smoothed AS (
  SELECT *,
    {_smooth_sql('closes', 'CAST(2 AS DOUBLE) / CAST(13 AS DOUBLE)')} AS e12,
    {_smooth_sql('closes', 'CAST(2 AS DOUBLE) / CAST(27 AS DOUBLE)')} AS e26,
    {_smooth_sql('gains', 'CAST(1 AS DOUBLE) / CAST(14 AS DOUBLE)')} AS g,
    {_smooth_sql('losses', 'CAST(1 AS DOUBLE) / CAST(14 AS DOUBLE)')} AS l
  FROM lists
),
seeded AS (
  SELECT *, first_value(CASE WHEN rn = 14 THEN tr_seed END IGNORE NULLS) OVER w AS atr_seed,
    list(CASE WHEN rn >= 26 THEN e12 - e26 END) OVER upto AS macd_line
  FROM smoothed
  WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    upto AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
recursive_ind AS (
  SELECT symbol, ts, rn, e12, e26,
    CASE WHEN rn >= 26 THEN e12 - e26 END AS macd_raw,
    CASE WHEN rn >= 26 THEN {_smooth_sql('list_filter(macd_line, lambda x: x IS NOT NULL)', 'CAST(0.2 AS DOUBLE)')} END AS signal_raw,
    CASE WHEN l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + g / l) END AS rsi_raw,
    CASE WHEN rn < 14 THEN 0.0
         ELSE list_reduce(list_prepend(atr_seed, list_filter(later_tr, lambda x: x IS NOT NULL)),
                          lambda acc, x: (1.0 - CAST(1 AS DOUBLE) / CAST(14 AS DOUBLE)) * acc
                                     + CAST(1 AS DOUBLE) / CAST(14 AS DOUBLE) * x) END AS atr_14
  FROM seeded
)"""

TREND_AVERAGES_SQL = f"""WITH {_RECURSIVE_CTE},
avgs AS (
  SELECT symbol, ts,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50
  FROM b WINDOW w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT a.symbol, a.ts, a.sma_5, a.sma_20, a.sma_50,
  CASE WHEN r.rn >= 12 THEN r.e12 END AS ema_12, CASE WHEN r.rn >= 26 THEN r.e26 END AS ema_26,
  r.macd_raw AS macd, CASE WHEN r.rn >= 34 THEN r.signal_raw END AS macd_signal,
  CASE WHEN r.rn >= 34 THEN r.macd_raw - r.signal_raw END AS macd_histogram
FROM avgs a JOIN recursive_ind r ON r.symbol = a.symbol AND r.ts = a.ts"""

RSI_SERIES_SQL = f"""WITH {_RECURSIVE_CTE}
SELECT symbol, ts, CASE WHEN rn >= 14 THEN rsi_raw END AS rsi_14 FROM recursive_ind"""

AVERAGE_TRUE_RANGE_SQL = f"""WITH {_RECURSIVE_CTE}
SELECT symbol, ts, atr_14 FROM recursive_ind"""

STORED_FEATURES_CTE = f"""{_RECURSIVE_CTE.replace(f"{BARS_CTE}, {SERIES_CTE},", "")},
{_SECTOR_CTE.replace(f"{BARS_CTE}, {SERIES_CTE},", "")},
{_REGIME_CTE.replace(f"{BARS_CTE}, {SERIES_CTE},", "")},
rolling AS (
  SELECT symbol, ts,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS sma_50,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_pop(close) OVER w20 END AS sd_20,
    CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1 END AS returns_1d,
    CASE WHEN lag(close, 5) OVER w <> 0 THEN close / lag(close, 5) OVER w - 1 END AS returns_5d,
    CASE WHEN lag(close, 20) OVER w <> 0 THEN close / lag(close, 20) OVER w - 1 END AS returns_20d,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(CAST(volume AS DOUBLE)) OVER w20 END AS volume_sma_20,
    volume,
    sum(CASE WHEN close < lag_close THEN -volume ELSE volume END) OVER upto AS obv
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS lag_close FROM b)
  WINDOW w AS (PARTITION BY symbol ORDER BY ts),
    w5 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w20 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
    w50 AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
    upto AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
stored AS (
  SELECT k.symbol, k.ts, 'v1' AS feature_version,
    TRY_CAST(k.sma_5 AS DECIMAL(12,4)) AS sma_5, TRY_CAST(k.sma_20 AS DECIMAL(12,4)) AS sma_20,
    TRY_CAST(k.sma_50 AS DECIMAL(12,4)) AS sma_50,
    TRY_CAST(CASE WHEN r.rn >= 12 THEN r.e12 END AS DECIMAL(12,4)) AS ema_12,
    TRY_CAST(CASE WHEN r.rn >= 26 THEN r.e26 END AS DECIMAL(12,4)) AS ema_26,
    TRY_CAST(r.macd_raw AS DECIMAL(12,4)) AS macd,
    TRY_CAST(CASE WHEN r.rn >= 34 THEN r.signal_raw END AS DECIMAL(12,4)) AS macd_signal,
    TRY_CAST(CASE WHEN r.rn >= 34 THEN r.macd_raw - r.signal_raw END AS DECIMAL(12,4)) AS macd_histogram,
    TRY_CAST(k.sma_20 + 2.0 * k.sd_20 AS DECIMAL(12,4)) AS bollinger_upper,
    TRY_CAST(k.sma_20 AS DECIMAL(12,4)) AS bollinger_middle,
    TRY_CAST(k.sma_20 - 2.0 * k.sd_20 AS DECIMAL(12,4)) AS bollinger_lower,
    TRY_CAST(r.atr_14 AS DECIMAL(12,4)) AS atr_14,
    TRY_CAST(CASE WHEN r.rn >= 14 THEN r.rsi_raw END AS DECIMAL(8,4)) AS rsi_14,
    CAST(k.obv AS BIGINT) AS obv, TRY_CAST(trunc(k.volume_sma_20) AS BIGINT) AS volume_sma_20,
    TRY_CAST(k.returns_1d AS DECIMAL(10,6)) AS returns_1d, TRY_CAST(k.returns_5d AS DECIMAL(10,6)) AS returns_5d,
    TRY_CAST(k.returns_20d AS DECIMAL(10,6)) AS returns_20d,
    TRY_CAST(g.volatility_20d AS DECIMAL(10,6)) AS volatility_20d,
    TRY_CAST(CASE WHEN k.volume_sma_20 <> 0 THEN CAST(k.volume AS DOUBLE) / k.volume_sma_20 END AS DECIMAL(10,4))
      AS volume_ratio,
    x.relative_strength_sector, x.correlation_index, x.correlation_peers,
    TRY_CAST(g.trend_strength AS DECIMAL(6,4)) AS trend_strength, g.regime_classification
  FROM rolling k JOIN recursive_ind r ON r.symbol = k.symbol AND r.ts = k.ts
    JOIN sector x ON x.symbol = k.symbol AND x.ts = k.ts
    JOIN regimes g ON g.symbol = k.symbol AND g.ts = k.ts
)"""

FEATURE_TABLE_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE}, {STORED_FEATURES_CTE}
SELECT * FROM stored
WHERE ts BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'"""

SCAN_FEATURES_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE}, {STORED_FEATURES_CTE},
newest AS (SELECT symbol, max(ts) AS m FROM stored GROUP BY symbol)
SELECT s.* FROM stored s JOIN newest n ON n.symbol = s.symbol
WHERE s.ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND (s.ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' OR n.m < TIMESTAMPTZ '2025-01-01 00:00:00+00')"""

INDICATOR_SERIES_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE}, {STORED_FEATURES_CTE}
SELECT symbol, ts, sma_5, sma_20, sma_50, ema_12, rsi_14, macd, macd_signal, macd_histogram,
       bollinger_upper, bollinger_middle, bollinger_lower
FROM stored WHERE ts BETWEEN TIMESTAMPTZ '2026-12-02 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'"""

INDICATOR_SNAPSHOT_SQL = f"""WITH {BARS_CTE}, {SERIES_CTE}, {STORED_FEATURES_CTE},
snap AS (
  SELECT * FROM stored WHERE ts BETWEEN TIMESTAMPTZ '2026-12-02 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
),
cur AS (
  SELECT symbol, close AS current_price FROM bars WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
)
SELECT s.symbol, s.ts, c.current_price, s.rsi_14, s.macd, s.macd_signal, s.bollinger_upper, s.bollinger_lower,
  CASE WHEN s.rsi_14 > 70 THEN 'overbought' WHEN s.rsi_14 < 30 THEN 'oversold'
       WHEN s.rsi_14 IS NOT NULL THEN 'neutral' END AS rsi_signal,
  CASE WHEN s.macd > s.macd_signal THEN 'bullish'
       WHEN s.macd IS NOT NULL AND s.macd_signal IS NOT NULL THEN 'bearish' END AS macd_trend,
  CASE WHEN c.current_price IS NULL OR s.bollinger_upper IS NULL OR s.bollinger_lower IS NULL THEN NULL
       WHEN c.current_price > s.bollinger_upper THEN 'overbought'
       WHEN c.current_price < s.bollinger_lower THEN 'oversold' ELSE 'neutral' END AS bollinger_signal,
  CASE WHEN c.current_price > s.sma_5 THEN 'Above'
       WHEN c.current_price IS NOT NULL AND s.sma_5 IS NOT NULL THEN 'Below' END AS sma_5_position,
  CASE WHEN c.current_price > s.sma_20 THEN 'Above'
       WHEN c.current_price IS NOT NULL AND s.sma_20 IS NOT NULL THEN 'Below' END AS sma_20_position,
  CASE WHEN c.current_price > s.sma_50 THEN 'Above'
       WHEN c.current_price IS NOT NULL AND s.sma_50 IS NOT NULL THEN 'Below' END AS sma_50_position
FROM snap s LEFT JOIN cur c ON c.symbol = s.symbol"""
