"""Per-symbol rolling indicators built from native window functions.

Every window is partitioned by symbol and ordered by ts, so one exchange by
symbol serves them all.  A daily series holds at most one row per calendar
day, so a partition's size is bounded by the calendar, not by the data volume.
Frames count rows; a rolling value appears only once its frame is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "symbol"
ORDER = "ts"


def series(*keys: str) -> WindowSpec:
    return Window.partitionBy(*(keys or (KEY,))).orderBy(ORDER)


def last_rows(n: int, *keys: str) -> WindowSpec:
    """Frame of the current row and the n - 1 rows before it."""
    return series(*keys).rowsBetween(-(n - 1), 0)


def running(*keys: str) -> WindowSpec:
    return series(*keys).rowsBetween(Window.unboundedPreceding, 0)


def full(n: int, values: Column, result: Column, *keys: str) -> Column:
    """`result` over the last n rows, NULL unless all n values are present."""
    return F.when(F.count(values).over(last_rows(n, *keys)) == n, result.over(last_rows(n, *keys)))


def rolling_mean(c: str, n: int, *keys: str) -> Column:
    return full(n, F.col(c), F.avg(c), *keys)


def rolling_corr(x: Column, y: Column, n: int, *keys: str) -> Column:
    """Pearson correlation over the last n rows.

    NULL unless all n pairs are present, and NULL when either side is constant.
    Written with covariance and deviations because `corr` fails on a constant window.
    """
    w = last_rows(n, *keys)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    moving = (F.max(xs).over(w) != F.min(xs).over(w)) & (F.max(ys).over(w) != F.min(ys).over(w))
    corr = F.try_divide(F.covar_samp(xs, ys).over(w), F.stddev_samp(xs).over(w) * F.stddev_samp(ys).over(w))
    return F.when((F.count(xs).over(w) == n) & moving, corr)


def pct_change(c: Column, k: int = 1, *keys: str) -> Column:
    """c / c k rows earlier - 1; NULL before row k + 1 or when the earlier value is 0."""
    return F.try_divide(c, F.lag(c, k).over(series(*keys))) - F.lit(1.0)


def add_moving_averages(df: DataFrame) -> DataFrame:
    """sma_5, sma_20, sma_50 and the 20-row Bollinger bands of the close."""
    mid = rolling_mean("close", 20)
    sd = full(20, F.col("close"), F.stddev_pop("close"))
    return (df.withColumns({
        "sma_5": rolling_mean("close", 5),
        "sma_20": mid,
        "sma_50": rolling_mean("close", 50),
        "_sd20": sd,
    }).withColumns({
        "bollinger_upper": F.col("sma_20") + F.lit(2.0) * F.col("_sd20"),
        "bollinger_middle": F.col("sma_20"),
        "bollinger_lower": F.col("sma_20") - F.lit(2.0) * F.col("_sd20"),
    }).drop("_sd20"))


def add_returns(df: DataFrame) -> DataFrame:
    """returns_1d, returns_5d, returns_20d over rows and the 20-row sample volatility."""
    close = F.col("close")
    df = df.withColumns({
        "returns_1d": pct_change(close, 1),
        "returns_5d": pct_change(close, 5),
        "returns_20d": pct_change(close, 20),
    })
    return df.withColumn("volatility_20d", full(20, F.col("returns_1d"), F.stddev_samp("returns_1d")))


def add_volume_features(df: DataFrame) -> DataFrame:
    """20-row mean volume including the current row, and volume over that mean."""
    df = df.withColumn("volume_sma_20", full(20, F.col("volume"), F.avg(F.col("volume").cast("double"))))
    return df.withColumn("volume_ratio", F.try_divide(F.col("volume").cast("double"), F.col("volume_sma_20")))


def add_obv(df: DataFrame) -> DataFrame:
    """Running on-balance volume in exact integers: subtract on a falling close, else add."""
    prev = F.lag("close").over(series())
    signed = F.when(F.col("close") < prev, -F.col("volume")).otherwise(F.col("volume"))
    return df.withColumn("obv", F.sum(signed).over(running()))


def add_true_range(df: DataFrame) -> DataFrame:
    """True range; high - low on a symbol's first row."""
    prev = F.lag("close").over(series())
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - prev), F.abs(F.col("low") - prev))
    return df.withColumn("true_range", tr)


def add_regime(df: DataFrame, trend_threshold: float = 0.02, volatility_multiple: float = 1.5) -> DataFrame:
    """Trend strength and the regime label; needs the averages and volatility.

    First match: trending_up, trending_down, high_volatility, else ranging.
    """
    s5, s20, s50 = F.col("sma_5"), F.col("sma_20"), F.col("sma_50")
    strength = F.try_divide(F.abs(s5 - s50), s50)
    up = F.coalesce((s5 > s20) & (s20 > s50), F.lit(False))
    down = F.coalesce((s5 < s20) & (s20 < s50), F.lit(False))
    vol_mean = rolling_mean("volatility_20d", 50)
    df = df.withColumns({"trend_strength": strength, "_vm": vol_mean})
    label = (F.when(up & (F.col("trend_strength") > trend_threshold), "trending_up")
             .when(down & (F.col("trend_strength") > trend_threshold), "trending_down")
             .when(F.col("volatility_20d") > volatility_multiple * F.col("_vm"), "high_volatility")
             .otherwise("ranging"))
    return df.withColumn("regime_classification", label).drop("_vm")
