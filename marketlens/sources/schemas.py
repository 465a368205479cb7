"""Fixed schemas of the raw inputs and of the stored tables.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])

PRICE = DecimalType(12, 4)

BAR_FEED = _schema(
    ("symbol", StringType()), ("session", StringType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()), ("close", DoubleType()),
    ("adj_close", DoubleType()), ("volume", DoubleType()),
    ("source", StringType()), ("fetched_at", TimestampType()),
)

LISTINGS = _schema(
    ("symbol", StringType()), ("name", StringType()), ("category", StringType()),
    ("is_active", BooleanType()), ("index_symbol", StringType()), ("created_at", TimestampType()),
)

PEER_LINKS = _schema(("symbol", StringType()), ("peer", StringType()))

FORECAST_LEDGER = _schema(
    ("id", StringType()), ("symbol", StringType()),
    ("prediction_timestamp", TimestampType()), ("target_timestamp", TimestampType()),
    ("predicted_price", PRICE), ("confidence_lower", PRICE), ("confidence_upper", PRICE),
    ("confidence_level", DecimalType(4, 2)), ("predicted_direction", StringType()),
    ("direction_probability", DecimalType(5, 4)),
    ("model_name", StringType()), ("model_version", StringType()), ("feature_version", StringType()),
    ("actual_price", PRICE), ("prediction_error", PRICE), ("direction_correct", BooleanType()),
    ("created_at", TimestampType()), ("updated_at", TimestampType()),
)

MODEL_REGISTRY = _schema(
    ("id", StringType()), ("model_name", StringType()), ("model_version", StringType()),
    ("model_type", StringType()), ("trained_at", TimestampType()),
    ("training_data_start", TimestampType()), ("training_data_end", TimestampType()),
    ("training_samples", IntegerType()), ("hyperparameters", StringType()),
    ("train_rmse", DecimalType(12, 6)), ("train_mae", DecimalType(12, 6)),
    ("val_rmse", DecimalType(12, 6)), ("val_mae", DecimalType(12, 6)),
    ("train_r2", DecimalType(6, 4)), ("val_r2", DecimalType(6, 4)),
    ("directional_accuracy", DecimalType(5, 4)),
    ("feature_importance", MapType(StringType(), DoubleType())),
    ("status", StringType()), ("is_production", BooleanType()), ("created_at", TimestampType()),
)

PERF_SNAPSHOTS = _schema(
    ("id", StringType()), ("calculated_at", TimestampType()),
    ("period_start", TimestampType()), ("period_end", TimestampType()),
    ("model_name", StringType()), ("model_version", StringType()),
    ("rmse", DecimalType(12, 6)), ("mae", DecimalType(12, 6)), ("mape", DecimalType(8, 4)),
    ("total_predictions", IntegerType()), ("correct_direction", IntegerType()),
    ("directional_accuracy", DecimalType(5, 4)), ("win_rate", DecimalType(5, 4)),
    ("paper_trades", IntegerType()), ("paper_pnl", DecimalType(15, 4)),
    ("sharpe_ratio", DecimalType(8, 4)), ("max_drawdown", DecimalType(8, 4)),
    ("created_at", TimestampType()),
)

CHART_PATTERNS = _schema(
    ("id", StringType()), ("symbol", StringType()), ("detected_at", TimestampType()),
    ("pattern_type", StringType()), ("pattern_start", TimestampType()), ("pattern_end", TimestampType()),
    ("confidence", DecimalType(5, 4)), ("strength", DecimalType(5, 4)),
    ("description", StringType()), ("parameters", StringType()), ("signal", StringType()),
    ("created_at", TimestampType()),
)

RUN_LOGS = _schema(
    ("id", StringType()), ("ts", TimestampType()), ("job_type", StringType()), ("job_id", StringType()),
    ("status", StringType()), ("message", StringType()), ("details", StringType()),
    ("execution_time_ms", IntegerType()), ("created_at", TimestampType()),
)

RAW_TABLES = {
    "bar_feed": BAR_FEED,
    "listings": LISTINGS,
    "peer_links": PEER_LINKS,
    "forecast_ledger": FORECAST_LEDGER,
    "model_registry": MODEL_REGISTRY,
    "perf_snapshots": PERF_SNAPSHOTS,
    "chart_patterns": CHART_PATTERNS,
    "run_logs": RUN_LOGS,
}

# Stored bars: one validated bar per symbol and trading date (00:00 UTC).
BARS = _schema(
    ("symbol", StringType()), ("ts", TimestampType()),
    ("open", PRICE), ("high", PRICE), ("low", PRICE), ("close", PRICE),
    ("adjusted_close", PRICE), ("volume", LongType()), ("source", StringType()),
)

# Stored features: name, precision and scale of every numeric column, in order.
FEATURE_DECIMALS = [
    ("sma_5", 12, 4), ("sma_20", 12, 4), ("sma_50", 12, 4), ("ema_12", 12, 4), ("ema_26", 12, 4),
    ("macd", 12, 4), ("macd_signal", 12, 4), ("macd_histogram", 12, 4),
    ("bollinger_upper", 12, 4), ("bollinger_middle", 12, 4), ("bollinger_lower", 12, 4),
    ("atr_14", 12, 4), ("rsi_14", 8, 4),
]
FEATURE_LONGS = ["obv", "volume_sma_20"]
FEATURE_DECIMALS_TAIL = [
    ("returns_1d", 10, 6), ("returns_5d", 10, 6), ("returns_20d", 10, 6), ("volatility_20d", 10, 6),
    ("volume_ratio", 10, 4), ("relative_strength_sector", 10, 4),
    ("correlation_index", 6, 4), ("correlation_peers", 6, 4), ("trend_strength", 6, 4),
]

FEATURES = StructType(
    [StructField("symbol", StringType()), StructField("ts", TimestampType()),
     StructField("feature_version", StringType())]
    + [StructField(n, DecimalType(p, s)) for n, p, s in FEATURE_DECIMALS]
    + [StructField(n, LongType()) for n in FEATURE_LONGS]
    + [StructField(n, DecimalType(p, s)) for n, p, s in FEATURE_DECIMALS_TAIL]
    + [StructField("regime_classification", StringType())]
)

QUARANTINE = _schema(
    ("symbol", StringType()), ("session", StringType()), ("fetched_at", TimestampType()),
    ("source", StringType()), ("reason", StringType()),
)

JOB_LOG = _schema(
    ("id", StringType()), ("ts", TimestampType()), ("job_type", StringType()), ("job_id", StringType()),
    ("status", StringType()), ("message", StringType()), ("details", StringType()),
    ("execution_time_ms", IntegerType()), ("created_at", TimestampType()),
)

OHLCV_STRUCT = ArrayType(StructType([
    StructField("ts", TimestampType()), StructField("open", PRICE), StructField("high", PRICE),
    StructField("low", PRICE), StructField("close", PRICE), StructField("volume", LongType()),
]))

__all__ = [name for name in dir() if name.isupper()] + ["DateType"]
