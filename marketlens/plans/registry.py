"""Model registry, performance snapshot and chart pattern queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.features import in_lookback
from marketlens.settings import BOOSTED_MODEL_NAME, as_utc, check_range, days_before
from marketlens.functions.timefns import ts_lit
from marketlens.sources.tables import read_table

AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"


def top_features(registry: DataFrame, k: int = 10) -> DataFrame:
    """The k largest importances of every model with a map; ties by input name, byte order."""
    entries = registry.where(F.col("feature_importance").isNotNull()).select(
        "model_name", "model_version", F.explode("feature_importance").alias("feature", "importance"))
    w = Window.partitionBy("model_name", "model_version").orderBy(F.col("importance").desc(), F.col("feature"))
    return (entries.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("model_name", "model_version", F.col("rank").cast("int"), "feature", "importance"))


TOP_FEATURES_SQL = """SELECT model_name, model_version, CAST(rank AS INTEGER) AS rank, feature, importance FROM (
  SELECT model_name, model_version, e.key AS feature, e.value AS importance,
         row_number() OVER (PARTITION BY model_name, model_version ORDER BY e.value DESC, e.key) AS rank
  FROM (SELECT model_name, model_version, unnest(map_entries(feature_importance)) AS e
        FROM model_registry WHERE feature_importance IS NOT NULL))
WHERE rank <= 10"""


def importance_lookup(registry: DataFrame, model_name: str = BOOSTED_MODEL_NAME, model_version: str = "v1.1") -> DataFrame:
    """Importance entries and training time of exactly one model; empty when absent."""
    one = registry.where((F.col("model_name") == model_name) & (F.col("model_version") == model_version))
    return one.select(F.explode("feature_importance").alias("feature", "importance"), "trained_at")


IMPORTANCE_LOOKUP_SQL = """SELECT e.key AS feature, e.value AS importance, trained_at FROM (
  SELECT unnest(map_entries(feature_importance)) AS e, trained_at FROM model_registry
  WHERE model_name = 'boosted_close' AND model_version = 'v1.1' AND feature_importance IS NOT NULL)"""


def model_status(registry: DataFrame) -> DataFrame:
    """One row: active models, how many serve production, and the list of active models."""
    active = registry.where(F.col("status") == "active")
    item = F.struct("model_name", "model_version", "model_type", "is_production")
    return active.agg(
        F.count(F.lit(1)).alias("active_models"),
        F.count(F.when(F.col("is_production"), 1)).alias("production_models"),
        F.sort_array(F.collect_list(item)).alias("models"))


MODEL_STATUS_SQL = """SELECT count(*) AS active_models, count(*) FILTER (WHERE is_production) AS production_models,
  coalesce(list({'model_name': model_name, 'model_version': model_version, 'model_type': model_type,
                 'is_production': is_production} ORDER BY model_name, model_version), []) AS models
FROM model_registry WHERE status = 'active'"""


def performance_history(snapshots: DataFrame, as_of=None, days_back: int = 30, model_name: str | None = None) -> DataFrame:
    """Snapshots calculated in the lookback, repeated ones included, values as stored."""
    check_range("days_back", days_back, 7, 365)
    rows = in_lookback(snapshots, as_utc(as_of), days_back, "calculated_at")
    if model_name is not None:
        rows = rows.where(F.col("model_name") == model_name)
    return rows.select("id", "calculated_at", "model_name", "model_version", "rmse", "mae", "mape",
                       "directional_accuracy", "paper_pnl", "sharpe_ratio")


PERFORMANCE_HISTORY_SQL = f"""SELECT id, calculated_at, model_name, model_version, rmse, mae, mape,
  directional_accuracy, paper_pnl, sharpe_ratio FROM perf_snapshots
WHERE calculated_at >= {AS_OF_SQL} - INTERVAL 30 DAY AND calculated_at <= {AS_OF_SQL}"""


def performance_summary(snapshots: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Per model version over snapshots newer than `days`: mean errors, hit rate, profit, Sharpe, count."""
    as_of = as_utc(as_of)
    rows = snapshots.where(F.col("calculated_at") > ts_lit(days_before(as_of, days)))
    def mean(c: str) -> F.Column:
        return F.avg(F.col(c).cast("double"))
    return rows.groupBy("model_name", "model_version").agg(
        mean("rmse").alias("avg_rmse"), mean("mae").alias("avg_mae"),
        mean("directional_accuracy").alias("avg_directional_accuracy"),
        mean("paper_pnl").alias("avg_paper_pnl"), mean("sharpe_ratio").alias("avg_sharpe_ratio"),
        F.count(F.lit(1)).alias("snapshots"))


PERFORMANCE_SUMMARY_SQL = f"""SELECT model_name, model_version, avg(CAST(rmse AS DOUBLE)) AS avg_rmse,
  avg(CAST(mae AS DOUBLE)) AS avg_mae, avg(CAST(directional_accuracy AS DOUBLE)) AS avg_directional_accuracy,
  avg(CAST(paper_pnl AS DOUBLE)) AS avg_paper_pnl, avg(CAST(sharpe_ratio AS DOUBLE)) AS avg_sharpe_ratio,
  count(*) AS snapshots
FROM perf_snapshots WHERE calculated_at > {AS_OF_SQL} - INTERVAL 30 DAY
GROUP BY model_name, model_version"""


def pattern_lookup(patterns: DataFrame, as_of=None, days_back: int = 30, symbol: str | None = None,
                   pattern_type: str | None = None) -> DataFrame:
    """Patterns detected in the lookback; filters match exactly (case and spaces matter)."""
    check_range("days_back", days_back, 1, 365)
    rows = in_lookback(patterns, as_utc(as_of), days_back, "detected_at")
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    if pattern_type is not None:
        rows = rows.where(F.col("pattern_type") == pattern_type)
    return rows.select("id", "symbol", "detected_at", "pattern_type", "pattern_start", "pattern_end",
                       "confidence", "signal", "strength", "description")


PATTERN_LOOKUP_SQL = f"""SELECT id, symbol, detected_at, pattern_type, pattern_start, pattern_end, confidence,
  signal, strength, description FROM chart_patterns
WHERE detected_at >= {AS_OF_SQL} - INTERVAL 30 DAY AND detected_at <= {AS_OF_SQL}"""


def run_top_features(spark: SparkSession, root: str) -> DataFrame:
    return top_features(read_table(spark, root, "model_registry"))


def run_importance_lookup(spark: SparkSession, root: str) -> DataFrame:
    return importance_lookup(read_table(spark, root, "model_registry"))


def run_model_status(spark: SparkSession, root: str) -> DataFrame:
    return model_status(read_table(spark, root, "model_registry"))


def run_performance_history(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    return performance_history(read_table(spark, root, "perf_snapshots"), as_of, days_back)


def run_performance_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return performance_summary(read_table(spark, root, "perf_snapshots"), as_of)


def run_pattern_lookup(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    return pattern_lookup(read_table(spark, root, "chart_patterns"), as_of, days_back)
