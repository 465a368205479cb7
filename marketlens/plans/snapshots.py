"""Weekly accuracy snapshots of every model version, computed from the forecast ledger and kept in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlens.functions.timefns import ts_lit
from marketlens.operators.ledger import hit_rate, settle
from marketlens.plans.features import load_inputs
from marketlens.plans.ledger import AS_OF_SQL, SETTLE_FORECASTS_SQL
from marketlens.session import scratch_path
from marketlens.settings import as_utc
from marketlens.sources.schemas import PERF_SNAPSHOTS
from marketlens.sources.store import PARTITION, month_of, upsert
from marketlens.sources.tables import read_table

WEEK = 7 * 86400
FIRST_MONDAY = 4 * 86400  # 1970-01-05 in seconds since the epoch
METRICS = ["directional_accuracy", "rmse", "mae", "mape"]
SNAPSHOT_COLUMNS = ["model_name", "model_version", "period_start", "period_end", "calculated_at", "total_predictions",
                    "correct_direction", *METRICS]
# The columns that the performance reports read, with metrics in full precision.
STORED_SNAPSHOTS = StructType(
    [StructField(f.name, DoubleType() if f.name in METRICS else f.dataType) for f in PERF_SNAPSHOTS.fields]
    + [StructField(PARTITION, StringType())])


def week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week that holds `ts`, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor((F.unix_seconds(ts) - FIRST_MONDAY) / WEEK) * WEEK + FIRST_MONDAY)


def weekly_snapshots(ledger: DataFrame, as_of=None) -> DataFrame:
    """Error and hit rate per model version and week of the target, for weeks that ended by `as_of`.

    `ledger` is settled.  A week counts once it has a forecast, settled or not;
    a metric without values is NULL.  The ledger is summed before the shuffle, so
    what moves grows with model versions and weeks, not with forecasts.
    """
    as_of = as_utc(as_of)
    error, actual = F.col("prediction_error").cast("double"), F.col("actual_price").cast("double")
    start = week_start(F.col("target_timestamp"))
    end = F.timestamp_seconds(F.unix_seconds("period_start") + WEEK)
    return (ledger.withColumn("period_start", start).withColumn("period_end", end)
            .where(F.col("period_end") <= ts_lit(as_of))
            .groupBy("model_name", "model_version", "period_start", "period_end")
            .agg(F.count("actual_price").cast("int").alias("total_predictions"),
                 F.count_if(F.col("direction_correct")).cast("int").alias("correct_direction"),
                 hit_rate(F.col("direction_correct")).alias("directional_accuracy"),
                 F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                 (100 * F.avg(F.when(actual != 0, F.abs(error) / actual))).alias("mape"))
            .withColumn("calculated_at", ts_lit(as_of)).select(*SNAPSHOT_COLUMNS))


PERFORMANCE_SNAPSHOTS_SQL = f"""WITH settled AS ({SETTLE_FORECASTS_SQL}),
rows AS (
  SELECT l.model_name, l.model_version, s.actual_price, s.direction_correct,
         CAST(s.prediction_error AS DOUBLE) AS e, CAST(s.actual_price AS DOUBLE) AS actual,
         floor((epoch(l.target_timestamp) - 345600) / 604800) * 604800 + 345600 AS monday
  FROM forecast_ledger l JOIN settled s ON s.id = l.id
)
SELECT model_name, model_version, to_timestamp(monday) AS period_start, to_timestamp(monday + 604800) AS period_end,
  {AS_OF_SQL} AS calculated_at, CAST(count(actual_price) AS INTEGER) AS total_predictions,
  CAST(count(*) FILTER (direction_correct) AS INTEGER) AS correct_direction,
  avg(CAST(direction_correct AS INTEGER)) AS directional_accuracy, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
  100 * avg(abs(e) / actual) FILTER (actual <> 0) AS mape
FROM rows WHERE monday + 604800 <= epoch({AS_OF_SQL})
GROUP BY model_name, model_version, monday"""


def store_snapshots(spark: SparkSession, path: str, ledger: DataFrame, as_of=None) -> DataFrame:
    """Write the snapshots of `as_of` to the table at `path` and return them as stored.

    A snapshot's id follows from its model version, week and `as_of`, so a
    repeated run replaces its own rows; those of other days stay as they are.
    """
    as_of = as_utc(as_of)
    rows = weekly_snapshots(ledger, as_of)
    key = F.to_json(F.struct("model_name", "model_version", F.unix_seconds("period_start").alias("week"),
                             F.unix_seconds("calculated_at").alias("as_of")))
    rows = rows.withColumn("id", F.sha2(key, 256)).withColumn(PARTITION, month_of(F.col("calculated_at")))
    for field in STORED_SNAPSHOTS:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    stored = upsert(spark, path, rows, ["id"], STORED_SNAPSHOTS, now=ts_lit(as_of))
    return stored.where(F.col("calculated_at") == ts_lit(as_of))


def run_performance_snapshots(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Settle the ledger, store every model version's weekly snapshots and return them."""
    bars, _, _ = load_inputs(spark, root, reused=False)
    settled = settle(read_table(spark, root, "forecast_ledger"), bars, as_of)
    return store_snapshots(spark, scratch_path(spark, "snapshots"), settled, as_of).select(*SNAPSHOT_COLUMNS)
