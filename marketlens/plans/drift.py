"""How far the model inputs have moved from the data that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.training import MODEL_INPUTS, TRAINING_MATRIX_SQL, run_training_matrix

TRAINING_SHARE = 0.8


def input_drift(matrix: DataFrame) -> DataFrame:
    """Per symbol and input, the recent fifth of the rows against the training part before it.

    ks is the two-sample Kolmogorov-Smirnov statistic: the largest gap between
    the shares of values up to any point.  All windows hold one symbol's rows of
    one input, which the training period bounds.
    """
    by_time = Window.partitionBy("symbol").orderBy("ts")
    rows = matrix.withColumns({
        "row": F.row_number().over(by_time), "rows": F.count("*").over(Window.partitionBy("symbol"))})
    rows = rows.withColumn("old", (F.col("row") <= F.floor(F.col("rows") * TRAINING_SHARE)).cast("int"))
    values = rows.unpivot(["symbol", "old"], MODEL_INPUTS, "input", "value").withColumn("value", F.round("value", 9))
    series = Window.partitionBy("symbol", "input")
    up_to = series.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    old, new = F.col("old"), 1 - F.col("old")
    trained = F.when(F.col("old") == 1, F.col("value"))
    values = values.withColumns({
        "gap": F.abs(F.try_divide(F.sum(old).over(up_to), F.sum(old).over(series)) - F.try_divide(F.sum(new).over(up_to), F.sum(new).over(series))),
        "low": F.min(trained).over(series), "high": F.max(trained).over(series)})
    recent = F.when(F.col("old") == 0, F.col("value"))
    spread = F.when(F.min(trained) == F.max(trained), 1.0).otherwise(F.stddev_pop(trained))
    outside = ((recent < F.col("low")) | (recent > F.col("high"))).cast("double")
    return values.groupBy("symbol", "input").agg(
        F.count(trained).alias("train_rows"), F.count(recent).alias("recent_rows"),
        ((F.avg(recent) - F.avg(trained)) / spread).alias("mean_shift"),
        F.max("gap").alias("ks"), F.avg(outside).alias("outside_share"),
    ).where("train_rows > 0 AND recent_rows > 0")


def run_input_drift(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return input_drift(run_training_matrix(spark, root, as_of))


# DuckDB statement that compares the two shares at every value.
INPUT_DRIFT_SQL = f"""WITH matrix AS ({TRAINING_MATRIX_SQL}),
parted AS (SELECT * EXCLUDE (target), row_number() OVER (PARTITION BY symbol ORDER BY ts) <= floor(0.8 * count(*) OVER (PARTITION BY symbol)) AS old FROM matrix),
long AS (UNPIVOT parted ON COLUMNS(* EXCLUDE (symbol, ts, old)) INTO NAME input VALUE value),
v AS (SELECT symbol, input, old, round(value, 9) AS value FROM long),
sides AS (
  SELECT symbol, input, count(*) FILTER (WHERE old) AS train_rows, count(*) FILTER (WHERE NOT old) AS recent_rows,
         avg(value) FILTER (WHERE old) AS m, avg(value) FILTER (WHERE NOT old) AS r, stddev_pop(value) FILTER (WHERE old) AS s,
         min(value) FILTER (WHERE old) AS low, max(value) FILTER (WHERE old) AS high
  FROM v GROUP BY symbol, input
),
points AS (
  SELECT a.symbol, a.input, a.value, count(*) FILTER (WHERE b.old) AS t, count(*) FILTER (WHERE NOT b.old) AS n
  FROM (SELECT DISTINCT symbol, input, value FROM v) a JOIN v b ON b.symbol = a.symbol AND b.input = a.input AND b.value <= a.value
  GROUP BY a.symbol, a.input, a.value
),
ks AS (SELECT p.symbol, p.input, max(abs(t / train_rows - n / recent_rows)) AS ks FROM points p JOIN sides USING (symbol, input) GROUP BY p.symbol, p.input)
SELECT s.symbol, s.input, s.train_rows, s.recent_rows, (r - m) / CASE WHEN low = high THEN 1 ELSE s.s END AS mean_shift, k.ks,
       (SELECT avg(CASE WHEN v.value < s.low OR v.value > s.high THEN 1.0 ELSE 0.0 END) FROM v
        WHERE v.symbol = s.symbol AND v.input = s.input AND NOT v.old) AS outside_share
FROM sides s JOIN ks k ON k.symbol = s.symbol AND k.input = s.input WHERE train_rows > 0 AND recent_rows > 0"""
