"""Forecast ledger queries: settlement, accuracy, rankings and purges."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timefns import date_lit, ts_lit, utc_date
from marketlens.operators.ledger import (
    daily_calendar,
    hit_rate,
    is_due,
    settle_report,
    settled_rows,
    top_k_per_group,
)
from marketlens.plans.bars import BARS_CTE, latest_bar
from marketlens.plans.features import in_lookback, load_inputs
from marketlens.settings import BOOSTED_MODEL_NAME, as_utc, check_range, days_before, years_before
from marketlens.sources.tables import read_table


def _utc_day(col: str) -> str:
    """DuckDB expression of the UTC date of a timestamp with time zone."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch({col}) / 86400) AS INTEGER))"


AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"


def settle_forecasts(ledger: DataFrame, bars: DataFrame, as_of=None) -> DataFrame:
    """Settlement outcome of every ledger row (see `operators.ledger.settle`)."""
    return settle_report(ledger, bars, as_of)


SETTLE_FORECASTS_SQL = f"""WITH {BARS_CTE},
due AS (
  SELECT * FROM forecast_ledger WHERE actual_price IS NULL AND target_timestamp < {AS_OF_SQL}
),
hit AS (
  SELECT d.id, b.close AS actual,
         (SELECT p.close FROM bars p WHERE p.symbol = d.symbol
            AND epoch(p.ts) < epoch(d.target_timestamp) ORDER BY p.ts DESC LIMIT 1) AS prev
  FROM due d JOIN bars b ON b.symbol = d.symbol AND b.bar_day = {_utc_day('d.target_timestamp')}
)
SELECT l.id, l.symbol, l.target_timestamp,
       coalesce(h.actual, l.actual_price) AS actual_price,
       CASE WHEN h.id IS NOT NULL THEN CAST(h.actual - l.predicted_price AS DECIMAL(12,4)) ELSE l.prediction_error END
         AS prediction_error,
       CASE WHEN h.id IS NOT NULL
            THEN CASE WHEN l.predicted_direction IS NOT NULL THEN (l.predicted_direction = 'UP' AND h.actual > h.prev)
              OR (l.predicted_direction = 'DOWN' AND h.actual < h.prev) END
            ELSE l.direction_correct END AS direction_correct,
       CASE WHEN h.id IS NOT NULL THEN {AS_OF_SQL} ELSE l.updated_at END AS updated_at
FROM forecast_ledger l LEFT JOIN hit h ON h.id = l.id"""


def due_predictions(ledger: DataFrame, as_of=None) -> DataFrame:
    """Forecasts of any symbol with no actual price and a target before as_of."""
    return ledger.where(is_due(as_utc(as_of)))


def prediction_accuracy(ledger: DataFrame, as_of=None, days_back: int = 30, symbol: str | None = None,
                        model_name: str | None = None) -> DataFrame:
    """Per (symbol, model) with any ledger row: n, RMSE, MAE, MAPE and hit rate over settled rows in the lookback."""
    check_range("days_back", days_back, 7, 365)
    as_of = as_utc(as_of)
    if symbol is not None:
        ledger = ledger.where(F.col("symbol") == symbol)
    if model_name is not None:
        ledger = ledger.where(F.col("model_name") == model_name)
    window = ((F.col("target_timestamp") >= ts_lit(days_before(as_of, days_back)))
              & (F.col("target_timestamp") <= ts_lit(as_of)))
    s = F.col("actual_price").isNotNull() & window
    e = F.when(s, F.col("prediction_error").cast("double"))
    actual = F.col("actual_price").cast("double")
    ape = F.when(s & (actual != 0), F.abs(F.col("prediction_error").cast("double")) / actual)
    return ledger.groupBy("symbol", "model_name").agg(
        F.count(F.when(s, 1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(100.0) * F.avg(ape)).alias("mape"),
        hit_rate(F.when(s, F.col("direction_correct"))).alias("hit_rate"),
    )


PREDICTION_ACCURACY_SQL = f"""SELECT symbol, model_name,
  count(*) FILTER (WHERE s) AS n,
  sqrt(avg(CASE WHEN s THEN CAST(prediction_error AS DOUBLE) ^ 2 END)) AS rmse,
  avg(CASE WHEN s THEN abs(CAST(prediction_error AS DOUBLE)) END) AS mae,
  100 * avg(CASE WHEN s AND actual_price <> 0 THEN abs(CAST(prediction_error AS DOUBLE)) / CAST(actual_price AS DOUBLE) END) AS mape,
  avg(CASE WHEN s AND direction_correct IS NOT NULL THEN CASE WHEN direction_correct THEN 1.0 ELSE 0.0 END END) AS hit_rate
FROM (SELECT *, actual_price IS NOT NULL
        AND target_timestamp >= {AS_OF_SQL} - INTERVAL 30 DAY AND target_timestamp <= {AS_OF_SQL} AS s
      FROM forecast_ledger)
GROUP BY symbol, model_name"""


def settled_predictions(ledger: DataFrame, as_of=None, days_back: int = 30, symbol: str | None = None,
                        model_name: str | None = None) -> DataFrame:
    """Settled forecasts with a target in the lookback, with the count per symbol.

    The per-symbol count is a grouped count joined back, not a window, so a
    symbol with a large share of the ledger is not one task.
    """
    check_range("days_back", days_back, 1, 365)
    rows = in_lookback(settled_rows(ledger), as_utc(as_of), days_back, "target_timestamp")
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    if model_name is not None:
        rows = rows.where(F.col("model_name") == model_name)
    counts = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_symbol"))
    return rows.join(counts, "symbol").select(
        "id", "symbol", "target_timestamp", "model_name", "predicted_price", "actual_price",
        "prediction_error", "direction_correct", "n_symbol")


SETTLED_PREDICTIONS_SQL = f"""SELECT id, symbol, target_timestamp, model_name, predicted_price, actual_price,
  prediction_error, direction_correct, count(*) OVER (PARTITION BY symbol) AS n_symbol
FROM forecast_ledger
WHERE actual_price IS NOT NULL AND target_timestamp >= {AS_OF_SQL} - INTERVAL 30 DAY
  AND target_timestamp <= {AS_OF_SQL}"""


def latest_predictions(ledger: DataFrame) -> DataFrame:
    """Most recently issued forecast per (symbol, target time) across models.

    Grouped max over a struct led by the issue time: combined map-side.
    """
    newest = F.max(F.struct("prediction_timestamp", "created_at", "id", "model_name", "predicted_price")).alias("p")
    return ledger.groupBy("symbol", "target_timestamp").agg(newest).select(
        "symbol", "target_timestamp", "p.id", "p.prediction_timestamp", "p.model_name", "p.predicted_price")


LATEST_PREDICTIONS_SQL = """SELECT symbol, target_timestamp, id, prediction_timestamp, model_name, predicted_price
FROM forecast_ledger
QUALIFY row_number() OVER (PARTITION BY symbol, target_timestamp
                           ORDER BY prediction_timestamp DESC, created_at DESC NULLS LAST, id DESC) = 1"""


def upcoming_forecasts(ledger: DataFrame, bars: DataFrame, as_of=None, symbol: str | None = None,
                       model_name: str | None = None, k: int = 5) -> DataFrame:
    """Each model's k earliest forecasts with target >= as_of per symbol, with the current price."""
    as_of = as_utc(as_of)
    rows = ledger.where(F.col("target_timestamp") >= ts_lit(as_of))
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    if model_name is not None:
        rows = rows.where(F.col("model_name") == model_name)
    ranked = top_k_per_group(rows, ["symbol", "model_name"],
                             [F.col("target_timestamp"), F.col("prediction_timestamp"), F.col("id")], k)
    current = latest_bar(bars, as_of).select("symbol", F.col("close").alias("current_price"))
    return ranked.join(current, "symbol")


def upcoming_predictions(ledger: DataFrame, bars: DataFrame, as_of=None, symbol: str | None = None,
                         model_name: str | None = None) -> DataFrame:
    """Next five forecasts per (symbol, model), with the current price and the forecast change."""
    rows = upcoming_forecasts(ledger, bars, as_of, symbol, model_name)
    cur = F.col("current_price").cast("double")
    change = F.col("predicted_price").cast("double") - cur
    ok = cur != 0
    return rows.select(
        "symbol", "model_name", F.col("rank").cast("int").alias("rank"), "id", "target_timestamp",
        "predicted_price", "current_price",
        F.when(ok, change).otherwise(F.lit(0.0)).alias("change"),
        F.when(ok, F.lit(100.0) * change / cur).otherwise(F.lit(0.0)).alias("change_pct"),
    )


UPCOMING_PREDICTIONS_SQL = f"""WITH {BARS_CTE},
cur AS (
  SELECT symbol, close AS current_price FROM bars WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol, model_name
                                    ORDER BY target_timestamp, prediction_timestamp, id) AS INTEGER) AS rank
  FROM forecast_ledger WHERE target_timestamp >= {AS_OF_SQL}
)
SELECT r.symbol, r.model_name, r.rank, r.id, r.target_timestamp, r.predicted_price, c.current_price,
  CASE WHEN c.current_price = 0 THEN 0.0 ELSE CAST(r.predicted_price AS DOUBLE) - CAST(c.current_price AS DOUBLE) END AS change,
  CASE WHEN c.current_price = 0 THEN 0.0
       ELSE 100.0 * (CAST(r.predicted_price AS DOUBLE) - CAST(c.current_price AS DOUBLE)) / CAST(c.current_price AS DOUBLE) END AS change_pct
FROM ranked r JOIN cur c ON c.symbol = r.symbol
WHERE r.rank <= 5"""


def model_comparison(ledger: DataFrame, as_of=None, days_ahead: int = 1, symbol: str | None = None) -> DataFrame:
    """Every model's forecasts for the UTC date as_of + days_ahead, as one list per (symbol, model)."""
    check_range("days_ahead", days_ahead, 1, 5)
    as_of = as_utc(as_of)
    day = (as_of + timedelta(days=days_ahead))
    rows = ledger.where(utc_date(F.col("target_timestamp")) == date_lit(day))
    if symbol is not None:
        rows = rows.where(F.col("symbol") == symbol)
    item = F.struct("prediction_timestamp", "id", "predicted_price", "confidence_lower", "confidence_upper",
                    "model_version")
    listed = F.transform(F.sort_array(F.collect_list(item)), lambda x: F.struct(
        x["prediction_timestamp"].alias("prediction_timestamp"), x["predicted_price"].alias("predicted_price"),
        x["confidence_lower"].alias("confidence_lower"), x["confidence_upper"].alias("confidence_upper"),
        x["model_version"].alias("model_version")))
    return rows.groupBy("symbol", "model_name").agg(F.count(F.lit(1)).alias("n"), listed.alias("forecasts"))


MODEL_COMPARISON_SQL = f"""SELECT symbol, model_name, count(*) AS n,
  list({{'prediction_timestamp': prediction_timestamp, 'predicted_price': predicted_price,
         'confidence_lower': confidence_lower, 'confidence_upper': confidence_upper,
         'model_version': model_version}} ORDER BY prediction_timestamp, id) AS forecasts
FROM forecast_ledger
WHERE {_utc_day('target_timestamp')} = DATE '2027-01-02'
GROUP BY symbol, model_name"""


REPLACE_KEY = ["symbol", "target_timestamp", "model_name", "model_version"]


def replace_forecasts(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Ledger rows whose (symbol, target, model, version) matches no batch row, plus the batch.

    An empty batch changes nothing and storing the same batch twice equals once.
    """
    keys = batch.select(*REPLACE_KEY).distinct()
    kept = ledger.join(keys, REPLACE_KEY, "left_anti").select(*ledger.columns)
    return kept.unionByName(batch.select(*ledger.columns))


def is_outdated(as_of=None) -> Column:
    """A settled forecast whose target is over a calendar year before as_of."""
    cutoff = years_before(as_utc(as_of), 1)
    return F.coalesce((F.col("target_timestamp") < ts_lit(cutoff)) & F.col("actual_price").isNotNull(), F.lit(False))


def purge_settled(ledger: DataFrame, as_of=None) -> DataFrame:
    return ledger.where(~is_outdated(as_of))


def purge_predictions(ledger: DataFrame, as_of=None) -> DataFrame:
    return purge_settled(ledger, as_of).select("id", "symbol", "target_timestamp", "actual_price")


PURGE_PREDICTIONS_SQL = f"""SELECT id, symbol, target_timestamp, actual_price FROM forecast_ledger
WHERE NOT coalesce(target_timestamp < TIMESTAMPTZ '2026-01-01 00:00:00+00' AND actual_price IS NOT NULL, false)"""


def unsettled_forecasts(ledger: DataFrame, bars: DataFrame, as_of=None) -> DataFrame:
    """Due forecasts with no bar on their target date, counted per (symbol, model)."""
    as_of = as_utc(as_of)
    bar_days = bars.select("symbol", utc_date(F.col("ts")).alias("day")).distinct()
    due = ledger.where(is_due(as_of)).withColumn("day", utc_date(F.col("target_timestamp")))
    stuck = due.join(bar_days, ["symbol", "day"], "left_anti")
    return stuck.groupBy("symbol", "model_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("target_timestamp").alias("oldest_target"))


UNSETTLED_FORECASTS_SQL = f"""WITH {BARS_CTE}
SELECT symbol, model_name, count(*) AS n, min(target_timestamp) AS oldest_target
FROM forecast_ledger l
WHERE actual_price IS NULL AND target_timestamp < {AS_OF_SQL}
  AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = l.symbol
                  AND b.bar_day = {_utc_day('l.target_timestamp')})
GROUP BY symbol, model_name"""


def accuracy_by_horizon(ledger: DataFrame) -> DataFrame:
    """Error and hit rate by model and horizon in days over all settled forecasts."""
    rows = settled_rows(ledger).withColumn(
        "horizon_days", F.datediff(utc_date(F.col("target_timestamp")), utc_date(F.col("prediction_timestamp"))))
    e = F.col("prediction_error").cast("double")
    return rows.groupBy("model_name", "horizon_days").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        hit_rate(F.col("direction_correct")).alias("hit_rate"))


ACCURACY_BY_HORIZON_SQL = f"""SELECT model_name,
  CAST({_utc_day('target_timestamp')} - {_utc_day('prediction_timestamp')} AS INTEGER) AS horizon_days,
  count(*) AS n, sqrt(avg(CAST(prediction_error AS DOUBLE) ^ 2)) AS rmse,
  avg(abs(CAST(prediction_error AS DOUBLE))) AS mae,
  avg(CASE WHEN direction_correct IS NOT NULL THEN CASE WHEN direction_correct THEN 1.0 ELSE 0.0 END END) AS hit_rate
FROM forecast_ledger WHERE actual_price IS NOT NULL
GROUP BY 1, 2"""


def band_coverage(ledger: DataFrame) -> DataFrame:
    """How often settled actual prices fall inside each model version's band, and band widths."""
    rows = settled_rows(ledger).where(F.col("confidence_lower").isNotNull() & F.col("confidence_upper").isNotNull())
    lo, hi, a = F.col("confidence_lower"), F.col("confidence_upper"), F.col("actual_price")
    inside = F.when((lo <= a) & (a <= hi), 1.0).otherwise(0.0)
    return rows.groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
        F.avg((hi - lo).cast("double")).alias("mean_width"),
        F.avg(F.when(lo == hi, 1.0).otherwise(0.0)).alias("zero_width_share"))


BAND_COVERAGE_SQL = """SELECT model_name, model_version, count(*) AS n,
  avg(CASE WHEN confidence_lower <= actual_price AND actual_price <= confidence_upper THEN 1.0 ELSE 0.0 END) AS coverage,
  avg(CAST(confidence_upper - confidence_lower AS DOUBLE)) AS mean_width,
  avg(CASE WHEN confidence_lower = confidence_upper THEN 1.0 ELSE 0.0 END) AS zero_width_share
FROM forecast_ledger
WHERE actual_price IS NOT NULL AND confidence_lower IS NOT NULL AND confidence_upper IS NOT NULL
GROUP BY model_name, model_version"""


def direction_calibration(ledger: DataFrame) -> DataFrame:
    """Stated direction probability against the realised hit rate, per model."""
    rows = settled_rows(ledger).where(
        F.col("predicted_direction").isin("UP", "DOWN") & F.col("direction_correct").isNotNull()
        & F.col("direction_probability").isNotNull())
    return (rows.groupBy("model_name", "direction_probability")
            .agg(F.count(F.lit(1)).alias("n"), hit_rate(F.col("direction_correct")).alias("hit_rate"))
            .withColumn("gap", F.col("hit_rate") - F.col("direction_probability").cast("double")))


DIRECTION_CALIBRATION_SQL = """SELECT model_name, direction_probability, count(*) AS n,
  avg(CASE WHEN direction_correct THEN 1.0 ELSE 0.0 END) AS hit_rate,
  avg(CASE WHEN direction_correct THEN 1.0 ELSE 0.0 END) - CAST(direction_probability AS DOUBLE) AS gap
FROM forecast_ledger
WHERE actual_price IS NOT NULL AND predicted_direction IN ('UP', 'DOWN')
  AND direction_correct IS NOT NULL AND direction_probability IS NOT NULL
GROUP BY model_name, direction_probability"""


def error_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of absolute percentage error per model.

    A mergeable quantile sketch per model: rank error at most n / accuracy, and
    each result is one of the model's own values.
    """
    rows = settled_rows(ledger).where(F.col("actual_price") != 0)
    ape = F.lit(100.0) * F.abs(F.col("prediction_error").cast("double")) / F.col("actual_price").cast("double")
    q = F.percentile_approx(ape, [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("model_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("model_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def run_settle_forecasts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars, _, _ = load_inputs(spark, root, reused=False)
    return settle_forecasts(read_table(spark, root, "forecast_ledger"), bars, as_of)


def run_prediction_accuracy(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    return prediction_accuracy(read_table(spark, root, "forecast_ledger"), as_of, days_back)


def run_settled_predictions(spark: SparkSession, root: str, as_of=None, days_back: int = 30) -> DataFrame:
    return settled_predictions(read_table(spark, root, "forecast_ledger"), as_of, days_back)


def run_latest_predictions(spark: SparkSession, root: str) -> DataFrame:
    return latest_predictions(read_table(spark, root, "forecast_ledger"))


def run_upcoming_predictions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars, _, _ = load_inputs(spark, root, reused=False)
    return upcoming_predictions(read_table(spark, root, "forecast_ledger"), bars, as_of)


def run_model_comparison(spark: SparkSession, root: str, as_of=None, days_ahead: int = 1) -> DataFrame:
    return model_comparison(read_table(spark, root, "forecast_ledger"), as_of, days_ahead)


def run_purge_predictions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return purge_predictions(read_table(spark, root, "forecast_ledger"), as_of)


def run_unsettled_forecasts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars, _, _ = load_inputs(spark, root, reused=False)
    return unsettled_forecasts(read_table(spark, root, "forecast_ledger"), bars, as_of)


def run_accuracy_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    return accuracy_by_horizon(read_table(spark, root, "forecast_ledger"))


def run_band_coverage(spark: SparkSession, root: str) -> DataFrame:
    return band_coverage(read_table(spark, root, "forecast_ledger"))


def run_direction_calibration(spark: SparkSession, root: str) -> DataFrame:
    return direction_calibration(read_table(spark, root, "forecast_ledger"))


def run_error_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return error_quantiles(read_table(spark, root, "forecast_ledger"))


def price_timeline(ledger: DataFrame, bars: DataFrame, as_of=None, model_name: str = BOOSTED_MODEL_NAME,
                   days: int = 90) -> DataFrame:
    """Ninety days of closes, then one model's upcoming forecasts with bands, per symbol.

    Only symbols with a bar in the window appear; repeated targets stay repeated.
    """
    as_of = as_utc(as_of)
    recent = in_lookback(bars, as_of, days)
    history = recent.select(
        "symbol", "ts", F.col("close").alias("actual_price"),
        *[F.lit(None).cast("decimal(12,4)").alias(c) for c in ("predicted_price", "lower", "upper")])
    shown = recent.select("symbol").distinct()
    ahead = upcoming_forecasts(ledger, bars, as_of, model_name=model_name).join(shown, "symbol", "left_semi")
    forecasts = ahead.select(
        "symbol", F.col("target_timestamp").alias("ts"), F.lit(None).cast("decimal(12,4)").alias("actual_price"),
        "predicted_price", F.col("confidence_lower").alias("lower"), F.col("confidence_upper").alias("upper"))
    return history.unionByName(forecasts)


PRICE_TIMELINE_SQL = f"""WITH {BARS_CTE},
recent AS (SELECT * FROM bars WHERE ts BETWEEN TIMESTAMPTZ '2026-10-03 00:00:00+00' AND TIMESTAMPTZ '2027-01-01 00:00:00+00'),
cur AS (
  SELECT symbol FROM bars WHERE ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY symbol
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, model_name ORDER BY target_timestamp, prediction_timestamp, id) AS rank
  FROM forecast_ledger WHERE target_timestamp >= {AS_OF_SQL} AND model_name = 'boosted_close'
)
SELECT symbol, ts, close AS actual_price, CAST(NULL AS DECIMAL(12,4)) AS predicted_price,
       CAST(NULL AS DECIMAL(12,4)) AS lower, CAST(NULL AS DECIMAL(12,4)) AS upper FROM recent
UNION ALL
SELECT r.symbol, r.target_timestamp, NULL, r.predicted_price, r.confidence_lower, r.confidence_upper
FROM ranked r
WHERE r.rank <= 5 AND r.symbol IN (SELECT symbol FROM cur) AND r.symbol IN (SELECT symbol FROM recent)"""


def run_price_timeline(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars, _, _ = load_inputs(spark, root)
    return price_timeline(read_table(spark, root, "forecast_ledger"), bars, as_of)


def forecast_skill(ledger: DataFrame, bars: DataFrame, as_of=None) -> DataFrame:
    """Per (symbol, model): settled forecasts, their RMSE, the RMSE of a naive last-value forecast and the skill.

    The naive forecast of a row is the close of the symbol's last bar strictly
    before the issue time (an as-of lookup through the daily calendar, an
    equi-join on (symbol, date)); skill = 1 - rmse / naive_rmse.  Rows without an
    earlier bar are left out of both errors.
    """
    as_of = as_utc(as_of)
    rows = settled_rows(ledger).where(F.col("prediction_timestamp") <= ts_lit(as_of))
    calendar = daily_calendar(bars.select("symbol", "ts", "close"), as_of)
    issued = F.col("prediction_timestamp")
    naive = (F.when(F.col("last_ts") < issued, F.col("last_close"))
             .when(F.col("first_ts") < issued, F.col("first_close"))
             .otherwise(F.col("carry_close")))
    joined = (rows.withColumn("day", utc_date(issued)).join(calendar, ["symbol", "day"], "left")
              .withColumn("naive", naive).where(F.col("naive").isNotNull()))
    actual = F.col("actual_price").cast("double")
    e = F.col("predicted_price").cast("double") - actual
    en = F.col("naive").cast("double") - actual
    out = joined.groupBy("symbol", "model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sqrt(F.avg(en * en)).alias("naive_rmse"))
    return out.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("rmse"), F.col("naive_rmse")))


FORECAST_SKILL_SQL = f"""WITH {BARS_CTE},
rows AS (
  SELECT l.symbol, l.model_name, CAST(l.predicted_price AS DOUBLE) AS p, CAST(l.actual_price AS DOUBLE) AS a,
    (SELECT CAST(b.close AS DOUBLE) FROM bars b WHERE b.symbol = l.symbol AND epoch(b.ts) < epoch(l.prediction_timestamp)
     ORDER BY b.ts DESC LIMIT 1) AS naive
  FROM forecast_ledger l
  WHERE l.actual_price IS NOT NULL AND l.prediction_timestamp <= {AS_OF_SQL}
)
SELECT symbol, model_name, count(*) AS n, sqrt(avg((p - a) ^ 2)) AS rmse, sqrt(avg((naive - a) ^ 2)) AS naive_rmse,
  1.0 - CASE WHEN sqrt(avg((naive - a) ^ 2)) <> 0 THEN sqrt(avg((p - a) ^ 2)) / sqrt(avg((naive - a) ^ 2)) END AS skill
FROM rows WHERE naive IS NOT NULL GROUP BY symbol, model_name"""


def run_forecast_skill(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    bars, _, _ = load_inputs(spark, root, reused=False)
    return forecast_skill(read_table(spark, root, "forecast_ledger"), bars, as_of)
