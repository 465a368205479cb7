"""Job log queries: recent rows, the retention purge and load summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timefns import ts_lit, utc_date
from marketlens.settings import as_utc, days_before
from marketlens.sources.tables import read_table

AS_OF_SQL = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
LOAD_JOB_TYPES = ["historical_bootstrap", "ingestion"]


def recent_logs(logs: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Rows strictly newer than `days` before as_of; NULL times are excluded."""
    cutoff = days_before(as_utc(as_of), days)
    return logs.where(F.col("ts") > ts_lit(cutoff)).select(
        "id", "ts", "job_type", "job_id", "status", "message", "details")


RECENT_LOGS_SQL = f"""SELECT id, ts, job_type, job_id, status, message, details FROM run_logs
WHERE ts > {AS_OF_SQL} - INTERVAL 7 DAY"""


def is_old_log(as_of=None, days: int = 90) -> Column:
    """Strictly older than `days`; a NULL time isn't."""
    return F.coalesce(F.col("ts") < ts_lit(days_before(as_utc(as_of), days)), F.lit(False))


def purge_old_logs(logs: DataFrame, as_of=None) -> DataFrame:
    return logs.where(~is_old_log(as_of))


def purge_logs(logs: DataFrame, as_of=None) -> DataFrame:
    return purge_old_logs(logs, as_of).select("id", "ts", "job_type", "status")


PURGE_LOGS_SQL = f"""SELECT id, ts, job_type, status FROM run_logs
WHERE NOT coalesce(ts < {AS_OF_SQL} - INTERVAL 90 DAY, false)"""


def _detail_symbol(details: F.Column) -> F.Column:
    """The string field `symbol` of a JSON object, NULL for invalid JSON or another type."""
    v = F.try_parse_json(details)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    field = F.try_variant_get(v, "$.symbol", "variant")
    is_text = F.schema_of_variant(field) == F.lit("STRING")
    return F.when(is_object & is_text, F.try_variant_get(v, "$.symbol", "string"))


def ingest_summary(logs: DataFrame) -> DataFrame:
    """Per load date: distinct symbols started, completed and failed."""
    rows = (logs.where(F.col("job_type").isin(*LOAD_JOB_TYPES) & F.col("ts").isNotNull())
            .withColumn("symbol", _detail_symbol(F.col("details")))
            .where(F.col("symbol").isNotNull())
            .withColumn("load_date", utc_date(F.col("ts"))))

    def distinct_with(status: str) -> F.Column:
        return F.count_distinct(F.when(F.col("status") == status, F.col("symbol")))

    return rows.groupBy("load_date").agg(
        distinct_with("started").alias("total"), distinct_with("completed").alias("successful"),
        distinct_with("failed").alias("failed"))


INGEST_SUMMARY_SQL = """SELECT (DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER)) AS load_date,
  count(DISTINCT sym) FILTER (WHERE status = 'started') AS total,
  count(DISTINCT sym) FILTER (WHERE status = 'completed') AS successful,
  count(DISTINCT sym) FILTER (WHERE status = 'failed') AS failed
FROM (SELECT *, CASE WHEN json_valid(details) AND json_type(details) = 'OBJECT'
                          AND json_type(details, '$.symbol') = 'VARCHAR'
                     THEN details ->> '$.symbol' END AS sym
      FROM run_logs WHERE job_type IN ('historical_bootstrap', 'ingestion') AND ts IS NOT NULL)
WHERE sym IS NOT NULL
GROUP BY 1"""


def run_recent_logs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return recent_logs(read_table(spark, root, "run_logs"), as_of)


def run_purge_logs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return purge_logs(read_table(spark, root, "run_logs"), as_of)


def run_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest_summary(read_table(spark, root, "run_logs"))
