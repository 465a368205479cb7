"""Change feed for dashboards: every inserted forecast, and new bars of one chosen symbol.

Reads insert files of the ledger and the bars as streams and appends events to a
Parquet sink.  A forecast's id, or a bar's symbol and time, is emitted once: a
copied file, and a file rewritten because rows settled, add nothing.  The keys
seen so far are streaming state and the sink keeps a commit log, so neither does
a restart.  Jobs that store forecasts can write an insert log
(`jobs.store_forecasts`), which spares the feed the rewritten files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.settings import PRIMARY_SYMBOL
from marketlens.sources.schemas import BARS, FORECAST_LEDGER

EVENT_COLUMNS = ["kind", "symbol", "event_time", "id"]


def change_events(ledger_inserts: DataFrame, bar_inserts: DataFrame, symbol: str = PRIMARY_SYMBOL) -> DataFrame:
    forecasts = ledger_inserts.select(F.lit("prediction").alias("kind"), "symbol",
                                      F.col("created_at").alias("event_time"), "id")
    bars = bar_inserts.where(F.col("symbol") == symbol).select(
        F.lit("bar").alias("kind"), "symbol", F.col("ts").alias("event_time"), F.lit(None).cast("string").alias("id"))
    return forecasts.unionByName(bars)


def once_each(events: DataFrame) -> DataFrame:
    """Every forecast id and every bar once; the state holds one key an event, spread over the shuffle partitions."""
    key = F.coalesce("id", F.unix_micros("event_time").cast("string"))
    return events.withColumn("_key", key).dropDuplicates(["kind", "symbol", "_key"]).drop("_key")


def start_change_feed(spark: SparkSession, ledger_dir: str, bars_dir: str, sink_path: str, checkpoint_dir: str,
                      symbol: str = PRIMARY_SYMBOL, interval: str | None = None) -> StreamingQuery:
    ledger = spark.readStream.schema(FORECAST_LEDGER).option("recursiveFileLookup", "true").parquet(ledger_dir)
    bars = spark.readStream.schema(BARS).option("recursiveFileLookup", "true").parquet(bars_dir)
    writer = (once_each(change_events(ledger, bars, symbol)).writeStream.format("parquet")
              .option("path", sink_path).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()
