"""Keep the bars table current from vendor files arriving as a stream.

Each micro-batch is validated like the historical load; accepted rows are
upserted on (symbol, ts), the newest delivery winning over both the table and
the batch, so replays, late files and restarts leave the table unchanged.
Rejected rows go to a quarantine table partitioned by batch, overwritten on
replay.  Progress is checkpointed; the trigger is once-for-all-files or timed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType, StringType

from marketlens.functions.numeric import nan_to_null, to_decimal
from marketlens.functions.timefns import utc_midnight
from marketlens.sources.feed import PRICE_COLUMNS, reject_reason
from marketlens.sources.schemas import BAR_FEED, BARS
from marketlens.sources.store import PARTITION, month_of, read_table_or_empty, upsert

STORED_BARS = StructType(BARS.fields + [StructField("fetched_at", TimestampType()),
                                        StructField(PARTITION, StringType())])
WINNER = ["fetched_at", "close", "volume", "open", "high", "low", "adjusted_close", "source"]


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Vendor feed files as a stream, read with the fixed feed schema."""
    reader = spark.readStream.schema(BAR_FEED).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def keyed_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "symbol", utc_midnight(F.col("day")).alias("ts"),
        *[to_decimal(F.col(c), 12, 4).alias(c) for c in PRICE_COLUMNS],
        to_decimal(nan_to_null(F.col("adj_close")), 12, 4).alias("adjusted_close"),
        F.col("volume").cast("double").try_cast("long").alias("volume"), "source", "fetched_at",
    ).withColumn(PARTITION, month_of(F.col("ts")))


def upsert_feed_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
                      listings: DataFrame) -> None:
    spark = batch.sparkSession
    checked = reject_reason(batch, listings).persist()
    rejects = checked.where(F.col("reason").isNotNull()).select(
        "symbol", "session", "fetched_at", "source", "reason", F.lit(batch_id).alias("batch_id"))
    (rejects.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(quarantine_path))
    rows = keyed_rows(checked.where(F.col("reason").isNull()))
    upsert(spark, table_path, rows, ["symbol", "ts"], STORED_BARS, winner=WINNER)
    checked.unpersist()


def start_bar_ingest(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                     checkpoint_dir: str, listings: DataFrame, interval: str | None = None) -> StreamingQuery:
    """Start the ingest stream; `interval=None` processes every available file once, then stops."""
    writer = (feed_stream(spark, source_dir).writeStream
              .foreachBatch(lambda df, i: upsert_feed_batch(df, i, table_path, quarantine_path, listings))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def stored_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The bars table kept by the stream, in the bar schema."""
    return read_table_or_empty(spark, table_path, STORED_BARS).select(*BARS.fieldNames())
