"""Settle due forecasts as new bars arrive on a stream.

Each micro-batch adds its bars to the stream's bars table, then rewrites only
the ledger partitions (target months) that the batch's bars can settle.  The
settlement rules are those of the batch job, and already settled rows are
left alone, so replays and restarts change nothing and the final ledger equals
one batch settlement over all bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.operators.ledger import settle
from marketlens.plans.jobs import STORED_LEDGER, write_ledger
from marketlens.sources.schemas import BARS
from marketlens.sources.store import PARTITION, month_of, read_table_or_empty, upsert

STREAM_BARS = StructType(BARS.fields + [StructField(PARTITION, StringType())])


def bar_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.readStream.schema(BARS).option("recursiveFileLookup", "true").parquet(source_dir)


def settle_batch(batch: DataFrame, bars_path: str, ledger_path: str, as_of) -> None:
    spark = batch.sparkSession
    rows = batch.withColumn(PARTITION, month_of(F.col("ts")))
    upsert(spark, bars_path, rows, ["symbol", "ts"], STREAM_BARS)
    months = [r[0] for r in rows.select(PARTITION).distinct().collect()]
    if not months:
        return
    bars = read_table_or_empty(spark, bars_path, STREAM_BARS).drop(PARTITION)
    part = read_table_or_empty(spark, ledger_path, STORED_LEDGER).where(F.col(PARTITION).isin(months))
    write_ledger(settle(part.drop(PARTITION), bars, as_of), ledger_path)


def start_settlement(spark: SparkSession, source_dir: str, bars_path: str, ledger_path: str, checkpoint_dir: str,
                     as_of=None, interval: str | None = None) -> StreamingQuery:
    writer = (bar_stream(spark, source_dir).writeStream
              .foreachBatch(lambda df, i: settle_batch(df, bars_path, ledger_path, as_of))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def stored_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return read_table_or_empty(spark, ledger_path, STORED_LEDGER).drop(PARTITION)
