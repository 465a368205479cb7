"""Vendor bar files as delivered: CSV, JSON or Parquet with the vendor's own column names.

Files are read with a fixed schema (nothing inferred), renamed into the feed
layout and tagged with symbol, source and delivery time, so the historical
load, the incremental load and the streams all consume one feed format.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketlens.functions.timefns import ts_lit
from marketlens.settings import as_utc

# Vendor column names and the feed columns they become, in file order.
VENDOR_COLUMNS = {"Date": "session", "Open": "open", "High": "high", "Low": "low", "Close": "close",
                  "Adj Close": "adj_close", "Volume": "volume"}
VENDOR_SCHEMA = StructType([StructField("Date", StringType())]
                           + [StructField(c, DoubleType()) for c in list(VENDOR_COLUMNS)[1:]])


def read_vendor_files(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Vendor files under `path` with the fixed vendor schema, plus the file each row came from."""
    reader = spark.read.schema(VENDOR_SCHEMA)
    if fmt == "csv":
        reader = reader.option("header", "true").option("nanValue", "NaN")
    return reader.format(fmt).load(path).withColumn("_file", F.input_file_name())


def normalize_vendor(rows: DataFrame, source: str, fetched_at: datetime | str, symbol: str | None = None) -> DataFrame:
    """Feed rows: vendor columns renamed, symbol from the argument or the file name (SYMBOL.ext)."""
    sym = F.lit(symbol) if symbol is not None else F.regexp_extract(F.col("_file"), r"([^/]+)\.[A-Za-z]+$", 1)
    return rows.select(
        sym.alias("symbol"), *[F.col(f"`{v}`").alias(c) for v, c in VENDOR_COLUMNS.items()],
        F.lit(source).alias("source"), ts_lit(as_utc(fetched_at)).alias("fetched_at"),
    ).select("symbol", "session", "open", "high", "low", "close", "adj_close", "volume", "source", "fetched_at")
