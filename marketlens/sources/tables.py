"""Read the raw tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema (column pruning and filter pushdown stay on)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
