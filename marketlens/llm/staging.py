"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once below `spark.checkpoint.dir` and read them back.

    Later plans start from the written columns, and a lost executor costs a
    re-read instead of the whole lineage.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
