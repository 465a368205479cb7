"""Joins that hold when a few keys have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds at least one row in so many; there can't be more hot keys than that.
HOT_SHARE = 1000


def join_counted(rows: DataFrame, table: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of `rows` with `table`, whose `size` says how many of the `total` rows have each key.

    The hot keys' entries, at most HOT_SHARE, are broadcast, so their rows stay
    where they are; all others are joined as Spark sees fit.
    """
    hot = F.broadcast(table.where(F.col(size) * HOT_SHARE >= total))
    rest = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(table.where(F.col(size) * HOT_SHARE < total), key))
