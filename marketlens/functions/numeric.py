"""Numeric conversions used at table boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NULL for NaN; NaN never leaves an operator."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half up to `scale` places; NULL for NaN or a value out of range."""
    return nan_to_null(c.cast("double")).try_cast(f"decimal({precision},{scale})")


def truncate_long(c: Column) -> Column:
    """Truncate toward zero to a 64-bit integer; NULL for NaN or out of range."""
    return nan_to_null(c.cast("double")).try_cast("long")
