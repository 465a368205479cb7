"""Zone-independent time helpers.

Timestamps are instants.  These helpers compute UTC calendar dates and UTC
midnights from epoch seconds, so results do not depend on the session zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def ts_lit(value: datetime) -> Column:
    """Timestamp literal of an aware datetime."""
    return F.lit(value).cast("timestamp")


def date_lit(value: datetime) -> Column:
    """Date literal of the UTC date of an aware datetime."""
    return F.lit(value.date()).cast("date")
