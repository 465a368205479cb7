"""Defaults shared by the jobs and the parsing of time parameters."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

UTC = timezone.utc

# Reference time of every job unless the caller passes one: the close of 2026.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=UTC)
FEATURE_VERSION = "v1"
PRIMARY_SYMBOL = "ORVK.XB"
BOOSTED_MODEL_NAME = "boosted_close"
BASELINE_MODEL_NAME = "sarima_close"


def as_utc(value: datetime | date | str | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """Turn a datetime, date or ISO text into an aware UTC datetime.

    Naive values are read as UTC, so a job never depends on the machine's zone.
    """
    if value is None:
        return default
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = datetime.fromisoformat(text)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def days_before(as_of: datetime, days: float) -> datetime:
    """Exact instant `days` of 24 hours before `as_of`."""
    return as_of - timedelta(days=days)


def years_before(as_of: datetime, years: int) -> datetime:
    """Same calendar day and time `years` earlier; 29 February falls back to 28."""
    try:
        return as_of.replace(year=as_of.year - years)
    except ValueError:
        return as_of.replace(year=as_of.year - years, day=28)


def check_range(name: str, value: int, low: int, high: int) -> int:
    """Reject a lookback outside the bounds that a request may ask for."""
    if not low <= value <= high:
        raise ValueError(f"{name} must lie in [{low}, {high}], got {value}")
    return value
