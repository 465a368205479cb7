"""Helpers shared by the tests: DuckDB reference runs and row normalisation."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from marketlens.sources.schemas import BARS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)

RAW = ["bar_feed", "listings", "peer_links", "forecast_ledger", "model_registry", "perf_snapshots",
       "chart_patterns", "run_logs"]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (float, Decimal)):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp) or hasattr(value, "tzinfo"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dict):
        return tuple((k, normalise(v)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalise(v)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sorted_rows(records) -> list[tuple]:
    rows = [tuple(normalise(v) for v in r) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_result(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, sql: str, root: str) -> None:
    cols, expected = duckdb_result(sql, root)
    assert df.columns == cols
    got = sorted_rows([tuple(r) for r in df.collect()])
    want = sorted_rows(expected)
    assert len(got) == len(want)
    assert got == want


def made_bars(spark, closes):
    """Bars of {symbol: {day number: close}}."""
    rows = [(s, START + timedelta(days=d), float(c)) for s, days in closes.items() for d, c in days.items()]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, close double")
    others = {f.name: F.lit(None) if f.name == "source" else F.col("close") for f in BARS.fields if f.name not in ("symbol", "ts")}
    return bars.withColumns(others).select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in BARS.fields))
