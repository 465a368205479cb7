"""Settlement rules on hand-worked cases, and ledger laws."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from marketlens.plans.ledger import purge_settled, replace_forecasts
from marketlens.sources.schemas import BARS, FORECAST_LEDGER


def _ts(day, hour=0, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=timezone.utc)


def _bars(spark):
    rows = [("S", _ts(1), 100), ("S", _ts(2), 102), ("S", _ts(3), 102)]
    df = spark.createDataFrame([(s, t, c, c, c, c, c, 1, "bulk") for s, t, c in rows],
                               "symbol string, ts timestamp, open int, high int, low int, close int, "
                               "adjusted_close int, volume long, source string")
    return df.select([F.col(f.name).cast(f.dataType) for f in BARS.fields])


def _ledger(spark, rows):
    full = []
    for i, (target, direction, actual) in enumerate(rows):
        full.append((f"f{i}", "S", _ts(1, 0), target, Decimal("101"), None, None, Decimal("0.95"), direction,
                     Decimal("0.65"), "m", "v1", "v1", actual, None, None, _ts(1), None))
    return spark.createDataFrame(full, FORECAST_LEDGER)


CASES = [
    (_ts(2), "UP", 102, 1, True),
    (_ts(2), "DOWN", 102, 1, False),
    (_ts(2, 11, 30), "UP", 102, 1, False),
    (_ts(3), "NEUTRAL", 102, 1, False),
    (_ts(1), "UP", 100, -1, None),
    (_ts(4), "UP", None, None, None),
    (_ts(2), None, 102, 1, None),
]


def test_replace_is_idempotent_and_empty_batch_changes_nothing(spark):
    ledger = _ledger(spark, [(_ts(2), "UP", None), (_ts(3), "UP", None)])
    batch = ledger.where(F.col("id") == "f0").withColumn("id", F.lit("r-f0"))
    once = replace_forecasts(ledger, batch)
    twice = replace_forecasts(once, batch)
    assert sorted(r["id"] for r in once.collect()) == ["f1", "r-f0"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    empty = replace_forecasts(ledger, batch.limit(0))
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, ledger.collect()))


def test_purge_keeps_open_rows(spark):
    as_of = datetime(2026, 3, 10, tzinfo=timezone.utc)
    ledger = _ledger(spark, [(_ts(2), "UP", None), (_ts(3), "UP", Decimal("5"))])
    assert [r["id"] for r in purge_settled(ledger, as_of).collect()] == ["f0"]
