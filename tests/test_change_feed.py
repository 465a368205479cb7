"""The change feed and the insert log it can read: each insert once, whatever is delivered again."""

from datetime import timedelta

from pyspark.sql import functions as F
from marketlens.sources.schemas import FORECAST_LEDGER
from marketlens.streaming import change_feed
from tests.helpers import START, made_bars


def forecasts(spark, rows):
    """Ledger rows of (id, day of the target, time created)."""
    made = spark.createDataFrame([(i, "A", START + timedelta(days=d), c) for i, d, c in rows],
                                 "id string, symbol string, target_timestamp timestamp, created_at timestamp")
    made = made.withColumns({"model_name": F.lit("m"), "model_version": F.lit("v")})
    missing = {f.name: F.lit(None).cast(f.dataType) for f in FORECAST_LEDGER if f.name not in made.columns}
    return made.withColumns(missing).select(*FORECAST_LEDGER.fieldNames())


def test_only_inserts_are_emitted(spark, tmp_path):
    ledger, bars, sink, checkpoint = (str(tmp_path / p) for p in ("ledger", "bars", "sink", "checkpoint"))

    def seen():
        change_feed.start_change_feed(spark, ledger, bars, sink, checkpoint, symbol="A").awaitTermination()
        return sorted((r["kind"], r["id"] or "", r["event_time"] is None) for r in spark.read.parquet(sink).collect())

    first = forecasts(spark, [("f1", 1, START), ("f2", 2, None), ("f3", 3, None)])
    days = made_bars(spark, {"A": {0: 1, 1: 2}, "B": {0: 1}})
    first.write.parquet(f"{ledger}/one")
    days.write.parquet(f"{bars}/one")
    want = [("bar", "", False)] * 2 + [("prediction", "f1", False), ("prediction", "f2", True), ("prediction", "f3", True)]
    assert seen() == want
    assert seen() == want  # a restart
    first.write.parquet(f"{ledger}/copied")
    days.write.parquet(f"{bars}/copied")
    first.withColumns({"actual_price": F.lit(5).cast("decimal(12,4)"), "updated_at": F.lit(START)}).write.parquet(f"{ledger}/settled")
    assert seen() == want
    forecasts(spark, [("f4", 4, START)]).unionByName(first).write.parquet(f"{ledger}/rewritten")
    assert seen() == [*want, ("prediction", "f4", False)]
