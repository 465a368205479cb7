"""Weekly snapshots by a hand-worked case, and their table after repeated runs."""

from datetime import datetime, timezone
from marketlens.plans.snapshots import store_snapshots, weekly_snapshots

AS_OF = datetime(2026, 6, 15, tzinfo=timezone.utc)  # a Monday
LEDGER = ("model_name string, model_version string, target_timestamp timestamp, actual_price decimal(12,4), "
          "prediction_error decimal(12,4), direction_correct boolean")


def _ledger(spark):
    def at(day, hour=0):
        return datetime(2026, 6, day, hour, tzinfo=timezone.utc)
    from decimal import Decimal as D
    return spark.createDataFrame([
        ("m", "1", at(8), D(100), D(3), True),
        ("m", "1", at(14, 23), D(50), D(-4), False),
        ("m", "1", at(10), D(0), None, None),
        ("m", "1", at(7, 23), None, None, None),   # the week before, not settled
        ("m", None, at(9), D(0), D(1), True),      # no version, and no price to divide by
        ("m", "1", at(15), D(10), D(1), True),     # this week hasn't ended
        ("m", "1", None, D(10), D(1), True),
    ], LEDGER)


def test_weeks_run_from_monday_and_missing_values_are_skipped(spark):
    rows = {(r.model_version, r.period_start.astimezone(timezone.utc).day): r
            for r in weekly_snapshots(_ledger(spark), AS_OF).collect()}
    assert set(rows) == {("1", 8), ("1", 1), (None, 8)}
    full, open_week, free = rows["1", 8], rows["1", 1], rows[None, 8]
    assert (full.total_predictions, full.correct_direction, full.directional_accuracy) == (3, 1, 0.5)
    assert abs(full.rmse - 12.5 ** 0.5) < 1e-12 and full.mae == 3.5 and abs(full.mape - 5.5) < 1e-12
    assert (open_week.total_predictions, open_week.correct_direction, open_week.rmse, open_week.mape) == (0, 0, None, None)
    assert (free.mae, free.mape) == (1.0, None)


def test_an_empty_ledger_has_no_snapshots(spark, tmp_path):
    assert store_snapshots(spark, str(tmp_path / "none"), _ledger(spark).limit(0), AS_OF).count() == 0
