"""Physical plans: no row-at-a-time Python, no Cartesian product, no single-partition exchange,
filters pushed into the Parquet scans and only needed columns read."""

import contextlib
import io

import pytest

from marketlens.plans import analytics, features, ledger
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", [
    features.run_feature_table, ledger.run_settle_forecasts, ledger.run_prediction_accuracy,
    ledger.run_upcoming_predictions, analytics.run_sector_summary,
])
def test_plan_shape(spark, run):
    plan = _plan(run(spark, data_root("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "SinglePartition" not in plan


def test_ledger_filters_reach_the_scan(spark):
    plan = _plan(ledger.run_prediction_accuracy(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<symbol:string,target_timestamp:timestamp" in plan
    assert "confidence_lower" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = _plan(ledger.run_settled_predictions(spark, data_root("sf0.001")))
    assert "IsNotNull(actual_price)" in plan.split("PushedFilters")[1].split("\n")[0]


@pytest.mark.parametrize("run", [ledger.run_upcoming_predictions])
def test_top_k_is_limited_before_the_shuffle(spark, run):
    plan = _plan(run(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in plan
