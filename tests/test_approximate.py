"""Queries without an exact statement, checked against brute force and their laws."""

import math

from marketlens.plans import ledger
from marketlens.sources.tables import read_table
from tests.conftest import data_root


def test_error_quantiles_within_rank_bound(spark):
    root = data_root("sf0.01")
    got = {r["model_name"]: r for r in ledger.run_error_quantiles(spark, root).collect()}
    rows = read_table(spark, root, "forecast_ledger").where("actual_price IS NOT NULL AND actual_price <> 0") \
        .select("model_name", "prediction_error", "actual_price").collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model_name"], []).append(
            100.0 * abs(float(r["prediction_error"])) / float(r["actual_price"]))
    assert set(got) == set(by_model)
    for model, values in by_model.items():
        values.sort()
        n = len(values)
        assert got[model]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert got[model][col] in values[lo - 1:hi], (model, col)
        assert got[model]["p50"] <= got[model]["p90"] <= got[model]["p99"]
