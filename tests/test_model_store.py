"""The model store: versions follow the data, a broken run changes nothing, forecasts read stored fits."""

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import sarima
from tests.helpers import START

TRAINED = START.replace(year=2027)


@pytest.mark.parametrize("fault", [np.linalg.LinAlgError(), FloatingPointError(), None])
def test_a_failing_series_has_a_status(monkeypatch, fault):
    def fit(w):
        if fault is None:
            return np.full(6, np.nan)
        raise fault

    monkeypatch.setattr(sarima, "fit_css", fit)
    series = pd.DataFrame({"symbol": "A", "ts": pd.date_range("2026-01-01", periods=80), "close": np.arange(80.0)})
    row = sarima._fit_group(series).iloc[0]
    assert (row["symbol"], row["status"]) == ("A", "failed") and row.drop(["symbol", "status"]).isna().all()
