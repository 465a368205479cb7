"""The feature stream: state carried over batches and restarts, and only new months written."""

import os

import numpy as np
import pytest

from marketlens.operators.recurrences import IndicatorState, continue_recurrences


@pytest.mark.parametrize("cuts", [[1], [13, 14], [25, 26, 33], [5, 60], range(1, 90)])
def test_parts_of_a_series_continue_the_whole(cuts):
    rng = np.random.default_rng(3)
    close, true_range = 100 + rng.normal(size=90).cumsum(), rng.random(90)
    whole, state, parts = continue_recurrences(IndicatorState(), close, true_range), IndicatorState(), []
    for part in zip(np.split(close, cuts), np.split(true_range, cuts)):
        parts.append(continue_recurrences(state, *part))
    for name, values in whole.items():
        np.testing.assert_array_equal(np.concatenate([p[name] for p in parts]), values)


def _files(path):
    return {f"{folder}/{name}" for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
