"""Statistics checked against brute-force computations over the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from cabflow.reference_sql import reference_sql
from tests.compare import duckdb_frame


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    processed = duckdb_frame(data_dir, reference_sql("raw_to_processed"))
    return data_dir, processed


def _rank_range(sorted_vals: np.ndarray, v: float) -> tuple[int, int]:
    """1-based positions that value v occupies in ascending order, NaN last."""
    if isinstance(v, float) and math.isnan(v):
        k = int(np.isnan(sorted_vals).sum())
        n = len(sorted_vals)
        return n - k + 1, n
    finite = sorted_vals[~np.isnan(sorted_vals)]
    lo = int(np.searchsorted(finite, v, side="left")) + 1
    hi = int(np.searchsorted(finite, v, side="right"))
    return lo, hi


def _sorted(values) -> np.ndarray:
    values = [None if x is pd.NA else x for x in values]
    a = np.asarray([x for x in values if x is not None and not (isinstance(x, float) and x != x)], dtype=float)
    nans = sum(1 for x in values if isinstance(x, float) and x != x)
    return np.concatenate([np.sort(a), np.full(nans, np.nan)])


def test_zone_rank_of_a_small_graph(spark):
    from cabflow.operators.graph import zone_flow_rank

    # 1 and 2 send riders to each other, 3 has no way out
    trips = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (None, 1)], "PULocationID int, DOLocationID int")
    got = {r.zone: r.rank for r in zone_flow_rank(trips).collect()}
    even = (0.15 + 0.85 * got[3]) / 3
    assert got[1] == pytest.approx(even + 0.85 * got[2]) and got[2] == pytest.approx(even + 0.425 * got[1])
    assert sum(got.values()) == pytest.approx(1) and zone_flow_rank(trips.limit(0)).count() == 0


def test_linear_model_of_one_trip_has_no_coefficients(spark):
    from cabflow.operators.stats import fare_linear_model

    one = spark.createDataFrame([(1.0, 5.0, 9.0)], "trip_distance double, trip_duration_minutes double, fare_amount double")
    row = fare_linear_model(one).first()
    assert row.n == 1 and row.coef_distance is None and row.r2 is None
