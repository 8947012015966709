"""Models checked on held-out rows and against brute-force recomputation."""

import datetime as dt
import os

import numpy as np
import pytest

from cabflow import jobs
from cabflow.reference_sql import reference_sql
from tests.compare import duckdb_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def processed(data_dir):
    names, rows = duckdb_rows(data_dir, reference_sql("raw_to_processed"))
    return names, rows


def _usable(names, rows):
    """Rows with finite features, and whether each is typical enough to fit a model on."""
    i = {n: names.index(n) for n in names}
    out, typical = [], []
    for r in rows:
        d, m, f = r[i["trip_distance"]], r[i["trip_duration_minutes"]], r[i["fare_amount"]]
        if None in (d, m, f) or any(x != x or abs(x) == float("inf") for x in (d, m, f)):
            continue
        out.append(r)
        typical.append(0 < d <= 100 and 0 < m <= 300)
    return out, np.array(typical), i


def test_tip_classifier_learns_from_card_payments(spark, data_dir):
    got = {r.split: r for r in jobs.tip_presence_classifier(spark, data_dir).collect()}
    payments = spark.read.parquet(f"{data_dir}/card_trips.parquet").where("fare_amount > 0").drop("payment_id").distinct().count()
    assert got["train"].n + got["test"].n + got["test"].left_out == payments
    assert got["test"].auc > 0.65 and got["test"].accuracy > got["test"].baseline_accuracy + 0.02


def test_classifier_scores_after_observed_metrics_in_the_same_session(spark, data_root, scratch_dir):
    from cabflow.plans.processed import publish_processed

    small = os.path.join(data_root, "sf0.001")
    publish_processed(jobs.raw_trips(spark, small), os.path.join(scratch_dir, "p"), report=None)
    got = {r.split for r in jobs.tip_presence_classifier(spark, small).collect()}
    assert got == {"train", "test"}
