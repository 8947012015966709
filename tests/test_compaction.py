"""Compaction keeps every row, needs the fewest files and survives a stop at any rename."""

import math
import os
import posixpath
from collections import Counter

import pytest

from cabflow.sources import compaction

MONTHS = {(2025, 1): 95, (2025, 2): 10, (2008, 12): 1, (2025, 3): 31}


@pytest.fixture()
def layer(spark, scratch_dir):
    """Four months of made-up trips in many files, one of which has a column more, and one tidy month."""
    root = posixpath.join(scratch_dir, "layer")
    rows = [(i, None if i % 5 == 0 else i / 3, y, m) for (y, m), n in MONTHS.items() for i in range(n)]
    schema = "trip int, fare double, pickup_year int, pickup_month int"
    trips = spark.createDataFrame([r for r in rows if r[3] != 2] * 2, schema)  # every row twice: repeated rows count
    write = lambda df: df.write.mode("append").partitionBy("pickup_year", "pickup_month").parquet(root)
    write(trips.repartition(5))
    write(spark.createDataFrame([(7, 1.5, "late", 2025, 1)], "trip int, fare double, note string, pickup_year int, pickup_month int"))
    write(spark.createDataFrame([r for r in rows if r[3] == 2], schema).coalesce(1))
    return root


def contents(spark, root) -> Counter:
    rows = spark.read.option("mergeSchema", "true").parquet(root)
    return Counter(map(tuple, rows.select("trip", "fare", "note", "pickup_year", "pickup_month").collect()))


def data_files(root, month) -> dict[str, float]:
    folder = posixpath.join(root, month)
    return {f: os.stat(posixpath.join(folder, f)).st_mtime_ns for f in os.listdir(folder) if f.endswith(".parquet")}


@pytest.mark.parametrize("limit", [1000, 40])
def test_fewest_files_hold_the_same_rows(spark, layer, limit):
    before, tidy = contents(spark, layer), data_files(layer, "pickup_year=2025/pickup_month=2")
    want = {(2025, 1): 191, (2025, 2): 10, (2008, 12): 2, (2025, 3): 62}
    for _ in range(2):
        got = {(r.pickup_year, r.pickup_month): (r.total_rides, r.files) for r in compaction.compact(spark, layer, limit).collect()}
        assert got == {m: (n, math.ceil(n / limit)) for m, n in want.items()}
        assert contents(spark, layer) == before
        for (y, m), n in want.items():
            folder = f"pickup_year={y}/pickup_month={m}"
            assert len(data_files(layer, folder)) == math.ceil(n / limit)
            assert all(spark.read.parquet(posixpath.join(layer, folder, f)).count() <= limit for f in data_files(layer, folder))
        # The second run finds nothing to do; the tidy month was never touched.
        assert data_files(layer, "pickup_year=2025/pickup_month=2") == tidy
        assert len([f for f in os.listdir(layer) if f.startswith("_replaced-")]) == 1


def test_each_new_file_has_a_task_of_its_own(spark, layer):
    compaction.compact(spark, layer, 10)
    months = [f"pickup_year={y}/pickup_month={m}" for y, m in MONTHS if m != 2]
    tasks = [f.split("-")[1] for month in months for f in data_files(layer, month)]
    assert len(tasks) == len(set(tasks)) == 20 + 1 + 7


@pytest.mark.parametrize("moves", range(4))
def test_a_stop_before_any_rename_loses_nothing(spark, layer, monkeypatch, moves):
    before, done = contents(spark, layer), []

    def stopping(*args):
        if len(done) == moves:
            raise KeyboardInterrupt
        done.append(move(*args))

    move = compaction.move
    with monkeypatch.context() as patched:
        patched.setattr(compaction, "move", stopping)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, layer, 40)
    assert len(compaction.resume(spark, layer)) == moves % 2
    assert contents(spark, layer) == before
    assert sum(r.files for r in compaction.compact(spark, layer, 40).collect()) == 5 + 1 + 1 + 2
    assert contents(spark, layer) == before


def test_differing_files_replace_nothing(spark, layer, monkeypatch):
    before = contents(spark, layer)
    sums = iter([{1: 1}, {1: 2}])
    monkeypatch.setattr(compaction, "_checksums", lambda rows: next(sums))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(spark, layer, 40)
    assert contents(spark, layer) == before
