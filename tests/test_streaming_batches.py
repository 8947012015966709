"""Micro-batch handlers of the streaming jobs, replayed as after a stop."""

import os
import posixpath
import shutil

import pytest
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.functions.rules import AS_CODED
from cabflow.plans.processed import raw_to_processed
from cabflow.schema import PROCESSED_COLUMNS, SOURCE_FILE
from cabflow.session import DEFAULTS
from cabflow.streaming import tables
from cabflow.streaming.clean import clean_batch, read_stream_output


def _batch_files(root, batch_id):
    out = []
    for dirpath, _, files in os.walk(root):
        if dirpath.endswith(f"stream_batch={batch_id}"):
            out += [posixpath.join(dirpath, f) for f in files if f.endswith(".parquet")]
    return out


def _sorted_rows(df):
    return sorted(map(repr, df.select(*PROCESSED_COLUMNS).collect()))


def test_cleaner_batches_replayed_and_split_equal_the_batch_job(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = jobs.raw_trips(spark, data_dir)
    files = sorted(r[0] for r in raw.select(SOURCE_FILE).distinct().collect())
    root = posixpath.join(scratch_dir, "processed")
    half = len(files) // 2
    first = raw.where(F.col(SOURCE_FILE).isin(files[:half]))
    second = raw.where(F.col(SOURCE_FILE).isin(files[half:]))
    clean_batch(first, 0, root, AS_CODED)
    clean_batch(first, 0, root, AS_CODED)
    # A stop after batch 1's rows were written but before its marker: the replay rewrites them.
    clean_batch(second, 1, root, AS_CODED)
    files_before = sorted(_batch_files(root, 1))
    os.remove(posixpath.join(root, "_batches", "1.done"))
    clean_batch(second, 1, root, AS_CODED)
    # Files committed whole are kept, so a downstream stream never sees them twice.
    assert sorted(_batch_files(root, 1)) == files_before
    assert os.path.exists(posixpath.join(root, "_batches", "1.done"))
    # The same files offered again later add nothing: their keys are already seen.
    clean_batch(raw, 2, root, AS_CODED)
    assert _sorted_rows(read_stream_output(spark, root)) == _sorted_rows(raw_to_processed(raw))


def test_result_table_versions_replay_to_the_same_state(spark, scratch_dir):
    root = posixpath.join(scratch_dir, "results")
    a = spark.createDataFrame([(1, 10), (None, 2)], "zone int, n bigint")
    b = spark.createDataFrame([(1, 15), (3, 1)], "zone int, n bigint")
    tables.upsert(a, root, ["zone"], 0)
    tables.upsert(b, root, ["zone"], 1)
    tables.upsert(b, root, ["zone"], 1)
    got = sorted(map(tuple, tables.read_table(spark, root, "zone int, n bigint").collect()), key=repr)
    assert got == sorted([(1, 15), (None, 2), (3, 1)], key=repr)
    acc = posixpath.join(scratch_dir, "acc")
    tables.accumulate(a, acc, ["zone"], ["n"], 0)
    tables.accumulate(b, acc, ["zone"], ["n"], 1)
    tables.accumulate(b, acc, ["zone"], ["n"], 1)
    got = sorted(map(tuple, tables.read_table(spark, acc, "zone int, n bigint").collect()), key=repr)
    assert got == sorted([(1, 25), (None, 2), (3, 1)], key=repr)


def test_old_versions_of_this_job_are_removed(spark, scratch_dir, monkeypatch):
    root = posixpath.join(scratch_dir, "results")
    one = spark.createDataFrame([(1, 1)], "zone int, n bigint")
    one.write.parquet(posixpath.join(root, "version=0"))  # another job's
    monkeypatch.setattr(tables, "KEPT", 2)
    for batch in range(1, 6):
        tables.accumulate(one, root, ["zone"], ["n"], batch)
    assert tables.versions(spark, root) == [0, 4, 5]
    assert [tuple(r) for r in tables.read_table(spark, root, "zone int, n bigint").collect()] == [(1, 6)]


def test_new_checkpoint_over_old_output_adds_new_files(spark, data_root, scratch_dir):
    from cabflow.streaming.clean import clean_stream
    from cabflow.streaming.quality import file_checks_stream, read_checks
    from cabflow.streaming.sources import raw_trip_stream

    raw = jobs.raw_trips(spark, os.path.join(data_root, "sf0.001"))
    files = sorted(r[0] for r in raw.select(SOURCE_FILE).distinct().collect())
    source, root, checks = (posixpath.join(scratch_dir, n) for n in ("source", "out", "checks"))
    for turn, names in enumerate((files[:1], files[1:2])):
        rows = raw.where(F.col(SOURCE_FILE).isin(names))
        rows.drop("_row_order").coalesce(1).write.mode("append").partitionBy(SOURCE_FILE).parquet(source)
        for run in (0, 1):  # the second run finds nothing new
            clean_stream(raw_trip_stream(spark, source), root, posixpath.join(scratch_dir, f"clean-{turn}")).awaitTermination()
        file_checks_stream(raw_trip_stream(spark, source), checks, posixpath.join(scratch_dir, f"checks-{turn}")).awaitTermination()
    want = raw_to_processed(raw.where(F.col(SOURCE_FILE).isin(files[:2])))
    assert read_stream_output(spark, root).count() == want.count()
    assert {r.source_file for r in read_checks(spark, checks).collect()} == set(files[:2])


@pytest.fixture(params=["memory", "disk"])
def state_store(spark, request):
    """Streaming state as Spark keeps it by default, and as the library's own sessions do."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    if request.param == "disk":
        spark.conf.set(name, DEFAULTS[name])
    yield
    spark.conf.set(name, before)


def test_first_arrival_survives_and_its_key_is_remembered(spark, data_root, scratch_dir, monkeypatch, state_store):
    from cabflow.streaming import clean
    from cabflow.streaming.sources import raw_trip_stream

    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_records.parquet"))
    trip = raw.where("trip_distance > 0 AND fare_amount > 0 AND passenger_count > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime").limit(1)
    source, root, checkpoint = (posixpath.join(scratch_dir, n) for n in ("source", "out", "checkpoint"))
    monkeypatch.setattr(clean, "_seen_keys", lambda *args: 1 / 0)  # no batch may look at earlier output

    def arrive(name, tip, when):
        folder = posixpath.join(source, f"source_file={name}")
        trip.drop("source_file").withColumn("tip_amount", F.lit(tip)).coalesce(1).write.parquet(folder)
        for f in os.listdir(folder):
            os.utime(posixpath.join(folder, f), (when, when))

    # Two files reach the first batch, the one with the later name first; a third comes after a restart.
    arrive("b", 1.0, 1_700_000_000)
    arrive("a", 2.0, 1_700_000_100)
    for name in (None, "0"):
        if name:
            arrive(name, 3.0, 1_700_000_200)
        clean.clean_stream(raw_trip_stream(spark, source), root, checkpoint).awaitTermination()
        assert [(r.source_file, r.tip_amount) for r in read_stream_output(spark, root).collect()] == [("b", 1.0)]


def test_seen_keys_are_files_of_the_checkpoint(spark, data_root, scratch_dir):
    from cabflow.streaming.clean import clean_stream
    from cabflow.streaming.sources import raw_trip_stream

    raw = jobs.raw_trips(spark, os.path.join(data_root, "sf0.001"))
    source, root, checkpoint = (posixpath.join(scratch_dir, n) for n in ("source", "out", "checkpoint"))
    for _ in range(2):  # the second time every trip has been seen
        raw.drop("_row_order").coalesce(1).write.mode("append").partitionBy(SOURCE_FILE).parquet(source)
        clean_stream(raw_trip_stream(spark, source), root, checkpoint).awaitTermination()
        out = read_stream_output(spark, root)
        noted = spark.read.parquet(posixpath.join(checkpoint, "keys"))
        assert noted.count() == out.count() == raw_to_processed(raw).count()
        assert noted.select(*AS_CODED.key).exceptAll(out.select(*AS_CODED.key)).count() == 0
    assert not os.path.exists(posixpath.join(checkpoint, "state"))  # no executor holds keys between batches


def test_late_counts_take_each_file_once_under_a_new_checkpoint(spark, data_root, scratch_dir):
    from cabflow.streaming.lateness import late_trip_drop_stream, read_late_counts
    from cabflow.streaming.sources import processed_trip_stream

    trips = raw_to_processed(jobs.raw_trips(spark, os.path.join(data_root, "sf0.001")))
    trips = trips.withColumn("stream_batch", F.lit(0).cast("bigint"))
    source, root = (posixpath.join(scratch_dir, n) for n in ("source", "counts"))
    months = [1, 2, 3]
    for turn, month in enumerate(months):
        trips.where(F.col("pickup_month") == month).coalesce(1).write.mode("append").partitionBy("pickup_year", "pickup_month", "stream_batch").parquet(source)
        checkpoint = posixpath.join(scratch_dir, f"checkpoint-{min(turn, 1)}")  # the third run goes on with the second's
        late_trip_drop_stream(processed_trip_stream(spark, source), root, checkpoint).awaitTermination()
        counted = read_late_counts(spark, root).agg(F.sum("pickups") + F.sum("late_dropped")).first()[0]
        assert counted == trips.where(F.col("pickup_month").isin(months[: turn + 1])).count()


def test_only_repeated_trips_are_compared_by_arrival(spark):
    from cabflow.streaming import clean

    key = ["vendor", "zone"]
    made = [(1, 1, 5, 0, "alone"), (1, None, 7, 0, "later"), (1, None, 6, 9, "first"), (2, 2, 1, 0, "seen"), (2, 2, 2, 0, "seen"), (3, 3, 1, 0, "seen")]
    rows = spark.createDataFrame(made, f"vendor int, zone int, {clean.ARRIVED} int, {clean.ROW_ORDER} int, what string")
    seen = spark.createDataFrame([(2, 2), (3, 3), (4, 4)], "vendor int, zone int")
    repeated = clean._repeated_keys(rows, seen, key)
    assert sorted(map(tuple, repeated.collect()), key=repr) == [(1, None, False), (2, 2, True), (3, 3, True)]
    assert sorted(map(tuple, clean._first_arrivals(rows, repeated, key).collect()), key=repr) == [(1, 1, "alone"), (1, None, "first")]


def test_many_small_files_make_one_batch(spark, data_root, scratch_dir):
    from cabflow.streaming.clean import clean_stream
    from cabflow.streaming.sources import raw_trip_stream

    source, root, one = (posixpath.join(scratch_dir, n) for n in ("source", "out", "one"))
    jobs.filter_valid_trips(spark, os.path.join(data_root, "sf0.001")).limit(3).coalesce(1).write.parquet(one)
    (file,) = (f.path for f in os.scandir(one) if f.name.endswith(".parquet"))
    os.mkdir(source)
    for copy in range(1001):
        shutil.copy(file, posixpath.join(source, f"{copy}.parquet"))
    clean_stream(raw_trip_stream(spark, source), root, posixpath.join(scratch_dir, "checkpoint")).awaitTermination()
    assert os.path.exists(posixpath.join(root, "_batches", "0.done"))
    assert not os.path.exists(posixpath.join(root, "_batches", "1.done"))
    assert read_stream_output(spark, root).count() == 3


def test_result_table_is_one_file(spark, scratch_dir):
    tables.upsert(spark.range(0, 50, 1, 8), scratch_dir, ["id"], 0)
    assert len([f for f in os.listdir(posixpath.join(scratch_dir, "version=0")) if f.endswith(".parquet")]) == 1
