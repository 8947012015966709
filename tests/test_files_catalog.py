"""Writes, landing, codecs and the catalog on folders the tests create."""

import contextlib
import datetime as dt
import io
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from cabflow import jobs
from cabflow.__main__ import main
from cabflow.plans.processed import raw_to_processed
from cabflow.schema import RAW_SCHEMA
from cabflow.sources import catalog as CT
from cabflow.sources import landing as LD
from cabflow.sources.dataset import read_processed, write_partitioned
from cabflow.sources.footers import file_listing, open_file
from cabflow.sources.layout import OverlapError
from cabflow.sources.trips import SchemaMismatchError, read_trip_table, scan_raw_trips
from cabflow.streaming.lateness import late_batch, read_late_counts


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_write_twice_keeps_one_copy_and_round_trips(spark, small, scratch_dir):
    processed = raw_to_processed(jobs.raw_trips(spark, small))
    root = posixpath.join(scratch_dir, "processed")
    write_partitioned(processed, root)
    write_partitioned(processed, root)
    back = read_processed(spark, root)
    assert back.count() == processed.count()
    assert back.exceptAll(processed).count() == 0 and processed.exceptAll(back).count() == 0
    dirs = sorted(os.listdir(root))
    assert all(d.startswith("pickup_year=") for d in dirs if not d.startswith(("_", ".")))


def test_refuses_destination_overlapping_input(spark, small, scratch_dir):
    root = posixpath.join(scratch_dir, "processed")
    write_partitioned(raw_to_processed(jobs.raw_trips(spark, small)), root)
    again = read_processed(spark, root)
    with pytest.raises(OverlapError):
        write_partitioned(again, root)
    assert read_processed(spark, root).count() == again.count()


def test_period_scan_reads_only_matching_directories(spark, small):
    name = jobs._published_table(spark, small)
    df = CT.scan_period(spark, name, 2025, 3)
    plan = _explain(df)
    assert "PartitionFilters" in plan and "pickup_year" in plan
    assert all("pickup_year=2025/pickup_month=3/" in f for f in df.inputFiles())
    assert df.count() == jobs.processed_trips(spark, small).where("pickup_year = 2025 AND pickup_month = 3").count()


def test_sync_drops_partitions_of_a_shrunk_rewrite(spark, small, scratch_dir):
    processed = raw_to_processed(jobs.raw_trips(spark, small))
    root = posixpath.join(scratch_dir, "t")
    write_partitioned(processed, root)
    CT.register_table(spark, "shrink_case", root)
    assert spark.table("shrink_case").count() == 0
    CT.sync_partitions(spark, "shrink_case")
    before = CT.list_partitions(spark, "shrink_case").count()
    write_partitioned(processed.where("pickup_year = 2025 AND pickup_month IN (1, 2, 3)"), root)
    CT.sync_partitions(spark, "shrink_case")
    parts = sorted(r[0] for r in CT.list_partitions(spark, "shrink_case").collect())
    assert before > 3
    assert parts == ["pickup_year=2025/pickup_month=1", "pickup_year=2025/pickup_month=2", "pickup_year=2025/pickup_month=3"]
    spark.sql("DROP TABLE shrink_case")
    assert read_processed(spark, root).count() > 0


def test_second_landing_lands_nothing(spark, small, scratch_dir):
    fetches = spark.read.parquet(jobs.table(small, "source_files"))
    listing = spark.read.parquet(jobs.table(small, "raw_listing"))
    content = jobs.raw_trips(spark, small)
    raw_root = posixpath.join(scratch_dir, "raw")
    first = {r.file_name: (r.status, r.rows) for r in LD.land_new_files(fetches, listing, content, raw_root).statuses.collect()}
    layer = LD.landed_layer(spark, raw_root)
    n = layer.count()
    second = LD.land_new_files(fetches, listing, content, raw_root)
    statuses = {r.file_name: r.status for r in second.statuses.collect()}
    landed = [f for f, (s, _) in first.items() if s == "landed"]
    assert landed and all(statuses[f] == "skipped" for f in landed)
    assert LD.landed_layer(spark, raw_root).count() == n == sum(r for s, r in first.values() if s == "landed")
    assert any(s == "failed" for s, _ in first.values())
    with pytest.raises(LD.LandingFailed):
        second.raise_if_failed()


def test_recompress_rewrites_zstd_files_with_same_rows(spark, small, scratch_dir):
    content = jobs.raw_trips(spark, small).drop("__row_order")
    src = posixpath.join(scratch_dir, "src")
    names = sorted(r[0] for r in content.select("source_file").distinct().collect())[:4]
    for i, n in enumerate(names):
        (content.where(F.col("source_file") == n).coalesce(1).write.mode("append")
         .option("compression", "zstd" if i % 2 else "snappy").partitionBy("source_file").parquet(src))
    listing = file_listing(spark, src, "*.parquet").withColumn(
        "file_name", F.regexp_extract("path", r"source_file=([^/]+)/", 1))
    audit = {r.path: r.needs_rewrite for r in LD.codec_audit(listing).collect()}
    assert sum(1 for v in audit.values() if v) == 2
    dest = posixpath.join(scratch_dir, "dest")
    out = {r.path: (r.action, r.rows) for r in LD.recompress(listing, jobs.raw_trips(spark, small), dest).collect()}
    rewritten = [p for p, (a, _) in out.items() if a == "rewritten"]
    assert len(rewritten) == 2
    codecs = {r.codec for r in file_listing(spark, dest, "*.parquet").collect()}
    assert codecs == {"SNAPPY"}
    landed = LD.landed_layer(spark, dest)
    for p in rewritten:
        name = listing.where(F.col("path") == p).first().file_name
        expect = content.where(F.col("source_file") == name)
        got = landed.where(F.col("source_file") == name)
        assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
        assert out[p][1] == expect.count()


def test_recompress_keeps_each_layout(spark, small, scratch_dir):
    listing = spark.read.parquet(jobs.table(small, "raw_listing"))
    contents = {name: read_trip_table(spark, jobs.table(small, name)) for name in ("trip_records", "legacy_trip_records")}
    dest = posixpath.join(scratch_dir, "layouts")
    out = LD.recompress(listing, contents, dest).where("action = 'rewritten'")
    names = [r.file_name for r in out.join(listing, "path").collect()]
    old = spark.read.parquet(posixpath.join(dest, "legacy_trip_records"))
    want = spark.read.parquet(jobs.table(small, "legacy_trip_records")).where(F.col("source_file").isin(names))
    assert want.count() > 0 and dict(old.dtypes) == dict(want.dtypes)
    rows = old.select(*want.columns)
    assert rows.exceptAll(want).count() == 0 == want.exceptAll(rows).count()
    new = spark.read.schema(RAW_SCHEMA).parquet(posixpath.join(dest, "trip_records"))
    assert out.agg(F.sum("rows")).first()[0] == old.count() + new.count()


def test_recompress_with_no_files_writes_nothing(spark, small, scratch_dir):
    listing = spark.read.parquet(jobs.table(small, "raw_listing")).limit(0)
    dest = posixpath.join(scratch_dir, "never")
    assert LD.recompress(listing, jobs.raw_trips(spark, small), dest).count() == 0
    assert not os.path.exists(dest)


def test_scan_rejects_files_of_another_type(spark, small, scratch_dir):
    raw = spark.read.parquet(jobs.table(small, "trip_records"))
    folder = posixpath.join(scratch_dir, "mixed")
    raw.limit(10).write.parquet(posixpath.join(folder, "good"))
    raw.limit(10).withColumn("VendorID", F.col("VendorID").cast("bigint")).write.parquet(posixpath.join(folder, "bad"))
    with pytest.raises(SchemaMismatchError) as err:
        scan_raw_trips(spark, folder)
    assert "/bad/" in str(err.value) and "VendorID" in str(err.value) and "/good/" not in str(err.value)
    assert scan_raw_trips(spark, posixpath.join(folder, "good")).count() == 10


def test_validity_rules_reach_the_scan(spark, small):
    plan = _explain(jobs.rides_by_hour(spark, small))
    assert "GreaterThan(trip_distance,0.0)" in plan and "GreaterThan(fare_amount,0.0)" in plan
    assert "Not(EqualTo(passenger_count,0))" in plan
    assert "store_and_fwd_flag" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_folder_landing_continues_past_an_unreadable_file(spark, small, scratch_dir):
    raw = spark.read.parquet(jobs.table(small, "trip_records"))
    src = posixpath.join(scratch_dir, "incoming")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:3]
    for n in names:
        part = posixpath.join(scratch_dir, "parts", n)
        raw.where(F.col("source_file") == n).drop("source_file").coalesce(1).write.parquet(part)
        written = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        with open(posixpath.join(part, written), "rb") as fh, open(posixpath.join(src, n), "wb") as out:
            out.write(fh.read())
    # A truncated copy, made up for the test: not a readable Parquet file.
    with open(posixpath.join(src, "trips_2025-13_broken.parquet"), "wb") as out:
        out.write(b"PAR1 not really parquet")
    raw_root = posixpath.join(scratch_dir, "raw")
    first = LD.land_folder(spark, src, raw_root)
    got = {r.file_name: (r.status, r.rows) for r in first.statuses.collect()}
    assert got["trips_2025-13_broken.parquet"] == ("failed", 0)
    for n in names:
        assert got[n] == ("landed", raw.where(F.col("source_file") == n).count())
    with pytest.raises(LD.LandingFailed):
        first.raise_if_failed()
    again = {r.file_name: r.status for r in LD.land_folder(spark, src, raw_root).statuses.collect()}
    assert all(again[n] == "skipped" for n in names)
    assert LD.landed_layer(spark, raw_root).count() == sum(r for _, r in got.values())


def test_registered_table_schema_lists_data_then_partition_columns(spark, small):
    from cabflow.operators.profile import schema_report
    from cabflow.schema import PROCESSED_COLUMNS

    rows = schema_report(spark.table(jobs._published_table(spark, small))).collect()
    assert [r.column_name for r in rows] == PROCESSED_COLUMNS
    assert [(r.column_name, r.data_type) for r in rows[-2:]] == [("pickup_year", "int"), ("pickup_month", "int")]
    assert all(r.nullable for r in rows)
    assert [r.position for r in rows] == list(range(1, 26))


def test_quarantine_refuses_to_overwrite_its_input(spark, small, scratch_dir):
    from cabflow.plans.processed import publish_with_quarantine

    folder = os.path.join(scratch_dir, "raw")
    jobs.raw_trips(spark, small).write.parquet(folder)
    raw = spark.read.parquet(folder)
    n = raw.count()
    for kept, rejected in ((folder, scratch_dir + "/q"), (scratch_dir + "/k", folder), (scratch_dir + "/k", scratch_dir + "/k/q")):
        with pytest.raises(OverlapError):
            publish_with_quarantine(raw, kept, rejected)
    assert spark.read.parquet(folder).count() == n


def test_publishing_again_points_the_table_at_the_new_files(spark, small):
    for _ in range(2):
        listed = jobs.register_trip_table(spark, small, "published_twice")
        assert listed.count() > 0
        assert spark.table("published_twice").count() == jobs.processed_trips(spark, small).count()
    with pytest.raises(ValueError, match="exists over"):
        CT.register_table(spark, "published_twice", "/elsewhere")


def test_a_store_that_cannot_be_opened_is_an_error():
    with pytest.raises(Exception, match="nosuchstore"):
        open_file("nosuchstore://lake/trips.parquet")


def test_command_line_fails_when_a_file_did_not_land(spark, small, monkeypatch, capsys):
    monkeypatch.setattr("cabflow.session.build_session", lambda master: spark)
    failed = [r.file_name for r in jobs.land_new_files(spark, small).where("status = 'failed'").collect()]
    assert main(["land_new_files", "--data-dir", small]) == (1 if failed else 0)
    assert all(name in capsys.readouterr().err for name in failed)


def test_a_stray_future_pickup_does_not_make_later_trips_late(spark, scratch_dir):
    def batch(*pickups):
        rows = [(dt.datetime.fromisoformat(p), "trips_2025-01_x.parquet") for p in pickups]
        return spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, source_file string")

    late_batch(batch("2025-01-05T10:00", "2038-01-01T00:00"), 0, scratch_dir, dt.timedelta(hours=1))
    late_batch(batch("2025-01-05T11:00", "2025-01-05T08:30"), 1, scratch_dir, dt.timedelta(hours=1))
    got = {r.window_start.isoformat()[:13]: (r.pickups, r.late_dropped) for r in read_late_counts(spark, scratch_dir).collect()}
    assert got == {"2025-01-05T10": (1, 0), "2038-01-01T00": (1, 0), "2025-01-05T11": (1, 0), "2025-01-05T08": (0, 1)}
