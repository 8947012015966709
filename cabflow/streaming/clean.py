"""Clean, deduplicate and enrich raw trips as they stream in.

The first valid row of each trip key stays, in order of arrival: by the time
of its file, then by its place in it.  The keys that a batch wrote are noted,
with no time limit, in the query's checkpoint, by month of pickup; a later
batch reads those of its own months and leaves them out.  They are files that
Spark joins with, so no executor has to hold the keys of all trips.

A batch writes its rows under ``stream_batch=<id>`` inside its year/month
partitions with dynamic overwrite and then records a commit marker, so a
replay after a stop skips the batch, keeps its files if they were committed
whole before the stop, or rewrites the same rows otherwise.  A checkpoint
knows nothing of what was written before its first note; only then are the
trips of the same months read and left out.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.rules import AS_CODED, RulePreset, preset
from cabflow.operators.clean import deduplicate
from cabflow.operators.enrich import enrich
from cabflow.schema import PICKUP, PICKUP_MONTH, PICKUP_YEAR, PROCESSED_COLUMNS, ROW_ORDER
from cabflow.streaming.fs import batch_numbers, child_names, exists, touch
from cabflow.streaming.sources import ARRIVED, BATCH_COLUMN, PROCESSED_STREAM_SCHEMA

ADAPTIVE = "spark.sql.adaptive.enabled"
#: Up to so many repeated keys, some 100 MB, every executor gets them all, so that no whole row moves to be matched.
_SENT_KEYS = 1_000_000
#: Folders of noted keys, one per batch.
_NOTE = "batch"
_SEEN = "__seen"


def _in_months(months: list[tuple[int, int]]) -> Column:
    one = [F.col(PICKUP_YEAR).eqNullSafe(F.lit(y)) & F.col(PICKUP_MONTH).eqNullSafe(F.lit(m)) for y, m in months]
    return reduce(Column.__or__, one, F.lit(False))


def _seen_keys(spark, processed_root: str, months: list[tuple[int, int]], batch_id: int, key: list[str]):
    if not months or not exists(spark, processed_root):
        return None
    hist = spark.read.schema(PROCESSED_STREAM_SCHEMA).parquet(processed_root)
    return hist.where(_in_months(months) & (F.col(BATCH_COLUMN) < batch_id)).select(*key)


def _batch_folders(processed_root: str, batch_id: int) -> str:
    return f"{processed_root.rstrip('/')}/*/*/{BATCH_COLUMN}={batch_id}"


def _has_files(spark, processed_root: str, batch_id: int) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{_batch_folders(processed_root, batch_id)}/*.parquet")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(pattern))


def _already_written(spark, processed_root: str, batch_id: int, out: DataFrame) -> bool:
    """Whether committed files of this batch exist and hold exactly its rows."""
    if not _has_files(spark, processed_root, batch_id):
        return False
    written = (
        spark.read.schema(PROCESSED_STREAM_SCHEMA).parquet(processed_root)
        .where(F.col(BATCH_COLUMN) == batch_id)
        .select(*PROCESSED_COLUMNS)
    )
    return written.count() == out.count() and written.exceptAll(out).limit(1).count() == 0


def _noted_keys(spark, notes: str, months: list[tuple[int, int]], batch_id: int, key: list[str]) -> DataFrame:
    """The keys of some months that this checkpoint's batches before ``batch_id`` wrote."""
    fields = [f for f in PROCESSED_STREAM_SCHEMA.fields if f.name in (*key, PICKUP_YEAR, PICKUP_MONTH)]
    noted = spark.read.schema(T.StructType([*fields, T.StructField(_NOTE, T.LongType())])).parquet(notes)
    return noted.where(_in_months(months) & (F.col(_NOTE) < batch_id)).select(*key)


def _noted(spark, notes: str) -> list[int]:
    return [int(n.removeprefix(f"{_NOTE}=")) for n in child_names(spark, notes) if n.startswith(f"{_NOTE}=")]


def _note_keys(spark, notes: str, batch_id: int, processed_root: str, number: int, key: list[str]) -> None:
    """Note the keys that a batch wrote; a replay notes the same ones again."""
    folder = posixpath.join(notes, f"{_NOTE}={batch_id}")
    if not _has_files(spark, processed_root, number):
        touch(spark, posixpath.join(folder, "_SUCCESS"))
        return
    rows = spark.read.schema(PROCESSED_STREAM_SCHEMA).option("basePath", processed_root).parquet(_batch_folders(processed_root, number))
    by = [PICKUP_YEAR, PICKUP_MONTH]
    rows.select(*key, *by).write.mode("overwrite").partitionBy(*by).parquet(folder)  # the files read hold a month each


def arrive(batch: DataFrame, batch_id: int, number: Callable[[int], int], processed_root: str, notes: str, rules: RulePreset) -> None:
    """Add the first arrivals of a stream's micro-batch whose keys none of its earlier ones wrote."""
    spark = batch.sparkSession
    valid = batch.where(rules.conjunction())
    since = min([*_noted(spark, notes), batch_id])
    seen = _noted_keys(spark, notes, _months(batch), batch_id, rules.key) if since < batch_id else None
    repeated = _repeated_keys(valid, seen, rules.key).persist()
    try:
        few = repeated.count() <= _SENT_KEYS
        write_batch(_first_arrivals(valid, F.broadcast(repeated) if few else repeated, rules.key), number(batch_id), processed_root, rules, unseen_from=number(since))
    finally:
        repeated.unpersist()
    _note_keys(spark, notes, batch_id, processed_root, number(batch_id), rules.key)


def _repeated_keys(rows: DataFrame, seen: DataFrame | None, key: list[str]) -> DataFrame:
    """The keys that ``rows`` hold more than once or that were seen before, and which of the two.

    Most trips come once, so only keys are grouped here, not whole rows.
    """
    every = rows.select(*key, F.lit(False).alias(_SEEN))
    if seen is not None:
        every = every.unionByName(seen.select(*key, F.lit(True).alias(_SEEN)))
    groups = every.groupBy(*key).agg(F.count("*").alias("n"), F.max(_SEEN).alias(_SEEN)).where("n > 1")
    return groups.select(*[F.col(k).alias(k) for k in key], _SEEN)


def _first_arrivals(rows: DataFrame, repeated: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key comes once, and the first to arrive of each key that is repeated but was not seen before."""
    new = repeated.where(~F.col(_SEEN))
    again = rows.join(new, _same_key(rows, new, key), "left_semi")
    first = deduplicate(again.withColumn(ROW_ORDER, F.struct(ARRIVED, ROW_ORDER)).drop(ARRIVED), key)
    return _unseen(rows, repeated, key).drop(ARRIVED, ROW_ORDER).unionByName(first.drop(ROW_ORDER))


def _months(rows: DataFrame) -> list[tuple[int, int]]:
    """Calendar months of one batch, for which only pickup times are read: a handful of values."""
    return [tuple(r) for r in rows.select(F.year(PICKUP), F.month(PICKUP)).distinct().collect()]


def _same_key(rows: DataFrame, others: DataFrame, key: list[str]) -> Column:
    return reduce(Column.__and__, [rows[k].eqNullSafe(others[k]) for k in key])


def _unseen(rows: DataFrame, seen: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(seen, _same_key(rows, seen, key), "left_anti")


def clean_batch(batch: DataFrame, batch_id: int, processed_root: str, rules: RulePreset) -> None:
    """Add raw trips as one batch, leaving out keys that any earlier batch wrote."""
    write_batch(deduplicate(batch.where(rules.conjunction()), rules.key), batch_id, processed_root, rules, unseen_from=batch_id)


def write_batch(first: DataFrame, batch_id: int, processed_root: str, rules: RulePreset, unseen_from: int = 0) -> None:
    """Enrich and write valid rows with distinct keys, none of which batches from ``unseen_from`` on wrote."""
    spark = first.sparkSession
    marker = posixpath.join(processed_root, "_batches", f"{batch_id}.done")
    if exists(spark, marker):
        return
    new = first
    if unseen_from:
        seen = _seen_keys(spark, processed_root, _months(first), unseen_from, rules.key)
        if seen is not None:
            new = _unseen(first, seen, rules.key)
    out = enrich(new).select(*PROCESSED_COLUMNS)
    # Where the files exist, a stop fell between the commit of this batch's files
    # and its marker: keep them (a downstream stream may have read them).
    if not _already_written(spark, processed_root, batch_id, out):
        (
            out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .hint("rebalance", PICKUP_YEAR, PICKUP_MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PICKUP_YEAR, PICKUP_MONTH, BATCH_COLUMN)
            .parquet(processed_root)
        )
    touch(spark, marker)


def clean_stream(
    stream: DataFrame,
    processed_root: str,
    checkpoint: str,
    rules: str | RulePreset = AS_CODED,
    *,
    once: bool = True,
) -> StreamingQuery:
    """Run the streaming cleaner from a raw trip stream into ``processed_root``."""
    p = preset(rules)
    number = batch_numbers(stream.sparkSession, processed_root, checkpoint, "_batches", "", ".done")
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def sink(df: DataFrame, batch_id: int) -> None:
        # Spark plans streams without adaptive execution; what is done with a batch are ordinary queries, which need it.
        conf = df.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, adaptive)
        try:
            arrive(df, batch_id, number, processed_root, posixpath.join(checkpoint, "keys"), p)
        finally:
            conf.set(ADAPTIVE, before)

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_stream_output(spark, processed_root: str) -> DataFrame:
    """The processed layer written by the streaming cleaner, 25 columns."""
    if not exists(spark, processed_root):
        return spark.createDataFrame([], PROCESSED_STREAM_SCHEMA).select(*PROCESSED_COLUMNS)
    return spark.read.schema(PROCESSED_STREAM_SCHEMA).parquet(processed_root).select(*PROCESSED_COLUMNS)
