"""Hourly pickup counts with a lateness limit; late rows are counted aside.

The stream's event-time watermark is the latest pickup seen in earlier
micro-batches minus ``delay``.  Only pickups in the month that their source
file covers count for it, since one stray date far in the future would make
everything after it late.  A row whose pickup falls before the watermark
when it arrives is late: it is not added to its hour's pickups but to that
hour's ``late_dropped`` count, so what the limit discards stays visible.
Counts and the watermark are kept in batch-versioned tables, so a replayed
batch recomputes the same version.  Each version also notes the files it
counted: a query that starts with a new checkpoint reads all files again, and
leaves out those that earlier queries counted.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.schema import PICKUP, SOURCE_FILE
from cabflow.streaming import tables
from cabflow.streaming.fs import batch_numbers

LATE_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, pickups bigint, late_dropped bigint"


_FILE = "__file"


def _not_counted(batch: DataFrame, files: str, first: int) -> DataFrame:
    """The rows of files that no version before ``first``, that of the query's first batch, counted."""
    earlier = [posixpath.join(files, f"version={v}") for v in tables.versions(batch.sparkSession, files) if v < first]
    return batch.join(batch.sparkSession.read.schema(f"{_FILE} string").parquet(*earlier), _FILE, "left_anti") if earlier else batch


def late_batch(batch: DataFrame, batch_id: int, root: str, delay: dt.timedelta) -> None:
    spark = batch.sparkSession
    marks = posixpath.join(root, "watermark")
    counts = posixpath.join(root, "counts")
    prev = tables.latest(spark, marks, before=batch_id)
    high = prev.first()["max_pickup"] if prev is not None else None
    watermark = high - delay if high is not None else None
    rows = batch.where(F.col(PICKUP).isNotNull())
    late = F.lit(False) if watermark is None else F.col(PICKUP) < F.lit(watermark)
    w = F.window(F.col(PICKUP), "1 hour")
    inc = rows.groupBy(w.alias("w")).agg(
        F.count_if(~late).cast("bigint").alias("pickups"),
        F.count_if(late).cast("bigint").alias("late_dropped"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pickups", "late_dropped")
    tables.accumulate(inc, counts, ["window_start", "window_end"], ["pickups", "late_dropped"], batch_id)
    period = F.regexp_extract(SOURCE_FILE, r"_(\d{4}-\d{2})_", 1)
    own = rows.where(F.date_format(PICKUP, "yyyy-MM") == period)
    batch_high = own.agg(F.max(PICKUP).alias("m")).first()["m"]
    new_high = max([x for x in (high, batch_high) if x is not None], default=None)
    tables.write_version(spark.createDataFrame([(new_high,)], "max_pickup timestamp_ntz"), marks, batch_id)


def late_trip_drop_stream(
    stream: DataFrame, root: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=1), *, once: bool = True
) -> StreamingQuery:
    """Keep the counts in ``root`` current; ``stream`` reads files, each of which is counted once."""
    number = batch_numbers(stream.sparkSession, root, checkpoint, "counts", "version=")
    files = posixpath.join(root, "files")

    def sink(df: DataFrame, batch_id: int) -> None:
        new = _not_counted(df, files, number(0))
        new.select(_FILE).distinct().write.mode("overwrite").parquet(posixpath.join(files, f"version={number(batch_id)}"))
        late_batch(new, number(batch_id), root, delay)

    w = stream.withColumn(_FILE, F.col("_metadata.file_path")).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_late_counts(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, posixpath.join(root, "counts"), LATE_SCHEMA).select(
        "window_start", "window_end", "pickups", "late_dropped"
    )
