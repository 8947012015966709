"""Data-quality checks of each raw file as it arrives."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.aggregates import count_where
from cabflow.schema import DROPOFF, PICKUP, SOURCE_FILE
from cabflow.streaming.fs import batch_numbers, exists

CHECKS_SCHEMA = (
    "source_file string, rows bigint, nonpositive_distance bigint, negative_fare bigint, "
    "missing_passengers bigint, reversed_interval bigint"
)


def file_checks(df: DataFrame) -> DataFrame:
    """Rows and the four domain checks per source file; NULL satisfies no check."""
    return df.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("trip_distance") <= 0).alias("nonpositive_distance"),
        count_where(F.col("fare_amount") < 0).alias("negative_fare"),
        count_where(F.col("passenger_count").isNull() | (F.col("passenger_count") == 0)).alias("missing_passengers"),
        count_where(F.col(DROPOFF) < F.col(PICKUP)).alias("reversed_interval"),
    )


def file_checks_stream(stream: DataFrame, checks_root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Append one row of checks per arrived file to ``checks_root``.

    A file is always read whole within one micro-batch, so each batch's
    per-file counts are final; the batch writes them under its own
    ``batch=<id>`` folder, which a replay replaces.
    """

    number = batch_numbers(stream.sparkSession, checks_root, checkpoint, "", "batch=")

    def sink(df: DataFrame, batch_id: int) -> None:
        file_checks(df).write.mode("overwrite").parquet(posixpath.join(checks_root, f"batch={number(batch_id)}"))

    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def read_checks(spark: SparkSession, checks_root: str) -> DataFrame:
    if not exists(spark, checks_root):
        return spark.createDataFrame([], CHECKS_SCHEMA)
    return spark.read.schema(CHECKS_SCHEMA).parquet(checks_root).select(*[c.split()[0] for c in CHECKS_SCHEMA.split(", ")])
