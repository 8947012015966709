"""Streaming reads of raw trip files and of the processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import RAW_SCHEMA, RAW_WITH_SOURCE, ROW_ORDER
from cabflow.sources.dataset import PROCESSED_SCHEMA
from cabflow.sources.trips import row_order

BATCH_COLUMN = "stream_batch"
#: When the file that a row came in was last written, by which files arrive.
ARRIVED = "__arrived"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

PROCESSED_STREAM_SCHEMA = T.StructType(
    list(PROCESSED_SCHEMA.fields) + [T.StructField(BATCH_COLUMN, T.LongType())]
)


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session look up a batch's files in a few tasks per core; Spark would take a task for each file.

    Streams read this setting with every batch, so it stays.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS)) > most:
        spark.conf.set(_LISTING_TASKS, most)


def raw_trip_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """Raw trip files as they arrive in ``source_dir``, under the declared schema.

    The schema is declared, never inferred, so a stream cannot drift.  Files
    are taken oldest first; ``source_file`` comes from the rows or from
    ``source_file=<name>`` folders.  Each row carries its file's time and its
    table position (file path, row index) for first-arrival rules.

    A batch takes files up to a size, however many they are: each batch has
    costs of its own and compares its trips with those of the batches before,
    so many small files must not make many batches.  A number of files, where
    given, limits it instead.
    """
    _list_in_few_tasks(spark)
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = spark.readStream.schema(RAW_SCHEMA).option(*limit)
    df = reader.parquet(source_dir)
    arrived = F.col("_metadata.file_modification_time")
    return df.withColumns({ROW_ORDER: row_order(0), ARRIVED: arrived}).select(*RAW_WITH_SOURCE, ROW_ORDER, ARRIVED)


def processed_trip_stream(spark: SparkSession, processed_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Processed trips as the streaming cleaner appends them."""
    _list_in_few_tasks(spark)
    reader = spark.readStream.schema(PROCESSED_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(processed_root)
