"""Write and read the partitioned processed dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow.schema import PARTITION_COLUMNS, PROCESSED_COLUMNS, RAW_SCHEMA
from cabflow.sources.layout import check_no_overlap

PROCESSED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("trip_duration_minutes", T.DoubleType()),
        T.StructField("pickup_time_of_day", T.StringType()),
        T.StructField("pickup_year", T.IntegerType()),
        T.StructField("pickup_month", T.IntegerType()),
    ]
)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: list[str] | None = None,
    *,
    compression: str | None = None,
    rebalance: bool = True,
) -> None:
    """Replace the dataset at ``path`` with Parquet in ``by`` directories.

    The overwrite is static: partitions absent from ``df`` disappear, so a
    second write leaves the same rows, not twice as many.  A ``rebalance``
    hint shuffles rows to their partition before writing, so each task writes
    few, large files instead of one small file per partition it happens to
    see; adaptive execution splits an oversized partition across tasks.
    """
    by = list(by or PARTITION_COLUMNS)
    check_no_overlap(df, path)
    out = df.hint("rebalance", *by) if rebalance else df
    w = out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed dataset; year and month come from the directory names."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(path).select(*PROCESSED_COLUMNS)
