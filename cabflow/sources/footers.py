"""Read Parquet footers on executors.

Listing a lake with thousands of files and opening each footer on the driver
is a serial loop.  Instead the file paths become a DataFrame, and a
``mapInPandas`` task opens only the footers of its share of the files with
pyarrow.  No row data is read.  A store that pyarrow can't open stops the job;
it says nothing about the files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """All files under ``path`` (recursively) as ``(path, file_name, length)``.

    The binary-file source lists through Spark's file index and only reads
    file contents when the ``content`` column is selected, which it is not.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
    )
    return df.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("length").cast("bigint").alias("length"),
    )


def open_file(path: str):
    """The file behind one of Spark's paths, opened for reading in its own store."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + (rest if colon else path).lstrip("/"))
    # Hadoop's names of the S3 client stand for the same store.
    store, inner = fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")
    return store.open_input_file(inner)


def _arrow_type_name(t) -> str:
    """Spark's simple-string name of an Arrow type, for the common Parquet types."""
    import pyarrow as pa

    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_binary(t) or pa.types.is_large_binary(t):
        return "binary"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("codec", T.StringType()),
        T.StructField("row_groups", T.IntegerType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq

    for batch in batches:
        out = []
        for p in batch["path"]:
            source = open_file(p)  # outside the try: a failing store is no fault of the file
            try:
                meta = pq.ParquetFile(source).metadata
                schema = meta.schema.to_arrow_schema()
                codec = None
                if meta.num_row_groups > 0 and meta.num_columns > 0:
                    codec = meta.row_group(0).column(0).compression
                for i, fld in enumerate(schema):
                    out.append((p, i + 1, fld.name, _arrow_type_name(fld.type), codec,
                                meta.num_row_groups, meta.num_rows, None))
                if len(schema) == 0:
                    out.append((p, None, None, None, codec, meta.num_row_groups, meta.num_rows, None))
            except Exception as exc:  # an unreadable file is reported, not fatal
                out.append((p, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
            finally:
                source.close()
        yield pd.DataFrame(out, columns=[f.name for f in FOOTER_SCHEMA.fields])


def footers(files: DataFrame) -> DataFrame:
    """One row per (file, column) from each file's footer, read on executors.

    ``files`` needs a ``path`` column.  Unreadable files give one row with
    ``error`` set and the other fields NULL.  Files are spread over tasks so
    that a large listing is read in parallel.
    """
    paths = files.select("path")
    return paths.repartition(max(1, paths.sparkSession.sparkContext.defaultParallelism), "path").mapInPandas(
        _read_footers, FOOTER_SCHEMA
    )


def file_listing(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """A listing of the files under ``root`` read from storage itself:
    ``path, file_name, size_bytes, codec, row_groups``.

    ``codec`` is that of the first column chunk of the first row group;
    files that are not readable Parquet (partial copies, leftovers) get NULL
    codec and row groups.  Footers are read on executors.
    """
    files = list_files(spark, root, glob)
    foot = footers(files).where((F.col("position") == 1) | F.col("position").isNull()).select(
        "path", "codec", "row_groups"
    )
    return files.join(foot, "path", "left").select(
        "path", "file_name", F.col("length").alias("size_bytes"), "codec", "row_groups"
    )
