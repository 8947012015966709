"""Scan raw trip files under the declared schema, keeping table order."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import RAW_FIELDS, RAW_SCHEMA, RAW_WITH_SOURCE, ROW_ORDER, SOURCE_FILE
from cabflow.sources.footers import footers, list_files

log = logging.getLogger(__name__)

#: Conditions with which Spark refuses to merge the schemas of files.
UNMERGEABLE = ["CANNOT_MERGE_SCHEMAS", "FAILED_READ_FILE.CANNOT_READ_FILE_FOOTER"]


class SchemaMismatchError(ValueError):
    """Raised when an input file's column types differ from the declared schema."""

    def __init__(self, mismatches: list[dict]):
        self.mismatches = mismatches
        lines = [f"{m['path']}: {m['column_name']} is {m['found']}, declared {m['declared']}" for m in mismatches]
        super().__init__("input files do not match the declared raw schema:\n  " + "\n  ".join(lines))


def row_order(part: int | Column = 0) -> Column:
    """Position of each row in table order, taken from the file scan itself.

    ``part`` ranks whole tables that are stacked (earlier tables first); then
    rows follow file path and the row's index inside its file.  This needs no
    sort, no driver pass and no ``monotonically_increasing_id``, whose values
    depend on how files are packed into tasks.
    """
    p = F.lit(part) if isinstance(part, int) else part
    return F.struct(
        p.cast("int").alias("part"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_row_order(df: DataFrame, part: int = 0) -> DataFrame:
    """Attach the hidden table-order column to a DataFrame read straight from files."""
    return df.withColumn(ROW_ORDER, row_order(part))


def drop_row_order(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ORDER) if ROW_ORDER in df.columns else df


def declared_types(schema: T.StructType = RAW_SCHEMA) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_mismatches(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Per file, declared columns whose stored type differs, plus unreadable files.

    Columns of ``schema`` that a file lacks are allowed (they read as NULL);
    the file-name column may come from the directory layout instead.
    """
    decl = spark.createDataFrame(
        [(n, t) for n, t in declared_types(schema).items()], "column_name string, declared string"
    )
    foot = footers(list_files(spark, path, "*.parquet"))
    bad_type = (
        foot.where(F.col("error").isNull())
        .join(decl, "column_name")
        .where(F.col("data_type") != F.col("declared"))
        .select("path", "column_name", F.col("data_type").alias("found"), "declared")
    )
    unreadable = foot.where(F.col("error").isNotNull()).select(
        "path", F.lit(None).cast("string").alias("column_name"), F.col("error").alias("found"),
        F.lit(None).cast("string").alias("declared"),
    )
    return bad_type.unionByName(unreadable)


def stored_as_declared(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> bool:
    """Whether every file under ``path`` stores the declared columns it has with their declared types.

    Spark's own reader merges the files' schemas in one distributed job, so
    this works on any store that Spark reads.  Files that don't agree with
    each other, or that aren't Parquet, can't be merged.
    """
    reader = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        stored = reader.parquet(path).schema
    except Py4JJavaError as error:
        if not any(condition in str(error) for condition in UNMERGEABLE):
            raise
        return False
    declared = declared_types(schema)
    return all(declared.get(f.name, f.dataType.simpleString()) == f.dataType.simpleString() for f in stored.fields)


def scan_raw_trips(
    spark: SparkSession,
    path: str,
    *,
    validate: bool = True,
    part: int = 0,
    schema: T.StructType = RAW_SCHEMA,
) -> DataFrame:
    """Read every raw trip file under ``path`` as one table under the declared schema.

    Every file's schema is checked first; any column of another type raises
    :class:`SchemaMismatchError` naming the files instead of being cast.  Rows
    keep their values (NaN stays NaN, text is not trimmed).  ``source_file``
    comes from the data when stored, else from the file name.  The result
    carries the hidden table-order column; :func:`drop_row_order` removes it.
    """
    if validate and not stored_as_declared(spark, path, schema):
        bad = [r.asDict() for r in schema_mismatches(spark, path, schema).collect()]
        raise SchemaMismatchError(bad)
    stored = spark.read.parquet(path)
    if SOURCE_FILE in stored.columns:
        # Stored in the files, or as source_file=<name> directories of a landed layer.
        df = spark.read.schema(schema).parquet(path)
    else:
        read_schema = T.StructType([f for f in schema.fields if f.name != SOURCE_FILE])
        df = spark.read.schema(read_schema).option("recursiveFileLookup", "true").parquet(path)
        df = df.withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
    return with_row_order(df, part).select(*RAW_WITH_SOURCE, ROW_ORDER)


def read_trip_table(spark: SparkSession, path: str, part: int = 0) -> DataFrame:
    """Read a trip table as stored (types unchanged), with the table-order column."""
    return with_row_order(spark.read.parquet(path), part)


def _find(columns: list[str], name: str) -> str | None:
    exact = [c for c in columns if c == name]
    if exact:
        return exact[0]
    folded = [c for c in columns if c.lower() == name.lower()]
    return folded[0] if folded else None


def _conform(c: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Cast keeping whole, in-range values and turning the rest into NULL."""
    if src == dst:
        return c
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(dst, integral) and isinstance(src, (T.FloatType, T.DoubleType)):
        whole = (c % F.lit(1.0)) == F.lit(0.0)
        return F.when(whole, c.try_cast(dst)).otherwise(F.lit(None).cast(dst))
    return c.try_cast(dst)


def conform_to_raw(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Map a trip table of an older layout onto the declared raw schema.

    Columns match by exact name, else ignoring case (``airport_fee`` feeds
    ``Airport_fee``).  Wider or fractional types narrow only when the value is
    whole and in range; anything else becomes NULL.  Declared columns the
    table lacks are NULL.  The table-order column is carried through.
    """
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        src = _find(df.columns, f.name)
        if src is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(_conform(F.col(f"`{src}`"), fields[src], f.dataType).alias(f.name))
    if ROW_ORDER in types:
        out.append(F.col(ROW_ORDER))
    return df.select(*out)


def merge_legacy(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Stack current-layout and older-layout trips under the current schema.

    Both inputs should carry the table-order column with the current table
    ranked first, so that legacy rows follow current rows in table order.
    """
    return conform_to_raw(current).unionByName(conform_to_raw(legacy))


RAW_FIELD_NAMES = [n for n, _ in RAW_FIELDS]
