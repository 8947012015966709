"""Rewrite the processed layer's many small files into the fewest large ones.

A month written by many tasks, or by many small appends, is slow to read
later.  Compaction gives each month as few files as a limit on rows per file
allows, in the order the rows already have, and leaves months alone that
already are so.

The new files are written beside the layer, in a folder that readers ignore,
and compared with the old ones.  Only then is a month's folder moved aside and
the new one moved into its place.  The old files stay in ``_replaced-<id>``
until whoever runs the lake removes them.  A stop leaves every month either
old, new, or for the moment between two renames missing; :func:`resume`, with
which each compaction begins, then puts the new folder in its place.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.schema import PARTITION_COLUMNS
from cabflow.sources.footers import list_files
from cabflow.streaming.fs import child_names, exists, move, remove

ROWS_PER_FILE = 2_000_000
_REPLACED, _COMPACTED = "_replaced-", "_compacted-"


class CompactionError(RuntimeError):
    """Raised, before anything is replaced, if the new files don't hold the same rows as the old ones."""


def _month(path: str | Column) -> Column:
    """A file's folder below the layer, such as ``pickup_year=2025/pickup_month=3``."""
    return F.regexp_extract(path, "/(" + "/".join(f"{c}=[^/]*" for c in PARTITION_COLUMNS) + ")/[^/]*$", 1)


def _file_rows(spark: SparkSession, root: str) -> DataFrame:
    """``file``, ``month`` and ``rows`` of each data file that holds rows; no column is read."""
    path = F.col("_metadata.file_path")
    return spark.read.parquet(root).groupBy(path.alias("file"), _month(path).alias("month")).agg(F.count("*").alias("rows"))


def file_layout(spark: SparkSession, root: str) -> DataFrame:
    """Per month folder: ``month``, its data ``files``, their ``rows`` and those of the ``largest`` one."""
    files = list_files(spark, root, "*.parquet").groupBy(_month("path").alias("month")).agg(F.count("*").alias("files"))
    held = _file_rows(spark, root).groupBy("month").agg(F.sum("rows").alias("rows"), F.max("rows").alias("largest"))
    return files.join(held, "month", "left").select("month", "files", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "largest")])


def _contents(spark: SparkSession, root: str, months: list[str]) -> DataFrame:
    """All columns of some months, also those that only a few files have; the partition columns keep the folders' spelling."""
    reader = spark.read.option("mergeSchema", "true").option("basePath", root)
    rows = reader.parquet(*[posixpath.join(root, m) for m in months])
    path = F.col("_metadata.file_path")
    return rows.withColumns(
        {c: F.regexp_extract(path, f"/{c}=([^/]*)/", 1) for c in PARTITION_COLUMNS} | {"__file": path, "__row": F.col("_metadata.row_index")}
    )


def _checksums(rows: DataFrame) -> dict[tuple, tuple]:
    """Per month, the number of rows and a sum of their hashes, which no order of rows changes."""
    columns = sorted(c for c in rows.columns if c not in ("__file", "__row"))
    sums = rows.groupBy(*PARTITION_COLUMNS).agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")))
    return {tuple(r)[:2]: tuple(r)[2:] for r in sums.collect()}


def _write_compacted(spark: SparkSession, root: str, months: dict[str, int], to: str, rows_per_file: int) -> None:
    """Rows keep their order: by file name and place in the file.

    ``months`` gives the rows of each month.  Consecutive rows, as many as a
    file may hold, form a run; the runs of all months are numbered, and each
    is sorted and written by a task of its own, however large the layer is.
    """
    runs, firsts = 0, []
    for month, held in months.items():
        firsts.append((month, runs))
        runs += -(-held // rows_per_file)
    ahead = Window.partitionBy("month").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = _file_rows(spark, root).join(spark.createDataFrame(firsts, "month string, __first bigint"), "month")
    starts = files.select("file", "__first", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("__start"))
    rows = _contents(spark, root, list(months))
    placed = rows.join(starts, F.col("__file") == F.col("file")).withColumn("__at", F.col("__start") + F.col("__row"))
    run = (F.col("__first") + F.floor(F.col("__at") / rows_per_file)).cast("int")
    dealt = placed.repartitionById(runs, run).sortWithinPartitions(*PARTITION_COLUMNS, "__at")
    kept = dealt.select(*[c for c in rows.columns if c not in ("__file", "__row")])
    kept.write.partitionBy(*PARTITION_COLUMNS).parquet(to)


def resume(spark: SparkSession, root: str) -> list[str]:
    """Put the months back in place that a stopped compaction had moved aside but not yet replaced."""
    restored = []
    for folder in child_names(spark, root):
        if not folder.startswith(_REPLACED):
            continue
        compacted = posixpath.join(root, _COMPACTED + folder.removeprefix(_REPLACED))
        for year in child_names(spark, posixpath.join(root, folder)):
            for month in (f"{year}/{m}" for m in child_names(spark, posixpath.join(root, folder, year))):
                if not exists(spark, posixpath.join(root, month)) and exists(spark, posixpath.join(compacted, month)):
                    move(spark, posixpath.join(compacted, month), posixpath.join(root, month))
                    restored.append(month)
    return restored


def compact(spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Give each month of the layer at ``root`` the fewest files of at most ``rows_per_file`` rows.

    Returns ``pickup_year``, ``pickup_month``, ``total_rides`` and ``files`` of
    each month as they are afterwards.  Months that need no change are not
    touched, so a second run does nothing.  The layer must not be written to
    meanwhile.
    """
    resume(spark, root)
    # One row per month.
    months = {r.month: r.rows for r in file_layout(spark, root).collect() if r.rows and (r.files > -(-r.rows // rows_per_file) or r.largest > rows_per_file)}
    if months:
        run = uuid.uuid4().hex[:12]
        compacted, replaced = posixpath.join(root, _COMPACTED + run), posixpath.join(root, _REPLACED + run)
        _write_compacted(spark, root, months, compacted, rows_per_file)
        if _checksums(_contents(spark, root, list(months))) != _checksums(_contents(spark, compacted, list(months))):
            raise CompactionError(f"the files in {compacted!r} differ from those they were made from; nothing was replaced")
        for month in months:
            move(spark, posixpath.join(root, month), posixpath.join(replaced, month))
            move(spark, posixpath.join(compacted, month), posixpath.join(root, month))
        remove(spark, compacted)
        spark.catalog.refreshByPath(root)
    return file_layout(spark, root).select(
        *[F.regexp_extract("month", f"{c}=([^/]*)", 1).cast("int").alias(c) for c in PARTITION_COLUMNS],
        F.col("rows").alias("total_rides"), "files",
    )
