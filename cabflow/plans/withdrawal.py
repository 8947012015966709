"""Take faulty source files out of the processed layer again.

Only months in which a trip came from such a file are rebuilt, from the raw
rows of all other files, so a trip that another file also reports stays, with
that file's values.  The raw files are left as received; the names of the
withdrawn ones are noted beside the layer, and later refreshes leave them out.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.rules import AS_CODED, RulePreset
from cabflow.plans.refresh import rebuild_months
from cabflow.schema import PICKUP_MONTH, PICKUP_YEAR, SOURCE_FILE
from cabflow.sources.catalog import sync_partitions
from cabflow.sources.dataset import read_processed
from cabflow.sources.layout import withdrawn_folder
from cabflow.streaming.fs import exists, move

REPORT = f"{PICKUP_YEAR} int, {PICKUP_MONTH} int, rides_before bigint, rides_after bigint, withdrawn_rides bigint, replaced_rides bigint"


def _rides(layer: DataFrame, *more) -> dict[tuple[int, int], tuple]:
    """Figures of each calendar month, of which there are few."""
    months = layer.groupBy(PICKUP_YEAR, PICKUP_MONTH).agg(F.count("*"), *more)
    return {(r[0], r[1]): tuple(r)[2:] for r in months.collect()}


def _set_aside(spark: SparkSession, root: str, months: list[tuple[int, int]]) -> None:
    """Move the folders of months without trips where readers don't look; their files stay for review."""
    run = f"_emptied-{uuid.uuid4().hex[:12]}"
    for year, month in months:
        folder = f"{PICKUP_YEAR}={year}/{PICKUP_MONTH}={month}"
        if exists(spark, posixpath.join(root, folder)):
            move(spark, posixpath.join(root, folder), posixpath.join(root, run, folder))


def withdraw_files(
    raw: DataFrame, names: DataFrame, processed_root: str, rules: str | RulePreset = AS_CODED, table: str | None = None
) -> DataFrame:
    """Withdraw the files in ``names`` (``file_name``) from the layer at ``processed_root``.

    ``raw`` holds the rows of all raw files.  One row per month that loses a
    row: trips before and after, trips gone, and trips that stay with another
    file's row.  With ``table``, the catalog's partitions follow.

    The names are noted first and months are replaced one by one, so after a
    stop a second run does what is left; it reports only that.  Once done,
    running it again changes nothing.
    """
    spark = raw.sparkSession
    noted = withdrawn_folder(processed_root)
    withdrawn = names.select(F.col("file_name").alias(SOURCE_FILE)).distinct()
    known = spark.read.parquet(noted) if exists(spark, noted) else withdrawn.limit(0)
    withdrawn.join(known, SOURCE_FILE, "left_anti").write.mode("append").parquet(noted)

    layer = read_processed(spark, processed_root)
    lost = F.count("withdrawn")
    marked = layer.select(PICKUP_YEAR, PICKUP_MONTH, SOURCE_FILE).join(withdrawn.withColumn("withdrawn", F.lit(True)), SOURCE_FILE, "left")
    before = {month: figures for month, figures in _rides(marked, lost).items() if figures[1]}
    after: dict[tuple[int, int], tuple] = {}
    if before:
        rebuild_months(raw, list(before), processed_root, rules)
        fresh = spark.createDataFrame(list(before), f"{PICKUP_YEAR} int, {PICKUP_MONTH} int")
        kept = read_processed(spark, processed_root).join(withdrawn, SOURCE_FILE, "left_anti")
        after = _rides(kept.join(F.broadcast(fresh), [PICKUP_YEAR, PICKUP_MONTH], "left_semi"))
        _set_aside(spark, processed_root, [month for month in before if month not in after])
        spark.catalog.refreshByPath(processed_root)
        if table:
            sync_partitions(spark, table)
    rows = []
    for month, (rides, lost_rows) in before.items():
        left = after.get(month, (0,))[0]
        rows.append((*month, rides, left, rides - left, lost_rows - (rides - left)))
    return spark.createDataFrame(rows, REPORT)
