"""Refresh only the months of the processed layer that new files touch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.rules import AS_CODED, RulePreset
from cabflow.plans.processed import raw_to_processed
from cabflow.schema import PICKUP, PICKUP_MONTH, PICKUP_YEAR, SOURCE_FILE
from cabflow.sources.layout import check_no_overlap, withdrawn_folder
from cabflow.streaming.fs import exists


def touched_months(raw: DataFrame, new_files: DataFrame) -> DataFrame:
    """(pickup_year, pickup_month) of every row that arrived in a new file.

    At most one row per calendar month, so the result is small by
    construction whatever the data volume.
    """
    names = new_files.select(F.col("file_name").alias(SOURCE_FILE)).distinct()
    return (
        raw.join(names, SOURCE_FILE, "left_semi")
        .where(F.col(PICKUP).isNotNull())
        .select(F.year(PICKUP).cast("int").alias(PICKUP_YEAR), F.month(PICKUP).cast("int").alias(PICKUP_MONTH))
        .distinct()
    )


def picked_up_in(months: list[tuple[int, int]]) -> Column:
    """Whether a pickup lies in one of the months, as plain ranges that the Parquet scan can skip by."""
    starts = sorted(12 * year + month - 1 for year, month in months)
    first = [m for m in starts if m - 1 not in starts]
    last = [m + 1 for m in starts if m + 1 not in starts]

    def day(month: int) -> Column:
        return F.expr(f"TIMESTAMP_NTZ '{month // 12:04d}-{month % 12 + 1:02d}-01'")

    spans = [(F.col(PICKUP) >= day(a)) & (F.col(PICKUP) < day(b)) for a, b in zip(first, last)]
    return reduce(Column.__or__, spans)


def refresh_months(
    raw: DataFrame,
    new_files: DataFrame,
    processed_root: str,
    rules: str | RulePreset = AS_CODED,
) -> DataFrame:
    """Rebuild the partitions that new files touch from all raw rows of those months.

    Every trip key holds its pickup time, so a key lies in one month and the
    rebuilt months are exactly what a full rebuild would give them.  The
    write uses dynamic partition overwrite: only touched partitions are
    replaced, so rerunning after a stop gives the same table.  Files withdrawn
    from the layer earlier stay out.  Returns the touched months.
    """
    spark = raw.sparkSession
    # Calendar months: a handful of rows, whatever the data volume.
    touched = sorted((r[PICKUP_YEAR], r[PICKUP_MONTH]) for r in touched_months(raw, new_files).collect())
    months = spark.createDataFrame(touched, f"{PICKUP_YEAR} int, {PICKUP_MONTH} int")
    if not touched:
        return months
    rebuild_months(raw, touched, processed_root, rules)
    return months


def rebuild_months(raw: DataFrame, months: list[tuple[int, int]], processed_root: str, rules: str | RulePreset = AS_CODED) -> None:
    """Replace these months of the layer by what the raw rows of all files not withdrawn give."""
    spark, noted = raw.sparkSession, withdrawn_folder(processed_root)
    if exists(spark, noted):
        raw = raw.join(spark.read.parquet(noted), SOURCE_FILE, "left_anti")
    rebuilt = raw_to_processed(raw.where(picked_up_in(months)), rules)
    check_no_overlap(rebuilt, processed_root)
    (
        rebuilt.hint("rebalance", PICKUP_YEAR, PICKUP_MONTH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PICKUP_YEAR, PICKUP_MONTH)
        .parquet(processed_root)
    )
