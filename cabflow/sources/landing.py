"""Land source files into the raw layer, list what is there, audit and change codecs.

The raw layer keeps each file's identity as a ``source_file=<name>``
directory, because Spark cannot name its output files.  Writing uses dynamic
partition overwrite, so landing a file again replaces only that file's
directory: a rerun after a stop cannot double any row.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.schema import RAW_WITH_SOURCE, ROW_ORDER, SOURCE_FILE
from cabflow.sources.fetch_log import DEFAULT_CODEC
from cabflow.sources.layout import check_no_overlap
from cabflow.streaming.fs import child_names


class LandingFailed(RuntimeError):
    """Raised at the end of a landing, or of the run it belongs to, in which some files could not be landed.

    ``files`` names them.
    """

    def __init__(self, files: list[str]):
        self.files = sorted(files)
        super().__init__(f"{len(files)} source file(s) could not be landed: {', '.join(self.files)}")


@dataclass
class LandingResult:
    """Per-file outcome of a landing: ``file_name``, ``status``, ``rows``."""

    statuses: DataFrame
    raw_root: str

    def failed_files(self) -> list[str]:
        return [r.file_name for r in self.statuses.where(F.col("status") == "failed").select("file_name").collect()]

    def raise_if_failed(self) -> None:
        """End with :class:`LandingFailed`, which names the files, if any did not land."""
        failed = self.failed_files()
        if failed:
            raise LandingFailed(failed)


def landed_names(spark: SparkSession, raw_root: str) -> DataFrame:
    """Names of files already landed under ``raw_root``, from its folders alone; an absent raw layer holds none."""
    prefix = f"{SOURCE_FILE}="
    names = [unquote(n.removeprefix(prefix)) for n in child_names(spark, raw_root) if n.startswith(prefix)]
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def plan_landing(fetches: DataFrame, present: DataFrame, year: int | None = None) -> DataFrame:
    """Status per offered file name: skipped, landed or failed.

    ``skipped`` when a file of exactly that name is already present,
    otherwise ``landed`` when any attempt returned status 200, else
    ``failed``.
    """
    offers = fetches if year is None else fetches.where(F.col("period_year") == F.lit(year))
    per_file = offers.groupBy("file_name").agg(F.max(F.col("http_status") == 200).alias("fetched"))
    have = present.select("file_name").distinct().withColumn("present", F.lit(True))
    status = (
        F.when(F.col("present"), "skipped").when(F.coalesce(F.col("fetched"), F.lit(False)), "landed").otherwise("failed")
    )
    return per_file.join(have, "file_name", "left").select("file_name", status.alias("status"))


def land_new_files(
    fetches: DataFrame,
    present: DataFrame,
    content: DataFrame,
    raw_root: str,
    year: int | None = 2025,
) -> LandingResult:
    """Land the year's offered files that are not present yet, unchanged.

    ``present`` lists file names already in the raw layer (earlier landings);
    files landed under ``raw_root`` by earlier runs count too, so a second run
    lands nothing.  ``content`` holds the offered files' rows with their
    ``source_file``.  A failed file does not stop the others; call
    :meth:`LandingResult.raise_if_failed` to fail at the end.
    """
    spark = content.sparkSession
    known = present.select("file_name").unionByName(landed_names(spark, raw_root))
    # The plan is one row per offered file.  It is fixed before anything is
    # written, so that it neither reads the folder being written nor changes
    # once the new files appear there.
    plan = spark.createDataFrame(plan_landing(fetches, known, year).collect(), "file_name string, status string")
    to_land = plan.where(F.col("status") == "landed").select(F.col("file_name").alias(SOURCE_FILE))
    rows = content.join(to_land, SOURCE_FILE, "left_semi")
    if ROW_ORDER in content.columns:
        # Keep each file's rows in table order inside its landed files; the
        # writer's required order (by source_file) is then already met.
        rows = rows.sortWithinPartitions(SOURCE_FILE, ROW_ORDER)
    rows = rows.select(*RAW_WITH_SOURCE)
    check_no_overlap(rows, raw_root)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SOURCE_FILE)
        .parquet(raw_root)
    )
    # Only the directories of the files just landed are counted.
    names = [r[SOURCE_FILE] for r in to_land.collect()]
    counts = (
        landed_layer(spark, raw_root)
        .where(F.col(SOURCE_FILE).isin(names))
        .groupBy(F.col(SOURCE_FILE).alias("file_name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    statuses = plan.join(counts, "file_name", "left").select(
        "file_name",
        "status",
        F.when(F.col("status") == "landed", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )
    return LandingResult(statuses, raw_root)


def landed_layer(spark: SparkSession, raw_root: str) -> DataFrame:
    """The rows of the raw layer written by landing, ``source_file`` from the directories."""
    from cabflow.schema import RAW_SCHEMA

    return spark.read.schema(RAW_SCHEMA).parquet(raw_root).select(*RAW_WITH_SOURCE)


def landing_inventory(listing: DataFrame, year: int = 2025) -> DataFrame:
    """Per month of ``year``: the raw-layer files present, their sizes, and how
    many of the twelve months have a file.

    A file belongs to month ``mm`` when its name is ``trips_<year>-<mm>_...parquet``;
    names ending otherwise (such as copy leftovers) do not count.  A month
    without files gives one row with ``present`` false.  The month spine is
    the calendar; the month count is taken over the (small) listing.
    """
    spark = listing.sparkSession
    pattern = rf"^trips_{year}-(\d\d)_.*\.parquet$"
    files = listing.where(F.col("file_name").rlike(pattern)).select(
        F.regexp_extract("file_name", pattern, 1).cast("int").alias("month"), "file_name", "size_bytes"
    )
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    with_file = files.select("month").distinct().withColumn("has_file", F.lit(1))
    # Twelve rows, one per month: the running total over all of them is the
    # number of months with a file.
    per_month = months.join(with_file, "month", "left").withColumn(
        "months_present", F.sum(F.coalesce(F.col("has_file"), F.lit(0))).over(Window.partitionBy())
    )
    return (
        per_month.join(files, "month", "left")
        .select(
            "month",
            "file_name",
            F.col("size_bytes").cast("bigint"),
            F.col("file_name").isNotNull().alias("present"),
            F.col("months_present").cast("bigint"),
        )
    )


def codec_audit(listing: DataFrame, target: str = DEFAULT_CODEC) -> DataFrame:
    """Each file's codec in lower case and whether it must be rewritten to ``target``.

    ``needs_rewrite`` is NULL when the codec is unknown (unreadable file).
    """
    codec = F.lower(F.col("codec"))
    return listing.select("path", codec.alias("codec"), (codec != F.lit(target.lower())).alias("needs_rewrite"))


def recompress(
    listing: DataFrame,
    contents: DataFrame | dict[str, DataFrame],
    dest_root: str,
    target: str = DEFAULT_CODEC,
) -> DataFrame:
    """Rewrite files whose codec is not ``target`` under ``dest_root``, same rows.

    ``contents`` holds the files' rows with their ``source_file``; where files
    have several layouts, those of each by its name.  A layout's files go to a folder of its name
    with the columns and types they have, so each folder reads as one table.
    Source files are left untouched; the destination must not overlap them.
    Per listed path: ``action`` is skipped (already ``target``), rewritten, or
    unreadable (codec unknown), and ``rows`` the rewritten row count.  With
    nothing to rewrite no write happens.
    """
    spark = listing.sparkSession
    action = (
        F.when(F.col("codec").isNull(), "unreadable")
        .when(F.lower("codec") != target.lower(), "rewritten")
        .otherwise("skipped")
    )
    plan = listing.select("path", "file_name", action.alias("action"))
    names = plan.where(F.col("action") == "rewritten").select(F.col("file_name").alias(SOURCE_FILE)).distinct()
    counts = spark.createDataFrame([], "file_name string, n bigint")
    if names.limit(1).count() > 0:
        for layout, content in ({"": contents} if isinstance(contents, DataFrame) else contents).items():
            dest = posixpath.join(dest_root, layout)
            rows = content.join(names, SOURCE_FILE, "left_semi")
            if ROW_ORDER in content.columns:
                rows = rows.sortWithinPartitions(SOURCE_FILE, ROW_ORDER)
            rows = rows.select(*[c for c in content.columns if c != ROW_ORDER])
            check_no_overlap(rows, dest)
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", target.lower())
                .partitionBy(SOURCE_FILE)
                .parquet(dest)
            )
            counts = counts.unionByName(_rows_per_file(spark, dest))
    counts = counts.groupBy("file_name").agg(F.sum("n").alias("n"))
    return plan.join(counts, "file_name", "left").select(
        "path",
        "action",
        F.when(F.col("action") == "rewritten", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def _rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    """``file_name`` and row count ``n`` of each landed file; no column is read."""
    names = T.StructType([T.StructField(SOURCE_FILE, T.StringType())])
    return spark.read.schema(names).parquet(root).groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count("*").alias("n"))


def land_folder(spark: SparkSession, source_dir: str, raw_root: str, present: DataFrame | None = None) -> LandingResult:
    """Land the Parquet files of ``source_dir`` that the raw layer lacks.

    Every file's footer is read first (on executors); a file that cannot be
    read is reported as ``failed`` and does not stop the others.  Readable
    files are landed unchanged under ``source_file=<file name>``; names
    already landed (or listed in ``present``) are ``skipped``.  Call
    :meth:`LandingResult.raise_if_failed` to fail at the end.
    """
    from cabflow.schema import RAW_SCHEMA
    from cabflow.sources.footers import file_listing

    listing = file_listing(spark, source_dir, "*.parquet")
    known = landed_names(spark, raw_root)
    if present is not None:
        known = known.unionByName(present.select("file_name"))
    known = known.distinct().withColumn("known", F.lit(True))
    status = (
        F.when(F.col("known"), "skipped").when(F.col("codec").isNull() & F.col("row_groups").isNull(), "failed")
        .otherwise("landed")
    )
    # One row per source file, fixed before anything is written.
    plan = spark.createDataFrame(
        listing.join(known, "file_name", "left").select("path", "file_name", status.alias("status")).collect(),
        "path string, file_name string, status string",
    )
    paths = [r.path for r in plan.where(F.col("status") == "landed").select("path").collect()]
    if paths:
        fields = [f for f in RAW_SCHEMA.fields if f.name != SOURCE_FILE]
        rows = (
            spark.read.schema(T.StructType(fields)).parquet(*paths)
            .withColumn(SOURCE_FILE, F.col("_metadata.file_name"))
            .select(*RAW_WITH_SOURCE)
        )
        check_no_overlap(rows, raw_root)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_FILE)
            .parquet(raw_root)
        )
    counts = (
        landed_layer(spark, raw_root).groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("n"))
        if paths or landed_names(spark, raw_root).limit(1).count() > 0
        else spark.createDataFrame([], "file_name string, n bigint")
    )
    statuses = plan.join(counts, "file_name", "left").select(
        "file_name",
        "status",
        F.when(F.col("status") == "landed", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )
    return LandingResult(statuses, raw_root)
