"""The whole lake run: land, clean and enrich, publish, register, report.

Each step is a Spark job that reads what the previous one wrote, so a stop
at any point leaves consistent files and a rerun redoes only what is
missing: landing skips files already present, the processed layer and the
table's partitions are replaced, and the reports are recomputed.  An
exception in any step stops the run there.  A file that never arrived stops
nothing, but is noted beside the reports and makes the run end in failure.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabflow.functions.rules import AS_CODED, RulePreset
from cabflow.operators.reports import analytical_reports
from cabflow.plans.processed import PublishResult, publish_processed
from cabflow.sources.catalog import list_partitions, register_table, sync_partitions
from cabflow.sources.landing import LandingResult, land_new_files
from cabflow.sources.trips import scan_raw_trips


@dataclass
class LakeRun:
    landing: LandingResult
    published: PublishResult
    table: str
    partitions: DataFrame
    reports: dict[str, DataFrame]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_lake(
    spark: SparkSession,
    fetches: DataFrame,
    present: DataFrame,
    content: DataFrame,
    raw_root: str,
    processed_root: str,
    reports_root: str,
    table: str = "processed_trips",
    year: int = 2025,
    rules: str | RulePreset = AS_CODED,
    *,
    fail_on_missing_files: bool = True,
    report: Callable[[str], None] | None = print,
) -> LakeRun:
    """Run every step in order and return what each produced.

    ``fetches`` is the fetch log, ``present`` the names already in the raw
    layer, ``content`` the offered files' rows.  Each report is written to its
    own folder in ``reports_root``.  Files with no successful fetch are
    recorded as failed in the folder ``landing`` there and the run goes on
    without them; unless ``fail_on_missing_files`` is false it ends, after the
    reports, with :class:`LandingFailed`, which names them.
    """
    landing = land_new_files(fetches, present, content, raw_root, year)
    landing = LandingResult(_stored(landing.statuses, posixpath.join(reports_root, "landing")), raw_root)
    raw = scan_raw_trips(spark, raw_root)
    published = publish_processed(raw, processed_root, rules, report=report)
    register_table(spark, table, processed_root)
    sync_partitions(spark, table)
    reports = {}
    for name, rows in analytical_reports(spark.table(table), year).items():
        reports[name] = _stored(rows, posixpath.join(reports_root, name))
    if fail_on_missing_files:
        landing.raise_if_failed()
    return LakeRun(landing, published, table, list_partitions(spark, table), reports)
