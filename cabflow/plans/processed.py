"""Raw trips to the processed layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cabflow.functions.rules import AS_CODED, RULE_COLUMNS, RulePreset, preset
from cabflow.operators.clean import clean, quarantine, repeated_positions
from cabflow.operators.enrich import enrich
from cabflow.schema import PROCESSED_COLUMNS, ROW_ORDER
from cabflow.sources.dataset import read_processed, write_partitioned


def narrow_for(raw: DataFrame, columns: list[str] | None, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Keep only what cleaning needs plus ``columns`` (None keeps everything).

    Deduplication carries each surviving row through a shuffle inside one
    struct, and Catalyst cannot prune struct fields through that aggregate;
    narrowing first means a report shuffles the handful of columns it uses,
    not the whole row.
    """
    if columns is None:
        return raw
    p = preset(rules)
    want = set(columns) | set(p.key) | set(RULE_COLUMNS) | {ROW_ORDER}
    return raw.select(*[c for c in raw.columns if c in want])


def processed_with_order(raw: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Clean, deduplicate and enrich, keeping the hidden table-order column."""
    return enrich(clean(raw, rules))


def raw_to_processed(
    raw: DataFrame, rules: str | RulePreset = AS_CODED, columns: list[str] | None = None
) -> DataFrame:
    """The processed trips as a lazy DataFrame: 21 raw columns plus 4 derived.

    With ``columns`` only those raw columns (plus the trip key and the columns
    the rules test) are carried; the derived columns are always added.
    """
    out = processed_with_order(narrow_for(raw, columns, rules), rules)
    return out.select(*[c for c in PROCESSED_COLUMNS if c in out.columns])


@dataclass
class PublishResult:
    """Counts observed while the processed layer was written, and the layer itself."""

    raw_rows: int
    kept_rows: int
    removed_rows: int
    path: str
    data: DataFrame


def publish_processed(
    raw: DataFrame,
    path: str,
    rules: str | RulePreset = AS_CODED,
    *,
    report: Callable[[str], None] | None = print,
) -> PublishResult:
    """Clean, deduplicate, enrich and write the processed layer in one Spark job.

    Both counts come from file footers, without reading columns, so they are
    exact even if tasks are repeated, and the rules reach the scan.  The output
    replaces the whole dataset; a destination overlapping the input is
    refused.  ``report`` receives the counts and the final schema.
    """
    raw_n = raw.count()
    out = processed_with_order(raw, rules).select(*PROCESSED_COLUMNS)
    write_partitioned(out, path)
    data = read_processed(raw.sparkSession, path)
    kept_n = data.count()
    if report is not None:
        report(f"raw rows: {raw_n}, kept rows: {kept_n}, removed rows: {raw_n - kept_n}")
        report(data.schema.treeString())
    return PublishResult(raw_n, kept_n, raw_n - kept_n, path, data)


def publish_with_quarantine(
    raw: DataFrame, kept_path: str, quarantine_path: str, rules: str | RulePreset = AS_CODED
) -> tuple[DataFrame, DataFrame]:
    """Write kept rows to the processed layer and rejected rows, with reasons, apart.

    Returns both written datasets, read back.  Destinations that overlap the
    input or each other are refused before anything is written.  Whole rows are
    shuffled once, to deduplicate the kept ones; of the repeated rows only
    the positions are worked out beforehand.
    """
    from cabflow.sources.layout import OverlapError, check_no_overlap, fresh_dir, is_under

    for path in (kept_path, quarantine_path):
        check_no_overlap(raw, path)
    if is_under(kept_path, quarantine_path) or is_under(quarantine_path, kept_path):
        raise OverlapError(f"destinations {kept_path!r} and {quarantine_path!r} overlap")
    repeated = fresh_dir(raw.sparkSession, "repeated-positions")
    repeated_positions(raw, rules).write.parquet(repeated)
    kept, rejected = quarantine(raw, rules, repeated=raw.sparkSession.read.parquet(repeated))
    write_partitioned(enrich(kept).select(*PROCESSED_COLUMNS), kept_path)
    rejected.drop(ROW_ORDER).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return read_processed(spark, kept_path), spark.read.parquet(quarantine_path)


def multi_year_processed(current: DataFrame, legacy: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Clean, deduplicate and enrich older-layout and current trips as one layer.

    Legacy rows are mapped onto the current schema and follow the current rows
    in table order (their table-order rank must be higher).
    """
    from cabflow.sources.trips import merge_legacy

    return raw_to_processed(merge_legacy(current, legacy), rules)
