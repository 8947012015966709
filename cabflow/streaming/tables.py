"""Result tables that streaming jobs upsert into, one version per micro-batch.

Version ``b`` is the whole table after micro-batch ``b``: the previous version
with the batch's rows merged in by key.  Writing a version replaces it, so a
replayed batch rebuilds exactly the same version and nothing is counted
twice.  Readers take the newest version.  Result tables are small (one row
per window, month or zone), so each version is a full copy; a running job
removes those of its own that are ``KEPT`` or more versions old.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.streaming.fs import child_names, remove

_PREFIX = "version="
#: Versions that stay, so that a replay finds the one before it and readers can finish.
KEPT = 10
_written_here: set[str] = set()


def versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in child_names(spark, root):
        if name.startswith(_PREFIX) and name[len(_PREFIX) :].isdigit():
            out.append(int(name[len(_PREFIX) :]))
    return sorted(out)


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, f"{_PREFIX}{version}"))


def latest(spark: SparkSession, root: str, before: int | None = None, schema: str | None = None) -> DataFrame | None:
    """The newest version (older than ``before`` if given), or None."""
    vs = [v for v in versions(spark, root) if before is None or v < before]
    if not vs:
        return None
    return read_version(spark, root, vs[-1])


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write or replace one version, and remove old ones that this process wrote."""
    spark = df.sparkSession
    path = posixpath.join(root, f"{_PREFIX}{version}")
    df.repartition(1).write.mode("overwrite").parquet(path)  # else each of the tasks that keep the state leaves a file
    _written_here.add(path)
    for old in versions(spark, root):
        stale = posixpath.join(root, f"{_PREFIX}{old}")
        if old <= version - KEPT and stale in _written_here:
            remove(spark, stale)
            _written_here.discard(stale)


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(updates: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with ``updates`` replacing
    rows of equal key (NULL keys equal) and adding new keys."""
    spark = updates.sparkSession
    prev = latest(spark, root, before=batch_id)
    merged = updates
    if prev is not None:
        kept = prev.join(updates.select(*keys), _key_match(prev, updates.select(*keys), keys), "left_anti")
        merged = kept.select(*updates.columns).unionByName(updates)
    write_version(merged, root, batch_id)


def accumulate(increments: DataFrame, root: str, keys: list[str], measures: list[str], batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with ``increments`` added
    to the measures of rows of equal key."""
    spark = increments.sparkSession
    prev = latest(spark, root, before=batch_id)
    merged = increments
    if prev is not None:
        both = prev.select(*keys, *measures).unionByName(increments.select(*keys, *measures))
        merged = both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    write_version(merged, root, batch_id)


def read_table(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    """The current contents of a result table (empty with ``empty_schema`` if none)."""
    df = latest(spark, root)
    return df if df is not None else spark.createDataFrame([], empty_schema)
