"""Data-quality profiling of a trip table.

Every statistic that is a plain aggregate is computed in one ``agg`` so the
table is read once; the duplicate count adds one distinct aggregate, which
Spark plans in the same job.  Results come back as DataFrames rather than
console output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.aggregates import count_where
from cabflow.functions.columns import round_half_up
from cabflow.schema import DROPOFF, MEASURES, PICKUP, ROW_ORDER, TRIP_KEY

STATISTICS = ["count", "mean", "stddev", "min", "max"]


def _visible(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != ROW_ORDER]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def select_existing(df: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Project the wanted columns that exist, exact-case, in the wanted order."""
    present = set(df.columns)
    return df.select(*[_q(c) for c in (wanted or MEASURES) if c in present])


def schema_report(df: DataFrame) -> DataFrame:
    """The schema as rows: 1-based position, name, simple type string, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
        if f.name != ROW_ORDER
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``, zero on an empty input."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column under the column's own name; NaN is not NULL; 0 on no rows."""
    return df.agg(*[count_where(_q(c).isNull()).alias(c) for c in _visible(df)])


def _stat_aggs(c: str) -> list[Column]:
    x = _q(c).cast("double")
    return [
        F.count(x).cast("double").alias(f"count|{c}"),
        F.avg(x).alias(f"mean|{c}"),
        F.stddev_samp(x).alias(f"stddev|{c}"),
        F.min(x).alias(f"min|{c}"),
        F.max(x).alias(f"max|{c}"),
    ]


def _five_rows(wide: DataFrame, cols: list[str], label: str, rounded: bool) -> DataFrame:
    """Reshape ``stat|column`` cells into five rows, one per statistic."""
    parts = []
    for s in STATISTICS:
        cells = [F.col(f"`{s}|{c}`") for c in cols]
        if rounded:
            cells = [round_half_up(x, 2) for x in cells]
        parts.append(F.struct(F.lit(s).alias(label), *[x.alias(c) for x, c in zip(cells, cols)]))
    return wide.select(F.explode(F.array(*parts)).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, cols: list[str] | None = None, *, rounded: bool = False) -> DataFrame:
    """Count, mean, sample stddev, min and max of each measure, as five rows.

    Absent measures are skipped.  Cells are doubles; NaN is a value larger
    than every number, so it can make mean, stddev and max NaN.  With
    ``rounded`` the label column is ``Summary`` and every cell is rounded half
    up to 2 places.
    """
    present = [c for c in (cols or MEASURES) if c in df.columns]
    wide = df.agg(*[a for c in present for a in _stat_aggs(c)])
    return _five_rows(wide, present, "Summary" if rounded else "summary", rounded)


def describe_rounded(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``describe_numeric`` with every cell rounded half up to 2 places."""
    return describe_numeric(df, cols, rounded=True)


def _check_aggs(df: DataFrame) -> dict[str, Column | None]:
    have = set(df.columns)
    null_long = F.lit(None).cast("bigint")
    checks: dict[str, Column] = {}
    checks["nonpositive_distance"] = (
        count_where(F.col("trip_distance") <= 0) if "trip_distance" in have else null_long
    )
    checks["negative_fare"] = count_where(F.col("fare_amount") < 0) if "fare_amount" in have else null_long
    checks["missing_passengers"] = (
        count_where(F.col("passenger_count").isNull() | (F.col("passenger_count") == 0))
        if "passenger_count" in have
        else null_long
    )
    checks["reversed_interval"] = (
        count_where(F.col(DROPOFF) < F.col(PICKUP)) if {PICKUP, DROPOFF} <= have else null_long
    )
    return checks


def quality_checks(df: DataFrame) -> DataFrame:
    """The four domain checks in one row; a check whose columns are absent is NULL."""
    return df.agg(*[c.alias(n) for n, c in _check_aggs(df).items()])


def _key_struct(df: DataFrame, keys: list[str]) -> Column:
    return F.struct(*[_q(k) for k in keys if k in df.columns])


def distinct_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact number of distinct key tuples, NULLs equal; absent key columns are left out.

    A tuple is wrapped in a struct, which is never NULL itself, so tuples
    holding NULLs are counted too.
    """
    return df.agg(F.count_distinct(_key_struct(df, keys or TRIP_KEY)).cast("bigint").alias("distinct_keys"))


def duplicate_count(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows, distinct keys and the surplus rows (rows minus distinct keys)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct(_key_struct(df, keys or TRIP_KEY)).cast("bigint").alias("distinct_keys"),
    ).withColumn("duplicated_rows", (F.col("total_rows") - F.col("distinct_keys")).cast("bigint"))


def _long(wide: DataFrame, entries: list[tuple[str, str, Column]]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(chk).alias("check"), F.lit(col).alias("column_name"), v.cast("double").alias("value"))
            for chk, col, v in entries
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def raw_profile(df: DataFrame, keys: list[str] | None = None, measures: list[str] | None = None) -> DataFrame:
    """The whole raw profile as long rows ``(check, column_name, value)``.

    Row count and NULLs per column, the five statistics of each present
    measure (rounded half up to 2 places), the four domain checks, and the
    surplus of repeated keys.  One aggregate reads the measures, whose NULL
    counts follow from their counts, one the other columns, and one the keys;
    all are answered in one job.  A single aggregate holding every statistic
    would generate code too large for the JIT to compile, and a distinct count
    inside it would make Spark duplicate every row for it.
    """
    cols = _visible(df)
    present = [c for c in (measures or MEASURES) if c in df.columns]
    rows = F.col("`rows|*`")
    stats = df.agg(F.count(F.lit(1)).alias("rows|*"), *[a for c in present for a in _stat_aggs(c)])
    found = [("rows", "*", rows)] + [("nulls", c, rows - F.col(f"`count|{c}`")) for c in present]
    parts = [_long(stats, found + [(s, c, round_half_up(F.col(f"`{s}|{c}`"), 2)) for s in STATISTICS for c in present])]
    others, checks = [c for c in cols if c not in present], _check_aggs(df)
    counts = df.agg(*[count_where(_q(c).isNull()).alias(f"nulls|{c}") for c in others], *[c.alias(f"{n}|*") for n, c in checks.items()])
    parts.append(_long(counts, [("nulls", c, F.col(f"`nulls|{c}`")) for c in others] + [(n, "*", F.col(f"`{n}|*`")) for n in checks]))
    ks = [k for k in (keys or TRIP_KEY) if k in df.columns]
    per_key = df.groupBy(*[_q(k) for k in ks]).agg(F.count(F.lit(1)).alias("n"))
    parts.append(
        per_key.agg((F.sum("n") - F.count(F.lit(1))).alias("d")).select(
            F.lit("duplicates").alias("check"),
            F.lit("*").alias("column_name"),
            F.coalesce(F.col("d"), F.lit(0)).cast("double").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PROCESSED_MEASURES = ["trip_distance", "fare_amount", "tip_amount", "total_amount", "trip_duration_minutes"]


def profile_processed_layer(processed: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """n, mean, sample stddev, min and max of each measure per pickup month.

    One grouped aggregate over all measures; unrounded.
    """
    ms = measures or PROCESSED_MEASURES
    aggs = []
    for c in ms:
        x = _q(c).cast("double")
        aggs += [
            F.count(x).alias(f"n|{c}"),
            F.avg(x).alias(f"mean|{c}"),
            F.stddev_samp(x).alias(f"stddev|{c}"),
            F.min(x).alias(f"min|{c}"),
            F.max(x).alias(f"max|{c}"),
        ]
    wide = processed.groupBy("pickup_year", "pickup_month").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`n|{c}`").cast("bigint").alias("n"),
                F.col(f"`mean|{c}`").alias("mean"),
                F.col(f"`stddev|{c}`").alias("stddev"),
                F.col(f"`min|{c}`").alias("min"),
                F.col(f"`max|{c}`").alias("max"),
            )
            for c in ms
        ]
    )
    return wide.select("pickup_year", "pickup_month", F.explode(rows).alias("r")).select(
        "pickup_year", "pickup_month", "r.*"
    )


def schema_drift(current: DataFrame, legacy: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compare two column layouts, matching names ignoring case.

    ``drift`` is the first that applies of missing_in_legacy,
    missing_in_current, renamed (case differs, type equal), retyped, same.
    """
    cur = [(f.name, f.dataType.simpleString()) for f in current.schema.fields if f.name != ROW_ORDER]
    leg = [(f.name, f.dataType.simpleString()) for f in legacy.schema.fields if f.name != ROW_ORDER]
    leg_by = {n.lower(): (n, t) for n, t in leg}
    rows, seen = [], set()
    for n, t in cur:
        seen.add(n.lower())
        ln, lt = leg_by.get(n.lower(), (None, None))
        if ln is None:
            drift = "missing_in_legacy"
        elif lt != t:
            drift = "retyped"
        elif ln != n:
            drift = "renamed"
        else:
            drift = "same"
        rows.append((n, t, lt, drift))
    for n, t in leg:
        if n.lower() not in seen:
            rows.append((n, None, t, "missing_in_current"))
    spark = spark or current.sparkSession
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("column_name", "current_type", "legacy_type", "drift")]
    )
    return spark.createDataFrame(rows, schema)


def single_check(df: DataFrame, name: str) -> DataFrame:
    """One domain check as a one-row count (NULL when its columns are absent)."""
    return df.agg(_check_aggs(df)[name].alias(name))
