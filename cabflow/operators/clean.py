"""Validity filtering, deduplication and the audits around them.

Deduplication keeps, per trip key, the row that comes first in table order.
It runs as a grouped ``min`` over a struct led by the row's table position:
the aggregate is combined on the map side, so a key repeated millions of
times (one hot key may hold a large share of a month) shrinks to one row per
task before the shuffle, and no group is ever materialised in one task.
Joins that need to tell individual rows apart match on the unique
table-position column, which hashes evenly whatever the key skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.aggregates import count_where
from cabflow.functions.rules import AS_CODED, AS_DOCUMENTED, RULE_COLUMNS, RulePreset, preset
from cabflow.schema import DROPOFF, PICKUP, ROW_ORDER, TRIP_KEY_WITHOUT_VENDOR


def filter_valid(df: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Keep rows for which every rule of the preset is true; NULL fails."""
    return df.where(preset(rules).conjunction())


def deduplicate(df: DataFrame, key: list[str], order: str = ROW_ORDER) -> DataFrame:
    """One whole row per key (NULLs equal), the first by the ``order`` column.

    ``order`` must be unique per row (the table-position column is).  Output
    columns keep the input order.
    """
    cols = df.columns
    rest = [c for c in cols if c not in key and c != order]
    picked = df.groupBy(*key).agg(F.min(F.struct(F.col(order), *[F.col(f"`{c}`") for c in rest])).alias("__first"))
    return picked.select(*[F.col(f"`{k}`") for k in key], "__first.*").select(*[F.col(f"`{c}`") for c in cols])


def clean(df: DataFrame, rules: str | RulePreset = AS_CODED, key: list[str] | None = None) -> DataFrame:
    """Validity filter, then one row per key.  Filtering first matters: an
    invalid first row must not hide a valid later one."""
    p = preset(rules)
    return deduplicate(filter_valid(df, p), key or p.key)


def repeated_positions(df: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Table positions of the valid rows that repeat an earlier valid row's key.

    Only keys that occur more than once, which are few, are matched with rows,
    and only keys and positions are shuffled.
    """
    p = preset(rules)
    narrow = df.where(p.conjunction()).select(*p.key, ROW_ORDER)
    firsts = narrow.groupBy(*p.key).agg(F.min(ROW_ORDER).alias("first"), F.count("*").alias("n")).where("n > 1")
    same_key = reduce(Column.__and__, [narrow[k].eqNullSafe(firsts[k]) for k in p.key])
    return narrow.join(firsts, same_key & (narrow[ROW_ORDER] != F.col("first"))).select(narrow[ROW_ORDER])


def quarantine(
    df: DataFrame, rules: str | RulePreset = AS_CODED, repeated: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, quarantined); quarantined rows carry ``reasons``.

    ``reasons`` lists, in rule order, every rule a row breaks, or
    ``duplicate`` for a valid row that is not its key's first.  Invalid rows
    never move through a shuffle; valid rows are matched with the positions of
    the repeated ones.  ``repeated`` may pass these already computed: Spark
    then knows their size and, where that is small, moves no row to match it.
    """
    p = preset(rules)
    valid = p.valid()
    kept = deduplicate(df.where(p.conjunction()), p.key)
    if repeated is None:
        repeated = repeated_positions(df, p)
    reasons = F.array_compact(
        F.array(*[F.when(~p.predicate(name), F.lit(name)) for name in p.rule_names()])
    )
    invalid = df.where(~valid).withColumn("reasons", reasons)
    duplicates = df.where(p.conjunction()).join(repeated, ROW_ORDER, "left_semi").withColumn("reasons", F.array(F.lit("duplicate")))
    return kept, invalid.unionByName(duplicates)


def filter_rule_breakdown(df: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Rows each rule rejects, alone and in total, in one pass over the input.

    ``failing_rows`` counts rows where the rule is not true (NULL fails);
    ``only_rule_rows`` those failing this rule and no other.  The row
    ``all`` counts rows failing any rule.
    """
    p = preset(rules)
    names = p.rule_names()
    aggs = []
    for name in names:
        fails = ~p.predicate(name)
        others_pass = F.lit(True)
        for other in names:
            if other != name:
                others_pass = others_pass & p.predicate(other)
        aggs.append(count_where(fails).alias(f"f_{name}"))
        aggs.append(count_where(fails & others_pass).alias(f"o_{name}"))
    aggs.append(count_where(~p.valid()).alias("f_all"))
    wide = df.agg(*aggs)
    stack = ", ".join([f"'{n}', f_{n}, o_{n}" for n in names] + ["'all', f_all, CAST(NULL AS BIGINT)"])
    return wide.selectExpr(f"stack({len(names) + 1}, {stack}) AS (rule, failing_rows, only_rule_rows)")


def cleaning_audit(df: DataFrame, presets: list[str | RulePreset] | None = None) -> DataFrame:
    """Rows before cleaning, kept and removed, one row per rule preset.

    Kept rows are the distinct keys among valid rows, which is exactly what
    deduplication keeps.  Each preset's key must contain that of the next one
    (longest first): rows are then grouped by the longest key, with a flag per
    preset, and these groups by the shorter one, so rows are shuffled once and
    never copied per preset.
    """
    ps = sorted((preset(x) for x in (presets or [AS_CODED, AS_DOCUMENTED])), key=lambda p: -len(p.key))
    if any(not set(short.key) <= set(long.key) for long, short in zip(ps, ps[1:])):
        raise ValueError("the presets' keys are not contained in each other")
    groups = df.select(*ps[0].key, F.lit(1).cast("bigint").alias("raw_rows"), *[p.valid().cast("bigint").alias(p.name) for p in ps])
    for i, p in enumerate(ps):
        # Presets already grouped by their own key count its valid groups; the others keep their flag.
        done, open_ = ["raw_rows", *[q.name for q in ps[:i]]], [q.name for q in ps[i:]]
        groups = groups.groupBy(*p.key).agg(*[F.sum(c).alias(c) for c in done], *[F.max(c).alias(c) for c in open_])
    total = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["raw_rows", *[p.name for p in ps]]])
    stack = ", ".join(f"'{p.name}', {p.name}" for p in ps)
    return total.selectExpr("raw_rows", f"stack({len(ps)}, {stack}) AS (rules, kept_rows)").select(
        "rules", "raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows")
    )


def rule_preset_difference(df: DataFrame) -> DataFrame:
    """Processed rows one preset keeps and the other drops, by cause.

    Rows are matched by their raw table position.  Everything the coded
    rules keep passes the documented filter too, so a coded-only row was
    removed by the documented four-column deduplication.
    """
    # Only keys, tested columns and the row position matter here; narrowing
    # first keeps the two deduplication shuffles small.
    need = set(AS_CODED.key) | set(AS_DOCUMENTED.key) | set(RULE_COLUMNS) | {ROW_ORDER}
    df = df.select(*[c for c in df.columns if c in need])
    coded = clean(df, AS_CODED).select(ROW_ORDER, F.lit(True).alias("in_coded"))
    documented = clean(df, AS_DOCUMENTED).select(
        ROW_ORDER, "passenger_count", "fare_amount", PICKUP, DROPOFF, F.lit(True).alias("in_documented")
    )
    both = documented.join(coded, ROW_ORDER, "full_outer")
    direction = (
        F.when(F.col("in_documented") & F.col("in_coded").isNull(), "documented_only")
        .when(F.col("in_coded") & F.col("in_documented").isNull(), "coded_only")
    )
    cause = (
        F.when(F.col("in_documented").isNull(), "dedup")
        .when(F.col("passenger_count").isNull(), "null_passengers")
        .when(F.col("fare_amount") == 0, "zero_fare")
        .when(F.col(DROPOFF) == F.col(PICKUP), "zero_duration")
        .otherwise("dedup")
    )
    return (
        both.select(direction.alias("direction"), cause.alias("cause"))
        .where(F.col("direction").isNotNull())
        .groupBy("direction", "cause")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def vendor_conflict_duplicates(df: DataFrame, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Trips reported under several vendors: valid rows equal on both times and
    both zones whose non-NULL vendors differ.

    The set of vendors per group is bounded by the handful of vendor codes and
    is merged map-side, so even a very large group stays small in memory.
    """
    key = list(TRIP_KEY_WITHOUT_VENDOR)
    return (
        filter_valid(df, rules)
        .groupBy(*key)
        .agg(
            F.array_sort(F.collect_set("VendorID")).alias("vendors"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("vendors") >= 2)
        .select(*key, F.col("vendors").cast("array<int>"), "rows")
    )


def filter_rule(df: DataFrame, rule: str, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Keep rows for which one rule of the preset is true (NULL fails)."""
    return df.where(preset(rules).rules[rule]())
