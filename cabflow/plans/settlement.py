"""Take trips whose charge was later reversed out of revenue.

A reversal is a raw row with a negative fare and the key of the trip it takes
back.  Trips without one form the settled layer; reversals that match no trip
are written apart, for someone to look at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import round_half_up
from cabflow.functions.rules import AS_CODED, RulePreset, preset
from cabflow.plans.processed import raw_to_processed
from cabflow.schema import PICKUP, PICKUP_MONTH, PICKUP_YEAR, ROW_ORDER
from cabflow.sources.dataset import write_partitioned
from cabflow.sources.layout import check_no_overlap, work_root


def _same_key(a: DataFrame, b: DataFrame, key: list[str]) -> Column:
    return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in key])


def settle_reversed(raw: DataFrame, settled_root: str, review_root: str, rules: str | RulePreset = AS_CODED) -> DataFrame:
    """Write the settled layer and the unmatched reversals; return each month's trips, reversals and net revenue.

    Amounts are sums without NULLs, rounded half up to 2 places.  Reversals are
    reduced to one row per key before they meet the trips, so a key with very
    many of them costs no more than any other.
    """
    p = preset(rules)
    check_no_overlap(raw, review_root)
    work_root(raw.sparkSession)
    reversals = raw.where(F.col("fare_amount") < 0)
    keys = reversals.groupBy(*p.key).agg(F.lit(True).alias("reversed"))
    trips = raw_to_processed(raw, p)
    marked = trips.join(keys, _same_key(trips, keys, p.key), "left").select(*[trips[c] for c in trips.columns], F.col("reversed").isNotNull().alias("reversed"))
    marked = marked.checkpoint()  # written once for the layer, the report and the match of reversals
    write_partitioned(marked.where("NOT reversed").drop("reversed"), settled_root)
    # Only trips that have a reversal can match one, which are few.
    matched = marked.where("reversed").select(*p.key)
    unmatched = reversals.join(matched, _same_key(reversals, matched, p.key), "left_anti")
    unmatched.drop(ROW_ORDER).write.mode("overwrite").parquet(review_root)
    unmatched = raw.sparkSession.read.schema(unmatched.drop(ROW_ORDER).schema).parquet(review_root)

    amount, none = F.col("total_amount"), F.lit(None)
    figures = marked.select(PICKUP_YEAR, PICKUP_MONTH, "reversed", amount.alias("trip"), none.cast("double").alias("unmatched")).unionByName(
        unmatched.select(
            F.year(PICKUP).cast("int").alias(PICKUP_YEAR), F.month(PICKUP).cast("int").alias(PICKUP_MONTH),
            none.cast("boolean").alias("reversed"), none.cast("double").alias("trip"), amount.alias("unmatched"),
        )
    )

    def total(column: str, where: str = "true") -> Column:
        return round_half_up(F.coalesce(F.sum(F.when(F.expr(where), F.col(column))), F.lit(0.0)), 2)

    return figures.groupBy(PICKUP_YEAR, PICKUP_MONTH).agg(
        F.count("reversed").alias("total_rides"), total("trip").alias("total_amount"),
        F.count_if("reversed").alias("reversed_rides"), total("trip", "reversed").alias("reversed_amount"),
        total("trip", "NOT reversed").alias("net_amount"),
        F.count_if(F.col("reversed").isNull()).alias("unmatched_reversals"), total("unmatched").alias("unmatched_amount"),
    )
