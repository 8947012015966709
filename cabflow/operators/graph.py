"""Zone importance in the weighted graph of trips between zones.

The rank of a zone is the stationary share of visits of a random rider who,
at each step, follows a trip out of the current zone with probability
``damping`` (in proportion to trip counts) and otherwise jumps to a zone
chosen uniformly; from a zone with no outgoing trips the rider always jumps.

Trips are first reduced to one weighted edge per (pickup zone, drop-off zone)
pair, a partial-aggregated shuffle.  Each step of the rider is a join of the
edges with the current shares and a grouped sum, repeated until the shares no
longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trip_edges(trips: DataFrame, src: str = "PULocationID", dst: str = "DOLocationID") -> DataFrame:
    """``(src, dst, w)`` trip counts between zones; trips missing a zone are left out."""
    return (
        trips.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).cast("int").alias("src"), F.col(dst).cast("int").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def zone_flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary visit share per zone, summing to 1 over the zones seen in trips.

    ``flow`` is what a zone gets along trips.  All shares sum to 1, so what
    isn't passed on along trips, from jumps and from zones without outgoing
    trips, is dealt evenly.  The iteration contracts by ``damping`` or more per
    step, so it ends; it stops when the flows change by less than ``tol``.
    """
    edges = trip_edges(trips).checkpoint()
    totals = edges.groupBy(F.col("src").alias("from")).agg(F.sum("w").alias("total"))
    moves = edges.join(totals, F.col("src") == F.col("from")).select("src", "dst", (F.col("w") / F.col("total")).alias("p")).checkpoint()
    zones = edges.select(F.col("src").alias("zone")).union(edges.select("dst")).distinct().checkpoint()
    n = zones.count()
    if n == 0:
        return zones.select("zone", F.lit(0.0).alias("rank"))
    shares = zones.select("zone", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("flow"))
    while True:
        passed = moves.join(shares, F.col("src") == F.col("zone")).groupBy("dst").agg(F.sum(F.col("p") * F.col("rank")).alias("next"))
        step = shares.join(passed, F.col("zone") == F.col("dst"), "left")
        step = step.select("zone", F.coalesce("next", F.lit(0.0)).alias("flow"), F.abs(F.coalesce("next", F.lit(0.0)) - F.col("flow")).alias("change")).checkpoint()
        total, change = step.agg(F.sum("flow"), F.sum("change")).first()
        shares = step.select("zone", (damping * F.col("flow") + (1.0 - damping * total) / n).alias("rank"), "flow")
        if change < tol:
            return shares.select("zone", "rank")
