"""Reports kept current while processed trips stream in.

The running aggregates live in Spark's state store (checkpointed with the
query) and are emitted in update mode: each micro-batch yields only the
groups it changed, which are then upserted by key into a result table
versioned by batch id.  State holds one row per group: hours of pickups,
months of a year, zones — it grows with time or the zone map, not with trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabflow.functions.columns import round_half_up
from cabflow.schema import PICKUP, PICKUP_MONTH, PICKUP_YEAR
from cabflow.streaming import tables
from cabflow.streaming.fs import batch_numbers

HOURLY_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, total_rides bigint, sum_fare double, sum_total double"
)
MONTHLY_SCHEMA = "pickup_month int, total_rides bigint, total_amount double, avg_amount double"
ZONE_SCHEMA = "PULocationID int, total_pickups bigint"


def _run(agg: DataFrame, shape, root: str, keys: list[str], checkpoint: str, once: bool) -> StreamingQuery:
    number = batch_numbers(agg.sparkSession, root, checkpoint, "", "version=")

    def sink(df: DataFrame, batch_id: int) -> None:
        updates = shape(df).persist()  # the upsert reads it twice
        try:
            tables.upsert(updates, root, keys, number(batch_id))
        finally:
            updates.unpersist()

    w = agg.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if once:
        w = w.trigger(availableNow=True)
    return w.start()


def hourly_rides_stream(processed: DataFrame, root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Rides, fare and revenue per one-hour pickup window; late rows still update
    their window (no watermark, so no window is ever closed)."""
    agg = processed.groupBy(F.window(F.col(PICKUP), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.sum("fare_amount").alias("sum_fare"),
        F.sum("total_amount").alias("sum_total"),
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("total_rides").cast("bigint"),
            round_half_up("sum_fare", 2).alias("sum_fare"),
            round_half_up("sum_total", 2).alias("sum_total"),
        )

    return _run(agg, shape, root, ["window_start"], checkpoint, once)


def monthly_revenue_stream(
    processed: DataFrame, root: str, checkpoint: str, year: int = 2025, *, once: bool = True
) -> StreamingQuery:
    """Rides, revenue and mean revenue per pickup month of ``year``, upserted by month."""
    agg = (
        processed.where(F.col(PICKUP_YEAR) == F.lit(year))
        .groupBy(PICKUP_MONTH)
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            F.sum("total_amount").alias("s"),
            F.avg("total_amount").alias("a"),
        )
    )

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.col(PICKUP_MONTH).cast("int"),
            F.col("total_rides").cast("bigint"),
            round_half_up("s", 2).alias("total_amount"),
            round_half_up("a", 2).alias("avg_amount"),
        )

    return _run(agg, shape, root, [PICKUP_MONTH], checkpoint, once)


def zone_pickups_stream(processed: DataFrame, root: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Pickups per pickup zone (NULL as its own zone), upserted by zone."""
    agg = processed.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("total_pickups"))

    def shape(df: DataFrame) -> DataFrame:
        return df.select(F.col("PULocationID").cast("int"), F.col("total_pickups").cast("bigint"))

    return _run(agg, shape, root, ["PULocationID"], checkpoint, once)
