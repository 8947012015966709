"""Close months: publish the trips of those whose source files have all arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schema import PICKUP_MONTH, PICKUP_YEAR
from cabflow.sources.dataset import write_partitioned


def month_files(fetches: DataFrame) -> DataFrame:
    """Per month of the fetch log: its ``files`` and how many were ever fetched with success."""
    arrived = F.coalesce(F.max(F.col("http_status") == 200), F.lit(False))
    files = fetches.groupBy("file_name").agg(
        F.collect_set(F.struct("period_year", "period_month")).alias("months"), arrived.alias("arrived")
    )
    return files.select(F.explode("months").alias("m"), "arrived").groupBy("m.period_year", "m.period_month").agg(
        F.count("*").alias("files"), F.count_if("arrived").alias("arrived_files")
    )


def month_states(fetches: DataFrame, year: int) -> DataFrame:
    """The year's months with files, and whether each is ``complete``.

    Late trips come in the files of the following month, so that month's files
    must have arrived too, if any are listed.
    """
    months = month_files(fetches).withColumn("number", F.col("period_year") * 12 + F.col("period_month"))
    following = months.select((F.col("number") - 1).alias("number"), (F.col("files") == F.col("arrived_files")).alias("next_arrived"))
    complete = (F.col("files") == F.col("arrived_files")) & F.coalesce("next_arrived", F.lit(True))
    return months.where(F.col("period_year") == year).join(following, "number", "left").select(
        "period_month", "files", "arrived_files", complete.alias("complete")
    )


def close_complete_months(processed: DataFrame, fetches: DataFrame, closed_path: str, year: int = 2025) -> DataFrame:
    """Replace the closed layer with the trips of the year's complete months; return every month's state.

    ``processed`` is the published layer, of which only the partitions of
    complete months are read for writing.  The whole closed layer is written
    each time, so a run after a stop gives the same trips.
    """
    states = month_states(fetches, year)
    complete = [r.period_month for r in states.where("complete").collect()]  # twelve at most
    trips = processed.where(F.col(PICKUP_YEAR) == year)
    write_partitioned(trips.where(F.col(PICKUP_MONTH).isin(complete)), closed_path)
    rides = trips.groupBy(F.col(PICKUP_MONTH).alias("period_month")).agg(F.count("*").alias("total_rides"))
    return states.join(rides, "period_month", "left").withColumn("total_rides", F.coalesce("total_rides", F.lit(0)))
