"""Derived columns of the processed layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.columns import time_of_day, trip_duration_minutes
from cabflow.schema import DROPOFF, DURATION, PICKUP, PICKUP_MONTH, PICKUP_YEAR, TIME_OF_DAY


def enrich(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Add trip duration in minutes, part of day, pickup year and pickup month.

    No row is filtered.  Year and month come from the pickup time, not the
    file name, so late and stray rows land in their true month.  One
    ``withColumns`` keeps the four expressions in a single projection.
    """
    return df.withColumns(
        {
            DURATION: trip_duration_minutes(pickup, dropoff),
            TIME_OF_DAY: time_of_day(pickup),
            PICKUP_YEAR: F.year(F.col(pickup)).cast("int"),
            PICKUP_MONTH: F.month(F.col(pickup)).cast("int"),
        }
    )
