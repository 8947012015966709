"""Scalar column expressions of the trip model.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schema import DROPOFF, PICKUP


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a double half up (away from zero) on its decimal value.

    Spark's ``round`` on a double and DuckDB's disagree on ties such as 0.285,
    and summation noise can tip a true tie (25.225 becomes 25.224999...).
    Passing through DECIMAL(38,10) first removes noise below 1e-10 and makes
    the rounding decimal.  NaN, infinities and values too large for the
    decimal pass through unchanged; NULL stays NULL.
    """
    x = _col(c)
    rounded = F.round(x.try_cast("decimal(38,10)"), places).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(rounded, x.cast("double")))


def trip_duration_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Minutes between two wall-clock times, from whole epoch seconds, to 2 places.

    On ``timestamp_ntz`` the epoch seconds ignore the session zone, so the
    difference is wall-clock even across a daylight-saving change.  Seconds
    over 60 never fall on a rounding tie, so plain ``round`` is exact here.
    """
    secs = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.round(secs / F.lit(60.0), 2)


# Parts of the day by pickup hour: 0-5 night, 6-11 morning, 12-17 afternoon,
# anything else (NULL too) evening.
TIME_OF_DAY_BANDS: list[tuple[int, int, str]] = [
    (0, 5, "night"),
    (6, 11, "morning"),
    (12, 17, "afternoon"),
]
TIME_OF_DAY_OTHERWISE = "evening"


def time_of_day(ts: str | Column = PICKUP) -> Column:
    """Label a timestamp with its part of the day; the first matching band wins."""
    h = F.hour(_col(ts))
    expr = None
    for lo, hi, label in TIME_OF_DAY_BANDS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TIME_OF_DAY_OTHERWISE)


# Distance bands in miles: upper bounds (exclusive) and labels, then the
# label for everything else, NaN and NULL included.
DISTANCE_BAND_EDGES: list[tuple[float, str]] = [
    (1.0, "0-1 miles"),
    (3.0, "1-3 miles"),
    (6.0, "3-6 miles"),
    (10.0, "6-10 miles"),
]
DISTANCE_BAND_OTHERWISE = "10+ miles"


def distance_band(
    miles: str | Column = "trip_distance",
    edges: list[tuple[float, str]] | None = None,
    otherwise: str = DISTANCE_BAND_OTHERWISE,
) -> Column:
    """Label a distance with the first band whose upper edge it is below."""
    d = _col(miles)
    expr = None
    for edge, label in edges or DISTANCE_BAND_EDGES:
        cond = d < F.lit(edge)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def pickup_hour(ts: str | Column = PICKUP) -> Column:
    """Hour of day 0-23 of a wall-clock timestamp, as int."""
    return F.hour(_col(ts)).cast("int")
