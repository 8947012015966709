"""Aggregate expressions with the rounding and NULL rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.functions.columns import round_half_up


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def avg_2dp(c: str | Column) -> Column:
    """Mean over non-NULL values, rounded half up to 2 places; NaN propagates."""
    return round_half_up(F.avg(_col(c)), 2)


def sum_2dp(c: str | Column) -> Column:
    """Sum over non-NULL values (NULL on no values), rounded half up to 2 places."""
    return round_half_up(F.sum(_col(c)), 2)


def count_where(cond: Column) -> Column:
    """Rows where a predicate is true; NULL counts as false and the result is never NULL."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")
