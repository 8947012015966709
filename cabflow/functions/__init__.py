"""Column builders: scalar expressions, rule predicates and rounded aggregates."""

from cabflow.functions.columns import (
    distance_band,
    pickup_hour,
    round_half_up,
    time_of_day,
    trip_duration_minutes,
)
from cabflow.functions.aggregates import avg_2dp, count_where, sum_2dp
from cabflow.functions.rules import AS_CODED, AS_DOCUMENTED, RulePreset, preset

__all__ = [
    "AS_CODED",
    "AS_DOCUMENTED",
    "RulePreset",
    "avg_2dp",
    "count_where",
    "distance_band",
    "pickup_hour",
    "preset",
    "round_half_up",
    "sum_2dp",
    "time_of_day",
    "trip_duration_minutes",
]
