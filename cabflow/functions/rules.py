"""Validity rules of the cleaning step, as data.

Two presets exist.  ``as_coded`` is what the production transform does:
positive distance and fare, drop-off strictly after pickup, and a passenger
count that is neither zero nor missing, with duplicates judged on five key
columns.  ``as_documented`` is what the design notes describe: zero fares and
zero-length trips stay, a missing passenger count is allowed, and the vendor is
not part of the duplicate key.  Both drop NULL distances, fares and times.
Spark orders NaN above every number, so a NaN distance or fare passes both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schema import DROPOFF, PICKUP, TRIP_KEY, TRIP_KEY_WITHOUT_VENDOR


@dataclass(frozen=True)
class RulePreset:
    """A named set of row predicates plus the duplicate key they pair with.

    Each rule maps to a function returning a boolean Column; a row is kept
    when every rule is true (NULL counts as false).
    """

    name: str
    rules: dict[str, Callable[[], Column]]
    key: list[str] = field(default_factory=list)

    def rule_names(self) -> list[str]:
        return list(self.rules)

    def predicate(self, name: str) -> Column:
        """One rule as a never-NULL boolean."""
        return F.coalesce(self.rules[name](), F.lit(False))

    def conjunction(self) -> Column:
        """All rules ANDed, as plain comparisons (NULL where a tested value is NULL).

        In a filter NULL drops the row just like false, and plain conjuncts
        are what the Parquet reader can push down and use to skip row groups.
        """
        cond = None
        for name in self.rules:
            p = self.rules[name]()
            cond = p if cond is None else cond & p
        return cond

    def valid(self) -> Column:
        """All rules together, never NULL (for use as a value or under NOT)."""
        return F.coalesce(self.conjunction(), F.lit(False))


AS_CODED = RulePreset(
    name="as_coded",
    rules={
        "distance": lambda: F.col("trip_distance") > 0,
        "fare": lambda: F.col("fare_amount") > 0,
        "time_order": lambda: F.col(DROPOFF) > F.col(PICKUP),
        # Negated equality: a NULL count gives NULL and the row is dropped.
        "passengers": lambda: ~(F.col("passenger_count") == 0),
    },
    key=list(TRIP_KEY),
)

AS_DOCUMENTED = RulePreset(
    name="as_documented",
    rules={
        "distance": lambda: F.col("trip_distance") > 0,
        "fare": lambda: F.col("fare_amount") >= 0,
        "time_order": lambda: F.col(DROPOFF) >= F.col(PICKUP),
        # Null-safe: a missing count is allowed, only an explicit zero fails.
        "passengers": lambda: ~F.col("passenger_count").eqNullSafe(0),
    },
    key=list(TRIP_KEY_WITHOUT_VENDOR),
)

PRESETS = {p.name: p for p in (AS_CODED, AS_DOCUMENTED)}

# Columns the rules of both presets read.
RULE_COLUMNS: list[str] = ["trip_distance", "fare_amount", PICKUP, DROPOFF, "passenger_count"]


def preset(rules: str | RulePreset) -> RulePreset:
    """Resolve a preset by name, or pass one through."""
    if isinstance(rules, RulePreset):
        return rules
    try:
        return PRESETS[rules]
    except KeyError as exc:
        raise ValueError(f"unknown rule preset {rules!r}; known: {sorted(PRESETS)}") from exc
