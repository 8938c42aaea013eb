"""Trip data quality rules for reporting, and stricter eligibility rules for modelling.

Nulls propagate through a rule and NaN exceeds every upper bound, so both fail any rule that references them.
"""

from __future__ import annotations

from collections.abc import Mapping

from farelane.functions.times import minutes_between

# Bounds for a valid trip. Order matters: the first failing rule is reported as the rejection reason.
QUALITY_RULES: Mapping[str, str] = {
    "times": "pickup_datetime < dropoff_datetime",
    "distance": "trip_distance >= 0 AND trip_distance < 500",
    "total": "total_amount >= 0 AND total_amount < 10000",
    "passengers": "passenger_count BETWEEN 1 AND 9",
    "duration": f"{minutes_between('pickup_datetime', 'dropoff_datetime')} BETWEEN 1 AND 1440",
}

# Stricter bounds for rows used in modelling.
IS_ELIGIBLE = (
    "total_amount > 0 AND total_amount <= 500"
    " AND trip_distance > 0 AND trip_distance < 100"
    " AND passenger_count BETWEEN 1 AND 6"
)

IS_VALID = " AND ".join(f"({rule})" for rule in QUALITY_RULES.values())


def fails_rule(rule_name: str) -> str:
    """Build a null-safe predicate that is true when the rule evaluates to false or null."""
    return f"({QUALITY_RULES[rule_name]}) IS NOT TRUE"


def rejection_reason() -> str:
    """Build an expression for the name of the first failing rule, or null for a valid trip."""
    return (
        "CASE "
        + " ".join(f"WHEN {fails_rule(name)} THEN '{name}'" for name in QUALITY_RULES)
        + " END"
    )
