"""Column expressions for the derived flight features."""

from tarmac.functions.columns import (
    clock_minutes,
    delay_label,
    departure_period,
    distance_category,
    nan_to_null,
    round_half_even,
    route_key,
)

__all__ = [
    "clock_minutes",
    "delay_label",
    "departure_period",
    "distance_category",
    "nan_to_null",
    "round_half_even",
    "route_key",
]
