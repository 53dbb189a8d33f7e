"""Column expressions shared by the jobs."""

from tripworks.functions.trips import (
    base_id,
    month_start,
    hour_start,
    ntz_literal,
    payment_type_description,
    trip_key,
    PAYMENT_TYPE_LABELS,
)

__all__ = [
    "base_id",
    "month_start",
    "ntz_literal",
    "hour_start",
    "payment_type_description",
    "trip_key",
    "PAYMENT_TYPE_LABELS",
]
