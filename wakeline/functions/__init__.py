"""Column expressions and track helpers shared by the operators."""

from wakeline.functions.columns import (
    EARTH_RADIUS_NM,
    epoch_micros,
    epoch_seconds,
    haversine_nm,
    micros_to_timestamp,
    missing_as_null,
    strip_name,
    time_out_of_range,
    to_double,
    to_timestamp_ntz,
    turn_degrees,
)
from wakeline.functions.tracks import with_previous, time_bucket, timestamp_bucket

__all__ = [
    "EARTH_RADIUS_NM",
    "epoch_micros",
    "epoch_seconds",
    "haversine_nm",
    "micros_to_timestamp",
    "missing_as_null",
    "strip_name",
    "time_bucket",
    "time_out_of_range",
    "timestamp_bucket",
    "to_double",
    "to_timestamp_ntz",
    "turn_degrees",
    "with_previous",
]
