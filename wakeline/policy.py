"""Quality policy: the thresholds and reason codes of the position checks."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class QualityPolicy:
    """Inclusive value ranges and the largest accepted speed jump between consecutive readings."""

    lat_min: float = -90.0
    lat_max: float = 90.0
    lon_min: float = -180.0
    lon_max: float = 180.0
    sog_min: float = 0.0
    sog_max: float = 100.0
    cog_min: float = 0.0
    cog_max: float = 360.0
    max_sog_diff: float = 40.0


DEFAULT_POLICY = QualityPolicy()

# Reason codes in the order they are listed in dq_reason.
REASON_CODES = (
    "ship_name_missing",
    "time_missing",
    "time_non_positive",
    "lat_missing",
    "lat_out_of_range",
    "lon_missing",
    "lon_out_of_range",
    "gps_zero_coordinates",
    "sog_missing",
    "sog_out_of_range",
    "cog_missing",
    "cog_out_of_range",
    "time_not_increasing",
    "sog_extreme_diff",
    "time_out_of_range",
)

# Codes that only null a measure and keep the row.
MEASURE_CODES = ("sog_missing", "sog_out_of_range", "cog_missing", "cog_out_of_range")

# Codes that compare a reading with its predecessor in the track.
SEQUENCE_CODES = ("time_not_increasing", "sog_extreme_diff")

# Codes decided by a single row.
ROW_CODES = tuple(c for c in REASON_CODES if c not in SEQUENCE_CODES)

# Row-level codes that reject the row.
ROW_REJECT_CODES = tuple(c for c in ROW_CODES if c not in MEASURE_CODES)
