"""Scalar column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius in nautical miles used for leg distances.
EARTH_RADIUS_NM = 3440.065

# Microseconds since 1970-01-01 of the first and last representable timestamps
# (0001-01-01 00:00:00 and 9999-12-31 23:59:59.999999).
MIN_TS_MICROS = -62135596800000000
MAX_TS_MICROS = 253402300799999999

# Characters stripped from both ends of a vessel name: every Unicode White_Space character
# (U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000) and the information separators U+001C..U+001F.
PADDING_CHARS = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), 0x20, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_name(c: Column | str) -> Column:
    """Removes leading and trailing white space (any Unicode kind) and U+001C..U+001F.

    Inner characters and case are kept; a name of padding only becomes ''; NULL stays NULL.
    Plain ``trim`` would only remove spaces, so the full character set is passed to it.
    """
    return F.trim(_col(c), F.lit(PADDING_CHARS))


def to_double(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Widens a number to double; text is parsed leniently, unparsable text becomes NULL."""
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return c.try_cast("double")
    return c.cast("double")


def missing_as_null(c: Column | str) -> Column:
    """NaN becomes NULL, so both count as missing (Spark treats NaN as a large number otherwise)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def epoch_micros(time_s: Column | str) -> Column:
    """Epoch seconds to whole microseconds, rounded half to even; NULL when not representable."""
    t = _col(time_s)
    us = F.rint(t * F.lit(1_000_000.0)).try_cast("bigint")
    return F.when(us.between(MIN_TS_MICROS, MAX_TS_MICROS), us)


def micros_to_timestamp(us: Column | str) -> Column:
    """Microseconds since 1970-01-01 to a zone-free timestamp (UTC wall clock)."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(_EPOCH_NTZ))


def to_timestamp_ntz(time_s: Column | str) -> Column:
    """Epoch seconds to a zone-free timestamp, rounded half to even to the microsecond.

    ``timestamp_seconds`` truncates instead of rounding, and a session time zone would shift a
    zoned timestamp, so the conversion is done in microseconds on TIMESTAMP_NTZ.
    """
    return micros_to_timestamp(epoch_micros(time_s))


def epoch_seconds(ts: Column | str) -> Column:
    """Zone-free timestamp back to epoch seconds with the microsecond fraction kept."""
    return epoch_micros_of_timestamp(ts) / F.lit(1_000_000.0)


def epoch_micros_of_timestamp(ts: Column | str) -> Column:
    """Zone-free timestamp to microseconds since 1970-01-01.

    Built from the timestamp's own fields (day, hour, minute, seconds with fraction), which never
    involve a time zone; a difference of timestamps would pass through the session zone and be off
    by the daylight-saving shift inside a zone's gap.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint")
    seconds_us = (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    return days * F.lit(86_400_000_000) + clock * F.lit(1_000_000) + seconds_us


def time_out_of_range(time_s: Column | str) -> Column:
    """True when a present time lies past 9999-12-31 23:59:59.999999 (or is +infinity)."""
    t = _col(time_s)
    us = F.rint(t * F.lit(1_000_000.0)).try_cast("bigint")
    return t.isNotNull() & ~F.isnan(t) & (t > 0) & (us.isNull() | (us > MAX_TS_MICROS))


def haversine_nm(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in nautical miles; NULL when an input is NULL.

    The inner term is capped at 1 because rounding can push it just above 1.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    s1, s2 = F.sin(dphi / 2.0), F.sin(dlmb / 2.0)
    a = s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_NM) * F.asin(F.sqrt(a))


def turn_degrees(cog: Column | str, prev_cog: Column | str) -> Column:
    """Signed shortest change of course in [-180, 180); a half turn either way is -180."""
    return F.pmod(_col(cog) - _col(prev_cog) + F.lit(540.0), F.lit(360.0)) - F.lit(180.0)


def truncate_timestamp(ts: Column | str, seconds: int) -> Column:
    """Truncates a zone-free timestamp to a whole multiple of ``seconds`` since 1970-01-01 (e.g. 3600
    for the hour, 60 for the minute). Done in microseconds, so no session time zone can shift it."""
    step = int(seconds) * 1_000_000
    us = epoch_micros_of_timestamp(ts)
    return micros_to_timestamp(F.floor(us / F.lit(step)) * F.lit(step))
