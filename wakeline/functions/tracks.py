"""Skew-safe access to the previous reading of a track.

A plain ``lag`` over ``Window.partitionBy(vessel)`` puts a whole track in one task, and AQE does not
split window partitions. One vessel reporting at a very high rate can hold a large share of all rows,
so the track is cut into time buckets: the window runs per (vessel, bucket), and the first row of each
bucket takes its predecessor from the last row of the previous non-empty bucket of the same vessel.
That last-row table has one row per (vessel, bucket). It is aggregated before the rows are shuffled, so
it is combined map-side, and its rows join the next bucket as ordinary rows that sort first: the rows themselves
are shuffled and sorted once, without columns for a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros_of_timestamp

# Fixed bucket width in seconds used when a caller asks for one; None means "derive from the data".
# Rows per task are at most (hottest vessel's rate) x width; larger buckets keep the per-bucket
# last-row table small.
DEFAULT_BUCKET_SECONDS = None

# Rows of the busiest track that one bucket should hold, and the allowed widths.
TARGET_ROWS_PER_BUCKET = 2_000_000
MIN_BUCKET_SECONDS = 1.0
MAX_BUCKET_SECONDS = 86_400.0

_LAST_BUCKET = 9_000_000_000_000_000_000  # NULL times sort last
_NAN_BUCKET = _LAST_BUCKET - 1  # NaN sorts after every number and before NULL
_CLAMP = 1.0e15


def bucket_seconds_for(busiest_day: int | None, target_rows: int = TARGET_ROWS_PER_BUCKET) -> float:
    """Bucket width at which a track with ``busiest_day`` rows on one day has ``target_rows`` per bucket."""
    return float(min(MAX_BUCKET_SECONDS, max(MIN_BUCKET_SECONDS, MAX_BUCKET_SECONDS * target_rows / (busiest_day or 1))))


def auto_bucket_seconds(df: DataFrame, key: str, time_col: str, target_rows: int = TARGET_ROWS_PER_BUCKET) -> float:
    """A bucket width that keeps the busiest track near ``target_rows`` rows per bucket.

    The width follows from the most rows that a track has in one hour, clamped to [1 s, 1 day]. One small
    aggregate, combined map-side; one number reaches the driver.
    """
    dtype = dict(df.dtypes)[time_col]
    t = F.col(time_col)
    secs = epoch_micros_of_timestamp(t) / F.lit(1e6) if dtype.startswith("timestamp") else t.cast("double")
    hourly = df.groupBy(key, F.floor(F.when(F.abs(secs) < _CLAMP, secs) / 3600.0).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    busiest = hourly.filter(F.col("_hour").isNotNull()).agg(F.max("_n")).first()[0]
    return bucket_seconds_for(24 * (busiest or 0), target_rows)


def resolve_bucket_seconds(df: DataFrame, key: str, time_col: str, seconds: float | None) -> float:
    """``seconds`` if given, else ``auto_bucket_seconds`` of the data."""
    return float(seconds) if seconds else auto_bucket_seconds(df, key, time_col)


def time_bucket(time_s: Column | str, seconds: float = 600.0) -> Column:
    """Bucket of an epoch-seconds time, non-decreasing in ascending NULLS LAST order."""
    t = F.col(time_s) if isinstance(time_s, str) else time_s
    clamped = F.least(F.greatest(t, F.lit(-_CLAMP)), F.lit(_CLAMP))
    return (
        F.when(t.isNull(), F.lit(_LAST_BUCKET))
        .when(F.isnan(t), F.lit(_NAN_BUCKET))
        .otherwise(F.floor(clamped / F.lit(float(seconds))))
    )


def timestamp_bucket(ts: Column | str, seconds: float = 600.0) -> Column:
    """Bucket of a timestamp, non-decreasing in ascending NULLS LAST order."""
    us = epoch_micros_of_timestamp(ts)
    return F.when(us.isNull(), F.lit(_LAST_BUCKET)).otherwise(F.floor(us / F.lit(float(seconds) * 1e6)))


def _order_key(cols: Sequence[str]) -> Column:
    # Ascending, NULLS LAST, as one orderable struct: (is_null, value) per column.
    return F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"o{i}") for i, c in enumerate(cols)])


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + v`` for each ``v`` in ``values``: its value on the preceding row of the track.

    ``key`` names the track (NULL keys form their own track), ``order`` the ascending NULLS LAST
    sort columns, and ``bucket`` a long column that never decreases along that order within a track
    (``time_bucket`` of the leading time column). Ties in ``order`` are broken by ``values``, so
    rows that tie on both are interchangeable. The result equals ``lag(v).over(partitionBy(key)
    .orderBy(order))`` for any bucket width.
    """
    kb, carried, last = "_trk_bucket", "_trk_carried", "_trk_last"
    sort_cols = list(order) + [v for v in values if v not in order]
    d = df.withColumn(kb, bucket)
    last_rows = d.groupBy(key, kb).agg(F.max_by(F.struct(*[F.col(v) for v in values]), _order_key(sort_cols)).alias(last))
    before = last_rows.select(key, kb, F.lag(last).over(Window.partitionBy(key).orderBy(kb)).alias(last)).filter(F.col(last).isNotNull())
    before = before.select(key, kb, *[F.col(f"{last}.{v}").alias(v) for v in values], F.lit(True).alias(carried))
    rows = d.withColumn(carried, F.lit(False)).unionByName(before, allowMissingColumns=True).repartition(key, kb)
    w = Window.partitionBy(key, kb).orderBy(F.col(carried).desc(), *[F.col(c).asc_nulls_last() for c in sort_cols])
    rows = rows.select("*", *[F.lag(v).over(w).alias(prefix + v) for v in values])
    return rows.filter(~F.col(carried)).select(*df.columns, *[prefix + v for v in values])


def running_max(df: DataFrame, key: str, order: str, bucket: str, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the greatest ``value`` among a row and all earlier ones of its track (NULLs are passed over).

    ``bucket`` is a column as in ``with_previous``. The window runs within a bucket; earlier buckets hand on one
    number each. Keys must not be NULL.
    """
    d = df.withColumn("_run_value", value)
    so_far = Window.partitionBy(key, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = d.groupBy(key, bucket).agg(F.max("_run_value").alias("_run_last")).select(key, bucket, F.max("_run_last").over(earlier).alias("_run_earlier"))
    d = d.withColumn("_run_own", F.max("_run_value").over(so_far)).join(handed_on, [key, bucket])
    return d.select(*df.columns, F.coalesce("_run_own", "_run_earlier").alias(name))
