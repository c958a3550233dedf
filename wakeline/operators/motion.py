"""Derived motion values of a track: rate of turn, speed change and leg distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros, haversine_nm, turn_degrees
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds, time_bucket, with_previous
from wakeline.schemas import ENRICHED_COLUMNS, FEED_COLUMNS


def rate_of_turn(df: DataFrame, prefix: str = "prev_") -> DataFrame:
    """Adds ``rot``: signed shortest change of course from the previous reading, in [-180, 180)."""
    return df.withColumn("rot", turn_degrees("cog", f"{prefix}cog"))


def speed_change(df: DataFrame, prefix: str = "prev_") -> DataFrame:
    """Adds ``acceleration``: signed change of speed from the previous reading (knots per reading)."""
    return df.withColumn("acceleration", F.col("sog") - F.col(f"{prefix}sog"))


def leg_distance(df: DataFrame, prefix: str = "prev_") -> DataFrame:
    """Adds ``distance_traveled``: great-circle distance from the previous position, nautical miles."""
    return df.withColumn("distance_traveled", haversine_nm(f"{prefix}lat", f"{prefix}lon", "lat", "lon"))


def with_lookback(clean: DataFrame, lookback: DataFrame | None, drop_lookback_keys: bool = True) -> DataFrame:
    """Clean readings plus the latest published reading per vessel as context rows (``_context``).

    With ``drop_lookback_keys`` a clean reading with its lookback's microsecond key is dropped, so the
    published reading wins. Context rows are removed again after the predecessor lookup.
    """
    rows = clean.select(*FEED_COLUMNS).withColumn("_context", F.lit(False))
    if lookback is None:
        return rows
    context = lookback.select(*FEED_COLUMNS).withColumn("_context", F.lit(True))
    if drop_lookback_keys:
        keys = context.select("ship_name", epoch_micros("time").alias("_us"))
        rows = rows.withColumn("_us", epoch_micros("time")).join(keys, ["ship_name", "_us"], "left_anti").drop("_us")
    return rows.unionByName(context)


def enrich_tracks(
    clean: DataFrame,
    lookback: DataFrame | None = None,
    drop_lookback_keys: bool = True,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds rot, acceleration and distance_traveled to clean readings, continuous across runs.

    ``clean`` holds one reading per (ship_name, microsecond time); ``lookback`` the latest published
    reading per vessel (``latest_per_key``). Both are ordered by time per vessel and each reading
    is measured from the row just before it, so a vessel's first new reading is measured from its
    latest published one, while a late reading (older than that) takes its predecessor from the
    batch or has none. Lookback rows are not returned. With ``drop_lookback_keys`` a clean reading
    with its lookback's microsecond key is dropped; a caller whose clean rows already exclude every
    published key can skip that join.
    """
    bucket_seconds = resolve_bucket_seconds(clean, "ship_name", "time", bucket_seconds)
    rows = with_lookback(clean, lookback, drop_lookback_keys)
    rows = with_previous(
        rows,
        key="ship_name",
        order=["time"],
        values=["lat", "lon", "sog", "cog"],
        bucket=time_bucket("time", bucket_seconds),
    )
    rows = leg_distance(speed_change(rate_of_turn(rows.filter(~F.col("_context")))))
    return rows.select(*ENRICHED_COLUMNS)
