"""Declared schemas of the raw feed, the curated table and the reject log."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_COLUMNS = ("ship_name", "time", "lat", "lon", "sog", "cog")
MEASURES = ("lat", "lon", "sog", "cog")

# The raw feed as sensors deliver it.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("ship_name", T.StringType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("sog", T.FloatType()),
        T.StructField("cog", T.FloatType()),
    ]
)

# Feed rows after reading: every number widened to double.
FEED_SCHEMA = T.StructType([T.StructField(c, T.StringType() if c == "ship_name" else T.DoubleType()) for c in FEED_COLUMNS])

CURATED_COLUMNS = (
    "ship_name",
    "time_ts",
    "lat",
    "lon",
    "sog",
    "cog",
    "rot",
    "acceleration",
    "distance_traveled",
    "elt_published_at",
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("ship_name", T.StringType()),
        T.StructField("time_ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("rot", T.DoubleType()),
        T.StructField("acceleration", T.DoubleType()),
        T.StructField("distance_traveled", T.DoubleType()),
        T.StructField("elt_published_at", T.TimestampNTZType()),
    ]
)

REJECT_COLUMNS = ("ship_name", "raw_time", "lat", "lon", "sog", "cog", "dq_reason", "elt_rejected_at")

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("ship_name", T.StringType()),
        T.StructField("raw_time", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sog", T.DoubleType()),
        T.StructField("cog", T.DoubleType()),
        T.StructField("dq_reason", T.StringType()),
        T.StructField("elt_rejected_at", T.TimestampNTZType()),
    ]
)

ENRICHED_COLUMNS = FEED_COLUMNS + ("rot", "acceleration", "distance_traveled")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("delta_rows", T.LongType()),
        T.StructField("clean_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("published_rows", T.LongType()),
    ]
)
