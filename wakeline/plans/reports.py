"""Report and operator jobs over a data set folder; each takes (spark, folder) and returns a DataFrame.

The folder holds ``positions``, ``position_increments``, ``curated_positions`` and
``position_rejects`` as Parquet. Every job reads whole tables and leaves planning to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import activity, audits, incremental, names, places, profile, quality, smoothing, trends
from wakeline.functions.tracks import auto_bucket_seconds
from wakeline.operators.motion import enrich_tracks as enrich
from wakeline.plans import loads
from wakeline.plans.tables import Tables
from wakeline.schemas import FEED_COLUMNS, MEASURES
from wakeline.session import materialize
from wakeline.sources.feed import sample_rows as sample

CURATED_SUMMARY_COLUMNS = ("lat", "lon", "sog", "cog", "rot", "acceleration", "distance_traveled", "time_ts", "elt_published_at")


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# -- feed operators ----------------------------------------------------------------------------------
def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed read with its declared schema, floats widened to double."""
    return _t(spark, folder).positions()


def normalize_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw feed with stripped names and NaN as missing."""
    return quality.normalize_feed(_t(spark, folder).positions())


def dedup_most_complete(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per raw vessel name and time, the most complete one."""
    return incremental.dedup_most_complete(_t(spark, folder).positions())


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings whose stripped name and microsecond time are not yet published."""
    t = _t(spark, folder)
    return incremental.new_rows(t.positions(), t.curated())


def extract_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated raw readings not yet published."""
    t = _t(spark, folder)
    return incremental.extract_delta(t.positions(), t.curated())


def _width(feed: DataFrame) -> float:
    """Track bucket width from the raw feed's names and times (a cheap, column-pruned scan)."""
    return auto_bucket_seconds(feed, "ship_name", "time")


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    feed = _t(spark, folder).positions()
    return quality.apply_quality(incremental.dedup_most_complete(feed), bucket_seconds=_width(feed))


def apply_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality rule applied to the deduplicated raw feed."""
    return _checked(spark, folder)


def lookback_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published reading per vessel."""
    return incremental.latest_per_key(_t(spark, folder).curated())


def enrich_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Turn, speed change and leg distance of the clean deduplicated feed, continuous with the
    latest published reading of each vessel."""
    t = _t(spark, folder)
    feed = t.positions()
    width = _width(feed)
    checked = quality.apply_quality(incremental.dedup_most_complete(feed), bucket_seconds=width)
    clean = checked.filter(~F.col("rejected")).select(*FEED_COLUMNS)
    reduced = incremental.reduce_to_micro_keys(clean)
    return enrich(reduced, incremental.latest_per_key(t.curated()), drop_lookback_keys=True, bucket_seconds=width)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable uniform sample of 50,000 raw rows."""
    return sample(_t(spark, folder).positions(), 50_000, seed=42)


def order_by_track(spark: SparkSession, folder: str) -> DataFrame:
    """All raw rows in track order."""
    return profile.order_by_track(_t(spark, folder).positions())


def latest_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten raw rows with the greatest time (NaN first, NULL last)."""
    order = [F.col("time").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ("ship_name", *MEASURES)]
    return profile.latest_rows(_t(spark, folder).positions(), order, 10)


def latest_curated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten newest curated readings."""
    return profile.latest_rows(_t(spark, folder).curated(), [F.col("time_ts").desc(), F.col("ship_name").asc()], 10)


def latest_reject_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most recently logged rejects."""
    order = [F.col("elt_rejected_at").desc(), F.col("raw_time").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("ship_name", *MEASURES, "dq_reason")
    ]
    return profile.latest_rows(_t(spark, folder).rejects(), order, 10)


# -- table audits ------------------------------------------------------------------------------------
def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return profile.table_counts(t.curated(), t.rejects())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_keys(_t(spark, folder).curated())


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_audit(_t(spark, folder).curated())


def curated_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.curated_audit(_t(spark, folder).curated())


def describe_feed(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_columns(_t(spark, folder).positions(), FEED_COLUMNS[1:])


def describe_curated(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_columns(_t(spark, folder).curated(), CURATED_SUMMARY_COLUMNS, as_micros=("time_ts", "elt_published_at"))


def approx_describe_feed(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_describe_columns(_t(spark, folder).positions(), FEED_COLUMNS[1:])


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(_t(spark, folder).positions())


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quartiles(_t(spark, folder).positions(), "ship_name", MEASURES, approximate=True).select(
        "ship_name", "feature", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3"
    )


def iqr_flags(spark: SparkSession, folder: str) -> DataFrame:
    return profile.iqr_flags(_t(spark, folder).positions())


def consecutive_diffs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consecutive_diffs(_t(spark, folder).positions())


def iqr_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.iqr_anomalies(_t(spark, folder).positions())


def approx_iqr_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    out = profile.iqr_anomalies(_t(spark, folder).positions(), approximate=True)
    return out.select("ship_name", "time", *[f"{f}_diff" for f in MEASURES], "time_diff_sec")


# -- quality audits ----------------------------------------------------------------------------------
def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.reject_reason_counts(_t(spark, folder).rejects())


def daily_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-log rows per logging day and quality code."""
    return audits.daily_reject_reasons(_t(spark, folder).rejects())


def repeat_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeat_rejects(_t(spark, folder).rejects())


def vessel_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.vessel_quality_report(_checked(spark, folder))


def daily_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.daily_reject_rates(_checked(spark, folder))


def raw_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.raw_duplicate_keys(_t(spark, folder).positions())


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.name_variants(_t(spark, folder).positions())


def raw_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_rule_counts(_t(spark, folder).positions())


def corrected_resends(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.corrected_resends(t.increments(), t.rejects())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return audits.late_arrivals(t.increments(), t.curated())


def approx_daily_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accepted vessels per UTC day (mergeable HLL sketches, lgK = 14)."""
    rows = quality.row_rejects(_t(spark, folder).positions()).filter(~F.col("rejected"))
    return rows.groupBy(audits.reading_day("time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ship_name", 14)).alias("vessels")
    )


# -- curated track analytics -------------------------------------------------------------------------
def vessel_track_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.vessel_track_summary(_t(spark, folder).curated())


def daily_vessel_distance(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_vessel_distance(_t(spark, folder).curated())


def daily_fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_fleet_activity(_t(spark, folder).curated())


def reporting_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """How often each vessel reports: median, 90th percentile and longest interval between readings."""
    return activity.reporting_intervals(_t(spark, folder).curated())


def track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return activity.track_gaps(_t(spark, folder).curated())


def voyage_segments(spark: SparkSession, folder: str) -> DataFrame:
    return activity.voyage_segments(_t(spark, folder).curated())


def stop_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return activity.stop_episodes(_t(spark, folder).curated())


def hourly_positions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_positions(_t(spark, folder).curated())


def position_density(spark: SparkSession, folder: str) -> DataFrame:
    return activity.position_density(_t(spark, folder).curated())


def approx_busiest_cells(spark: SparkSession, folder: str) -> DataFrame:
    return activity.busiest_cells(_t(spark, folder).curated(), 20)


def derived_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return activity.derived_value_audit(_t(spark, folder).curated())


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return activity.resample_tracks(_t(spark, folder).curated())


def iterative_speed_filter(spark: SparkSession, folder: str) -> DataFrame:
    return activity.iterative_speed_filter(_t(spark, folder).curated())


def stop_to_stop_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of each vessel from one stop to the next."""
    return activity.stop_to_stop_trips(_t(spark, folder).curated())


def vessel_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """When, for how long and how closely two vessels were within radar range."""
    return activity.vessel_encounters(_t(spark, folder).curated())


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that a first load of the raw feed accepts although no ship could have sailed there."""
    return activity.position_jumps(loads.full_load(spark, folder))


def reading_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What an incremental load makes of every reading of its feed."""
    t = _t(spark, folder)
    return audits.reading_outcomes(t.increments(), t.curated(), t.rejects())


def vessel_feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The two vessels with most rows in the full feed, compared between it and the incremental feed."""
    t = _t(spark, folder)
    feeds = {"positions": t.positions(), "position_increments": t.increments()}
    return profile.compare_feeds(feeds, vessels=profile.busiest_keys(t.positions(), 2))


def threshold_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What a first load would reject, null and publish with greatest speeds of 60 and 100 knots and jumps of 20, 40 and 60."""
    delta = incremental.dedup_most_complete(_t(spark, folder).positions())
    return audits.threshold_impact(delta, [(most, jump) for most in (60, 100) for jump in (20, 40, 60)])


def rolling_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of every vessel's raw measures over the last seven days, from stored daily sketches."""
    return trends.rolling_quartiles(materialize(trends.daily_sketches(_t(spark, folder).positions()), "daily-sketches"))


def smoothed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Curated positions without most of their noise."""
    return smoothing.smooth_tracks(_t(spark, folder).curated())


def speed_habit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which the usual speed of a vessel in the raw feed changed for good."""
    return trends.speed_habit_changes(loads.full_load(spark, folder))


def adaptive_density(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic density of the curated tracks on cells that adapt to it."""
    return places.adaptive_density(_t(spark, folder).curated())


def frequent_itineraries(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of stopping places that several vessels of the raw feed share."""
    return places.frequent_itineraries(loads.full_load(spark, folder))


def misspelt_names(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel names of the raw feed that are probably misspellings of another."""
    return names.misspelt_names(loads.full_load(spark, folder))


# -- learned models ----------------------------------------------------------------------------------
def route_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings with the common route that their passage follows."""
    from wakeline.operators import routes

    return routes.route_clusters(_t(spark, folder).curated())


def stop_area_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stop episodes grouped into anchorage or berth areas by density."""
    from wakeline.operators import models

    return models.stop_area_clusters(_t(spark, folder).curated())


def speed_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Increment readings scored against each vessel's speed and turn profile from curated history."""
    from wakeline.operators import models

    t = _t(spark, folder)
    return models.score_readings(models.speed_turn_profiles(t.curated()), t.increments())


def speed_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Newly loaded readings scored by how far speed and turn lie from their vessel's published history."""
    from wakeline.operators import models

    return models.score_published(loads.incremental_load(spark, folder), _t(spark, folder).curated())


def next_position_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's position and speed one minute after its latest curated reading."""
    from wakeline.operators import models

    return models.next_position_forecast(_t(spark, folder).curated())
