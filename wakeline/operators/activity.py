"""Analytics over curated tracks: per-vessel and per-day activity, gaps, segments, stops, downsampling."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import EARTH_RADIUS_NM, epoch_micros_of_timestamp, haversine_nm, truncate_timestamp, turn_degrees
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds, running_max, timestamp_bucket, with_previous
from wakeline.session import discard, materialize


def vessel_track_summary(curated: DataFrame) -> DataFrame:
    """Per vessel: readings, first and last time, distance sailed, mean and max speed."""
    return curated.groupBy("ship_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("time_ts").alias("first_time"),
        F.max("time_ts").alias("last_time"),
        F.coalesce(F.sum("distance_traveled"), F.lit(0.0)).alias("total_distance_nm"),
        F.avg("sog").alias("mean_sog"),
        F.max("sog").alias("max_sog"),
    )


def daily_vessel_distance(curated: DataFrame) -> DataFrame:
    """Per vessel and calendar day: readings and distance sailed (a leg counts on its later day)."""
    return curated.groupBy("ship_name", F.to_date("time_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum("distance_traveled"), F.lit(0.0)).alias("distance_nm"),
    )


def daily_fleet_activity(curated: DataFrame) -> DataFrame:
    """Per calendar day: active vessels, readings and distance sailed (two-level aggregation)."""
    per_vessel = daily_vessel_distance(curated)
    return per_vessel.groupBy("day").agg(
        F.count(F.lit(1)).alias("vessels"),
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("distance_nm").alias("distance_nm"),
    )


def hourly_positions(curated: DataFrame) -> DataFrame:
    """Each vessel's last reading in every clock hour (grouped ``max_by``, combined map-side)."""
    last = F.max_by(F.struct("time_ts", "lat", "lon", "sog", "cog"), "time_ts").alias("_last")
    return (
        curated.groupBy("ship_name", truncate_timestamp("time_ts", 3600).alias("hour_start"))
        .agg(last)
        .select("ship_name", "hour_start", *[F.col(f"_last.{c}").alias(c) for c in ("time_ts", "lat", "lon", "sog", "cog")])
    )


def position_density(curated: DataFrame) -> DataFrame:
    """Readings and distinct vessels per day and one-degree cell (two-level aggregation)."""
    cells = curated.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.to_date("time_ts").alias("day"),
        F.floor("lat").cast("int").alias("lat_cell"),
        F.floor("lon").cast("int").alias("lon_cell"),
        "ship_name",
    )
    per_vessel = cells.groupBy("day", "lat_cell", "lon_cell", "ship_name").agg(F.count(F.lit(1)).alias("_r"))
    return per_vessel.groupBy("day", "lat_cell", "lon_cell").agg(
        F.sum("_r").cast("bigint").alias("readings"), F.count(F.lit(1)).alias("vessels")
    )


def busiest_cells(curated: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` one-degree cells with the most readings.

    Counts are exact: there are at most 180 x 360 cells, so the grouped count is combined map-side
    into a bounded result and the top-k needs no approximation.
    """
    return (
        curated.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(F.floor("lat").cast("int").alias("lat_cell"), F.floor("lon").cast("int").alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .orderBy(F.col("readings").desc(), "lat_cell", "lon_cell")
        .limit(n)
    )


def _with_prev_ts(curated: DataFrame, values: list[str], bucket_seconds: float | None) -> DataFrame:
    seconds = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    return with_previous(curated, key="ship_name", order=["time_ts"], values=values, bucket=timestamp_bucket("time_ts", seconds))


def _seconds_between(a: Column, b: Column) -> Column:
    return (epoch_micros_of_timestamp(b) - epoch_micros_of_timestamp(a)) / F.lit(1_000_000.0)


def with_run_start(curated: DataFrame, max_gap_seconds: float, bucket_seconds: float, values: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``run_start``, the first time of each reading's run: a stretch of track without a gap over ``max_gap_seconds``.

    Also adds the time bucket (``_bucket``) and ``prev_<value>`` of the reading before, NULL on the first of a run.
    """
    d = _with_prev_ts(curated, ["time_ts", *values], bucket_seconds)
    starts = F.col("prev_time_ts").isNull() | (_seconds_between(F.col("prev_time_ts"), F.col("time_ts")) > max_gap_seconds)
    d = d.withColumns({"_bucket": timestamp_bucket("time_ts", bucket_seconds), "_start": F.when(starts, F.col("time_ts"))})
    d = running_max(d, "ship_name", "time_ts", "_bucket", F.col("_start"), "run_start")
    return d.select(
        *curated.columns,
        "_bucket",
        "run_start",
        *[F.when(F.col("_start").isNull(), F.col(f"prev_{v}")).alias(f"prev_{v}") for v in ("time_ts", *values)],
    )


def reporting_intervals(curated: DataFrame, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per vessel: number of intervals between consecutive readings and their median, 90th
    percentile (linear interpolation) and largest length in seconds."""
    from wakeline.functions.quantiles import exact_quantiles

    d = _with_prev_ts(curated.select("ship_name", "time_ts"), ["time_ts"], bucket_seconds)
    gaps = d.filter(F.col("prev_time_ts").isNotNull()).select("ship_name", _seconds_between(F.col("prev_time_ts"), F.col("time_ts")).alias("gap"))
    q = exact_quantiles(gaps, ["ship_name"], "gap", [0.5, 0.9], ["median_seconds", "p90_seconds"], extra_aggs=[F.max("_v").alias("max_seconds")])
    return q.select("ship_name", F.col("n").cast("bigint").alias("intervals"), "median_seconds", "p90_seconds", "max_seconds")


def track_gaps(curated: DataFrame, min_gap_seconds: float = 3600.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive readings of a vessel more than ``min_gap_seconds`` apart."""
    d = _with_prev_ts(curated.select("ship_name", "time_ts", "distance_traveled"), ["time_ts"], bucket_seconds)
    gap = _seconds_between(F.col("prev_time_ts"), F.col("time_ts"))
    return d.filter(F.col("prev_time_ts").isNotNull() & (gap > min_gap_seconds)).select(
        "ship_name",
        F.col("prev_time_ts").alias("gap_start"),
        F.col("time_ts").alias("gap_end"),
        gap.alias("gap_seconds"),
        F.col("distance_traveled").alias("gap_nm"),
    )


def _stretches(started: DataFrame, bucket_seconds: float, out: str, *sums: Column, min_seconds: float = 0.0) -> DataFrame:
    """Sums over the readings that follow each start of a track, as one or more rows per start (``out``).

    ``_start`` holds the time of readings that begin a stretch. Readings are summed up per time bucket
    first. Only a bucket's first and last stretch can go on in another bucket, so shorter ones than ``min_seconds``
    between them are dropped at once, and the window over a whole track runs over few rows.
    """
    in_bucket = Window.partitionBy("ship_name", "_bucket")
    so_far = lambda window: F.last("_start", ignorenulls=True).over(window.orderBy("time_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = started.withColumn("_bucket", timestamp_bucket("time_ts", bucket_seconds)).withColumn("_begun", so_far(in_bucket))
    parts = rows.groupBy("ship_name", "_bucket", F.col("_begun").alias("_start")).agg(
        F.min("time_ts").alias("time_ts"), F.max("time_ts").alias("_end"), F.count(F.lit(1)).alias("_readings"), *sums
    )
    at_edge = F.col("_start").isNull() | (F.col("_start") == F.col("_latest"))
    long_enough = _seconds_between(F.col("_start"), F.col("_end")) >= min_seconds
    parts = parts.withColumn("_latest", F.max("_start").over(in_bucket)).filter(at_edge | long_enough)
    return parts.withColumn(out, so_far(Window.partitionBy("ship_name")))


def voyage_segments(curated: DataFrame, max_gap_seconds: float = 3600.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Cuts each track at gaps over ``max_gap_seconds``; one row per segment with its first and last
    time, readings and distance (excluding the leg into its first reading)."""
    bucket_seconds = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    d = _with_prev_ts(curated.select("ship_name", "time_ts", "distance_traveled"), ["time_ts"], bucket_seconds)
    starts = F.col("prev_time_ts").isNull() | (_seconds_between(F.col("prev_time_ts"), F.col("time_ts")) > max_gap_seconds)
    d = d.withColumn("_start", F.when(starts, F.col("time_ts")))
    within = F.sum(F.when(F.col("_start").isNull(), F.col("distance_traveled"))).alias("_distance")
    return _stretches(d, bucket_seconds, "segment_start", within).groupBy("ship_name", "segment_start").agg(
        F.max("_end").alias("segment_end"),
        F.sum("_readings").alias("readings"),
        F.coalesce(F.sum("_distance"), F.lit(0.0)).alias("distance_nm"),
    )


def stop_episodes(
    curated: DataFrame,
    max_sog: float = 0.5,
    min_seconds: float = 1800.0,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Maximal runs of consecutive readings with speed below ``max_sog`` lasting ``min_seconds`` or more."""
    bucket_seconds = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    slow = F.col("sog").isNotNull() & (F.col("sog") < max_sog)
    d = curated.select("ship_name", "time_ts", "lat", "lon", "sog").withColumn("_slow", F.coalesce(slow, F.lit(False)))
    d = _with_prev_ts(d, ["_slow"], bucket_seconds)
    d = d.withColumn("_start", F.when(F.col("_slow") & ~F.coalesce(F.col("prev__slow"), F.lit(False)), F.col("time_ts")))
    sums = [f(c).alias(f"_{n}_{c}") for c in ("lat", "lon") for n, f in (("sum", F.sum), ("n", F.count))]
    episodes = _stretches(d.filter("_slow"), bucket_seconds, "start_time", *sums, min_seconds=min_seconds).groupBy("ship_name", "start_time").agg(
        F.max("_end").alias("end_time"),
        F.sum("_readings").alias("readings"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(f"mean_{c}") for c in ("lat", "lon")],
    )
    return episodes.filter(_seconds_between(F.col("start_time"), F.col("end_time")) >= min_seconds).select(
        "ship_name", "start_time", "end_time", "readings", "mean_lat", "mean_lon"
    )


def recompute_motion(curated: DataFrame, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Curated rows with rot, acceleration and distance recomputed from the previous stored row."""
    d = _with_prev_ts(curated, ["lat", "lon", "sog", "cog"], bucket_seconds)
    return d.select(
        "*",
        turn_degrees("cog", "prev_cog").alias("rot_re"),
        (F.col("sog") - F.col("prev_sog")).alias("acceleration_re"),
        haversine_nm("prev_lat", "prev_lon", "lat", "lon").alias("distance_re"),
    )


def derived_value_audit(curated: DataFrame, tolerance: float = 1e-6, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Curated rows whose stored rot, acceleration or distance differs from a recomputation over the
    stored track (both NULL, or both present within ``tolerance``, is a match)."""
    d = recompute_motion(curated, bucket_seconds)

    def ok(stored: str, again: str) -> Column:
        s, r = F.col(stored), F.col(again)
        return (s.isNull() & r.isNull()) | (s.isNotNull() & r.isNotNull() & (F.abs(s - r) <= tolerance))

    d = d.select(
        "ship_name",
        "time_ts",
        ok("rot", "rot_re").alias("rot_ok"),
        ok("acceleration", "acceleration_re").alias("acceleration_ok"),
        ok("distance_traveled", "distance_re").alias("distance_ok"),
    )
    return d.filter(~(F.col("rot_ok") & F.col("acceleration_ok") & F.col("distance_ok")))


def resample_tracks(curated: DataFrame, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each vessel's position at every whole minute of its span, interpolated linearly in time
    between the readings around it (longitude the shorter way round, returned in [-180, 180)).

    Every minute belongs to exactly one leg ``(previous, current]``; a vessel's first reading adds
    its own minute when it lies on one. Minutes are generated per leg with ``sequence``.
    """
    d = _with_prev_ts(curated.select("ship_name", "time_ts", "lat", "lon"), ["time_ts", "lat", "lon"], bucket_seconds)
    minute = F.expr("INTERVAL 1 MINUTE")
    cur_floor = truncate_timestamp("time_ts", 60)
    first_minute = F.when(
        F.col("prev_time_ts").isNull(),
        F.when(cur_floor == F.col("time_ts"), F.col("time_ts")),
    ).otherwise(truncate_timestamp("prev_time_ts", 60) + minute)
    legs = d.select(
        "ship_name", "time_ts", "lat", "lon", "prev_time_ts", "prev_lat", "prev_lon",
        F.explode(
            F.when(first_minute.isNotNull() & (first_minute <= cur_floor), F.sequence(first_minute, cur_floor, minute)).otherwise(
                F.array().cast("array<timestamp_ntz>")
            )
        ).alias("minute"),
    )
    span = _seconds_between(F.col("prev_time_ts"), F.col("time_ts"))
    frac = _seconds_between(F.col("prev_time_ts"), F.col("minute")) / span
    dlon = turn_degrees("lon", "prev_lon")
    lon = F.pmod(F.col("prev_lon") + dlon * frac + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    at_row = F.col("minute") == F.col("time_ts")
    return legs.select(
        "ship_name",
        "minute",
        F.when(at_row, F.col("lat")).otherwise(F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * frac).alias("lat"),
        F.when(at_row, F.pmod(F.col("lon") + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)).otherwise(lon).alias("lon"),
    )


def removal_passes(speeds: list[float | None], earlier: list[tuple[float | None, float]], max_jump: float) -> tuple[list[float], list[tuple[float | None, float]]]:
    """The pass that removes each reading of a stretch of track (infinity: none), and what later readings see.

    ``earlier`` holds (speed, pass) of readings before the stretch that are somebody's predecessor in some
    pass, oldest first. In pass t the predecessor of a reading is the nearest earlier one not removed before t,
    so only readings that outlast all later ones matter and each is dropped from the list once.
    """
    seen, passes = list(earlier), []
    for speed in speeds:
        removed, before = math.inf, 0.0
        for other, until in reversed(seen):
            if speed is not None and other is not None and abs(speed - other) > max_jump:
                removed = before + 1
                break
            if until == math.inf:
                break
            before = until
        while seen and seen[-1][1] <= removed:
            seen.pop()
        seen.append((speed, removed))
        passes.append(removed)
    return passes, seen


def iterative_speed_filter(
    curated: DataFrame, max_jump: float = 40.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Repeatedly removes, at once, every reading whose speed jumps more than ``max_jump`` from its
    remaining predecessor, until a pass removes nothing. Returns the remaining rows with ``passes``,
    the number of passes run for the vessel including the last empty one.

    The pass that removes a reading follows from those of earlier readings, so the number of passes costs
    nothing. Each (vessel, time bucket) is worked out on its own, at first as if the reading before it
    stayed; buckets are repeated with what the ones before them really leave until that no longer changes.
    """
    width = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    rows = materialize(curated.select("ship_name", "time_ts", "sog", timestamp_bucket("time_ts", width).alias("bucket")), "speed-filter")
    keys = ["ship_name", "bucket"]
    state = "array<struct<speed:double,until:double>>"
    order = Window.partitionBy("ship_name").orderBy("bucket")
    # What a bucket leaves is one short list per bucket, so this window runs over few rows.
    handed_on = lambda left: left.select(*keys, F.lag("left").over(order).alias("earlier"))
    last = F.max_by(F.struct(F.col("sog").alias("speed"), F.lit(math.inf).alias("until")), "time_ts")
    earlier = materialize(handed_on(rows.groupBy(*keys).agg(F.array(last).cast(state).alias("left"))), "speed-filter")

    def work(track: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("time_ts")
        speeds = [None if pd.isna(v) else float(v) for v in track["sog"]]
        given = before["earlier"].iloc[0]
        given = [] if given is None else [(None if e["speed"] is None or e["speed"] != e["speed"] else e["speed"], e["until"]) for e in given]
        passes, seen = removal_passes(speeds, given, max_jump)
        left = [{"speed": v, "until": t} for v, t in seen]
        out = track.assign(removed=passes, left=None)
        out.iat[-1, out.columns.get_loc("left")] = left
        return out

    schema = f"ship_name string, time_ts timestamp_ntz, sog double, bucket long, removed double, left {state}"
    while True:
        done = rows.groupBy(*keys).cogroup(earlier.groupBy(*keys)).applyInPandas(work, schema)
        done = materialize(done, "speed-filter")
        following = materialize(handed_on(done.where("left IS NOT NULL")), "speed-filter")
        changed = following.join(earlier.withColumnRenamed("earlier", "given"), keys).where("NOT earlier <=> given")
        settled = changed.isEmpty()
        discard(earlier)
        earlier = following
        if settled:
            break
        discard(done)
    discard(rows, earlier)
    finite = F.when(F.col("removed") < math.inf, F.col("removed"))
    passes = done.groupBy("ship_name").agg((F.coalesce(F.max(finite), F.lit(0)) + 1).cast("int").alias("passes"))
    return done.where(F.col("removed") == math.inf).join(passes, "ship_name").select("ship_name", "time_ts", "sog", "passes")


def position_jumps(curated: DataFrame, max_speed: float = 100.0, min_nm: float = 1.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Readings farther from the previous one than a ship can sail: over ``max_speed`` knots and ``min_nm`` miles."""
    d = _with_prev_ts(curated.select("ship_name", "time_ts", "sog", "distance_traveled"), ["time_ts"], bucket_seconds)
    d = d.select("ship_name", "time_ts", _seconds_between(F.col("prev_time_ts"), F.col("time_ts")).alias("seconds"), F.col("distance_traveled").alias("distance_nm"), "sog")
    implied = F.try_divide(F.col("distance_nm"), F.col("seconds")) * 3600
    jumps = d.withColumn("implied_sog", implied).filter((F.col("implied_sog") > max_speed) & (F.col("distance_nm") > min_nm))
    return jumps.select("ship_name", "time_ts", "seconds", "distance_nm", "implied_sog", "sog")


def stop_to_stop_trips(curated: DataFrame, min_nm: float = 1.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Trips from each stop of a vessel to its next one, with distance sailed and top speed.

    Trips shorter than ``min_nm`` are left out: one missing speed splits a stop in two.
    """
    following = Window.partitionBy("ship_name").orderBy("start_time")
    stops = stop_episodes(curated, bucket_seconds=bucket_seconds)
    trips = stops.select(
        "ship_name",
        F.col("end_time").alias("departure_time"),
        F.lead("start_time").over(following).alias("arrival_time"),
        F.col("mean_lat").alias("from_lat"),
        F.col("mean_lon").alias("from_lon"),
        F.lead("mean_lat").over(following).alias("to_lat"),
        F.lead("mean_lon").over(following).alias("to_lon"),
    ).filter(F.col("arrival_time").isNotNull())
    # Readings meet the trips of their own day, of which a vessel has few.
    daily = trips.withColumn("_day", F.explode(F.sequence(F.to_date("departure_time"), F.to_date("arrival_time"))))
    rows = curated.select("ship_name", F.to_date("time_ts").alias("_day"), "time_ts", "distance_traveled", "sog")
    under_way = rows.join(daily, ["ship_name", "_day"]).filter("departure_time < time_ts AND time_ts <= arrival_time")
    return under_way.groupBy(*trips.columns).agg(
        F.coalesce(F.sum("distance_traveled"), F.lit(0.0)).alias("distance_nm"), F.max("sog").alias("max_sog")
    ).filter(F.col("distance_nm") >= min_nm)


def vessel_encounters(curated: DataFrame, range_nm: float = 24.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of minutes in which two vessels are within ``range_nm`` of each other, with their smallest distance.

    Positions become points in space and are sorted into cubes. A vessel is looked up in every cube within
    range, so only neighbours are compared, and neither the poles nor the 180th meridian need a rule.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("lat", "lon")]
    tracks = resample_tracks(curated.filter(known[0] & known[1]), bucket_seconds)
    lat, lon, side = F.radians("lat"), F.radians("lon"), 4 * range_nm
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = tracks.withColumns({c: v * EARTH_RADIUS_NM for c, v in space.items()})
    here = points.select(
        "minute", *[F.floor(F.col(c) / side).alias(f"c{c}") for c in space], F.col("ship_name").alias("ship_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b")
    )
    near = points.select("minute", F.col("ship_name").alias("ship_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), *space)
    for c in space:
        reach = F.sequence(F.floor((F.col(c) - range_nm) / side), F.floor((F.col(c) + range_nm) / side))
        near = near.withColumn(f"c{c}", F.explode(reach))
    pairs = near.join(here, ["minute", "cx", "cy", "cz"]).filter("ship_a < ship_b")
    close = pairs.select("ship_a", "ship_b", "minute", haversine_nm("lat_a", "lon_a", "lat_b", "lon_b").alias("nm")).filter(F.col("nm") <= range_nm)
    # Minutes in a row keep the same distance from their row number.
    number = F.row_number().over(Window.partitionBy("ship_a", "ship_b").orderBy("minute"))
    runs = close.withColumn("_run", F.floor(epoch_micros_of_timestamp("minute") / 60_000_000) - number)
    return runs.groupBy("ship_a", "ship_b", "_run").agg(
        F.min("minute").alias("start_time"), F.max("minute").alias("end_time"), F.count(F.lit(1)).alias("minutes"), F.min("nm").alias("min_distance_nm")
    ).drop("_run")
