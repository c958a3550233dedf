"""Quality rules, deduplication and enrichment on small hand-built tracks."""

import math

from pyspark.sql import functions as F

from wakeline.operators.incremental import dedup_most_complete, extract_delta, latest_per_key, new_rows, reduce_to_micro_keys
from wakeline.operators.motion import enrich_tracks
from wakeline.operators.quality import apply_quality, normalize_feed

FEED = "ship_name string, time double, lat double, lon double, sog double, cog double"
FLOAT_FEED = "ship_name string, time double, lat float, lon float, sog float, cog float"
CURATED = "ship_name string, time_ts timestamp_ntz, lat double, lon double, sog double, cog double"


def checked(spark, rows, schema=FEED, bucket_seconds=600):
    return {
        (r["ship_name"], r["time"], r["sog"]): r
        for r in apply_quality(spark.createDataFrame(rows, schema), bucket_seconds=bucket_seconds).collect()
    }


def test_bad_measures_are_nulled_and_bad_rows_rejected(spark):
    # One harbour tug: a course beyond the circle, then both measures bad, then a longitude beyond the date line.
    rows = [
        ("TUG ODA", 600.0, 57.61, 9.95, 6.5, 511.0),
        ("TUG ODA", 660.0, 57.62, 9.96, -3.0, -1.0),
        ("TUG ODA", 720.0, 57.63, 369.97, 6.4, 88.0),
        (None, 780.0, 57.64, 9.98, 6.3, 87.0),
    ]
    got = {t: (sog, cog, reason) for (_, t, _), r in checked(spark, rows).items() for sog, cog, reason in [(r["sog"], r["cog"], r["dq_reason"])]}
    assert got[600.0] == (6.5, None, None) and got[660.0] == (None, None, None)
    assert got[720.0] == (6.4, 88.0, "lon_out_of_range") and got[780.0][2] == "ship_name_missing"


def test_only_the_origin_is_a_zero_fix(spark):
    rows = [("BUOY", 30.0, 0.0, -71.5, 0.1, 1.0), ("BUOY", 60.0, 0.0, 0.0, 0.1, 1.0), ("BUOY", 90.0, 44.25, 0.0, 0.1, 1.0)]
    assert {t: r["dq_reason"] for (_, t, _), r in checked(spark, rows).items()} == {30.0: None, 60.0: "gps_zero_coordinates", 90.0: None}


def test_speed_may_change_by_exactly_the_limit(spark):
    # A hovercraft that speeds up by 40, then by 40.5 knots, next to a ferry whose time stands still.
    rows = [("HOVER", 5.0 * i, 50.8, -1.1, s, 200.0) for i, s in enumerate([2.0, 42.0, 1.5], 1)]
    rows += [("FERRY", 77.0, 55.1 + i, 12.0, 14.0, 10.0) for i in range(3)]
    out = apply_quality(spark.createDataFrame(rows, FEED)).collect()
    assert [r["dq_reason"] for r in sorted((r for r in out if r["ship_name"] == "HOVER"), key=lambda r: r["time"])] == [None, None, "sog_extreme_diff"]
    assert [r["dq_reason"] for r in sorted((r for r in out if r["ship_name"] == "FERRY"), key=lambda r: r["lat"])] == [None] + ["time_not_increasing"] * 2


def test_jumps_use_raw_speeds_and_rejected_predecessors(spark):
    rows = [("A", float(t), 1.0, 1.0, s, 10.0) for t, s in [(1, 10.0), (2, 250.0), (3, 10.0), (4, 11.0)]]
    out = {r["time"]: r for r in apply_quality(spark.createDataFrame(rows, FEED)).collect()}
    assert out[1.0]["dq_reason"] is None and out[4.0]["dq_reason"] is None
    assert out[2.0]["dq_reason"] == "sog_out_of_range;sog_extreme_diff" and out[2.0]["sog"] is None
    assert out[3.0]["dq_reason"] == "sog_extreme_diff"


def test_padded_twin_and_missing_time_order(spark):
    # Made-up names: a padded copy and the plain name at the same time.
    out = apply_quality(spark.createDataFrame([(" A", 5.0, 1.0, 1.0, 5.0, 1.0), ("A", 5.0, 1.0, 1.0, 5.0, 1.0)], FEED)).collect()
    assert sorted((r["dq_reason"] or "") for r in out) == ["", "time_not_increasing"]
    out = apply_quality(spark.createDataFrame([("B", 1.0, 1.0, 1.0, 5.0, 1.0), ("B", None, 1.0, 1.0, 60.0, 1.0)], FEED)).collect()
    got = {r["time"]: r["dq_reason"] for r in out}
    assert got[1.0] is None and got[None] == "time_missing;sog_extreme_diff"


def test_bounds_are_inclusive_and_nan_is_missing(spark):
    rows = [
        ("A", 1.0, 90.0, 180.0, 0.0, 0.0),
        ("A", 2.0, -90.0, -180.0, 40.0, 360.0),
        ("A", 3.0, 1.0, 1.0, 80.0, 100.0),
        ("A", 4.0, float("nan"), 1.0, 80.0, 100.0),
    ]
    out = {r["time"]: r for r in apply_quality(spark.createDataFrame(rows, FEED)).collect()}
    assert all(out[t]["dq_reason"] is None for t in (1.0, 2.0, 3.0))
    assert out[3.0]["sog"] == 80.0
    assert out[4.0]["dq_reason"] == "lat_missing"


def test_time_out_of_range_and_micro_twins(spark):
    rows = [("A", 1.0000001, 1.0, 1.0, 5.0, 1.0), ("A", 1.0000002, 1.0, 1.0, 5.0, 1.0), ("A", 1e18, 1.0, 1.0, 5.0, 1.0)]
    out = apply_quality(spark.createDataFrame(rows, FEED))
    reasons = {r["time"]: r["dq_reason"] for r in out.collect()}
    assert reasons[1e18] == "time_out_of_range"
    clean = out.filter(~F.col("rejected")).select("ship_name", "time", "lat", "lon", "sog", "cog")
    reduced = reduce_to_micro_keys(clean).collect()
    assert len(reduced) == 1 and reduced[0]["time"] == 1.0000001


def test_float_feed_is_widened_exactly(spark):
    out = apply_quality(spark.createDataFrame([("A", 1.0, 1.0, 1.0, 10.1, 1.0)], FLOAT_FEED)).collect()
    assert out[0]["sog"] == 10.100000381469727


def test_empty_input_gives_empty_outputs(spark):
    empty = spark.createDataFrame([], FEED)
    out = apply_quality(empty)
    assert out.count() == 0 and out.columns == ["ship_name", "time", "lat", "lon", "sog", "cog", "dq_reason", "rejected"]
    assert enrich_tracks(empty).count() == 0


def test_normalize_strips_unicode_padding(spark):
    # Made-up names with tab, no-break space, ideographic space and U+001E padding.
    df = spark.createDataFrame([("\tA ", 1.0, 1.0, 1.0, 1.0, 1.0), ("　B C\x1e", 1.0, 1.0, 1.0, 1.0, 1.0), (" \t ", 1.0, 1.0, 1.0, 1.0, 1.0)], FEED)
    names = [r["ship_name"] for r in normalize_feed(df).collect()]
    assert names == ["A", "B C", ""]
    assert [r["ship_name"] for r in normalize_feed(normalize_feed(df)).collect()] == names


def test_dedup_prefers_complete_then_smallest(spark):
    rows = [
        ("A", 1.0, None, 2.0, 3.0, 4.0),
        ("A", 1.0, 5.0, None, None, None),
        ("A", 2.0, 0.0, 0.1, 600.0, 20.0),
        ("A", 2.0, 0.0, 0.1, 11.0, 20.0),
        (None, None, 1.0, 1.0, 1.0, 1.0),
        (None, None, 1.0, 1.0, 1.0, 1.0),
    ]
    out = {(r["ship_name"], r["time"]): r for r in dedup_most_complete(spark.createDataFrame(rows, FEED)).collect()}
    assert len(out) == 3
    assert out[("A", 1.0)]["lat"] == 5.0
    assert out[("A", 2.0)]["sog"] == 11.0


def test_delta_drops_published_keys_by_stripped_name(spark):
    # Of five minutes of a pilot boat, the even ones are published; the feed pads its name now and then.
    minutes = range(5)
    feed = spark.createDataFrame([("PILOT 4" + " " * (m % 3), 7200.0 + 60 * m, 51.9, 4.0 + m / 100, 18.0, 270.0) for m in minutes] * 2, FEED)
    target = spark.createDataFrame([("PILOT 4", 7200 + 60 * m) for m in minutes if m % 2 == 0], "ship_name string, t long").select(
        "ship_name", F.expr("timestampadd(SECOND, t, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("time_ts")
    )
    assert sorted(r["time"] for r in extract_delta(feed, target).collect()) == [7260.0, 7380.0]
    # Keys that cannot be published are always new.
    odd = spark.createDataFrame([(None, 7200.0, 1.0, 1.0, 1.0, 1.0), ("PILOT 4", 4e17, 1.0, 1.0, 1.0, 1.0), ("PILOT 4", None, 1.0, 1.0, 1.0, 1.0)], FEED)
    assert new_rows(odd, target).count() == 3


def test_enrichment_continues_from_the_published_reading(spark):
    # A coaster sails north along a meridian, a quarter of a degree (15 nautical miles) per reading.
    track = [(3600.0 * i, 60.0 + i / 4, 5.0, 15.0 + i, (358.0 + 3 * i) % 360) for i in range(4)]
    rows = spark.createDataFrame([("COASTER", *p) for p in track], FEED)
    out = {r["time"]: r for r in enrich_tracks(rows.where("time > 0"), rows.where("time = 0")).collect()}
    assert sorted(out) == [3600.0, 7200.0, 10800.0]
    assert all(r["rot"] == 3.0 and r["acceleration"] == 1.0 for r in out.values())
    assert all(math.isclose(r["distance_traveled"], 15.0, rel_tol=0.01) for r in out.values())
    alone = {r["time"]: r for r in enrich_tracks(rows.where("time > 0")).collect()}
    assert alone[3600.0]["distance_traveled"] is None and alone[7200.0]["rot"] == 3.0


def test_turns_and_nulled_course(spark):
    pairs = [(10.0, 350.0, -20.0), (0.0, 180.0, -180.0), (180.0, 0.0, -180.0), (0.0, 360.0, 0.0)]
    rows = []
    for i, (a, b, _) in enumerate(pairs):
        rows += [(f"V{i}", 1.0, 1.0, 1.0, 1.0, a), (f"V{i}", 2.0, 1.0, 1.0, 1.0, b)]
    out = {r["ship_name"]: r["rot"] for r in enrich_tracks(spark.createDataFrame(rows, FEED)).collect() if r["time"] == 2.0}
    assert [out[f"V{i}"] for i in range(len(pairs))] == [p[2] for p in pairs]
    courses = [10.0, None, 30.0, 40.0]
    rows = [("C", float(i), 1.0, 1.0, 1.0, c) for i, c in enumerate(courses)]
    rots = [r["rot"] for r in sorted(enrich_tracks(spark.createDataFrame(rows, FEED)).collect(), key=lambda r: r["time"])]
    assert rots == [None, None, None, 10.0]


def test_late_reading_has_no_predecessor(spark):
    lookback = latest_per_key(
        spark.createDataFrame([("A", 10.0, 1.0, 1.0, 1.0, 1.0), ("A", 30.0, 1.0, 2.0, 1.0, 1.0)], "ship_name string, t double, lat double, lon double, sog double, cog double").select(
            "ship_name", F.expr("timestampadd(MICROSECOND, cast(t * 1000000 as bigint), TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("time_ts"), "lat", "lon", "sog", "cog"
        )
    )
    clean = spark.createDataFrame([("A", 20.0, 1.0, 1.5, 1.0, 1.0), ("A", 40.0, 1.0, 3.0, 1.0, 1.0)], FEED)
    out = {r["time"]: r for r in enrich_tracks(clean, lookback).collect()}
    assert out[20.0]["distance_traveled"] is None
    assert out[40.0]["distance_traveled"] > 0 and out[40.0]["acceleration"] == 0.0


def test_bucket_width_does_not_change_the_result(spark):
    # Several vessels, times spread over many buckets, equal times and NULL times.
    rows = []
    for v in range(4):
        for i in range(60):
            t = None if i % 17 == 16 else float(1000 + i * 37 + (i % 5 == 0) * 0)
            rows.append((f"V{v}", t, 1.0 + i / 100, 2.0, float((i * 13) % 90), float((i * 29) % 360)))
    rows.append(("V0", 1000.0, 1.0, 2.0, 70.0, 1.0))
    a = sorted(map(tuple, apply_quality(spark.createDataFrame(rows, FEED), bucket_seconds=50).collect()), key=repr)
    b = sorted(map(tuple, apply_quality(spark.createDataFrame(rows, FEED), bucket_seconds=1e9).collect()), key=repr)
    assert a == b
