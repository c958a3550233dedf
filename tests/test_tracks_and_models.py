"""Track analytics without reference SQL, checked against brute-force Python, and learned models."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.operators import activity, profile, routes
from wakeline.functions.tracks import time_bucket, with_previous

CURATED = "ship_name string, time_ts timestamp_ntz, lat double, lon double, sog double, cog double, rot double, acceleration double, distance_traveled double, elt_published_at timestamp_ntz"
T0 = dt.datetime(2026, 3, 1)


def curated_rows(tracks):
    out = []
    for name, points in tracks.items():
        for secs, lat, lon, sog, cog in points:
            out.append((name, T0 + dt.timedelta(seconds=secs), lat, lon, sog, cog, None, None, None, T0))
    return out


def brute_speed_filter(sogs, max_jump=40.0):
    rows = list(range(len(sogs)))
    passes = 0
    while True:
        passes += 1
        drop = {rows[i] for i in range(1, len(rows)) if sogs[rows[i]] is not None and sogs[rows[i - 1]] is not None and abs(sogs[rows[i]] - sogs[rows[i - 1]]) > max_jump}
        if not drop:
            return [r for r in rows], passes
        rows = [r for r in rows if r not in drop]


def test_iterative_speed_filter_matches_brute_force(spark):
    random.seed(7)
    tracks = {}
    for v in range(3):
        sogs = [10.0] * 5 + [60.0] * (v + 2) + [10.0] * 6 + [None, 11.0, 95.0, 12.0]
        tracks[f"V{v}"] = [(i * 60, 1.0, 1.0, s, 0.0) for i, s in enumerate(sogs)]
    df = spark.createDataFrame(curated_rows(tracks), CURATED)
    got = activity.iterative_speed_filter(df).collect()
    for name, pts in tracks.items():
        keep, passes = brute_speed_filter([p[3] for p in pts])
        mine = sorted((r for r in got if r["ship_name"] == name), key=lambda r: r["time_ts"])
        assert [int((r["time_ts"] - T0).total_seconds() // 60) for r in mine] == keep
        assert {r["passes"] for r in mine} == {passes}


@pytest.mark.parametrize("width", [None, 600])
def test_speed_filter_wears_down_a_long_plateau(spark, width):
    # A plateau of 450 readings goes one reading per pass; the narrow buckets cut it into 45 pieces.
    random.seed(3)
    sogs = {"LONG": [5.0] * 20 + [70.0] * 450 + [6.0] * 20, "NOISY": [random.choice([None, 0.0, 30.0, 45.0, 80.0, 120.0]) for _ in range(400)], "CALM": [9.0] * 30}
    tracks = {name: [(i * 60, 1.0, 1.0, s, 0.0) for i, s in enumerate(v)] for name, v in sogs.items()}
    got = activity.iterative_speed_filter(spark.createDataFrame(curated_rows(tracks), CURATED), bucket_seconds=width).collect()
    for name, speeds in sogs.items():
        keep, passes = brute_speed_filter(speeds)
        mine = sorted((r for r in got if r["ship_name"] == name), key=lambda r: r["time_ts"])
        assert [int((r["time_ts"] - T0).total_seconds() // 60) for r in mine] == keep and {r["passes"] for r in mine} == {passes}


def test_resample_matches_brute_force(spark):
    pts = [(30, 10.0, 179.5, 5.0, 0.0), (150, 11.0, -179.5, 5.0, 0.0), (240, 12.0, -179.0, 5.0, 0.0), (300, 12.5, -178.0, 5.0, 0.0)]
    df = spark.createDataFrame(curated_rows({"A": pts}), CURATED)
    got = {r["minute"]: (r["lat"], r["lon"]) for r in activity.resample_tracks(df).collect()}
    expected = {}
    for m in range(60, 301, 60):
        for (t0, la0, lo0, *_), (t1, la1, lo1, *_) in zip(pts, pts[1:]):
            if t0 <= m <= t1:
                f = (m - t0) / (t1 - t0)
                dlon = ((lo1 - lo0 + 540) % 360) - 180
                lon = ((lo0 + dlon * f + 180) % 360) - 180
                expected[T0 + dt.timedelta(seconds=m)] = (la0 + (la1 - la0) * f, lon)
                break
    assert set(got) == set(expected)
    for k, (la, lo) in expected.items():
        assert math.isclose(got[k][0], la, abs_tol=1e-9) and math.isclose(got[k][1], lo, abs_tol=1e-9)


def test_with_previous_equals_plain_lag(spark):
    random.seed(3)
    rows = [(random.choice(["A", "B", None]), random.choice([None, float(random.randint(-5, 4000))]), float(random.randint(0, 9))) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t double, v double")

    plain = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy(F.col("t").asc_nulls_last(), F.col("v").asc_nulls_last())))
    bucketed = with_previous(df, "k", ["t"], ["v"], time_bucket("t", 100))
    a = sorted(map(tuple, plain.select("k", "t", "v", "p").collect()), key=repr)
    b = sorted(map(tuple, bucketed.select("k", "t", "v", F.col("prev_v").alias("p")).collect()), key=repr)
    assert a == b


def test_box_stats_quartiles_example(spark):
    # Values 1, 2, 3, 10 and a NULL: quartiles 1.75, 2.5, 4.75; whiskers 1 and 3; one outlier.
    df = spark.createDataFrame([("A", float(i), v, 1.0, 1.0, 1.0) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "ship_name string, time double, lat double, lon double, sog double, cog double")
    row = [r for r in profile.box_stats(df, features=["lat"]).collect()][0]
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 4.75)
    assert (row["whisker_low"], row["whisker_high"], row["outliers"]) == (1.0, 3.0, 1)


def test_exact_quantiles_large_group_uses_band(spark):
    from wakeline.functions.quantiles import exact_quantiles

    random.seed(11)
    vals = [random.random() * 100 for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.9], ["a", "b", "c"], accuracy=100).collect()[0]
    s = sorted(vals)

    def q(p):
        h = (len(s) - 1) * p
        lo = math.floor(h)
        return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])

    assert got["n"] == 5000
    for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
        assert math.isclose(got[name], q(p), rel_tol=1e-12)


@pytest.fixture(scope="module")
def curated_small(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/curated_positions.parquet")


def test_route_clusters_cover_every_position(spark, curated_small):
    clusters = routes.route_clusters(curated_small)
    assert clusters.count() == curated_small.filter("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert routes.route_clusters(curated_small.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_seconds", [86_400.0, 7_000.0])
def test_planted_routes_are_told_apart(spark, bucket_seconds):
    """Two routes between the same ports and the way back on one of them; each sailed by several ships, at other speeds."""
    rng = random.Random(6)
    ways = {"north": [(10, 179), (11, -180), (10, -179)], "south": [(10, 179), (9, -180), (10, -179)], "back": [(10, -179), (11, 180), (10, 179)]}
    tracks = {}
    for way, ((a, b), (c, d), (e, f)) in ways.items():
        for ship in range(4):
            n = rng.randint(20, 60)
            line = [(a + (c - a) * s, b + ((d - b + 180) % 360 - 180) * s) for s in (i / n for i in range(n))]
            line += [(c + (e - c) * s, d + ((f - d + 180) % 360 - 180) * s) for s in (i / n for i in range(n + 1))]
            noisy = [(i * 600, y + rng.gauss(0, 0.01), (x + rng.gauss(0, 0.01) + 180) % 360 - 180, 12.0, 90.0) for i, (y, x) in enumerate(line)]
            tracks[f"{way} {ship}"] = [*noisy, (len(line) * 600 + 60, float(e), float(f), 0.0, 0.0)]
    got = routes.route_clusters(spark.createDataFrame(curated_rows(tracks), CURATED), bucket_seconds=bucket_seconds).collect()
    found = {way: {r["route_cluster"] for r in got if r["ship_name"].startswith(way) and r["cog"] == 90.0} for way in ways}
    assert all(len(f) == 1 and None not in f for f in found.values()) and len(set.union(*found.values())) == 3
    assert {r["route_cluster"] for r in got if r["cog"] == 0.0} == {None}


def test_auto_bucket_width_follows_the_busiest_track(spark):
    from wakeline.functions.tracks import MAX_BUCKET_SECONDS, auto_bucket_seconds

    # One busy track of 10,000 readings over about 10,000 s and a quiet one.
    rows = [("HOT", 1.0e9 + i, 1.0) for i in range(10_000)] + [("QUIET", 1.0e9 + i * 500, 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "ship_name string, time double, v double")
    width = auto_bucket_seconds(df, "ship_name", "time", target_rows=100)
    assert 50 <= width <= 150  # about one reading per second, 100 rows per bucket
    assert auto_bucket_seconds(df, "ship_name", "time", target_rows=10**9) == MAX_BUCKET_SECONDS
    plain = {r["time"]: r["prev_v"] for r in with_previous(df, "ship_name", ["time"], ["v"], time_bucket("time", 1e9)).collect()}
    narrow = {r["time"]: r["prev_v"] for r in with_previous(df, "ship_name", ["time"], ["v"], time_bucket("time", width)).collect()}
    assert plain == narrow


def test_hot_track_is_spread_over_tasks(spark):
    # One vessel holds almost every row; its window work must not land in a single task.
    rows = [("HOT", 1.0e9 + i, float(i % 7)) for i in range(20_000)] + [(f"V{i}", 1.0e9 + i, 1.0) for i in range(50)]
    df = spark.createDataFrame(rows, "ship_name string, time double, v double")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = with_previous(df, "ship_name", ["time"], ["v"], time_bucket("time", 500))
        tasks = out.filter(F.col("ship_name") == "HOT").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert tasks > 1


def test_exact_quantiles_with_heavy_ties(spark):
    from wakeline.functions.quantiles import exact_quantiles

    random.seed(5)
    vals = [float(random.choice([0, 0, 0, 1, 2, 2, 50])) for _ in range(3000)]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.1, 0.25, 0.5, 0.75, 0.99], ["a", "b", "c", "d", "e"], accuracy=50).collect()[0]
    s = sorted(vals)

    def q(p):
        h = (len(s) - 1) * p
        lo = math.floor(h)
        return s[lo] + (h - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])

    for name, p in zip("abcde", (0.1, 0.25, 0.5, 0.75, 0.99)):
        assert math.isclose(got[name], q(p), abs_tol=1e-12)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_previous_reading_needs_no_join(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["A", "B", None]), float(t) if t % 17 else None, float(i)) for i, t in enumerate(rng.sample(range(5000), 300))]
    df = spark.createDataFrame(rows, "ship_name string, time double, v double")
    got = with_previous(df, "ship_name", ["time", "v"], ["v"], time_bucket("time", 60.0))
    plain = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("ship_name").orderBy(F.col("time").asc_nulls_last(), "v")))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, plain.collect()))
    assert "Join" not in physical_plan(got)


def test_latest_rows_of_a_batch_are_not_found_by_sorting_it(spark):
    from wakeline.sources.store import BATCH_SCHEMA, _latest_batch_rows, _to_batch_layout

    tracks = {"A": [(s, 1.0, 1.0, float(s), 0.0) for s in range(50)], "B": [(7, 1.0, 1.0, 3.0, 0.0)]}
    batch = _to_batch_layout(spark.createDataFrame(curated_rows(tracks), CURATED), "elt_published_at")
    nameless = batch.filter("ship_name = 'B'").withColumn("ship_name", F.lit(None).cast("string"))
    latest = _latest_batch_rows(batch.unionByName(nameless))
    assert latest.columns == BATCH_SCHEMA.fieldNames()
    assert {(r["ship_name"], r["sog"]) for r in latest.collect()} == {("A", 49.0), ("B", 3.0), (None, 3.0)}
    assert "LeftSemi" in physical_plan(latest)
