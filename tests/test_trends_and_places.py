"""Trends, density, itineraries, names and corrections against plain versions on small invented tracks."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_tracks_and_models import CURATED, curated_rows
from wakeline.operators import audits, names, places, trends
from wakeline.operators.incremental import dedup_most_complete, reduce_to_micro_keys
from wakeline.operators.quality import apply_quality
from wakeline.plans import corrections, upkeep
from wakeline.plans.tables import Tables
from wakeline.policy import QualityPolicy

DAY = 86_400
FEED = "ship_name string, time double, lat double, lon double, sog double, cog double"


def test_rolling_quartiles_keep_to_their_ranks(spark):
    rng = random.Random(3)
    nan = float("nan")
    rows = [("A" if rng.random() < 0.9 else "B", 1e9 + DAY * rng.choice([0, 1, 1, 3, 9, 20]), rng.choice([None, nan, 5.0, rng.gauss(0, 9)]), 1.0, None, 0.0) for _ in range(6_000)]
    rows += [(None, 1e9, 1.0, 1.0, 1.0, 1.0), ("A", -5.0, 1.0, 1.0, 1.0, 1.0), ("A", 1e18, 1.0, 1.0, 1.0, 1.0), ("A", nan, 1.0, 1.0, 1.0, 1.0)]
    feed = spark.createDataFrame(rows, FEED)
    older, newer = (trends.daily_sketches(feed.filter(c)) for c in (F.col("time") < 1e9 + 3 * DAY, ~(F.col("time") < 1e9 + 3 * DAY)))
    values = defaultdict(list)
    for name, t, *measures in rows:
        if name and 0 < t < 1e12:
            for feature, v in zip(("lat", "lon", "sog", "cog"), measures):
                if v is not None and v == v:
                    values[name, feature, dt.datetime.fromtimestamp(t, dt.timezone.utc).date()].append(v)
    # A new day's sketches are simply added.
    got = {(r["ship_name"], r["feature"], r["day"]): r for r in trends.rolling_quartiles(older.unionByName(newer)).collect()}
    assert got.keys() == values.keys()
    for (name, feature, day), r in got.items():
        span = sorted(v for back in range(7) for v in values.get((name, feature, day - dt.timedelta(back)), []))
        assert r["n"] == len(span)
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i for i, x in enumerate(span, 1) if x == v]
            assert ranks and ranks[0] - 0.01 * len(span) <= math.ceil(p * len(span)) <= ranks[-1] + 0.01 * len(span)


def test_change_points_equal_exhaustive_search():
    rng = np.random.default_rng(4)
    series = [rng.normal(0, 1, 9) + 4 * (np.arange(9) > rng.integers(0, 9)) * rng.integers(0, 3) for _ in range(60)]
    series += [np.array(x, float) for x in ([], [3], [3, 3, 3], [1, 9], [0, 0, 0, 9, 9, 9], [0.1] * 7, [5, 5, 5, 5, 1, 1, 1, 1, 5, 5, 5, 5])]
    found = 0
    for y in series:
        n = len(y)
        noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0
        options = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                cost = sum(((part - part.mean()) ** 2).sum() for part in np.split(y, cuts)) + 2 * math.log(n) * noise * k
                options.append((round(cost, 9), k, cuts))
        assert trends.change_points(y) == (min(options)[2] if options else ())
        found += len(trends.change_points(y))
    assert found > 20


def test_speed_habits_change_for_good(spark):
    speeds = [10, 10.2, 9.8, 10.1, 10, 6, 6.1, 5.9, 6, 6.1]
    table = spark.createDataFrame(curated_rows({"A": [(i * DAY, 0.0, 0.0, float(s), 0.0) for i, s in enumerate(speeds)], "B": [(0, 0.0, 0.0, None, 0.0)]}), CURATED)
    (row,) = trends.speed_habit_changes(table).collect()
    assert row["ship_name"] == "A" and row["mean_before"] == pytest.approx(10.02) and row["mean_after"] == pytest.approx(6.02)
    assert row["day"] == table.agg(F.min("time_ts")).first()[0].date() + dt.timedelta(5)


def plain_cells(points, limit, box=(-90.0, 90.0, -180.0, 180.0), depth=0):
    if not points:
        return []
    if len(points) <= limit or depth == 16:
        return [(*box, len(points), len({p[0] for p in points}))]
    south, north, west, east = box
    lat, lon = (south + north) / 2, (west + east) / 2
    return [
        cell
        for up, right in itertools.product((False, True), repeat=2)
        for cell in plain_cells(
            [p for p in points if (p[1] >= lat) == up and (p[2] >= lon) == right], limit,
            (lat if up else south, north if up else lat, lon if right else west, east if right else lon), depth + 1,
        )
    ]


def test_density_cells_adapt(spark):
    rng = random.Random(8)
    line = 180 / 65536
    points = [(rng.choice("ABC"), rng.gauss(10, 0.01), rng.gauss(20, 0.01)) for _ in range(700)]
    points += [("A", rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    points += [("D", 0.0, 0.0), ("D", -1e-17, -1e-17), ("D", 90.0, 180.0), ("D", -90.0, -180.0), ("D", 5 * line, 7 * line)] * 15
    rows = [(n, i, a, o) for i, (n, a, o) in enumerate(points)] + [("E", 1, None, 1.0), ("E", 1, 91.0, 1.0), ("E", 1, float("nan"), 1.0)]
    table = spark.createDataFrame(rows, "ship_name string, level int, lat double, lon double")
    for share, least in ((1 / 1000, 10), (0.05, 3)):
        got = places.adaptive_density(table, share, least).collect()
        assert sorted(map(tuple, got)) == sorted(plain_cells(points, max(len(points) * share, least)))
    assert places.adaptive_density(table.limit(0)).count() == 0


def test_shared_itineraries(spark):
    ports = {"a": (10.5, 20.5), "b": (-1.5, 3.5), "c": (40.5, -8.5)}
    plans = {"A": "abcab", "B": "aabc", "C": "cba", "D": "c"}
    track = lambda plan: [(i * 10_000 + s, *ports[p], 0.1, 0.0) for i, p in enumerate(plan) for s in (0, 2_000)] + [(i * 10_000 + 5_000, 0.0, 0.0, 9.0, 0.0) for i in range(len(plan))]
    table = spark.createDataFrame(curated_rows({n: track(p) for n, p in plans.items()}), CURATED)
    times, vessels = Counter(), defaultdict(set)
    label = {p: f"{math.floor(a)},{math.floor(o)}" for p, (a, o) in ports.items()}
    for name, plan in plans.items():
        stops = [p for p, _ in itertools.groupby(plan)]
        for i, n in itertools.product(range(len(stops)), range(1, 6)):
            if i + n <= len(stops):
                key = " > ".join(label[p] for p in stops[i : i + n])
                times[key] += 1
                vessels[key].add(name)
    wanted = {(k, len(vessels[k]), times[k]) for k in times if len(vessels[k]) > 1}
    assert {tuple(r) for r in places.frequent_itineraries(table).collect()} == wanted and len(wanted) > 5


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(2)
    # Invented names and misspellings of them.
    found = {"", "a", "ab", "É", "MV Anna", "Mv anna", "船", "船長"}
    while len(found) < 160:
        base = list(rng.choice(["sea star", "nordic wave", "abc", "öland"]))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(base) + 1)
            base[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "S", "é"])
        found.add("".join(base))
    table = spark.createDataFrame([(n,) for n in found], "name string")
    wanted = {(a, b, e) for a in found for b in found if a < b and (e := edits(a.lower(), b.lower())) <= 2}
    assert {tuple(r) for r in names.similar_names(table).collect()} == wanted


def test_misspelt_names_need_one_possible_ship(spark):
    near = [(i * 600, 10.0 + i / 100, 5.0, 5.0, 0.0) for i in range(20)]
    tracks = {"SEA STAR": near[::2], "SEA STRA": near[1:8:2], "SEA STA": [(601, -40.0, 5.0, 5.0, 0.0)], "WAVE": near}
    got = names.misspelt_names(spark.createDataFrame(curated_rows(tracks), CURATED)).collect()
    assert [tuple(r) for r in got] == [("SEA STRA", "SEA STAR", 2, 4, 10)]


def test_threshold_impact_equals_single_runs(spark, data_dir):
    delta = dedup_most_complete(Tables(spark, f"{data_dir}/odd").positions())
    pairs = [(60.0, 20.0), (100.0, 40.0)]
    got = {(r["sog_max"], r["max_sog_diff"]): tuple(r)[2:] for r in audits.threshold_impact(delta, pairs).collect()}
    assert set(got) == set(pairs)
    for most, jump in pairs:
        checked = apply_quality(delta.withColumn("sent", F.col("sog")), QualityPolicy(sog_max=most, max_sog_diff=jump), carry=("sent",))
        clean = checked.filter("NOT rejected")
        nulled = clean.filter("sent IS NOT NULL AND NOT isnan(sent) AND sog IS NULL").count()
        wanted = (checked.count(), clean.count(), checked.filter("rejected").count(), reduce_to_micro_keys(clean).count())
        assert got[most, jump] == (*wanted, checked.filter("dq_reason LIKE '%sog_extreme_diff%'").count(), nulled)


def test_threshold_impact_groups_readings_by_key_for_the_published_count_only(spark):
    readings = [("A", 1.7e9 + i, 1.0, 1.0, 9.0 * i, 0.0) for i in range(12)]
    delta = spark.createDataFrame(readings, "ship_name string, time double, lat double, lon double, sog double, cog double")

    def by_key(speeds):
        impact = audits.threshold_impact(delta, [(most, 40.0) for most in speeds])
        assert impact.select("sog_max", "published_rows", "nulled_speeds").collect() == [(m, 12, sum(9 * i > m for i in range(12))) for m in speeds]
        plan = impact._jdf.queryExecution().optimizedPlan().toString()
        return [line.count(" AS ") for line in plan.splitlines() if "Aggregate [ship_name" in line]

    assert by_key([50.0]) == by_key([50.0, 60.0, 70.0, 80.0]) != []


def test_repaired_late_readings_equal_a_full_recomputation(spark):
    rng = random.Random(5)
    track = lambda: [(s, rng.uniform(0, 1), rng.uniform(0, 1), rng.uniform(0, 9), rng.uniform(0, 359)) for s in sorted(rng.sample(range(12 * DAY), 60))]
    table = spark.createDataFrame(curated_rows({"A": track(), "B": track(), "C": track()}), CURATED)
    late = table.filter("ship_name < 'C' AND crc32(cast(time_ts AS string)) % 9 = 0")
    fresh = {(r["ship_name"], r["time_ts"]): tuple(r) for r in upkeep.with_fresh_motion(table).collect()}
    keys, wanted = sorted(fresh), set()
    chosen = {tuple(r) for r in late.select("ship_name", "time_ts").collect()}
    for before, key in zip([None, *keys], keys):
        if key in chosen or (before in chosen and before[0] == key[0]):
            wanted.add(key)
    got = corrections.late_neighbourhood(table, late).collect()
    assert len(got) == len(wanted) > 10 and {tuple(r) for r in got} == {fresh[k] for k in wanted}
    assert corrections.late_neighbourhood(table, late.limit(0)).count() == 0


def test_repair_measures_only_readings_near_late_ones(spark, monkeypatch):
    # One reading every two minutes for three days; late ones stand at the start, in the middle and at the end of an hour.
    rng = random.Random(7)
    track = [(s, rng.uniform(0, 1), rng.uniform(0, 1), rng.uniform(0, 9), rng.uniform(0, 359)) for s in range(0, 3 * DAY, 120)]
    table = spark.createDataFrame(curated_rows({"A": track, "B": track}), CURATED)
    late_minutes = [("A", 0), ("A", 60 * 5), ("A", 60 * 6 + 58), ("A", 60 * 7), ("A", 60 * 40 + 30), ("A", 60 * 72 - 2), ("B", 60 * 24)]
    keys = [(r["ship_name"], r["time_ts"]) for r in table.select("ship_name", "time_ts").collect()]
    start = min(t for _, t in keys)
    late = {(name, start + dt.timedelta(minutes=m)) for name, m in late_minutes}
    fresh = {(r["ship_name"], r["time_ts"]): tuple(r) for r in upkeep.with_fresh_motion(table).collect()}
    wanted = late | {(name, t + dt.timedelta(minutes=2)) for name, t in late} & fresh.keys()
    measured = []
    monkeypatch.setattr(corrections, "with_fresh_motion", lambda near: measured.append(near.count()) or upkeep.with_fresh_motion(near))
    got = corrections.late_neighbourhood(table, spark.createDataFrame(sorted(late), "ship_name string, time_ts timestamp_ntz")).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == {fresh[k] for k in wanted}
    assert measured[0] < len(keys) / 10


def test_false_rejects_fit_the_last_published_speed(spark):
    published = spark.createDataFrame(curated_rows({"A": [(0, 0.0, 0.0, 10.0, 0.0), (5 * DAY, 0.0, 0.0, None, 0.0)]}), CURATED)
    start = published.selectExpr("unix_seconds(to_timestamp_ltz(min(time_ts)))").first()[0]
    reject = lambda name, s, sog, why="sog_extreme_diff": (name, float(start + s), 1.0, 1.0, sog, 0.0, why)
    rows = [
        reject("A", 6 * DAY, 50.0), reject("A", 7 * DAY, 51.0), reject("A", 8 * DAY, None, "sog_out_of_range;sog_extreme_diff"), reject("A", 5 * DAY, 9.0),
        reject("A", -DAY, 90.0), reject("B", 0, 90.0), reject("A", 9 * DAY, 9.0, "lat_missing;sog_extreme_diff"), reject("A", DAY, 9.0, "lat_missing"),
    ]
    rejects = spark.createDataFrame(rows, "ship_name string, raw_time double, lat double, lon double, sog double, cog double, dq_reason string")
    got = {(r["ship_name"], (r["time"] - start) / DAY) for r in corrections.false_rejects(rejects, published).collect()}
    assert got == {("A", 6), ("A", 8), ("A", -1), ("B", 0)}


def test_corrected_tables_lose_nothing(spark, data_dir):
    folder = f"{data_dir}/odd"
    stored = Tables(spark, folder).curated()
    done = corrections.complete_published_rows(spark, folder)
    kept = ["ship_name", "time_ts", "lat", "lon", "elt_published_at"]
    assert sorted(map(repr, done.select(kept).collect())) == sorted(map(repr, stored.select(kept).collect()))
    count = lambda df: df.filter("sog IS NOT NULL AND NOT isnan(sog)").count()
    assert count(done) >= count(stored)
