"""Smoothed tracks against the dense least-squares solution of the same model."""

import datetime as dt

import numpy as np
import pytest

from wakeline.operators.smoothing import smooth_tracks

T0 = dt.datetime(2026, 3, 1, 23, 50)
NOISE, DRIFT = 1e-4, 1e-12


def expected(seconds, seen):
    """Expected positions from the normal equations over all states at once, with exact numbers for ill-conditioned parts."""
    n = len(seconds)
    if n < 3:
        return np.array(seen)
    # A path that minimises squared misses and squared changes of speed is fixed by its second derivatives.
    h = np.diff(seconds)
    second = np.zeros((n - 2, n))
    spread = np.zeros((n - 2, n - 2))
    for i in range(n - 2):
        second[i, i : i + 3] = 1 / h[i], -1 / h[i] - 1 / h[i + 1], 1 / h[i + 1]
        spread[i, i] = (h[i] + h[i + 1]) / 3
        if i:
            spread[i, i - 1] = spread[i - 1, i] = h[i] / 6
    bend = np.linalg.solve(DRIFT * spread + NOISE**2 * second @ second.T, second @ np.array(seen))
    return np.array(seen) - NOISE**2 * second.T @ bend


@pytest.mark.parametrize("bucket_seconds", [86_400.0, 400.0, 35.0])
def test_smoothed_tracks_equal_the_dense_solution(spark, bucket_seconds):
    # Invented tracks: one across the 180th meridian with a gap, one with two readings, one with a single reading.
    rng = np.random.default_rng(7)
    seconds = np.cumsum(np.r_[0, rng.choice([1.0, 7.5, 60.0, 300.0], 150)])
    seconds[90:] += 4_000
    lat = 59 + 1e-5 * seconds + rng.normal(0, 1e-4, len(seconds))
    lon = 179.995 + 3e-5 * seconds + rng.normal(0, 1e-4, len(seconds))
    tracks = {"A": (seconds, lat, lon), "B": ([0, 30], [1.0, 1.5], [2.0, 2.5]), "C": ([0], [-5.0], [180.0])}
    rows = [(name, T0 + dt.timedelta(seconds=float(s)), float(a), float(o), 1) for name, t in tracks.items() for s, a, o in zip(*t)]
    rows += [("A", T0, None, 1.0, 1), ("A", T0, float("nan"), 1.0, 1)]
    wrapped = [(n, t, a, None if a is None else (o + 180) % 360 - 180 if n == "A" else o, x) for n, t, a, o, x in rows]
    table = spark.createDataFrame(wrapped, "ship_name string, time_ts timestamp_ntz, lat double, lon double, _bucket int").drop("_bucket")
    got = sorted(smooth_tracks(table, NOISE, DRIFT, bucket_seconds=bucket_seconds).collect(), key=lambda r: (r["ship_name"], r["time_ts"]))
    parts = [expected(seconds[i], np.column_stack((lat[i], lon[i]))) for i in (slice(0, 90), slice(90, None))]
    wanted = np.vstack([*parts, [[1.0, 2.0], [1.5, 2.5]], [[-5.0, 180.0]]])
    assert len(got) == len(wanted)
    found = np.array([(r["smooth_lat"], r["smooth_lon"]) for r in got])
    assert np.abs(found[:, 0] - wanted[:, 0]).max() < 1e-7
    assert np.abs((found[:, 1] - wanted[:, 1] + 180) % 360 - 180).max() < 1e-7
    assert (found[:, 1] >= -180).all() and (found[:, 1] < 180).all()


def test_smoothing_brings_readings_nearer_to_the_true_track(spark):
    rng = np.random.default_rng(1)
    true = 10 + 5e-5 * np.arange(0, 6_000, 10)
    seen = true + rng.normal(0, 1e-4, len(true))
    rows = [("A", T0 + dt.timedelta(seconds=10 * i), float(x), float(x)) for i, x in enumerate(seen)]
    table = spark.createDataFrame(rows, "ship_name string, time_ts timestamp_ntz, lat double, lon double")
    got = np.array([r["smooth_lat"] for r in smooth_tracks(table).orderBy("time_ts").collect()])
    assert np.abs(got - true).mean() < 0.7 * np.abs(seen - true).mean()
    assert smooth_tracks(table.limit(0)).count() == 0
