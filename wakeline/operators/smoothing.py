"""Smoothed tracks: the likeliest position at every reading, given the readings before and after it.

Each coordinate is taken as a noisy sighting of a position whose speed wanders at random (a Kalman filter with a
backward pass). A run of readings may be longer than a task should hold, so it is worked out in time buckets. A bucket
first tells what its readings say about its first and last state; these few numbers are passed along the run in both
directions, and then every bucket is smoothed as exactly as if the whole run had been there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds
from wakeline.operators.activity import with_run_start
from wakeline.session import discard, materialize

KEYS = ["ship_name", "run_start", "_bucket"]
EYE = np.eye(2)


def _step(seconds: float, drift: float) -> tuple[np.ndarray, np.ndarray]:
    """How position and speed go on over a time step, and the variance that the step adds."""
    t = seconds
    return np.array([[1.0, t], [0.0, 1.0]]), drift * np.array([[t**3 / 3, t**2 / 2], [t**2 / 2, t]])


class Stretch:
    """Consecutive readings, filtered with their first state left open.

    Every filtered state is ``mean + turn @ first`` with variance ``spread``, where ``first`` is the state at the first
    reading. ``known`` and ``pull`` hold what the readings tell about it (information matrix and vector). The
    columns of ``mean`` and ``pull`` are the coordinates.
    """

    def __init__(self, seconds: np.ndarray, seen: np.ndarray, noise: float, drift: float) -> None:
        self.seconds, self.drift = seconds, drift
        means, turns, spreads = [(0.0, 0.0, 0.0, 0.0)], [(1.0, 0.0, 0.0, 1.0)], [(0.0, 0.0, 0.0)]
        (p, v, q, w), (a, b, c, d), (s, u, r) = means[0], turns[0], spreads[0]
        k11, k12, k22 = 1 / noise, 0.0, 0.0
        y, z = (float(x) for x in seen[0])
        pulls = [y / noise, 0.0, z / noise, 0.0]
        for t, (y, z) in zip(np.diff(seconds).tolist(), seen[1:].tolist()):
            # Step forward: position and speed of both coordinates, their dependence on the first state, variance.
            p, q, a, b = p + t * v, q + t * w, a + t * c, b + t * d
            s, u, r = s + t * (2 * u + t * r) + drift * t**3 / 3, u + t * r + drift * t * t / 2, r + drift * t
            total = s + noise
            off_p, off_q, g, h = y - p, z - q, s / total, u / total
            k11, k12, k22 = k11 + a * a / total, k12 + a * b / total, k22 + b * b / total
            pulls = [pulls[0] + a * off_p / total, pulls[1] + b * off_p / total, pulls[2] + a * off_q / total, pulls[3] + b * off_q / total]
            p, v, q, w = p + g * off_p, v + h * off_p, q + g * off_q, w + h * off_q
            a, b, c, d = a - g * a, b - g * b, c - h * a, d - h * b
            s, u, r = s - g * s, u - g * u, r - h * u
            means.append((p, v, q, w))
            turns.append((a, b, c, d))
            spreads.append((s, u, r))
        self._means, self._turns, self._spreads = means, turns, spreads
        self.known = np.array([[k11, k12], [k12, k22]])
        self.pull = np.array([[pulls[0], pulls[2]], [pulls[1], pulls[3]]])
        self.mean = np.array([[p, q], [v, w]])
        self.turn = np.array([[a, b], [c, d]])
        self.spread = np.array([[s, u], [u, r]])

    def smoothed(self, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Expected coordinates at every reading, given what is known of the first state from before and of the last from after."""
        known, pull = first_information(self, after)
        # Nothing is known about the speed if there is a single reading; the least-squares answer keeps its position.
        first, *_ = np.linalg.lstsq(before[0] + known, before[1] + pull, rcond=1e-15)
        (f1, f2), (f3, f4) = first[:, 0].tolist(), first[:, 1].tolist()
        last = self.mean + self.turn @ first
        last = last + self.spread @ np.linalg.solve(EYE + after[0] @ self.spread, after[1] - after[0] @ last)
        (x, x_speed), (y, y_speed) = last[:, 0].tolist(), last[:, 1].tolist()
        out = [(x, y)]
        steps = np.diff(self.seconds).tolist()
        for i in range(len(steps) - 1, -1, -1):
            t, (p, v, q, w), (a, b, c, d), (s, u, r) = steps[i], self._means[i], self._turns[i], self._spreads[i]
            if t > 0:
                p, v, q, w = p + a * f1 + b * f2, v + c * f1 + d * f2, q + a * f3 + b * f4, w + c * f3 + d * f4
                e, g, h = s + t * (2 * u + t * r) + self.drift * t**3 / 3, u + t * r + self.drift * t * t / 2, r + self.drift * t
                size = e * h - g * g
                s1, s2, u1, u2 = s + t * u, u, u + t * r, r  # covariance of this state with the next one
                c11, c12, c21, c22 = (s1 * h - s2 * g) / size, (s2 * e - s1 * g) / size, (u1 * h - u2 * g) / size, (u2 * e - u1 * g) / size
                off, off_speed = x - p - t * v, x_speed - v
                x, x_speed = p + c11 * off + c12 * off_speed, v + c21 * off + c22 * off_speed
                off, off_speed = y - q - t * w, y_speed - w
                y, y_speed = q + c11 * off + c12 * off_speed, w + c21 * off + c22 * off_speed
            out.append((x, y))
        return np.array(out[::-1])


def first_information(s, after: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What a stretch and everything after it tell about its first state."""
    weighed = np.linalg.solve(EYE + after[0] @ s.spread, np.hstack((after[0], after[1] - after[0] @ s.mean)))
    return s.known + s.turn.T @ weighed[:, :2] @ s.turn, s.pull + s.turn.T @ weighed[:, 2:]


def pass_along(parts: list, drift: float) -> tuple[list, list]:
    """For every stretch of a run: what is known of its first state from before, and of its last state from after."""
    nothing = (np.zeros((2, 2)), np.zeros((2, 2)))
    before, after = [nothing], [nothing]
    for one, other in zip(parts, parts[1:]):
        known, pull = before[-1][0] + one.known, before[-1][1] + one.pull
        if one.seconds[-1] > one.seconds[0]:
            spread = np.linalg.inv(known)
            known = np.linalg.inv(one.turn @ spread @ one.turn.T + one.spread)
            pull = known @ (one.mean + one.turn @ (spread @ pull))
        move, noise = _step(other.seconds[0] - one.seconds[-1], drift)
        back = np.linalg.inv(move)
        known, pull = back.T @ known @ back, back.T @ pull
        lost = known @ np.linalg.inv(known + np.linalg.inv(noise))
        before.append((known - lost @ known, pull - lost @ pull))
    for one, other in zip(parts[-2::-1], parts[::-1]):
        known, pull = first_information(other, after[-1])
        move, noise = _step(other.seconds[0] - one.seconds[-1], drift)
        kept = np.linalg.inv(EYE + known @ noise)
        after.append((move.T @ kept @ known @ move, move.T @ kept @ pull))
    return before, after[::-1]


class _Told:
    """What a stretch tells others, as it comes back from a table."""

    def __init__(self, numbers: np.ndarray) -> None:
        self.seconds, rest = numbers[:2], numbers[2:].reshape(5, 2, 2)
        self.known, self.pull, self.mean, self.turn, self.spread = rest


def smooth_tracks(
    curated: DataFrame, noise: float = 1e-4, drift: float = 1e-12, max_gap_seconds: float = 3600.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Curated positions with ``smooth_lat`` and ``smooth_lon``, free of most of their noise.

    ``noise`` is the standard deviation of a reading in degrees, ``drift`` the variance that a second adds to the
    speed (in degrees per second, squared). Tracks are cut at gaps over ``max_gap_seconds`` and each run is smoothed alone; runs of one or
    two readings stay as they are. Longitudes go on across the 180th meridian. Rows without a finite position are left out.
    """
    width = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    finite = [F.coalesce(F.abs(c) < float("inf"), F.lit(False)) for c in ("lat", "lon")]
    rows = with_run_start(curated.filter(finite[0] & finite[1]).select("ship_name", "time_ts", "lat", "lon"), max_gap_seconds, width, ("lon",))
    # Whole turns between neighbouring longitudes, summed up along the run: within the bucket and over earlier ones.
    rows = rows.withColumn("_turns", F.coalesce(F.rint((F.col("prev_lon") - F.col("lon")) / 360), F.lit(0.0))).drop("prev_lon", "prev_time_ts")
    rows = materialize(rows, "runs")
    one_run = Window.partitionBy("ship_name", "run_start")
    chunks = rows.groupBy(*KEYS).agg(F.sum("_turns").alias("_sum"))
    chunks = chunks.select(
        *KEYS,
        F.coalesce(F.sum("_sum").over(one_run.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_earlier"),
        (F.count(F.lit(1)).over(one_run) > 1).alias("_shared"),
    )
    placed = rows.join(chunks, KEYS)

    def stretches(tracks: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, Stretch]]:
        """The runs of a vessel in one bucket, each with its filtered readings."""
        tracks = tracks.sort_values(["run_start", "time_ts", "lat", "lon"])
        starts = np.flatnonzero(tracks["run_start"] != tracks["run_start"].shift())
        seconds = (tracks["time_ts"] - tracks["run_start"]).dt.total_seconds().to_numpy()
        seen, turns = tracks[["lat", "lon"]].to_numpy(copy=True), tracks["_turns"].to_numpy()
        for first, last in zip(starts, np.append(starts[1:], len(tracks))):
            own = slice(first, last)
            seen[own, 1] += 360 * (tracks["_earlier"].iat[first] + turns[own].cumsum())
            yield tracks.iloc[own], Stretch(seconds[own], seen[own], noise**2, drift)

    def tell(tracks: pd.DataFrame) -> pd.DataFrame:
        told = [(*track[KEYS].iloc[0], [*s.seconds[[0, -1]], *np.ravel((s.known, s.pull, s.mean, s.turn, s.spread))]) for track, s in stretches(tracks)]
        return pd.DataFrame(told, columns=[*KEYS, "told"])

    def link(run: pd.DataFrame) -> pd.DataFrame:
        run = run.sort_values("_bucket")
        before, after = pass_along([_Told(np.array(t)) for t in run["told"]], drift)
        return run[KEYS].assign(heard=[np.concatenate([m.ravel() for m in (*b, *a)]).tolist() for b, a in zip(before, after)])

    def smooth(tracks: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
        known = {start: np.array(h).reshape(4, 2, 2) for start, h in zip(heard["run_start"], heard["heard"])}
        alone, parts, found = np.zeros((4, 2, 2)), [], []
        for track, s in stretches(tracks):
            around = known.get(track["run_start"].iat[0], alone)
            parts.append(track)
            found.append(s.smoothed((around[0], around[1]), (around[2], around[3])))
        found = np.vstack(found)
        rows = pd.concat(parts)[["ship_name", "time_ts", "lat", "lon"]]
        return rows.assign(smooth_lat=found[:, 0], smooth_lon=(found[:, 1] + 180) % 360 - 180)

    key_types = "ship_name string, run_start timestamp_ntz, _bucket long"
    bucket = ["ship_name", "_bucket"]
    told = placed.filter("_shared").groupBy(*bucket).applyInPandas(tell, f"{key_types}, told array<double>")
    heard = materialize(told.groupBy("ship_name", "run_start").applyInPandas(link, f"{key_types}, heard array<double>"), "runs")
    out = placed.groupBy(*bucket).cogroup(heard.groupBy(*bucket)).applyInPandas(
        smooth, "ship_name string, time_ts timestamp_ntz, lat double, lon double, smooth_lat double, smooth_lon double"
    )
    result = materialize(out, "smoothed")
    discard(rows, heard)
    return result
