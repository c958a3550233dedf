"""Common routes, learned from whole passages rather than single readings."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import EARTH_RADIUS_NM, haversine_nm, turn_degrees
from wakeline.functions.quantiles import join_per_key
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds
from wakeline.operators.activity import with_run_start
from wakeline.session import discard, materialize

#: Points that stand for a passage, evenly spaced along its way.
POINTS = 16
PASSAGE = ["ship_name", "run_start"]
# K-means ends by its tolerance, not by a number of iterations.
UNTIL_CONVERGED = 2**31 - 1


def simplified_passages(under_way: DataFrame, min_nm: float) -> DataFrame:
    """Each passage as ``POINTS`` points evenly spaced along its way: ship_name, run_start, path.

    ``under_way`` has readings with run_start, _bucket and the position before (NULL on a passage's first). ``path`` holds x, y
    and z of every point in nautical miles from the centre of the Earth, so no meridian needs a rule.
    Passages shorter than ``min_nm`` are left out.
    """
    legs = under_way.withColumn("leg", F.coalesce(haversine_nm("prev_lat", "prev_lon", "lat", "lon"), F.lit(0.0)))
    # The way so far is summed up within a time bucket and carried over from earlier ones.
    run = Window.partitionBy(*PASSAGE)
    buckets = legs.groupBy(*PASSAGE, "_bucket").agg(F.sum("leg").alias("nm"))
    earlier = F.sum("nm").over(run.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(*PASSAGE, "_bucket", F.coalesce(earlier, F.lit(0.0)).alias("before"), F.sum("nm").over(run).alias("whole"))
    inside = Window.partitionBy(*PASSAGE, "_bucket").orderBy("time_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    legs = legs.withColumn("so_far", F.sum("leg").over(inside)).join(buckets.filter(F.col("whole") >= min_nm), [*PASSAGE, "_bucket"])

    # Positions of the reading and of the one before it, in steps of an even share of the way.
    at = (F.col("before") + F.col("so_far")) / F.col("whole") * (POINTS - 1)
    step = F.col("leg") / F.col("whole") * (POINTS - 1)
    legs = legs.withColumns({"at": at, "step": step})
    # A point right at a reading may be found from both sides; one of the two equal ones is kept below.
    first, last = F.ceil(F.col("at") - F.col("step") - 1e-6), F.floor(F.col("at") + 1e-6)
    legs = legs.filter(first <= last).withColumn("point", F.explode(F.sequence(first, last)))
    back = F.when(F.col("step") > 0, (F.col("at") - F.col("point")) / F.col("step")).otherwise(0.0)
    lat = F.radians(F.col("lat") - back * F.coalesce(F.col("lat") - F.col("prev_lat"), F.lit(0.0)))
    lon = F.radians(F.col("lon") - back * F.coalesce(turn_degrees("lon", "prev_lon"), F.lit(0.0)))
    place = F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    points = legs.groupBy(*PASSAGE, "point").agg(F.min(F.transform(place, lambda v: v * EARTH_RADIUS_NM)).alias("place"))
    path = F.sort_array(F.collect_list(F.struct("point", "place")))  # POINTS entries
    return points.groupBy(*PASSAGE).agg(F.flatten(F.transform(path, lambda p: p["place"])).alias("path"))


def merged_centres(centres: np.ndarray, same_route_nm: float) -> list[int]:
    """Route number of each centre: centres linked by distances up to ``same_route_nm`` are one route.

    The distance of two paths is the root mean square distance of their points, taken in order, so that
    a route and its way back are two.
    """
    paths = centres.reshape(len(centres), -1, 3)
    near = [np.sqrt(((paths - p) ** 2).sum(axis=2).mean(axis=1)) <= same_route_nm for p in paths]
    route = [-1] * len(paths)
    for start in range(len(paths)):
        waiting = [start] if route[start] < 0 else []
        number = max(route) + 1
        while waiting:
            one = waiting.pop()
            if route[one] < 0:
                route[one] = number
                waiting.extend(np.flatnonzero(near[one]).tolist())
    return route


def route_clusters(
    curated: DataFrame,
    centres: int = 64,
    same_route_nm: float = 15.0,
    min_nm: float = 5.0,
    max_stop_seconds: float = 1800.0,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
    seed: int = 42,
) -> DataFrame:
    """Curated readings with the common route (``route_cluster``) that their passage follows.

    A passage is a stretch of track under way, up to a stop or a gap of ``max_stop_seconds``. Passages are reduced to a few
    points and grouped by the distance between their paths: k-means finds up to ``centres`` typical paths, and those
    within ``same_route_nm`` of each other become one route. Readings without a speed count as under way. Readings at
    rest, or of passages shorter than ``min_nm``, have no route (NULL); readings without a position are left out.
    """
    width = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    placed = curated.filter(F.coalesce(F.abs("lat") <= 90, F.lit(False)) & F.coalesce(F.abs("lon") < float("inf"), F.lit(False)))
    placed = placed.select("ship_name", "time_ts", "lat", "lon", "cog", "sog")
    moving = F.coalesce(F.col("sog") >= 0.5, F.lit(True))
    under_way = materialize(with_run_start(placed.filter(moving), max_stop_seconds, width, ("lat", "lon")), "passages")
    paths = materialize(simplified_passages(under_way, min_nm).withColumn("path", array_to_vector("path")), "paths")
    columns = ["ship_name", "time_ts", "lat", "lon", "cog"]
    different = paths.select("path").distinct().count()
    if different < 2:
        routes = paths.select(*PASSAGE, F.lit(0).alias("route_cluster"))
    else:
        model = KMeans(featuresCol="path", predictionCol="centre", k=min(centres, different), seed=seed, maxIter=UNTIL_CONVERGED).fit(paths)
        numbers = F.array(*map(F.lit, merged_centres(np.array(model.clusterCenters()), same_route_nm)))
        routes = model.transform(paths).select(*PASSAGE, F.element_at(numbers, F.col("centre") + 1).alias("route_cluster"))
    known = join_per_key(under_way.select(*columns, "run_start"), routes, PASSAGE, "left").select(*columns, "route_cluster")
    result = materialize(known.unionByName(placed.filter(~moving).select(*columns), allowMissingColumns=True), "routes")
    discard(under_way, paths)
    return result
