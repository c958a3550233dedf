"""Where vessels sail and stop: density on cells that adapt to the traffic, and itineraries that vessels share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.activity import stop_episodes
from wakeline.session import discard, materialize


def _grid_line(value: str, low: float, span: float, divisions: int) -> Column:
    """Number of the cell that holds a value after all divisions. A line belongs to the cell above it, the last one to the cell below."""
    cells = 1 << divisions
    guess = F.floor((F.col(value) - low) / span * cells)
    # The quotient may be rounded across a line, while the lines themselves are exact.
    exact = guess - (F.col(value) < low + guess * (span / cells)).cast("long") + (F.col(value) >= low + (guess + 1) * (span / cells)).cast("long")
    return F.least(exact, F.lit(cells - 1))


def adaptive_density(curated: DataFrame, share: float = 1 / 1000, least: int = 10, divisions: int = 16) -> DataFrame:
    """Readings and vessels on cells that are small where traffic is dense.

    The first cell is the whole globe. A cell with more than ``share`` of all readings (and more than ``least``) is
    divided into four, and so on for up to ``divisions`` times. Returns every undivided cell with a reading: lat_min, lat_max,
    lon_min, lon_max, readings, vessels. Readings without a position on the globe are left out.
    """
    known = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    cell = [_grid_line("lat", -90.0, 180.0, divisions).alias("y"), _grid_line("lon", -180.0, 360.0, divisions).alias("x")]
    finest = materialize(curated.filter(known).groupBy(*cell, "ship_name").agg(F.count(F.lit(1)).alias("n")), "cells")
    limit = max((finest.agg(F.sum("n")).first()[0] or 0) * share, least)

    def within(level: str) -> list[Column]:
        return [F.expr(f"shiftright({c}, {divisions} - {level})").alias(c) for c in "yx"]

    cells = finest.groupBy("y", "x").agg(F.sum("n").alias("n"))
    above = cells.select("y", "x", "n", F.explode(F.sequence(F.lit(0), F.lit(divisions - 1))).alias("level"))
    # At most 1 / share cells of a level hold more than the limit, so this table is small whatever the traffic.
    divided = above.select("level", "n", *within("level")).groupBy("level", "y", "x").agg(F.sum("n").alias("n")).filter(F.col("n") > limit)
    divided = F.broadcast(divided.select("level", F.col("y").alias("at_y"), F.col("x").alias("at_x")))
    here = [F.expr(f"shiftright({c}, {divisions} - above.level) = at_{c}") for c in "yx"]
    levels = above.alias("above").join(divided.alias("divided"), [F.expr("above.level = divided.level"), *here]).groupBy("y", "x").agg((F.max("above.level") + 1).alias("level"))
    placed = finest.join(levels, ["y", "x"], "left").fillna(0, ["level"])
    per_vessel = placed.select("level", *within("level"), "ship_name", "n").groupBy("level", "y", "x", "ship_name").agg(F.sum("n").alias("n"))
    found = per_vessel.groupBy("level", "y", "x").agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("vessels"))
    side = lambda span: F.lit(span) / F.pow(F.lit(2.0), "level")
    result = materialize(
        found.select(
            (F.col("y") * side(180.0) - 90).alias("lat_min"),
            ((F.col("y") + 1) * side(180.0) - 90).alias("lat_max"),
            (F.col("x") * side(360.0) - 180).alias("lon_min"),
            ((F.col("x") + 1) * side(360.0) - 180).alias("lon_max"),
            "readings",
            "vessels",
        ),
        "density",
    )
    discard(finest)
    return result


def frequent_itineraries(curated: DataFrame, longest: int = 5, least_vessels: int = 2) -> DataFrame:
    """Sequences of up to ``longest`` stopping places that at least ``least_vessels`` vessels visit one right after the other.

    A place is a one-degree cell ('59,-5': its south-west corner); stops that follow each other in the same place count
    once. Returns places (joined by ' > '), vessels, and times (all occurrences, overlapping ones included).
    """
    track = Window.partitionBy("ship_name").orderBy("start_time")
    place = F.concat_ws(",", F.floor("mean_lat"), F.floor("mean_lon"))
    stops = stop_episodes(curated).select("ship_name", "start_time", place.alias("place"))
    moved = stops.withColumn("_before", F.lag("place").over(track)).filter(~F.col("place").eqNullSafe(F.col("_before")))
    ahead = F.collect_list("place").over(track.rowsBetween(Window.currentRow, longest - 1))
    sequences = moved.select("ship_name", ahead.alias("ahead")).select(
        "ship_name", F.explode(F.transform(F.sequence(F.lit(1), F.size("ahead")), lambda n: F.array_join(F.slice("ahead", 1, n), " > "))).alias("places")
    )
    per_vessel = sequences.groupBy("places", "ship_name").agg(F.count(F.lit(1)).alias("n"))
    found = per_vessel.groupBy("places").agg(F.count(F.lit(1)).alias("vessels"), F.sum("n").alias("times"))
    return found.filter(F.col("vessels") >= least_vessels)
