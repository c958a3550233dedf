"""Vessel names that are probably misspellings of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import haversine_nm
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds, timestamp_bucket, with_previous
from wakeline.operators.activity import _seconds_between
from wakeline.session import discard, materialize


def similar_names(names: DataFrame, most: int = 2) -> DataFrame:
    """Pairs (name_a < name_b, edits) of distinct names at most ``most`` edits apart in lower case.

    Names are not compared all with all. If one is cut into ``most`` + 1 parts, an edit can touch only one, so a similar name
    holds at least one part unchanged, moved by ``most`` places at the most. Names meet on such parts.
    """
    parts = most + 1
    low = names.select(F.col("name"), F.lower("name").alias("low")).withColumn("size", F.length("low"))
    numbers = lambda first, last: F.explode(F.sequence(first, last))
    cut = lambda i: F.floor(i * F.col("whole") / parts).cast("int")
    begin, size = cut(F.col("part")), cut(F.col("part") + 1) - cut(F.col("part"))
    each = low.withColumn("part", numbers(F.lit(0), F.lit(most)))
    own = each.withColumn("whole", F.col("size")).select(F.col("name").alias("name_a"), F.col("low").alias("low_a"), "whole", "part", F.substring("low", begin + 1, size).alias("text"))
    other = each.withColumn("whole", numbers(F.greatest(F.lit(0), F.col("size") - most), F.col("size") + most))
    other = other.withColumn("shift", numbers(F.lit(-most), F.lit(most))).withColumn("at", begin + F.col("shift"))
    other = other.filter((F.col("at") >= 0) & (F.col("at") + size <= F.col("size")))
    other = other.select(F.col("name").alias("name_b"), F.col("low").alias("low_b"), "whole", "part", F.substring("low", F.col("at") + 1, size).alias("text"))
    met = own.join(other.distinct(), ["whole", "part", "text"]).filter("name_a <> name_b")
    pairs = met.select(
        F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), F.levenshtein("low_a", "low_b", most).alias("edits")
    )
    return pairs.filter(F.col("edits") >= 0).distinct()


def misspelt_names(
    curated: DataFrame, most_edits: int = 2, max_speed: float = 100.0, min_nm: float = 1.0, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Pairs of names that differ little and whose readings one ship could have sent.

    With the readings of both names in order of time, no two neighbours of different names may lie over ``min_nm`` miles
    apart at a speed above ``max_speed`` knots. Returns misspelt_name (the one with fewer rows; if equal, the greater one),
    likely_name, edits (0: only letter case differs), misspelt_rows and likely_rows.
    """
    sizes = materialize(curated.groupBy(F.col("ship_name").alias("name")).agg(F.count(F.lit(1)).alias("n")), "names")
    pairs = materialize(similar_names(sizes, most_edits), "similar-names")
    pair = F.struct("name_a", "name_b")
    members = pairs.select(F.to_json(pair).alias("pair"), F.explode(F.array("name_a", "name_b")).alias("ship_name"))
    rows = curated.select("ship_name", "time_ts", "lat", "lon").join(members, "ship_name")
    width = resolve_bucket_seconds(curated, "ship_name", "time_ts", bucket_seconds)
    rows = with_previous(rows, "pair", ["time_ts", "ship_name"], ["time_ts", "ship_name", "lat", "lon"], timestamp_bucket("time_ts", width))
    nm, seconds = haversine_nm("prev_lat", "prev_lon", "lat", "lon"), _seconds_between(F.col("prev_time_ts"), F.col("time_ts"))
    impossible = rows.filter((F.col("ship_name") != F.col("prev_ship_name")) & (nm > min_nm) & (nm * 3600 > max_speed * seconds))
    linked = pairs.withColumn("pair", F.to_json(pair)).join(impossible.select("pair").distinct(), "pair", "left_anti")
    n = lambda side: sizes.select(F.col("name").alias(f"name_{side}"), F.col("n").alias(f"n_{side}"))
    linked = linked.join(n("a"), "name_a").join(n("b"), "name_b")
    # name_b is the greater one.
    wrong = F.when(F.col("n_a") < F.col("n_b"), F.struct(F.col("name_a").alias("x"), F.col("n_a").alias("n"), F.col("name_b").alias("y"), F.col("n_b").alias("m")))
    wrong = wrong.otherwise(F.struct(F.col("name_b").alias("x"), F.col("n_b").alias("n"), F.col("name_a").alias("y"), F.col("n_a").alias("m")))
    result = materialize(
        linked.select(wrong.alias("w"), "edits").select(
            F.col("w.x").alias("misspelt_name"), F.col("w.y").alias("likely_name"), "edits", F.col("w.n").alias("misspelt_rows"), F.col("w.m").alias("likely_rows")
        ),
        "misspelt-names",
    )
    discard(sizes, pairs)
    return result
