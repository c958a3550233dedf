"""Corrections of the curated table after a load: late readings, false rejects and incomplete rows.

No table is changed in place. The corrected table is written beside the old one and appears as a whole or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import missing_as_null, to_timestamp_ntz
from wakeline.functions.tracks import auto_bucket_seconds, running_max, timestamp_bucket
from wakeline.operators.incremental import reduce_to_micro_keys, to_curated_rows
from wakeline.plans import loads
from wakeline.plans.tables import Tables
from wakeline.plans.upkeep import new_store, with_fresh_motion
from wakeline.policy import DEFAULT_POLICY, MEASURE_CODES
from wakeline.schemas import CURATED_COLUMNS
from wakeline.session import discard, materialize

KEY = ["ship_name", "time_ts"]
RECOVERY_RUN = dt.datetime(2026, 4, 2)


def near_late_readings(curated: DataFrame, late: DataFrame) -> DataFrame:
    """The curated rows among which late readings and their neighbours are.

    Readings from a vessel's hours with a late one are kept as they are. Of those between two such hours, or in the
    rest of a day, only the first and the last can be neighbours.
    """
    day = F.to_date("time_ts").alias("_day")
    late_hours = late.groupBy("ship_name", day).agg(F.expr("bit_or(shiftleft(1, hour(time_ts)))").alias("_hours"))
    tracks = curated.join(late.select("ship_name").distinct(), "ship_name", "left_semi").select("*", day)
    tracks = tracks.join(late_hours, ["ship_name", "_day"], "left").withColumn("_hours", F.coalesce("_hours", F.lit(0)))
    is_late_hour = F.expr("_hours & shiftleft(1, hour(time_ts)) != 0")
    late_hours_before = F.expr("bit_count(_hours & (shiftleft(1, hour(time_ts)) - 1))").alias("_gap")
    # Column by column, because Spark aggregates whole rows only after sorting them.
    measured = [c for c in CURATED_COLUMNS if c != "ship_name"]
    ends = tracks.filter(~is_late_hour).groupBy("ship_name", "_day", late_hours_before).agg(
        *[pick(c, "time_ts").alias(f"{end}_{c}") for end, pick in (("first", F.min_by), ("last", F.max_by)) for c in measured]
    )
    first, last = (F.struct("ship_name", *[F.col(f"{end}_{c}").alias(c) for c in measured]) for end in ("first", "last"))
    ends = ends.select(F.explode(F.array_distinct(F.array(first, last))).alias("row")).select("row.*")
    return tracks.filter(is_late_hour).select(*CURATED_COLUMNS).unionByName(ends)


def late_neighbourhood(curated: DataFrame, late: DataFrame) -> DataFrame:
    """Late readings and the readings right after them, with turn, speed change and distance measured anew.

    ``late`` holds the keys of late readings, which are in ``curated``. Stored as a table of its own it is known to be
    small, so that the curated table is not shuffled to be joined with it.
    """
    near = materialize(near_late_readings(curated, late), "near-late")
    fresh = with_fresh_motion(near).join(late.select(*KEY, F.lit(True).alias("_late")), KEY, "left")
    before = F.lag("_late").over(Window.partitionBy("ship_name").orderBy("time_ts"))
    repaired = materialize(fresh.withColumn("_after_late", before).filter("_late OR _after_late").select(*CURATED_COLUMNS), "repaired")
    discard(near)
    return repaired


def repair_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that an incremental load published late, and those right after them, measured from their true predecessors."""
    store, summary = loads.incremental(spark, folder)
    newest = materialize(Tables(spark, folder).curated().groupBy("ship_name").agg(F.max("time_ts").alias("_newest")), "newest")
    late = store.curated(summary.batch_id).join(newest, "ship_name").filter(F.col("time_ts") < F.col("_newest"))
    late = materialize(late.select(*KEY), "late")
    table = store.curated()
    repaired = late_neighbourhood(table, late)
    new_store(table.join(repaired.select(*KEY), KEY, "left_anti").unionByName(repaired), store.rejects())
    discard(newest, late)
    return repaired


def complete_published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table with missing speeds and courses filled from copies in the raw feed that have them."""
    measures = ["sog", "cog"]
    copies = loads.full_load(spark, folder).select(*KEY, *[F.col(c).alias(f"_{c}") for c in measures])
    stored = Tables(spark, folder).curated().join(copies, KEY, "left")
    filled = {c: F.coalesce(missing_as_null(F.col(c)), missing_as_null(F.col(f"_{c}")), F.col(c)) for c in measures}
    return new_store(with_fresh_motion(stored.withColumns(filled).select(*CURATED_COLUMNS))).curated()


def false_rejects(rejects: DataFrame, published: DataFrame, max_jump: float = DEFAULT_POLICY.max_sog_diff) -> DataFrame:
    """Reject-log rows whose only fault is a jump from a faulty speed: ship_name, time, lat, lon, sog, cog.

    They count if their speed is missing or fits the latest earlier published one of their vessel, or if there
    is none. Rows whose key is published stay out.
    """
    faults = F.array_except(F.split("dq_reason", ";"), F.array(*map(F.lit, MEASURE_CODES)))
    jumped = rejects.filter(faults == F.array(F.lit("sog_extreme_diff"))).withColumn("time_ts", to_timestamp_ntz("raw_time"))
    jumped = jumped.join(published.select(*KEY), KEY, "left_anti")
    steady = published.filter(F.col("sog").isNotNull()).select(*KEY, F.col("sog").alias("_steady"))
    rows = jumped.select(*KEY, F.struct("raw_time", "lat", "lon", "sog", "cog").alias("_row")).unionByName(steady, allowMissingColumns=True)
    rows = rows.withColumn("_bucket", timestamp_bucket("time_ts", auto_bucket_seconds(published, *KEY)))
    latest = F.when(F.col("_steady").isNotNull(), F.struct("time_ts", F.col("_steady").alias("sog")))
    rows = running_max(rows, "ship_name", "time_ts", "_bucket", latest, "_latest").filter(F.col("_row").isNotNull())
    fits = F.abs(F.col("_row.sog") - F.col("_latest.sog")) <= max_jump
    return rows.filter(F.coalesce(fits, F.lit(True))).select("ship_name", F.col("_row.raw_time").alias("time"), "_row.lat", "_row.lon", "_row.sog", "_row.cog")


def recover_false_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table of a first load with the readings that it rejected for the fault of another one."""
    store, _ = loads.first_load(spark, folder)
    published = store.curated()
    recovered = reduce_to_micro_keys(false_rejects(store.rejects(), published))
    stamp = F.lit(RECOVERY_RUN.isoformat(" ")).cast("timestamp_ntz")
    unmeasured = recovered.withColumns({c: F.lit(None).cast("double") for c in ("rot", "acceleration", "distance_traveled")})
    return new_store(with_fresh_motion(published.unionByName(to_curated_rows(unmeasured, stamp))), store.rejects()).curated()
