"""Upkeep of the curated table: layout by day, latest readings, withdrawal, recomputation and comparison.

Existing tables are never changed in place. A job builds the new tables in a folder of their own, where they
appear as a whole or not at all, so a failure leaves the old ones as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.activity import recompute_motion
from wakeline.operators.audits import compare_by_day
from wakeline.plans import loads
from wakeline.plans.pipeline import run_load
from wakeline.plans.tables import Tables
from wakeline.schemas import CURATED_COLUMNS, REJECTS_SCHEMA
from wakeline.session import new_work_dir
from wakeline.sources.store import TrackStore

REDO_RUN = dt.datetime(2026, 4, 3)


def new_store(curated: DataFrame, rejects: DataFrame | None = None) -> TrackStore:
    """Tables of their own, laid out by day, that begin with the given rows."""
    spark = curated.sparkSession
    store = TrackStore(spark, new_work_dir(spark, "tracks"))
    store.publish(curated, spark.createDataFrame([], REJECTS_SCHEMA) if rejects is None else rejects, "earlier")
    return store


def curated_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table stored by day, after an incremental load that reads only the days of its feed."""
    tables = Tables(spark, folder)
    store = new_store(tables.curated(), tables.rejects())
    run_load(store, tables.increments(), loads.SECOND_RUN, batch_id="increment", source="position_increments")
    return store.curated(with_day=True)


def lookback_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's latest published reading, as kept up to date by an incremental load."""
    store, _ = loads.incremental(spark, folder)
    return store.latest_positions()


def without_last_load(curated: DataFrame, rejects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without the rows of the load that published last."""
    # As text, because a Python datetime would be shifted if Python's time zone is not the session's.
    last = curated.agg(F.max("elt_published_at").cast("string")).first()[0]
    stamp = F.lit(last).cast("timestamp_ntz")
    return curated.filter(~F.col("elt_published_at").eqNullSafe(stamp)), rejects.filter(~F.col("elt_rejected_at").eqNullSafe(stamp))


def redo_last_load(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table after its last load is withdrawn and the raw feed is loaded again."""
    tables = Tables(spark, folder)
    store = new_store(*without_last_load(tables.curated(), tables.rejects()))
    run_load(store, tables.positions(), REDO_RUN, batch_id="redo", source="positions")
    return store.curated()


def with_fresh_motion(curated: DataFrame) -> DataFrame:
    """Curated rows whose turn, speed change and distance are measured anew from the row before."""
    fresh = {"rot": "rot_re", "acceleration": "acceleration_re", "distance_traveled": "distance_re"}
    return recompute_motion(curated).select(*[F.col(fresh.get(c, c)).alias(c) for c in CURATED_COLUMNS])


def recompute_curated(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table with turn, speed change and distance measured from each reading's true predecessor."""
    return new_store(with_fresh_motion(Tables(spark, folder).curated())).curated()


def rebuild_check(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement, day by day, of the stored curated table with one rebuilt from the raw feed."""
    return compare_by_day(Tables(spark, folder).curated(), loads.full_load(spark, folder))
