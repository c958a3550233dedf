"""Load jobs over a data set folder: first, incremental, repeated and two-source loads.

Each job writes into a fresh store under the session's checkpoint folder and returns what it reads
back from the written tables, so the result is what a reader of the tables would see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.pipeline import RunSummary, run_load
from wakeline.plans.tables import Tables
from wakeline.session import new_work_dir
from wakeline.sources.store import TrackStore

FIRST_RUN = dt.datetime(2026, 4, 1, 0, 0, 0)
SECOND_RUN = dt.datetime(2026, 4, 2, 0, 0, 0)


def _empty_store(spark: SparkSession) -> TrackStore:
    return TrackStore(spark, new_work_dir(spark, "tracks"))


def _seeded_store(spark: SparkSession, tables: Tables) -> TrackStore:
    return TrackStore(
        spark,
        new_work_dir(spark, "tracks"),
        seed_curated=tables.path("curated_positions"),
        seed_rejects=tables.path("position_rejects"),
    )


def first_load(spark: SparkSession, folder: str) -> tuple[TrackStore, RunSummary]:
    """Loads the raw full feed into empty tables."""
    tables = Tables(spark, folder)
    store = _empty_store(spark)
    summary = run_load(store, tables.positions(), FIRST_RUN, batch_id="first", source="positions")
    return store, summary


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table after a first load of the raw full feed into empty tables."""
    store, _ = first_load(spark, folder)
    return store.curated()


def full_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The reject-log rows a first load of the raw full feed appends."""
    store, _ = first_load(spark, folder)
    return store.rejects()


def full_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run summary of a first load of the raw full feed."""
    _, summary = first_load(spark, folder)
    return summary.as_dataframe(spark)


def incremental(spark: SparkSession, folder: str) -> tuple[TrackStore, RunSummary]:
    """Loads the incremental feed into the existing curated table and reject log."""
    tables = Tables(spark, folder)
    store = _seeded_store(spark, tables)
    summary = run_load(store, tables.increments(), SECOND_RUN, batch_id="increment", source="position_increments")
    return store, summary


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows an incremental load of the increment feed inserts into the existing curated table."""
    store, summary = incremental(spark, folder)
    return store.curated(batch_id=summary.batch_id)


def incremental_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-log rows an incremental load of the increment feed appends."""
    store, summary = incremental(spark, folder)
    return store.rejects(batch_id=summary.batch_id)


def incremental_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run summary of an incremental load of the increment feed."""
    _, summary = incremental(spark, folder)
    return summary.as_dataframe(spark)


def _two_sources(spark: SparkSession, folder: str) -> TrackStore:
    tables = Tables(spark, folder)
    store = _empty_store(spark)
    run_load(store, tables.positions(), FIRST_RUN, batch_id="first", source="positions")
    run_load(store, tables.increments(), SECOND_RUN, batch_id="increment", source="position_increments")
    return store


def two_source_load(spark: SparkSession, folder: str) -> DataFrame:
    """The curated table after a first load of the full feed and an incremental load of the increments."""
    return _two_sources(spark, folder).curated()


def load_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every stage of both loads, to see where readings are lost."""
    return _two_sources(spark, folder).run_log()


def _rerun(spark: SparkSession, folder: str, skip_rejected: bool) -> tuple[TrackStore, RunSummary]:
    tables = Tables(spark, folder)
    store = _empty_store(spark)
    run_load(store, tables.positions(), FIRST_RUN, batch_id="first", source="positions")
    summary = run_load(store, tables.positions(), SECOND_RUN, batch_id="rerun", skip_rejected=skip_rejected, source="positions")
    return store, summary


def rerun_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of loading the full feed a second time: every count is 0 and no table changes."""
    _, summary = _rerun(spark, folder, skip_rejected=True)
    return summary.as_dataframe(spark)


def rerun_without_reject_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a second load of the full feed publishes when logged rejects are checked again."""
    store, summary = _rerun(spark, folder, skip_rejected=False)
    return store.curated(batch_id=summary.batch_id)


def init_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Makes the curated table and reject log exist on top of the existing ones; row counts after."""
    store = _seeded_store(spark, Tables(spark, folder))
    store.init_tables()
    return store.init_tables()
