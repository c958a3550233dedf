"""The load job: extract unseen readings, check them, enrich them and publish both outcomes.

One run stores its delta and its checked delta once each, counts the latter, and publishes both outcomes in one write job.
The same path serves a first load, an incremental load, a re-run and a streaming micro-batch.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import MAX_TS_MICROS, micros_to_timestamp, missing_as_null, to_timestamp_ntz
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, bucket_seconds_for
from wakeline.operators.incremental import (
    extract_delta,
    reduce_to_micro_keys,
    skip_logged_rejects,
    to_curated_rows,
)
from wakeline.operators.motion import enrich_tracks
from wakeline.operators.quality import apply_quality, stored_reject_form
from wakeline.policy import DEFAULT_POLICY, QualityPolicy
from wakeline.schemas import SUMMARY_SCHEMA
from wakeline.session import checkpoint_root, discard, materialize
from wakeline.sources.store import TrackStore, batch_id_for

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Counts of one run. ``published_rows`` counts rows actually written to the curated table."""

    delta_rows: int
    clean_rows: int
    rejected_rows: int
    published_rows: int
    batch_id: str = ""
    skipped: bool = False
    source: str = ""
    target: str = ""

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.delta_rows, self.clean_rows, self.rejected_rows, self.published_rows)], SUMMARY_SCHEMA
        )

    def as_dict(self) -> dict:
        return asdict(self)


def run_summary(checked: DataFrame, written: dict[str, int], batch_id: str = "") -> RunSummary:
    """Summary of a run from its checked delta and the rows the publish wrote (one aggregate pass)."""
    counts = checked.agg(
        F.count_if(~F.col("rejected")).alias("clean"), F.count_if(F.col("rejected")).alias("rejected")
    ).first()
    clean_rows, rejected_rows = int(counts["clean"] or 0), int(counts["rejected"] or 0)
    return RunSummary(
        delta_rows=clean_rows + rejected_rows,
        clean_rows=clean_rows,
        rejected_rows=rejected_rows,
        published_rows=written.get("inserted_rows", 0),
        batch_id=batch_id,
    )


@dataclass(frozen=True)
class FeedFacts:
    """What a load must know of its feed beforehand."""

    bucket_seconds: float
    #: (min, max) microseconds of publishable times, the number of non-positive times, and the smallest
    #: and largest present time.
    time_range: tuple
    #: Those of the stored days on which the feed has readings, however late or often resent.
    days: list[dt.date]


def feed_facts(feed: DataFrame, stored_days: Sequence[dt.date] = ()) -> FeedFacts:
    """Measures a feed in one small job: one row per vessel and day is combined map-side and summed up."""
    t = missing_as_null(F.col("time").cast("double"))
    us = F.rint(t * F.lit(1_000_000.0))
    usable = F.when((t > 0) & (us <= F.lit(float(MAX_TS_MICROS))), us)
    daily = feed.groupBy("ship_name", F.to_date(to_timestamp_ntz(t)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min(usable).alias("lo"), F.max(usable).alias("hi"), F.count_if(t <= 0).alias("early"), F.min(t).alias("t0"), F.max(t).alias("t1")
    )
    stored = F.when(F.col("day").isin(list(stored_days)), F.col("day")) if stored_days else F.lit(None).cast("date")
    busiest, days, *time_range = daily.agg(
        F.max(F.when(F.col("day").isNotNull(), F.col("n"))), F.collect_set(stored), F.min("lo"), F.max("hi"), F.sum("early"), F.min("t0"), F.max("t1")
    ).first()
    return FeedFacts(bucket_seconds_for(busiest), tuple(time_range), sorted(days))


def time_bounded_log(log: DataFrame, time_range: tuple) -> DataFrame:
    """Reject-log rows that can equal a feed row: NULL times, or times within the feed's range
    (``time_range`` from ``feed_facts``)."""
    *_, tmin, tmax = time_range
    raw = F.col("raw_time")
    if tmin is None:
        return log.filter(raw.isNull())
    return log.filter(raw.isNull() | raw.between(F.lit(tmin), F.lit(tmax)))


def time_bounded(target: DataFrame, time_range: tuple) -> DataFrame:
    """The curated rows that can share a key with the feed: those inside the feed's time range.

    ``time_range`` comes from ``feed_facts``. Junk times do not widen it: the range covers positive, representable times, and keys of non-positive times
    (all at or before 1970-01-01) get their own branch only when the feed has such times.
    """
    lo, hi, early = time_range[:3]
    ts = F.col("time_ts")
    keep = F.lit(False)
    if lo is not None:
        keep = keep | ts.between(micros_to_timestamp(F.lit(int(lo))), micros_to_timestamp(F.lit(int(hi))))
    if early:
        keep = keep | (ts <= micros_to_timestamp(F.lit(0)))
    return target.filter(keep)


def unseen_delta(
    feed: DataFrame,
    target: DataFrame | None,
    reject_log: DataFrame | None,
    policy: QualityPolicy = DEFAULT_POLICY,
    skip_rejected: bool = True,
) -> DataFrame:
    """The readings one run has to check, not yet executed.

    ``target`` is the curated table before the run (None for a first load into an empty table),
    ``reject_log`` the reject log before the run. With ``skip_rejected`` readings already in the
    reject log in the same stored form are not checked again, which makes a re-run change nothing.
    """
    delta = extract_delta(feed, target)
    if skip_rejected and reject_log is not None:
        delta = skip_logged_rejects(delta, reject_log, policy)
    return delta


def check_delta(
    feed: DataFrame,
    target: DataFrame | None,
    reject_log: DataFrame | None,
    policy: QualityPolicy = DEFAULT_POLICY,
    skip_rejected: bool = True,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The checked delta of one run (``apply_quality`` output of ``unseen_delta``).

    The quality rules read the delta twice, for the readings and for the last one of each stretch of a track. So the delta is
    stored first, or each reading would be looked up in both tables twice.
    """
    delta = materialize(unseen_delta(feed, target, reject_log, policy, skip_rejected), "delta")
    try:
        return materialize(apply_quality(delta, policy, bucket_seconds), "checked")
    finally:
        discard(delta)


def publishable_rows(
    checked: DataFrame,
    lookback: DataFrame | None,
    run_ts: dt.datetime,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Curated rows and reject-log rows of a run from its checked delta.

    Clean rows are reduced to one per (vessel, microsecond) key and enriched with ``lookback`` (the
    latest published reading per vessel) as context; rejected rows take the reject-log layout.
    """
    run_lit = F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    clean = checked.filter(~F.col("rejected")).select("ship_name", "time", "lat", "lon", "sog", "cog")
    # The delta already excludes every published key, so no clean row has its lookback's key.
    enriched = enrich_tracks(reduce_to_micro_keys(clean), lookback, drop_lookback_keys=False, bucket_seconds=bucket_seconds)
    return to_curated_rows(enriched, run_lit), stored_reject_form(checked.filter(F.col("rejected")), run_lit)


def run_load(
    store: TrackStore,
    feed: DataFrame,
    run_ts: dt.datetime,
    policy: QualityPolicy = DEFAULT_POLICY,
    skip_rejected: bool = True,
    batch_id: str | None = None,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
    source: str = "feed",
) -> RunSummary:
    """Runs one load of ``feed`` into ``store`` and returns its summary.

    The row count of every stage is logged and kept in the store's run log under the name ``source``.
    Published keys are looked for only in the days on which the feed has readings.

    Both tables are created if absent; accepted and rejected rows are written together or not at
    all; a batch id that is already published is skipped (so a replay is a no-op).

    The checked delta is written once (to the session's shared checkpoint folder): the counts,
    the clean branch and the reject branch all read that one copy, the lineage back to the feed is
    cut, and the publishing write cannot see its own output through a lazily re-read target.
    """
    batch_id = batch_id or batch_id_for(run_ts)
    checkpoint_root(store.spark)
    store.init_tables()
    if store.has_batch(batch_id):
        return RunSummary(0, 0, 0, 0, batch_id=batch_id, skipped=True)
    # A first load into empty tables needs no anti-join, reject skip or lookback.
    first = store.is_empty()
    facts = feed_facts(feed, store.days())
    bucket_seconds = bucket_seconds or facts.bucket_seconds
    target = None if first else time_bounded(store.curated(days=facts.days), facts.time_range)
    reject_log = None if first else time_bounded_log(store.rejects(), facts.time_range)
    checked = check_delta(feed, target, reject_log, policy, skip_rejected, bucket_seconds)
    try:
        lookback = None if first else store.lookback()
        vessels = 0 if first else lookback.count()
        curated_rows, reject_rows = publishable_rows(checked, lookback, run_ts, bucket_seconds)
        written = store.publish(curated_rows, reject_rows, batch_id)
        if written.get("skipped"):
            return RunSummary(0, 0, 0, 0, batch_id=batch_id, skipped=True)
        summary = replace(run_summary(checked, written, batch_id), source=source, target=store.root)
    finally:
        discard(checked)
    stages = {
        "delta": summary.delta_rows,
        "clean": summary.clean_rows,
        "rejected": summary.rejected_rows,
        "lookback": vessels,
        "enriched": summary.published_rows,  # every enriched row is written
        "published": summary.published_rows,
    }
    log.info("load of %s into %s: %s", source, store.root, ", ".join(f"{k} {n}" for k, n in stages.items()))
    store.log_run(source, stages)
    return summary
