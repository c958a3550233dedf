"""Continuously enriched tracks that give late readings their true place.

A reading that arrives late can replace a less complete copy, change whether the next reading is accepted, and change that
one's turn, speed change and distance. So every micro-batch works out again the stretches of track that it touches.

What is known is kept in blocks of one vessel and hour: the readings as received, one per raw name and time, and the
enriched rows made of them. A micro-batch writes the blocks that it changes as a new version under its own number, in
one step, and a replayed micro-batch finds its number and does nothing. An hour depends on the ones around it only up to the
nearest one with two accepted readings, because a changed reading can decide over no more than the one after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros_of_timestamp, missing_as_null, strip_name
from wakeline.functions.tracks import auto_bucket_seconds
from wakeline.operators.incremental import dedup_most_complete, reduce_to_micro_keys, to_curated_rows
from wakeline.operators.motion import enrich_tracks
from wakeline.operators.quality import apply_quality
from wakeline.policy import DEFAULT_POLICY, QualityPolicy
from wakeline.schemas import CURATED_COLUMNS, FEED_COLUMNS
from wakeline.session import discard, materialize
from wakeline.sources.store import _fs

BLOCK_MICROS = 3_600_000_000
TRACK_COLUMNS = [c for c in CURATED_COLUMNS if c != "elt_published_at"]
BLOCK = ["ship_name", "block"]

_RECEIVED = "vessel string, block long, ship_name string, time double, lat double, lon double, sog double, cog double"
_TRACKS = "ship_name string, time_ts timestamp_ntz, lat double, lon double, sog double, cog double, rot double, acceleration double, distance_traveled double, block long"
_INDEX = "ship_name string, block long, accepted long"


def _block(micros) -> F.Column:
    """Hour of a time in microseconds; times that no timestamp can hold go to the first or last block."""
    return F.floor(F.least(F.greatest(micros, F.lit(-1e17)), F.lit(1e18)) / BLOCK_MICROS)


class EnrichedTracks:
    """Tables of one enriched stream under ``root``: received readings, enriched rows, and an index of blocks."""

    def __init__(self, spark: SparkSession, root: str, policy: QualityPolicy = DEFAULT_POLICY) -> None:
        self.spark, self.root, self.policy = spark, root.rstrip("/"), policy

    def _table(self, kind: str, schema: str) -> DataFrame:
        fs, pattern, _ = _fs(self.spark, f"{self.root}/version=*/kind={kind}")
        paths = [str(s.getPath()) for s in fs.globStatus(pattern) or []]
        full = f"{schema}, version long, kind string" + ("" if kind == "index" else ", part long")
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)

    def _index(self) -> DataFrame:
        """The newest version of every block: ship_name, block, version, accepted."""
        newest = F.max(F.struct("version", "accepted")).alias("newest")
        return self._table("index", _INDEX).groupBy(*BLOCK).agg(newest).select(*BLOCK, "newest.*")

    def tracks(self) -> DataFrame:
        """The enriched tracks of all readings received so far, one row per vessel and time."""
        return self._table("tracks", _TRACKS).join(self._index().select(*BLOCK, "version"), [*BLOCK, "version"], "left_semi").select(*TRACK_COLUMNS)

    def _plan(self, touched: DataFrame) -> DataFrame:
        """Blocks that a micro-batch needs: ship_name, block, version (NULL if new), ``redo`` (else only read as context)."""
        known = self._index().join(touched.select("ship_name").distinct(), "ship_name", "left_semi")
        blocks = known.join(touched.withColumn("touched", F.lit(True)), BLOCK, "full").fillna(False, ["touched"])
        firm = ~F.col("touched") & (F.col("accepted") >= 2)
        track = Window.partitionBy("ship_name").orderBy("block")
        before, after = track.rowsBetween(Window.unboundedPreceding, -1), track.rowsBetween(1, Window.unboundedFollowing)
        last = lambda what: F.max(F.when(what, F.col("block"))).over(before)
        following = lambda what: F.min(F.when(what, F.col("block"))).over(after)
        blocks = blocks.withColumn("redo", F.col("touched") | F.coalesce(last(F.col("touched")) > F.coalesce(last(firm), F.lit(-(2**62))), F.lit(False)))
        still = firm & ~F.col("redo")
        context = following(F.col("redo")) < F.coalesce(following(still), F.lit(2**62))
        return blocks.withColumn("context", F.coalesce(context, F.lit(False))).filter("redo OR context").select(*BLOCK, "version", "redo")

    def add(self, readings: DataFrame, version: int) -> None:
        """Takes in the readings of micro-batch ``version``; does nothing if that has been done."""
        fs, final, jvm = _fs(self.spark, f"{self.root}/version={version}")
        if fs.exists(final):
            return
        # Readings without a name or time are rejected and nobody's predecessor.
        time = missing_as_null(F.col("time").cast("double"))
        name = strip_name("ship_name")
        usable = dedup_most_complete(readings).filter((name != "") & time.isNotNull())
        fresh = materialize(usable.select(name.alias("vessel"), _block(F.rint(time * 1e6)).alias("block"), *FEED_COLUMNS), "received")
        plan = materialize(self._plan(fresh.select(F.col("vessel").alias("ship_name"), "block").distinct()), "blocks")
        parts = [r[0] for r in plan.select(_part("block")).distinct().collect()]
        stored = self._table("received", _RECEIVED).filter(F.col("part").isin(parts))
        wanted = plan.select(F.col("ship_name").alias("vessel"), "block", "version")
        stored = stored.join(wanted, ["vessel", "block", "version"], "left_semi")
        together = dedup_most_complete(stored.select(*FEED_COLUMNS).unionByName(fresh.select(*FEED_COLUMNS)))
        together = materialize(together, "received")
        redo = plan.filter("redo").select(*BLOCK)

        width = auto_bucket_seconds(together, "ship_name", "time")
        clean = apply_quality(together, self.policy, width).filter("NOT rejected").select(*FEED_COLUMNS)
        rows = to_curated_rows(enrich_tracks(reduce_to_micro_keys(clean), bucket_seconds=width), F.lit(None).cast("timestamp_ntz"))
        rows = rows.select(*TRACK_COLUMNS, _block(epoch_micros_of_timestamp("time_ts")).alias("block")).join(redo, BLOCK, "left_semi")
        received = together.select(name.alias("vessel"), _block(F.rint(F.col("time") * 1e6)).alias("block"), *FEED_COLUMNS)
        received = received.join(redo.withColumnRenamed("ship_name", "vessel"), ["vessel", "block"], "left_semi")

        staging = f"{self.root}/_staging/{version}-{uuid.uuid4().hex[:8]}"
        for kind, table in (("received", received), ("tracks", rows)):
            table.withColumn("part", _part("block")).hint("rebalance", "part").write.partitionBy("part").parquet(f"{staging}/kind={kind}")
        done = self.spark.read.schema(_TRACKS).parquet(f"{staging}/kind=tracks")
        accepted = done.groupBy(*BLOCK).agg(F.count(F.lit(1)).alias("accepted"))
        redo.join(accepted, BLOCK, "left").fillna(0, ["accepted"]).write.parquet(f"{staging}/kind=index")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), final):
            raise RuntimeError(f"could not publish version {version} of {self.root}")
        discard(fresh, plan, together)


def _part(block: str) -> F.Column:
    """Folder of a block: thirty days share one, and a micro-batch reads only the folders of its blocks."""
    return F.floor(F.col(block) / 720).alias("part")


def enrich_stream(feed: DataFrame, tracks: EnrichedTracks, checkpoint: str) -> DataFrame:
    """Takes in all readings that have arrived, one micro-batch at a time, and returns the tracks as they are then.

    The result is that of one load of all readings, whatever their order, the size of the micro-batches and the number of
    restarts. Starting again with the same ``checkpoint`` and tables goes on where the last run stopped.
    """
    query = feed.writeStream.foreachBatch(tracks.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return tracks.tracks()
