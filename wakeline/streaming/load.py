"""The load job run on every micro-batch of a streaming feed.

Each micro-batch goes through the same path as a batch load (``run_load``) into the store, under
the batch id ``<stream>-<epoch>``. A micro-batch that is replayed after a failure finds its batch
already published and is skipped, so the tables are exactly-once. No watermark is used: late
readings are not dropped, they are checked and enriched like any other reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.pipeline import run_load
from wakeline.policy import DEFAULT_POLICY, QualityPolicy
from wakeline.sources.store import TrackStore
from wakeline.streaming.feed import read_feed_stream


def stream_load(
    spark: SparkSession,
    landing: str,
    store: TrackStore,
    checkpoint: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int | None = 1,
    stream_name: str = "stream",
    policy: QualityPolicy = DEFAULT_POLICY,
) -> list[dict]:
    """Loads every file now in ``landing`` into ``store``, one micro-batch at a time, and stops.

    Restarting with the same ``checkpoint`` continues with files not yet loaded. Returns the
    summaries of the micro-batches run by this call.
    """
    summaries: list[dict] = []

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        summary = run_load(store, batch, run_ts, policy=policy, batch_id=f"{stream_name}-{epoch_id:09d}")
        summaries.append(summary.as_dict())

    query = (
        read_feed_stream(spark, landing, file_pattern, max_files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return summaries


# The streaming form of the load job.
stream_pipeline = stream_load
