"""Properties of the checks and the load: partition of the delta, order independence, turn range,
split loads, failed publishes, and plan shapes."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wakeline.operators.incremental import dedup_most_complete, reduce_to_micro_keys
from wakeline.operators.motion import enrich_tracks
from wakeline.operators.quality import apply_quality
from wakeline.plans.pipeline import run_load
from wakeline.session import new_work_dir
from wakeline.sources.store import TrackStore

FEED = "ship_name string, time double, lat double, lon double, sog double, cog double"

names = st.sampled_from(["A", " A", "B", "", None, "\tB"])
times = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1e18, float("nan")]), st.integers(1, 400).map(lambda i: 1.7e9 + i * 7.5))
coords = st.one_of(st.none(), st.sampled_from([0.0, 90.0, -91.0, 181.0, float("nan")]), st.floats(-80, 80, allow_nan=False))
speeds = st.one_of(st.none(), st.sampled_from([0.0, 100.0, 102.3, -1.0]), st.floats(0, 99, allow_nan=False))
courses = st.one_of(st.none(), st.sampled_from([0.0, 360.0, 511.0]), st.floats(0, 359, allow_nan=False))
rows = st.lists(st.tuples(names, times, coords, coords, speeds, courses), min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _key(r):
    return repr(tuple(r))


@SETTINGS
@given(rows)
def test_clean_and_rejected_partition_the_delta(spark, data):
    delta = dedup_most_complete(spark.createDataFrame(data, FEED))
    checked = apply_quality(delta)
    n = delta.count()
    assert checked.count() == n
    assert checked.filter("rejected").count() + checked.filter("NOT rejected").count() == n
    assert checked.filter("rejected AND dq_reason IS NULL").count() == 0
    assert checked.filter("NOT rejected AND dq_reason IS NOT NULL").count() == 0


@SETTINGS
@given(rows)
def test_results_ignore_input_order_and_partitioning(spark, data):
    a = apply_quality(dedup_most_complete(spark.createDataFrame(data, FEED)), bucket_seconds=30)
    b = apply_quality(dedup_most_complete(spark.createDataFrame(list(reversed(data)), FEED).repartition(5)), bucket_seconds=30)
    assert sorted(map(_key, a.collect())) == sorted(map(_key, b.collect()))


@SETTINGS
@given(rows)
def test_turn_lies_in_half_open_range(spark, data):
    checked = apply_quality(dedup_most_complete(spark.createDataFrame(data, FEED)))
    clean = checked.filter("NOT rejected").select("ship_name", "time", "lat", "lon", "sog", "cog")
    out = enrich_tracks(reduce_to_micro_keys(clean))
    assert out.filter(F.col("rot").isNotNull() & ((F.col("rot") < -180) | (F.col("rot") >= 180))).count() == 0


def test_enriching_ordered_batches_equals_enriching_at_once(spark):
    pts = [("V", 1.7e9 + i * 60.0, 10 + i / 100, 20 + i / 50, float(i % 30), float((i * 37) % 360)) for i in range(30)]
    clean = spark.createDataFrame(pts, FEED)
    whole = {r["time"]: r for r in enrich_tracks(clean).collect()}
    first, second = pts[:12], pts[12:]
    lookback = spark.createDataFrame([first[-1]], FEED)
    parts = enrich_tracks(spark.createDataFrame(first, FEED)).collect() + enrich_tracks(spark.createDataFrame(second, FEED), lookback).collect()
    assert {r["time"]: r for r in parts} == whole


def test_failed_publish_leaves_tables_unchanged_and_retry_succeeds(spark):
    store = TrackStore(spark, new_work_dir(spark, "test-fail"))
    good = spark.createDataFrame([("A", 1.7e9, 1.0, 1.0, 5.0, 10.0), ("A", 1.7e9 + 60, 1.0, 1.01, 5.0, 10.0)], FEED)
    run_load(store, good, dt.datetime(2026, 4, 1), batch_id="one")
    before = (store.curated().count(), store.rejects().count())
    # A feed whose reading fails while the publishing job runs (made up for the test).
    broken = spark.createDataFrame([("B", 1.7e9, 1.0, 1.0, 5.0, 10.0), ("", 1.7e9, 1.0, 1.0, 5.0, 10.0)], FEED).withColumn(
        "lat", F.when(F.col("ship_name") == "B", F.raise_error(F.lit("sensor fault"))).otherwise(F.col("lat"))
    )
    with pytest.raises(Exception):
        run_load(store, broken, dt.datetime(2026, 4, 2), batch_id="two")
    assert (store.curated().count(), store.rejects().count()) == before
    retry = run_load(store, good.union(spark.createDataFrame([("B", 1.7e9, 1.0, 1.0, 5.0, 10.0)], FEED)), dt.datetime(2026, 4, 2), batch_id="two")
    assert retry.published_rows == 1 and store.curated().count() == before[0] + 1


BAD_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "job",
    ["apply_quality", "enrich_tracks", "extract_delta", "consecutive_diffs", "iqr_anomalies", "box_stats", "describe_feed", "voyage_segments", "stop_episodes", "track_gaps", "derived_value_audit", "position_density", "daily_fleet_activity"],
)
def test_plans_stay_on_the_jvm_and_partitioned(spark, data_dir, job):
    from wakeline.plans import reports

    df = getattr(reports, job)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in BAD_NODES), plan
    assert "SinglePartition" not in plan, plan
