"""Load jobs end to end at the smallest scale: laws of the first, incremental and repeated loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wakeline.plans import loads
from wakeline.plans.pipeline import run_load
from wakeline.session import new_work_dir
from wakeline.sources.store import TrackStore

FEED = "ship_name string, time double, lat double, lon double, sog double, cog double"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_two_source_load_laws(spark, folder):
    out = loads.two_source_load(spark, folder)
    assert out.groupBy("ship_name", "time_ts").count().filter("count > 1").count() == 0
    first = loads.full_load(spark, folder)
    run1 = out.filter(F.col("elt_published_at") == F.lit("2026-04-01 00:00:00").cast("timestamp_ntz"))
    assert sorted(map(tuple, run1.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)
    assert out.filter(F.col("rot").isNotNull() & ((F.col("rot") < -180) | (F.col("rot") >= 180))).count() == 0


def test_rerun_changes_nothing(spark, folder):
    row = loads.rerun_load(spark, folder).collect()[0]
    assert tuple(row) == (0, 0, 0, 0)


def test_summary_counts_add_up(spark, folder):
    s = loads.full_load_summary(spark, folder).collect()[0]
    assert s["delta_rows"] == s["clean_rows"] + s["rejected_rows"]
    assert s["published_rows"] <= s["clean_rows"]
    assert loads.full_load(spark, folder).count() == s["published_rows"]
    assert loads.full_load_rejects(spark, folder).count() == s["rejected_rows"]


def test_reject_skip_and_corrected_rows(spark):
    store = TrackStore(spark, new_work_dir(spark, "test-skip"))
    feed = spark.createDataFrame([("Ship_S", 1.0, 10.0, 20.0, 8.0, 120.0), ("Ship_S", 2.0, 10.1, 20.1, 58.5, 121.0)], FEED)
    first = run_load(store, feed, dt.datetime(2026, 4, 1), batch_id="one")
    assert (first.published_rows, first.rejected_rows) == (1, 1)
    again = run_load(store, feed, dt.datetime(2026, 4, 2), batch_id="two")
    assert (again.delta_rows, again.published_rows) == (0, 0)
    recheck = run_load(store, feed, dt.datetime(2026, 4, 3), batch_id="three", skip_rejected=False)
    assert recheck.published_rows == 1
    corrected = spark.createDataFrame([("Ship_S", 2.0, 10.1, 20.1, 9.0, 121.0)], FEED)
    store2 = TrackStore(spark, new_work_dir(spark, "test-skip2"))
    run_load(store2, feed, dt.datetime(2026, 4, 1), batch_id="one")
    fixed = run_load(store2, corrected, dt.datetime(2026, 4, 2), batch_id="two")
    assert fixed.published_rows == 1


def test_replayed_batch_is_skipped_and_empty_feed(spark):
    store = TrackStore(spark, new_work_dir(spark, "test-replay"))
    feed = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 1.0, 1.0)], FEED)
    assert run_load(store, feed, dt.datetime(2026, 4, 1), batch_id="b").published_rows == 1
    assert run_load(store, feed, dt.datetime(2026, 4, 1), batch_id="b").skipped
    empty = run_load(store, spark.createDataFrame([], FEED), dt.datetime(2026, 4, 2), batch_id="e")
    assert (empty.delta_rows, empty.clean_rows, empty.rejected_rows, empty.published_rows) == (0, 0, 0, 0)
    assert store.curated().count() == 1


def test_init_tables_is_repeatable(spark, folder):
    a = sorted(map(tuple, loads.init_tables(spark, folder).collect()))
    b = sorted(map(tuple, loads.init_tables(spark, folder).collect()))
    assert a == b and a[0][0] == "curated_positions"


def test_append_operators_insert_only_absent_keys(spark):
    from wakeline.sources.store import append_new_positions, append_rejects, publish_batch

    store = TrackStore(spark, new_work_dir(spark, "test-append"))
    cur = spark.createDataFrame(
        [("A", dt.datetime(2026, 3, 1, 0, 0, 1), 1.0, 1.0, 1.0, 1.0, None, None, None, dt.datetime(2026, 4, 1))] * 2,
        "ship_name string, time_ts timestamp_ntz, lat double, lon double, sog double, cog double, rot double, acceleration double, distance_traveled double, elt_published_at timestamp_ntz",
    )
    assert append_new_positions(store, cur, "p1")["inserted_rows"] == 1
    assert append_new_positions(store, cur, "p2")["inserted_rows"] == 0
    rej = spark.createDataFrame(
        [("B", 5.0, None, 1.0, None, None, "lat_missing;sog_missing;cog_missing", dt.datetime(2026, 4, 1))],
        "ship_name string, raw_time double, lat double, lon double, sog double, cog double, dq_reason string, elt_rejected_at timestamp_ntz",
    )
    assert append_rejects(store, rej, "r1")["rejected_rows"] == 1
    assert publish_batch(store, cur.limit(0), rej, "r1")["skipped"] == 1
    assert (store.curated().count(), store.rejects().count()) == (1, 1)


def test_stored_lookback_equals_latest_per_vessel(spark, folder):
    from wakeline.operators.incremental import latest_per_key
    from wakeline.plans.tables import Tables

    t = Tables(spark, folder)
    store = TrackStore(spark, new_work_dir(spark, "test-lookback"), seed_curated=t.path("curated_positions"), seed_rejects=t.path("position_rejects"))
    run_load(store, t.increments(), dt.datetime(2026, 4, 2), batch_id="inc")
    a = sorted(map(tuple, store.lookback().collect()), key=repr)
    b = sorted(map(tuple, latest_per_key(store.curated()).collect()), key=repr)
    assert a == b


def test_time_bound_keeps_every_matching_key(spark):
    from wakeline.plans.pipeline import feed_facts, time_bounded, time_bounded_log

    target = spark.createDataFrame(
        [("A", dt.datetime(1969, 12, 31, 23, 59, 59)), ("A", dt.datetime(2026, 3, 1)), ("A", dt.datetime(2026, 3, 9))],
        "ship_name string, time_ts timestamp_ntz",
    )
    feed = spark.createDataFrame([("A", -1.0, 1.0, 1.0, 1.0, 1.0), ("A", 1772323200.0, 1.0, 1.0, 1.0, 1.0), ("A", 1e18, 1.0, 1.0, 1.0, 1.0), ("A", float("nan"), 1.0, 1.0, 1.0, 1.0)], FEED)
    rng = feed_facts(feed).time_range
    kept = sorted(r["time_ts"] for r in time_bounded(target, rng).collect())
    assert kept == [dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2026, 3, 1)]
    log = spark.createDataFrame([("A", None), ("A", -1.0), ("A", 5.0), ("A", 2e18)], "ship_name string, raw_time double")
    assert sorted(map(repr, (r["raw_time"] for r in time_bounded_log(log, rng).collect()))) == ["-1.0", "5.0", "None"]
