"""Jobs that keep the curated table in order, and the reports on loads, against their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_tracks_and_models import CURATED, T0, curated_rows
from wakeline.operators import activity, audits, profile
from wakeline.plans import loads, pipeline, reports, upkeep
from wakeline.plans.pipeline import feed_facts, run_load
from wakeline.plans.tables import Tables
from wakeline.session import materialize
from wakeline.sources import store as store_module
from wakeline.sources.feed import read_curated, read_feed
from wakeline.streaming.load import stream_load

KEY = ["ship_name", "time_ts"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_load_into_a_table_stored_by_day(spark, folder):
    out = upkeep.curated_by_day(spark, folder)
    assert out.filter("day <> to_date(time_ts)").count() == 0
    old, new = Tables(spark, folder).curated(), loads.incremental_load(spark, folder)
    assert rows(out.drop("day")) == rows(old.unionByName(new))


def test_load_reads_only_the_days_of_its_feed(spark):
    track = {"A": [(day * 86_400, 1.0, day / 10, 5.0, 0.0) for day in range(40)]}
    store = upkeep.new_store(spark.createDataFrame(curated_rows(track), CURATED))
    assert len(store.days()) == 40
    # A resent old reading and a new one: two days.
    times = [T0.replace(tzinfo=dt.timezone.utc).timestamp() + s for s in (2 * 86_400, 30 * 86_400 + 60)]
    feed = spark.createDataFrame([("A", t, 1.0, 1.0, 5.0, 0.0) for t in times], "ship_name string, time double, lat double, lon double, sog double, cog double")
    days = feed_facts(feed, store.days()).days
    assert {d.day for d in days} == {3, 31}
    assert len(store.curated(days=days).inputFiles()) >= 2 and store.curated(days=days).count() == 2
    assert "PartitionFilters: [" in store.curated(days=days)._jdf.queryExecution().toString()
    assert run_load(store, feed, dt.datetime(2026, 4, 9)).published_rows == 1


def test_lookback_table_equals_a_fresh_one(spark, folder):
    store, _ = loads.incremental(spark, folder)
    latest = store.curated().groupBy("ship_name").agg(F.max_by(F.struct("time_ts", "lat", "lon", "sog", "cog"), "time_ts").alias("r"))
    assert rows(upkeep.lookback_table(spark, folder)) == rows(latest.select("ship_name", "r.*"))


def test_run_log(spark, folder):
    log = {(r["run"], r["stage"]): r for r in loads.load_run_log(spark, folder).collect()}
    assert len(log) == 12 and {r["source"] for r in log.values()} == {"positions", "position_increments"}
    for run in (1, 2):
        n = {stage: log[run, stage]["rows"] for _, stage in log}
        assert n["clean"] + n["rejected"] == n["delta"] and n["published"] <= n["clean"]
    assert log[1, "lookback"]["rows"] == 0 < log[2, "lookback"]["rows"]


@pytest.mark.parametrize("part, zone", [("odd", "UTC"), ("sf0.001", "Asia/Kolkata"), ("sf0.001", "America/St_Johns")])
def test_redone_load(spark, data_dir, part, zone):
    folder = f"{data_dir}/{part}"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        check_redone_load(spark, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_redone_load(spark, folder):
    old = Tables(spark, folder).curated()
    last = F.expr(f"TIMESTAMP_NTZ'{old.agg(F.max('elt_published_at').cast('string')).first()[0]}'")
    assert old.filter(F.col("elt_published_at") == last).count() > 0
    out = upkeep.redo_last_load(spark, folder)
    assert out.filter(F.col("elt_published_at") == last).count() == 0
    assert out.groupBy(*KEY).count().filter("count > 1").count() == old.groupBy(*KEY).count().filter("count > 1").count()
    kept = out.filter(F.col("elt_published_at") != F.expr(f"TIMESTAMP_NTZ'{upkeep.REDO_RUN}'"))
    assert rows(kept) == rows(old.filter(F.col("elt_published_at") != last))


def test_attached_tables_are_read_once(spark, data_dir, tmp_path, monkeypatch):
    folder, reads = f"{data_dir}/sf0.001", []
    monkeypatch.setattr(store_module, "read_curated", lambda *args: reads.append(args) or read_curated(*args))
    parts = 3
    feed = spark.read.parquet(f"{folder}/positions.parquet")
    for i in range(parts):
        feed.filter(F.pmod(F.hash("time"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{tmp_path}/landing/part-{i}")
    store = store_module.TrackStore(spark, f"{tmp_path}/tables", f"{folder}/curated_positions.parquet", f"{folder}/position_rejects.parquet")
    assert len(stream_load(spark, f"{tmp_path}/landing/*", store, f"{tmp_path}/checkpoint")) == parts
    assert len(reads) == 1
    kept = store.curated("attached")
    assert rows(kept) == rows(read_curated(spark, f"{folder}/curated_positions.parquet")) and store.curated().count() > kept.count()


def test_load_into_attached_tables_reads_only_the_days_of_its_feed(spark, data_dir):
    store, _ = loads.incremental(spark, f"{data_dir}/sf0.001")
    days = feed_facts(Tables(spark, f"{data_dir}/sf0.001").increments(), store.days()).days[:2]
    read = store.curated(days=days)
    assert 0 < read.count() < store.curated().count() and "day#" in read._jdf.queryExecution().toString().split("PartitionFilters: [")[1]


def test_readings_are_looked_up_once_in_each_table(spark, tmp_path, monkeypatch):
    joins = []
    monkeypatch.setattr(pipeline, "materialize", lambda df, name: joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("LeftAnti")) or materialize(df, name))
    feed = spark.createDataFrame([("A", 1.7e9 + i, 1.0, 1.0, 5.0, 0.0) for i in range(9)], "ship_name string, time double, lat double, lon double, sog double, cog double")
    store = store_module.TrackStore(spark, f"{tmp_path}/tables")
    run_load(store, feed.filter("time < 1.7e9 + 5"), dt.datetime(2026, 4, 1))
    assert sum(joins) == 0
    assert run_load(store, feed, dt.datetime(2026, 4, 2)).published_rows == 4
    assert sum(joins) == 2  # the curated table and the reject log


def test_recomputed_table_passes_the_audit(spark, folder):
    out = upkeep.recompute_curated(spark, folder)
    stable = ["ship_name", "time_ts", "lat", "lon", "sog", "cog", "elt_published_at"]
    assert rows(out.select(*stable)) == rows(Tables(spark, folder).curated().select(*stable))
    assert activity.derived_value_audit(out.dropDuplicates(KEY)).count() == 0 or "odd" in folder


def test_rebuild_check_counts_every_row(spark, folder):
    sums = upkeep.rebuild_check(spark, folder).agg(*[F.sum(c).alias(c) for c in ("same", "different", "only_stored", "only_rebuilt")]).first()
    if "odd" not in folder:
        assert sums["same"] + sums["different"] + sums["only_stored"] == Tables(spark, folder).curated().count()
        assert sums["same"] + sums["different"] + sums["only_rebuilt"] == loads.full_load(spark, folder).count()


def test_every_reading_has_an_outcome(spark, folder):
    out = reports.reading_outcomes(spark, folder)
    feed = Tables(spark, folder).increments()
    assert rows(out.drop("outcome", "dq_reason")) == rows(feed)
    n = {r["outcome"]: r["count"] for r in out.groupBy("outcome").count().collect()}
    summary = loads.incremental_load_summary(spark, folder).first()
    assert (n.get("published", 0), n.get("rejected", 0)) == (summary["published_rows"], summary["rejected_rows"])
    assert n.get("published", 0) + n.get("merged", 0) == summary["clean_rows"]


def test_compared_feeds_equal_the_single_reports(spark, folder):
    out = reports.vessel_feed_comparison(spark, folder).collect()
    boxes = {(r["ship_name"], r["feature"]): r for r in reports.box_stats(spark, folder).collect()}
    odd = reports.iqr_anomalies(spark, folder).groupBy("ship_name").agg(F.count_if("sog_diff_abs_odd").alias("n"))
    odd = {r["ship_name"]: r["n"] for r in odd.collect()}
    full = [r for r in out if r["feed"] == "positions"]
    sizes = Tables(spark, folder).positions().filter("ship_name IS NOT NULL").groupBy("ship_name").count().collect()
    two = {r["ship_name"] for r in sorted(sizes, key=lambda r: (-r["count"], r["ship_name"]))[:2]}
    assert {(r["ship_name"], r["feature"]) for r in full} == {k for k in boxes if k[0] in two}
    for r in full:
        box = boxes[r["ship_name"], r["feature"]]
        assert (r["n"], r["median"], r["outliers"]) == (box["n"], box["median"], box["outliers"])
        if r["feature"] == "sog":
            assert r["odd_steps"] == odd.get(r["ship_name"], 0)


def test_reports_on_listed_vessels(spark, folder):
    feed = Tables(spark, folder).positions()
    names = profile.busiest_keys(feed, 3)[1:]
    listed = F.col("ship_name").isin(names)
    assert rows(profile.box_stats(feed, vessels=names)) == rows(profile.box_stats(feed).filter(listed))
    assert rows(profile.iqr_anomalies(feed, vessels=names)) == rows(profile.iqr_anomalies(feed).filter(listed))


def test_anomalies_shuffle_tracks_once(spark, folder, monkeypatch):
    plans = []
    monkeypatch.setattr(profile, "materialize", lambda df, name: plans.append(df) or materialize(df, name))
    plans.append(profile.iqr_anomalies(Tables(spark, folder).positions()))
    shuffles = [p._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") for p in plans]
    assert shuffles == [1, 0]


def test_jumps_there_and_back(spark):
    track = curated_rows({"A": [(i * 60, 0.0, 0.0, 5.0, 0.0) for i in range(6)]})
    away = [(*r[:8], 0.1 if i not in (3, 4) else 300.0, r[9]) for i, r in enumerate(track)]
    got = activity.position_jumps(spark.createDataFrame(away, CURATED)).collect()
    assert sorted((r["time_ts"] - T0).seconds for r in got) == [180, 240]
    assert {r["implied_sog"] for r in got} == {300.0 / 60 * 3600}


def test_trips_between_stops(spark):
    still = lambda t0, lat: [(t0 + i * 600, lat, 0.0, 0.1, 0.0) for i in range(5)]
    points = still(0, 0.0) + [(3000 + i * 600, 0.1 * i, 0.0, 12.0 + i, 0.0) for i in range(1, 4)] + still(6000, 0.5) + [(9000, 0.6, 0.0, 9.0, 0.0)]
    track = [(*r[:8], 2.0, r[9]) for r in curated_rows({"A": points})]
    (trip,) = activity.stop_to_stop_trips(spark.createDataFrame(track, CURATED)).collect()
    assert ((trip["departure_time"] - T0).seconds, (trip["arrival_time"] - T0).seconds) == (2400, 6000)
    assert (trip["distance_nm"], trip["max_sog"], trip["from_lat"], trip["to_lat"]) == (8.0, 15.0, 0.0, 0.5)


def test_encounters_match_all_pairs(spark):
    import math
    import random

    random.seed(5)
    ships = {f"S{i}": [(m * 60, 89.0 + random.random() if i < 3 else random.uniform(-0.5, 0.5), random.choice([179.8, -179.8, 0.1]) + random.random() / 10, 5.0, 0.0) for m in range(12)] for i in range(7)}

    def nm(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 3440.065 * math.asin(math.sqrt(min(1.0, h)))

    want = []
    for a in ships:
        for b in ships:
            run = []
            for m in range(13):
                near = a < b and m < 12 and nm(ships[a][m], ships[b][m]) <= 24
                if near:
                    run.append((m, nm(ships[a][m], ships[b][m])))
                elif run:
                    want.append((a, b, run[0][0], run[-1][0], len(run), round(min(d for _, d in run), 6)))
                    run = []
    minute = lambda t: int((t - T0).total_seconds() // 60)
    got = activity.vessel_encounters(spark.createDataFrame(curated_rows(ships), CURATED)).collect()
    assert sorted((r["ship_a"], r["ship_b"], minute(r["start_time"]), minute(r["end_time"]), r["minutes"], round(r["min_distance_nm"], 6)) for r in got) == sorted(want)
    assert want


@pytest.mark.parametrize("job", [activity.derived_value_audit, activity.voyage_segments, activity.stop_episodes])
def test_whole_readings_are_shuffled_once_to_find_the_previous_one(spark, data_dir, job):
    plan = job(Tables(spark, f"{data_dir}/sf0.001").curated(), bucket_seconds=86_400)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("FileScan") == 2  # the readings, and the last reading of each bucket
