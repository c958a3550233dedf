"""Approximate reports against their error bounds, sampling, and the feed schema check."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from wakeline.plans import reports
from wakeline.sources.feed import SchemaMismatch, read_feed

FEED = "ship_name string, time double, lat double, lon double, sog double, cog double"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def _values(folder, feature):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT ship_name, list(CASE WHEN isnan({feature}::DOUBLE) THEN NULL ELSE {feature}::DOUBLE END ORDER BY {feature}) "
        f"FROM read_parquet('{folder}/positions.parquet') WHERE ship_name IS NOT NULL GROUP BY ship_name"
    ).fetchall()
    return {k: sorted(x for x in v if x is not None) for k, v in rows}


def test_approx_box_stats_ranks_within_one_percent(spark, folder):
    got = reports.approx_box_stats(spark, folder).collect()
    vals = {f: _values(folder, f) for f in ("lat", "lon", "sog", "cog")}
    for r in got:
        s = vals[r["feature"]][r["ship_name"]]
        n = len(s)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(s) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_daily_vessels_close_to_exact(spark, folder):
    got = {r["day"]: r["vessels"] for r in reports.approx_daily_vessels(spark, folder).collect()}
    from wakeline.operators.quality import row_rejects
    from wakeline.operators.audits import reading_day
    from wakeline.plans.tables import Tables

    rows = row_rejects(Tables(spark, folder).positions()).filter(~F.col("rejected"))
    exact = {r["day"]: r["n"] for r in rows.groupBy(reading_day("time").alias("day")).agg(F.countDistinct("ship_name").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_approx_describe_feed_exact_moments(spark, folder):
    approx = {r["column_name"]: r for r in reports.approx_describe_feed(spark, folder).collect()}
    exact = {r["column_name"]: r for r in reports.describe_feed(spark, folder).collect()}
    for c, e in exact.items():
        a = approx[c]
        assert a["count"] == e["count"] and a["min"] == e["min"] and a["max"] == e["max"]
        assert math.isclose(a["mean"], e["mean"], rel_tol=1e-9)


def test_busiest_cells_are_the_top_twenty(spark, folder):
    got = reports.approx_busiest_cells(spark, folder).collect()
    con = duckdb.connect()
    exact = con.execute(
        f"SELECT floor(lat)::INT, floor(lon)::INT, count(*) c FROM read_parquet('{folder}/curated_positions.parquet') "
        "WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL ORDER BY c DESC"
    ).fetchall()
    assert len(got) == min(20, len(exact))
    counts = {(a, b): c for a, b, c in exact}
    assert all(counts[(r["lat_cell"], r["lon_cell"])] == r["readings"] for r in got)
    assert sorted((r["readings"] for r in got), reverse=True) == [c for _, _, c in exact[: len(got)]]


def test_sample_rows_is_repeatable_and_from_the_feed(spark, folder):
    a = reports.sample_rows(spark, folder)
    b = reports.sample_rows(spark, folder)
    # NaN never equals NaN, so rows are compared by their text form.
    rows_a = sorted(repr(tuple(r)) for r in a.collect())
    assert rows_a == sorted(repr(tuple(r)) for r in b.collect())
    assert len(rows_a) == min(50_000, reports.read_feed(spark, folder).count())


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    from wakeline.sources.feed import sample_rows

    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    drawn = []
    try:
        for size in (split, "100k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = sample_rows(read_feed(spark, f"{data_dir}/sf0.1/positions.parquet"), 2_000)
            drawn.append(sorted(repr(tuple(r)) for r in rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert drawn[0] == drawn[1] and len(drawn[0]) == 2_000


def test_read_feed_rejects_missing_or_mistyped_columns(spark, tmp_path):
    good = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 1.0, 1.0)], FEED).withColumn("extra", F.lit(1))
    good.write.parquet(str(tmp_path / "good"))
    assert read_feed(spark, str(tmp_path / "good")).columns == ["ship_name", "time", "lat", "lon", "sog", "cog"]
    good.drop("sog").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(SchemaMismatch):
        read_feed(spark, str(tmp_path / "missing"))
    good.withColumn("lat", F.lit("north")).write.parquet(str(tmp_path / "typed"))
    with pytest.raises(SchemaMismatch):
        read_feed(spark, str(tmp_path / "typed"))


def test_odd_tables_run_through_the_load(spark, data_dir):
    # The odd copy holds nulls, repeated rows and repeated keys.
    from wakeline.plans import loads

    s = loads.full_load_summary(spark, data_dir.rstrip("/") + "/odd").collect()[0]
    assert s["delta_rows"] == s["clean_rows"] + s["rejected_rows"] and s["published_rows"] <= s["clean_rows"]


def test_prefiltered_sample_equals_plain_top_n(spark, folder):
    from wakeline.sources.feed import sample_rows

    feed = read_feed(spark, f"{folder}/positions.parquet")
    plain = sample_rows(feed, 300, seed=7, oversample=1e9)  # no row is filtered out beforehand
    got = sample_rows(feed, 300, seed=7)
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(repr(tuple(r)) for r in plain.collect())


def test_approx_describe_feed_quartile_ranks(spark, folder):
    got = {r["column_name"]: r for r in reports.approx_describe_feed(spark, folder).collect()}
    con = duckdb.connect()
    for c in ("time", "lat", "lon", "sog", "cog"):
        vals = sorted(
            v for (v,) in con.execute(f"SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END FROM read_parquet('{folder}/positions.parquet')").fetchall() if v is not None
        )
        n = len(vals)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[c][key]]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n
