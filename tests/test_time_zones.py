"""Results do not depend on the session time zone, also inside a daylight-saving gap."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros_of_timestamp, micros_to_timestamp, to_timestamp_ntz
from wakeline.plans import reports

ZONES = ["UTC", "America/St_Johns", "Asia/Kolkata"]


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda tz: spark.conf.set("spark.sql.session.timeZone", tz)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_micro_round_trip_in_every_zone(spark, zone):
    random.seed(2)
    vals = [random.randint(-62135596800000000, 253402300799999999) for _ in range(500)] + [1772937734000000]
    for tz in ZONES:
        zone(tz)
        df = spark.createDataFrame([(v,) for v in vals], "us long")
        assert df.filter(epoch_micros_of_timestamp(micros_to_timestamp("us")) != F.col("us")).count() == 0


def test_gap_hour_reading_keeps_its_wall_clock(spark, zone):
    # 2026-03-08 02:42:14 does not exist in St. John's local time.
    zone("America/St_Johns")
    row = spark.createDataFrame([(1772937734.0,)], "t double").select(to_timestamp_ntz("t").alias("ts")).first()
    assert row["ts"] == dt.datetime(2026, 3, 8, 2, 42, 14)


@pytest.mark.parametrize("job", ["hourly_positions", "resample_tracks", "track_gaps", "lookback_positions"])
def test_reports_do_not_depend_on_the_zone(spark, data_dir, zone, job):
    out = {}
    for tz in ZONES:
        zone(tz)
        out[tz] = sorted(repr(tuple(r)) for r in getattr(reports, job)(spark, f"{data_dir}/sf0.001").collect())
    assert out["America/St_Johns"] == out["UTC"] == out["Asia/Kolkata"]
