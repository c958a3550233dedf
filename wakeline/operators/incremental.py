"""Picking the readings a run has to process, and the state carried between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros, epoch_seconds, micros_to_timestamp, missing_as_null, strip_name, to_timestamp_ntz
from wakeline.policy import DEFAULT_POLICY, QualityPolicy
from wakeline.schemas import FEED_COLUMNS, MEASURES


def dedup_most_complete(feed: DataFrame) -> DataFrame:
    """Keeps one reading per raw (unstripped) ``ship_name`` and raw ``time``.

    NULL equals NULL and NaN equals NaN within the key. The kept reading has ``lat`` present, then
    ``lon``, ``sog``, ``cog`` present (NaN counts as present); remaining ties go to the smallest
    ``lat``, ``lon``, ``sog``, ``cog`` in turn, NaN above every number. Rows equal in every column give
    the same output.

    Written as a grouped ``min`` over an orderable struct instead of ``row_number``: the aggregate is
    combined map-side, so a key repeated very many times never lands whole in one task.
    """
    rank = F.struct(
        *[F.col(c).isNull().alias(f"{c}_missing") for c in MEASURES],
        *[F.col(c).alias(c) for c in MEASURES],
    )
    return (
        feed.select(*FEED_COLUMNS)
        .groupBy("ship_name", "time")
        .agg(F.min(rank).alias("_best"))
        .select("ship_name", "time", *[F.col(f"_best.{c}").alias(c) for c in MEASURES])
    )


def new_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Keeps the rows whose stripped name and microsecond time are not a key of ``target``.

    ``target`` is a curated table (``ship_name``, ``time_ts``). Rows with a NULL name, a missing time
    or a time outside the timestamp range have no key and always pass. Written as a left anti join;
    AQE picks broadcast or sort-merge from the runtime size of the target keys.
    """
    keys = target.select(F.col("ship_name").alias("_new_name"), F.col("time_ts").alias("_new_ts"))
    probe = rows.withColumn("_new_name", strip_name("ship_name")).withColumn("_new_ts", to_timestamp_ntz(missing_as_null("time")))
    return probe.join(keys, ["_new_name", "_new_ts"], "left_anti").drop("_new_name", "_new_ts")


def extract_delta(feed: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Readings a run has to process: deduplicated, then without readings already published."""
    delta = dedup_most_complete(feed)
    return delta if target is None else new_rows(delta, target)


def stored_form(rows: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Feed rows as the reject log would store them: stripped name, NaN as NULL, speed and course nulled."""
    return rows.select(*[c.alias(n) for n, c in zip(FEED_COLUMNS, _stored_columns(policy))])


def skip_logged_rejects(delta: DataFrame, rejects: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Drops delta rows whose stored form equals a reject-log row on all six values, NULLs equal.

    A reading rejected before is then not checked and logged again, while a corrected resend (any
    value changed) is processed. The null-safe equalities are planned as an equi-join on
    (value, is-null) pairs, not as a nested loop.
    """
    cols = ["ship_name", "time", "lat", "lon", "sog", "cog"]
    keyed = delta.select(
        "*",
        *[c.alias(f"_sf_{n}") for n, c in zip(cols, _stored_columns(policy))],
    )
    log = rejects.select(
        F.col("ship_name").alias("_rj_ship_name"),
        F.col("raw_time").alias("_rj_time"),
        *[F.col(c).alias(f"_rj_{c}") for c in MEASURES],
    )
    cond = [keyed[f"_sf_{c}"].eqNullSafe(log[f"_rj_{c}"]) for c in cols]
    return keyed.join(log, cond, "left_anti").drop(*[f"_sf_{c}" for c in cols])


def _stored_columns(policy: QualityPolicy) -> list:
    """The six feed columns in stored reject form, as expressions over a raw feed row."""
    sog = missing_as_null(F.col("sog").cast("double"))
    cog = missing_as_null(F.col("cog").cast("double"))
    return [
        strip_name("ship_name"),
        missing_as_null(F.col("time").cast("double")),
        missing_as_null(F.col("lat").cast("double")),
        missing_as_null(F.col("lon").cast("double")),
        F.when(sog.between(policy.sog_min, policy.sog_max), sog),
        F.when(cog.between(policy.cog_min, policy.cog_max), cog),
    ]


def reduce_to_micro_keys(clean: DataFrame) -> DataFrame:
    """One row per (``ship_name``, microsecond time): the smallest time, then lat, lon, sog, cog.

    Two readings less than a microsecond apart share a curated key; keeping one of them before the
    enrichment keeps the curated key unique and the track consistent. Adds ``time_us``.
    """
    best = F.min(F.struct(*[F.col(c) for c in FEED_COLUMNS[1:]])).alias("_best")
    return (
        clean.withColumn("time_us", epoch_micros("time"))
        .groupBy("ship_name", "time_us")
        .agg(best)
        .select("ship_name", *[F.col(f"_best.{c}").alias(c) for c in FEED_COLUMNS[1:]], "time_us")
    )


def latest_per_key(curated: DataFrame) -> DataFrame:
    """Latest published reading per vessel, with ``time_ts`` turned back into epoch seconds.

    A grouped ``max_by`` (combined map-side), so a long track is never gathered in one task.
    Columns: ship_name, time, lat, lon, sog, cog.
    """
    last = F.max_by(F.struct("time_ts", *MEASURES), F.col("time_ts")).alias("_last")
    return (
        curated.filter(F.col("time_ts").isNotNull())
        .groupBy("ship_name")
        .agg(last)
        .select(
            "ship_name",
            epoch_seconds(F.col("_last.time_ts")).alias("time"),
            *[F.col(f"_last.{c}").alias(c) for c in MEASURES],
        )
    )


def to_curated_rows(enriched: DataFrame, run_ts_col) -> DataFrame:
    """Enriched rows in the curated layout, stamped with the run time."""
    us = F.col("time_us") if "time_us" in enriched.columns else epoch_micros("time")
    return enriched.select(
        "ship_name",
        micros_to_timestamp(us).alias("time_ts"),
        "lat",
        "lon",
        "sog",
        "cog",
        "rot",
        "acceleration",
        "distance_traveled",
        run_ts_col.alias("elt_published_at"),
    )
