"""Normalisation and the quality rules of the position feed.

Rules are column predicates evaluated in one projection; the only shuffle is the track window that
finds each reading's predecessor (``with_previous``), which is skew-safe for long tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import missing_as_null, strip_name, time_out_of_range
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds, time_bucket, with_previous
from wakeline.policy import DEFAULT_POLICY, MEASURE_CODES, REASON_CODES, ROW_CODES, ROW_REJECT_CODES, QualityPolicy
from wakeline.schemas import FEED_COLUMNS


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Strips vessel names and makes every number a double with NaN as missing.

    Applying it twice changes nothing.
    """
    return feed.select(
        strip_name("ship_name").alias("ship_name"),
        *[missing_as_null(F.col(c).cast("double")).alias(c) for c in FEED_COLUMNS[1:]],
    )


def row_flags(policy: QualityPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """The row-level rules as boolean columns over normalised ``ship_name, time, lat, lon, sog, cog``.

    Every flag is TRUE or FALSE, never NULL: a comparison with a missing value is false, as the
    missing-value rules already cover it.
    """
    name, t = F.col("ship_name"), F.col("time")
    lat, lon, sog, cog = F.col("lat"), F.col("lon"), F.col("sog"), F.col("cog")

    def outside(c: Column, lo: float, hi: float) -> Column:
        return c.isNotNull() & ((c < lo) | (c > hi))

    flags = {
        "ship_name_missing": name.isNull() | (name == ""),
        "time_missing": t.isNull(),
        "time_non_positive": t.isNotNull() & (t <= 0),
        "lat_missing": lat.isNull(),
        "lat_out_of_range": outside(lat, policy.lat_min, policy.lat_max),
        "lon_missing": lon.isNull(),
        "lon_out_of_range": outside(lon, policy.lon_min, policy.lon_max),
        "gps_zero_coordinates": lat.isNotNull() & lon.isNotNull() & (lat == 0) & (lon == 0),
        "sog_missing": sog.isNull(),
        "sog_out_of_range": outside(sog, policy.sog_min, policy.sog_max),
        "cog_missing": cog.isNull(),
        "cog_out_of_range": outside(cog, policy.cog_min, policy.cog_max),
        "time_out_of_range": time_out_of_range(t),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def reason_list(flags: dict[str, Column], codes: tuple[str, ...] = REASON_CODES) -> Column:
    """Codes of the firing flags joined by ';' in the fixed order ('' when none fires)."""
    return F.concat_ws(";", *[F.when(flags[c], F.lit(c)) for c in codes if c in flags])


def nulled_measures(policy: QualityPolicy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """Speed and course with missing or out-of-range values set to NULL."""
    sog, cog = F.col("sog"), F.col("cog")
    return (
        F.when(sog.between(policy.sog_min, policy.sog_max), sog).alias("sog"),
        F.when(cog.between(policy.cog_min, policy.cog_max), cog).alias("cog"),
    )


def row_rejects(feed: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Normalised feed rows with row-level flags: ``dq_reason`` lists every row-level code fired
    (measure codes included) and ``rejected`` is true when a rejecting row-level code fires.

    Columns: ship_name, time, lat, lon, sog, cog (speed and course nulled), dq_reason, rejected.
    """
    d = normalize_feed(feed)
    flags = row_flags(policy)
    rejected = F.lit(False)
    for c in ROW_REJECT_CODES:
        rejected = rejected | flags[c]
    sog, cog = nulled_measures(policy)
    return d.select(
        "ship_name",
        "time",
        "lat",
        "lon",
        sog,
        cog,
        reason_list(flags, ROW_CODES).alias("dq_reason"),
        rejected.alias("rejected"),
    )


FLAG = "_flag_"


def _add_flags(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    return df.select("*", *[F.coalesce(v, F.lit(False)).alias(FLAG + k) for k, v in flags.items()])


def sequence_deltas(
    df: DataFrame,
    values: tuple[str, ...] = ("time", "sog"),
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Adds ``prev_<v>`` for the previous reading of the same stripped name, ``time_diff_sec`` and
    the absolute ``sog_diff``.

    Readings are ordered by time (NULLS LAST), raw name, lat, lon, sog, cog; ``raw_name`` must be
    present. Only the lagged values the rules use are carried by default, which keeps the shuffled
    rows narrow.
    """
    values = tuple(dict.fromkeys(("time", "sog") + tuple(values)))
    bucket_seconds = resolve_bucket_seconds(df, "ship_name", "time", bucket_seconds)
    d = with_previous(
        df,
        key="ship_name",
        order=["time", "raw_name", "lat", "lon", "sog", "cog"],
        values=list(values),
        bucket=time_bucket("time", bucket_seconds),
    )
    return d.withColumns(
        {
            "time_diff_sec": F.col("time") - F.col("prev_time"),
            "sog_diff": F.abs(F.col("sog") - F.col("prev_sog")),
        }
    )


def _named() -> Column:
    return F.col("ship_name").isNotNull() & (F.col("ship_name") != "")


def tag_reasons(df: DataFrame, codes: tuple[str, ...] = REASON_CODES) -> DataFrame:
    """Adds ``rejected`` (a rejecting flag fired) and ``dq_reason`` (every fired code, in the fixed
    order, joined by ';'; NULL unless rejected) from the ``_flag_<code>`` columns present."""
    present = [c for c in codes if FLAG + c in df.columns]
    flags = {c: F.col(FLAG + c) for c in present}
    rejected = F.lit(False)
    for c in present:
        if c not in MEASURE_CODES:
            rejected = rejected | flags[c]
    return df.select("*", rejected.alias("rejected"), F.when(rejected, reason_list(flags, tuple(present))).alias("dq_reason"))


def flag_readings(
    delta: DataFrame, policy: QualityPolicy = DEFAULT_POLICY, bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicated raw readings with a ``_flag_<code>`` column for every rule; speeds and courses as they were sent.

    ``sog_diff`` is the jump from the previous reading's speed where the jump rule applies, else NULL.
    """
    d = delta.select(
        strip_name("ship_name").alias("ship_name"),
        F.col("ship_name").alias("raw_name"),
        *[missing_as_null(F.col(c).cast("double")).alias(c) for c in FEED_COLUMNS[1:]],
        *carry,
    )
    d = sequence_deltas(d, bucket_seconds=resolve_bucket_seconds(delta, "ship_name", "time", bucket_seconds))
    d = d.withColumn("sog_diff", F.when(_named() & F.col("prev_time").isNotNull(), F.col("sog_diff")))
    # Row rules and sequence rules are added in one projection.
    f = row_flags(policy)
    f["time_not_increasing"] = _named() & F.col("time").isNotNull() & F.col("prev_time").isNotNull() & (F.col("time_diff_sec") <= 0)
    f["sog_extreme_diff"] = F.col("sog_diff") > policy.max_sog_diff
    return _add_flags(d, {c: f[c] for c in REASON_CODES})


def apply_quality(
    delta: DataFrame,
    policy: QualityPolicy = DEFAULT_POLICY,
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Applies every quality rule to deduplicated raw readings; ``carry`` names further columns to keep.

    Returns one row per input row: the stripped name, time, lat, lon, speed and course (nulled when
    missing or out of range), ``dq_reason`` (codes joined by ';' in the fixed order, NULL unless
    rejected) and ``rejected``. Measure codes alone keep the row. The clean set is
    ``filter(~rejected)`` and the reject set ``filter(rejected)``: disjoint and together the input.

    The sequence rules compare a named reading with the previous reading of the same stripped name,
    ordered by time (NULLS LAST), raw name, lat, lon, speed, course: ``time_not_increasing`` when both
    times exist and the time does not increase, ``sog_extreme_diff`` when the previous time and both raw speeds exist and
    the speeds differ by more than ``policy.max_sog_diff``. The predecessor may itself be rejected. Speeds are
    compared before nulling, so the window runs before bad measures are nulled.
    """
    sog, cog = nulled_measures(policy)
    d = tag_reasons(flag_readings(delta, policy, bucket_seconds, carry).withColumns({"sog": sog, "cog": cog}))
    return d.select("ship_name", "time", "lat", "lon", "sog", "cog", "dq_reason", "rejected", *carry)


def split_clean_rejects(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two disjoint outputs of ``apply_quality``: clean rows (feed columns) and rejects (with reasons)."""
    clean = checked.filter(~F.col("rejected")).select(*FEED_COLUMNS)
    rejects = checked.filter(F.col("rejected")).select(*FEED_COLUMNS, "dq_reason")
    return clean, rejects


def stored_reject_form(rows: DataFrame, run_ts_col: Column) -> DataFrame:
    """Reject rows in the reject-log layout: ``time`` becomes ``raw_time`` and the run time is stamped."""
    return rows.select(
        "ship_name",
        F.col("time").alias("raw_time"),
        "lat",
        "lon",
        "sog",
        "cog",
        "dq_reason",
        run_ts_col.alias("elt_rejected_at"),
    )


def raw_rule_counts(feed: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """How many rows fire each row-level code (before deduplication); one row per code, zeros kept.

    One pass: the flags are summed in a single aggregate and unpivoted on the one-row result.
    """
    flags = row_flags(policy)
    d = normalize_feed(feed)
    sums = d.agg(*[F.count_if(flags[c]).alias(c) for c in ROW_CODES])
    return sums.unpivot([], list(ROW_CODES), "code", "rows")
