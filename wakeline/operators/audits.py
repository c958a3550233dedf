"""Quality audits of the raw feeds and the reject log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros, micros_to_timestamp, missing_as_null, strip_name
from wakeline.operators.incremental import dedup_most_complete, new_rows, skip_logged_rejects
from wakeline.operators.quality import FLAG, apply_quality, flag_readings, row_rejects
from wakeline.policy import DEFAULT_POLICY, MEASURE_CODES, REASON_CODES, QualityPolicy
from wakeline.schemas import FEED_COLUMNS, MEASURES
from wakeline.session import materialize


def reading_day(time_s) -> F.Column:
    """UTC calendar day of an epoch time; NULL unless the time is positive and a valid timestamp."""
    t = F.col(time_s) if isinstance(time_s, str) else time_s
    return F.when(t > 0, F.to_date(micros_to_timestamp(epoch_micros(t))))


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """How many reject-log rows list each code (repeated log rows counted each time)."""
    codes = F.array_distinct(F.split(F.col("dq_reason"), ";"))
    return (
        rejects.filter(F.col("dq_reason").isNotNull())
        .select(F.explode(codes).alias("code"))
        .filter(F.col("code") != "")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("reject_rows"))
    )


def daily_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Per day the reject log was written (date of elt_rejected_at) and code: log rows listing it."""
    codes = F.array_distinct(F.split(F.col("dq_reason"), ";"))
    return (
        rejects.filter(F.col("dq_reason").isNotNull())
        .select(F.to_date("elt_rejected_at").alias("day"), F.explode(codes).alias("code"))
        .filter(F.col("code") != "")
        .groupBy("day", "code")
        .agg(F.count(F.lit(1)).alias("reject_rows"))
    )


def repeat_rejects(rejects: DataFrame) -> DataFrame:
    """Rejected readings logged more than once: their values, how often and first/last log time."""
    keys = ["ship_name", "raw_time", "lat", "lon", "sog", "cog", "dq_reason"]
    return (
        rejects.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("times_logged"),
            F.min("elt_rejected_at").alias("first_rejected_at"),
            F.max("elt_rejected_at").alias("last_rejected_at"),
        )
        .filter(F.col("times_logged") >= 2)
    )


def vessel_quality_report(checked: DataFrame) -> DataFrame:
    """Per stripped vessel name (non-empty): readings checked, rejected, with speed or course nulled,
    and the rejected share; ``checked`` is ``apply_quality`` output."""
    return (
        checked.filter(F.col("ship_name").isNotNull() & (F.col("ship_name") != ""))
        .groupBy("ship_name")
        .agg(
            F.count(F.lit(1)).alias("checked"),
            F.count_if("rejected").alias("rejected"),
            F.count_if(F.col("sog").isNull()).alias("sog_nulled"),
            F.count_if(F.col("cog").isNull()).alias("cog_nulled"),
        )
        .withColumn("reject_share", F.col("rejected") / F.col("checked"))
    )


def daily_reject_rates(checked: DataFrame) -> DataFrame:
    """Per UTC day of reading time (NULL day for unusable times): checked, rejected and share."""
    return (
        checked.groupBy(reading_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("checked"), F.count_if("rejected").alias("rejected"))
        .withColumn("reject_share", F.col("rejected") / F.col("checked"))
    )


def raw_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Raw (name, time) keys sent more than once: copies and distinct copies (NULL = NULL, NaN = NaN).

    Two partial aggregations; a key repeated very often is combined map-side.
    """
    named = feed.filter(F.col("ship_name").isNotNull() & F.col("time").isNotNull())
    variants = named.groupBy("ship_name", "time", *MEASURES).agg(F.count(F.lit(1)).alias("_c"))
    return (
        variants.groupBy("ship_name", "time")
        .agg(F.sum("_c").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )


def name_variants(feed: DataFrame) -> DataFrame:
    """Raw names that change when stripped, with the stripped form and their row counts."""
    return (
        feed.filter(F.col("ship_name").isNotNull())
        .groupBy(F.col("ship_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("stripped_name", strip_name("raw_name"))
        .filter(F.col("raw_name") != F.col("stripped_name"))
        .select("raw_name", "stripped_name", "rows")
    )


def corrected_resends(increments: DataFrame, rejects: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """Increment rows that resend a logged reject (same stripped name and time) with values that now
    pass every rejecting row-level rule and whose stored form differs from every logged reject.

    Output: stripped name, time, lat, lon and speed/course as the checks leave them.
    """
    checked = row_rejects(increments, policy).filter(~F.col("rejected")).select("ship_name", "time", *MEASURES)
    logged_keys = rejects.select(F.col("ship_name").alias("_rk_name"), F.col("raw_time").alias("_rk_time"))
    resent = checked.join(
        logged_keys, (checked["ship_name"] == logged_keys["_rk_name"]) & (checked["time"] == logged_keys["_rk_time"]), "left_semi"
    )
    cols = ["ship_name", "time", *MEASURES]
    log = rejects.select(
        F.col("ship_name").alias("_rj_ship_name"), F.col("raw_time").alias("_rj_time"), *[F.col(c).alias(f"_rj_{c}") for c in MEASURES]
    )
    cond = [resent[c].eqNullSafe(log[f"_rj_{c}"]) for c in cols]
    return resent.join(log, cond, "left_anti")


def late_arrivals(increments: DataFrame, curated: DataFrame) -> DataFrame:
    """Increment readings older than their vessel's latest published reading and not published
    themselves; such readings get no lookback predecessor. Adds ``latest_published``."""
    latest = curated.groupBy("ship_name").agg(F.max("time_ts").alias("latest_published"))
    t = missing_as_null(F.col("time").cast("double"))
    rows = increments.select(
        strip_name("ship_name").alias("ship_name"),
        t.alias("time"),
        *[missing_as_null(F.col(c).cast("double")).alias(c) for c in MEASURES],
    )
    ts = micros_to_timestamp(epoch_micros("time"))
    rows = rows.filter((F.col("time") > 0) & ~F.col("time").isin(float("inf"))).withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
    late = rows.join(latest, "ship_name").filter(F.col("_ts") < F.col("latest_published"))
    keys = curated.select("ship_name", F.col("time_ts").alias("_ts"))
    return late.join(keys, ["ship_name", "_ts"], "left_anti").select("ship_name", "time", *MEASURES, "latest_published")


def compare_by_day(stored: DataFrame, rebuilt: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per day: readings of two curated tables that agree in position, speed and course, differ, or stand in one only."""
    keys = ["ship_name", "time_ts"]
    one, other = (t.select(*keys, F.struct(*MEASURES).alias(n)) for t, n in ((stored, "_a"), (rebuilt, "_b")))
    a, b = F.col("_a"), F.col("_b")
    agree = F.lit(True)
    for c in MEASURES:
        agree = agree & F.coalesce(F.abs(a[c] - b[c]) <= tolerance, a[c].isNull() & b[c].isNull())
    matched = a.isNotNull() & b.isNotNull()
    return one.join(other, keys, "full").groupBy(F.to_date("time_ts").alias("day")).agg(
        F.count_if(matched & agree).alias("same"),
        F.count_if(matched & ~agree).alias("different"),
        F.count_if(b.isNull()).alias("only_stored"),
        F.count_if(a.isNull()).alias("only_rebuilt"),
    )


def reading_outcomes(feed: DataFrame, curated: DataFrame, rejects: DataFrame, policy: QualityPolicy = DEFAULT_POLICY) -> DataFrame:
    """What a load makes of every raw reading: the feed's rows, repeats included, with ``outcome`` and ``dq_reason``.

    Outcomes: duplicate, already_published, already_rejected, rejected, merged (another reading of the same
    microsecond is kept) and published. Each stage reports the readings it still holds, and the last stage
    to report a reading decides, so no reading needs a number of its own.
    """
    raw = F.struct(*FEED_COLUMNS).alias("raw")
    single = materialize(dedup_most_complete(feed), "single")
    fresh = new_rows(single, curated)
    unseen = skip_logged_rejects(fresh, rejects, policy).withColumn("raw", raw)
    checked = materialize(apply_quality(unseen, policy, carry=("raw",)), "checked")
    clean = checked.filter(~F.col("rejected"))
    kept = clean.groupBy("ship_name", epoch_micros("time").alias("_us")).agg(F.min(F.struct(*FEED_COLUMNS[1:], "raw")).alias("_best"))
    stages = [
        ("duplicate", feed.select(raw)),
        ("already_published", single.select(raw)),
        ("already_rejected", fresh.select(raw)),
        ("rejected", checked.filter("rejected").select("raw", "dq_reason")),
        ("merged", clean.select("raw")),
        ("published", kept.select("_best.raw")),
    ]
    reports = None
    for i, (_, rows) in enumerate(stages):
        reason = F.col("dq_reason") if "dq_reason" in rows.columns else F.lit(None).cast("string")
        rows = rows.select("raw.*", F.struct(F.lit(i).alias("stage"), reason.alias("dq_reason")).alias("_at"))
        reports = rows if reports is None else reports.unionByName(rows)
    decided = reports.groupBy(*FEED_COLUMNS).agg(F.count_if(F.col("_at.stage") == 0).alias("_copies"), F.max("_at").alias("_at"))
    copies = decided.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    names = F.array(*[F.lit(name) for name, _ in stages])
    return copies.select(
        *FEED_COLUMNS,
        F.when(F.col("_copy") == 1, names[F.col("_at.stage")]).otherwise("duplicate").alias("outcome"),
        F.when(F.col("_copy") == 1, F.col("_at.dq_reason")).alias("dq_reason"),
    )


def threshold_impact(delta: DataFrame, thresholds: Sequence[tuple[float, float]]) -> DataFrame:
    """What a first load of deduplicated readings would do under other speed thresholds.

    One row per pair (greatest speed, greatest speed jump) with the counts of a run summary, the rejects that jump
    too far (``jump_rejects``) and the clean rows whose speed would be nulled (``nulled_speeds``). The readings are
    checked once for all pairs, and what the pairs make of them is stored as flags. A pair listed twice gives one row.
    """
    thresholds = sorted({(float(most), float(jump)) for most, jump in thresholds})
    jumps = sorted({jump for _, jump in thresholds})
    d = flag_readings(delta)
    others = reduce(Column.__or__, [F.col(FLAG + c) for c in REASON_CODES if c not in (*MEASURE_CODES, "sog_extreme_diff")])
    too_far = {jump: F.coalesce(F.col("sog_diff") > jump, F.lit(False)) for jump in jumps}
    clean = {jump: ~(others | too_far[jump]) for jump in jumps}
    nulled = lambda most, jump: clean[jump] & F.coalesce(~F.col("sog").between(0.0, most), F.lit(False))
    flags = {f"clean_{i}": clean[j] for i, j in enumerate(jumps)} | {f"far_{i}": too_far[j] for i, j in enumerate(jumps)}
    flags |= {f"nulled_{i}": nulled(*t) for i, t in enumerate(thresholds)}
    flagged = materialize(d.select("ship_name", epoch_micros("time").alias("us"), *[c.alias(n) for n, c in flags.items()]), "flagged")
    totals = flagged.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(n).alias(n) for n in flags])
    # Readings less than a microsecond apart are published once. Only this count needs the readings by key, and it needs no others' counts.
    accepted = [f"clean_{i}" for i in range(len(jumps))]
    keyed = flagged.filter(reduce(Column.__or__, map(F.col, accepted))).groupBy("ship_name", "us").agg(*[F.bool_or(c).alias(c) for c in accepted])
    published = keyed.agg(*[F.count_if(c).alias(c.replace("clean", "published")) for c in accepted])
    rows = []
    for i, (most, jump) in enumerate(thresholds):
        j = jumps.index(jump)
        rows.append(
            F.struct(
                F.lit(most).alias("sog_max"),
                F.lit(jump).alias("max_sog_diff"),
                F.col("rows").alias("delta_rows"),
                F.col(f"clean_{j}").alias("clean_rows"),
                (F.col("rows") - F.col(f"clean_{j}")).alias("rejected_rows"),
                F.col(f"published_{j}").alias("published_rows"),
                F.col(f"far_{j}").alias("jump_rejects"),
                F.col(f"nulled_{i}").alias("nulled_speeds"),
            )
        )
    return totals.crossJoin(published).select(F.inline(F.array(*rows)))
