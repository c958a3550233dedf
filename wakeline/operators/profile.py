"""Profiling and audit of feeds and tables: counts, summaries, box-plot figures and outlier flags."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import epoch_micros_of_timestamp, missing_as_null
from wakeline.functions.quantiles import DEFAULT_ACCURACY, exact_quantiles, join_per_key
from wakeline.functions.tracks import DEFAULT_BUCKET_SECONDS, resolve_bucket_seconds, time_bucket, with_previous
from wakeline.schemas import FEED_COLUMNS, MEASURES
from wakeline.session import materialize

SUMMARY_COLUMNS = ("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def table_counts(curated: DataFrame, rejects: DataFrame) -> DataFrame:
    """One row: ``curated_rows`` and ``reject_rows``, repeated rows counted each time (one pass, no join)."""
    tagged = curated.select(F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(rejects.select(F.lit(0).alias("c"), F.lit(1).alias("r")))
    return tagged.agg(F.sum("c").cast("bigint").alias("curated_rows"), F.sum("r").cast("bigint").alias("reject_rows")).select(
        F.coalesce("curated_rows", F.lit(0).cast("bigint")).alias("curated_rows"),
        F.coalesce("reject_rows", F.lit(0).cast("bigint")).alias("reject_rows"),
    )


def duplicate_keys(table: DataFrame, keys: Sequence[str] = ("ship_name", "time_ts")) -> DataFrame:
    """One row: the number of distinct keys occurring in two or more rows (NULL is a key value)."""
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).alias("duplicate_keys"))


def null_audit(table: DataFrame, columns: Sequence[str] = ("ship_name", "time_ts", "elt_published_at")) -> DataFrame:
    """One row per required column with the number of rows where it is NULL."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")


def curated_audit(curated: DataFrame) -> DataFrame:
    """One-row health check of a curated table: rows, duplicate keys, missing required values,
    bad positions, out-of-range measures and out-of-range turns. All but ``rows`` are 0 on a
    correctly published table. One shuffle: per-key partial counts, then a global sum.
    """
    lat, lon, sog, cog, rot = (F.col(c) for c in ("lat", "lon", "sog", "cog", "rot"))
    missing = F.col("ship_name").isNull() | F.col("time_ts").isNull() | F.col("elt_published_at").isNull()
    bad_position = (
        lat.isNull() | (lat < -90) | (lat > 90) | lon.isNull() | (lon < -180) | (lon > 180) | ((lat == 0) & (lon == 0))
    )
    bad_measure = (sog.isNotNull() & ((sog < 0) | (sog > 100))) | (cog.isNotNull() & ((cog < 0) | (cog > 360)))
    bad_rot = rot.isNotNull() & ((rot < -180) | (rot >= 180))
    per_key = curated.groupBy("ship_name", "time_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_required"),
        F.count_if(F.coalesce(bad_position, F.lit(True))).alias("bad_position"),
        F.count_if(F.coalesce(bad_measure, F.lit(False))).alias("bad_measure"),
        F.count_if(F.coalesce(bad_rot, F.lit(False))).alias("bad_rot"),
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("missing_required", "bad_position", "bad_measure", "bad_rot")],
    )


def _long_values(df: DataFrame, columns: Sequence[str], as_micros: Sequence[str] = ()) -> DataFrame:
    """(column_name, value) for every non-missing value of the columns; timestamps as microseconds."""
    cols = []
    for c in columns:
        v = epoch_micros_of_timestamp(c).cast("double") if c in as_micros else missing_as_null(F.col(c).cast("double"))
        cols.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
    return df.select(F.explode(F.array(*cols)).alias("_kv")).select("_kv.column_name", "_kv.value").filter(F.col("value").isNotNull())


def describe_columns(
    df: DataFrame,
    columns: Sequence[str],
    as_micros: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row per column: count, mean, sample std, min, exact quartiles (linear interpolation) and max
    over values that are neither NULL nor NaN. Timestamps listed in ``as_micros`` are summarised as
    microseconds since 1970-01-01 and get a NULL std. A column without values has count 0.
    """
    long = _long_values(df, columns, as_micros)
    moments = [
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    ]
    stats = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy, extra_aggs=moments)
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(stats.withColumnRenamed("n", "count"), "column_name", "left")
    micro = F.col("column_name").isin(list(as_micros)) if as_micros else F.lit(False)
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(micro, F.lit(None).cast("double")).otherwise(F.col("std")).alias("std"),
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def approx_describe_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 1000) -> DataFrame:
    """As ``describe_columns`` with approximate quartiles, all in one aggregation pass.

    Each quartile is an actual value whose rank is within ``count / accuracy`` of the exact rank.
    """
    long = _long_values(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def _feature_values(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """(key, feature, value) for every non-missing feature value of rows with a non-NULL key."""
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), missing_as_null(F.col(f).cast("double")).alias("value")) for f in features])
    return (
        df.filter(F.col(key).isNotNull())
        .select(key, F.explode(arr).alias("_fv"))
        .select(key, "_fv.feature", "_fv.value")
        .filter(F.col("value").isNotNull())
    )


def quartiles(df: DataFrame, key: str, features: Sequence[str], approximate: bool = False, accuracy: int | None = None) -> DataFrame:
    """Per (key, feature): n, q1, median, q3 over non-missing values; exact unless ``approximate``."""
    long = _feature_values(df, key, features)
    if approximate:
        return long.groupBy(key, "feature").agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy or 1000).alias("_q"),
        ).select(key, "feature", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return exact_quantiles(long, [key, "feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], accuracy or DEFAULT_ACCURACY)


def _of_vessels(df: DataFrame, key: str, vessels: Sequence[str] | None) -> DataFrame:
    """The rows of the listed keys, compared raw; all rows if no list is given."""
    return df if vessels is None else df.filter(F.col(key).isin(list(vessels)))


def box_stats(
    df: DataFrame, key: str = "ship_name", features: Sequence[str] = MEASURES, k: float = 1.5, vessels: Sequence[str] | None = None
) -> DataFrame:
    """Box-plot figures per (key, feature): n, quartiles, whiskers (extreme values within
    ``[q1 - k IQR, q3 + k IQR]``) and the number of outliers strictly outside. Keys are compared raw.
    ``vessels`` lists the keys to cover (default: all).
    """
    long = _feature_values(_of_vessels(df, key, vessels), key, features)
    q = exact_quantiles(long, [key, "feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    lo = F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    figures = join_per_key(long, q, [key, "feature"]).groupBy(key, "feature").agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(figures, [key, "feature"]).select(
        key, "feature", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def _fence_flag(value: Column, q1: Column, q3: Column, k: float) -> Column:
    iqr = q3 - q1
    return F.coalesce((value < q1 - F.lit(k) * iqr) | (value > q3 + F.lit(k) * iqr), F.lit(False))


def _fences(q: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """One row per key with the quartiles of each feature as ``_<feature>``."""
    wide = q.groupBy(key).pivot("feature", list(features)).agg(F.first(F.struct("q1", "q3")))
    return wide.select(key, *[F.col(f).alias(f"_{f}") for f in features])


def iqr_flags(df: DataFrame, key: str = "ship_name", features: Sequence[str] = MEASURES, k: float = 1.5) -> DataFrame:
    """Flags each feature value strictly outside its key's fences ``[q1 - k IQR, q3 + k IQR]``.

    Rows with a NULL key are left out; missing values are never flagged. Output: key, time, the
    features and one ``<feature>_odd`` flag per feature.
    """
    rows = df.filter(F.col(key).isNotNull())
    q = quartiles(rows, key, features)
    wide = _fences(q, key, features)
    return join_per_key(rows, wide, [key], "left").select(
        key,
        "time",
        *[F.col(f).cast("double").alias(f) for f in features],
        *[_fence_flag(missing_as_null(F.col(f).cast("double")), F.col(f"_{f}.q1"), F.col(f"_{f}.q3"), k).alias(f"{f}_odd") for f in features],
    )


def consecutive_diffs(
    df: DataFrame,
    key: str = "ship_name",
    features: Sequence[str] = MEASURES,
    time_col: str = "time",
    bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Signed step of each feature and the time gap from the previous row of the same raw key.

    Rows are ordered by time (NULLS LAST), then the features ascending. A step is NULL on a key's
    first row, when either value is NULL or NaN, and on rows with a NULL key. Course is not wrapped.
    """
    cols = [time_col, *features]
    bucket_seconds = resolve_bucket_seconds(df, key, time_col, bucket_seconds)
    d = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    d = with_previous(d, key=key, order=cols, values=cols, bucket=time_bucket(time_col, bucket_seconds))
    named = F.col(key).isNotNull()

    def step(c: str) -> Column:
        return F.when(named, missing_as_null(F.col(c)) - missing_as_null(F.col(f"prev_{c}")))

    return d.select(
        key,
        *[F.col(c) for c in cols],
        *[step(f).alias(f"{f}_diff") for f in features],
        step(time_col).alias(f"{time_col}_diff_sec" if time_col == "time" else f"{time_col}_diff"),
    )


def iqr_anomalies(
    df: DataFrame,
    key: str = "ship_name",
    features: Sequence[str] = MEASURES,
    k: float = 1.5,
    approximate: bool = False,
    accuracy: int | None = None,
    vessels: Sequence[str] | None = None,
) -> DataFrame:
    """Rows whose absolute step of some feature, or whose time gap, is an IQR outlier for their key.

    Fences are two-sided, so unusually small steps are flagged too. Output: key, time, features,
    ``<f>_diff``, ``time_diff_sec``, then ``<f>_diff_abs_odd`` and ``time_diff_sec_odd`` (exact
    quartiles unless ``approximate``). ``vessels`` lists the keys to cover (default: all).

    The steps are written once: the quartiles and the flags both need them.
    """
    diffs = consecutive_diffs(_of_vessels(df, key, vessels).filter(F.col(key).isNotNull()), key, features)
    quantities = [f"{f}_diff_abs" for f in features] + ["time_diff_sec"]
    with_abs = materialize(diffs.select("*", *[F.abs(F.col(f"{f}_diff")).alias(f"{f}_diff_abs") for f in features]), "steps")
    q = quartiles(with_abs, key, quantities, approximate=approximate, accuracy=accuracy)
    flags = [_fence_flag(F.col(c), F.col(f"_{c}.q1"), F.col(f"_{c}.q3"), k).alias(f"{c}_odd") for c in quantities]
    out = join_per_key(with_abs, _fences(q, key, quantities), [key], "left").select(
        key, "time", *features, *[f"{f}_diff" for f in features], "time_diff_sec", *flags
    )
    any_flag = F.lit(False)
    for c in quantities:
        any_flag = any_flag | F.col(f"{c}_odd")
    return out.filter(any_flag)


def busiest_keys(df: DataFrame, n: int, key: str = "ship_name") -> list[str]:
    """The ``n`` keys with most rows, ties to the smaller key; compared raw, NULL left out."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    return [r[0] for r in counts.orderBy(F.desc("count"), key).limit(n).collect()]


def compare_feeds(feeds: dict[str, DataFrame], features: Sequence[str] = MEASURES, vessels: Sequence[str] | None = None) -> DataFrame:
    """Box-plot figures and number of unusual steps of each feature and listed vessel (default: all) in each feed."""
    parts = []
    for name, rows in feeds.items():
        odd = iqr_anomalies(rows, features=features, vessels=vessels).groupBy("ship_name").agg(*[F.count_if(f"{f}_diff_abs_odd").alias(f) for f in features])
        odd = odd.unpivot(["ship_name"], list(features), "feature", "odd_steps")
        figures = box_stats(rows, features=features, vessels=vessels).join(odd, ["ship_name", "feature"], "left")
        parts.append(figures.select(F.lit(name).alias("feed"), "*").fillna(0, ["odd_steps"]))
    return reduce(DataFrame.unionByName, parts)


def order_by_track(df: DataFrame) -> DataFrame:
    """Rows in track order: vessel, time, then lat, lon, sog, cog, all ascending with NULLS LAST.

    A global sort: Spark range-partitions the rows, so the ordering is distributed.
    """
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in FEED_COLUMNS])


def latest_rows(df: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k: each task keeps n rows)."""
    return df.orderBy(*order).limit(n)

