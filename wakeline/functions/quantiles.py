"""Exact, linearly interpolated quantiles per group without gathering a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in memory, which fails for a group
holding a large share of the rows. Here a mergeable sketch (``percentile_approx``) first brackets
each wanted order statistic in a narrow value band; only the band's distinct values (about
``8 n / accuracy`` of them) are ranked exactly, with the count of values below the band as offset.
Groups smaller than ``4 * accuracy`` values use a single band holding the whole group, which is
exact and bounded by that size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
#: Parts into which the rows of every key are cut when they meet a table with one row per key.
SPREAD = 32


def join_per_key(rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins rows with a table of one row per key, whose rows are repeated ``SPREAD`` times.

    Rows of one key are dealt over as many tasks by a hash of their values, so a key that holds a large share of all
    rows does not end up in one task if Spark has to shuffle them.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))
    copies = table.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return rows.withColumn("_part", part).join(copies, [*keys, "_part"], how).drop("_part")


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Per group: ``n`` (count of non-null values) and one column per name in ``names`` holding the
    quantile at the matching probability, interpolated linearly between order statistics
    (``(n - 1) * p``), as ``percentile`` and pandas compute them. NULL values are ignored; the caller
    removes NaN. Groups without values are absent. ``extra_aggs`` (over column ``_v``) are computed
    in the same first pass and returned too.

    Passes: (1) count, sketch and extra aggregates per group; (2) one join of the distinct values with their
    group's bands, exploded into (band, value) entries, where values below a band become a single
    NULL entry that carries the offset; (3) a running count per band gives each distinct value its
    positions, and the wanted positions are picked.
    """
    groups = list(groups)
    eps = 4.0 / accuracy
    probes = sorted({p for p in probs} | {max(0.0, p - eps) for p in probs} | {min(1.0, p + eps) for p in probs})
    pos = {p: i for i, p in enumerate(probes)}
    d = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    stats = d.groupBy(*groups).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", probes, accuracy).alias("_pa"),
        *extra_aggs,
    )
    extra_names = [c for c in stats.columns if c not in (*groups, "_n", "_pa")]
    small = F.col("_n") < 4 * accuracy
    whole = F.array(F.struct(F.lit(0).alias("band"), F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi")))
    per_prob = F.array(
        *[
            F.struct(
                F.lit(i).alias("band"),
                F.col("_pa")[pos[max(0.0, p - eps)]].alias("lo"),
                F.col("_pa")[pos[min(1.0, p + eps)]].alias("hi"),
            )
            for i, p in enumerate(probs)
        ]
    )
    bands = stats.select(*groups, "_n", F.when(small, whole).otherwise(per_prob).alias("_bands"))
    v = F.col("_v")
    entries = F.filter(
        F.transform(
            "_bands",
            lambda b: F.when(v < b["lo"], F.struct(b["band"].alias("band"), F.lit(None).cast("double").alias("v"))).when(
                v <= b["hi"], F.struct(b["band"].alias("band"), v.alias("v"))
            ),
        ),
        lambda e: e.isNotNull(),
    )
    distinct = d.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_times"))
    tagged = join_per_key(distinct, bands, groups).select(*groups, "_n", "_times", F.explode(entries).alias("_e"))
    counted = tagged.groupBy(*groups, "_n", F.col("_e.band").alias("_band"), F.col("_e.v").alias("_bv")).agg(F.sum("_times").alias("_c"))
    w = Window.partitionBy(*groups, "_band").orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_cum", F.sum("_c").over(w)).filter(F.col("_bv").isNotNull())
    # For each probability p: positions k0 = floor((n-1)p), k1 = ceil((n-1)p); a band value covers
    # positions [cum - c, cum - 1] (the NULL entry of values below the band counts first).
    picks = []
    for i, p in enumerate(probs):
        band_i = F.when(F.col("_n") < 4 * accuracy, F.lit(0)).otherwise(F.lit(i))
        h = (F.col("_n") - 1) * F.lit(float(p))
        k0, k1 = F.floor(h), F.ceil(h)
        first_pos = F.col("_cum") - F.col("_c")
        last_pos = F.col("_cum") - 1
        hit0 = (F.col("_band") == band_i) & (first_pos <= k0) & (k0 <= last_pos)
        hit1 = (F.col("_band") == band_i) & (first_pos <= k1) & (k1 <= last_pos)
        picks += [F.max(F.when(hit0, F.col("_bv"))).alias(f"_a{i}"), F.max(F.when(hit1, F.col("_bv"))).alias(f"_b{i}")]
        picks += [F.first(h - k0, ignorenulls=True).alias(f"_f{i}")]
    out = ranked.groupBy(*groups).agg(F.first("_n").alias("n"), *picks)
    out = out.select(
        *groups,
        "n",
        *[(F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(name) for i, name in enumerate(names)],
    )
    if extra_names:
        out = out.join(stats.select(*groups, *extra_names), groups)
    return out
