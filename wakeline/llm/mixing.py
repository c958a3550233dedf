"""Mixing sources to target weights: budgets in words, met by fitting document lengths to them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.numbering import number_rows
from wakeline.session import materialize

#: Words of a budget that are left for the exact fit once longer documents have filled the rest.
FIT_WORDS = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``source_no`` and ``target`` to a table (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn. Together they get ``share`` of
    all words, by weight; none gets more than ``most`` times its size, and what it leaves goes to the
    others by weight until nobody is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    named = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    named = named.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    # Sources fill up in order of cap to weight; the rest shares what the full ones leave.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    upto = lambda c: F.coalesce(F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(whole) * float(share) - upto("cap")
    level = left / (F.sum("weight").over(whole) - upto("weight"))
    rated = named.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    shared = F.max("level").over(whole)  # the level at the first source that does not fill up
    return rated.withColumn("target", F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))).drop("weight", "cap", "level")


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words sum up to ``budget``, or just below.

    First the same share of every length, then long documents while over ``FIT_WORDS`` are missing, then
    a bounded knapsack over reachable sums for what remains.
    """
    total = int(lengths @ counts)
    if budget <= 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = counts * budget // total
    rest = budget - int(lengths @ taken)
    for i in np.argsort(-lengths):
        if lengths[i] > 0 and rest - FIT_WORDS >= lengths[i]:
            more = min(int(counts[i] - taken[i]), (rest - FIT_WORDS) // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
    # Bit s of ``sums`` tells whether s words can be reached with the items so far.
    sums, steps, mask = 1, [], (1 << (rest + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= rest) & (taken < counts)):
        spare, batch = min(int(counts[i] - taken[i]), rest // int(lengths[i])), 1
        while spare and not sums >> rest & 1:
            n = min(batch, spare)
            steps.append((sums, i, n))
            sums |= sums << (n * int(lengths[i])) & mask
            spare, batch = spare - n, batch * 2
    at = sums.bit_length() - 1
    for before, i, n in reversed(steps):
        if not before >> at & 1:
            taken[i] += n
            at -= n * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 7
) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for every document of the mix's input.

    ``size`` is the number of words between ASCII white space (NULL: 0) and ``copies`` how often the
    document is in the mix, at most ``most`` times. Every source's words come within a few of its
    target. Where a source needs only some documents of a length, a seeded hash of doc_id picks them,
    so reruns agree.
    Documents without words are picked like those of any other length.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words.alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    named = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target"
    )

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")  # the fit depends on their order, and a shuffle keeps none
        own, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        every = min(most, int(target // own)) if own else 1
        budget = round(target - every * own) if every < most else 0
        some = fit_budget(lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64), budget)
        return lengths[["source_no", "size"]].assign(every=every, some=some)

    # One row per length of a source: bounded by its longest document, not by its number of documents.
    lengths = named.groupBy("source_no", "size").agg(
        F.count(F.lit(1)).alias("n"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    quotas = lengths.groupBy("source_no").applyInPandas(plan, "source_no int, size long, every int, some long")
    drawn = number_rows(named, ["source_no", "size"], F.struct(F.lit(seed), "doc_id"), "draw")
    return drawn.join(quotas, ["source_no", "size"]).select(
        "doc_id", "size", "source_size", "target", (F.col("every") + (F.col("draw") < F.col("some")).cast("int")).alias("copies")
    )
