"""Gapless row numbers for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_LOG2 = 10


def number_rows(rows: DataFrame, group: list[str], order: Column, name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each group, in an order drawn from a hash of ``order``.

    A group is cut into up to 1,024 ranges of the hash; each is numbered on its own and shifted by the
    rows before it, so no task has to sort a whole group. Group columns must not be NULL.
    """
    keyed = rows.withColumn("_hash", F.xxhash64(order))
    keyed = keyed.withColumn("_range", F.shiftrightunsigned("_hash", 64 - BUCKETS_LOG2).cast("int"))
    sizes = keyed.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_range").orderBy("_hash")
    return (
        keyed.withColumn("_at", F.row_number().over(inside) - 1)
        .join(sizes, [*group, "_range"])
        .withColumn(name, F.col("_before") + F.col("_at"))
        .drop("_hash", "_range", "_before", "_at")
    )
