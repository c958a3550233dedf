"""Sharding by a k-d tree over document metadata, cut at weighted medians."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.numbering import number_rows
from wakeline.session import discard, materialize

#: Steps along a dimension, and hash steps that order documents of one step.
STEPS, TIES = 1024, 64
#: A step that holds less than this share of a leaf is not divided, which keeps equal texts together.
WHOLE = 0.01


def text_bytes(text: str = "text") -> Column:
    """Bytes a document takes: its UTF-8 length (NULL: none) and one for the end mark."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def metadata_dimensions() -> dict[str, Column]:
    """Length, language and bytes per character: equal texts have equal values, so they stay together."""
    return {
        "length": F.log2(text_bytes().cast("double")),
        "language": F.coalesce(F.crc32("lang") / 2.0**32, F.lit(-1.0)),
        "density": text_bytes() / (F.coalesce(F.char_length("text"), F.lit(0)) + 1.0),
    }


def shards_for(docs: DataFrame, target_bytes: int) -> int:
    """Number of leaves whose size comes to about ``target_bytes`` each."""
    total = docs.agg(F.sum(text_bytes())).first()[0] or 0
    return max(1, -(-total // target_bytes))


def shard_documents(docs: DataFrame, shards: int, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document; shards hold nearly equal bytes.

    A tree node that stands for several shards is cut along its widest dimension, measured against the
    whole table's width, where the bytes divide as its shards do. Cuts come from sums over steps of a
    dimension, so no task sees all rows of a node. Copies of one text stay together unless they weigh
    over ``WHOLE`` of a shard; then a hash of doc_id divides them. ``slot`` numbers each shard from 0.
    NULL metadata sorts first. With fewer documents than shards, some shards stay empty.
    """
    dims = dimensions or metadata_dimensions()
    at = [f"_d{i}" for i in range(len(dims))]
    base = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("text"), F.lit(TIES)).cast("int").alias("_tie"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(a) for a, c in zip(at, dims.values())],
        F.lit(0).alias("shard"),
        F.lit(shards).alias("_leaves"),
    )
    base = materialize(base, "metadata")
    ends = base.agg(*[F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in at]).first()
    # Every dimension runs from 0 to 1 over the whole table.
    spans = {a: (ends[a]["low"], ends[a]["high"]) for a in at}
    scaled = [((F.col(a) - low) / (high - low) if low is not None and high > low else F.lit(0.0)).alias(a) for a, (low, high) in spans.items()]
    rows = base.select("doc_id", "size", "text_crc32", "_tie", *scaled, "shard", "_leaves")
    level = shards
    while level > 1:
        last, rows = rows, materialize(_cut(rows, at), "shards")
        discard(last, base)
        level = -(-level // 2)
    return number_rows(rows.select("doc_id", "size", "text_crc32", "shard"), ["shard"], F.col("doc_id"), "slot")


def _cut(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Divides every node that stands for more than one shard; ``shard`` is a node's first shard."""
    open_rows = rows.where("_leaves > 1")
    width = [F.max(d) - F.min(d) for d in dims]
    nodes = open_rows.groupBy("shard").agg(
        F.sum("size").alias("_bytes"), *[F.min(d).alias(f"{d}_from") for d in dims], F.array(*width).alias("_widths")
    )
    nodes = nodes.withColumn("_pick", F.array_position("_widths", F.array_max("_widths")).cast("int"))
    nodes = nodes.select(
        "shard", "_bytes", "_pick", F.array_max("_widths").alias("_width"),
        F.element_at(F.array(*[f"{d}_from" for d in dims]), F.col("_pick")).alias("_from"),
    )
    value = F.element_at(F.array(*dims), F.col("_pick"))
    step = F.when(F.col("_width") > 0, F.floor((value - F.col("_from")) / F.col("_width") * (STEPS - 1))).otherwise(0)
    placed = rows.join(nodes, "shard", "left").withColumn("_step", (step * TIES + F.col("_tie")).cast("long"))
    left = F.floor(F.col("_leaves") / 2).cast("int")
    cuts = _crossing(placed.where("_leaves > 1"), "_step", F.first("_bytes") * F.first(left) / F.first("_leaves"))
    met = placed.join(cuts, "shard", "left").withColumn(
        "_fine", F.shiftrightunsigned(F.xxhash64(F.lit("divide"), "doc_id"), 52)
    )
    # The step that a cut falls into goes to the nearer side, or is cut again along a hash of doc_id.
    on_edge, heavy = F.col("_step") == F.col("_edge"), F.col("_weight") >= WHOLE * F.col("_bytes") / F.col("_leaves")
    again = _crossing(met.where(on_edge & heavy), "_fine", F.first("_missing"))
    again = again.select("shard", *[F.col(c).alias(f"{c}_2") for c in ("_edge", "_weight", "_missing")])
    nearer = lambda missing, weight: F.col(missing) * 2 >= F.col(weight)
    inner = F.when(heavy, (F.col("_fine") < F.col("_edge_2")) | ((F.col("_fine") == F.col("_edge_2")) & nearer("_missing_2", "_weight_2")))
    goes_left = (F.col("_step") < F.col("_edge")) | (on_edge & inner.otherwise(nearer("_missing", "_weight")))
    opened = F.col("_leaves") > 1
    return met.join(again, "shard", "left").select(
        "doc_id", "size", "text_crc32", "_tie", *dims,
        F.when(opened & ~goes_left, F.col("shard") + left).otherwise(F.col("shard")).alias("shard"),
        F.when(~opened, F.col("_leaves")).when(goes_left, left).otherwise(F.col("_leaves") - left).alias("_leaves"),
    )


def _crossing(rows: DataFrame, step: str, goal: Column) -> DataFrame:
    """For each node the step in which the bytes so far reach the goal, its weight and what it still has to give."""
    goals = rows.groupBy("shard").agg(goal.alias("_goal"))
    sums = rows.groupBy("shard", F.col(step).alias("_edge")).agg(F.sum("size").alias("_weight"))
    order = Window.partitionBy("shard").orderBy("_edge")
    sums = sums.withColumn("_upto", F.sum("_weight").over(order)).join(goals, "shard")
    return sums.where("_upto >= _goal AND _upto - _weight < _goal").select(
        "shard", "_edge", "_weight", (F.col("_goal") - F.col("_upto") + F.col("_weight")).alias("_missing")
    )
