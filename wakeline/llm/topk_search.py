"""Exact top-k inner-product search with MaxScore over shards of an inverted index.

Every dimension is a term; its postings are the components of the vectors. A query's terms are ordered
by their greatest possible contribution. Terms that together cannot reach the k-th best score so far are
non-essential: their postings are not traversed, only looked up for vectors that can still compete. The
k-th best score rises from shard to shard, and a shard whose terms are all non-essential is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors that one task searches; small tables are dealt to as many tasks as the cluster can use.
TASK_ROWS = 1 << 20
#: Non-essential terms looked up between two checks of which vectors still compete.
PROBE_TERMS = 4
#: Vectors and queries that are compared at once for a first floor.
FLOOR_ROWS, FLOOR_QUERIES = 2_048, 256


class Shard:
    """Postings of some vectors, given as rows of whole numbers.

    Vectors are dense, so the two postings of a dimension, gains and losses, lie in one array. Scores are
    exact as long as they stay below 2^53.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(rows.T, np.float64)
        self.highest, self.lowest = self.postings.max(axis=1, initial=0), self.postings.min(axis=1, initial=0)

    def first_floors(self, queries: np.ndarray, k: int, own_ids: np.ndarray) -> np.ndarray:
        """For each query the k-th best score among some vectors, which the k-th best of all cannot fall below."""
        floors = np.full(len(queries), -np.inf)
        some = slice(0, max(FLOOR_ROWS, 2 * k))
        if len(self.ids[some]) >= k:
            for at in range(0, len(queries), FLOOR_QUERIES):
                part = slice(at, at + FLOOR_QUERIES)
                scores = np.where(self.ids[some] == own_ids[part, None], -np.inf, queries[part] @ self.postings[:, some])
                floors[part] = np.partition(scores, -k, axis=1)[:, -k]
        return floors

    def search(self, query: np.ndarray, k: int, own_id: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own that reach ``floor``; ties go to the smaller id."""
        bounds = np.maximum(query * self.highest, query * self.lowest)
        order = np.argsort(bounds)
        reach = bounds[order].cumsum()
        light = int(np.searchsorted(reach, floor))  # so many terms together stay below the floor
        if light == len(order) and floor > 0:
            return self.ids[:0], np.zeros(0)
        scores = np.zeros(len(self.ids))
        for term in order[light:]:
            scores += query[term] * self.postings[term]
        alive = np.flatnonzero((scores + (reach[light - 1] if light else 0) >= floor) & (self.ids != own_id))
        scores = scores[alive]
        while light and len(alive):
            terms = order[max(0, light - PROBE_TERMS) : light]
            scores = scores + query[terms] @ self.postings[terms[:, None], alive]
            light -= len(terms)
            keep = scores + (reach[light - 1] if light else 0) >= floor
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[best]], scores[best]


def _matrix(cells: list, width: int) -> np.ndarray:
    out = np.zeros((len(cells), width), np.int64)
    for i, row in enumerate(cells):
        out[i, : len(row)] = row[:width]
    return out


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 8_192, query_rows: int = 16_384
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the greatest inner product for each query.

    Both tables hold (vec_id long, cells array<long>) without NULLs; a query never finds its own vec_id.
    Ties go to the smaller vec_id, fewer than k others give fewer rows, and missing trailing cells count
    as zero, so an empty vector scores zero. Vectors are dealt to tasks once. Queries are broadcast in
    blocks of about ``query_rows``; each task searches its vectors in shards of ``shard_rows``, and the k
    best of all tasks are merged.
    """
    spark = vectors.sparkSession
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("cells")).alias("width")).first()
    width = size["width"] or 0
    tasks = max(1, -(-size["rows"] // TASK_ROWS), min(-(-size["rows"] // shard_rows), 3 * spark.sparkContext.defaultParallelism))
    dealt = vectors.select("vec_id", "cells").repartition(tasks)

    def search(block: DataFrame) -> DataFrame:
        asked = block.select("vec_id", "cells").collect()
        ids = np.array([r["vec_id"] for r in asked], np.int64)
        shared = spark.sparkContext.broadcast((ids, _matrix([r["cells"] for r in asked], width).astype(np.float64)))

        def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            query_ids, rows = shared.value
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
            floors = None
            for b in batches:
                for at in range(0, len(b), shard_rows):
                    part = b[at : at + shard_rows]
                    shard = Shard(part["vec_id"].to_numpy(), _matrix(part["cells"].tolist(), width))
                    floors = shard.first_floors(rows, k, query_ids) if floors is None else floors
                    for i, (own_id, query) in enumerate(zip(query_ids, rows)):
                        known, scores = best[i]
                        found, more = shard.search(query, k, own_id, floors[i])
                        if len(found):
                            known, scores = np.append(known, found), np.append(scores, more)
                            order = np.lexsort((known, -scores))[:k]
                            best[i] = known[order], scores[order]
                            if len(order) == k:
                                floors[i] = max(floors[i], scores[order[-1]])
            if len(query_ids):
                found, scores = (np.concatenate(v) for v in zip(*best))
                query_id = query_ids.repeat([len(b[0]) for b in best])
                yield pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores.astype(np.int64)})

        return dealt.mapInPandas(best_of_task, "query_id long, vec_id long, score long")

    blocks = max(1, -(-queries.count() // query_rows))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    best = search(queries.where(number == 0))
    for n in range(1, blocks):
        best = best.union(search(queries.where(number == n)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
