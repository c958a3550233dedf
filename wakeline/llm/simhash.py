"""SimHash near-duplicate detection: fingerprints compared exactly, tile by tile.

A fingerprint is a 64-bit vote over the hashes of a document's word shingles. Two fingerprints can
differ in at most ``radius`` bits only if the population counts of their parts differ by at most
``radius`` in total, so fingerprints are laid out in tiles by those counts and only tile pairs
within that reach are compared, with exclusive-or and bit counts over whole numpy blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.components import connected_components
from wakeline.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a whole text as an unsigned 64-bit integer; no words give 0.

    A-Z are lower-cased, words are runs of anything but ASCII white space, shingles count as often as
    they occur, and a text shorter than one shingle is hashed as a whole. A bit is set if more than
    half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], seed) for i, j in zip(first, last)), np.uint64, len(first))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp) for every document; ``fp`` holds the 64 bits as a signed long."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.array([fingerprint(t, shingle_words, seed) for t in b["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "fp": fp.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        score, "doc_id long, fp long"
    )


def near_links(codes: DataFrame, radius: int = 2, parts: int = 2, tile_rows: int = 65_536) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Every pair within the radius is found. Of the links inside one tile pair only a spanning forest
    is returned, so a dense cloud of near copies gives about as many links as members. ``parts`` is
    the number of equal bit ranges whose population counts place a fingerprint; more parts skip more
    tile pairs and copy each fingerprint more often (2 suits up to some 10^8 texts). Tiles over
    ``tile_rows`` are split, and each piece meets each piece.
    """
    width = BITS // parts
    counts = [
        F.bit_count(F.shiftrightunsigned("fp", width * i).bitwiseAND(F.lit((1 << width) - 1))).cast("int") for i in range(parts)
    ]
    placed = codes.select("fp", F.array(*counts).alias("tile"))
    pieces = placed.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("pieces"))
    # A tile meets itself and the neighbours that follow it, so each pair of tiles meets once.
    steps = [s for s in product(range(-radius, radius + 1), repeat=parts) if sum(map(abs, s)) <= radius and s >= (0,) * parts]
    moved = lambda sign: F.explode(
        F.array(*[F.struct(F.array(*[F.col("tile")[i] + sign * d for i, d in enumerate(s)]).alias("other"), F.lit(any(s)).alias("apart")) for s in steps])
    )
    other = pieces.select(F.col("tile").alias("other"), F.col("pieces").alias("other_pieces"))
    cut = placed.join(pieces, "tile").withColumn("piece", F.pmod(F.xxhash64("fp"), "pieces").cast("int"))

    def side(sign: int, left: bool) -> DataFrame:
        met = cut.select("fp", "tile", "piece", moved(sign).alias("to")).select("fp", "tile", "piece", "to.*")
        met = met.join(other, "other").withColumn("other_piece", F.explode(F.sequence(F.lit(0), F.col("other_pieces") - 1)))
        own, far = F.struct("tile", "piece"), F.struct(F.col("other").alias("tile"), F.col("other_piece").alias("piece"))
        if left:  # within one tile a piece meets itself and those after it
            met = met.where("apart OR piece <= other_piece")
            return met.select("fp", F.lit(0).cast("byte").alias("side"), F.xxhash64(own, far).alias("pair"))
        met = met.where("apart OR piece > other_piece")
        return met.select("fp", F.lit(1).cast("byte").alias("side"), F.xxhash64(far, own).alias("pair"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        fp, right = rows["fp"].to_numpy(np.int64).view(np.uint64), rows["side"].to_numpy() == 1
        one = fp[~right]
        return pd.DataFrame(_forest(one, fp[right] if right.any() else one, radius), columns=["a", "b"])

    return side(1, True).union(side(-1, False)).groupBy("pair").applyInPandas(compare, "a long, b long")


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links between ``left`` and ``right`` within the radius that join what was not yet joined."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    step = max(1, (1 << 21) // max(1, len(right)))
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= radius
        i, j = np.divmod(np.flatnonzero(near), len(right))
        a, b = left[at + i].view(np.int64), right[j].view(np.int64)
        for x, y in zip(a[a != b].tolist(), b[a != b].tolist()):
            if (p := root(x)) != (q := root(y)):
                parent[max(p, q)] = min(p, q)
                kept.append((x, y))
    return np.array(kept, np.int64).reshape(-1, 2)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. NULL and blank texts have
    fingerprint zero and are linked like any other. Copies share one fingerprint and are compared once.
    """
    coded = materialize(fingerprints(docs, shingle_words, seed), "fingerprints")
    first = coded.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_links(first.select("fp"), radius))
    named = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fp", "component_id")
    return coded.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
