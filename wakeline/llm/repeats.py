"""Removal of long byte strings that occur more than once, found with merged Burrows-Wheeler transforms.

Equal strings of ``SPAN`` bytes have the same smallest gram hash, so text around a hash that occurs only
once is left out, and the rest is dealt by that hash: equal strings always meet in one task. Text around a
very common gram is divided once more by what its neighbouring strings share. In each task the
pieces are cut into shards, every shard gets a Burrows-Wheeler transform, and the transforms are merged by
refining their interleaving symbol by symbol; suffixes are never sorted again across shards. Places that
are still in one interval after ``SPAN`` bytes start the same string.

A symbol is a word of 40 bytes and a suffix continues 40 bytes on, so five refinements cover 200 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import materialize

SPAN = 200
GRAM = 32
WORD = 40
SHARD_BYTES = 1 << 19
#: Text that one task merges; the number of tasks grows with the text.
TASK_BYTES = 1 << 20
#: Different pieces around one gram above which they are divided further.
CROWD = 4_096
#: Neighbouring windows that stay together then; the text they share tells where they go.
BAND = 16
#: Documents whose pieces are handed back at once.
CUT_DOCS = 500


def _gram_hashes(data: bytes) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position."""
    h, size = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) ^ h[size:] * np.uint64(0xC2B2AE3D27D4EB4F)
        h ^= h >> np.uint64(29)
        size *= 2
    return h


def window_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code, start, n, again) of each run of ``SPAN``-byte windows that share their smallest gram hash.

    ``again`` tells whether a gram with that hash stands in the text more than once.
    """
    if len(data) < SPAN:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.bool_)
    h = _gram_hashes(data)
    low, size, width = h, 1, SPAN - GRAM + 1
    while size * 2 <= width:
        low, size = np.minimum(low[:-size], low[size:]), size * 2
    low = np.minimum(low[: len(data) - SPAN + 1], low[width - size :])
    start = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    ordered = np.sort(h)
    again = np.isin(low[start], ordered[1:][ordered[1:] == ordered[:-1]])
    return low[start].view(np.int64), start, np.diff(np.append(start, len(low))), again


def divided(piece: bytes, code: int) -> list[tuple[int, int, bytes]]:
    """(code, start, part): a piece whose windows all have the smallest gram hash ``code``, in finer groups.

    The windows that hold their first such gram at nearly the same distance share most of their text, and
    its hash is the new code. Equal windows have equal distances and equal text, so they still meet.
    """
    grams = np.flatnonzero(_gram_hashes(piece).view(np.int64) == code)
    windows = np.arange(len(piece) - SPAN + 1)
    gram = grams[np.searchsorted(grams, windows)]
    band = (gram - windows) // BAND
    starts = np.flatnonzero((np.diff(gram, prepend=-1) != 0) | (np.diff(band, prepend=-1) != 0))
    parts = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(windows)]):
        last = int(gram[start] - band[start] * BAND)  # where the last window of a whole band starts
        shared = piece[last : last - BAND + 1 + SPAN]
        finer = xxhash.xxh64_intdigest(shared, int(band[start]))
        parts.append((finer - (finer >> 63 << 64), start, piece[start : end + SPAN - 1]))
    return parts


def _sorted_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of pairs of non-negative numbers that fit 64 bits together, and where in it a new pair begins."""
    places, width = len(high).bit_length(), int(low.max(initial=0)).bit_length()
    keys = high.astype(np.uint64) << np.uint64(width) | low.astype(np.uint64)
    if int(high.max(initial=0)).bit_length() + width + places <= 64:
        # Sorting keys that carry their place is several times as fast as sorting places by key.
        packed = np.sort(keys << np.uint64(places) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (packed & np.uint64((1 << places) - 1)).astype(np.int64), packed >> np.uint64(places)
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.concatenate((keys[:1] != keys[:1], keys[1:] != keys[:-1]))


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Numbers the distinct pairs in ascending order."""
    order, fresh = _sorted_pairs(high, low)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = fresh.cumsum()
    return ranks


def _word_ranks(data: np.ndarray, n: int) -> np.ndarray:
    """Rank of the ``WORD`` bytes from each of the first n positions, by way of 5, 10 and 20 bytes."""
    wide, size = np.zeros(len(data) - 4, np.int64), 5
    for at in range(size):
        wide = wide << 8 | data[at : len(data) - 4 + at]
    wide = _ranks(wide, np.zeros(1, np.int64))
    while size < WORD:
        wide, size = _ranks(wide[:-size], wide[size:]), size * 2
    return wide[:n]


def _suffix_order(symbols: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Order of a shard's suffixes by their first ``SPAN`` bytes, by doubling; ``follow``: next suffix or -1."""
    rank, step, known = symbols + 1, follow, WORD
    while True:
        second = np.where(step >= 0, rank[step], 0)
        known *= 2
        if known >= SPAN:
            return _sorted_pairs(rank, second)[0]
        rank, step = _ranks(rank, second) + 1, np.where(step >= 0, step[step], -1)


def _deal(keys: np.ndarray) -> np.ndarray:
    """Order that brings equal non-negative keys together, smallest first, by counting up to 16 bits at a time."""
    top = int(keys.max(initial=0))
    order = np.argsort(keys.astype(np.uint8 if top < 256 else np.uint16), kind="stable")
    for shift in range(16, top.bit_length(), 16):
        digit = (keys >> shift).astype(np.uint8 if top >> shift < 256 else np.uint16)
        order = order[np.argsort(digit[order], kind="stable")]
    return order


def _interleave(values: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Takes each next value from the shard named in ``source``; ``values`` lie one shard after the other."""
    merged = np.empty_like(values)
    merged[_deal(source)] = values
    return merged


def repeated_windows(pieces: list[bytes], copies: list[int]) -> list[np.ndarray]:
    """For each piece, which of its ``SPAN``-byte windows occur more than once; ``copies`` count pieces."""
    lengths = np.array([len(p) for p in pieces])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    symbols = _word_ranks(np.frombuffer(b"".join(pieces) + bytes(WORD), np.uint8), int(lengths.sum())).astype(np.int32)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
    place = np.arange(len(piece), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    left = np.repeat(lengths.astype(np.int32), lengths) - place

    # One transform per shard: its suffixes in order, and the symbol before each (-1: none).
    shard = np.repeat((np.cumsum(lengths) // SHARD_BYTES).astype(np.int32), lengths)
    suffix = np.empty(len(piece), np.int32)
    for first, last in zip(edges := np.flatnonzero(np.diff(shard, prepend=-1)), np.append(edges[1:], len(piece))):
        follow = np.where(left[first:last] >= 2 * WORD, np.arange(WORD, last - first + WORD), -1)
        suffix[first:last] = first + _suffix_order(symbols[first:last], follow)
    suffix = suffix[left[suffix] >= WORD]
    before = np.where(place[suffix] >= WORD, symbols[suffix - WORD], -1)
    last_words = np.flatnonzero((left >= WORD) & (left < 2 * WORD))

    # Refinement: only ``source``, the shard that each place of the interleaving takes its next suffix from, is
    # carried from round to round. After n rounds it merges the shards in order of the first n symbols, and
    # ``block`` numbers the intervals of suffixes that agree on them.
    source, block = shard[suffix], np.zeros(len(suffix), np.int32)
    for done in range(SPAN // WORD):
        symbol = _interleave(before, source)
        on = symbol >= 0
        symbol = np.concatenate((symbols[last_words], symbol[on]))
        source = np.concatenate((shard[last_words], source[on]))
        # A suffix of one symbol equals longer ones in that symbol, not beyond it.
        block = np.concatenate((np.zeros(len(last_words), np.int32), block[on] + np.int32(done > 0)))
        # Suffixes are dealt by the symbol before them and keep their order within it.
        order = _deal(symbol)
        source, symbol, block = source[order], symbol[order], block[order]
        fresh = np.ones(len(order), np.bool_)
        fresh[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = fresh.cumsum(dtype=np.int32)
    at = _interleave(suffix, source)
    windows = left[at] >= SPAN
    at, block = at[windows], block[windows]
    times = np.bincount(block, weights=np.asarray(copies)[piece[at]]) if len(block) else np.zeros(0)
    again = np.zeros(len(piece), np.bool_)
    again[at] = times[block] > 1
    return [again[s : s + max(0, n - SPAN + 1)] for s, n in zip(starts, lengths)]


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end): byte ranges whose ``SPAN``-byte windows all start again somewhere else.

    Ranges of a document may overlap or touch. Shorter texts and NULL have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("data"))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own = [window_runs(data) for data in b["data"]]
            columns = {c: np.concatenate(v) for c, v in zip(("code", "start", "n", "again"), zip(*own))}
            yield pd.DataFrame({"doc_id": np.repeat(b["doc_id"].to_numpy(), [len(r[0]) for r in own]), **columns})

    schema = "doc_id long, code long, start int, n int, again boolean"
    found = materialize(texts.where(F.octet_length("data") >= SPAN).mapInPandas(runs, schema), "runs")
    shared = found.groupBy("code").agg((F.count(F.lit(1)) + F.count_if("again")).alias("times")).where("times > 1").select("code")
    wanted = found.join(shared, "code").groupBy("doc_id").agg(F.collect_list(F.struct("code", "start", "n")).alias("runs"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), CUT_DOCS):
                part = b[at : at + CUT_DOCS]
                rows = [
                    (doc_id, r["code"], r["start"], data[r["start"] : r["start"] + r["n"] + SPAN - 1])
                    for doc_id, data, own in zip(part["doc_id"], part["data"], part["runs"])
                    for r in own
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "code", "start", "piece"])
                yield out.assign(digest=[xxhash.xxh3_128_digest(p) for p in out["piece"]])

    pieces = texts.join(wanted, "doc_id").mapInPandas(cut, "doc_id long, code long, start int, piece binary, digest binary")
    pieces = materialize(pieces, "pieces")
    # At most one code for every CROWD pieces, 8 bytes each.
    crowded = pieces.select("code", "digest").distinct().groupBy("code").count().where(F.col("count") > CROWD).select("code")
    kinds = lambda how: pieces.join(F.broadcast(crowded), "code", how).groupBy("code", "digest").agg(
        F.first("piece").alias("piece"), F.count(F.lit(1)).alias("copies")
    )

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [
                (whole, start, finer, xxhash.xxh3_128_digest(part), part, copies)
                for code, whole, piece, copies in zip(b["code"], b["digest"], b["piece"], b["copies"])
                for finer, start, part in divided(piece, code)
            ]
            yield pd.DataFrame(rows, columns=["whole", "shift", "code", "digest", "piece", "copies"])

    schema = "whole binary, shift int, code long, digest binary, piece binary, copies long"
    parts = materialize(kinds("left_semi").mapInPandas(divide, schema), "parts")
    finer = parts.groupBy("code", "digest").agg(F.first("piece").alias("piece"), F.sum("copies").alias("copies"))
    distinct = kinds("left_anti").union(finer)
    size = pieces.select("piece").union(parts.select("piece")).agg(F.sum(F.octet_length("piece"))).first()[0] or 0

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"digest": [], "piece": [], "copies": []}), *batches], ignore_index=True)
        if len(rows):
            found = [_runs_of(flags) for flags in repeated_windows(rows["piece"].tolist(), rows["copies"].tolist())]
            begin, end = (np.concatenate(v) for v in zip(*found))
            digest = rows["digest"].repeat([len(f[0]) for f in found])
            yield pd.DataFrame({"digest": digest.to_numpy(), "from": begin, "to": end + SPAN - 1})

    dealt = distinct.repartition(int(size // TASK_BYTES) + 1, "code").select("digest", "piece", "copies")
    spans = materialize(dealt.mapInPandas(merge, "digest binary, from int, to int"), "spans")
    from_parts = parts.select("whole", "shift", "digest").join(spans, "digest").select(
        F.col("whole").alias("digest"), (F.col("shift") + F.col("from")).alias("from"), (F.col("shift") + F.col("to")).alias("to")
    )
    return pieces.select("doc_id", "start", "digest").join(spans.union(from_parts), "digest").select(
        "doc_id", (F.col("start") + F.col("from")).alias("begin"), (F.col("start") + F.col("to")).alias("end")
    )


def strip_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document.

    Every byte covered by a ``SPAN``-byte string that also starts elsewhere, in this or another document, is
    removed, all its copies included; matches are judged on the input. ``kept`` holds the remaining UTF-8
    bytes, ``n_spans`` counts the removed stretches, and NULL texts count as empty.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), data.alias("data")).join(spans, "doc_id", "left")

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, own in zip(b["doc_id"], b["data"], b["spans"]):
                if own is None or not len(own):
                    rows.append((doc_id, len(text), 0, 0, text))
                    continue
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, [s["begin"] for s in own], 1)
                np.add.at(depth, [s["end"] for s in own], -1)
                gone = depth.cumsum()[:-1] > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(text), int(gone.sum()), len(_runs_of(gone)[0]), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInPandas(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
