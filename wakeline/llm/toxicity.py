"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A window of text that
the toxic dictionary compresses much better than the ordinary one is suspicious. How much better it
must be is calibrated on labelled documents for each window length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.session import materialize

#: Ends both dictionaries and begins every window, so that even a short window is stored compressed.
ANCHOR = b"#0123456789~@$%^&*=+{}<>"
#: Follows every window, because the compressor looks for no match in the last eight bytes.
TAIL = b"\x01\x02\x03\x04\x05\x06\x07\x08"
TOXIC_BYTES, ORDINARY_BYTES = 24_000, 48_000
LONGEST = 32
#: An anchored window takes at most its word's length and so many bytes.
SPARE = 24
#: A window counts if toxic documents hold such windows this many times as often as ordinary ones.
ODDS = 30
#: ... and at most this share of ordinary documents holds one.
FALSE_RATE = 1 / 1_000
MAX_HITS = 3
#: Least evidence for a toxic word: its toxic documents times the logarithm of its odds.
EVIDENCE = 12
SAMPLE_TASKS = 32
REMEMBERED = 1_000_000
MARKS = b".,;:!?\"'()[]|"


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the least gain in bytes for each window length, and P(toxic) by number of hits."""

    toxic: bytes
    ordinary: bytes
    least_gain: tuple[int, ...]
    chance: tuple[float, ...]

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        made = []
        for content in (self.toxic, self.ordinary):
            d = zstandard.ZstdCompressionDict(content + ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=d, compression_params=settings))
        return tuple(made)

    def gain(self, word: bytes, least: int = 1) -> int:
        """Bytes that the toxic dictionary saves on a window against the ordinary one; 0 if under ``least``."""
        toxic, ordinary = self._compressors
        size = len(toxic.compress(window := b"%s %s %s" % (ANCHOR, word, TAIL)))
        # Nothing is stored in more than the window's own bytes and a small header.
        saved = len(ordinary.compress(window)) - size if len(word) + SPARE - size >= least else 0
        return saved if saved >= least else 0


def windows(text: str | None) -> set[bytes]:
    """The distinct windows of a whole text: its lower-cased words without the marks around them."""
    return {w for w in (w.strip(MARKS) for w in (text or "").lower().encode("utf-8", "replace").split()) if w}


def _content(words: Iterable[bytes], limit: int) -> bytes:
    """Dictionary text of at most ``limit`` bytes; the most frequent words come last, where matches are cheapest."""
    kept, size = [], 0
    for word in words:
        if (size := size + len(word) + 1) > limit:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" "


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = 6_000) -> ToxicityModel:
    """Fits the model on documents (doc_id, text) and their labels (doc_id, toxic 0/1); others are ignored.

    The fit uses a repeatable sample of about ``docs_per_class`` documents of each class. It is drawn from
    the labels alone and its ids are broadcast, so only texts of the sample leave the scan. Word counts
    stay on the executors; only the words that go into the dictionaries and the gain counts leave them.
    """
    rows = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    n_docs = F.when(F.col("toxic") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0))
    drawn = F.broadcast(rows.where(share * n_docs < docs_per_class))  # about 2 * docs_per_class ids
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic")
    # Copies of one text would pass off its rare words as typical.
    sample = materialize(sample.dropDuplicates(["text", "toxic"]).repartition(SAMPLE_TASKS), "labelled")
    n = {0: 1, 1: 1} | {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(b["text"], b["toxic"]):
                seen[toxic].update(windows(text))
            words = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"word": words, "ordinary": [seen[0][w] for w in words], "toxic": [seen[1][w] for w in words]})

    used = sample.mapInPandas(count, "word binary, ordinary long, toxic long").groupBy("word").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )
    used = used.withColumn("odds", F.col("toxic") / n[1] / ((F.col("ordinary") + 0.5) / n[0])).persist()
    # A word takes two bytes of a dictionary at least, so these many words always fill it.
    top = lambda kind, rows, limit: _content([bytes(r["word"]) for r in rows.orderBy(F.desc(kind), "word").limit(limit // 2).collect()], limit)
    toxic = top("toxic", used.where(f"odds >= 10 AND toxic * ln(odds) >= {EVIDENCE}"), TOXIC_BYTES)
    ordinary = top("ordinary", used.where("ordinary >= 2 AND odds < 10"), ORDINARY_BYTES)
    used.unpersist()
    return _calibrated(ToxicityModel(toxic, ordinary, (), ()), sample, n)


def _calibrated(model: ToxicityModel, sample: DataFrame, n: dict[int, int]) -> ToxicityModel:
    """Sets the thresholds by how often windows of a length and gain occur in either class."""

    def gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            seen: Counter = Counter()
            known: dict[bytes, int] = {}
            for text, toxic in zip(b["text"], b["toxic"]):
                found = windows(text)
                known.update((w, model.gain(w)) for w in found if w not in known)
                seen.update({(toxic, min(len(w), LONGEST), g) for w in found if (g := known[w]) > 0})
            yield pd.DataFrame([(*k, v) for k, v in seen.items()], columns=["toxic", "length", "gain", "n"])

    table = np.zeros((2, LONGEST + 1, 64))
    for r in sample.mapInPandas(gains, "toxic int, length int, gain int, n long").groupBy("toxic", "length", "gain").agg(F.sum("n").alias("n")).collect():
        table[r["toxic"], r["length"], min(r["gain"], 63)] += r["n"]
    above = table[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    sure = (above[1] / n[1] >= ODDS * above[0] / n[0]) & (above[0] <= FALSE_RATE * n[0]) & (above[1] >= 2)
    least = tuple(int(row[1:].argmax()) + 1 if row.any() else 64 for row in sure)
    model = ToxicityModel(model.toxic, model.ordinary, least, (0.0,) * (MAX_HITS + 1))

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "hits": count_hits(b["text"], model)})

    held = np.zeros((2, MAX_HITS + 1))
    for r in sample.mapInPandas(hits, "toxic int, hits int").groupBy("toxic", "hits").count().collect():
        held[r["toxic"], r["hits"]] = r["count"]
    # Both classes weigh alike here; more hits never make a text less likely to be toxic.
    rates = (held + 0.5) / (held.sum(axis=1, keepdims=True) + 1)
    chance = np.maximum.accumulate(rates[1] / rates.sum(axis=0))
    return ToxicityModel(model.toxic, model.ordinary, least, tuple(chance.tolist()))


def count_hits(texts: Iterable[str | None], model: ToxicityModel) -> list[int]:
    """Number of distinct suspicious windows of each whole text, counted up to ``MAX_HITS``."""
    known: dict[bytes, bool] = {}
    found = []
    for text in texts:
        own = windows(text)
        for w in own:
            if w not in known:
                known[w] = model.gain(w, model.least_gain[min(len(w), LONGEST)]) > 0
        found.append(min(MAX_HITS, sum(map(known.__getitem__, own))))
        if len(known) > REMEMBERED:
            known.clear()
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document, from its whole text; NULL and blank texts score as texts without hits.

    The model is broadcast; it is two dictionaries of fixed size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own = shared.value
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": [own.chance[h] for h in count_hits(b["text"], own)]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        score, "doc_id long, score double"
    )
