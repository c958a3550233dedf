"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = (1, 2, 3)
CHUNK_CHARS = 1 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, i]`` is the log-probability of an n-gram bucket in ``languages[i]``."""

    languages: tuple[str, ...]
    log_prob: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), np.bool_, sys.maxunicode + 1)


def _codes(text: str) -> np.ndarray:
    """Lower-cased code points; runs of anything but letters become single spaces, one at each end."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_letters()[points], points, 32).astype(np.uint32)
    return points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]


def _grams(points: np.ndarray, order: int, buckets: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each code point; the last ``order`` - 1 run past the end."""
    h = np.full(len(points), order, np.uint32)
    for shift in range(order):
        h = (h ^ np.roll(points, -shift)) * np.uint32(0x9E3779B1)
        h ^= h >> np.uint32(15)
    return h % np.uint32(buckets)


def train(labelled: DataFrame, buckets: int = 1 << 15, docs_per_language: int = 4_000) -> LanguageModel:
    """Fits the model on rows (doc_id, text, lang); rows with a NULL language or text are ignored.

    The fit uses a repeatable sample of about ``docs_per_language`` documents of each language. Only
    the summed counts, at most languages x buckets numbers, reach the Spark driver.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    # One row per language: small enough to send to every scan task, so only sampled texts are read on.
    sizes = F.broadcast(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs")))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = rows.join(sizes, "lang").where(share * F.col("n_docs") < docs_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                n = totals.setdefault(lang, np.zeros(buckets, np.int64))
                points = _codes(text)
                for order in ORDERS:
                    np.add.at(n, _grams(points, order, buckets)[: len(points) - order + 1], 1)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    found = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = found.toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.full((buckets, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        counts[own["bucket"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_texts(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most likely language and its probability for each text."""
    best, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return best, sure
    buckets, totals = len(model.log_prob), np.zeros((len(texts), len(model.languages)))
    sizes = np.zeros(len(texts))
    pending: list[tuple[int, np.ndarray]] = []

    def flush() -> None:
        if pending:
            points = np.concatenate([p for _, p in pending])
            ends = np.cumsum([len(p) for _, p in pending])
            starts = np.concatenate(([0], ends[:-1]))
            rows = [i for i, _ in pending]
            for order in ORDERS:
                found = model.log_prob[_grams(points, order, buckets)]
                for back in range(1, order):
                    found[ends - back] = 0  # these n-grams run into the next text
                np.add.at(totals, rows, np.add.reduceat(found, starts, axis=0))
            np.add.at(sizes, rows, np.add.reduceat(points != 32, starts))
            pending.clear()

    waiting = 0
    for i, text in enumerate(texts):
        points = _codes(text) if text else np.zeros(0, np.uint32)
        if (points != 32).any():
            for at in range(0, len(points), CHUNK_CHARS):
                pending.append((i, points[at : at + CHUNK_CHARS]))
                waiting += len(pending[-1][1])
                if waiting >= CHUNK_CHARS:
                    flush()
                    waiting = 0
    flush()
    known = np.flatnonzero(sizes > 0)
    # Neighbouring n-grams repeat each other's evidence, so it counts by the root of the length.
    weighed = totals[known] / np.sqrt(sizes[known, None])
    odds = np.exp(weighed - weighed.max(axis=1, keepdims=True))
    for i, pick, p in zip(known.tolist(), odds.argmax(axis=1).tolist(), (odds.max(axis=1) / odds.sum(axis=1)).tolist()):
        best[i], sure[i] = model.languages[pick], p
    return best, sure


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every document, from its whole text.

    NULL texts and texts without a letter get ``und`` and score 0. The model is broadcast; its size is
    languages x buckets numbers, whatever the size of the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            lang, p = score_texts(b["text"].tolist(), shared.value)
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": lang, "score": p})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        score, "doc_id long, lang_pred string, score double"
    )
