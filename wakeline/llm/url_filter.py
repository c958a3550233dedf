"""URL allow and block lists looked up in a memory-mapped, sorted array of 64-bit digests.

A rule is a host followed by the start of a path, like ``example.com/ads/``. It fits its host and all
subdomains, on paths that begin with the rule's path; of several fitting rules the longest wins.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import checkpoint_root

MAX_INDEX_BYTES = 1 << 28
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
PARTS = re.compile(r"([^/?#]*)([^?#]*)", re.S)


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL; both empty if it is NULL or has no ``://``."""
    _, mark, rest = (url or "").partition("://")
    host, path = PARTS.match(rest).groups() if mark else ("", "")
    return host.translate(LOWER), path


def build_index(rules: Iterable[tuple[str, str]]) -> bytes:
    """Serialises (rule, verdict) pairs: number of rules, sorted digests, text ends, then the texts.

    Each text is the verdict, a tab and the rule. Of a rule given twice the last verdict holds.
    """
    kept = dict(rules)
    digests = np.array([xxhash.xxh64_intdigest(r) for r in kept], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [f"{v}\t{r}".encode() for r, v in kept.items()]
    texts = [texts[i] for i in order]
    ends = np.cumsum([len(t) for t in texts], dtype=np.uint64)
    return b"".join([np.uint64(len(kept)).tobytes(), digests[order].tobytes(), ends.tobytes(), *texts])


class DigestIndex:
    """Read-only view of a built index; pages of the file are read as probes touch them."""

    def __init__(self, path: str):
        n = int(np.fromfile(path, np.uint64, 1)[0])
        self.texts = np.memmap(path, np.uint8, "r")[8 + 16 * n :]
        self.digests, self.ends = np.memmap(path, np.uint64, "r", 8, (2, n)) if n else np.zeros((2, 0), np.uint64)

    def find(self, probes: list[str]) -> list[str | None]:
        """Verdict of each probe that is a stored rule, else None."""
        found: list[str | None] = [None] * len(probes)
        keys = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), np.uint64, len(probes))
        first = np.searchsorted(self.digests, keys)
        for i in np.flatnonzero(np.searchsorted(self.digests, keys, "right") > first).tolist():
            at = int(first[i])
            while at < len(self.digests) and self.digests[at] == keys[i]:  # equal digests, maybe of other rules
                begin = int(self.ends[at - 1]) if at else 0
                verdict, _, rule = self.texts[begin : int(self.ends[at])].tobytes().decode().partition("\t")
                if rule == probes[i]:
                    found[i] = verdict
                at += 1
        return found


@cache
def _opened(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def _publish(spark: SparkSession, index: bytes) -> str:
    """Stores the index once in the shared folder and registers it for download by each executor."""
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark).rstrip('/')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(index))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` are (rule, verdict) pairs; pages that no rule fits get ``default`` and a NULL rule, as do
    NULL and malformed URLs. The list is built on the Spark driver, so its index may take at most
    ``MAX_INDEX_BYTES``; a larger one is refused.
    """
    rules = list(rules)
    index = build_index(rules)
    if len(index) > MAX_INDEX_BYTES:
        raise ValueError(f"the rule index takes {len(index)} bytes; the limit is {MAX_INDEX_BYTES}")
    lengths = sorted({len(r) - len(r.partition("/")[0]) for r, _ in rules})
    longest = max((len(r.partition("/")[0]) for r, _ in rules), default=0)
    name = _publish(pages.sparkSession, index)

    def probes(host: str, path: str) -> list[str]:
        # A suffix longer than every rule's host fits none.
        first = max(0, len(host) - longest)
        ends = [0] if host and not first else []
        ends += [m.end() for m in re.compile(r"\.").finditer(host, max(0, first - 1))]
        return [host[e:] + path[:n] for e in ends for n in lengths if n <= len(path)]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [split_url(u) for u in b["url"]]
            tried = [probes(*p) for p in parts]
            verdicts = iter(_opened(name).find([p for own in tried for p in own]))
            best = [max(((len(p), p, v) for p, v in zip(own, [next(verdicts) for _ in own]) if v), default=None) for own in tried]
            yield pd.DataFrame(
                {
                    "page_id": b["page_id"],
                    "host": [h for h, _ in parts],
                    "path": [p for _, p in parts],
                    "rule": [x and x[1] for x in best],
                    "verdict": [x[2] if x else default for x in best],
                }
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col(url).cast("string").alias("url")).mapInPandas(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )
