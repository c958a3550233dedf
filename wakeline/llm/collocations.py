"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted from suffix trees cut off at three words, after the ERA method. A first pass counts words. Their
counts tell how many suffixes begin with each, so words are put into groups whose subtrees fit a memory budget;
a word over the budget is extended to whole suffixes, which are dealt over groups of their own. Every group then
builds its subtree alone, and the totals of its leaves give the counts of all phrases above them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.session import discard, materialize

#: Suffixes in a subtree: about 100 MB in a task.
GROUP_SUFFIXES = 1_000_000
#: Words whose counts are looked at together when groups are made.
SLOTS = 1 << 16
#: Words that a task numbers and combines before it sends them on, and bytes of text it splits at once.
ROUND_WORDS, SLICE_BYTES = 4_000_000, 1 << 20
SALTS = 64

NOTHING, PIECE_END = 0, 1
_CAPITALS, _ENDS = bytes(range(65, 91)), b".,;:!?\x0b\x0c\x0d"
_PLAIN = bytes.maketrans(_CAPITALS + _ENDS + b"\t", _CAPITALS.lower() + b"\n" * len(_ENDS) + b" ")


class _NumberedWords:
    """Words of texts in order, as numbers; ``PIECE_END`` stands after every piece."""

    def __init__(self) -> None:
        self.numbers = defaultdict(count(2).__next__, {b"": NOTHING, b"\n": PIECE_END})
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        at = 0
        while at < len(text):
            # A slice ends behind a space, so that no word is cut.
            end = text.rfind(b" ", at, at + SLICE_BYTES) if len(text) - at > SLICE_BYTES else -1
            if end < 0:
                end = text.find(b" ", at + SLICE_BYTES)
            end = len(text) if end < 0 else end + 1
            words = text[at:end].translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
            self._keep(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            at = end
        self._keep(np.array([PIECE_END], np.int32))

    def _keep(self, found: np.ndarray) -> None:
        self.parts.append(found[found != NOTHING])
        self.size += len(self.parts[-1])

    def words(self) -> pa.Array:
        return pa.array([b"", b"", *list(self.numbers)[2:]], pa.binary())


def _by_round(use: Callable[[str, pa.Array, np.ndarray], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that gathers texts by language and hands on (language, words, numbers) every few million words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _NumberedWords] = defaultdict(_NumberedWords)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, own in held.items():
                yield from use(lang, own.words(), np.concatenate(own.parts))
            held.clear()

        size = 0
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text")):
                own = held[lang]
                size -= own.size
                own.add(text.as_buffer().to_pybytes())
                size += own.size
                if size >= ROUND_WORDS:
                    yield from flush()
                    size = 0
        yield from flush()

    return run


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = crc32(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _count_words(lang: str, words: pa.Array, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    times = np.bincount(numbers, minlength=len(words))[2:]
    slots = (_hashes(lang, words)[2:] % np.uint64(SLOTS)).astype(np.int32)
    yield pa.RecordBatch.from_pydict(
        {"lang": pa.array([lang] * len(times), pa.string()), "word": words[2:].cast(pa.string()), "slot": pa.array(slots), "n": pa.array(times, pa.int64())}
    )


def plan_groups(loads: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups for each slot.

    Neighbouring slots share a group of less than twice the budget; a slot over the budget gets groups of its own.
    """
    parts = np.maximum(1, -(-loads // budget))
    light = np.where(parts == 1, loads, 0)
    shared = (np.cumsum(light) - light) // budget
    own = np.where(parts > 1, parts, 0)
    return np.where(parts == 1, shared, shared.max(initial=0) + 1 + np.cumsum(own) - own), parts


def _leaves(numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes of two or three words, as numbers of their words (``PIECE_END``: no third), and their counts."""
    padded = np.concatenate((numbers, [PIECE_END])).astype(np.int64)
    first, second, third = padded[:-2], padded[1:-1], padded[2:]
    whole = (first != PIECE_END) & (second != PIECE_END)
    heads, at = first[whole] * size + second[whole], third[whole]
    if size < 1 << 20:
        keys, times = np.unique(heads * size + at, return_counts=True)
        heads, third = keys // size, keys % size
    else:  # too many words for one number
        pairs, which = np.unique(heads, return_inverse=True)
        keys, times = np.unique(which * size + at, return_counts=True)
        heads, third = pairs[keys // size], keys % size
    return heads // size, heads % size, third, times


def _send_leaves(first_group: np.ndarray, parts: np.ndarray) -> Callable[[str, pa.Array, np.ndarray], Iterator[pa.RecordBatch]]:
    def send(lang: str, words: pa.Array, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        a, b, c, times = _leaves(numbers, len(words))
        hashes = _hashes(lang, words)
        slot = (hashes[a] % np.uint64(SLOTS)).astype(np.int64)
        mixed = (hashes[a] >> np.uint64(17)) ^ hashes[b] ^ (hashes[c] >> np.uint64(1))
        group = first_group[slot] + (mixed % parts[slot].astype(np.uint64)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        a, b, c, times, group = a[order], b[order], c[order], times[order].astype(np.uint32), group[order]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        offsets = pa.array(np.append(starts, len(group)), pa.int64())
        # One row for each group: its phrases of two words, the words after them, and how often each leaf occurs.
        join = lambda texts: pc.binary_join(pa.LargeListArray.from_arrays(offsets, texts), b"\n")
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([lang] * len(starts), pa.string()),
                "part": pa.array(group[starts], pa.int64()),
                "heads": join(pc.binary_join_element_wise(words.take(pa.array(a)), words.take(pa.array(b)), b" ")),
                "thirds": join(words.take(pa.array(c))),
                "times": pa.array([own.tobytes() for own in np.split(times, starts[1:])] if len(starts) else [], pa.binary()),
            }
        )

    return send


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Number of each text in a column of joined texts, and the distinct texts."""
    texts = pa.concat_arrays([pc.split_pattern(c, b"\n").flatten() for c in column.cast(pa.large_binary()).chunks])
    coded = texts.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.binary())


def _count_phrases(least: int, shared_groups: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        heads, pairs = _numbered(rows.column("heads"))
        thirds, words = _numbered(rows.column("thirds"))
        times = np.frombuffer(b"".join(rows.column("times").to_pylist()), np.uint32)
        # Leaves of one node lie side by side once they are sorted.
        leaves, which = np.unique(heads * len(words) + thirds, return_inverse=True)
        totals = np.bincount(which, times).astype(np.int64)
        nodes = np.flatnonzero(np.diff(leaves // len(words), prepend=-1))
        above = np.add.reduceat(totals, nodes)
        # The leaves of an extended word lie in several groups, so a node's total may only be a part there.
        keep = above >= (least if key[1].as_py() < shared_groups else 0)
        twos = pairs.take(pa.array(leaves[nodes[keep]] // len(words)))
        often = leaves[(totals >= least) & (pc.binary_length(words).to_numpy() > 0)[leaves % len(words)]]
        threes = pc.binary_join_element_wise(pairs.take(pa.array(often // len(words))), words.take(pa.array(often % len(words))), b" ")
        amount = np.concatenate((above[keep], totals[np.searchsorted(leaves, often)]))
        return pa.table(
            {
                "lang": pa.array([key[0].as_py()] * len(amount), pa.string()),
                "phrase": pa.concat_arrays([twos, threes]).cast(pa.string()),
                "words": pa.array(np.repeat([2, 3], [len(twos), len(threes)]), pa.int32()),
                "a": pa.array(amount, pa.int64()),
            }
        )

    return build


def _counted(docs: DataFrame, least: int, budget: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words (lang, word, slot, n), and of phrases of two and three words (lang, phrase, words, a)."""
    texts = docs.where("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = texts.mapInArrow(_by_round(_count_words), "lang string, word string, slot int, n long")
    words = materialize(words.groupBy("lang", "word", "slot").agg(F.sum("n").alias("n")), "words")
    loads = np.zeros(SLOTS, np.int64)
    for r in words.groupBy("slot").agg(F.sum("n").alias("n")).collect():
        loads[r["slot"]] = r["n"]
    first_group, parts = plan_groups(loads, budget)
    shared = int(first_group[parts == 1].max(initial=0)) + 1
    leaves = texts.mapInArrow(_by_round(_send_leaves(first_group, parts)), "lang string, part long, heads binary, thirds binary, times binary")
    nodes = leaves.groupBy("lang", "part").applyInArrow(_count_phrases(least, shared), "lang string, phrase string, words int, a long")
    return words, materialize(nodes.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, most: int = 2_000, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language (NULL: ``und``).

    Texts are lower-cased (A-Z) and split into pieces at sentence marks and line breaks, and pieces into words at
    spaces and tabs; a phrase lies within a piece. A phrase counts if it occurs ``least`` times. It is cut in two where
    that makes it look least surprising; with ``a`` occurrences of the phrase, ``l`` and ``r`` of its parts, its
    score is a * a / (l * r) in millionths, rounded down. A phrase goes if a longer one that holds it occurs at least ``absorbed``
    percent as often. Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score, by falling score, then
    falling a, then phrase. NULL and blank texts add nothing; a table without phrases gives no rows.
    """
    words, phrases = _counted(docs, least, budget)
    known = words.where(F.col("n") >= least).select("lang", F.col("word").alias("part"), F.col("n").alias("times"))
    known = known.unionByName(phrases.where("words = 2").select("lang", F.col("phrase").alias("part"), F.col("a").alias("times")))

    # Each cut gives two parts, whose counts are looked up in one join.
    cut = lambda left, right: F.struct(
        F.lit(left).alias("k"), F.substring_index("phrase", " ", left).alias("left"), F.substring_index("phrase", " ", -right).alias("right")
    )
    every = F.when(F.col("words") == 2, F.array(cut(1, 1))).otherwise(F.array(cut(1, 2), cut(2, 1)))
    cuts = phrases.select("lang", "phrase", "a", F.explode(every).alias("cut"))
    sides = cuts.select("lang", "phrase", "a", "cut.k", F.explode(F.create_map(F.lit("l"), "cut.left", F.lit("r"), "cut.right")).alias("side", "part"))
    sides = sides.join(known, ["lang", "part"]).groupBy("lang", "phrase", "a").agg(
        *[F.max(F.when((F.col("k") == k) & (F.col("side") == side), F.col("times"))).alias(f"{side}{k}") for k in (1, 2) for side in "lr"]
    )
    # Products of three counts need more than 64 bits.
    score = lambda k: F.expr(
        f"1000000 * CAST(a AS DECIMAL(14, 0)) * CAST(a AS DECIMAL(14, 0)) DIV (CAST(l{k} AS DECIMAL(14, 0)) * CAST(r{k} AS DECIMAL(14, 0)))"
    )
    options = [F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    scored = sides.withColumn("worst", F.when(F.col("l2").isNull(), options[0]).otherwise(F.least(*options))).select("lang", "phrase", "a", "worst.*")

    inner = F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase")
    longer = phrases.where("words = 3").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    # A language's best phrases are among the best of each of its parts, so no task ranks a whole language.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    for keys in (["lang", "salt"], ["lang"]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    sizes = F.broadcast(words.groupBy("lang").agg(F.sum("n").alias("n")))  # one row per language
    ranked = salted.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    result = materialize(ranked, "collocations")
    discard(words, phrases)
    return result
