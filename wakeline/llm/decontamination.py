"""Benchmark decontamination on templates, which also finds questions asked again with other values.

Numbers, units and names become typed placeholders, so "Anna buys 3 kg" and "Peter buys 5 kg" read
alike. Five-word windows of the templates are joined by hash. A window counts only if its values fit:
each value of the benchmark item stands for one value of the document, the one most windows have.
Windows are also compared with names as plain words, so texts in capitals or small letters match too.
Everything is written with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
SIMILARITY = 0.8
#: With other values, a place must share so many different words with the item; "Where is the Louvre" is not "This is the Kremlin".
COMMON = 3
#: Up to so many benchmark windows (about 32 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000

UNITS = "mm|cm|km|m|mg|g|kg|t|ml|l|km/h|mph|kmh|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|usd|eur|percent"
#: Whether a pair of words, ``a`` of the item and ``b`` of the document, is the same with its value.
OWN = "replace(v.a, '#p=', '') = v.b"
#: The capital comes first, so that what stands before it is looked at only there.
NAME = r"\p{Lu}(?:(?<=[\p{Ll},;] .)[\p{L}\p{M}]+|(?<![\p{L}\p{M}\d].)(?<!\d .)\p{M}*\p{Ll}[\p{L}\p{M}]*)"
NUMBER = r"\d+(?:[.,:/]\d+)*"


def template(text: Column) -> Column:
    """The text's words, each with a space after it; slots read like ``#n=12``, ``#u=kg`` and ``#p=anna``.

    A name is a capitalised word, also where a sentence begins; whether it stands for another name there is
    left to the comparison of values. A word all in capitals is one only after a lower-case word, a comma
    or a semicolon, and a word after a number may be its unit.
    """
    named = F.regexp_replace(text, NAME, "#p=$0")
    low = F.lower(named)
    units = F.regexp_replace(low, rf"(?<![\p{{L}}\d])({NUMBER}) ?({UNITS}|%)(?![\p{{L}}\d])", " #n=$1 #u=$2 ")
    numbers = F.regexp_replace(units, rf"(?<![=\d.,:/])({NUMBER})", " #n=$1 ")
    # Marks between words go; those inside a slot's value stay.
    return F.concat(F.trim(F.regexp_replace(numbers, r"(?:(?![#=%/.,:]|\d)[^\p{L}\p{M}]|#(?![npu]=)|(?<!#[npu])=|(?<!\d)[.,:/%]|[.,:/](?!\d))+", " ")), F.lit(" "))


def _runs(rows: DataFrame, key: str, words: int) -> DataFrame:
    """(key, at, window): every run of so many words of the template."""
    runs = F.regexp_extract_all(template(F.col("text")), F.lit(rf"(?<![^ ])(?=((?:[^ ]+ +){{{words}}}))"), F.lit(1))
    return rows.select(F.col(key), F.posexplode(runs).alias("at", "window"))


def _spelled(window: str) -> Column:
    """A window with its names as plain words."""
    return F.replace(F.col(window), F.lit("#p="), F.lit(""))


def _windows(runs: DataFrame) -> DataFrame:
    """The runs with ``code``, the hash of their template.

    A window with names occurs a second time with the hash of its template with the names as plain words,
    which does not depend on letter case.
    """
    blank = lambda c: F.xxhash64(F.when(F.instr(c, "=") > 0, F.regexp_replace(c, "=[^ ]+", "")).otherwise(c))
    named, spelled = blank(F.col("window")), blank(_spelled("window"))
    codes = F.when(F.instr("window", "#p=") > 0, F.array(named, spelled)).otherwise(F.array(named))
    return runs.select("*", F.explode(codes).alias("code"))


def _whole(runs: DataFrame) -> DataFrame:
    """The runs with the hash of their words and values: too few words to tell a changed question from another text."""
    return runs.select("*", F.xxhash64(F.lit("whole"), _spelled("window")).alias("code"))


def _fitting() -> Column:
    """Those of a place's ``hits`` in which every item value stands for its commonest document value.

    Of values equally common the item's own wins.
    """
    values = "array_distinct(flatten(hits.pairs))"
    weight = "size(filter(hits, h -> exists(h.pairs, p -> p = v)))"
    weighed = f"transform({values}, v -> named_struct('a', v.a, 'n', {weight}, 'own', {OWN}, 'b', v.b))"
    # One array holds the weighed values, so that they are worked out once for all comparisons.
    rare = f"flatten(transform(array({weighed}), all -> filter(all, v -> exists(all, w -> w.a = v.a AND w > v))))"
    fits = f"flatten(transform(array({rare}), rare -> filter(hits, h -> NOT exists(h.pairs, p -> exists(rare, r -> r.a = p.a AND r.b = p.b)))))"
    return F.when(F.expr(f"size({values}) = size(array_distinct({values}.a))"), F.col("hits")).otherwise(F.expr(fits))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity, exact): benchmark items that a document holds.

    ``similarity`` is the share of the item's windows found in the document with fitting values;
    ``exact`` tells whether every window found, fitting or not, also occurs with the item's own values.
    NULL texts match nothing; items of fewer than five words match as a whole, with their own values.
    A repeated item_id is treated as one item with the windows of all its rows.
    """
    asked = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    runs = _runs(asked, "item_id", WORDS)
    # An item's first word has a capital only for its place, and may stand within a sentence of a document.
    inside = runs.where("at = 0 AND window LIKE '#p=%'").withColumn("window", F.regexp_replace("window", "^#p=", ""))
    items = _windows(runs.union(inside))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    own = _windows(_runs(texts, "doc_id", WORDS))
    length = F.size(F.regexp_extract_all(template(F.col("text")), F.lit("[^ ]+"), F.lit(0)))
    short = asked.select("*", length.alias("words")).where(F.col("words").between(1, WORDS - 1))
    for n in sorted(r["words"] for r in short.select("words").distinct().collect()):
        items = items.union(_whole(_runs(short.where(F.col("words") == n), "item_id", n)))
        own = own.union(_whole(_runs(texts, "doc_id", n)))
    items = items.select("item_id", F.col("at").alias("item_at"), F.col("window").alias("item_window"), "code")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("item_windows"))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    met = own.join(items, "code")
    words = lambda c: F.split(F.rtrim(c), " ")
    pairs = F.arrays_zip(words(F.col("item_window")).alias("a"), words(_spelled("window")).alias("b"))
    # A place is one offset between document and item; each place has its own values.
    places = met.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("place")).agg(
        F.collect_set(F.struct("item_at", pairs.alias("pairs"))).alias("hits")
    )
    same = F.expr(f"filter(hits, h -> forall(h.pairs, v -> {OWN}))")
    common = F.expr(f"size(array_distinct(filter(flatten(hits.pairs), v -> {OWN}).b))")
    places = places.select("doc_id", "item_id", "hits", F.when(common >= COMMON, _fitting()).otherwise(same).alias("kept"), same.alias("same"))
    count = lambda hits: F.size(F.array_distinct(F.flatten(F.collect_set(F.array_sort(f"{hits}.item_at")))))
    held = places.groupBy("doc_id", "item_id").agg(count("kept").alias("found"), (count("hits") == count("same")).alias("exact"))
    share = F.col("found") / F.col("item_windows")
    return held.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_WINDOWS else sizes, "item_id").where(share >= similarity).select(
        "doc_id", "item_id", share.alias("similarity"), "exact"
    )
