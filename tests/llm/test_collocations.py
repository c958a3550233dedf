"""Collocations against plain counting on small invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wakeline.llm import collocations as module
from wakeline.llm.collocations import collocations, plan_groups

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, score double"


def plain_collocations(rows, least, most):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(words[i : i + k] for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), " ".join(p), a, f[p[:k]], f[p[k:]], sizes[lang], score))
        out |= {(lang, i, *r[3:]) for i, r in enumerate(sorted(rows)[:most], 1)}
    return out


def invented_rows():
    rng = random.Random(9)
    words = ["The", "old", "mill", "of", "é", "at sea", "x\x01", "x", "river", "GREEN", "hill", "a", "b", "\U0001f600"]
    marks = [" "] * 12 + ["\t", ". ", ",", "\n", "\r\n", "  ", "? "]
    rows = []
    for i in range(400):
        picks = rng.choices(words, weights=[60, 20, 20, 40, 5, 5, 3, 6, 9, 9, 9, 9, 9, 2], k=rng.randint(0, 60))
        rows.append(("".join(w + rng.choice(marks) for w in picks), [None, "en", "en", "und", "de"][i % 5]))
    return rows + [rows[3]] * 20 + [(None, "en"), ("", None), ("mill " * 30_000, "de"), (" \t.,", "fr")]


@pytest.mark.parametrize("budget, round_words, slice_bytes", [(1_000_000, 4_000_000, 1 << 20), (300, 500, 64)])
def test_collocations_equal_plain_counting(spark, monkeypatch, budget, round_words, slice_bytes):
    monkeypatch.setattr(module, "ROUND_WORDS", round_words)
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    rows = invented_rows()
    docs = spark.createDataFrame([(i, t, lang, "p", 1, 0.5) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    for most in (2_000, 7):
        got = collocations(docs, most=most, budget=budget).collect()
        assert {tuple(r) for r in got} == plain_collocations(rows, 10, most) and len(got) > 20


def test_groups_keep_to_their_budget():
    loads = np.array([5, 0, 90, 3, 250, 60, 60, 100])
    first, parts = plan_groups(loads, 100)
    assert parts.tolist() == [1, 1, 1, 1, 3, 1, 1, 1] and first[4] > first[parts == 1].max()
    assert max(np.bincount(first[parts == 1], loads[parts == 1])) < 200


def test_many_words_make_the_same_leaves():
    numbers = np.array([2, 3, 2, 3, 4, 1, 2, 3, 1, 4, 1])
    small, large = module._leaves(numbers, 5), module._leaves(numbers, 1 << 22)
    assert [x.tolist() for x in small] == [x.tolist() for x in large] == [[2, 2, 2, 3, 3], [3, 3, 3, 2, 4], [1, 2, 4, 3, 1], [1, 1, 1, 1, 1]]


def test_no_rows_no_phrases(spark):
    docs = spark.createDataFrame([(1, "a b", None, "p", 1, 0.5)], SCHEMA)
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0
