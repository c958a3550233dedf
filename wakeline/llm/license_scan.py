"""License detection with ordered signature rules over normalised words.

A rule is a regular expression, a label, a priority and a keyword without which it cannot match. Rules
run only on texts that hold their keyword. A detection that lies inside another of the same or a
higher priority is dropped, so "gnu lesser general public license version 3" is one finding, not four.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from string import ascii_letters, digits

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# License families: label, name in normalised words, published versions, word that must occur.
FAMILIES = (
    ("gpl", r"(?:gnu )?(?:gpl|general public licen[sc]e)", "1 2 3", "gpl|general"),
    ("lgpl", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[sc]e)", "2 2.1 3", "lgpl|lesser|library"),
    ("agpl", r"(?:gnu )?(?:agpl|affero general public licen[sc]e)", "1 3", "agpl|affero"),
    ("gfdl", r"(?:gnu )?(?:gfdl|free documentation licen[sc]e)", "1.1 1.2 1.3", "gfdl|documentation"),
    ("apache", r"apache(?: software)?(?: licen[sc]e)?", "1.0 1.1 2.0", "apache"),
    ("mpl", r"(?:mpl|mozilla public licen[sc]e)", "1.0 1.1 2.0", "mpl|mozilla"),
    ("epl", r"(?:epl|eclipse public licen[sc]e)", "1.0 2.0", "epl|eclipse"),
    ("eupl", r"(?:eupl|european union public licen[sc]e)", "1.0 1.1 1.2", "eupl|european"),
    ("cddl", r"(?:cddl|common development and distribution licen[sc]e)", "1.0 1.1", "cddl|distribution"),
    ("cpl", r"common public licen[sc]e", "1.0", "common"),
    ("artistic", r"artistic licen[sc]e", "1.0 2.0", "artistic"),
    ("osl", r"(?:osl|open software licen[sc]e)", "1.0 1.1 2.0 2.1 3.0", "osl|open"),
    ("afl", r"(?:afl|academic free licen[sc]e)", "1.1 1.2 2.0 2.1 3.0", "afl|academic"),
    ("lppl", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3", "latex"),
    ("ofl", r"(?:sil )?open font licen[sc]e", "1.0 1.1", "font"),
    ("bsl", r"boost software licen[sc]e", "1.0", "boost"),
    ("python", r"(?:python software foundation|psf) licen[sc]e", "2.0", "python|psf"),
    ("php", r"php licen[sc]e", "3.0 3.01", "php"),
    ("zpl", r"zope public licen[sc]e", "1.1 2.0 2.1", "zope"),
    ("ecl", r"educational community licen[sc]e", "1.0 2.0", "educational"),
    ("odbl", r"(?:odbl|open database licen[sc]e)", "1.0", "odbl|database"),
    ("cecill", r"cecill(?: free software)?(?: licen[sc]e)?", "1.0 1.1 2.0 2.1", "cecill"),
    ("cc-by", r"(?:creative commons attribution|cc by)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
    ("cc-by-sa", r"(?:creative commons attribution share ?alike|cc by sa)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
    ("cc-by-nd", r"(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
    ("cc-by-nc", r"(?:creative commons attribution non ?commercial|cc by nc)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
    ("cc-by-nc-sa", r"(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
    ("cc-by-nc-nd", r"(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd)", "1.0 2.0 2.5 3.0 4.0", "commons|cc"),
)

#: Families whose names mean nothing else, so they count without a version or the word "license".
PLAIN = frozenset("gpl lgpl agpl gfdl mpl eupl cddl odbl cecill cc-by cc-by-sa cc-by-nd cc-by-nc cc-by-nc-sa cc-by-nc-nd".split())
#: Families whose short name is written in one word with the version, like "gplv3".
JOINED = frozenset("gpl lgpl agpl gfdl mpl epl eupl cddl osl afl odbl".split())
#: Labels whose SPDX tag has no version or reads otherwise than the label.
TAGS = {
    "mit": "mit", "x11": "x11", "isc": "isc", "bsd-2-clause": "bsd 2 clause", "bsd-3-clause": "bsd 3 clause", "bsd-4-clause": "bsd 4 clause",
    "bsd-0-clause": "0bsd", "zlib": "zlib", "unlicense": "unlicense", "wtfpl": "wtfpl", "cc0": "cc0 1 0", "beerware": "beerware", "ms-pl": "ms pl",
    "ms-rl": "ms rl", "ncsa": "ncsa", "openssl": "openssl", "postgresql": "postgresql", "vim": "vim", "w3c": "w3c", "sspl": "sspl 1 0",
    "busl": "busl 1 1", "elastic": "elastic 2 0",
}

# Licenses without versions, notices and grants: label, expression, word that must occur.
SIGNATURES = (
    ("mit", r"(?:the )?mit licen[sc]e", "mit"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby"),
    ("mit", r"(?:released|distributed|licensed|available) under (?:the )?mit", "mit"),
    ("x11", r"(?:the )?x11 licen[sc]e", "x11"),
    ("isc", r"(?:the )?isc licen[sc]e", "isc"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd-2-clause", r"(?:(?:2|two) clause bsd|(?:simplified|freebsd) (?:bsd )?licen[sc]e|bsd 2 clause)", "bsd|freebsd"),
    ("bsd-3-clause", r"(?:(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[sc]e|bsd 3 clause)", "bsd"),
    ("bsd-4-clause", r"(?:(?:4|four) clause bsd|original bsd licen[sc]e|bsd 4 clause)", "bsd"),
    ("bsd-0-clause", r"(?:(?:0|zero) clause bsd|0bsd)", "bsd|0bsd"),
    ("bsd", r"bsd(?: style)? licen[sc]e", "bsd"),
    ("bsd", r"redistributions? (?:and use )?(?:of source code|in source and binary forms?)", "redistribution|redistributions"),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", "zlib"),
    ("zlib", r"this software is provided as is without any express or implied warranty", "warranty"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("unlicense", r"this is free and unencumbered software", "unencumbered"),
    ("wtfpl", r"wtfpl", "wtfpl"),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?", "cc0|zero"),
    ("public-domain", r"(?:in|into|to) the public domain", "domain"),
    ("public-domain", r"public domain (?:dedication|mark|work)", "domain"),
    ("beerware", r"beer ?ware licen[sc]e", "beer|beerware"),
    ("ms-pl", r"microsoft public licen[sc]e", "microsoft"),
    ("ms-rl", r"microsoft reciprocal licen[sc]e", "microsoft"),
    ("ncsa", r"(?:university of illinois|ncsa) open source licen[sc]e", "illinois|ncsa"),
    ("openssl", r"openssl licen[sc]e", "openssl"),
    ("postgresql", r"postgresql licen[sc]e", "postgresql"),
    ("vim", r"vim licen[sc]e", "vim"),
    ("unicode", r"unicode (?:data files and software )?licen[sc]e", "unicode"),
    ("w3c", r"w3c (?:software )?(?:notice and )?licen[sc]e", "w3c"),
    ("sspl", r"server side public licen[sc]e", "server"),
    ("busl", r"business source licen[sc]e", "business"),
    ("elastic", r"elastic licen[sc]e", "elastic"),
    ("commons-clause", r"commons clause", "clause"),
    ("proprietary", r"proprietary and confidential", "proprietary"),
    ("proprietary", r"unauthori[sz]ed (?:copying|use|reproduction|distribution)", "unauthorized|unauthorised"),
    ("proprietary", r"end user licen[sc]e agreement", "agreement"),
    ("proprietary", r"may not be (?:reproduced|copied|distributed|redistributed|republished)", "not"),
    ("permission-required", r"(?:with(?:out)?|by) (?:the )?(?:prior |express )*(?:written )?permission of", "permission"),
    ("non-commercial", r"for (?:personal|private|research|educational)? ?(?:and )?non ?commercial use(?: only)?", "commercial|noncommercial"),
    ("copyright", r"copyright (?:c )?(?:by )?[12]\d{3}", "copyright"),
)

_TO_WORDS = bytes(c if c > 127 or chr(c) in ascii_letters + digits else 32 for c in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    """A signature; of overlapping findings the higher priority wins."""

    label: str
    pattern: re.Pattern
    priority: int
    keywords: frozenset[str]


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, highest priority first: SPDX tags, versioned names, grants and notices, bare names."""
    made = []

    def add(label: str, pattern: str, priority: int, words: str) -> None:
        made.append(Rule(label, re.compile(f"(?<= )(?:{pattern})(?= )"), priority, frozenset(words.split("|"))))

    for label, name, versions, words in FAMILIES:
        for version in versions.split():
            spaced, short = version.replace(".", " "), version.removesuffix(".0").replace(".", " ")
            number = f"(?:{spaced}|{short})" if spaced != short else f"{spaced}(?: 0)?"
            tag = label.replace("-", " ")
            add(f"{label}-{version}", rf"spdx licen[sc]e identifier {tag} {number}(?: only| or later)?", 40, "spdx")
            add(f"{label}-{version}", rf"{name}(?: the)? (?:version |v ?){number}(?: only| or (?:any )?later(?: version)?)?", 30, words)
            add(f"{label}-{version}", rf"version {number} of the {name}", 30, words)
            add(f"{label}-{version}", rf"{name} {number}", 25, words)
            if label in JOINED:
                joined = "|".join(f"{label}{v}{version.split('.')[0]}" for v in ("", "v"))
                add(f"{label}-{version}", rf"(?:gnu )?{label}v?{number}(?: only| or (?:any )?later(?: version)?)?", 30, joined)
        add(label, rf"{name}(?: licen[sc]e|(?<=licen[sc]e))", 10, words)
        if label in PLAIN:
            add(label, name, 10, words)
    for label, tag in TAGS.items():
        add(label, rf"spdx licen[sc]e identifier {tag}", 40, "spdx")
    for label, pattern, words in SIGNATURES:
        add(label, pattern, 20, words)
    return tuple(sorted(made, key=lambda r: -r.priority))


@cache
def _by_keyword() -> dict[str, tuple[Rule, ...]]:
    found: dict[str, list[Rule]] = {}
    for rule in rules():
        for word in rule.keywords:
            found.setdefault(word, []).append(rule)
    return {w: tuple(r) for w, r in found.items()}


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


def _uncontained(hits: list[tuple]) -> list[tuple]:
    """Those hits (.., .., start, end, ..) that lie within none of the hits kept before them."""
    kept, starts, ends = [], [], []  # the widest kept intervals; both lists ascend
    for hit in hits:
        start, end = hit[2:4]
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append(hit)
        covered = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[covered], ends[covered] = [start], [end]
    return kept


def scan_text(text: str | None) -> dict:
    """Findings of one whole text: phrase places, labels and a score.

    ``score`` is 0 without a finding, else 0.5 for a bare name up to 1 for an SPDX tag.
    """
    words = normalised_words(text)
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0}
    keywords = _by_keyword()
    gates = set(words).intersection(_GATES)
    if not gates:
        return out
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    starts, base = [], set()
    for phrase, label in PHRASES.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = line.find(f" {phrase} ", at + 1)
    found = []
    for rule in dict.fromkeys(r for g in gates for r in keywords.get(g.decode(), ())):
        found += [(-rule.priority, m.start() - m.end(), m.start(), m.end(), rule.label) for m in rule.pattern.finditer(line)]
    kept = _uncontained(sorted(found))
    out["n_base"] = len(starts)
    if starts:
        out["first_word"], out["last_word"] = (line.count(" ", 0, at) for at in (min(starts), max(starts)))
    out["base_labels"] = ",".join(sorted(base))
    out["labels"] = ",".join(sorted(base | {k[4] for k in kept}))
    best = max([0, *(-k[0] for k in kept), *([20] if base else [])])
    out["score"] = 0.4 + best * 0.015 if best else 0.0
    return out


_GATES = frozenset(w.encode() for w in [*_by_keyword(), *(p.split()[0] for p in PHRASES)])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts every place of the fixed phrases and ``first_word`` and ``last_word`` tell the
    smallest and largest word position (from 0) where one starts; labels are distinct, sorted and joined
    by commas. NULL and empty texts have no words and no labels.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = pd.DataFrame([scan_text(t) for t in b["text"]])
            for column in ("first_word", "last_word"):
                rows[column] = rows[column].astype("Int64")
            yield rows.assign(doc_id=b["doc_id"].to_numpy())

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(scan, schema)
