"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least score of a span whose kind is not certain by its form alone.
LEAST_SCORE = 0.5
#: What a fitting or a contradicting word nearby adds to or takes from a score.
FITTING, CONTRADICTING = 0.3, -0.3
#: Code points before and after a span in which words count.
BEFORE, AFTER = 48, 24

#: Words near a number that is no personal one.
CONTRARY = re.compile(r"\b(?:version|release|isbn|issn|order|invoice|serial|part|token|bestellung|rechnung|commande|facture|pedido|factura)\b")

#: Characters in an IBAN by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AT": 20, "BE": 16, "BG": 22, "BR": 29, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
    "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
    "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24,
    "SI": 19, "SK": 24, "TR": 26,
}


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(code: str) -> bool:
    """Whether letters and digits pass the mod-97 check of bank accounts: the first four move to the end."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


# Each check gets a proposed span and returns how many of its characters count, 0 to refuse it.
def _whole(span: str) -> int:
    return len(span)


def _address(span: str) -> int:
    parts = [p.lstrip("0") or "0" for p in span.split(".")]
    return len(span) * all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _card(span: str) -> int:
    digits = _digits(span)
    return len(span) * (14 <= len(digits) <= 19 and luhn(digits))


def _short_card(span: str) -> int:
    digits = _digits(span)
    return len(span) * (12 <= len(digits) <= 13 and luhn(digits))


def _phone(span: str) -> int:
    return len(span) * (10 <= len(_digits(span)) <= 15)


def _iban(span: str) -> int:
    """A space may part an account from capitals that follow it, so its country's length decides where it ends."""
    left = IBAN_LENGTHS.get(span[:2], 0)
    for end, c in enumerate(span, 1):
        left -= c != " "
        if left == 0:
            return end * ((end == len(span) or span[end] == " ") and mod97(span[:end].replace(" ", "")))
    return 0


def _social_security(span: str) -> int:
    area, group, serial = span.split("-")
    return len(span) * (area not in ("000", "666") and area < "900" and group != "00" and serial != "0000")


def _french_insee(span: str) -> int:
    digits = _digits(span)
    return len(span) * (97 - int(digits[:13]) % 97 == int(digits[13:]))


def _spanish_id(span: str) -> int:
    """The letter is fixed by the number's remainder of 23."""
    return len(span) * ("TRWAGMYFPDXBNJZSQVHLCKE"[int(span[:8]) % 23] == span[-1])


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``text`` is a character without which no span can occur.

    A pattern may also match spans without its named group ``hit``; they are passed over. That and looking back from
    the first character (after it, as the search for a first character is fast) keep the search linear: a long run
    that leads nowhere is read once, not once from each of its characters.
    """

    name: str
    pattern: re.Pattern[str]
    check: Callable[[str], int]
    score: float
    context: re.Pattern[str]
    certain: bool = False
    text: str = ""


def _kind(name: str, pattern: str, check: Callable[[str], int], score: float, context: str, **more) -> Kind:
    return Kind(name, re.compile(pattern), check, score, re.compile(rf"\b(?:{context})\b"), **more)


#: In the order in which spans with the same start are listed. The first four count whatever stands near them.
KINDS = (
    _kind(
        "email", r"(?P<hit>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++", _whole, 0.9,
        "e-?mail|mail|contact|write|kontakt|courriel|correo", certain=True, text="@",
    ),
    _kind("ip", r"(?P<hit>[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3})", _address, 0.6, "ip|host|server|address|adresse|dirección", certain=True, text="."),
    _kind(
        "card", r"(?P<hit>[0-9]++(?:[\x20-][0-9]++)*+)", _card, 0.7,
        "card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta", certain=True,
    ),
    _kind(
        "phone", r"(?P<hit>\+[0-9][\x20().0-9-]+[0-9])", _phone, 0.7,
        "phone|tel|call|mobile|fax|telefon|handy|anruf|téléphone|appelez|teléfono|llame", certain=True, text="+",
    ),
    _kind(
        "iban", r"(?P<hit>[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30})", _iban, 0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    _kind("short_card", r"(?P<hit>[0-9](?<![0-9].)[0-9]{3}(?:[\x20-]?[0-9]){8,9})(?![0-9])", _short_card, 0.3, "card|credit|debit|maestro|visa|karte|carte|tarjeta"),
    _kind(
        "local_phone", r"(?P<hit>[0-9(](?<![0-9+(].)(?:[0-9]{2}|[0-9]{3}\))[\x20.-][0-9]{3}[\x20.-][0-9]{4})(?![0-9])", _whole, 0.3,
        "phone|tel|call|mobile|fax|telefon|handy|téléphone|appelez|teléfono|llame",
    ),
    _kind("social_security", r"(?P<hit>[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4})(?![0-9-])", _social_security, 0.4, "ssn|social security"),
    _kind(
        "french_id", r"(?P<hit>[12](?<![0-9].)\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{2}\x20?[0-9]{3}\x20?[0-9]{3}\x20?[0-9]{2})(?![0-9])",
        _french_insee, 0.4, "insee|nir|sécurité sociale",
    ),
    _kind("spanish_id", r"(?P<hit>[0-9](?<![A-Za-z0-9].)[0-9]{7}-?[A-Z])(?![A-Za-z0-9])", _spanish_id, 0.4, "dni|nif|identidad"),
    _kind("passport", r"(?P<hit>[A-Z](?<![A-Za-z0-9].)[A-Z]?[0-9]{6,8})(?![A-Za-z0-9])", _whole, 0.2, "passport|reisepass|passeport|pasaporte"),
    _kind(
        "birth_date", r"(?P<hit>[0-9](?<![0-9./-].)(?:[0-9]?[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{2}))(?![0-9])", _whole, 0.2,
        "born|birth|birthday|dob|geboren|geburtsdatum|né|née|naissance|nacido|nacida|nacimiento",
    ),
)
CERTAIN = tuple(k.name for k in KINDS if k.certain)


def _spans(text: str, kind: Kind) -> Iterator[tuple[int, int, float]]:
    for m in kind.pattern.finditer(text):
        start, size = m.start("hit"), kind.check(m["hit"]) if m["hit"] else 0
        if size:
            end = start + size
            near = f"{text[max(0, start - BEFORE) : start]} {text[end : end + AFTER]}".lower()
            score = kind.score + FITTING * bool(kind.context.search(near)) + CONTRADICTING * bool(CONTRARY.search(near))
            if kind.certain or score >= LEAST_SCORE:
                yield start, end, round(min(max(score, 0.0), 1.0), 2)


def scan_text(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of every span, by start and then in the order of ``KINDS``; NULL has none.

    Positions are code points, the end exclusive. Spans of a kind do not overlap: the leftmost counts, and a span
    that fails its check is dropped without a second try at another length. A span of an uncertain kind gives way to
    spans it overlaps, unless it contains them or scores higher than other uncertain ones.
    """
    if not text:
        return []
    found, rest = [], []
    for rank, kind in enumerate(KINDS):
        if kind.text in text:
            (found if kind.certain else rest).extend((start, rank, end, score) for start, end, score in _spans(text, kind))
    if rest:
        found = _with_uncertain(found, rest)
    return [(KINDS[rank].name, start, end, score) for start, rank, end, score in sorted(found)]


def _with_uncertain(found: list[tuple], rest: list[tuple]) -> list[tuple]:
    """Adds uncertain spans to the others: one sweep over all spans in order of place."""
    best: list[tuple] = []  # uncertain spans that do not overlap each other
    for span in sorted(rest):
        if best and span[0] < best[-1][2]:
            if span[3] > best[-1][3]:
                best[-1] = span
        else:
            best.append(span)
    certain, at, kept = sorted(found), 0, []
    reach = 0  # end of the certain spans that start before the current one
    for start, rank, end, score in best:
        while at < len(certain) and certain[at][0] < start:
            reach = max(reach, certain[at][2])
            at += 1
        inside = at
        while inside < len(certain) and certain[inside][0] < end and certain[inside][2] <= end:
            inside += 1
        if reach <= start and (inside == len(certain) or certain[inside][0] >= end):
            kept.append((start, rank, end, score))
    return found + kept


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every document, from its whole text.

    ``spans`` is an array of (kind, start, end, score) as ``scan_text`` lists them, empty for NULL texts. Every
    document is judged by itself where it is read: nothing is shuffled, and other columns do not matter.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "score")
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "spans": [[dict(zip(names, s)) for s in scan_text(t)] for t in b["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>"
    )
