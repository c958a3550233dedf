"""Personal data against plain patterns on short texts. Every address, number and name here is made up."""

import random
import re
import time

import pytest

from wakeline.llm.jobs import document_personal_data
from wakeline.llm.personal_data import luhn, mod97, scan_text

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The four certain kinds, found with one plain pattern each."""
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_certain_kinds_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "x_y", "@", ".", "-", " ", "+", "(", ")", "1", "255", "0007", "256", "4111 1111 1111 1111", "b.com", "é", "%", "\n", ".7", "9.10.11"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(4_000)] + ["a@b@c.com", "1.2.3.4.5.6.7.8", "a@b.com_x@y.com", None, ""]
    counts = dict.fromkeys(PLAIN, 0)
    for text in texts:
        got = [s[:3] for s in scan_text(text) if s[0] in PLAIN]
        assert got == plain_spans(text), text
        for kind, *_ in got:
            counts[kind] += 1
    assert min(counts.values()) > 20


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("Konto DE89 3704 0044 0532 0130 00 AND MORE", ["iban"]),
        ("DE89 3704 0044 0532 0130 01", []),
        ("her SSN is 219-09-9999", ["social_security"]),
        ("order 219-09-9999", []),
        ("please call (555) 123-4567", ["local_phone"]),
        ("score 555 123 4567 points", []),
        ("call +1 (555) 123-4567", ["phone"]),
        ("su DNI 12345678Z", ["spanish_id"]),
        ("su DNI 12345678A", []),
        ("born 1980-02-29 in Rome", ["birth_date"]),
        ("built 1980-02-29 in Rome", []),
        ("passport C1234567", ["passport"]),
    ],
)
def test_context_and_checksums_decide_uncertain_spans(text, kinds):
    assert [s[0] for s in scan_text(text)] == kinds


def test_checksums():
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")


def test_long_runs_take_linear_time():
    start = time.perf_counter()
    for run in ("a" * 400_000 + "@", "1" * 400_000, "1." * 200_000, "+1" + "(" * 400_000, "a@" * 200_000, "A1" * 200_000, "1 " * 200_000):
        scan_text(run + " @+.")
    assert time.perf_counter() - start < 20


def test_digest_of_documents(spark, tmp_path):
    texts = ["é mail a@b.org or +49 (30) 1234567 from 10.0.0.1", None, "", "x" * 500_000 + " a@b.org"]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, start int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[0]["spans"] == "email:7:14,phone:18:34,ip:40:48"
    assert tuple(rows[0])[1:5] == (1, 1, 0, 1) and tuple(rows[3])[1:5] == (1, 0, 0, 0)
    assert rows[1]["spans"] == rows[2]["spans"] == "" and rows[1]["base_sha256"].startswith("e3b0c44298fc1c14")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_personal_data(spark, f"{tmp_path}/none").count() == 0
