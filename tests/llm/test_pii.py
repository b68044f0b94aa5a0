"""Spans against Python's own regular expressions; all personal data here is made up for the test."""

import hashlib
import os
import re

from propwise.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [None, "", "a@b.c_d@e.f x@y x@y..z q@w.e.", "1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.4 1.2.3", "é😀 4111 1111 1111 1111, 4111-1111-1111-1112 +1 (966) 555-0400. +1 2 +123456789-",
         "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789 but 123-45-6789", "mail " * 20 + "a@b.co " * 1300, "9" * 20_000, "a" * 50_000 + "@", "+1" + "(" * 9000 + "5"]


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def ok(kind, x):
    d = re.sub(r"[^0-9]", "", x)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in x.split(".")), "card": 12 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}[kind]


def expected(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if ok(k, m[0])]
    return [f"{k}:{a}:{b}" for a, _, b, k in sorted(found)]


def test_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 as found")
    for row in pii.find_personal_data(docs).collect():
        got = [f"{s.kind}:{s.start}:{s.end}" for s in row.found if s.rank < 4]
        assert got == expected(row.text)
        if (row.text or "").startswith("IBAN"):
            assert [s.value for s in row.found if s.kind == "iban"] == ["GB82 WEST 1234 5698 7654 32"]
        if (row.text or "").startswith("ssn"):
            assert [s.start for s in row.found if s.kind == "national_id"] == [4, 20]


def test_lists_of_ids(spark):
    listed = "SSN " + ", ".join(f"123-45-{n}" for n in range(1000, 1060))
    far = "ssn" + " no word of interest" * 3 + " 123-45-6789"
    docs = spark.createDataFrame([(1, "SSN 123-45-6789, 987-65-4321"), (2, listed), (3, far), (4, "123-45-6789 ssn")], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found if s.kind == "national_id"] for r in pii.find_personal_data(docs).collect()}
    assert found == {1: ["123-45-6789", "987-65-4321"], 2: listed[4:].split(", "), 3: [], 4: []}


def test_words_after_account_numbers(spark):
    numbers = ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "BE68539007547034", "NO93 8601 1117 947", "DE89 3704 0044 0532 0130 00"]
    docs = spark.createDataFrame([(i, f"{n} {after}") for i, n in enumerate(numbers) for after in ("BIC OPSKATWW", "KRED", "A", "")], "doc_id long, text string")
    for row in pii.find_personal_data(docs).collect():
        assert [s.value for s in row.found if s.kind == "iban"] == [numbers[row.doc_id]], row.text


def test_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = pii.document_personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts) and sum(r.n_email for r in rows) > 0
    for r in rows:
        want = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(k + ":") for x in want) for k in PATTERNS]
