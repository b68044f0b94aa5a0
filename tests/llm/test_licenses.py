"""Notices and licence texts against a plain containment search in every document."""

import os
import re

from propwise.llm import licenses
from propwise.llm.license_texts import TEXTS

KNOWN = licenses.NOTICES | TEXTS


def words(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).split()


def grams(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def expected(rows):
    sets = {k: grams(v) for k, v in KNOWN.items()}
    out = []
    for i, t in rows:
        own, plain = grams(t), f" {' '.join(words(t))} "
        held = {k: s & own for k, s in sets.items() if s and len(s & own) >= 0.75 * len(s)}
        out += [(i or -1, k) for k, h in held.items() if not any(h < o for o in held.values())]
        out += [(i or -1, k) for k, s in sets.items() if not s and f" {' '.join(words(KNOWN[k]))} " in plain]
    return sorted(out)


def result(df):
    return sorted((r.doc_id or -1, r.license) for r in df.collect())


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b c d"), (None, "x. licensed under cc by-nc 4.0"), (5, "w " * 20_000 + licenses.NOTICES["BSD"].upper()), (5, "released  under the MIT\nLicense"), (6, "Released under a license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as license")
    assert result(licenses.find_notices(docs)) == expected(rows)
    assert licenses.find_notices(docs.limit(0)).count() == 0


def test_wordings(spark):
    gpl, lgpl = licenses.NOTICES["GPL-notice"], licenses.NOTICES["LGPL-notice"]
    cases = {
        "(c) Someone. All rights reserved.": {"All-rights-reserved"},
        "Small rights reserved, all rights reservedly": set(),
        "Licensed under the MIT License": {"MIT-short"},
        "licensed under the GNU General Public License v3.0": {"GPL-short", "GPL-3.0-short"},
        f"This library is free software; {lgpl}.": {"LGPL-notice"},
        f"{gpl}. {lgpl}.": {"GPL-notice", "LGPL-notice"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": {"ISC-older"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = licenses.find_notices(docs).collect()
    assert [{r.license for r in found if r.doc_id == i} for i in range(len(cases))] == list(cases.values())


def test_whole_and_cut_texts(spark):
    """Texts that are whole, cut at either end, or changed every 25 words."""
    rows = []
    for text in TEXTS.values():
        w = text.split()
        n = len(w)
        for part in (w, w[:n * 4 // 5], w[n // 5:], ["changed" if i % 25 == 12 else x for i, x in enumerate(w)]):
            for before in range(8):
                rows.append((len(rows) + 1, " ".join([f"x{i}" for i in range(before)] + part + ["the", "end"])))
    want = expected(rows)
    assert {k for _, k in want} >= set(TEXTS) - {"GPL-2.0-header"}
    got = result(licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == want


def test_short_notice_in_many_documents(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('w', id, ' released under the MIT License x', id, ' y') as text")
    assert licenses.find_notices(docs).where("license = 'MIT'").count() == 20_000


def test_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    want = expected(rows)
    assert want and result(licenses.document_licenses(spark, sf001)) == want
