"""Measures against plain Python, and the cascade's verdict in any order."""

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from propwise.llm import rules

TEXTS = [None, "", " \n", "a b", "a b c a b c a b", "x y z\nx y z\n \nx y z", "a " * 3000, "one\n" * 60, "%%% a|b <c> " * 30, " ".join(map(str, range(20_000)))]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    many = Counter(grams)
    covered = {i + j for i, g in enumerate(grams) if many[g] > 1 for j in range(3)}
    n, r = len(words), len(covered)
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), r, n < 50 or 100 * r > 50 * n


def check(rows):
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(r.text)
        assert not (r.base_failed and r.kept)


def test_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as kept")
    check(rules.apply_rules(docs).collect())
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_order_changes_no_verdict(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    names = list(rules.RULES)
    one, two = (rules.apply_rules(docs, order=x).collect() for x in (names, names[::-1]))
    check(one)
    assert {r.doc_id: r.kept for r in one} == {r.doc_id: r.kept for r in two}


def test_rules_follow_labels(spark, sf001):
    """Documents labelled good pass nearly always; most labelled bad do not."""
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    judged = rules.document_quality_rules(spark, sf001).where("n_words >= 50").join(labels, "doc_id")
    rows = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()
    kept = {r.quality: r.share for r in rows}
    assert kept[1] >= 0.98 and kept[0] <= 0.4
