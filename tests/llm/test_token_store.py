"""The written ids against direct encoding, and keyed access."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from propwise.llm import token_store as ts

SCHEMA = "doc_id long, text string, key string"
# Made-up texts: odd spacing, special tokens, marks, digits and long runs.
TEXTS = ["", None, "One, two; THREE 3.14 it's", "a<|endoftext|>b <|ENDOFTEXT|>", "x" * 30_000, "Éa b́ c,,d%%% \t\n", "one two, one"]


@lru_cache
def tokenizer():
    return Tokenizer.from_file(ts.tokenizer_file())


def direct(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, ts.END_ID]


def test_ids_equal_direct_encoding(spark):
    rows = [(i * 7, t, "k") for i, t in enumerate(TEXTS)]
    store = ts.write_store(spark.createDataFrame(rows, SCHEMA).repartition(3), "doc_id", "text", ts.tokenizer_file())
    got = {r.doc_id: r for r in ts.fetch(store, spark.createDataFrame(rows, SCHEMA), "doc_id", with_ids=True).collect()}
    start = 0
    for i, text, _ in rows:
        ids = direct(text)
        assert got[i].ids == ids and got[i].start == start and got[i].n_tokens == len(ids)
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_unknown_null_and_repeated_keys(spark):
    rows = [(None, "no key", "k"), (5, "b", "k"), (5, "a", "k"), (9, "c", "k")]
    store = ts.write_store(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", ts.tokenizer_file())
    asked = spark.createDataFrame([(None,), (5,), (6,), (9,)], "doc_id long")
    got = {r.doc_id: r.ids for r in ts.fetch(store, asked, "doc_id", with_ids=True).collect()}
    assert got == {None: direct("no key"), 5: direct("a") + direct("b"), 9: direct("c")}


def test_empty_table(spark):
    assert ts.store_and_read(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5, 20_000])
def test_slots_are_minimal_and_perfect(n):
    hashes = ts.mix(np.arange(n, dtype=np.uint64))
    index = ts.build_slots(hashes)
    assert sorted(ts.find_slots(index, hashes).tolist()) == list(range(n))


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    got = {r.doc_id: r for r in ts.store_and_read(docs).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        ids = direct(row.text)
        assert (got[row.doc_id].start, got[row.doc_id].n_tokens, got[row.doc_id].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
