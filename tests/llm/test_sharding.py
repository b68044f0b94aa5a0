"""Places against the permutation's laws, and written shards against their rows."""

import numpy as np
import pytest

from propwise.llm.sharding import number_at, permute, place_of, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 7, 64, 1000, 4097])
def test_permutation(total):
    numbers = np.arange(total)
    assert sorted(permute(numbers, total).tolist()) == numbers.tolist()
    assert permute(permute(numbers, total), total, back=True).tolist() == numbers.tolist()
    assert number_at(*place_of(numbers, total, 3), total, 3).tolist() == numbers.tolist()


def test_seed_and_spread():
    numbers = np.arange(100_000)
    first, second = permute(numbers, 100_000, 1), permute(numbers, 100_000, 2)
    assert (first == second).mean() < 0.001 and abs(np.corrcoef(numbers, first)[0, 1]) < 0.02
    assert permute(np.array([10**12 - 1]), 10**12, 1)[0] < 10**12


def rows_of(shards, spark):
    return sorted(tuple(r) for r in shards.read(spark).select("shard", "slot", "row_number", "doc_id", "text").collect())


def test_shards(spark):
    rows = [(i * 7 % 50, "x" * i) for i in range(50)] + [(None, None), (None, ""), (99, "long " * 100_000)] + [(3, "same")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as shard", "1 as at", "map(1, 2) as row")
    got = write_shards(docs, "doc_id", 4)
    found = rows_of(got, spark)
    assert sorted(((r[3], r[4]) for r in found), key=str) == sorted(rows, key=str)
    slots = {s: [r[1] for r in found if r[0] == s] for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    by_number = sorted(found, key=lambda r: r[2])
    assert [r[2] for r in by_number] == list(range(len(rows)))
    keys = [-1 if r[3] is None else r[3] for r in by_number]
    assert keys == sorted(keys)
    assert rows_of(write_shards(docs.repartition(13), "doc_id", 4), spark) == found
    assert got.read(spark).columns == ["doc_id", "text", "at", "row", "row_number", "slot", "shard"]


def test_empty(spark):
    empty = write_shards(spark.createDataFrame([], "doc_id long, text string"), "doc_id")
    assert empty.total == 0 and empty.read(spark).count() == 0
