"""A reproducible shuffle of a whole table into shards of equal row counts.

Rows are numbered 0, 1, ... by key over the whole table.  A Feistel network is
a one-to-one map of the numbers below a power of four, whatever its round
function; numbers that leave the table's range are mapped again until they
return ("cycle walking"), which keeps the map one to one on the range.  A row's
mapped number gives its shard (the remainder) and its slot there (the quotient),
so any row's place follows from its number alone, and the row at any place from
``number_at``.  Nothing else is stored or sorted to shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.llm.store import stored
from propwise.llm.text import mix
from propwise.session import run_folder

ROUNDS = 6
SHARDS = 8
SEED = 20_011
ROW_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def _feistel(x: np.ndarray, half: int, seed: int, back: bool) -> np.ndarray:
    """One pass of the network over numbers of ``2 * half`` bits."""
    low = np.uint64((1 << half) - 1)
    left, right = x >> np.uint64(half), x & low
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % (1 << 64))
        if back:
            left, right = right ^ (mix(left ^ key) & low), left
        else:
            left, right = right, left ^ (mix(right ^ key) & low)
    return (left << np.uint64(half)) | right


def permute(numbers: np.ndarray, total: int, seed: int = SEED, back: bool = False) -> np.ndarray:
    """Each number's image under a seeded permutation of ``0 .. total - 1``, or with ``back`` its origin."""
    half = max(1, -(-max(total - 1, 1).bit_length() // 2))
    out = _feistel(np.asarray(numbers).astype(np.uint64), half, seed, back)
    while (outside := out >= np.uint64(total)).any():
        out[outside] = _feistel(out[outside], half, seed, back)
    return out.astype(np.int64)


def place_of(numbers: np.ndarray, total: int, shards: int = SHARDS, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of rows by their numbers."""
    at = permute(numbers, total, seed)
    return at % shards, at // shards


def number_at(shard: np.ndarray, slot: np.ndarray, total: int, shards: int = SHARDS, seed: int = SEED) -> np.ndarray:
    """Numbers of the rows at the given places."""
    return permute(np.asarray(slot) * shards + np.asarray(shard), total, seed, back=True)


@dataclass(frozen=True)
class Shards:
    """Written shards: one Parquet folder ``shard=N`` each, whose files hold its slots in order."""

    folder: str
    total: int
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)


def _in_key_order(rows: DataFrame, key: str) -> DataFrame:
    """Rows (as ``row``) written in key order, with their place ``at`` (partition and place in it).

    Rows that repeat a key are ordered by their content, then by where they
    were read, so one key can fill several partitions.
    """
    kinds = [f.name for f in rows.schema.fields if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    marked = rows.select(F.struct("*").alias("row"), F.xxhash64(*[F.col(f"`{c}`") for c in kinds]).alias("content"),
                         F.monotonically_increasing_id().alias("read_at"))
    order = [F.col("row").getField(key).asc_nulls_first(), F.col("content"), F.col("read_at")]
    return stored(marked.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("row", F.monotonically_increasing_id().alias("at")), "rows-in-key-order", "zstd")


def write_shards(rows: DataFrame, key: str, shards: int = SHARDS, seed: int = SEED, folder: str | None = None) -> Shards:
    """Shuffle all rows into ``shards`` folders; their row counts differ by one at most.

    The result depends on the rows, their keys, ``shards`` and ``seed``, not on
    how the table is split.  Null keys come first.  Rows that repeat a key, or
    are equal throughout, each get a place.  All columns are kept, but ``row_number``,
    ``shard`` and ``slot`` replace columns of these names.  An empty table
    gives no rows.  Texts of any length travel with their rows.
    """
    spark = rows.sparkSession
    folder = folder or run_folder(spark, "shards")
    ordered = _in_key_order(rows, key)
    counts = {r.part: r.n for r in ordered.groupBy(F.shiftrightunsigned("at", ROW_BITS).alias("part"))
              .agg(F.count("*").alias("n")).collect()}  # one small row per partition
    sizes = np.array([counts.get(p, 0) for p in range(max(counts, default=0) + 1)], np.int64)
    before, total = np.cumsum(sizes) - sizes, int(sizes.sum())

    @F.arrow_udf("struct<row_number: long, shard: int, slot: long>")
    def place(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        number = before[at >> ROW_BITS] + (at & ((1 << ROW_BITS) - 1))
        shard, slot = place_of(number, total, shards, seed)
        return pa.StructArray.from_arrays([pa.array(number), pa.array(shard.astype(np.int32)), pa.array(slot)],
                                          ["row_number", "shard", "slot"])

    own = ["row_number", "shard", "slot"]
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in own]
    placed = ordered.select("row", place("at").alias("place")).select(*kept, "place.row_number", "place.slot", "place.shard")
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
           .write.option("compression", "zstd").partitionBy("shard").parquet(folder))
    return Shards(folder, total, placed.schema)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards and read back: place, size and checksum of each.

    A document's size is its text's UTF-8 bytes and one more; a null text has no bytes.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return write_shards(docs, "doc_id").read(spark).select(
        "doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))
