"""Token ids of a text table in binary shards, with constant-time access by key.

Rows are range-partitioned by key, so shard after shard holds the ids in key
order.  Each shard file carries its raw ids and a minimal perfect hash index of
its keys: levels of bit arrays give every key of the shard its own slot from 0
to n - 1, and the slot holds a fingerprint of the key (which refuses keys that
are not stored), the position of its ids and their number.  Keys themselves are
not stored.

Shard file: ids, then the index arrays, then a JSON footer naming each array's
type, position and length, then the footer's length in eight bytes.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.store import open_folder, stored
from propwise.llm.text import cut_spans, gather, mix, slices, span_hashes, words
from propwise.session import run_folder

END_ID = 2
NULL_KEY = -(1 << 63)
READ_BYTES = 8 << 20


# --- minimal perfect hash -------------------------------------------------

def _spread(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E3779B9 + 1)) % np.uint64(size)).astype(np.int64)


def build_slots(hashes: np.ndarray, room: float = 1.5) -> dict[str, np.ndarray]:
    """Index arrays that give each distinct hash a slot of its own.

    On each level the hashes that meet no other one take their bit; the rest go
    on to the next level.  A slot's number is the count of bits set before it.
    """
    sizes, parts = [], []
    left = hashes
    while len(left):
        size = 64 * int(np.ceil(max(64, room * len(left)) / 64))
        at = _spread(left, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        left = left[~alone[at]]
    bits = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
    return {"level_bits": np.array(sizes, np.int64), "bits": bits, "bits_before": before}


def find_slots(index: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Each hash's slot; -1 where no level has its bit."""
    slots = np.full(len(hashes), -1, np.int64)
    open_, base = np.arange(len(hashes)), 0
    for level, size in enumerate(index["level_bits"].tolist()):
        at = _spread(hashes[open_], level, size) + base
        word, bit = index["bits"][at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit & np.uint64(1)).astype(bool)
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[open_[hit]] = (index["bits_before"][at >> 6] + below)[hit]
        open_, base = open_[~hit], base + size
    return slots


# --- encoding -------------------------------------------------------------

@dataclass
class WordEncoder:
    """Encodes texts word by word, for tokenizers that lower-case and drop white space.

    Such a tokenizer gives a text the ids of its words in turn, so each distinct
    word is encoded once and remembered; the table is emptied when full.
    """

    path: str
    capacity: int = 700_000
    slots: int = 1 << 21
    keys: np.ndarray = field(init=False)
    values: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(self.path)
        self.keys, self.values = np.zeros(self.slots, np.uint64), np.zeros(self.slots, np.int32)
        self._empty()

    def _empty(self) -> None:
        self.keys[:] = 0
        self.starts, self.lengths, self.ids = (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32))

    def _learn(self, texts: list[str]) -> np.ndarray:
        """Encode new words; returns their numbers in the table."""
        found = [e.ids for a in range(0, len(texts), 5000) for e in self.tokenizer.encode_batch_fast(texts[a:a + 5000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int32, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(lengths.sum()))
        n = len(self.starts)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, ids])
        return np.arange(n, n + len(found), dtype=np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids one after another, each row closed by ``end_id``, and the rows' lengths."""
        if len(self.starts) > self.capacity:
            self._empty()
        starts, ends, first = self._pieces(data, offsets)
        raw = data.tobytes()
        # Special tokens are told apart by case, so texts that may hold one keep it.
        hashes = span_hashes(data, starts, ends, fold_case=b"<|" not in raw) | np.uint64(1)
        at = (hashes >> np.uint64(1)).astype(np.int64) & (self.slots - 1)
        number, new = self.values[at], np.flatnonzero(self.keys[at] != hashes)
        if len(new):
            order = new[np.argsort(hashes[new], kind="stable")]
            lead = np.ones(len(order), bool)
            lead[1:] = hashes[order[1:]] != hashes[order[:-1]]
            heads = order[lead]
            learnt = self._learn([raw[a:b].decode() for a, b in zip(starts[heads].tolist(), ends[heads].tolist())])
            number[order] = learnt[np.cumsum(lead) - 1]
            self.keys[at[heads]], self.values[at[heads]] = hashes[heads], learnt
        lengths = self.lengths[number]
        ids = self.ids[gather(self.starts[number], lengths)]
        ends_at = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[first]
        return np.insert(ids, ends_at[1:], end_id), np.diff(ends_at) + 1

    @staticmethod
    def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, cut again where an ASCII letter or digit meets a common mark.

        The tokenizer never joins the two sides, and there are far fewer
        distinct words without their closing marks.
        """
        starts, ends, _ = words(data, offsets)
        return cut_spans(starts, ends, offsets, np.flatnonzero(_PLAIN[data[:-1]] & _MARK[data[1:]]) + 1)


_PLAIN, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_PLAIN[list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")] = True
_MARK[list(b".,;:!?%*$#&)")] = True


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder, kept from shard to shard."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def free_encoders() -> None:
    """Give the encoders' memory back; reading needs none."""
    _ENCODERS.clear()


# --- writing --------------------------------------------------------------

SHARD_SCHEMA = "shard long, file string, first_key long, last_key long, n_keys long, n_ids long"


def write_shard(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode one partition (``shard``, ``key``, ``text``, sorted by key) into one file.

    The file's name is new on every attempt; only the attempt that Spark counts
    reports its name.
    """
    encoder, out, file, shard, keys, lengths = None, None, "", 0, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        if out is None:
            encoder = word_encoder(tokenizer)
            kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
            system, root = open_folder(folder)
            system.create_dir(root, recursive=True)
            shard, file = batch.column(0)[0].as_py(), f"ids-{uuid.uuid4().hex}.bin"
            out = system.open_output_stream(f"{root}/{file}")
        keys.append(batch.column(1).to_numpy())
        for _, _, data, offsets in slices(batch.column(2), 500_000):
            ids, n = encoder.encode(data, offsets, end_id)
            out.write(ids.astype(kind).tobytes())
            lengths.append(n)
    if out is None:
        return
    key, length = np.concatenate(keys), np.concatenate(lengths)
    head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    starts = np.concatenate([[0], np.cumsum(length)])
    spans = np.diff(np.append(starts[head], starts[-1]))
    hashes = mix(key[head].view(np.uint64))
    index = build_slots(hashes)
    slot = find_slots(index, hashes)
    for name, values, dtype in (("fingerprints", hashes >> np.uint64(32), np.uint32), ("starts", starts[head], np.int64), ("lengths", spans, np.int64)):
        index[name] = np.empty(len(head), dtype)
        index[name][slot] = values
    footer, at = {"ids": [np.dtype(kind).str, 0, int(starts[-1])]}, int(starts[-1]) * np.dtype(kind).itemsize
    for name, values in index.items():
        footer[name] = [values.dtype.str, at, len(values)]
        out.write(values.tobytes())
        at += values.nbytes
    text = json.dumps(footer).encode()
    out.write(text + len(text).to_bytes(8, "little"))
    out.close()
    yield pa.RecordBatch.from_pydict({"shard": [shard], "file": [file], "first_key": [int(key[0])], "last_key": [int(key[-1])], "n_keys": [len(head)], "n_ids": [int(starts[-1])]})


@dataclass(frozen=True)
class TokenStore:
    """A written store: its folder and one row per shard, in key order."""

    folder: str
    shards: DataFrame


def write_store(docs: DataFrame, key: str, text: str, tokenizer: str, folder: str | None = None,
                end_id: int = END_ID) -> TokenStore:
    """Encode every row's whole text and write the ids in ascending key order.

    ``key`` is an integer column; a null key sorts first and is kept as the
    smallest 64-bit integer.  A null text is empty and gives just ``end_id``.
    Rows that repeat a key lie side by side and form one entry.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-ids")
    rows = (docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key", "text")
            .select(F.spark_partition_id().cast("long").alias("shard"), "key", "text"))
    shards = rows.mapInArrow(lambda batches: write_shard(batches, folder, tokenizer, end_id), SHARD_SCHEMA)
    return TokenStore(folder, stored(shards, "token-shards"))


# --- reading --------------------------------------------------------------

class Shard:
    """One open shard file; only the index is held in memory."""

    def __init__(self, folder: str, file: str) -> None:
        system, root = open_folder(folder)
        self.file = system.open_input_file(f"{root}/{file}")
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.footer = json.loads(self.file.read_at(length, size - 8 - length))
        self.index = {name: self._array(name) for name in self.footer if name != "ids"}

    def _array(self, name: str, start: int = 0, n: int | None = None) -> np.ndarray:
        dtype, at, length = self.footer[name]
        width = np.dtype(dtype).itemsize
        n = length if n is None else n
        return np.frombuffer(self.file.read_at(n * width, at + start * width), dtype)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each key's ids; a key that is not stored has number -1."""
        hashes = mix(keys.view(np.uint64))
        slot = find_slots(self.index, hashes)
        known = slot >= 0
        known[known] = self.index["fingerprints"][slot[known]] == (hashes[known] >> np.uint64(32)).astype(np.uint32)
        return np.where(known, self.index["starts"][slot], 0), np.where(known, self.index["lengths"][slot], -1)

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of ascending ranges; neighbours are read together."""
        step, first = READ_BYTES // 4, 0
        while first < len(starts):
            last = int(np.searchsorted(starts + lengths, starts[first] + step, "right"))
            last = max(last, first + 1)
            ids = self._array("ids", int(starts[first]), int(starts[last - 1] + lengths[last - 1] - starts[first]))
            for a, n in zip((starts[first:last] - starts[first]).tolist(), lengths[first:last].tolist()):
                yield ids[a:a + n]
            first = last


def fetch(store: TokenStore, keys: DataFrame, key: str, with_ids: bool = False) -> DataFrame:
    """Look keys up in a store: one row per distinct stored key.

    Returns ``key``, ``start`` (ids of all rows before it), ``n_tokens``,
    ``ids_crc32`` (over the ids as little-endian unsigned 32-bit integers) and,
    with ``with_ids``, the ids.  Keys that are not stored give no row.  The
    driver holds one small entry per shard.
    """
    shards = store.shards.orderBy("shard").collect()
    first = np.array([s.first_key for s in shards], np.int64)
    files, before = [s.file for s in shards], np.cumsum([0, *(s.n_ids for s in shards)])[:-1].tolist()
    folder = store.folder

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_encoders()
        for batch in batches:
            shard = np.searchsorted(first, batch.column(0).to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.maximum(shard, 0), pa.int64())], ["key", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, shard = -1, None
        for batch in batches:
            wanted, numbers = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for number in np.unique(numbers).tolist():
                if number != at:
                    at, shard = number, Shard(folder, files[number])
                asked = wanted[numbers == number]
                starts, lengths = shard.find(asked)
                there = lengths >= 0
                asked, starts, lengths = asked[there], starts[there], lengths[there]
                crc, ids = [], []
                for x in shard.read(starts, lengths):
                    x = x.astype("<u4")
                    crc.append(zlib.crc32(x.tobytes()))
                    if with_ids:
                        ids.append(x.astype(np.int64))
                columns = [pa.array(asked), pa.array(starts + before[number]), pa.array(lengths), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.list_(pa.int64()))] if with_ids else []), names)

    names = ["key", "start", "n_tokens", "ids_crc32"] + (["ids"] if with_ids else [])
    schema = "key long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    asked = keys.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key")).distinct()
    if not shards:
        return keys.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    found = (asked.mapInArrow(route, "key long, shard long").repartition("shard").sortWithinPartitions("shard", "key")
             .mapInArrow(read, schema))
    return found.withColumn("key", F.nullif("key", F.lit(NULL_KEY))).withColumnRenamed("key", key)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_and_read(docs: DataFrame) -> DataFrame:
    """Write a document table's ids and read every document back through the index."""
    return fetch(write_store(docs, "doc_id", "text", tokenizer_file()), docs, "doc_id")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, as its place, length and checksum in the written shards."""
    return store_and_read(spark.read.parquet(f"{data_dir}/documents.parquet"))
