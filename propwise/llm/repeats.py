"""Passages that repeat across documents, found by sorting suffixes.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
in a document with a smaller id.  Sorting every suffix of a corpus would move
each text many times over, so suffixes are first narrowed down, without losing
a repeat: every window of ``LENGTH`` bytes is named by the smallest hash of the
``GRAM``-byte strings in it, equal windows have equal names, and windows whose
name occurs in one document only are left out.

The windows that are left meet by name.  A name that very many texts hold would
bring all their windows to one task, so its windows are compared within each
slice of texts first, and only those with the slice's smallest id go on, dealt
one by one by their bytes.  Windows that meet are sorted as suffixes, deep and
shallow: by their first 16 bytes, then, within groups that agree so far, by a
fingerprint of the rest, which is compared as bytes between neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.jaccard import NULL_ID, PART, deal_shingles, keep_shared
from propwise.llm.packed import pack, run_lengths, unpack
from propwise.llm.store import stored
from propwise.llm.text import CODES, buffers, gather, mix, powers, slices, span_hashes

LENGTH = 50
GRAM = 20
SORT_WINDOWS = 400_000
COMMON_TEXTS = 5000
COUNTED_TEXTS = 16  # fewer in one batch are not counted, so that counts stay few
WINDOW_FIELDS = ["bucket", "names", "rows", "ids", "places", "counts", "bytes"]
SPANS = "row long, start long, end long"


def window_names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one name: name, row, first window's byte, number of windows."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[False][data] * up[:len(data)], out=sums[1:])
    least, span = mix((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1]), 1
    while span * 2 <= LENGTH - GRAM + 1:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[LENGTH - GRAM + 1 - span:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[1:][row]
    begins = np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])])
    at = np.flatnonzero(begins)
    count = np.diff(np.append(at, len(least)))
    good = inside[at]
    return least[at][good], row[at][good], at[good], count[good]


def _names(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return window_names(data, offsets)[:2]


def gather_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text with the shared names it holds."""
    docs, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for batch in batches:
        batch = batch.filter(pa.array([len(x) > 0 for x in batch.column(3).to_pylist()], pa.bool_()))
        docs.append(np.repeat(unpack(batch.column(1), np.int64), unpack(batch.column(2), np.int32)))
        names.append(unpack(batch.column(3), np.uint32))
    docs, names = np.concatenate(docs), np.concatenate(names)
    order = np.argsort(docs, kind="stable")
    docs, names = docs[order], names[order]
    heads = run_lengths(docs)
    if len(heads):
        yield pa.RecordBatch.from_arrays([pa.array(docs[heads]), pack(names, np.append(heads, len(docs)))], ["key", "names"])


def count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a batch hold a name, for names that several do."""
    for batch in batches:
        names, texts = np.unique(unpack(batch.column(0), np.uint32), return_counts=True)
        several = texts >= COUNTED_TEXTS
        yield pa.RecordBatch.from_arrays([pa.array(names[several].astype(np.int64)), pa.array(texts[several])], ["name", "texts"])


def common_names(names: DataFrame) -> np.ndarray:
    """Names held by so many texts that one task should not get all their windows."""
    counts = names.select("names").mapInArrow(count_names, "name long, texts long").groupBy("name").agg(F.sum("texts").alias("texts"))
    return np.sort(np.array([r.name for r in counts.where(F.col("texts") >= COMMON_TEXTS).collect()], np.uint32))


def _deal(bucket: np.ndarray, runs: tuple[np.ndarray, ...], data: np.ndarray, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows (name, row, id, place, count) by bucket, with their bytes from ``at``."""
    if len(bucket):
        order = np.argsort(bucket, kind="stable")
        cuts = np.append(run_lengths(bucket[order]), len(bucket))
        size = runs[4][order] + LENGTH - 1
        text = data[gather(at[order], size)]
        kinds = (np.uint32, np.int64, np.int64, np.int32, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts[:-1]].astype(np.int32)), *[pack(x[order].astype(kind), cuts) for x, kind in zip(runs, kinds)],
                                          pack(text, np.concatenate([[0], np.cumsum(size)])[cuts])], WINDOW_FIELDS)


def _deal_common(data: np.ndarray, row: np.ndarray, at: np.ndarray, count: np.ndarray, offsets: np.ndarray, keys: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Windows with common names: spans of those that repeat a smaller id of the slice, and the others by their bytes."""
    at = np.repeat(at - np.cumsum(count) + count, count) + np.arange(count.sum())
    row = np.repeat(row, count)
    order, groups = equal_windows(data, at)
    smallest = np.minimum.reduceat(ids[row[order]], groups)
    again = np.zeros(len(at), bool)
    again[order] = ids[row[order]] > np.repeat(smallest, np.diff(np.append(groups, len(order))))
    begins = lambda at, row, *more: np.concatenate([[True], (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]) | np.any([x[1:] != x[:-1] for x in more], axis=0)])[:len(at)]
    if again.any():
        spot, own = at[again], row[again]
        new = np.flatnonzero(begins(spot, own))
        size = np.diff(np.append(new, len(spot))) + LENGTH - 1
        key, none = keys[own[new]], np.zeros(len(new) + 1, int)
        alone = np.arange(len(new) + 1)
        yield pa.RecordBatch.from_arrays([pa.array((key % buckets).astype(np.int32)), pack(np.zeros(0, np.uint32), none), pack(key, alone), pack(np.zeros(0, np.int64), none),
                                          pack((spot - offsets[own])[new].astype(np.int32), alone), pack(size.astype(np.int32), alone), pack(np.zeros(0, np.uint8), none)], WINDOW_FIELDS)
    at, row = at[~again], row[~again]
    name = span_hashes(data, at, at + LENGTH, fold_case=False)
    new = np.flatnonzero(begins(at, row, name))
    count, name, at, row = np.diff(np.append(new, len(at))), name[new], at[new], row[new]
    yield from _deal((name >> np.uint64(32)).astype(np.int64) % buckets, (name, keys[row], ids[row], at - offsets[row], count), data, at)


def shared_windows(batches: Iterator[pa.RecordBatch], buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's runs of windows whose name is shared, dealt by name.

    Rows without names are spans already known to repeat (see ``_deal_common``).
    """
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for first, end, data, offsets in slices(batch.column(2)):
            name, row, at, count = window_names(data, offsets)
            wanted = batch.column(3)[first:end]
            lengths = np.array([len(x) // 4 for x in wanted.to_pylist()], np.int64)
            known = np.unique(np.repeat(np.arange(end - first), lengths).astype(np.uint64) << np.uint64(32) | unpack(wanted, np.uint32))
            hit = np.isin(row.astype(np.uint64) << np.uint64(32) | name.astype(np.uint32), known)
            often = hit & np.isin(name.astype(np.uint32), common)
            if often.any():
                yield from _deal_common(data, row[often], at[often], count[often], offsets, keys[first:end], ids[first:end], buckets)
                hit &= ~often
            name, row, at, count = name[hit], row[hit], at[hit], count[hit]
            yield from _deal((name >> np.uint64(32)).astype(np.int64) % buckets, (name, keys[first:end][row], ids[first:end][row], at - offsets[row], count), data, at)


def equal_windows(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows as suffixes, and where each group of equal ones begins."""
    words = np.ndarray(len(text) - 7, ">u8", text.tobytes(), strides=(1,))
    word = lambda k: words[starts + min(8 * k, LENGTH - 8)].astype(np.uint64)
    last = -(-LENGTH // 8)
    shallow = np.lexsort((word(1), word(0)))
    first, second = word(0)[shallow], word(1)[shallow]
    group = np.cumsum(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    rest = np.zeros(len(starts), np.uint64)
    for k in range(2, last):
        rest = mix(rest + word(k))
    order = shallow[np.lexsort((rest[shallow], group))]
    new = np.zeros(len(starts), bool)
    new[0] = True
    for k in range(last):
        w = word(k)[order]
        new[1:] |= w[1:] != w[:-1]
    return order, np.flatnonzero(new)


def repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that also start in a document with a smaller id."""
    runs, texts = [np.zeros((0, 5), np.int64)], [np.zeros(0, np.uint8)]
    for batch in batches:
        known = pc.equal(pc.binary_length(batch.column(1)), 0)
        if pc.any(known).as_py():
            row, start, size = (unpack(batch.filter(known).column(i), kind).astype(np.int64) for i, kind in ((2, np.int64), (4, np.int32), (5, np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(start), pa.array(start + size)], ["row", "start", "end"])
            batch = batch.filter(pc.invert(known))
        kinds = (np.uint32, np.int64, np.int64, np.int32, np.int32)
        runs.append(np.column_stack([unpack(batch.column(i), kind).astype(np.int64) for i, kind in enumerate(kinds, 1)]))
        texts.append(unpack(batch.column(6), np.uint8))
    runs, text = np.concatenate(runs), np.concatenate(texts)
    if not len(runs):
        return
    del texts
    begin = np.cumsum(runs[:, 4] + LENGTH - 1) - (runs[:, 4] + LENGTH - 1)
    order = np.argsort(runs[:, 0], kind="stable")
    runs, begin = runs[order], begin[order]
    # Names are handled some at a time, so only their windows are sorted together.
    heads = run_lengths(runs[:, 0])
    done = np.cumsum(np.add.reduceat(runs[:, 4], heads)) // SORT_WINDOWS
    cuts = np.append(heads[run_lengths(done)], len(runs))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        own, count = runs[a:b], runs[a:b, 4]
        run = np.repeat(np.arange(b - a), count)
        step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        order, groups = equal_windows(text, begin[a:b][run] + step)
        smallest = np.minimum.reduceat(own[run[order], 2], groups)
        again = np.zeros(len(run), bool)
        again[order] = own[run[order], 2] > np.repeat(smallest, np.diff(np.append(groups, len(order))))
        at = np.flatnonzero(again)
        if len(at):
            new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (run[at[1:]] != run[at[:-1]])])
            first, last = at[new], at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(own[run[first], 1]), pa.array(own[run[first], 3] + step[first]), pa.array(own[run[last], 3] + step[last] + LENGTH)], ["row", "start", "end"])


def cut_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each text's spans: counts, and the rest of its bytes."""
    for batch in batches:
        data, offsets = buffers(batch.column(1))
        out = []
        for i, (doc, spans) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
            text, kept, at, n = data[offsets[i]:offsets[i + 1]].tobytes(), [], 0, 0
            for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                if a > at or n == 0:
                    n += 1
                    kept.append(text[at:a])
                at = max(at, b)
            rest = b"".join([*kept, text[at:]])
            out.append((doc, len(text), len(text) - len(rest), n, hashlib.sha256(rest).hexdigest(), rest))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.string(), pa.binary()))] if out else [pa.array([], t) for t in (*[pa.int64()] * 4, pa.string(), pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that repeat one with a smaller id.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes.
    Texts are judged as given, not by what is left of others.  A null text is
    empty; a null id comes before all others; rows with one id never remove
    each other's bytes.
    """
    spark = docs.sparkSession
    buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    names = stored(rows.select("key", "text").mapInArrow(lambda b: deal_shingles(b, buckets, _names, np.uint32), PART).repartitionById(buckets, "bucket")
                   .mapInArrow(lambda b: keep_shared(b, buckets, np.uint32), PART).repartitionById(buckets, "bucket")
                   .mapInArrow(gather_names, "key long, names binary"), "shared-names")
    common = common_names(names)
    windows = rows.join(names, "key").select("key", "id", "text", "names").mapInArrow(lambda b: shared_windows(b, buckets, common), "bucket int, " + ", ".join(f"{x} binary" for x in WINDOW_FIELDS[1:]))
    spans = windows.repartitionById(buckets, "bucket").mapInArrow(repeated_spans, SPANS)
    by_row = stored(spans.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    found = rows.join(by_row, F.col("key") == F.col("row"), "left").select("id", "text", "spans")
    return (found.mapInArrow(cut_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_ID))))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
