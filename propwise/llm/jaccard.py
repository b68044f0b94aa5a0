"""Near-duplicate documents: exact Jaccard similarity join on word shingles.

A document's set holds its distinct five-word shingles; two documents link when
their sets' Jaccard similarity is at least 3/4.  The join is exact:

1.  Shingles are dealt over the cluster by hash.  One that no other document
    holds cannot be in an overlap, so only shared shingles go back to their
    documents, and a document with under 3/4 shared shingles has no partner.
2.  Equal sets become one class.
3.  In one fixed order, with common shingles last, two similar sets share ``k``
    shingles among the first quarter and ``k`` more of each, for every ``k``.
    Each class takes the greatest ``k``, up to an eighth of its size, that needs
    no common shingles.  Classes that share so much form families that may be
    similar.  A passage that different texts happen to share joins no families,
    however many hold it; only classes that are common shingles for more than
    three quarters meet through these.
4.  Each family is cut into tiles by set size: partners' sizes lie in the same
    or the next band, as bands are 4/3 wide.  In a tile, hashed bitmap
    signatures bound each overlap from above by counting differing bits, and
    only pairs within the bound are intersected as sorted arrays.  Pairs that
    earlier links connect already are not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.components import connected_components
from propwise.llm.packed import pack, run_lengths, unpack
from propwise.llm.store import stored
from propwise.llm.text import gather, mix, slices, text_shingles

NULL_ID = -(1 << 63)
SHARED = NULL_ID + 1  # stands for several documents of one slice
TILE_ROWS = 1500
FEW = 16  # a shingle of more classes is common
SIGNATURE_BITS = 1024
PART = "bucket int, docs binary, counts binary, hashes binary"
NAMES = ["bucket", "docs", "counts", "hashes"]


def _least(n: np.ndarray) -> np.ndarray:
    """Smallest overlap that a set of size ``n`` needs."""
    return -(-75 * n // 100)


def _parts(bucket: np.ndarray, docs: np.ndarray, hashes: np.ndarray, sizes: np.ndarray | None = None) -> pa.RecordBatch:
    """Rows by bucket of documents with their shingles, or with set sizes alone."""
    order = np.lexsort((docs, bucket)) if sizes is not None else np.argsort(bucket, kind="stable")
    bucket, docs = bucket[order], docs[order]
    heads = run_lengths(bucket)
    if sizes is not None:
        cuts = np.append(heads, len(bucket))
        return pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int32)), pack(docs, cuts), pack(sizes[order].astype(np.int32), cuts), pack(np.zeros(0, np.uint64), np.zeros(len(cuts), int))], NAMES)
    runs = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (bucket[1:] != bucket[:-1])])[:len(docs)])
    cuts = np.searchsorted(runs, np.append(heads, len(docs)))
    return pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int32)), pack(docs[runs], cuts), pack(np.diff(np.append(runs, len(docs))).astype(np.int32), cuts), pack(hashes[order], np.append(heads, len(docs)))], NAMES)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.uint16 if buckets < 1 << 16 else np.int32)


def deal_shingles(batches: Iterator[pa.RecordBatch], buckets: int, find: Callable = text_shingles,
                  kind: type = np.uint64) -> Iterator[pa.RecordBatch]:
    """Send each distinct shingle of a slice to its bucket, with its document.

    ``find`` gives the hashes to deal; they travel as ``kind``, whose loss of
    bits can only make a shingle look shared that is not.

    Shingles that several documents of the slice hold go to those documents'
    own buckets at once (numbered from ``buckets``); their shingle bucket gets
    one entry for all, so a very common shingle floods no bucket.
    """
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            ids, number = np.unique(batch.column(0)[first:end].to_numpy(), return_inverse=True)
            hashes, rows = find(data, offsets)
            order = np.argsort(hashes)
            hashes, owner = hashes[order], number[rows[order]]
            by_doc = np.argsort(owner.astype(np.uint16) if len(ids) < 1 << 16 else owner, kind="stable")
            hashes, owner = hashes[by_doc], owner[by_doc]
            new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)]
            hashes, owner = hashes[new], owner[new]
            yield _parts(_bucket(ids, buckets).astype(np.int32) + buckets, ids, hashes, np.bincount(owner, minlength=len(ids)))
            order = np.argsort(hashes)
            ordered = hashes[order]
            same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])[:len(ordered) + 1]
            common = np.zeros(len(hashes), bool)
            common[order] = same[:-1] | same[1:] if len(ordered) else common
            docs = ids[owner]
            if common.any():
                yield _parts(_bucket(docs[common], buckets).astype(np.int32) + buckets, docs[common], hashes[common].astype(kind))
                once = np.unique(hashes[common])
                yield _parts(_bucket(once, buckets), np.full(len(once), SHARED), once.astype(kind))
            if not common.all():
                yield _parts(_bucket(hashes[~common], buckets), docs[~common], hashes[~common].astype(kind))


def keep_shared(batches: Iterator[pa.RecordBatch], buckets: int, kind: type = np.uint64) -> Iterator[pa.RecordBatch]:
    """Return the shingles that at least two documents hold to their documents' buckets."""
    docs, hashes = [], []
    for batch in batches:
        own = batch.column(0).to_numpy() >= buckets
        if own.any():
            yield batch.filter(pa.array(own))
        batch = batch.filter(pa.array(~own))
        docs.append(np.repeat(unpack(batch.column(1), np.int64), unpack(batch.column(2), np.int32)))
        hashes.append(unpack(batch.column(3), kind))
    docs, hashes = np.concatenate([*docs, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*hashes, np.zeros(0, kind)]).astype(kind)
    order = np.argsort(hashes)
    docs, hashes = docs[order], hashes[order]
    heads = run_lengths(hashes)
    if not len(heads):
        return
    # A group is shared if it holds two documents, or the entry for several.
    spread = (np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)) | (docs[heads] == SHARED)
    keep = np.repeat(spread, np.diff(np.append(heads, len(docs)))) & (docs != SHARED)
    if keep.any():
        docs, hashes = docs[keep], hashes[keep]
        order = np.argsort(docs, kind="stable")
        yield _parts(_bucket(docs[order], buckets).astype(np.int32) + buckets, docs[order], hashes[order])


def gather_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its set's size and, if enough of it is shared, the shared shingles in order."""
    ids, sizes, docs, hashes = ([np.zeros(0, t)] for t in (np.int64, np.int64, np.int64, np.uint64))
    for batch in batches:
        alone = np.array([len(x) == 0 for x in batch.column(3).to_pylist()]) if batch.num_rows else np.zeros(0, bool)
        size, rest = batch.filter(pa.array(alone)), batch.filter(pa.array(~alone))
        ids.append(unpack(size.column(1), np.int64))
        sizes.append(unpack(size.column(2), np.int32).astype(np.int64))
        docs.append(np.repeat(unpack(rest.column(1), np.int64), unpack(rest.column(2), np.int32)))
        hashes.append(unpack(rest.column(3), np.uint64))
    ids, sizes, docs, hashes = map(np.concatenate, (ids, sizes, docs, hashes))
    if not len(ids):
        return
    order = np.lexsort((-sizes, ids))
    ids, sizes = ids[order], sizes[order]
    heads = run_lengths(ids)  # rows that repeat a document
    ids, sizes = ids[heads], sizes[heads]
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])])[:len(docs)]
    docs, hashes = docs[new], hashes[new]
    first = np.searchsorted(docs, ids)
    shared = np.searchsorted(docs, ids, "right") - first
    enough = (shared >= _least(sizes)) & (sizes > 0)
    held = enough[np.searchsorted(ids, docs)]
    cuts = np.concatenate([[0], np.cumsum(np.where(enough, shared, 0))])
    hashes = hashes[held]
    for a in range(0, len(ids), 2000):
        b = min(a + 2000, len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), pa.array(sizes[a:b]), pa.array(np.where(enough, shared, 0)[a:b]), pack(hashes[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a])], ["doc_id", "n_shingles", "n_shared", "shared"])


def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and shared shingle."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), batch.column(1).to_numpy())), pa.array(unpack(batch.column(2), np.uint64).view(np.int64))], ["rep", "shingle"])


def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles among which a class shares ``needed`` ones with every similar class.

    Unshared shingles come first in the order, so they use up part of the
    places, and those listed as ``common`` come last.  Of two classes the
    smaller ``needed`` holds for both.
    """
    for batch in batches:
        n, shared = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        hashes, row = unpack(batch.column(3), np.uint64), np.repeat(np.arange(len(n)), shared)
        common = np.isin(hashes, batch.column(4).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
        hashes = hashes[np.lexsort((hashes, common, row))]
        rare = n - np.bincount(row[common], minlength=len(n))
        needed = np.clip(rare - (n - _least(n)), 1, n // 8 + 1)
        take = np.clip(n - _least(n) + needed - (n - shared), 0, shared)
        at = gather(np.cumsum(shared) - shared, take)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column(0).to_numpy(), take)), pa.array(hashes[at].view(np.int64)), pa.array(np.repeat(needed, take))], ["rep", "shingle", "needed"])


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes with the number of first shingles they share here and the number they need.

    Holders of a common shingle are each paired with one of them, as if they shared enough.
    """
    parts = [[batch.column(i).to_numpy() for i in range(3)] for batch in batches]
    if not parts:
        return
    rep, shingle, needed = map(np.concatenate, zip(*parts))
    order = np.lexsort((rep, shingle))
    rep, shingle, needed = rep[order], shingle[order], needed[order]
    heads = run_lengths(shingle)
    size = np.diff(np.append(heads, len(rep)))
    few, head = np.repeat(size <= FEW, size), np.repeat(heads, size)
    one, other = [np.flatnonzero(~few)], [head[~few]]
    for step in range(1, FEW):
        first = np.flatnonzero((shingle[step:] == shingle[:-step]) & few[step:])
        one.append(first + step)
        other.append(first)
    found = np.repeat([True, False], [len(one[0]), sum(map(len, one[1:]))])
    one, other = np.concatenate(one), np.concatenate(other)
    need = np.minimum(needed[one], needed[other])
    one, other, count = rep[one], rep[other], np.where(found, need, 1)
    order = np.lexsort((other, one))
    one, other, need, count = one[order], other[order], need[order], count[order]
    new = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (other[1:] != other[:-1])])[:len(one)])
    if len(new):
        yield pa.RecordBatch.from_arrays([pa.array(one[new]), pa.array(other[new]), pa.array(np.add.reduceat(count, new)), pa.array(need[new])], ["a", "b", "met", "needed"])


def families_of(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the classes that may be similar to another one; similar ones share a component."""
    held = classes.select("rep", "n_shared", "shared").mapInArrow(all_shingles, "rep long, shingle long")
    common = stored(held.groupBy("shingle").count().where(F.col("count") > FEW).select("shingle"), "common-shingles")
    own = stored(held.join(common, "shingle").groupBy(F.col("rep").alias("r")).agg(F.collect_list("shingle").alias("common")), "own-common-shingles")
    first = (classes.join(own, F.col("rep") == F.col("r"), "left").select("rep", "n_shingles", "n_shared", "shared", "common")
             .mapInArrow(first_shingles, "rep long, shingle long, needed long"))
    links = (first.repartition("shingle").mapInArrow(meetings, "a long, b long, met long, needed long")
             .groupBy("a", "b").agg(F.sum("met").alias("met"), F.max("needed").alias("needed")).where("met >= needed"))
    return connected_components(links.select("a", "b"))


def tile_links(table: pa.Table) -> pa.Table:
    """Links that connect a tile's similar classes: for every similar pair, a path."""
    table = table.sort_by([("n_shingles", "ascending"), ("rep", "ascending")])
    reps, n = table["rep"].to_numpy(), table["n_shingles"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shared"].to_pylist()]
    held = np.array([len(x) for x in sets])
    signs = np.zeros((len(sets), SIGNATURE_BITS), bool)
    for row, x in enumerate(sets):
        signs[row] = np.bincount((x >> np.uint64(20)).astype(np.int64) % SIGNATURE_BITS, minlength=SIGNATURE_BITS) & 1
    signs = np.packbits(signs, axis=1).view(np.uint64)
    root, found = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        end = int(np.searchsorted(n, n[i] * 100 // 75, "right"))
        later = slice(i + 1, end)
        differ = np.bitwise_count(signs[later] ^ signs[i]).sum(1, dtype=np.int64)
        # |x and y| = (|x| + |y| - |x xor y|) / 2, and differing bits never exceed |x xor y|.
        most = (held[later] + held[i] - differ) // 2
        for j in (np.flatnonzero(175 * most >= 75 * (n[later] + n[i])) + i + 1).tolist():
            if root[j] == root[i]:
                continue
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= 75 * (n[i] + n[j] - overlap):
                root[root == root[j]] = root[i]
                found.append((reps[i], reps[j]))
    return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})


def tiles(members: DataFrame) -> DataFrame:
    """Copies of family members for every tile they take part in.

    A tile spans two neighbouring size bands of one family.  Where those hold
    more than ``TILE_ROWS`` members, they are cut into chunks, and every two
    chunks make a tile.
    """
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(4 / 3)) + 1e-9).cast("int")
    spans = members.withColumn("span", F.explode(F.array(band, band - 1)))
    counts = stored(spans.groupBy(F.col("family").alias("f"), F.col("span").alias("s")).count().where("count > 1")
                    .select("f", "s", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("chunks")), "tiles")
    chunk, other = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (spans.join(counts, (F.col("family") == F.col("f")) & (F.col("span") == F.col("s"))).withColumn("chunk", chunk).withColumn("other", other)
            .select("family", "span", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "rep", "n_shingles", "shared"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest linked ``doc_id``) of every document.

    Texts without words have no shingles and link with nothing.  Rows that
    repeat a ``doc_id`` count as one document that holds all their shingles; a
    null ``doc_id`` is a document of its own.
    """
    spark = docs.sparkSession
    buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")
    dealt = rows.mapInArrow(lambda b: deal_shingles(b, buckets), PART).repartitionById(buckets, "bucket")
    sets = stored(dealt.mapInArrow(lambda b: keep_shared(b, buckets), PART).repartitionById(buckets, "bucket")
                  .mapInArrow(gather_sets, "doc_id long, n_shingles long, n_shared long, shared binary"), "shingle-sets")
    class_key = F.when(F.col("n_shared") == F.col("n_shingles"), F.md5("shared")).otherwise(F.col("doc_id").cast("string"))
    keyed = sets.where("n_shared > 0").withColumn("class", class_key)
    classes = stored(keyed.groupBy("class").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("n_shared").alias("n_shared"), F.first("shared").alias("shared")), "classes")

    families = stored(families_of(classes), "families")
    members = stored(classes.join(families, F.col("rep") == F.col("node")).select("rep", "n_shingles", "shared", F.col("component").alias("family")), "members")
    links = tiles(members).groupBy("family", "span", "low", "high").applyInArrow(tile_links, "a long, b long")
    groups = stored(connected_components(links), "components")

    reps = classes.select(F.col("class").alias("c"), "rep").join(groups, F.col("rep") == F.col("node"), "left").select("c", F.coalesce("component", "rep").alias("component"))
    found = (sets.withColumn("class", F.when(F.col("n_shared") > 0, class_key)).drop("shared").join(stored(reps, "class-components"), F.col("class") == F.col("c"), "left"))
    real = lambda c: F.nullif(c, F.lit(NULL_ID))
    return found.select(real(F.col("doc_id")).alias("doc_id"), "n_shingles", real(F.coalesce("component", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``."""
    copies = stored(near_duplicates(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_copy")), "near-copies")
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
