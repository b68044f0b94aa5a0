"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that score nearly as high.

Scores are integer inner products.  Every vector is cut into segments, whose
means and deviations are stored.  Within a segment of ``m`` components the
product of two vectors lies at ``m * mean * mean``, plus or minus
``m * deviation * deviation`` at most, so the segments' sums bound a score from
both sides.  A search starts with few long segments; anchors and rows that may
still meet are looked at in shorter ones, and only what is left is scored.

Anchors are written to the shared folder.  Each task holds one chunk of rows and
reads the anchors block by block, so neither side is shuffled or has to fit in
memory whole; a chunk sends the best ``k`` rows per anchor on, no other pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwise.llm.packed import pack, unpack
from propwise.llm.store import stored, table_blocks
from propwise.llm.vectors import integers, largest_component, usable
from propwise.session import run_folder

SEGMENTS = (4, 16, 32)  # per vector, from the first look to the last
CHUNK_ROWS = 65_536
BLOCK_ROWS = 4_096
ANCHOR_ROWS = 512
FAR = 1 << 62
ENCODED = "vec_id long, label long, parts binary, summary binary"


def summarize(values: np.ndarray, segments: int = SEGMENTS[-1]) -> np.ndarray:
    """Means, then deviations, of each row's segments, times the root of a segment's length."""
    parts = values.reshape(len(values), segments, -1).astype(np.float64)
    root = np.sqrt(parts.shape[2])
    return np.concatenate([parts.mean(2) * root, parts.std(2) * root], axis=1).astype(np.float32)


def coarser(summary: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of longer segments from those of the shortest."""
    mean, deviation = (x.reshape(len(x), segments, -1).astype(np.float64) for x in np.split(summary, 2, axis=1))
    joint = mean.sum(2) / np.sqrt(mean.shape[2])
    spread = (deviation ** 2).sum(2) + (mean ** 2).sum(2) - joint ** 2
    return joint.astype(np.float32), np.sqrt(np.maximum(spread, 0)).astype(np.float32)


@dataclass
class Rows:
    """A block of encoded vectors in id order."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Rows:
        ids = batch.column("vec_id").to_numpy()
        column = lambda name, kind: unpack(pa.chunked_array([batch.column(name)] if isinstance(batch, pa.RecordBatch) else batch.column(name).chunks).combine_chunks(), kind).reshape(len(ids), -1)
        values, summary, order = column("parts", np.int32).astype(np.float64), column("summary", np.float32), np.argsort(ids)
        return cls(ids[order], batch.column("label").to_numpy()[order], values[order], [coarser(summary[order], s) for s in SEGMENTS])

    def part(self, a: int, b: int) -> Rows:
        return Rows(self.ids[a:b], self.labels[a:b], self.values[a:b], [(m[a:b], d[a:b]) for m, d in self.levels])


def pairs_between(anchors: Rows, rows: Rows, alike: bool, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of all pairs of equal (or, without ``alike``, different) labels that score from ``low`` to ``high``."""
    alive = ((anchors.labels[:, None] == rows.labels) == alike) & (anchors.ids[:, None] != rows.ids)
    i, j = np.arange(len(anchors.ids)), np.arange(len(rows.ids))
    length = lambda x: np.sqrt((x.values ** 2).sum(1))
    slack = 1 + 1e-5 * length(anchors) * length(rows).max(initial=0)  # the summaries are rounded
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.levels, rows.levels):
        centre, reach = mean[i] @ row_mean[j].T, deviation[i] @ row_deviation[j].T
        alive &= (centre + reach >= (low - slack)[i, None]) & (centre - reach <= (high + slack)[i, None])
        some, others = alive.any(1), alive.any(0)
        i, j, alive = i[some], j[others], alive[some][:, others]
    score = anchors.values[i] @ rows.values[j].T  # sums of integers below 2**53, so exact
    a, b = np.nonzero(alive & (score >= low[i, None]) & (score <= high[i, None]))
    return i[a], j[b], score[a, b].astype(np.int64)


def best_rows(anchors: Rows, rows: Rows, alike: bool, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` rows for every range of scores of every anchor.

    ``low`` and ``high`` have one column per range.  Returns the range's number
    (anchor by anchor), the row's id and its score.  Rows come in id order, so
    once a range has ``k`` rows, a later one needs a higher score.
    """
    ranges, floor = low.shape[1], low.copy()
    group, ids, scores = (np.zeros(0, np.int64) for _ in range(3))
    for a in range(0, len(rows.ids), BLOCK_ROWS):
        part = rows.part(a, a + BLOCK_ROWS)
        i, j, score = pairs_between(anchors, part, alike, floor.min(1), high.max(1))
        pair, at = np.nonzero((score[:, None] >= floor[i]) & (score[:, None] <= high[i]))
        group, ids, scores = (np.concatenate(x) for x in ((group, i[pair] * ranges + at), (ids, part.ids[j[pair]]), (scores, score[pair])))
        order = np.lexsort((ids, -scores, group))
        group, ids, scores = group[order], ids[order], scores[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = place == k - 1
        floor.ravel()[group[full]] = scores[full] + 1
        kept = place < k
        group, ids, scores = group[kept], ids[kept], scores[kept]
    return group, ids, scores


def _best(rows: DataFrame, anchors: DataFrame, alike: bool, k: int) -> DataFrame:
    """``anchor_id``, ``number`` of its range, ``vec_id`` and ``score`` of each range's best rows.

    ``anchors`` are encoded rows with ``lows`` and ``highs``, the ends of their ranges.
    """
    folder = run_folder(rows.sparkSession, "anchors")
    anchors.write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held, n = [*held, batch], n + batch.num_rows
            if n >= CHUNK_ROWS:
                yield from against_all(held)
                held, n = [], 0
        if n:
            yield from against_all(held)

    def against_all(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = Rows.of(pa.Table.from_batches(held))
        for block in table_blocks(folder, ANCHOR_ROWS):
            block = block.take(pa.array(np.argsort(block.column("vec_id").to_numpy())))
            low, high = (_padded(block.column(name), empty) for name, empty in (("lows", FAR), ("highs", -FAR)))
            group, ids, scores = best_rows(Rows.of(block), chunk, alike, low, high, k)
            anchor = block.column("vec_id").to_numpy()[group // low.shape[1]]
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array((group % low.shape[1]).astype(np.int32)), pa.array(ids), pa.array(scores)], ["anchor_id", "number", "vec_id", "score"])

    found = rows.mapInArrow(search, "anchor_id long, number int, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _padded(column: pa.Array, empty: int) -> np.ndarray:
    """Lists of different lengths as rows of one array."""
    lists = column.to_pylist()
    return np.array([x + [empty] * (max(map(len, lists)) - len(x)) for x in lists], np.int64).reshape(len(lists), -1)


def _encoded(rows: DataFrame, key: str, vector: str, label: str, dims: int) -> DataFrame:
    kept = (rows.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("x"))
                .where(usable(F.col("x"), dims) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()))
    most = largest_component(kept, "x") or 0
    if dims * most * most >= 1 << 53:
        raise ValueError(f"a component of {most} is too large for exact scores")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.pad(integers(batch.column(2), dims), ((0, 0), (0, -dims % SEGMENTS[-1])))
            summary, cuts = summarize(values), np.arange(len(values) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pack(values.astype(np.int32).ravel(), cuts * values.shape[1]), pack(summary.ravel(), cuts * summary.shape[1])], ["vec_id", "label", "parts", "summary"])

    single = kept.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.label", "row.x")
    return stored(single.mapInArrow(encode, ENCODED), "vector-segments")


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, dims: int = 64) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` rows of
    another label that score between ``least_percent`` of the positive's score and that score.

    ``anchors`` is a condition on ``vec_id``.  Higher scores come first, equal
    ones by smaller id.  Component x counts as ``floor(256 * x)``.  Rows without
    an id or label, and vectors with another number of components than ``dims``
    or with a null or non-finite one, take no part.  Rows that repeat an id
    count as one, the least by label and components.  An anchor without
    positives, or a positive without negatives, gives no row; nor does an empty
    table.  Other columns are ignored.
    """
    encoded = _encoded(rows, key, vector, label, dims)
    asking = encoded.where(anchors)
    everything = asking.select("*", F.array(F.lit(-FAR)).alias("lows"), F.array(F.lit(FAR)).alias("highs"))
    similar = stored(_best(encoded, everything, True, positives).select("anchor_id", "rank", "vec_id", "score"), "positives")
    scores = similar.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))
    ranges = (asking.join(scores, "vec_id").withColumn("highs", F.col("found.score"))
              .withColumn("lows", F.transform("highs", lambda s: F.ceil(s * least_percent / 100).cast("long")))
              .select(*asking.columns, "lows", "highs"))
    hard = _best(encoded, ranges, False, negatives).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
    chosen = similar.select("anchor_id", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "number"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
