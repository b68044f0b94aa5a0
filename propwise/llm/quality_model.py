"""Graded quality classifier: ordinal cumulative-link regression on hashed text.

One weight per hashed feature gives every document a single score ``s``, and
ordered thresholds turn it into grades: the probability of a grade of at most
``k`` is ``sigmoid(threshold[k] - s)``.  The expected grade ranks documents, and
the probability of the upper grades (the tail) selects them.

Grades: 0 toxic, 1 poor, 2 good.  The model is fitted on a bounded sample of
labelled documents (``MAX_LABELLED``); scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.text import SPACE, cut_spans, slices, span_hashes, words

MAX_LABELLED = 8000
BITS = 20
GRADES = 3
LEAST_DOCS = 4
LEAST_TAIL = 0.3
REPEAT = 0  # the feature of a word that follows itself

_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct features, as rows and feature numbers.

    Features are words without their marks, runs of marks, and whether a word
    follows itself.
    """
    starts, ends, _ = words(data, offsets)
    plain = ~(_MARK | SPACE)
    turns = np.flatnonzero((plain[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & plain[data[1:]])) + 1
    starts, ends, first = cut_spans(starts, ends, offsets, turns)
    ids = (span_hashes(data, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    again = np.flatnonzero((ids[1:] == ids[:-1]) & (rows[1:] == rows[:-1]))
    keys = np.sort(np.concatenate([rows << BITS | ids, rows[again] << BITS | REPEAT]))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and ascending thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, above 1, ...: one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(rows: np.ndarray, ids: np.ndarray, grades: np.ndarray, steps: int = 300, rate: float = 0.3, sparsity: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood by adaptive gradient steps; small weights are set to zero.

    Features in fewer than ``LEAST_DOCS`` documents are left out.
    """
    size, n = 1 << BITS, max(1, len(grades))
    common = np.bincount(ids, minlength=size) >= LEAST_DOCS
    used, at = np.unique(ids[common[ids]], return_inverse=True)
    rows = rows[common[ids]]
    w, theta = np.zeros(len(used)), np.arange(GRADES - 1) - (GRADES - 2) / 2
    w_sq, theta_sq = np.full(len(used), 1e-8), np.full(GRADES - 1, 1e-8)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for _ in range(steps):
        score = np.bincount(rows, w[at], minlength=len(grades))
        below = np.column_stack([np.zeros(len(grades)), *[sigmoid(t - score) for t in theta], np.ones(len(grades))])
        low, high = below[np.arange(len(grades)), grades], below[np.arange(len(grades)), grades + 1]
        slope_low, slope_high, p = low * (1 - low), high * (1 - high), np.maximum(high - low, 1e-9)
        by_score = (slope_high - slope_low) / p / n  # of the negative log likelihood
        by_theta = np.array([np.sum(np.where(grades == k + 1, slope_low, 0) / p - np.where(grades == k, slope_high, 0) / p) for k in range(GRADES - 1)]) / n
        g = np.bincount(at, by_score[rows], minlength=len(used))
        w_sq, theta_sq = w_sq + g * g, theta_sq + by_theta**2
        pace = rate / np.sqrt(w_sq)
        w = w - pace * g
        w = np.sign(w) * np.maximum(np.abs(w) - pace * sparsity, 0)
        theta = np.maximum.accumulate(theta - rate / np.sqrt(theta_sq) * by_theta + np.arange(GRADES - 1) * 1e-6)
    weights = np.zeros(size, np.float32)
    weights[used] = w
    return OrdinalModel(weights, theta)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> OrdinalModel:
    """Fit on at most ``max_labelled`` labelled documents, those whose ids have the smallest hashes.

    The draw and the order of its rows depend on the ids alone, so every run
    over the same rows fits the same model.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; rows without either
    value are left out.  Without any usable label every document gets the same score.
    """
    graded = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
              .select(F.col("doc_id").alias("_id"), F.when(F.col("toxic") > 0, 0).when(F.col("quality") > 0, 2).otherwise(1).alias("_grade")))
    drawn = graded.orderBy(F.xxhash64("_id"), "_id").limit(max_labelled)
    # The labelled side is broadcast: it has at most max_labelled rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).select("_grade", "text", F.col("_id").cast("long"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                rows, ids = features(data, offsets)
                cuts = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.ListArray.from_arrays(cuts, ids.astype(np.int32)), batch.column(2)[first:end]], ["grade", "ids", "doc_id"])

    table = sample.mapInArrow(listed, "grade int, ids array<int>, doc_id long").toArrow()
    table = table.sort_by("doc_id")
    counts = np.array(table.column(1).combine_chunks().value_lengths().to_numpy(zero_copy_only=False), np.int64)
    ids = table.column(1).combine_chunks().flatten().to_numpy().astype(np.int64)
    return fit(np.repeat(np.arange(len(counts)), counts), ids, table.column(0).to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: OrdinalModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """Each row's ``doc_id``, ``expected_grade``, ``p_good`` (probability of the top grade) and ``kept``.

    A null or empty text has no features and gets the thresholds' own grade.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1), 500_000):
                rows, ids = features(data, offsets)
                tails = model.tails(np.bincount(rows, model.weights[ids], minlength=end - first))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(tails.sum(1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= least_tail)],
                                                 ["doc_id", "expected_grade", "p_good", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, expected_grade double, p_good double, kept boolean")


def keep_good(docs: DataFrame, model: OrdinalModel, least_tail: float = LEAST_TAIL) -> DataFrame:
    """The rows whose probability of the top grade is high enough, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(at), 500_000):
                rows, ids = features(data, offsets)
                tail = model.tails(np.bincount(rows, model.weights[ids], minlength=end - first))[:, -1]
                yield batch.slice(first, end - first).filter(pa.array(tail >= least_tail))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, from a model of the labelled ones, and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return grade(docs, train(docs, labels))
