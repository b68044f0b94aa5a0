"""Documents that repeat benchmark items.

The benchmark is a small inverted index of BM25 impacts, held by every task.
Every document is cut into overlapping passages, and each passage is a query.
An item's impacts are divided by the score it gives itself, so one threshold
holds for all items: the share of an item's weight that a passage covers.

Retrieval is block-max WAND over whole batches.  Terms are ordered by their
largest impact; those that cannot reach the threshold together open no
candidate.  For the others, the items lie in blocks, and the largest impact per
term and block bounds every score in the block; only blocks whose bound reaches
the threshold are scored item by item.  All items above the threshold are then
verified: the passage's document must hold the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.store import stored
from propwise.llm.text import buffers, gather, shingles, slices, span_hashes, words

K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.5
HALF = 64  # words; a passage is two halves, and neighbours share one
BLOCK = 16
ITEMS_AT_ONCE = 20_000


@dataclass(frozen=True)
class Index:
    """Postings by term (``terms`` ascending) and what verification needs of each item.

    An item longer than half a passage is indexed in parts of that length.
    """

    terms: np.ndarray
    first: np.ndarray
    part: np.ndarray
    impact: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_max: np.ndarray
    opens: np.ndarray
    rest: float
    item: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]


def split_item(text: str) -> tuple[int, int]:
    """Number of words, and where the answer begins: the last sentence, of five words at least."""
    n = len(re.findall(r"[^\x20\x09-\x0D]+", text))
    ends = [m.end() for m in re.finditer(r"[.?!][\x20\x09-\x0D]+", text.rstrip())]
    last = len(re.findall(r"[^\x20\x09-\x0D]+", text[ends[-1]:])) if ends else n
    return n, max(0, n - max(5, last))


@dataclass(frozen=True)
class Weights:
    """What BM25 needs to know of all items, however many of them an index holds.

    ``terms`` (ascending) occur in ``found`` of all ``parts``, which have
    ``words`` words together.
    """

    parts: int
    words: int
    terms: np.ndarray
    found: np.ndarray


def count_terms(texts: pa.Array) -> Weights:
    """Term counts of some items' parts."""
    data, offsets = buffers(texts)
    starts, ends, first = words(data, offsets)
    n = np.diff(first)
    parts = -(-n // HALF)
    item = np.repeat(np.arange(len(n)), n)
    part = (np.cumsum(parts) - parts)[item] + (np.arange(len(item)) - first[:-1][item]) * parts[item] // np.maximum(n[item], 1)
    terms, term = np.unique(span_hashes(data, starts, ends), return_inverse=True)
    pairs = np.unique(term * max(1, int(parts.sum())) + part)
    return Weights(int(parts.sum()), len(item), terms, np.bincount(pairs // max(1, int(parts.sum())), minlength=len(terms)))


def build_index(items: list[str], weights: Weights | None = None) -> Index:
    """Index the items' texts; texts without words are never found.

    ``weights`` are those of all items; without them these are all.
    """
    texts = pa.array(items, pa.string())
    weights = weights or count_terms(texts)
    data, offsets = buffers(texts)
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    question, answer, part_item, part, position = [], [], [], [], 0
    for i, text in enumerate(items):
        own, (n, cut) = hashes[first[i]:first[i + 1]], split_item(text)
        asked = own[:cut] if cut >= 5 else own
        question.append(np.unique(shingles(asked, np.array([0, len(asked)]))[0]))
        answer.append(np.unique(own[cut:]))
        parts = -(-n // HALF)
        part.append(position + np.arange(n) * parts // max(1, n))
        part_item += [i] * parts
        position += parts
    parts, item = np.concatenate([*part, np.zeros(0, np.int64)]).astype(np.int64), np.array(part_item, np.int64)
    terms, term = np.unique(hashes, return_inverse=True)
    pairs, count = np.unique(term * max(1, position) + parts, return_counts=True)
    term, part = pairs // max(1, position), pairs % max(1, position)
    length = np.bincount(parts, minlength=position)
    df = weights.found[np.searchsorted(weights.terms, terms)]
    idf = np.log1p((weights.parts - df + 0.5) / (df + 0.5))
    impact = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[part] / max(1.0, weights.words / max(1, weights.parts))))
    impact = impact / np.bincount(part, impact, minlength=position)[part]
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    cells, cell = np.unique(term * (position // BLOCK + 1) + part // BLOCK, return_inverse=True)
    block_max = np.zeros(len(cells))
    np.maximum.at(block_max, cell, impact)
    # Terms by largest impact; the weakest that together stay under half the threshold open no candidate.
    top = np.zeros(len(terms))
    np.maximum.at(top, term, impact)
    by_reach = np.argsort(-df, kind="stable")
    per_part = np.zeros(position)
    opens = np.ones(len(terms), bool)
    for t in by_reach[:2000]:
        own = slice(first[t], first[t + 1])
        if (per_part[part[own]] + impact[own]).max() > LEAST_SCORE / 2:
            continue
        per_part[part[own]] += impact[own]
        opens[t] = False
    return Index(terms, first, part, impact, np.searchsorted(cells // (position // BLOCK + 1), np.arange(len(terms) + 1)),
                 cells % (position // BLOCK + 1), block_max, opens, float(per_part.max(initial=0)), item, question, answer)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[heads], np.add.reduceat(values, heads) if len(heads) else values


def retrieve(index: Index, hashes: np.ndarray, first: np.ndarray, least: float = LEAST_SCORE) -> list[tuple[int, int, float]]:
    """All (row, item, best score) whose score in some passage of the row reaches ``least``."""
    if not len(index.terms) or not len(hashes):
        return []
    counts = np.diff(first)
    halves = -(-counts // HALF) + 1  # one empty half keeps rows apart
    row_half = np.cumsum(halves) - halves
    row = np.repeat(np.arange(len(counts)), counts)
    half = (np.arange(len(hashes)) - first[:-1][row]) // HALF + row_half[row]
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[term] == hashes)
    pairs = np.sort(half[known] * len(index.terms) + term[known])
    pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)]]
    half, term = pairs // len(index.terms), pairs % len(index.terms)
    # A passage starting at half h holds halves h and h + 1.
    passage, query = np.concatenate([half, half - 1]), np.concatenate([term, term])
    opens_row = np.zeros(int(halves.sum()), bool)
    opens_row[row_half] = True
    keep = np.concatenate([np.ones(len(half), bool), ~opens_row[half]])
    both = np.unique(passage[keep] * len(index.terms) + query[keep])
    passage, query = both // len(index.terms), both % len(index.terms)
    opening = index.opens[query]
    p, q = passage[opening], query[opening]
    n = index.block_first[q + 1] - index.block_first[q]
    at, blocks = gather(index.block_first[q], n), int(index.block.max(initial=0)) + 1
    keys, bound = _sum_by(np.repeat(p, n) * blocks + index.block[at], index.block_max[at])
    keys = keys[bound + index.rest >= least]
    if not len(keys):
        return []
    # Score the items of the blocks left, with all terms.
    inside = np.isin(passage, keys // blocks)
    p, q = passage[inside], query[inside]
    n = index.first[q + 1] - index.first[q]
    at = gather(index.first[q], n)
    p, part = np.repeat(p, n), index.part[at]
    place = np.minimum(np.searchsorted(keys, p * blocks + part // BLOCK), len(keys) - 1)
    hit = keys[place] == p * blocks + part // BLOCK
    found, score = _sum_by(p[hit] * len(index.item) + part[hit], index.impact[at[hit]])
    found, score = found[score >= least], score[score >= least]
    best: dict[tuple[int, int], float] = {}
    rows = np.searchsorted(row_half, found // len(index.item), "right") - 1
    for r, i, s in zip(rows.tolist(), index.item[found % len(index.item)].tolist(), score.tolist()):
        best[r, i] = max(s, best.get((r, i), 0.0))
    return [(r, i, s) for (r, i), s in best.items()]


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """Pairs of a document and a benchmark item it repeats.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``score`` and the shares of the question's
    five-word shingles and of the answer's words that the document holds, both
    at least ``least_overlap``, so an edited word does not hide a leak.  Null and empty texts match nothing; repeated rows each
    give their own pairs.  A larger benchmark is indexed in parts of about
    ``ITEMS_AT_ONCE`` items, each with a pass over the documents, so the index
    that tasks hold stays bounded.  Terms are weighed over all items, so the
    parts do not change a score.  Empty tables give no pairs.
    """
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("text"), F.lit(parts)).cast("int")
    counted = stored(items.select(part.alias("part"), "text").mapInArrow(_item_terms, "part int, term long, found long, parts long, words long"), "item-terms")
    overall = counted.agg(F.coalesce(F.sum("parts"), F.lit(0)).alias("parts"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    terms = stored(counted.where("found > 0").groupBy("term").agg(F.sum("found").alias("found")), "term-weights")
    found = None
    for number in range(parts):
        own = items.where(part == number).orderBy("item_id", "text").collect()
        known = terms.join(counted.where(F.col("part") == number).select("term").distinct(), "term").toArrow()
        term, count = known["term"].to_numpy().view(np.uint64), known["found"].to_numpy()
        order = np.argsort(term)
        weights = Weights(overall.parts, overall.words, term[order], count[order])
        some = _find(docs, [r.item_id for r in own], build_index([r.text for r in own], weights), least_score, least_overlap)
        found = some if found is None else found.unionByName(some)
    return found


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts of each index part's items; one more row has their size."""
    for batch in batches:
        number = batch.column(0).to_numpy()
        for part in np.unique(number).tolist():
            w = count_terms(batch.column(1).filter(pa.array(number == part)))
            pad = lambda values, last: pa.array(np.append(values, last).astype(np.int64))
            none = np.zeros(len(w.terms), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(w.terms) + 1, part, np.int32)), pad(w.terms.view(np.int64), 0), pad(w.found, 0), pad(none, w.parts), pad(none, w.words)],
                                             ["part", "term", "found", "parts", "words"])


def _find(docs: DataFrame, item_ids: list[int], index: Index, least_score: float, least_overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, _, data, offsets in slices(batch.column(1), 500_000):
                begins, ends, first = words(data, offsets)
                hashes, out = span_hashes(data, begins, ends), []
                for row, item, score in retrieve(index, hashes, first, least_score):
                    own = hashes[first[row]:first[row + 1]]
                    share = [_held(index.question[item], shingles(own, np.array([0, len(own)]))[0]), _held(index.answer[item], own)]
                    if min(share) >= least_overlap:
                        out.append((ids[start + row].as_py(), item_ids[item], score, *share))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), *[pa.float64()] * 3))], names)

    names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"))


def _held(wanted: np.ndarray, there: np.ndarray) -> float:
    return float(np.isin(wanted, there).mean()) if len(wanted) else 0.0


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item."""
    leaks = stored(find_leaks(docs, items).select(F.col("doc_id").alias("_leak")).distinct(), "leaks")
    return docs.join(leaks, F.col("doc_id") == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat an item of the benchmark."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
