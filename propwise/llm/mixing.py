"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order, twice over.  A queued
document's virtual finish time is the number of words its source has sent up to
and including it, divided by the source's weight.  All queues are then sorted
together by finish time and cut where the word budget is spent, so sources
advance in proportion to their weights and a source that runs out leaves its
share to the others.

Running sums never gather a source in one task: documents fall into buckets by
their shuffle number, a small table holds the buckets' sums, and only the rows
of one bucket are summed in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.llm.store import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 1024
BUCKETS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Each source's size, weight and target in words.

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times all words, by weight, but none more than
    ``MOST_REPEATS`` times its own size; what one source leaves goes to the
    others by weight.  So every target is the smaller of that limit and
    ``level * weight``, and the level follows from the sources that reach their
    limit first.  The work here is on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    all_ = Window.partitionBy()
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("source_no", F.row_number().over(order) - 1)
                  .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))
                  .withColumn("limit", F.col("source_size") * float(MOST_REPEATS))
                  .withColumn("full_at", F.col("limit") / F.col("weight")))
    # With the level at this source's own limit: what the full sources take, and the weight still open.
    per_source = (per_source.withColumn("taken_full", F.sum("limit").over(full))
                  .withColumn("open_weight", F.sum("weight").over(all_) - F.sum("weight").over(full))
                  .withColumn("budget", F.sum("source_size").over(all_) * share))
    fits = F.col("taken_full") + F.col("open_weight") * F.col("full_at") <= F.col("budget")
    level = (F.col("budget") - F.coalesce(F.max(F.when(fits, F.col("taken_full"))).over(all_), F.lit(0.0))) / F.min(
        F.when(fits, F.col("open_weight")).otherwise(F.sum("weight").over(all_))).over(all_)
    return (per_source.withColumn("target", F.when(fits, F.col("limit")).otherwise(level * F.col("weight")))
            .select("source", "source_no", "source_size", "weight", "target"))


def running_sum(df: DataFrame, value: str, bucket: list[str], within: list[Column | str], group: list[str]) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows of the same ``group``.

    ``bucket`` holds the group columns and the bucket column, whose order is the
    rows' coarse order; ``within`` orders the rows of one bucket.
    """
    earlier = Window.partitionBy(*group).orderBy(bucket[-1]).rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*bucket).orderBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*bucket).agg(F.sum(value).alias("bucket_sum"))
            .select(*bucket, F.coalesce(F.sum("bucket_sum").over(earlier), F.lit(0)).alias("bucket_before")))
    return (df.join(sums, bucket).withColumn("before", F.col("bucket_before") + F.coalesce(F.sum(value).over(here), F.lit(0)))
            .drop("bucket_before"))


def mix_sources(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, seed: int = SEED) -> DataFrame:
    """How many words the mix takes of every document.

    One row per input row: ``doc_id``, ``size`` (its words; a null text has
    none), ``source_size``, ``target`` (its source's), ``taken`` (0, 1 or 2
    times its size) and ``repeats``.  Null sources form one source.  The order
    depends only on ids and texts, so reruns agree.  Equal rows are queued one
    by one.  An empty table gives no rows.
    """
    return (queue_sources(docs, doc, text, source, weights, share, seed)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"))


def shuffle_number(doc: str, text: str, seed: int) -> Column:
    """Where a document stands in its source's queue."""
    return F.xxhash64(F.lit(seed), F.col(doc), F.col(text))


def queue_sources(docs: DataFrame, doc: str, text: str, source: str, weights: tuple[float, ...] = WEIGHTS,
                  share: float = SHARE, seed: int = SEED) -> DataFrame:
    """Every document's place in its source's queue and how often the budget reaches it."""
    rows = stored(docs.select(
        F.col(doc).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        shuffle_number(doc, text, seed).alias("draw")), "mix-sizes")
    targets = stored(source_targets(rows, weights, share), "mix-targets")
    rows = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumn("bucket", F.shiftrightunsigned("draw", 64 - (BUCKETS - 1).bit_length())))
    queued = stored(running_sum(rows, "size", ["source_no", "bucket"], ["draw", F.col("doc_id").asc_nulls_first()], ["source_no"])
                    .withColumn("first_finish", (F.col("before") + F.col("size")) / F.col("weight"))
                    .withColumn("second_finish", (F.col("before") + F.col("size") + F.col("source_size")) / F.col("weight"))
                    .select("doc_id", "source", "size", "source_size", "target", "draw", "first_finish", "second_finish"), "mix-queue")
    cut = budget_cut(queued, float(targets.agg(F.sum("target")).first()[0] or 0.0))
    last = F.struct(F.lit(cut[0]).cast("double"), F.lit(cut[1]).cast("long"))
    repeats = sum((F.struct(F.col(f).cast("double"), F.col("draw")) <= last).cast("int") for f in ("first_finish", "second_finish"))
    return queued.withColumn("repeats", repeats)


def budget_cut(queued: DataFrame, budget: float) -> tuple[float, int]:
    """Finish time and shuffle number of the last queued document within the budget.

    The queue is range-sorted over the cluster; the parts' sums are a small
    table, and only the part in which the budget ends is summed row by row.
    """
    entries = queued.select("size", "draw", F.explode(F.array("first_finish", "second_finish")).alias("finish")).where("size > 0")
    ranged = stored(entries.repartitionByRange("finish", "draw").withColumn("part", F.spark_partition_id()), "mix-order")
    summed = running_sum(ranged.withColumn("all", F.lit(0)), "size", ["all", "part"], ["finish", "draw"], ["all"])
    row = (summed.where(F.col("before") + F.col("size") <= budget)
           .agg(F.max(F.struct("finish", "draw")).alias("last")).first())
    return (row.last.finish, row.last.draw) if row.last else (-1.0, 0)


def apply_mix(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED) -> DataFrame:
    """The mixed corpus: each taken document once or twice, with its own columns.

    The budget ends at one place of every source's queue, so two numbers per
    source say which documents are taken; texts are not shuffled to meet their
    counts.  Equal rows are taken together.
    """
    place = lambda draw: F.struct((draw < 0).alias("late"), draw.alias("draw"))  # buckets follow the unsigned number
    queued = queue_sources(docs, doc, text, source, seed=seed)
    ends = stored(queued.groupBy("source").agg(*[F.max(F.when(F.col("repeats") >= n, place(F.col("draw")))).alias(f"end_{n}")
                                                 for n in range(1, MOST_REPEATS + 1)]), "mix-ends")
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("of"), place(shuffle_number(doc, text, seed)).alias("at"))
    times = sum(F.coalesce(F.col("at") <= F.col(f"end_{n}"), F.lit(False)).cast("int") for n in range(1, MOST_REPEATS + 1))
    return (rows.join(ends, F.col("of").eqNullSafe(F.col("source"))).withColumn("times", times).where("times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document that a mix of all sources takes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
