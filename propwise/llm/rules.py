"""Quality rules as a short-circuit cascade.

Every rule's running time and rejection rate are measured on a bounded sample;
rules are then applied in order of documents rejected per second, and a
document meets no rule after the first that rejects it.  The order decides the
cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.llm.columns import WHITE, let, word_array

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
SAMPLE_ROWS = 2000
TIMINGS = 3


def word_chars(text: Column) -> Column:
    return F.length(F.translate(text, WHITE, ""))


def symbols(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, SYMBOLS, ""))


def worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, WHITE, "") != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""
    window = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    twins = lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
    places = lambda h: let(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
                           lambda s: F.sort_array(F.transform(twins(s), lambda x: x["at"])))
    # Each window adds its words that the window before it did not cover.
    covered = lambda at: F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                                     lambda a, x: F.struct(x.alias("last"), (a["n"] + F.least(F.lit(3), x - a["last"])).alias("n")), lambda a: a["n"])
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(places(h)))
    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(window(w), count)))


# Each rule rejects a text; thresholds are far from ordinary prose.
RULES: dict[str, Callable[[Column], Column]] = {
    "symbols": lambda t: symbols(t) > 0.1 * word_chars(t),
    "long_words": lambda t: word_chars(t) > 20 * F.size(word_array(t)),
    "short_words": lambda t: word_chars(t) < 2 * F.size(word_array(t)),
    "repeated_lines": lambda t: let(worded_lines(t), lambda x: (F.size(x) - F.size(F.array_distinct(x))) > 0.5 * F.size(x)),
    "few_distinct_words": lambda t: let(word_array(t), lambda w: F.size(F.array_distinct(w)) < 0.1 * F.least(F.size(w), F.lit(1000))),
    "bare_marks": lambda t: F.regexp_count(t, F.lit(r"(?<![^\x20\x09-\x0D])[|*#$%&<>]+(?![^\x20\x09-\x0D])")) > 0.2 * F.size(word_array(t)),
}


def cascade_order(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample of at most ``sample_rows`` rows.

    A rule's cost is its least running time of ``TIMINGS``, after a first run that
    compiles it, less that of a job which only reads the sample.  Rules that
    reject nothing there come last, cheap ones first.
    """
    total = docs.count()
    sample = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t")).sample(min(1.0, sample_rows / max(1, total)), seed=7).limit(sample_rows).cache()

    def measure(rejects: Column) -> tuple[float, float]:
        job = sample.agg(F.avg(rejects.cast("int")))
        share, seconds = job.first()[0] or 0.0, []
        for _ in range(TIMINGS):
            began = time.perf_counter()
            job.first()
            seconds.append(time.perf_counter() - began)
        return share, min(seconds)

    _, idle = measure(F.length("t") < 0)
    found = {name: measure(rejects(F.col("t"))) for name, rejects in RULES.items()}
    sample.unpersist()
    cost = {name: max(seconds - idle, 0.001) for name, (_, seconds) in found.items()}
    return sorted(RULES, key=lambda name: (-found[name][0] / cost[name], cost[name]))


def passes(text: Column, order: list[str]) -> Column:
    """Whether no rule rejects a text; rules after the first rejection are not computed."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(RULES[name](text), F.lit(False)).otherwise(verdict)
    return verdict


def apply_rules(docs: DataFrame, text: str = "text", order: list[str] | None = None) -> DataFrame:
    """Add the measures every document gets, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under 50 words and texts more than half of which
    lies in repeated three-word windows; the cascade judges only the others.  A
    null text has no words.  Columns of these names are replaced.
    """
    order = order or cascade_order(docs, text)
    body = F.coalesce(F.col(text), F.lit(""))
    measured = docs.withColumns({
        "n_words": F.size(word_array(body)).cast("long"), "word_chars": word_chars(body).cast("long"), "n_symbols": symbols(body).cast("long"),
        "n_dup_lines": repeated_lines(body).cast("long"), "n_repeat_words": repeated_words(word_array(body)).cast("long")})
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(passes(body, order)))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_rules(docs).drop("text")
