"""Reports on what the propensity scores are worth: calibration and segments.

Ranks are taken over distinct scores with their row counts, so equal scores are
never split and no task has to order all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.metrics import quantile_bucket
from propwise.operators.ranking import sums_before
from propwise.plans.labels import NEGATIVES_PER_POSITIVE, label_snapshot
from propwise.plans.modeling import out_of_fold_predictions, propensity_scores
from propwise.plans.preparation import Preparation

RANK_BUCKETS = 1024


def rows_below(by_score: DataFrame, score: str) -> DataFrame:
    """Add ``rows_before``, the rows with a smaller score, and ``total``, all rows.

    ``by_score`` has one row per distinct score with its number of ``rows``.
    """
    counts = by_score.checkpoint()
    ranked = sums_before(quantile_bucket(counts, score, RANK_BUCKETS), "_bucket", [score], ["rows"])
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total")).first().total
    return ranked.withColumn("total", F.lit(total).cast("long")).drop("_bucket")


def decile_calibration(scored: DataFrame, positives: int, negatives: int) -> DataFrame:
    """Purchase rate per decile of ``p`` for resampled rows with a ``label``.

    ``positives`` and ``negatives`` count the records before resampling;
    ``population_rate`` weighs each sampled negative by how many it stands for.
    """
    by_score = scored.groupBy("p").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("purchases"))
    decile = F.expr("cast(1 + (10 * rows_before) div total as int)")
    weight = F.lit(negatives / (NEGATIVES_PER_POSITIVE * positives))
    return (rows_below(by_score, "p").groupBy(decile.alias("decile"))
            .agg(F.sum("rows").alias("rows"), F.sum("purchases").alias("purchases"),
                 (F.sum(F.col("p") * F.col("rows")) / F.sum("rows")).alias("mean_score"))
            .withColumn("observed_rate", F.col("purchases") / F.col("rows"))
            .withColumn("population_rate", F.col("purchases") / (F.col("purchases") + weight * (F.col("rows") - F.col("purchases")))))


def score_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed purchase rate of the out-of-fold rows per decile of their score."""
    labels = label_snapshot(spark, data_dir).agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    return decile_calibration(out_of_fold_predictions(spark, data_dir), labels.p, labels.n)


def segment_summary(scores: DataFrame, profile: DataFrame) -> DataFrame:
    """Customers, mean score and share of top-decile customers per segment and channel.

    ``scores`` has one ``score`` per ``cust_id``.  A customer belongs where its
    ``profile`` record with the greatest ``row_id`` puts it, and is in the top
    decile when fewer than a tenth of all customers score strictly higher.
    """
    ranked = rows_below(scores.groupBy("score").agg(F.count("*").alias("rows")), "score")
    least = ranked.where("10 * (total - rows_before - rows) < total").agg(F.min("score").alias("least")).first().least
    latest = profile.groupBy("cust_id").agg(F.max_by(F.struct("segment", "channel"), "row_id").alias("at"))
    return (scores.join(latest, "cust_id").groupBy("at.segment", "at.channel")
            .agg(F.count("*").alias("customers"), F.avg("score").alias("mean_score"),
                 F.avg((F.col("score") >= F.lit(least)).cast("double")).alias("top_decile_share")))


def segment_propensity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers each segment and channel has and how likely they are to buy."""
    profile = Preparation(spark, data_dir).profile().where(F.col("origin") == "test")
    return segment_summary(propensity_scores(spark, data_dir), profile)
