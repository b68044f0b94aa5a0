"""Nothing later than a cutoff reaches its features; hot customers are split; one banding method for all sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from propwise.operators.kmeans import fit_bands, optimal_segments
from propwise.plans.features import attach_features, feature_columns
from propwise.plans.modeling import cleaned_up_to, history


def test_later_records_leave_earlier_cutoffs_alone(spark, sf0001):
    parsed, _ = history(spark, sf0001)
    later = F.col("month") > F.lit("2015-10-01").cast("date")
    changed = parsed.withColumns({"age": F.when(later, F.lit(99.0)).otherwise(F.col("age")),
                                  "gender": F.when(later, F.lit("Z")).otherwise(F.col("gender"))})
    before, after = cleaned_up_to(parsed, "2015-10"), cleaned_up_to(changed, "2015-10")
    assert before.count() == parsed.where(~later).count() > 0
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_bands_of_many_distinct_values(spark):
    values = np.sort(np.random.default_rng(5).lognormal(3, 1, 3000).round(6))
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    best, _ = optimal_segments(np.ones(len(values)), values, values**2, 4)
    bands = fit_bands(df, "v", 4, bins=100)
    assert len(bands.centres) == 4 and best * (1 - 1e-9) <= bands.cost <= best * 1.01
    near = np.min((values[:, None] - np.array(bands.centres)) ** 2, axis=1).sum()
    assert abs(near - bands.cost) <= 1e-6 * near


def test_bands_of_few_values(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (4.0,)], "v double")
    assert fit_bands(df, "v", 5).centres == (1.0, 4.0)
    assert fit_bands(df.limit(0), "v", 5).centres == (0.0,)


def test_features_of_a_hot_customer_are_joined_in_parts(spark):
    rows = spark.range(100_000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("cust_id"),
                                       F.when(F.col("id") % 4 == 1, F.lit("2015-01-01").cast("date")).alias("open_date"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    feats = feature_columns()
    keys = rows.select("cust_id", "open_date").distinct()
    account = keys.select("*", *[F.lit(1).alias(c) for c in feats[:3]])
    customer = keys.where("cust_id % 3 = 1").select("cust_id").distinct().select("cust_id", *[F.lit(2).alias(c) for c in feats[3:6]])
    product = keys.where("cust_id % 5 = 2").select("cust_id").distinct().select("cust_id", *[F.lit(3).alias(c) for c in feats[6:]])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = attach_features(rows.repartition(16), account, customer, product).select("cust_id", "note", feats[0], feats[3], feats[6])
        hot = [r for r in joined.collect() if r.cust_id == 7]
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # Customer 7 has half of all rows and one of its own; 7 % 3 = 1 and 7 % 5 = 2.
    assert len(hot) == 50_001 and {tuple(r)[2:] for r in hot} == {(1, 2, 3)}
    assert plan.count("SortMergeJoin(skew=true)") == 2
