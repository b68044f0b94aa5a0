"""Score reports on small made-up rows, and their laws on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from propwise.operators.impute import fill_group_mode
from propwise.plans import score_reports
from propwise.plans.campaign import uplift


def test_equal_scores_share_a_decile(spark):
    # Made-up scores: 0.1 four times, then six different ones.
    rows = [(0.1, 0)] * 4 + [(0.2 + i / 10, int(i > 2)) for i in range(6)]
    out = {r.decile: r for r in score_reports.decile_calibration(spark.createDataFrame(rows, "p double, label int"), 3, 36).collect()}
    assert {d: r.rows for d, r in out.items()} == {1: 4, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1}
    assert (out[1].purchases, out[1].mean_score, out[1].observed_rate) == (0, pytest.approx(0.1), 0.0)
    assert out[10].observed_rate == out[10].population_rate == 1.0


def test_population_rate_undoes_resampling(spark):
    # One purchase and six drawn negatives that stand for sixty.
    rows = spark.createDataFrame([(0.5, 1)] + [(0.5, 0)] * 6, "p double, label int")
    assert score_reports.decile_calibration(rows, 10, 600).first().population_rate == pytest.approx(1 / 61)


def test_segments_use_the_last_record_and_keep_ties(spark):
    scores = spark.createDataFrame([(i, 0.9 if i < 3 else i / 100) for i in range(20)], "cust_id long, score double")
    profile = spark.createDataFrame([(i, i, "a" if i < 4 else None, "x") for i in range(20)] + [(99, 0, "b", "x")],
                                    "row_id long, cust_id long, segment string, channel string")
    out = {r.segment: r for r in score_reports.segment_summary(scores, profile).collect()}
    assert {s: r.customers for s, r in out.items()} == {"a": 3, "b": 1, None: 16}
    assert [out[s].top_decile_share for s in ("b", "a", None)] == [1.0, pytest.approx(2 / 3), 0.0]


def test_hot_key_is_split_when_filling(spark):
    """One key with most rows, beside a table of modes too large to broadcast."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(200_000, numPartitions=8).select(
            F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"), "id", F.when(F.col("id") % 2 == 0, F.lit("v")).alias("c"))
        filled = fill_group_mode(rows, ["c"], ["k"])
        assert filled.where("c is null").count() == 0
        filled.collect()
        assert "skew=true" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_uplift(spark):
    # Made-up account-months for the test; the last two targeted rows repeat each other.
    accounts = spark.createDataFrame([(1, None, "2016-01", "a", 1), (2, "x", "2016-01", "a", 0), (3, None, "2016-01", "a", 0), (4, None, "2016-01", None, 1), (1, None, "2015-01", "a", 1)],
                                     "cust_id long, open_key string, month string, segment string, bought int").withColumn("month", F.to_date("month", "yyyy-MM"))
    hit = spark.createDataFrame([(2, None, "2016-01"), (1, None, "2016-01"), (1, None, "2016-01")], "cust_id long, open_key string, month string").withColumn("month", F.to_date("month", "yyyy-MM"))
    assert sorted(map(tuple, uplift(accounts, hit).collect()), key=str) == [("2016-01", "a", 1, 1.0, 2, 0.0, 1.0), ("2016-01", None, 0, None, 1, 1.0, None)]
