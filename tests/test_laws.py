"""Laws the jobs must keep on the real tables: exact sampling, balanced folds,
near-optimal bands, tolerances of the approximate jobs, row counts of the
cleaning, storage round trips and plan properties."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwise.plans import campaign, cleaning, features, labels, logs, preparation, profile, upserts
from propwise.sources.tables import SchemaMismatch, read_table


def test_negative_resample_laws(spark, sf001):
    snap = labels.label_snapshot(spark, sf001).where(F.col("label").isNotNull())
    pos = sorted(r.row_id for r in snap.where("label = 1").collect())
    neg_ids = {r.row_id for r in snap.where("label = 0").collect()}
    out = labels.negative_resample(spark, sf001).collect()
    assert sorted(r.row_id for r in out if r.label == 1) == pos
    drawn = [r.row_id for r in out if r.label == 0]
    assert len(drawn) == 6 * len(pos)
    assert set(drawn) <= neg_ids
    again = sorted(r.row_id for r in labels.negative_resample(spark, sf001).collect())
    assert again == sorted(r.row_id for r in out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_folds_balanced_per_class(spark, request, which):
    folds = labels.stratified_folds(spark, request.getfixturevalue(which))
    sizes = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert folds.count() == folds.select("row_id").distinct().count()


def _optimal_cost(values, weights, k):
    order = np.argsort(values)
    x, w = np.asarray(values, float)[order], np.asarray(weights, float)[order]
    n = len(x)
    cost = np.full((k + 1, n + 1), np.inf)
    cost[0, 0] = 0.0
    for m in range(1, k + 1):
        for j in range(m, n + 1):
            for i in range(m - 1, j):
                seg_w, seg_x = w[i:j], x[i:j]
                mu = (seg_w * seg_x).sum() / seg_w.sum()
                c = cost[m - 1, i] + (seg_w * (seg_x - mu) ** 2).sum()
                cost[m, j] = min(cost[m, j], c)
    return cost[k, n]


def test_kmeans_bands_near_optimal(spark, sf001):
    bands = profile.kmeans_bin(spark, sf001).toPandas().sort_values("age")
    ages = profile.sentinel_to_null(spark, sf001).where("age is not null").groupBy("age").count().toPandas()
    merged = ages.merge(bands, on="age")
    ours = float((merged["count"] * (merged["age"] - merged["centre"]) ** 2).sum())
    best = _optimal_cost(ages["age"].values, ages["count"].values, 5)
    assert ours <= best * 1.01
    assert list(bands["band"]) == sorted(bands["band"])
    assert sorted(bands["band"].unique()) == [0, 1, 2, 3, 4]


def test_sort_history_order(spark, sf001):
    rows = logs.sort_history(spark, sf001).collect()
    keys = [(r.cust_id, r.month is None, r.month or 0) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], str(k[2])))
    assert len(rows) == read_table(spark, sf001, "product_log").count()


def test_approx_quantile_rank_error(spark, sf001):
    scores = np.sort(np.array([r.score for r in read_table(spark, sf001, "campaign_scores")
                               .where("score is not null").collect()]))
    n = len(scores)
    out = campaign.approx_score_quantiles(spark, sf001).orderBy("q").collect()
    values = [r.value for r in out]
    assert values == sorted(values)
    for r in out:
        lo = np.searchsorted(scores, r.value, "left")
        hi = np.searchsorted(scores, r.value, "right")
        assert hi > lo
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_approx_distinct_customers(spark, sf001):
    rows = read_table(spark, sf001, "acct_profile").select(
        F.regexp_replace("month", r"(?U)[\s\x1c-\x1f]+", "").alias("month"), "cust_id")
    exact = {r.month: r.n for r in rows.groupBy("month").agg(F.count_distinct("cust_id").alias("n")).collect()}
    est = {r.month: r.customers for r in profile.approx_monthly_customers(spark, sf001).collect()}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.02 * n


def test_top_k_keeps_best_scores(spark, sf001):
    top = campaign.top_k_scores(spark, sf001, k=100).collect()
    assert [r.rank for r in top] == list(range(1, 101))
    all_scores = sorted((r.score for r in read_table(spark, sf001, "campaign_scores")
                         .where("score is not null").collect()), reverse=True)
    assert sorted((r.score for r in top), reverse=True) == all_scores[:100]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clean_profile_keeps_counts_and_fills(spark, request, which):
    data_dir = request.getfixturevalue(which)
    cleaned = preparation.clean_profile(spark, data_dir)
    counts = {r.origin: r["count"] for r in cleaned.groupBy("origin").count().collect()}
    assert counts == {"train": read_table(spark, data_dir, "acct_profile").count(),
                      "test": read_table(spark, data_dir, "score_profile").count()}
    nulls = cleaned.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in cleaning.MODE_FILLED
                             + ["new_index", "level", "activity", "month"]]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    ws = cleaned.where(F.col("segment").rlike(r"(?U)\s") | F.col("gender").rlike(r"(?U)\s")).count()
    assert ws == 0
    bands = cleaned.groupBy("age_band").agg(F.min("age").alias("lo"), F.max("age").alias("hi")).orderBy("age_band").collect()
    his = [r.hi for r in bands if r.hi is not None]
    los = [r.lo for r in bands if r.lo is not None]
    assert all(h < nl for h, nl in zip(his, los[1:]))


def test_clean_log_defaults(spark, sf001):
    log = preparation.clean_log(spark, sf001)
    assert log.where("origin = 'test' and month is null").count() == 0
    assert log.select(*[F.count_if(F.col(c).isNull()) for c in ("has_current", "has_home")]).first() == (0, 0)
    assert log.where("origin = 'test'").count() == read_table(spark, sf001, "score_log").count()


def test_cleaned_store_overwrites_and_prunes(spark, sf001, tmp_path):
    path = str(tmp_path / "store")
    first = preparation.cleaned_table_store(spark, sf001, path).count()
    second = preparation.cleaned_table_store(spark, sf001, path)
    assert second.count() == first
    one_month = second.where(F.col("month") == F.lit("2016-03-01").cast("date"))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert one_month.count() < first


def test_raw_ingest_refuses_mistyped_column(spark, sf001, tmp_path):
    bad = str(tmp_path / "data")
    os.makedirs(bad)
    read_table(spark, sf001, "profile_flags").withColumn("label", F.col("label").cast("string")) \
        .write.parquet(os.path.join(bad, "profile_flags.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "profile_flags")


def test_feature_snapshot_reuse_and_recompute(spark, sf001, tmp_path):
    root = str(tmp_path / "snap")
    first = preparation.feature_snapshot_reuse(spark, sf001, "v1", root=root)
    n = first.count()
    folder = os.path.join(root, "account_features")
    marker = os.path.join(folder, *os.listdir(folder), "CURRENT")
    stamp = os.path.getmtime(marker)
    again = preparation.feature_snapshot_reuse(spark, sf001, "v1", root=root)
    assert again.count() == n and os.path.getmtime(marker) == stamp
    os.remove(marker)  # the marker this test's own write left: simulates a stopped write
    redone = preparation.feature_snapshot_reuse(spark, sf001, "v1", root=root)
    assert redone.count() == n and os.path.exists(marker)
    preparation.feature_snapshot_reuse(spark, sf001, "v2", root=root)
    assert len(os.listdir(folder)) == 2


def test_upsert_rerun_is_idempotent(spark, sf001, tmp_path):
    path = str(tmp_path / "upsert")
    first = Counter(map(tuple, upserts.account_month_upsert(spark, sf001, path).collect()))
    table = upserts.account_month_table(spark, path)
    records = upserts.account_month_records(read_table(spark, sf001, "acct_profile"))
    day = records.select("load_day").orderBy("load_day").first()[0]
    table.merge(records.where(F.col("load_day") == day), f"acct_profile_{day}")
    assert Counter(map(tuple, table.read().select(*upserts.UPSERT_COLUMNS).collect())) == first


def test_training_and_scoring_share_features(spark, sf001):
    train = preparation.training_set(spark, sf001)
    score = preparation.scoring_set(spark, sf001)
    feats = features.feature_columns()
    assert [c for c in train.columns if c in feats] == feats
    assert [c for c in score.columns if c in feats] == feats
    assert train.select(*[F.count_if(F.col(c).isNull()) for c in feats]).first() == tuple([0] * len(feats))
    assert score.count() == read_table(spark, sf001, "score_profile").select("row_id").distinct().count()


def test_features_ignore_labels_at_and_after_cutoff(spark, sf001):
    cleaned, log, lab = preparation.inputs(spark, sf001)
    account = features.account_features_of(features.labelled_cleaned(cleaned, lab), "2015-01", "2016-03")
    late = cleaned.where(F.col("month") >= F.lit("2016-03-01").cast("date")).select("row_id")
    flipped = lab.join(late.withColumn("_late", F.lit(1)), "row_id", "left").select(
        "row_id", F.when(F.col("_late") == 1, 1 - F.coalesce("label", F.lit(0))).otherwise(F.col("label")).alias("label"))
    changed = features.account_features_of(features.labelled_cleaned(cleaned, flipped), "2015-01", "2016-03")
    assert account.exceptAll(changed).count() == 0


def test_no_python_udfs_in_plans(spark, sf001):
    for df in (preparation.training_set(spark, sf001), profile.latest_per_account(spark, sf001),
               labels.purchase_rate(spark, sf001), campaign.roc_auc(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = labels.distinct_customers(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cust_id:bigint,month:string>" in plan


def test_feature_blocks_side_by_side(spark, sf001):
    both = preparation.combine_feature_blocks(spark, sf001)
    cust = labels.customer_features(spark, sf001)
    prod = preparation.product_features(spark, sf001)
    assert both.columns == ["cust_id", "is_new", "purchase_rate"] + prod.columns[1:]
    shared = cust.select("cust_id").intersect(prod.select("cust_id")).count()
    assert both.count() == shared == both.select("cust_id").distinct().count()
    diff = both.select(*cust.columns).exceptAll(cust.join(prod.select("cust_id"), "cust_id"))
    assert diff.count() == 0
