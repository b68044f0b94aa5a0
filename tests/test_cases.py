"""Hand-worked cases for the edge semantics of the operators, on small
DataFrames built in the test (including nulls, ties and odd spellings)."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from propwise.functions import (canonical_code, months_since, parse_decimal, recency_bucket,
                                shift_month, strip_ws, whole_periods_since)
from propwise.operators.encode import interval_columns, minmax_scale, one_hot_columns
from propwise.operators.impute import fill_group_mode, fill_mean, fill_mode
from propwise.operators.kmeans import fit_bands
from propwise.operators.latest import latest_by
from propwise.operators.sampling import EmptyClass, negative_resample, stratified_folds
from propwise.plans.impressions import bin_count_ratios_of, click_counts_of
from propwise.operators.ranking import hash_rank, rank_bits
from propwise.sources.tables import read_csv_table


def test_strip_removes_all_whitespace(spark):
    df = spark.createDataFrame([(" a b\t",), ("a　b",), (None,), ("x\u001fy ",), (" \n",)], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["ab", "ab", None, "xy", ""]
    twice = [r[0] for r in df.select(strip_ws(strip_ws("s"))).collect()]
    assert twice == got


def test_canonical_codes(spark):
    df = spark.createDataFrame([("1",), ("1.0",), (" 1",), ("P",), ("1d",), (None,), ("2.50",), ("-0.0",)], "s string")
    got = [r[0] for r in df.select(canonical_code("s")).collect()]
    assert got == ["1", "1", "1", "P", "1d", None, "2.5", "0"]


def test_parse_decimal(spark):
    df = spark.createDataFrame([(" 35",), ("NA",), (" NA ",), ("",), (None,), ("1d",), ("-999999",), ("3.5",)], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [35.0, None, None, None, None, None, -999999.0, 3.5]


def test_fill_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 4.0)], "id int, v double")
    got = [r.v for r in fill_mean(df, ["v"]).orderBy("id").collect()]
    assert got == [1.0, 2.5, 4.0]


def test_fill_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, v double")
    assert [r.v for r in fill_mean(df, ["v"]).collect()] == [None, None]


def test_fill_mode_smallest_tie(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "a"), (5, None)], "id int, v string")
    got = {r.id: r.v for r in fill_mode(df, ["v"]).collect()}
    assert got[5] == "a"


def test_fill_group_mode_uses_filled_column_overall(spark):
    rows = [(1, 1, "A"), (2, 1, None), (3, 1, None), (4, 1, None),
            (5, 2, "B"), (6, 2, "B"),
            (7, 3, None),
            (8, 4, "C"), (9, 4, "D"), (10, 4, None)]
    df = spark.createDataFrame(rows, "id int, cust int, v string")
    got = {r.id: r.v for r in fill_group_mode(df, ["v"], ["cust"]).collect()}
    assert [got[i] for i in (2, 3, 4)] == ["A", "A", "A"]
    assert got[10] == "C"
    assert got[7] == "A"


def test_only_rows_with_gaps_are_joined_to_group_modes(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 2, None), (4, None, None)], "id int, cust int, v string")
    filled = fill_group_mode(df, ["v"], ["cust"])
    assert {r.id: r.v for r in filled.collect()} == {1: "a", 2: "a", 3: "a", 4: "a"}
    joined = filled._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert "Filter isnull(v#" in joined.split("parquet")[0]


def test_recency_from_cutoff(spark):
    months = ["2016-03", "2016-02", "2016-01", "2015-12", "2015-11", "2015-10", "2015-09",
              "2015-08", "2016-04", None]
    df = spark.createDataFrame([(m,) for m in months], "m string")
    d = F.try_to_date("m", "yyyy-MM")
    out = df.select(months_since(d, "2016-03").alias("months")).select(
        "months", recency_bucket("months").alias("bucket")).collect()
    assert [r.months for r in out] == [0, 1, 2, 3, 4, 5, 6, 7, -1, 0]
    assert [r.bucket for r in out] == [0, 1, 2, 3, 3, 4, 4, 5, 1, 0]


def test_whole_periods_never_held(spark):
    df = spark.createDataFrame([(None,)], "d date")
    assert df.select(whole_periods_since("d", "2016-03", "2015-01")).first()[0] == 14


def test_shift_month_year_end(spark):
    df = spark.createDataFrame([("2015-12",), ("2016-01",)], "m string")
    assert [r[0] for r in df.select(shift_month("m")).collect()] == ["2016-01", "2016-02"]


def test_one_hot_unseen_and_null(spark):
    df = spark.createDataFrame([("a",), ("c",), (None,)], "v string")
    out = df.select(*one_hot_columns(F.col("v"), ["a", "b"], "x")).collect()
    assert [tuple(r) for r in out] == [(1, 0), (0, 0), (0, 0)]


def test_interval_one_hot_overlaps(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (17.0,), (30.0,), (None,)], "v double")
    out = df.select(*interval_columns(F.col("v"), [(0, 10), (10, 20), (15, 30)], "t")).collect()
    assert [tuple(r) for r in out] == [(1, 0, 0), (0, 1, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert df.select(*interval_columns(F.col("v"), [(0, 10)], "t")).columns == ["t_0_10"]


def test_kmeans_three_bands(spark):
    df = spark.createDataFrame([(float(v),) for v in (20, 21, 22, 50, 51, 52, 80, 81, 82)], "v double")
    bands = fit_bands(df, "v", 3)
    assert bands.centres == pytest.approx((21.0, 51.0, 81.0))
    got = [r[0] for r in df.select(bands.band(F.col("v"))).collect()]
    assert got == [0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_minmax_constant_group(spark):
    df = spark.createDataFrame([("p", 2), ("p", 4), ("p", 6), ("q", 3), ("q", 3)], "g string, m int")
    got = sorted((r.g, r.m, r.scaled) for r in minmax_scale(df, "m", ["g"]).collect())
    assert got == [("p", 2, 0.0), ("p", 4, 0.5), ("p", 6, 1.0), ("q", 3, 0.0), ("q", 3, 0.0)]


def test_click_counts_and_ratios(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", 0.0), ("b", 1.0), ("c", 0.5), ("d", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "cat string, click double")
    got = {r.cat: r for r in bin_count_ratios_of(click_counts_of(df, "cat")).collect()}
    assert set(got) == {"a", "b", "c"}
    assert (got["a"].clicks, got["a"].no_clicks, got["a"].total, got["a"].odds) == (2, 1, 3, 2.0)
    assert (got["b"].clicks, got["b"].no_clicks, got["b"].total, got["b"].odds) == (1, 0, 1, None)
    assert (got["c"].clicks, got["c"].no_clicks, got["c"].total, got["c"].odds) == (1, 1, 2, 1.0)


def test_negative_resample_exact_with_replacement(spark):
    rows = [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0), (8, None)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    out = negative_resample(spark, df, 6, seed=3).collect()
    assert len(out) == 14
    assert sorted(r.row_id for r in out if r.label == 1) == [1, 2]
    negatives = [r.row_id for r in out if r.label == 0]
    assert len(negatives) == 12 and set(negatives) <= {3, 4, 5, 6, 7}
    again = sorted(r.row_id for r in negative_resample(spark, df.repartition(3), 6, seed=3).collect())
    assert again == sorted(r.row_id for r in out)


def test_negative_resample_needs_both_classes(spark):
    df = spark.createDataFrame([(1, 1), (2, None)], "row_id long, label int")
    with pytest.raises(EmptyClass):
        negative_resample(spark, df, 6)


def test_stratified_folds_balanced(spark):
    rows = [(i, 1) for i in range(10)] + [(100 + i, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    folds = stratified_folds(df, 5, 1024).collect()
    for label, size in ((1, 2), (0, 4)):
        counts = [sum(1 for r in folds if r.label == label and r.fold == f) for f in range(5)]
        assert counts == [size] * 5
    other = {r.row_id: r.fold for r in stratified_folds(df.repartition(7), 5, 1024).collect()}
    assert other == {r.row_id: r.fold for r in folds}


def test_latest_by_keeps_greatest(spark):
    rows = [(1, None, 1, 10, "x"), (1, None, 2, 5, "y"), (1, "d", 1, 3, "z"), (2, "d", 1, 1, "w")]
    df = spark.createDataFrame(rows, "c int, k string, m int, r int, v string")
    got = sorted(((r.c, r.k or "", r.v) for r in latest_by(df, ["c", "k"], ["m", "r"], ["v"]).collect()))
    assert got == [(1, "", "y"), (1, "d", "z"), (2, "d", "w")]


def test_csv_reader_keeps_padding_and_casts_by_name(spark, tmp_path):
    # Made-up export for the test: columns out of order, padded text, a quoted
    # value with a line break and a number that does not parse.
    (tmp_path / "profile_flags.csv").write_text('label,row_id\n1,7\n,8\n"0",9\n')
    got = sorted((r.row_id, r.label) for r in read_csv_table(spark, str(tmp_path), "profile_flags").collect())
    assert got == [(7, 1), (8, None), (9, 0)]
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "profile_flags.csv").write_text("label,row_id\n1,7\n x,8\n")
    with pytest.raises(Exception, match="profile_flags.label cannot hold ' x'"):
        read_csv_table(spark, str(tmp_path / "bad"), "profile_flags").collect()
    (tmp_path / "campaign_scores.csv").write_text(
        'cust_id,campaign_month,open_date,score,responded\n5," 2016-01","2015\n-02",0.25,1\n')
    row = read_csv_table(spark, str(tmp_path), "campaign_scores", multi_line=True).first()
    assert (row.cust_id, row.campaign_month, row.open_date, row.score) == (5, " 2016-01", "2015\n-02", 0.25)


def test_hash_rank_exact_for_any_bucket_count(spark):
    # Made-up rows for the test: two groups, repeated keys are copies.
    rows = [(k % 2, k) for k in range(300)] + [(1, 7), (1, 7)]
    df = spark.createDataFrame(rows, "g int, k long")
    ranks = [sorted((r.g, r.k, r.rank) for r in hash_rank(df, 5, "k", ["g"], bits=b).collect())
             for b in (1, 4, 12)]
    assert ranks[0] == ranks[1] == ranks[2]
    for g in (0, 1):
        got = sorted(r for gg, _, r in ranks[0] if gg == g)
        n = sum(1 for gg, _ in rows if gg == g)
        assert len(got) == n and got[0] == 0 and got[-1] == n - 1


def test_rank_bits_grows_with_rows():
    assert rank_bits(0) == 10 and rank_bits(1 << 20) == 10
    assert rank_bits((1 << 30) + 1) == 11 and rank_bits(1 << 60) == 20
