"""Stored stages are complete, reused, rebuilt after an interruption and never mixed up."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from propwise.plans import features, labels, monthly, preparation
from propwise.plans.base import RunDates
from propwise.session import written
from propwise.sources.stages import StageStore, input_version
from propwise.sources.tables import read_table


def never():
    raise AssertionError("computed again")


def test_stage_store(spark, tmp_path):
    store = StageStore(spark, str(tmp_path), "v1")
    assert [r.id for r in store.table("t", lambda: spark.range(1), month="a").collect()] == [0]
    assert store.table("t", never, month="a").count() == 1
    assert store.find("t", month="b") is None and StageStore(spark, str(tmp_path), "v2").find("t", month="a") is None

    def broken():
        return spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.table("u", broken).count()
    assert store.find("u") is None
    assert store.table("u", lambda: spark.range(6).selectExpr("id", "id % 2 as part"), ["part"]).count() == 6


def test_parts_are_written_without_sorting(spark, tmp_path, monkeypatch):
    """Files stay open per folder; with more folders than that, no row is lost."""
    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) or write(self, path))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    many = StageStore(spark, str(tmp_path), "v1").table("t", lambda: spark.range(300).selectExpr("id", "id % 100 as part"), ["part"])
    assert {r.part: r.n for r in many.groupBy("part").agg(F.count("*").alias("n")).collect()} == dict.fromkeys(range(100), 3)
    assert int(seen[0]) > 0 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_latest_records_are_found_without_labels(spark, sf0001, tmp_path, monkeypatch):
    seen, latest_by = [], features.latest_by
    monkeypatch.setattr(features, "latest_by", lambda df, *args: seen.append(df.columns) or latest_by(df, *args))
    assert preparation.Preparation(spark, sf0001, root=str(tmp_path)).account_features("test").count() > 0
    assert len(seen) == 1 and "label" not in seen[0]


def test_first_complete_table_stays(spark, tmp_path):
    """Two runs that build one stage at the same time: both read the table that was named first."""
    store = StageStore(spark, str(tmp_path), "v1")

    def slow():
        store.table("t", lambda: spark.range(3))
        return spark.range(9)
    assert store.table("t", slow).count() == 3


def test_input_version(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.range(3).write.parquet(folder)
    first = input_version(spark, [folder])
    assert first == input_version(spark, [folder])
    spark.range(4).write.mode("append").parquet(folder)
    assert first != input_version(spark, [folder])


def test_snapshots(spark, sf0001, tmp_path, monkeypatch):
    run = lambda **more: {(r.stage, r.set_name): r.rows for r in preparation.preparation_snapshots(spark, sf0001, root=str(tmp_path), **more).collect()}
    first = run()
    assert len(first) == 13
    assert first["labels", "train"] == labels.label_snapshot(spark, sf0001).count()
    assert first["dataset", "train"] == labels.negative_resample(spark, sf0001).count()
    assert first["dataset", "test"] == read_table(spark, sf0001, "score_profile").select("row_id").distinct().count()
    assert first["customer_features", "train"] == read_table(spark, sf0001, "acct_profile").select("cust_id").distinct().count()
    for name in ("clean_profile_frame", "clean_log_frame", "labels_by_record", "account_features_of", "attach_features"):
        monkeypatch.setattr(preparation, name, lambda *a, **k: never())
    assert run() == first
    for changed in ({"version": "other"}, {"dates": RunDates(cutoff="2016-02", label_month="2016-02")}):
        with pytest.raises(AssertionError, match="computed again"):
            run(**changed)


def test_monthly_features_equal_a_rebuild(spark, sf0001):
    """Every month's figures against features made for that cutoff alone; later records change nothing."""
    profile, log, lab = preparation.inputs(spark, sf0001)
    all_months = monthly.feature_drift_by_month(spark, sf0001)
    got = {(r.month, r.feature): (r.records, r["mean"], r.nonzero_share) for r in all_months.collect()}
    assert len(got) == 16 * 114
    names = features.feature_columns()
    for month in ("2015-06", "2016-04"):
        at = F.lit(f"{month}-01").cast("date")
        window = profile.join(lab, "row_id", "left").where(F.col("month") <= at)
        before = log.where(F.col("month") < at)
        anchor = window.where(F.col("month") == at).select("row_id", "cust_id", "open_date").dropDuplicates(["row_id"])
        rows = features.attach_features(anchor, features.account_features_of(window, "2015-01", month),
                                        labels.customer_features_of(window, "2015-01", month, month=F.col("month")),
                                        features.product_features_of(before, month))
        want = rows.agg(F.count("*"), *[f(c) for c in names for f in (F.avg, lambda x: F.avg((F.col(x) != 0).cast("int")))]).first()
        for i, name in enumerate(names):
            assert got[month, name] == pytest.approx((want[0], want[2 * i + 1], want[2 * i + 2]), abs=1e-9), (month, name)
        earlier = {r: v for r, v in got.items() if r[0] <= month}
        late = lab.join(profile.where(F.col("month") >= at).select("row_id").distinct(), "row_id", "left_anti")
        cut = monthly.drift(monthly.monthly_features(profile.where(F.col("month") <= at), before, late))
        cut = {(r.month, r.feature): (r.records, r["mean"], r.nonzero_share) for r in cut.collect()}
        assert cut.keys() == earlier.keys() and all(cut[k] == pytest.approx(v, abs=1e-9) for k, v in earlier.items())


def test_learned_indicators(spark, sf0001):
    rows = monthly.learned_indicators(spark, sf0001).collect()
    profile = preparation.Preparation(spark, sf0001).profile()
    latest = {}
    for r in sorted(profile.where("origin = 'train'").collect(), key=lambda r: (r.month, r.row_id)):
        latest[r.cust_id, r.open_date] = r
    text = lambda r, c: None if r[c] is None else "A" if (c, r[c]) == ("staff_flag", "S") else str(r[c])
    known = {f"{c}_{text(r, c)}" for r in latest.values() for c in monthly.INDICATOR_CATEGORIES if r[c] is not None}
    want = sorted((r.row_id, r.cust_id, sorted({f"{c}_{text(r, c)}" for c in monthly.INDICATOR_CATEGORIES} & known))
                  for r in profile.where("origin = 'test'").collect())
    assert sorted((r.row_id, r.cust_id, r.indicators) for r in rows) == want and len(known) > 20


def test_unseen_values_add_nothing(spark):
    from propwise.operators.encode import known_indicators, learn_vocabulary

    seen = spark.createDataFrame([("a", 1), ("B", None), (None, 2)], "x string, y int")
    new = spark.createDataFrame([("a", 2), ("b", 1), (None, None), ("B", 3)], "x string, y int")
    names = known_indicators(new, learn_vocabulary(seen, ["x", "y"]), ["x", "y"])
    assert [r.n for r in new.select(names.alias("n")).collect()] == [["x_a", "y_2"], ["y_1"], [], ["x_B"]]
    empty = known_indicators(new, learn_vocabulary(seen.limit(0), ["x", "y"]), ["x", "y"])
    assert {tuple(r.n) for r in new.select(empty.alias("n")).collect()} == {()}


def test_stored_tables_join_by_their_size_in_memory(spark):
    rows = spark.range(20_000).select("id", *[F.lit(1).alias(f"flag_{i}") for i in range(80)])
    large, small = written(rows, "wide"), written(rows.limit(50), "narrow")
    joins = lambda table: spark.range(20_000).join(table, "id", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in joins(large)
    assert "BroadcastHashJoin" in joins(small)


def test_tasks_read_little_while_tables_are_written(spark, tmp_path):
    """Many small files are not packed into few tasks, and the session's own setting comes back."""
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.range(640).repartition(64).write.parquet(f"{tmp_path}/many")
    many = spark.read.parquet(f"{tmp_path}/many")
    stored = StageStore(spark, f"{tmp_path}/stages", "v1").table("t", lambda: many)
    for table in (written(many, "test"), stored):
        assert table.count() == 640 and len(table.inputFiles()) >= 16
    assert spark.conf.get(setting) == before
