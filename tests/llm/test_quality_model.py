"""Held-out accuracy of the graded classifier."""

import os

from pyspark.sql import functions as F

from propwise.llm import quality_model as qm


def test_held_out_grades(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("documents", "labels"))
    held = F.pmod("doc_id", F.lit(4)) == 0
    got = qm.grade(docs, qm.train(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    kept = {(r.quality, r.toxic): r.kept for r in got.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1, 0] >= 0.97 and kept[1, 1] <= 0.1 and kept[0, 0] <= 0.3, kept


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a b", 0), (4, "b " * 50_000, 0), (4, "c", 0)], "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 1, 1), (4, 0, 0), (9, 1, 0)], "doc_id long, quality int, toxic int")
    assert qm.grade(docs, qm.train(docs, labels)).count() == 5
    assert qm.grade(docs.limit(0), qm.train(docs.limit(0), labels.limit(0))).count() == 0


def test_draw_ignores_partitions(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "labels"))
    first, second = qm.train(docs, labels, 200), qm.train(docs.repartition(7), labels.repartition(5), 200)
    assert (first.weights == second.weights).all() and (first.thresholds == second.thresholds).all()
    assert first.weights.any()


def test_keep_good_keeps_columns(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{n}.parquet")) for n in ("documents", "labels"))
    model = qm.train(docs, labels)
    kept = qm.keep_good(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in qm.grade(docs, model).where("kept").collect())
