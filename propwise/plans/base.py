"""Run parameters and shared inputs of the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import month_date, open_date_key
from propwise.sources.tables import read_table


@dataclass(frozen=True)
class RunDates:
    """Months of one training and scoring run, as ``YYYY-MM``.

    History is ``start <= month < cutoff``; the profile window includes
    ``cutoff`` and the product-log window excludes it.
    """

    start: str = "2015-01"
    cutoff: str = "2016-03"
    label_month: str = "2016-03"
    score_month: str = "2016-04"


DEFAULT_DATES = RunDates()


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def labels_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per record number: the largest non-null flag (null if none)."""
    flags = table(spark, data_dir, "profile_flags")
    return flags.groupBy("row_id").agg(F.max("label").alias("label"))


def labelled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training profile records with their label; copies keep one label each."""
    profile = table(spark, data_dir, "acct_profile")
    return profile.join(labels_by_record(spark, data_dir), "row_id", "left")


def with_keys(df: DataFrame) -> DataFrame:
    """Add ``month_d`` (first-of-month date) and ``open_key`` (stripped open date)."""
    return (df.withColumn("month_d", month_date("month"))
              .withColumn("open_key", open_date_key("open_date")))
