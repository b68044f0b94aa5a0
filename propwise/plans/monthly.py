"""Model features rebuilt at every month, and indicators learned from the training profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.functions import months_since, recency_bucket
from propwise.operators.encode import known_indicators, learn_vocabulary, one_hot_columns
from propwise.operators.latest import latest_by
from propwise.plans.features import (ACCOUNT_FAMILIES, ACCOUNT_KEYS, RECENCY_CLASSES, feature_columns,
                                     indicator_columns)
from propwise.plans.preparation import Preparation
from propwise.session import written
from propwise.sources.schemas import FEATURE_PRODUCTS

INDICATOR_CATEGORIES = ["gender", "new_index", "level", "cust_type", "residence", "birthplace", "relation_type",
                        "internal_rating", "segment", "activity", "staff_flag"]


def _earlier(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)


def monthly_rates(records: DataFrame, category: str, name: str) -> DataFrame:
    """Per category and month with a record: the purchase rate of all earlier records (null before any)."""
    months = (records.where(F.col(category).isNotNull()).groupBy(category, "month")
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("bought")))
    before = _earlier(category)
    return written(months.select(category, "month", F.try_divide(F.sum("bought").over(before), F.sum("n").over(before)).alias(name)), "monthly-rates")


def monthly_customers(records: DataFrame, log: DataFrame) -> DataFrame:
    """Per customer and month with a profile record: its features from everything before that month.

    Profile and log are reduced to one row per customer and month each; running
    sums and latest months over these few rows give every month's state in one
    pass.
    """
    profile = records.groupBy("cust_id", "month").agg(
        F.count("*").alias("n"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("bought"))
    held = (log.where(F.col("month").isNotNull()).groupBy("cust_id", "month")
            .agg(F.lit(1).alias("logged"), *[F.max(p).alias(p) for p in FEATURE_PRODUCTS]))
    before, at = _earlier("cust_id"), F.col("month")
    last = {p: F.max(F.when(F.col(p) == 1, at)).over(before).alias(f"{p}_last") for p in FEATURE_PRODUCTS}
    state = profile.join(held, ["cust_id", "month"], "full").select(
        "cust_id", "month", "n", F.max("logged").over(before).alias("logged"), *last.values(),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("records"),
        F.try_divide(F.sum("bought").over(before), F.sum("labelled").over(before)).alias("purchase_rate")).where("n is not null")
    state = state.select("*", *[months_since(f"{p}_last", at).alias(f"{p}_months") for p in FEATURE_PRODUCTS])
    state = state.select("*", *[F.when(F.col("logged") == 1, recency_bucket(f"{p}_months")).alias(f"{p}_class") for p in FEATURE_PRODUCTS])
    recency = [c for p in FEATURE_PRODUCTS for c in one_hot_columns(F.col(f"{p}_class"), list(range(RECENCY_CLASSES)), f"{p}_recency")]
    return written(state.select("cust_id", "month", (F.col("records") == 0).cast("int").alias("is_new"), "purchase_rate",
                                *[F.col(f"{p}_last").isNotNull().cast("int").alias(p) for p in FEATURE_PRODUCTS], *recency), "monthly-customers")


def monthly_features(profile: DataFrame, log: DataFrame, labels: DataFrame, start: str = "2015-01") -> DataFrame:
    """Per account and month with a record: all model features with that month as cutoff.

    ``observations`` counts the account's distinct records of the month, which
    share its features.
    """
    first = F.to_date(F.lit(start), "yyyy-MM")
    records = profile.join(labels, "row_id", "left").where(F.col("month") >= first)
    keys = [*ACCOUNT_KEYS, "month"]
    sources = sorted({c for c, _, _ in ACCOUNT_FAMILIES} | {"channel", "region_name"})
    single = latest_by(records, [*keys, "row_id"], ["row_id"], sources)
    accounts = (single.groupBy(*keys).agg(F.count("*").alias("observations"), F.max_by(F.struct(*sources), "row_id").alias("latest"))
                .select(*keys, "observations", "latest.*"))
    features = (accounts.select("cust_id", "month", "observations", "channel", "region_name", *indicator_columns())
                .join(monthly_rates(records, "channel", "channel_rate"), ["channel", "month"], "left")
                .join(monthly_rates(records, "region_name", "region_rate"), ["region_name", "month"], "left")
                .join(monthly_customers(records, log.where(F.col("month") >= first)), ["cust_id", "month"], "left"))
    return features.select("month", "observations", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in feature_columns()])


def drift(features: DataFrame, at_once: int = 30) -> DataFrame:
    """Mean and share of non-zero values of every feature per month.

    ``at_once`` features are added up together: each aggregate reads only their
    columns and stays small enough to be compiled.
    """
    def part(names: list[str]) -> DataFrame:
        n = F.col("observations")
        sums = features.groupBy("month").agg(F.sum(n).alias("records"), *[F.sum(F.col(c) * n).cast("double").alias(c) for c in names],
                                             *[F.sum(F.when(F.col(c) != 0, n).otherwise(0)).alias(f"{c}_nonzero") for c in names])
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) / F.col("records")).alias("mean"),
                                            (F.col(f"{c}_nonzero") / F.col("records")).alias("nonzero_share")) for c in names]))
        return sums.select(F.date_format("month", "yyyy-MM").alias("month"), "records", each.alias("f")).select("month", "f.feature", "records", "f.mean", "f.nonzero_share")

    names = feature_columns()
    return reduce(DataFrame.unionByName, [part(names[i:i + at_once]) for i in range(0, len(names), at_once)])


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and profile month, its mean and share of non-zero values, with that month as cutoff."""
    return drift(written(monthly_features(*Preparation(spark, data_dir).cleaned()), "monthly-features"))


def learned_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring record's indicators, from the values found among the accounts' latest training records.

    The vocabulary is stored with the run's other tables and scoring reads it
    from there, so scoring records cannot change it.
    """
    run = Preparation(spark, data_dir)
    profile = run.profile().replace("S", "A", ["staff_flag"])
    train, test = (profile.where(F.col("origin") == part) for part in ("train", "test"))
    vocabulary = run.stage("vocabulary", lambda: learn_vocabulary(
        latest_by(train, ACCOUNT_KEYS, ["month", "row_id"], INDICATOR_CATEGORIES), INDICATOR_CATEGORIES), categories=INDICATOR_CATEGORIES)
    return test.select("row_id", "cust_id", known_indicators(test, vocabulary, INDICATOR_CATEGORIES).alias("indicators"))
