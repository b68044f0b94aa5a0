"""Point-in-time features and the training and scoring tables.

Features at a cutoff month only use what was known before it: category and
customer purchase rates count records before the cutoff, product recency uses
log rows before it, and account attributes come from each account's latest
record up to the cutoff.  Training and scoring tables are built by the same
functions, so they share one feature layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import category_token, month_literal, months_since, recency_bucket
from propwise.operators.encode import category_rate, one_hot_columns
from propwise.operators.latest import latest_by
from propwise.operators.sampling import negative_resample, stratified_folds
from propwise.plans.labels import (FOLD_SEED, N_FOLDS, NEGATIVES_PER_POSITIVE, RESAMPLE_SEED,
                                   customer_features_of)
from propwise.session import written
from propwise.sources.schemas import FEATURE_PRODUCTS

# Indicator families of the account features: (cleaned column, prefix, values).
# Values are compared lower-cased with '-' read as '_'.
ACCOUNT_FAMILIES = [
    ("age_band", "age", ["0", "1", "2", "3", "4"]),
    ("gender", "gender", ["f", "m"]),
    ("new_index", "new_client_index", ["0", "1"]),
    ("tenure_band", "account_age", ["0", "1", "2", "3"]),
    ("level", "client_level", ["1", "2", "3", "4", "5"]),
    ("cust_type", "client_cat", ["1", "2", "3", "4", "p"]),
    ("residence", "curr_res", ["s", "n"]),
    ("birthplace", "birthplace", ["s", "n"]),
    ("relation_type", "client_rel", ["i", "a", "p", "r"]),
    ("internal_rating", "inner_eval_index", ["n", "s"]),
    ("segment", "client_seg", ["s1_private", "s2_retail", "s3_youth"]),
    ("staff_flag", "staff_mark", ["n", "a"]),
    ("activity", "activity", ["0", "1"]),
]

# Number of recency classes per product.
RECENCY_CLASSES = 6

ACCOUNT_KEYS = ["cust_id", "open_date"]
NON_FEATURES = ["label", "cust_id", "open_date", "row_id", "fold"]


def _family_value(column: str) -> Column:
    c = F.col(column)
    if column == "staff_flag":
        c = F.when(c == "S", F.lit("A")).otherwise(c)
    return category_token(c)


def account_indicator_columns() -> list[str]:
    return [f"{prefix}_{v}" for _, prefix, values in ACCOUNT_FAMILIES for v in values]


def indicator_columns() -> list[Column]:
    """The account indicators of a cleaned record."""
    return [c for col, prefix, values in ACCOUNT_FAMILIES for c in one_hot_columns(_family_value(col), values, prefix)]


def account_features_of(cleaned: DataFrame, start: str, cutoff: str, records: DataFrame | None = None) -> DataFrame:
    """Per account (customer, open date; null dates one account per customer):
    indicators from its latest record in ``start <= month <= cutoff`` and the
    purchase rates of its channel and region over records before the cutoff.
    The rate tables are written first: accounts are not shuffled to meet them.

    ``cleaned`` holds cleaned profile records with a ``label`` column (null
    where unknown).  ``records`` may give the same records without labels: the
    latest ones are then found without joining labels to all columns first.
    Rate tables have one row per category.
    """
    window = between(cleaned, start, cutoff)
    sources = sorted({col for col, _, _ in ACCOUNT_FAMILIES} | {"channel", "region_name"})
    latest = latest_by(window if records is None else between(records, start, cutoff), ACCOUNT_KEYS, ["month", "row_id"], sources)
    history = window.where(F.col("month") < month_literal(cutoff))
    channel, region = (written(category_rate(history, c, rate_name=rate).select(c, rate), "category-rates")
                       for c, rate in (("channel", "channel_rate"), ("region_name", "region_rate")))
    return (latest.select(*ACCOUNT_KEYS, *indicator_columns(), "channel", "region_name")
                  .join(channel, "channel", "left")
                  .join(region, "region_name", "left")
                  .select(*ACCOUNT_KEYS, *account_indicator_columns(), "channel_rate", "region_rate"))


def product_feature_columns() -> list[str]:
    return list(FEATURE_PRODUCTS) + [f"{p}_recency_{b}" for p in FEATURE_PRODUCTS
                                     for b in range(RECENCY_CLASSES)]


def product_features_of(log: DataFrame, cutoff: str) -> DataFrame:
    """Per customer with log rows before the cutoff: an ever-held flag and six
    recency-class indicators for each product, all from one aggregate.

    ``log`` holds cleaned log rows (``month`` a date) already limited to the
    window; rows at or after the cutoff are left out here as well.
    """
    rows = log.where(F.col("month") < month_literal(cutoff))
    agg = rows.groupBy("cust_id").agg(
        *[F.coalesce(F.max(p), F.lit(0)).cast("int").alias(p) for p in FEATURE_PRODUCTS],
        *[F.max(F.when(F.col(p) == 1, F.col("month"))).alias(f"_{p}_last") for p in FEATURE_PRODUCTS])
    cols = []
    for p in FEATURE_PRODUCTS:
        bucket = recency_bucket(months_since(f"_{p}_last", cutoff))
        cols += one_hot_columns(bucket, list(range(RECENCY_CLASSES)), f"{p}_recency")
    return agg.select("cust_id", *FEATURE_PRODUCTS, *cols)


def feature_columns() -> list[str]:
    """The fixed feature order shared by training and scoring tables."""
    return (account_indicator_columns() + ["channel_rate", "region_rate", "is_new", "purchase_rate"]
            + product_feature_columns())


def attach_features(anchor: DataFrame, account: DataFrame, customer: DataFrame,
                    product: DataFrame, stored: bool = False, fill: bool = True) -> DataFrame:
    """Left-join account, customer and product features to anchor rows and,
    with ``fill``, set missing values to 0.  Null open dates match each other.

    The features are written before the joins, and customer and product
    features form one table, so that each join reads two plain inputs and a
    customer with very many rows can be split over several tasks.  ``stored``
    says that ``account`` is a written table already.
    """
    acct = account.withColumnRenamed("cust_id", "_a_cust").withColumnRenamed("open_date", "_a_open")
    if not stored:
        acct = written(acct, "account-features")
    by_customer = written(customer.join(product, "cust_id", "full"), "customer-features")
    cond = [anchor.cust_id == acct._a_cust, anchor.open_date.eqNullSafe(acct._a_open)]
    joined = (anchor.join(acct, cond, "left").drop("_a_cust", "_a_open")
                    .join(by_customer, "cust_id", "left"))
    feats = feature_columns()
    keep = [c for c in anchor.columns if c not in feats]
    return joined.select(*keep, *[F.coalesce(F.col(c), F.lit(0)).alias(c) if fill else F.col(c) for c in feats])


def between(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(F.col("month").between(month_literal(start), month_literal(end)))


def sampled_anchor(spark: SparkSession, window: DataFrame, label_month: str, ratio: int = NEGATIVES_PER_POSITIVE,
                   seed: int = RESAMPLE_SEED, folds: int = N_FOLDS, fold_seed: int = FOLD_SEED) -> DataFrame:
    """The label month's resampled records with a class-balanced ``fold``.

    Only keys and labels are resampled and dealt; features are joined to what
    was drawn.  The rows are read twice, to rank and to join back, so they are
    written once.
    """
    snap = window.where(F.col("month") == month_literal(label_month)).select("row_id", "label", "cust_id", "open_date")
    sampled = written(negative_resample(spark, snap, ratio, seed), "resampled")
    fold_of = stratified_folds(sampled, folds, fold_seed).select("row_id", "fold")
    return sampled.join(fold_of, "row_id", "left")


def train_log_of(log: DataFrame, start: str, cutoff: str) -> DataFrame:
    """Training log rows with ``start <= month < cutoff``."""
    return log.where((F.col("origin") == "train") & (F.col("month") >= month_literal(start)) & (F.col("month") < month_literal(cutoff)))


def training_table(spark: SparkSession, cleaned: DataFrame, log: DataFrame, labels: DataFrame,
                   label_month: str, start: str, cutoff: str) -> DataFrame:
    """Resampled label-month records with features at the cutoff.

    Features use the unsampled history; resampling happens before the joins
    so only the sampled rows are widened.  Keeps ``row_id`` and ``fold``.
    """
    window = between(labelled_cleaned(cleaned, labels), start, cutoff)
    return attach_features(sampled_anchor(spark, window, label_month), account_features_of(window, start, cutoff),
                           customer_features_of(window, start, cutoff, month=F.col("month")),
                           product_features_of(train_log_of(log, start, cutoff), cutoff))


def labelled_cleaned(cleaned: DataFrame, labels: DataFrame) -> DataFrame:
    """Cleaned training records with their label."""
    return cleaned.where(F.col("origin") == "train").join(labels, "row_id", "left")
