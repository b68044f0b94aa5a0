"""Declared schemas of the raw landing tables.

Columns and types follow the tables' documentation.  Readers never infer
types: a table is read with its declared schema and refused when a declared
column is missing or stored with another type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Product-holding flags of the monthly product log, in table order.
PRODUCT_FLAGS = [
    "has_savings", "has_current", "has_derivative", "has_payroll", "has_junior",
    "has_special_1", "has_special_2", "has_special_3", "has_e_account",
    "has_funds", "has_tax", "has_credit_card", "has_securities", "has_home",
]

# The ten products the propensity features use.
FEATURE_PRODUCTS = [
    "has_current", "has_payroll", "has_special_1", "has_special_2",
    "has_special_3", "has_e_account", "has_funds", "has_tax",
    "has_credit_card", "has_securities",
]

# Profile string columns that hold short category codes.
PROFILE_CATEGORY_COLUMNS = [
    "home_area", "gender", "relation_type", "cust_type", "residence",
    "birthplace", "channel", "internal_rating", "region_name", "segment",
    "staff_flag",
]

# Profile columns the propensity job never reads.
UNUSED_PROFILE_COLUMNS = ["address_type", "region_code", "spouse_index", "last_active"]

PROFILE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("open_date", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("tenure", T.StringType()),
    T.StructField("home_area", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("new_index", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("relation_type", T.StringType()),
    T.StructField("cust_type", T.StringType()),
    T.StructField("residence", T.StringType()),
    T.StructField("birthplace", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("internal_rating", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("staff_flag", T.StringType()),
    T.StructField("activity", T.IntegerType()),
    T.StructField("address_type", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("spouse_index", T.StringType()),
    T.StructField("last_active", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

FLAGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

PRODUCT_LOG = T.StructType(
    [T.StructField("cust_id", T.LongType()), T.StructField("month", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in PRODUCT_FLAGS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

IMPRESSIONS = T.StructType([
    T.StructField("impression_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("shown_at", T.TimestampType()),
    T.StructField("placement", T.StringType()),
    T.StructField("offer_code", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("click", T.DoubleType()),
])

CAMPAIGN_SCORES = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("open_date", T.StringType()),
    T.StructField("campaign_month", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("responded", T.IntegerType()),
])

TABLES: dict[str, T.StructType] = {
    "acct_profile": PROFILE,
    "score_profile": PROFILE,
    "profile_flags": FLAGS,
    "product_log": PRODUCT_LOG,
    "score_log": PRODUCT_LOG,
    "impressions": IMPRESSIONS,
    "campaign_scores": CAMPAIGN_SCORES,
}

# The five inputs of the propensity job.
PROPENSITY_INPUTS = ["acct_profile", "profile_flags", "product_log", "score_profile", "score_log"]
