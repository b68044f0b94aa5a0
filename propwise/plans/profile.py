"""Per-record profile jobs: projection, cleaning rules, windows and keep-latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.functions import (canonical_code, month_date, month_literal, parse_decimal,
                                shift_month as shift_month_expr, strip_ws)
from propwise.operators.encode import interval_columns
from propwise.operators.impute import fill_group_mode as fill_group_mode_op
from propwise.operators.impute import fill_mean as fill_mean_op
from propwise.operators.impute import fill_mode as fill_mode_op
from propwise.operators.impute import group_modes
from propwise.operators.kmeans import fit_bands
from propwise.operators.latest import latest_by
from propwise.plans.base import DEFAULT_DATES, table, with_keys
from propwise.plans.sql import dec, month, ws
from propwise.sources.tables import spread
from propwise.sources.schemas import UNUSED_PROFILE_COLUMNS

# Month intervals [lo, hi) for tenure indicators.
TENURE_INTERVALS = [(0, 12), (12, 60), (36, 120), (120, 1000)]


def both_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring profile records in one table, repeats kept."""
    return table(spark, data_dir, "acct_profile").unionByName(table(spark, data_dir, "score_profile"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile without the four columns the job never reads."""
    return table(spark, data_dir, "acct_profile").drop(*UNUSED_PROFILE_COLUMNS)


SELECT_FEATURES_SQL = """
select row_id, cust_id, open_date, month, age, tenure, home_area, gender, new_index, level,
       relation_type, cust_type, residence, birthplace, channel, internal_rating, region_name,
       segment, staff_flag, activity, loaded_at
from acct_profile
"""


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every string column of the training profile without any whitespace."""
    df = spread(spark, table(spark, data_dir, "acct_profile"))
    return df.select(*[strip_ws(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields
                       if isinstance(f.dataType, T.StringType) or f.name in ("row_id", "cust_id")])


_STRIPPED = ["open_date", "month", "age", "tenure", "home_area", "gender", "relation_type",
             "cust_type", "residence", "birthplace", "channel", "internal_rating", "region_name",
             "segment", "staff_flag", "address_type", "region_code", "spouse_index", "last_active"]
STRIP_WHITESPACE_SQL = ("select row_id, cust_id, "
                        + ", ".join(f"{ws(c)} as {c}" for c in _STRIPPED)
                        + " from acct_profile")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and tenure text read as numbers; the sentinel and other text become null."""
    return both_profiles(spark, data_dir).select(
        "row_id", parse_decimal("age").alias("age"), parse_decimal("tenure").alias("tenure"))


SENTINEL_TO_NULL_SQL = f"""
select row_id, {dec('age')} as age, {dec('tenure')} as tenure
from (select * from acct_profile union all select * from score_profile)
"""


def normalize_mixed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-type codes with one spelling per number."""
    return both_profiles(spark, data_dir).select("row_id", canonical_code("cust_type").alias("cust_type"))


NORMALIZE_MIXED_CODES_SQL = f"""
select row_id,
  case when {dec('cust_type')} is null then {ws('cust_type')}
       when {dec('cust_type')} = floor({dec('cust_type')}) and abs({dec('cust_type')}) < 1e15
         then cast(cast({dec('cust_type')} as bigint) as varchar)
       else cast({dec('cust_type')} as varchar) end as cust_type
from (select * from acct_profile union all select * from score_profile)
"""


def recode_staff(c) -> F.Column:
    """Staff flag with ``S`` merged into ``A``."""
    s = strip_ws(c)
    return F.when(s == F.lit("S"), F.lit("A")).otherwise(s)


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff flag ``S`` merged into ``A``."""
    return table(spark, data_dir, "acct_profile").select("row_id", recode_staff("staff_flag").alias("staff_flag"))


RECODE_VALUES_SQL = f"""
select row_id, case when {ws('staff_flag')} = 'S' then 'A' else {ws('staff_flag')} end as staff_flag
from acct_profile
"""

# Defaults for missing small codes.
CONSTANT_FILLS = {"new_index": 0, "level": 1, "activity": 0}


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing new-customer index, level and activity set to fixed defaults."""
    return (table(spark, data_dir, "acct_profile").select("row_id", "new_index", "level", "activity")
            .fillna(CONSTANT_FILLS))


FILL_CONSTANT_SQL = """
select row_id, coalesce(new_index, 0) as new_index, coalesce(level, 1) as level,
       coalesce(activity, 0) as activity
from acct_profile
"""


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing tenure set to the mean of the present tenures."""
    df = table(spark, data_dir, "acct_profile").select("row_id", parse_decimal("tenure").alias("tenure"))
    return fill_mean_op(df, ["tenure"])


FILL_MEAN_SQL = f"""
with t as (select row_id, {dec('tenure')} as tenure from acct_profile)
select row_id, coalesce(tenure, (select avg(tenure) from t)) as tenure from t
"""


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing gender set to the most frequent gender (smallest on ties)."""
    df = table(spark, data_dir, "acct_profile").select("row_id", strip_ws("gender").alias("gender"))
    return fill_mode_op(df, ["gender"])


FILL_MODE_SQL = f"""
with g as (select row_id, {ws('gender')} as gender from acct_profile),
m as (select gender from g where gender is not null group by gender
      order by count(*) desc, gender asc limit 1)
select row_id, coalesce(gender, (select gender from m)) as gender from g
"""


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing segment from the customer's mode, then from the overall mode."""
    df = both_profiles(spark, data_dir).select("row_id", "cust_id", strip_ws("segment").alias("segment"))
    return fill_group_mode_op(df, ["segment"], ["cust_id"]).select("row_id", "cust_id", "segment")


_SEGMENTS = f"""(select row_id, cust_id, {ws('segment')} as segment
  from (select * from acct_profile union all select * from score_profile))"""

_CUSTOMER_SEGMENT_MODE = f"""(select cust_id, segment as segment_mode from (
  select cust_id, segment, row_number() over (partition by cust_id order by count(*) desc, segment) rn
  from {_SEGMENTS} where segment is not null group by cust_id, segment) where rn = 1)"""

FILL_GROUP_MODE_SQL = f"""
with s as {_SEGMENTS},
f as (select s.row_id, s.cust_id, coalesce(s.segment, m.segment_mode) as segment
      from s left join {_CUSTOMER_SEGMENT_MODE} m using (cust_id)),
g as (select segment from f where segment is not null group by segment
      order by count(*) desc, segment limit 1)
select row_id, cust_id, coalesce(segment, (select segment from g)) as segment from f
"""


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most frequent segment and record count."""
    df = both_profiles(spark, data_dir).select("cust_id", strip_ws("segment").alias("segment"))
    return (df.groupBy("cust_id").agg(F.mode("segment", True).alias("segment_mode"),
                                      F.count(F.lit(1)).alias("records")))


GROUP_MODE_SQL = f"""
select c.cust_id, m.segment_mode, c.records
from (select cust_id, count(*) as records from {_SEGMENTS} group by cust_id) c
left join {_CUSTOMER_SEGMENT_MODE} m using (cust_id)
"""


def month_window(spark: SparkSession, data_dir: str, start: str = DEFAULT_DATES.start,
                 end: str = DEFAULT_DATES.cutoff) -> DataFrame:
    """Profile records with ``start <= month <= end`` (both ends included)."""
    df = both_profiles(spark, data_dir).select("row_id", "cust_id", month_date("month").alias("month"))
    return df.where(F.col("month").between(month_literal(start), month_literal(end)))


MONTH_WINDOW_SQL = f"""
select row_id, cust_id, {month('month')} as month
from (select * from acct_profile union all select * from score_profile)
where {month('month')} between date '2015-01-01' and date '2016-03-01'
"""


def shift_month(spark: SparkSession, data_dir: str, months: int = 1) -> DataFrame:
    """Each distinct profile month with the following calendar month."""
    m = table(spark, data_dir, "acct_profile").select(strip_ws("month").alias("month")).distinct()
    return m.select("month", shift_month_expr("month", months).alias("next_month"))


SHIFT_MONTH_SQL = f"""
select month, strftime(cast(strptime(month, '%Y-%m') as date) + interval 1 month, '%Y-%m') as next_month
from (select distinct {ws('month')} as month from acct_profile)
"""


def interval_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of tenure in each of four possibly overlapping intervals."""
    df = table(spark, data_dir, "acct_profile")
    return df.select("row_id", *interval_columns(parse_decimal("tenure"), TENURE_INTERVALS, "tenure"))


INTERVAL_ONE_HOT_SQL = "select row_id, " + ", ".join(
    f"coalesce(cast({dec('tenure')} >= {lo} and {dec('tenure')} < {hi} as int), 0) as tenure_{lo}_{hi}"
    for lo, hi in TENURE_INTERVALS) + " from acct_profile"


def kmeans_bin(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Ages banded into ``k`` clusters numbered by ascending centre, one row per age."""
    ages = both_profiles(spark, data_dir).select(parse_decimal("age").alias("age"))
    bands = fit_bands(ages, "age", k)
    distinct = ages.where(F.col("age").isNotNull()).select("age").distinct()
    return distinct.select("age", bands.band(F.col("age")).alias("band"),
                           bands.centre(F.col("age")).alias("centre"))


def latest_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest training record by (month, record number)."""
    df = with_keys(table(spark, data_dir, "acct_profile"))
    latest = latest_by(df, ["cust_id", "open_key"], ["month_d", "row_id"],
                       ["open_date", "row_id", "month_d", "segment", "channel", "activity"])
    return latest.select("cust_id", "open_date", "row_id", F.col("month_d").alias("month"),
                         "segment", "channel", "activity")


LATEST_PER_ACCOUNT_SQL = f"""
select cust_id, open_date, row_id, month, segment, channel, activity from (
  select cust_id, open_date, row_id, {month('month')} as month, segment, channel, activity,
         row_number() over (partition by cust_id, {ws('open_date')}
                            order by {month('month')} desc, row_id desc) as rn
  from acct_profile) where rn = 1
"""


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per account and month: the one loaded last (greatest record number)."""
    df = with_keys(table(spark, data_dir, "acct_profile"))
    return dedupe_account_months(df)


def dedupe_account_months(df: DataFrame) -> DataFrame:
    """Keep the greatest record number per (customer, stripped open date, month)."""
    latest = latest_by(df, ["cust_id", "open_key", "month_d"], ["row_id"],
                       ["open_date", "row_id", "segment", "activity", "loaded_at"])
    return latest.select("cust_id", "open_date", F.col("month_d").alias("month"), "row_id",
                         "segment", "activity", "loaded_at")


def dedupe_sql(source: str) -> str:
    return f"""
select cust_id, open_date, month, row_id, segment, activity, loaded_at from (
  select cust_id, open_date, {month('month')} as month, row_id, segment, activity, loaded_at,
         row_number() over (partition by cust_id, {ws('open_date')}, {month('month')}
                            order by row_id desc) as rn
  from {source}) where rn = 1
"""


DEDUPE_SNAPSHOTS_SQL = dedupe_sql("acct_profile")


def left_join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring record with the segment and channel of its account's latest
    training record (null when the account is new)."""
    history = with_keys(table(spark, data_dir, "acct_profile"))
    latest = latest_by(history, ["cust_id", "open_key"], ["month_d", "row_id"], ["segment", "channel"])
    latest = latest.select("cust_id", "open_key", strip_ws("segment").alias("prev_segment"),
                           strip_ws("channel").alias("prev_channel"))
    scoring = with_keys(table(spark, data_dir, "score_profile"))
    cond = [scoring.cust_id == latest.cust_id, scoring.open_key.eqNullSafe(latest.open_key)]
    return (scoring.join(latest, cond, "left")
                   .select(scoring.row_id, scoring.cust_id, scoring.open_date, "prev_segment", "prev_channel"))


LEFT_JOIN_FEATURES_SQL = f"""
with l as (select cust_id, ok, prev_segment, prev_channel from (
  select cust_id, {ws('open_date')} as ok, {ws('segment')} as prev_segment, {ws('channel')} as prev_channel,
         row_number() over (partition by cust_id, {ws('open_date')} order by {month('month')} desc, row_id desc) rn
  from acct_profile) where rn = 1)
select s.row_id, s.cust_id, s.open_date, l.prev_segment, l.prev_channel
from score_profile s left join l on s.cust_id = l.cust_id and {ws('s.open_date')} is not distinct from l.ok
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot month, records that arrived from the second month after it on."""
    df = table(spark, data_dir, "acct_profile").select(strip_ws("month").alias("month"), "loaded_at")
    due_day = F.add_months(month_date("month"), 2)
    due = F.make_timestamp(F.year(due_day), F.month(due_day), F.lit(1), F.lit(0), F.lit(0),
                           F.lit(0), F.lit("UTC"))
    late = F.count_if(F.col("loaded_at") >= due)
    return (df.groupBy("month").agg(F.count(F.lit(1)).alias("records"), late.alias("late_records"))
              .withColumn("late_share", F.col("late_records") / F.col("records")))


LATE_ARRIVAL_REPORT_SQL = f"""
select month, count(*) as records,
       count(*) filter (where loaded_at >= cast(cast(strptime(month, '%Y-%m') as date) + interval 2 month as timestamptz)) as late_records,
       late_records / count(*) as late_share
from (select {ws('month')} as month, loaded_at from acct_profile)
group by month
"""


def approx_monthly_customers(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, ``rsd`` relative error)."""
    df = table(spark, data_dir, "acct_profile").select(strip_ws("month").alias("month"), "cust_id")
    return df.groupBy("month").agg(F.approx_count_distinct("cust_id", rsd).alias("customers"))
