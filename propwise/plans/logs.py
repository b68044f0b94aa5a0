"""Product-log jobs: unions, ever-held flags, last-held months and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.functions import (month_date, month_literal, months_since as months_since_expr,
                                recency_bucket as recency_bucket_expr, whole_periods_since)
from propwise.operators.encode import minmax_scale as minmax_scale_op
from propwise.plans.base import DEFAULT_DATES, labelled_profile, table
from propwise.plans.cleaning import clean_log_frame
from propwise.plans.sql import LABELLED, month
from propwise.session import written
from propwise.sources.schemas import FEATURE_PRODUCTS


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring logs stacked on the columns both have, tagged by origin."""
    train = table(spark, data_dir, "product_log")
    test = table(spark, data_dir, "score_log")
    common = [c for c in train.columns if c in set(test.columns)]
    return (train.select(F.lit("train").alias("origin"), *common)
                 .unionByName(test.select(F.lit("test").alias("origin"), *common)))


UNION_COMMON_COLUMNS_SQL = ("select 'train' as origin, * from product_log "
                            "union all select 'test' as origin, * from score_log")


def log_window(log: DataFrame, start: str, end: str) -> DataFrame:
    """Log rows with ``start <= month < end`` (stripped month; null months out)."""
    m = month_date("month")
    return (log.withColumn("month_d", m)
               .where((F.col("month_d") >= month_literal(start)) & (F.col("month_d") < month_literal(end))))


def ever_held_of(window: DataFrame, products=FEATURE_PRODUCTS) -> DataFrame:
    """Largest value of each product flag per customer (null flags as 0)."""
    return window.groupBy("cust_id").agg(
        *[F.coalesce(F.max(F.coalesce(F.col(p), F.lit(0))), F.lit(0)).cast("int").alias(p)
          for p in products])


def ever_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, whether each product was held in the training log window."""
    window = log_window(table(spark, data_dir, "product_log"), DEFAULT_DATES.start, DEFAULT_DATES.cutoff)
    return ever_held_of(window)


_WINDOW = f"{month('month')} >= date '2015-01-01' and {month('month')} < date '2016-03-01'"

EVER_HELD_SQL = "select cust_id, " + ", ".join(
    f"cast(max(coalesce({p}, 0)) as int) as {p}" for p in FEATURE_PRODUCTS) + \
    f" from product_log where {_WINDOW} group by cust_id"


def last_held_wide(window: DataFrame, products=FEATURE_PRODUCTS) -> DataFrame:
    """Per customer, the latest month each product's flag is 1, one column each
    (``<product>_last``); all products in one aggregate."""
    return window.groupBy("cust_id").agg(
        *[F.max(F.when(F.col(p) == 1, F.col("month_d"))).alias(f"{p}_last") for p in products])


def to_long(wide: DataFrame, products=FEATURE_PRODUCTS, suffix: str = "_last",
            value: str = "last_held") -> DataFrame:
    """One row per customer and product from the per-product columns."""
    pairs = ", ".join(f"'{p}', `{p}{suffix}`" for p in products)
    return wide.selectExpr("cust_id", f"stack({len(products)}, {pairs}) as (product, {value})")


def last_active_month_of(window: DataFrame) -> DataFrame:
    return to_long(last_held_wide(window))


def last_active_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and product, the latest log month in which it was held."""
    window = log_window(table(spark, data_dir, "product_log"), DEFAULT_DATES.start, DEFAULT_DATES.cutoff)
    return last_active_month_of(window)


_LONG_LOG = " union all ".join(
    f"select cust_id, '{p}' as product, case when {p} = 1 then {month('month')} end as held from product_log where {_WINDOW}"
    for p in FEATURE_PRODUCTS)

LAST_ACTIVE_MONTH_SQL = f"select cust_id, product, max(held) as last_held from ({_LONG_LOG}) group by cust_id, product"


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product log ordered by customer, then month (null months last)."""
    log = table(spark, data_dir, "product_log")
    return (log.select("cust_id", month_date("month").alias("month"), "has_current",
                       "has_credit_card", "loaded_at")
               .orderBy(F.col("cust_id").asc(), F.col("month").asc_nulls_last()))


def months_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from each product's last holding to the cutoff, by the day formula."""
    last = last_active_month(spark, data_dir)
    return last.select("cust_id", "product", months_since_expr("last_held", DEFAULT_DATES.cutoff).alias("months"))


MONTHS_SINCE_SQL = f"""
select cust_id, product,
  coalesce(cast(floor((date_diff('day', last_held, date '2016-03-01') + 2) / 30) as int), 0) as months
from ({LAST_ACTIVE_MONTH_SQL})
"""


def recency_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months since last held, bucketed into six recency classes."""
    m = months_since(spark, data_dir)
    return m.withColumn("bucket", recency_bucket_expr("months"))


RECENCY_BUCKET_SQL = f"""
select cust_id, product, months,
  case when months = 0 then 0 when months <= 1 then 1 when months <= 2 then 2
       when months <= 4 then 3 when months <= 6 then 4 else 5 end as bucket
from ({MONTHS_SINCE_SQL})
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months since last held scaled to [0, 1] per product."""
    return minmax_scale_op(months_since(spark, data_dir), "months", ["product"]).select(
        "cust_id", "product", "scaled")


MINMAX_SCALE_SQL = f"""
select cust_id, product,
  coalesce((months - min(months) over (partition by product))
           / nullif(max(months) over (partition by product) - min(months) over (partition by product), 0), 0.0)
    as scaled
from ({MONTHS_SINCE_SQL})
"""

# Never-held products count from this month in the earlier recency feature.
RECENCY_DEFAULT_MONTH = "2015-01"


def recency_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole 30-day periods since last held, never-held counting from 2015-01."""
    last = last_active_month(spark, data_dir)
    months = whole_periods_since("last_held", DEFAULT_DATES.cutoff, RECENCY_DEFAULT_MONTH)
    return last.select("cust_id", "product", F.coalesce(months, F.lit(14)).alias("months"))


RECENCY_MONTHS_SQL = f"""
select cust_id, product,
  cast(floor(date_diff('day', coalesce(last_held, date '2015-01-01'), date '2016-03-01') / 30) as int) as months
from ({LAST_ACTIVE_MONTH_SQL})
"""


def product_change_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and change since the month before (gained, dropped, kept, absent): how often customers buy.

    Counts customer-months with log rows now and in the calendar month before
    and a labelled profile record.  Logs and labels are reduced to one row per
    customer and month before they meet, so repeated rows change nothing.
    """
    held = (clean_log_frame(spark, data_dir).where("month is not null").groupBy("cust_id", "month")
            .agg(*[F.max((F.col(p) == 1).cast("int")).alias(p) for p in FEATURE_PRODUCTS]))
    last = Window.partitionBy("cust_id").orderBy("month")
    steps = held.withColumn("before", F.lag(F.struct("month", *FEATURE_PRODUCTS)).over(last)).where(F.add_months("before.month", 1) == F.col("month"))
    bought = (labelled_profile(spark, data_dir).groupBy("cust_id", month_date("month").alias("month"))
              .agg(F.max("label").alias("bought")).where("bought is not null"))
    change = lambda p: (F.when((F.col(p) == 1) & (F.col(f"before.{p}") == 1), "kept").when(F.col(p) == 1, "gained")
                        .when(F.col(f"before.{p}") == 1, "dropped").otherwise("absent"))
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("product"), change(p).alias("change")) for p in FEATURE_PRODUCTS]))
    counts = written(steps.join(bought, ["cust_id", "month"]).select("bought", each.alias("c")).groupBy("c.product", "c.change")
                     .agg(F.count("*").alias("customer_months"), F.count_if(F.col("bought") == 1).alias("purchases")), "changes")
    overall = counts.agg(F.sum("purchases") / F.sum("customer_months")).scalar()
    rate = F.col("purchases") / F.col("customer_months")
    return counts.withColumn("purchase_rate", rate).withColumn("lift", F.try_divide(rate, overall))


PRODUCT_CHANGE_CONVERSION_SQL = f"""
with log as (select cust_id, {month('month')} as month, {', '.join(FEATURE_PRODUCTS)} from product_log
             union all select cust_id, coalesce({month('month')}, date '2016-03-01'), {', '.join(FEATURE_PRODUCTS)} from score_log),
held as (select cust_id, month, product, max(case when flag = 1 then 1 else 0 end) as flag
         from (unpivot (select cust_id, month, {', '.join(f'coalesce({p}, 0) as {p}' for p in FEATURE_PRODUCTS)} from log where month is not null)
               on {', '.join(FEATURE_PRODUCTS)} into name product value flag) group by all),
bought as (select cust_id, {month('month')} as month, max(label) as bought from {LABELLED} group by all having max(label) is not null),
steps as (select n.product, case when n.flag = 1 and o.flag = 1 then 'kept' when n.flag = 1 then 'gained' when o.flag = 1 then 'dropped' else 'absent' end as change, b.bought
          from held n join held o on o.cust_id = n.cust_id and o.product = n.product and o.month = n.month - interval 1 month
          join bought b on b.cust_id = n.cust_id and b.month = n.month)
select product, change, count(*) as customer_months, count(*) filter (where bought = 1) as purchases,
       count(*) filter (where bought = 1) / count(*) as purchase_rate,
       count(*) filter (where bought = 1) / count(*) / nullif((select count(*) filter (where bought = 1) / count(*) from steps), 0) as lift
from steps group by product, change
"""
