"""Offer-impression jobs: click counting, bin-count ratios, device indicators
and point-in-time offer click shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import month_date
from propwise.operators.encode import one_hot_columns
from propwise.plans.base import labelled_profile, table
from propwise.plans.sql import LABELLED, month
from propwise.session import written

# Device vocabulary of the impression indicators, fixed.
DEVICES = ["ios", "android", "web", "atm", "tablet", "unknown"]

# Impressions before this instant (UTC) are the history of the offer click share.
CTR_HISTORY_END = "2016-01-01 00:00:00+00:00"


def click_counts_of(df: DataFrame, category: str) -> DataFrame:
    """Per non-null category: rows clicked (click > 0), not clicked (click < 1)
    and their sum.  A click strictly between 0 and 1 counts in both."""
    rows = df.where(F.col(category).isNotNull() & F.col("click").isNotNull())
    counts = rows.groupBy(category).agg(F.count_if(F.col("click") > 0).alias("clicks"),
                                        F.count_if(F.col("click") < 1).alias("no_clicks"))
    return (counts.withColumn("total", F.col("clicks") + F.col("no_clicks"))
                  .where(F.col("total") > 0))


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer placement, impressions clicked and not clicked."""
    return click_counts_of(table(spark, data_dir, "impressions"), "placement")


CLICK_COUNTS_SQL = """
select placement, clicks, no_clicks, clicks + no_clicks as total from (
  select placement, count(*) filter (where click > 0) as clicks, count(*) filter (where click < 1) as no_clicks
  from impressions where placement is not null and click is not null group by placement)
where clicks + no_clicks > 0
"""


def bin_count_ratios_of(counts: DataFrame) -> DataFrame:
    """Click and no-click shares and their plain ratio (null with no no-clicks)."""
    return (counts.withColumn("n_pos", F.col("clicks") / F.col("total"))
                  .withColumn("n_neg", F.col("no_clicks") / F.col("total"))
                  .withColumn("odds", F.try_divide(F.col("n_pos"), F.col("n_neg"))))


def bin_count_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer placement, click and no-click shares and their ratio."""
    return bin_count_ratios_of(click_counts(spark, data_dir))


BIN_COUNT_RATIOS_SQL = f"""
select *, n_pos / nullif(n_neg, 0) as odds from (
  select *, clicks / total as n_pos, no_clicks / total as n_neg from ({CLICK_COUNTS_SQL}))
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per device of the fixed vocabulary, per impression."""
    imp = table(spark, data_dir, "impressions")
    return imp.select("impression_id", *one_hot_columns(F.col("device"), DEVICES, "device"))


ONE_HOT_SQL = "select impression_id, " + ", ".join(
    f"coalesce(cast(device = '{d}' as int), 0) as device_{d}" for d in DEVICES) + " from impressions"


def offer_click_ratio_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2016 impression with its offer's click share on earlier impressions.

    The history has one row per offer and is written first, so the planner
    knows its size and impressions are not shuffled to meet a small table.
    """
    imp = table(spark, data_dir, "impressions")
    end = F.lit(CTR_HISTORY_END).cast("timestamp")
    history = click_counts_of(imp.where(F.col("shown_at") < end), "offer_code")
    ctr = written(history.select("offer_code", (F.col("clicks") / F.col("total")).alias("offer_ctr")), "offer-rates")
    recent = imp.where(F.col("shown_at") >= end).select("impression_id", "offer_code")
    return recent.join(ctr, "offer_code", "left").select("impression_id", "offer_code", "offer_ctr")


OFFER_CLICK_RATIO_ENCODE_SQL = """
with h as (select offer_code, count(*) filter (where click > 0) as clicks,
                  count(*) filter (where click < 1) as no_clicks
           from impressions where shown_at < timestamptz '2016-01-01 00:00:00+00'
             and offer_code is not null and click is not null group by offer_code),
r as (select offer_code, clicks / (clicks + no_clicks) as offer_ctr from h where clicks + no_clicks > 0)
select i.impression_id, i.offer_code, r.offer_ctr
from impressions i left join r using (offer_code)
where i.shown_at >= timestamptz '2016-01-01 00:00:00+00'
"""


def offer_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: how many customer-months saw or clicked it, and what share of them was followed by a purchase.

    A customer-month is bought when any of the customer's profile records of
    that month is labelled 1, and left out when none has a label.  Impressions
    are first reduced to one row per offer and customer-month, within each task
    too, so repeats change nothing and a popular offer is added up in parts.
    """
    bought = (labelled_profile(spark, data_dir).groupBy("cust_id", month_date("month").alias("month"))
              .agg(F.max("label").alias("bought")).where("bought is not null"))
    seen = (table(spark, data_dir, "impressions").where("offer_code is not null")
            .groupBy("offer_code", "cust_id", F.trunc("shown_at", "month").alias("month"))
            .agg(F.max(F.coalesce(F.col("click") > 0, F.lit(False))).alias("click")))
    yes = F.col("bought") == 1
    counts = seen.join(written(bought, "customer-months"), ["cust_id", "month"]).groupBy("offer_code").agg(
        F.count("*").alias("shown"), F.count_if(yes).alias("shown_purchases"),
        F.count_if("click").alias("clicked"), F.count_if(F.col("click") & yes).alias("clicked_purchases"))
    return counts.select("offer_code", "shown", "shown_purchases", (F.col("shown_purchases") / F.col("shown")).alias("shown_rate"),
                         "clicked", "clicked_purchases", F.try_divide("clicked_purchases", "clicked").alias("clicked_rate"))


OFFER_PURCHASE_CONVERSION_SQL = f"""
with bought as (select cust_id, {month('month')} as month, max(label) as bought from {LABELLED} group by all having max(label) is not null),
seen as (select distinct i.offer_code, i.cust_id, b.month, b.bought from impressions i join bought b
           on b.cust_id = i.cust_id and b.month = date_trunc('month', i.shown_at) where i.offer_code is not null),
clicked as (select distinct offer_code, cust_id, cast(date_trunc('month', shown_at) as date) as month from impressions where click > 0)
select offer_code, count(*) as shown, count(*) filter (where bought = 1) as shown_purchases,
       count(*) filter (where bought = 1) / count(*) as shown_rate,
       count(c.cust_id) as clicked, count(c.cust_id) filter (where bought = 1) as clicked_purchases,
       count(c.cust_id) filter (where bought = 1) / nullif(count(c.cust_id), 0) as clicked_rate
from seen s left join clicked c using (offer_code, cust_id, month) group by offer_code
"""
