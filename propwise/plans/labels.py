"""Jobs over labelled training records: label attachment, label-month
snapshots, customer and category purchase rates, resampling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.functions import month_date, month_literal, open_date_key, strip_ws
from propwise.operators.encode import category_rate
from propwise.operators.sampling import negative_resample as negative_resample_op
from propwise.operators.sampling import stratified_folds as stratified_folds_op
from propwise.plans.base import DEFAULT_DATES, labelled_profile, labels_by_record, table, with_keys
from propwise.plans.sql import LABELLED, LABELS, month, ws
from propwise.session import written

# Seeds of the resampling draw and of the fold shuffle.
RESAMPLE_SEED = 7
FOLD_SEED = 1024
NEGATIVES_PER_POSITIVE = 6
N_FOLDS = 5


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of profile records and flags on the record number."""
    profile = table(spark, data_dir, "acct_profile").select("row_id", "cust_id", "open_date", "month")
    return profile.join(labels_by_record(spark, data_dir), "row_id", "full")


ATTACH_LABELS_SQL = f"""
select coalesce(p.row_id, l.row_id) as row_id, p.cust_id, p.open_date, p.month, l.label
from acct_profile p full outer join {LABELS} l on p.row_id = l.row_id
"""


def label_snapshot_of(labelled: DataFrame, label_month: str) -> DataFrame:
    """Label, customer and open date of the records of one month, not deduplicated."""
    return (labelled.where(month_date("month") == month_literal(label_month))
                    .select("row_id", "label", "cust_id",
                            F.try_to_date(open_date_key("open_date"), "yyyy-MM-dd").alias("open_date")))


def label_snapshot(spark: SparkSession, data_dir: str,
                   label_month: str = DEFAULT_DATES.label_month) -> DataFrame:
    """Labelled training records of the label month, repeats kept."""
    return label_snapshot_of(labelled_profile(spark, data_dir), label_month)


LABEL_SNAPSHOT_SQL = f"""
select row_id, label, cust_id, cast({ws('open_date')} as date) as open_date
from {LABELLED} where {month('month')} = date '2016-03-01'
"""


def class_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-month records tagged positive or negative; unlabelled ones left out."""
    snap = label_snapshot(spark, data_dir)
    cls = F.when(F.col("label") == 1, "positive").when(F.col("label") == 0, "negative")
    return (snap.select("row_id", "cust_id", "label", cls.alias("class"))
                .where(F.col("class").isNotNull()))


CLASS_SPLIT_SQL = f"""
select row_id, cust_id, label, case when label = 1 then 'positive' else 'negative' end as class
from {LABELLED} where {month('month')} = date '2016-03-01' and label in (0, 1)
"""


def union_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training records followed by scoring records (label null there)."""
    train = labelled_profile(spark, data_dir).select("row_id", "cust_id", "open_date", "month", "label")
    test = table(spark, data_dir, "score_profile").select("row_id", "cust_id", "open_date", "month")
    return train.unionByName(test, allowMissingColumns=True)


UNION_ALL_COLUMNS_SQL = f"""
select row_id, cust_id, open_date, month, label from {LABELLED}
union all
select row_id, cust_id, open_date, month, null as label from score_profile
"""


def distinct_customers(spark: SparkSession, data_dir: str,
                       cutoff: str = DEFAULT_DATES.cutoff) -> DataFrame:
    """Customers with a training record before the cutoff month."""
    df = table(spark, data_dir, "acct_profile")
    return df.where(month_date("month") < month_literal(cutoff)).select("cust_id").distinct()


DISTINCT_CUSTOMERS_SQL = f"""
select distinct cust_id from acct_profile where {month('month')} < date '2016-03-01'
"""


def customer_history(labelled: DataFrame, cutoff: str, month=None) -> DataFrame:
    """Per customer with any record: new-customer flag and purchase counts
    before the cutoff, in one aggregate (map-side combined per customer).

    ``month`` is the month column as a date; by default the raw ``month`` text
    is parsed."""
    past = F.col("_m") < month_literal(cutoff)
    month = month if month is not None else month_date("month")
    return (labelled.withColumn("_m", month)
                    .groupBy("cust_id")
                    .agg(F.count_if(past).alias("_past"),
                         F.count_if(past & F.col("label").isNotNull()).alias("labelled"),
                         F.count_if(past & (F.col("label") == 1)).alias("purchases"))
                    .withColumn("is_new", (F.col("_past") == 0).cast("int"))
                    .withColumn("purchase_rate", F.coalesce(
                        F.try_divide(F.col("purchases"), F.col("labelled")), F.lit(0.0)))
                    .drop("_past"))


def new_customer_flag(spark: SparkSession, data_dir: str,
                      cutoff: str = DEFAULT_DATES.cutoff) -> DataFrame:
    """1 for customers with no training record before the cutoff month."""
    profile = table(spark, data_dir, "acct_profile").withColumn("label", F.lit(None).cast("int"))
    return customer_history(profile, cutoff).select("cust_id", "is_new")


NEW_CUSTOMER_FLAG_SQL = f"""
select cust_id, case when count(*) filter (where {month('month')} < date '2016-03-01') = 0
                     then 1 else 0 end as is_new
from acct_profile group by cust_id
"""


def purchase_rate(spark: SparkSession, data_dir: str,
                  cutoff: str = DEFAULT_DATES.cutoff) -> DataFrame:
    """Per customer: labelled records before the cutoff, purchases and their ratio."""
    return customer_history(labelled_profile(spark, data_dir), cutoff).select(
        "cust_id", "labelled", "purchases", "purchase_rate")


PURCHASE_RATE_SQL = f"""
select cust_id, labelled, purchases,
       case when labelled = 0 then 0.0 else purchases / labelled end as purchase_rate
from (select cust_id,
        count(*) filter (where {month('month')} < date '2016-03-01' and label is not null) as labelled,
        count(*) filter (where {month('month')} < date '2016-03-01' and label = 1) as purchases
      from {LABELLED} group by cust_id)
"""


def customer_features_of(labelled: DataFrame, start: str = DEFAULT_DATES.start,
                         cutoff: str = DEFAULT_DATES.cutoff, month=None) -> DataFrame:
    """New-customer flag and purchase rate per customer with a record in
    ``start <= month <= cutoff``."""
    m = month if month is not None else month_date("month")
    window = labelled.where(m.between(month_literal(start), month_literal(cutoff)))
    return customer_history(window, cutoff, m).select("cust_id", "is_new", "purchase_rate")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer at the training cutoff: new flag and historical purchase rate."""
    return customer_features_of(labelled_profile(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""
select cust_id,
  case when count(*) filter (where m < date '2016-03-01') = 0 then 1 else 0 end as is_new,
  coalesce(count(*) filter (where m < date '2016-03-01' and label = 1)
           / nullif(count(*) filter (where m < date '2016-03-01' and label is not null), 0), 0.0)
    as purchase_rate
from (select *, {month('month')} as m from {LABELLED})
where m between date '2015-01-01' and date '2016-03-01'
group by cust_id
"""


def history_window(labelled: DataFrame, start: str, cutoff: str) -> DataFrame:
    """Records with ``start <= month < cutoff``."""
    m = month_date("month")
    return labelled.where((m >= month_literal(start)) & (m < month_literal(cutoff)))


def target_rate_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical purchase rate per join channel before the cutoff, unsmoothed."""
    hist = history_window(labelled_profile(spark, data_dir), DEFAULT_DATES.start, DEFAULT_DATES.cutoff)
    return category_rate(hist.withColumn("channel", strip_ws("channel")), "channel")


TARGET_RATE_ENCODE_SQL = f"""
select channel, count(*) as records, cast(coalesce(sum(label), 0) as bigint) as purchases,
       coalesce(sum(label), 0) / count(*) as rate
from (select {ws('channel')} as channel, label from {LABELLED}
      where {month('month')} >= date '2015-01-01' and {month('month')} < date '2016-03-01')
where channel is not null group by channel
"""


def lookup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring records with their region's historical purchase rate (null if unseen).

    The rates have one row per region and are written first, so the planner
    knows their size and records are not shuffled to meet a small table.
    """
    hist = labelled_profile(spark, data_dir).where(
        month_date("month") < month_literal(DEFAULT_DATES.score_month))
    rates = written(category_rate(hist.withColumn("region_name", strip_ws("region_name")),
                                  "region_name", rate_name="region_rate").select(
        F.col("region_name").alias("_region"), "region_rate"), "region-rates")
    scoring = table(spark, data_dir, "score_profile").select(
        "row_id", "region_name", strip_ws("region_name").alias("_region"))
    return scoring.join(rates, "_region", "left").select("row_id", "region_name", "region_rate")


LOOKUP_MAP_SQL = f"""
with r as (select {ws('region_name')} as region, coalesce(sum(label), 0) / count(*) as region_rate
           from {LABELLED} where {month('month')} < date '2016-04-01' and {ws('region_name')} is not null
           group by 1)
select s.row_id, s.region_name, r.region_rate
from score_profile s left join r on {ws('s.region_name')} = r.region
"""


def monthly_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training month: records, labelled records, purchases and purchase share."""
    df = labelled_profile(spark, data_dir).withColumn("month", strip_ws("month"))
    return (df.groupBy("month").agg(F.count(F.lit(1)).alias("records"),
                                    F.count("label").alias("labelled"),
                                    F.count_if(F.col("label") == 1).alias("positives"))
              .withColumn("rate", F.try_divide(F.col("positives"), F.col("labelled")).cast("double")))


MONTHLY_LABEL_RATE_SQL = f"""
select month, count(*) as records, count(label) as labelled,
       count(*) filter (where label = 1) as positives,
       (count(*) filter (where label = 1)) / nullif(count(label), 0) as rate
from (select {ws('month')} as month, label from {LABELLED}) group by month
"""


def negative_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All label-month positives plus exactly six drawn negatives per positive."""
    snap = label_snapshot(spark, data_dir).select("row_id", "cust_id", "label")
    return negative_resample_op(spark, snap, NEGATIVES_PER_POSITIVE, RESAMPLE_SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the labelled label-month records."""
    return stratified_folds_op(label_snapshot(spark, data_dir), N_FOLDS, FOLD_SEED)


def account_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every account and month with a record: what its earlier labels say.

    An account's records of one month count as one, labelled with their largest
    label; null open dates are equal.  ``prior_labelled`` and ``prior_purchases``
    count strictly earlier months, and ``months_since_purchase`` is the number of
    calendar months since the latest purchase (null before the first).  Every
    month has its own cutoff, so no label of that or a later month matters, and
    all of them come from one pass over each account's months.
    """
    months = (with_keys(labelled_profile(spark, data_dir))
              .groupBy("cust_id", F.col("open_key").alias("open_date"), F.col("month_d").alias("month"))
              .agg(F.max("label").alias("label")))
    earlier = Window.partitionBy("cust_id", "open_date").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    bought = F.max(F.when(F.col("label") == 1, F.col("month"))).over(earlier)
    return months.select("cust_id", "open_date", "month", F.count("label").over(earlier).alias("prior_labelled"),
                         F.count(F.when(F.col("label") == 1, 1)).over(earlier).alias("prior_purchases"),
                         F.months_between("month", bought).cast("int").alias("months_since_purchase"))


ACCOUNT_PURCHASE_HISTORY_SQL = f"""
with months as (select cust_id, {ws('open_date')} as open_date, {month('month')} as month, max(label) as label
                from {LABELLED} group by all)
select m.cust_id, m.open_date, m.month, count(e.label) as prior_labelled, count(*) filter (where e.label = 1) as prior_purchases,
       datediff('month', max(e.month) filter (where e.label = 1), m.month) as months_since_purchase
from months m left join months e
  on e.cust_id = m.cust_id and e.open_date is not distinct from m.open_date and e.month < m.month
group by m.cust_id, m.open_date, m.month
"""
