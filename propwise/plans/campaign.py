"""Jobs over past campaign scores: per-customer maxima, top-k, exports,
calibration and ranking metrics, score bands and quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.functions import month_date, open_date_key, strip_ws
from propwise.operators.metrics import log_loss, roc_auc as roc_auc_op
from propwise.plans.base import labelled_profile, table, with_keys
from propwise.plans.preparation import Preparation
from propwise.plans.sql import ws
from propwise.sources.sinks import write_scores_csv, read_scores_csv
from propwise.session import run_folder, written

TOP_K = 50_000


def customer_max_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's highest score over all accounts and months, by customer."""
    scores = table(spark, data_dir, "campaign_scores")
    return scores.groupBy("cust_id").agg(F.max("score").alias("score")).orderBy("cust_id")


CUSTOMER_MAX_SCORE_SQL = "select cust_id, max(score) as score from campaign_scores group by cust_id order by cust_id"


def _top_rows(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-scoring rows.  ``orderBy().limit()`` plans as a per-task
    top-k merged once, so at most ``k`` rows per task are moved; the 1-based
    rank is then numbered over those ``k`` rows only."""
    order = [F.col("score").desc(), F.col("cust_id").asc(), F.col("open_date").asc_nulls_first(),
             F.col("campaign_month").asc()]
    top = scores.where(F.col("score").isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_scores(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The 50,000 best-scoring campaign account rows with their rank."""
    top = _top_rows(table(spark, data_dir, "campaign_scores"), k)
    return top.select("rank", "cust_id", "open_date", "campaign_month", "score")


TOP_K_SCORES_SQL = """
select * from (
  select cast(row_number() over (order by score desc, cust_id, open_date nulls first, campaign_month) as int) as rank,
         cust_id, open_date, campaign_month, score
  from campaign_scores where score is not null) where rank <= 50000
"""


def top_k_customer_scores(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Customers among the best ``k`` rows, each with its highest score there."""
    top = _top_rows(table(spark, data_dir, "campaign_scores"), k)
    return top.groupBy("cust_id").agg(F.max("score").alias("score"))


TOP_K_CUSTOMER_SCORES_SQL = f"select cust_id, max(score) as score from ({TOP_K_SCORES_SQL}) group by cust_id"


def score_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each customer's highest campaign score written as headerless CSV and read back."""
    scores = (table(spark, data_dir, "campaign_scores").where(F.col("score").isNotNull())
              .groupBy("cust_id").agg(F.max("score").alias("score")))
    path = out_dir or run_folder(spark, "score_csv")
    write_scores_csv(scores, path)
    return read_scores_csv(spark, path)


SCORE_CSV_SINK_SQL = "select cust_id, max(score) as score from campaign_scores where score is not null group by cust_id"


def cv_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of past scores per campaign month and their unweighted mean."""
    rows = (table(spark, data_dir, "campaign_scores")
            .withColumn("fold", strip_ws("campaign_month")))
    per_fold = log_loss(rows, "responded", "score", ["fold"])
    mean = per_fold.agg(F.lit("mean").alias("fold"), F.sum("rows").alias("rows"),
                        F.avg("log_loss").alias("log_loss"))
    return (per_fold.unionByName(mean)
                    .select("fold", F.col("rows").cast("long").alias("rows"),
                            F.round("log_loss", 5).alias("log_loss")))


_LL = "-(responded * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - responded) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))"
CV_LOG_LOSS_SQL = f"""
with f as (select {ws('campaign_month')} as fold, count(*) as rows, avg({_LL}) as ll
           from campaign_scores where score is not null and responded is not null group by 1)
select fold, rows, round(ll, 5) as log_loss from f
union all select 'mean', sum(rows), round(avg(ll), 5) from f
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of past campaign scores against responses."""
    scores = table(spark, data_dir, "campaign_scores")
    return roc_auc_op(scores, "responded", "score")


def _auc_sql(group: str) -> str:
    sel = f"{group}, " if group else ""
    grp = f"group by {group}" if group else ""
    part = f"partition by {group}" if group else ""
    return f"""
with r as (select {sel}score, responded from (select {ws('campaign_month')} as campaign_month, score, responded
           from campaign_scores) where score is not null and responded is not null),
c as (select {sel}score, count(*) filter (where responded = 1) as pos, count(*) filter (where responded = 0) as neg
      from r group by {sel}score),
b as (select *, coalesce(sum(neg) over ({part} order by score rows between unbounded preceding and 1 preceding), 0) as below
      from c)
select {sel}case when sum(pos) > 0 and sum(neg) > 0
                 then sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) end as auc,
       cast(sum(pos) as bigint) as positives, cast(sum(neg) as bigint) as negatives
from b {grp}
"""


ROC_AUC_SQL = _auc_sql("")


def campaign_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of past campaign scores per campaign month."""
    scores = table(spark, data_dir, "campaign_scores").withColumn("campaign_month", strip_ws("campaign_month"))
    return roc_auc_op(scores, "responded", "score", ["campaign_month"])


CAMPAIGN_AUC_BY_MONTH_SQL = _auc_sql("campaign_month")


def campaign_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate of past campaign rows per tenth-wide score band."""
    scores = table(spark, data_dir, "campaign_scores").where(F.col("score").isNotNull())
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return (scores.groupBy(band.alias("band"))
                  .agg(F.count(F.lit(1)).alias("rows"), F.count("responded").alias("labelled"),
                       F.count_if(F.col("responded") == 1).alias("responders"),
                       F.min("score").alias("min_score"), F.max("score").alias("max_score"))
                  .withColumn("response_rate", F.try_divide(F.col("responders"), F.col("labelled")).cast("double"))
                  .select("band", "rows", "labelled", "responders", "response_rate", "min_score", "max_score"))


CAMPAIGN_SCORE_BANDS_SQL = """
select cast(least(floor(score * 10), 9) as int) as band, count(*) as rows, count(responded) as labelled,
       count(*) filter (where responded = 1) as responders,
       (count(*) filter (where responded = 1)) / nullif(count(responded), 0) as response_rate,
       min(score) as min_score, max(score) as max_score
from campaign_scores where score is not null group by 1
"""

# Deciles reported by the quantile job.
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of past campaign scores (rank error about 1/accuracy)."""
    scores = table(spark, data_dir, "campaign_scores").where(F.col("score").isNotNull())
    q = scores.agg(F.percentile_approx("score", DECILES, accuracy).alias("v"))
    return (q.select(F.posexplode("v").alias("i", "value"))
             .select(F.element_at(F.array(*[F.lit(x) for x in DECILES]), F.col("i") + 1).alias("q"),
                     "value"))


def outer_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of profile records and campaign rows on customer,
    stripped open date (null matching null) and month."""
    prof = table(spark, data_dir, "acct_profile").select(
        F.col("cust_id").alias("p_cust"), open_date_key("open_date").alias("p_open"),
        strip_ws("month").alias("p_month"), "row_id")
    camp = table(spark, data_dir, "campaign_scores").select(
        F.col("cust_id").alias("c_cust"), open_date_key("open_date").alias("c_open"),
        strip_ws("campaign_month").alias("c_month"), "score", "responded")
    cond = [F.col("p_cust") == F.col("c_cust"), F.col("p_open").eqNullSafe(F.col("c_open")),
            F.col("p_month") == F.col("c_month")]
    both = prof.join(camp, cond, "full")
    matched = F.col("p_cust").isNotNull()
    return both.select(F.coalesce("p_cust", "c_cust").alias("cust_id"),
                       F.when(matched, F.col("p_open")).otherwise(F.col("c_open")).alias("open_date"),
                       F.coalesce("p_month", "c_month").alias("month"), "row_id", "score", "responded")


OUTER_JOIN_KEYS_SQL = f"""
with p as (select cust_id, {ws('open_date')} as open_date, {ws('month')} as month, row_id from acct_profile),
c as (select cust_id, {ws('open_date')} as open_date, {ws('campaign_month')} as month, score, responded from campaign_scores)
select coalesce(p.cust_id, c.cust_id) as cust_id,
       case when p.cust_id is not null then p.open_date else c.open_date end as open_date,
       coalesce(p.month, c.month) as month, p.row_id, c.score, c.responded
from p full outer join c
  on p.cust_id = c.cust_id and p.open_date is not distinct from c.open_date and p.month = c.month
"""


def uplift(accounts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Purchase rates of targeted and untargeted account-months per campaign month and segment.

    ``accounts`` has one row per account-month (``cust_id``, ``open_key``,
    ``month``, ``segment``, ``bought``), ``campaigns`` the targeted ones, repeats
    allowed.  Months without a campaign are left out.
    """
    hit = campaigns.distinct().select(F.col("cust_id").alias("_cust"), F.col("open_key").alias("_open"), F.col("month").alias("_month"))
    months = campaigns.select("month").distinct()
    marked = (accounts.join(months, "month", "left_semi")
              .join(hit, (F.col("cust_id") == F.col("_cust")) & F.col("open_key").eqNullSafe(F.col("_open")) & (F.col("month") == F.col("_month")), "left"))
    targeted = F.col("_cust").isNotNull()
    rate = lambda who: F.avg(F.when(who, F.col("bought")))
    return (marked.groupBy(F.date_format("month", "yyyy-MM").alias("campaign_month"), "segment")
            .agg(F.count_if(targeted).alias("targeted"), rate(targeted).alias("targeted_rate"),
                 F.count_if(~targeted).alias("untargeted"), rate(~targeted).alias("untargeted_rate"))
            .withColumn("uplift", F.col("targeted_rate") - F.col("untargeted_rate")))


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether accounts that a campaign targeted buy more often in the following month than others."""
    last = (with_keys(labelled_profile(spark, data_dir)).groupBy("cust_id", "open_key", F.col("month_d").alias("month"))
            .agg(F.max("label").alias("bought"), F.max("row_id").alias("row_id")).where("bought is not null"))
    segments = Preparation(spark, data_dir).profile().where("origin = 'train'").groupBy("row_id").agg(F.max("segment").alias("segment"))
    campaigns = table(spark, data_dir, "campaign_scores").select("cust_id", open_date_key("open_date").alias("open_key"), month_date("campaign_month").alias("month"))
    return uplift(last.join(segments, "row_id", "left"), written(campaigns, "campaigns"))
