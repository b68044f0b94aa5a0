"""Account-month upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propwise.functions import month_date, open_date_key
from propwise.operators.latest import latest_by
from propwise.operators.upsert import KeyedTable
from propwise.plans.base import table
from propwise.plans.profile import dedupe_sql
from propwise.plans.sql import month, ws
from propwise.session import run_folder, storage_root, written
from propwise.sources.stages import StageStore, input_version
from propwise.sources.tables import table_path

UPSERT_COLUMNS = ["cust_id", "open_date", "month", "row_id", "segment", "activity", "loaded_at"]


def account_month_table(spark: SparkSession, path: str) -> KeyedTable:
    """Account-month table keyed by (customer, stripped open date, month);
    a record with a greater record number replaces the stored one."""
    return KeyedTable(spark, path, ["cust_id", "_open_key", "month"], ["row_id"],
                      ["cust_id", "_open_key", *UPSERT_COLUMNS[1:]])


def account_month_records(df: DataFrame) -> DataFrame:
    return df.select("cust_id", open_date_key("open_date").alias("_open_key"), "open_date",
                     month_date("month").alias("month"), "row_id", "segment", "activity", "loaded_at",
                     F.floor(F.unix_seconds("loaded_at") / 86400).alias("load_day"))


def account_month_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge training, then scoring, profile loads into the account-month table
    in batches by UTC day of arrival, and return the merged table.

    The winner per key depends only on the record ordering, not on how loads
    are grouped into batches."""
    target = account_month_table(spark, path or run_folder(spark, "account_month_upsert"))
    for name in ("acct_profile", "score_profile"):
        records = account_month_records(table(spark, data_dir, name))
        batches = records.withColumn("load_batch", F.concat(F.lit(f"{name}_"), F.col("load_day").cast("string")))
        target.merge_batches(batches, "load_batch")
    return target.read().select(*UPSERT_COLUMNS)


ACCOUNT_MONTH_UPSERT_SQL = dedupe_sql("(select * from acct_profile union all select * from score_profile)")


def compacted_versions(spark: SparkSession, data_dir: str, store: StageStore) -> list[tuple[str, DataFrame]]:
    """The account-month table after each calendar month of loads, as one compact version each.

    A version has one row per key: the winner among the version before and the
    month's loads.  It is read once it is complete, so a stopped compaction
    leaves the version before as the last one, and earlier versions stay as
    they are.
    """
    keys = ["cust_id", "_open_key", "month"]
    records = written(account_month_records(table(spark, data_dir, "acct_profile")).unionByName(
        account_month_records(table(spark, data_dir, "score_profile"))).withColumn("load_month", F.date_format("loaded_at", "yyyy-MM")), "account-month-loads")
    versions: list[tuple[str, DataFrame]] = []
    for load_month in sorted(r.load_month for r in records.select("load_month").distinct().collect()):
        loads = records.where(F.col("load_month") == load_month).select(*keys, *[c for c in UPSERT_COLUMNS if c not in keys])
        merged = versions[-1][1].unionByName(loads) if versions else loads
        versions.append((load_month, store.table("account_month", lambda: latest_by(merged, keys, ["row_id"]), source=data_dir, load_month=load_month)))
    return versions


def account_month_compaction(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per month of loads: the keys of its version, and how many are new or hold another record than before."""
    version = input_version(spark, [table_path(data_dir, name) for name in ("acct_profile", "score_profile")])
    store = StageStore(spark, root or f"{storage_root(spark)}/propwise/compaction", version)
    rows = [v.select("cust_id", "_open_key", "month", "row_id", F.lit(m).alias("load_month")) for m, v in compacted_versions(spark, data_dir, store)]
    before = F.lag("row_id").over(Window.partitionBy("cust_id", "_open_key", "month").orderBy("load_month"))
    return (reduce(DataFrame.unionByName, rows).withColumn("before", before).groupBy("load_month")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("before") != F.col("row_id")).alias("corrected")))


ACCOUNT_MONTH_COMPACTION_SQL = f"""
with loads as (select cust_id, {ws('open_date')} as open_key, {month('month')} as month, row_id, strftime(loaded_at, '%Y-%m') as load_month
               from (select * from acct_profile union all select * from score_profile)),
months as (select distinct load_month from loads),
versions as (select m.load_month, l.cust_id, l.open_key, l.month, max(l.row_id) as row_id
             from months m join loads l on l.load_month <= m.load_month group by all),
steps as (select *, lag(row_id) over (partition by cust_id, open_key, month order by load_month) as before from versions)
select load_month, count(*) as rows, count(*) filter (where before is null) as added, count(*) filter (where before <> row_id) as corrected
from steps group by load_month
"""
