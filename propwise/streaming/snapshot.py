"""Each account's latest profile record, kept current from a profile stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propwise.functions import month_date, open_date_key
from propwise.operators.upsert import KeyedTable

SNAPSHOT_COLUMNS = ["cust_id", "open_date", "row_id", "month", "segment", "channel", "activity"]


def snapshot_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["cust_id", "_open_key"], ["month", "row_id"],
                      ["cust_id", "_open_key", *SNAPSHOT_COLUMNS[1:]])


def account_records(stream: DataFrame) -> DataFrame:
    """The stream's records with their account key and month."""
    return stream.select("cust_id", open_date_key("open_date").alias("_open_key"), "open_date",
                         month_date("month").alias("month"), "row_id", "segment", "channel", "activity")


def start_latest_snapshot(spark: SparkSession, stream: DataFrame, target_path: str,
                          checkpoint_path: str, available_now: bool = True):
    """Start the stream; every micro-batch's latest records are upserted.

    The target compares an account's records over all batches, so the stream
    keeps no accounts of its own: a batch costs as much as its records,
    however many accounts came before.  A late record of an earlier month
    never wins and a repeated record changes nothing.
    """
    target = snapshot_table(spark, target_path)
    writer = (account_records(stream).writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: target.merge(batch, batch_id)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_snapshot(spark: SparkSession, target_path: str) -> DataFrame:
    return snapshot_table(spark, target_path).read().select(*SNAPSHOT_COLUMNS)
