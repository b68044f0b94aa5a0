"""Impressions and clicks per offer and calendar month from the impression stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.upsert import KeyedTable


def impression_table(spark: SparkSession, path: str) -> KeyedTable:
    """One row per impression, however often and however late it is sent."""
    return KeyedTable(spark, path, ["impression_id"], ["shown_at"], ["impression_id", "shown_at", "offer_code", "click"])


def start_offer_clicks(spark: SparkSession, stream: DataFrame, target_path: str,
                       checkpoint_path: str, available_now: bool = True):
    """Keep the impression table current while impressions stream in.

    Re-sent impressions are recognised by the table, not by the stream's state,
    so nothing has to be forgotten after a delay and no late row is lost.
    """
    target = impression_table(spark, target_path)
    writer = (stream.where(F.col("offer_code").isNotNull()).select(*target.columns).writeStream
              .option("checkpointLocation", checkpoint_path).foreachBatch(target.merge))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_offer_clicks(spark: SparkSession, target_path: str) -> DataFrame:
    """Distinct impressions and clicks per offer and UTC month, over the whole stream so far."""
    days = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("shown_at") / 86400).cast("int"))
    return (impression_table(spark, target_path).read()
            .groupBy("offer_code", F.trunc(days, "month").alias("month"))
            .agg(F.count("*").alias("impressions"), F.count_if(F.col("click") > 0).alias("clicks")))
