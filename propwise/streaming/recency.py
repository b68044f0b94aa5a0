"""Each customer's latest month holding each product, from the log streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import month_date
from propwise.operators.upsert import KeyedTable
from propwise.sources.schemas import FEATURE_PRODUCTS


def recency_table(spark: SparkSession, path: str) -> KeyedTable:
    """Per customer, the newest state row wins (state only moves forward)."""
    return KeyedTable(spark, path, ["cust_id"], ["_batch"],
                      ["cust_id", "_batch", *[f"{p}_last" for p in FEATURE_PRODUCTS]])


def last_held_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per customer: for each product, the latest month
    whose flag is 1; rows without a month are ignored."""
    rows = stream.withColumn("_m", month_date("month")).where(F.col("_m").isNotNull())
    return rows.groupBy("cust_id").agg(
        *[F.max(F.when(F.col(p) == 1, F.col("_m"))).alias(f"{p}_last") for p in FEATURE_PRODUCTS])


def start_product_recency(spark: SparkSession, stream: DataFrame, target_path: str,
                          checkpoint_path: str, available_now: bool = True):
    target = recency_table(spark, target_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.merge(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    writer = (last_held_state(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path).foreachBatch(upsert))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_product_recency(spark: SparkSession, target_path: str) -> DataFrame:
    """One row per customer and product with the first day of the latest held month."""
    wide = recency_table(spark, target_path).read()
    pairs = ", ".join(f"'{p}', `{p}_last`" for p in FEATURE_PRODUCTS)
    return wide.selectExpr("cust_id", f"stack({len(FEATURE_PRODUCTS)}, {pairs}) as (product, last_held)")
