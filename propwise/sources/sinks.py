"""Score export as headerless CSV, and reading it back with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCORES = T.StructType([T.StructField("cust_id", T.LongType()), T.StructField("score", T.DoubleType())])


def write_scores_csv(scores: DataFrame, path: str) -> None:
    """Write ``cust_id, score`` as comma-separated text: no header, no index.

    Doubles are written in their shortest round-trip form, so reading the file
    back gives the same values.
    """
    scores.select("cust_id", "score").write.mode("overwrite").option("header", False).csv(path)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a score export with its declared types."""
    return spark.read.schema(SCORES).option("header", False).option("mode", "FAILFAST").csv(path)
