"""A keyed table that takes batches of upserts.

Each applied batch appends its own winners (one row per key), so no load
erases another's records, whatever day or month they share.  Reading keeps, per
key, the row that is greatest by the table's ordering over all applied batches,
so neither batch order nor a repeated batch matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.operators.latest import latest_by

BATCH_COL = "batch"


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 order: Sequence[str], columns: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)

    def _winners(self, batch: DataFrame) -> DataFrame:
        values = [c for c in self.columns if c not in self.keys]
        return latest_by(batch, self.keys, self.order, values)

    def merge(self, batch: DataFrame, batch_id) -> None:
        """Apply one batch; applying it again changes nothing that is read."""
        out = self._winners(batch).withColumn(BATCH_COL, F.lit(str(batch_id)))
        self._write(out)

    def merge_batches(self, rows: DataFrame, batch_col: str) -> None:
        """Apply many batches in one job: each distinct ``batch_col`` value is
        one batch, written to its own folder."""
        keyed = rows.withColumn(BATCH_COL, F.col(batch_col).cast("string"))
        values = [c for c in self.columns if c not in self.keys]
        out = latest_by(keyed, [*self.keys, BATCH_COL], self.order, values)
        self._write(out)

    def _write(self, out: DataFrame) -> None:
        out.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The current table: per key, the greatest row over applied batches."""
        stored = self.spark.read.parquet(self.path).drop(BATCH_COL)
        return self._winners(stored).select(*self.columns)
