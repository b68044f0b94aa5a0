"""Tables and files written to the shared folder the cluster names."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from propwise.session import run_folder


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a new shared folder and read it back.

    Later plans start from the files, so lost executors repeat no earlier work,
    and the planner knows the table's size.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, purpose), spark.conf.get(CLEAN_UP, "false")
    # Nothing reads the write's shuffles once the table is complete.
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, for use inside tasks."""
    return fs.FileSystem.from_uri(folder)


def table_blocks(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Read a written table inside a task, at most ``rows`` rows at a time."""
    system, root = open_folder(folder)
    for info in system.get_file_info(fs.FileSelector(root)):
        if info.path.endswith(".parquet"):
            with system.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(rows)
