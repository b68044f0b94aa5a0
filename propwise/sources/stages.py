"""Tables of a job's stages, stored once and reused by later runs.

A stage's folder is named for the stage, all its parameters and the version of
its inputs.  Every run writes to a new folder inside it and then names that
folder in a pointer file, which appears in one step.  So readers see a whole
table or none, a run that was interrupted leaves nothing that is read, and a
changed parameter or input finds no old table.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.session import sized, small_scans

POINTER = "CURRENT"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN = 32  # folders that a task writes to at once; with more, it sorts its rows first
_ONE_WRITE = threading.Lock()  # the setting holds for the whole session


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_version(spark: SparkSession, paths: Sequence[str]) -> str:
    """A name that changes when a file under ``paths`` is added, removed or rewritten."""
    seen = []
    for path in paths:
        place, system = _file_system(spark, path)
        files = system.listFiles(place, True)
        while files.hasNext():
            file = files.next()
            seen.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(json.dumps(sorted(seen)).encode()).hexdigest()[:16]


class StageStore:
    """Stored tables under ``root`` for one version of the inputs."""

    def __init__(self, spark: SparkSession, root: str, version: str):
        self.spark, self.root, self.version = spark, root.rstrip("/"), version

    def folder(self, stage: str, **parameters) -> str:
        key = hashlib.sha1(json.dumps([self.version, parameters], sort_keys=True).encode()).hexdigest()[:16]
        return f"{self.root}/{stage}/{key}"

    def find(self, stage: str, **parameters) -> str | None:
        """The folder of the stage's complete table, if there is one."""
        place, system = _file_system(self.spark, f"{self.folder(stage, **parameters)}/{POINTER}")
        if not system.exists(place):
            return None
        stream = system.open(place)
        try:
            return f"{self.folder(stage, **parameters)}/{bytes(stream.readAllBytes()).decode()}"
        finally:
            stream.close()

    def table(self, stage: str, build: Callable[[], DataFrame], partition_by: Sequence[str] = (), **parameters) -> DataFrame:
        """The stage's stored table; ``build`` makes it where there is none yet.

        With ``partition_by`` the rows are gathered by these columns before they
        are written, so that each of their folders gets few files.  A task then
        writes to few folders and keeps a file open for each, which spares it
        from sorting its rows by folder, in memory or on disk.
        """
        found = self.find(stage, **parameters)
        if found is None:
            table, name = build(), uuid.uuid4().hex
            path = f"{self.folder(stage, **parameters)}/{name}"
            with small_scans(self.spark):
                if partition_by:
                    self._write_parts(table.hint("rebalance", *map(F.col, partition_by)), partition_by, path)
                else:
                    table.write.parquet(path)
            self._publish(self.folder(stage, **parameters), name)
            found = self.find(stage, **parameters)
        return sized(self.spark.read.parquet(found))

    def _write_parts(self, table: DataFrame, partition_by: Sequence[str], path: str) -> None:
        with _ONE_WRITE:
            before = self.spark.conf.get(OPEN_FILES)
            self.spark.conf.set(OPEN_FILES, MOST_OPEN)
            try:
                table.write.partitionBy(*partition_by).parquet(path)
            finally:
                self.spark.conf.set(OPEN_FILES, before)

    def _publish(self, folder: str, name: str) -> None:
        """Name a complete table in the pointer file, unless another run was first."""
        draft, system = _file_system(self.spark, f"{folder}/{name}.draft")
        stream = system.create(draft)
        stream.write(bytearray(name.encode()))
        stream.close()
        pointer, _ = _file_system(self.spark, f"{folder}/{POINTER}")
        if system.exists(pointer) or not system.rename(draft, pointer):
            system.delete(draft, False)  # the draft written above
