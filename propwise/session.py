"""Session settings and the shared storage folder used for written tables."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and ANSI arithmetic (the operators use try_* forms where needed).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

BROADCAST_BYTES = 10 << 20  # most memory of a table that is sent to every task
VALUE_BYTES = 16  # what one column of a row takes in memory, about
SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
SCAN_BYTES = 16 << 20  # most bytes of compressed files that one task reads
_SCANS = {"lock": threading.Lock(), "open": 0, "before": ""}  # the setting holds for the whole session


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "propwise", conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not named one in
    ``spark.checkpoint.dir`` already.  ``conf`` adds deployment settings such
    as memory sizes; they only take effect when this call starts the JVM.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _conf_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def _conf_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    return value or None


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory when
    it was set at run time).  Jobs never fall back to a machine-local folder:
    without a shared folder they refuse to run.
    """
    root = _conf_checkpoint_dir(spark)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and written tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    return f"{storage_root(spark)}/propwise/{purpose}/{uuid.uuid4().hex}"


def sized(table: DataFrame) -> DataFrame:
    """A stored table that is joined by shuffling unless its rows are small in memory.

    The planner goes by the size of the files.  Tables of indicators and
    categories take fifty times as much in memory, where a broadcast would fill
    the driver.  The rows are counted from the files' footers.
    """
    small = table.count() * len(table.columns) * VALUE_BYTES <= BROADCAST_BYTES
    return table if small else table.hint("merge")


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Let each task read few rows while tables are computed and written.

    Tables of categories take twenty times as much in memory as in their files.
    A task that reads Spark's usual 128 MB and sorts its rows, as an aggregate
    of texts does, would spill them all.  A smaller setting of the session is kept.
    """
    with _SCANS["lock"]:
        if not _SCANS["open"]:
            _SCANS["before"] = spark.conf.get(SCAN_SETTING)
            if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(_SCANS["before"]) > SCAN_BYTES:
                spark.conf.set(SCAN_SETTING, SCAN_BYTES)
        _SCANS["open"] += 1
    try:
        yield
    finally:
        with _SCANS["lock"]:
            _SCANS["open"] -= 1
            if not _SCANS["open"]:
                spark.conf.set(SCAN_SETTING, _SCANS["before"])


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table as Parquet to a fresh shared folder and read it back.

    Later plans read only the columns and rows they need, survive lost
    executors, and know the table's size: it is broadcast only if it fits (see
    ``sized``), and the planner can split a hot key where it is joined.
    """
    path = run_folder(df.sparkSession, purpose)
    with small_scans(df.sparkSession):
        df.write.parquet(path)
    return sized(df.sparkSession.read.schema(df.schema).parquet(path))


def stable_folder(spark: SparkSession, purpose: str, key: str) -> str:
    """A folder under the storage root whose name depends only on ``key``,
    so a later run with the same key finds what an earlier run wrote."""
    return f"{storage_root(spark)}/propwise/{purpose}/{key}"
