"""Reading the landing tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    task slots.

    A table stored as a few unsplittable files (one row group each) is read by
    that many tasks, and every row-wise step before the first shuffle (string
    cleaning, parsing) would run on them alone.  A large table already yields
    many splits and is returned unchanged, so no extra shuffle happens at scale.
    Jobs apply it only before heavy row-wise work: a plain aggregate combines
    within the few scan tasks more cheaply than it shuffles the rows.
    """
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None, verify: bool = True) -> DataFrame:
    """Read one landing table with its declared schema.

    The stored schema comes from the Parquet footers only (no data is scanned
    to infer it); with ``verify`` a missing or mistyped column fails the read.
    """
    declared = schema or TABLES[name]
    path = table_path(data_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def csv_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def read_csv_table(spark: SparkSession, data_dir: str, name: str,
                   schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read one landing table exported as comma-separated text with a header
    (``<name>.csv``, one file or a folder of part files).

    Columns are matched to the declared schema by header name, in any order,
    and cast to their declared types; a value that does not fit its type
    fails the read with its column and text, so no value is lost unseen.
    Values keep their padding (the cleaning jobs strip it).  A declared column
    missing from the header fails the read.  Large files are split over tasks,
    unless ``multi_line`` allows quoted values to span lines.
    """
    declared = schema or TABLES[name]
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("multiLine", multi_line).option("escape", '"')
           .csv(csv_table_path(data_dir, name)))
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing column " + ", missing column ".join(missing))

    def typed(field: T.StructField) -> Column:
        text = F.col(f"`{field.name}`")
        refuse = F.raise_error(F.concat(F.lit(f"{name}.{field.name} cannot hold '"), text, F.lit("'")))
        return F.when(text.isNotNull(), F.coalesce(text.try_cast(field.dataType), refuse.cast(field.dataType))).alias(field.name)

    return raw.select(*[typed(f) for f in declared.fields])


def write_csv_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table as headered comma-separated part files, keeping padding,
    microsecond timestamps, and null (empty field) apart from empty text."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .csv(csv_table_path(data_dir, name)))
