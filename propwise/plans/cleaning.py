"""Joint cleaning of training and scoring inputs, and raw ingest.

Training and scoring records are tagged by origin, cleaned together (so modes
and clusters are learned from both, as the scoring month's own values matter
for its imputation) and split back by tag; every origin keeps its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwise.functions import canonical_code, month_date, parse_decimal, strip_ws
from propwise.operators.impute import fill_group_mode
from propwise.operators.kmeans import fit_bands
from propwise.plans.base import table
from propwise.plans.sql import ws
from propwise.session import written
from propwise.sources.schemas import PRODUCT_FLAGS, PROPENSITY_INPUTS, TABLES, UNUSED_PROFILE_COLUMNS
from propwise.sources.tables import read_csv_table, read_table, spread, table_path

# Number of k-means bands for age and tenure.
AGE_BANDS = 5
TENURE_BANDS = 4

# Columns imputed from the customer's own mode, then the overall mode.
MODE_FILLED = ["age_band", "tenure_band", "home_area", "gender", "relation_type", "cust_type",
               "residence", "birthplace", "channel", "internal_rating", "region_name", "segment",
               "staff_flag"]

# Month given to scoring-log rows that arrive without one.
SCORE_LOG_DEFAULT_MONTH = "2016-03-01"

CLEAN_PROFILE_COLUMNS = [
    "row_id", "origin", "cust_id", "open_date", "month", "age", "tenure", "age_band", "tenure_band",
    "home_area", "gender", "new_index", "level", "relation_type", "cust_type", "residence",
    "birthplace", "channel", "internal_rating", "region_name", "segment", "staff_flag", "activity",
    "loaded_at"]


class RowCountMismatch(AssertionError):
    """Cleaning changed the number of rows of an origin."""


def tag_origins(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union by name with an ``origin`` tag, keeping only shared columns."""
    common = [c for c in train.columns if c in set(test.columns)]
    return (train.select(F.lit("train").alias("origin"), *common)
                 .unionByName(test.select(F.lit("test").alias("origin"), *common)))


def clean_profiles(train: DataFrame, test: DataFrame) -> DataFrame:
    """Clean both profiles together; see the module docstring.

    Strings lose all whitespace; month and open date become dates; age and
    tenure become numbers with ``'NA'`` and other text as null; numeric
    customer-type spellings merge; age and tenure get k-means bands numbered by
    ascending centre; thirteen categories are filled from the customer's mode,
    then the overall mode; small codes get constant defaults; unused columns
    are dropped.
    """
    spark = train.sparkSession
    return fill_profiles(parse_profiles(tag_origins(spread(spark, train.drop(*UNUSED_PROFILE_COLUMNS)),
                                                    spread(spark, test.drop(*UNUSED_PROFILE_COLUMNS)))))


def parse_profiles(both: DataFrame) -> DataFrame:
    """The part of cleaning that reads one record at a time: text to dates, numbers and codes.

    The band fits, the customer modes, the join back and the overall modes all
    read these records, so they are written once.
    """
    strings = [f.name for f in both.schema.fields
               if isinstance(f.dataType, T.StringType) and f.name != "origin"]
    cleaned = both.select(*[strip_ws(c).alias(c) if c in strings else F.col(c) for c in both.columns])
    cleaned = (cleaned.withColumn("month", month_date("month"))
                      .withColumn("open_date", F.try_to_date("open_date", "yyyy-MM-dd"))
                      .withColumn("age", parse_decimal("age"))
                      .withColumn("tenure", parse_decimal("tenure"))
                      .withColumn("cust_type", canonical_code("cust_type")))
    return written(cleaned, "parsed-profile")


def fill_profiles(cleaned: DataFrame) -> DataFrame:
    """The part of cleaning that learns from the given records: bands and modes."""
    age_bands = fit_bands(cleaned, "age", AGE_BANDS)
    tenure_bands = fit_bands(cleaned, "tenure", TENURE_BANDS)
    cleaned = (cleaned.withColumn("age_band", age_bands.band(F.col("age")))
                      .withColumn("tenure_band", tenure_bands.band(F.col("tenure"))))
    filled = fill_group_mode(cleaned, MODE_FILLED, ["cust_id"])
    filled = filled.fillna({"new_index": 0, "activity": 0, "level": 1})
    return filled.select(*CLEAN_PROFILE_COLUMNS)


def clean_logs(train: DataFrame, test: DataFrame,
               default_month: str = SCORE_LOG_DEFAULT_MONTH) -> DataFrame:
    """Clean both product logs together: months as dates, missing flags 0, and
    scoring rows without a month put in the default month."""
    return clean_tagged_logs(tag_origins(train, test), default_month)


def clean_tagged_logs(both: DataFrame, default_month: str = SCORE_LOG_DEFAULT_MONTH) -> DataFrame:
    """Clean log rows that carry their ``origin``."""
    month = month_date("month")
    month = F.when(month.isNull() & (F.col("origin") == "test"), F.lit(default_month).cast("date")).otherwise(month)
    return both.select("origin", "cust_id", month.alias("month"),
                       *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in PRODUCT_FLAGS], "loaded_at")


def clean_profile_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_profiles(table(spark, data_dir, "acct_profile"), table(spark, data_dir, "score_profile"))


def clean_log_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_logs(table(spark, data_dir, "product_log"), table(spark, data_dir, "score_log"))


def check_origin_counts(cleaned: DataFrame, expected: dict[str, int]) -> None:
    """Raise unless every origin has its expected row count."""
    got = {r["origin"]: int(r["n"]) for r in cleaned.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).collect()}
    for origin, n in expected.items():
        if got.get(origin, 0) != n:
            raise RowCountMismatch(f"origin {origin}: {got.get(origin, 0)} rows after cleaning, {n} before")


def raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count of each of the job's five inputs, read with declared schemas.

    A missing or mistyped declared column fails the read before any count.
    """
    frames = [read_table(spark, data_dir, name) for name in PROPENSITY_INPUTS]
    counts = [df.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
              for name, df in zip(PROPENSITY_INPUTS, frames)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_csv_landing(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load the job's five inputs from headered comma-separated exports into
    Parquet tables (``<out_dir>/<name>.parquet``) with their declared types,
    and report each stored table's record count.

    Every job reads the Parquet copies, so the text is parsed once; the stored
    tables keep the exports' padding and odd spellings for the cleaning jobs.
    """
    for name in PROPENSITY_INPUTS:
        read_csv_table(spark, csv_dir, name).write.mode("overwrite").parquet(table_path(out_dir, name))
    return raw_file_ingest(spark, out_dir)


RAW_FILE_INGEST_SQL = " union all ".join(
    f"select '{t}' as \"table\", count(*) as rows from {t}" for t in PROPENSITY_INPUTS)


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """Per column of a table: missing values, distinct ones and the most frequent one (the smallest of equals).

    Every column's values are counted together, within each task first, so a
    very frequent value is one row per task when it is shuffled.
    """
    def value(field: T.StructField) -> Column:
        column, number = F.col(field.name), F.lit(None).cast("long")
        if isinstance(field.dataType, T.StringType):
            text = strip_ws(column)
        elif isinstance(field.dataType, T.TimestampType):
            text = F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            text, number = column.cast("string"), column.cast("long")
        return F.struct(F.lit(field.name).alias("column"), F.when(~text.isin("", "NA"), text).alias("text"), number.alias("number"))

    counts = (df.select(F.explode(F.array(*map(value, df.schema.fields))).alias("v")).groupBy("v.column", "v.text", "v.number")
              .agg(F.count("*").alias("n")))
    there = F.col("text").isNotNull()
    best = F.min(F.when(there, F.struct((-F.col("n")).alias("n"), "number", "text")))
    return (counts.groupBy("column").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(~there, F.col("n"))), F.lit(0)).alias("missing"),
                                         F.count_if(there).alias("distinct_values"), best.alias("top"))
            .select(F.lit(name).alias("table"), "column", "rows", "missing", "distinct_values", F.col("top.text").alias("top_value"),
                    F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_count")))


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much is missing and how varied the rest is, for every column of the five inputs."""
    return reduce(DataFrame.unionByName, [column_profile(read_table(spark, data_dir, name), name) for name in PROPENSITY_INPUTS])


def _column_profile_sql(name: str, field: T.StructField) -> str:
    text = isinstance(field.dataType, T.StringType)
    value = f"nullif(nullif({ws(field.name)}, ''), 'NA')" if text else field.name
    shown = f"strftime({field.name} at time zone 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if isinstance(field.dataType, T.TimestampType) else f"cast({value} as varchar)"
    top = lambda what: f"(select {what} from {name} where {value} is not null group by {value}, {shown} order by count(*) desc, {value} limit 1)"
    return (f"select '{name}' as \"table\", '{field.name}' as \"column\", count(*) as rows, count(*) - count({value}) as missing, "
            f"count(distinct {value}) as distinct_values, {top(shown)} as top_value, coalesce({top('count(*)')}, 0) as top_count from {name}")


INPUT_COLUMN_PROFILE_SQL = " union all ".join(_column_profile_sql(t, f) for t in PROPENSITY_INPUTS for f in TABLES[t].fields)
