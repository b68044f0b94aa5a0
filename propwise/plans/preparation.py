"""The tables of a propensity run: cleaned inputs, features, training and scoring sets.

Each is stored once, under all its parameters and the version of the input
files, and later runs and other jobs read the stored table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import month_literal
from propwise.plans.base import DEFAULT_DATES, RunDates, labelled_profile, labels_by_record, table
from propwise.plans.cleaning import (CLEAN_PROFILE_COLUMNS, check_origin_counts, clean_log_frame,
                                     clean_profile_frame)
from propwise.plans.features import (account_features_of, attach_features, between, feature_columns,
                                     labelled_cleaned, product_features_of, sampled_anchor, train_log_of)
from propwise.plans.labels import (FOLD_SEED, N_FOLDS, NEGATIVES_PER_POSITIVE, RESAMPLE_SEED,
                                   customer_features_of)
from propwise.session import storage_root
from propwise.sources.schemas import PRODUCT_FLAGS, PROPENSITY_INPUTS
from propwise.sources.stages import StageStore, input_version
from propwise.sources.tables import table_path


class Preparation:
    """The stored tables of one propensity run, each computed once.

    Set ``train`` has the label month's resampled records with features at the
    training cutoff.  Set ``test`` has every distinct scoring record with
    features at the scoring month: scoring records are appended to the training
    window, so each account's latest record is its scoring record, while rates
    count labelled history before the scoring month only.

    Tables are found again by later runs with the same dates, data folder and
    ``version``, which follows from the input files unless the caller names one.
    """

    LAYOUT = 1  # raise it when a stage's code gives other tables

    def __init__(self, spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES, version: str | None = None, root: str | None = None):
        self.spark, self.data_dir, self.dates = spark, data_dir.rstrip("/"), dates
        self.version = version or input_version(spark, [table_path(data_dir, name) for name in PROPENSITY_INPUTS])
        self.store = StageStore(spark, root or f"{storage_root(spark)}/propwise/preparation", self.version)

    def stage(self, name: str, build, partition_by=(), **parameters) -> DataFrame:
        """A stored table of this run; ``build`` makes it where there is none yet."""
        return self.store.table(name, build, partition_by, source=self.data_dir, layout=self.LAYOUT, **parameters)

    def profile(self) -> DataFrame:
        """Cleaned profiles of both origins."""
        stored = self.stage("profile", lambda: clean_profile_frame(self.spark, self.data_dir), ["origin", "month"])
        return stored.withColumn("month", F.col("month").cast("date")).select(*CLEAN_PROFILE_COLUMNS)

    def log(self) -> DataFrame:
        """Cleaned product logs of both origins."""
        return self.stage("log", lambda: clean_log_frame(self.spark, self.data_dir), ["origin"])

    def record_labels(self) -> DataFrame:
        return self.stage("record_labels", lambda: labels_by_record(self.spark, self.data_dir))

    def cleaned(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Profiles, logs and labels; the three are independent jobs and are written at the same time."""
        with ThreadPoolExecutor(max_workers=3) as pool:
            return tuple(job.result() for job in [pool.submit(f) for f in (self.profile, self.log, self.record_labels)])

    def labels(self) -> DataFrame:
        """Label, customer and open date of every record of the label month."""
        month = self.dates.label_month
        return self.stage("labels", lambda: labelled_cleaned(self.profile(), self.record_labels())
                           .where(F.col("month") == month_literal(month)).select("label", "cust_id", "open_date"), month=month)

    def _cutoff(self, set_name: str) -> str:
        return self.dates.cutoff if set_name == "train" else self.dates.score_month

    def _records(self, set_name: str) -> DataFrame:
        """The records whose history the set's features are made of."""
        train, test = (self.profile().where(F.col("origin") == part) for part in ("train", "test"))
        train = between(train, self.dates.start, self.dates.cutoff)
        return train if set_name == "train" else train.unionByName(test)

    def _window(self, set_name: str) -> DataFrame:
        """The same records with labels."""
        train = between(labelled_cleaned(self.profile(), self.record_labels()), self.dates.start, self.dates.cutoff)
        if set_name == "train":
            return train
        test = self.profile().where(F.col("origin") == "test").withColumn("label", F.lit(None).cast("int"))
        return train.unionByName(test.select(*train.columns))

    def _features(self, name: str, set_name: str, build) -> DataFrame:
        return self.stage(name, build, set=set_name, start=self.dates.start, cutoff=self.dates.cutoff,
                          label_month=self.dates.label_month, at=self._cutoff(set_name))

    def account_features(self, set_name: str) -> DataFrame:
        return self._features("account_features", set_name, lambda: account_features_of(
            self._window(set_name), self.dates.start, self._cutoff(set_name), self._records(set_name)))

    def customer_features(self, set_name: str) -> DataFrame:
        return self._features("customer_features", set_name, lambda: customer_features_of(
            self._window(set_name), self.dates.start, self._cutoff(set_name), month=F.col("month")))

    def product_features(self, set_name: str) -> DataFrame:
        def build() -> DataFrame:
            log = train_log_of(self.log(), self.dates.start, self.dates.cutoff)
            if set_name == "test":
                log = log.unionByName(self.log().where(F.col("origin") == "test"))
            return product_features_of(log, self._cutoff(set_name))
        return self._features("product_features", set_name, build)

    def dataset(self, set_name: str) -> DataFrame:
        """The rows to train on, with their ``fold``, or to score, with all features."""
        def build() -> DataFrame:
            self.cleaned()
            with ThreadPoolExecutor(max_workers=3) as pool:
                parts = list(pool.map(lambda stage: stage(set_name), (self.account_features, self.customer_features, self.product_features)))
            anchor = (sampled_anchor(self.spark, self._window("train"), self.dates.label_month) if set_name == "train" else
                      self.profile().where(F.col("origin") == "test").select("row_id", "cust_id", "open_date").dropDuplicates(["row_id"]))
            return attach_features(anchor, *parts, stored=True)
        return self.stage("dataset", build, set=set_name, start=self.dates.start, cutoff=self.dates.cutoff,
                           label_month=self.dates.label_month, at=self._cutoff(set_name),
                           resampling=[NEGATIVES_PER_POSITIVE, RESAMPLE_SEED, N_FOLDS, FOLD_SEED])


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned profile, cleaned log and labels of one data folder, from the stored tables."""
    return Preparation(spark, data_dir).cleaned()


def preparation_snapshots(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES,
                          version: str | None = None, root: str | None = None) -> DataFrame:
    """Store the table of every stage of a run, and count the rows read back per stage and set."""
    run = Preparation(spark, data_dir, dates, version, root)
    profile, log, _ = run.cleaned()
    tables = [(name, part, table.where(F.col("origin") == part)) for name, table in (("profile", profile), ("log", log)) for part in ("train", "test")]
    tables.append(("labels", "train", run.labels()))
    for part in ("train", "test"):
        dataset = run.dataset(part)
        tables += [(name, part, getattr(run, name)(part)) for name in ("account_features", "customer_features", "product_features")]
        tables.append(("dataset", part, dataset))
    counts = [t.agg(F.lit(stage).alias("stage"), F.lit(part).alias("set_name"), F.count("*").alias("rows")) for stage, part, t in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def training_set(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Resampled label-month records with their features (``row_id`` kept)."""
    return Preparation(spark, data_dir, dates).dataset("train").drop("fold")


def scoring_set(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Scoring records with their features at the scoring month."""
    return Preparation(spark, data_dir, dates).dataset("test")


def account_features(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Per account at the training cutoff: indicators and category purchase rates."""
    return Preparation(spark, data_dir, dates).account_features("train")


def assemble(df: DataFrame, features: list[str] | None = None, out: str = "features") -> DataFrame:
    """Add a vector column of the features in the fixed order."""
    features = features or feature_columns()
    cast = df.select("*", *[F.col(c).cast("double").alias(f"_x_{c}") for c in features])
    return VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol=out,
                           handleInvalid="keep").transform(cast).drop(*[f"_x_{c}" for c in features])


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as one numeric feature array in the fixed order, with the names."""
    features = feature_columns()
    vec = assemble(training_set(spark, data_dir), features)
    return vec.select("label", "cust_id", "open_date", vector_to_array("features").alias("features"),
                      F.array(*[F.lit(c) for c in features]).alias("feature_names"))


def product_features(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Per customer at the training cutoff: ever-held flags and recency classes."""
    return Preparation(spark, data_dir, dates).product_features("train")


def combine_feature_blocks(spark: SparkSession, data_dir: str,
                           dates: RunDates = DEFAULT_DATES) -> DataFrame:
    """Per customer at the training cutoff: the customer block (new flag and
    purchase rate) beside the product block (ever-held flags and recency
    classes), for customers present in both blocks.

    Both blocks are keyed by ``cust_id`` and already one row per customer, so
    the inner join is a single sort-merge (or broadcast, if one side is small
    enough for the planner's own size check) with no fan-out.
    """
    customer = customer_features_of(labelled_profile(spark, data_dir), dates.start, dates.cutoff)
    return customer.join(product_features(spark, data_dir, dates), "cust_id", "inner")


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned profiles, after checking that each origin kept its record count."""
    stored = Preparation(spark, data_dir).profile()
    check_origin_counts(stored, {"train": table(spark, data_dir, "acct_profile").count(), "test": table(spark, data_dir, "score_profile").count()})
    return stored


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cleaned logs, after checking that each origin kept its row count."""
    stored = Preparation(spark, data_dir).log().select("origin", "cust_id", "month", *PRODUCT_FLAGS, "loaded_at")
    check_origin_counts(stored, {"train": table(spark, data_dir, "product_log").count(), "test": table(spark, data_dir, "score_log").count()})
    return stored


def split_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin after joint cleaning: records recovered and distinct record numbers."""
    return Preparation(spark, data_dir).profile().groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("distinct_ids"))


SPLIT_BY_ORIGIN_SQL = """
select 'train' as origin, count(*) as rows, count(distinct row_id) as distinct_ids from acct_profile
union all
select 'test', count(*), count(distinct row_id) from score_profile
"""


def cleaned_table_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the cleaned profile by origin and month, once per version of its inputs, and load it back.

    A read filtered on ``month`` prunes to that month's folders.
    """
    return Preparation(spark, data_dir, root=root).profile()


def feature_snapshot_reuse(spark: SparkSession, data_dir: str, input_version: str | None = None,
                           dates: RunDates = DEFAULT_DATES, root: str | None = None) -> DataFrame:
    """Account features of the training run, kept under all their parameters and reused by later runs."""
    return Preparation(spark, data_dir, dates, input_version, root).account_features("train")
