"""Training, scoring and evaluating the propensity model.

Five stratified folds (class ratio kept, copies of a resampled record in one
fold) each train a boosted-tree model stopped on its held-out fold.  Scoring
records get the mean of the five probabilities; a customer's score is the
largest over its accounts.  Scores rank customers: they are not corrected for
the 1:6 negative resampling.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwise.functions import add_months_text, month_literal
from propwise.operators.boosting import BoostParams, FoldModel, as_table, explain, fit_folds, from_table, probability
from propwise.operators.metrics import log_loss, roc_auc
from propwise.operators.sampling import negative_resample, stratified_folds
from propwise.plans.base import DEFAULT_DATES, RunDates, labels_by_record, table
from propwise.plans.cleaning import clean_tagged_logs, fill_profiles, parse_profiles
from propwise.plans.features import (account_features_of, attach_features, between, feature_columns,
                                     labelled_cleaned, product_features_of, train_log_of, training_table)
from propwise.plans.labels import FOLD_SEED, N_FOLDS, RESAMPLE_SEED, customer_features_of
from propwise.plans.preparation import Preparation
from propwise.session import run_folder, written
from propwise.sources.schemas import UNUSED_PROFILE_COLUMNS
from propwise.sources.sinks import read_scores_csv, write_scores_csv
from propwise.sources.tables import spread

DEFAULT_PARAMS = BoostParams()


@dataclass
class TrainedRun:
    """A trained fold ensemble with its (checkpointed) training and scoring tables."""

    train: DataFrame
    scoring: DataFrame | None
    folds: list[FoldModel]

    def out_of_fold(self) -> DataFrame:
        parts = [probability(fm, self.train.where(F.col("fold") == fm.fold), "p") for fm in self.folds]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ensemble(self, df: DataFrame) -> DataFrame:
        scored = df
        for fm in self.folds:
            scored = probability(fm, scored, f"p_{fm.fold}")
        cols = [F.col(f"p_{fm.fold}") for fm in self.folds]
        return scored.withColumn("score", sum(cols, F.lit(0.0)) / F.lit(len(cols)))


def with_features(df: DataFrame) -> DataFrame:
    """Gather the features, in their fixed order, in one array column."""
    return df.select(*[c for c in df.columns if c not in set(feature_columns())],
                     F.array(*[F.col(c).cast("double") for c in feature_columns()]).alias("features"))


_RUNS: dict = {}


def trained(spark: SparkSession, data_dir: str, dates: RunDates = DEFAULT_DATES,
            params: BoostParams = DEFAULT_PARAMS, scoring: bool = False) -> TrainedRun:
    """The fold ensemble for one state of a data folder, trained once per
    session and shared by the jobs that read it.

    With ``scoring`` the scoring table is prepared too, from a second driver
    thread while the training table is made and the folds train.
    """
    prepared = Preparation(spark, data_dir, dates)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), prepared.version, dates, params)
    prepared.cleaned()
    with ThreadPoolExecutor(max_workers=1) as pool:
        pending = pool.submit(prepared.dataset, "test") if scoring else None
        if key not in _RUNS:
            train = with_features(prepared.dataset("train"))
            _RUNS[key] = TrainedRun(train, None, fit_folds(train, params, N_FOLDS))
        if pending is not None:
            _RUNS[key].scoring = with_features(pending.result())
    return _RUNS[key]


def gbt_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: rounds examined, best round, held-out log loss and AUC at it."""
    run = trained(spark, data_dir)
    rows = [(fm.fold, fm.rounds, fm.best_round, float(fm.best_log_loss), fm.train_rows, fm.valid_rows)
            for fm in run.folds]
    summary = spark.createDataFrame(
        rows, "fold int, rounds int, best_round int, valid_log_loss double, train_rows long, valid_rows long")
    auc = roc_auc(run.out_of_fold(), "label", "p", ["fold"]).select("fold", F.col("auc").alias("valid_auc"))
    return summary.join(auc, "fold", "left").orderBy("fold")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored by the fold model that held it out."""
    return trained(spark, data_dir).out_of_fold().select("cust_id", "open_date", "label", "fold", "p")


def fold_ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring record's five fold probabilities and their mean."""
    run = trained(spark, data_dir, scoring=True)
    return run.ensemble(run.scoring).select("row_id", "cust_id", *[f"p_{i}" for i in range(N_FOLDS)], "score")


def importance(models: list[FoldModel], names: list[str]) -> list[tuple[str, float, int]]:
    """Each feature's mean share of the models' training improvement, and its rank (equal ones by name)."""
    gains = np.array([m.feature_gains(len(names)) for m in models])
    shares = (gains / np.maximum(gains.sum(1, keepdims=True), 1e-300)).mean(0).tolist()
    ranked = sorted(zip(names, shares), key=lambda x: (-x[1], x[0]))
    return [(name, share, rank) for rank, (name, share) in enumerate(ranked, start=1)]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the fold models' improvement on their training rows each feature brings."""
    return spark.createDataFrame(importance(trained(spark, data_dir).folds, feature_columns()), "feature string, importance double, rank int")


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features raise or lower each customer's purchase score, and by how much.

    A customer is explained by its account record with the highest score, among
    equals the one with the greatest ``row_id``.
    """
    run = trained(spark, data_dir, scoring=True)
    top = run.ensemble(run.scoring).groupBy("cust_id").agg(F.max(F.struct("score", "row_id", "features")).alias("top"))
    return explain(run.folds, run.train, top.select("cust_id", "top.row_id", "top.features"), feature_columns())


def fold_report(run: TrainedRun) -> DataFrame:
    """Per-fold and mean held-out log loss of the out-of-fold predictions."""
    per_fold = log_loss(run.out_of_fold(), "label", "p", ["fold"])
    mean = per_fold.agg(F.lit(None).cast("int").alias("fold"), F.sum("rows").alias("rows"),
                        F.avg("log_loss").alias("log_loss"))
    return per_fold.unionByName(mean).withColumn("log_loss", F.round("log_loss", 5))


def propensity_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: each scoring customer's highest account purchase score.

    Writes ``cust_id, score`` as headerless CSV and returns the rows read back
    from it.  The per-fold and mean held-out log loss are written beside it, as
    a small headered CSV table in the folder ``<out_dir>-log-loss``.
    """
    run = trained(spark, data_dir, scoring=True)
    scores = run.ensemble(run.scoring).groupBy("cust_id").agg(F.max("score").alias("score"))
    path = out_dir or run_folder(spark, "propensity_scores")
    fold_report(run).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}-log-loss")
    write_scores_csv(scores, path)
    return read_scores_csv(spark, path)


# Label months of the rolling backtest.
BACKTEST_MONTHS = ["2015-10", "2015-11", "2015-12", "2016-01", "2016-02"]


def history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed training records and cleaned training log rows, before anything is learned from them."""
    profile, logs = (table(spark, data_dir, name).withColumn("origin", F.lit("train"))
                     for name in ("acct_profile", "product_log"))
    return (parse_profiles(spread(spark, profile.drop(*UNUSED_PROFILE_COLUMNS))),
            written(clean_tagged_logs(logs), "cleaned-log"))


def cleaned_up_to(parsed: DataFrame, month: str) -> DataFrame:
    """Records up to ``month`` with bands and modes learned from them alone."""
    return written(fill_profiles(parsed.where(F.col("month") <= month_literal(month))), "cleaned-profile")


def evaluation_table(cleaned: DataFrame, log_df: DataFrame, labels: DataFrame, month: str,
                     start: str) -> DataFrame:
    """Labelled training records of ``month`` with features at cutoff ``month``."""
    window = between(labelled_cleaned(cleaned, labels), start, month)
    anchor = window.where((F.col("month") == month_literal(month)) & F.col("label").isNotNull()) \
                   .select("row_id", "label", "cust_id", "open_date")
    return attach_features(anchor, account_features_of(window, start, month),
                           customer_features_of(window, start, month, month=F.col("month")),
                           product_features_of(train_log_of(log_df, start, month), month))


def backtest_run(spark: SparkSession, data_dir: str, months: tuple[str, ...], start: str,
                 params: BoostParams) -> tuple[list[FoldModel], dict[str, DataFrame]]:
    """The fold models of every label month, and each following month's labelled records with features.

    Nothing later than a cutoff reaches its features: bands and modes are
    learned from the records up to that month, and records without a month are
    left out.  A scored record's own attributes count as known.

    The cutoffs' tables are independent, so they are made from driver threads
    at the same time.  All cutoffs' fold models train in one job.  Tables and
    models are stored under the version of the inputs and read by later runs.
    """
    run = Preparation(spark, data_dir)
    after = sorted({add_months_text(m, 1) for m in months})
    wanted = [("backtest_training", m) for m in months] + [("backtest_evaluation", m) for m in after]
    stage = lambda name, month, build: run.stage(name, build, month=month, start=start)

    def build_all() -> None:
        parsed, log_df = history(spark, data_dir)
        labels = run.record_labels()
        needed = sorted({*months, *after})
        cleaned = dict(zip(needed, pool.map(lambda m: cleaned_up_to(parsed, m), needed)))
        make = {"backtest_training": lambda m: training_table(spark, cleaned[m], log_df, labels, m, start, m),
                "backtest_evaluation": lambda m: evaluation_table(cleaned[m], log_df, labels, m, start)}
        list(pool.map(lambda w: stage(*w, lambda: with_features(make[w[0]](w[1])).withColumn("label_month", F.lit(w[1]))), wanted))

    def missing() -> DataFrame:
        raise LookupError

    with ThreadPoolExecutor(max_workers=max(1, len(months) + 1)) as pool:
        try:
            tables = {w: stage(*w, missing) for w in wanted}
        except LookupError:
            build_all()
            tables = {w: stage(*w, missing) for w in wanted}

    def train() -> DataFrame:
        rows = reduce(DataFrame.unionByName, [tables["backtest_training", m] for m in months])
        return as_table(spark, fit_folds(rows, params, N_FOLDS, "label_month"), feature_columns())

    models = from_table(run.stage("backtest_models", train, months=list(months), start=start, params=asdict(params)), feature_columns())
    return models, {m: tables["backtest_evaluation", m] for m in after}


def ageing(models: list[FoldModel], evaluations: dict[str, DataFrame], pairs: list[tuple[str, str]]) -> DataFrame:
    """ROC AUC of each label month's ensemble on the records of a later month, per pair of months.

    A label month's ensemble scores all its later months together, so each
    model is sent to the tasks once.
    """
    def scored(label_month: str) -> DataFrame:
        later = reduce(DataFrame.unionByName, [evaluations[new].select(F.lit(new).alias("scored_month"), "label", "features") for old, new in pairs if old == label_month])
        run = TrainedRun(later, None, [m for m in models if m.group == label_month])
        return run.ensemble(later).select(F.lit(label_month).alias("label_month"), "scored_month", "label", "score")

    rows = written(reduce(DataFrame.unionByName, [scored(m) for m in sorted({old for old, _ in pairs})]), "backtest-scores")
    return roc_auc(rows, "label", "score", ["label_month", "scored_month"])


def rolling_cutoff_backtest(spark: SparkSession, data_dir: str, months=tuple(BACKTEST_MONTHS),
                            start: str = DEFAULT_DATES.start, params: BoostParams = DEFAULT_PARAMS) -> DataFrame:
    """Retrain at each label month and measure ROC AUC on the next month's records."""
    models, evaluations = backtest_run(spark, data_dir, tuple(months), start, params)
    return (ageing(models, evaluations, [(m, add_months_text(m, 1)) for m in months])
            .select("label_month", "positives", "negatives", "auc"))


def model_ageing(spark: SparkSession, data_dir: str, months=tuple(BACKTEST_MONTHS),
                 start: str = DEFAULT_DATES.start, params: BoostParams = DEFAULT_PARAMS) -> DataFrame:
    """How well each label month's stored models still rank the buyers of every later month."""
    models, evaluations = backtest_run(spark, data_dir, tuple(months), start, params)
    found = ageing(models, evaluations, [(old, new) for old in months for new in evaluations if new > old])
    day = lambda c: F.to_date(c, "yyyy-MM")
    return found.select("label_month", "scored_month", F.months_between(day("scored_month"), day("label_month")).cast("int").alias("months_old"),
                        "positives", "negatives", "auc")


def training_options_comparison(spark: SparkSession, data_dir: str, ratios: tuple[int, ...] = (6, 8),
                                dates: RunDates = DEFAULT_DATES, params: BoostParams = DEFAULT_PARAMS) -> DataFrame:
    """Compare numbers of negatives per positive and ways to fill missing features.

    Features are joined once, to every labelled record of the label month; an
    option draws records and fills their missing features with 0 or with their
    mean over the drawn rows.  All options' fold models train in one job, and
    each scores the records of the fold it did not see.
    """
    run = Preparation(spark, data_dir, dates)
    run.cleaned()
    window = between(labelled_cleaned(run.profile(), run.record_labels()), dates.start, dates.cutoff)
    snap = written(window.where(F.col("month") == month_literal(dates.label_month)).select("row_id", "label", "cust_id", "open_date"), "label-month")
    folds = stratified_folds(snap, N_FOLDS, FOLD_SEED)
    anchor = folds.join(snap.drop("label").dropDuplicates(["row_id"]), "row_id")
    wide = written(attach_features(anchor, *(f("train") for f in (run.account_features, run.customer_features, run.product_features)),
                                   stored=True, fill=False), "label-month-features")
    trains, held = [], []
    for ratio in ratios:
        drawn = written(negative_resample(spark, snap, ratio, RESAMPLE_SEED).select("row_id").join(wide, "row_id"), "drawn")
        means = drawn.agg(*[F.avg(c).alias(c) for c in feature_columns()]).first().asDict()
        for fill in ("zero", "mean"):
            value = {c: means[c] or 0.0 if fill == "mean" else 0.0 for c in feature_columns()}
            filled = lambda df: with_features(df.select(*[c for c in df.columns if c not in value], *[
                F.coalesce(F.col(c).cast("double"), F.lit(value[c])).alias(c) for c in value])).withColumn("option", F.lit(f"{ratio} {fill}"))
            trains.append(filled(drawn))
            held.append(filled(wide))
    training = written(reduce(DataFrame.unionByName, trains), "option-rows")
    models = fit_folds(training, params, N_FOLDS, "option")
    everything = written(reduce(DataFrame.unionByName, held), "option-records")
    scores = written(reduce(DataFrame.unionByName, [
        probability(m, everything.where((F.col("option") == m.group) & (F.col("fold") == m.fold)), "p").select("option", "label", "p") for m in models]), "option-scores")
    sizes = training.groupBy("option").agg(F.count("*").alias("training_rows"))
    part = F.split("option", " ")
    return (roc_auc(scores, "label", "p", ["option"]).join(sizes, "option")
            .select(part[0].cast("int").alias("negatives_per_positive"), part[1].alias("fill"), "training_rows", "positives", "negatives", "auc"))
