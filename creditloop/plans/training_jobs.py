"""Training-table jobs over a data folder: slices, splits, scaler, trees, retrains."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.config import MODEL_NAME, RISK_SPEC, FeatureSpec, TreeParams
from creditloop.operators import training
from creditloop.operators.features import signature_frame
from creditloop.operators.metrics import average_precision
from creditloop.operators.registry import Registry
from creditloop.operators.scaling import apply_scaler, fit_scaler, scaler_stats
from creditloop.operators import splits as sp
from creditloop.operators.training import Bundle
from creditloop.operators.trees import score_versions
from creditloop.plans import retrain as rt
from creditloop.session import new_work_dir
from creditloop.sources import tables as tb

RUN_DATE = dt.date(2026, 1, 1)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, tb.LOAN_HISTORY)


def model_signature(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered input signature derived from the training table."""
    return signature_frame(_history(spark, folder))


def yearly_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and label rate per application year."""
    h = _history(spark, folder)
    return (
        h.groupBy(F.year("app_date").cast("int").alias("year"))
        .agg(F.round(F.avg(F.col("label").cast("double")), 6).alias("label_rate"), F.count(F.lit(1)).cast("long").alias("n"))
        .orderBy("year")
    )


def training_cutoff_slice(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Rows dated strictly before the cutoff, ordered by date then id; fails when empty."""
    s = sp.training_slice(_history(spark, folder), cutoff)
    if s.isEmpty():
        raise sp.GuardError(f"no training rows before {cutoff}")
    return s.orderBy(*RISK_SPEC.order)


def training_guards(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Whether the slice before the cutoff can be trained on, and why not."""
    return sp.guard_row(_history(spark, folder), cutoff)


def _split(spark: SparkSession, folder: str, cutoff: dt.date) -> DataFrame:
    return sp.split_by_time(_history(spark, folder), cutoff)


def time_holdout_split(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Position of each slice row in time order, and its split."""
    return sp.time_split(_history(spark, folder), cutoff).select("row_index", "label", "position", "split")


def stratified_folds(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Three contiguous, label-stratified folds over the train split."""
    return sp.stratified_folds(_split(spark, folder, cutoff)).select("row_index", "label", "fold")


def class_weight(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Weight of positive rows: negatives over positives in the train split."""
    return sp.class_weight_row(_split(spark, folder, cutoff), cutoff)


def split_profile(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Size and positive rate of the train and test splits."""
    return sp.split_profile(_split(spark, folder, cutoff))


def cutoff_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Slice and split profile at each monthly backtest cutoff."""
    return sp.cutoff_profiles(_history(spark, folder), rt.backtest_cutoffs())


def scaler_fit(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Mean and population deviation of each feature over the train split."""
    split = _split(spark, folder, cutoff)
    return scaler_stats(split.where(F.col("split") == "train"), RISK_SPEC.features)


def scaler_apply(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Every slice row standardised with the scaler fitted on its train split."""
    split = _split(spark, folder, cutoff)
    scaler = fit_scaler(split.where(F.col("split") == "train"), RISK_SPEC.features)
    return apply_scaler(split, scaler, keep=["row_index", "split", "label"])


def train_boosted_trees(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Fit the default boosted trees on the scaled train split and score the holdout."""
    cand = rt.fit_candidate(_history(spark, folder), cutoff)
    test = cand.test.select("row_index", "label", *RISK_SPEC.features)
    return training.score(cand.model, test).select("row_index", "label", "score")


def feature_importance(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Each feature's share of the fitted model's split gain."""
    cand = rt.fit_candidate(_history(spark, folder), cutoff)
    rows = training.feature_importances(cand.model, RISK_SPEC.features)
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def importance_of_versions(registry: Registry, runs: DataFrame) -> DataFrame:
    """The saved importances of every promoted version, with its run's cutoff."""
    parts = [
        registry.importance(run["model_name"], run["version"]).select(F.lit(run["version"]).alias("version"), F.lit(run["cutoff"]).alias("cutoff"), "*")
        for run in rt.promoted_runs(runs)
    ]
    return reduce(DataFrame.unionByName, parts)


def importance_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """How the features a model relies on shift from one promoted version of the backtest to the next."""
    registry = _registry(spark)
    return importance_of_versions(registry, rt.walk_forward(_history(spark, folder), registry, rt.backtest_cutoffs()))


def version_score_shift(spark: SparkSession, folder: str, cutoffs: Sequence[dt.date] = (dt.date(2025, 5, 1), dt.date(2026, 4, 1))) -> DataFrame:
    """Each application since the last cutoff, scored by the models of both cutoffs in one scan."""
    history, registry = _history(spark, folder), _registry(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        models = list(pool.map(lambda cutoff: rt.fit_candidate(history, cutoff, fits_at_once=2).model, cutoffs))
    versions = {}
    for number, (name, cutoff, model) in enumerate(zip(("earlier", "later"), cutoffs, models), 1):
        registry.save_model(MODEL_NAME, number, Bundle(model, RISK_SPEC.features, number, cutoff.isoformat(), None))
        versions[name] = (model, registry.nodes(MODEL_NAME, number))
    recent = history.where(F.col(RISK_SPEC.time) >= F.lit(cutoffs[-1]))
    scored = score_versions(recent.select(RISK_SPEC.id, RISK_SPEC.label, *RISK_SPEC.features), versions)
    return scored.select(RISK_SPEC.id, RISK_SPEC.label, "earlier", "later", (F.col("later") - F.col("earlier")).alias("shift"))


def cross_validate(
    split: DataFrame, grid: list[TreeParams], spec: FeatureSpec = RISK_SPEC, folds: int = 3, parallel_fits: int = 4
) -> list[float]:
    """Mean held-out AP of each grid point over stratified folds of the train split.

    The fits are independent Spark jobs; up to ``parallel_fits`` run at once.
    """
    folded = sp.stratified_folds(split, spec, folds).persist(StorageLevel.MEMORY_AND_DISK)
    scaler = fit_scaler(folded, spec.features)
    counts = {r[0]: r[1] for r in folded.groupBy(spec.label).count().collect()}
    weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0

    def fold_ap(params: TreeParams, k: int) -> float:
        model = training.fit(folded.where(F.col("fold") != k), scaler, spec.features, spec.label, params, weight, parallel_fits)
        held = training.score(model, folded.where(F.col("fold") == k).select(spec.label, *spec.features))
        return float(average_precision(held, [], label=spec.label).first()["average_precision"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
            jobs = [[pool.submit(fold_ap, p, k) for k in range(folds)] for p in grid]
            return [sum(job.result() for job in point) / folds for point in jobs]
    finally:
        folded.unpersist()


def grid_search_cv(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Three-fold stratified cross-validation of the tree settings, then a refit."""
    history, grid = _history(spark, folder), [TreeParams()]
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The grid has one point, so its refit need not wait for the search.
        refit = pool.submit(rt.fit_candidate, history, cutoff, grid[0], fits_at_once=4)
        means = cross_validate(sp.split_by_time(history, cutoff), grid)
        refit.result()
    ordered = sorted(means, reverse=True)
    rows = [(p.max_depth, p.learning_rate, p.n_estimators, m, 1 + ordered.index(m)) for p, m in zip(grid, means)]
    return spark.createDataFrame(
        rows, "max_depth int, learning_rate double, n_estimators int, mean_average_precision double, rank int"
    )


def retrain_with_grid(
    history: DataFrame, registry: Registry, cutoff: dt.date, grid: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Search the tree settings by cross-validation, then retrain with the best; the run record.

    ``grid`` lists values by ``TreeParams`` field; every combination is tried, and of equal
    means the first wins.  The holdout plays no part in the choice.
    """
    sp.check_guards(history, cutoff)
    points = [TreeParams(**dict(zip(grid, values))) for values in itertools.product(*grid.values())]
    means = cross_validate(sp.split_by_time(history, cutoff), points)
    best = means.index(max(means))
    found = rt.retrain_and_promote_frames(history, registry, cutoff, points[best])
    return found.withColumn("cv_average_precision", F.lit(means[best]))


def retrain_with_grid_search(spark: SparkSession, folder: str, cutoff: dt.date = rt.DEFAULT_RUN_DATE) -> DataFrame:
    """The retraining job with the tree depth searched first."""
    return retrain_with_grid(_history(spark, folder), _registry(spark), cutoff, {"max_depth": (2, 3)})


def model_decay(
    history: DataFrame, cutoffs: Sequence[dt.date], params: TreeParams = TreeParams(), spec: FeatureSpec = RISK_SPEC, parallel_fits: int = 4
) -> DataFrame:
    """AP of each cutoff's own model on every later month; null where the cutoff cannot be trained on."""
    def fit_one(cutoff: dt.date):
        try:
            return rt.fit_candidate(history, cutoff, params, spec, parallel_fits).model
        except sp.GuardError:
            return None

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        models = dict(zip(cutoffs, pool.map(fit_one, cutoffs)))
    parts = []
    for cutoff, model in models.items():
        later = history.where(F.col(spec.time) >= F.lit(cutoff)).select(
            F.lit(cutoff).alias("cutoff"), F.trunc(spec.time, "month").alias("month"), spec.label, *spec.features
        )
        scored = training.score(model, later) if model else later.withColumn("score", F.lit(None).cast("double"))
        parts.append(scored.select("cutoff", "month", spec.label, "score"))
    found = average_precision(reduce(DataFrame.unionByName, parts), ["cutoff", "month"], label=spec.label)
    fitted = F.col("cutoff").isin([c for c, model in models.items() if model])
    return found.select(
        "cutoff", "month", F.months_between("month", "cutoff").cast("int").alias("months_since"), F.col("n").alias("n_rows"), "n_positive",
        F.when(fitted, F.col("average_precision")).alias("average_precision"),
    )


def model_decay_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each monthly backtest model loses precision on later applications."""
    return model_decay(_history(spark, folder), rt.backtest_cutoffs())


def _registry(spark: SparkSession) -> Registry:
    return Registry(spark, new_work_dir(spark, "registry"))


def retrain_and_promote(spark: SparkSession, folder: str, cutoff: dt.date = rt.DEFAULT_RUN_DATE) -> DataFrame:
    """One retrain into a fresh registry: the run record."""
    return rt.retrain_and_promote_frames(_history(spark, folder), _registry(spark), cutoff)


def walk_forward_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain at each month start from 2025-05-01 to 2026-04-01, carrying the live model forward."""
    return rt.walk_forward(_history(spark, folder), _registry(spark), rt.backtest_cutoffs())


def monthly_retrain_and_deploy(spark: SparkSession, folder: str, today: str | None = "2026-05-01") -> DataFrame:
    """Retrain with today's date as the cutoff; deployed when promoted."""
    return rt.monthly_frames(_history(spark, folder), _registry(spark), today)


def model_roundtrip(spark: SparkSession, folder: str, cutoff: dt.date = RUN_DATE) -> DataFrame:
    """Save a promoted model, load it back by alias, and score the holdout with both."""
    registry = _registry(spark)
    run = rt.retrain(_history(spark, folder), registry, cutoff)
    loaded = registry.load_production(MODEL_NAME)
    if loaded is None or loaded.version != run.record["version"]:
        raise RuntimeError("the production alias does not name the model just promoted")
    if loaded.features != run.bundle.features or loaded.cutoff != run.bundle.cutoff:
        raise RuntimeError("the loaded model's signature or cutoff differs from the saved one")
    test = run.test.select("row_index", *RISK_SPEC.features)
    saved = training.score(run.bundle.model, test, "score_saved")
    both = training.score(loaded.model, saved, "score_loaded")
    return both.select("row_index", "score_saved", "score_loaded")


def score_frame(history: DataFrame, bundle, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    scored = training.score(bundle.model, history.select(spec.id, *bundle.features), "probability")
    return scored.select(spec.id, F.lit(str(bundle.version)).alias("model_version"), "probability")


def score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score every training-table row with the production model of a freshly trained registry."""
    history = _history(spark, folder)
    registry = _registry(spark)
    rt.retrain(history, registry, rt.DEFAULT_RUN_DATE)
    return score_frame(history, registry.load_production(MODEL_NAME))



# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
YEARLY_LABEL_SUMMARY_SQL = """
SELECT CAST(year(app_date) AS INTEGER) AS year, round(avg(label), 6) AS label_rate, count(*) AS n
FROM loan_history GROUP BY 1 ORDER BY 1
"""

TIME_HOLDOUT_SPLIT_SQL = """
WITH s AS (
  SELECT row_index, label, row_number() OVER (ORDER BY app_date, row_index) - 1 AS position,
         count(*) OVER () AS n
  FROM loan_history WHERE app_date < DATE '2026-01-01'
)
SELECT row_index, label, position,
       CASE WHEN position >= n - n // 10 THEN 'test' ELSE 'train' END AS split
FROM s
"""

SPLIT_PROFILE_SQL = """
SELECT split, count(*) AS n, avg(label) AS positive_rate FROM (""" + TIME_HOLDOUT_SPLIT_SQL + """) GROUP BY split
"""

CLASS_WEIGHT_SQL = """
SELECT DATE '2026-01-01' AS cutoff,
       count(*) FILTER (WHERE label = 0) AS n_negative,
       count(*) FILTER (WHERE label = 1) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS positive_weight
FROM (""" + TIME_HOLDOUT_SPLIT_SQL + """) WHERE split = 'train'
"""

TRAINING_GUARDS_SQL = """
SELECT DATE '2026-01-01' AS cutoff, n_rows, n_labels, n_rows // 10 AS n_test,
       reason IS NULL AS ok, reason
FROM (
  SELECT count(*) AS n_rows, count(DISTINCT label) AS n_labels,
         CASE WHEN count(*) = 0 THEN 'empty' WHEN count(DISTINCT label) < 2 THEN 'one_class'
              WHEN count(*) // 10 = 0 THEN 'no_holdout' END AS reason
  FROM loan_history WHERE app_date < DATE '2026-01-01'
)
"""

STRATIFIED_FOLDS_SQL = """
WITH t AS (SELECT * FROM (""" + TIME_HOLDOUT_SPLIT_SQL + """) WHERE split = 'train'),
r AS (
  SELECT row_index, label, row_number() OVER (PARTITION BY label ORDER BY position) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS m
  FROM t
)
SELECT row_index, label, CAST(floor(3 * r / m) AS INTEGER) AS fold FROM r
"""
