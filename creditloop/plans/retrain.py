"""The retraining job and the loops built on it.

``retrain_and_promote`` slices the training table before a cutoff, splits it
by time, fits the scaler and the boosted trees on the train split, scores the
holdout with the new model and with the live one (each with its own scaler),
records the run and promotes the winner.  The walk-forward backtest, the
monthly job and the drift-triggered retrain all call it.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloop.config import MODEL_NAME, NOT_PROMOTED, PROMOTED, RISK_SPEC, FeatureSpec, TreeParams
from creditloop.functions.timeutil import month_starts, parse_run_date, utc_midnight
from creditloop.operators import training
from creditloop.operators.as_of import as_of, intervals
from creditloop.operators.metrics import average_precision, t_test
from creditloop.operators.registry import RUN_COLUMNS, RUNS_SCHEMA, Registry
from creditloop.operators.scaling import fit_scaler
from creditloop.operators.splits import GuardError, check_guards, cutoff_profiles, split_by_time
from creditloop.operators.training import Bundle
from creditloop.session import materialize

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = dt.date(2026, 5, 1)


class TrainingRun:
    """Everything one retrain computes, kept for callers that need more than the record.

    ``test`` holds the holdout rows (id, label, features) as written during the run.
    """

    def __init__(self, record: dict, bundle: Bundle, test: DataFrame, scores: DataFrame, promoted: bool):
        self.record = record
        self.bundle = bundle
        self.test = test
        self.scores = scores
        self.promoted = promoted


def _split_stats(split: DataFrame, label: str) -> dict:
    rows = {
        r["split"]: r
        for r in split.groupBy("split")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate"),
             F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"))
        .collect()
    }
    tr, te = rows.get("train"), rows.get("test")
    return {
        "train_size": int(tr["n"]) if tr else 0,
        "test_size": int(te["n"]) if te else 0,
        "positive_class_ratio_train": float(tr["rate"]) if tr else None,
        "positive_class_ratio_test": float(te["rate"]) if te else None,
        "n_pos_train": int(tr["pos"]) if tr else 0,
    }


def fit_on_split(split: DataFrame, spec: FeatureSpec, params: TreeParams, stats: dict | None = None, fits_at_once: int = 1):
    """Fit scaler and trees on the train split; return (pipeline model, scaler, positive weight)."""
    train = split.where(F.col("split") == "train")
    stats = stats or _split_stats(split, spec.label)
    n_pos = stats["n_pos_train"]
    n_neg = stats["train_size"] - n_pos
    weight = n_neg / n_pos if n_pos > 0 else 1.0
    scaler = fit_scaler(train, spec.features)
    model = training.fit(train, scaler, spec.features, spec.label, params, weight, fits_at_once)
    return model, scaler, weight


class Candidate:
    """A model fitted on one cutoff's train split, with that cutoff's holdout rows."""

    def __init__(self, cutoff: dt.date, params: TreeParams, model, stats: dict, test: DataFrame):
        self.cutoff = cutoff
        self.params = params
        self.model = model
        self.stats = stats
        self.test = test


def fit_candidate(
    history: DataFrame, cutoff: dt.date, params: TreeParams = TreeParams(), spec: FeatureSpec = RISK_SPEC, fits_at_once: int = 1
) -> Candidate:
    """Slice, split and fit, as one of ``fits_at_once`` that run together; the holdout rows are written out.

    Raises ``GuardError`` when the slice is empty, has one class or no holdout.
    """
    check_guards(history, cutoff, spec)
    # Reading the few columns of each step again is cheaper than caching the whole slice.
    split = split_by_time(history, cutoff, spec)
    stats = _split_stats(split, spec.label)
    model, _, _ = fit_on_split(split, spec, params, stats, fits_at_once)
    test = materialize(
        split.where(F.col("split") == "test").select(spec.id, spec.label, *spec.features, "split")
    )
    return Candidate(cutoff, params, model, stats, test)


def decide(
    candidate: Candidate, registry: Registry, spec: FeatureSpec = RISK_SPEC, model_name: str = MODEL_NAME
) -> TrainingRun:
    """Score the holdout with the candidate and the live model, record the run, promote a winner."""
    cutoff, params, model, stats = candidate.cutoff, candidate.params, candidate.model, candidate.stats
    run_id = uuid.uuid4().hex
    test = candidate.test.select(spec.id, spec.label, *spec.features)
    scores = training.score(model, test).select(spec.id, spec.label, F.lit("candidate").alias("model"), "score")
    live = registry.load_production(model_name)
    if live is not None:
        scores = scores.unionByName(
            training.score(live.model, test).select(spec.id, spec.label, F.lit("production").alias("model"), "score")
        )
    scores = materialize(scores)
    aps = {
        r["model"]: r["average_precision"]
        for r in average_precision(scores, ["model"], label=spec.label).collect()
    }
    new_ap, live_ap = aps.get("candidate"), aps.get("production")
    promote = live_ap is None or new_ap > live_ap
    p_value = significance = None
    if promote and live_ap is not None:
        tested = t_test(scores.withColumn("run_id", F.lit(run_id))).first()
        p_value = tested["p_value"] if tested else None
        significance = None if p_value is None else bool(p_value < 0.05)
    version = registry.latest_version(model_name) + 1 if promote else None
    record = {
        "run_id": run_id,
        "model_name": model_name,
        "cutoff": cutoff,
        "params": json.dumps(params.as_params()),
        "train_size": stats["train_size"],
        "test_size": stats["test_size"],
        "positive_class_ratio_train": stats["positive_class_ratio_train"],
        "positive_class_ratio_test": stats["positive_class_ratio_test"],
        "average_precision": new_ap,
        "production_average_precision": live_ap,
        "comparison_result": None if live_ap is None else f"{new_ap:.4f} vs {live_ap:.4f}",
        "p_value": p_value,
        "stat_significance": significance,
        "status": PROMOTED if promote else NOT_PROMOTED,
        "version": version,
    }
    bundle = Bundle(model, tuple(spec.features), version, cutoff.isoformat(), run_id)
    if promote:
        registry.save_model(model_name, version, bundle)
    registry.append_run(record)
    if promote:
        registry.promote(model_name, version)
    return TrainingRun(record, bundle, candidate.test, scores, promote)


def retrain(
    history: DataFrame,
    registry: Registry,
    cutoff: dt.date,
    params: TreeParams = TreeParams(),
    spec: FeatureSpec = RISK_SPEC,
    model_name: str = MODEL_NAME,
) -> TrainingRun:
    """Run one retrain and record it; promote the new model if it wins.

    Raises ``GuardError`` when the slice is empty, has one class or no holdout.
    """
    return decide(fit_candidate(history, cutoff, params, spec), registry, spec, model_name)


def run_record_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r.get(c) for c in RUN_COLUMNS) for r in records], RUNS_SCHEMA)


def retrain_and_promote_frames(
    history: DataFrame, registry: Registry, cutoff: dt.date, params: TreeParams = TreeParams()
) -> DataFrame:
    run = retrain(history, registry, cutoff, params)
    return run_record_frame(history.sparkSession, [run.record])


def walk_forward(
    history: DataFrame,
    registry: Registry,
    cutoffs: list[dt.date],
    params: TreeParams = TreeParams(),
    spec: FeatureSpec = RISK_SPEC,
    model_name: str = MODEL_NAME,
    parallel_fits: int = 4,
) -> DataFrame:
    """Retrain at each cutoff in order; a failed cutoff is recorded and the rest still run.

    Candidate fits do not depend on one another, so up to ``parallel_fits`` of
    them run as concurrent Spark jobs.  Comparison with the live model and
    promotion then run strictly in cutoff order, so each cutoff is judged
    against the model the previous ones left in production.
    """
    spark = history.sparkSession
    # Each fit reads its own slice; the cutoff filter reaches the scan.
    profiles = {r["cutoff"]: r for r in cutoff_profiles(history, cutoffs, spec).collect()}

    def fit_one(c: dt.date):
        try:
            return fit_candidate(history, c, params, spec, parallel_fits)
        except Exception as error:  # a failed cutoff is recorded, not fatal
            return error

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        futures = {c: pool.submit(fit_one, c) for c in cutoffs}
        records = []
        for c in cutoffs:
            outcome = futures[c].result()
            run = None
            if not isinstance(outcome, Exception):
                try:
                    run = decide(outcome, registry, spec, model_name)
                except Exception as error:
                    outcome = error
            if run is not None:
                records.append(run.record)
                continue
            log.warning("retrain at cutoff %s failed: %s", c, outcome)
            p = profiles[c]
            records.append(
                {
                    "model_name": model_name,
                    "cutoff": c,
                    "train_size": p["train_size"],
                    "test_size": p["test_size"],
                    "positive_class_ratio_train": p["positive_class_ratio_train"],
                    "positive_class_ratio_test": p["positive_class_ratio_test"],
                    "status": "failed",
                }
            )
            registry.append_run(records[-1])
    return run_record_frame(spark, records)


def promoted_runs(runs: DataFrame) -> list[Row]:
    """The promoted runs in the order of their versions: one row per promotion."""
    return runs.where(F.col("status") == PROMOTED).orderBy("version").collect()


def with_live_version(rows: DataFrame, at: str, promoted: list[Row], name: str = "version") -> DataFrame:
    """Add the version live at ``at``: each serves from 00:00 UTC of its run's cutoff until the next one's."""
    states = rows.sparkSession.createDataFrame([(r["cutoff"], r["version"]) for r in promoted], f"day date, {name} int")
    held = intervals(states.select(utc_midnight(F.col("day")).alias("since"), F.col(name).alias("seq"), name), "since", "seq")
    return as_of(rows, at, held, [name])


def backtest_cutoffs(first: dt.date = dt.date(2025, 5, 1), last: dt.date = dt.date(2026, 4, 1)) -> list[dt.date]:
    return month_starts(first, last)


def monthly_frames(history: DataFrame, registry: Registry, today: str | None, params: TreeParams = TreeParams()) -> DataFrame:
    """Retrain with today's date as the cutoff; ``deployed`` tells whether the model now
    loaded for serving is the new one."""
    cutoff = parse_run_date(today)
    run = retrain(history, registry, cutoff, params)
    served = registry.load_production(MODEL_NAME) if run.record["status"] == PROMOTED else None
    deployed = served is not None and served.version == run.record["version"]
    return run_record_frame(history.sparkSession, [run.record]).withColumn("deployed", F.lit(deployed))


__all__ = [
    "DEFAULT_RUN_DATE",
    "GuardError",
    "TrainingRun",
    "retrain",
    "retrain_and_promote_frames",
    "walk_forward",
    "monthly_frames",
    "backtest_cutoffs",
]


def restore_missing_model(history: DataFrame, registry: Registry, model_name: str, version: int,
                          spec: FeatureSpec = RISK_SPEC, fits_at_once: int = 1) -> None:
    """Rebuild a registered version whose model folder is absent, from its run record.

    The run record holds the cutoff and tree settings; training is seeded, so
    refitting on the same slice gives that run's model as this library trains it.
    """
    if registry.has_model(model_name, version):
        return
    run = registry.run_of_version(model_name, version)
    if run is None:
        raise RuntimeError(f"{model_name} version {version} has neither a model nor a run record")
    p = json.loads(run["params"]) if run["params"] else {}
    defaults = TreeParams()
    params = TreeParams(
        max_depth=int(p.get("max_depth", defaults.max_depth)),
        learning_rate=float(p.get("learning_rate", defaults.learning_rate)),
        n_estimators=int(p.get("n_estimators", defaults.n_estimators)),
        subsample=float(p.get("subsample", defaults.subsample)),
        colsample=float(p.get("colsample_bytree", defaults.colsample)),
        seed=int(p.get("random_state", defaults.seed)),
    )
    check_guards(history, run["cutoff"], spec)
    model, _, _ = fit_on_split(split_by_time(history, run["cutoff"], spec), spec, params, fits_at_once=fits_at_once)
    registry.save_model(model_name, version, Bundle(model, tuple(spec.features), version, run["cutoff"].isoformat(), run["run_id"]))
