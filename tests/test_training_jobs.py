"""Training, promotion and monitoring on a made-up table in which one feature tells the label."""

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloop.config import MODEL_NAME, RISK_FEATURES, TreeParams
from creditloop.operators import training
from creditloop.operators.metrics import average_precision
from creditloop.operators.splits import GuardError
from creditloop.plans import drift, evaluation, training_jobs
from creditloop.plans import retrain as rt

FEW = TreeParams(max_depth=2, n_estimators=3, colsample=1.0)
START = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def loans(spark):
    """4,000 rows over 400 days; young applicants default, nothing else matters."""
    rows = spark.range(4000).withColumnRenamed("id", "row_index")
    features = [(F.pmod(F.xxhash64("row_index", F.lit(name)), F.lit(1000)) + 1).cast("int").alias(name) for name in RISK_FEATURES]
    day = F.date_add(F.lit(START), (F.col("row_index") / 10).cast("int")).alias("app_date")
    return rows.select("row_index", *features, day).withColumn("label", (F.col("age_days") <= 200).cast("int"))


def test_trees_find_the_feature_that_matters(spark, loans):
    fitted = rt.fit_candidate(loans, dt.date(2026, 1, 1), FEW)
    shares = {name: share for _, name, share in training.feature_importances(fitted.model, RISK_FEATURES)}
    assert sum(shares.values()) == pytest.approx(1) and shares["age_days"] > 0.95
    scored = training.score(fitted.model, fitted.test)
    assert average_precision(scored, []).first()["average_precision"] > 0.95
    assert fitted.stats["positive_class_ratio_test"] < 0.3


def test_run_records_from_holdout_scores(spark):
    good, bad = [(1, 0.9), (0, 0.8), (0, 0.1)], [(0, 0.9), (1, 0.8), (0, 0.1)]
    sides = {"a": {"candidate": bad}, "b": {"candidate": bad, "production": good}, "c": {"candidate": good, "production": bad}}
    scores = [(run, model, *row) for run, models in sides.items() for model, rows in models.items() for row in rows]
    scores = spark.createDataFrame(scores, "run_id string, model string, label int, score double")
    runs = [(run, MODEL_NAME, dt.date(2025, month, 1), "{}", 27, 0.25) for run, month in (("a", 1), ("b", 2), ("c", 3), ("unscored", 4))]
    runs = spark.createDataFrame(
        runs, "run_id string, model_name string, cutoff date, params string, train_size long, positive_class_ratio_train double"
    )
    got = {r["run_id"]: r for r in evaluation.run_log_frame(runs, scores).collect()}
    assert {run: r["version"] for run, r in got.items()} == {"a": 1, "b": None, "c": 2}
    assert {run: r["comparison_result"] for run, r in got.items()} == {"a": None, "b": "0.5000 vs 1.0000", "c": "1.0000 vs 0.5000"}
    assert all(r["test_size"] == 3 and r["positive_class_ratio_test"] == pytest.approx(1 / 3) for r in got.values())
    assert got["b"]["p_value"] is None and got["c"]["p_value"] == pytest.approx(1) and got["c"]["stat_significance"] is False


def test_signature_and_training_slice(spark, small):
    table = pd.read_parquet(f"{small}/loan_history.parquet")
    signature = training_jobs.model_signature(spark, small).orderBy("position").collect()
    names = [c for c in table.columns if c not in ("row_index", "label", "app_date")]
    assert [tuple(r) for r in signature] == [(i, name, "float") for i, name in enumerate(names)]

    got = training_jobs.training_cutoff_slice(spark, small, dt.date(2025, 9, 1)).toPandas()
    expected = table[table["app_date"] < dt.date(2025, 9, 1)].sort_values(["app_date", "row_index"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected[got.columns], check_dtype=False)
    with pytest.raises(GuardError):
        training_jobs.training_cutoff_slice(spark, small, dt.date(1990, 1, 1))


def test_approximate_report_follows_its_own_edges(spark, medium):
    edges = drift.approx_quantile_edges(spark, medium).orderBy("edge_index").toPandas()
    report = drift.approx_drift_report(spark, medium).toPandas().set_index("feature")
    history = pd.read_parquet(f"{medium}/loan_history.parquet")
    log = drift.flatten_logged_features(spark, medium).toPandas()
    cutoff = dt.date(2026, 2, 1)
    since = log[pd.to_datetime(log["ts"], utc=True) >= pd.Timestamp(cutoff, tz="UTC")]
    for name in RISK_FEATURES:
        bounds = edges[edges["feature"] == name]["edge"].to_numpy()
        shares = []
        for values in (history[history["app_date"] <= cutoff][name], since[name].dropna()):
            values = values.to_numpy(dtype=np.float32).astype(float)
            values = values[(values >= bounds[0]) & (values <= bounds[-1])]
            place = np.minimum(np.searchsorted(bounds, values, side="right"), 10) - 1
            counts = np.bincount(place, minlength=10) + 1e-6
            shares.append(counts / counts.sum())
        psi = float(((shares[0] - shares[1]) * np.log(shares[0] / shares[1])).sum())
        assert report.loc[name, "psi"] == pytest.approx(psi, abs=1e-9)
        assert bool(report.loc[name, "drifted"]) == (psi > 0.05)


def test_a_fit_does_not_cache_its_slice(spark, small, monkeypatch):
    cached = []

    def count_cached(*_):
        cached.append(spark.sparkContext._jsc.getPersistentRDDs().size() - before)

    monkeypatch.setattr(rt.training, "fit", count_cached)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rt.fit_candidate(spark.read.parquet(f"{small}/loan_history.parquet"), dt.date(2026, 1, 1))
    assert cached == [0]
