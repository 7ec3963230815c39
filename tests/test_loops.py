"""The loops around retraining, with small trees, and the audits of raw and logged features."""

import datetime as dt
import threading

import pandas as pd
from pyspark.sql import functions as F

from creditloop.config import TreeParams
from creditloop.operators.registry import Registry
from creditloop.plans import drift, retrain, training_jobs

SMALL = TreeParams(max_depth=2, n_estimators=2)
MONTHS = [dt.date(2025, 5, 1), dt.date(2025, 9, 1), dt.date(2026, 2, 1)]


def test_grid_search_picks_a_point_and_records_it(spark, small, scratch):
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    row = training_jobs.retrain_with_grid(history, Registry(spark, scratch + "/registry"), MONTHS[2], {"max_depth": (1, 2), "n_estimators": (2,)}).first()
    assert row["status"] == "promoted_to_production" and 0 <= row["cv_average_precision"] <= 1
    assert '"n_estimators": "2"' in row["params"]


def test_model_decay_covers_every_later_month(spark, small):
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    found = training_jobs.model_decay(history, [dt.date(2020, 1, 1), MONTHS[2]], SMALL).toPandas()
    untrained = found["cutoff"] == dt.date(2020, 1, 1)
    assert found[untrained]["average_precision"].isna().all() and found[~untrained]["average_precision"].between(0, 1).all()
    sizes = found.groupby("month")["n_rows"].nunique()
    assert (sizes == 1).all() and found[untrained]["n_rows"].sum() == history.count()


def test_logged_keys(spark):
    # Made-up log rows with odd feature objects.
    texts = ['{"a": 1, "a": "x", "b": NaN}', '{"a": 2.5, "A": 1}', "[1]", None, '{"a": 1} tail']
    log = spark.createDataFrame([(i, "1", t) for i, t in enumerate(texts)], "log_id long, model_version string, features string")
    got = {r["key"]: tuple(r)[2:] for r in drift.logged_keys_frames(log, ["a", "c"]).collect()}
    assert got == {"a": (True, 5, 2, 1), "b": (False, 5, 1, 0), "A": (False, 5, 1, 1), "c": (True, 5, 0, 0)}


def test_drift_inputs_select_both_sides(spark, small):
    found = {r["side"]: r["n"] for r in drift.drift_inputs(spark, small).groupBy("side").agg(F.count("*").alias("n")).collect()}
    report = drift.drift_report(spark, small).first()
    assert found["baseline"] == report["n_baseline"] and found["current"] >= report["n_current"]
