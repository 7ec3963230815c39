"""The whole system from raw files, the mock year, and the drift of scores."""

import numpy as np
import pandas as pd
from creditloop.plans import drift


def test_score_drift_by_hand(spark):
    # Made-up runs: one served what it was tested on, one served nothing, one has no holdout.
    runs = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", None)], "run_id string, version int").selectExpr("*", "'risk-model' model_name", "date'2026-01-01' cutoff")
    scores = [i / 100 for i in range(100)]
    holdout = spark.createDataFrame([(r, "candidate", s) for r in "ab" for s in scores] + [("a", "production", 0.9)], "run_id string, model string, score double")
    log = spark.createDataFrame([("1", s) for s in scores] + [("3", 0.2), ("1", float("nan")), ("9", 0.1)], "model_version string, probability double")
    got = {r["run_id"]: r for r in drift.score_drift_frames(runs, holdout, log).collect()}
    assert set(got) == {"a", "b", "c"}
    assert abs(got["a"]["psi"]) < 1e-9 and (got["a"]["n_baseline"], got["a"]["n_current"]) == (100, 100)
    assert (got["b"]["psi"], got["b"]["n_current"], got["b"]["mean_current"]) == (0.0, 0, None)
    assert (got["c"]["psi"], got["c"]["n_baseline"], got["c"]["n_current"], got["c"]["n_out_of_range"]) == (0.0, 0, 1, 0)
