"""Fitted trees read as nodes: scores, gains and importances."""

import datetime as dt
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from creditloop.config import MODEL_NAME, RISK_FEATURES, TreeParams
from creditloop.operators import training
from creditloop.operators.registry import Registry
from creditloop.operators.trees import feature_gains, score_column, score_versions
from creditloop.plans import retrain as rt
from creditloop.plans.training_jobs import importance_of_versions

NODE = "tree int, node int, value double, feature int, threshold double, left int, right int, gain double, weight double"

# Two small trees: income up to 10 gives 1, else -1 or 0.5 by age; and a single leaf.
NODES = [
    (0, 0, 0.0, 0, 10.0, 1, 2, 6.0, 1.0),
    (0, 1, 1.0, None, None, None, None, None, 1.0),
    (0, 2, 0.0, 1, 40.0, 3, 4, 3.0, 1.0),
    (0, 3, -1.0, None, None, None, None, None, 1.0),
    (0, 4, 0.5, None, None, None, None, None, 1.0),
    (1, 0, 2.0, None, None, None, None, None, 0.1),
]


def test_scores_of_a_fixed_ensemble(spark):
    rows = [Row(*NODE.replace(",", "").split()[::2])(*n) for n in NODES]
    people = spark.createDataFrame([(10.0, 50.0), (10.5, 40.0), (11.0, 41.0)], "income double, age double")
    got = [r[0] for r in people.select(score_column(rows, ["income", "age"])).collect()]
    expected = [1 / (1 + math.exp(-2 * (margin + 0.2))) for margin in (1.0, -1.0, 0.5)]
    assert all(abs(a - b) < 1e-12 for a, b in zip(got, expected))


def test_average_gain_of_a_hand_worked_tree(spark):
    more = (2, 0, 0.0, 0, 3.0, 1, 2, 2.0, 0.1)
    got = feature_gains(spark.createDataFrame([*NODES, more], NODE), ["income", "age", "loan"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, "income", 2, 4.0, 4 / 7), (1, "age", 1, 3.0, 3 / 7), (2, "loan", 0, 0.0, 0.0)]
    leaf = feature_gains(spark.createDataFrame(NODES[-1:], NODE), ["income"]).first()
    assert (leaf["n_splits"], leaf["importance"]) == (0, 0.0)


def test_versions_score_in_one_scan_as_their_models_do(spark, small, scratch):
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    registry = Registry(spark, f"{scratch}/registry")
    runs = rt.walk_forward(history, registry, [dt.date(2025, 5, 1)], TreeParams(n_estimators=12))
    model = rt.fit_candidate(history, dt.date(2026, 4, 1), TreeParams(n_estimators=4, max_depth=2)).model
    registry.save_model(MODEL_NAME, 2, training.Bundle(model, RISK_FEATURES, 2, "2026-04-01", None))
    versions = {f"v{v}": (registry.load_model(MODEL_NAME, v).model, registry.nodes(MODEL_NAME, v)) for v in (1, 2)}
    scored = score_versions(history, versions)
    assert scored._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    for name, (fitted, _) in versions.items():
        scored = training.score(fitted, scored, f"{name}_mllib")
    worst = scored.agg(*(F.max(F.abs(F.col(v) - F.col(f"{v}_mllib"))) for v in versions)).first()
    assert max(worst) < 1e-12

    saved = importance_of_versions(registry, runs).toPandas()
    assert list(saved.sort_values("position")["feature"]) == list(RISK_FEATURES)
    assert abs(saved["importance"].sum() - 1) < 1e-9 and 0 < saved["n_splits"].sum() <= 12 * 7
    # The root's gain is what its split takes off the squared error of all training rows.
    nodes = registry.nodes(MODEL_NAME, 1).where("feature is not null")
    assert nodes.where("gain <= 0").count() == 0
