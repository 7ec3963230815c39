"""Boosted trees: sums and splits by hand, equality with MLlib where nothing is drawn, bounded work per tree."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditloop.operators.boosting import best_split, bin_edges, block_quantiles, fit_boosted_trees, level_sums, merge_quantiles, QUANTILES, task_count


def classifier(trees: int, **more) -> GBTClassifier:
    return GBTClassifier(labelCol="label", weightCol="w", maxIter=trees, maxDepth=3, stepSize=0.1, featureSubsetStrategy="1.0", seed=1, **more)


def test_trees_equal_mllibs_when_no_rows_or_features_are_drawn(spark):
    rows = [(float(i % 7), float(i % 5), float(i % 3), float((i % 7 > 3) != (i % 11 == 0)), 1.0 + i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double, w double")
    vectors = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    scores = []
    for model in (fit_boosted_trees(df, ["a", "b", "c"], classifier(6)), classifier(6).fit(vectors)):
        scored = model.transform(vectors).select("a", "b", "c", vector_to_array("probability")[1].alias("p")).distinct()
        scores.append(np.array([r["p"] for r in scored.orderBy("a", "b", "c").collect()]))
    assert np.abs(scores[0] - scores[1]).max() < 1e-9


def test_sums_of_a_level_by_feature_node_and_range():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 4, (3, 500)).astype(np.uint8)
    weights = np.where(rng.random(500) < 0.3, 2.0, -1.0)
    got = level_sums([(bins, weights, np.zeros(500), 1)], [], {0: (1, 1)}, [2], [0, 1, 2], 4, (1, 0), 1.0)
    right = bins[1] > 1
    for f in range(3):
        for b in range(4):
            here = right & (bins[f] == b)
            assert got[0, f, 0, b] == np.abs(weights[here]).sum() and got[1, f, 0, b] == weights[here].sum()


def test_best_split_by_hand():
    gain, feature, edge = best_split(np.array([[2.0, 2.0], [1.0, 3.0]]), np.array([[2.0, -2.0], [1.0, -1.0]]))
    assert (gain, feature, edge) == (4.0, 0, 0)
    assert best_split(np.array([[4.0, 0.0]]), np.array([[1.0, 0.0]])) is None


def test_edges_follow_all_rows():
    sets = [np.arange(0, 3000.0), np.arange(3000.0, 10000.0)]
    steps = np.linspace(0, 1, QUANTILES + 1)
    size, values = merge_quantiles([(len(x), np.quantile(x, steps, method="nearest")[None]) for x in sets])
    assert size == 10000 and np.abs(values[0] - steps * 10000).max() < 2 * 10000 / QUANTILES
    assert len(bin_edges(values[0], 32)) == 31
    assert list(bin_edges([1.0, 1.0, 2.0, 5.0], 32)) == [1.0, 2.0]


def test_missing_values_are_refused(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (None, 1.0, 1.0)], "a double, label double, w double")
    with pytest.raises(Exception, match="must not be null"):
        fit_boosted_trees(df, ["a"], classifier(1))


def test_fits_that_run_together_share_the_cores():
    assert [task_count(6_300_000, 8, fits) for fits in (1, 2, 4, 20)] == [8, 4, 2, 1]
    assert task_count(0, 8) == 1 and task_count(1000, 8, 4) == 1
    # Large tables still get more tasks, up to one per core.
    assert task_count(60_000_000, 8, 4) == 4 and task_count(10**9, 8, 4) == 8


def test_quantiles_of_a_block_are_nearest_values():
    values = np.random.default_rng(5).random((2, 777))
    expected = np.quantile(values, np.linspace(0, 1, QUANTILES + 1), axis=1, method="nearest").T
    assert (block_quantiles(values) == expected).all()
