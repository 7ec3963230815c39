"""Gradient-boosted trees fitted on binned features.

Each feature is cut into at most ``max_bins`` ranges once, and the rows are kept in executor
memory as blocks of one byte per feature.  A level of a tree then takes one Spark job: tasks sum
the residuals of their rows per node, feature and range, and the driver, which sees only these
sums, picks the splits.  Loss and tree weights are those of MLlib's ``GBTClassifier``, and the
result is its model: it scores, saves and loads like any other.
"""

from __future__ import annotations

import json
import math
import time
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.session import drop_folder, new_work_dir

BLOCK_ROWS = 1 << 16
# Quantiles read per feature; a value held by more than one row in this many keeps a range of its own.
QUANTILES = 512
# Trees after which the margins of all rows are stored anew.
STORE_EVERY = 4
# Most rows a task holds while there are cores left.
TASK_ROWS = 1 << 24

# Of one tree: the feature and last range of the left side per split, and the margin to add per node.
# The children of node n are 2n + 1 and 2n + 2.
Tree = tuple[dict[int, tuple[int, int]], np.ndarray]
# Ranges (feature by row), weights (negative for label 0), margins and the block's own seed.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, int]

NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


def bin_edges(values: Sequence[float], max_bins: int) -> np.ndarray:
    """The upper ends of all ranges but the last, from evenly spaced quantiles."""
    distinct = np.unique(values)[:-1]
    if len(distinct) < max_bins:
        return distinct
    inner = np.linspace(0, len(values) - 1, max_bins + 1)[1:-1].round().astype(int)
    return np.setdiff1d(np.asarray(values)[inner], [values[-1]])


def block_quantiles(values: np.ndarray) -> np.ndarray:
    """Evenly spaced quantiles of every row of ``values``, each the nearest value; sorting finds so many of them fastest."""
    places = np.quantile(np.arange(values.shape[1]), np.linspace(0, 1, QUANTILES + 1), method="nearest")
    return np.sort(values, axis=1)[:, places]


def merge_quantiles(parts: Sequence[tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
    """The quantiles (one row per feature) of several sets of rows taken together, from each one's size and quantiles."""
    sizes = np.array([size for size, _ in parts], float)
    pooled = np.concatenate([values for _, values in parts], axis=1)
    weights = np.repeat(sizes, QUANTILES + 1)
    merged = []
    for values in pooled:
        order = values.argsort()
        shares = weights[order].cumsum() / weights.sum()
        places = np.searchsorted(shares, np.linspace(0, 1, QUANTILES + 1)).clip(max=len(values) - 1)
        places[-1] = len(values) - 1
        merged.append(values[order][places])
    return int(sizes.sum()), np.array(merged)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of about ``BLOCK_ROWS`` rows at a time."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield [column.to_numpy() for column in pa.Table.from_batches(waiting).columns]
            waiting, rows = [], 0
    if rows:
        yield [column.to_numpy() for column in pa.Table.from_batches(waiting).columns]


def feature_edges(df: DataFrame, features: Sequence[str], max_bins: int) -> tuple[int, list[np.ndarray]]:
    """The number of rows and every feature's edges, from one pass over all rows."""
    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(len(block[0]), block_quantiles(np.array(block))) for block in _blocks(batches)]
        if parts:
            size, values = merge_quantiles(parts)
            yield pa.RecordBatch.from_pydict({"size": [size], "quantiles": [values.tobytes()]})

    found = df.select(*features).mapInArrow(summary, "size long, quantiles binary").collect()
    size, values = merge_quantiles([(row["size"], np.frombuffer(row["quantiles"]).reshape(len(features), -1)) for row in found])
    return size, [bin_edges(column, max_bins) for column in values]


def _pack(columns: list[np.ndarray], edges: list[np.ndarray]) -> pa.RecordBatch:
    *features, label, weight = columns
    if any(np.isnan(column).any() for column in (*features, label)):
        raise ValueError("features and labels of training rows must not be null or NaN")
    if not np.isin(label, (0, 1)).all():
        raise ValueError("labels must be 0 or 1")
    bins = b"".join(np.searchsorted(e, x).astype(np.uint8).tobytes() for e, x in zip(edges, features))
    return pa.RecordBatch.from_pydict({"bins": [bins], "weights": [np.where(label == 1, weight, -weight).tobytes()]})


def task_count(n_rows: int, cores: int, fits_at_once: int = 1) -> int:
    """Tasks per level of a tree: this fit's share of the cores.

    A task costs a fixed time besides that of its rows, so fits that run together are faster with few tasks each.
    """
    share = max(math.ceil(cores / fits_at_once), min(cores, math.ceil(n_rows / TASK_ROWS)))
    return max(1, min(share, math.ceil(n_rows / BLOCK_ROWS)))


def row_blocks(df: DataFrame, edges: list[np.ndarray], n_rows: int, fits_at_once: int = 1) -> RDD[Block]:
    """``df`` (features, label, weight) as blocks, dealt evenly to this fit's share of the cores."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _pack(block, edges)

    def unpack(row) -> Block:
        weights = np.frombuffer(row["weights"])
        bins = np.frombuffer(row["bins"], np.uint8).reshape(len(edges), -1)
        return bins, weights, np.zeros(len(weights)), zlib.crc32(row["bins"])

    parts = task_count(n_rows, df.sparkSession.sparkContext.defaultParallelism, fits_at_once)
    return df.mapInArrow(pack, "bins binary, weights binary").repartition(parts).rdd.map(unpack)


def reached(bins: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """The node at which each row ends."""
    kind = np.min_scalar_type(2 * max(splits, default=0) + 2).type
    at = np.zeros(bins.shape[1], kind)
    for node, (feature, edge) in sorted(splits.items()):
        # A row at this node moves on by node + 1 to the left child, and one more to the right.
        step = (bins[feature] > edge).view(np.uint8) + kind(node + 1)
        at += (at == node).view(np.uint8) * step
    return at


def add_trees(block: Block, trees: Iterable[Tree]) -> Block:
    bins, weights, margins, seed = block
    for splits, outputs in trees:
        margins = margins + outputs.take(reached(bins, splits))
    return bins, weights, margins, seed


def level_sums(
    blocks: Iterable[Block], new: Sequence[Tree], splits: dict[int, tuple[int, int]], nodes: Sequence[int],
    features: Sequence[int], max_bins: int, draw: tuple[int, int], subsample: float,
) -> np.ndarray:
    """Weights, and weighted residuals, summed per feature, node of ``nodes`` and range."""
    # Two features are summed at once, by the pair of their ranges; an odd last one is paired with itself.
    pairs = [(features[i], features[min(i + 1, len(features) - 1)]) for i in range(0, len(features), 2)]
    sums = np.zeros((2, len(pairs), len(nodes) * max_bins**2))
    for block in blocks:
        bins, weights, margins, seed = add_trees(block, new)
        label = np.copysign(1.0, weights)
        # The first tree fits the labels, the others the negative gradient of the logistic loss.
        residuals = 4 * label / (1 + np.exp(2 * label * margins)) if draw[1] else label
        weights = np.abs(weights)
        if subsample < 1:
            weights = weights * (np.random.Generator(np.random.SFC64([*draw, seed])).random(len(weights), np.float32) < subsample)
        first = np.full(2 * max(nodes) + 3, -1)
        first[list(nodes)] = np.arange(len(nodes)) * max_bins**2
        start = first.take(reached(bins, splits))
        if (start < 0).any():
            inside = start >= 0
            bins, start, weights, residuals = bins[:, inside], start[inside], weights[inside], residuals[inside]
        residuals = residuals * weights
        for i, (one, other) in enumerate(pairs):
            cell = start + (bins[one] * np.uint16(max_bins) + bins[other])
            sums[0, i] += np.bincount(cell, weights, sums.shape[2])
            sums[1, i] += np.bincount(cell, residuals, sums.shape[2])
    sums = sums.reshape(2, len(pairs), len(nodes), max_bins, max_bins)
    single = np.stack([sums.sum(4), sums.sum(3)], axis=2)
    return single.reshape(2, 2 * len(pairs), len(nodes), max_bins)[:, : len(features)]


def best_split(weights: np.ndarray, residuals: np.ndarray) -> tuple[float, int, int] | None:
    """Gain, feature and last left range of the split that lowers the squared error most.

    Both inputs are sums by feature and range.
    """
    def sides(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sums.cumsum(1)[:, :-1], sums[:, ::-1].cumsum(1)[:, ::-1][:, 1:]

    (left, right), (left_sum, right_sum) = sides(weights), sides(residuals)
    total, total_sum = weights[0].sum(), residuals[0].sum()
    filled = (left > 0) & (right > 0)
    if not filled.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.where(filled, left_sum**2 / left + right_sum**2 / right - total_sum**2 / total, -1.0)
    feature, edge = np.unravel_index(gains.argmax(), gains.shape)
    gain = float(gains[feature, edge])
    # Less is rounding.
    return (gain, int(feature), int(edge)) if gain > 1e-12 * total else None


def _node_rows(number: int, stats: dict[int, tuple[float, float]], found: dict[int, tuple[float, int, int]], edges: list[np.ndarray]) -> list[tuple]:
    """A tree's nodes as MLlib saves them; what no score or importance uses (spread, row count) is left open."""
    ids = {node: i for i, node in enumerate(sorted(stats))}
    rows = []
    for node, i in ids.items():
        weight, total = stats[node]
        common = (i, total / weight if weight else 0.0, math.nan, [weight, total, math.nan], -1)
        if node in found:
            gain, feature, edge = found[node]
            rest = (gain / weight, ids[2 * node + 1], ids[2 * node + 2], (feature, [float(edges[feature][edge])], -1))
        else:
            rest = (-1.0, -1, -1, (-1, [], -1))
        rows.append((number, common + rest))
    return rows


def _load(spark: SparkSession, classifier: GBTClassifier, rows: list[tuple], weights: list[float], n_features: int) -> GBTClassificationModel:
    """The trees as an MLlib model, by way of its file format."""
    def metadata(kind: str, uid: str, **more) -> str:
        return json.dumps({
            "class": f"org.apache.spark.ml.{kind}", "timestamp": int(time.time() * 1000), "sparkVersion": spark.version,
            "uid": uid, "paramMap": {}, "defaultParamMap": {}, **more,
        })

    settings = {param.name: value for param, value in classifier.extractParamMap().items()}
    whole = metadata("classification.GBTClassificationModel", classifier.uid, paramMap=settings, numFeatures=n_features, numTrees=len(weights))
    trees = [(i, metadata("regression.DecisionTreeRegressionModel", f"{classifier.uid}_{i}"), w) for i, w in enumerate(weights)]
    path = new_work_dir(spark, "trees")
    try:
        spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
        spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(rows, NODES_SCHEMA).coalesce(1).write.parquet(f"{path}/data")
        return GBTClassificationModel.load(path)
    finally:
        drop_folder(spark, path)


def fit_boosted_trees(df: DataFrame, features: Sequence[str], classifier: GBTClassifier, fits_at_once: int = 1) -> GBTClassificationModel:
    """Fit ``classifier``'s trees on the columns ``features`` and its label and weight columns.

    Of its settings, depth, step size, number of trees, bins, seed and the shares of rows (per
    tree) and features (per node) apply.  ``fits_at_once`` tells how many fits share the cores.
    """
    max_bins, depth, step = classifier.getMaxBins(), classifier.getMaxDepth(), classifier.getStepSize()
    seed, subsample = classifier.getSeed(), classifier.getSubsamplingRate()
    if max_bins > 256:
        raise ValueError("a feature can have at most 256 ranges")
    n_drawn = math.ceil(float(classifier.getFeatureSubsetStrategy()) * len(features))
    data = df.select(*(F.col(c).cast("double").alias(c) for c in (*features, classifier.getLabelCol(), classifier.getWeightCol())))
    n_rows, edges = feature_edges(data, features, max_bins)
    draws = np.random.default_rng(seed)
    blocks = row_blocks(data, edges, n_rows, fits_at_once).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    stored, new, rows, weights = None, [], [], []
    try:
        for number in range(classifier.getMaxIter()):
            splits, found, stats, nodes = {}, {}, {}, [0]
            for _ in range(depth):
                drawn = {node: np.sort(draws.choice(len(features), n_drawn, replace=False)) for node in nodes}
                used = sorted({int(f) for chosen in drawn.values() for f in chosen})
                settings = (list(new), dict(splits), nodes, used, max_bins, (seed, number), subsample)
                parts = blocks.mapPartitions(lambda part, settings=settings: [level_sums(part, *settings)]).collect()
                if stored is not None:
                    stored.unpersist()
                    stored = None
                sums, below = np.sum(parts, axis=0), []
                for i, node in enumerate(nodes):
                    mine = np.searchsorted(used, drawn[node])
                    by_weight, by_residual = sums[0, mine, i], sums[1, mine, i]
                    stats[node] = (by_weight[0].sum(), by_residual[0].sum())
                    best = best_split(by_weight, by_residual)
                    if best is None:
                        continue
                    gain, feature, edge = best
                    left = (by_weight[feature, : edge + 1].sum(), by_residual[feature, : edge + 1].sum())
                    right = (by_weight[feature, edge + 1 :].sum(), by_residual[feature, edge + 1 :].sum())
                    stats[2 * node + 1], stats[2 * node + 2] = left, right
                    found[node] = (gain, int(drawn[node][feature]), edge)
                    splits[node] = found[node][1:]
                    below += [2 * node + 1, 2 * node + 2]
                nodes = below
                if not nodes:
                    break
            weight = step if number else 1.0
            outputs = np.zeros(max(stats) + 1)
            for node, (total, residual) in stats.items():
                outputs[node] = weight * residual / total if total else 0.0
            stats = {node: (float(total), float(residual)) for node, (total, residual) in stats.items()}
            rows += _node_rows(number, stats, found, edges)
            weights.append(weight)
            new.append((splits, outputs))
            if len(new) == STORE_EVERY:
                stored = blocks
                blocks = stored.map(lambda block, trees=new: add_trees(block, trees)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
                new = []
    finally:
        for kept in (stored, blocks):
            if kept is not None:
                kept.unpersist()
    return _load(df.sparkSession, classifier, rows, weights, len(features))
