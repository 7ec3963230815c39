"""Fitted trees as a table of nodes, and as column expressions.

A saved boosted-tree model holds one row per node.  ``feature_gains`` reads from it how much each feature's splits lower the fitting error.  ``score_columns`` turns the trees into
conditions on columns, so that one scan can score rows with several versions at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def read_nodes(spark: SparkSession, pipeline_path: str) -> DataFrame:
    """The nodes of a saved pipeline's boosted trees.

    One row per node: ``tree``, its ``weight`` in the sum, ``node``, ``value``, and for
    splits ``feature`` (its position), ``threshold``, ``left``, ``right`` (nodes of values up
    to the threshold and above) and ``gain``: by how much the split lowers the squared
    error, summed over the weighted training rows that reach it.  Leaves have null there.
    """
    stage = f"{pipeline_path}/stages/*_GBTClassifier_*"
    weights = spark.read.parquet(f"{stage}/treesMetadata").toDF("tree", "_metadata", "weight").select("tree", "weight")
    node = F.col("nodeData")
    split = node["leftChild"] >= 0

    def of_split(value: Column) -> Column:
        return F.when(split, value)

    nodes = spark.read.parquet(f"{stage}/data").select(
        F.col("treeID").alias("tree"),
        node["id"].alias("node"),
        node["prediction"].alias("value"),
        of_split(node["split"]["featureIndex"]).alias("feature"),
        of_split(F.get(node["split"]["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        of_split(node["leftChild"]).alias("left"),
        of_split(node["rightChild"]).alias("right"),
        of_split(node["gain"] * F.get(node["impurityStats"], 0)).alias("gain"),
    )
    return nodes.join(weights, "tree")


def feature_gains(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """``position``, ``feature``, ``n_splits``, ``average_gain`` and ``importance`` of every feature.

    Every split counts once, whatever its tree's weight.  ``importance`` is the share of a
    feature's average gain in the sum over all features, or 0 if nothing was split.
    """
    names = nodes.sparkSession.createDataFrame(list(enumerate(features)), "position int, feature string")
    found = nodes.where("feature is not null").groupBy(F.col("feature").alias("position")).agg(F.count("*").alias("n"), F.avg("gain").alias("gain"))
    every = names.join(found, "position", "left").select(
        "position", "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n_splits"), F.coalesce("gain", F.lit(0.0)).alias("average_gain")
    )
    total = every.agg(F.sum("average_gain").alias("_total"))
    share = F.when(F.col("_total") > 0, F.col("average_gain") / F.col("_total")).otherwise(0.0)
    return every.crossJoin(F.broadcast(total)).withColumn("importance", share).drop("_total")


def _value(node: Row, nodes: dict[int, Row], inputs: Sequence[str]) -> str:
    if node["feature"] is None:
        return f"{node['value']!r}D"
    left, right = (_value(nodes[node[side]], nodes, inputs) for side in ("left", "right"))
    return f"IF({inputs[node['feature']]} <= {node['threshold']!r}D, {left}, {right})"


def score_column(nodes: Sequence[Row], inputs: Sequence[str]) -> Column:
    """The probability of label 1 by the trees, from SQL names of their inputs in signature order."""
    trees: dict[int, dict[int, Row]] = {}
    weights = {}
    for node in nodes:
        trees.setdefault(node["tree"], {})[node["node"]] = node
        weights[node["tree"]] = node["weight"]
    margin = " + ".join(f"{weights[t]!r}D * {_value(trees[t][0], trees[t], inputs)}" for t in sorted(trees))
    return 1 / (1 + F.exp(-2 * F.expr(f"({margin})")))


def score_versions(df: DataFrame, versions: Mapping[str, tuple[PipelineModel, DataFrame]]) -> DataFrame:
    """Add a column of scores per version, all in one scan and without MLlib's row-by-row prediction.

    ``versions`` maps column names to a pipeline, of which the scaler is used, and its nodes.
    """
    # The JVM never compiles methods of more than 8,000 bytes; with this limit Spark splits them.
    df.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    for name, (model, nodes) in versions.items():
        *scaler, assembler, _ = model.stages
        scaled = scaler[0].transform(df) if scaler else df
        inputs = [f"`{column}`" for column in assembler.getInputCols()]
        df = scaled.withColumn(name, score_column(nodes.collect(), inputs)).select(*df.columns, name)
    return df
