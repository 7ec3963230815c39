"""Boosted-tree training and scoring.

A model bundle is a ``PipelineModel`` of three stages: the fitted scaler (a
SQL stage that casts to single precision and standardises), a vector
assembler in signature order, and a gradient-boosted tree classifier with
logistic loss.  Saving and loading the pipeline keeps scores bit-identical.
``boosting`` fits the trees on the executors; only sums and trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.config import TreeParams
from creditloop.operators.boosting import fit_boosted_trees
from creditloop.operators.scaling import Scaler

SCALED_SUFFIX = "__scaled"
WEIGHT = "_weight"


def with_class_weight(df: DataFrame, label: str, positive_weight: float) -> DataFrame:
    """Positive rows weigh ``positive_weight``, negatives 1."""
    return df.withColumn(WEIGHT, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))


def classifier_of(label: str, params: TreeParams) -> GBTClassifier:
    return (
        GBTClassifier(
            featuresCol="_features",
            labelCol=label,
            weightCol=WEIGHT,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            maxIter=params.n_estimators,
            subsamplingRate=params.subsample,
            featureSubsetStrategy=str(params.colsample),
            maxBins=params.max_bins,
            seed=params.seed,
            lossType="logistic",
            predictionCol="_prediction",
        )
        .setRawPredictionCol("_raw")
        .setProbabilityCol("_probability")
    )


def fit(train: DataFrame, scaler: Scaler | None, features: Sequence[str], label: str,
        params: TreeParams, positive_weight: float, fits_at_once: int = 1) -> PipelineModel:
    """Fit the pipeline on ``train`` (unscaled features and a 0/1 label), as one of ``fits_at_once`` that run together."""
    data = with_class_weight(
        train.select(*features, F.col(label).cast("double").alias(label)), label, positive_weight
    )
    stages = []
    inputs = list(features)
    if scaler is not None:
        stages.append(SQLTransformer(statement=scaler.sql(SCALED_SUFFIX)))
        data = stages[0].transform(data)
        inputs = [f + SCALED_SUFFIX for f in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="error"))
    stages.append(fit_boosted_trees(data, inputs, classifier_of(label, params), fits_at_once))
    return PipelineModel(stages=stages)


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Add ``out``: the probability of label 1, in [0, 1]; no threshold is applied."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("_probability"))[1]
    keep = [c for c in df.columns]
    return scored.select(*keep, prob.alias(out))


def tree_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def feature_importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[int, str, float]]:
    """Share of split gain per feature, summing to 1 (all 0 when the model has no split)."""
    imp = tree_stage(model).featureImportances.toArray()
    total = float(sum(imp))
    return [(i, f, (float(imp[i]) / total) if total > 0 else 0.0) for i, f in enumerate(features)]


@dataclass(frozen=True)
class Bundle:
    """A fitted model with everything needed to serve it."""

    model: PipelineModel
    features: tuple[str, ...]
    version: int | None
    cutoff: str | None
    run_id: str | None
