"""Standard scaling fitted on the train split: mean and population deviation.

Values are taken as single-precision floats (the model's input type).  A
constant feature gets scale 1.0.  The fitted scaler is a handful of numbers per
feature, so it is kept on the driver and applied as column expressions; it is
saved with the model as a SQL stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloop.operators.features import single_precision


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def column(self, name: str, source: Column | None = None) -> Column:
        i = self.features.index(name)
        src = (source if source is not None else F.col(name)).cast("float").cast("double")
        return (src - F.lit(self.means[i])) / F.lit(self.scales[i])

    def sql(self, suffix: str = "") -> str:
        """A SELECT over ``__THIS__`` that replaces each feature by its scaled value."""
        parts = [
            f"(CAST(CAST(`{f}` AS FLOAT) AS DOUBLE) - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS `{f}{suffix}`"
            for f, m, s in zip(self.features, self.means, self.scales)
        ]
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def scaler_stats(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature: position, feature, mean and scale over ``train``."""
    cells = []
    for i, name in enumerate(features):
        value = single_precision(F.col(name))
        cells.append(
            F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("_sd"))
        )
    agg = train.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))
    scale = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd"))
    return agg.select("position", "feature", "mean", scale.alias("scale"))


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit on ``train`` with one aggregation; the result is 2 numbers per feature."""
    rows = {r["feature"]: r for r in scaler_stats(train, features).collect()}
    return Scaler(
        tuple(features),
        tuple(float(rows[f]["mean"]) for f in features),
        tuple(float(rows[f]["scale"]) for f in features),
    )


def apply_scaler(df: DataFrame, scaler: Scaler, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, *[scaler.column(f).alias(f) for f in scaler.features])
