"""Feature columns in long form: one row per (row, feature) value.

Drift and scaling work feature by feature; the long form lets one aggregation
handle every feature, however many there are, in a single pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloop.config import RISK_SPEC, FeatureSpec


def single_precision(c: Column) -> Column:
    """Round to float32 and widen back to DOUBLE; NaN becomes NULL."""
    f = c.cast("float").cast("double")
    return F.when(~F.isnan(f), f)


def to_long(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Unpivot ``features`` into ``(keep..., position, feature, value)``.

    ``value`` is rounded to single precision; NULL and NaN values give NULL.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(name).alias("feature"),
                single_precision(F.col(name)).alias(value),
            )
            for i, name in enumerate(features)
        ]
    )
    return df.select(*keep, F.inline(cells))


def tally(long: DataFrame) -> DataFrame:
    """Each long-form value, null or not, as a count of one: input for binning."""
    return long.withColumn("cnt", F.lit(1).cast("long"))


def value_counts(long: DataFrame, keys: Sequence[str] = (), value: str = "value") -> DataFrame:
    """Count non-null values: one row per (keys, position, feature, value) with ``cnt``.

    Partial aggregation before the shuffle collapses repeated values, so a hot
    value costs one row per task, not one per occurrence.
    """
    return (
        long.where(F.col(value).isNotNull())
        .groupBy(*keys, "position", "feature", value)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def signature_frame(history: DataFrame, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Model inputs: every column but id, label and date, in table order, typed float."""
    skip = {spec.id, spec.label, spec.time}
    names = [c for c in history.columns if c not in skip]
    return history.sparkSession.createDataFrame(
        [(i, n, "float") for i, n in enumerate(names)], "position int, name string, type string"
    )
