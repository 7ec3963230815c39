"""Seeded resampling of the training table.

Draws come from hashes of (seed, key), so the same seed gives the same rows
whatever the partitioning.  Sampling with replacement numbers the source rows
densely (0..N-1) and joins each draw to the row it picked; neither side is
collected, and no key is hot because picks are uniform.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.config import RISK_SPEC, FeatureSpec
from creditloop.functions.draws import bernoulli, choice
from creditloop.operators.ordering import positions


def scaled_size(base: int, n_rows: int, base_rows: int = 106_990) -> int:
    """round(base * n_rows / base_rows), at least 1.

    ``base`` draws were sized for a training table of ``base_rows`` rows (the mock
    later year); the sample keeps that proportion for any table size.
    """
    return max(1, int((base * n_rows) / base_rows + 0.5))


def sample_with_replacement(
    rows: DataFrame, n: int, seed: int, salt: str, spec: FeatureSpec = RISK_SPEC, n_rows: int | None = None
) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement; ``draw_id`` runs 0..n-1."""
    spark = rows.sparkSession
    size = rows.count() if n_rows is None else n_rows
    if size == 0 or n == 0:
        return spark.createDataFrame([], rows.schema).withColumn("draw_id", F.lit(0).cast("long")).select(
            "draw_id", *rows.columns
        )
    numbered = positions(rows, [spec.id], name="_pick", n_rows=size)
    draws = spark.range(n).select(
        F.col("id").alias("draw_id"), choice(seed, salt, size, F.col("id")).alias("_pick")
    )
    return draws.join(numbered, "_pick").select("draw_id", *rows.columns)


def bootstrap(history: DataFrame, seed: int = 42, base: int = 87_000) -> DataFrame:
    n_rows = history.count()
    return sample_with_replacement(history, scaled_size(base, n_rows), seed, "bootstrap", n_rows=n_rows)


def oversample_cohort(history: DataFrame, seed: int = 42, base: int = 20_000, max_age_days: int = 9855) -> DataFrame:
    n_rows = history.count()
    cohort = history.where(F.col("age_days") < max_age_days)
    return sample_with_replacement(cohort, scaled_size(base, n_rows), seed, "cohort")


def mock_year(
    base: DataFrame, seed: int = 42, first: dt.date = dt.date(2025, 1, 1), last: dt.date = dt.date(2026, 4, 30), spec: FeatureSpec = RISK_SPEC
) -> DataFrame:
    """The base rows and a resampled later year, with a wave of young applicants of whom half default.

    ``origin`` tells base, resampled and young rows apart, and ``source_index`` names the base
    row that each one is or copies.  Rows are numbered anew by date.
    """
    days = (last - first).days + 1
    plain = base.select("*", F.lit("base").alias("origin"), F.col(spec.id).alias("draw_id"))
    added = {"resampled": bootstrap(base, seed), "young": oversample_cohort(base, seed)}
    for origin, drawn in added.items():
        dated = drawn.withColumn(spec.time, F.date_add(F.lit(first), choice(seed, f"{origin} dates", days, F.col("draw_id")).cast("int")))
        if origin == "young":
            dated = dated.withColumn(spec.label, bernoulli(seed, "young labels", 0.5, F.col("draw_id")))
        plain = plain.unionByName(dated.withColumn("origin", F.lit(origin)))
    renamed = plain.withColumnRenamed(spec.id, "source_index")
    numbered = positions(renamed, [spec.time, "origin", "draw_id"], name=spec.id)
    return numbered.select(*base.columns, "origin", "source_index")


def relabel(history: DataFrame, p: float = 0.5, seed: int = 42, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Replace every label with an independent Bernoulli(p) draw."""
    return history.withColumn(spec.label, bernoulli(seed, "relabel", p, F.col(spec.id)))


def redate(
    history: DataFrame,
    first: dt.date = dt.date(2025, 1, 1),
    last: dt.date = dt.date(2026, 4, 30),
    seed: int = 42,
    spec: FeatureSpec = RISK_SPEC,
) -> DataFrame:
    """Replace every date with a uniform draw over first..last (both included)."""
    days = (last - first).days + 1
    return history.withColumn(
        spec.time, F.date_add(F.lit(first), choice(seed, "dates", days, F.col(spec.id)).cast("int"))
    )
