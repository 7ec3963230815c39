"""Views over the model registry's append-only history.

``alias_events`` records every change of an alias (``set`` or ``delete``) with
an increasing ``seq``; ``runs`` records one row per training run, with the
version it registered when promoted.  The current state is always derived from
the history, never stored, so a writer only ever appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloop.config import PRODUCTION


def current_aliases(events: DataFrame) -> DataFrame:
    """The version each (model_name, alias) points to now: the greatest seq decides.

    A pair whose last event is a ``delete`` is unset and gives no row.
    """
    last = events.groupBy("model_name", "alias").agg(
        F.max_by(F.struct("version", "seq", "set_at", "action"), "seq").alias("e")
    )
    return last.where(F.col("e.action") == "set").select(
        "model_name",
        "alias",
        F.col("e.version").cast("int").alias("version"),
        F.col("e.seq").cast("long").alias("seq"),
        F.col("e.set_at").alias("set_at"),
    )


def latest_versions(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Greatest registered version per model, from run records and alias events."""
    registered = runs.where(F.col("version").isNotNull()).select("model_name", "version").unionByName(
        events.select("model_name", "version")
    )
    return registered.groupBy("model_name").agg(F.max(F.col("version").cast("int")).alias("latest_version"))


def _run_per_version(runs: DataFrame) -> DataFrame:
    """One run per (model_name, version); the smallest run_id wins if several claim it."""
    return (
        runs.where(F.col("version").isNotNull())
        .groupBy("model_name", F.col("version").cast("int").alias("version"))
        .agg(F.min_by(F.struct("run_id", "cutoff"), "run_id").alias("r"))
        .select("model_name", "version", F.col("r.run_id").alias("run_id"), F.col("r.cutoff").alias("cutoff"))
    )


def model_info(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model serving in production: version, the run that produced it and its cutoff."""
    prod = current_aliases(events).where(F.col("alias") == PRODUCTION).select("model_name", "version")
    return prod.join(_run_per_version(runs), ["model_name", "version"], "left").select(
        "model_name", "version", "run_id", F.col("cutoff").alias("data_cutoff_date")
    )


def target_steps(events: DataFrame) -> DataFrame:
    """Where the production alias points after each of its events: ``target`` is null after a ``delete``."""
    prod = events.where(F.col("alias") == PRODUCTION).dropDuplicates()
    return prod.select("seq", "set_at", F.when(F.col("action") == "set", F.col("version").cast("int")).alias("target"))


def production_timeline(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Intervals during which each version held the production alias.

    After each production event the alias points at ``version`` (a ``set``)
    or nowhere (a ``delete``).  An interval opens when that target changes to
    a version and closes at the next change.
    """
    prod = events.where(F.col("alias") == PRODUCTION).dropDuplicates()
    target = F.when(F.col("action") == "set", F.col("version").cast("int"))
    w = Window.partitionBy("model_name").orderBy("seq")
    steps = prod.select("model_name", "seq", "set_at", target.alias("target"))
    steps = steps.withColumn("_prev", F.lag("target").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    changes = steps.where(F.col("_first") | ~F.col("target").eqNullSafe(F.col("_prev")))
    changes = changes.withColumn("valid_to", F.lead("set_at").over(w))
    opened = changes.where(F.col("target").isNotNull()).select(
        "model_name", F.col("target").alias("version"), F.col("set_at").alias("valid_from"), "valid_to"
    )
    return opened.join(_run_per_version(runs), ["model_name", "version"], "left").select(
        "model_name", "version", "valid_from", "valid_to", "run_id", "cutoff"
    )
