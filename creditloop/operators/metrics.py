"""Model evaluation: average precision, two-sample t-test, promotion rule.

Average precision is step-wise: rows are grouped by distinct score, highest
first; with ``pos`` positives in a group and ``TP`` positives and ``N`` rows in
it and all higher groups, AP = sum(pos * TP / N) / total positives (0 with no
positives).  Scores are first reduced to one row per (group, score), and the
running sums use range buckets, so no task holds a whole model's holdout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.config import NOT_PROMOTED, PROMOTED
from creditloop.functions.stats import t_test_p_value
from creditloop.operators.ordering import cumulative_by_value
from creditloop.session import materialize


def average_precision(
    scored: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """``(keys..., n, n_positive, average_precision)`` per group of ``keys``."""
    steps = materialize(
        scored.groupBy(*keys, score).agg(F.count(F.lit(1)).alias("_rows"), F.sum(F.col(label).cast("long")).alias("_pos"))
    )
    cum = cumulative_by_value(steps, keys, score, ["_rows", "_pos"], descending=True)
    term = F.col("_pos").cast("double") * F.col("cum__pos") / F.col("cum__rows")
    agg = cum.groupBy(*keys).agg(
        F.sum("_rows").alias("n"), F.sum("_pos").alias("n_positive"), F.sum(term).alias("_s")
    )
    ap = F.when(F.col("n_positive") > 0, F.col("_s") / F.col("n_positive")).otherwise(F.lit(0.0))
    return agg.select(
        *keys, F.col("n").cast("long"), F.col("n_positive").cast("long"), ap.alias("average_precision")
    )


def comparison_text(a, b):
    """``'a vs b'`` with four decimals each; NULL when ``b`` is NULL."""
    return F.when(b.isNotNull(), F.format_string("%.4f vs %.4f", a, b))


def compare(ap: DataFrame, run: str = "run_id", model: str = "model") -> DataFrame:
    """One row per run: candidate_ap, production_ap and the comparison text."""
    wide = ap.groupBy(run).agg(
        F.max(F.when(F.col(model) == "candidate", F.col("average_precision"))).alias("candidate_ap"),
        F.max(F.when(F.col(model) == "production", F.col("average_precision"))).alias("production_ap"),
    )
    return wide.select(
        run, "candidate_ap", "production_ap",
        comparison_text(F.col("candidate_ap"), F.col("production_ap")).alias("comparison_result"),
    )


def t_test(scored: DataFrame, run: str = "run_id", model: str = "model", score: str = "score") -> DataFrame:
    """Pooled-variance two-sample t-test, candidate against production, per run."""
    stats = scored.groupBy(run).agg(
        F.count(F.when(F.col(model) == "candidate", 1)).alias("n1"),
        F.count(F.when(F.col(model) == "production", 1)).alias("n2"),
        F.avg(F.when(F.col(model) == "candidate", F.col(score))).alias("m1"),
        F.avg(F.when(F.col(model) == "production", F.col(score))).alias("m2"),
        F.var_samp(F.when(F.col(model) == "candidate", F.col(score))).alias("v1"),
        F.var_samp(F.when(F.col(model) == "production", F.col(score))).alias("v2"),
    ).where((F.col("n1") > 0) & (F.col("n2") > 0))
    df = F.col("n1") + F.col("n2") - 2
    v1 = F.coalesce(F.col("v1"), F.lit(0.0))
    v2 = F.coalesce(F.col("v2"), F.lit(0.0))
    s2p = ((F.col("n1") - 1) * v1 + (F.col("n2") - 1) * v2) / df
    ok = (df >= 1) & (s2p > 0)
    t = F.when(ok, (F.col("m1") - F.col("m2")) / F.sqrt(s2p * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2"))))
    out = stats.select(
        run,
        F.col("n1").cast("long").alias("n_candidate"),
        F.col("n2").cast("long").alias("n_production"),
        df.cast("long").alias("df"),
        t.alias("t_statistic"),
    )
    return out.withColumn("p_value", F.when(F.col("t_statistic").isNotNull(), t_test_p_value(F.col("t_statistic"), F.col("df"))))


def promotion(comparison: DataFrame, tests: DataFrame, run: str = "run_id") -> DataFrame:
    """Promote when there is no live model or the candidate's AP is strictly higher."""
    promote = F.col("production_ap").isNull() | (F.col("candidate_ap") > F.col("production_ap"))
    j = comparison.join(tests.select(run, "p_value"), run, "left")
    significant = F.when(promote & F.col("production_ap").isNotNull() & F.col("p_value").isNotNull(), F.col("p_value") < 0.05)
    return j.select(
        run,
        "candidate_ap",
        "production_ap",
        "comparison_result",
        promote.alias("promote"),
        F.when(promote, PROMOTED).otherwise(NOT_PROMOTED).alias("status"),
        F.when(promote & F.col("production_ap").isNotNull(), F.col("p_value")).alias("p_value"),
        significant.alias("stat_significance"),
    )
