"""Evaluation of recorded holdout scores: AP, comparison, t-test, promotion, run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloop.config import PROMOTED
from creditloop.operators.metrics import average_precision as ap_op
from creditloop.operators.metrics import compare, promotion, t_test
from creditloop.session import new_work_dir
from creditloop.sources import tables as tb


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return tb.read_table(spark, folder, tb.HOLDOUT_SCORES)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Step-wise AP of each (run, model) pair's holdout scores."""
    return ap_op(_scores(spark, folder), ["run_id", "model"])


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate against live model AP per run, with the 'a vs b' text."""
    return compare(ap_op(_scores(spark, folder), ["run_id", "model"]))


def score_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled two-sample t-test of candidate against production scores per run."""
    return t_test(_scores(spark, folder))


def promotion_frame(scores: DataFrame) -> DataFrame:
    return promotion(compare(ap_op(scores, ["run_id", "model"])), t_test(scores))


def promotion_decision(spark: SparkSession, folder: str) -> DataFrame:
    """Promote when there is no live model or the candidate's AP is strictly higher."""
    return promotion_frame(_scores(spark, folder)).select(
        "run_id", "candidate_ap", "production_ap", "promote", "status", "stat_significance"
    )


def run_log_frame(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """Rebuild run records from holdout scores; promoted runs are numbered per model in cutoff order."""
    decided = promotion_frame(scores)
    test = scores.where(F.col("model") == "candidate").groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("test_size"),
        F.avg(F.col("label").cast("double")).alias("positive_class_ratio_test"),
    )
    base = runs.select("run_id", "model_name", "cutoff", "params", "train_size", "positive_class_ratio_train")
    j = base.join(decided, "run_id").join(test, "run_id", "left")
    w = Window.partitionBy("model_name", "_promoted").orderBy("cutoff", "run_id")
    j = j.withColumn("_promoted", F.col("status") == PROMOTED)
    version = F.when(F.col("_promoted"), F.row_number().over(w)).cast("int")
    return j.select(
        "run_id",
        "model_name",
        "cutoff",
        "params",
        F.col("train_size").cast("long"),
        F.coalesce("test_size", F.lit(0)).cast("long").alias("test_size"),
        "positive_class_ratio_train",
        "positive_class_ratio_test",
        F.col("candidate_ap").alias("average_precision"),
        F.col("production_ap").alias("production_average_precision"),
        "comparison_result",
        "p_value",
        "stat_significance",
        "status",
        version.alias("version"),
    )


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run records rebuilt from holdout scores, appended to a runs table."""
    out = run_log_frame(tb.read_table(spark, folder, tb.MODEL_RUNS), _scores(spark, folder))
    path = new_work_dir(spark, "runs")
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
AVERAGE_PRECISION_SQL = """
WITH g AS (
  SELECT run_id, model, score, count(*) AS rows, sum(label) AS pos
  FROM holdout_scores GROUP BY 1, 2, 3
), c AS (
  SELECT *, sum(rows) OVER w AS n_cum, sum(pos) OVER w AS tp_cum
  FROM g WINDOW w AS (PARTITION BY run_id, model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)
SELECT run_id, model, CAST(sum(rows) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_positive,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp_cum / n_cum) / sum(pos) ELSE 0.0 END AS average_precision
FROM c GROUP BY 1, 2
"""
