"""Jobs on the prediction log as a table of its own: its days, and who scored what when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.config import MODEL_NAME
from creditloop.operators.as_of import as_of, intervals
from creditloop.operators.registry_views import target_steps
from creditloop.sources import tables as tb
from creditloop.sources.sinks import LOG_DATE, read_stored_log


def rows_by_date(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows, requests and first and last row of every date of a stored log."""
    return read_stored_log(spark, path, schema).groupBy(LOG_DATE).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("request_id").alias("n_requests"),
        F.min("log_id").alias("first_log_id"),
        F.max("log_id").alias("last_log_id"),
    )


def audit_versions(log: DataFrame, events: DataFrame, runs: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """Count log rows by the version in production at their time and the version that scored them."""
    live = intervals(target_steps(events.where(F.col("model_name") == model_name)), "set_at", "seq")
    cutoffs = runs.where((F.col("model_name") == model_name) & F.col("version").isNotNull()).groupBy("version").agg(F.max("cutoff").alias("live_cutoff"))
    pairs = (
        as_of(log.select("ts", "model_version"), "ts", live, ["target"])
        .groupBy(F.col("target").alias("live_version"), "model_version")
        .agg(F.count("*").alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    in_production = F.coalesce(F.col("model_version") == F.col("live_version").cast("string"), F.lit(False))
    return pairs.join(cutoffs, F.col("live_version") == F.col("version"), "left").select(
        "live_version", "live_cutoff", "model_version", in_production.alias("in_production"), "n_rows", "first_ts", "last_ts"
    )


def serving_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find scores of a model that wasn't in production at the time."""
    return audit_versions(
        tb.read_table(spark, folder, tb.PREDICTION_LOG), tb.read_table(spark, folder, tb.ALIAS_EVENTS), tb.read_table(spark, folder, tb.MODEL_RUNS)
    )


# The same audit in DuckDB's dialect: for every row, the event with the greatest seq up to its time.
SERVING_VERSION_AUDIT_SQL = """
WITH events AS (
  SELECT DISTINCT set_at, seq, action, version FROM alias_events WHERE model_name = 'risk-model' AND alias = 'production'
), times AS (
  SELECT DISTINCT ts FROM prediction_log
), live AS (
  SELECT t.ts, arg_max(CASE WHEN e.action = 'set' THEN e.version ELSE -1 END, e.seq) AS target
  FROM times t LEFT JOIN events e ON e.set_at <= t.ts GROUP BY t.ts
), cutoffs AS (
  SELECT version, max(cutoff) AS live_cutoff FROM model_runs WHERE model_name = 'risk-model' GROUP BY version
)
SELECT nullif(live.target, -1) AS live_version, any_value(c.live_cutoff) AS live_cutoff, p.model_version,
       coalesce(p.model_version = CAST(nullif(live.target, -1) AS VARCHAR), false) AS in_production,
       count(*) AS n_rows, min(p.ts) AS first_ts, max(p.ts) AS last_ts
FROM prediction_log p JOIN live USING (ts) LEFT JOIN cutoffs c ON c.version = nullif(live.target, -1)
GROUP BY nullif(live.target, -1), p.model_version
"""
