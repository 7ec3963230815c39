"""Registry views over a data folder's run and alias tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloop.operators import registry_views as rv
from creditloop.sources import tables as tb


def current_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """The version each alias points to now."""
    return rv.current_aliases(tb.read_table(spark, folder, tb.ALIAS_EVENTS))


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest registered version per model."""
    return rv.latest_versions(tb.read_table(spark, folder, tb.MODEL_RUNS), tb.read_table(spark, folder, tb.ALIAS_EVENTS))


def model_info(spark: SparkSession, folder: str) -> DataFrame:
    """Production version, its run and that run's data cutoff, per model."""
    return rv.model_info(tb.read_table(spark, folder, tb.ALIAS_EVENTS), tb.read_table(spark, folder, tb.MODEL_RUNS))


def production_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Intervals during which each version held the production alias."""
    return rv.production_timeline(
        tb.read_table(spark, folder, tb.ALIAS_EVENTS), tb.read_table(spark, folder, tb.MODEL_RUNS)
    )


# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
CURRENT_ALIASES_SQL = """
SELECT model_name, alias, version, seq, set_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, alias ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM alias_events)
) WHERE rn = 1 AND action = 'set'
"""

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, CAST(max(version) AS INTEGER) AS latest_version FROM (
  SELECT model_name, version FROM model_runs WHERE version IS NOT NULL
  UNION ALL SELECT model_name, version FROM alias_events
) GROUP BY model_name
"""

MODEL_INFO_SQL = """
WITH cur AS (""" + CURRENT_ALIASES_SQL + """),
runs AS (
  SELECT model_name, version, min(run_id) AS run_id FROM model_runs WHERE version IS NOT NULL GROUP BY 1, 2
)
SELECT c.model_name, c.version, r.run_id, m.cutoff AS data_cutoff_date
FROM cur c
LEFT JOIN runs r ON r.model_name = c.model_name AND r.version = c.version
LEFT JOIN model_runs m ON m.run_id = r.run_id
WHERE c.alias = 'production'
"""
