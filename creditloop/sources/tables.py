"""Read the named tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Readers return lazy DataFrames, so filters and projections applied later are
pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOAN_TRAIN_RAW = "loan_train_raw"
LOAN_TEST_RAW = "loan_test_raw"
LOAN_SUBMISSION = "loan_submission"
LOAN_HISTORY = "loan_history"
SCORE_REQUESTS = "score_requests"
PREDICTION_LOG = "prediction_log"
HOLDOUT_SCORES = "holdout_scores"
MODEL_RUNS = "model_runs"
ALIAS_EVENTS = "alias_events"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
