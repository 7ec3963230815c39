"""Streaming jobs over a data folder, run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloop.config import MODEL_NAME
from creditloop.operators.registry import Registry
from creditloop.plans import retrain as rt
from creditloop.plans.drift import production_cutoff
from creditloop.session import new_work_dir
from creditloop.sources import tables as tb
from creditloop.streaming.drift import read_report, start_drift_stream
from creditloop.streaming.scoring import read_log, start_scoring_stream


def stream_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative drift report maintained from the prediction log read as a stream."""
    work = new_work_dir(spark, "stream-drift")
    events = tb.read_table(spark, folder, tb.ALIAS_EVENTS)
    runs = tb.read_table(spark, folder, tb.MODEL_RUNS)
    q = start_drift_stream(
        spark,
        tb.read_table(spark, folder, tb.LOAN_HISTORY),
        tb.table_path(folder, tb.PREDICTION_LOG),
        production_cutoff(events, runs),
        f"{work}/report",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return read_report(spark, f"{work}/report")


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request table read as a stream with the production model; return the log."""
    work = new_work_dir(spark, "stream-score")
    registry = Registry(spark, f"{work}/registry")
    rt.retrain(tb.read_table(spark, folder, tb.LOAN_HISTORY), registry, rt.DEFAULT_RUN_DATE)
    q, _ = start_scoring_stream(
        spark,
        tb.table_path(folder, tb.SCORE_REQUESTS),
        registry,
        f"{work}/prediction_log",
        f"{work}/rejected",
        f"{work}/checkpoint",
        MODEL_NAME,
    )
    q.awaitTermination()
    return read_log(spark, f"{work}/prediction_log")
