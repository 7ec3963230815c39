"""The prediction log stored by date. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from creditloop.plans.drift import drift_report_frames, recent_log
from creditloop.sources.sinks import append_log, read_stored_log
from creditloop.streaming.drift import LOG_SCHEMA

UTC = dt.timezone.utc


def row(log_id, day, hour=12):
    return log_id, f"r{log_id % 3}", dt.datetime(2026, 1, day, hour, tzinfo=UTC), "1", 0.5, '{"client_income": 1}', "batch"


def files(spark, path):
    return {r[0] for r in read_stored_log(spark, path, LOG_SCHEMA).select(F.input_file_name()).distinct().collect()}


def test_deliveries_add_each_row_once_under_its_date(spark, scratch):
    path = f"{scratch}/log"

    def deliver(*rows, name=None):
        append_log(spark.createDataFrame(list(rows), LOG_SCHEMA), path, delivery=name)
        return sorted((r["log_id"], r["log_date"].day) for r in read_stored_log(spark, path, LOG_SCHEMA).collect())

    assert deliver(row(1, 1), row(2, 2, 0), row(2, 2, 0), name="a") == [(1, 1), (2, 2)]
    first_day = {f for f in files(spark, path) if "log_date=2026-01-01" in f}
    # A late row joins a stored date; rows that are stored already add nothing.
    assert deliver(row(3, 2, 23), row(2, 2, 0), row(4, 3)) == [(1, 1), (2, 2), (3, 2), (4, 3)]
    assert deliver(row(1, 1), row(2, 2, 0), name="a") == [(1, 1), (2, 2), (3, 2), (4, 3)]
    assert deliver(row(4, 3), row(3, 2, 23)) == [(1, 1), (2, 2), (3, 2), (4, 3)]
    assert deliver(row(5, 4)) == [(1, 1), (2, 2), (3, 2), (4, 3), (5, 4)]
    assert len(first_day) == 1
    between = read_stored_log(spark, path, LOG_SCHEMA, dt.date(2026, 1, 2), dt.date(2026, 1, 3))
    assert {r["log_id"] for r in between.collect()} == {2, 3, 4}


def test_untouched_dates_keep_their_files(spark, scratch):
    path = f"{scratch}/log"
    append_log(spark.createDataFrame([row(1, 1), row(2, 2)], LOG_SCHEMA), path)
    before = files(spark, path)
    append_log(spark.createDataFrame([row(3, 2), row(4, 3)], LOG_SCHEMA), path)
    assert before < files(spark, path)


def test_drift_jobs_read_only_the_days_they_need(spark, small, scratch):
    log = spark.read.parquet(f"{small}/prediction_log.parquet")
    append_log(log, f"{scratch}/log")
    stored = read_stored_log(spark, f"{scratch}/log", LOG_SCHEMA)
    cutoff = dt.date(2026, 2, 1)
    plan = recent_log(stored, cutoff)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    report = drift_report_frames(history, stored, cutoff)
    assert report.collect() == drift_report_frames(history, log, cutoff).collect()
