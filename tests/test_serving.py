import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from creditloop.config import RISK_FEATURES, TreeParams
from creditloop.functions.timeutil import parse_run_date
from creditloop.operators.registry import Registry
from creditloop.plans import retrain as rt
from creditloop.sources.sinks import read_log
from creditloop.streaming.scoring import start_scoring_stream

SCHEMA = "request_id string, received_at timestamp, endpoint string, body string"
GOOD = "{" + ", ".join(f'"{name}": {i + 1}' for i, name in enumerate(RISK_FEATURES)) + "}"


@pytest.fixture(scope="module")
def registry(spark, small, tmp_path_factory):
    registry = Registry(spark, str(tmp_path_factory.mktemp("serving") / "registry"))
    rt.retrain(spark.read.parquet(f"{small}/loan_history.parquet"), registry, dt.date(2026, 1, 1), params=TreeParams(n_estimators=2))
    return registry


def request(key, day, body=GOOD):
    """A made-up scoring request."""
    return key, dt.datetime(2025, 6, day), "single", body


def test_stream_serves_late_requests(spark, registry, scratch):
    source, log = f"{scratch}/requests", f"{scratch}/log"
    query = None
    for i, rows in enumerate([[request("new", 28)], [request("later", 29)], [request("late", 1), request("new", 29)]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query, _ = start_scoring_stream(spark, source, registry, log, f"{scratch}/rejected", f"{scratch}/checkpoint")
        query.awaitTermination()
    assert sorted(r["request_id"] for r in read_log(spark, log).collect()) == ["late", "later", "new"]


def test_stream_keeps_decided_ids_without_reading_the_log(spark, registry, scratch):
    source, checkpoint = f"{scratch}/requests", f"{scratch}/checkpoint"
    logged = []
    # Each run writes to a log of its own, so only the stream's state can tell what is decided.
    for i, rows in enumerate([[request("a", 5), request("a", 3), request("bad", 1, "{}")], [request("a", 1), request("bad", 2), request("b", 2)]]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        query, _ = start_scoring_stream(spark, source, registry, f"{scratch}/log{i}", f"{scratch}/rejected{i}", checkpoint)
        query.awaitTermination()
        logged.append(sorted((r["request_id"], r["ts"].day) for r in read_log(spark, f"{scratch}/log{i}").collect()))
    assert logged == [[("a", 3)], [("b", 2)]]


def test_replayed_micro_batch_adds_nothing(spark, registry, scratch):
    source, log = f"{scratch}/requests", f"{scratch}/log"
    spark.createDataFrame([request("a", 5), request("b", 3)], SCHEMA).coalesce(1).write.parquet(source)

    def fail(batch_id, cache):
        raise RuntimeError("stopped before the micro-batch was committed")

    query, _ = start_scoring_stream(spark, source, registry, log, f"{scratch}/rejected", f"{scratch}/checkpoint", on_batch_end=fail)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert read_log(spark, log).count() == 2
    query, _ = start_scoring_stream(spark, source, registry, log, f"{scratch}/rejected", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert sorted(r["request_id"] for r in read_log(spark, log).collect()) == ["a", "b"]


def test_failed_cutoff_is_recorded(spark, small, scratch):
    registry = Registry(spark, f"{scratch}/registry")
    history = spark.read.parquet(f"{small}/loan_history.parquet")
    cutoffs = [dt.date(2020, 1, 1), dt.date(2026, 1, 1)]
    rows = rt.walk_forward(history, registry, cutoffs, TreeParams(n_estimators=2)).collect()
    assert [r["status"] for r in rows] == ["failed", "promoted_to_production"]
    assert rows[0]["run_id"] is None and rows[0]["train_size"] == 0
    assert registry.runs().count() == 2


def test_run_dates_need_four_digit_years():
    today = dt.date(2026, 2, 3)
    assert parse_run_date("26-5-1", today) == parse_run_date("2026-02-30", today) == today
    assert parse_run_date("2026-05-01", today) == dt.date(2026, 5, 1)
