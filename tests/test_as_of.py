"""States valid at a time, against a search through the whole history. All events are made up for the test."""

import datetime as dt
import random
from creditloop.plans.log_jobs import audit_versions

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def test_audit_before_the_first_promotion_and_after_a_delete(spark):
    at = [T0 + dt.timedelta(hours=h) for h in range(6)]
    events = spark.createDataFrame(
        [("risk-model", "production", 1, 1, at[1], "set"), ("risk-model", "production", 1, 2, at[3], "delete"), ("other", "production", 9, 3, at[0], "set")],
        "model_name string, alias string, version int, seq long, set_at timestamp, action string",
    )
    runs = spark.createDataFrame([("risk-model", 1, dt.date(2019, 12, 1)), ("risk-model", None, dt.date(2020, 1, 1))], "model_name string, version int, cutoff date")
    log = spark.createDataFrame([(t, "1") for t in at], "ts timestamp, model_version string")
    got = {(r["live_version"], r["in_production"]): (r["live_cutoff"], r["n_rows"]) for r in audit_versions(log, events, runs).collect()}
    assert got == {(None, False): (None, 4), (1, True): (dt.date(2019, 12, 1), 2)}
    assert audit_versions(log, events.limit(0), runs).collect()[0]["n_rows"] == 6
