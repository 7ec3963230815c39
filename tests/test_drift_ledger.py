"""Daily verdicts from stored counts against a full recount."""

import datetime as dt

from pyspark.sql import functions as F

from creditloop.plans.drift import drift_backfill_frames
from creditloop.plans.drift_ledger import DriftLedger
from creditloop.sources.sinks import append_log
from creditloop.streaming.drift import LOG_SCHEMA

CUTOFF = dt.date(2026, 2, 1)


def test_counts_of_new_files_equal_a_recount(spark, medium, scratch):
    history = spark.read.parquet(f"{medium}/loan_history.parquet")
    log = spark.read.parquet(f"{medium}/prediction_log.parquet").where(F.col("ts") >= "2026-01-20").coalesce(2).persist()
    path, ledger = f"{scratch}/log", DriftLedger(spark, f"{scratch}/ledger", CUTOFF)
    ledger.start(history)

    def run(rows, name):
        append_log(rows, path, delivery=name)
        return ledger.take_in(path, LOG_SCHEMA)

    late = F.pmod(F.col("log_id"), F.lit(10)) == 0
    march = F.col("ts") < "2026-03-01"
    assert run(log.where(march & ~late), "february") > 0
    assert ledger.take_in(path, LOG_SCHEMA) == 0
    before = ledger.verdicts(path, LOG_SCHEMA).collect()
    assert before and max(r["day"] for r in before) < dt.date(2026, 3, 1)
    assert run(log.where(~march & ~late), "later") > 0
    assert run(log.where(late), "late rows") > 0
    # The same delivery again replaces its files; they count once.
    assert run(log.where(late), "late rows") > 0
    found = ledger.verdicts(path, LOG_SCHEMA).orderBy("day").collect()
    assert found == drift_backfill_frames(history, log, CUTOFF).orderBy("day").collect()
    assert found[-1]["n_recent"] == log.where(F.col("ts") >= "2026-02-01").count()
