"""Edges from merged daily sketches against the ranks of the values themselves."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from creditloop.config import RISK_FEATURES
from creditloop.operators.quantiles import daily_sketches, sketch_edges

CUTOFFS = [dt.date(2024, 1, 31), dt.date(2025, 5, 1), dt.date(2026, 2, 1)]


def test_edges_of_every_cutoff_are_within_the_rank_error(spark, medium):
    history = spark.read.parquet(f"{medium}/loan_history.parquet")
    # Sketches of late rows are added beside those of the same days.
    late = F.pmod("row_index", F.lit(7)) == 0
    sketches = daily_sketches(history.where(~late), "app_date", RISK_FEATURES).unionByName(daily_sketches(history.where(late), "app_date", RISK_FEATURES))
    found = sketch_edges(sketches, CUTOFFS).toPandas()
    rows = pd.read_parquet(f"{medium}/loan_history.parquet")
    assert len(found) == len(CUTOFFS) * len(RISK_FEATURES) * 11
    for (cutoff, feature), edges in found.groupby(["cutoff", "feature"]):
        values = rows.loc[pd.to_datetime(rows["app_date"]) <= pd.Timestamp(cutoff), feature].to_numpy(np.float32)
        for k, edge, n in zip(edges["edge_index"], edges["edge"], edges["n"]):
            assert n == len(values)
            assert (values < edge).mean() - 0.01 <= k / 10 <= (values <= edge).mean() + 0.01, (cutoff, feature, k)


def test_nulls_and_days_after_the_cutoff(spark):
    rows = spark.createDataFrame([(dt.date(2025, 1, d), v) for d, v in [(1, None), (1, 5.0), (2, float("nan")), (3, 9.0)]], "day date, x double")
    sketches = daily_sketches(rows, "day", ["x"])
    found = {(r["cutoff"].day, r["edge_index"]): (r["edge"], r["n"]) for r in sketch_edges(sketches, [dt.date(2025, 1, 2), dt.date(2025, 1, 9)]).collect()}
    assert {found[2, k] for k in range(11)} == {(5.0, 1)}
    assert (found[9, 0], found[9, 10]) == ((5.0, 2), (9.0, 2))
