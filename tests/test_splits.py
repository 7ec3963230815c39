import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditloop.operators.scaling import fit_scaler, scaler_stats
from creditloop.operators.splits import GuardError, cutoff_profiles, stratified_folds, time_split


def _history(spark, n, start=dt.date(2024, 1, 1)):
    rows = [(i, i % 4 == 0 and 1 or 0, start + dt.timedelta(days=i // 3)) for i in range(n)]
    return spark.createDataFrame(rows, "row_index long, label int, app_date date")


def test_time_split_sizes(spark):
    s = time_split(_history(spark, 25), dt.date(2030, 1, 1)).toPandas().sort_values("position")
    assert (s["split"] == "test").sum() == 2 and (s["split"] == "train").sum() == 23
    assert list(s["position"]) == list(range(25))
    assert s[s.split == "test"]["position"].min() > s[s.split == "train"]["position"].max()
    with pytest.raises(GuardError):
        time_split(_history(spark, 9), dt.date(2030, 1, 1))


def test_cutoff_excludes_rows_on_the_day(spark):
    h = _history(spark, 30)
    s = time_split(h, dt.date(2024, 1, 5))
    assert s.agg(F.max("app_date")).first()[0] < dt.date(2024, 1, 5)


def test_folds_are_contiguous_and_balanced(spark):
    split = time_split(_history(spark, 200), dt.date(2030, 1, 1))
    f = stratified_folds(split).join(split.select("row_index", "position"), "row_index").toPandas()
    for label, g in f.groupby("label"):
        g = g.sort_values("position")
        assert list(g["fold"]) == sorted(g["fold"])
        sizes = g["fold"].value_counts()
        assert sizes.max() - sizes.min() <= 1


def test_cutoff_profiles_match_single_splits(spark):
    h = _history(spark, 300)
    cuts = [dt.date(2024, 1, 20), dt.date(2024, 2, 10), dt.date(2024, 3, 30)]
    prof = {r["cutoff"]: r for r in cutoff_profiles(h, cuts).collect()}
    for c in cuts:
        s = time_split(h, c).groupBy("split").agg(F.count("*").alias("n"), F.avg("label").alias("rate"))
        got = {r["split"]: r for r in s.collect()}
        assert prof[c]["train_size"] == got["train"]["n"] and prof[c]["test_size"] == got["test"]["n"]
        assert prof[c]["positive_class_ratio_test"] == pytest.approx(got["test"]["rate"])
        assert prof[c]["positive_class_ratio_train"] == pytest.approx(got["train"]["rate"])


def test_scaler_hand_cases(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a int, b int")
    s = fit_scaler(df, ["a", "b"])
    assert s.scales[0] == pytest.approx(0.816497, abs=1e-6) and s.scales[1] == 1.0
    out = df.select(s.column("a").alias("a"), s.column("b").alias("b")).orderBy("a").toPandas()
    assert list(out["a"].round(6)) == [-1.224745, 0.0, 1.224745]
    assert list(out["b"]) == [0.0, 0.0, 0.0]
    assert scaler_stats(df, ["a"]).first()["mean"] == 2.0
