import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloop.operators import ordering
from creditloop.operators.ordering import cumulative_by_value, positions


def _skewed(spark):
    # One date holds a third of the rows, to exercise a hot key.
    rows = [(i, "2024-01-01" if i % 3 == 0 else f"2024-01-{1 + i % 28:02d}", i % 2) for i in range(3000)]
    return spark.createDataFrame(rows, "row_index long, d string, label int").withColumn("d", F.to_date("d"))


@pytest.mark.parametrize("ranges", [None, 7])
def test_positions_match_row_number(spark, ranges):
    df = _skewed(spark)
    got = positions(df, ["d", "row_index"], ranges=ranges)
    ref = df.withColumn("ref", F.row_number().over(Window.orderBy("d", "row_index")) - 1)
    j = got.join(ref.select("row_index", "ref"), "row_index")
    assert j.count() == 3000
    assert j.where("position != ref").count() == 0


def test_positions_within_groups(spark):
    df = _skewed(spark)
    got = positions(df, ["d", "row_index"], ["label"], name="r", ranges=5)
    ref = df.withColumn("ref", F.row_number().over(Window.partitionBy("label").orderBy("d", "row_index")) - 1)
    assert got.join(ref.select("row_index", "ref"), "row_index").where("r != ref").count() == 0


def test_positions_do_not_depend_on_partitioning(spark):
    df = _skewed(spark)
    a = positions(df.repartition(1), ["d", "row_index"], ranges=3).select("row_index", "position")
    b = positions(df.repartition(13), ["d", "row_index"], ranges=11).select("row_index", "position")
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("ranges", [None, 4])
def test_cumulative_by_value(spark, ranges):
    pdf = pd.DataFrame({"g": ["a"] * 50 + ["b"] * 30, "v": list(range(50)) + list(range(0, 60, 2)), "c": [1, 2] * 40})
    df = spark.createDataFrame(pdf)
    got = cumulative_by_value(df, ["g"], "v", ["c"], ranges=ranges)
    got = got.toPandas().sort_values(["g", "v"])
    exp = pdf.sort_values(["g", "v"]).groupby("g")["c"].cumsum()
    assert list(got["cum_c"]) == list(exp)
    desc = cumulative_by_value(df, ["g"], "v", ["c"], descending=True, ranges=ranges)
    desc = desc.toPandas().sort_values(["g", "v"])
    exp_desc = pdf.sort_values(["g", "v"], ascending=[True, False]).groupby("g")["c"].cumsum()
    assert list(desc.sort_values(["g", "v"], ascending=[True, False])["cum_c"]) == list(exp_desc)


def test_positions_of_null_groups_and_ranges_of_constant_size(spark, monkeypatch):
    rows = [(None if i % 5 == 0 else i % 5, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, i long")
    monkeypatch.setattr(ordering, "RANGE_ROWS", 16)
    got = {r["i"]: r["position"] for r in positions(df, ["i"], ["g"]).collect()}
    assert got == {i: i // 5 for _, i in rows}
    largest = ordering._in_ranges(df, ["i"], None, None).groupBy("__range").count().agg(F.max("count")).first()[0]
    assert largest <= 48
