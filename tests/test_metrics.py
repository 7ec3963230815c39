import pytest
from pyspark.sql import functions as F

from creditloop.functions.stats import t_test_p_value
from creditloop.operators.metrics import average_precision, compare, promotion, t_test


def _scores(spark, rows):
    return spark.createDataFrame(rows, "run_id string, model string, label int, score double")


def test_average_precision_hand_cases(spark):
    rows = [("r", "candidate", l, s) for l, s in zip([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])]
    rows += [("t", "candidate", l, 0.5) for l in [0, 0, 1, 1]]
    rows += [("z", "candidate", 0, 0.3)]
    got = {r["run_id"]: r for r in average_precision(_scores(spark, rows), ["run_id", "model"]).collect()}
    assert got["r"]["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    assert got["t"]["average_precision"] == pytest.approx(0.5)
    assert got["z"]["average_precision"] == 0.0 and got["z"]["n_positive"] == 0


def test_average_precision_is_rank_invariant(spark):
    rows = [("r", "candidate", i % 3 == 0, (i * 37 % 101) / 101.0) for i in range(300)]
    rows = [(a, b, int(c), d) for a, b, c, d in rows]
    a = average_precision(_scores(spark, rows), ["run_id", "model"]).first()["average_precision"]
    warped = [(x, y, z, w ** 3) for x, y, z, w in rows]
    b = average_precision(_scores(spark, warped), ["run_id", "model"]).first()["average_precision"]
    assert a == pytest.approx(b, abs=1e-12)


def test_t_test_hand_case(spark):
    rows = [("r", "candidate", 0, float(v)) for v in [1, 2, 3]] + [("r", "production", 0, float(v)) for v in [2, 3, 4]]
    r = t_test(_scores(spark, rows)).first()
    assert r["df"] == 4
    assert r["t_statistic"] == pytest.approx(-1.224745, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.287864, abs=1e-6)


def test_p_value_known_points(spark):
    points = spark.createDataFrame([(0.0, 10), (2.228138851986, 10), (1.959963985, 10**8), (None, 10)], "t double, df long")
    got = [r[0] for r in points.coalesce(1).select(t_test_p_value(F.col("t"), F.col("df"))).collect()]
    assert got[:2] == [pytest.approx(1.0), pytest.approx(0.05, abs=1e-9)]
    assert got[2] == pytest.approx(0.05, abs=1e-6) and got[3] is None


def test_average_precision_of_billions_of_positives(spark):
    counted = spark.createDataFrame([(0.5, 4_000_000_000)], "score double, label long").withColumn("run_id", F.lit("r"))
    assert average_precision(counted, ["run_id"]).first()["n_positive"] == 4_000_000_000


def test_promotion_rule(spark):
    rows = [("eq", "candidate", 1, 0.9), ("eq", "candidate", 0, 0.1), ("eq", "production", 1, 0.8), ("eq", "production", 0, 0.2)]
    rows += [("first", "candidate", 1, 0.7), ("first", "candidate", 0, 0.2)]
    s = _scores(spark, rows)
    from creditloop.operators.metrics import average_precision as ap

    got = {r["run_id"]: r for r in promotion(compare(ap(s, ["run_id", "model"])), t_test(s)).collect()}
    assert got["eq"]["promote"] is False and got["eq"]["status"] == "not_promoted_to_production"
    assert got["first"]["promote"] is True and got["first"]["stat_significance"] is None
    assert got["first"]["comparison_result"] is None
