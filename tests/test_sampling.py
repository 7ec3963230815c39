import math

from pyspark.sql import functions as F

from creditloop.operators.sampling import bootstrap, oversample_cohort, redate, relabel


def test_bootstrap_exact_size_and_stable(spark, medium):
    h = spark.read.parquet(f"{medium}/loan_history.parquet")
    a = bootstrap(h.repartition(3), seed=7)
    b = bootstrap(h.repartition(11), seed=7)
    n = a.count()
    assert n == max(1, int(87000 * h.count() / 106990 + 0.5))
    assert a.agg(F.min("draw_id"), F.max("draw_id")).first() == (0, n - 1)
    assert a.exceptAll(b).count() == 0
    p = h.agg(F.avg("label")).first()[0]
    q = a.agg(F.avg("label")).first()[0]
    assert abs(p - q) <= 4 * math.sqrt(p * (1 - p) / n)


def test_cohort_draws_stay_in_cohort(spark, medium):
    h = spark.read.parquet(f"{medium}/loan_history.parquet")
    s = oversample_cohort(h, seed=3)
    assert s.where(F.col("age_days") >= 9855).count() == 0
    assert s.count() == max(1, int(20000 * h.count() / 106990 + 0.5))


def test_relabel_and_redate(spark, medium):
    h = spark.read.parquet(f"{medium}/loan_history.parquet")
    r = relabel(h, 0.5, seed=1)
    n = r.count()
    share = r.agg(F.avg("label")).first()[0]
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)
    d = redate(h, seed=1).agg(F.min("app_date"), F.max("app_date")).first()
    assert str(d[0]) >= "2025-01-01" and str(d[1]) <= "2026-04-30"
    assert relabel(h.repartition(5), 0.5, seed=1).exceptAll(r).count() == 0
