import datetime as dt

from creditloop.operators.registry import Registry
from creditloop.operators.registry_views import current_aliases, production_timeline

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    return spark.createDataFrame(
        [(m, a, v, s, T + dt.timedelta(minutes=s), act) for m, a, v, s, act in rows],
        "model_name string, alias string, version int, seq long, set_at timestamp, action string",
    )


def test_current_aliases_last_event_wins(spark):
    ev = _events(spark, [
        ("m", "production", 1, 1, "set"), ("m", "production", 1, 2, "delete"),
        ("m", "production", 2, 3, "set"), ("m", "deprecated", 1, 4, "set"),
        ("n", "production", 1, 5, "set"), ("n", "production", 1, 6, "delete"),
    ])
    got = {(r["model_name"], r["alias"]): r["version"] for r in current_aliases(ev).collect()}
    assert got == {("m", "production"): 2, ("m", "deprecated"): 1}


def test_timeline_intervals(spark):
    ev = _events(spark, [
        ("m", "production", 1, 1, "set"), ("m", "production", 1, 2, "set"),
        ("m", "deprecated", 1, 3, "set"), ("m", "production", 1, 4, "delete"),
        ("m", "production", 2, 5, "set"),
    ])
    runs = spark.createDataFrame([("r2", "m", dt.date(2025, 1, 1), 2)], "run_id string, model_name string, cutoff date, version int")
    rows = production_timeline(ev, runs).orderBy("valid_from").collect()
    assert [(r["version"], r["valid_to"] is None) for r in rows] == [(1, False), (2, True)]
    assert rows[0]["valid_to"] == (T + dt.timedelta(minutes=4)).replace(tzinfo=None)
    assert rows[1]["run_id"] == "r2"


def test_promotion_and_reload(spark, scratch, medium):
    from creditloop.config import TreeParams
    from creditloop.operators import training
    from creditloop.plans import retrain as rt

    reg = Registry(spark, f"{scratch}/registry")
    h = spark.read.parquet(f"{medium}/loan_history.parquet")
    small = TreeParams(n_estimators=3)
    run = rt.retrain(h, reg, dt.date(2025, 8, 1), params=small)
    assert run.record["version"] == 1 and run.record["production_average_precision"] is None
    assert reg.production_version("risk-model") == 1
    loaded = reg.load_production("risk-model")
    test = run.test.select("row_index", *loaded.features)
    a = training.score(run.bundle.model, test, "s1")
    b = training.score(loaded.model, a, "s2")
    assert b.where("s1 != s2 OR s1 < 0 OR s1 > 1").count() == 0
    second = rt.retrain(h, reg, dt.date(2025, 9, 1), params=small)
    assert second.record["production_average_precision"] is not None
    if second.promoted:
        assert reg.production_version("risk-model") == 2
        assert {r["version"] for r in current_aliases(reg.events()).where("alias = 'deprecated'").collect()} == {1}
    else:
        assert reg.production_version("risk-model") == 1
    assert reg.runs().count() == 2
