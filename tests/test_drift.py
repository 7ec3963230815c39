import datetime as dt
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloop.config import RISK_FEATURES
from creditloop.operators.features import tally, to_long, value_counts
from creditloop.operators.quantiles import approx_edges, exact_edges
from creditloop.plans import drift


def brute_psi(expected, actual, buckets=10):
    """In-memory PSI with the documented definition, for checking."""
    e = np.asarray([v for v in expected if v is not None], dtype=np.float32).astype(float)
    a = np.asarray([v for v in actual if v is not None], dtype=np.float32).astype(float)
    e, a = e[~np.isnan(e)], a[~np.isnan(a)]
    if len(e) == 0 or len(actual) == 0:
        return 0.0, None, 0
    s = np.sort(e)
    n = len(s)
    edges = []
    for k in range(buckets + 1):
        lo, rem = divmod(k * (n - 1), buckets)
        hi = lo + (1 if rem else 0)
        edges.append(s[lo] + (s[hi] - s[lo]) * (rem / buckets))

    def hist(v):
        c = np.zeros(buckets)
        for x in v:
            if edges[0] <= x <= edges[-1]:
                c[min(sum(1 for t in edges if t <= x), buckets) - 1] += 1
        return c + 1e-6

    he, ha = hist(e), hist(a)
    pe, pa = he / he.sum(), ha / ha.sum()
    oor = int(sum(1 for x in a if not (edges[0] <= x <= edges[-1])))
    return float(np.sum((pe - pa) * np.log(pe / pa))), edges, oor


def _psi_of(spark, base, cur, buckets):
    b = spark.createDataFrame([(float(v),) for v in base], "client_income double")
    c = spark.createDataFrame([(None if v is None else float(v),) for v in cur], "client_income double")
    feats = ["client_income"]
    bc = value_counts(to_long(b, feats))
    cc = tally(to_long(c, feats))
    groups = drift.feature_groups(spark, feats)
    return drift.drift_from_counts(bc, cc, groups, buckets=buckets).first()


@pytest.mark.parametrize(
    "base,cur,buckets,psi,oor",
    [
        ([1, 2, 3, 4], [1, 1, 1, 4], 2, 0.274653, 0),
        ([1, 2, 3, 4], [1, 1], 2, 7.254322, 0),
        ([1, 2, 3, 4], [100, 200], 2, 0.0, 2),
        ([0, 0, 0, 1], [0, 1, 1, 1], 2, 0.0, 0),
    ],
)
def test_psi_hand_cases(spark, base, cur, buckets, psi, oor):
    r = _psi_of(spark, base, cur, buckets)
    assert r["psi"] == pytest.approx(psi, abs=1e-6)
    assert r["n_out_of_range"] == oor


def test_psi_empty_current_side_is_zero(spark):
    base = spark.createDataFrame([(1.0,), (2.0,)], "client_income double")
    cur = spark.createDataFrame([], "client_income double")
    feats = ["client_income"]
    r = drift.drift_from_counts(
        value_counts(to_long(base, feats)), value_counts(to_long(cur, feats)), drift.feature_groups(spark, feats)
    ).first()
    assert r["psi"] == 0.0 and r["n_current"] == 0


def test_exact_edges_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 8]], "client_income double")
    e = exact_edges(value_counts(to_long(df, ["client_income"])), buckets=10).orderBy("edge_index").toPandas()
    got = dict(zip(e["edge_index"], e["edge"]))
    assert got[0] == 1 and got[1] == pytest.approx(1.3) and got[5] == pytest.approx(3.0)
    assert got[9] == pytest.approx(6.8) and got[10] == 8


def _flatten_py(text):
    try:
        o = json.loads(text)
    except Exception:
        return {f: None for f in RISK_FEATURES}
    out = {}
    for f in RISK_FEATURES:
        v = o.get(f) if isinstance(o, dict) else None
        ok = isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and math.isnan(v))
        out[f] = float(v) if ok else None
    return out


def test_drift_report_matches_brute_force(spark, medium):
    h = pd.read_parquet(f"{medium}/loan_history.parquet")
    log = pd.read_parquet(f"{medium}/prediction_log.parquet")
    got = drift.drift_report(spark, medium).toPandas().set_index("feature")
    cutoff = dt.date(2026, 2, 1)
    base = h[h.app_date <= cutoff]
    cur = log[log.ts >= pd.Timestamp(cutoff, tz="UTC")]
    flat = pd.DataFrame([_flatten_py(t) for t in cur.features])
    for i, f in enumerate(RISK_FEATURES):
        psi, _, oor = brute_psi(base[f].tolist(), flat[f].tolist())
        assert got.loc[f, "psi"] == pytest.approx(psi, abs=1e-9)
        assert got.loc[f, "position"] == i
        assert got.loc[f, "n_out_of_range"] == oor
        assert got.loc[f, "n_current"] == flat[f].notna().sum()
        assert bool(got.loc[f, "drifted"]) == (psi > 0.05)


def test_verdict_and_backfill_agree(spark, medium):
    v = drift.drift_verdict(spark, medium).first()
    back = drift.drift_backfill_daily(spark, medium).orderBy("day").toPandas()
    assert back["n_recent"].is_monotonic_increasing
    last = back.iloc[-1]
    assert last["n_recent"] == v["n_recent"]
    assert last["status"] == v["status"]
    assert back["day"].iloc[0] == v["cutoff"]


def test_small_log_is_insufficient(spark, small):
    v = drift.drift_verdict(spark, small).first()
    assert v["n_recent"] < 1000 and v["status"] == "insufficient_data"
    assert v["n_drifted"] is None and v["first_drifted_feature"] is None


def test_approx_edges_within_rank_bound(spark, medium):
    h = spark.read.parquet(f"{medium}/loan_history.parquet").where(F.col("app_date") <= F.lit(dt.date(2026, 2, 1)))
    long = to_long(h.select(*RISK_FEATURES), RISK_FEATURES)
    approx = approx_edges(long).toPandas()
    pdf = h.select(*RISK_FEATURES).toPandas()
    for f in RISK_FEATURES:
        vals = np.sort(pdf[f].astype(np.float32).astype(float).values)
        n = len(vals)
        e = approx[approx.feature == f].sort_values("edge_index")["edge"].tolist()
        assert e[0] == vals[0] and e[-1] == vals[-1]
        assert all(a <= b for a, b in zip(e, e[1:]))
        for k, edge in enumerate(e):
            target = k * (n - 1) / 10
            lo, hi = np.searchsorted(vals, edge, "left"), np.searchsorted(vals, edge, "right") - 1
            assert lo <= hi
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= 0.001 * n + 1


def test_stream_drift_equals_batch(spark, medium):
    from creditloop.plans.stream_jobs import stream_drift

    s = stream_drift(spark, medium).toPandas().set_index("feature").sort_index()
    b = drift.drift_report(spark, medium).toPandas().set_index("feature").sort_index()
    pd.testing.assert_frame_equal(s[b.columns], b, check_exact=False, atol=1e-12)


def test_edges_do_not_depend_on_the_number_of_ranges(spark, medium, monkeypatch):
    h = spark.read.parquet(f"{medium}/loan_history.parquet")
    counts = value_counts(to_long(h.select(*RISK_FEATURES), RISK_FEATURES))
    found = []
    for rows in (10**9, 500):
        monkeypatch.setattr("creditloop.operators.ordering.RANGE_ROWS", rows)
        found.append(exact_edges(counts).toPandas().sort_values(["position", "edge_index"]).reset_index(drop=True))
    pd.testing.assert_frame_equal(*found)


def test_backfill_day_matches_brute_force(spark, medium):
    h = pd.read_parquet(f"{medium}/loan_history.parquet")
    log = pd.read_parquet(f"{medium}/prediction_log.parquet")
    back = drift.drift_backfill_daily(spark, medium).toPandas().set_index("day")
    cutoff = dt.date(2026, 2, 1)
    base = h[h.app_date <= cutoff]
    day = dt.date(2026, 3, 15)
    cur = log[(log.ts >= pd.Timestamp(cutoff, tz="UTC")) & (log.ts < pd.Timestamp(day + dt.timedelta(days=1), tz="UTC"))]
    assert back.loc[day, "n_recent"] == len(cur)
    flat = pd.DataFrame([_flatten_py(t) for t in cur.features])
    psis = [brute_psi(base[f].tolist(), flat[f].tolist())[0] for f in RISK_FEATURES]
    if len(cur) >= 1000:
        assert back.loc[day, "max_psi"] == pytest.approx(max(psis), abs=1e-9)
        assert back.loc[day, "n_drifted"] == sum(p > 0.05 for p in psis)
    else:
        assert back.loc[day, "status"] == "insufficient_data"


def _brute_bins(base, cur, buckets=10):
    _, edges, _ = brute_psi(base, cur, buckets)

    def hist(v):
        c = [0] * buckets
        for x in v:
            if x is None or np.isnan(x):
                continue
            x = float(np.float32(x))
            if edges[0] <= x <= edges[-1]:
                c[min(sum(1 for t in edges if t <= x), buckets) - 1] += 1
        return c

    return hist(base), hist(cur)


def test_bin_counts_match_brute_force(spark, medium):
    h = pd.read_parquet(f"{medium}/loan_history.parquet")
    log = pd.read_parquet(f"{medium}/prediction_log.parquet")
    got = drift.feature_bin_counts(spark, medium).toPandas()
    cutoff = dt.date(2026, 2, 1)
    base = h[h.app_date <= cutoff]
    cur = log[log.ts >= pd.Timestamp(cutoff, tz="UTC")]
    flat = pd.DataFrame([_flatten_py(t) for t in cur.features])
    for f in ("age_days", "phone_change", "education_days"):
        b, c = _brute_bins(base[f].astype(float).tolist(), flat[f].tolist())
        for side, exp in (("baseline", b), ("current", c)):
            g = got[(got.side == side) & (got.feature == f)].sort_values("bin")
            assert list(g["bin"]) == list(range(10))
            assert list(g["n"]) == exp, (side, f)


def test_drift_by_version_matches_brute_force(spark, medium):
    h = pd.read_parquet(f"{medium}/loan_history.parquet")
    log = pd.read_parquet(f"{medium}/prediction_log.parquet")
    runs = pd.read_parquet(f"{medium}/model_runs.parquet")
    got = drift.drift_by_model_version(spark, medium).toPandas()
    for _, run in runs[runs.version.notna() & (runs.model_name == "risk-model")].iterrows():
        v, c = int(run.version), run.cutoff
        base = h[h.app_date <= c]
        cur = log[(log.model_version == str(v)) & (log.ts >= pd.Timestamp(c, tz="UTC"))]
        flat = pd.DataFrame([_flatten_py(t) for t in cur.features], columns=RISK_FEATURES)
        for f in ("age_days", "education_days"):
            psi, _, _ = brute_psi(base[f].tolist(), flat[f].tolist())
            row = got[(got.version == v) & (got.feature == f)].iloc[0]
            assert row["psi"] == pytest.approx(psi, abs=1e-9)
            assert row["n_recent"] == len(cur)
