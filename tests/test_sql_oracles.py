"""Queries compared with SQL stating their expected result, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pandas as pd
import pytest

from creditloop.plans import drift, evaluation, log_jobs, registry_jobs, training_jobs

TABLES = ["loan_history", "holdout_scores", "model_runs", "alias_events", "prediction_log"]

CASES = [
    ("yearly_label_summary", training_jobs.yearly_label_summary, training_jobs.YEARLY_LABEL_SUMMARY_SQL, ["year"]),
    ("time_holdout_split", training_jobs.time_holdout_split, training_jobs.TIME_HOLDOUT_SPLIT_SQL, ["row_index"]),
    ("split_profile", training_jobs.split_profile, training_jobs.SPLIT_PROFILE_SQL, ["split"]),
    ("class_weight", training_jobs.class_weight, training_jobs.CLASS_WEIGHT_SQL, ["cutoff"]),
    ("training_guards", training_jobs.training_guards, training_jobs.TRAINING_GUARDS_SQL, ["cutoff"]),
    ("stratified_folds", training_jobs.stratified_folds, training_jobs.STRATIFIED_FOLDS_SQL, ["row_index"]),
    ("average_precision", evaluation.average_precision, evaluation.AVERAGE_PRECISION_SQL, ["run_id", "model"]),
    ("current_aliases", registry_jobs.current_aliases, registry_jobs.CURRENT_ALIASES_SQL, ["model_name", "alias"]),
    ("latest_model_version", registry_jobs.latest_model_version, registry_jobs.LATEST_MODEL_VERSION_SQL, ["model_name"]),
    ("model_info", registry_jobs.model_info, registry_jobs.MODEL_INFO_SQL, ["model_name"]),
    ("serving_version_audit", log_jobs.serving_version_audit, log_jobs.SERVING_VERSION_AUDIT_SQL, ["live_version", "model_version"]),
    ("feature_quantile_edges", drift.feature_quantile_edges, drift.FEATURE_QUANTILE_EDGES_SQL, ["feature", "edge_index"]),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchdf()


def _value(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _norm(df, keys):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        elif df[c].dtype.kind in "iu":
            df[c] = df[c].astype("int64")
        else:
            df[c] = [_value(v) for v in df[c].astype(object)]
    return df.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("name,query,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, medium, name, query, sql, keys):
    got = query(spark, medium).toPandas()
    exp = _duck(medium, sql)
    assert list(got.columns) == list(exp.columns)
    pd.testing.assert_frame_equal(_norm(got, keys), _norm(exp, keys), check_dtype=False)
