"""The drift monitor: PSI of every feature, training data against logged requests.

The baseline is the training table up to the production model's data cutoff;
the current side is every prediction-log row since 00:00 UTC of the cutoff,
late and re-logged rows included.  Edges are the baseline's deciles; each side
is reduced to value counts first, so the large tables are scanned once and
shuffled only after map-side aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloop.config import (
    DRIFT_MIN_ROWS,
    DRIFT_THRESHOLD,
    MODEL_NAME,
    PSI_BUCKETS,
    RISK_SPEC,
    FeatureSpec,
)
from creditloop.functions.json_features import parse_features
from creditloop.functions.timeutil import month_starts, utc_date, utc_midnight
from creditloop.operators.features import signature_frame, tally, to_long, value_counts
from creditloop.operators.filters import time_range_filter
from creditloop.operators.psi import bin_counts, binned_counts, edge_arrays, full_grid, psi_from_bins, split_totals
from creditloop.operators.quantiles import approx_edges, counts_of_sets, daily_sketches, exact_edges, exact_edges_of_sets, sketch_edges
from creditloop.operators.registry_views import model_info
from creditloop.plans.registry_jobs import MODEL_INFO_SQL
from creditloop.session import materialize
from creditloop.sources import tables as tb
from creditloop.sources.sinks import LOG_DATE

LOG_COLUMNS = ("log_id", "request_id", "ts", "model_version", "endpoint", "probability")


# ---------------------------------------------------------------- inputs


def flatten_log(log: DataFrame, features: Sequence[str] = RISK_SPEC.features) -> DataFrame:
    """Prediction-log rows with the JSON ``features`` object as one DOUBLE column per feature."""
    return log.select(*LOG_COLUMNS, *parse_features(F.col("features"), features))


def production_cutoff(events: DataFrame, runs: DataFrame, model_name: str = MODEL_NAME) -> dt.date:
    """Data cutoff of the run behind the model's production version (one row, read on the driver)."""
    row = model_info(events, runs).where(F.col("model_name") == model_name).select("data_cutoff_date").first()
    if row is None or row[0] is None:
        raise RuntimeError(f"{model_name} has no production version with a recorded cutoff")
    return row[0]


def baseline_rows(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Training rows dated on or before the cutoff (the drift baseline)."""
    return time_range_filter(history, spec.time, until=cutoff)


def recent_log(log: DataFrame, cutoff: dt.date) -> DataFrame:
    """Log rows stamped at or after 00:00 UTC of the cutoff, judged by ``ts``.

    Of a log stored by date, only the files of these dates are read.
    """
    if LOG_DATE in log.columns:
        log = time_range_filter(log, LOG_DATE, since=cutoff)
    return time_range_filter(log, "ts", since=cutoff)


# ---------------------------------------------------------------- core


def _psi_grid(
    groups: DataFrame,
    base_bins: DataFrame,
    base_tot: DataFrame,
    cur_bins: DataFrame,
    cur_tot: DataFrame,
    keys: Sequence[str],
    ekeys: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Full bin grid with both sides' counts and totals attached."""
    grid = full_grid(groups, buckets)
    eg = [*ekeys, "position", "feature"]
    cg = [*keys, "position", "feature"]
    grid = (
        grid.join(base_bins.withColumnRenamed("n", "n_base"), [*eg, "bin"], "left")
        .join(cur_bins.withColumnRenamed("n", "n_cur"), [*cg, "bin"], "left")
        .join(base_tot.select(*eg, F.col("n_values").alias("nb_total")), eg, "left")
        .join(
            cur_tot.select(*cg, F.col("n_values").alias("nc_total"), F.col("n_rows").alias("nc_rows"), "n_out_of_range"), cg, "left"
        )
    )
    return grid.select(
        *cg,
        "bin",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        F.coalesce("n_cur", F.lit(0)).alias("n_cur"),
        F.coalesce("nb_total", F.lit(0)).alias("nb_total"),
        F.coalesce("nc_total", F.lit(0)).alias("nc_total"),
        F.coalesce("nc_rows", F.lit(0)).alias("nc_rows"),
        F.coalesce("n_out_of_range", F.lit(0)).alias("n_out_of_range"),
    )


def drift_from_counts(
    base_counts: DataFrame,
    cur_counts: DataFrame,
    groups: DataFrame,
    keys: Sequence[str] = (),
    ekeys: Sequence[str] | None = None,
    threshold: float = DRIFT_THRESHOLD,
    buckets: int = PSI_BUCKETS,
    edges: DataFrame | None = None,
) -> DataFrame:
    """PSI per (keys, feature) from value counts of both sides.

    ``groups`` lists every (keys..., position, feature) to report, so features
    without current values still get a row (PSI 0.0).  Baseline counts and
    edges are keyed by ``ekeys`` (a subset of ``keys``).
    """
    ekeys = list(keys if ekeys is None else ekeys)
    if edges is None:
        edges = exact_edges(base_counts, ekeys, buckets)
    # The edge table is tiny and read by every branch below: compute it once.
    arrays = materialize(edge_arrays(edges, ekeys))
    base_bins, base_tot = bin_counts(base_counts, arrays, ekeys, buckets=buckets)
    cur_bins, cur_tot = bin_counts(cur_counts, arrays, keys, ekeys, buckets=buckets)
    grid = _psi_grid(groups, base_bins, base_tot, cur_bins, cur_tot, keys, ekeys, buckets)
    cg = [*keys, "position", "feature"]
    oor = grid.groupBy(*cg).agg(F.max("n_out_of_range").alias("n_out_of_range"))
    psi = psi_from_bins(grid, cg, buckets=buckets).join(oor, cg)
    return psi.select(
        *keys,
        F.col("position").cast("int").alias("position"),
        "feature",
        "psi",
        (F.col("psi") > F.lit(threshold)).alias("drifted"),
        F.col("nb_total").cast("long").alias("n_baseline"),
        F.col("nc_total").cast("long").alias("n_current"),
        F.col("n_out_of_range").cast("long").alias("n_out_of_range"),
    )


def feature_groups(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(features)), "position int, feature string")


# ---------------------------------------------------------------- jobs on frames


def drift_report_frames(
    history: DataFrame,
    log: DataFrame,
    cutoff: dt.date,
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """One row per feature: position, feature, psi, drifted, n_baseline, n_current, n_out_of_range."""
    spark = history.sparkSession
    base_long = to_long(baseline_rows(history, cutoff, spec).select(*spec.features), spec.features)
    cur_long = to_long(recent_log(log, cutoff).select(*parse_features(F.col("features"), spec.features)), spec.features)
    edges = approx_edges(base_long) if approximate else None
    return drift_from_counts(
        tally(base_long) if approximate else materialize(value_counts(base_long)),
        tally(cur_long),
        feature_groups(spark, spec.features),
        threshold=threshold,
        edges=edges,
    ).orderBy("position")


def verdict_from_report(
    report: DataFrame, n_recent: DataFrame, keys: Sequence[str] = (), min_rows: int = DRIFT_MIN_ROWS
) -> DataFrame:
    """Status per key: insufficient_data under ``min_rows`` recent rows, else drift or stable.

    ``n_recent`` holds ``(keys..., n_recent)``.
    """
    agg = report.groupBy(*keys).agg(
        F.sum(F.col("drifted").cast("int")).cast("int").alias("_n_drifted"),
        F.min_by("feature", F.when(F.col("drifted"), F.col("position"))).alias("_first"),
        F.max("psi").alias("_max_psi"),
    )
    j = n_recent.join(agg, list(keys), "left") if keys else n_recent.crossJoin(agg)
    enough = F.col("n_recent") >= F.lit(min_rows)
    status = F.when(~enough, "insufficient_data").when(F.col("_n_drifted") > 0, "drift").otherwise("stable")
    return j.select(
        *keys,
        F.col("n_recent").cast("long").alias("n_recent"),
        status.alias("status"),
        F.when(enough, F.col("_n_drifted")).alias("n_drifted"),
        F.when(enough & (F.col("_n_drifted") > 0), F.col("_first")).alias("first_drifted_feature"),
        F.when(enough, F.col("_max_psi")).alias("max_psi"),
    )


def drift_verdict_frames(
    history: DataFrame,
    log: DataFrame,
    cutoff: dt.date,
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    min_rows: int = DRIFT_MIN_ROWS,
) -> DataFrame:
    report = drift_report_frames(history, log, cutoff, spec, threshold)
    n_recent = recent_log(log, cutoff).agg(F.count(F.lit(1)).alias("n_recent"))
    v = verdict_from_report(report, n_recent, min_rows=min_rows)
    return v.select(
        F.lit(cutoff).cast("date").alias("cutoff"), "n_recent", "status", "n_drifted", "first_drifted_feature"
    )


def daily_verdicts(
    binned: DataFrame,
    baseline: tuple[DataFrame, DataFrame],
    cutoff: dt.date,
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    min_rows: int = DRIFT_MIN_ROWS,
    buckets: int = PSI_BUCKETS,
) -> DataFrame:
    """The verdict of every UTC day from the cutoff to the last day with rows, from counts per day.

    ``binned`` holds ``day, position, feature, bin, rows, n`` (as ``bin_counts`` counts them)
    and ``baseline`` the bins and totals of the training rows.  Day D's current side is every
    row from the cutoff to the end of D, so the counts are summed up over the days.
    """
    spark = binned.sparkSession
    base_bins, base_tot = baseline
    cur_bins, cur_tot = split_totals(binned, ["day", "position", "feature"])
    last_day = binned.agg(F.max("day")).first()[0]
    n_days = (last_day - cutoff).days + 1 if last_day is not None and last_day >= cutoff else 0
    days = spark.range(n_days).select(F.date_add(F.lit(cutoff), F.col("id").cast("int")).alias("day"))
    groups = days.crossJoin(feature_groups(spark, spec.features))
    grid = _psi_grid(groups, base_bins, base_tot, cur_bins, cur_tot, ["day"], [], buckets)
    upto = Window.partitionBy("position", "feature", "bin").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    for count in ("n_cur", "nc_total", "nc_rows"):
        grid = grid.withColumn(count, F.sum(count).over(upto))
    grid = materialize(grid)
    report = psi_from_bins(grid, ["day", "position", "feature"], buckets=buckets)
    report = report.select("day", "position", "feature", "psi", (F.col("psi") > F.lit(threshold)).alias("drifted"))
    # Every feature counts every row, so one of them tells how many there are.
    n_recent = grid.where("position = 0 and bin = 0").select("day", F.col("nc_rows").alias("n_recent"))
    v = verdict_from_report(report, n_recent, ["day"], min_rows)
    return v.select("day", "n_recent", "status", "n_drifted", "first_drifted_feature", "max_psi")


def daily_counts(log: DataFrame, arrays: DataFrame, keys: Sequence[str] = ("day",), spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Log rows per UTC day, feature and bin of the edges in ``arrays``."""
    dated = log.withColumn("day", utc_date(F.col("ts")))
    long = to_long(dated.select(*keys, *parse_features(F.col("features"), spec.features)), spec.features, keep=keys)
    return binned_counts(tally(long), arrays, keys, ())


def baseline_bins(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edges of the drift baseline as arrays, and its bins and totals."""
    long = to_long(baseline_rows(history, cutoff, spec).select(*spec.features), spec.features)
    counts = materialize(value_counts(long))
    arrays = materialize(edge_arrays(exact_edges(counts)))
    return arrays, *bin_counts(counts, arrays)


def drift_backfill_frames(
    history: DataFrame, log: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC, threshold: float = DRIFT_THRESHOLD, min_rows: int = DRIFT_MIN_ROWS
) -> DataFrame:
    """The daily verdict for every UTC day from the cutoff to the last logged day, from one scan of the log."""
    arrays, *baseline = baseline_bins(history, cutoff, spec)
    counts = materialize(daily_counts(recent_log(log, cutoff), arrays, spec=spec))
    return daily_verdicts(counts, tuple(baseline), cutoff, spec, threshold, min_rows)


def drift_of_versions(
    history: DataFrame,
    served: DataFrame,
    versions: Sequence[tuple[int, dt.date]],
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    buckets: int = PSI_BUCKETS,
) -> DataFrame:
    """PSI per model version and feature: training rows up to its cutoff against the rows it served.

    ``served`` holds ``version`` and the logged ``features`` text.  Each distinct baseline value
    is stored once, with a count for every cutoff, and sorted once for the edges of all versions.
    """
    spark = history.sparkSession
    vtab = spark.createDataFrame(list(versions), "version int, cutoff date")
    cutoffs = sorted({c for _, c in versions})
    base = history.where(F.col(spec.time) <= F.lit(cutoffs[-1] if cutoffs else None).cast("date"))
    values = to_long(base.select(spec.time, *spec.features), spec.features, keep=[spec.time]).where(F.col("value").isNotNull())
    upto = [F.count_if(F.col(spec.time) <= F.lit(c)).alias(f"upto_{i}") for i, c in enumerate(cutoffs)]
    counts = materialize(values.groupBy("position", "feature", "value").agg(F.count("*").alias("cnt"), *upto))
    sets = {v: f"upto_{cutoffs.index(c)}" for v, c in versions}
    flat = served.select("version", *parse_features(F.col("features"), spec.features))
    groups = vtab.select("version").crossJoin(feature_groups(spark, spec.features))
    report = drift_from_counts(
        counts_of_sets(counts, sets, "version"), tally(to_long(flat, spec.features, keep=["version"])), groups, ["version"], ["version"],
        threshold, buckets, exact_edges_of_sets(counts, sets, "version", buckets),
    )
    n_recent = served.groupBy("version").agg(F.count(F.lit(1)).alias("n_recent"))
    return (
        report.join(vtab, "version")
        .join(n_recent, "version", "left")
        .select(
            "version",
            "cutoff",
            "feature",
            "position",
            "psi",
            "drifted",
            "n_current",
            F.coalesce("n_recent", F.lit(0)).cast("long").alias("n_recent"),
        )
    )


def drift_by_version_frames(
    history: DataFrame,
    log: DataFrame,
    runs: DataFrame,
    model_name: str = MODEL_NAME,
    spec: FeatureSpec = RISK_SPEC,
    threshold: float = DRIFT_THRESHOLD,
    buckets: int = PSI_BUCKETS,
) -> DataFrame:
    """PSI per served version: its own run's cutoff against the rows it scored."""
    registered = runs.where((F.col("model_name") == model_name) & F.col("version").isNotNull())
    versions = [(int(r["version"]), r["cutoff"]) for r in registered.select("version", "cutoff").collect()]
    vtab = history.sparkSession.createDataFrame(versions, "version int, cutoff date")
    served = log.join(F.broadcast(vtab), F.col("model_version") == F.col("version").cast("string"))
    return drift_of_versions(
        history, served.where(F.col("ts") >= utc_midnight(F.col("cutoff"))), versions, spec, threshold, buckets
    )


def logged_keys_frames(log: DataFrame, features: Sequence[str] = RISK_SPEC.features) -> DataFrame:
    """Per model version, how many log rows hold each feature key, and how many a number under it.

    Lists the keys found in the log and those of ``features``; of a key repeated in one
    object, the last value counts.
    """
    text = F.col("features")
    entries = F.map_entries(F.from_json(F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), text), "map<string,variant>"))
    numbered = log.select("log_id", "model_version", F.posexplode(entries).alias("place", "entry"))
    kind = F.schema_of_variant("entry.value")
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)") & ~F.isnan(F.try_variant_get("entry.value", "$", "double"))
    found = (
        numbered.select("log_id", "model_version", F.col("entry.key").alias("key"), "place", F.coalesce(number, F.lit(False)).alias("number"))
        .groupBy("log_id", "model_version", "key")
        .agg(F.max_by("number", "place").alias("number"))
        .groupBy("model_version", "key")
        .agg(F.count(F.lit(1)).alias("n_present"), F.count_if("number").alias("n_numeric"))
    )
    versions = log.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_rows"))
    signature = versions.select("model_version", F.explode(F.array(*map(F.lit, features))).alias("key"), F.lit(True).alias("in_signature"))
    return (
        found.join(signature, ["model_version", "key"], "full")
        .join(versions, "model_version")
        .select(
            "model_version", "key", F.coalesce("in_signature", F.lit(False)).alias("in_signature"), "n_rows",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_present", "n_numeric")),
        )
    )


# ---------------------------------------------------------------- jobs on a data folder


def _inputs(spark: SparkSession, folder: str):
    history = tb.read_table(spark, folder, tb.LOAN_HISTORY)
    log = tb.read_table(spark, folder, tb.PREDICTION_LOG)
    events = tb.read_table(spark, folder, tb.ALIAS_EVENTS)
    runs = tb.read_table(spark, folder, tb.MODEL_RUNS)
    return history, log, events, runs


def flatten_logged_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every prediction-log row with one numeric column per signature feature."""
    return flatten_log(tb.read_table(spark, folder, tb.PREDICTION_LOG))


def feature_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decile edges of every feature over the drift baseline."""
    history, _, events, runs = _inputs(spark, folder)
    cutoff = production_cutoff(events, runs)
    long = to_long(baseline_rows(history, cutoff).select(*RISK_SPEC.features), RISK_SPEC.features)
    return exact_edges(materialize(value_counts(long))).select("position", "feature", "edge_index", "edge")


def approx_quantile_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate decile edges (bounded memory per feature) over the drift baseline."""
    history, _, events, runs = _inputs(spark, folder)
    cutoff = production_cutoff(events, runs)
    long = to_long(baseline_rows(history, cutoff).select(*RISK_SPEC.features), RISK_SPEC.features)
    return approx_edges(long).select("position", "feature", "edge_index", "edge")


def quantile_edges_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Decile edges of every feature at each monthly backtest cutoff, from one scan of the training table."""
    sketches = materialize(daily_sketches(tb.read_table(spark, folder, tb.LOAN_HISTORY), RISK_SPEC.time, RISK_SPEC.features))
    return sketch_edges(sketches, month_starts(dt.date(2025, 5, 1), dt.date(2026, 4, 1)))


def feature_bin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and current value counts per feature in each of the ten baseline bins."""
    history, log, events, runs = _inputs(spark, folder)
    cutoff = production_cutoff(events, runs)
    spec = RISK_SPEC
    base_counts = materialize(value_counts(to_long(baseline_rows(history, cutoff).select(*spec.features), spec.features)))
    cur_counts = tally(to_long(flatten_log(recent_log(log, cutoff)), spec.features))
    arrays = materialize(edge_arrays(exact_edges(base_counts)))
    groups = full_grid(feature_groups(spark, spec.features))
    out = None
    for side, counts in (("baseline", base_counts), ("current", cur_counts)):
        bins, _ = bin_counts(counts, arrays)
        part = groups.join(bins, ["position", "feature", "bin"], "left").select(
            F.lit(side).alias("side"), "feature", "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n")
        )
        out = part if out is None else out.unionByName(part)
    return out


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """PSI per feature: training rows up to the production cutoff against requests logged since."""
    history, log, events, runs = _inputs(spark, folder)
    return drift_report_frames(history, log, production_cutoff(events, runs))


def approx_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """PSI per feature with approximate baseline edges, for baselines too large to sort."""
    history, log, events, runs = _inputs(spark, folder)
    return drift_report_frames(history, log, production_cutoff(events, runs), approximate=True)


def drift_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """The daily decision: insufficient_data, stable or drift, naming the first drifted feature."""
    history, log, events, runs = _inputs(spark, folder)
    return drift_verdict_frames(history, log, production_cutoff(events, runs))


def drift_backfill_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict each daily run since the cutoff would have reached."""
    history, log, events, runs = _inputs(spark, folder)
    return drift_backfill_frames(history, log, production_cutoff(events, runs))


def score_drift_frames(runs: DataFrame, holdout: DataFrame, log: DataFrame, model_name: str = MODEL_NAME) -> DataFrame:
    """PSI of each registered version's scores: its run's holdout against the rows it scored live."""
    registered = runs.where((F.col("model_name") == model_name) & F.col("version").isNotNull()).select("run_id", "version", "cutoff")
    versions = registered.select("run_id", F.col("version").cast("string").alias("model_version"))
    sides = {
        "baseline": holdout.where("model = 'candidate'").join(F.broadcast(registered.select("run_id")), "run_id").select("run_id", F.col("score").alias("p")),
        "current": log.select("model_version", F.col("probability").alias("p")).join(F.broadcast(versions), "model_version").select("run_id", "p"),
    }
    sides = {side: rows.where(F.col("p").isNotNull() & ~F.isnan("p")) for side, rows in sides.items()}
    long = {side: to_long(rows, ["p"], keep=["run_id"]) for side, rows in sides.items()}
    groups = registered.select("run_id", F.lit(0).alias("position"), F.lit("p").alias("feature"))
    psi = drift_from_counts(materialize(value_counts(long["baseline"], ["run_id"])), tally(long["current"]), groups, ["run_id"])
    found = registered.join(psi.select("run_id", "psi", "drifted", "n_out_of_range"), "run_id")
    for side, rows in sides.items():
        found = found.join(rows.groupBy("run_id").agg(F.count("*").alias(f"_{side}"), F.avg("p").alias(f"mean_{side}")), "run_id", "left")
    counts = [F.coalesce(f"_{side}", F.lit(0)).cast("long").alias(f"n_{side}") for side in sides]
    return found.select("run_id", "version", "cutoff", *counts, "n_out_of_range", "mean_baseline", "mean_current", "psi", "drifted")


def score_drift_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each production model scores live requests as it scored its holdout."""
    _, log, _, runs = _inputs(spark, folder)
    return score_drift_frames(runs, tb.read_table(spark, folder, tb.HOLDOUT_SCORES), log)


def drift_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of each production version: its own cutoff against the rows it scored."""
    history, log, _, runs = _inputs(spark, folder)
    return drift_by_version_frames(history, log, runs)


def logged_feature_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Which feature keys the log really holds under each model version, beside the signature's."""
    features = [r["name"] for r in signature_frame(tb.read_table(spark, folder, tb.LOAN_HISTORY)).collect()]
    return logged_keys_frames(tb.read_table(spark, folder, tb.PREDICTION_LOG), features)


Bounds = tuple[dt.date | dt.datetime | None, dt.date | dt.datetime | None]


def drift_inputs(spark: SparkSession, folder: str, baseline: Bounds | None = None, current: Bounds | None = None) -> DataFrame:
    """Training rows and logged requests between optional inclusive bounds ``(since, until)``.

    The defaults are the rows that the drift report compares: training rows up to the
    cutoff, log rows since.
    """
    history, log, events, runs = _inputs(spark, folder)
    if baseline is None or current is None:
        cutoff = production_cutoff(events, runs)
        baseline, current = baseline or (None, cutoff), current or (cutoff, None)
    features = [F.col(f).cast("double").alias(f) for f in RISK_SPEC.features]
    base = time_range_filter(history, RISK_SPEC.time, *baseline).select(
        F.lit("baseline").alias("side"), F.col(RISK_SPEC.id).alias("row_id"), utc_midnight(F.col(RISK_SPEC.time)).alias("at"), *features
    )
    recent = flatten_log(time_range_filter(log, "ts", *current)).select(F.lit("current").alias("side"), F.col("log_id").alias("row_id"), F.col("ts").alias("at"), *features)
    return base.unionByName(recent)


# SQL stating the expected result (DuckDB dialect) over the same tables, used by the
# tests.  The
# cutoff is the production run's; edges use integer rank arithmetic as the
# library does.
FEATURE_QUANTILE_EDGES_SQL = """
WITH mi AS (""" + MODEL_INFO_SQL + """),
base AS (
  SELECT * FROM (
    SELECT 0 AS position, 'client_income' AS feature, CAST(CAST(client_income AS FLOAT) AS DOUBLE) AS v FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 1, 'credit_amount', CAST(CAST(credit_amount AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 2, 'loan_annuity', CAST(CAST(loan_annuity AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 3, 'age_days', CAST(CAST(age_days AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 4, 'employed_days', CAST(CAST(employed_days AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 5, 'registration_days', CAST(CAST(registration_days AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 6, 'id_days', CAST(CAST(id_days AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 7, 'phone_change', CAST(CAST(phone_change AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 8, 'credit_bureau', CAST(CAST(credit_bureau AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
    UNION ALL SELECT 9, 'education_days', CAST(CAST(education_days AS FLOAT) AS DOUBLE) FROM loan_history WHERE app_date <= (SELECT data_cutoff_date FROM mi WHERE model_name = 'risk-model')
  ) WHERE v IS NOT NULL
), ranked AS (
  SELECT position, feature, v, row_number() OVER (PARTITION BY position ORDER BY v) - 1 AS r,
         count(*) OVER (PARTITION BY position) AS n
  FROM base
), k AS (SELECT range AS edge_index FROM range(0, 11)),
t AS (
  SELECT DISTINCT position, feature, n, edge_index, (edge_index * (n - 1)) // 10 AS lo, (edge_index * (n - 1)) % 10 AS rem
  FROM ranked, k
)
SELECT t.position, t.feature, CAST(t.edge_index AS INTEGER) AS edge_index,
       a.v + (b.v - a.v) * (t.rem / 10.0) AS edge
FROM t
JOIN ranked a ON a.position = t.position AND a.r = t.lo
JOIN ranked b ON b.position = t.position AND b.r = t.lo + CASE WHEN t.rem > 0 THEN 1 ELSE 0 END
"""
