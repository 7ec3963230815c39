"""Training slices and time-ordered splits.

The slice before a cutoff is ordered by date, ties broken by the unique row
id; its most recent tenth is the holdout.  Positions are computed without a
single-task window (see ``ordering.positions``), and the cutoff profiles for
many cutoffs come from one daily aggregate plus the few boundary days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.config import CV_FOLDS, RISK_SPEC, FeatureSpec
from creditloop.operators.ordering import positions


class GuardError(RuntimeError):
    """The training slice cannot support a retrain (empty, one class, no holdout)."""


def training_slice(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Rows dated strictly before the cutoff."""
    return history.where(F.col(spec.time) < F.lit(cutoff))


def n_test_of(n: int) -> int:
    """Holdout size: floor(n * 0.10), in integer arithmetic."""
    return n // 10


def guard_row(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """One row: cutoff, n_rows, n_labels, n_test, ok and the first failed reason."""
    s = training_slice(history, cutoff, spec)
    agg = s.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(spec.label)).alias("n_labels")
    )
    n_test = F.floor(F.col("n_rows") / 10).cast("long")
    reason = (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_labels") < 2, "one_class")
        .when(n_test == 0, "no_holdout")
    )
    return agg.select(
        F.lit(cutoff).cast("date").alias("cutoff"),
        F.col("n_rows").cast("long"),
        F.col("n_labels").cast("long"),
        n_test.alias("n_test"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def check_guards(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> tuple[int, int]:
    """Raise ``GuardError`` unless the slice is usable; return (n_rows, n_test)."""
    r = guard_row(history, cutoff, spec).first()
    if not r["ok"]:
        raise GuardError(f"training slice before {cutoff} is not usable: {r['reason']}")
    return int(r["n_rows"]), int(r["n_test"])


def time_split(
    history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC, n_rows: int | None = None
) -> DataFrame:
    """The slice with ``position`` (0-based, date then id) and ``split`` ('train'/'test').

    Fails when the holdout would be empty.
    """
    s = training_slice(history, cutoff, spec)
    if n_rows is None:
        n_rows = s.count()
    n_test = n_test_of(n_rows)
    if n_test == 0:
        raise GuardError(f"training slice before {cutoff} has {n_rows} rows: the holdout is empty")
    p = positions(s, list(spec.order), n_rows=n_rows)
    return p.withColumn(
        "split", F.when(F.col("position") >= F.lit(n_rows - n_test), "test").otherwise("train")
    )


def split_by_time(history: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """The slice with ``split`` ('train'/'test'), as ``time_split`` gives it, without ordering the slice.

    Daily counts tell on which day the holdout starts; only that day's rows are ranked.
    """
    s = training_slice(history, cutoff, spec)
    days = sorted(tuple(r) for r in s.groupBy(spec.time).agg(F.count(F.lit(1))).collect())
    n_rows = sum(rows for _, rows in days)
    need = n_test_of(n_rows)
    if need == 0:
        raise GuardError(f"training slice before {cutoff} has {n_rows} rows: the holdout is empty")
    for day, rows in reversed(days):
        if rows >= need:
            break
        need -= rows
    ranked = positions(s.where(F.col(spec.time) == F.lit(day)).select(spec.id), [spec.id], n_rows=rows)
    first = ranked.where(F.col("position") == rows - need).first()[spec.id]
    late = (F.col(spec.time) > F.lit(day)) | ((F.col(spec.time) == F.lit(day)) & (F.col(spec.id) >= F.lit(first)))
    return s.withColumn("split", F.when(late, "test").otherwise("train"))


def stratified_folds(split: DataFrame, spec: FeatureSpec = RISK_SPEC, folds: int = CV_FOLDS) -> DataFrame:
    """Train rows with ``fold``: each label's rows, in time order, cut into ``folds`` contiguous blocks."""
    train = split.where(F.col("split") == "train").drop("position")
    ranked = positions(train, list(spec.order), [spec.label], name="_rank")
    sizes = train.groupBy(spec.label).agg(F.count(F.lit(1)).alias("_m"))
    j = ranked.join(F.broadcast(sizes), spec.label)
    fold = F.floor(F.lit(folds) * F.col("_rank") / F.col("_m")).cast("int")
    return j.withColumn("fold", fold).drop("_rank", "_m")


def class_weight_row(split: DataFrame, cutoff: dt.date, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """negatives / positives over the train split (NULL without positives)."""
    train = split.where(F.col("split") == "train")
    agg = train.agg(
        F.count(F.when(F.col(spec.label) == 0, 1)).alias("n_negative"),
        F.count(F.when(F.col(spec.label) == 1, 1)).alias("n_positive"),
    )
    return agg.select(
        F.lit(cutoff).cast("date").alias("cutoff"),
        F.col("n_negative").cast("long"),
        F.col("n_positive").cast("long"),
        F.when(F.col("n_positive") > 0, F.col("n_negative") / F.col("n_positive")).alias("positive_weight"),
    )


def split_profile(split: DataFrame, spec: FeatureSpec = RISK_SPEC) -> DataFrame:
    """Size and positive rate of each split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.col(spec.label).cast("double")).alias("positive_rate")
    )


def cutoff_profiles(
    history: DataFrame, cutoffs: Sequence[dt.date], spec: FeatureSpec = RISK_SPEC
) -> DataFrame:
    """Slice and split profile at every cutoff, from one pass of daily counts.

    Days entirely inside a split contribute their daily totals; only the day
    that holds a split boundary is ranked row by row, and only those few days
    are read again (the date filter reaches the scan).
    """
    spark: SparkSession = history.sparkSession
    daily = (
        history.groupBy(F.col(spec.time).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(spec.label).cast("long")).alias("pos"),
             F.collect_set(F.col(spec.label)).alias("labels"))
        .collect()
    )
    daily.sort(key=lambda r: r["day"])
    plan = []
    for c in cutoffs:
        before = [r for r in daily if r["day"] < c]
        n = sum(r["rows"] for r in before)
        n_test = n_test_of(n)
        labels = set()
        for r in before:
            labels.update(r["labels"])
        # Walk back from the latest day until n_test rows are covered.
        need, full_pos, full_rows, boundary = n_test, 0, 0, None
        for r in reversed(before):
            if need == 0:
                break
            if r["rows"] <= need:
                need -= r["rows"]
                full_pos += r["pos"]
                full_rows += r["rows"]
            else:
                boundary = (r["day"], need)
                need = 0
        total_pos = sum(r["pos"] for r in before)
        plan.append((c, n, len(labels), n_test, full_pos, total_pos, boundary))
    boundary_days = sorted({b[0] for *_, b in plan if b is not None})
    tail_pos: dict[tuple[dt.date, int], int] = {}
    if boundary_days:
        days = history.where(F.col(spec.time).isin(boundary_days))
        ranked = positions(days, [spec.id], [spec.time], name="_r")
        sizes = {r["day"]: r["rows"] for r in daily if r["day"] in set(boundary_days)}
        want = spark.createDataFrame(
            [(b[0], sizes[b[0]] - b[1]) for *_, b in plan if b is not None], f"{spec.time} date, _from long"
        ).distinct()
        got = (
            ranked.join(F.broadcast(want), spec.time)
            .where(F.col("_r") >= F.col("_from"))
            .groupBy(spec.time, "_from")
            .agg(F.sum(F.col(spec.label).cast("long")).alias("_p"))
            .collect()
        )
        for r in got:
            tail_pos[(r[spec.time], sizes[r[spec.time]] - r["_from"])] = int(r["_p"] or 0)
    out = []
    for c, n, n_labels, n_test, full_pos, total_pos, boundary in plan:
        test_pos = full_pos + (tail_pos.get(boundary, 0) if boundary else 0)
        train_size = n - n_test
        ptrain = (total_pos - test_pos) / train_size if train_size > 0 else None
        ptest = test_pos / n_test if n_test > 0 else None
        ok = n > 0 and n_labels == 2 and n_test > 0
        out.append((c, n, n_labels, train_size, n_test, ptrain, ptest, ok))
    return spark.createDataFrame(
        out,
        "cutoff date, n_rows long, n_labels long, train_size long, test_size long, "
        "positive_class_ratio_train double, positive_class_ratio_test double, ok boolean",
    )
