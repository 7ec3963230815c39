"""Quantile edges per feature: exact (interpolated) and approximate.

For edges at many cutoffs, ``daily_sketches`` reduces a table once to one small sketch per
day and feature; ``sketch_edges`` merges the days up to any cutoff.

Exact edges follow the linear-interpolation definition: with sorted values
v0..v(n-1), edge k of B is interpolated at rank k*(n-1)/B.  The rank is split
into integer part and remainder in integer arithmetic, so no rounding can move
an edge across a tied value.  The work runs on value counts, bucketed by
approximate quantiles so that no single task holds all distinct values of a
feature.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloop.operators.features import single_precision
from creditloop.operators.ordering import cumulative_by_value

# Size of a quantile sketch.  Ranks read from it, merged or not, are off by less than
# 0.5% of the values with a probability of about 99%.
SKETCH_SIZE = 800


def exact_edges(counts: DataFrame, keys: Sequence[str] = (), buckets: int = 10) -> DataFrame:
    """Edges from value counts ``(keys..., position, feature, value, cnt)``.

    Returns ``(keys..., position, feature, edge_index, edge, n)`` with
    ``buckets + 1`` edges per group; ``n`` is the group's number of values.
    """
    ranked = cumulative_by_value(counts, [*keys, "position", "feature"], "value", ["cnt"])
    return _edges_of_ranked(ranked, counts, keys, buckets)


def exact_edges_of_sets(counts: DataFrame, sets: Mapping[int, str], key: str, buckets: int = 10) -> DataFrame:
    """``exact_edges`` of several overlapping sets of rows, from one sorted pass over their values.

    ``counts`` has one row per value, ``(position, feature, value, ...)``, and a column of
    counts for each set; ``sets`` names that column by the set's number, returned as ``key``.
    """
    columns = sorted(set(sets.values()))
    ranked = cumulative_by_value(counts, ["position", "feature"], "value", columns)
    return _edges_of_ranked(counts_of_sets(ranked, sets, key, cumulative=True), counts_of_sets(counts, sets, key), [key], buckets)


def counts_of_sets(counts: DataFrame, sets: Mapping[int, str], key: str, cumulative: bool = False) -> DataFrame:
    """The counts of each set as rows ``(key, position, feature, value, cnt)``, without those that are 0."""
    if not sets:
        return counts.select(F.lit(None).cast("int").alias(key), "position", "feature", "value", F.lit(0).alias("cnt"), F.lit(0).alias("cum_cnt")).limit(0)
    cells = [
        F.struct(F.lit(number).alias(key), F.col(c).alias("cnt"), *([F.col(f"cum_{c}").alias("cum_cnt")] if cumulative else []))
        for number, c in sets.items()
    ]
    return counts.select("position", "feature", "value", F.inline(F.array(*cells))).where("cnt > 0")


def _edges_of_ranked(ranked: DataFrame, counts: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Edges from value counts and the same with their running totals ``cum_cnt``."""
    group = [*keys, "position", "feature"]
    ranked = ranked.select(
        *group, "value", (F.col("cum_cnt") - F.col("cnt")).alias("_first"), (F.col("cum_cnt") - 1).alias("_last")
    )
    totals = counts.groupBy(*group).agg(F.sum("cnt").alias("n"))
    k = F.explode(F.sequence(F.lit(0), F.lit(buckets))).alias("edge_index")
    targets = totals.select(*group, "n", k)
    num = F.col("edge_index").cast("long") * (F.col("n") - 1)
    targets = targets.select(
        *group,
        "n",
        "edge_index",
        F.floor(num / buckets).cast("long").alias("_lo"),
        F.pmod(num, F.lit(buckets)).alias("_rem"),
    )
    targets = targets.select(
        *group,
        "n",
        "edge_index",
        "_rem",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("_side"), F.col("_lo").alias("_rank")),
                F.struct(
                    F.lit(1).alias("_side"),
                    (F.col("_lo") + F.when(F.col("_rem") > 0, 1).otherwise(0)).alias("_rank"),
                ),
            )
        ).alias("_t"),
    ).select(*group, "n", "edge_index", "_rem", "_t._side", "_t._rank")
    targets = targets.select(*[F.col(c).alias(f"_g_{c}") for c in group], "n", "edge_index", "_rem", "_side", "_rank")
    cond = [F.col(c) == F.col(f"_g_{c}") for c in group] + [
        F.col("_rank") >= F.col("_first"),
        F.col("_rank") <= F.col("_last"),
    ]
    # A few ranks per group, so that groups with many values needn't be gathered.
    hit = ranked.join(F.broadcast(targets), cond).select(*group, "n", "edge_index", "_rem", "_side", "value")
    edges = hit.groupBy(*group, "n", "edge_index", "_rem").agg(
        F.max(F.when(F.col("_side") == 0, F.col("value"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("value"))).alias("_vhi"),
    )
    frac = F.col("_rem").cast("double") / F.lit(float(buckets))
    edge = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac
    return edges.select(*keys, "position", "feature", F.col("edge_index").cast("int"), edge.alias("edge"), "n")


def approx_edges(
    long: DataFrame, keys: Sequence[str] = (), buckets: int = 10, accuracy: int = 10_000
) -> DataFrame:
    """Edges from raw long-form values with a bounded-memory quantile sketch.

    Each inner edge is a value that occurs in the data, with rank error at most
    ``n / accuracy``; edge 0 and edge ``buckets`` are the exact minimum and
    maximum.  Memory per group is bounded by ``accuracy``, not by ``n``.
    """
    group = [*keys, "position", "feature"]
    inner = [k / buckets for k in range(1, buckets)]
    agg = long.where(F.col("value").isNotNull()).groupBy(*group).agg(
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile_approx("value", inner, accuracy).alias("_inner"),
        F.count(F.lit(1)).alias("n"),
    )
    arr = F.concat(F.array(F.col("_min")), F.col("_inner"), F.array(F.col("_max")))
    # Clamp inner edges into [min, max] and keep the sequence non-decreasing.
    arr = F.array_sort(arr)
    return agg.select(*group, "n", F.posexplode(arr).alias("edge_index", "edge")).select(
        *keys, "position", "feature", F.col("edge_index").cast("int"), "edge", "n"
    )


def daily_sketches(rows: DataFrame, day: str, features: Sequence[str], size: int = SKETCH_SIZE) -> DataFrame:
    """One row per day and feature: a quantile sketch of its values, and their least, greatest and number.

    New days can be appended, and so can more rows of a day, as a further row.
    """
    aggregates = []
    for name in features:
        value = single_precision(F.col(name))
        aggregates.append(
            F.struct(F.kll_sketch_agg_double(value, F.lit(size)).alias("sketch"), F.min(value).alias("least"), F.max(value).alias("greatest"), F.count(value).alias("n")).alias(name)
        )
    per_day = rows.groupBy(F.col(day).alias("day")).agg(*aggregates)
    cells = F.array(*(F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), f"{name}.*") for i, name in enumerate(features)))
    return per_day.select("day", F.inline(cells)).where("n > 0")


def sketch_edges(sketches: DataFrame, cutoffs: Sequence[dt.date], buckets: int = 10) -> DataFrame:
    """Edges of every feature over the days up to each cutoff, the cutoff included.

    The first and the last edge are exact.  The days between two cutoffs are merged once.
    Returns ``cutoff``, ``position``, ``feature``, ``edge_index``, ``edge`` and ``n``.
    """
    dates = sorted(set(cutoffs))
    bounds = F.array(*(F.lit(c) for c in dates)) if dates else F.array().cast("array<date>")
    part = F.element_at(F.filter(bounds, lambda c: c >= F.col("day")), 1) if dates else F.lit(None).cast("date")

    def merged(table: DataFrame, *keys: str) -> DataFrame:
        return table.groupBy(*keys, "position", "feature").agg(
            F.kll_merge_agg_double("sketch").alias("sketch"), F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.sum("n").alias("n")
        )

    parts = merged(sketches.where(F.col("day") <= F.lit(dates[-1] if dates else None).cast("date")).withColumn("part", part), "part")
    upto = merged(parts.withColumn("cutoff", F.explode(F.filter(bounds, lambda c: c >= F.col("part")))), "cutoff")
    inner = F.kll_sketch_get_quantile_double("sketch", F.array(*(F.lit(k / buckets) for k in range(1, buckets))))
    edges = F.concat(F.array("least"), inner, F.array("greatest"))
    return upto.select("cutoff", "position", "feature", F.posexplode(edges).alias("edge_index", "edge"), "n")
