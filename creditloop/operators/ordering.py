"""Row positions and running totals without a single-task window.

A global ``row_number()`` (a window with no partition) sends every row to one
task.  These helpers have Spark cut the rows into ranges of their keys, sort each
range, and add what the earlier ranges hold (a small table of one row per range).
``positions`` numbers rows this way and ``cumulative_by_value`` sums them.

The number of ranges follows the number of rows, so a range stays the same size
however large the table is.  The ranges are written before they are counted, so a
task that runs again can't move a row between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloop.session import materialize

# Rows aimed at per range.
RANGE_ROWS = 250_000


def _in_ranges(df: DataFrame, keys: Sequence[str], ranges: int | None, n_rows: int | None) -> DataFrame:
    """The rows sorted by ``keys``, with their range ``__range`` and 0-based place in it ``__place``."""
    if ranges is None:
        ranges = 1 + (n_rows if n_rows is not None else df.count()) // RANGE_ROWS
    placed = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    # The id holds the task's number above bit 33 and the row's place in the task below.
    placed = materialize(placed.withColumn("__id", F.monotonically_increasing_id()))
    return placed.select(
        *df.columns, F.shiftright("__id", 33).alias("__range"), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)).alias("__place")
    )


def positions(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    name: str = "position",
    ranges: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in ``order`` within ``groups``.

    ``order`` must identify rows uniquely within a group, or tied rows are numbered in an
    arbitrary order.  ``n_rows`` saves counting the rows.
    """
    placed = _in_ranges(df, [*groups, *order], ranges, n_rows)
    sizes = placed.groupBy("__range").agg(F.count("*").alias("__n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = placed.join(offsets, "__range").withColumn(name, F.col("__offset") + F.col("__place")).select(*df.columns, name)
    if not groups:
        return numbered
    firsts = numbered.groupBy(*(F.col(g).alias(f"__{g}") for g in groups)).agg(F.min(name).alias("__first"))
    same = [F.col(g).eqNullSafe(F.col(f"__{g}")) for g in groups]
    return numbered.join(firsts, same).withColumn(name, F.col(name) - F.col("__first")).select(*df.columns, name)


def cumulative_by_value(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    sums: Sequence[str],
    descending: bool = False,
    ranges: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``cum_<s>`` for each ``s`` in ``sums``: the total of ``s`` over rows of
    the same group whose ``value`` comes at or before this row's in value order.

    Intended for tables with one row per (group, distinct value), such as value
    counts; rows with equal values get the same running total only if they are
    already aggregated.
    """
    key = -F.col(value) if descending else F.col(value)
    work = _in_ranges(df.withColumn("_key", key.cast("double")), [*groups, "_key"], ranges, n_rows)
    totals = work.groupBy(*groups, "__range").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *groups, "__range", *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_o_{s}") for s in sums]
    )
    within = Window.partitionBy(*groups, "__range").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    for s in sums:
        work = work.withColumn(f"cum_{s}", F.sum(s).over(within))
    work = work.join(totals, [*groups, "__range"])
    for s in sums:
        work = work.withColumn(f"cum_{s}", F.col(f"_o_{s}") + F.col(f"cum_{s}"))
    return work.select(*df.columns, *[f"cum_{s}" for s in sums])
