"""Numbers that tell the rows of a table apart where ids may be null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloop.session import Scratch

ROW = "_row"


def number_rows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``docs`` with a different number for each row in ``ROW``.

    The table is written once, so all that read it see the same numbers.  These depend on
    partitions: use them to find a row again, not to choose between rows.
    """
    return scratch.keep(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def number_equal_rows(rows: DataFrame, key: str, part: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... for the rows that share a value of ``key``.

    ``part`` cuts the table into pieces that one task can hold, such as the partitions it was
    written in.  Rows are numbered within a piece and moved on by what earlier pieces hold, so
    no task gathers all rows of a frequent value.
    """
    held = rows.groupBy(key, part).agg(F.count("*").alias("_held"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    moved = held.select(key, part, F.sum("_held").over(earlier).alias("_before")).where("_before > 0")
    place = F.row_number().over(Window.partitionBy(key, part).orderBy(key)) - 1
    numbered = rows.withColumn("_place", place).join(moved, [key, part], "left")
    return numbered.withColumn(name, F.col("_place") + F.coalesce("_before", F.lit(0))).drop("_place", "_before")
