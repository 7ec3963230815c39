"""Raw application files as text.

Every variable is read as a string (no type inference), with the header row
naming the columns; the tokens that spreadsheet and CSV tools write for a
missing value become NULL.  Typing happens later, in preparation, with strict
number parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that CSV readers treat as a missing value by default (pandas' default NA list).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_raw_csv(spark: SparkSession, path: str, key: str = "id", key_type: str = "long",
                 missing: Sequence[str] = MISSING_TOKENS, line_breaks: bool = False) -> DataFrame:
    """Read CSV files with a header; every column is text except ``key``, cast to ``key_type``.

    Large files are read by many tasks, cut at line ends.  If quoted fields hold line breaks,
    set ``line_breaks``: each file is then read by a single task.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    cols = []
    for c in raw.columns:
        v = F.when(~F.col(c).isin(*missing), F.col(c))
        cols.append(v.cast(key_type).alias(c) if c == key else v.alias(c))
    return raw.select(*cols)
