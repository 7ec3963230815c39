"""Raw request files: JSON lines as the service received them.

A line holds ``endpoint`` and ``body`` (text) and may hold ``request_id`` and
``received_at``.  Requests without both get an id and a time that follow from the file and
the request itself, so reading a file again, in any order or after a failure, gives the
same rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.sources.sinks import path_exists

_LINE = "request_id string, received_at string, endpoint string, body string, _line string"
COLUMNS = ["request_id", "received_at", "endpoint", "body", "stamped"]


def _uuid(text: Column) -> Column:
    """A UUID (version 8) by a digest of ``text``."""
    digest = F.sha2(text, 256)

    def part(start: int, length: int) -> Column:
        return F.substring(digest, start, length)

    return F.concat_ws("-", part(1, 8), part(9, 4), F.concat(F.lit("8"), part(13, 3)), F.concat(F.lit("a"), part(16, 3)), part(19, 12))


def _one_slash(path: Column) -> Column:
    """A file's path as a key: Spark writes one or three slashes after the scheme of local files."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _read(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    lines = spark.read.schema(_LINE).option("columnNameOfCorruptRecord", "_line").json(paths)
    raw = lines.select(
        F.nullif("request_id", F.lit("")).alias("request_id"),
        F.col("received_at").try_cast("timestamp").alias("received_at"),
        "endpoint",
        # A line that isn't JSON is kept whole as a body, to be rejected with a reason.
        F.nullif(F.coalesce("body", "_line"), F.lit("")).alias("body"),
        _one_slash(F.col("_metadata.file_path")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("written_at"),
    )
    whole = F.col("request_id").isNotNull() & F.col("received_at").isNotNull()
    given = raw.where(whole).select("request_id", "received_at", "endpoint", "body", F.lit(False).alias("stamped"), "source_file")
    # Equal requests of a file are told apart by a running number; which is which makes no difference.
    counted = raw.where(~whole).groupBy("source_file", "written_at", "endpoint", "body").agg(F.count("*").alias("n"))
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
    stamped = copies.select(
        _uuid(F.to_json(F.struct("source_file", "endpoint", "body", "copy"))).alias("request_id"),
        F.col("written_at").alias("received_at"), "endpoint", "body", F.lit(True).alias("stamped"), "source_file",
    )
    return given.unionByName(stamped)


def read_request_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw request, equal ones included; ``stamped`` tells whether id and time were given here."""
    return _read(spark, path).select(COLUMNS)


def take_in_requests(spark: SparkSession, path: str, table: str) -> int:
    """Append the requests of those files below ``path`` that the table doesn't hold yet.

    Files are taken in once and must not change afterwards.  Returns the number of new files.
    """
    files = spark.createDataFrame([(f,) for f in spark.read.text(path).inputFiles()], "path string").select("path", _one_slash(F.col("path")).alias("source_file"))
    if path_exists(spark, table):
        files = files.join(spark.read.parquet(table).select("source_file").distinct(), "source_file", "left_anti")
    new = [unquote(r["path"]) for r in files.collect()]
    if new:
        _read(spark, new).write.mode("append").parquet(table)
    return len(new)
