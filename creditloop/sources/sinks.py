"""Writers: table snapshots, the prediction log and exported request documents.

The prediction log is stored by the UTC date of each row's ``ts``, and below each date by
delivery.  Readers that ask for some dates open no other date's files, a delivery leaves
dates without rows of its own untouched, and a repeated one replaces what it wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloop.functions.timeutil import utc_date

LOG_DATE = "log_date"
LOG_SCHEMA = (
    "request_id string, position int, ts timestamp, model_version string, probability double, features string, endpoint string"
)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def undecided(requests: DataFrame, paths: list[str], delivery: str) -> DataFrame:
    """``requests`` whose id no other delivery has written below one of ``paths``.

    Only the request ids of earlier output are read, whatever day they are from.
    """
    for path in paths:
        if path_exists(requests.sparkSession, path):
            known = requests.sparkSession.read.schema("request_id string, delivery string").parquet(path)
            known = known.where(F.col("delivery") != delivery).select("request_id").distinct()
            requests = requests.join(known, "request_id", "left_anti")
    return requests


def write_delivery(rows: DataFrame, path: str, delivery: str) -> None:
    """Write the output of one delivery; a replay of the delivery replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/delivery={delivery}")


def write_log_delivery(rows: DataFrame, path: str, delivery: str) -> None:
    """Store the log rows of one delivery by date; a replay of the delivery replaces them.

    Spark gathers the rows of small dates in one file each and splits large dates.
    """
    (
        rows.withColumn(LOG_DATE, utc_date(F.col("ts")))
        .hint("rebalance", LOG_DATE)
        .withColumn("delivery", F.lit(delivery))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOG_DATE, "delivery")
        .parquet(path)
    )


def append_log(rows: DataFrame, path: str, key: str = "log_id", delivery: str | None = None) -> None:
    """Add those log rows whose ``key`` isn't stored yet, each under its own date.

    Late rows go to the date of their ``ts``.  Only the keys of the dates that occur in
    ``rows`` are read.  Rows that share a key are copies of one row.
    """
    delivery = delivery or uuid.uuid4().hex
    rows = rows.dropDuplicates([key]).withColumn(LOG_DATE, utc_date(F.col("ts")))
    if path_exists(rows.sparkSession, path):
        kind = rows.schema[key].dataType.simpleString()
        stored = rows.sparkSession.read.schema(f"{key} {kind}, {LOG_DATE} date, delivery string").parquet(path)
        dates = [r[0] for r in rows.select(LOG_DATE).distinct().collect()]
        touched = F.col(LOG_DATE).isin([d for d in dates if d])
        if None in dates:
            touched = touched | F.col(LOG_DATE).isNull()
        rows = rows.join(stored.where(touched & (F.col("delivery") != delivery)).select(key), key, "left_anti")
    write_log_delivery(rows.drop(LOG_DATE), path, delivery)


def read_stored_log(spark: SparkSession, path: str, schema: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Log rows with their ``log_date``, of all dates or those from ``since`` to ``until``, both included."""
    log = spark.read.schema(f"{schema}, {LOG_DATE} date, delivery string").parquet(path).drop("delivery")
    if since is not None:
        log = log.where(F.col(LOG_DATE) >= F.lit(since))
    return log if until is None else log.where(F.col(LOG_DATE) <= F.lit(until))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All scored instances of a prediction log; none when every request so far was rejected."""
    return read_stored_log(spark, path, LOG_SCHEMA).drop(LOG_DATE)


def write_instances_document(instances: DataFrame, path: str, position: str = "position", instance: str = "instance") -> None:
    """Write ``{"instances": [...]}`` with the instances in position order as one JSON document.

    The document is one request; its size is bounded by the export's row limit.
    """
    doc = instances.agg(
        F.array_sort(F.collect_list(F.struct(F.col(position).alias("p"), F.col(instance).alias("j")))).alias("xs")
    ).select(
        F.concat(F.lit('{"instances": ['), F.array_join(F.transform("xs", lambda x: x["j"]), ", "), F.lit("]}")).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(path)
