"""Score requests as they arrive and append each scored instance to the log exactly once.

The request table is read as a file stream.  Each micro-batch resolves the production
alias, loads that version if it changed, validates and scores, logs accepted requests and
quarantines rejected ones.  A request may arrive however late: it is served unless an
earlier micro-batch decided the same id.  The decided ids are keyed state of the stream,
kept with its checkpoint, so no micro-batch reads the log.  A micro-batch replayed after a
failure starts from the state before it and replaces its own output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creditloop.config import MODEL_NAME
from creditloop.operators.registry import Registry
from creditloop.plans.serving import serve_new
from creditloop.sources.sinks import read_log

if TYPE_CHECKING:
    import pandas as pd

__all__ = ["ModelCache", "file_stream", "read_log", "request_stream", "start_scoring_stream"]


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def file_stream(reader, spark: SparkSession, source: str) -> DataFrame:
    """A Parquet file stream over a folder, or over a single Parquet file.

    The file source treats a plain path as its base folder, so a single file
    is given as a one-file glob pattern instead.
    """
    if _is_file(spark, source):
        source = source[:-1] + "[" + source[-1] + "]"
    return reader.parquet(source)


REQUEST_SCHEMA = "request_id string, received_at timestamp, endpoint string, body string"


def _earliest_copy(key: tuple, copies: Iterator[pd.DataFrame], decided: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest received copy of a request, then the one with the smallest body, unless its id is decided."""
    if decided.exists:
        return
    decided.update((True,))
    first = None
    for part in copies:
        if first is not None or len(part) > 1:
            import pandas as pd

            part = pd.concat([part] if first is None else [first, part])
            part = part.sort_values(["received_at", "body", "endpoint"], na_position="first").head(1)
        first = part
    yield first


def undecided_requests(requests: DataFrame) -> DataFrame:
    """One row for each request id that no earlier micro-batch of the stream had.

    The state holds ids only, without end, since a copy may arrive at any time.
    """
    columns = "request_id string, received_at long, endpoint string, body string"
    exact = requests.select("request_id", F.unix_micros("received_at").alias("received_at"), "endpoint", "body")
    new = exact.groupBy("request_id").applyInPandasWithState(
        _earliest_copy, columns, "decided boolean", "append", GroupStateTimeout.NoTimeout
    )
    return new.withColumn("received_at", F.timestamp_micros("received_at"))


class ModelCache:
    """The serving model, reloaded only when the production alias names a new version."""

    def __init__(self, registry: Registry, model_name: str = MODEL_NAME):
        self.registry = registry
        self.model_name = model_name
        self.bundle = None
        self.history: list[tuple[int, int]] = []

    def current(self, batch_id: int):
        version = self.registry.production_version(self.model_name)
        if version is None:
            raise RuntimeError(f"{self.model_name} has no production version to serve")
        if self.bundle is None or self.bundle.version != version:
            self.bundle = self.registry.load_model(self.model_name, version)
            self.history.append((batch_id, version))
        return self.bundle


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_stream(reader, spark, source)


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    registry: Registry,
    log_path: str,
    quarantine_path: str,
    checkpoint: str,
    model_name: str = MODEL_NAME,
    max_files_per_trigger: int | None = None,
    on_batch_end: Callable[[int, ModelCache], None] | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, ModelCache]:
    cache = ModelCache(registry, model_name)
    stream = undecided_requests(request_stream(spark, source, max_files_per_trigger))
    # Batch numbers start anew with each checkpoint folder, so its name is part of the delivery's.
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        bundle = cache.current(batch_id)
        serve_new(batch, bundle, log_path, quarantine_path, delivery=f"{stream_name}-{batch_id}")
        if on_batch_end is not None:
            on_batch_end(batch_id, cache)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), cache
