"""Run a span finder over whole texts, and digests of what it finds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.words import chunks, limit_batches

#: Kind, start and end in code points, end exclusive.
Span = tuple[str, int, int]

SPAN_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def find_spans(docs: DataFrame, find: Callable[[str], tuple[list[Span], list[Span]]], id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``base`` and ``spans`` (arrays of kind, start, end) for each row.

    ``find`` gives the spans of fixed patterns and all spans of a text.  Null texts count as empty.
    """
    limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = T.StructType([source.schema[id_col], T.StructField("base", SPAN_TYPE), T.StructField("spans", SPAN_TYPE)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                found = [find(text or "") for text in part.column("_text").to_pylist()]
                lists = (
                    pa.array([[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in side], kind)
                    for side in ([x[0] for x in found], [x[1] for x in found])
                )
                yield pa.RecordBatch.from_arrays([part.column(0), *lists], names=schema.names)

    return source.mapInArrow(run, schema)


def span_digest(column: str):
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_of(column: str, kind: str):
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long")
