"""Draw documents that look like a target collection.

Every feature, a word or two words in a row, falls into one of a fixed number of buckets.
A bucket's gain says how much likelier the target collection is to use it than all
documents are, and a document weighs as much as its features gain on average.  Adding
Gumbel noise to the weights and taking the highest draws documents without replacement,
with chances that follow the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.words import limit_batches
from creditloop.operators.ordering import positions
from creditloop.session import Scratch

#: What parts words: ASCII characters other than digits and lower-case letters.
BREAK = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_BREAK = re.compile(rf"[{BREAK}]".encode())
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Bytes of text split into words at once, up to the next end of a word.
PIECE_BYTES = 16_384


@lru_cache(maxsize=1)
def _splitter():
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    return Split(Regex(f"[^{BREAK}]+"), behavior="removed", invert=True)


def text_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each word and each pair of neighbours."""
    from tokenizers import PreTokenizedString

    raw = (text or "").encode().translate(_LOWER)
    words, pairs = [], []
    last, start = None, 0
    while start < len(raw):
        end = _BREAK.search(raw, start + PIECE_BYTES)
        piece = raw[start:end.start() if end else len(raw)]
        start += len(piece)
        split = PreTokenizedString(piece.decode())
        _splitter().pre_tokenize(split)
        for _, (a, b), _ in split.get_splits(offset_referential="original", offset_type="byte"):
            word = piece[a:b]
            if last is not None:
                pairs.append(crc32(word, last))
            own = crc32(word)
            words.append(own)
            last = crc32(b" ", own)
    return len(words), np.fromiter(chain(words, pairs), dtype=np.uint32, count=len(words) + len(pairs)) % np.uint32(buckets)


def _features(docs: DataFrame, buckets: int) -> DataFrame:
    """``id``, ``n_words`` and the buckets of all features, as packed 16- or 32-bit numbers."""
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")
    schema = T.StructType([docs.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("buckets", T.BinaryType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                found = [text_buckets(text.as_py(), buckets) for text in rows.column("text")]
                packed = pa.array([own.astype(kind).tobytes() for _, own in found], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([n for n, _ in found], pa.int64()), packed], names=schema.names)

    return docs.mapInArrow(split, schema)


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs."""
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for own in batch.column("buckets"):
                total += np.bincount(np.frombuffer(own.as_py(), dtype=kind), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of every bucket in thousandths, each count raised by one."""
    n = len(counts)
    every, wanted = int(counts.sum()) + n, int(target.sum()) + n
    return np.array(
        [math.floor(1000 * math.log((t + 1) * every / ((s + 1) * wanted))) for s, t in zip(counts.tolist(), target.tolist())],
        dtype=np.int64,
    )


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = 25,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likest to ``target`` first.

    Returns for every document ``id_col``, ``n_features``, ``weight`` (mean gain, rounded
    down; 0 without features), ``score`` (weight plus noise) and ``rank``, which counts from
    1 and is null for documents not drawn.  Noise depends on ``seed`` and id only.

    Null and empty texts have no features and are never drawn.  Repeated ids share their
    noise and null ids count as empty ones; each row is ranked by itself.  Other columns are
    ignored.  An empty target makes all gains follow the documents' own counts; an empty
    table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "resampling")
    features = scratch.keep(_features(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), buckets), "features")
    wanted = _features(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), buckets)
    gains = bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets))
    kind = np.dtype("<u2" if buckets <= 1 << 16 else "<u4")

    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weigh(packed: pa.Array) -> pa.Array:
        sizes, weights = [], []
        for own in packed:
            found = gains[np.frombuffer(own.as_py(), dtype=kind)]
            sizes.append(len(found))
            weights.append(int(found.sum()) // len(found) if len(found) else 0)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], names=["n_features", "weight"])

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    weighed = features.select("id", "n_words", weigh("buckets").alias("w")).select("id", "n_words", "w.n_features", "w.weight")
    scored = scratch.keep(
        weighed.withColumn("score", F.col("weight") + noise).select("*", (F.col("n_words") < min_words).alias("short"), (-F.col("score")).alias("order")),
        "scores",
    )
    scratch.drop("features")
    size = scored.agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long_enough")).first()
    drawn = size["long_enough"] * percent // 100
    ranked = positions(scored, ["short", "order", "id"], name="rank", n_rows=size["rows"])
    return ranked.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank")
    )


def benchmark_like_documents(spark, folder: str) -> DataFrame:
    """Draw a quarter of the documents towards the benchmark's texts."""
    return resample_towards(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
