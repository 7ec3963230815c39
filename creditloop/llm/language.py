"""Language of texts by a string kernel.

Two texts are as alike as the character sequences of one to three bytes that occur in
both, whatever their counts (a blended-spectrum presence kernel).  A few training texts
serve as landmarks: the kernel against them, corrected by the kernel among them (Nyström),
gives every text a short vector.  One ridge regression per language scores it.  Texts are
scored in batches, by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.folds import fold, picked
from creditloop.llm.words import chunks, limit_batches, text_bytes

#: Byte sequences are hashed to so many places.
PLACES = 8192
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # unit presence vectors, one a row
    weights: np.ndarray  # from the kernel against the landmarks to a score per language

    def scores(self, present: np.ndarray) -> np.ndarray:
        return (present @ self.landmarks.T) @ self.weights


def presence(column: pa.Array) -> np.ndarray:
    """Unit vector of the byte sequences in each text; A-Z count as a-z."""
    data, offsets = text_bytes(column)
    data = data.astype(np.uint32)
    data[(data >= 65) & (data <= 90)] += 32
    out = np.zeros((len(column), PLACES), dtype=np.float32)
    row = np.repeat(np.arange(len(column), dtype=np.int64) * PLACES, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    key = np.zeros(len(data), dtype=np.uint32)
    for n in range(1, 4):
        key[:len(key) - n + 1] = key[:len(key) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(1)
        place = (key * np.uint32(2654435761)) >> np.uint32(19)
        whole = left >= n
        out.ravel()[row[whole] + place[whole]] = 1
    return out / np.sqrt(np.maximum(out.sum(1, keepdims=True), 1))


def fit_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    fit_rows: int = 2000, landmarks: int = 200, ridge: float = 1e-3,
) -> LanguageModel | None:
    """Learn from a sample of about ``fit_rows`` labelled rows, spread evenly over the languages.

    None when no row has both a text and a language.
    """
    limit_batches(docs.sparkSession)
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    each = fit_rows / len(languages)
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, each / counts[lang]))))
    schema = "lang string, present binary"

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                bits = np.packbits(presence(part.column("text")) > 0, axis=1)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.tobytes() for x in bits], pa.binary())], names=["lang", "present"])

    rows = labelled.where(picked("id", shares[F.col("lang")])).select("lang", "text").mapInArrow(collect, schema).collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["present"])))
    if not rows:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(r["present"] for r in rows), dtype=np.uint8).reshape(len(rows), -1), axis=1).astype(np.float32)
    present /= np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    truth = np.array([languages.index(r["lang"]) for r in rows])
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))
    among = (present[chosen] @ present[chosen].T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    short = (present @ present[chosen].T) @ root
    # Every language weighs the same, however many of its rows were drawn.
    weight = 1 / np.bincount(truth, minlength=len(languages))[truth]
    target = np.eye(len(languages))[truth]
    inner = short.T @ (short * weight[:, None]) + ridge * np.eye(short.shape[1])
    solved = np.linalg.solve(inner, short.T @ (target * weight[:, None]))
    return LanguageModel(languages, present[chosen], (root @ solved).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for each row.

    Null texts, texts without a letter, and all texts when there is no model get ``und``
    and score 0.  Each input row, repeated or with a null id, gives a row.  Other columns
    are ignored; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = T.StructType([source.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in chunks(batch, "_text"):
                for at in range(0, piece.num_rows, 256):
                    part = piece.slice(at, 256)
                    named = pc.fill_null(pc.match_substring_regex(part.column("_text"), r"\pL"), False).to_numpy(zero_copy_only=False)
                    if model is None:
                        best, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
                    else:
                        scores = model.scores(presence(part.column("_text")))
                        best = np.where(named, np.array(model.languages, dtype=object)[scores.argmax(1)], UNKNOWN)
                        score = np.where(named, np.clip(scores.max(1), 0, 1), 0.0).astype(np.float64)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(best, pa.string()), pa.array(score)], names=schema.names)

    return source.mapInArrow(run, schema)


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_language_model(docs.where(fold("doc_id", 5) != 0))
    found = predict_language(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
