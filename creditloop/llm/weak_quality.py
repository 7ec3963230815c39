"""Quality of texts, learned without labels from heuristics that overlap.

Each labeller looks at one trait of a text and votes junk, good or nothing.  How often each
is right follows from how they agree: expectation-maximisation fits the accuracies of all
labellers to the counts of vote patterns over all documents.  The resulting odds of each
pattern then train a hashed linear scorer, which judges texts by their character
patterns, also where no labeller votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.words import chunks, limit_batches, mix, split_words, text_bytes
from creditloop.session import Scratch

JUNK, GOOD, SILENT = 0, 1, 2

#: Trait, and the values from which on a text is junk, and up to which it is good.
LABELLERS = {
    "symbols per word": (0.25, 0.05),
    "capitals among letters": (0.5, 0.2),
    "words equal to the one before": (0.2, 0.05),
    "repeated word pairs": (0.5, 0.25),
    "lines without end mark": (0.7, 0.4),
    "letters missing from characters": (0.4, 0.27),
}

#: Hashed places of the scorer's features.
PLACES = 512

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>{}[]\\^~=_@!"])
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_MARK = np.isin(np.arange(256), [ord(c) for c in ".,;:?!'\"()-"])
#: Kinds of bytes in the scorer's character patterns.
_SHAPE = np.select(
    [np.arange(256) == 10, np.isin(np.arange(256), [9, 11, 12, 13, 32]), _SYMBOL, _MARK, _CAPITAL, _LETTER, np.isin(np.arange(256), range(48, 58))],
    [1, 2, 3, 4, 5, 6, 7], 0,
).astype(np.uint64)


def traits(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of labeller traits and a row of hashed features for each text; both zero without words."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets)
    n = len(column)
    measured, features = np.zeros((n, len(LABELLERS))), np.zeros((n, PLACES), dtype=np.float32)
    same = np.concatenate([[False], words.hashes[1:] == words.hashes[:-1]])
    pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:]) if len(words.hashes) else words.hashes
    shape = _SHAPE[data]
    codes = np.zeros(len(data), dtype=np.uint64)
    for k in range(4):
        codes[:len(data) - k] = codes[:len(data) - k] * np.uint64(8) + shape[k:]
    places = (mix(codes) % np.uint64(PLACES)).astype(np.int64)
    for i in range(n):
        a, b, first, last = offsets[i], offsets[i + 1], words.bounds[i], words.bounds[i + 1]
        count = last - first
        if not count:
            continue
        own = data[a:b]
        letters = _LETTER[own].sum()
        breaks = np.flatnonzero(own == 10)
        ends = np.concatenate([own[breaks[breaks > 0] - 1], own[-1:]])
        measured[i] = (
            _SYMBOL[own].sum() / count,
            _CAPITAL[own].sum() / max(letters, 1),
            same[first + 1:last].sum() / count,
            1 - len(np.unique(pairs[first:last - 1])) / max(count - 1, 1) if count > 1 else 0,
            1 - _MARK[ends].mean(),
            1 - letters / len(own),
        )
        features[i] = np.sqrt(np.bincount(places[a:max(b - 3, a + 1)], minlength=PLACES) / max(b - a - 3, 1))
    # Repetition shows in no character pattern, so its degree has places of its own.
    for trait in (2, 3):
        step = np.minimum(measured[:, trait] * 10, 9).astype(np.uint64)
        spot = (mix(step + np.uint64(100 * trait)) % np.uint64(PLACES)).astype(np.int64)
        features[np.arange(n), spot] += 1
    features[np.diff(words.bounds) == 0] = 0
    return measured, features


def votes(measured: np.ndarray) -> np.ndarray:
    limits = np.array(list(LABELLERS.values()))
    return np.where(measured >= limits[:, 0], JUNK, np.where(measured <= limits[:, 1], GOOD, SILENT))


def pattern_odds(patterns: np.ndarray, counts: np.ndarray, turns: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance that texts with each vote pattern are good, and every labeller's chances of its votes.

    The second result has, per labeller, the chance of each vote on junk and on good texts.
    """
    said = np.stack([patterns == vote for vote in (JUNK, GOOD, SILENT)], axis=2).astype(float)
    good = (1 + (patterns == GOOD).sum(1)) / (2 + (patterns != SILENT).sum(1) + 3 * (patterns == JUNK).sum(1))
    for _ in range(turns):
        weight = np.stack([(1 - good) * counts, good * counts])
        chance = np.einsum("cp,plv->clv", weight, said) + 0.5
        chance /= chance.sum(2, keepdims=True)
        rate = (weight.sum(1) + 1) / (counts.sum() + 2)
        score = np.log(rate)[:, None] + np.einsum("plv,clv->cp", said, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
    return good, chance.transpose(1, 0, 2)


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 1e-3, turns: int = 15) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the constant."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (guess - target) / len(x) + ridge * weights
        bend = (x * (guess * (1 - guess))[:, None]).T @ x / len(x) + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(bend, slope)
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    #: Per labeller, the chance of the votes junk, good and none on junk and on good texts.
    labellers: dict[str, np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        found = 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))
        return np.where(features.any(1), found, 0.0)


def fit_quality(docs: DataFrame, text_col: str = "text", fit_rows: int = 8000) -> QualityModel | None:
    """Learn labeller accuracies from all documents, and the scorer from a sample of about ``fit_rows``.

    None when no document has a word.
    """
    limit_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "quality")
    source = docs.select(F.col(text_col).alias("text"))
    total = docs.count()
    if not total:
        return None
    # Drawn by row: ids may be null or repeated.
    chosen = source.select("text", (F.rand(17) < fit_rows / total).alias("picked"))
    schema = "pattern long, features binary"
    powers = 3 ** np.arange(len(LABELLERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                measured, features = traits(part.column("text"))
                real = np.flatnonzero(features.any(1))
                keep = part.column("picked").to_numpy(zero_copy_only=False)
                held = [features[i].tobytes() if keep[i] else None for i in real]
                yield pa.RecordBatch.from_arrays([pa.array(votes(measured[real]) @ powers), pa.array(held, pa.binary())], names=["pattern", "features"])

    seen = scratch.keep(chosen.mapInArrow(run, schema), "votes")
    counts = seen.groupBy("pattern").count().orderBy("pattern").collect()
    if not counts:
        return None
    names = np.array([r["pattern"] for r in counts])
    patterns = names[:, None] // powers % 3
    good, chances = pattern_odds(patterns, np.array([r["count"] for r in counts], dtype=float))
    sample = seen.where("features is not null").collect()
    scratch.drop("votes")
    if not sample:
        return None
    sample.sort(key=lambda r: bytes(r["features"]))
    features = np.frombuffer(b"".join(r["features"] for r in sample), dtype=np.float32).reshape(len(sample), -1)
    target = good[np.searchsorted(names, [r["pattern"] for r in sample])]
    return QualityModel(fit_linear(features, target), dict(zip(LABELLERS, chances)))


def score_quality(docs: DataFrame, model: QualityModel | None, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``score_col``: the chance, 0 to 1, that the text is good.

    Null texts and texts without words score 0, and so do all texts without a model.  All
    rows stay as they are; a column already named ``score_col`` is replaced.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.zeros(len(texts)))
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array(np.concatenate([model.score(traits(part.column("text"))[1]) for part in chunks(batch, "text")]))

    return docs.withColumn(score_col, score(F.col(text_col)))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fit_quality(docs)).select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))
