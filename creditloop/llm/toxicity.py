"""Toxicity of texts by their nearest labelled examples.

Words that stand out in toxic or in harmless examples make up the vocabulary; all
documents together give their inverse frequencies.  The examples, as TF-IDF vectors, lie in
an inverted index of small blocks that keeps each word's greatest weight per block.  These
bound the cosine of a whole block, so blocks that can't hold one of the nearest examples
are skipped and the result stays exact.  The neighbours vote by similarity, beside a few
votes for the general rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.folds import fold, picked
from creditloop.llm.runs import run_places
from creditloop.llm.words import chunks, limit_batches, split_words, text_bytes, unit_breaks


@dataclass(frozen=True)
class ToxicitySettings:
    """``fit_rows`` bounds the labelled examples, ``most_words`` the vocabulary."""

    fit_rows: int = 20_000
    most_words: int = 4096
    #: A word stands out when its log odds ratio, less two standard errors, is above this.
    stands_out: float = 1.2
    neighbours: int = 25
    prior_votes: float = 6.0
    threshold: float = 0.3
    block: int = 64


class Postings:
    """Which examples hold a word and with what weight, by word and block of examples.

    Every run of a word in a block also has its greatest weight.  Only weights above zero are
    held, so the size follows the words of the examples, not the vocabulary.
    """

    def __init__(self, example: np.ndarray, word: np.ndarray, weight: np.ndarray, words: int, block: int):
        order = np.lexsort((example, word))
        self.example, self.weight = example[order].astype(np.int32), weight[order]
        word, part = word[order], example[order] // block
        first = np.ones(len(order), dtype=bool)
        first[1:] = (word[1:] != word[:-1]) | (part[1:] != part[:-1])
        self.starts = np.flatnonzero(first)
        self.sizes = np.diff(np.append(self.starts, len(order)))
        self.block = part[self.starts].astype(np.int32)
        self.highest = np.maximum.reduceat(self.weight, self.starts) if len(order) else self.weight
        self.of_word = np.searchsorted(word[self.starts], np.arange(words + 1))
        self.blocks = int(self.block.max(initial=-1)) + 1


@dataclass
class ExampleIndex:
    """Block-max inverted index over example vectors; equal vectors are one entry."""

    words: np.ndarray  # sorted hashes
    idf: np.ndarray
    postings: Postings
    counts: np.ndarray  # examples per vector
    toxic: np.ndarray  # toxic ones among them
    ids: list  # one example per vector
    empty_rate: float  # share of toxic examples among those without any word of the vocabulary
    rate: float

    def nearest(self, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries with the highest cosines that together hold ``k`` examples, and the cosines, exactly.

        A block's cosines can't exceed the sum of its words' greatest weights times the
        query's.  Blocks are read in the order of these bounds, a few at first, until no
        other can hold a nearer example.
        """
        p, used = self.postings, np.flatnonzero(vector)
        sizes = p.of_word[used + 1] - p.of_word[used]
        runs, share = run_places(p.of_word[used], sizes), np.repeat(vector[used], sizes)
        bounds = np.bincount(p.block[runs], p.highest[runs] * share, minlength=p.blocks)
        order = np.argsort(-bounds, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        turn = place[p.block[runs]]
        by_turn = np.argsort(turn, kind="stable")
        turn, runs, share = turn[by_turn], runs[by_turn], share[by_turn]
        found, cosines, least = np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
        at, step = 0, 4
        while at < len(order) and bounds[order[at]] > 0 and bounds[order[at]] >= least - 1e-9:
            own = slice(*np.searchsorted(turn, [at, at + step]))
            spots = run_places(p.starts[runs[own]], p.sizes[runs[own]])
            near = np.bincount(p.example[spots], p.weight[spots] * np.repeat(share[own], p.sizes[runs[own]]), minlength=len(self.counts))
            new = np.flatnonzero(near)
            found, cosines = np.concatenate([found, new]), np.concatenate([cosines, near[new]])
            best = np.lexsort((found, -cosines.round(9)))
            held = np.cumsum(self.counts[found[best]])
            if len(held) and held[-1] >= k:
                best = best[:np.searchsorted(held, k) + 1]
                least = cosines[best[-1]]
            found, cosines = found[best], cosines[best]
            at, step = at + step, 2 * step
        return found, cosines


def weigh(words: np.ndarray, idf: np.ndarray, column: pa.Array) -> Iterator[np.ndarray]:
    """TF-IDF vector of each text over the vocabulary, at length one; zero without any of its words."""
    data, offsets = text_bytes(column)
    found = split_words(data, offsets, lower=True, breaks=unit_breaks(data))
    place = np.searchsorted(words, found.hashes).clip(max=max(len(words) - 1, 0))
    known = np.flatnonzero(words[place] == found.hashes) if len(words) else np.zeros(0, dtype=np.int64)
    bounds = np.searchsorted(known, found.bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        vector = np.bincount(place[known[a:b]], minlength=len(words)).astype(np.float64)
        if b > a:
            vector = np.log1p(vector) * idf
            vector /= np.sqrt((vector * vector).sum())
        yield vector


def _distinct_words(docs: DataFrame, keep: np.ndarray | None = None) -> DataFrame:
    """``word`` and ``toxic`` once per document that has the word; with ``keep``, counts of those words per batch."""
    schema = "word long, toxic long, documents long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                found = split_words(data, offsets, lower=True, breaks=unit_breaks(data))
                row = np.repeat(np.arange(part.num_rows), np.diff(found.bounds))
                hashes = found.hashes
                if keep is not None:
                    place = np.searchsorted(keep, hashes).clip(max=len(keep) - 1)
                    known = keep[place] == hashes
                    each = np.unique(row[known] * len(keep) + place[known]) % len(keep)
                    count = np.bincount(each, minlength=len(keep))
                    total = count if total is None else total + count
                    continue
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                first = np.ones(len(row), dtype=bool)
                first[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)[row[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[first].view(np.int64)), pa.array(toxic), pa.array(np.ones(len(toxic), dtype=np.int64))],
                    names=["word", "toxic", "documents"],
                )
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(keep.view(np.int64)), pa.array(np.zeros(len(keep), dtype=np.int64)), pa.array(total)], names=["word", "toxic", "documents"]
            )

    return docs.mapInArrow(run, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ExampleIndex | None:
    """Index a sample of about ``settings.fit_rows`` labelled documents.

    Labels other than 0 and 1 are left out; an id with several labels is toxic if one says
    so.  Document frequencies cover all of ``docs``.  None without any usable label.
    """
    limit_batches(docs.sparkSession)
    s = settings
    marks = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("toxic"))
        .where("id is not null and toxic in (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    total = marks.count()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not total:
        return None
    sample = marks.where(picked("id", min(1.0, s.fit_rows / total)))
    examples = texts.join(F.broadcast(sample), "id")  # bounded by fit_rows
    counts = sample.groupBy("toxic").count().collect()
    harmless, toxic = (sum(r["count"] for r in counts if r["toxic"] == side) for side in (0, 1))
    a, n = F.col("a") + 0.5, F.col("n")
    b = n - F.col("a") + 0.5
    c, d = toxic + 0.5 - F.col("a") + 0.5, harmless - n + F.col("a") + 1.0
    odds = F.log(a * d / (b * c))
    clear = F.abs(odds) - 2 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    seen = _distinct_words(examples.select("text", "toxic")).groupBy("word").agg(F.sum("toxic").alias("a"), F.sum("documents").alias("n"))
    chosen = seen.where("n > 2").withColumn("clear", clear).where(F.col("clear") > s.stands_out).orderBy(F.desc("clear"), "word").limit(s.most_words)
    words = np.sort(np.array([r["word"] for r in chosen.select("word").collect()], dtype=np.int64).view(np.uint64))
    idf = np.zeros(len(words))
    if len(words):
        everywhere = _distinct_words(texts.select("text"), words).groupBy("word").agg(F.sum("documents").alias("n")).collect()
        often = {r["word"]: r["n"] for r in everywhere}
        size = texts.count()
        idf = np.array([np.log((1 + size) / (1 + often[int(w)])) + 1 for w in words.view(np.int64)])
    rows = examples.select("id", "toxic", "text").mapInArrow(_vectors(words, idf), T.StructType([
        texts.schema["id"], T.StructField("toxic", T.LongType()), T.StructField("vector", T.BinaryType())
    ])).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    empty = [r for r in rows if not r["vector"]]
    full = sorted((r for r in rows if r["vector"]), key=lambda r: bytes(r["vector"]))
    held = [np.frombuffer(r["vector"]).reshape(2, -1) for r in full]
    # Examples with the same chief word share blocks, which keeps the bounds of other blocks low.
    chief = [(place[weight.argmax()], -weight.max()) for place, weight in held]
    order = sorted(range(len(full)), key=chief.__getitem__)
    full, held = [full[i] for i in order], [held[i] for i in order]
    place, weight = np.concatenate([np.zeros((2, 0)), *held], axis=1)
    example = np.repeat(np.arange(len(full)), [h.shape[1] for h in held])
    number = sum(r["n"] for r in empty)
    return ExampleIndex(
        words, idf, Postings(example, place.astype(np.int64), weight, len(words), s.block),
        np.array([r["n"] for r in full], dtype=np.int64), np.array([r["toxic"] for r in full], dtype=np.int64),
        [r["id"] for r in full], (sum(r["toxic"] for r in empty) + 0.1) / (number + 1), (toxic + 0.1) / (toxic + harmless + 1),
    )


def _vectors(words: np.ndarray, idf: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                held = []
                for vector in weigh(words, idf, part.column("text")):
                    place = np.flatnonzero(vector)
                    held.append(np.stack([place, vector[place]]).tobytes())
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("toxic"), pa.array(held, pa.binary())], names=["id", "toxic", "vector"])

    return run


def score_toxicity(
    docs: DataFrame, index: ExampleIndex | None, settings: ToxicitySettings = ToxicitySettings(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` and ``evidence`` (ids of the nearest examples) for each row.

    A text without any word of the vocabulary, null and empty ones included, gets the rate of
    toxic examples among those like it; without an index all scores are 0.  Each input row,
    repeated or with a null id, gives a row.  Other columns are ignored; an empty table
    gives an empty result.
    """
    limit_batches(docs.sparkSession)
    s = settings
    source = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    kind = source.schema[id_col]
    schema = T.StructType([
        kind, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("evidence", T.ArrayType(kind.dataType))
    ])

    def judge(vector: np.ndarray) -> tuple[float, list]:
        if not vector.any():
            return index.empty_rate, []
        found, cosines = index.nearest(vector, s.neighbours)
        votes = (cosines * index.toxic[found]).sum() + s.prior_votes * index.rate
        return float(votes / ((cosines * index.counts[found]).sum() + s.prior_votes)), [index.ids[i] for i in found[:3]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                if index is None:
                    found = [(0.0, [])] * part.num_rows
                else:
                    found = [judge(vector) for vector in weigh(index.words, index.idf, part.column("_text"))]
                score = np.array([x[0] for x in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= s.threshold).astype(np.int32)), pa.array([x[1] for x in found], pa.list_(part.column(0).type))],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three of four folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 4) != 2)
    found = score_toxicity(docs, fit_toxicity(docs, labels))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted", "evidence")
