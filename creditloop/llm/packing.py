"""Pack tokenized documents into training sequences: concatenate all, cut at fixed windows.

The first pass tokenizes every document once and keeps its ids, with the tokens before
it in its partition.  The sums of the partitions, one number each, then give every
document its place in one long stream.  The second pass cuts the stream into windows; a
document that crosses a boundary gives one piece on each side.  Only the last window
can need padding.
"""

from __future__ import annotations

import zlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.runs import run_places
from creditloop.llm.words import chunks, limit_batches, split_words, text_bytes, unit_breaks
from creditloop.session import Scratch



def _grown(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` of them, at least doubled when it must grow."""
    return values if len(values) >= size else np.concatenate([values, np.zeros(max(size, len(values)), dtype=values.dtype)])


class WordTokenizer:
    """Token ids of whole texts, looked up by word.

    For tokenizers that ignore case, drop white space and split letters, single digits
    and punctuation before merging; each distinct word is then tokenized once.  Texts
    that spell out a special token are tokenized as a whole.
    """

    #: Words remembered at once.  Beyond that, those seen in most batches stay, half as many.
    MOST_WORDS = 200_000

    def __init__(self, path: str):
        # A task has one core; threads of its own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.slots: dict[int, int] = {}
        self.pool = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def _add(self, keys: list[int], ids: np.ndarray, sizes: np.ndarray, uses: np.ndarray) -> None:
        first, begin = len(self.slots), self.ends[len(self.slots)]
        stops = begin + np.cumsum(sizes)
        self.pool = _grown(self.pool, begin + len(ids))
        self.pool[begin:begin + len(ids)] = ids
        self.ends = _grown(self.ends, first + len(keys) + 1)
        self.ends[first + 1:first + 1 + len(keys)] = stops
        self.uses = _grown(self.uses, first + len(keys))
        self.uses[first:first + len(keys)] = uses
        self.slots.update(zip(keys, range(first, first + len(keys))))

    def _forget(self) -> None:
        """Keep the half of the memory that was of most use, and let older uses count less."""
        n = len(self.slots)
        kept = np.sort(np.argsort(-self.uses[:n], kind="stable")[:self.MOST_WORDS // 2])
        keys = np.fromiter(self.slots, dtype=np.uint64, count=n)[kept].tolist()
        starts, sizes, uses = self.ends[kept], np.diff(self.ends[:n + 1])[kept], self.uses[kept] // 2
        ids = self.pool[run_places(starts, sizes)]
        self.slots = {}
        self._add(keys, ids, sizes, uses)

    def _learn(self, words: list[str], keys: list[int]) -> None:
        """Tokenize new words, in runs joined by spaces where each is one unit to the tokenizer."""
        plain = [i for i, w in enumerate(words) if w.isascii() and "'" not in w or w.isalpha()]
        rest = sorted(set(range(len(words))).difference(plain))
        order, ids, sizes = [], [], []
        runs = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        for run, found in zip(runs, self.tokenizer.encode_batch([" ".join(words[i] for i in run) for run in runs], add_special_tokens=False)):
            unit = np.array(found.word_ids, dtype=np.int64)
            if len(unit) and unit[-1] == len(run) - 1:
                order += run
                ids.append(np.array(found.ids, dtype=np.uint32))
                sizes.append(np.bincount(unit, minlength=len(run)))
            else:
                rest += run
        for found in self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False):
            ids.append(np.array(found.ids, dtype=np.uint32))
            sizes.append([len(ids[-1])])
        self._add([keys[i] for i in order + rest], np.concatenate(ids), np.concatenate(sizes).astype(np.int64), np.zeros(len(words), dtype=np.int64))

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(column)
        words = split_words(data, offsets, lower=True, breaks=unit_breaks(data))
        keys, firsts, spot = np.unique(words.hashes, return_index=True, return_inverse=True)
        names = keys.tolist()
        if len(self.slots) + len(names) > self.MOST_WORDS:
            self._forget()
        new = [i for i, name in enumerate(names) if name not in self.slots]
        if new:
            raw = data.tobytes()
            at, to = words.starts[firsts[new]].tolist(), words.ends[firsts[new]].tolist()
            self._learn([raw[a:b].decode() for a, b in zip(at, to)], [names[i] for i in new])
        slots = np.fromiter(map(self.slots.__getitem__, names), dtype=np.int64, count=len(names))
        self.uses[slots] += 1
        slots = slots[spot]
        sizes = self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[run_places(self.ends[slots], sizes)]
        out = [ids[a:b] for a, b in zip(before[words.bounds[:-1]], before[words.bounds[1:]])]
        raw = data.tobytes()
        if any(token.encode() in raw for token in self.special):
            for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                text = raw[a:b].decode()
                if any(token in text for token in self.special):
                    out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return out


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 4096,
    end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """Place every token of every document in exactly one sequence of ``length`` tokens.

    A document is the ids of its text, then ``end_id``.  Returns one row per piece:
    ``id_col``, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (place in the sequence); with ``keep_ids``, also
    ``ids``.  All sequences but the last are full.

    ``tokenizer_file`` must name a file on every worker, for a tokenizer as
    ``WordTokenizer`` describes.  Null and empty texts are one end id.  Repeated rows and
    null ids are packed like any others.  Other columns are ignored; an empty table gives
    an empty result.
    """
    limit_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "packing")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"]
    tokens = T.StructType([
        kind,
        T.StructField("part", T.LongType()),
        T.StructField("before", T.LongType()),
        T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        tokenizer = _tokenizer(tokenizer_file)
        for batch in batches:
            for rows in chunks(batch, "text"):
                ids = [np.append(x, np.uint32(end_id)) for x in tokenizer.encode(rows.column("text"))]
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                ends = before + np.cumsum(sizes)
                # Most ids fit in 16 bits; an odd last byte tells that these didn't.
                held = [x.astype(np.uint16).tobytes() if x.max() < 65536 else x.tobytes() + b"\0" for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(np.full(len(ids), part, dtype=np.int64)), pa.array(ends - sizes), pa.array(sizes), pa.array(held, pa.binary())],
                    names=tokens.names,
                )
                before = int(ends[-1])

    kept = scratch.keep(source.mapInArrow(tokenize, tokens), "tokens")
    sums = {r["part"]: r["n"] for r in kept.groupBy("part").agg(F.sum("doc_tokens").alias("n")).collect()}
    firsts, total = {}, 0
    for part in sorted(sums):
        firsts[part], total = total, total + sums[part]

    pieces = T.StructType([
        T.StructField(id_col, kind.dataType),
        *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if keep_ids else []),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots, rows, parts = [], [], []
            for i, (part, before, size, held) in enumerate(zip(*(batch.column(x).to_pylist() for x in tokens.names[1:]))):
                ids = np.frombuffer(held[:-1], dtype="<u4") if len(held) % 2 else np.frombuffer(held, dtype="<u2").astype("<u4")
                place, start = firsts[part] + before, 0
                while start < size:
                    offset = (place + start) % length
                    own = ids[start:start + length - offset]
                    spots.append(i)
                    rows.append((start, len(own), zlib.crc32(own.tobytes()), size, (place + start) // length, offset))
                    if keep_ids:
                        parts.append(own.astype(np.int32))
                    start += len(own)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            lists = [pa.array(parts, pa.list_(pa.int32()))] if keep_ids else []
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(spots, pa.int64())), *map(pa.array, columns), *lists], names=pieces.names)

    return kept.mapInArrow(cut, pieces)


def packed_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens of the word-level BPE vocabulary.

    ``tokenizer_dir`` defaults to the folder in the environment variable TOKENIZER_DIR.
    """
    import os

    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
