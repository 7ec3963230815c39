"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its distinct word shingles.  For every set, a sketch keeps
the smallest of many exponentially distributed hash values per register, on an
exponential scale and truncated to 16 bits.  Sketches of parts merge by taking the
larger register, and equal registers are as likely as the sets are similar.

1. Documents with equal sets form one class; one document stands for it.
2. Bands of registers put classes into buckets.  In small buckets, pairs are kept
   whose similarity, estimated by likelihood from both sketches, may reach the
   threshold.  Members of large buckets are all kept together.
3. The kept pairs form groups, which are cut into blocks and compared on full sets, two
   blocks at a time, so a group of any size is spread over tasks.  The first block meets
   all others.  Members that this links need no more comparisons with each other, so the
   work for a large group of copies grows with its size, not with the square.
4. Confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.components import connected_components
from creditloop.llm.row_numbers import ROW, number_rows
from creditloop.llm.runs import sorted_runs
from creditloop.llm.words import chunks, limit_batches, mix, shingle_sets, split_words, text_bytes
from creditloop.session import Scratch


@dataclass(frozen=True)
class NearDuplicateSettings:
    """``width`` words a shingle; link at ``percent`` of the union or more.

    With 32 bands of 6 registers, a pair at a similarity of 0.8 shares no band with a
    probability of 6 in 100,000.  ``pair_bucket`` is the largest bucket whose pairs
    are listed; larger ones go to block-wise comparison instead.
    """

    width: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6
    pair_bucket: int = 32
    block: int = 192
    #: How far below the threshold an estimate may lie: over four standard errors of 192 registers.
    slack: float = 0.13


#: Base of the exponential scale and rate of the hash values; 16 bits then hold sets of any size.
_SCALE, _RATE, _TOP = 1.001, 20.0, 65535


def registers(shingles: np.ndarray, firsts: np.ndarray, count: int) -> np.ndarray:
    """Sketch every non-empty set; ``firsts`` has the start of each in ``shingles``."""
    turns = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(firsts), count), dtype=np.uint16)
    for i, turn in enumerate(turns):
        lowest = np.minimum.reduceat(shingles * turn, firsts)
        draw = -np.log1p(-(lowest.astype(np.float64) + 0.5) * 2.0**-64) / _RATE
        out[:, i] = np.clip(np.floor(1 - np.log(draw) / np.log(_SCALE)), 0, _TOP)
    return out


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sets, given both sketches and both sizes."""
    higher, lower = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - higher - lower
    part_a = (size_a / (size_a + size_b))[:, None]
    part_b = 1 - part_a
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(part_a / part_b, part_b / part_a)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (_SCALE - 1) / _SCALE) / np.log(_SCALE), 1e-12, 1)

    up, down = chance(part_a - part_b * grid), chance(part_b - part_a * grid)
    score = higher * np.log(up) + lower * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-12, 1))
    return grid[np.arange(len(grid)), score.argmax(1)]


def _sketches(docs: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    schema = T.StructType([
        docs.schema["id"],
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()),
        T.StructField("set_b", T.LongType()),
        T.StructField("sketch", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(*text_bytes(part.column("text")), lower=True)
                shingles, bounds = shingle_sets(words, s.width)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                keys = np.zeros((2, len(sizes)), dtype=np.uint64)
                sketches = [None] * len(sizes)
                if len(full):
                    firsts = bounds[:-1][full]
                    keys[0, full] = np.add.reduceat(mix(shingles + np.uint64(1)), firsts)
                    keys[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5555555555555555)), firsts)
                    for i, own in zip(full, registers(shingles, firsts, s.bands * s.rows)):
                        sketches[i] = own.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), *map(pa.array, keys.view(np.int64)), pa.array(sketches, pa.binary())],
                    names=schema.names,
                )

    return docs.mapInArrow(run, schema)


def _bands(classes: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    schema = T.StructType([T.StructField("band", T.LongType()), classes.schema["id"], T.StructField("size", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            held = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.uint16)
            held = held.reshape(batch.num_rows, s.bands, s.rows).astype(np.uint64)
            for band in range(s.bands):
                key = np.full(batch.num_rows, band + 1, dtype=np.uint64)
                for row in range(s.rows):
                    key = mix(key * np.uint64(65537) + held[:, band, row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("id"), batch.column("n_shingles")], names=schema.names
                )

    return classes.select("id", "n_shingles", "sketch").mapInArrow(run, schema)


#: Bits in a map of ids, sent to executors as at most a million rows of 64 bits.
_MARKS = 1 << 26


def _among(rows: DataFrame, column: str, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` without most of those whose ``column`` is in no row of ``wanted``, ahead of a join.

    The test is a bit map of hashed values.  Values that share a bit pass it, and the join
    then drops them, so the map saves shuffling and never decides.
    """
    spot = F.pmod(F.xxhash64(column), F.lit(_MARKS))
    spots = wanted.select(F.floor(spot / 64).alias("_part"), (spot % 64).cast("int").alias("_bit"))
    marks = scratch.keep(spots.groupBy("_part").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")), "marks")
    marked = F.call_function("shiftright", F.col("_bits"), (spot % 64).cast("int")).bitwiseAND(F.lit(1)) == 1
    return rows.join(F.broadcast(marks), (F.floor(spot / 64) == F.col("_part")) & marked, "left_semi")


def _possible_links(classes: DataFrame, s: NearDuplicateSettings, scratch: Scratch) -> DataFrame:
    """Edges that bring together every two classes that share a band and may be similar enough."""
    bands = scratch.keep(_bands(classes, s), "bands")
    buckets = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("first")).where("members > 1")
    buckets = scratch.keep(buckets, "buckets")
    shared = scratch.keep(_among(bands, "band", buckets, scratch).join(buckets, "band"), "shared")
    scratch.drop("bands", "buckets")
    large = shared.where(F.col("members") > s.pair_bucket).select(F.col("first").alias("a"), F.col("id").alias("b"))
    small = shared.where(F.col("members") <= s.pair_bucket)
    left = small.select("band", F.col("id").alias("a"), F.col("size").alias("size_a"))
    right = small.select("band", F.col("id").alias("b"), F.col("size").alias("size_b"))
    pairs = (
        left.join(right, "band")
        .where("a < b")
        .where(100 * F.least("size_a", "size_b") >= s.percent * F.greatest("size_a", "size_b"))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    compared = _among(classes, "id", small, scratch)
    for end in ("a", "b"):
        pairs = pairs.join(compared.select(F.col("id").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    least = s.percent / 100 - s.slack

    @F.arrow_udf("boolean")
    def may_link(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        if not len(a):
            return pa.array([], pa.bool_())
        first, second = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(len(x), -1) for x in (a, b))
        sizes = (x.to_numpy(zero_copy_only=False).astype(float) for x in (size_a, size_b))
        return pa.array(likely_similarity(first, second, *sizes) >= least)

    near = pairs.where(may_link("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b")
    return near.unionByName(large)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets reach ``percent`` of their union with each other, exactly."""
    sizes = np.array([len(x) for x in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    step = 8192
    for first in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [first, first + step])
        dense = np.zeros((len(sets), step), dtype=np.float32)
        dense[row[a:b], column[a:b] - first] = 1
        both += dense @ dense.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def lowest_reachable(link: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    label = np.arange(len(link))
    while True:
        lower = np.minimum(label, np.where(link, label[None, :], len(link)).min(1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _confirmed(docs: DataFrame, groups: DataFrame, s: NearDuplicateSettings, scratch: Scratch) -> DataFrame:
    """Links between members of a group, from their full sets: enough of them to connect what is linked."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / s.block).alias("blocks"))
    members = scratch.keep(groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "members")
    # The first block meets every other one; a group of one block is compared with itself.
    other = F.when(F.col("block") > 0, F.array(F.lit(0).cast("long"))).when(F.col("blocks") == 1, F.array("block"))
    first = members.withColumn("other", F.explode(F.coalesce(other, F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1))))
    links = scratch.keep(_compared(docs, first, s, scratch), "first-links")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    open_members = scratch.keep(_still_open(large.select("component", "id"), connected_components(links, scratch), s), "open-members")
    if open_members.isEmpty():
        return links
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    apart = "other != block and (pooled or other < start or other >= stop)"
    return links.unionByName(_compared(docs, open_members.withColumn("other", others).where(apart), s, scratch))


def _still_open(members: DataFrame, clusters: DataFrame, s: NearDuplicateSettings) -> DataFrame:
    """New blocks for the members of large groups, without groups that are linked throughout.

    A cluster of linked members that fills a block gets blocks of its own, ``start`` to
    ``stop``, which needn't be compared with each other.  All other members are ``pooled``.
    """
    known = members.join(clusters.select("id", F.col("component").alias("cluster")), "id", "left")
    full = known.where("cluster is not null").groupBy("cluster").agg(F.count("*").alias("_n")).where(F.col("_n") >= s.block)
    known = known.join(full, "cluster", "left").withColumn("cluster", F.when(F.col("_n").isNotNull(), F.col("cluster"))).drop("_n")
    parts = known.groupBy("component", "cluster").agg(F.ceil(F.count("*") / s.block).alias("own"))
    group = Window.partitionBy("component")
    upto = group.orderBy("cluster").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.select(
        F.col("component").alias("_component"), F.col("cluster").alias("_cluster"), "own",
        F.sum("own").over(upto).alias("stop"), F.sum("own").over(group).alias("blocks"), F.count("*").over(group).alias("_parts"),
    ).where("_parts > 1 or _cluster is null")
    same = (F.col("component") == F.col("_component")) & F.col("cluster").eqNullSafe(F.col("_cluster"))
    start = F.col("stop") - F.col("own")
    return known.join(parts, same).select(
        "component", "id", "blocks", start.alias("start"), "stop", F.col("cluster").isNull().alias("pooled"),
        (start + F.pmod(F.xxhash64("id"), "own")).alias("block"),
    )


def _compared(docs: DataFrame, members: DataFrame, s: NearDuplicateSettings, scratch: Scratch) -> DataFrame:
    """Links found by comparing each member's ``block`` with its ``other``, both blocks of one group."""
    kind = docs.schema["id"]
    held = T.StructType([kind, T.StructField("shingles", T.BinaryType())])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                shingles, bounds = shingle_sets(split_words(*text_bytes(part.column("text")), lower=True), s.width)
                own = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own, pa.binary())], names=held.names)

    sets = _among(docs.where("id is not null"), "id", members, scratch).mapInArrow(to_sets, held)
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task")
    tasks = members.select("id", task).join(sets, "id").select("task", "id", "shingles")
    edges = T.StructType([T.StructField("a", kind.dataType), T.StructField("b", kind.dataType)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, "task"):
            sets = [np.frombuffer(x, dtype=np.uint64) for x in run.column("shingles").to_pylist()]
            if len(sets) > 1:
                root = lowest_reachable(linked(sets, s.percent))
                found = np.flatnonzero(root != np.arange(len(root)))
                ids = run.column("id")
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(root[found])), ids.take(pa.array(found))], names=["a", "b"])

    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, edges)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """Component of linked documents for every row of ``docs``.

    Two documents are linked when their shingle sets share at least
    ``settings.percent`` of their union.  Returns ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (true for that smallest id).

    Letters A-Z count as a-z.  A text with fewer words than a shingle is one shingle;
    a null text or one without words has none, is linked with nothing and is kept.
    Rows that repeat an id are one document with several texts: each gets a row, and
    their links count together.  A row with a null id gets a null component and a
    null ``kept``.  Other columns are ignored; an empty table gives an empty result.
    """
    limit_batches(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = scratch.keep(_sketches(docs, settings), "sketches")
    classes = scratch.keep(
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "classes",
    )
    groups = connected_components(_possible_links(classes, settings, scratch), scratch)
    found = connected_components(_confirmed(docs, groups, settings, scratch), scratch)
    firsts = classes.select("set_a", "set_b", F.col("id").alias("first"))
    joined = sketches.select("id", "n_shingles", "set_a", "set_b").join(firsts, ["set_a", "set_b"], "left")
    component = F.coalesce("component", "first", "id")
    result = joined.join(found.select(F.col("id").alias("first"), "component"), "first", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.when(F.col("id").isNotNull(), F.col("id") == component).alias("kept"),
    )
    return result


def first_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: NearDuplicateSettings = NearDuplicateSettings(),
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Each row is a document of its own, so ids may be null or repeated; null ids come last.
    Rows with a null text or one without words all stay.
    """
    scratch = Scratch(docs.sparkSession, "first-copies")
    rows = number_rows(docs, scratch)
    groups = near_duplicates(rows, ROW, text_col, settings).select(ROW, "component_id")
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_col), F.col(ROW).alias("row"))
    ranked = rows.select(ROW, order.alias("_order")).join(groups, ROW)
    firsts = ranked.groupBy("component_id").agg(F.min("_order").alias("_first")).select(F.col("_first.row").alias(ROW))
    # One bit a row, 64 to a number: small enough to send to the texts, which then needn't be shuffled.
    part, bit = F.shiftright(ROW, 6), (F.col(ROW) % 64).cast("int")
    marks = firsts.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = F.call_function("shiftright", F.col("_bits"), bit).bitwiseAND(F.lit(1)) == 1
    return rows.join(scratch.keep(marks, "marks"), (part == F.col("_part")) & marked, "left_semi").drop(ROW)


def document_components(spark, folder: str) -> DataFrame:
    """Components of documents whose four-word shingle sets overlap by 80% or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, settings=NearDuplicateSettings(width=4))
