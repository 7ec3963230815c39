"""Near-duplicate embeddings by an inverted multi-index, confirmed by exact cosines.

Each unit vector is cut into halves.  A codebook per half maps it to one cell of a
product grid, so a few codewords give many cells.  For a query, cells are visited in
order of the chance that a vector at the threshold lies there, until the chances add
up to the target recall.  All vectors of the visited cells are then compared.  Of two cells,
only one side visits the other, and a link found there counts for both vectors.

How far neighbours lie apart in each direction is measured: on close pairs of a sample,
the walk is widened until it finds the target share of them.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.components import connected_components
from creditloop.llm.near_duplicates import lowest_reachable
from creditloop.llm.runs import sorted_runs
from creditloop.session import Scratch

# Roles of a row in a cell: stored there, asking in its own cell, or asking in another's.
_STORED, _NEIGHBOUR, _VISITOR = 0, 1, 2


@dataclass(frozen=True)
class VectorIndexSettings:
    """``fit_rows`` bounds the sample that the codebooks are fitted on; every row is indexed.

    The number of codewords follows the number of rows, for ``cell_rows`` rows a cell
    on average.  A row is sent to every cell that it visits, so large cells keep the shuffle
    small, while comparing their rows is cheap: ``block`` by ``block`` at a time.  One task
    gets up to ``part_bytes`` of vectors from either side of a cell.
    """

    cosine: float = 0.9
    recall: float = 0.999
    fit_rows: int = 20_000
    cell_rows: int = 4096
    block: int = 1024
    part_bytes: int = 8 << 20


def unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Each vector at length one, as bytes of doubles; None where it has no direction."""
    out: list[bytes | None] = []
    for vector in column:
        if not vector.is_valid or not len(vector.values):
            out.append(None)
            continue
        own = vector.values
        x = np.asarray(own.to_numpy(zero_copy_only=False), dtype=np.float64)
        top = np.abs(x).max() if not own.null_count else np.nan
        if not np.isfinite(top) or top == 0:
            out.append(None)
            continue
        x = x / top
        out.append((x / np.sqrt((x * x).sum())).tobytes())
    return out


def codebook(points: np.ndarray, size: int, turns: int = 12) -> np.ndarray:
    """Centres by k-means, started from evenly spaced sample rows."""
    centres = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(turns):
        near = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        count = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def cell_chances(half: np.ndarray, centres: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row, and per codeword the chance that a neighbour's nearest is that one.

    A neighbour differs by a step in a random direction, whose part towards a codeword
    has the standard deviation ``spread``.  It changes codewords when that part passes the
    plane halfway between the two.
    """
    far = (half**2).sum(1)[:, None] - 2 * half @ centres.T + (centres**2).sum(1)
    own = far.argmin(1)
    apart = np.sqrt(np.maximum(((centres[own][:, None] - centres[None]) ** 2).sum(2), 1e-12))
    plane = (far - far[np.arange(len(half)), own][:, None]) / (2 * apart) / spread
    plane[np.arange(len(half)), own] = 0
    # Upper tail of the normal distribution, to a relative error of a few per cent.
    tail = np.exp(-plane * plane / 2) / (1.64 * plane + np.sqrt(0.76 * plane * plane + 4))
    return own, tail / tail.sum(1, keepdims=True)


def _walk(a: np.ndarray, b: np.ndarray, recall: float) -> list[tuple[int, int]]:
    """Pairs of places in two falling lists in order of their product, until the products add up to ``recall``.

    A pair comes up once both pairs just before it were visited, so only the edge of the
    visited corner is held.
    """
    due, taken = [(-a[0] * b[0], 0, 0)], []
    reached, total = [0] * len(a), 0.0
    while due and total < recall:
        chance, i, j = heapq.heappop(due)
        taken.append((i, j))
        total -= chance
        reached[i] = j + 1
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(due, (-a[i + 1] * b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(due, (-a[i] * b[j + 1], i, j + 1))
    return taken


def visited_cells(first: np.ndarray, second: np.ndarray, recall: float) -> list[np.ndarray]:
    """Cells of the grid for each row, likeliest first, until their chances reach ``recall``."""
    out = []
    order_a, order_b = np.argsort(-first, axis=1), np.argsort(-second, axis=1)
    for a, b, rank_a, rank_b in zip(first, second, order_a, order_b):
        cells = np.array(_walk(a[rank_a].tolist(), b[rank_b].tolist(), recall))
        out.append(rank_a[cells[:, 0]] * len(b) + rank_b[cells[:, 1]])
    return out


def asked_cells(own: int, visited: np.ndarray) -> np.ndarray:
    """A row's own cell, and those visited cells whose rows don't ask back: of any two cells, one asks the other."""
    asks = (visited > own) == ((visited + own) % 2 == 0)
    return np.append(visited[asks & (visited != own)], own)


def close_pairs(sample: np.ndarray, cosine: float, most: int = 2000) -> np.ndarray:
    """Pairs of different sample rows at the threshold or up to a fifth of the way above it.

    These are the hardest to find.  The sample is compared block by block; ``most`` bounds
    the pairs that are returned, spread over the whole sample.
    """
    found = []
    for at in range(0, len(sample), 512):
        near = sample[at:at + 512] @ sample.T
        i, j = np.nonzero((near >= cosine) & (near < cosine + (1 - cosine) / 5))
        own = np.flatnonzero(i + at != j)
        keep = own[np.linspace(0, len(own) - 1, min(len(own), most)).astype(int)]
        found.append(np.stack([i[keep] + at, j[keep]], axis=1))
    pairs = np.concatenate(found)
    return pairs[np.linspace(0, len(pairs) - 1, min(len(pairs), most)).astype(int)]


def fitted_spread(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], s: VectorIndexSettings) -> float:
    """The standard deviation of neighbours in a direction with which the walk finds its share of close pairs.

    It starts from the directions that the sample really uses, which are fewer than its
    dimensions if these are correlated.
    """
    middle = len(books[0][0])
    strength = np.linalg.eigvalsh(np.cov(sample.T)) if len(sample) > 1 else np.ones(1)
    used = strength.sum() ** 2 / max((strength**2).sum(), 1e-300)
    spread = np.sqrt((2 - 2 * s.cosine) / min(max(used, 1.0), sample.shape[1]))
    pairs = close_pairs(sample, s.cosine)
    if not len(pairs):
        return spread
    left, right = sample[pairs[:, 0]], sample[pairs[:, 1]]
    homes = cell_chances(right[:, :middle], books[0], 1.0)[0] * len(books[1]) + cell_chances(right[:, middle:], books[1], 1.0)[0]
    for _ in range(12):
        chances = cell_chances(left[:, :middle], books[0], spread)[1], cell_chances(left[:, middle:], books[1], spread)[1]
        hit = [home in cells for home, cells in zip(homes, visited_cells(*chances, s.recall))]
        if np.mean(hit) >= s.recall - 0.5 / len(hit):
            break
        spread *= 1.15
    return spread


def vector_links(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: VectorIndexSettings = VectorIndexSettings(),
) -> DataFrame:
    """Links of every row of ``vectors`` to others with a cosine of ``settings.cosine`` or more.

    Returns ``id_col``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (true for that
    smallest id).  Cosines are taken in double precision, and no pair below the
    threshold counts.

    Null, empty and zero vectors, and vectors with null or non-finite components, link
    with nothing.  Vectors of different lengths are never compared; each length, of which a
    table should have few, has an index of its own.  Equal vectors are compared once and counted as often as they occur.  A row with a null id
    gets a null component and counts as no one's link.  Other columns are ignored; an
    empty table gives an empty result.
    """
    s = settings
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kind = source.schema["id"]
    unit = T.StructType([kind, T.StructField("unit", T.BinaryType())])

    def to_unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = pa.array(unit_vectors(batch.column("vector")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), units], names=unit.names)

    rows = scratch.keep(source.mapInArrow(to_unit, unit), "rows")
    usable = F.col("unit").isNotNull() & F.col("id").isNotNull()
    classes = scratch.keep(
        rows.where(usable).groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes"
    )
    sizes = classes.groupBy(F.length("unit").alias("width")).count().orderBy("width").collect()
    if sizes:
        compared = [_compare(classes.where(F.length("unit") == r["width"]), r["count"], kind, s, scratch) for r in sizes]
        parts = reduce(DataFrame.unionByName, compared)
        links = parts.where("links > 0").groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
        found = connected_components(parts.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")), scratch)
    else:
        links = classes.select(F.col("id").alias("first"), F.col("copies").alias("links"))
        found = classes.select("id", F.col("id").alias("component"))
    table = (
        classes.select("unit", F.col("id").alias("first"), "copies")
        .join(links, "first", "left")
        .join(found.select(F.col("id").alias("first"), "component"), "first", "left")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (
        rows.withColumn("unit", F.when(usable, F.col("unit")))
        .join(table, "unit", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )


def _compare(classes: DataFrame, total: int, kind: T.StructField, s: VectorIndexSettings, scratch: Scratch) -> DataFrame:
    """Per query and part of a cell: how many rows it links with, and edges that connect what is linked."""
    share = min(1.0, s.fit_rows / total)
    picked = classes.where(F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = np.stack([np.frombuffer(r["unit"]) for r in picked.select("unit").sort("unit").limit(2 * s.fit_rows).collect()] or [np.zeros(2)])
    middle = sample.shape[1] // 2
    size = max(1, round((total / s.cell_rows) ** 0.5))
    books = codebook(sample[:, :middle], size), codebook(sample[:, middle:], size)
    spread = fitted_spread(sample, books, s)
    placed = T.StructType([
        kind,
        T.StructField("unit", T.BinaryType()),
        T.StructField("copies", T.LongType()),
        T.StructField("cell", T.LongType()),
        T.StructField("visits", T.ArrayType(T.LongType())),
    ])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                points = np.frombuffer(b"".join(batch.column("unit").to_pylist())).reshape(batch.num_rows, -1)
                own_a, first = cell_chances(points[:, :middle], books[0], spread)
                own_b, second = cell_chances(points[:, middle:], books[1], spread)
                cells = own_a * len(books[1]) + own_b
                asked = [asked_cells(own, visited).tolist() for own, visited in zip(cells, visited_cells(first, second, s.recall))]
                visits = pa.array(asked, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("unit"), batch.column("copies"), pa.array(cells), visits], names=placed.names
                )

    cells = scratch.keep(classes.select("id", "unit", "copies").mapInArrow(place, placed), "cells")
    parts = F.ceil(F.count("*") / max(s.block, s.part_bytes // (8 * sample.shape[1])))
    stored = cells.groupBy("cell").agg(parts.alias("stored"))
    visits = cells.select("id", F.explode("visits").alias("cell"))
    asked = visits.groupBy("cell").agg(parts.alias("asked"))
    grid = scratch.keep(stored.join(asked, "cell"), "grid")

    def dealt(rows: DataFrame, own: str, other: str, role: Column) -> DataFrame:
        """Deal the rows of a cell to parts, and send each to all parts of the other side."""
        spot = F.pmod(F.xxhash64("id", F.lit(own)), F.col(own))
        each = rows.join(grid, "cell").select(
            "cell", "id", "unit", "copies", role.alias("role"), spot.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )
        return each.select(F.xxhash64("cell", F.col("stored").cast("long"), F.col("asked").cast("long")).alias("task"), "id", "unit", "copies", "role")

    visitors = cells.select("id", "unit", "copies", F.col("cell").alias("home"), F.explode("visits").alias("cell"))
    queries = dealt(visitors, "asked", "stored", F.when(F.col("home") == F.col("cell"), _NEIGHBOUR).otherwise(_VISITOR))
    members = dealt(cells.select("id", "unit", "copies", "cell"), "stored", "asked", F.lit(_STORED))
    result = T.StructType([kind, T.StructField("links", T.LongType()), T.StructField("other", kind.dataType)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, "task"):
            role = run.column("role").to_numpy(zero_copy_only=False)
            points = np.frombuffer(b"".join(run.column("unit").to_pylist())).reshape(run.num_rows, -1)
            ids, copies = run.column("id"), run.column("copies").to_numpy()
            names = ids.dictionary_encode().indices.to_numpy(zero_copy_only=False)
            stored = np.flatnonzero(role == _STORED)
            for asker in (_NEIGHBOUR, _VISITOR):
                asking = np.flatnonzero(role == asker)
                for i, j in itertools.product(range(0, len(asking), s.block), range(0, len(stored), s.block)):
                    asks, has = asking[i:i + s.block], stored[j:j + s.block]
                    near = points[asks] @ points[has].T >= s.cosine
                    if asker == _NEIGHBOUR:
                        near &= names[asks][:, None] != names[has][None, :]
                    row, column = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
                    if not len(row):
                        continue
                    near = near[np.ix_(row, column)]
                    asks, has = asks[row], has[column]
                    yield counted(ids.take(pa.array(asks)), near @ copies[has])
                    if asker == _VISITOR:
                        yield counted(ids.take(pa.array(has)), copies[asks] @ near)
                    # Both sides as one graph: a query and its stored row are the same vector, which later steps bring together.
                    n = len(row)
                    graph = np.zeros((n + len(column), n + len(column)), dtype=bool)
                    graph[:n, n:] = near
                    graph |= graph.T
                    root = lowest_reachable(graph)
                    own = np.flatnonzero(root != np.arange(len(root)))
                    spots = np.concatenate([asks, has])
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(spots[own])), pa.array(np.zeros(len(own), dtype=np.int64)), ids.take(pa.array(spots[root[own]]))],
                        names=result.names,
                    )

    def counted(ids: pa.Array, links: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([ids, pa.array(links), pa.nulls(len(ids), ids.type)], names=result.names)

    both = queries.unionByName(members)
    return scratch.keep(both.repartition("task").sortWithinPartitions("task").mapInArrow(compare, result), "links")


def embedding_components(spark, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    return vector_links(spark.read.parquet(f"{folder}/embeddings.parquet"))
