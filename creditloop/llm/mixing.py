"""Mix sources to target weights by copying documents a whole number of times.

Every source has a target number of words, so each of its documents should occur
``target / source words`` times.  The whole part of that is certain.  The fraction is a
probability, which pivotal rounding makes zero or one: two documents at a time trade
words until one of them is settled, so the source's expected words stay as they are.
Groups of documents are settled in parallel, and what each leaves open, one document,
meets in the next level of a reduction tree.  The last open document of a source goes to
the nearer side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditloop.llm.row_numbers import ROW, number_equal_rows, number_rows
from creditloop.llm.runs import sorted_runs
from creditloop.session import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def word_targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share out the sum of ``sizes`` by weight, with at most ``most`` times a source's size for each.

    What a source can't take goes to the others by weight, until none is above.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def settle(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round chances to zero or one by trading words between neighbours.

    Returns the chances and the position of the one that may stay open, or -1.
    """
    out, held = chance.copy(), -1
    draws = random.random(len(out))
    for i in np.flatnonzero((out > 0) & (out < 1)).tolist():
        if held < 0:
            held = i
            continue
        p, q, a, b = out[held], out[i], float(size[held]), float(size[i])
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if draws[i] * (up + down) < down:  # the held one gains, this one loses
            if (1 - p) * a <= q * b:
                out[held], out[i] = 1.0, q - up / b
            else:
                out[held], out[i] = p + up / a, 0.0
        elif p * a <= (1 - q) * b:
            out[held], out[i] = 0.0, q + down / b
        else:
            out[held], out[i] = p - down / a, 1.0
        for k in (held, i):
            if out[k] < 1e-12 or out[k] > 1 - 1e-12:
                out[k] = round(out[k])
        held = next((k for k in (held, i) if 0 < out[k] < 1), -1)
    return out, held


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    most: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 20_000,
    group_rows: int = 20_000,
    row_col: str | None = None,
) -> DataFrame:
    """How often each document is taken, so that sources reach their target words.

    Sources in code point order, a null source last, weigh ``weights`` in turn and share
    the words of all documents; no target exceeds ``most`` times its source.  Returns
    ``id_col``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken``
    (words, repeats counted), one row per input row.  The words taken from a source differ
    from its target by at most half its longest document.

    Null texts and texts without words have size 0 and are never taken.  Repeated rows
    and null ids are drawn like any others.  The result depends on the rows and ``seed``
    only, not on partitions.  ``row_col``, if given, is returned too and tells for which row
    a count is; it has no part in the draw.  One row per source, never documents, reaches the driver.
    Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    row = [F.col(row_col).alias("row")] if row_col else []
    sized = scratch.keep(
        docs.select(
            *row,
            F.col(id_col).alias("id"),
            F.xxhash64(id_col, text_col).alias("mark"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.spark_partition_id().alias("part"),
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = word_targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    table = spark.createDataFrame(
        [
            (r["source"], i, r["size"], t, max(1, -(-r["rows"] // group_rows)))
            for i, (r, t) in enumerate(zip(totals, targets))
        ],
        "name string, place long, source_size long, target double, groups long",
    )
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shared = sized.join(table, F.col("source").eqNullSafe(F.col("name")))
    shared = shared.withColumn("copies", F.floor(share)).withColumn("chance", share - F.col("copies"))
    columns = [*(["row"] if row_col else []), "id", "mark", "size", "source_size", "target", "copies", "chance", "place", "group"]
    # Equal rows share a mark; their numbers deal them to different groups.
    open_rows = number_equal_rows(shared.where("chance > 0"), "mark", "part", "twin")
    spread = F.when(F.col("twin") == 0, F.col("mark")).otherwise(F.xxhash64("mark", "twin"))
    rows = open_rows.withColumn("group", F.pmod(spread, "groups")).select(*columns)
    schema = T.StructType(rows.schema.fields + [T.StructField("task", T.LongType())])
    certain = shared.where("chance = 0").withColumn("group", F.lit(0).cast("long")).withColumn("task", F.lit(0).cast("long"))
    groups, settled = max((-(-r["rows"] // group_rows) for r in totals), default=1), [certain.select(*columns, "task")]
    level = 0
    while True:
        last = groups <= 1
        tasks = rows.withColumn("task", F.col("place") * F.lit(1 << 32) + F.col("group"))
        tasks = tasks.repartition("task").sortWithinPartitions("task", F.desc("size"), "mark", "id")
        done = scratch.keep(tasks.mapInArrow(_settler(schema, last, seed + level), schema), f"level-{level}")
        settled.append(done.where("chance = 0 or chance = 1"))
        if last:
            break
        rows = done.where("chance > 0 and chance < 1").withColumn("group", F.floor(F.col("group") / 1024)).drop("task")
        groups, level = -(-groups // 1024), level + 1
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    copies = (F.col("copies") + F.col("chance")).cast("long")
    return result.select(
        *([F.col("row").alias(row_col)] if row_col else []),
        F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def _settler(schema: T.StructType, last: bool, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sorted_runs(batches, "task"):
            random = np.random.default_rng([seed, rows.column("task")[0].as_py()])
            chance, left = settle(rows.column("chance").to_numpy(), rows.column("size").to_numpy(), random)
            if last and left >= 0:
                chance[left] = np.round(chance[left])
            columns = [pa.array(chance) if name == "chance" else rows.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return run


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it, with the columns of ``docs``.

    ``id_col`` must tell the rows apart: a null or repeated value in ``mix`` is an error.
    ``mix_documents`` takes any table.  The counts are hashed at every size, so the texts
    are never sorted.
    """
    alone = F.col("_taken_id").isNotNull() & (F.col("_rows") == 1)
    problem = F.raise_error(F.lit(f"{id_col} is null or repeated, so it can't tell for which row a count is")).cast("int")
    counts = (
        mix.groupBy(F.col(id_col).alias("_taken_id"))
        .agg(F.max("copies").cast("int").alias("_most"), F.count("*").alias("_rows"))
        .select("_taken_id", F.when(alone, F.col("_most")).otherwise(problem).alias("_copies"))
        .where("_copies > 0")
    )
    joined = docs.join(counts.hint("shuffle_hash"), F.col(id_col) == F.col("_taken_id"))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, repeated or left out until the sources reach their target words.

    Counts belong to rows, not to ids, so ids may be null or repeated.  ``settings`` are
    those of ``mix_sources``.
    """
    rows = number_rows(docs, Scratch(docs.sparkSession, "mixed-rows"))
    return repeat_documents(rows, mix_sources(rows, row_col=ROW, **settings), ROW).drop(ROW)


def mixed_documents(spark, folder: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
