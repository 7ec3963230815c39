"""Rule ledger: measure and test every document once, decide by policy afterwards.

The ledger keeps the measurements and one bit per failed rule.  A policy is a version
name and the bits that reject a document, so a new policy, or the effect of leaving a rule
out, is an aggregation over the bits and never reads a text again.  All steps are
DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Rules in the order of their bits: name and the condition under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "4 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}


def bits(*rules: str) -> int:
    """The mask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


@dataclass(frozen=True)
class Policy:
    version: str
    rejects: int


BASE_POLICY = Policy("base", bits("few_words", "repeated_words"))
FULL_POLICY = Policy("full", bits(*RULES))


def _within(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the array."""

    def covered(windows: Column) -> Column:
        def count(places: Column) -> Column:
            # Places ascend: each repeated window adds the words that the one before doesn't cover.
            steps = F.transform(places, lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get(places, i - 1))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        def places(ordered: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                return F.coalesce(x["key"] == F.get(ordered, i)["key"], F.lit(False))

            repeated = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.array_sort(F.transform(repeated, lambda x: x["at"]))

        ordered = F.array_sort(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        found = _within(_within(ordered, places), count)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(found)

    def windows(keys: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(keys) - 3)
        return F.transform(starts, lambda i: F.xxhash64(F.get(keys, i), F.get(keys, i + 1), F.get(keys, i + 2)))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 4, 0).otherwise(_within(_within(hashed, windows), covered))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failed rules of every document.

    Returns ``id_col``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in three-word windows that occur twice or more), ``n_lines`` (with a word),
    ``n_capitals`` and ``failures`` (a bit per failed rule, in the order of ``RULES``).

    Null and empty texts have no words and fail ``few_words``.  Repeated rows and null ids
    get a row each.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def without(characters: str) -> Column:
        return F.length("text") - F.length(F.translate("text", characters, ""))

    parts = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        without(CAPITALS).cast("long").alias("n_capitals"),
        _within(
            F.array_remove(F.split("text", WHITE_RUN), ""),
            lambda words: F.struct(F.size(words).cast("long").alias("n"), _repeated_words(words).cast("long").alias("repeated")),
        ).alias("words"),
        _within(
            F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0),
            lambda lines: F.struct(F.size(lines).cast("long").alias("n"), F.size(F.array_distinct(lines)).cast("long").alias("distinct")),
        ).alias("lines"),
    )
    measured = parts.select(
        F.col("id").alias(id_col),
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.col("lines.n") - F.col("lines.distinct")).alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
        "n_capitals",
    )
    failures = sum((F.expr(rule).cast("long") * (1 << i) for i, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.withColumn("failures", failures)


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.rejects)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and that only it rejects.

    Rows are counted per combination of failed rules first, of which there are few.
    """
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.rejects)).alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, name in enumerate(RULES) if policy.rejects >> i & 1)))
    return (
        masks.select("mask", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )


def judged_documents(spark, folder: str) -> DataFrame:
    """Ledger of all documents with the verdicts of the base and the full policy."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE_POLICY).alias("base_failed"), (~fails(FULL_POLICY)).alias("kept"), "n_lines", "n_capitals", "failures",
    )
