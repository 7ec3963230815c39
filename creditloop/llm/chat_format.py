"""Write conversations as training texts, and read them back.

A text is a series of blocks, one per run of turns with the same role:

    <|im_start|>role
    text<|im_sep|>text of the next turn<|im_end|>

Strings in the turns that a tokenizer could take for control tokens get a backslash after
their first character (``</s>`` becomes ``<\\/s>``), one more than they already have there,
so reading back is exact.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloop.llm.arrays import bound

OPEN, NEXT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of a control string, in the templates of common chat models.
CONTROL_REST = r"\|[^|<>\[\s]+\|>|/?s>|(?:bos|eos|pad|unk|start_of_turn|end_of_turn)>|</?SYS>>|/?INST\]|(?:TOOL_CALLS|/?AVAILABLE_TOOLS|/?TOOL_RESULTS)\]"


def escape(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_REST})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_REST})", "$1$2")


def _role_line(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _literally(mark: str) -> Column:
    return F.lit(rf"\Q{mark}\E")


def format_chats(
    rows: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One training text per conversation, with its loss mask.

    ``rows`` holds one turn each.  Returns ``conv_col`` and ``segments``, an array of
    ``text`` and ``loss``: the texts in order make up the training text, and a model learns
    those with ``loss``, which are the texts of ``learned_role`` without any marks.

    Turns are ordered by number (nulls first), then role and text.  Null roles and texts
    are empty; repeated rows are turns of their own; rows with a null id form one
    conversation.  Other columns are ignored; an empty table gives an empty result.  A
    conversation is one training text, so a task holds it whole.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    grouped = rows.select(F.col(conv_col).alias("id"), turn.alias("turn")).groupBy("id").agg(F.collect_list("turn").alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(turns: Column, first: Column, after: Column) -> Column:
        """The segments of turns ``first`` up to ``after``, which share a role."""
        role = F.get(turns, first)["role"]
        texts = F.transform(
            F.slice(turns, first + 1, after - first),
            lambda t, i: F.array(
                segment(F.when(i == 0, F.concat(F.lit(OPEN), _role_line(role), F.lit("\n"))).otherwise(NEXT), F.lit(False)),
                segment(escape(t["text"]), role == learned_role),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(F.lit(CLOSE + "\n"), F.lit(False))))

    def merged(turns: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(turns) - 1)
        firsts = F.filter(places, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
        return bound(
            firsts,
            lambda at: F.flatten(F.transform(at, lambda first, k: block(turns, first, F.coalesce(F.get(at, k + 1), F.size(turns))))),
        )

    return grouped.select(F.col("id").alias(conv_col), bound(F.sort_array("turns"), merged).alias("segments"))


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What a model learns of a conversation, as the turns had it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text in order, as an array of ``role`` and ``text``."""

    def turns(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(line) + 2, F.length(part) - F.length(line) - 2 - len(CLOSE))
        return F.transform(F.split(body, _literally(NEXT)), lambda t: F.struct(_role(line).alias("role"), unescape(t).alias("text")))

    parts = F.split(text, _literally(OPEN))
    return F.flatten(F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turns))
