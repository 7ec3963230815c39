"""Find faults in the structure of conversations, and the cheapest edits that mend them.

A sound conversation is empty, or has at most one system turn and then pairs of a user and
an assistant turn.  Turns can be kept (K), given another role (R), deleted (D) or inserted
(I).  A cost table gives the cheapest rest of the edits at every turn and state.  Of the
cheapest ways, the one whose letters sort first is taken.

Spark finds the faults and applies the edits; Python workers only see a few numbers a turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from creditloop.llm.arrays import bound

WHITE = " \t\n\x0b\x0c\r"

#: Codes of a turn: the role's initial (0 for others), then a bit each for blank and truncated texts.
SYSTEM, USER, ASSISTANT, BLANK, TRUNCATED = 1, 2, 3, 4, 8

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3

# States: nothing yet, then the role of the last turn.  A conversation may end in states 0 and 3.
_START = 0
_ENDS = (_START, ASSISTANT)
#: State after inserting or re-roling a turn, by state before: a user turn, or the assistant's reply.
_FORCED = np.array([USER, USER, ASSISTANT, USER])
#: State after keeping a turn, by state before and initial; -1 where that isn't allowed.
_KEPT = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
_NEVER = np.int64(1) << 40

#: Edits by letter, in the order of the letters.  Each leads from a node to one other node at most.
_LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
_DELETE, _INSERT, _KEEP, _RENAME = range(4)
#: An edit is twice its letter's place, plus 1 if it gives a turn the role of the assistant.


def _first_seen(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its kind in its conversation."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = np.zeros(len(keys), dtype=bool)
    same[1:] = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    first = np.ones(len(keys), dtype=bool)
    first[order[same]] = False
    return first


def _cost_table(initial: np.ndarray, must_go: np.ndarray, extra: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Least cost from every node, a place before, between or after turns and a state.

    Conversation ``c`` has its places at rows ``bounds[c] + c`` and on.  Those of all
    conversations with enough turns are worked out together, the last turn first.
    """
    sizes = np.diff(bounds)
    convs = np.arange(len(sizes))
    cost = np.full((bounds[-1] + len(sizes), 4), _NEVER, dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    negative = -sizes[by_size]

    def insert(best: np.ndarray) -> None:
        best[:, USER] = np.minimum(best[:, USER], INSERT_COST + best[:, ASSISTANT])
        best[:, ASSISTANT] = np.minimum(best[:, ASSISTANT], INSERT_COST + best[:, USER])
        for state in (_START, SYSTEM):
            best[:, state] = np.minimum(best[:, state], INSERT_COST + best[:, USER])

    last = np.full((len(sizes), 4), _NEVER, dtype=np.int64)
    last[:, _ENDS] = 0
    insert(last)
    cost[bounds[1:] + convs] = last
    for back in range(1, int(sizes.max(initial=0)) + 1):
        own = by_size[:np.searchsorted(negative, -back, side="right")]
        turn = bounds[own + 1] - back
        after = cost[turn + own + 1]
        best = after + DELETE_COST
        stay = ~must_go[turn]
        for state in range(4):
            kept = _KEPT[state][initial[turn]]
            keep = np.where(kept >= 0, after[np.arange(len(own)), kept] + KEEP_COST, _NEVER)
            cheapest = np.minimum(keep, after[:, _FORCED[state]] + ROLE_COST) + extra[turn]
            best[:, state] = np.where(stay, np.minimum(best[:, state], cheapest), best[:, state])
        insert(best)
        cost[turn + own] = best
    return cost


def _next_nodes(cost, initial, must_go, extra, bounds) -> tuple[np.ndarray, np.ndarray]:
    """The edit with the first letter among the cheapest at every node, and the node it leads to.

    Nodes with nothing left to do have edit -1 and lead to themselves.
    """
    places = len(cost)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    has_turn = np.ones(places, dtype=bool)
    has_turn[ends] = False
    turn = np.cumsum(has_turn) - 1
    turn[ends] = 0
    edits = np.full((places, 4), -1, dtype=np.int64)
    target = np.arange(places * 4).reshape(places, 4)
    if len(initial) == 0:
        initial, must_go, extra = np.zeros(1, dtype=np.int64), np.ones(1, dtype=bool), np.zeros(1, dtype=np.int64)
    stay = has_turn & ~must_go[turn]
    rows = np.arange(places)
    later = np.minimum(rows + 1, places - 1)
    for state in range(4):
        own = cost[:, state]
        kept = _KEPT[state][initial[turn]]
        forced = int(_FORCED[state])
        # Later assignments win, so the edits come in falling order of their letters.
        for letter, may, row, to, price in (
            (_RENAME, stay, later, np.full(places, forced), ROLE_COST + extra[turn]),
            (_KEEP, stay & (kept >= 0), later, kept, KEEP_COST + extra[turn]),
            (_INSERT, np.ones(places, dtype=bool), rows, np.full(places, forced), INSERT_COST),
            (_DELETE, has_turn, later, np.full(places, state), DELETE_COST),
        ):
            cheapest = may & (own < _NEVER) & (own == cost[row, to] + price)
            edits[cheapest, state] = 2 * letter + (letter in (_INSERT, _RENAME) and forced == ASSISTANT)
            target[cheapest, state] = (row * 4 + to)[cheapest]
    return edits.ravel(), target.ravel()


def _audits(edits: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The edits from each start, as an index into a list of different series.

    Nodes are ranked by their first edit, then by the first two, four and so on, each time
    from two ranks of half that length.  Starts of equal rank have equal edits, so one of
    each rank is read, by way of the doubled pointers.
    """
    rank, pointers, length = edits + 1, [target], (edits >= 0).astype(np.int64)
    while np.any(edits[pointers[-1]] >= 0):
        pointer = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointers.append(pointer[pointer])
    _, first, which = np.unique(rank[starts], return_index=True, return_inverse=True)
    sizes = length[starts[first]]
    cuts = np.cumsum(sizes)
    step = np.arange(sizes.sum()) - np.repeat(cuts - sizes, sizes)
    node = np.repeat(starts[first], sizes)
    for k, pointer in enumerate(pointers):
        node = np.where(step >> k & 1, pointer[node], node)
    return which, np.split(edits[node], cuts[:-1])


def _turns_kept(edits: np.ndarray) -> list[dict]:
    """Which turn each turn of the mended conversation was, null if inserted, and its new role if it gets one."""
    letters = edits // 2
    at = np.cumsum(letters != _INSERT) - 1
    return [
        {"at": None if letter == _INSERT else place, "role": None if letter == _KEEP else ("user", "assistant")[edit % 2]}
        for edit, letter, place in zip(edits.tolist(), letters.tolist(), at.tolist())
        if letter != _DELETE
    ]


_REPAIR = pa.struct([
    *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()),
    ("kept", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())]))),
])


def _repair(codes: pa.Array, keys: pa.Array) -> pa.Array:
    """Faults and edits of conversations, from a code and a key of role and text for each turn."""
    bounds = np.concatenate([[0], np.cumsum(codes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    code = codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(codes)), np.diff(bounds))
    initial = code % 4
    blank = code & BLANK > 0
    duplicate = ~blank & ~_first_seen(keys.flatten().to_numpy(zero_copy_only=False), owner)
    truncated = ~blank & ~duplicate & (code & TRUNCATED > 0)
    pair = initial[:-1] * 4 + initial[1:]
    illegal = (owner[1:] == owner[:-1]) & ~np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])

    def count(found: np.ndarray, of: np.ndarray = owner) -> pa.Array:
        return pa.array(np.bincount(of[found], minlength=len(codes)).astype(np.int64))

    faults = [count(blank), count(duplicate), count(truncated), count(illegal, owner[1:])]
    must_go, extra = blank | duplicate, truncated * np.int64(TRUNCATED_COST)
    cost = _cost_table(initial, must_go, extra, bounds)
    starts = bounds[:-1] + np.arange(len(codes))
    which, series = _audits(*_next_nodes(cost, initial, must_go, extra, bounds), starts * 4 + _START)
    audits = pa.array([_LETTERS[edits // 2].tobytes().decode() for edits in series], pa.string())
    kept = pa.array([_turns_kept(edits) for edits in series], _REPAIR.field("kept").type)
    columns = [*faults, pa.array(cost[starts, _START]), audits.take(pa.array(which)), kept.take(pa.array(which))]
    return pa.StructArray.from_arrays(columns, fields=list(_REPAIR))


def repair_conversations(
    rows: DataFrame,
    known: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Faults of every conversation and the turns that mend it at the least cost.

    ``rows`` holds one turn each.  Every turn counts for its first fault: ``blank`` (nothing
    but white space), ``duplicate`` (role and text of an earlier turn) or ``truncated``
    (doesn't end with ``.``, ``!`` or ``?``).  ``gaps`` are turn numbers missing between the
    least and the greatest, ``illegal`` neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are the price and the letters of the edits; ``repaired`` holds
    ``role`` and ``text`` of every turn after them.  Blank and duplicate turns always go,
    and truncated ones that stay cost extra.  Roles count by their first letter.

    Turns are ordered by number (nulls first), then role and text.  Null roles and texts
    count as a space.  Rows with a null id form one conversation.  ``known`` lists ids in
    ``conv_col`` that get a row even if they have no turns: no faults, no edits.  Other
    columns are ignored; an empty table gives an empty result.  A conversation is one
    training text, so a task holds it whole.
    """
    space = F.lit(" ")
    turns = rows.select(
        F.col(conv_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text")
    )
    initial = F.left("role", F.lit(1))
    role_code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    trimmed = F.rtrim("text", F.lit(WHITE))
    text_code = F.when(trimmed == "", BLANK).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    turns = turns.select("id", F.struct("turn", "role", "text", (role_code + text_code).alias("code"), F.xxhash64("role", "text").alias("key")).alias("turn"))
    if known is not None:
        turns = turns.unionByName(known.select(F.col(conv_col).alias("id")).distinct(), allowMissingColumns=True)
    # Lists leave out the nulls that stand for known ids.
    grouped = turns.groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = bound(numbers, lambda n: F.coalesce(F.array_max(n) - F.array_min(n) + 1 - F.size(F.array_distinct(n)), F.lit(0)))
    repair = F.arrow_udf(_repair, from_arrow_type(_REPAIR))
    found = grouped.select("id", "turns", gaps.cast("long").alias("gaps"), repair("turns.code", "turns.key").alias("r"))

    def mended(t: Column) -> Column:
        return F.transform(
            "r.kept",
            lambda e: F.struct(
                F.coalesce(e["role"], F.get(t, e["at"])["role"]).alias("role"), F.when(e["at"].isNull(), "").otherwise(F.get(t, e["at"])["text"]).alias("text")
            ),
        )

    return found.select(
        F.col("id").alias(conv_col), "gaps", "r.blank", "r.duplicate", "r.truncated", "r.illegal", "r.cost", "r.audit",
        mended(F.col("turns")).alias("repaired"),
    )
