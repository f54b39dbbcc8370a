"""Repair conversations so that user and assistant take turns, with the fewest and cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn.  Edits and their costs: ``K`` keep (0), ``R`` give the turn to the user or the assistant
(1), ``D`` delete (2), ``I`` insert an empty turn (5); a truncated turn that stays costs 5 more, and blank
or repeated turns must go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mention_analytics.config import shared_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What the repaired turns so far end with, and where a turn of each role leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The turn that a new or changed role gives after each state, and the state that it leads to.
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEVER = float("inf")
#: Least cost of ending properly from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: A turn as the repair sees it: its role's initial, ``x`` for other roles, in upper case if truncated; or this
#: for one that must go.
GONE = "-"


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """``(letter, cost, next state)`` of every edit that uses up one turn, by letter."""
    found = [("D", DELETE, state)]
    if symbol != GONE:
        extra = TRUNCATED if symbol.isupper() else 0
        kept = NEXT.get(symbol.lower(), {}).get(state)
        found += [("K", extra, kept)] if kept is not None else []
        found += [("R", extra + RE_ROLE, ANSWER[state])]
    return found


@lru_cache(maxsize=None)
def transition(symbol: str, power: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from state to state over ``2 ** power`` equal turns: a min-plus matrix, by squaring."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][j] for k in range(4)) for j in range(4)) for row in half)
    rows = []
    for state in range(4):
        best, spent = [NEVER] * 4, 0
        for _ in range(3):
            for _, cost, to in _edits(symbol, state):
                best[to] = min(best[to], spent + cost)
            state, spent = ANSWER[state], spent + INSERT
        rows.append(tuple(best))
    return tuple(rows)


def _before(matrix: tuple, after: tuple) -> tuple:
    """Least cost to the end from each state before some turns, given that after them."""
    return tuple(min(c + a for c, a in zip(row, after)) for row in matrix)


@lru_cache(maxsize=1 << 16)
def _unroll(symbol: str, power: int, state: int, after: tuple) -> tuple[str, int]:
    """Cheapest edits of ``2 ** power`` equal turns, least in ASCII order, and the state behind them."""
    if power:
        first, middle = _unroll(symbol, power - 1, state, _level(_before(transition(symbol, power - 1), after)))
        second, last = _unroll(symbol, power - 1, middle, after)
        return first + second, last
    costs, letters = _before(transition(symbol, 0), after), ""
    while True:
        options = [*_edits(symbol, state), ("I", INSERT, None)]
        for letter, cost, to in sorted(options):
            if letter == "I" and costs[ANSWER[state]] + INSERT == costs[state]:
                letters, state = letters + "I", ANSWER[state]
                break
            if letter != "I" and cost + after[to] == costs[state]:
                return letters + letter, to


def _level(costs: tuple) -> tuple:
    """The same costs with the least at zero, so that equal situations are solved once."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of a conversation given as runs of equal turns; among equally cheap edits, the
    least in ASCII order."""
    blocks = [(symbol, power) for symbol, length in runs for power in range(length.bit_length()) if length >> power & 1]
    after, costs = [], AT_END
    for symbol, power in reversed(blocks):
        after.append(_level(costs))
        costs = _before(transition(symbol, power), costs)
    state, edits = START, []
    for symbol, power in blocks:
        letters, state = _unroll(symbol, power, state, after.pop())
        edits.append(letters)
    return costs[START], "".join(edits) + "I" * (AT_END[state] // INSERT)


ORDER = ("turn", "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    """The columns that matter, each conversation within one partition; a missing role or text is one space."""
    given = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *given).repartition("conv_id")


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` in order, each with its first ``fault``: blank, duplicate, truncated or null.

    Turns with one number are ordered by role and text.
    """
    text = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(text == "", "blank").when(earlier, "duplicate")
             .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated"))
    return _plain(turns).withColumn("fault", fault).sortWithinPartitions("conv_id", *ORDER)


PLAN = pa.schema([*((name, pa.int64()) for name in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                   ("text", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
ROWS = 1024


def _by_conversation(frame: DataFrame, schema: pa.Schema, work: Callable[[int | None, Iterator[tuple]], Iterator[tuple]]
                     ) -> DataFrame:
    """Rows that ``work`` makes of each conversation of a sorted table, whose rows are read one after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))
        rows = (row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        made = (new for conv_id, turns in groupby(rows, key=itemgetter(0)) for new in work(conv_id, turns))
        while held := list(islice(made, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return frame.mapInArrow(run, from_arrow_schema(schema))


def _symbol(initial: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return GONE
    known = initial if initial in NEXT else "x"
    return known.upper() if fault else known


def _plan(conv_id: int | None, turns: Iterator[tuple]) -> Iterator[tuple]:
    faults, runs = dict.fromkeys(("blank", "duplicate", "truncated", None), 0), []
    first = last = earlier = None
    distinct = illegal = 0
    for _, turn, initial, fault in turns:
        faults[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        illegal += earlier is not None and earlier + initial not in ("su", "ua", "au")
        earlier, symbol = initial, _symbol(initial, fault)
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    gaps = last - first + 1 - distinct if distinct else 0
    yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(runs)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the neighbours whose
    roles don't follow each other; ``audit`` has the letters of the cheapest edits in order.  A task holds
    the runs of equal turns of one conversation, not its texts.
    """
    marked = find_faults(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return _by_conversation(marked, PLAN, _plan)


def _apply(conv_id: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The plan comes first, then the turns that it speaks of."""
    state = START
    for edit in next(rows)[-1]:
        turn, role, text = (None, None, "") if edit == "I" else next(rows)[1:4]
        if edit == "D":
            continue
        state = NEXT[role[0]][state] if edit == "K" else ANSWER[state]
        yield conv_id, turn, edit, role if edit == "K" else NAMES[state], text


def repair_conversations(turns: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """The repaired turns: ``conv_id, turn, edit, role, text``, in order within each conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are taken by number, those
    without one first.  A missing role or text counts as one space; turns without a conversation form one
    together; an empty role is an unknown one.  ``edit`` tells kept (``K``), re-addressed (``R``) and inserted (``I``) turns apart; inserted
    ones have no number.  Conversations of which nothing can be kept give no rows, as does an empty table.
    ``plans`` are those of :func:`repair_plans`, if at hand.
    """
    plans = repair_plans(turns) if plans is None else plans
    empty = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
    rows = plans.select("conv_id", *empty, "audit").unionByName(_plain(turns).withColumn("audit", F.lit(None)))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    return _by_conversation(ordered, TURNS, _apply)


def _digest(conv_id: int | None, turns: Iterator[tuple]) -> Iterator[tuple]:
    digest, between = hashlib.sha256(), ""
    for _, _, _, role, text in turns:
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    yield conv_id, digest.hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of every conversation and ``repaired_sha256``, the digest of its repaired ``role:text`` lines.

    ``conversations`` may list further ``conv_id`` values to report; without turns they have zeros, no edits
    and the digest of nothing.
    """
    shared_root(turns.sparkSession)
    plans = repair_plans(turns).checkpoint()
    digests = _by_conversation(repair_conversations(turns, plans), DIGESTS, _digest)
    ids = plans.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id")).distinct()
    same = lambda other: F.col("ids.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))
    counts = [F.coalesce(f"plans.{name}", F.lit(0)).alias(name) for name in PLAN.names[1:-1]]
    return (ids.alias("ids").join(plans.alias("plans"), same("plans"), "left").join(digests.alias("digests"), same("digests"), "left")
            .select("ids.conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
