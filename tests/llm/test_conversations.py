"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from mention_analytics.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def brute_force(turns):
    """Cheapest edits by Dijkstra over (turns used, roles so far), in the order of cost and then letters."""
    seen, queue, done = set(), [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        end = roles[-1:] + ("s" if roles == "s" else "")
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, end, bool(roles)) in done:
            continue
        done.add((at, end, bool(roles)))
        moves = [("I", 5, at, r) for r in "ua"]
        if at < len(turns):
            initial, fault = turns[at]
            moves.append(("D", 2, at + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                moves += [("K", extra, at + 1, initial), *(("R", 1 + extra, at + 1, r) for r in "ua")]
        for letter, more, to, role in moves:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(queue, (cost + more, audit + letter, to, roles + role))


def test_edits_are_the_cheapest_and_least():
    rand = random.Random(4)
    for _ in range(400):
        turns = []
        while len(turns) < rand.randint(0, 12):
            turns += [(rand.choice("suax"), rand.choice([None, None, "truncated", "blank"]))] * rand.randint(1, 4)
        runs = [(C._symbol(*turn), 1) for turn in turns]
        assert C.cheapest_edits(runs) == brute_force(turns), turns


def test_long_runs_equal_single_turns():
    for runs in ([("u", 3000)], [("s", 1), ("A", 777), ("u", 1), ("-", 64), ("a", 1000)]):
        single = [(symbol, 1) for symbol, length in runs for _ in range(length)]
        assert C.cheapest_edits(runs) == C.cheapest_edits(single)
    assert C.cheapest_edits([("u", 10**6)])[0] == 10**6 // 2


def repair_in_python(rows):
    """Plan and digest of one conversation, from rows of (turn, role, text)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    turns = [(role[:1] or "?", fault) for (_, role, _), fault in zip(rows, faults)]
    cost, audit = brute_force(turns)
    lines, at = [], 0
    for letter in audit:
        turn, at = (None, at) if letter == "I" else (rows[at], at + 1)
        if letter == "K":
            lines.append(f"{turn[1]}:{turn[2]}")
        elif letter != "D":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role}:{turn[2] if turn else ''}")
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_on_odd_conversations(spark):
    # Invented chat turns, with missing, repeated, cut and misplaced ones.
    rand = random.Random(9)
    texts = ["Hello there.", "What now?", "cut off in the", "", None, " \n", "Fine! \n", "end ", "Ünï 🎉.", "long " * 5000 + "."]
    rows = []
    for conv in range(60):
        for turn in range(rand.randint(1, 9)):
            number = rand.choice([turn, turn, turn, turn + 3, None])
            row = (conv or None, number, rand.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                   rand.choice(texts), "extra")
            rows += [row] * rand.choice([1, 1, 1, 2])
    frame = spark.createDataFrame(rows, SCHEMA)
    more = spark.createDataFrame([(1000,), (5,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in C.repair_report(frame, more).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert set(found) == {r[0] for r in rows}
    for conv, result in found.items():
        assert result == repair_in_python([r[1:4] for r in rows if r[0] == conv]), conv


def test_repaired_turns_alternate(spark):
    frame = spark.createDataFrame([(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "user", "Are you there?"),
                                   (1, 3, "assistant", "Yes."), (2, 0, "assistant", "")],
                                  "conv_id long, turn long, role string, text string")
    turns = [tuple(r) for r in C.repair_conversations(frame).collect()]
    assert turns == [(1, 0, "K", "system", "Be brief."), (1, 2, "K", "user", "Are you there?"), (1, 3, "K", "assistant", "Yes.")]


def test_empty_table_gives_no_rows(spark):
    assert C.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
