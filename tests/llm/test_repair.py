"""Repairs against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import sys

from nextword.llm import repair
from nextword.llm.repair import best_edits, repair_report


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns of ``role, text`` rows, from the last turn to the first."""
    bad, seen = [], set()
    for role, text in rows:
        bare = text.strip("\t\n\x0b\x0c\r ")
        bad.append("gone" if not bare or (role, text) in seen else "" if bare[-1] in ".!?" else "cut")
        seen.add((role, text))
    memo = {}

    def after(i: int, last: str, inserts: int) -> tuple[int, str, tuple]:
        if (i, last, inserts) not in memo:
            due = "assistant" if last == "u" else "user"
            ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
            if inserts < 3:
                cost, edits, turns = after(i, due[0], inserts + 1)
                ways.append((cost + 3, "I" + edits, (f"{due}:", *turns)))
            if i < len(rows):
                role, text = rows[i]
                cost, edits, turns = after(i + 1, last, 0)
                ways.append((cost + 4, "D" + edits, turns))
                if bad[i] != "gone":
                    more = 3 if bad[i] else 0
                    if role[:1] == due[0] or (role[:1] == "s" and not last):
                        cost, edits, turns = after(i + 1, role[0], 0)
                        ways.append((cost + more, "K" + edits, (f"{role}:{text}", *turns)))
                    cost, edits, turns = after(i + 1, due[0], 0)
                    ways.append((cost + more + 3, "R" + edits, (f"{due}:{text}", *turns)))
            memo[i, last, inserts] = min(ways, default=(10 ** 9, "", ()))
        return memo[i, last, inserts]

    return after(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    """All columns of the report but the id, of one conversation's ``turn, role, text``."""
    turns = [t for t, _, _ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip("\t\n\x0b\x0c\r ")
        faults.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in rows]
    cost, edits, repaired = cheapest([r[1:] for r in rows])
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(repaired).encode()).hexdigest())


# Made-up turns: right, broken off, blank, with odd spaces and an unknown role.
TEXTS = ["Yes.", "No!", "Why?  \n", "and then", " ", "", " ", "ok. "]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", " "]


def conversations(rng: random.Random, n: int) -> dict:
    found = {}
    for i in range(n):
        turns = sorted((rng.choice([None, *range(9)]) for _ in range(rng.randint(1, 9))), key=lambda t: (t is not None, t))
        if rng.random() < 0.7:
            turns = list(range(len(turns)))
        # Turns with equal numbers are equal, as only their order would be open.
        same = {t: (rng.choice(ROLES), rng.choice(TEXTS)) for t in turns}
        found[i] = [(t, *same[t]) for t in turns]
    return found


def test_reports_equal_a_search_over_all_edits(spark):
    rng = random.Random(4)
    given = conversations(rng, 400)
    given[-1] = [(i, ROLES[i % 2 if i % 7 else 3], f"{i}." if i % 5 else "cut") for i in range(3000)]
    rows = [(c, *r, "x") for c, turns in given.items() for r in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, slice string").repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*given, 9999]], "conv_id long")
    sys.setrecursionlimit(20000)
    want = {c: expected(turns) for c, turns in given.items()} | {9999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    assert {c: (want[c], found.get(c)) for c in want if found.get(c) != want[c]} == {} and len(found) == len(want)


def test_null_columns_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    table = spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Yes."), (1, None, None, "Yes.")], schema)
    found = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in repair_report(table).collect()}
    assert found == {None: (0, 1, 1, 7, "DKI"), 1: (0, 0, 0, 4, "D")}
    assert repair_report(table.limit(0)).count() == 0


def test_halves_meet_in_the_cheapest_state():
    rng = random.Random(8)
    for _ in range(3000):
        codes = "".join(rng.choice("suaxSUAX-") for _ in range(rng.randint(1, 12)))
        rows = [({"-": "user"}.get(c, {"s": "system", "u": "user", "a": "assistant", "x": "tool"}.get(c.lower())),
                 " " if c == "-" else f"{i}{'' if c.isupper() else '.'}") for i, c in enumerate(codes)]
        cost, edits, _ = cheapest(rows)
        found = best_edits(codes + repair._END)
        assert (found[0], "".join(found[1])) == (cost, edits), codes
