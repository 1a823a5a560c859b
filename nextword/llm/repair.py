"""Repair conversations so that an optional system turn comes first and users and assistants alternate.

Each turn is kept, gets another role or is deleted, and empty turns are inserted where one is
missing, at the least total cost. What may follow depends on four states: nothing yet, or
a system, user or assistant turn last. The cheapest way is found by divide and conquer: costs forward from
the first turn and backward from the last meet in the middle, the best state there splits the
work in two, and only four numbers per side are kept.

Conversations are cut into slices of bounded length, which are repaired in parallel. For those in several slices, the
costs between the states at the slices' ends decide first in which state each slice begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .shipping import ship_package

#: Costs of the edits; turns that break off add ``CUT`` if they stay.
REROLE, DELETE, INSERT, CUT = 3, 4, 3, 3
SLICE = 1024
BLANKS = "\t\n\x0b\x0c\r "
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Ends a conversation: a user turn still needs an answer, a system turn both.
_END = "."
_NEVER = 1 << 60


def _following(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _edges(code: str) -> list[tuple[int, int, int, str]]:
    """The ways past a turn: state before, state after, cost, and the edits' initials.

    ``code`` is the role's initial, in upper case if the text breaks off, or ``-`` if the turn has to go.
    Inserted turns come right before the turn that needs them, so no list of edits begins another.
    """
    if code == _END:
        return [(NOTHING, ASSISTANT, 0, ""), (ASSISTANT, ASSISTANT, 0, ""), (USER, ASSISTANT, INSERT, "I"),
                (SYSTEM, ASSISTANT, 2 * INSERT, "II")]
    edges = [(state, state, DELETE, "D") for state in range(4)]
    if code == "-":
        return edges
    cost = CUT if code.isupper() else 0
    role = _AFTER.get(code.lower())
    if role == SYSTEM:
        edges.append((NOTHING, SYSTEM, cost, "K"))
    for state in range(4):
        for inserted, last in (("", state), ("I", _following(state))):
            due, paid = _following(last), cost + INSERT * len(inserted)
            edges.append((state, due, paid, f"{inserted}K") if role == due else (state, due, paid + REROLE, f"{inserted}R"))
    return edges


def _forward(codes: str, start: int) -> tuple[list[int], list[int]]:
    """For each state after the turns, the least cost and the place of its edits in alphabetical order."""
    costs, places = [_NEVER] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        best = [(_NEVER, 0, "")] * 4
        for a, b, cost, edits in _edges(code):
            if costs[a] < _NEVER:
                best[b] = min(best[b], (costs[a] + cost, places[a], edits))
        costs = [b[0] for b in best]
        order = sorted(range(4), key=lambda s: best[s][1:])
        places = [order.index(s) for s in range(4)]
    return costs, places


def _backward(codes: str, stop: int) -> list[int]:
    costs = [_NEVER] * 4
    costs[stop] = 0
    for code in reversed(codes):
        before = [_NEVER] * 4
        for a, b, cost, _ in _edges(code):
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


@lru_cache(1 << 16)
def best_edits(codes: str, start: int = NOTHING, stop: int = ASSISTANT) -> tuple[int, tuple[str, ...]]:
    """The least cost between two states and each turn's edits; of equally cheap ones the first by alphabet."""
    if len(codes) == 1:
        cost, edits = min((cost, edits) for a, b, cost, edits in _edges(codes) if (a, b) == (start, stop))
        return cost, (edits,)
    half = len(codes) // 2
    (costs, places), rest = _forward(codes[:half], start), _backward(codes[half:], stop)
    _, _, middle = min((costs[s] + rest[s], places[s], s) for s in range(4))
    left, right = best_edits(codes[:half], start, middle), best_edits(codes[half:], middle, stop)
    return left[0] + right[0], left[1] + right[1]


def _marked(turns: DataFrame) -> DataFrame:
    """Distinct turns without their texts: keys, how many ``copies``, the role's initial and the first fault."""
    trimmed = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    marks = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "row_key", "text_key", fault.alias("fault"))
    marks = materialize(marks.groupBy(*marks.columns).agg(F.count("*").alias("copies")), "turns")
    said = [F.xxhash64("conv_id", "role").alias("said"), F.col("text_key")]
    again = marks.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    initial = F.substring("role", 1, 1)
    return marks.select("*", said[0]).join(materialize(again, "said-again"), ["said", "text_key"], "left").select(
        "conv_id", "turn", "row_key", "text_key", "copies", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
        F.when(F.col("fault") == "blank", "b").when(later, "d").when(F.col("fault") == "truncated", "t").otherwise("-").alias("fault"),
        F.col("role").alias("full_role"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row per slice; ``whole`` if it surely holds its conversation."""
    at, begun = TaskContext.get().partitionId() << 32, None
    rows: list[tuple] = []
    inner = cut = False

    def packed(whole: bool) -> pa.RecordBatch:
        nonlocal at
        at += 1
        conv_id, turns, row_keys, text_keys, copies, roles, faults = zip(*rows)
        known = [t for t in turns if t is not None]
        values = [conv_id[0], at, whole, "".join(roles), "".join(faults), copies, row_keys, text_keys,
                  known[0] if known else None, known[-1] if known else None, len(set(known))]
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    for batch in batches:
        longs = pa.list_(pa.int64())
        schema = pa.schema([("conv_id", batch.schema.field(0).type), ("slice", pa.int64()), ("whole", pa.bool_()),
                            ("roles", pa.string()), ("faults", pa.string()), ("copies", longs), ("row_keys", longs),
                            ("text_keys", longs), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64())])
        done = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and row[0] != begun:
                done.append(packed(inner and not cut))
                inner, cut = True, False
            elif len(rows) == SLICE:
                done.append(packed(False))
                cut = True
            begun = row[0]
            rows.append(row)
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if rows:
        yield packed(False)


def _between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns conv_id, slice, roles, faults: costs and places from each state before a slice to each after it."""
    for batch in batches:
        both = [[_forward(codes, s) for s in range(4)] for codes in map(_codes, *(c.to_pylist() for c in batch.columns[2:]))]
        flat = lambda i: pa.array([[x for found in b for x in found[i]] for b in both], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), flat(0), flat(1)], ["conv_id", "slice", "costs", "places"])


def _meet(slices: pd.DataFrame) -> pd.DataFrame:
    """The state before and after each slice of one conversation."""
    slices = slices.sort_values("slice")
    costs, places, ways = [0] + [_NEVER] * 3, [0] * 4, []
    end = [[next((c for a, b, c, _ in _edges(_END) if (a, b) == (s, t)), _NEVER) for t in range(4)] for s in range(4)]
    steps = [*zip(slices.costs, slices.places), ([c for row in end for c in row], [0] * 16)]
    for between, order in steps:
        best = [min((costs[s] + int(between[4 * s + t]), places[s], int(order[4 * s + t]), s) for s in range(4)) for t in range(4)]
        costs = [min(b[0], _NEVER) for b in best]
        ranked = sorted(range(4), key=lambda t: best[t][1:])
        places = [ranked.index(t) for t in range(4)]
        ways.append([b[3] for b in best])
    states = [ASSISTANT]
    for way in reversed(ways):
        states.append(way[states[-1]])
    states = states[::-1]
    last = [False] * (len(slices) - 1) + [True]
    stops = [ASSISTANT if end else state for state, end in zip(states[1:], last)]
    return pd.DataFrame({"slice": slices["slice"], "start": states[:len(slices)], "stop": stops, "last": last})


def _codes(roles: str, faults: str) -> str:
    return "".join("-" if f in "bd" else r.upper() if f == "t" else r for r, f in zip(roles, faults))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's edits, faults and repaired turns."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            roles, faults, copies = row["roles"], row["faults"], row["copies"]
            codes = _codes(roles, faults) + (_END if row["last"] else "")
            cost, edits = best_edits(codes, row["start"], row["stop"])
            more = sum(copies) - len(copies)
            state, turns, audit = row["start"], [], []
            for i, edit in enumerate(edits):
                for letter in edit:
                    if letter == "K":
                        state = _AFTER[roles[i]]
                    elif letter in "RI":
                        state = _following(state)
                    if letter != "D":
                        key = (None, None) if letter == "I" else (row["row_keys"][i], row["text_keys"][i])
                        turns.append({"role": None if letter == "K" else _NAMES[state], "row_key": key[0], "text_key": key[1]})
                audit.append(edit + "D" * (copies[i] - 1 if i < len(copies) else 0))
            blank = sum(n for n, f in zip(copies, faults) if f == "b")
            repeated = sum(n if f == "d" else n - 1 for n, f in zip(copies, faults) if f != "b")
            found.append({
                "conv_id": row["conv_id"], "slice": row["slice"], "whole": row["whole"], "audit": "".join(audit),
                "cost": cost + DELETE * more, "blank": blank, "duplicate": repeated, "truncated": faults.count("t"),
                "illegal": more + sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                "first_role": roles[0], "last_role": roles[-1], "first_turn": row["first_turn"],
                "last_turn": row["last_turn"], "n_turns": row["n_turns"], "turns": turns})
        yield pa.RecordBatch.from_pylist(found, pa.schema([("conv_id", batch.schema.field("conv_id").type), *_SOLVED]))


_SOLVED = [("slice", pa.int64()), ("whole", pa.bool_()), ("audit", pa.string()), *(
    (c, pa.int64()) for c in ("cost", "blank", "duplicate", "truncated", "illegal")), ("first_role", pa.string()),
    ("last_role", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("row_key", pa.int64()), ("text_key", pa.int64())])))]
_SOLVED_SQL = ("slice long, whole boolean, audit string, cost long, blank long, duplicate long, truncated long, illegal long, "
               "first_role string, last_role string, first_turn long, last_turn long, n_turns long, "
               "turns array<struct<role:string,row_key:long,text_key:long>>")


def _keyed(turns: DataFrame) -> DataFrame:
    """The turns without nulls in role and text, and keys that stand for all columns."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    return rows.select("*", F.xxhash64("conv_id", "turn", "role").alias("row_key"), F.xxhash64("text").alias("text_key"))


def solve_conversations(turns: DataFrame) -> DataFrame:
    """The least costly edits of all slices of ``conv_id, turn, role, text``, and the turns that result."""
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "full_role", "text_key"]
    ordered = _marked(_keyed(turns)).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "turn", "row_key", "text_key", "copies", "role", "fault")
    slices = materialize(ordered.mapInArrow(_slices, f"conv_id {kind}, slice long, whole boolean, roles string, faults string, "
                                            "copies array<long>, row_keys array<long>, text_keys array<long>, "
                                            "first_turn long, last_turn long, n_turns long"), "slices")
    parts = slices.where("not whole").select("conv_id", "slice", "roles", "faults").mapInArrow(
        _between, f"conv_id {kind}, slice long, costs array<long>, places array<long>")
    ends = materialize(parts.groupBy("conv_id").applyInPandas(_meet, "slice long, start int, stop int, last boolean"), "ends")
    known = slices.join(ends, "slice", "left").withColumns({
        "start": F.coalesce("start", F.lit(NOTHING)), "stop": F.coalesce("stop", F.lit(ASSISTANT)),
        "last": F.coalesce("last", F.lit(True))})
    return materialize(known.mapInArrow(_solve, f"conv_id {kind}, {_SOLVED_SQL}"), "repairs")


def repaired_turns(turns: DataFrame, solved: DataFrame | None = None) -> DataFrame:
    """``conv_id, slice, whole, place, role, text`` of the repaired conversations.

    Order a conversation by ``slice`` and ``place``. Inserted turns have empty texts.
    """
    solved = solved or solve_conversations(turns)
    texts = _keyed(turns).groupBy("row_key", "text_key").agg(F.first("role").alias("old_role"), F.first("text").alias("text"))
    wanted = solved.select("conv_id", "slice", "whole", F.posexplode("turns").alias("place", "t")).select(
        "conv_id", "slice", "whole", "place", "t.*")
    kept = wanted.where("text_key is not null").join(texts, ["row_key", "text_key"]).select(
        "conv_id", "slice", "whole", "place", F.coalesce("role", "old_role").alias("role"), "text")
    return kept.unionByName(wanted.where("text_key is null").select(
        "conv_id", "slice", "whole", "place", "role", F.lit("").alias("text")))


def _in_order(pieces: Column, field: str, separator: str) -> Column:
    return F.array_join(F.transform(F.array_sort(pieces), lambda p: p[field]), separator)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the repaired turns.

    Turns are taken by ``turn``, nulls first, equal numbers by role and text. ``gaps`` counts
    missing turn numbers. A turn's first fault counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (it doesn't end with ``.``, ``!`` or ``?``). ``illegal`` counts neighbours whose roles may not follow
    each other. ``audit`` has the edits in order: K keep, R other role, D delete, I insert.
    ``repaired_sha256`` covers ``role:text`` of the repaired turns, joined by new lines; it needs a
    conversation's whole text in one value if that lies in several slices.

    Null roles and texts count as one space; a null ``conv_id`` is a conversation of its own. Conversations
    in ``conversations`` (a column ``conv_id``) without turns have zeros and an empty audit. Other columns are ignored.
    """
    solved = solve_conversations(turns)
    pieces = repaired_turns(turns, solved).withColumn("piece", F.concat("role", F.lit(":"), "text"))
    bodies = pieces.groupBy("slice", "whole").agg(_in_order(F.collect_list(F.struct("place", "piece")), "piece", "\n").alias("body"))
    digest = F.when(F.col("whole"), F.sha2("body", 256))
    bodies = bodies.select("slice", digest.alias("digest"), F.when(~F.col("whole"), F.col("body")).alias("body"))
    sums = ["cost", "blank", "duplicate", "truncated", "illegal"]
    parts = solved.drop("turns", "whole").join(bodies, "slice", "left")
    found = parts.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in sums), F.max("digest").alias("digest"),
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")).alias("gaps"),
        _in_order(F.collect_list(F.struct("slice", "audit")), "audit", "").alias("audit"),
        _in_order(F.collect_list(F.when(F.col("body").isNotNull(), F.struct("slice", "body"))), "body", "\n").alias("body"),
        F.array_sort(F.collect_list(F.struct("slice", "first_role", "last_role", "first_turn", "last_turn"))).alias("cuts"))
    n = F.size("cuts")
    both = F.zip_with(F.slice("cuts", F.lit(1), n - 1), F.slice("cuts", F.lit(2), n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    both = F.slice(both, F.lit(1), n - 1)
    illegal = F.filter(both, lambda x: ~F.concat(x.a.last_role, x.b.first_role).isin("su", "ua", "au"))
    split = F.filter(both, lambda x: x.a.last_turn == x.b.first_turn)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    report = found.select(
        "conv_id", count(F.col("gaps") + F.size(split)).alias("gaps"), "blank", "duplicate", "truncated",
        (F.col("illegal") + F.size(illegal)).cast("long").alias("illegal"), "cost", "audit",
        F.coalesce("digest", F.sha2("body", 256)).alias("repaired_sha256"))
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = every.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [count(F.col(c)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
