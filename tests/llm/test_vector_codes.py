"""Vector codes against a plain version in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from nextword.llm.vector_codes import NearestEntry, coding_report, compress_vectors


def plain(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> list[tuple]:
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = {}
            for _, v, _ in kept:
                owned.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(owned[i]) for c in zip(*owned[i])] if i in owned else e for i, e in enumerate(book)]
    found = [(i, label, [nearest(cut(v, p), books[p]) for p in range(parts)]) for i, v, label in kept]
    by_label = {}
    for _, label, f in found:
        by_label[label] = by_label.get(label, 0) + sum(e for e, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in f), sum(e for e, _ in f), by_label[label], digest) for i, label, f in found]


def test_codes_equal_the_plain_version(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, -0.001, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(700)]
    # Unusable vectors and repeated ones.
    rows += [(-3, None, 1), (-2, [math.nan] * 8, 1), (-1, [None] + [0.0] * 7, 2), (900, [math.inf] * 8, 2)]
    rows += [(i, rows[5][1], 3) for i in range(1000, 1400)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, coding_report(table.repartition(5)).collect())) == plain(rows)
    few = rows[:40]
    assert sorted(map(tuple, coding_report(table.where(table.vec_id.isin([r[0] for r in few]))).collect())) == plain(few)


def test_empty_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, code int"
    empty = spark.createDataFrame([(1, None, 1, 1), (2, [], 1, 1)], schema)
    assert coding_report(empty).count() == 0 and compress_vectors(empty)[1] == []
    # Lengths that don't divide by four, another length, huge components and a clashing column.
    odd = spark.createDataFrame([(1, [1e30, -1e30, 0.5], 1, 7), (2, [0.5, 0.5, 0.5], 1, 7), (3, [1.0], 1, 7), (None, [0.5] * 3, 1, 7)], schema)
    coded, books = compress_vectors(odd)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in coded.collect()) == [(0, "01010000", 0), (1, "00000000", 0), (2, "01010000", 0)]
    assert [book.shape for book in books] == [(3, 1)] * 4


def test_tree_leaves_out_subtrees_but_never_the_nearest():
    rng = np.random.default_rng(2)
    for spread in (3, 1000, 1 << 27):
        centres = rng.integers(-spread, spread, (12, 4))
        entries = (centres[rng.integers(0, 12, 256)] + rng.integers(-2, 3, (256, 4))).astype(np.int64)
        vectors = (centres[rng.integers(0, 12, 500)] + rng.integers(-3, 4, (500, 4))).astype(np.int64)
        squares = ((vectors[:, None].astype(object) - entries.astype(object)) ** 2).sum(2)
        index, best = NearestEntry(entries).find(vectors)
        assert (squares.min(1) == best).all() and (squares.argmin(1) == index).all()
    visited = []
    tree = NearestEntry(entries)
    visit = tree._visit
    tree._visit = lambda node, rows: (visited.append(len(rows) * len(node.points)), visit(node, rows))
    tree.find(vectors)
    assert sum(visited) < 500 * 256 / 3
