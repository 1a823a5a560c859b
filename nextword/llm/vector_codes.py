"""Compress vectors to one byte per part: the nearest entry of the part's codebook.

Codebooks are learnt in rounds. Tasks assign their vectors and send only sums per
entry, so the data shuffled in a round is bounded by the codebooks and the
number of tasks. All arithmetic is in integers, so results don't depend on how rows are split.

The nearest entry is found in a tree over the entries. A node has a few split points; every
other entry belongs to the nearest of them. The node keeps the range of distances from each
split point to the entries below each other. If the distances of a vector show that
none of these can be as near as the best entry so far, the whole subtree is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .shipping import ship_package

#: Split points of a node, and how many entries are compared without one.
SPLITS, LEAF = 16, 8
#: Distances are widened by this share before a subtree is left out, far above the error of a square root.
_ROUNDING = 1e-9
#: Vectors that are assigned together, which bounds the memory.
_BLOCK = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of two integer arrays."""
    most = 2 * max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if int(most) ** 2 * a.shape[1] < 1 << 52:
        x, y = a.astype(np.float64), b.astype(np.float64)
        return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)).astype(np.int64)
    total = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[:, i]) ** 2
    return total


@dataclass
class Node:
    """Split points or, in a leaf, all entries, with the subtree of each split point."""

    points: np.ndarray
    below: list[Node | None] = field(default_factory=list)
    #: Least and largest distance from each split point to the entries below each other.
    low: np.ndarray | None = None
    high: np.ndarray | None = None


class NearestEntry:
    """The nearest entry of a codebook for many vectors; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.apart = np.sqrt(squared_distances(entries, entries))
        self.root = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> Node:
        if len(members) <= max(LEAF, SPLITS):
            return Node(members)
        chosen, nearest = [0], self.apart[members[0], members].copy()
        while len(chosen) < SPLITS and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, self.apart[members[chosen[-1]], members])
        if len(chosen) == 1:
            return Node(members[:1])
        points, rest = members[chosen], np.delete(members, chosen)
        owner = self.apart[np.ix_(points, rest)].argmin(0)
        node = Node(points, [], np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf))
        for j in range(len(points)):
            mine = rest[owner == j]
            node.below.append(self._node(mine) if len(mine) else None)
            if len(mine):
                away = self.apart[np.ix_(points, mine)]
                node.low[:, j], node.high[:, j] = away.min(1), away.max(1)
        return node

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each vector's nearest entry."""
        self.vectors = vectors
        self.best = np.full(len(vectors), np.iinfo(np.int64).max)
        self.index = np.zeros(len(vectors), np.int64)
        self._visit(self.root, np.arange(len(vectors)))
        return self.index, self.best

    def _visit(self, node: Node, rows: np.ndarray) -> None:
        order = np.sort(node.points)
        squares = squared_distances(self.vectors[rows], self.entries[order])
        at = squares.argmin(1)
        least, index = squares[np.arange(len(rows)), at], order[at]
        better = (least < self.best[rows]) | ((least == self.best[rows]) & (index < self.index[rows]))
        self.best[rows[better]], self.index[rows[better]] = least[better], index[better]
        if not node.below:
            return
        away = np.sqrt(squares[:, np.searchsorted(order, node.points)])
        for j, child in enumerate(node.below):
            if child is not None:
                reach = np.sqrt(self.best[rows])[:, None]
                slack = (away + reach) * _ROUNDING
                near = ((away - reach - slack <= node.high[:, j]) & (away + reach + slack >= node.low[:, j])).all(1)
                if near.any():
                    self._visit(child, rows[near])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _assigned(batch: pa.RecordBatch, trees: list[NearestEntry]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a batch, their vectors by part, and the entry and error of each part."""
    for at in range(0, batch.num_rows, _BLOCK):
        block = batch.slice(at, _BLOCK)
        vectors = _matrix(block.column(0)).reshape(block.num_rows, len(trees), -1)
        found = [tree.find(vectors[:, p]) for p, tree in enumerate(trees)]
        yield block, vectors, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, parts: int, scale: int) -> tuple[DataFrame, int]:
    """The usable vectors as whole numbers in ``whole``, stored, and their length."""
    x = F.col(vector_col)
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(
        ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")), F.lit(False)))
    usable = vectors.where(usable)
    first = usable.orderBy(F.col(id_col).asc_nulls_last(), x).select(F.size(x).alias("n")).first()
    if first is None:
        return usable.withColumn("whole", F.lit(None).cast("array<int>")), 0
    length = -(-first.n // parts) * parts
    # So that the sum of all squared differences fits a long.
    most = isqrt((1 << 60) // length) // 2
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(most)), F.lit(-most)).cast("int"))
    padded = F.concat(whole, F.array_repeat(F.lit(0), length - first.n))
    return materialize(usable.where(F.size(x) == first.n).withColumn("whole", padded), "whole-vectors"), length


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 4,
                     entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """All usable vectors with ``code`` (two hex digits per part) and ``error``, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. Each part's codebook starts with that
    part of the ``entries`` (at most 256) vectors of smallest id, and each round replaces every entry by the mean,
    rounded down, of the parts nearest to it; entries that none is nearest to stay. Of equally near
    entries the first counts. ``error`` is the squared distance between a vector and its entries.

    Vectors that are null, empty or hold null or non-finite components are left out, as are those of
    another length than the one of smallest id. If the length doesn't divide by ``parts``, zeros are added
    at the end. Components too large for 64-bit distances count as the largest possible. Repeated
    rows are each coded. An empty table gives no rows and no codebooks. Other columns stay;
    ``code``, ``error`` and ``whole`` are replaced.
    """
    ship_package(vectors.sparkSession)
    others = [c for c in vectors.columns if c not in ("code", "error", "whole", vector_col)]
    kept, length = _whole_numbers(vectors, id_col, vector_col, parts, scale)
    result = kept.select(*others, vector_col, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    if not length:
        return result, []
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), "whole").select("whole").limit(entries).toArrow()
    books = list(_matrix(first.column(0).combine_chunks()).reshape(first.num_rows, parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        books = _means(kept, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestEntry(book) for book in books]
        for batch in batches:
            for block, _, index, errors in _assigned(batch, trees):
                codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([*block.columns[1:], pa.array(codes, pa.string()), pa.array(errors.sum(1))],
                                                 [*block.schema.names[1:], "code", "error"])

    chosen = kept.select("whole", *others, vector_col)
    return chosen.mapInArrow(code, result.schema), books


def _means(kept: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round."""
    width = books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [NearestEntry(book) for book in books]
        total = np.zeros((len(books), len(books[0]), width + 1), np.int64)
        for batch in batches:
            for _, vectors, index, _ in _assigned(batch, trees):
                for p in range(len(books)):
                    np.add.at(total[p, :, :width], index[:, p], vectors[:, p])
                    total[p, :, width] += np.bincount(index[:, p], minlength=len(books[p]))
        part, entry = np.nonzero(total[:, :, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

    found = kept.select("whole").mapInArrow(sums, "part long, entry long, sums array<long>")
    total = found.groupBy("part", "entry").agg(*(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)))
    books = [book.copy() for book in books]
    for part, entry, *values, n in total.toArrow().to_pandas().itertuples(index=False):
        books[part][entry] = [value // n for value in values]
    return books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def coding_report(vectors: DataFrame, label_col: str = "label") -> DataFrame:
    """``vec_id, code, error`` of every usable vector, the total error of its label, and the codebooks' digest."""
    coded, books = compress_vectors(vectors.select("vec_id", "embedding", F.col(label_col).alias("label")))
    coded = materialize(coded.select("vec_id", "label", "code", "error"), "codes")
    known = F.struct(F.coalesce(F.xxhash64("label"), F.lit(0)).alias("hash"), F.col("label").isNull().alias("none"))
    totals = materialize(coded.groupBy(known.alias("key")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.withColumn("key", known).join(totals, "key").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
