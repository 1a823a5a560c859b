"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into partitions of equal size with
few links between them, and a small classifier learns which partitions a
vector's neighbours lie in. Every vector is stored in its most probable
partition; a query searches its most probable ones and ranks what is there by
the exact measure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .prefilter import sample_by_hash
from .shipping import ship_package

#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096


@dataclass
class Router:
    """Weights of a one-layer network from a unit vector to partition probabilities."""

    hidden: np.ndarray
    out: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.hidden[1:] + self.hidden[0], 0) @ self.out[1:] + self.out[0]


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each unit vector, some rows at a time."""
    near = []
    for i in range(0, len(x), 1024):
        s = x[i:i + 1024] @ x.T
        s[np.arange(len(s)), np.arange(i, i + len(s))] = -2
        near.append(np.argpartition(-s, min(k, len(x) - 1) - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_partition(x: np.ndarray, near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Parts of at most 5% over equal size with few graph links between them.

    Starts from the halves of random directions' order and moves vertices to
    the part of most neighbours while it has room.
    """
    part = np.zeros(len(x), int)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        g = groups.pop()
        centre = x[g] - x[g].mean(axis=0)
        side = rng.normal(size=x.shape[1])
        for _ in range(10):
            side = centre.T @ (centre @ side)
            side /= max(np.linalg.norm(side), 1e-12)
        order = g[np.argsort(centre @ side, kind="stable")]
        groups += [order[:len(g) // 2], order[len(g) // 2:]]
    for i, g in enumerate(groups):
        part[g] = i
    room = int(np.ceil(1.05 * len(x) / parts))
    for _ in range(12):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        best = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        for v in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[best[v]] < room:
                sizes[part[v]] -= 1
                sizes[best[v]] += 1
                part[v] = best[v]
    return part


def fit_router(vectors: np.ndarray, parts: int, neighbours: int = 20, width: int = 128, epochs: int = 30) -> Router:
    """Partition the sample and learn where its vectors' neighbours lie."""
    rng = np.random.default_rng(11)
    x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    x = np.unique(x, axis=0)
    near = neighbour_graph(x, neighbours) if len(x) > 1 else np.zeros((len(x), 1), int)
    part = balanced_partition(x, near, parts, rng)
    goal = np.zeros((len(x), parts))
    np.add.at(goal, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    goal[np.arange(len(x)), part] += 1
    goal /= 2
    d = x.shape[1]
    router = Router(np.concatenate([np.zeros((1, width)), rng.normal(size=(d, width)) * np.sqrt(2)]),
                    np.concatenate([np.zeros((1, parts)), rng.normal(size=(width, parts)) / np.sqrt(width)]))
    weights = [router.hidden, router.out]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            xb = np.concatenate([np.ones((len(rows), 1)), x[rows]], axis=1)
            h = np.maximum(xb @ router.hidden, 0)
            hb = np.concatenate([np.ones((len(rows), 1)), h], axis=1)
            z = hb @ router.out
            p = np.exp(z - z.max(axis=1, keepdims=True))
            dz = (p / p.sum(axis=1, keepdims=True) - goal[rows]) / max(len(rows), 1)
            slopes = [xb.T @ ((dz @ router.out[1:].T) * (h > 0)), hb.T @ dz]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return router


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_in_block(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int):
    """``query, id, score`` of each query's ``k`` nearest other rows, ties to smaller ids.

    Equal vectors are compared once, so copies tie exactly; of each, the ``k + 1``
    smallest ids can be among the nearest.
    """
    (qid, q), (ids, x) = queries, rows
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    distinct, which = np.unique(x, axis=0, return_inverse=True)
    which = which.ravel()
    members = np.argsort(which, kind="stable")
    ends = np.searchsorted(which[members], np.arange(len(distinct) + 1))
    scale, qscale = np.sqrt((distinct * distinct).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
    out = []
    for i in range(0, len(q), 256):
        s = (q[i:i + 256] / qscale[i:i + 256, None]) @ (distinct / scale[:, None]).T
        take = min(k + 1, s.shape[1])
        least = np.partition(s, s.shape[1] - take, axis=1)[:, -take] - 1e-12
        for j, row in enumerate(s >= least[:, None], start=i):
            near = np.flatnonzero(row)
            exact = (distinct[near] * q[j]).sum(axis=1) / (scale[near] * qscale[j])
            found = [(-v, int(a)) for v, c in zip(exact, near) for a in ids[members[ends[c]:ends[c + 1]][:k + 1]]
                     if a != qid[j]]
            out += [(int(qid[j]), a, -v) for v, a in sorted(found)[:k]]
    return out


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", parts: int = 64, probes: int = 44, sample: int = 8000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each of ``queries``, without the query's own id.

    Returns ``query_id, rank`` (from 1), the id and ``score``, ties to smaller ids. The
    partitions and the classifier are fitted on about ``sample`` vectors; all
    vectors are indexed. ``probes`` of ``parts`` partitions are searched for each
    query; the default finds nine of ten neighbours even among vectors without any
    clusters, and clustered ones need far fewer. Rows whose id or vector is null, whose
    vector is zero or holds null or non-finite components, or has another
    length than most, take no part.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where("id is not null and size(v) > 0")
                .where(F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
                .where(F.exists(v, lambda c: c != 0)))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    schema = f"query_id long, rank int, {id_col} long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = sizes[0]
    rows, asked = rows.where(F.size("v") == size), usable(queries).where(F.size("v") == size)
    chosen = sample_by_hash(rows.select("v"), "v", sample, n).toArrow()
    router = fit_router(_matrix(chosen["v"]), parts) if chosen.num_rows else None
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def route(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = _matrix(batch.column(1))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                z = shared.value.logits(x) if shared.value else np.zeros((len(x), parts))
                best = np.argsort(-z, axis=1, kind="stable")[:, :most].astype(np.int32)
                at = pa.array(np.repeat(np.arange(len(x)), best.shape[1]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(best.ravel())],
                                                 ["id", "v", "part"])
        return run

    schema_routed = "id long, v array<double>, part int"
    index = materialize(rows.mapInArrow(route(1), schema_routed), "index")
    routed = materialize(asked.mapInArrow(route(min(probes, parts)), schema_routed), "routed")
    blocks = {side: {r.part: -(-r["count"] // BLOCK) for r in df.groupBy("part").count().collect()}
              for side, df in (("rows", index), ("queries", routed))}

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in a block of its partition, once for every block of the other side."""
        count = lambda side: F.coalesce(F.create_map(*(F.lit(x) for kv in blocks[side].items() for x in kv))[F.col("part")], F.lit(0)) if blocks[side] else F.lit(0)
        return (df.where(count(other) > 0).withColumn(own, F.pmod(F.xxhash64("id"), count(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), (count(other) - 1).cast("int")))))

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        found = nearest_in_block((a["id"].to_numpy(), _matrix(a["v"])), (b["id"].to_numpy(), _matrix(b["v"])), k) \
            if a.num_rows and b.num_rows else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["part", "queries", "rows"]
    near = (dealt(routed, "queries", "rows").groupBy(*keys).cogroup(dealt(index, "rows", "queries").groupBy(*keys))
            .applyInArrow(compare, "query_id long, id long, score double"))
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (near.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
