"""Document quality by attention-based multiple-instance learning.

Only documents have labels, but what makes one bad may be a single passage. Every
passage is encoded by how its characters follow each other; gated attention,
learnt from the document labels alone, weights the passages, and the weighted
representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prefilter import sample_by_hash
from .shipping import ship_package
from .words import text_bytes

PASSAGE = 512
WIDTH = 24
#: Letters, capitals, digits, bytes of other characters and white space; each ASCII sign is a kind of its own.
_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[48:58], _KIND[128:], _KIND[:33] = 1, 2, 3, 4
_SIGNS = [c for c in range(33, 128) if not chr(c).isalnum()]
_KIND[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
KINDS = 5 + len(_SIGNS)
_SLICE = 1 << 21


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of a text column and the row of each, some rows at a time.

    A passage is a stretch of ``PASSAGE`` bytes, the last of a text what is left.
    Its features are the roots of the shares of each pair of character kinds.
    """
    flat, rows = text_bytes(texts)
    kinds = _KIND[flat]
    pairs = kinds[:-1] * KINDS + kinds[1:]
    for i in range(0, len(rows) - 1):
        for a in range(rows[i], rows[i + 1], _SLICE):
            yield i, pairs[a:min(a + _SLICE, rows[i + 1] - 1)]


def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``features, row``."""
    features, owners, size = [], [], 0
    for row, pairs in passages(texts):
        n = -(-len(pairs) // PASSAGE)
        if n:
            place = np.arange(len(pairs)) // PASSAGE
            counts = np.bincount(place * KINDS ** 2 + pairs, minlength=n * KINDS ** 2).reshape(n, -1)
            features.append(np.sqrt(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
            owners.append(np.full(n, row))
            size += n
        if size >= 2048:
            yield np.concatenate(features), np.concatenate(owners)
            features, owners, size = [], [], 0
    if size:
        yield np.concatenate(features), np.concatenate(owners)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class QualityModel:
    """Weights of the encoder, the attention's two gates and its sum, and the classifier."""

    encoder: np.ndarray
    tanh_gate: np.ndarray
    open_gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray

    def passage_values(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Representations, both gates and the attention before normalisation."""
        h = np.tanh(x @ self.encoder)
        t, g = np.tanh(h @ self.tanh_gate), _sigmoid(h @ self.open_gate)
        return h, t, g, np.clip((t * g) @ self.attention, -30, 30)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 of each text, from all its passages."""
        total, weight = np.zeros((len(texts), WIDTH)), np.zeros(len(texts))
        for x, row in encode(texts):
            h, _, _, a = self.passage_values(x)
            e = np.exp(a.astype(np.float64))
            np.add.at(total, row, e[:, None] * h)
            np.add.at(weight, row, e)
        z = total / np.maximum(weight, 1e-300)[:, None]
        return _sigmoid(z @ self.classifier + self.bias[0])


def _learn(texts: pa.Array, labels: np.ndarray, epochs: int, seed: int = 7) -> QualityModel:
    """Fit all weights by Adam on batches of documents."""
    rng = np.random.default_rng(seed)
    blocks = list(encode(texts))
    x = np.concatenate([b[0] for b in blocks]) if blocks else np.zeros((0, KINDS ** 2), np.float32)
    row = np.concatenate([b[1] for b in blocks]) if blocks else np.zeros(0, int)
    start = np.searchsorted(row, np.arange(len(labels) + 1))
    new = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    model = QualityModel(new(KINDS ** 2, WIDTH) * 20, new(WIDTH, WIDTH), new(WIDTH, WIDTH), new(WIDTH), new(WIDTH),
                         np.zeros(1, np.float32))
    weights = list(vars(model).values())
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    full = np.flatnonzero(np.diff(start))
    for _ in range(epochs if len(full) else 0):
        for docs in np.array_split(rng.permutation(full), max(1, len(full) // 64)):
            sizes = start[docs + 1] - start[docs]
            cuts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            at = np.repeat(start[docs] - cuts, sizes) + np.arange(sizes.sum())
            xb = x[at]
            h, t, g, a = model.passage_values(xb)
            e = np.exp(a)
            share = e / np.repeat(np.add.reduceat(e, cuts), sizes)
            z = np.add.reduceat(share[:, None] * h, cuts)
            error = (_sigmoid(z @ model.classifier + model.bias[0]) - labels[docs]) / len(docs)
            dz = np.repeat(error[:, None] * model.classifier, sizes, axis=0)
            pull = (dz * h).sum(axis=1)
            da = share * (pull - np.repeat(np.add.reduceat(share * pull, cuts), sizes))
            dt, dg = da[:, None] * model.attention * g * (1 - t * t), da[:, None] * model.attention * t * g * (1 - g)
            dh = (share[:, None] * dz + dt @ model.tanh_gate.T + dg @ model.open_gate.T) * (1 - h * h)
            slopes = [xb.T @ dh, h.T @ dt, h.T @ dg, (t * g).T @ da, z.T @ error, np.array([error.sum()])]
            step += 1
            for w, d, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality(labelled: DataFrame, sample: int = 4000, epochs: int = 15) -> QualityModel:
    """Learn from about ``sample`` rows of ``text, label`` (1: good, 0: bad; others are left out).

    The rows are chosen by a hash of their text, copies once, and fitted on the driver; the
    bound keeps that to some tens of MB and seconds. Without any labelled
    rows the scores mean nothing.
    """
    rows = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    n = rows.count()
    table = (sample_by_hash(rows, "text", sample, n) if n > sample else rows).toArrow()
    return _learn(table["text"], table["label"].to_numpy(), epochs)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: likelier good) of every row, over its whole text.

    Null, empty and one-byte texts have no passages and get the score of the
    classifier's bias. Repeated rows and null ids are scored like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)), pa.float64())],
                                             ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
