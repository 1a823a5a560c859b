"""Toxicity scores from two Kneser-Ney language models, one per class.

A document's score compares how likely its words are under the model of toxic
and under that of ordinary documents, per different word. As in Kneser-Ney smoothing a word counts by the number of
its contexts, here documents, and not by how often it occurs: a long document that repeats a word is one witness.
Each model discounts its class's counts and hands the rest to the counts that both classes share.
Of the difference between the models only what exceeds chance counts, so rare
and ordinary expressions rest on the shared counts and say nothing.

Words are counted in ``WORDS`` buckets. The counts gather all labelled rows, and
the table stays as large as it is on any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shipping import ship_package
from .words import ALPHANUMERIC, text_slices, word_hashes

WORDS = 1 << 20
DISCOUNT = 0.75
#: How many standard errors a word's log ratio has to exceed before it counts.
CERTAIN = 4.0


def _word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of each text's words, sorted, and where each text's begin."""
    sets, sizes = [np.zeros(0, np.int64)], []
    for part, _ in text_slices(texts, cut=False):
        words, rows = word_hashes(part, ALPHANUMERIC)
        row = np.repeat(np.arange(len(part)), np.diff(rows))
        found = np.unique(row * WORDS + (words % np.uint64(WORDS)).astype(np.int64))
        sets.append(found % WORDS)
        sizes.append(np.bincount(found // WORDS, minlength=len(part)))
    return np.concatenate(sets), np.concatenate([[0], *sizes]).cumsum()


def with_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with ``words``, much smaller than a text, in its place: the different buckets of its words."""
    others = [c for c in docs.columns if c not in (text_col, "words")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = _word_sets(batch.column(0))
            lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(words.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([lists, *batch.columns[1:]], ["words", *others])

    ship_package(docs.sparkSession)
    kept = docs.select(text_col, *others)
    kinds = "".join(f", `{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[1:])
    return kept.mapInArrow(run, f"words array<int>{kinds}")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy().astype(np.int64), np.concatenate([[0], sizes]).cumsum()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns words and label: the buckets that occurred, with the rows of each label that have them."""
    counts = np.zeros((2, WORDS), np.int64)
    for batch in batches:
        words, rows = _lists(batch.column(0))
        toxic = np.repeat(batch.column(1).to_numpy(zero_copy_only=False) == 1, np.diff(rows))
        counts[0] += np.bincount(words[~toxic], minlength=WORDS)
        counts[1] += np.bincount(words[toxic], minlength=WORDS)
    seen = np.flatnonzero(counts.any(axis=0))
    for i in range(0, len(seen), 1 << 16):
        at = seen[i:i + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[0, at]), pa.array(counts[1, at])],
                                         ["bucket", "ordinary", "toxic"])


@dataclass
class ClassCounts:
    """How many ordinary and toxic rows have each word: ``[class, bucket]``."""

    counts: np.ndarray

    def __post_init__(self) -> None:
        self.totals = np.maximum(self.counts.sum(axis=1, dtype=np.float64), 1.0)
        self.kinds = np.maximum(np.count_nonzero(self.counts, axis=1), 1)

    def log_ratios(self, n: np.ndarray | None = None) -> np.ndarray:
        """Log of toxic over ordinary probability of words with the counts ``n`` (default: of every bucket), as far as it is certain."""
        n = self.counts if n is None else n
        shared = (n.sum(axis=0) + 0.5) / (self.totals.sum() + 0.5 * WORDS)
        ordinary, toxic = (np.log(np.maximum(own - DISCOUNT, 0) / total + DISCOUNT * kinds / total * shared)
                           for own, total, kinds in zip(n, self.totals, self.kinds))
        seen = np.maximum(np.maximum(n[1], self.totals[1] * shared), 0.25)
        ratio = toxic - ordinary
        return np.sign(ratio) * np.maximum(np.abs(ratio) - CERTAIN / np.sqrt(seen), 0)


def _left_out_means(words: np.ndarray, rows: np.ndarray, labels: np.ndarray, model: ClassCounts) -> np.ndarray:
    """The mean log ratio of each counted text as if it hadn't been counted."""
    means = np.zeros(len(labels))
    for i, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        if b > a:
            n = model.counts[:, words[a:b]].astype(float)
            n[labels[i]] -= 1
            means[i] = model.log_ratios(n).mean()
    return means


def _means(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """The mean log ratio of each text's different words; 0 without words."""
    words, rows = _word_sets(texts)
    sums = np.concatenate([[0.0], np.cumsum(ratios[words], dtype=np.float64)])
    return (sums[rows[1:]] - sums[rows[:-1]]) / np.maximum(np.diff(rows), 1)


@dataclass
class ToxicityModel:
    """Log ratios by bucket, and the logistic curve from their mean to a score."""

    ratios: np.ndarray
    offset: float = 0.0
    slope: float = 1.0


def _cut(x: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve that is 0.5 where calling ``x`` toxic errs least.

    ``n`` rows have the mean ``x``, and ``toxic`` of them are. The classes overlap
    unevenly (some toxic documents have no toxic word), which would tilt a
    curve fitted by likelihood.
    """
    order = np.argsort(x)
    x, n, toxic = x[order], n[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(toxic)])
    wrong = (n - toxic).sum() - np.concatenate([[0], np.cumsum(n - toxic)])
    best = np.flatnonzero(missed + wrong == (missed + wrong).min())
    spread = max(float(np.sqrt(np.cov(x, fweights=n.astype(int)))) if n.sum() > 1 else 0.0, 1e-3)
    edges = np.concatenate([[x[0] - spread], (x[1:] + x[:-1]) / 2, [x[-1] + spread]])
    slope = 4 / spread
    return -slope * float(edges[best[len(best) // 2]]), slope


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``label`` (1: toxic, 0: ordinary; others are left out) and ``text``, or ``words`` instead.

    The rows are read twice: to count their words, then to fit the curve from
    mean log ratio to score, where each row is judged without its own words.
    Without any labelled rows every text scores 0.5.
    """
    ship_package(labelled.sparkSession)
    if "words" not in labelled.columns:
        labelled = with_words(labelled.select("text", "label"))
    rows = labelled.select("words", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    sums = (rows.mapInArrow(_count, "bucket int, ordinary long, toxic long")
            .groupBy("bucket").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, WORDS), np.float32)
    counts[:, sums["bucket"].to_numpy()] = sums["ordinary"].to_numpy(), sums["toxic"].to_numpy()
    words = ClassCounts(counts)
    shared = labelled.sparkSession.sparkContext.broadcast(words)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            means = _left_out_means(*_lists(batch.column(0)), labels, shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(means.round(4)), batch.column(1)], ["mean", "label"])

    judged = (rows.mapInArrow(judge, "mean double, label int").groupBy("mean")
              .agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).toPandas())
    offset, slope = _cut(*(judged[c].to_numpy(float) for c in ("mean", "n", "toxic"))) if len(judged) else (0.0, 1.0)
    return ToxicityModel(words.log_ratios().astype(np.float32), offset, slope)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: more likely toxic) of every row, over its whole text.

    Null and empty texts have no words and get the score of a text that fits both
    models equally well. Repeated rows and null ids are scored like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = _means(batch.column(1), shared.value)
            score = 1 / (1 + np.exp(-np.clip(model.offset + model.slope * means, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
