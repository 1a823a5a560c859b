"""Mix documents so that the tokens of each domain reach a target share.

A document can belong to several domains in part: a classifier learnt from a
labelled table gives its domain posterior. Projected gradient descent then fits
a rate for every document, never negative, so that the expected tokens of each
domain match the targets in the least-squares sense.

Only one number per domain passes between Spark and the driver in each round.
A document's rate follows from these numbers and its posterior, so rates aren't
stored between rounds.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .shipping import ship_package
from .words import ALPHANUMERIC, word_hashes

BUCKETS = 1 << 12
#: How many words' worth of evidence a whole text gives; its words aren't independent.
EVIDENCE = 10.0
#: Hash values from which samples are drawn, many more than a corpus has texts.
_DRAWS = 1 << 53


@dataclass
class DomainModel:
    """Log probabilities ``[bucket, domain]`` of words and ``[domain]`` of domains."""

    domains: list[str]
    words: np.ndarray
    prior: np.ndarray

    def posteriors(self, texts: pa.Array, recorded: pa.Array, trust: float) -> tuple[np.ndarray, np.ndarray]:
        """Words and domain posterior of each text.

        A recorded domain is right with probability ``trust``; without one, or
        with an unknown one, the words decide.
        """
        hashes, rows = word_hashes(texts, ALPHANUMERIC)
        n = np.diff(rows)
        buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        logs = np.zeros((len(n), len(self.domains)))
        for a in range(0, len(n), 1024):
            b = min(a + 1024, len(n))
            place = np.repeat(np.arange(b - a) * BUCKETS, n[a:b]) + buckets[rows[a]:rows[b]]
            counts = np.bincount(place, minlength=(b - a) * BUCKETS).reshape(b - a, BUCKETS).astype(np.float32)
            logs[a:b] = counts @ self.words
        logs *= (EVIDENCE / np.maximum(n, EVIDENCE))[:, None]
        logs += self.prior
        at = {d: i for i, d in enumerate(self.domains)}
        known = np.array([at.get(d, -1) for d in recorded.to_pylist()])
        tagged = np.flatnonzero(known >= 0)
        logs[tagged] += np.log((1 - trust) / max(len(self.domains) - 1, 1))
        logs[tagged, known[tagged]] += np.log(trust) - np.log((1 - trust) / max(len(self.domains) - 1, 1))
        p = np.exp(logs - logs.max(axis=1, keepdims=True))
        return n, p / p.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, domains: list[str], sample: int = 4000) -> DomainModel:
    """Naive Bayes over hashed words, from about ``sample`` rows of ``text, domain``.

    The rows are chosen by a hash of their text, each text and domain once, and counted on the driver; the
    bound keeps that to some tens of MB. The prior counts all rows. Without any rows, words say nothing.
    """
    rows = labelled.where(F.col("domain").isin(domains)).select(F.coalesce("text", F.lit("")).alias("text"), "domain")
    sizes = {r.domain: r["count"] for r in rows.groupBy("domain").count().collect()}
    share = int(_DRAWS * min(1.0, sample / max(sum(sizes.values()), 1)))
    table = rows.where(F.pmod(F.xxhash64("text"), F.lit(_DRAWS)) < share).distinct().toArrow()
    counts = np.zeros((BUCKETS, len(domains)))
    hashes, first = word_hashes(table["text"], ALPHANUMERIC)
    at = {d: i for i, d in enumerate(domains)}
    owner = np.repeat([at[d] for d in table["domain"].to_pylist()], np.diff(first)).astype(np.int64)
    np.add.at(counts, ((hashes % np.uint64(BUCKETS)).astype(np.int64), owner), 1)
    pooled = (counts.sum(axis=1, keepdims=True) + 0.5) / (counts.sum() + 0.5 * BUCKETS)
    smooth = 0.1 * BUCKETS
    prior = np.array([sizes.get(d, 0) + 1.0 for d in domains])
    return DomainModel(domains, np.log((counts + smooth * pooled) / (counts.sum(axis=0) + smooth)).astype(np.float32),
                       np.log(prior / prior.sum()))


def _rates(p: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The rates after the projected steps so far, from 1 each."""
    rate = np.ones(len(p))
    for step in steps:
        rate = np.maximum(rate + p @ step, 0)
    return rate


def _unchanged(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every document once, with its number of words."""
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.diff(word_hashes(batch.column(1), ALPHANUMERIC)[1]).astype(np.int64)
            ones = np.ones(len(n))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ones), pa.array(ones.astype(np.int64))],
                                             ["id", "n_words", "rate", "copies"])

    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {kind}, n_words long, rate double, copies long").withColumnRenamed("id", id_col)


def mix_to_targets(docs: DataFrame, targets: dict[str, float], model: DomainModel, domain_col: str = "source",
                   id_col: str = "doc_id", text_col: str = "text", trust: float = 0.95, tolerance: float = 1e-3,
                   rounds: int = 100) -> DataFrame:
    """The id, ``n_words``, ``rate`` and ``copies`` of every document.

    With these rates the expected words of each domain of ``targets`` are its
    share of all words, within ``tolerance`` of the total where any rates reach
    that. ``copies`` is the rate rounded up or down by a hash of id and text, so that
    copies add up to the rates. A document without words has rate 1. Targets
    are scaled to a sum of 1; repeated rows and null ids are treated like others. Without targets every
    rate is 1, and an empty table gives no rows. Targets that are still missed after ``rounds`` give a warning.
    """
    if not targets:
        return _unchanged(docs, id_col, text_col)
    goal = np.array([max(targets[d], 0.0) for d in model.domains])
    goal /= max(goal.sum(), 1e-12)
    rows = docs.select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def belong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, p = shared.value.posteriors(batch.column(2), batch.column(1), trust)
            flat = pa.array(p.astype(np.float32).ravel())
            ends = pa.array(np.arange(len(p) + 1, dtype=np.int32) * p.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(n.astype(np.int64)),
                                              pa.ListArray.from_arrays(ends, flat)], ["id", "draw", "n_words", "posterior"])

    draw = (F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30)).alias("draw")
    members = materialize(rows.select("id", "domain", "text", draw).mapInArrow(
        belong, f"id {kind}, draw double, n_words long, posterior array<float>"), "posteriors")

    def totals(steps: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(goal))
            for batch in batches:
                p = batch.column(1).flatten().to_numpy().reshape(-1, len(goal)).astype(np.float64)
                sums += (batch.column(0).to_numpy() * _rates(p, steps)) @ p
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(goal), dtype=np.int32)), pa.array(sums)], ["k", "words"])

        parts = (members.select("n_words", "posterior").mapInArrow(add, "k int, words double")
                 .groupBy("k").agg(F.sum("words").alias("words")).collect())
        out = np.zeros(len(goal))
        for r in parts:
            out[r.k] = r.words
        return out

    steps = np.zeros((0, len(goal)))
    plain = now = totals(steps)
    for _ in range(rounds):
        miss = goal * plain.sum() - now
        if np.abs(miss).max() <= tolerance * max(plain.sum(), 1.0):
            break
        steps = np.concatenate([steps, (miss / np.maximum(plain, 1.0))[None]])
        now = totals(steps)
    else:
        gap = np.abs(goal * plain.sum() - now) / max(plain.sum(), 1.0)
        warnings.warn(f"targets missed by up to {gap.max():.2%} of all words, most for {model.domains[gap.argmax()]}")

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column(2).to_numpy()
            p = batch.column(3).flatten().to_numpy().reshape(-1, len(goal)).astype(np.float64)
            rate = np.where(n > 0, _rates(p, steps), 1.0)
            copies = np.floor(rate + batch.column(1).to_numpy()).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rate), pa.array(copies)],
                                             ["id", "n_words", "rate", "copies"])

    return members.mapInArrow(settle, f"id {kind}, n_words long, rate double, copies long").withColumnRenamed("id", id_col)
