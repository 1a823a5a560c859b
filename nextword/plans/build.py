"""The knowledge-base build as composable DataFrame steps.

``lines -> records -> trigram counts -> pooled counts -> stats -> scores ->
kept scores``. Each function returns a lazy DataFrame; Catalyst prunes the
columns each step needs down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..functions.lines import HEBREW_TOKEN
from ..operators.counts import (
    bigram_counts,
    corpus_total,
    trigram_counts,
    trigram_stats,
    unigram_counts,
    version_stats,
)
from ..operators.parse import parse_ngram_records
from ..operators.ranking import sort_knowledge_base
from ..operators.reports import build_funnel_stats
from ..session import materialize
from ..operators.scoring import filter_valid_scores, score_trigrams, score_versions
from ..operators.updates import trigram_counts_around_updates


@dataclass
class CorpusCounts:
    """The count tables of one corpus, all derived from the same records."""

    records: DataFrame
    trigrams: DataFrame
    bigrams: DataFrame
    unigrams: DataFrame
    total: DataFrame

    @property
    def stats(self) -> DataFrame:
        return trigram_stats(self.trigrams, unigrams=self.unigrams, total=self.total)


def count_records(records: DataFrame, share: bool = True) -> CorpusCounts:
    """All count tables of already parsed records.

    With ``share`` the trigram totals are stored once (Parquet under the
    checkpoint root) and every pooled count and join reads that table, so
    the corpus is scanned and parsed once rather than once per branch.
    """
    trigrams = trigram_counts(records)
    if share:
        trigrams = materialize(trigrams, "trigram-counts")
    return CorpusCounts(
        records=records,
        trigrams=trigrams,
        bigrams=bigram_counts(trigrams),
        unigrams=unigram_counts(trigrams),
        total=corpus_total(trigrams),
    )


def count_corpus(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> CorpusCounts:
    """All count tables of a raw corpus."""
    return count_records(parse_ngram_records(lines, token_pattern))


def corpus_stats(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """The six counts of every observed trigram of a raw corpus."""
    return count_corpus(lines, token_pattern).stats


def score_corpus(lines: DataFrame, weights: str = "compat",
                 token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Unfiltered scores of every observed trigram of a raw corpus."""
    return score_trigrams(corpus_stats(lines, token_pattern), weights)


def knowledge_base(lines: DataFrame, weights: str = "compat",
                   token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Kept scores ``w1, w2, w3, prob`` of a raw corpus, unordered."""
    return filter_valid_scores(score_corpus(lines, weights, token_pattern))


def knowledge_base_from_records(records: DataFrame, weights: str = "compat") -> DataFrame:
    """Kept scores of already parsed records, unordered."""
    return filter_valid_scores(score_trigrams(count_records(records).stats, weights))


def knowledge_bases_around_updates(lines: DataFrame, updates: DataFrame, weights: str = "compat") -> DataFrame:
    """Kept scores ``w1, w2, w3, prob_before, prob_after`` of a raw corpus and of the corpus with re-delivered lines.

    Both are built together; a score is null where its knowledge base doesn't hold the trigram.
    """
    versions = ["before", "after"]
    trigrams = materialize(trigram_counts_around_updates(lines, updates), "trigram-counts")
    return score_versions(version_stats(trigrams, versions), versions, weights)


def ordered_knowledge_base(lines: DataFrame, token_pattern: str = HEBREW_TOKEN,
                           weights: str = "compat") -> DataFrame:
    """The whole build as one lazy frame: raw lines to the ordered knowledge base.

    Order: ``w1``, ``w2`` ascending, ``prob`` descending, ``w3`` ascending
    (a range-partitioned global sort). Use
    :func:`nextword.plans.staged.build_knowledge_base` to keep stages and
    export text.
    """
    return sort_knowledge_base(knowledge_base(lines, weights, token_pattern))


def build_funnel(lines: DataFrame, token_pattern: str = HEBREW_TOKEN,
                 weights: str = "compat") -> DataFrame:
    """Row funnel of a build over ``lines`` (see ``build_funnel_stats``)."""
    return build_funnel_stats(lines, score_corpus(lines, weights, token_pattern), token_pattern)
