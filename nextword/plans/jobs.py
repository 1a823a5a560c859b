"""Ready-to-run jobs over a dataset folder.

Each function takes a SparkSession and the folder holding the tables
(``ngram_lines.parquet``, ``ngram_line_updates.parquet``,
``prediction_requests.parquet``, ``context_pairs.parquet``) and returns the
result as a lazy DataFrame. Jobs that write (exports, stages, quarantine,
merged corpus) write under a fresh folder in the session's checkpoint
directory and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backoff as O
from ..operators import corrections as X
from ..operators import counts as C
from ..operators import feedback as Fb
from ..operators import keystrokes as Ks
from ..operators import lookup as L
from ..operators import parse as P
from ..operators import paths as G
from ..operators import probabilities as Pr
from ..operators import ranking as R
from ..operators import reports as Rep
from ..operators import scoring as S
from ..operators import sessions as H
from ..operators import similarity as N
from ..operators import suggestion_order as So
from ..operators import sketches as K
from ..sources.tables import (
    read_context_pairs,
    read_corpus_lines,
    read_line_updates,
    read_requests,
)
from ..session import materialize, work_path
from ..sources import stages as ST
from . import build as B
from . import evaluation as E
from . import periods as Q
from . import releases as Re
from . import staged as T


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_corpus_lines(spark, base)


def _records(spark: SparkSession, base: str) -> DataFrame:
    return P.parse_ngram_records(_lines(spark, base))


def _counts(spark: SparkSession, base: str) -> B.CorpusCounts:
    return B.count_corpus(_lines(spark, base))


def _kb(spark: SparkSession, base: str, weights: str = "compat") -> DataFrame:
    return B.knowledge_base(_lines(spark, base), weights)


def _listed_contexts(spark: SparkSession, base: str) -> DataFrame:
    """The distinct contexts of both sides of the compared pairs, without null words."""
    sides = (F.struct(F.col(f"{s}1").alias("w1"), F.col(f"{s}2").alias("w2")) for s in "ab")
    return _pairs(spark, base).select(F.inline(F.array(*sides))).where("w1 is not null and w2 is not null").distinct()


# ---------------------------------------------------------------- validation

def filter_trigram_lines(spark: SparkSession, base: str) -> DataFrame:
    """Corpus lines with the valid layout, unchanged."""
    return P.filter_trigram_lines(_lines(spark, base))


def parse_ngram_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed yearly trigram records of the accepted lines."""
    return _records(spark, base)


# ---------------------------------------------------------------- counts

def explode_subgrams(spark: SparkSession, base: str) -> DataFrame:
    """Seven weighted gram rows per accepted record."""
    return C.explode_subgrams(_records(spark, base))


def trigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every distinct trigram."""
    return C.trigram_counts(_records(spark, base))


def bigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pooled adjacent-pair counts."""
    return _counts(spark, base).bigrams


def unigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pooled word counts."""
    return _counts(spark, base).unigrams


def corpus_total(spark: SparkSession, base: str) -> DataFrame:
    """The corpus total C0 as one row."""
    return C.records_total(_records(spark, base))


def gram_trigram_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index from every gram to its trigrams, with the gram's total."""
    return C.gram_trigram_index(_counts(spark, base).trigrams)


def trigram_stats(spark: SparkSession, base: str) -> DataFrame:
    """The six counts of every observed trigram."""
    return _counts(spark, base).stats


# ---------------------------------------------------------------- scores

def score_trigrams(spark: SparkSession, base: str) -> DataFrame:
    """Unfiltered scores with the weights as coded."""
    return B.score_corpus(_lines(spark, base), "compat")


def score_trigrams_published(spark: SparkSession, base: str) -> DataFrame:
    """Unfiltered scores with the published weights."""
    return B.score_corpus(_lines(spark, base), "published")


def filter_valid_scores(spark: SparkSession, base: str) -> DataFrame:
    """Kept scores, 0 <= prob <= 1."""
    return _kb(spark, base)


def sort_knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    """Kept scores with their 1-based position in the global order."""
    return R.positions(_kb(spark, base))


def top_k_next_words(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k best continuations of every context (coded weights)."""
    return R.top_k_next_words(_kb(spark, base), k)


def top_k_next_words_published(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k best continuations of every context (published weights)."""
    return R.top_k_next_words(_kb(spark, base, "published"), k)


def dropped_scores_report(spark: SparkSession, base: str) -> DataFrame:
    """Every trigram the range filter drops, with its reason."""
    return S.dropped_scores(B.score_corpus(_lines(spark, base), "compat"))


def entry_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The five best next words after every word pair."""
    return top_k_next_words(spark, base, 5)


# ---------------------------------------------------------------- lookups

def _requests(spark: SparkSession, base: str) -> DataFrame:
    return read_requests(spark, base)


def _pairs(spark: SparkSession, base: str) -> DataFrame:
    return read_context_pairs(spark, base)


def predict_next_words(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Best next words of every distinct requested context."""
    return L.predict_next_words(_kb(spark, base),
                                L.requested_contexts(_requests(spark, base)), k)


def predict_for_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every logged request answered with its own number of suggestions."""
    return L.predict_for_requests(_kb(spark, base), _requests(spark, base))


def prediction_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often the typed next word was suggested, per requested k."""
    return L.prediction_hit_rate(_kb(spark, base), _requests(spark, base))


def context_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How much of the request traffic the knowledge base answers."""
    counts = _counts(spark, base)
    kb = S.filter_valid_scores(S.score_trigrams(counts.stats))
    return L.context_coverage(kb, counts.trigrams, _requests(spark, base))


def unanswered_demand(spark: SparkSession, base: str) -> DataFrame:
    """Requested contexts the knowledge base cannot answer, with demand."""
    counts = _counts(spark, base)
    kb = S.filter_valid_scores(S.score_trigrams(counts.stats))
    return L.unanswered_demand(kb, counts.trigrams, _requests(spark, base))


def compare_contexts(spark: SparkSession, base: str) -> DataFrame:
    """Compared contexts side by side, one row per continuation."""
    return L.compare_contexts(_kb(spark, base), _pairs(spark, base))


def compare_contexts_summary(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per compared pair of contexts."""
    return L.compare_contexts_summary(_kb(spark, base), _pairs(spark, base))


# ---------------------------------------------------------------- reports

def build_funnel_stats(spark: SparkSession, base: str) -> DataFrame:
    """Row funnel of one build."""
    return B.build_funnel(_lines(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Kept scores in ten equal bins."""
    return Rep.score_histogram(spark, _kb(spark, base))


def score_ties_report(spark: SparkSession, base: str) -> DataFrame:
    """Continuations of one context with exactly equal kept scores."""
    return Rep.score_ties_report(_kb(spark, base))


def records_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records profiled by year."""
    return Rep.records_per_year(_records(spark, base))


def count_invariants(spark: SparkSession, base: str) -> DataFrame:
    """Totals and laws of the pooled counts."""
    c = _counts(spark, base)
    return Rep.count_invariants(c.records, c.trigrams, c.bigrams, c.unigrams, c.total, c.stats)


def deleted_interpolation_weights(spark: SparkSession, base: str) -> DataFrame:
    """Interpolation weights learned from the corpus by deleted interpolation."""
    return Rep.deleted_interpolation_weights(_counts(spark, base).stats)


def dropped_top_continuation(spark: SparkSession, base: str) -> DataFrame:
    """Contexts whose most frequent continuation was dropped."""
    return Rep.dropped_top_continuation(B.score_corpus(_lines(spark, base)))


def context_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Per context: observed and kept continuations and score spread."""
    return Rep.context_fanout(B.score_corpus(_lines(spark, base)))


def compare_weight_modes(spark: SparkSession, base: str) -> DataFrame:
    """Coded and published scores side by side."""
    return Rep.compare_weight_modes(_counts(spark, base).stats)


def top1_agreement_between_modes(spark: SparkSession, base: str) -> DataFrame:
    """Whether both weight modes agree on each context's best next word."""
    stats = materialize(_counts(spark, base).stats, "stats")
    return Rep.top1_agreement(S.filter_valid_scores(S.score_trigrams(stats, "compat")),
                              S.filter_valid_scores(S.score_trigrams(stats, "published")))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent words."""
    return Rep.top_words(_counts(spark, base).unigrams)


def top_contexts(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most frequent pairs with their kept continuations."""
    c = _counts(spark, base)
    kb = S.filter_valid_scores(S.score_trigrams(c.stats))
    return Rep.top_contexts(c.bigrams, kb)


def duplicate_lines_report(spark: SparkSession, base: str) -> DataFrame:
    """Corpus line texts that occur more than once."""
    return Rep.duplicate_lines_report(_lines(spark, base))


def int32_overflow_check(spark: SparkSession, base: str) -> DataFrame:
    """Records and gram totals beyond 32-bit arithmetic."""
    c = _counts(spark, base)
    return Rep.int32_overflow_check(c.records, c.trigrams)


def rejected_lines_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines counted by the first rule they break."""
    return P.rejected_lines_by_reason(_lines(spark, base))


# ---------------------------------------------------------------- sketches

def approx_distinct_trigrams(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct trigrams."""
    return K.approx_distinct_trigrams(_records(spark, base))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated vocabulary size."""
    return K.approx_distinct_words(_records(spark, base))


def approx_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pooled word counts from a count-min sketch."""
    return K.approx_word_counts(_records(spark, base))


def approx_top_contexts(spark: SparkSession, base: str) -> DataFrame:
    """Heavy contexts from mergeable Misra-Gries summaries."""
    return K.approx_top_contexts(_records(spark, base))


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the kept scores."""
    return K.approx_score_quantiles(_kb(spark, base))


def approx_daily_distinct_contexts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct requested contexts per UTC day."""
    return K.approx_daily_distinct_contexts(_requests(spark, base))


def sample_corpus_lines(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible one-percent sample of corpus lines."""
    return K.sample_lines(_lines(spark, base), 0.01, seed=42)


def sampled_knowledge_base_preview(spark: SparkSession, base: str) -> DataFrame:
    """A quick knowledge base built from a one-percent sample of the corpus."""
    return B.knowledge_base(K.sample_lines(_lines(spark, base), 0.01, seed=42))


# ---------------------------------------------------------------- paths

def greedy_phrase_completion(spark: SparkSession, base: str) -> DataFrame:
    """Greedy five-word completion of every requested context."""
    return G.greedy_phrase_completion(_kb(spark, base),
                                      L.requested_contexts(_requests(spark, base)), 5)


def context_reachability(spark: SparkSession, base: str) -> DataFrame:
    """Contexts reachable within three words from each compared context."""
    pairs = _pairs(spark, base)
    sources = (pairs.where(F.col("a1").isNotNull() & F.col("a2").isNotNull())
               .select(F.col("a1").alias("w1"), F.col("a2").alias("w2")))
    return G.context_reachability(_kb(spark, base), sources, 3)


# ---------------------------------------------------------------- evaluation

def year_split_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Train before 1990, measure next-word hits on later years."""
    return E.year_split_evaluation(_records(spark, base), 1990)


def weight_mode_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    """Coded against published weights on logged requests."""
    stats = materialize(_counts(spark, base).stats, "stats")
    return E.weight_mode_hit_rates(stats, _requests(spark, base))


# ---------------------------------------------------------------- updates

def knowledge_base_diff_after_updates(spark: SparkSession, base: str) -> DataFrame:
    """Trigrams added, removed or rescored by re-delivered lines."""
    return Rep.knowledge_base_diff(B.knowledge_bases_around_updates(_lines(spark, base), read_line_updates(spark, base)))


# ---------------------------------------------------------------- stages and exports

def _work(spark: SparkSession, name: str) -> str:
    return work_path(spark, name)


def build_knowledge_base(spark: SparkSession, base: str, weights: str = "compat") -> DataFrame:
    """Whole build to ordered text, keeping counts and scores as stages."""
    work = _work(spark, f"build-{weights}")
    return T.build_knowledge_base(spark, _lines(spark, base), f"{work}/kb", f"{work}/stages",
                                  weights=weights)


def build_knowledge_base_published(spark: SparkSession, base: str) -> DataFrame:
    """Whole build scored with the published weights."""
    return build_knowledge_base(spark, base, "published")


def write_knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    """Export the ordered knowledge base as text and read the lines back."""
    path = f"{_work(spark, 'export')}/kb"
    ST.write_knowledge_base(_kb(spark, base), path)
    return ST.read_knowledge_base_text(spark, path)


def stage_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Kept scores saved as a Parquet and a text stage, reloaded from the text."""
    work = _work(spark, "stages")
    kb = _kb(spark, base)
    ST.save_stage(kb, f"{work}/scores-parquet", "parquet")
    ST.save_stage(ST.load_stage(spark, f"{work}/scores-parquet", "parquet"),
                  f"{work}/scores-text", "text")
    return ST.load_stage(spark, f"{work}/scores-text", "text")


def load_knowledge_base_text(spark: SparkSession, base: str) -> DataFrame:
    """Exported knowledge-base text loaded back as a ranked table."""
    path = f"{_work(spark, 'export')}/kb"
    ST.write_knowledge_base(_kb(spark, base), path)
    return R.rank_all(ST.read_knowledge_base_text(spark, path).drop("line"))


def export_knowledge_base_table(spark: SparkSession, base: str) -> DataFrame:
    """Knowledge base with ranks stored for fast lookups by context."""
    path = f"{_work(spark, 'table')}/kb"
    return T.export_knowledge_base_table(spark, _kb(spark, base), path)


def build_gram_index(spark: SparkSession, base: str) -> DataFrame:
    """First build stage: the stored gram index."""
    path = f"{_work(spark, 'gram-index')}/index"
    return T.build_gram_index(spark, _lines(spark, base), path)


def score_gram_index(spark: SparkSession, base: str) -> DataFrame:
    """Second build stage: kept scores from a stored gram index."""
    work = _work(spark, "gram-index")
    T.build_gram_index(spark, _lines(spark, base), f"{work}/index")
    return T.score_gram_index(spark, f"{work}/index", f"{work}/scores")


def merge_line_updates(spark: SparkSession, base: str) -> DataFrame:
    """The current corpus after upserting re-delivered lines."""
    path = f"{_work(spark, 'merged')}/corpus"
    return T.store_merged_corpus(spark, _lines(spark, base), read_line_updates(spark, base), path)


def refresh_knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    """The knowledge base rebuilt over the merged corpus."""
    work = _work(spark, "refresh")
    return T.refresh_knowledge_base(spark, _lines(spark, base), read_line_updates(spark, base),
                                    f"{work}/corpus", f"{work}/kb", f"{work}/stages")


def quarantine_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that give no record, written to a quarantine table."""
    path = f"{_work(spark, 'quarantine')}/lines"
    return T.quarantine_lines(spark, _lines(spark, base), path)


def beam_phrase_completion(spark: SparkSession, base: str) -> DataFrame:
    """The three best three-word continuations of every compared context."""
    pairs = _pairs(spark, base)
    contexts = (pairs.select(F.col("a1").alias("w1"), F.col("a2").alias("w2"))
                .unionByName(pairs.select(F.col("b1").alias("w1"), F.col("b2").alias("w2")))
                .where(F.col("w1").isNotNull() & F.col("w2").isNotNull()))
    return G.beam_phrase_completion(_kb(spark, base), contexts, 3)


# ---------------------------------------------------------------- contexts and periods

def similar_contexts(spark: SparkSession, base: str) -> DataFrame:
    """The ten contexts whose continuations overlap most with those of each compared context."""
    return N.similar_contexts(materialize(_kb(spark, base), "knowledge-base"), _listed_contexts(spark, base))


def suggest_for_every_context(spark: SparkSession, base: str) -> DataFrame:
    """Five next words for every requested context; unseen ones back off to their second word."""
    c = _counts(spark, base)
    return O.suggest_for_contexts(_requests(spark, base), c.trigrams, c.bigrams, c.unigrams, c.total)


def context_lookup(spark: SparkSession, base: str) -> DataFrame:
    """All ranked continuations of the compared contexts, read from the stored knowledge-base table."""
    path = f"{_work(spark, 'lookup')}/table"
    T.export_knowledge_base_table(spark, _kb(spark, base), path)
    return T.lookup_contexts(spark, path, _listed_contexts(spark, base))


def next_word_changes_by_century(spark: SparkSession, base: str) -> DataFrame:
    """Contexts whose best next word changed from one century of the corpus to the next."""
    return Q.next_word_changes_by_century(_records(spark, base))


def session_completion_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per typing session, how many words in a row were the knowledge base's first suggestion."""
    return H.session_completion_accuracy(_kb(spark, base), _requests(spark, base))


# ---------------------------------------------------------------- typed words and releases

def next_word_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """The conditional probability of every observed trigram, and the share its context leaves to unseen words."""
    return Pr.store_next_word_model(_counts(spark, base).trigrams, _work(spark, "next-word-model"))


def keystroke_savings(spark: SparkSession, base: str) -> DataFrame:
    """How much typing the suggestions save, per number of suggestions shown."""
    return Ks.keystroke_savings(_kb(spark, base), _requests(spark, base))


def correct_requested_words(spark: SparkSession, base: str) -> DataFrame:
    """Requested words that the corpus lacks, with the known word most likely meant."""
    return X.correct_requested_words(_requests(spark, base), _counts(spark, base).unigrams)


def learn_from_typed_words(spark: SparkSession, base: str) -> DataFrame:
    """The knowledge base of the corpus and the words that users typed, as ordered text read back."""
    records = _records(spark, base).select("w1", "w2", "w3", "occurrences")
    path = f"{_work(spark, 'typed-words')}/kb"
    ST.write_knowledge_base(B.knowledge_base_from_records(
        records.unionByName(Fb.typed_records(_requests(spark, base)))), path)
    return ST.read_knowledge_base_text(spark, path).drop("line")


def release_knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    """The published knowledge base after a rebuild from re-delivered lines was tested against it.

    The hits of both and the decision are stored beside it.
    """
    work = _work(spark, "release")
    both = materialize(B.knowledge_bases_around_updates(_lines(spark, base), read_line_updates(spark, base)), "live-and-candidate")
    live, candidate = (both.select("w1", "w2", "w3", F.col(f"prob_{v}").alias("prob")).where("prob is not null")
                       for v in ("before", "after"))
    ST.publish_knowledge_base(live, f"{work}/published")
    decision = Re.release_if_no_worse(live, candidate, _requests(spark, base), f"{work}/published")
    report = [(decision.live_hits, decision.candidate_hits, decision.released)]
    ST.save_stage(spark.createDataFrame(report, "live_hits long, candidate_hits long, released boolean"), f"{work}/decision")
    return ST.read_knowledge_base_text(spark, f"{work}/published").drop("line")


def learn_suggestion_order(spark: SparkSession, base: str,
                           until: dt.datetime = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The word put first for every typed request from ``until`` on, in an order learnt from the requests before."""
    records = _records(spark, base).groupBy("w1", "w2", "w3").agg(
        F.sum("occurrences").alias("n"), F.count("*").alias("records"))
    scored = S.score_trigrams(C.trigram_stats(materialize(records, "records-per-trigram")), "published")
    candidates = scored.select("w1", "w2", "w3", "prob", "n3", "records")
    return So.learn_suggestion_order(materialize(candidates, "candidates"), _requests(spark, base), until,
                                     f"{_work(spark, 'suggestion-order')}/model")
