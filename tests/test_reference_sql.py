"""Every batch job against the DuckDB statement of its result, at sf0.001."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from nextword.plans import jobs
from nextword.plans import reference_sql as sql

TABLES = ["ngram_lines", "ngram_line_updates", "prediction_requests", "context_pairs"]

# job name -> reference statement
CASES = {
    "filter_trigram_lines": sql.FILTER_TRIGRAM_LINES_SQL,
    "parse_ngram_records": sql.PARSE_NGRAM_RECORDS_SQL,
    "explode_subgrams": sql.EXPLODE_SUBGRAMS_SQL,
    "trigram_counts": sql.TRIGRAM_COUNTS_SQL,
    "bigram_counts": sql.BIGRAM_COUNTS_SQL,
    "unigram_counts": sql.UNIGRAM_COUNTS_SQL,
    "corpus_total": sql.CORPUS_TOTAL_SQL,
    "gram_trigram_index": sql.GRAM_TRIGRAM_INDEX_SQL,
    "trigram_stats": sql.TRIGRAM_STATS_SQL,
    "score_trigrams": sql.SCORE_TRIGRAMS_SQL,
    "score_trigrams_published": sql.SCORE_TRIGRAMS_PUBLISHED_SQL,
    "filter_valid_scores": sql.KNOWLEDGE_BASE_SQL,
    "sort_knowledge_base": sql.SORT_KNOWLEDGE_BASE_SQL,
    "top_k_next_words": sql.TOP_K_NEXT_WORDS_SQL,
    "top_k_next_words_published": sql.TOP_K_NEXT_WORDS_PUBLISHED_SQL,
    "dropped_scores_report": sql.DROPPED_SCORES_REPORT_SQL,
    "predict_next_words": sql.PREDICT_NEXT_WORDS_SQL,
    "predict_for_requests": sql.PREDICT_FOR_REQUESTS_SQL,
    "prediction_hit_rate": sql.PREDICTION_HIT_RATE_SQL,
    "context_coverage": sql.CONTEXT_COVERAGE_SQL,
    "unanswered_demand": sql.UNANSWERED_DEMAND_SQL,
    "compare_contexts": sql.COMPARE_CONTEXTS_SQL,
    "compare_contexts_summary": sql.COMPARE_CONTEXTS_SUMMARY_SQL,
    "build_funnel_stats": sql.BUILD_FUNNEL_STATS_SQL,
    "score_histogram": sql.SCORE_HISTOGRAM_SQL,
    "score_ties_report": sql.SCORE_TIES_REPORT_SQL,
    "records_per_year": sql.RECORDS_PER_YEAR_SQL,
    "count_invariants": sql.COUNT_INVARIANTS_SQL,
    "deleted_interpolation_weights": sql.DELETED_INTERPOLATION_WEIGHTS_SQL,
    "dropped_top_continuation": sql.DROPPED_TOP_CONTINUATION_SQL,
    "context_fanout": sql.CONTEXT_FANOUT_SQL,
    "compare_weight_modes": sql.COMPARE_WEIGHT_MODES_SQL,
    "top1_agreement_between_modes": sql.TOP1_AGREEMENT_BETWEEN_MODES_SQL,
    "top_words": sql.TOP_WORDS_SQL,
    "top_contexts": sql.TOP_CONTEXTS_SQL,
    "duplicate_lines_report": sql.DUPLICATE_LINES_REPORT_SQL,
    "int32_overflow_check": sql.INT32_OVERFLOW_CHECK_SQL,
    "rejected_lines_by_reason": sql.REJECTED_LINES_BY_REASON_SQL,
    "quarantine_rejected_lines": sql.QUARANTINE_REJECTED_LINES_SQL,
    "greedy_phrase_completion": sql.GREEDY_PHRASE_COMPLETION_SQL,
    "context_reachability": sql.CONTEXT_REACHABILITY_SQL,
    "year_split_evaluation": sql.YEAR_SPLIT_EVALUATION_SQL,
    "weight_mode_hit_rates": sql.WEIGHT_MODE_HIT_RATES_SQL,
    "knowledge_base_diff_after_updates": sql.KNOWLEDGE_BASE_DIFF_AFTER_UPDATES_SQL,
    "build_knowledge_base": sql.KNOWLEDGE_BASE_SQL,
    "build_knowledge_base_published": sql.KNOWLEDGE_BASE_PUBLISHED_SQL,
    "stage_roundtrip": sql.KNOWLEDGE_BASE_SQL,
    "load_knowledge_base_text": sql.RANKED_KNOWLEDGE_BASE_SQL,
    "export_knowledge_base_table": sql.RANKED_KNOWLEDGE_BASE_SQL,
    "build_gram_index": sql.GRAM_TRIGRAM_INDEX_SQL,
    "score_gram_index": sql.KNOWLEDGE_BASE_SQL,
    "merge_line_updates": sql.MERGE_LINE_UPDATES_SQL,
    "refresh_knowledge_base": sql.REFRESH_KNOWLEDGE_BASE_SQL,
    "similar_contexts": sql.SIMILAR_CONTEXTS_SQL,
    "suggest_for_every_context": sql.SUGGEST_FOR_EVERY_CONTEXT_SQL,
    "context_lookup": sql.CONTEXT_LOOKUP_SQL,
    "next_word_changes_by_century": sql.NEXT_WORD_CHANGES_BY_CENTURY_SQL,
    "session_completion_accuracy": sql.SESSION_COMPLETION_ACCURACY_SQL,
    "next_word_probabilities": sql.NEXT_WORD_PROBABILITIES_SQL,
    "keystroke_savings": sql.KEYSTROKE_SAVINGS_SQL,
    "learn_from_typed_words": sql.LEARN_FROM_TYPED_WORDS_SQL,
    "release_knowledge_base": sql.RELEASE_KNOWLEDGE_BASE_SQL,
}


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, duck, name):
    base, con = duck
    got = getattr(jobs, name)(spark, base)
    expected = con.execute(CASES[name]).fetchall()
    assert _rows(got.collect()) == _rows(expected)
