"""Builds that store their stages, so a stopped run can resume.

A build has three stages under its work folder:

1. ``stats``: the six counts of every trigram (Parquet). Once complete, a
   resumed run never rescans the corpus.
2. ``scores-<weights>``: kept scores as ``w1 w2 w3<TAB>prob`` text.
3. the exported, ordered knowledge base at the output path.

Each stage is versioned (see :mod:`nextword.sources.stages`): a stage counts
as complete only with a committed version, a partly written attempt from a
stopped run is never read, and a new run writes a fresh version instead of
overwriting, so it can neither add nor drop rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lines import HEBREW_TOKEN
from ..operators.counts import gram_trigram_index, stats_from_gram_index
from ..operators.parse import parse_ngram_records, quarantine_rejected_lines
from ..operators.ranking import rank_all
from ..operators.scoring import filter_valid_scores, score_trigrams
from ..operators.updates import merge_line_updates
from ..sources.stages import (
    load_stage,
    path_exists,
    publish_knowledge_base,
    read_knowledge_base_text,
    read_ngram_sequencefile,
    save_stage,
    stage_complete,
    write_knowledge_base,
)
from .build import corpus_stats, count_records, knowledge_base

KB_COLUMNS = ["w1", "w2", "w3", "prob"]
#: Folder inside an exported table with the first and last context of each file; readers of the table ignore it.
FILE_RANGES = "_file_ranges"


def stats_stage_path(work_dir: str) -> str:
    return f"{work_dir.rstrip('/')}/stats"


def scores_stage_path(work_dir: str, weights: str = "compat") -> str:
    return f"{work_dir.rstrip('/')}/scores-{weights}"


def ensure_stats_stage(spark: SparkSession, lines: DataFrame | None, work_dir: str,
                       token_pattern: str = HEBREW_TOKEN, reuse: bool = True) -> DataFrame:
    """The stored counts of a build; with ``reuse``, counts the corpus only when not yet stored."""
    path = stats_stage_path(work_dir)
    if not (reuse and stage_complete(spark, path)):
        if lines is None:
            raise ValueError(f"no complete counting stage at {path} and no corpus given")
        save_stage(corpus_stats(lines, token_pattern), path)
    return load_stage(spark, path)


def ensure_scores_stage(spark: SparkSession, stats: DataFrame, work_dir: str,
                        weights: str = "compat", reuse: bool = True) -> DataFrame:
    """The stored kept scores of a build, scored from ``stats`` when missing or without ``reuse``."""
    path = scores_stage_path(work_dir, weights)
    if not (reuse and stage_complete(spark, path)):
        save_stage(filter_valid_scores(score_trigrams(stats, weights)), path, "text")
    return load_stage(spark, path, "text")


def build_knowledge_base(spark: SparkSession, lines: DataFrame | None, out_path: str,
                         work_dir: str, weights: str = "compat",
                         token_pattern: str = HEBREW_TOKEN, single_file: bool = False,
                         resume: bool = False) -> DataFrame:
    """Whole build: corpus lines to the ordered knowledge-base text at ``out_path``.

    Keeps the counts and scores as stages under ``work_dir`` and the export
    as a version of ``out_path``. A fresh build fails when ``out_path``
    exists, and never uses stages that an earlier build left in ``work_dir``.
    With ``resume=True`` complete stages are reused (the corpus is not
    rescanned once counts are stored), partial ones are superseded, and a
    complete export is kept as it is, so the final text is written once.
    Returns the exported rows read back.
    """
    if path_exists(spark, out_path) and not resume:
        raise FileExistsError(f"output path already exists: {out_path}")
    stats = ensure_stats_stage(spark, lines, work_dir, token_pattern, reuse=resume)
    scores = ensure_scores_stage(spark, stats, work_dir, weights, reuse=resume)
    if not stage_complete(spark, out_path):
        publish_knowledge_base(scores, out_path, single_file=single_file)
    return read_knowledge_base_text(spark, out_path).select(*KB_COLUMNS)


def build_from_sequencefile(spark: SparkSession, corpus_path: str, out_path: str,
                            weights: str = "compat") -> None:
    """The whole build as one command: a stored corpus in, the ordered knowledge base as text out.

    ``corpus_path`` holds SequenceFiles of row number to line. ``out_path`` must not exist;
    its files in name order hold the lines ``w1 w2 w3 prob<TAB>`` in global order. It is written last and is complete once it
    has a ``_SUCCESS`` marker. Any failure is raised.
    """
    if path_exists(spark, out_path):
        raise FileExistsError(f"output path already exists: {out_path}")
    write_knowledge_base(knowledge_base(read_ngram_sequencefile(spark, corpus_path), weights), out_path)


def build_gram_index(spark: SparkSession, lines: DataFrame, index_path: str,
                     token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """First stage: store every gram with its total and its trigrams, then reload it."""
    trigrams = count_records(parse_ngram_records(lines, token_pattern)).trigrams
    save_stage(gram_trigram_index(trigrams), index_path)
    return load_stage(spark, index_path)


def score_gram_index(spark: SparkSession, index_path: str, scores_path: str,
                     weights: str = "compat") -> DataFrame:
    """Second stage: score every trigram of a stored gram index, store kept scores."""
    stats = stats_from_gram_index(load_stage(spark, index_path))
    save_stage(filter_valid_scores(score_trigrams(stats, weights)), scores_path, "text")
    return load_stage(spark, scores_path, "text")


def export_knowledge_base_table(spark: SparkSession, kb: DataFrame, path: str) -> DataFrame:
    """Store kept scores with their rank, laid out for lookups by context.

    Rows are range-partitioned and sorted by ``(w1, w2, rank)``, so every
    Parquet file and row group covers a narrow key range; a filter on
    ``w1``/``w2`` is pushed to the scan and skips the rest by min/max
    statistics. A hot context spans several files instead of one. The key range
    of every file is stored beside them, so that lookups needn't even open the others.
    """
    ranked = rank_all(kb)
    (ranked.repartitionByRange("w1", "w2", "rank")
     .sortWithinPartitions("w1", "w2", "rank")
     .write.parquet(path))
    table = spark.read.parquet(path)
    key = F.struct("w1", "w2")
    (table.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min(key).alias("first"), F.max(key).alias("last"))
     .write.parquet(f"{path.rstrip('/')}/{FILE_RANGES}"))
    return table


def lookup_context(spark: SparkSession, table_path: str, w1: str, w2: str) -> DataFrame:
    """The ranked continuations of one context from an exported table."""
    return (spark.read.parquet(table_path)
            .where((F.col("w1") == w1) & (F.col("w2") == w2))
            .orderBy("rank"))


def files_with_contexts(spark: SparkSession, table_path: str, contexts: DataFrame) -> list[str]:
    """The files of an exported table whose key range holds at least one of ``contexts``.

    The ranges, one row per file, are stored beside the table; the list is as long as the table has files at most.
    """
    ranges = spark.read.parquet(f"{table_path.rstrip('/')}/{FILE_RANGES}")
    key = F.struct("w1", "w2")
    held = contexts.select(key.alias("key")).distinct().join(
        F.broadcast(ranges), F.col("key").between(F.col("first"), F.col("last")))
    return sorted(f"{table_path.rstrip('/')}/{r.file}" for r in held.select("file").distinct().collect())


def lookup_contexts(spark: SparkSession, table_path: str, contexts: DataFrame) -> DataFrame:
    """All ranked continuations of the listed contexts, reading only files that can hold them.

    ``contexts`` has ``w1, w2``; repeated ones count once, those with a null word match nothing.
    """
    contexts = contexts.select("w1", "w2").where("w1 is not null and w2 is not null")
    files = files_with_contexts(spark, table_path, contexts)
    table = spark.read.parquet(*files) if files else spark.read.parquet(table_path).limit(0)
    return table.join(contexts, ["w1", "w2"], "left_semi").select(*KB_COLUMNS, "rank")


def store_merged_corpus(spark: SparkSession, lines: DataFrame, updates: DataFrame,
                        path: str) -> DataFrame:
    """Upsert deliveries into the corpus and store the result, each file in order of ``row_id``.

    The merge has partitioned the rows by ``row_id`` already, so they aren't shuffled again.
    """
    merge_line_updates(lines, updates).sortWithinPartitions("row_id").write.parquet(path)
    return spark.read.parquet(path)


def refresh_knowledge_base(spark: SparkSession, lines: DataFrame, updates: DataFrame,
                           merged_path: str, out_path: str, work_dir: str,
                           weights: str = "compat", token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Rebuild after re-deliveries: merge first, then replace the exported knowledge base.

    New versions of the stages and of the export at ``out_path`` supersede
    the earlier ones; readers of ``out_path`` see the refreshed rows.
    """
    merged = store_merged_corpus(spark, lines, updates, merged_path)
    save_stage(corpus_stats(merged.select("row_id", "value"), token_pattern), stats_stage_path(work_dir))
    stats = load_stage(spark, stats_stage_path(work_dir))
    save_stage(filter_valid_scores(score_trigrams(stats, weights)),
               scores_stage_path(work_dir, weights), "text")
    scores = load_stage(spark, scores_stage_path(work_dir, weights), "text")
    publish_knowledge_base(scores, out_path)
    return read_knowledge_base_text(spark, out_path).select(*KB_COLUMNS)


def quarantine_lines(spark: SparkSession, lines: DataFrame, path: str,
                     token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Write every line that gives no record to a quarantine table, unchanged."""
    quarantine_rejected_lines(lines, token_pattern).write.parquet(path)
    return spark.read.parquet(path)
