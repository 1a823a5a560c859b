"""Ready-to-run jobs over a folder with the corpus tables.

Each function takes a SparkSession and the folder holding ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet, and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_path
from ..sources.tables import read_table
from .decontamination import find_contamination
from .line_templates import drop_recurring_lines
from .mixing import fit_domains, mix_to_targets
from .near_duplicates import near_duplicates
from .neighbours import nearest_neighbours
from .prefilter import likely_in
from .quality import fit_quality, score_quality
from .token_counts import count_tokens
from .toxicity import fit_toxicity, score_toxicity, with_words
from .vector_codes import coding_report
from .warc import VERIFIED, register_warc


def fold(key: Column, folds: int) -> Column:
    """A fold number that stays the same for a key, whatever else is in the table."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text, label`` of the documents that ``labels`` has.

    Only their texts are shuffled; they are stored, as training reads them more than once.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    found = likely_in(docs.select("doc_id", "text"), known, "doc_id").join(known, "doc_id").select("text", "label")
    return materialize(found, "labelled")


def labelled_words(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``words, label`` of the documents that ``labels`` has, for the toxicity models; no text is shuffled or stored."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    words = with_words(likely_in(docs.select("doc_id", "text"), known, "doc_id"))
    return materialize(words.join(known, "doc_id").select("words", "label"), "labelled-words")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, base, "documents"), width=2, percent=80)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from four of five folds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scores = score_toxicity(docs, fit_toxicity(labelled_words(docs, labels, "toxic")))
    return scores.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment
    variable TOKENIZER_DIR. The cache starts empty, in a new shared folder.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, base, "documents"), path, work_path(spark, "token-cache"),
                          drops_blanks=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents, without lines that recur in three different ones, or long lines that another one has."""
    return drop_recurring_lines(read_table(spark, base, "documents"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document lie in ten-word windows of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learnt from two of three folds of the labelled ones."""
    docs = read_table(spark, base, "documents")
    labels = read_table(spark, base, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scores = score_quality(docs, fit_quality(labelled_texts(docs, labels, "quality")))
    return scores.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, among all embeddings."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Four-byte codes of all embeddings, with the error of each and of all with its label."""
    return coding_report(read_table(spark, base, "embeddings"))


def flattened_shares(docs: DataFrame, domain_col: str, power: float = 0.5) -> dict[str, float]:
    """Target shares between the domains' own and equal ones: their characters to a power below 1."""
    sizes = (docs.where(F.col(domain_col).isNotNull()).groupBy(domain_col)
             .agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("n")).collect())
    weights = {r[domain_col]: max(r.n, 1.0) ** power for r in sizes}
    return {d: w / sum(weights.values()) for d, w in sorted(weights.items())}


def mix_sources(docs: DataFrame) -> DataFrame:
    """A sampling rate for every document that flattens the shares of the sources."""
    targets = flattened_shares(docs, "source")
    labelled = docs.select("text", F.col("source").alias("domain"))
    return mix_to_targets(docs, targets, fit_domains(labelled, list(targets)))


def document_rates(spark: SparkSession, base: str) -> DataFrame:
    """Sampling rates of all documents for flattened source shares."""
    return mix_sources(read_table(spark, base, "documents"))


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Archive records of ``page_id, url, html``: of equal payloads the smallest id is stored, others refer to it.

    Payloads of fewer than ``min_bytes`` are always stored, and so are those of pages without an id, which get no
    record id. Null pages are empty. Rows that repeat the smallest id are all stored. Only the hashes of repeated payloads
    are joined to the pages, so that pages needn't be shuffled while these hashes fit a broadcast.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sha = F.sha1(payload)
    repeated = pages.groupBy(sha.alias("sha")).agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1")
    firsts = materialize(repeated.select("sha", "first"), "repeated-payloads")
    known = pages.select("page_id", "url", payload.alias("payload"), sha.alias("sha")).join(firsts, "sha", "left")
    revisit = F.coalesce((F.length("payload") >= min_bytes) & (F.col("page_id") != F.col("first")), F.lit(False))
    name = lambda page: F.concat(F.lit("urn:page:"), page.cast("string"))
    return known.select(
        name(F.col("page_id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        base32(F.col("sha")).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a hexadecimal string whose bits divide by 5 and 4, such as a SHA-1."""
    groups = [F.lpad(F.conv(F.conv(F.substring(hexadecimal, i, 5), 16, 10), 10, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return what each record holds.

    Size and digest of a response are computed from the payload that was read; a revisit has those that it was written with.
    """
    register_warc(spark)
    folder = work_path(spark, "archives")
    with_revisits(read_table(spark, base, "pages")).write.format("warc").mode("append").save(folder)
    page = lambda name: F.substring(name, 10, 20).cast("long")
    return spark.read.format("warc").schema(VERIFIED).load(folder).select(
        page("record_id").alias("page_id"), F.coalesce("read_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("read_digest", "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), "target_uri")
