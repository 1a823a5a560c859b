"""Turn raw documents into a training corpus, in stages that are stored one after the other.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame: ``docs`` is what
the stage before kept, ``sf_dir`` the folder with the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm import jobs
from nextword.llm.decontamination import find_contamination, without_contamination
from nextword.llm.line_templates import drop_recurring_lines
from nextword.llm.near_duplicates import near_duplicates
from nextword.llm.prefilter import likely_in, without
from nextword.llm.toxicity import fit_toxicity, score_toxicity
from nextword.session import materialize
from nextword.sources.tables import read_table


def with_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """The documents with ``_key``, a hash of id, text and ``columns``: ids may be null or repeated."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text", *columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, learnt from all labels, call toxic go."""
    model = fit_toxicity(jobs.labelled_words(docs, read_table(spark, sf_dir, "labels"), "toxic"))
    keyed = with_keys(docs)
    toxic = score_toxicity(keyed, model, id_col="_key").where("score >= 0.5").select("_key").distinct()
    return without(keyed, materialize(toxic, "toxic"), "_key").drop("_key")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur across documents go; near copies keep theirs, as the next stage decides on them."""
    shorter = drop_recurring_lines(docs, spare_copies=True)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one document with the smallest id stays."""
    keyed = with_keys(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "_key")
    groups = near_duplicates(keyed.select(order.alias("row"), "text"), id_col="row").where("n_shingles > 0")
    counted = materialize(groups.groupBy(F.col("row._key").alias("_key"), "kept").agg(F.count("*").alias("n")), "copies")
    rest = without(keyed, counted.where("not kept"), "_key")
    repeated = counted.where("kept and n > 1").select("_key")
    firsts = likely_in(rest, repeated, "_key").join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return without(rest, repeated, "_key").unionByName(firsts).drop("_key")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item go."""
    return without_contamination(docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the rate, and the copies to train on, that flatten the sources' shares."""
    keyed = with_keys(docs, "source")
    rates = jobs.mix_sources(keyed.withColumn("doc_id", F.col("_key"))).dropDuplicates(["doc_id"])
    rates = materialize(rates.withColumnRenamed("doc_id", "_key"), "rates")
    return keyed.join(rates, "_key", "left").drop("_key")


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_lines), ("near-duplicates", drop_copies),
          ("decontamination", drop_benchmark), ("source mixing", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
