"""Stored stages and the exported knowledge-base text.

* Parquet stages hold any relation (counts, scores, the gram index).
* The score stage as text holds lines ``w1 w2 w3<TAB>prob``.
* The exported knowledge base holds lines ``w1 w2 w3 prob<TAB>``: the tab is
  the separator before an empty value in a key/value text layout, kept so that
  existing readers of exported knowledge bases keep working.

Scores print as Java doubles (``0.25``, ``1.0``, ``5.0E-4``), which parse back
to the same double. A write is complete when its ``_SUCCESS`` marker exists:
Spark's committer writes it only after every task has committed.

Nothing here deletes or overwrites data. Tables that must be replaced
(resumable stages, a refreshed export, a streaming job's published table) are
versioned: every write goes to a fresh folder ``<table>/v=<version>/a=<attempt>``
and readers take the newest complete one. A partial attempt of a stopped run
is simply never read, and an older version stays until the owner removes it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import kb_order
from ..schemas import LINES, TRIGRAM


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) filesystem."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_complete(spark: SparkSession, path: str) -> bool:
    """True when a plain (unversioned) output folder was fully written."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def _write(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
    elif fmt == "text":
        line = F.concat(F.concat_ws(" ", *TRIGRAM), F.lit("\t"), F.col("prob").cast("string"))
        df.select(line.alias("value")).write.mode("errorifexists").text(path)
    elif fmt == "lines":
        df.write.mode("errorifexists").text(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")


def write_version(df: DataFrame, table: str, version: str | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` as a new attempt of a version of ``table``; never overwrites.

    ``version`` orders versions by name (default: the current time in
    milliseconds, zero-padded). Returns the folder written.
    """
    name = version if version is not None else f"{time.time_ns() // 1_000_000:015d}"
    path = f"{table.rstrip('/')}/v={name}/a={uuid.uuid4().hex}"
    _write(df, path, fmt)
    return path


def complete_versions(spark: SparkSession, table: str) -> dict[str, str]:
    """Version name -> folder of one complete attempt, for every complete version."""
    fs, pattern = _fs_path(spark, f"{table.rstrip('/')}/v=*/a=*/_SUCCESS")
    found = {}
    for status in fs.globStatus(pattern) or []:
        attempt = status.getPath().getParent()
        version = attempt.getParent().getName().split("=", 1)[1]
        found.setdefault(version, attempt.toString())
    return found


def latest_version(spark: SparkSession, table: str, upto: str | None = None) -> str | None:
    """Folder of the newest complete version (at most ``upto``), or None."""
    versions = complete_versions(spark, table)
    names = sorted(v for v in versions if upto is None or v <= upto)
    return versions[names[-1]] if names else None


def save_stage(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Store a relation as a new version of the stage at ``path``.

    ``fmt="parquet"`` stores any relation; ``fmt="text"`` stores scores as
    ``w1 w2 w3<TAB>prob`` lines. A partial or older version is left in place
    and superseded.
    """
    return write_version(df, path, fmt=fmt)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """True when the stage at ``path`` has a complete version."""
    return latest_version(spark, path) is not None


def _read_folder(spark: SparkSession, folder: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(folder)
    if fmt == "text":
        parts = F.split(F.col("value"), "\t", -1)
        words = F.split(F.get(parts, 0), " ", -1)
        return spark.read.text(folder).select(
            F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"),
            F.get(words, 2).alias("w3"), F.get(parts, 1).cast("double").alias("prob"))
    raise ValueError(f"unknown stage format {fmt!r}")


def load_stage(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload the newest complete version of a stage written by :func:`save_stage`."""
    folder = latest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete stage at {path}")
    return _read_folder(spark, folder, fmt)


def knowledge_base_lines(scores: DataFrame) -> DataFrame:
    """Kept scores as export lines ``w1 w2 w3 prob<TAB>`` in knowledge-base order."""
    line = F.concat(F.concat_ws(" ", *TRIGRAM, F.col("prob").cast("string")), F.lit("\t"))
    return scores.orderBy(*kb_order()).select(line.alias("value"))


def _export_lines(scores: DataFrame, single_file: bool) -> DataFrame:
    if single_file:
        line = F.concat(F.concat_ws(" ", *TRIGRAM, F.col("prob").cast("string")), F.lit("\t"))
        return (scores.repartition(1).sortWithinPartitions(*kb_order())
                .select(line.alias("value")))
    return knowledge_base_lines(scores)


def write_knowledge_base(scores: DataFrame, path: str, single_file: bool = False) -> None:
    """Export the ordered knowledge base as text; fails if ``path`` exists.

    By default the global sort is range-partitioned and every task writes one
    part file, so reading the part files in name order gives the global
    order. ``single_file`` writes one file instead (one task sorts and writes
    everything, so use it for small outputs only).
    """
    _write(_export_lines(scores, single_file), path, "lines")


def publish_knowledge_base(scores: DataFrame, table: str, single_file: bool = False) -> str:
    """Export the ordered knowledge base as a new version of ``table``.

    Used where an export must be replaced (a refresh, a resumed build): the
    new version supersedes older and partial ones without deleting them.
    """
    return write_version(_export_lines(scores, single_file), table, fmt="lines")


def read_knowledge_base_text(spark: SparkSession, path: str) -> DataFrame:
    """Parse exported knowledge-base text into ``line, w1, w2, w3, prob``.

    ``path`` is a plain export or a versioned one (its newest complete
    version is read). The one trailing tab is removed and the rest is split
    on single spaces.
    """
    if not write_complete(spark, path):
        path = latest_version(spark, path) or path
    value = F.col("value")
    body = F.when(value.endswith("\t"), F.expr("substring(value, 1, length(value) - 1)")) \
        .otherwise(value)
    words = F.split(body, " ", -1)
    return spark.read.text(path).select(
        value.alias("line"),
        F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"), F.get(words, 2).alias("w3"),
        F.get(words, 3).cast("double").alias("prob"))


def read_ngram_sequencefile(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Read a SequenceFile corpus (row number -> text line) as ``row_id, value``.

    Reads every file under ``path`` on any Hadoop-compatible filesystem. Keys
    may be ``LongWritable`` or ``IntWritable`` and values ``Text``. There is
    no DataFrame source for SequenceFiles, so records pass once through the
    RDD reader; store the result with :func:`save_stage` to scan it as
    Parquet afterwards.
    """
    conf = {"mapreduce.input.fileinputformat.input.dir.recursive": str(recursive).lower()}
    rdd = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf=conf,
    )
    # The key and value classes fix the types, so rows aren't verified one by one.
    return spark.createDataFrame(rdd, LINES, verifySchema=False)
