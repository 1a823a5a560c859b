"""Global order, positions and per-context ranks of the knowledge base.

The knowledge base is ordered by context ``(w1, w2)`` ascending, then
``prob`` descending, then ``w3`` ascending. Strings compare by code point.

Two ways to rank are provided:

* :func:`top_k_next_words` keeps the ``k`` best continuations of every
  context with ``row_number`` over a window. For small ``k`` Spark plans a
  partial per-group limit before the shuffle, so even a context holding a
  large share of the corpus sends at most ``k`` rows per map task.
* :func:`positions` numbers *every* row by a range-partitioned global sort.
  Ranges split a hot context over many tasks; per-partition row counts are
  turned into offsets, so no group or partition is ever gathered in one
  task. :func:`rank_all` derives each row's rank within its context from the
  same sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CONTEXT
from ..session import materialize



def kb_order() -> list:
    """The knowledge-base order: context ascending, prob descending, w3 ascending."""
    return [F.col("w1").asc(), F.col("w2").asc(), F.col("prob").desc(), F.col("w3").asc()]


def context_order() -> list:
    """The order of continuations inside a context."""
    return [F.col("prob").desc(), F.col("w3").asc()]


def sort_knowledge_base(scores: DataFrame) -> DataFrame:
    """Kept scores in the global knowledge-base order (range-partitioned sort)."""
    return scores.orderBy(*kb_order())


def sorted_with_ids(df: DataFrame, order) -> DataFrame:
    """Sort globally and tag each row with its partition and in-partition index.

    The tagged rows are stored once as Parquet under the session's checkpoint
    directory, so the tags are computed once and survive executor loss; later
    steps read the stored rows instead of re-running the sort.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    return materialize(tagged, "sorted")


def _partition_offsets(tagged: DataFrame) -> DataFrame:
    """Rows in all earlier partitions, one row per partition.

    This table has one row per partition of the sort, so it is bounded by
    the shuffle partition count, not by the data; it is broadcast.
    """
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_part", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))


def positions(df: DataFrame, order=None, name: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the global ``order``.

    Positions run from 1 to the row count without gaps; ``order`` must be a
    total order (the knowledge-base order is, as trigrams are unique).
    """
    order = order or kb_order()
    tagged = sorted_with_ids(df, order)
    offsets = _partition_offsets(tagged)
    cols = [c for c in df.columns]
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(*cols, (F.col("_offset") + F.col("_idx") + 1).alias(name))
    )


def rank_all(scores: DataFrame, name: str = "rank") -> DataFrame:
    """Every kept trigram with its 1-based rank inside its context.

    The rank follows ``prob`` descending, then ``w3`` ascending. A context's
    rows are contiguous in the global sort but may span several partitions;
    each chunk (context, partition) learns how many rows of its context lie
    in earlier partitions from a small per-chunk table, so a hot context is
    ranked by many tasks in parallel.
    """
    tagged = sorted_with_ids(scores, kb_order())
    chunks = tagged.groupBy(*CONTEXT, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*CONTEXT).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *CONTEXT, "_part", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    cols = list(scores.columns)
    return (
        tagged.join(chunks, [*CONTEXT, "_part"])
        .select(*cols, (F.col("_before") + F.col("_idx") - F.col("_first") + 1)
                .cast("int").alias(name))
    )


def top_k_next_words(scores: DataFrame, k: int = 5, name: str = "rank") -> DataFrame:
    """The ``k`` best continuations of every context, ranked from 1.

    Ties in ``prob`` get distinct ranks through ``w3``. Every context keeps
    ``min(k, kept)`` rows.
    """
    w = Window.partitionBy(*CONTEXT).orderBy(*context_order())
    return (
        scores.withColumn(name, F.row_number().over(w))
        .where(F.col(name) <= k)
        .withColumn(name, F.col(name).cast("int"))
    )


def best_next_word(scores: DataFrame) -> DataFrame:
    """The single best continuation of every context (``w1, w2, w3, prob``)."""
    return top_k_next_words(scores, 1).drop("rank")
