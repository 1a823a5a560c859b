"""Word, pair and trigram counts, and the six counts every score needs.

All counts derive from the trigram totals ``T(w1, w2, w3)``:

* ``U(w) = T(w,·,·) + T(·,w,·) + T(·,·,w)`` pools a word over all positions,
  so the unigram counts sum to ``3·C0``;
* ``B(x,y) = T(x,y,·) + T(·,x,y)`` pools a pair over the leading and trailing
  positions, so the bigram counts sum to ``2·C0``;
* ``C0 = T(·,·,·)`` counts each trigram occurrence once.

Records are summed per trigram first (partial aggregation runs map-side), and
the pooled counts are derived from that much smaller table instead of fanning
every yearly record out seven times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import TRIGRAM
from ..session import materialize

#: A vocabulary of at most this many words is sent to every task.
SENT_WORDS = 1_000_000


def trigram_counts(records: DataFrame) -> DataFrame:
    """``T``: occurrences of each distinct trigram over years and repeated lines."""
    return records.groupBy(*TRIGRAM).agg(F.sum("occurrences").alias("n"))


def bigram_counts(trigrams: DataFrame, counts: Sequence[str] = ("n",)) -> DataFrame:
    """``B``: each adjacent pair pooled over leading and trailing positions.

    ``a a a`` feeds the pair ``a a`` twice; ``(w1, w3)`` is not a pair. Every column of ``counts`` is summed.
    """
    pairs = F.inline(F.array(
        F.struct(F.col("w1").alias("x"), F.col("w2").alias("y"), *counts),
        F.struct(F.col("w2").alias("x"), F.col("w3").alias("y"), *counts),
    ))
    return trigrams.select(pairs).groupBy("x", "y").agg(*(F.sum(c).alias(c) for c in counts))


def unigram_counts(trigrams: DataFrame, counts: Sequence[str] = ("n",)) -> DataFrame:
    """``U``: each word pooled over all three positions.

    ``a b a`` feeds ``a`` twice. Every column of ``counts`` is summed.
    """
    words = F.inline(F.array(*(F.struct(F.col(w).alias("w"), *counts) for w in TRIGRAM)))
    return trigrams.select(words).groupBy("w").agg(*(F.sum(c).alias(c) for c in counts))


def corpus_total(trigrams: DataFrame) -> DataFrame:
    """``C0`` as one row; 0 rather than null for an empty corpus."""
    return trigrams.agg(F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("c0"))


def records_total(records: DataFrame) -> DataFrame:
    """``C0`` straight from records (the same number as :func:`corpus_total`)."""
    return records.agg(
        F.coalesce(F.sum("occurrences"), F.lit(0).cast("bigint")).alias("c0"))


def trigram_stats(trigrams: DataFrame, bigrams: DataFrame | None = None,
                  unigrams: DataFrame | None = None,
                  total: DataFrame | None = None) -> DataFrame:
    """Put ``n1, n2, n3, c0, c1, c2`` on every trigram.

    ``n1 = U(w3)``, ``n2 = B(w2,w3)``, ``n3 = T``, ``c0 = C0``, ``c1 = U(w2)``,
    ``c2 = B(w1,w2)``. Every pair and word of a trigram is present in the derived
    tables, so the inner joins lose no row. ``C0`` is attached as a scalar subquery: it is
    computed once and needs no join. Other columns of ``trigrams`` come last. See :func:`pooled_stats` for the joins.
    """
    if total is None:
        total = corpus_total(trigrams)
    return (pooled_stats(trigrams, bigrams=bigrams, unigrams=unigrams)
            .withColumn("c0", total.select("c0").scalar())
            .select(*TRIGRAM, "n1", "n2", "n3", "c0", "c1", "c2", *(c for c in trigrams.columns if c not in [*TRIGRAM, "n"])))


def version_stats(trigrams: DataFrame, versions: Sequence[str]) -> DataFrame:
    """The six counts of every trigram in several versions of a corpus, found together.

    ``trigrams`` has a count ``n_<version>`` for each, null where the version lacks the trigram. The counts
    are named alike, as in ``n3_<version>``.
    """
    suffixes = [f"_{v}" for v in versions]
    totals = trigrams.agg(*(F.coalesce(F.sum(f"n{s}"), F.lit(0).cast("bigint")).alias(f"c0{s}") for s in suffixes))
    stats = pooled_stats(trigrams, suffixes)
    return stats.withColumns({f"c0{s}": totals.select(f"c0{s}").scalar() for s in suffixes})


def pooled_stats(trigrams: DataFrame, suffixes: Sequence[str] = ("",), bigrams: DataFrame | None = None,
                 unigrams: DataFrame | None = None, first_word: bool = False) -> DataFrame:
    """Put the pooled counts of its words and pairs on every trigram; other columns stay.

    For each suffix the count ``n`` becomes ``n3``, and ``n1, n2, c1, c2`` are added; with ``first_word`` also ``c``, that of ``w1``.
    The words are few beside the trigrams. Up to ``SENT_WORDS`` of them are sent to every task, which replaces
    words by numbers: then only numbers are shuffled and compared, once for the pair counts and once for either pair
    of the trigrams. A pair has at most as many trigrams as there are words, so no task gets a large share of them.
    """
    counts = [f"n{s}" for s in suffixes]
    words = materialize(unigram_counts(trigrams, counts) if unigrams is None else unigrams, "word-counts")
    sent = words.count() <= SENT_WORDS
    number = "w"
    if sent:
        number = "number"
        words = F.broadcast(materialize(words.repartition(1).withColumn(
            number, F.monotonically_increasing_id().cast("int")), "word-numbers"))
        trigrams = _with_words(trigrams, words, "w", {w: {w: F.col(number)} for w in TRIGRAM})
        if bigrams is not None:
            bigrams = _with_words(bigrams, words, "w", {w: {w: F.col(number)} for w in "xy"})
    if bigrams is None:
        bigrams = bigram_counts(trigrams, counts)

    def pairs(x: str, y: str, name: str) -> DataFrame:
        return bigrams.select(F.col("x").alias(x), F.col("y").alias(y), *(F.col(f"n{s}").alias(f"{name}{s}") for s in suffixes))

    joined = (trigrams.withColumnsRenamed({f"n{s}": f"n3{s}" for s in suffixes})
              .join(pairs("w1", "w2", "c2"), ["w1", "w2"]).join(pairs("w2", "w3", "n2"), ["w2", "w3"]))
    names = {"w1": "c"} if first_word else {"w1": None} if sent else {}
    return _with_words(joined, words, number, {
        w: {w: F.col("w")} | {f"{name}{s}": F.col(f"n{s}") for s in suffixes if name}
        for w, name in (names | {"w2": "c1", "w3": "n1"}).items()})


def _with_words(df: DataFrame, words: DataFrame, key: str, found: dict[str, dict[str, Column]]) -> DataFrame:
    """Look up each column of ``found`` among the ``key`` of ``words``, and put the listed values in its place."""
    for column, values in found.items():
        looked_up = words.select(F.col(key).alias("_key"), *(v.alias(f"_{name}") for name, v in values.items()))
        df = (df.join(looked_up, F.col(column) == F.col("_key")).drop(column, "_key")
              .withColumnsRenamed({f"_{name}": name for name in values}))
    return df


def explode_subgrams(records: DataFrame) -> DataFrame:
    """Seven weighted grams per record: three words, two pairs, the trigram, the total.

    Rows carry ``row_id, gram_order, gram, w1, w2, w3, occurrences``; the
    total has ``gram_order = 0`` and ``gram = ''``. Repeats are kept.
    """
    w1, w2, w3 = F.col("w1"), F.col("w2"), F.col("w3")

    def gram(order: int, text):
        return F.struct(F.lit(order).alias("gram_order"), text.alias("gram"))

    grams = F.array(
        gram(1, w1), gram(1, w2), gram(1, w3),
        gram(2, F.concat_ws(" ", w1, w2)), gram(2, F.concat_ws(" ", w2, w3)),
        gram(3, F.concat_ws(" ", w1, w2, w3)),
        gram(0, F.lit("")),
    )
    return records.select("row_id", F.inline(grams), *TRIGRAM, "occurrences")


def _trigram_grams(distinct: bool = False):
    """The grams of a trigram row as an array of ``(gram_order, gram)``.

    With ``distinct`` a repeated gram appears once, else once per position.
    """
    w1, w2, w3 = F.col("w1"), F.col("w2"), F.col("w3")

    def gram(order: int, text):
        return F.struct(F.lit(order).alias("gram_order"), text.alias("gram"))

    grams = F.array(
        gram(1, w1), gram(1, w2), gram(1, w3),
        gram(2, F.concat_ws(" ", w1, w2)), gram(2, F.concat_ws(" ", w2, w3)),
        gram(3, F.concat_ws(" ", w1, w2, w3)),
    )
    return F.array_distinct(grams) if distinct else grams


def gram_trigram_index(trigrams: DataFrame) -> DataFrame:
    """Inverted index from every gram to the distinct trigrams containing it.

    One row per ``(gram_order, gram, w1, w2, w3)`` with the gram's corpus
    total ``gram_total``; order 0 (gram ``''``) carries ``C0`` on every
    trigram. A trigram has 7 rows, 6 when exactly two words are equal and 4
    when all three are. The totals are first put on the trigrams, which then
    list their grams without a shuffle, so the rows of a trigram stay together.
    """
    stats = pooled_stats(trigrams, first_word=True).withColumn("c0", corpus_total(trigrams).scalar())

    def gram(order: int, total: str, *words: str) -> Column:
        return F.struct(F.lit(order).alias("gram_order"), F.concat_ws(" ", *words).alias("gram"), F.col(total).alias("gram_total"))

    grams = F.array_distinct(F.array(
        gram(1, "c", "w1"), gram(1, "c1", "w2"), gram(1, "n1", "w3"),
        gram(2, "c2", "w1", "w2"), gram(2, "n2", "w2", "w3"), gram(3, "n3", *TRIGRAM), gram(0, "c0")))
    return stats.select(F.inline(grams), *TRIGRAM).select("gram_order", "gram", *TRIGRAM, "gram_total")


def stats_from_gram_index(index: DataFrame) -> DataFrame:
    """The six counts of every trigram, read off a stored gram index.

    ``n3`` is the trigram's order-3 total, ``c2`` and ``n2`` the order-2
    totals of ``w1 w2`` and ``w2 w3``, ``c1`` and ``n1`` the order-1 totals of
    ``w2`` and ``w3``, ``c0`` the order-0 total. A trigram lacking its
    ``n2`` or ``n3`` gives no row.
    """
    g = F.col("gram")
    w1, w2, w3 = F.col("w1"), F.col("w2"), F.col("w3")
    order = F.col("gram_order")
    total = F.col("gram_total")

    def pick(cond):
        return F.max(F.when(cond, total))

    return (
        index.groupBy(*TRIGRAM)
        .agg(
            pick((order == 1) & (g == w3)).alias("n1"),
            pick((order == 2) & (g == F.concat_ws(" ", w2, w3))).alias("n2"),
            pick(order == 3).alias("n3"),
            pick(order == 0).alias("c0"),
            pick((order == 1) & (g == w2)).alias("c1"),
            pick((order == 2) & (g == F.concat_ws(" ", w1, w2))).alias("c2"),
        )
        .where(F.col("n2").isNotNull() & F.col("n3").isNotNull())
    )
