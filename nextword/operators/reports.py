"""Profiles and checks of a build: funnels, distributions, invariants, audits.

Every report is an aggregation over the build's tables; the ones that need a
global order keep only a bounded number of rows (top 100, ten bins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.lines import HEBREW_TOKEN, is_accepted_line, is_valid_line
from ..functions.scoring import drop_reason, in_unit_range, score, weight
from ..schemas import CONTEXT, TRIGRAM
from .counts import _trigram_grams
from .ranking import best_next_word

INT32_MAX = 2147483647


def build_funnel_stats(lines: DataFrame, scored: DataFrame,
                       token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Row funnel of one build as ``metric, value`` rows.

    Input lines, lines passing the layout check, accepted records, gram rows
    (seven per record), gram-index rows, distinct trigrams, kept scores and
    the three kinds of dropped scores.
    """
    value = F.col("value")
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(is_valid_line(value, token_pattern)).alias("passing_lines"),
        F.count_if(is_accepted_line(value, token_pattern)).alias("accepted_records"),
    )
    reason = drop_reason(F.col("prob"))
    score_counts = scored.agg(
        F.coalesce(F.sum(F.size(_trigram_grams(distinct=True)) + 1),
                   F.lit(0).cast("bigint")).alias("index_rows"),
        F.count(F.lit(1)).alias("distinct_trigrams"),
        F.count_if(in_unit_range(F.col("prob"))).alias("kept"),
        F.count_if(reason == "negative").alias("dropped_negative"),
        F.count_if(reason == "above_one").alias("dropped_above_one"),
        F.count_if(reason == "undefined").alias("dropped_undefined"),
    )
    metrics = ["input_lines", "passing_lines", "accepted_records", "subgram_rows",
               "index_rows", "distinct_trigrams", "kept", "dropped_negative",
               "dropped_above_one", "dropped_undefined"]
    wide = line_counts.crossJoin(score_counts).withColumn(
        "subgram_rows", F.col("accepted_records") * 7)
    return wide.select(*[F.col(m).cast("bigint") for m in metrics]).unpivot(
        [], metrics, "metric", "value")


def score_histogram(spark: SparkSession, kb: DataFrame, bins: int = 10) -> DataFrame:
    """Kept scores in ``bins`` equal bins of [0, 1]; the last bin includes 1.

    A score falls in bin ``i`` when ``i/bins <= prob < (i+1)/bins``; the bin
    is found by comparing with the bounds themselves, so rounding in
    ``prob * bins`` cannot misplace a score. Empty bins report 0.
    """
    bin_of = sum((F.col("prob") >= F.lit(i / bins)).cast("int") for i in range(1, bins))
    counted = kb.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("trigrams"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counted), "bin", "left")
        .select("bin", (F.col("bin") / F.lit(bins)).alias("lower"),
                ((F.col("bin") + 1) / F.lit(bins)).alias("upper"),
                F.coalesce("trigrams", F.lit(0).cast("bigint")).alias("trigrams"))
    )


def score_ties_report(kb: DataFrame) -> DataFrame:
    """Groups of continuations of one context with exactly equal kept scores."""
    return (
        kb.groupBy(*CONTEXT, "prob")
        .agg(F.count(F.lit(1)).alias("trigrams"), F.min("w3").alias("first_w3"))
        .where(F.col("trigrams") >= 2)
    )


def records_per_year(records: DataFrame) -> DataFrame:
    """Records, occurrences and distinct trigrams per year.

    Aggregates per (year, trigram) first, then per year, so the distinct
    count needs no extra expansion of the input.
    """
    per_trigram = records.groupBy("year", *TRIGRAM).agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences"))
    return per_trigram.groupBy("year").agg(
        F.sum("records").alias("records"),
        F.sum("occurrences").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_trigrams"))


def count_invariants(records: DataFrame, trigrams: DataFrame, bigrams: DataFrame,
                     unigrams: DataFrame, total: DataFrame, stats: DataFrame) -> DataFrame:
    """One row of totals and the laws the pooled counts keep on any input."""
    zero = F.lit(0).cast("bigint")
    parts = [
        records.agg(F.count(F.lit(1)).alias("records")),
        trigrams.agg(F.count(F.lit(1)).alias("trigrams")),
        total.select("c0"),
        unigrams.agg(F.coalesce(F.sum("n"), zero).alias("unigram_sum")),
        bigrams.agg(F.coalesce(F.sum("n"), zero).alias("bigram_sum")),
        stats.agg(
            F.count(F.lit(1)).alias("stats_rows"),
            F.coalesce(F.bool_and(
                (F.col("n3") <= F.col("c2")) & (F.col("n3") <= F.col("n2"))
                & (F.col("n2") <= F.col("c1"))), F.lit(True)).alias("order_law")),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    return row.select(
        "records", "trigrams", "c0", "unigram_sum", "bigram_sum", "stats_rows",
        (F.col("unigram_sum") == F.col("c0") * 3).alias("unigram_law"),
        (F.col("bigram_sum") == F.col("c0") * 2).alias("bigram_law"),
        (F.col("stats_rows") == F.col("trigrams")).alias("stats_law"),
        "order_law",
    )


def deleted_interpolation_weights(stats: DataFrame) -> DataFrame:
    """Fixed interpolation weights learned by deleted interpolation.

    For each trigram with ``n3 > 0`` the three leave-one-out ratios
    ``(n3-1)/(c2-1)``, ``(n2-1)/(c1-1)`` and ``(n1-1)/(c0-1)`` (0 on a zero
    denominator) are compared; ``n3`` goes to the weight of the largest, ties
    to the higher order. The weights are normalised to sum to 1 (all 0 when
    nothing was counted).
    """
    def ratio(num, den):
        return F.coalesce(F.try_divide(F.col(num) - 1, F.col(den) - 1), F.lit(0.0))

    r3, r2, r1 = ratio("n3", "c2"), ratio("n2", "c1"), ratio("n1", "c0")
    winner = (F.when((r3 >= r2) & (r3 >= r1), F.lit(3))
              .when(r2 >= r1, F.lit(2)).otherwise(F.lit(1)))
    zero = F.lit(0).cast("bigint")
    sums = (
        stats.where(F.col("n3") > 0).withColumn("_w", winner)
        .agg(*[F.coalesce(F.sum(F.when(F.col("_w") == i, F.col("n3"))), zero).alias(f"s{i}")
               for i in (1, 2, 3)])
    )
    total = F.col("s1") + F.col("s2") + F.col("s3")
    return sums.select(*[
        F.when(total > 0, F.col(f"s{i}") / total).otherwise(F.lit(0.0)).alias(f"l{i}")
        for i in (1, 2, 3)])


def dropped_top_continuation(scored: DataFrame) -> DataFrame:
    """Contexts whose most frequent continuation the range filter dropped.

    The top continuation has the largest ``n3``, ties to the smallest
    ``w3``; ``kept`` counts the context's kept trigrams.
    """
    w = Window.partitionBy(*CONTEXT).orderBy(F.col("n3").desc(), F.col("w3").asc())
    top = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    kept = scored.groupBy(*CONTEXT).agg(
        F.count_if(in_unit_range(F.col("prob"))).alias("kept"))
    return (
        top.where(~in_unit_range(F.col("prob")))
        .join(kept, CONTEXT)
        .select(*TRIGRAM, "n3", F.when(~F.isnan("prob"), F.col("prob")).alias("prob"), "kept")
    )


def context_fanout(scored: DataFrame) -> DataFrame:
    """Per context: observed and kept continuations and the spread of kept scores."""
    kept = in_unit_range(F.col("prob"))
    return scored.groupBy(*CONTEXT).agg(
        F.count(F.lit(1)).alias("observed"),
        F.count_if(kept).alias("kept"),
        F.sum(F.when(kept, F.col("prob"))).alias("prob_sum"),
        F.max(F.when(kept, F.col("prob"))).alias("prob_max"),
    )


def compare_weight_modes(stats: DataFrame) -> DataFrame:
    """Per trigram, the coded and the published score side by side."""
    counts = [F.col(c) for c in ("n1", "n2", "n3", "c0", "c1", "c2")]

    def prob(mode: str):
        return score(weight(F.col("n2"), mode), weight(F.col("n3"), mode), *counts)

    both = stats.select(*TRIGRAM, prob("compat").alias("prob_compat"),
                        prob("published").alias("prob_published"))
    return both.select(
        *TRIGRAM, "prob_compat", "prob_published",
        in_unit_range(F.col("prob_compat")).alias("kept_compat"),
        in_unit_range(F.col("prob_published")).alias("kept_published"),
    )


def top1_agreement(kb_compat: DataFrame, kb_published: DataFrame) -> DataFrame:
    """Per context, whether both weight modes suggest the same best next word."""
    a = best_next_word(kb_compat).select(*CONTEXT, F.col("w3").alias("top_compat"))
    b = best_next_word(kb_published).select(*CONTEXT, F.col("w3").alias("top_published"))
    return a.join(b, CONTEXT, "full_outer").select(
        *CONTEXT, "top_compat", "top_published",
        F.coalesce(F.col("top_compat") == F.col("top_published"), F.lit(False)).alias("agree"))


def _ranked_top(df: DataFrame, order, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of a global order with their 1-based rank.

    ``limit`` keeps a bounded top-n per task before a single small merge; the
    rank window then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(unigrams: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words by pooled count, ties by word."""
    return _ranked_top(unigrams, [F.col("n").desc(), F.col("w").asc()], n).select(
        "rank", "w", "n")


def top_contexts(bigrams: DataFrame, kb: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent pairs by pooled count, with their kept continuations.

    The top list has at most ``n`` rows, so it is broadcast to count the kept
    trigrams of just those contexts.
    """
    top = _ranked_top(bigrams, [F.col("n").desc(), F.col("x").asc(), F.col("y").asc()], n)
    ctx = top.select(F.col("x").alias("w1"), F.col("y").alias("w2"))
    kept = (kb.join(F.broadcast(ctx), CONTEXT, "left_semi")
            .groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("kept")))
    return (
        top.join(kept, (top["x"] == kept["w1"]) & (top["y"] == kept["w2"]), "left")
        .select("rank", "x", "y", "n",
                F.coalesce(F.col("kept"), F.lit(0).cast("bigint")).alias("kept"))
    )


def duplicate_lines_report(lines: DataFrame, token_pattern: str = HEBREW_TOKEN) -> DataFrame:
    """Line texts occurring on two or more rows, byte for byte."""
    return (
        lines.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"))
        .where(F.col("copies") >= 2)
        .withColumn("accepted", is_accepted_line(F.col("value"), token_pattern))
    )


def gram_totals(trigrams: DataFrame) -> DataFrame:
    """Corpus total of every gram (orders 1-3) plus the order-0 total ``''``."""
    per_gram = (trigrams.select(F.inline(_trigram_grams()), "n")
                .groupBy("gram_order", "gram").agg(F.sum("n").alias("gram_total")))
    whole = trigrams.agg(F.lit(0).alias("gram_order"), F.lit("").alias("gram"),
                         F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("gram_total"))
    return per_gram.unionByName(whole)


def int32_overflow_check(records: DataFrame, trigrams: DataFrame,
                         limit: int = INT32_MAX) -> DataFrame:
    """Records and gram totals beyond 32-bit arithmetic, for parity review."""
    big_records = records.where(F.col("occurrences") > limit).select(
        F.lit("record").alias("kind"), F.lit(3).alias("gram_order"),
        F.concat_ws(" ", *TRIGRAM).alias("gram"),
        F.col("occurrences").alias("total"), F.col("row_id"))
    big_grams = gram_totals(trigrams).where(F.col("gram_total") > limit).select(
        F.lit("gram").alias("kind"), "gram_order", "gram",
        F.col("gram_total").alias("total"), F.lit(None).cast("bigint").alias("row_id"))
    return big_records.unionByName(big_grams)


def knowledge_base_diff(scores: DataFrame) -> DataFrame:
    """Trigrams kept before or after a change, with ``prob_before``, ``prob_after`` and a status."""
    return scores.select(
        *TRIGRAM, "prob_before", "prob_after",
        F.when(F.col("prob_before").isNull(), F.lit("added"))
        .when(F.col("prob_after").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept")).alias("status"))
