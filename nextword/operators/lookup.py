"""Serving the knowledge base: next-word lookups, hit rates and comparisons.

Words always match by exact equality (no trimming, case folding or Unicode
normalisation), so ``' a'`` and ``'a'`` are different contexts. Retried
requests share a ``request_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CONTEXT
from ..session import materialize
from .ranking import top_k_next_words

DEFAULT_K = 5
PAIR = ["a1", "a2", "b1", "b2"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` (client retries are exact copies)."""
    return requests.dropDuplicates(["request_id"])


def with_context(requests: DataFrame) -> DataFrame:
    """Requests whose two context words are both present."""
    return requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())


def requested_contexts(requests: DataFrame) -> DataFrame:
    """Distinct ``(w1, w2)`` asked about, both words non-null."""
    return with_context(requests).select(*CONTEXT).distinct()


def effective_k(default_k: int = DEFAULT_K):
    """The number of suggestions a request asked for, ``default_k`` when null."""
    return F.coalesce(F.col("k"), F.lit(default_k)).cast("int")


def predict_next_words(kb: DataFrame, contexts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best next words of each distinct requested context.

    Unseen contexts and contexts without a kept continuation give no rows;
    there is no back-off. Ranking happens first (a partial per-context limit
    runs before the shuffle), so the join only sees ``k`` rows per context.
    """
    ranked = top_k_next_words(kb, k)
    return ranked.join(contexts.select(*CONTEXT).distinct(), CONTEXT, "left_semi")


def _max_k(reqs: DataFrame) -> int:
    """Largest number of suggestions any request needs (a single aggregate)."""
    value = reqs.agg(F.max("k_eff")).first()[0]
    return int(value) if value is not None else 0


def request_suggestions(kb: DataFrame, requests: DataFrame,
                        default_k: int = DEFAULT_K) -> DataFrame:
    """Each unique request with a context, joined to its own top ``k`` suggestions.

    Returns one row per (request, suggestion) with the request's columns plus
    ``w3, prob, rank``. The knowledge base is cut to the largest ``k`` asked
    for before the join, so a hot context contributes few rows per request.
    """
    return _suggestions(kb, _asked(unique_requests(requests), default_k))


def _asked(unique: DataFrame, default_k: int) -> DataFrame:
    """Unique requests that have a context, with their ``k_eff``; stored, as they are read repeatedly."""
    return materialize(with_context(unique).withColumn("k_eff", effective_k(default_k)), "requests")


def _suggestions(kb: DataFrame, asked: DataFrame) -> DataFrame:
    """The ranked words are stored before the join, so that a hot context's requests can be split."""
    ranked = materialize(top_k_next_words(kb, max(_max_k(asked), 1)), "ranked")
    return asked.join(ranked, CONTEXT).where(F.col("rank") <= F.col("k_eff"))


def predict_for_requests(kb: DataFrame, requests: DataFrame,
                         default_k: int = DEFAULT_K) -> DataFrame:
    """Every logged request answered with its own number of suggestions."""
    return request_suggestions(kb, requests, default_k).select(
        "request_id", *CONTEXT, "w3", "prob", "rank")


def request_hits(kb: DataFrame, requests: DataFrame,
                 default_k: int = DEFAULT_K) -> DataFrame:
    """Per unique request with context and typed next word: answered and hit flags.

    Columns: ``request_id, requested_at, w1, w2, next_word, k_eff, answered,
    hit``. Requests without a typed next word are left out.
    """
    reqs = _asked(unique_requests(requests).where(F.col("next_word").isNotNull()), default_k)
    sugg = _suggestions(kb, reqs)
    per_request = sugg.groupBy("request_id").agg(
        F.max(F.col("w3") == F.col("next_word")).alias("hit"))
    return (
        reqs.join(per_request, "request_id", "left")
        .select("request_id", "requested_at", *CONTEXT, "next_word", "k_eff",
                F.col("hit").isNotNull().alias("answered"),
                F.coalesce(F.col("hit"), F.lit(False)).alias("hit"))
    )


def prediction_hit_rate(kb: DataFrame, requests: DataFrame,
                        default_k: int = DEFAULT_K) -> DataFrame:
    """How often the typed next word was suggested, per effective ``k``."""
    return (
        request_hits(kb, requests, default_k)
        .groupBy(F.col("k_eff").alias("k"))
        .agg(F.count(F.lit(1)).alias("requests"),
             F.count_if("answered").alias("answered"),
             F.count_if("hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("requests"))
    )


def context_demand(kb: DataFrame, trigrams: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested context: distinct requests, and whether it is seen and answered.

    ``seen`` is true when the pair occurs as ``(w1, w2)`` of an observed
    trigram, ``answered`` when it has at least one kept continuation.
    """
    demand = (with_context(unique_requests(requests))
              .groupBy(*CONTEXT).agg(F.count(F.lit(1)).alias("requests")))
    seen = trigrams.select(*CONTEXT).distinct().withColumn("seen", F.lit(True))
    answered = kb.select(*CONTEXT).distinct().withColumn("answered", F.lit(True))
    return (
        demand.join(seen, CONTEXT, "left").join(answered, CONTEXT, "left")
        .select(*CONTEXT, "requests",
                F.coalesce("seen", F.lit(False)).alias("seen"),
                F.coalesce("answered", F.lit(False)).alias("answered"))
    )


def context_coverage(kb: DataFrame, trigrams: DataFrame, requests: DataFrame) -> DataFrame:
    """One row: how much of the request traffic the knowledge base can answer."""
    reqs = unique_requests(requests)
    totals = reqs.agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("w1").isNull() | F.col("w2").isNull()).alias("null_context"))
    demand = context_demand(kb, trigrams, requests).agg(
        F.count(F.lit(1)).alias("contexts"),
        F.count_if("seen").alias("seen_contexts"),
        F.count_if("answered").alias("answered_contexts"),
        F.coalesce(F.sum(F.when(F.col("answered"), F.col("requests"))),
                   F.lit(0).cast("bigint")).alias("answered_requests"))
    return totals.crossJoin(demand).select(
        "requests", "null_context", "contexts", "seen_contexts",
        "answered_contexts", "answered_requests")


def unanswered_demand(kb: DataFrame, trigrams: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested contexts with no kept continuation, with their demand."""
    return (context_demand(kb, trigrams, requests)
            .where(~F.col("answered"))
            .select(*CONTEXT, "requests", "seen"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols):
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def compare_contexts(kb: DataFrame, pairs: DataFrame) -> DataFrame:
    """Two contexts side by side: shared continuations and score differences.

    For each distinct ``(a1, a2, b1, b2)``: one row per ``w3`` continuing
    either context, with ``prob_a``, ``prob_b`` (null where absent),
    ``shared`` and ``diff = prob_a - prob_b`` when shared. A null word
    matches nothing. The rows of the compared contexts are stored once, as both
    sides read them.
    """
    distinct_pairs = pairs.select(*PAIR).distinct()
    compared = distinct_pairs.select(F.inline(F.array(
        F.struct(F.col("a1").alias("w1"), F.col("a2").alias("w2")),
        F.struct(F.col("b1").alias("w1"), F.col("b2").alias("w2")))))
    kb = materialize(kb.select("w1", "w2", "w3", "prob").join(compared, CONTEXT, "left_semi"), "compared-kb")
    side_a = (distinct_pairs.join(kb, (F.col("a1") == F.col("w1")) & (F.col("a2") == F.col("w2")))
              .select(*PAIR, "w3", F.col("prob").alias("prob_a")))
    side_b = (distinct_pairs.join(kb, (F.col("b1") == F.col("w1")) & (F.col("b2") == F.col("w2")))
              .select(*PAIR, "w3", F.col("prob").alias("prob_b")))
    a, b = side_a.alias("a"), side_b.alias("b")
    joined = a.join(b, _null_safe_on(a, b, [*PAIR, "w3"]), "full_outer")
    shared = F.col("a.prob_a").isNotNull() & F.col("b.prob_b").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in [*PAIR, "w3"]],
        F.col("a.prob_a").alias("prob_a"),
        F.col("b.prob_b").alias("prob_b"),
        F.when(shared, F.col("a.prob_a") - F.col("b.prob_b")).alias("diff"),
        shared.alias("shared"),
    )


def compare_contexts_summary(kb: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per distinct compared pair: kept counts, shared count, overlap."""
    rows = compare_contexts(kb, pairs)
    per_pair = rows.groupBy(*PAIR).agg(
        F.count("prob_a").alias("kept_a"),
        F.count("prob_b").alias("kept_b"),
        F.count_if("shared").alias("shared"),
        F.sum(F.abs("diff")).alias("abs_diff_sum"))
    distinct_pairs = pairs.select(*PAIR).distinct()
    d, p = distinct_pairs.alias("d"), per_pair.alias("p")
    zero = F.lit(0).cast("bigint")
    kept_a = F.coalesce(F.col("p.kept_a"), zero)
    kept_b = F.coalesce(F.col("p.kept_b"), zero)
    shared = F.coalesce(F.col("p.shared"), zero)
    union = kept_a + kept_b - shared
    return d.join(p, _null_safe_on(d, p, PAIR), "left").select(
        *[F.col(f"d.{c}").alias(c) for c in PAIR],
        kept_a.alias("kept_a"), kept_b.alias("kept_b"), shared.alias("shared"),
        F.when(union > 0, shared / union).alias("overlap"),
        F.coalesce(F.col("p.abs_diff_sum"), F.lit(0.0)).alias("abs_diff_sum"),
    )
