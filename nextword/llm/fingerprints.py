"""SimHash fingerprints of texts, and a search for all within a Hamming radius, in DataFrame functions only.

Every word and every pair of neighbouring words votes on 128 bits with its hash,
weighted by its letters, so that short, common words count little. Texts that
share most of their terms agree in most bits; unrelated ones in about half.

The search cuts fingerprints into blocks. Two that differ in at most ``radius`` bits
are equal in all but ``radius`` blocks, so they meet in one of the tables that
are keyed by the other blocks; the join on these keys misses none.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
#: A word counts with its letters, up to this number, and a pair with those of both.
MOST_LETTERS = 15
#: The votes for four bits share a long, 16 bits for each; those of so many words stay below 2^15.
_STRETCH = 512
_LANES = 0x0001_0001_0001_0001


def fingerprint_texts(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, a struct of the longs ``high`` and ``low``, one row per distinct ``keys``.

    Rows with equal keys must have equal texts. Letter case and everything but letters and
    digits are ignored. Null texts are empty; texts without words have the fingerprint 0.
    Votes are summed where the texts are, first within stretches of words, so
    only a few sums of a text are shuffled, and not even those if the rows are
    already partitioned by some of the keys.
    """
    words = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}]+")
    following = F.slice(words, F.lit(2), F.size(words))
    terms = texts.select(*keys, F.posexplode(F.arrays_zip(words.alias("a"), following.alias("b"))).alias("_at", "_t"))
    word, after = F.coalesce(F.col("_t.a"), F.lit("")), F.coalesce(F.col("_t.b"), F.lit(""))
    letters = lambda w: F.least(F.length(w), F.lit(MOST_LETTERS))
    votes = terms.select(
        *keys, F.floor(F.col("_at") / _STRETCH).alias("_stretch"), letters(word).cast("long").alias("_w1"),
        F.when(after == "", 0).otherwise(letters(word) + letters(after)).cast("long").alias("_w2"),
        *(F.xxhash64(F.lit(half), *term).alias(f"_h{half}{n}") for half in (0, 1)
          for n, term in ((1, [word]), (2, [word, after]))))

    lanes = {(half, bit): f"_v{half}_{bit}" for half in (0, 1) for bit in range(16)}
    sums = votes.groupBy(*keys, "_stretch").agg(
        F.sum(F.col("_w1") + F.col("_w2")).alias("_all"),
        *(F.sum(sum(F.shiftrightunsigned(f"_h{half}{n}", bit).bitwiseAND(F.lit(_LANES)) * F.col(f"_w{n}")
                    for n in (1, 2))).alias(name) for (half, bit), name in lanes.items()))

    votes_for = lambda name, lane: F.shiftrightunsigned(name, 16 * lane).bitwiseAND(F.lit(0xFFFF))
    places = [(half, bit, lane) for half, bit in lanes for lane in range(4)]
    totals = sums.groupBy(*keys).agg(F.sum("_all").alias("_all"), *(
        F.sum(votes_for(lanes[half, bit], lane)).alias(f"_b{half}_{bit + 16 * lane}") for half, bit, lane in places))

    def bits(half: int) -> Column:
        masks = [(place, 1 << place if place < 63 else -(1 << 63)) for place in range(64)]
        return sum(F.when(F.col(f"_b{half}_{place}") * 2 > F.col("_all"), F.lit(mask)).otherwise(F.lit(0)).cast("long")
                   for place, mask in masks)

    return totals.select(*keys, F.struct(bits(0).alias("high"), bits(1).alias("low")).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(fingerprint[half]), BITS // 8, "0") for half in ("high", "low"))))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum(F.bit_count(a[half].bitwiseXOR(b[half])) for half in ("high", "low"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - distance(a, b) / BITS


def _tables(fingerprint: Column, radius: int, blocks: int) -> list[Column]:
    """A key for each choice of ``blocks - radius`` blocks."""
    width = BITS // blocks
    cut = [F.shiftrightunsigned(fingerprint["high" if at < 64 else "low"], at % 64).bitwiseAND(
        F.lit((1 << width) - 1 if width < 64 else -1)) for at in range(0, BITS, width)]
    return [F.xxhash64(*(cut[i] for i in chosen)) if len(chosen) > 1 else cut[chosen[0]]
            for chosen in combinations(range(blocks), blocks - radius)]


def find_within(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a ``fingerprint`` in ``queries`` and one in ``stored`` that differ in at most ``radius`` bits.

    Returns ``fingerprint, found, distance``, each pair once, equal ones included; nulls find nothing.
    ``blocks`` is 2, 4, 8 or 16 and above ``radius``. More blocks make longer keys, so fewer
    pairs to compare, but more tables: choose keys of about as many bits as the number of fingerprints has.
    """
    if blocks not in (2, 4, 8, 16) or not 0 <= radius < blocks:
        raise ValueError("blocks must be 2, 4, 8 or 16, and the radius below that")

    def posted(table: DataFrame, name: str) -> DataFrame:
        distinct = table.where(F.col("fingerprint").isNotNull()).select(F.col("fingerprint").alias(name)).distinct()
        return distinct.select(name, F.posexplode(F.array(*_tables(F.col(name), radius, blocks))).alias("table", "key"))

    pairs = posted(queries, "fingerprint").join(posted(stored, "found"), ["table", "key"])
    a, b = (_tables(F.col(c), radius, blocks) for c in ("fingerprint", "found"))
    first = F.coalesce(*(F.when(x == y, i) for i, (x, y) in enumerate(zip(a, b))))
    return (pairs.withColumn("distance", distance(F.col("fingerprint"), F.col("found")))
            .where((F.col("distance") <= radius) & (F.col("table") == first))
            .select("fingerprint", "found", "distance"))
