"""Find and remove benchmark passages in training documents, in DataFrame functions only.

All short runs of words in the benchmark's windows are hashed into a small
table. A scan hashes runs of the same length in every document, but just so
often that each window holds one, and looks them up there; the windows around
what it finds are then verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .prefilter import likely_in, without

#: Up to so many benchmark windows (about 50 MB) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
_PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of digits, ASCII letters and non-ASCII characters.

    Read as single bytes, ``lower`` changes A-Z and moves the first bytes of
    some two-byte characters, one to one; so words are equal exactly if they
    are equal with only A-Z lower-cased. Words are for comparison, not display.
    """
    plain = F.lower(F.decode(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), "ISO-8859-1"))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _phrase(w: Column, at: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(w, at, length), " ")


def benchmark_windows(benchmark: DataFrame, width: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, length, phrase`` of every window; an item of fewer words is one window."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(width)))
    at = items.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)))
    return at.select("item", "length", _phrase(F.col("w"), F.col("at"), F.col("length")).alias("phrase")).distinct()


def _run(length: int) -> tuple[int, int]:
    """Words in a run, and words from one run's start to the next, so that each window of ``length`` holds a run."""
    run = (length + 1) // 2
    return run, length - run + 1


def _run_hashes(w: Column, length: int, step: int) -> Column:
    run, _ = _run(length)
    return F.when(F.size(w) >= length, F.transform(F.sequence(F.lit(1), F.size(w) - run + 1, F.lit(step)),
                                                   lambda i: F.xxhash64(F.slice(w, i, F.lit(run)))))


def _candidates(scanned: DataFrame, windows: DataFrame, length: int, broadcast: bool) -> DataFrame:
    """``key, at, length`` of the document windows around runs that the benchmark has."""
    run, step = _run(length)
    wanted = (windows.where(F.col("length") == length)
              .select(F.explode(_run_hashes(F.split("phrase", " "), length, 1)).alias("hash")).distinct())
    runs = scanned.select("key", "n_words", F.posexplode(f"runs_{length}").alias("k", "hash"))
    found = runs.join(F.broadcast(wanted) if broadcast else wanted, "hash")
    start = F.col("k") * step + 1
    around = F.sequence(F.greatest(start + run - length, F.lit(1)), F.least(start, F.col("n_words") - length + 1))
    return found.select("key", F.explode(around).alias("at"), F.lit(length).alias("length")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The benchmark words in every document.

    Returns per row: the id, ``n_words``, ``n_hit`` (words inside any occurrence
    of a benchmark window), ``items`` (ids of the items with occurring windows, as
    sorted strings), ``hits`` (sorted numbers of the hit words, from 0) and ``key``
    (a hash of id and text). Null and blank texts have no words, and null or
    blank benchmark items no windows; an item without an id marks words but isn't
    listed. Repeated rows get equal results.
    """
    rows = docs.select(F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    windows = materialize(benchmark_windows(benchmark, width), "windows")
    lengths = [r.length for r in windows.groupBy("length").count().collect()]
    small = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    scan = _with(words(F.col("text")), lambda w: F.struct(
        F.size(w).alias("n_words"), *(_run_hashes(w, n, _run(n)[1]).alias(f"runs_{n}") for n in lengths)))
    scanned = materialize(rows.select("key", "id", scan.alias("s")).select("key", "id", "s.*"), "scanned")

    found = rows.sparkSession.createDataFrame([], "key long, at int, length int")
    for length in lengths:
        found = found.unionByName(_candidates(scanned, windows, length, small))
    found = materialize(found, "found")
    by_key = found.groupBy("key").agg(F.collect_set(F.struct("at", "length")).alias("spans"))
    there = likely_in(rows.select("key", "text"), found.select("key"), "key").dropDuplicates(["key"]).join(by_key, "key")
    phrases = there.select("key", F.explode(_with(words(F.col("text")), lambda w: F.transform("spans", lambda s: F.struct(
        s.at.alias("at"), s.length.alias("length"), _phrase(w, s.at, s.length).alias("phrase"))))).alias("s")
    ).select("key", "s.*")
    real = phrases.join(F.broadcast(windows) if small else windows, ["length", "phrase"])
    spots = real.groupBy("key").agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(
            F.sequence(F.col("at") - 1, F.col("at") + F.col("length") - 2))))).alias("hits"))
    return scanned.select("key", "id", F.col("n_words").cast("long").alias("n_words")).join(
        materialize(spots, "hits"), "key", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"), "key")


def without_contamination(docs: DataFrame, found: DataFrame, spans_only: bool = False, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents without those that ``found`` (of ``find_contamination``) reports hits for.

    With ``spans_only`` they all stay and lose just the hit words, each with the
    separators before it. Other columns pass unchanged.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.col(id_col), F.col(text_col)))
    bad = materialize(found.where("n_hit > 0").select(F.col("key").alias("_key"), F.col("hits").alias("_hits"))
                      .dropDuplicates(["_key"]), "contaminated")
    if not spans_only:
        return without(keyed, bad, "_key").drop("_key")
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"({_PIECE})"), F.lit(1))
    kept = F.array_join(F.filter(pieces, lambda p, i: ~F.array_contains("_hits", i)), "")
    tail = F.regexp_extract(F.col(text_col), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*\z", 0)
    return keyed.join(bad, "_key", "left").withColumn(text_col, F.when(
        F.col("_hits").isNull(), F.col(text_col)).otherwise(F.concat(kept, tail))).select(*docs.columns)
