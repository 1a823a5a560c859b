"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every distinct shingle set gets a signature of ``COORDINATES`` minima. A set
is posted under the values of the first ``POSTED`` of them; two sets whose
similarity reaches the threshold agree on most coordinates, so pairs with fewer
than ``MATCHES`` equal coordinates are dropped and the others are compared on
their full sets. For counting equal coordinates, 8 bits of each are enough: of 38
other coordinates, less than one in six pairs has one that is equal by chance.

Values that only one set has can't match and fill a set's share of the order
by rarity first. Two sets with ``COMMON`` common posted values share one of their
``POSTED - COMMON + 1`` rarest, so only those are posted (prefix) and the
frequent values are never merged (skip).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .prefilter import likely_in, split_by_filter
from .shipping import ship_package
from .words import mix, word_hashes

COORDINATES = 96
#: A pair of similarity 0.8 has fewer equal coordinates with probability 3e-6.
MATCHES = 58
#: The coordinates whose values are posted, in 64 bits.
POSTED = 40
#: A pair of similarity 0.8 has fewer equal posted coordinates with probability 1e-6.
COMMON = 19
#: Size of the filter for coordinate values that occur more than once, 2 MB.
FILTER_BITS = 1 << 24
#: Sets in a block whose sketches are compared in one task, 0.8 MB.
SKETCH_BLOCK = 1 << 13
#: Sets in a block whose full sets are compared in one task.
SET_BLOCK = 256

_seeds = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_XOR, _FACTOR = _seeds[:COORDINATES, None], _seeds[COORDINATES:, None] | np.uint64(1)
_SHORT_XOR, _SHORT_FACTOR = (x[POSTED:].astype(np.uint32) for x in (_XOR, _FACTOR))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``width`` consecutive words; a text with fewer words, but not
    none, is one shingle.
    """
    words, rows = word_hashes(texts)
    joined = words.copy()
    for k in range(1, width):
        joined[:-k] = mix(joined[:-k]) * np.uint64(3) + words[k:]
    for a, b in zip(rows[:-1], rows[1:]):
        if b - a >= width:
            yield np.unique(joined[a:b - width + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = mix(short + words[i:i + 1])
            yield short
        else:
            yield words[:0]


def _minima(shingles: np.ndarray, xor: np.ndarray, factor: np.ndarray) -> np.ndarray:
    least = np.full(len(xor), np.iinfo(shingles.dtype).max, shingles.dtype)
    for i in range(0, len(shingles), 1024):
        part = shingles[None, i:i + 1024] ^ xor
        part *= factor
        np.minimum(least, part.min(axis=1), out=least)
    return least


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values to post, and 8 bits of every coordinate.

    Equal posted values of different coordinates don't occur. The coordinates that
    aren't posted are minima of 32-bit hashes.
    """
    posted = _minima(shingles, _XOR[:POSTED], _FACTOR[:POSTED])
    others = _minima((shingles >> np.uint64(32)).astype(np.uint32), _SHORT_XOR, _SHORT_FACTOR)
    return posted ^ _seeds[:POSTED], mix(np.concatenate([posted, others])).astype(np.uint8)


def _describe(width: int, full: bool):
    """Arrow function: texts to set size and set digest, with signatures or with full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, values, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                posted, sketch = signature(s) if len(s) and not full else (s, None)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s, digest_size=16).digest() if len(s) else None)
                values.append(posted)
                sketches.append(None if sketch is None else sketch.tobytes())
            ends = np.cumsum([0] + [len(v) for v in values])
            flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
                 pa.array(sketches, pa.binary())],
                ["id", "n", "set", "hashes", "sketch"])

    return run


def _sets(rows: DataFrame, width: int, full: bool) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInArrow(
        _describe(width, full), f"id {kind}, n long, set binary, hashes array<long>, sketch binary")


def _full_sets(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``set, hashes`` of the texts (``key, text``) whose keys ``wanted`` has, each read from one of its rows."""
    once = likely_in(texts, wanted, "key").groupBy("key").agg(F.first("text").alias("text"))
    rows = once.join(wanted.select("key"), "key", "left_semi").withColumnRenamed("key", "id")
    return _sets(rows, width, full=True).select("set", "hashes")


def _classes(described: DataFrame) -> DataFrame:
    """One row per distinct set, with the smallest id and key of its texts; most sets without copies aren't shuffled."""
    sets = described.where("n > 0").select("set", "id", "key", "hashes", "sketch")
    repeated = materialize(sets.groupBy("set").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-sets")
    single, others = split_by_filter(sets, repeated, "set")
    return single.unionByName(others.groupBy("set").agg(
        F.min("id").alias("id"), F.min("key").alias("key"), F.first("hashes").alias("hashes"), F.first("sketch").alias("sketch")))


def _shared_bits(shared: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, set for the coordinate values that several sets have."""
    slot = F.pmod("value", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    found = shared.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _posted(classes: DataFrame) -> DataFrame:
    """Each set with the rare coordinate values under which it is posted."""
    values = classes.select(F.explode("hashes").alias("value"))
    shared = materialize(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "shared-values")
    table = classes.sparkSession.sparkContext.broadcast(_shared_bits(shared))

    def likely_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The likely shared values of the sets that have enough of them."""
        for batch in batches:
            own = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, POSTED)
            slot = own % np.uint64(FILTER_BITS)
            common = (table.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
            row, column = np.nonzero(common & (common.sum(axis=1) >= COMMON)[:, None])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(own[row, column].view(np.int64))],
                                             ["set", "value"])

    ranked = (classes.select("set", "hashes").mapInArrow(likely_shared, "set binary, value long").join(shared, "value")
              .groupBy("set").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("common"))
              .where(F.size("common") >= COMMON))
    return ranked.select("set", F.explode(F.slice("common", F.lit(1), F.size("common") - COMMON + 1)).alias("p")
                         ).select("set", "p.value")


def _sketch_table(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Sketches as rows of 8-bit coordinates."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _matching(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with enough equal coordinates."""

    def enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal = _sketch_table(batch.column(2)) == _sketch_table(batch.column(3))
            yield batch.select([0, 1]).filter(pa.array(equal.sum(axis=1) >= MATCHES))

    left, right = (sketches.select(F.col("set").alias(x), F.col("sketch").alias(f"s{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb")
    return both.mapInArrow(enough, "a binary, b binary")


def _similar(pairs: DataFrame, texts: DataFrame, keys: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity; ``keys`` has a text's key for each set."""
    pairs = materialize(pairs, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(keys, "set")
    sets = materialize(_full_sets(texts, materialize(named, "named-pairs"), width), "sets")
    left, right = (sets.select(F.col("set").alias(x), F.col("hashes").alias(f"h{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("ha", "hb")))
    near = both.where(100 * F.col("common") >= percent * (F.size("ha") + F.size("hb") - F.col("common")))
    return materialize(near.select("a", "b"), "near")


def _join_blocks(percent: int | None):
    """Arrow function: links that join the components of two blocks, as few as do.

    Sets are linked if enough coordinates are equal (``percent`` is None; ``hashes``
    are sketches) or if also their full sets are similar enough.
    """

    def run(table: pa.Table) -> pa.Table:
        side = table["side"].to_numpy()
        names = table["set"].to_pylist()
        if percent is None:
            values = _sketch_table(table["hashes"])
        else:
            hashes = [h.astype(np.int64).view(np.uint64) for h in table["hashes"].to_numpy()]
            values = np.stack([signature(h)[1] for h in hashes])
        label = np.unique(np.array([c.hex() for c in table["component"].to_pylist()]), return_inverse=True)[1].ravel()
        right = np.flatnonzero(side >= 0)
        links = []
        for i in np.flatnonzero(side <= 0):
            open_to = right[label[right] != label[i]]
            for j in open_to[(values[open_to] == values[i]).sum(axis=1) >= MATCHES]:
                if label[j] == label[i]:
                    continue
                if percent is not None:
                    common = len(np.intersect1d(hashes[i], hashes[j], assume_unique=True))
                    if 100 * common < percent * (len(hashes[i]) + len(hashes[j]) - common):
                        continue
                links.append((names[i], names[j]))
                label[label == label[j]] = label[i]
        return pa.table({x: pa.array([link[k] for link in links], pa.binary()) for k, x in enumerate("ab")})

    return run


def _dealt(rows: DataFrame, block: int) -> DataFrame:
    """Deal the sets of each ``value`` with several components to tasks, each of which compares two blocks ``i, j``.

    ``rows`` has ``value, set, component``. Of values with the same sets, one is enough. A list of up to
    ``block`` sets is compared in one task. A longer one is cut into blocks. There the sets
    of the largest component have blocks of their own, which are only compared with the others': a group of many copies
    costs in proportion to its size.
    """
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "set")).alias(f"m{seed}") for seed in (1, 2)]
    parts = rows.groupBy("value", "component").agg(F.count("*").alias("n"), *members)
    mixed = (parts.groupBy("value").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"),
                                        F.count("*").alias("parts"), *(F.bit_xor(m).alias(m) for m in ("m1", "m2")))
             .where("parts > 1").groupBy("n", "m1", "m2").agg(F.min(F.struct("value", "most")).alias("v")))
    largest, rest = F.col("v.most.n"), F.col("n") - F.col("v.most.n")
    blocks = lambda n, short: F.when(F.col("n") <= block, short).otherwise(F.ceil(n / block)).cast("int")
    mixed = materialize(mixed.select("v.value", F.col("v.most.component").alias("largest"),
                                     blocks(largest, 0).alias("many"), blocks(rest, 1).alias("few")), "mixed")
    inside, draw = (F.col("component") == F.col("largest")) & (F.col("many") > 0), F.xxhash64("set")
    own = F.when(inside, F.col("few") + F.pmod(draw, F.greatest("many", F.lit(1)))).otherwise(F.pmod(draw, F.col("few"))).cast("int")
    others = F.when(inside, F.col("few")).otherwise(F.col("few") + F.col("many"))
    return (rows.join(mixed, "value").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
            .select("value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                    F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "set", "component"))


def _joined(rows: DataFrame, hashes: DataFrame, percent: int | None = None) -> DataFrame:
    """Links between different components among the sets of each ``value``; ``hashes`` has the hashes of each set."""
    dealt = _dealt(rows, SKETCH_BLOCK if percent is None else SET_BLOCK).join(hashes, "set")
    return materialize(dealt.groupBy("value", "i", "j").applyInArrow(_join_blocks(percent), "a binary, b binary"), "joined")


def _stars(found: DataFrame) -> DataFrame:
    """The components as links ``a, b`` of each set to the first of its component."""
    return found.select(F.col("set").alias("a"), F.col("component").alias("b"))


def _across_components(posted: DataFrame, found: DataFrame, wanted: DataFrame, texts: DataFrame, width: int,
                       percent: int) -> DataFrame:
    """The links that are missing between the components ``found`` (``set, component``).

    First the sets are gathered into families: what agrees on enough coordinates,
    directly or over others, is one. All similar sets are in one family, and
    there the full sets of different components are compared.
    """
    component = F.coalesce("component", "set").alias("component")
    rows = materialize(posted.join(found, "set", "left").select("value", "set", component), "postings")
    agreeing = _joined(rows, wanted.select("set", F.col("sketch").alias("hashes")))
    families = connected_components(_stars(found).unionByName(agreeing)).select(F.col("node").alias("set"), F.col("component").alias("value"))
    members = materialize(families.join(found, "set", "left").select("value", "set", component), "families")
    several = members.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    keys = members.join(several, "value", "left_semi").join(wanted.select("set", "key"), "set")
    sets = materialize(_full_sets(texts, materialize(keys, "family-keys"), width), "family-sets")
    return _joined(members, sets, percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    ``width`` words, A-Z lower-cased), ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (id equals component id). Rows
    with equal sets are one class, so copies cost a row each, not pairs. Texts
    that are null, empty or blank are linked with nothing. A row with a null id
    counts towards its group but can't name it; if no row of a group has an id, the
    component is null and the row is kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = F.col(text_col)
    texts = docs.select(F.xxhash64(text, F.length(text)).alias("key"), text.alias("text"))
    rows = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text, F.length(text)).alias("key")).alias("id"),
                       text.alias("text"))
    described = materialize(_sets(rows, width, full=False).select("id.*", "n", "set", "hashes", "sketch"), "signatures")
    classes = materialize(_classes(described), "classes")
    posted = materialize(_posted(classes), "posted")
    known = posted.select("set").distinct()
    wanted = likely_in(classes.select("set", "key", "sketch"), known, "set").join(known, "set", "left_semi")
    wanted = materialize(wanted, "candidates")
    sketches, keys = wanted.select("set", "sketch"), wanted.select("set", "key")

    first = materialize(posted.groupBy("value").agg(F.min("set").alias("a")), "first")
    stars = posted.join(first, "value").where("a <> set").select("a", F.col("set").alias("b")).distinct()
    links = _similar(_matching(stars, sketches), texts, keys, width, percent)
    found = materialize(connected_components(links).withColumnRenamed("node", "set"), "found")
    missing = _across_components(posted, found, wanted, texts, width, percent)
    groups = materialize(connected_components(_stars(found).unionByName(missing)), "components")

    ids = classes.select("set", "id").join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "set", "id", F.coalesce("component", "set").alias("component"))
    least = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(ids.join(least, "component").select("set", "component_id"), "named")
    out = described.select("id", "n", "set").join(named, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                      component.alias("component_id"),
                      F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
