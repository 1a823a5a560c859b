"""Remove lines that recur across documents, also if some of their fields vary.

Lines are parsed into a tree of fixed depth: the number of words, then the
leading words. Below each node, the words at every place are counted over its
different lines. The words that make up a template occur in all of its lines, those
of a variable field in few; so a line's template leaves out all places whose
word is rarer than the line's frequent ones. Words with digits always vary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .shipping import ship_package
from .words import LOWER, NOT_BLANK, hash_spans, mix, text_bytes, text_slices, word_spans

#: Leading words at most; short lines have fewer, one for every three words.
LEADING = 3
#: In lines with fewer words one place may vary, in others half of those after the leading ones.
#: Lines with so many words don't repeat by chance, so two texts with the same one are enough to remove it.
LONG = 8
#: Lines with fewer words have no fields to vary.
SHORTEST = 4
#: Size of the filter for tree nodes with several lines, 2 MB.
NODE_BITS = 1 << 24
_PLACE = np.uint64(0x9E3779B97F4A7C15)


class Lines:
    """The lines of a text column, with hashes of each line, its tree node and its words."""

    def __init__(self, texts: pa.Array) -> None:
        self.flat, rows = text_bytes(texts)
        self.cuts = np.union1d(rows, np.flatnonzero(self.flat == 10) + 1)
        #: The first line of each row.
        self.first = np.searchsorted(self.cuts, rows)
        self.row = np.repeat(np.arange(len(rows) - 1), np.diff(self.first))
        starts, ends, self.at = word_spans(self.flat, self.cuts, NOT_BLANK)
        hashes = hash_spans(LOWER[self.flat], starts, ends)
        self.n = np.diff(self.at)
        place = np.arange(len(hashes)) - np.repeat(self.at[:-1], self.n)
        self.line = self._sums(hashes, place)
        digits = np.concatenate([[0], np.cumsum((self.flat >= 48) & (self.flat < 58), dtype=np.int64)])
        hashes[digits[ends] > digits[starts]] = 1
        self.words = hashes
        self.leading = np.clip(self.n // 3, 1, LEADING)
        self.node = self._sums(hashes, place, place < np.repeat(self.leading, self.n))

    def _sums(self, hashes: np.ndarray, place: np.ndarray, chosen: np.ndarray | None = None) -> np.ndarray:
        """A hash of each line's number of words and its chosen words with their places."""
        placed = mix(hashes + place.astype(np.uint64) * _PLACE)
        sums = np.zeros(len(placed) + 1, np.uint64)
        np.cumsum(placed if chosen is None else np.where(chosen, placed, np.uint64(0)), out=sums[1:])
        return mix(sums[self.at[1:]] - sums[self.at[:-1]] + self.n.astype(np.uint64))


def _hashes(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns key, id, text: each document's lines, with their tree nodes and numbers of words."""
    for batch in batches:
        for texts, rows in text_slices(batch.column(2)):
            lines = Lines(texts)
            keep = np.flatnonzero(lines.n)
            at = pa.array(rows[lines.row[keep]])
            yield pa.RecordBatch.from_arrays(
                [_hashes(lines.line[keep]), _hashes(lines.node[keep]), pa.array(lines.n[keep].astype(np.int64)),
                 batch.column(0).take(at), batch.column(1).take(at)], ["line", "node", "words", "key", "id"])


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A table of ``NODE_BITS`` bits, set for the given nodes."""
    slot = F.pmod("node", F.lit(NODE_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    found = nodes.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(NODE_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def _templates(texts: DataFrame, seen: DataFrame, min_docs: int) -> DataFrame:
    """``line, template`` of the lines in tree nodes that several different lines share."""
    nodes = seen.where(F.col("words") >= SHORTEST).groupBy("node").agg(F.count("*").alias("n"), F.min("line").alias("x"), F.max("line").alias("y"))
    table = texts.sparkSession.sparkContext.broadcast(_node_filter(nodes.where(f"n >= {min_docs} and x <> y")))

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words after the leading ones of each line in such a node, and how many have to stay."""
        for texts, _ in (part for batch in batches for part in text_slices(batch.column(0))):
            lines = Lines(texts)
            slot = lines.node % np.uint64(NODE_BITS)
            shared = (table.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
            at = np.flatnonzero(shared & (lines.n >= SHORTEST))
            at = at[np.unique(lines.line[at], return_index=True)[1]]
            rest = lines.n[at] - lines.leading[at]
            ends = np.cumsum(np.concatenate([[0], rest]))
            word = np.arange(ends[-1]) + np.repeat(lines.at[at] + lines.leading[at] - ends[:-1], rest)
            stay = rest - np.where(lines.n[at] < LONG, 1, rest // 2)
            yield pa.RecordBatch.from_arrays(
                [_hashes(lines.line[at]), _hashes(lines.node[at]), pa.array(stay.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), _hashes(lines.words[word]))],
                ["line", "node", "stay", "words"])

    found = texts.select("text").mapInArrow(fields, "line long, node long, stay int, words array<long>")
    lines = materialize(found.groupBy("line").agg(*(F.first(c).alias(c) for c in ("node", "stay", "words"))), "lines")
    words = lines.select("line", "node", "stay", F.posexplode("words").alias("place", "word"))
    spot = F.xxhash64("node", "place", "word").alias("spot")
    counts = materialize(words.groupBy(spot).agg(F.count("*").alias("n")).where("n > 1"), "word-counts")
    counted = words.select("line", "node", "stay", spot).join(counts, "spot", "left")
    ranked = counted.groupBy("line").agg(
        F.first("node").alias("node"), F.first("stay").alias("stay"),
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "spot")), asc=False).alias("spots"))
    least = F.element_at("spots", F.col("stay"))["n"]
    kept = F.transform(F.filter("spots", lambda s: s["n"] >= least), lambda s: s["spot"])
    return ranked.select("line", F.xxhash64("node", F.sort_array(kept)).alias("template"))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns key, text, lines to drop: the text without those lines."""
    for batch in batches:
        drops = batch.column(2)
        kept: list[list[bytes]] = [[] for _ in range(batch.num_rows)]
        ends_gone = [False] * batch.num_rows
        for texts, rows in text_slices(batch.column(1)):
            lines = Lines(texts)
            for i, row in enumerate(rows):
                a, b = lines.first[i], lines.first[i + 1]
                if b > a:
                    gone = np.isin(lines.line[a:b], drops[int(row)].values.to_numpy().view(np.uint64))
                    kept[row] += [lines.flat[lines.cuts[j]:lines.cuts[j + 1]].tobytes() for j in range(a, b) if not gone[j - a]]
                    ends_gone[row] = bool(gone[-1])
        whole = [b"".join(parts) for parts in kept]
        texts = [(t[:-1] if end and t.endswith(b"\n") else t).decode() for t, end in zip(whole, ends_gone)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])


def _outside_copies(seen: DataFrame, hits: DataFrame) -> DataFrame:
    """The rows of ``hits`` (``key, owner, words``) whose two texts aren't near copies of each other.

    A text is a near copy of the one that owns most of its recurring words, if
    these outweigh what recurs nowhere before and are most of what the owner keeps.
    """
    shared = hits.groupBy("key", "owner").agg(F.sum("words").alias("shared"))
    lost = shared.groupBy("key").agg(F.sum("shared").alias("lost"), F.max(F.struct("shared", "owner")).alias("most"))
    left = materialize(seen.groupBy("key").agg(F.sum("words").alias("words")).join(lost, "key", "left").select(
        "key", (F.col("words") - F.coalesce("lost", F.lit(0))).alias("left"), "most.*"), "left")
    owners = left.select(F.col("key").alias("owner"), F.col("left").alias("kept"))
    links = left.where("shared > left").join(owners, "owner").where("2 * shared > kept")
    groups = materialize(connected_components(links.select(F.col("key").alias("a"), F.col("owner").alias("b"))), "copies")
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"{x}_group")) for x in ("key", "owner"))
    return (hits.join(a, "key", "left").join(b, "owner", "left")
            .where(~F.coalesce(F.col("key_group") == F.col("owner_group"), F.lit(False))))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, id_col: str = "doc_id",
                         text_col: str = "text", spare_copies: bool = False) -> DataFrame:
    """The documents with ``text_col`` lacking lines whose template recurs in ``min_docs`` different texts.

    Lines of ``LONG`` words or more also go if just one other text has the same line.
    Of each recurring template or line the text with the smallest id keeps its lines.
    Copies of a whole text count as one text and lose the same lines, so a
    document's lines don't recur just because it was copied. With
    ``spare_copies`` near copies too keep the lines they share with each other, so
    that they can still be recognised as near-duplicates. All rows
    and columns stay; texts may become empty. Null texts stay null. Very long texts are
    worked through in parts, so memory is needed for a batch of texts and one part.
    """
    ship_package(docs.sparkSession)
    row = F.struct(*docs.columns)
    rows = docs.select(row.alias("row"), F.xxhash64(F.col(text_col), F.length(text_col)).alias("key"),
                       F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    listed = rows.select("key", "id", "text").mapInArrow(
        _list, f"line long, node long, words long, key long, id {kind}")
    seen = materialize(listed.groupBy("line", "node", "words", "key").agg(F.min("id").alias("id")), "seen")
    templates = materialize(_templates(rows.select("text"), seen, min_docs), "templates")
    seen = materialize(seen.join(templates, "line", "left").select(
        "line", "words", "key", "id", F.coalesce("template", "line").alias("template")), "lines-by-template")
    texts = seen.groupBy("template", "key").agg(F.min("id").alias("id"))
    recurring = (texts.groupBy("template").agg(F.count("*").alias("n"), F.min(F.struct("id", "key")).alias("first"))
                 .where(F.col("n") >= min_docs).select("template", F.col("first.key").alias("owner")))
    recurring = materialize(recurring, "recurring")
    repeated = (seen.where(F.col("words") >= LONG).groupBy("line")
                .agg(F.count("*").alias("n"), F.first("template").alias("template"), F.min(F.struct("id", "key")).alias("first"))
                .where("n > 1").join(recurring, "template", "left_anti").select("line", F.col("first.key").alias("owner")))
    hits = seen.join(recurring, "template").select("line", "words", "key", "owner").unionByName(
        seen.join(materialize(repeated, "repeated"), "line").select("line", "words", "key", "owner")).where("key <> owner")
    if spare_copies:
        hits = _outside_copies(seen, materialize(hits, "hits"))
    drops = materialize(hits.groupBy("key").agg(F.collect_list("line").alias("drops")), "drops")
    texts = (rows.select("key", "text").dropDuplicates(["key"])
             .join(drops, "key").select("key", "text", "drops").mapInArrow(_drop, "key long, text string"))
    texts = materialize(texts.select("key", F.struct(F.col("text").alias("short")).alias("found")), "shortened")
    text = F.when(F.col("found").isNotNull(), F.col("found.short")).otherwise(F.col("text"))
    return rows.join(texts, "key", "left").select(
        *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
