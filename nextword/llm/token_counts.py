"""Exact token counts of whole texts, with a cache that outlives the job.

The cache is a Parquet table of content digest, tokenizer digest and count. A
run looks its documents up by digest, encodes each missing content once, and
appends what it counted; another version of the tokenizer has another digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .prefilter import likely_in
from .shipping import ship_package

CACHE = "content string, tokenizer string, n_tokens long"
_REMEMBERED = 1 << 20
_counters: dict[str, "PieceCounts"] = {}


def single_blanks(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank."""
    return F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " ")


class PieceCounts:
    """Token counts of texts; those of pieces between ASCII white space are remembered."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.known: dict[bytes, int] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def learn(self, pieces: list[bytes]) -> None:
        """Encode pieces many at a time; a token belongs to the piece in which it starts."""
        for i in range(0, len(pieces), 2000):
            part = [p.decode() for p in pieces[i:i + 2000]]
            starts = np.cumsum([0] + [len(p) + 1 for p in part[:-1]])
            offsets = self.tokenizer.encode(" ".join(part), add_special_tokens=False).offsets
            owners = np.searchsorted(starts, [a for a, _ in offsets], "right") - 1
            self.known.update(zip(pieces[i:i + 2000], np.bincount(owners, minlength=len(part)).tolist()))

    def pieces(self, text: str) -> int:
        """The count of a text as the sum over its pieces between white space."""
        pieces = text.encode().split()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = set(pieces).difference(self.known)
        if new:
            self.learn(list(new))
        return sum(map(self.known.__getitem__, pieces))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id",
                 text_col: str = "text", drops_blanks: bool = False) -> DataFrame:
    """The id, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer_path`` is a tokenizers JSON file that the driver can open; tasks
    get its content. No begin, end or other special tokens are added, and
    nothing is truncated. Set ``drops_blanks`` for a tokenizer that splits at
    white space and drops it: then texts that differ in white space only share a
    count, and words are counted once per task process. Null texts count as
    empty; rows with null or repeated ids are counted like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(f"{drops_blanks} {definition}".encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.sha2((single_blanks(text) if drops_blanks else text).cast("binary"), 256)
    known = materialize(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                                    content.alias("content")), "contents")
    spark.createDataFrame([], CACHE).write.mode("ignore").parquet(cache_path)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(version)
        if counter is None:
            counter = _counters[version] = PieceCounts(shared.value)
        count = counter.pieces if drops_blanks else counter.whole
        for batch in batches:
            n = [count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([version] * len(n), pa.string()),
                                              pa.array(n, pa.int64())], ["content", "tokenizer", "n_tokens"])

    missing = materialize(known.select("content").distinct().join(cached(), "content", "left_anti"), "missing")
    texts = likely_in(docs.select(content.alias("content"), text.alias("text")), missing, "content")
    texts = texts.dropDuplicates(["content"]).join(missing, "content", "left_semi")
    texts.mapInArrow(encode, CACHE).write.mode("append").parquet(cache_path)

    counts = materialize(cached(), "counts")
    return known.join(counts, "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
