"""Fingerprints against a plain count of votes, and the search against comparing all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from nextword.llm.fingerprints import as_text, distance, find_within, fingerprint_texts, likeness


def counted(text: str | None) -> str:
    words = re.split(r"[^\w]+|_+", (text or "").lower())
    votes, total = [0] * 128, 0
    for i, word in enumerate(words):
        after = words[i + 1] if i + 1 < len(words) else ""
        letters = lambda w: min(len(w), 15)
        for term, weight in (([word], letters(word)), ([word, after], letters(word) + letters(after) if after else 0)):
            total += weight
            for half in (0, 1):
                seed = xxhash.xxh64(half.to_bytes(4, "little"), seed=42).intdigest()
                for part in term:
                    seed = xxhash.xxh64(part.encode(), seed=seed).intdigest()
                for bit in range(64):
                    votes[64 * half + bit] += weight * (seed >> bit & 1)
    halves = [sum((2 * votes[64 * half + bit] > total) << bit for bit in range(64)) for half in (0, 1)]
    return "".join(f"{h:016x}" for h in halves)


def test_fingerprints_equal_a_plain_count(spark):
    # Made-up texts: null, empty, only marks, one word, very long words and a text over many stretches.
    rng = random.Random(3)
    texts = [None, "", "?!", "word", "Word.", "x" * 5000, "ÀÉ ß straße", " leading and trailing ",
             " ".join(rng.choice(["a", "of", "river", "mountain", "Überraschung"]) for _ in range(3000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, "word", 2)], "id int, text string, _all int")
    found = fingerprint_texts(docs, ["id"]).select("id", as_text(F.col("fingerprint")).alias("f")).collect()
    assert {r.id: r.f for r in found} == {i: counted(t) for i, t in enumerate(texts)} and len(found) == len(texts)
    assert fingerprint_texts(docs.limit(0), ["id"]).count() == 0


def test_an_edited_text_is_nearer_than_another(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    text, other = ([word() for _ in range(300)] for _ in range(2))
    rows = {"text": text, "edited": text[:225] + other[:75], "other": other}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "id string, text string")
    prints = fingerprint_texts(docs, ["id"])
    a, b = (prints.select(F.col("id").alias(i), F.col("fingerprint").alias(f)) for i, f in (("i", "f"), ("j", "g")))
    near = {r.j: r.near for r in a.where("i = 'text'").join(b).select("j", likeness(F.col("f"), F.col("g")).alias("near")).collect()}
    assert near["text"] == 1 and near["edited"] > 0.68 and near["other"] < 0.65


def test_search_finds_every_near_fingerprint_once(spark):
    rng = random.Random(7)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    centres = [rng.getrandbits(128) for _ in range(4)] + [0, (1 << 128) - 1]
    values = set(centres)
    for centre in centres:
        for _ in range(60):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, 6))))
    values = sorted(values)
    table = spark.createDataFrame([((signed(v >> 64), signed(v & (1 << 64) - 1)),) for v in values] * 2 + [(None,)],
                                  "fingerprint struct<high:long,low:long>")
    queries = values[::5]
    asked = spark.createDataFrame([((signed(v >> 64), signed(v & (1 << 64) - 1)),) for v in queries] + [(None,)], table.schema)
    for radius, blocks in ((3, 4), (5, 8), (0, 2), (2, 4)):
        found = sorted((r.f, r.g, r.distance) for r in find_within(asked, table, radius, blocks).select(
            as_text(F.col("fingerprint")).alias("f"), as_text(F.col("found")).alias("g"), "distance").collect())
        want = sorted((f"{q:032x}", f"{v:032x}", (q ^ v).bit_count()) for q in queries for v in values
                      if (q ^ v).bit_count() <= radius)
        assert found == want
    one = table.limit(1).select(distance(F.col("fingerprint"), F.col("fingerprint")).alias("d")).first()
    assert one.d == 0
