"""Texts in bounded parts, and operators that work on them."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from nextword.llm.line_templates import _list, drop_recurring_lines
from nextword.llm.mixing import fit_domains, mix_to_targets
from nextword.llm.words import text_slices


def test_parts_are_small_and_lose_nothing():
    rng = random.Random(1)
    long = "\n".join("é" * rng.randint(0, 30) for _ in range(400))
    texts = [None, "", long, "a\n", "\n\n", "x" * 5000, long + "\n", "", "tail", None]
    for column in (pa.array(texts), pa.array(["skipped", *texts])[1:]):
        found = [[] for _ in texts]
        for part, rows in text_slices(column, 300):
            assert len(part) == len(rows) and (len(part) == 1 or sum(len(t.as_py().encode()) for t in part) <= 300)
            for text, row in zip(part.to_pylist(), rows):
                found[row].append(text)
        assert ["".join(parts) for parts in found] == [t or "" for t in texts]
        assert all(part.endswith("\n") for parts in found for part in parts[:-1])
        assert len(found[2]) > 10


def test_one_very_long_text_needs_memory_for_a_part():
    # 40 MB of made-up lines; the arrays for all bytes at once would take over a gigabyte.
    line = "some words that make a line of about eighty bytes, as most texts have them, more or less\n"
    batch = pa.record_batch([pa.array([1]), pa.array([1]), pa.array([line * (40_000_000 // len(line))])], ["key", "id", "text"])
    tracemalloc.start()
    n = sum(part.num_rows for part in _list(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 40_000_000 // len(line) and peak < 150_000_000


def test_long_texts_and_clashing_columns(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"{rng.choice('abcdef')}{rng.randint(0, 10 ** 6)}x" for _ in range(12))
    notice = "all rights reserved by the made up publisher of this very text"
    body = [line() for _ in range(30_000)]
    rows = [(1, "\n".join([*body, notice]), 7, "k", "t"), (0, notice, 8, "k", "t"), (2, f"{notice}\nown", 9, None, "t"), (3, None, 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, _key string, found string")
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert found[1].text == "\n".join(body) and found[0].text == notice and found[2].text == "own" and found[3].text is None
    assert [tuple(found[i])[2:] for i in range(4)] == [(8, "k", "t"), (7, "k", "t"), (9, None, "t"), (9, None, None)]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_mixing_without_sources_or_rows(spark):
    schema = "doc_id long, text string, source string"
    docs = spark.createDataFrame([(1, "two words", None), (None, None, None), (1, "two words", None)], schema)
    for table, n in ((docs, 3), (docs.limit(0), 0)):
        model = fit_domains(table.selectExpr("text", "source as domain"), [])
        rates = mix_to_targets(table, {}, model).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.rate, r.copies) for r in rates) == sorted([(0, 0, 1.0, 1), (1, 2, 1.0, 1), (1, 2, 1.0, 1)][:n])
    some = spark.createDataFrame([(i, f"word{i}", "ab"[i % 2]) for i in range(20)], schema)
    model = fit_domains(some.selectExpr("text", "source as domain"), ["a", "b", "c"])
    with pytest.warns(UserWarning, match="targets missed"):
        # No document belongs to "c", so its target can hardly be met in one round.
        rates = mix_to_targets(some, {"a": 1.0, "b": 1.0, "c": 50.0}, model, rounds=1).collect()
    assert len(rates) == 20 and np.isfinite([r.rate for r in rates]).all()
