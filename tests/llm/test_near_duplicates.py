"""Near-duplicate groups against a plain comparison of all pairs."""

import random
import re

from pyspark.sql import functions as F

from nextword.llm.near_duplicates import COORDINATES, SKETCH_BLOCK, _classes, _dealt, _full_sets, _sets, near_duplicates


def expected(rows, width, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if len(words) < width:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def made_up_corpus(seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for family in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([3, 12, 60, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = [w if rng.random() > 0.03 else rng.choice(words) for w in base]
            rows.append(" ".join(copy))
    rows += ["", None, " \t\n", "Alone", "alone", "É é", "é é", "two words", "TWO\x0bwords", "x " * 5000, rows[3], rows[3]]
    return list(enumerate(rows))


def test_groups_equal_all_pairs(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, component_id string")
    for width, percent in ((2, 80), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
               for r in near_duplicates(docs, width=width, percent=percent).collect()}
        assert got == expected(rows, width, percent)


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b"), (None, "c d")], "doc_id long, text string")
    got = sorted((str(r.doc_id), str(r.component_id), r.kept) for r in near_duplicates(rows, width=2).collect())
    assert got == [("4", "4", True), ("4", "4", True), ("None", "4", False), ("None", "None", True)]


def test_texts_without_id_are_linked_to_similar_ones(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, " ".join(words)), (3, " ".join(words + ["end"])), (8, " ".join(["start"] + words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {(None, 3, False), (3, 3, True), (8, 3, False)}


def test_each_wanted_text_is_read_once(spark):
    texts = spark.createDataFrame([(1, "a b c")] * 50 + [(2, "d e f"), (3, "g h i")], "key long, text string")
    wanted = spark.createDataFrame([(1,), (3,)], "key long")
    assert _full_sets(texts, wanted, 2).count() == 2


def test_long_lists_are_dealt_without_copying_rows(spark):
    # One value that 900 sets of a component and 600 sets on their own have, as in a large group of near copies.
    rows = spark.createDataFrame([(7, b"%d" % i, b"c" if i < 900 else b"%d" % i) for i in range(1500)],
                                 "value long, set binary, component binary")
    assert _dealt(rows, SKETCH_BLOCK).count() == 1500
    # Cut into blocks, every set outside the largest component still meets all others once.
    met = {}
    for r in _dealt(rows, 500).collect():
        met.setdefault((r.i, r.j), []).append(r.set)
    pairs = [frozenset((a, b)) for (i, j), s in met.items() for a in s for b in s if a < b and int(max(a, b, key=int)) >= 900]
    assert len(set(pairs)) == 1500 * 1499 // 2 - 900 * 899 // 2


def test_copies_are_one_class_with_the_smallest_id(spark):
    rows = spark.createDataFrame([(5, "a b c"), (2, "A b c"), (9, "d e f"), (1, None)], "id long, text string")
    classes = _classes(_sets(rows, 2, full=False).withColumn("key", F.col("id"))).collect()
    assert sorted((r.id, r.key, len(r.sketch)) for r in classes) == [(2, 2, COORDINATES), (9, 9, COORDINATES)]
