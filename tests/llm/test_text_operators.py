"""Token counts, benchmark windows and recurring lines against plain Python."""

import os
import re

import pytest

from nextword.llm.decontamination import find_contamination, without_contamination
from nextword.llm.line_templates import drop_recurring_lines
from nextword.llm.token_counts import count_tokens

ODD = ["", None, " \n\t ", "ÉTÉ été", "a<|endoftext|>b <|ENDOFTEXT|>", "x\x1cy z\xa0w", "don't  STOP\n\n42 é ΟΔΟΣ. σ",
       "word " * 40_000, "same  text", "same text", "same text"]


@pytest.mark.parametrize("drops_blanks", [True, False])
def test_token_counts_equal_the_library_and_are_cached(spark, scratch, drops_blanks):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    want = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(ODD)}
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens)
               for r in count_tokens(docs, path, f"{scratch}/cache", drops_blanks=drops_blanks).collect()}
        assert got == want
    cache = spark.read.parquet(f"{scratch}/cache")
    assert cache.count() == cache.select("content").distinct().count()


def expected_hits(docs, items, width):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(str(item))
    out = {}
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for a in range(len(w) - len(window) + 1):
                if tuple(w[a:a + len(window)]) == window:
                    hit |= set(range(a, a + len(window)))
                    found |= names
        out[i] = (len(w), sorted(hit), sorted(found))
    return out


def test_contamination_equals_all_windows(spark):
    items = [(1, "One two three four five six"), (20, "É one, two THREE"), (3, "solo"), (4, None), (5, "..."), (3, "solo")]
    docs = list(enumerate(["x one TWO-three; four five y", "é one two three", "É one two three É", "solo", "sol", "", None,
                           "a solo b one two three four", "one two three four five six " * 300, "sOlO", "Ã©one two three four"]))
    table = spark.createDataFrame([(i, t, "k") for i, t in docs] + [(0, docs[0][1], "k")], "doc_id long, text string, key string")
    found = find_contamination(table, spark.createDataFrame(items, "item_id long, text string"), width=4)
    rows = found.collect()
    assert len(rows) == len(docs) + 1
    want = expected_hits(docs, items, 4)
    assert {r.doc_id: (r.n_words, r.hits, r.items) for r in rows} == want
    assert {r.doc_id for r in without_contamination(table, found).collect()} == {i for i in want if not want[i][1]}
    cut = {r.doc_id: r.text for r in without_contamination(table, found, spans_only=True).collect()}
    assert cut[7] == "a b" and cut[4] == "sol" and cut[6] is None and cut[0] == "x y"


def test_contamination_without_rows(spark):
    docs = spark.createDataFrame([(None, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(docs, none).collect()] == [0]
    assert find_contamination(docs.limit(0), none).count() == 0


def test_recurring_lines_go_and_others_stay(spark):
    notice = "This page was last changed on {} by the user {} of this site"
    names = ["Ann", "Bob", "Cleo", "Dan"]
    rows = [(i, f"own line number {w} here\n" + notice.format(i, w) + f"\n{w} ends with words of its own")
            for i, w in enumerate(names)]
    copies = [(10 + i, "a copied text of some words\nand its second line of words") for i in range(5)]
    odd = [(20, None), (21, ""), (22, "\n\n"), (23, "the end"), (24, "the end"), (25, "the end"), (None, rows[1][1])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows + copies + odd], "doc_id long, text string, template int")
    got = [(r.doc_id, r.text) for r in drop_recurring_lines(docs).collect()]
    assert len(got) == len(rows + copies + odd)
    texts = dict(got)
    assert texts[0] == rows[0][1]
    for i, w in list(enumerate(names))[1:]:
        assert "last changed" not in texts[i] and f"{w} ends with" in texts[i]
    assert texts[None] == texts[1]
    assert all(texts[i] == t for i, t in copies + odd[:-1])
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_lines_with_varying_fields_meet_in_a_template(spark):
    places = ["New York", "Los Angeles", "San Marino", "Hong Kong", "Cape Town"]
    people = ["Ann", "Bob", "Cleo", "Dan", "Eve"]
    rows = [(i, f"{w} {p} has a first line of its own\nThis offer is only valid for readers in {p} and the towns nearby\n"
                f"Posted by {w} in News\nThe weather {w} saw {p} {w}{w} {p}{w} {w}{p}")
            for i, (w, p) in enumerate(zip(people, places))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in drop_recurring_lines(docs).collect()}
    assert got[0] == rows[0][1].split("\n")
    for i in range(1, 5):
        first, _, _, last = rows[i][1].split("\n")
        assert got[i] == [first, last]


def test_long_lines_go_from_the_second_text_and_short_ones_from_three(spark):
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(0, f"alpha\n{passage}\nRead more\nsee also"), (1, f"beta\n{passage}\nRead more\nsee also"),
            (2, "gamma\n\nRead more"), (3, f"beta\n{passage}\nRead more\nsee also")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert got == {0: rows[0][1], 1: "beta\nsee also", 2: "gamma\n", 3: "beta\nsee also"}
