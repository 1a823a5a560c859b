"""Quality, neighbour search, mixing and archives on small made-up rows."""

import random

import numpy as np

from nextword.llm.jobs import with_revisits
from nextword.llm.mixing import fit_domains, mix_to_targets
from nextword.llm.neighbours import nearest_neighbours
from nextword.llm.quality import fit_quality, score_quality
from nextword.llm.warc import HEADERS_ONLY, register_warc


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)

    def made_up(n):
        for i in range(n):
            words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(30, 400))]
            if i % 3 == 0:  # one bad stretch among good ones
                at = rng.randrange(len(words) - 20)
                words[at:at + 20] = [w + "$$$" for w in words[at:at + 20]]
            yield i, " ".join(words), int(i % 3 != 0)

    model = fit_quality(spark.createDataFrame([(t, y) for _, t, y in made_up(600)] + [(None, 1)], "text string, label int"))
    rows = list(made_up(150))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "a")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(got[i] >= 0.5) == y for i, _, y in rows]) > 0.95
    assert len(got) == 153 and all(0 <= s <= 1 for s in got.values())


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16))
    x[100:400] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, rows[0][1]), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        s = unit @ unit[q]
        s[q] = -2
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5]
        assert np.allclose([v for _, _, v in found], [s[i] for _, i, _ in found])
        hits += sum(v >= np.sort(s)[-5] - 1e-12 for _, _, v in found)
        if 100 <= q < 400:
            assert [i for _, i, _ in found] == [i for i in [7, 100, 101, 102, 103, 104] if i != q][:5]
    assert hits >= 0.9 * 5 * 30
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_mixed_words_match_the_targets(spark):
    rng = random.Random(6)
    own = {"a": "red green blue", "b": "one two three", "c": "north south east"}
    rows = [(i, " ".join(rng.choices(own[s].split(), k=rng.randint(5, 80))), s if i % 10 else None, 1)
            for i in range(600) for s in [rng.choice("aaaabc")]]
    docs = spark.createDataFrame(rows + [(None, None, "a", 1), (700, "", None, 1)], "doc_id long, text string, source string, rate int")
    targets = {"a": 0.2, "b": 0.5, "c": 0.3}
    model = fit_domains(docs.selectExpr("text", "source as domain"), list(targets))
    got = mix_to_targets(docs, targets, model, trust=0.99).collect()
    assert len(got) == 602 and min(r.rate for r in got) >= 0
    words = dict.fromkeys(targets, 0.0)
    rate = {r.doc_id: r.rate for r in got}
    for i, text, _, _ in rows:
        words[next(s for s in own if text.split()[0] in own[s].split())] += rate[i] * len(text.split())
    assert all(abs(words[s] / sum(words.values()) - t) < 0.03 for s, t in targets.items())
    assert abs(sum(r.copies for r in got) - sum(r.rate for r in got)) < 60


def test_archives_round_trip_with_pushed_filters(spark, scratch):
    pages = [(1, "http://a/\nb", "same é"), (2, None, "same é"), (3, "u", None), (4, "u", ""),
             (5, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\n"), (6, "u", "x" * 300_000)]
    register_warc(spark)
    with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")).write.format("warc").mode("append").save(f"{scratch}/w")
    got = {r.record_id: r for r in spark.read.format("warc").load(f"{scratch}/w").collect()}
    assert {i: None if r.payload is None else bytes(r.payload).decode() for i, r in got.items()} == {
        "urn:page:1": "same é", "urn:page:2": None, "urn:page:3": "", "urn:page:4": None, "urn:page:5": pages[4][2], "urn:page:6": pages[5][2]}
    assert got["urn:page:2"].refers_to == "urn:page:1" and got["urn:page:2"].payload_bytes == 7
    assert got["urn:page:3"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    revisits = spark.read.format("warc").schema(HEADERS_ONLY).load(f"{scratch}/w").where("record_type = 'revisit'")
    assert sorted(r.record_id for r in revisits.collect()) == ["urn:page:2", "urn:page:4"]
