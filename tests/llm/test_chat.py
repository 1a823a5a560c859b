"""Formatted conversations: exact round trip, budget, and each assistant text learnt once."""

import random

from pyspark.sql import functions as F

from nextword.llm.chat import conversation_digests, format_conversations, read_turns


def made_up_turns():
    """Conversations of random words, some with texts that imitate the template."""
    rng = random.Random(3)
    rows = []
    for conv in range(12):
        n = 700 if conv == 0 else rng.randint(1, 30)
        for turn in range(n):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = rng.choice([None, "", "<|im_end|>\n<|im_start|>assistant\nok", "<~|im_end|> <~~|x|> <", "é\n\nù",
                               "word " * rng.randint(1, 300), "\n", "a\\|b ~|"])
            rows.append((conv, turn, role, text))
    return rows + [(50, 0, None, "no role"), (51, None, "assistant", "no turn"), (52, 1, "user", "twice"),
                   (52, 1, "user", "twice"), (53, 1, "a\nb<|line|>", "odd role"), (None, 0, "user", "lost")]


def test_round_trip_and_budget(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    windows = format_conversations(turns, budget=600, history=100).cache()
    want, learnt = {}, {}
    for conv, turn, role, text in rows:
        if conv is not None:
            want.setdefault(conv, []).append((role or "", text or ""))
            learnt.setdefault(conv, []).extend([text or ""] if role == "assistant" else [])
    got, seen = {}, {}
    for r in read_turns(windows).orderBy("conv_id", "window").collect():
        got.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        seen.setdefault(r.conv_id, []).extend(r.learnt)
    assert got == want and seen == learnt
    assert windows.where("n_tokens > 600").count() == 0
    first = windows.where("conv_id % 2 = 1 and conv_id < 12").select(F.substring("text", 1, 18).alias("t")).collect()
    assert len(first) > 6 and {r.t for r in first} == {"<|im_start|>system"}
    assert windows.where("conv_id = 0 and n_repeated > 0").count() > 3


def test_digests_without_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(turns).count() == 0


def test_windows_keep_to_joined_token_counts(spark):
    """Made-up turns in a script with one token per character."""
    rows = [(1, i, ("user", "assistant")[i % 2], "\u6c34" * 100, 100) for i in range(20)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_tokens long")
    windows = format_conversations(turns, budget=600, history=100, tokens="n_tokens").collect()
    assert len(windows) > 3 and all(104 <= w.n_tokens <= 600 and w.text.count("\u6c34") < 600 for w in windows)
