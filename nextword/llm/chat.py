"""Format conversations as training windows of bounded length, in DataFrame functions only.

Sums of the turns' tokens choose where a window ends, always between turns. Each
window repeats the conversation's system turn and a little of the turns before
it; what is repeated never counts towards the loss, so every assistant text is
learnt once.

A turn is ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new line.
Inside texts and roles, ``<|`` is written ``<~|``, ``<~|`` is ``<~~|`` and so on, so no text can
end its turn, and reading it back is exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
#: A new line inside a role.
LINE = "<|line|>"
_SPAN = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """A quarter of the characters, rounded up, and four for the turn's marks."""
    return (F.ceil(F.length(text) / 4) + 4).cast("long")


def _with_sums(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation and the tokens before it.

    Sums run within stretches of turn numbers and over the stretches' totals, so
    one very long conversation is split over tasks.
    """
    stretch = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / _SPAN)
    turns = turns.withColumn("stretch", stretch)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"), F.sum("tokens").alias("t")).select(
        "conv_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("places"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("sums"))
    own = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    summed = turns.withColumn("k", F.count("*").over(own)).withColumn("t", F.sum("tokens").over(own))
    return summed.join(materialize(totals, "stretches"), ["conv_id", "stretch"]).select(
        "conv_id", "role", "text", "tokens", (F.col("places") + F.col("k") - 1).alias("place"),
        (F.col("sums") + F.col("t") - F.col("tokens")).alias("start"))


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 256,
                         tokens: Callable[[Column], Column] | str = estimated_tokens) -> DataFrame:
    """Training windows of ``conv_id, turn, role, text``.

    Returns ``conv_id, window`` (numbers in order, with gaps), ``n_repeated`` (leading
    turns that other windows own), ``n_tokens``, ``text`` and ``loss``: the spans of ``text``, in
    characters from 0, that are learnt. A window keeps to ``budget`` tokens, as counted
    by ``tokens``, unless its system turn or a single turn is longer. At most
    ``history`` tokens of turns before it are repeated.

    ``tokens`` is a function of the text, or the name of a column with the real count of
    each turn's text; four are added to that for the turn's marks. The default is an estimate, far
    too low for scripts with about one token per character. It also stands in for null counts.

    Turns are ordered by number, then role and text; repeated rows are turns of
    their own. Null roles and texts are empty. Rows without a conversation are left out.
    """
    counted = F.col(tokens) + 4 if isinstance(tokens, str) else F.lit(None)
    size = estimated_tokens if isinstance(tokens, str) else tokens
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE)).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"), counted.cast("long").alias("tokens")
    ).withColumn("tokens", F.coalesce("tokens", size(F.col("text"))))
    summed = materialize(_with_sums(rows), "turns")
    system = summed.where("place = 0 and role = 'system'").select(
        "conv_id", F.col("role").alias("s_role"), F.col("text").alias("s_text"), F.col("tokens").alias("s_tokens"))
    sizes = summed.join(system.select("conv_id", "s_tokens"), "conv_id", "left")
    half = F.greatest(F.lit(16), F.floor((F.lit(budget - history) - F.coalesce("s_tokens", F.lit(0))) / 2))
    # Turns that start in the same half budget fit together; one longer than that ends its half and stands alone.
    owned = sizes.withColumn("window", 2 * F.floor(F.col("start") / half) + (F.col("tokens") > half).cast("int"))

    windows = owned.groupBy("conv_id", "window").agg(F.min("start").alias("first"))
    following = Window.partitionBy("conv_id").orderBy("window")
    windows = materialize(windows.select("conv_id", "window", F.lead("window").over(following).alias("next"),
                                         F.lead("first").over(following).alias("next_first")), "windows")
    kept = ["conv_id", "window", "part", "place", "role", "text", "tokens"]
    own = owned.withColumn("part", F.lit(2)).select(*kept)
    repeated = (owned.join(windows, ["conv_id", "window"]).where(F.col("next_first") - F.col("start") <= history)
                .where("not (place = 0 and role = 'system')").withColumn("window", F.col("next"))
                .withColumn("part", F.lit(1)).select(*kept))
    led = (windows.where("window > 0").join(system, "conv_id").select(
        "conv_id", "window", F.lit(0).alias("part"), F.lit(0).cast("long").alias("place"), F.col("s_role").alias("role"),
        F.col("s_text").alias("text"), F.col("s_tokens").alias("tokens")))
    led = led.join(owned.where("place = 0").select("conv_id", F.col("window").alias("home")), "conv_id").where(
        "window <> home").drop("home")

    piece = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END))
    order = Window.partitionBy("conv_id", "window").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, 0)
    pieces = own.unionByName(repeated).unionByName(led).withColumn("piece", piece).withColumn(
        "end", F.sum(F.length("piece")).over(order) - len(END))
    learnt = F.when((F.col("part") == 2) & (F.col("role") == "assistant"),
                    F.struct((F.col("end") - F.length("text")).alias("start"), "end"))
    return pieces.groupBy("conv_id", "window").agg(
        F.count(F.when(F.col("part") < 2, 1)).alias("n_repeated"), F.sum("tokens").alias("n_tokens"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "place", "piece"))), lambda p: p.piece),
                     "").alias("text"), F.array_sort(F.collect_list(learnt)).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``conv_id, window, turns, learnt``: the role and text of each turn that a window owns, and its learnt texts."""
    parts = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("n_repeated") + 1, F.lit(1 << 30))
    turns = F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.struct(
        unescape(F.replace(F.substring_index(F.substring(p, len(START) + 1, 1 << 30), "\n", 1), F.lit(LINE), F.lit("\n"))
                 ).alias("role"),
        unescape(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s.start + 1, s.end - s.start)))
    return windows.select("conv_id", "window", turns.alias("turns"), learnt.alias("learnt"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and describe each by counts and digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a new
    line; ``loss_sha256`` all learnt texts, in order, with nothing between.
    A conversation's digest needs its whole text in one value.
    """
    windows = materialize(format_conversations(turns), "formatted")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = read_turns(windows).select("conv_id", "window", F.size("turns").alias("n"), lines.alias("lines"),
                                      F.array_join("learnt", "").alias("learnt"))
    sizes = windows.select("conv_id", "window", F.length("text").alias("chars"))
    whole = lambda c: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("window", c))), lambda x: x[c]), "")
    by_conversation = read.join(sizes, ["conv_id", "window"]).groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"), whole("lines").alias("lines"), whole("learnt").alias("learnt"),
        F.sum("chars").cast("long").alias("formatted_chars"))
    return by_conversation.select("conv_id", "n_turns", F.sha2("lines", 256).alias("turns_sha256"),
                                  F.length("learnt").cast("long").alias("loss_chars"),
                                  F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
