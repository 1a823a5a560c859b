"""The small end-to-end corpus used across tests, in fixture letters a-h, and helpers to build others."""

# Letters a..h of the fixtures stand for the Hebrew letters U+05D0..U+05D7.
HEBREW = {chr(ord("a") + i): chr(0x05D0 + i) for i in range(8)}


def heb(text: str) -> str:
    """Translate fixture letters a-h into Hebrew letters; other characters stay."""
    return "".join(HEBREW.get(c, c) for c in text)


def lines_df(spark, values, start: int = 0):
    """Corpus lines ``row_id, value`` from a list of texts (None allowed)."""
    from nextword.schemas import LINES

    return spark.createDataFrame([(start + i, v) for i, v in enumerate(values)], LINES)


def record_lines(rows):
    """Corpus line texts from ``(trigram, occurrences)`` pairs in fixture letters."""
    return [heb(f"{tri}\t1990\t{n}\t1\t1") for tri, n in rows]


F1_LINES = [
    "a b c\t1990\t3\t1\t1",
    "a b c\t1991\t2\t1\t1",
    "a b f\t1990\t1\t1\t1",
    "a b g\t1990\t1\t1\t1",
    "a b a\t1990\t1\t1\t1",
    "b c d\t1990\t2\t1\t1",
    "b c a\t1990\t1\t1\t1",
    "c a b\t1990\t4\t1\t1",
    "c a h\t1990\t30\t1\t1",
    "d a b\t1990\t1\t1\t1",
    "d d d\t1990\t1\t1\t1",
    "e c a\t1990\t7\t1\t1",
    "e g f\t1990\t100\t1\t1",
]

F1_UNIGRAMS = {"a": 52, "b": 16, "c": 49, "d": 6, "e": 107, "f": 101, "g": 101, "h": 30}

F1_BIGRAMS = {"ab": 13, "ah": 30, "ba": 1, "bc": 8, "bf": 1, "bg": 1, "ca": 42, "cd": 2,
              "da": 1, "dd": 2, "ec": 7, "eg": 100, "gf": 100}

# trigram: (n1, n2, n3, c0, c1, c2, compat score, published score)
F1_SCORES = {
    "abf": (101, 1, 1, 154, 16, 13, 0.080318185, 0.153373855),
    "abg": (101, 1, 1, 154, 16, 13, 0.080318185, 0.153373855),
    "aba": (52, 1, 1, 154, 16, 13, 0.078996112, 0.109505113),
    "abc": (49, 8, 5, 154, 16, 13, -0.012650177, 0.403621323),
    "bcd": (6, 2, 2, 154, 49, 8, 0.337807545, 0.182297944),
    "bca": (52, 42, 1, 154, 49, 8, -0.020466907, 0.363373179),
    "cab": (16, 13, 4, 154, 52, 42, -0.282166022, 0.129389562),
    "cah": (30, 30, 30, 154, 52, 42, -1.545132168, 0.676066519),
    "dab": (16, 13, 1, 154, 52, 1, 1.030878456, 0.709821167),
    "ddd": (6, 2, 1, 154, 6, 2, 0.502748355, 0.402839325),
    "eca": (52, 42, 7, 154, 49, 7, -0.830164462, 0.942877979),
    "egf": (101, 100, 100, 154, 101, 100, -3.704093522, 0.990864882),
}

F1_KB_ORDER = ["abf", "abg", "aba", "bcd", "ddd"]
