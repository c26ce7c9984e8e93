"""Small tables with odd rows.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, found string, row long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeghilmnorstuéß", k=rng.randint(1, 8))) for _ in range(n)]


def odd_documents(spark, texts=(), rng=None):
    """The texts, then nulls, blanks, one very long word, symbols, and repeated rows; with extra columns of clashing names."""
    rng = rng or random.Random(1)
    own = [*texts, None, "", " \n\t ", "x" * 300_000, "one two", "▁ # \u2028 é\r\n\r\n", " ".join(words(rng, 400))]
    rows = [(k, t, "en" if k % 3 else None, "kept", k) for k, t in enumerate(own)]
    return spark.createDataFrame([*rows, rows[0], rows[-1]], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
