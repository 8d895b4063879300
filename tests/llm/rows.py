"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, component long, start int"


def documents(spark, texts, langs=None):
    """A table of documents with columns whose names operators might use themselves."""
    rows = [(k, t, langs[k] if langs else None, None, None, "h", 7, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    """Nulls, empty and white-space texts, repeats, odd characters, and one long text."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 9))) for _ in range(300)]
    return [None, "", " ", "\n\t", "a", "a", "A", "a b", "a  b", "a\u00a0 b", "\u00c9t\u00e9 \U0001F600 \u0130 \u212a", "x" * 30_000, "1 2 3",
            " ".join(rnd.choices(words, k=40_000)), "<|endoftext|> the end", "don't we'll I'M", "a   b\r\n\r\n c ", "\x1c \x85 x"]
