"""Small made-up tables with the odd rows that every operator has to take."""

from __future__ import annotations

DOCS = "doc_id bigint, text string, lang string, source string, row string, part int"
WORDS = "the cat sat on a mat while seven grey birds flew over the old stone bridge near our quiet little town".split()


def text_of(n: int, words: int = 40) -> str:
    """Different made-up prose for each ``n``."""
    return " ".join(WORDS[(i * i + n * (i % 7) + n) % len(WORDS)] + ("" if i % 5 else str(n)) for i in range(words))


def documents(spark):
    """Null, empty, blank, repeated and long texts, a missing id, and columns whose names an operator uses itself."""
    texts = [text_of(0), text_of(0), text_of(1), None, "", " \n ", "a", "?!", "Ünï © 日本 <|endoftext|> x", text_of(3, 30_000), text_of(1)]
    rows = [(i, text, "en", None, "r", i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, text_of(5), None, "s", None, None)], DOCS)


def no_documents(spark):
    return spark.createDataFrame([], DOCS)
