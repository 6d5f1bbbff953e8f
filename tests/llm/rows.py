"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import os

ODD_TEXTS = [
    None,
    "",
    " ",
    "a  b   c \n\n d\t\te \n",
    "don't, it's 12 o'clock; price: 3.50 EUR...",
    "É é x́ ΣΑΣ ²x² 日本 語　ok \x1c\x00 end",
    "<|endoftext|> is ordinary text here",
    "word " * 5000,
    "x" * 40_000,
    "word " * 5000,
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts, first_id=0):
    """A table with the columns of documents and others whose names clash with those of results."""
    rows = [(first_id + i, t, None, "s", i, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, start int, ids string, result int")
