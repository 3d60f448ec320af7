"""Small document tables that the tests build, with odd rows."""

from __future__ import annotations

import numpy as np

# Made up for the tests: nulls, blanks, ties and a word that fills a whole text.
ODD_TEXTS = [None, "", " \n\t ", "word", "Two words", "a b\x1cc d", "x" * 30_000, "é Σίσυφος ß", "same text", "same text"]


def made_up_text(rng: np.random.Generator, n_words: int, vocabulary: int = 2_000) -> str:
    """Invented words, so texts made apart share hardly a phrase."""
    return " ".join(f"w{i:x}" for i in rng.integers(0, vocabulary, n_words))


def documents(spark, texts: list, ids: list | None = None):
    """Documents with columns whose names the operators use for their own results."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", "src", None if t is None else len(t), -1, "x", 0.5) for i, t in zip(ids, texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, score double"
    return spark.createDataFrame(rows, schema)
