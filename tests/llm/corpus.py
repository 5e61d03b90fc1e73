"""Small corpora made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, spans int"


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names operators use themselves."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, len(t or ""), 1, 2) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]
