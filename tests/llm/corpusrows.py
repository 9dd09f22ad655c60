"""Small documents tables built in tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"

#: Missing, empty and blank texts, other scripts, uneven white space, one very long word, one long text.
ODD_TEXTS = [None, "", " \t\n ", "one", "Two words", "  I'll go,\n\nwe'VE  gone 12 345.6 \x0b x ",
             "Größe déjà 数字 😀   ß", "a" * 30_000, "line one\nline two\n" * 300, "one"]


def documents(spark: SparkSession, texts: list, source=lambda i: "web", **more: str) -> DataFrame:
    """One row per text with ids from 1; ``more`` adds constant columns."""
    rows = [(i, t, "en", source(i), len(t or ""), *more.values()) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in more))


def prose(n: int, seed: int = 0, words: int = 80) -> list[str]:
    """Different texts of common and rare words."""
    r = random.Random(seed)
    rare = ["".join(r.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(3000)]
    return [" ".join(r.choice(rare) if r.random() < 0.6 else r.choice("the of and to in".split())
                     for _ in range(words)) for _ in range(n)]
