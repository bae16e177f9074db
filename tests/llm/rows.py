"""Small tables made up for the tests of the training-data operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n: int) -> str:
    """n made-up words with a few common ones among them."""
    r = random.Random(seed)
    word = lambda: r.choice(["the", "of", "and"]) if r.random() < 0.3 else "".join(
        r.choice(["ba", "ke", "lo", "mi", "ru", "sta", "ven", "dor"]) for _ in range(r.randint(2, 4)))
    return " ".join(word() for _ in range(n))


def documents(spark, texts, first_id: int = 0):
    """documents with the given texts, in two languages and two sources."""
    rows = [(first_id + i, t, "en" if i % 2 else "de", f"s{i % 4 // 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, an empty and a very long text, repeated rows, and extra columns whose
    names the operators use themselves."""
    long = prose(1, 30_000)
    rows = [
        (1, None, "en", "a", None), (2, "", None, None, 0), (None, prose(2, 40), "en", "a", 5),
        (4, long, "en", "a", len(long)), (5, prose(3, 40), "en", "a", 1), (5, prose(3, 40), "en", "a", 1),
        (6, "9" * 20_000 + " " + "a" * 20_000, "en", "b", 2), (7, " \t\n ", "en", "b", 4), (None, None, None, None, None),
    ]
    names = ("shard", "slot", "copy", "row", "score", "fp", "kept", "n_words", "steps", "symbols")
    wide = SCHEMA + "".join(f", {n} string" for n in names)
    return spark.createDataFrame([(*r, *("x" for _ in names)) for r in rows], wide)
